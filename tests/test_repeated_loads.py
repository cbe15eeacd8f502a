"""Loading again: later loads of a day, older days after compaction, tables of others, and small functions on nulls."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions import map_arg_max, map_mean, python_mod
from tessera.operators.changes import insert_rows
from tessera.operators.snapshots import SnapshotTable
from tessera.plans.orders import shoppers_with_orders
from tessera.plans.sales_loads import SalesUpsertStore
from tessera.sources.tables import register_table


def sale(store, sale_id, day, hour, quantity=1):
    row = (sale_id, 7, quantity, dt.date(2024, 1, day), "North", dt.datetime(2024, 1, day, hour))
    return store.spark.createDataFrame([row], store.schema)


def test_a_second_load_of_a_day_keeps_every_sale(spark, scratch):
    store = SalesUpsertStore(spark, f"{scratch}/sales")
    morning, afternoon = sale(store, 1, 5, 9), sale(store, 2, 5, 15)
    assert store.apply(morning) == [dt.date(2024, 1, 5)]
    assert store.apply(morning.unionAll(afternoon)) == [dt.date(2024, 1, 5)]
    assert store.apply(morning.unionAll(afternoon)) == []
    assert sorted(r["sale_id"] for r in store.current().collect()) == [1, 2]


def test_a_line_that_comes_late_with_an_earlier_time_is_kept(spark, scratch):
    store = SalesUpsertStore(spark, f"{scratch}/sales")
    store.apply(sale(store, 1, 5, 15))
    late = sale(store, 2, 5, 9).unionAll(sale(store, 3, 5, 15)).unionAll(sale(store, 1, 5, 9, 8))
    assert store.apply(late) == [dt.date(2024, 1, 5)]
    assert store.apply(late) == []
    assert sorted((r["sale_id"], r["quantity_sold"]) for r in store.current().collect()) == [(1, 1), (2, 1), (3, 1)]


def test_an_older_day_counts_after_compaction(spark, scratch):
    store = SalesUpsertStore(spark, f"{scratch}/sales")
    store.apply(sale(store, 1, 9, 9, 5))
    store.compact()
    store.apply(sale(store, 2, 5, 9).unionAll(sale(store, 1, 5, 9, 3)))
    assert {r["sale_id"]: r["quantity_sold"] for r in store.current().collect()} == {1: 5, 2: 1}


def test_a_table_of_someone_else_is_left_alone(spark, scratch):
    spark.range(3).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="not registered"):
        register_table(spark, "someone_elses", f"{scratch}/other")
    assert spark.table("someone_elses").count() == 3


def test_unknown_columns_are_not_dropped(spark):
    with pytest.raises(ValueError, match="other"):
        insert_rows(spark.range(1), spark.range(1).withColumn("other", F.lit(1)))


def test_functions_pass_over_nulls(spark):
    row = spark.sql("select map('a', 1, 'b', null, 'c', 4) as m, 7 as x, -3 as y")
    assert tuple(row.select(map_arg_max("m"), map_mean("m"), python_mod("x", "y")).first()) == ("c", 2.5, 7 % -3)


def test_missing_items_are_no_lines(spark):
    shoppers = spark.createDataFrame([(1, "A")], "customer_id long, name string")
    orders = spark.sql("select 1L as customer_id, 2L as order_id, timestamp'2024-01-01' as order_date, 'x' as status, cast(null as array<struct<product_id:bigint,qty:int>>) as items")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        found = shoppers_with_orders(shoppers, orders).first()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert [o["line_count"] for v in found if isinstance(v, list) for o in v] == [0]


def test_half_written_version_does_not_count(spark, scratch):
    rows = spark.createDataFrame([(1, "a")], "id int, v string")
    table = SnapshotTable(spark, f"{scratch}/stopped")
    table.append(rows, 0, "2025-01-01 00:00:00", "WRITE")
    rows.write.parquet(f"{scratch}/stopped/snapshot_id=1/run=stopped")  # a write that never reached its end
    later = SnapshotTable(spark, f"{scratch}/stopped")
    assert later.versions() == [0]
    later.append(rows.unionAll(rows), 1, "2025-02-01 00:00:00", "MERGE")
    assert later.as_of(1).count() == 2
    assert {r["snapshot_id"]: r["row_count"] for r in later.history().collect()} == {0: 1, 1: 2}


def test_versions_store_changes_only_and_may_be_empty(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/changes")
    schema = "id int, v string"
    table.append(spark.createDataFrame([(i, "a") for i in range(100)], schema), 0, "2025-01-01 00:00:00", "WRITE")
    changes = spark.createDataFrame([(1, "b", 1), (200, "b", 1), (1, "c", 3)], schema + ", snapshot_id int")
    times = {v: f"2025-0{v + 1}-01 00:00:00" for v in (1, 2, 3)}
    table.append_changes(changes, times, "MERGE", ["id"])
    stored = spark.read.option("basePath", f"{scratch}/changes").parquet(*(f"{scratch}/changes/snapshot_id={v}" for v in (0, 1, 3)))
    assert stored.count() == 103  # 100 rows and three changes, whatever the number of versions
    at = lambda version: {r["id"]: r["v"] for r in table.as_of(version).where("id in (1, 200)").collect()}
    expected = {0: {1: "a"}, 1: {1: "b", 200: "b"}, 2: {1: "b", 200: "b"}, 3: {1: "c", 200: "b"}}
    assert {v: at(v) for v in expected} == expected
    assert {r["snapshot_id"]: r["row_count"] for r in table.history().collect()} == {0: 100, 1: 101, 2: 101, 3: 101}
    assert table.vacuum("2025-03-15 00:00:00", hours=24) == [0, 1]
    assert {v: at(v) for v in (2, 3)} == {2: expected[2], 3: expected[3]} and table.as_of(2).count() == 101
    table.append(spark.createDataFrame([], schema), 4, "2025-06-01 00:00:00", "WRITE")
    assert table.as_of().columns == ["id", "v"] and table.as_of().count() == 0
