"""Laws of the stateful jobs: stock allocation, snapshots, upserts, layout and streams."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

import oracle
from tessera.operators.layout import cluster_by, compact
from tessera.operators.snapshots import SnapshotTable
from tessera.plans import health, orders
from tessera.plans.sales_loads import SalesUpsertStore
from tessera.sources.tables import RAW_SCHEMAS, read_table
from tessera.streaming.sales_stream import compact_store, current_sales, run_until_caught_up


def brute_force_allocation(order_rows, stock):
    lines = []
    for oid, cust, items, when, status in order_rows:
        for i, it in enumerate(items or []):
            lines.append((when, oid, i + 1, it[0], it[1]))
    lines.sort(key=lambda x: (x[0], x[1], x[2]))
    rem = dict(stock)
    out = {}
    for _, oid, ln, pid, q in lines:
        ok = pid in rem and q is not None and 0 < q <= rem[pid]
        if ok:
            rem[pid] -= q
        out[(oid, ln)] = (ok, rem.get(pid))
    return out


def test_allocation_matches_sequential_scan(spark):
    random.seed(11)
    base = dt.datetime(2024, 1, 1)
    order_rows = []
    for oid in range(1, 400):
        items = [(random.choice([1, 1, 1, 2, 3, 4, 99]), random.choice([None, -1, 0, 1, 2, 3, 5, 8]))
                 for _ in range(random.randint(0, 4))]
        when = base + dt.timedelta(hours=random.randint(0, 24 * 20))
        order_rows.append((oid, 1, items if items else random.choice([None, []]), when, "Completed"))
    orders_df = spark.createDataFrame(order_rows, RAW_SCHEMAS["web_orders"])
    stock_rows = [(1, 1, 40, base), (2, 1, 55, base + dt.timedelta(days=1)), (3, 2, 3, base), (4, 3, None, base),
                  (5, 4, 7, base), (6, 5, 1, base)]
    stock_df = spark.createDataFrame(stock_rows, RAW_SCHEMAS["stock_counts"])
    catalog = spark.createDataFrame(
        [(p, f"p{p}", "c", None, 1, base) for p in (1, 2, 3, 4)], RAW_SCHEMAS["product_catalog"]
    )
    got = {(r.order_id, r.line_no): (r.accepted, r.remaining) for r in orders.allocate_stock(orders_df, stock_df, catalog).collect()}
    expect = brute_force_allocation(order_rows, {1: 55, 2: 3, 3: 0, 4: 7})
    assert got == expect


def test_allocation_on_small_scale_tables(spark):
    d = oracle.data_dir("sf0.001")
    wo = pd.read_parquet(f"{d}/web_orders.parquet")
    sc = pd.read_parquet(f"{d}/stock_counts.parquet").sort_values(["last_updated", "inventory_id"])
    pc = pd.read_parquet(f"{d}/product_catalog.parquet")
    cur = sc.groupby("product_id").tail(1)
    cur = cur[cur.product_id.isin(pc.product_id)]
    stock = {int(r.product_id): 0 if pd.isna(r.stock_quantity) else int(r.stock_quantity) for r in cur.itertuples()}
    rows_ = [
        (r.order_id, r.customer_id,
         None if r.items is None else [(None if pd.isna(i["product_id"]) else int(i["product_id"]),
                                        None if pd.isna(i["qty"]) else int(i["qty"])) for i in r.items],
         r.order_date, r.status)
        for r in wo.itertuples()
    ]
    expect = brute_force_allocation(rows_, stock)
    got = {(r.order_id, r.line_no): (r.accepted, r.remaining) for r in orders.allocate_stock_job(spark, d).collect()}
    assert got == expect


def test_snapshot_versions_restore_and_vacuum(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/snap")
    v0 = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    v1 = spark.createDataFrame([(1, "a", 1.0), (2, "c", 2.0), (3, "d", 3.0)], "id int, v string, extra double")
    table.append(v0, 0, "2025-01-01 00:00:00", "WRITE")
    table.append(v1, 1, "2025-03-01 00:00:00", "MERGE")
    assert sorted(tuple(r) for r in table.as_of(0).collect()) == [(1, "a"), (2, "b")]
    assert table.as_of().count() == 3
    new = table.rollback(0, "2025-04-01 00:00:00")
    assert new == 2 and table.as_of().columns == ["id", "v"]
    hist = {r["snapshot_id"]: (r["operation"], r["row_count"]) for r in table.history().collect()}
    assert hist == {0: ("WRITE", 2), 1: ("MERGE", 3), 2: ("RESTORE", 2)}
    with pytest.raises(ValueError):
        table.append(v0, 1, "2025-05-01 00:00:00", "MERGE")
    removed = table.vacuum("2025-04-20 00:00:00", hours=168)
    assert removed == [0, 1] and table.versions() == [2]
    other = SnapshotTable(spark, f"{scratch}/snap")
    assert other.vacuum("2030-01-01 00:00:00") == []


def test_health_batches_resume_gives_same_silver(spark, scratch):
    d = oracle.data_dir("sf0.001")
    appts, pats, hosp = (read_table(spark, d, t) for t in ("appointments", "patients", "hospitals"))
    one = SnapshotTable(spark, f"{scratch}/one")
    health.apply_batches(one, appts, pats, hosp, [1, 2, 3, 4, 5, 6])
    two = SnapshotTable(spark, f"{scratch}/two")
    assert health.apply_batches(two, appts, pats, hosp, [1, 2, 3, 4, 5, 6], stop_after=3) == [0, 1, 2]
    resumed = SnapshotTable(spark, f"{scratch}/two")
    assert health.apply_batches(resumed, appts, pats, hosp, [1, 2, 3, 4, 5, 6]) == [3, 4, 5, 6]
    assert health.apply_batches(resumed, appts, pats, hosp, [1, 2, 3, 4, 5, 6]) == []
    a = sorted(tuple(r) for r in one.as_of().collect())
    b = sorted(tuple(r) for r in resumed.as_of().collect())
    assert a == b
    last = resumed.as_of(6)
    again = health.merge_batch(last, appts, pats, hosp, 6)
    assert sorted(tuple(r) for r in again.collect()) == b
    stepwise = resumed.as_of(0)
    for batch in range(1, 7):
        stepwise = health.merge_batch(stepwise, appts, pats, hosp, batch)
        assert sorted(map(tuple, stepwise.collect())) == sorted(map(tuple, resumed.as_of(batch).collect()))


def test_sales_upsert_is_idempotent_and_resumable(spark, scratch):
    d = oracle.data_dir("odd")
    sales = read_table(spark, d, "unit_sales")
    full = SalesUpsertStore(spark, f"{scratch}/full")
    assert full.current().count() == 0 and full.current().columns == sales.columns
    full.apply(sales)
    part = SalesUpsertStore(spark, f"{scratch}/part")
    first = part.apply(sales, stop_after=50)
    assert len(first) == 50
    part.apply(sales.filter(F.to_date("ingested_at").isin(first)))
    part.apply(sales)
    a = sorted(tuple(r) for r in full.current().collect())
    b = sorted(tuple(r) for r in part.current().collect())
    assert a == b and len(a) == sales.select("sale_id").distinct().count()
    with pytest.raises(ValueError):
        part.apply(sales.withColumn("quantity_sold", F.col("quantity_sold").cast("bigint")))
    compacted = SalesUpsertStore(spark, f"{scratch}/compacted")
    compacted.apply(sales, stop_after=200)
    assert compacted.compact() is not None
    compacted.apply(sales)
    assert sorted(tuple(r) for r in compacted.current().collect()) == a


def test_compact_and_cluster_keep_rows(spark, scratch):
    d = oracle.data_dir("sf0.001")
    sales = read_table(spark, d, "unit_sales")
    small = sales.repartition(16)
    out = compact(small, f"{scratch}/compact", rows_per_file=1000)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, sales.collect()))
    per_file = out.groupBy(F.input_file_name()).count().agg(F.max("count")).collect()[0][0]
    assert per_file <= 1000
    appts = read_table(spark, d, "appointments")
    clustered = cluster_by(appts, f"{scratch}/cluster", ["hospital_id"], files=4)
    assert sorted(map(tuple, clustered.collect())) == sorted(map(tuple, appts.collect()))
    ranges = clustered.groupBy(F.input_file_name()).agg(F.min("hospital_id").alias("lo"), F.max("hospital_id").alias("hi"))
    spans = sorted((r["lo"], r["hi"]) for r in ranges.collect())
    assert all(spans[i][1] <= spans[i + 1][0] for i in range(len(spans) - 1))


def test_number_of_clustered_files_follows_the_rows(spark, scratch):
    rows = spark.range(1000).selectExpr("id % 50 as k", "id")
    few, many = cluster_by(rows, f"{scratch}/few", ["k"]), cluster_by(rows, f"{scratch}/many", ["k"], rows_per_file=50)
    assert (len(few.inputFiles()), len(many.inputFiles())) == (8, 20)
    assert many.exceptAll(rows).isEmpty() and many.count() == 1000


def test_stream_rejects_a_file_that_lacks_a_column(spark, data_root, scratch):
    sales = spark.read.parquet(str(data_root / "sf0.001/unit_sales.parquet"))
    landing, args = f"{scratch}/short files", (f"{scratch}/short-store", f"{scratch}/short-checkpoint")
    sales.drop("region").coalesce(1).write.parquet(landing)
    with pytest.raises(Exception, match="lacks the columns region"):
        run_until_caught_up(spark, landing, *args)
    assert current_sales(spark, args[0]).isEmpty()


def test_stream_restart_loses_and_doubles_nothing(spark, scratch):
    d = oracle.data_dir("odd")
    sales = read_table(spark, d, "unit_sales")
    months = [r[0] for r in sales.select(F.date_format("ingested_at", "yyyy-MM").alias("m")).distinct().orderBy("m").collect()]
    landing, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    half = len(months) // 2
    for m in months[:half]:
        sales.filter(F.date_format("ingested_at", "yyyy-MM") == m).coalesce(1).write.parquet(f"{landing}/{m}")
    run_until_caught_up(spark, f"{landing}/*/*.parquet", store, ckpt, files_per_batch=3)
    assert compact_store(spark, store) is not None
    for m in months[half:]:
        sales.filter(F.date_format("ingested_at", "yyyy-MM") == m).coalesce(1).write.parquet(f"{landing}/{m}")
    run_until_caught_up(spark, f"{landing}/*/*.parquet", store, ckpt, files_per_batch=3)
    run_until_caught_up(spark, f"{landing}/*/*.parquet", store, ckpt, files_per_batch=3)
    got = current_sales(spark, store)
    oracle.compare(
        got,
        d,
        "SELECT sale_id, product_id, quantity_sold, sale_date, region, ingested_at FROM unit_sales "
        "QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, quantity_sold DESC NULLS LAST, "
        "product_id DESC NULLS LAST, sale_date DESC NULLS LAST, region DESC NULLS LAST) = 1",
    )
