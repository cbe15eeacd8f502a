"""File formats, stored tables and profiles."""

import datetime as dt
from tessera.sources.tables import register_table, save_table, table_profile


def test_register_table_points_the_name_at_the_newest_location(spark, scratch):
    first = save_table(spark.createDataFrame([(1,)], "x int"), f"{scratch}/t1", name="tessera_test_table")
    assert first.count() == 1
    save_table(spark.createDataFrame([(1,), (2,)], "x int"), f"{scratch}/t2")
    register_table(spark, "tessera_test_table", f"{scratch}/t2")
    assert spark.table("tessera_test_table").count() == 2


def test_table_profile_counts_rows_and_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, "b"), (None, None)], "a int, b string")
    got = {(r["column_name"], r["position"], r["data_type"], r["row_count"], r["null_count"])
           for r in table_profile({"t": df}).collect()}
    assert got == {("a", 1, "int", 3, 1), ("b", 2, "string", 3, 2)}
