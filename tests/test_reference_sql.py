"""Each query against reference SQL run by DuckDB over the same Parquet tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows,
repeated keys).
"""

import importlib

import pytest

import oracle


NO_BROADCAST = [
    ("orders", "customer_order_summary"),
    ("orders", "order_bills"),
    ("orders", "revenue_by_city"),
    ("retail_medallion", "retail_silver"),
    ("inventory", "monthly_sales_trends"),
    ("health", "health_incremental_upsert"),
]


@pytest.mark.parametrize("module,query", NO_BROADCAST)
def test_large_scale_join_path_matches(spark, module, query):
    """With broadcasting off (as for large dimensions), salted and shuffled joins give the same rows."""
    mod = importlib.import_module(f"tessera.plans.{module}")
    tables_dir = oracle.data_dir("odd")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(mod, f"{query}_job")(spark, tables_dir)
        oracle.compare(df, tables_dir, getattr(mod, f"{query.upper()}_SQL"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
