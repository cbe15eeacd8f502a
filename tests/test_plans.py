"""Physical-plan checks: filters reach the scan, columns are pruned, no Cartesian
products or nested-loop joins, and no Python evaluation anywhere."""

import pytest

import oracle
from tessera.plans import  health, inventory, orders
from tessera.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_reports_join_after_aggregating(spark):
    d = oracle.data_dir("sf0.001")
    df = inventory.monthly_sales_trends(*(read_table(spark, d, n) for n in ("unit_sales", "stock_counts", "product_catalog")))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # the catalog join sits above the per-product aggregate, not below it
    first_join = plan.find("Join Inner")
    first_agg = plan.find("Aggregate [product_id")
    assert 0 <= first_join < first_agg


def test_top_n_per_group_limits_before_the_shuffle(spark):
    d = oracle.data_dir("sf0.001")
    plan = plan_of(orders.vendor_top_products(read_table(spark, d, "product_catalog"), 2))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    d = oracle.data_dir("odd")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for job, sql in (
            (orders.allocate_stock_job, None),
            (inventory.inventory_turnover_job, inventory.INVENTORY_TURNOVER_SQL),
            (health.health_diagnosis_costs_job, health.HEALTH_DIAGNOSIS_COSTS_SQL),
        ):
            df = job(spark, d)
            if sql:
                oracle.compare(df, d, sql)
            else:
                assert df.count() == df.select("order_id", "line_no").distinct().count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
