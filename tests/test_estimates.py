"""Approximate and shape-free queries checked against exact answers and their stated bounds."""

import math

import oracle
from tessera.plans import inventory, orders


def test_approx_vendor_customers_within_five_percent(spark):
    d = oracle.data_dir("sf0.01")
    wo, cat = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("web_orders", "product_catalog"))
    exact = {r["supplier_id"]: r["customers"] for r in orders.vendor_distinct_customers(wo, cat).collect()}
    est = {r["supplier_id"]: r["customers_estimate"] for r in orders.approx_vendor_customers(wo, cat).collect()}
    assert set(exact) == set(est)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_heavy_products_cover_the_share_bounds(spark):
    d = oracle.data_dir("odd")
    sales = spark.read.parquet(f"{d}/unit_sales.parquet")
    valid = inventory.valid_sales(sales)
    per = {r["product_id"]: r["u"] for r in valid.groupBy("product_id").agg({"quantity_sold": "sum"}).withColumnRenamed(
        "sum(quantity_sold)", "u").collect()}
    total = sum(per.values())
    got = {r["product_id"]: r["est_units"] for r in inventory.approx_top_products(sales, 0.01).collect()}
    for p, u in per.items():
        if u >= 0.01 * total:
            assert p in got
        if u < 0.009 * total:
            assert p not in got
    for p, e in got.items():
        assert abs(e - per[p]) <= 0.001 * total
