"""Retail orders on a bronze / silver / gold layout.

Bronze stores the raw order, customer and product files unchanged; silver
turns completed orders into priced order lines with customer and product;
gold aggregates silver into city revenue and a product ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import equals_ignore_case
from tessera.operators.nested import unwind
from tessera.operators.ranking import top_ranked
from tessera.operators.skew import salted_join
from tessera.sources.storage import new_work_path
from tessera.sources.tables import read_table, register_table

BRONZE_NAMES = {"bronze_orders": "web_orders", "bronze_customers": "shoppers", "bronze_products": "product_catalog"}


def bronze_load(spark: SparkSession, inputs: dict[str, DataFrame], root: str) -> DataFrame:
    """Store each input unchanged as a named bronze table and profile the stored copies.

    Every run writes fresh folders under ``root`` and points the table names
    at them, so a rerun replaces the tables' contents and never appends.
    Returns one row per table with its row and column counts.
    """
    profiles = []
    for name, df in inputs.items():
        path = f"{root}/{name}"
        df.write.parquet(path)
        register_table(spark, name, path)
        stored = spark.read.parquet(path)
        profiles.append(
            stored.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(stored.columns)).alias("column_count")
            )
        )
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


def retail_silver(orders: DataFrame, shoppers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Priced lines of completed orders that have a customer; unknown products keep null product columns."""
    completed = orders.filter(equals_ignore_case("status", "completed") & F.col("customer_id").isNotNull())
    lines = unwind(completed.select("order_id", "customer_id", "order_date", "items"), "items", pos_col="line_no")
    with_cust = lines.join(shoppers.select("customer_id", "city"), "customer_id", "inner")
    cat = catalog.select("product_id", "product_name", "category", "price")
    full = salted_join(with_cust, cat, "product_id", "left")
    return full.select(
        "order_id",
        "line_no",
        "customer_id",
        "city",
        "order_date",
        "product_id",
        "product_name",
        "category",
        F.col("qty").alias("quantity"),
        "price",
        (F.col("qty") * F.col("price")).alias("amount"),
    )


def gold_city_revenue(silver: DataFrame) -> DataFrame:
    """Revenue (0 when no amount is known) and distinct orders per customer city."""
    return silver.groupBy("city").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(31,2)").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def gold_product_rank(silver: DataFrame, k: int = 10) -> DataFrame:
    """Units and revenue per known product, ranked by units (ties share a rank); ranks up to ``k``."""
    per = silver.filter(F.col("product_name").isNotNull()).groupBy("product_id", "product_name").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.sum("amount").cast("decimal(31,2)").alias("revenue")
    )
    ranked = top_ranked(per, "units", k, "units_rank")
    return ranked.select("product_id", "product_name", "units", "revenue", F.col("units_rank").cast("int"))


# ---------------------------------------------------------------- jobs


def _silver(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    orders, shoppers, catalog = (read_table(spark, tables_dir, t) for t in ("web_orders", "shoppers", "product_catalog"))
    retail_silver(orders, shoppers, catalog).write.parquet(f"{out}/silver")
    return spark.read.parquet(f"{out}/silver")


def retail_bronze_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze tables for orders, customers and products, with their profiles."""
    inputs = {name: read_table(spark, tables_dir, src) for name, src in BRONZE_NAMES.items()}
    return bronze_load(spark, inputs, new_work_path(spark, "retail_bronze_load"))


def retail_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver order lines, stored and read back."""
    return _silver(spark, tables_dir, new_work_path(spark, "retail_silver"))


def retail_gold_city_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table of revenue per city."""
    out = new_work_path(spark, "retail_gold_city_revenue")
    gold_city_revenue(_silver(spark, tables_dir, out)).write.parquet(f"{out}/gold")
    return spark.read.parquet(f"{out}/gold")


def retail_gold_product_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table of the top ten unit ranks."""
    out = new_work_path(spark, "retail_gold_product_rank")
    gold_product_rank(_silver(spark, tables_dir, out), 10).write.parquet(f"{out}/gold")
    return spark.read.parquet(f"{out}/gold")


# ------------------------------------------------- reference SQL (DuckDB)

RETAIL_BRONZE_LOAD_SQL = """
SELECT 'bronze_orders' AS table_name, count(*) AS row_count, 5 AS column_count FROM web_orders
UNION ALL SELECT 'bronze_customers', count(*), 5 FROM shoppers
UNION ALL SELECT 'bronze_products', count(*), 6 FROM product_catalog
"""

RETAIL_SILVER_SQL = """
WITH o AS (
  SELECT * FROM web_orders WHERE lower(trim(status)) = 'completed' AND customer_id IS NOT NULL
),
l AS (
  SELECT o.order_id, o.customer_id, o.order_date, u.pos AS line_no, u.item.product_id AS product_id, u.item.qty AS qty
  FROM o, LATERAL (SELECT unnest(o.items) AS item, generate_subscripts(o.items, 1) AS pos) u
)
SELECT l.order_id, CAST(l.line_no AS INT) AS line_no, l.customer_id, s.city, l.order_date, l.product_id,
       p.product_name, p.category, l.qty AS quantity, p.price, CAST(l.qty * p.price AS DECIMAL(21,2)) AS amount
FROM l JOIN shoppers s ON l.customer_id = s.customer_id LEFT JOIN product_catalog p ON l.product_id = p.product_id
"""

RETAIL_GOLD_CITY_REVENUE_SQL = f"""
SELECT city, CAST(coalesce(sum(amount), 0) AS DECIMAL(31,2)) AS revenue, count(DISTINCT order_id) AS orders
FROM ({RETAIL_SILVER_SQL}) GROUP BY city
"""

RETAIL_GOLD_PRODUCT_RANK_SQL = f"""
WITH p AS (
  SELECT product_id, product_name, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(amount) AS DECIMAL(31,2)) AS revenue
  FROM ({RETAIL_SILVER_SQL}) WHERE product_name IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, CAST(rank() OVER (ORDER BY units DESC NULLS LAST) AS INT) AS units_rank FROM p)
SELECT * FROM r WHERE units_rank <= 10
"""
