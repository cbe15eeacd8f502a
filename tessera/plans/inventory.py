"""Retail inventory and sales jobs over sale lines, stock counts and the product catalog.

Sales arrive as loads: a sale may be re-sent later with a corrected quantity,
and whole rows repeat. ``valid_sales`` resolves each sale to its latest load
and drops incomplete rows; every sales report starts from it. Reports
aggregate per product first and join the catalog afterwards, so a best-selling
product that holds a large share of all rows never skews a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import capitalize_word, month_start, safe_ratio, year_month_label
from tessera.operators.ranking import top_k
from tessera.operators.rows import latest_per_key
from tessera.sources.files import publish
from tessera.sources.storage import new_work_path
from tessera.sources.tables import read_table

SALE_COLUMNS = ["sale_id", "product_id", "quantity_sold", "sale_date", "region", "ingested_at"]


def latest_sale_versions(unit_sales: DataFrame) -> DataFrame:
    """One row per sale_id: the latest ``ingested_at``; a tie goes to the larger ``quantity_sold``.

    Loads that still tie are told apart by the remaining fields, a known value
    beating a null, so the choice never depends on file or task order.
    """
    order = ["ingested_at", "quantity_sold", "product_id", "sale_date", "region"]
    return latest_per_key(unit_sales.select(*SALE_COLUMNS), ["sale_id"], order)


def valid_sales(unit_sales: DataFrame) -> DataFrame:
    """Latest version of each sale, without rows lacking product, quantity or date.

    Zero and negative quantities (returns) stay. Region is trimmed and
    capitalised. Adds ``month``, the first day of the sale month.
    """
    latest = latest_sale_versions(unit_sales)
    complete = latest.filter(
        F.col("product_id").isNotNull() & F.col("quantity_sold").isNotNull() & F.col("sale_date").isNotNull()
    )
    return complete.withColumn("region", capitalize_word("region")).withColumn("month", month_start("sale_date"))


def current_stock(stock_counts: DataFrame) -> DataFrame:
    """Newest stock row per product (latest ``last_updated``, then larger ``inventory_id``)."""
    cols = ["inventory_id", "product_id", "stock_quantity", "last_updated"]
    return latest_per_key(stock_counts.select(*cols), ["product_id"], ["last_updated", "inventory_id"])


def monthly_sales_trends(unit_sales: DataFrame, stock_counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units by region, category and ``yyyy-MM`` for catalog products that have any stock record."""
    sales = valid_sales(unit_sales)
    per_product = sales.groupBy("product_id", "region", year_month_label("sale_date").alias("sale_month")).agg(
        F.sum("quantity_sold").alias("units")
    )
    # An inner join to distinct stocked ids (not a semi join, which the optimizer
    # would push below the aggregate) keeps both joins on one row per product.
    stocked = stock_counts.select("product_id").distinct()
    known = per_product.join(stocked, "product_id", "inner").join(
        catalog.select("product_id", "category"), "product_id", "inner"
    )
    return known.groupBy("region", "category", "sale_month").agg(F.sum("units").cast("bigint").alias("total_units"))


def low_stock(catalog: DataFrame, stock_counts: DataFrame, threshold: int = 20) -> DataFrame:
    """Catalog products whose current stock is known and strictly below ``threshold``."""
    stock = current_stock(stock_counts).filter(F.col("stock_quantity") < threshold)
    return catalog.select("product_id", "product_name", "category").join(
        stock.select("product_id", "stock_quantity", "last_updated"), "product_id", "inner"
    )


def inventory_turnover(unit_sales: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Monthly units per product divided by its current stock (0 when stock is missing or not positive)."""
    units = valid_sales(unit_sales).groupBy("product_id", "month").agg(
        F.sum("quantity_sold").cast("bigint").alias("units_sold")
    )
    stock = current_stock(stock_counts).select("product_id", "stock_quantity")
    joined = units.join(stock, "product_id", "left")
    return joined.withColumn("turnover", safe_ratio("units_sold", "stock_quantity", 0.0)).select(
        "product_id", "month", "units_sold", "stock_quantity", "turnover"
    )


def underperformers(turnover: DataFrame, units: int = 5, ratio: float = 0.5) -> DataFrame:
    """Product-months strictly below both the unit and the turnover limit."""
    return turnover.filter((F.col("units_sold") < units) & (F.col("turnover") < ratio))


def sales_month_restatement(unit_sales: DataFrame) -> DataFrame:
    """Units per sale month as known when the month closed and as known now, and the difference.

    A month closes when the next one begins. The state of a sale at a close is
    its latest version loaded before. So each version is what counts from the
    close after its load on, until the close after the next version's: both
    states come from one pass over the versions of each sale. Of the loads
    between two closes only the last counts, which is found first, with
    partial aggregates.
    """
    order = ["ingested_at", "quantity_sold", "product_id", "sale_date", "region"]
    known_from = month_start("ingested_at")  # the version counts at closes after its load, the first of which ends this month
    versions = latest_per_key(unit_sales.select(*SALE_COLUMNS).withColumn("_from", known_from), ["sale_id", "_from"], order)
    next_from = F.lead("_from").over(Window.partitionBy("sale_id").orderBy("_from"))
    complete = versions.withColumn("_next", next_from).where("product_id is not null and quantity_sold is not null and sale_date is not null")
    month = month_start("sale_date")
    at_close = (F.col("_from") <= month) & (F.col("_next").isNull() | (F.col("_next") > month))
    units = lambda known: F.coalesce(F.sum(F.when(known, F.col("quantity_sold"))), F.lit(0)).cast("bigint")
    counted = complete.where(at_close | F.col("_next").isNull()).groupBy(month.alias("sale_month"))
    return counted.agg(units(at_close).alias("units_at_close"), units(F.col("_next").isNull()).alias("units_now")).withColumn(
        "restated_units", F.col("units_now") - F.col("units_at_close")
    )


def stock_reconciliation(stock_counts: DataFrame, unit_sales: DataFrame) -> DataFrame:
    """Each stock count against what the count before it and the sales in between imply.

    A count covers the sales from the date of the previous count up to the day
    before its own. Sales are first summed per product and day. Then counts
    and daily sums of a product run through one window in time order, and the
    units sold between two counts are the difference of their running totals.
    """
    daily = valid_sales(unit_sales).groupBy("product_id", F.col("sale_date").alias("_day")).agg(F.sum("quantity_sold").alias("_units"))
    counts = stock_counts.select("product_id", F.to_date("last_updated").alias("_day"), "last_updated", "inventory_id", "stock_quantity")
    # A count stands before the sales of its own day, which belong to the next one.
    rows = counts.withColumn("_after", F.lit(0)).unionByName(daily.withColumn("_after", F.lit(1)), allowMissingColumns=True)
    in_time = Window.partitionBy("product_id").orderBy("_day", "_after", "last_updated", "inventory_id")
    so_far = F.coalesce(F.sum("_units").over(in_time.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    counted = rows.withColumn("_sold", so_far).where("_after = 0")
    by_count = Window.partitionBy("product_id").orderBy("last_updated", "inventory_id")
    before = lambda column: F.lag(column).over(by_count)
    pairs = counted.select(
        "inventory_id",
        "product_id",
        before("inventory_id").alias("previous_inventory_id"),
        (F.col("_sold") - before("_sold")).cast("bigint").alias("units_sold"),
        before("stock_quantity").cast("bigint").alias("_stock"),
        "stock_quantity",
    ).where("previous_inventory_id is not null")
    expected = F.col("_stock") - F.col("units_sold")
    return pairs.select(
        "inventory_id",
        "product_id",
        "previous_inventory_id",
        "units_sold",
        expected.alias("expected_stock"),
        "stock_quantity",
        (F.col("stock_quantity") - expected).alias("difference"),
    )


def latest_top_sellers(unit_sales: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best sellers by units in the latest month present in the sales."""
    sales = valid_sales(unit_sales)
    latest_month = sales.agg(F.max("month")).scalar()
    units = (
        sales.filter(F.col("month") == latest_month)
        .groupBy("product_id", "month")
        .agg(F.sum("quantity_sold").cast("bigint").alias("units_sold"))
    )
    ranked = top_k(units, [F.desc("units_sold"), F.asc("product_id")], n, rank_col="sales_rank")
    return ranked.select(F.col("sales_rank").cast("int"), "product_id", "month", "units_sold")


def incremental_best_sellers(stored: DataFrame, batch: DataFrame, catalog: DataFrame, n: int = 5) -> DataFrame:
    """Append a batch to the stored sales, then rank product names by total units (namesakes merge)."""
    sales = valid_sales(stored.unionByName(batch))
    per_product = sales.groupBy("product_id").agg(F.sum("quantity_sold").alias("units"))
    named = per_product.join(catalog.select("product_id", "product_name"), "product_id", "inner")
    per_name = named.groupBy("product_name").agg(F.sum("units").cast("bigint").alias("total_units"))
    ranked = top_k(per_name, [F.desc("total_units"), F.asc("product_name")], n, rank_col="sales_rank")
    return ranked.select(F.col("sales_rank").cast("int"), "product_name", "total_units")


def inventory_valuation(catalog: DataFrame, stock_counts: DataFrame, low: int = 5) -> DataFrame:
    """Price times current stock per product, with out-of-stock and low-stock flags."""
    stock = current_stock(stock_counts).select("product_id", "stock_quantity")
    joined = catalog.select("product_id", "product_name", "price").join(stock, "product_id", "inner")
    q = F.col("stock_quantity")
    return joined.select(
        "product_id",
        "product_name",
        "price",
        "stock_quantity",
        (F.col("price") * q).cast("decimal(21,2)").alias("stock_value"),
        F.coalesce(q == 0, F.lit(False)).alias("is_out_of_stock"),
        F.coalesce((q > 0) & (q < low), F.lit(False)).alias("is_low_stock"),
    )


def category_price_summary(catalog: DataFrame) -> DataFrame:
    """Per category: product count, mean price and the dearest product (ties to the smaller id)."""
    stats = catalog.groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
        F.max_by(
            F.when(F.col("price").isNotNull(), F.struct("product_id", "price")),
            F.when(F.col("price").isNotNull(), F.struct(F.col("price"), (-F.col("product_id")).alias("tb"))),
        ).alias("_best"),
    )
    return stats.select(
        "category",
        "product_count",
        "avg_price",
        F.col("_best.product_id").alias("dearest_product_id"),
        F.col("_best.price").alias("max_price"),
    )


def sales_region_share(unit_sales: DataFrame) -> DataFrame:
    """Units per region and each region's share of all units, in percent to one decimal."""
    from tessera.operators.summaries import share_of_total

    sales = valid_sales(unit_sales)
    out = share_of_total(sales, "region", "quantity_sold", "total_units", "share_pct", 1)
    return out.select("region", F.col("total_units").cast("bigint"), "share_pct")


def sales_chart_series(unit_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly units and revenue as long-form ``(x, series, value)`` rows."""
    from tessera.operators.summaries import chart_series

    sales = valid_sales(unit_sales)
    per_product = sales.groupBy("product_id", year_month_label("sale_date").alias("x")).agg(
        F.sum("quantity_sold").alias("units")
    )
    priced = per_product.join(catalog.select("product_id", "price"), "product_id", "left")
    monthly = priced.groupBy("x").agg(
        F.sum("units").alias("units"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("units") * F.col("price"))).alias("revenue"),
    )
    return chart_series(monthly.withColumn("revenue", F.coalesce("revenue", F.lit(0))), "x", ["units", "revenue"])


def catalog_price_update(catalog: DataFrame, category: str, factor: float, as_of: str) -> DataFrame:
    """Scale prices of one category, rounding half up to cents; stamp ``updated_at`` where the price changed."""
    from tessera.operators.changes import update_where

    new_price = F.round(F.col("price") * F.lit(factor).cast("decimal(10,4)"), 2).cast("decimal(10,2)")
    return update_where(
        catalog,
        F.col("category") == category,
        {"price": new_price},
        touch="updated_at",
        as_of=F.lit(as_of).cast("timestamp_ntz"),
    )


def approx_top_products(unit_sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all units.

    Units per product are summed with partial aggregation (one pass, a small
    map per task), so the hot product never gathers its rows in one task; the
    result is exact, which is within any error bound.
    """
    sales = valid_sales(unit_sales)
    per_product = sales.groupBy("product_id").agg(F.sum("quantity_sold").alias("est_units"))
    total = sales.agg(F.sum("quantity_sold")).scalar()
    return per_product.filter(F.col("est_units") >= F.lit(min_share) * total).select(
        "product_id", F.col("est_units").cast("bigint")
    )


# ---------------------------------------------------------------- jobs


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def monthly_sales_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units by region, category and month, stored as Parquet and as headered CSV for dashboards."""
    sales, stock, catalog = _tables(spark, tables_dir, "unit_sales", "stock_counts", "product_catalog")
    result = monthly_sales_trends(sales, stock, catalog)
    out = new_work_path(spark, "monthly_sales_trends")
    return publish(result, [("parquet", f"{out}/parquet"), ("csv", f"{out}/csv")])


def low_stock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose current stock is below 20."""
    catalog, stock = _tables(spark, tables_dir, "product_catalog", "stock_counts")
    return low_stock(catalog, stock, threshold=20)


def inventory_turnover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly units per product over current stock."""
    sales, stock = _tables(spark, tables_dir, "unit_sales", "stock_counts")
    return inventory_turnover(sales, stock)


def underperformers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-months under 5 units and under 0.5 turnover."""
    sales, stock = _tables(spark, tables_dir, "unit_sales", "stock_counts")
    return underperformers(inventory_turnover(sales, stock), units=5, ratio=0.5)


def sales_month_restatement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late and corrected sales changed each month's units."""
    return sales_month_restatement(read_table(spark, tables_dir, "unit_sales"))


def stock_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goods received or missing at each stock count."""
    return stock_reconciliation(read_table(spark, tables_dir, "stock_counts"), read_table(spark, tables_dir, "unit_sales"))


def latest_top_sellers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five products of the latest sales month."""
    (sales,) = _tables(spark, tables_dir, "unit_sales")
    return latest_top_sellers(sales, n=5)


def incremental_best_sellers_job(spark: SparkSession, tables_dir: str, cutoff: str = "2024-10-01 00:00:00") -> DataFrame:
    """Store sales ingested before ``cutoff``, append the rest as a new batch, rank product names.

    The stored table is written first and the batch appended to it, as a
    daily load would; the ranking is written as Parquet and read back.
    """
    sales, catalog = _tables(spark, tables_dir, "unit_sales", "product_catalog")
    out = new_work_path(spark, "incremental_best_sellers")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    sales.filter(F.col("ingested_at") < cut).write.parquet(f"{out}/sales")
    sales.filter(F.col("ingested_at") >= cut).write.mode("append").parquet(f"{out}/sales")
    stored = spark.read.parquet(f"{out}/sales")
    empty = stored.limit(0)
    ranking = incremental_best_sellers(stored, empty, catalog, n=5)
    ranking.write.parquet(f"{out}/ranking")
    return spark.read.parquet(f"{out}/ranking")


def inventory_valuation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock value per product with stock flags (low below 5)."""
    catalog, stock = _tables(spark, tables_dir, "product_catalog", "stock_counts")
    return inventory_valuation(catalog, stock, low=5)


def category_price_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price, count and dearest product per category."""
    (catalog,) = _tables(spark, tables_dir, "product_catalog")
    return category_price_summary(catalog)


def sales_region_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and share of units per region."""
    (sales,) = _tables(spark, tables_dir, "unit_sales")
    return sales_region_share(sales)


def sales_chart_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly units and revenue in long form."""
    sales, catalog = _tables(spark, tables_dir, "unit_sales", "product_catalog")
    return sales_chart_series(sales, catalog)


def catalog_price_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raise Electronics prices by 10 % as of 2025-01-01."""
    (catalog,) = _tables(spark, tables_dir, "product_catalog")
    return catalog_price_update(catalog, "Electronics", 1.10, "2025-01-01 00:00:00")


def approx_top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with at least 1 % of all units sold."""
    (sales,) = _tables(spark, tables_dir, "unit_sales")
    return approx_top_products(sales, 0.01)


# ------------------------------------------------- reference SQL (DuckDB)

VALID_SALES_CTE = """
latest_sales AS (
  SELECT * FROM unit_sales
  QUALIFY row_number() OVER (
    PARTITION BY sale_id
    ORDER BY ingested_at DESC, quantity_sold DESC NULLS LAST, product_id DESC NULLS LAST,
             sale_date DESC NULLS LAST, region DESC NULLS LAST) = 1
),
valid_sales AS (
  SELECT sale_id, product_id, quantity_sold, sale_date,
         upper(substr(trim(region), 1, 1)) || lower(substr(trim(region), 2)) AS region,
         ingested_at, CAST(date_trunc('month', sale_date) AS DATE) AS month
  FROM latest_sales
  WHERE product_id IS NOT NULL AND quantity_sold IS NOT NULL AND sale_date IS NOT NULL
)"""

CURRENT_STOCK_CTE = """
current_stock AS (
  SELECT * FROM stock_counts
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY last_updated DESC, inventory_id DESC) = 1
)"""

MONTHLY_SALES_TRENDS_SQL = f"""
WITH {VALID_SALES_CTE}
SELECT s.region, p.category, strftime(s.sale_date, '%Y-%m') AS sale_month,
       CAST(sum(s.quantity_sold) AS BIGINT) AS total_units
FROM valid_sales s JOIN product_catalog p ON s.product_id = p.product_id
WHERE s.product_id IN (SELECT product_id FROM stock_counts)
GROUP BY ALL
"""

LOW_STOCK_SQL = f"""
WITH {CURRENT_STOCK_CTE}
SELECT p.product_id, p.product_name, p.category, c.stock_quantity, c.last_updated
FROM product_catalog p JOIN current_stock c ON p.product_id = c.product_id
WHERE c.stock_quantity < 20
"""

INVENTORY_TURNOVER_SQL = f"""
WITH {VALID_SALES_CTE}, {CURRENT_STOCK_CTE},
units AS (SELECT product_id, month, CAST(sum(quantity_sold) AS BIGINT) AS units_sold FROM valid_sales GROUP BY ALL)
SELECT u.product_id, u.month, u.units_sold, c.stock_quantity,
       CASE WHEN c.stock_quantity > 0 THEN u.units_sold / c.stock_quantity ELSE 0.0 END AS turnover
FROM units u LEFT JOIN current_stock c ON u.product_id = c.product_id
"""

UNDERPERFORMERS_SQL = f"""
SELECT * FROM ({INVENTORY_TURNOVER_SQL}) WHERE units_sold < 5 AND turnover < 0.5
"""

LATEST_TOP_SELLERS_SQL = f"""
WITH {VALID_SALES_CTE},
units AS (
  SELECT product_id, month, CAST(sum(quantity_sold) AS BIGINT) AS units_sold FROM valid_sales
  WHERE month = (SELECT max(month) FROM valid_sales) GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY units_sold DESC, product_id) AS INT) AS sales_rank, product_id, month, units_sold
FROM units ORDER BY units_sold DESC, product_id LIMIT 5
"""

INCREMENTAL_BEST_SELLERS_SQL = f"""
WITH {VALID_SALES_CTE},
per_name AS (
  SELECT p.product_name, CAST(sum(s.quantity_sold) AS BIGINT) AS total_units
  FROM valid_sales s JOIN product_catalog p ON s.product_id = p.product_id GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY total_units DESC, product_name) AS INT) AS sales_rank, product_name, total_units
FROM per_name ORDER BY total_units DESC, product_name LIMIT 5
"""

INVENTORY_VALUATION_SQL = f"""
WITH {CURRENT_STOCK_CTE}
SELECT p.product_id, p.product_name, p.price, c.stock_quantity,
       CAST(p.price * c.stock_quantity AS DECIMAL(21,2)) AS stock_value,
       coalesce(c.stock_quantity = 0, false) AS is_out_of_stock,
       coalesce(c.stock_quantity > 0 AND c.stock_quantity < 5, false) AS is_low_stock
FROM product_catalog p JOIN current_stock c ON p.product_id = c.product_id
"""

CATEGORY_PRICE_SUMMARY_SQL = """
SELECT category, count(*) AS product_count, avg(CAST(price AS DOUBLE)) AS avg_price,
       arg_max(product_id, (price, -product_id)) FILTER (WHERE price IS NOT NULL) AS dearest_product_id,
       max(price) AS max_price
FROM product_catalog GROUP BY category
"""

SALES_REGION_SHARE_SQL = f"""
WITH {VALID_SALES_CTE},
g AS (SELECT region, CAST(sum(quantity_sold) AS BIGINT) AS total_units FROM valid_sales GROUP BY region)
SELECT region, total_units,
       CAST(round(CAST(total_units AS DECIMAL(38,10)) * 100 / (SELECT sum(total_units) FROM g), 1) AS DOUBLE) AS share_pct
FROM g
"""

SALES_CHART_SERIES_SQL = f"""
WITH {VALID_SALES_CTE},
m AS (
  SELECT strftime(s.sale_date, '%Y-%m') AS x, sum(s.quantity_sold) AS units,
         coalesce(sum(s.quantity_sold * p.price) FILTER (WHERE p.price IS NOT NULL), 0) AS revenue
  FROM valid_sales s LEFT JOIN product_catalog p ON s.product_id = p.product_id GROUP BY 1
)
SELECT x, 'units' AS series, CAST(units AS DOUBLE) AS value FROM m
UNION ALL SELECT x, 'revenue', CAST(revenue AS DOUBLE) FROM m
"""

CATALOG_PRICE_UPDATE_SQL = """
WITH u AS (
  SELECT *, CASE WHEN category = 'Electronics' THEN CAST(round(price * 1.10, 2) AS DECIMAL(10,2)) ELSE price END AS new_price
  FROM product_catalog
)
SELECT product_id, product_name, category, new_price AS price, supplier_id, created_at,
       CASE WHEN category = 'Electronics' AND new_price IS DISTINCT FROM price
            THEN TIMESTAMP '2025-01-01 00:00:00' END AS updated_at
FROM u
"""

SALES_MONTH_RESTATEMENT_SQL = """
WITH closes AS (
  SELECT DISTINCT CAST(date_trunc('month', sale_date) AS DATE) AS month FROM unit_sales WHERE sale_date IS NOT NULL
),
states AS (
  SELECT c.month, u.*, false AS now FROM closes c JOIN unit_sales u ON u.ingested_at < c.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (
    PARTITION BY c.month, u.sale_id
    ORDER BY u.ingested_at DESC, u.quantity_sold DESC NULLS LAST, u.product_id DESC NULLS LAST, u.sale_date DESC NULLS LAST) = 1
  UNION ALL
  SELECT CAST(date_trunc('month', sale_date) AS DATE), *, true FROM unit_sales
  QUALIFY row_number() OVER (
    PARTITION BY sale_id
    ORDER BY ingested_at DESC, quantity_sold DESC NULLS LAST, product_id DESC NULLS LAST, sale_date DESC NULLS LAST) = 1
),
units AS (
  SELECT month AS sale_month, CAST(coalesce(sum(quantity_sold) FILTER (WHERE NOT now), 0) AS BIGINT) AS units_at_close,
         CAST(coalesce(sum(quantity_sold) FILTER (WHERE now), 0) AS BIGINT) AS units_now
  FROM states
  WHERE product_id IS NOT NULL AND quantity_sold IS NOT NULL AND date_trunc('month', sale_date) = month
  GROUP BY month
)
SELECT *, units_now - units_at_close AS restated_units FROM units
"""

STOCK_RECONCILIATION_SQL = f"""
WITH {VALID_SALES_CTE},
c AS (
  SELECT *, lag(inventory_id) OVER w AS previous, lag(last_updated) OVER w AS since, lag(stock_quantity) OVER w AS stock
  FROM stock_counts WINDOW w AS (PARTITION BY product_id ORDER BY last_updated, inventory_id)
),
s AS (
  SELECT c.inventory_id, CAST(coalesce(sum(v.quantity_sold), 0) AS BIGINT) AS sold
  FROM c LEFT JOIN valid_sales v ON v.product_id = c.product_id
   AND v.sale_date >= CAST(c.since AS DATE) AND v.sale_date < CAST(c.last_updated AS DATE)
  GROUP BY 1
)
SELECT c.inventory_id, c.product_id, c.previous AS previous_inventory_id, s.sold AS units_sold, c.stock - s.sold AS expected_stock,
       c.stock_quantity, c.stock_quantity - (c.stock - s.sold) AS difference
FROM c JOIN s USING (inventory_id) WHERE c.previous IS NOT NULL
"""
