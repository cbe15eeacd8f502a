"""Web-order analytics over order documents with nested lines.

Each order holds an ``items`` array of ``(product_id, qty)`` lines; prices come
from the product catalog. Reports that need only per-product figures sum the
lines per product first and join the catalog afterwards: the join then sees
one row per product, so a best-selling product never skews it. Reports that
need every line priced use a salted join, which spreads a best seller's lines
over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import equals_ignore_case, pearson, year_month_label
from tessera.operators.buckets import StoredBuckets
from tessera.operators.changes import assign_ids, merge_upsert
from tessera.operators.nested import lookup_nest, unwind
from tessera.operators.ranking import top_k, top_n_per_group
from tessera.operators.rows import best_per_group, latest_per_key
from tessera.operators.skew import salted_join
from tessera.operators.summaries import histogram
from tessera.plans.inventory import current_stock
from tessera.sources.storage import ensure_checkpoint_dir, new_work_path
from tessera.sources.tables import read_table

MONEY = "decimal(30,2)"


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per element of ``items`` with its 1-based ``line_no``; null or empty arrays give none."""
    base = orders.select("order_id", "customer_id", "order_date", "status", "items")
    return unwind(base, "items", pos_col="line_no")


def priced_lines(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines with catalog price, category and supplier; ``known`` marks catalog products.

    ``line_amount = qty * price`` is null when either is null or the product is unknown.
    """
    cat = catalog.select("product_id", "price", "category", "supplier_id", "product_name", F.lit(True).alias("known"))
    lines = salted_join(order_lines(orders), cat, "product_id", "left")
    return lines.withColumn("known", F.coalesce("known", F.lit(False))).withColumn(
        "line_amount", F.col("qty") * F.col("price")
    )


def _per_product(lines: DataFrame, keys: list) -> DataFrame:
    """Sum quantities and count lines per product and ``keys`` (before any catalog join)."""
    return lines.groupBy("product_id", *keys).agg(
        F.sum("qty").alias("_units"), F.count(F.lit(1)).alias("_lines"), F.count("qty").alias("_qty_lines")
    )


def _with_price(per_product: DataFrame, catalog: DataFrame, cols: list) -> DataFrame:
    """Inner join per-product figures to the catalog; revenue = price x summed quantity (exact in decimals)."""
    joined = per_product.join(catalog.select("product_id", "price", *cols), "product_id", "inner")
    return joined.withColumn("_revenue", F.col("price") * F.col("_units"))


def order_totals(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per order: line count, priced lines, units and total (zeros for orders without lines)."""
    lines = priced_lines(orders, catalog)
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count("line_amount").alias("priced_lines"),
        F.sum("qty").alias("total_units"),
        F.sum("line_amount").alias("order_total"),
    )
    out = orders.select("order_id", "customer_id", "order_date").join(per_order, "order_id", "left")
    return out.select(
        "order_id",
        "customer_id",
        "order_date",
        F.coalesce("line_count", F.lit(0)).cast("int").alias("line_count"),
        F.coalesce("priced_lines", F.lit(0)).cast("int").alias("priced_lines"),
        F.coalesce("total_units", F.lit(0)).cast("bigint").alias("total_units"),
        F.coalesce("order_total", F.lit(0)).cast(MONEY).alias("order_total"),
    )


def order_bills(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Itemized figures per order (every order, any status)."""
    return order_totals(orders, catalog).drop("order_date")


def customer_order_summary(shoppers: DataFrame, orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every shopper with order count (0 if none), total spend, largest order and latest order date."""
    totals = order_totals(orders, catalog).filter(F.col("customer_id").isNotNull())
    per_cust = totals.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_total").alias("total_spend"),
        F.max("order_total").alias("largest_order"),
        F.max("order_date").alias("latest_order_date"),
    )
    out = shoppers.select("customer_id", "name").join(per_cust, "customer_id", "left")
    return out.select(
        "customer_id",
        "name",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.col("total_spend").cast(MONEY).alias("total_spend"),
        F.col("largest_order").cast(MONEY).alias("largest_order"),
        "latest_order_date",
    )


def revenue_by_category(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue and units per catalog category (lines of known products only)."""
    per = _with_price(_per_product(order_lines(orders), []), catalog, ["category"])
    return per.groupBy("category").agg(
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
    )


def revenue_by_city(orders: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Revenue per shopper city and the number of orders contributing a catalog line."""
    lines = order_lines(orders).filter(F.col("customer_id").isNotNull())
    per = _with_price(_per_product(lines, ["order_id", "customer_id"]), catalog, [])
    per_order = per.groupBy("order_id", "customer_id").agg(F.sum("_revenue").alias("_rev"))
    with_city = per_order.join(shoppers.select("customer_id", "city"), "customer_id", "inner")
    return with_city.groupBy("city").agg(
        F.coalesce(F.sum("_rev"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("order_count"),
    )


def revenue_by_month(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue and units per ``yyyy-MM`` of the order date (catalog lines only)."""
    lines = order_lines(orders).withColumn("order_month", year_month_label("order_date"))
    per = _with_price(_per_product(lines, ["order_month"]), catalog, [])
    return per.groupBy("order_month").agg(
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
    )


def customer_spend(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum of priced line amounts per non-null customer_id (customers with catalog lines)."""
    lines = order_lines(orders).filter(F.col("customer_id").isNotNull())
    per = _with_price(_per_product(lines, ["customer_id"]), catalog, [])
    return per.groupBy("customer_id").agg(F.sum("_revenue").alias("spend"))


def high_value_customers(orders: DataFrame, catalog: DataFrame, shoppers: DataFrame, spend: float = 50000) -> DataFrame:
    """Shoppers whose total priced line revenue is strictly above ``spend`` (grouped by id, namesakes apart)."""
    per = customer_spend(orders, catalog).filter(F.col("spend") > spend)
    return per.join(shoppers.select("customer_id", "name"), "customer_id", "inner").select(
        "customer_id", "name", F.col("spend").cast(MONEY).alias("total_spend")
    )


def top_customers_by_spend(orders: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest spend (known to shoppers or not), ties to the smaller id."""
    per = customer_spend(orders, catalog)
    ranked = top_k(per, [F.desc("spend"), F.asc("customer_id")], k, "spend_rank")
    return ranked.select(F.col("spend_rank").cast("int"), "customer_id", F.col("spend").cast(MONEY).alias("spend"))


def most_ordered_products(orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the most units across all lines, unknown products included."""
    units = order_lines(orders).groupBy("product_id").agg(F.sum("qty").cast("bigint").alias("units"))
    ranked = top_k(units, [F.desc("units"), F.asc("product_id")], k, "units_rank")
    return ranked.select(F.col("units_rank").cast("int"), "product_id", "units")


def vendor_revenue(orders: DataFrame, catalog: DataFrame, minimum: float = 500) -> DataFrame:
    """Revenue and line count per supplier, with whether revenue clears ``minimum``."""
    per = _with_price(_per_product(order_lines(orders), []), catalog, ["supplier_id"])
    g = per.groupBy("supplier_id").agg(
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.sum("_lines").cast("bigint").alias("line_count"),
    )
    return g.withColumn("above_minimum", F.col("revenue") > minimum)


def top_spender_by_city(orders: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per shopper city the customer with the highest spend; ties go to the smaller customer_id, namesakes stay apart."""
    spent = customer_spend(orders, catalog).where("spend is not null").join(shoppers.select("customer_id", "name", "city"), "customer_id")
    best = best_per_group(spent, ["city"], "spend", "customer_id", ["customer_id", "name", "spend"], prefix="")
    return best.select("city", "customer_id", "name", F.col("spend").cast(MONEY).alias("total_spend"))


def best_vendor_by_city(orders: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per shopper city the supplier with the highest revenue from its customers; ties go to the smaller supplier_id.

    Units are summed per product and city before prices are looked up, so a
    best seller reaches the catalog join as one row per city.
    """
    lines = order_lines(orders).where("customer_id is not null and qty is not null")
    units = _per_product(lines, ["customer_id"]).join(shoppers.select("customer_id", "city"), "customer_id")
    units = units.groupBy("product_id", "city").agg(F.sum("_units").alias("_units"))
    earned = _with_price(units, catalog, ["supplier_id"]).groupBy("city", "supplier_id").agg(F.sum("_revenue").alias("revenue"))
    best = best_per_group(earned.where("revenue is not null"), ["city"], "revenue", "supplier_id", ["supplier_id", "revenue"], prefix="")
    return best.select("city", "supplier_id", F.col("revenue").cast("decimal(31,2)"))


def high_value_order_lines(lines: DataFrame, parts: DataFrame, limit: float = 40_000) -> DataFrame:
    """Order lines whose quantity times list price is above ``limit``, with their product; null or NaN never is."""
    priced = lines.select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity").where("l_quantity is not null and not isnan(l_quantity)")
    known = parts.where("p_retailprice is not null and not isnan(p_retailprice)").select(F.col("p_partkey").alias("l_partkey"), "p_name", "p_retailprice")
    joined = salted_join(priced, known, "l_partkey")
    total = F.col("l_quantity").cast("double") * F.col("p_retailprice").cast("double")
    return joined.select(
        "l_orderkey", F.col("l_linenumber").cast("int"), "l_partkey", "p_name", F.col("l_quantity").cast("double"), total.alias("total_price")
    ).where(F.col("total_price") > limit)


def number_new_orders(orders: DataFrame, cutoff: str, start: int = 101) -> DataFrame:
    """Consecutive ids for orders from ``cutoff`` on, after the largest id before it (or from ``start``).

    Numbers follow arrival: order_date, then the id the order came with,
    which stays as source_order_id. Items and status stay as they are.
    """
    new = F.col("order_date") >= F.lit(cutoff).cast("timestamp_ntz")
    arrived = orders.where(new).withColumnRenamed("order_id", "source_order_id")
    return assign_ids(orders.where(~new), arrived, "order_id", ["order_date", "source_order_id"], start)


def load_orders(stored: StoredBuckets, loads: DataFrame) -> list[int]:
    """Upsert loads of orders on order_id, pending ones left out; returns the buckets rewritten.

    ``loads`` has a column ``load`` that numbers them. A later load replaces
    the stored order whole, so of several waiting loads only an order's last
    row is written, and the table is rewritten once for all of them. Loading
    the latest orders again changes nothing, and no stored order is ever deleted.
    """
    rows = loads.where(~F.coalesce(equals_ignore_case("status", "pending"), F.lit(False)))
    return stored.change(latest_per_key(rows, ["order_id"], ["load"]).drop("load"), lambda old, new: merge_upsert(old, new, ["order_id"]))


ORDER_TABLE = (
    "order_id bigint, customer_id bigint, items array<struct<product_id:bigint,qty:int>>, "
    "order_date timestamp_ntz, status string, total_amount decimal(31,2)"
)


def vendor_daily_revenue(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue per supplier and calendar day of the order."""
    lines = order_lines(orders).withColumn("order_day", F.to_date("order_date"))
    per = _with_price(_per_product(lines, ["order_day"]), catalog, ["supplier_id"])
    return per.groupBy("supplier_id", "order_day").agg(F.coalesce(F.sum("_revenue"), F.lit(0)).cast(MONEY).alias("revenue"))


def vendor_top_products(catalog: DataFrame, n: int = 2) -> DataFrame:
    """Each supplier's ``n`` dearest priced products (ties to the smaller id) and its mean price.

    The per-supplier limit is applied before the shuffle, so a supplier with a
    huge catalog ships only ``n`` rows per task.
    """
    priced = catalog.filter(F.col("price").isNotNull())
    best = top_n_per_group(priced, ["supplier_id"], [F.desc("price"), F.asc("product_id")], n, "price_rank")
    means = priced.groupBy("supplier_id").agg(F.avg(F.col("price").cast("double")).alias("avg_price"))
    return best.join(means, "supplier_id", "inner").select(
        "supplier_id", F.col("price_rank").cast("int"), "product_id", "product_name", "price", "avg_price"
    )


def customer_product_lists(orders: DataFrame) -> DataFrame:
    """Per customer with lines: sorted product ids of every line (repeats kept), count and distinct count."""
    lines = order_lines(orders).filter(F.col("customer_id").isNotNull())
    g = lines.groupBy("customer_id").agg(F.array_sort(F.collect_list("product_id")).alias("product_ids"))
    return g.select(
        "customer_id",
        "product_ids",
        F.size("product_ids").alias("line_count"),
        F.size(F.array_distinct("product_ids")).alias("distinct_products"),
    )


def pending_orders_by_city(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Pending orders (status compared trimmed, any case) per shopper city."""
    pending = orders.filter(equals_ignore_case("status", "pending")).select("customer_id")
    per_cust = pending.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_cust.join(shoppers.select("customer_id", "city"), "customer_id", "inner").groupBy("city").agg(
        F.sum("_n").cast("bigint").alias("pending_orders")
    )


def _vendor_customer_pairs(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    lines = order_lines(orders).filter(F.col("customer_id").isNotNull())
    pairs = lines.select("product_id", "customer_id").distinct()
    return pairs.join(catalog.select("product_id", "supplier_id"), "product_id", "inner")


def vendor_distinct_customers(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Exact number of distinct customers per supplier."""
    pairs = _vendor_customer_pairs(orders, catalog).select("supplier_id", "customer_id").distinct()
    return pairs.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("customers"))


def approx_vendor_customers(orders: DataFrame, catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per supplier estimated with HyperLogLog++ (about ``rsd`` relative error)."""
    pairs = _vendor_customer_pairs(orders, catalog)
    return pairs.groupBy("supplier_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")
    )


def shoppers_with_orders(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each shopper with the array of their orders sorted by order_id; empty when none."""
    summary = orders.select(
        "customer_id",
        "order_id",
        "order_date",
        "status",
        F.coalesce(F.array_size("items"), F.lit(0)).cast("int").alias("line_count"),
    )
    nested = lookup_nest(
        shoppers.select("customer_id", "name"),
        summary,
        "customer_id",
        "customer_id",
        "orders",
        fields=["order_id", "order_date", "status", "line_count"],
        sort_by=["order_id"],
    )
    return nested.select("customer_id", "name", "orders")


def order_value_histogram(orders: DataFrame, catalog: DataFrame, bins: int = 5) -> DataFrame:
    """Equal-width histogram of totals of orders with at least one priced line."""
    lines = priced_lines(orders, catalog).filter(F.col("line_amount").isNotNull())
    totals = lines.groupBy("order_id").agg(F.sum("line_amount").alias("total"))
    h = histogram(totals, "total", bins, "orders")
    return h.select(F.col("bin").cast("int"), "lower", "upper", "orders")


def price_quantity_correlation(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Number of priced lines with a quantity and the Pearson correlation of price and quantity."""
    lines = priced_lines(orders, catalog).filter(F.col("qty").isNotNull() & F.col("price").isNotNull())
    return lines.agg(F.count(F.lit(1)).alias("n"), pearson("price", "qty").alias("correlation"))


# ------------------------------------------------------- stock allocation


def allocate_stock(orders: DataFrame, stock_counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accept or reject every order line in arrival order against the remaining stock of its product.

    A line is accepted when its product is in the catalog with a stock row,
    and ``0 < qty <= remaining``; acceptance subtracts ``qty``, rejection
    uses nothing. Arrival order is ``(order_date, order_id, line_no)``.

    The greedy scan is sequential per product, but it is computed without
    gathering a product's lines in one task:

    1. Running demand of valid lines, as a running sum within (product, day)
       plus the totals of earlier days. Until demand first exceeds the stock,
       every valid line is accepted and remaining = stock - demand.
    2. After that first rejection, with ``r0`` units left, remaining only
       falls, so a line of quantity q can only be accepted among the first
       floor(r0 / q) lines of that quantity. Those few candidates (a bounded
       top-n per product and quantity) are replayed per product with the
       ``aggregate`` array function.
    3. Each later line's remaining stock is read from that product's short,
       sorted list of acceptances.
    """
    lines = order_lines(orders).select("order_id", "order_date", "line_no", "product_id", "qty")
    stock = current_stock(stock_counts).join(catalog.select("product_id"), "product_id", "left_semi")
    stock = stock.select("product_id", F.coalesce("stock_quantity", F.lit(0)).alias("stock"))
    key = F.struct("order_date", "order_id", "line_no")
    l = salted_join(lines, stock, "product_id", "left").withColumn("_key", key)
    valid = F.col("stock").isNotNull() & F.col("qty").isNotNull() & (F.col("qty") > 0)
    l = l.withColumn("_vq", F.when(valid, F.col("qty")).otherwise(F.lit(0))).withColumn("_day", F.to_date("order_date"))

    # 1. running demand: within (product, day), plus the totals of earlier days
    in_day = Window.partitionBy("product_id", "_day").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0)
    day_totals = l.filter(F.col("stock").isNotNull()).groupBy("product_id", "_day").agg(F.sum("_vq").alias("_dt"))
    before = Window.partitionBy("product_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    day_prefix = day_totals.select(
        "product_id", "_day", F.coalesce(F.sum("_dt").over(before), F.lit(0)).alias("_prefix")
    )
    stocked = l.filter(F.col("stock").isNotNull()).withColumn("_run", F.sum("_vq").over(in_day))
    stocked = stocked.join(day_prefix, ["product_id", "_day"], "inner").withColumn(
        "_demand", F.col("_prefix") + F.col("_run")
    )
    # Stored once (reliable checkpoint): the steps below read it several times.
    ensure_checkpoint_dir(orders.sparkSession)
    stocked = stocked.checkpoint()

    # first valid line whose demand exceeds the stock, and the units left just before it
    first = (
        stocked.filter(valid & (F.col("_demand") > F.col("stock")))
        .groupBy("product_id")
        .agg(F.min(F.struct("_key", "_demand", "qty", "stock")).alias("_f"))
        .select(
            "product_id",
            F.col("_f._key").alias("_fkey"),
            (F.col("_f.stock") - F.col("_f._demand") + F.col("_f.qty")).alias("_r0"),
        )
    )
    marked = stocked.join(first, "product_id", "left")
    after = F.col("_fkey").isNotNull() & (F.col("_key") >= F.col("_fkey"))

    # 2. bounded candidates after the first rejection, replayed per product
    cand = marked.filter(after & valid & (F.col("qty") <= F.col("_r0")))
    max_r0 = first.agg(F.max("_r0")).collect()[0][0] or 0
    cand = top_n_per_group(cand, ["product_id", "qty"], ["_key"], max(int(max_r0), 1), "_nth")
    cand = cand.filter(F.col("_nth") <= F.floor(F.col("_r0") / F.col("qty")))
    per_product = cand.groupBy("product_id").agg(
        F.first("_r0").alias("_r0"),
        F.array_sort(F.collect_list(F.struct("_key", "qty"))).alias("_cands"),
    )
    acc_type = "struct<r:int,acc:array<struct<k:struct<order_date:timestamp_ntz,order_id:bigint,line_no:int>,r:int>>>"

    def step(state: Column, c: Column) -> Column:
        take = c["qty"] <= state["r"]
        left_after = state["r"] - c["qty"]
        return F.when(
            take,
            F.struct(
                left_after.alias("r"),
                F.array_append(state["acc"], F.struct(c["_key"].alias("k"), left_after.alias("r"))).alias("acc"),
            ),
        ).otherwise(state)

    start = F.struct(F.col("_r0").cast("int").alias("r"), F.array().cast(acc_type.split(",", 1)[1][4:-1]).alias("acc"))
    events = per_product.select(
        F.col("product_id").alias("_ep"), F.aggregate("_cands", start.cast(acc_type), step)["acc"].alias("_events")
    )

    # 3. decide every line
    tail = marked.join(events, marked["product_id"] == events["_ep"], "left").drop("_ep")
    evs = F.coalesce(F.col("_events"), F.array().cast(events.schema["_events"].dataType))
    upto = F.filter(evs, lambda e: e["k"] <= F.col("_key"))
    last_r = F.when(F.size(upto) > 0, F.element_at(upto, -1)["r"]).otherwise(F.col("_r0"))
    accepted_after = F.exists(evs, lambda e: e["k"] == F.col("_key"))
    decided = tail.select(
        "order_id",
        "line_no",
        "product_id",
        "qty",
        F.when(after, accepted_after).otherwise(valid).alias("accepted"),
        F.when(after, last_r).otherwise(F.col("stock") - F.col("_demand")).cast("int").alias("remaining"),
    )
    unstocked = l.filter(F.col("stock").isNull()).select(
        "order_id", "line_no", "product_id", "qty", F.lit(False).alias("accepted"), F.lit(None).cast("int").alias("remaining")
    )
    return decided.unionByName(unstocked)


# ---------------------------------------------------------------- jobs


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def customer_order_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order figures for every shopper."""
    shoppers, orders, catalog = _t(spark, tables_dir, "shoppers", "web_orders", "product_catalog")
    return customer_order_summary(shoppers, orders, catalog)


def revenue_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line revenue per product category."""
    orders, catalog = _t(spark, tables_dir, "web_orders", "product_catalog")
    return revenue_by_category(orders, catalog)


def revenue_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line revenue per shopper city."""
    orders, catalog, shoppers = _t(spark, tables_dir, "web_orders", "product_catalog", "shoppers")
    return revenue_by_city(orders, catalog, shoppers)


def revenue_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line revenue per order month."""
    orders, catalog = _t(spark, tables_dir, "web_orders", "product_catalog")
    return revenue_by_month(orders, catalog)


def high_value_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers spending above 50,000."""
    orders, catalog, shoppers = _t(spark, tables_dir, "web_orders", "product_catalog", "shoppers")
    return high_value_customers(orders, catalog, shoppers, 50000)


def order_bills_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itemized totals of every order."""
    orders, catalog = _t(spark, tables_dir, "web_orders", "product_catalog")
    return order_bills(orders, catalog)


def top_customers_by_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten customers with the highest spend."""
    orders, catalog = _t(spark, tables_dir, "web_orders", "product_catalog")
    return top_customers_by_spend(orders, catalog, 10)


def most_ordered_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five products with the most units ordered."""
    (orders,) = _t(spark, tables_dir, "web_orders")
    return most_ordered_products(orders, 5)


def allocate_stock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject every order line against current stock."""
    orders, stock, catalog = _t(spark, tables_dir, "web_orders", "stock_counts", "product_catalog")
    return allocate_stock(orders, stock, catalog)


def vendor_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per supplier against a 500 minimum."""
    orders, catalog = _t(spark, tables_dir, "web_orders", "product_catalog")
    return vendor_revenue(orders, catalog, 500)


def top_spender_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer who spent most in each city."""
    return top_spender_by_city(*_t(spark, tables_dir, "web_orders", "product_catalog", "shoppers"))


def best_vendor_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor that earns most in each city."""
    return best_vendor_by_city(*_t(spark, tables_dir, "web_orders", "product_catalog", "shoppers"))


def high_value_order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines worth more than 40,000."""
    return high_value_order_lines(*_t(spark, tables_dir, "lineitem", "part"))


def order_entry_ids_job(spark: SparkSession, tables_dir: str, cutoff: str = "2024-10-01 00:00:00") -> DataFrame:
    """New orders numbered after the stored ones and appended to them with their items."""
    (orders,) = _t(spark, tables_dir, "web_orders")
    path = new_work_path(spark, "order-entry")
    orders.where(F.col("order_date") < F.lit(cutoff).cast("timestamp_ntz")).write.parquet(path)
    numbered = new_work_path(spark, "order-entry-new")
    number_new_orders(orders, cutoff).write.parquet(numbered)
    new = spark.read.parquet(numbered)
    new.select(*orders.columns).write.mode("append").parquet(path)
    return new.select("order_id", "source_order_id", "customer_id", "order_date")


def orders_incremental_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly loads of new orders, and of those of the month before that are completed by now, into a stored table."""
    orders, catalog = _t(spark, tables_dir, "web_orders", "product_catalog")
    totals = order_totals(orders, catalog).select("order_id", F.col("order_total").cast("decimal(31,2)").alias("total_amount"))
    month = F.year("order_date") * 12 + F.month("order_date")
    rows = orders.join(totals, "order_id").withColumn("load", month)
    last = orders.agg(F.max(month)).first()[0]
    open_orders = equals_ignore_case("status", "pending") | equals_ignore_case("status", "shipped")
    resent = rows.where(open_orders & (F.col("load") < last)).withColumns({"status": F.lit("Completed"), "load": F.col("load") + 1})
    landed = new_work_path(spark, "order-loads")
    rows.unionByName(resent).write.partitionBy("load").parquet(landed)
    loads = spark.read.schema(f"{ORDER_TABLE}, load int").parquet(landed)
    stored = StoredBuckets(spark, new_work_path(spark, "orders"), ["order_id"], ORDER_TABLE)
    for waiting in (F.col("load") < last, F.col("load") == last) if last else ():  # the backlog, then the newest load
        load_orders(stored, loads.where(waiting))
    return stored.read()


def vendor_daily_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per supplier and day."""
    orders, catalog = _t(spark, tables_dir, "web_orders", "product_catalog")
    return vendor_daily_revenue(orders, catalog)


def vendor_top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two dearest products per supplier."""
    (catalog,) = _t(spark, tables_dir, "product_catalog")
    return vendor_top_products(catalog, 2)


def customer_product_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids ordered by each customer."""
    (orders,) = _t(spark, tables_dir, "web_orders")
    return customer_product_lists(orders)


def pending_orders_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending orders per city."""
    orders, shoppers = _t(spark, tables_dir, "web_orders", "shoppers")
    return pending_orders_by_city(orders, shoppers)


def vendor_distinct_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per supplier."""
    orders, catalog = _t(spark, tables_dir, "web_orders", "product_catalog")
    return vendor_distinct_customers(orders, catalog)


def approx_vendor_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per supplier."""
    orders, catalog = _t(spark, tables_dir, "web_orders", "product_catalog")
    return approx_vendor_customers(orders, catalog)


def shoppers_with_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers with their nested orders."""
    shoppers, orders = _t(spark, tables_dir, "shoppers", "web_orders")
    return shoppers_with_orders(shoppers, orders)


def order_value_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-bin histogram of order totals."""
    orders, catalog = _t(spark, tables_dir, "web_orders", "product_catalog")
    return order_value_histogram(orders, catalog, 5)


def price_quantity_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of unit price and ordered quantity."""
    orders, catalog = _t(spark, tables_dir, "web_orders", "product_catalog")
    return price_quantity_correlation(orders, catalog)


# ------------------------------------------------- reference SQL (DuckDB)

LINES_CTE = """
lines AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.status, u.pos AS line_no,
         u.item.product_id AS product_id, u.item.qty AS qty
  FROM web_orders o,
       LATERAL (SELECT unnest(o.items) AS item, generate_subscripts(o.items, 1) AS pos) u
),
priced AS (
  SELECT l.*, p.price, p.category, p.supplier_id, p.product_id IS NOT NULL AS known, l.qty * p.price AS line_amount
  FROM lines l LEFT JOIN product_catalog p ON l.product_id = p.product_id
)"""

ORDER_BILLS_SQL = f"""
WITH {LINES_CTE},
t AS (
  SELECT order_id, count(*) AS line_count, count(line_amount) AS priced_lines, sum(qty) AS units,
         sum(line_amount) AS total
  FROM priced GROUP BY order_id
)
SELECT o.order_id, o.customer_id, CAST(coalesce(t.line_count, 0) AS INT) AS line_count,
       CAST(coalesce(t.priced_lines, 0) AS INT) AS priced_lines, CAST(coalesce(t.units, 0) AS BIGINT) AS total_units,
       CAST(coalesce(t.total, 0) AS DECIMAL(30,2)) AS order_total
FROM web_orders o LEFT JOIN t ON o.order_id = t.order_id
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH b AS ({ORDER_BILLS_SQL}),
c AS (
  SELECT b.customer_id, count(*) AS order_count, sum(order_total) AS total_spend, max(order_total) AS largest_order,
         max(o.order_date) AS latest_order_date
  FROM b JOIN web_orders o ON b.order_id = o.order_id WHERE b.customer_id IS NOT NULL GROUP BY b.customer_id
)
SELECT s.customer_id, s.name, coalesce(c.order_count, 0) AS order_count,
       CAST(c.total_spend AS DECIMAL(30,2)) AS total_spend, CAST(c.largest_order AS DECIMAL(30,2)) AS largest_order,
       c.latest_order_date
FROM shoppers s LEFT JOIN c ON s.customer_id = c.customer_id
"""

REVENUE_BY_CATEGORY_SQL = f"""
WITH {LINES_CTE}
SELECT category, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(30,2)) AS revenue,
       CAST(coalesce(sum(qty), 0) AS BIGINT) AS units
FROM priced WHERE known GROUP BY category
"""

REVENUE_BY_CITY_SQL = f"""
WITH {LINES_CTE}
SELECT s.city, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(30,2)) AS revenue, count(DISTINCT p.order_id) AS order_count
FROM priced p JOIN shoppers s ON p.customer_id = s.customer_id WHERE p.known GROUP BY s.city
"""

REVENUE_BY_MONTH_SQL = f"""
WITH {LINES_CTE}
SELECT strftime(order_date, '%Y-%m') AS order_month, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(30,2)) AS revenue,
       CAST(coalesce(sum(qty), 0) AS BIGINT) AS units
FROM priced WHERE known GROUP BY 1
"""

HIGH_VALUE_CUSTOMERS_SQL = f"""
WITH {LINES_CTE}
SELECT s.customer_id, s.name, CAST(sum(line_amount) AS DECIMAL(30,2)) AS total_spend
FROM priced p JOIN shoppers s ON p.customer_id = s.customer_id WHERE p.known
GROUP BY s.customer_id, s.name HAVING sum(line_amount) > 50000
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH {LINES_CTE},
c AS (SELECT customer_id, sum(line_amount) AS spend FROM priced WHERE known AND customer_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY spend DESC NULLS LAST, customer_id) AS INT) AS spend_rank, customer_id,
       CAST(spend AS DECIMAL(30,2)) AS spend
FROM c ORDER BY spend DESC NULLS LAST, customer_id LIMIT 10
"""

TOP_SPENDER_BY_CITY_SQL = f"""
WITH {LINES_CTE},
c AS (
  SELECT s.city, s.customer_id, s.name, sum(p.line_amount) AS spend
  FROM priced p JOIN shoppers s ON p.customer_id = s.customer_id
  WHERE p.line_amount IS NOT NULL GROUP BY ALL
)
SELECT city, customer_id, name, CAST(spend AS DECIMAL(30,2)) AS total_spend FROM c
QUALIFY row_number() OVER (PARTITION BY city ORDER BY spend DESC, customer_id) = 1
"""

BEST_VENDOR_BY_CITY_SQL = f"""
WITH {LINES_CTE},
v AS (
  SELECT s.city, p.supplier_id, sum(p.line_amount) AS revenue
  FROM priced p JOIN shoppers s ON p.customer_id = s.customer_id
  WHERE p.line_amount IS NOT NULL GROUP BY ALL
)
SELECT city, supplier_id, CAST(revenue AS DECIMAL(31,2)) AS revenue FROM v
QUALIFY row_number() OVER (PARTITION BY city ORDER BY revenue DESC, supplier_id) = 1
"""

HIGH_VALUE_ORDER_LINES_SQL = """
SELECT l_orderkey, CAST(l_linenumber AS INT) AS l_linenumber, l_partkey, p_name, CAST(l_quantity AS DOUBLE) AS l_quantity,
       CAST(l_quantity AS DOUBLE) * CAST(p_retailprice AS DOUBLE) AS total_price
FROM lineitem JOIN part ON l_partkey = p_partkey
WHERE CAST(l_quantity AS DOUBLE) * CAST(p_retailprice AS DOUBLE) > 40000
  AND NOT isnan(CAST(l_quantity AS DOUBLE)) AND NOT isnan(CAST(p_retailprice AS DOUBLE))
"""

ORDER_ENTRY_IDS_SQL = """
SELECT coalesce((SELECT max(order_id) FROM web_orders WHERE order_date < TIMESTAMP '2024-10-01'), 100)
         + row_number() OVER (ORDER BY order_date, order_id) AS order_id,
       order_id AS source_order_id, customer_id, order_date
FROM web_orders WHERE order_date >= TIMESTAMP '2024-10-01'
"""

# Every open order but those of the last month is sent again as completed; pending ones of the last month never load.
ORDERS_INCREMENTAL_UPSERT_SQL = f"""
WITH {LINES_CTE},
totals AS (SELECT order_id, sum(line_amount) AS total FROM priced GROUP BY 1),
o AS (
  SELECT *, lower(trim(status)) IN ('pending', 'shipped')
            AND date_trunc('month', order_date) < (SELECT date_trunc('month', max(order_date)) FROM web_orders) AS resent
  FROM web_orders
)
SELECT o.order_id, o.customer_id, o.items, o.order_date, CASE WHEN resent THEN 'Completed' ELSE o.status END AS status,
       CAST(coalesce(t.total, 0) AS DECIMAL(31,2)) AS total_amount
FROM o LEFT JOIN totals t ON o.order_id = t.order_id
WHERE resent OR o.status IS NULL OR lower(trim(o.status)) <> 'pending'
"""

MOST_ORDERED_PRODUCTS_SQL = f"""
WITH {LINES_CTE},
u AS (SELECT product_id, CAST(sum(qty) AS BIGINT) AS units FROM lines GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, product_id) AS INT) AS units_rank, product_id, units
FROM u ORDER BY units DESC NULLS LAST, product_id LIMIT 5
"""

VENDOR_REVENUE_SQL = f"""
WITH {LINES_CTE}
SELECT supplier_id, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(30,2)) AS revenue, count(*) AS line_count,
       coalesce(sum(line_amount), 0) > 500 AS above_minimum
FROM priced WHERE known GROUP BY supplier_id
"""

VENDOR_DAILY_REVENUE_SQL = f"""
WITH {LINES_CTE}
SELECT supplier_id, CAST(order_date AS DATE) AS order_day, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(30,2)) AS revenue
FROM priced WHERE known GROUP BY ALL
"""

VENDOR_TOP_PRODUCTS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY price DESC, product_id) AS rn,
         avg(CAST(price AS DOUBLE)) OVER (PARTITION BY supplier_id) AS avg_price
  FROM product_catalog WHERE price IS NOT NULL
)
SELECT supplier_id, CAST(rn AS INT) AS price_rank, product_id, product_name, price, avg_price FROM r WHERE rn <= 2
"""

CUSTOMER_PRODUCT_LISTS_SQL = f"""
WITH {LINES_CTE}
SELECT customer_id, list_sort(list(product_id)) AS product_ids, CAST(count(*) AS INT) AS line_count,
       CAST(count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS INT) AS distinct_products
FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

PENDING_ORDERS_BY_CITY_SQL = """
SELECT s.city, count(*) AS pending_orders
FROM web_orders o JOIN shoppers s ON o.customer_id = s.customer_id
WHERE lower(trim(o.status)) = 'pending' GROUP BY s.city
"""

VENDOR_DISTINCT_CUSTOMERS_SQL = f"""
WITH {LINES_CTE}
SELECT supplier_id, count(DISTINCT customer_id) AS customers
FROM priced WHERE known AND customer_id IS NOT NULL GROUP BY supplier_id
"""

SHOPPERS_WITH_ORDERS_SQL = """
SELECT s.customer_id, s.name,
       coalesce(list({'order_id': o.order_id, 'order_date': o.order_date, 'status': o.status,
                      'line_count': CAST(coalesce(len(o.items), 0) AS INT)} ORDER BY o.order_id)
                FILTER (WHERE o.order_id IS NOT NULL), []) AS orders
FROM shoppers s LEFT JOIN web_orders o ON s.customer_id = o.customer_id
GROUP BY s.customer_id, s.name
"""

ORDER_VALUE_HISTOGRAM_SQL = f"""
WITH {LINES_CTE},
t AS (SELECT order_id, CAST(sum(line_amount) AS DOUBLE) AS total FROM priced WHERE line_amount IS NOT NULL GROUP BY 1),
s AS (SELECT min(total) AS lo, max(total) AS hi FROM t),
b AS (
  SELECT CASE WHEN s.hi = s.lo THEN 1 ELSE least(CAST(floor((t.total - s.lo) / ((s.hi - s.lo) / 5)) AS INT) + 1, 5) END AS bin
  FROM t, s
),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INT) AS bin, s.lo + (g.bin - 1) * (s.hi - s.lo) / 5 AS lower,
       CASE WHEN g.bin = 5 THEN s.hi ELSE s.lo + g.bin * (s.hi - s.lo) / 5 END AS upper,
       coalesce(c.n, 0) AS orders
FROM range(1, 6) g(bin) CROSS JOIN s LEFT JOIN c ON g.bin = c.bin
"""

PRICE_QUANTITY_CORRELATION_SQL = f"""
WITH {LINES_CTE},
x AS (SELECT CAST(price AS DOUBLE) AS p, CAST(qty AS DOUBLE) AS q FROM priced WHERE qty IS NOT NULL AND price IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN stddev_samp(p) * stddev_samp(q) > 0 THEN covar_samp(p, q) / (stddev_samp(p) * stddev_samp(q)) END
         AS correlation
FROM x
"""
