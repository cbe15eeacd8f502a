"""Input tables, stored tables and table profiles.

Raw inputs are read with declared schemas, so no file footer is sampled for
inference and a file of the wrong shape fails at once instead of producing a
silently different table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schemas of the raw business tables, as their loaders receive them.
RAW_SCHEMAS: dict[str, str] = {
    "budget_users": "user_id bigint, username string, email string, created_at timestamp_ntz, monthly_budget int",
    "expense_entries": "expense_id bigint, user_id bigint, category string, amount string, expense_date string, description string",
    "staff_members": (
        "employee_id bigint, first_name string, last_name string, department string, email string, hire_date date, "
        "is_active boolean, salary decimal(10,2), age int, created_at timestamp_ntz"
    ),
    "attendance_log": "employeeid bigint, department string, clockin string, clockout string, status string, taskscompleted int",
    "product_catalog": (
        "product_id bigint, product_name string, category string, price decimal(10,2), supplier_id bigint, created_at timestamp_ntz"
    ),
    "stock_counts": "inventory_id bigint, product_id bigint, stock_quantity int, last_updated timestamp_ntz",
    "unit_sales": (
        "sale_id bigint, product_id bigint, quantity_sold int, sale_date date, region string, ingested_at timestamp_ntz"
    ),
    "shoppers": "customer_id bigint, name string, email string, city string, age int",
    "web_orders": (
        "order_id bigint, customer_id bigint, items array<struct<product_id:bigint,qty:int>>, "
        "order_date timestamp_ntz, status string"
    ),
    "hospitals": "hospital_id string, hospital_name string, region string, city string",
    "patients": "patient_id string, name string, age int, gender string, region string",
    "appointments": (
        "appointment_id string, patient_id string, hospital_id string, appointment_date string, diagnosis string, "
        "cost string, status string, notes string, load_batch int, loaded_at timestamp_ntz"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``, with its declared schema when known."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


#: Table property that marks what register_table has made.
OWNED = "tessera.registered"


def register_table(spark: SparkSession, name: str, path: str, database: str | None = None, replace: bool = False) -> str:
    """Register Parquet files at ``path`` under ``name`` (an external table).

    Creates the database if needed. A name registered here before is pointed
    at the new location (or dropped and recreated with ``replace``, which
    leaves its files). A table made by anyone else is left alone: an error.
    """
    qualified = name
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        qualified = f"`{database}`.`{name}`"
    else:
        qualified = f"`{name}`"
    exists = spark.catalog.tableExists(name, database) if database else spark.catalog.tableExists(name)
    if exists and OWNED not in {row["key"] for row in spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}:
        raise ValueError(f"{qualified} exists and was not registered by this library")
    if exists and replace:
        spark.sql(f"DROP TABLE {qualified}")
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.catalog.refreshTable(qualified.replace("`", ""))
    else:
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}' TBLPROPERTIES ('{OWNED}' = 'true')")
    return qualified


def save_table(
    df: DataFrame,
    path: str,
    name: str | None = None,
    partition_by: list[str] | None = None,
    database: str | None = None,
) -> DataFrame:
    """Store ``df`` as Parquet at a new ``path``, optionally under a table name, and read it back.

    Reading the stored copy back cuts the lineage, so later steps start from
    files instead of recomputing the plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    if name:
        register_table(spark, name, path, database)
    return spark.read.parquet(path)


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and top-level column: position, SQL type, row count and null count.

    Each table is scanned once: a single aggregate computes its row count and
    the null count of every column, and ``stack`` turns that row into one row
    per column.
    """
    parts = []
    for table_name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("row_count")]
        aggs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)]
        counts = df.agg(*aggs)
        stack_args = ", ".join(
            f"'{f.name}', {i + 1}, '{f.dataType.simpleString()}', n{i}" for i, f in enumerate(fields)
        )
        part = counts.selectExpr(
            f"'{table_name}' AS table_name",
            "row_count",
            f"stack({len(fields)}, {stack_args}) AS (column_name, position, data_type, null_count)",
        ).select(
            "table_name",
            "column_name",
            F.col("position").cast("int").alias("position"),
            "data_type",
            "row_count",
            F.col("null_count").cast("bigint").alias("null_count"),
        )
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def sql_over_views(spark: SparkSession, text: str, views: Mapping[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Register DataFrames as temporary views and run parameterized Spark SQL over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args or {})
