"""Inspection and referential checks across all business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.nested import unwind
from tessera.operators.quality import check_foreign_key, check_unique
from tessera.sources.tables import RAW_SCHEMAS, read_table, table_profile

PROFILED_TABLES = [
    "budget_users", "expense_entries", "staff_members", "attendance_log", "product_catalog", "stock_counts",
    "unit_sales", "shoppers", "web_orders", "hospitals", "patients", "appointments",
]

# Keys that should be unique: (check name, table, key column).
UNIQUE_CHECKS = [
    ("staff_members.email", "staff_members", "email"),
    ("unit_sales.sale_id", "unit_sales", "sale_id"),
    ("expense_entries.expense_id", "expense_entries", "expense_id"),
    ("patients.patient_id", "patients", "patient_id"),
]

# Foreign keys: (relation name, child table, child key, parent table, parent key).
FOREIGN_KEYS = [
    ("expense_entries.user_id->budget_users", "expense_entries", "user_id", "budget_users", "user_id"),
    ("attendance_log.employeeid->staff_members", "attendance_log", "employeeid", "staff_members", "employee_id"),
    ("unit_sales.product_id->product_catalog", "unit_sales", "product_id", "product_catalog", "product_id"),
    ("stock_counts.product_id->product_catalog", "stock_counts", "product_id", "product_catalog", "product_id"),
    ("web_orders.items.product_id->product_catalog", "web_orders", "items.product_id", "product_catalog", "product_id"),
    ("web_orders.customer_id->shoppers", "web_orders", "customer_id", "shoppers", "customer_id"),
    ("appointments.patient_id->patients", "appointments", "patient_id", "patients", "patient_id"),
    ("appointments.hospital_id->hospitals", "appointments", "hospital_id", "hospitals", "hospital_id"),
]


def duplicate_keys_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of should-be-unique keys that occur in several rows, per check."""
    parts = []
    for check, table, key in UNIQUE_CHECKS:
        dups = check_unique(tables[table], [key])
        parts.append(
            dups.select(
                F.lit(check).alias("check_name"),
                F.col(key).cast("string").alias("key_value"),
                "occurrences",
                "distinct_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing parent keys per relation, with the number of child rows (order lines for items)."""
    parts = []
    for relation, child, fk, parent, pk in FOREIGN_KEYS:
        child_df = tables[child]
        if fk.startswith("items."):
            child_df = unwind(child_df.select("items"), "items")
            fk = fk.split(".", 1)[1]
        orphans = check_foreign_key(child_df, fk, tables[parent], pk)
        parts.append(
            orphans.select(F.lit(relation).alias("relation"), F.col("key_value").cast("string").alias("key_value"), "child_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _all(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, tables_dir, t) for t in PROFILED_TABLES}


def table_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns, types, row and null counts of every business table."""
    return table_profile(_all(spark, tables_dir))


def duplicate_keys_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated values of staff emails, sale ids, expense ids and patient ids."""
    return duplicate_keys_report(_all(spark, tables_dir))


def orphan_references_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign keys without a parent row."""
    return orphan_references(_all(spark, tables_dir))


DUPLICATE_KEYS_REPORT_SQL = """
SELECT 'staff_members.email' AS check_name, CAST(email AS VARCHAR) AS key_value, count(*) AS occurrences,
       count(DISTINCT staff_members) AS distinct_rows
FROM staff_members WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'unit_sales.sale_id', CAST(sale_id AS VARCHAR), count(*), count(DISTINCT unit_sales)
FROM unit_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1
UNION ALL
SELECT 'expense_entries.expense_id', CAST(expense_id AS VARCHAR), count(*), count(DISTINCT expense_entries)
FROM expense_entries WHERE expense_id IS NOT NULL GROUP BY expense_id HAVING count(*) > 1
UNION ALL
SELECT 'patients.patient_id', CAST(patient_id AS VARCHAR), count(*), count(DISTINCT patients)
FROM patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'expense_entries.user_id->budget_users' AS relation, CAST(user_id AS VARCHAR) AS key_value, count(*) AS child_rows
FROM expense_entries WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM budget_users) GROUP BY user_id
UNION ALL
SELECT 'attendance_log.employeeid->staff_members', CAST(employeeid AS VARCHAR), count(*) FROM attendance_log
WHERE employeeid IS NOT NULL AND employeeid NOT IN (SELECT employee_id FROM staff_members) GROUP BY employeeid
UNION ALL
SELECT 'unit_sales.product_id->product_catalog', CAST(product_id AS VARCHAR), count(*) FROM unit_sales
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog) GROUP BY product_id
UNION ALL
SELECT 'stock_counts.product_id->product_catalog', CAST(product_id AS VARCHAR), count(*) FROM stock_counts
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog) GROUP BY product_id
UNION ALL
SELECT 'web_orders.items.product_id->product_catalog', CAST(pid AS VARCHAR), count(*)
FROM (SELECT unnest(items).product_id AS pid FROM web_orders)
WHERE pid IS NOT NULL AND pid NOT IN (SELECT product_id FROM product_catalog) GROUP BY pid
UNION ALL
SELECT 'web_orders.customer_id->shoppers', CAST(customer_id AS VARCHAR), count(*) FROM web_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers) GROUP BY customer_id
UNION ALL
SELECT 'appointments.patient_id->patients', patient_id, count(*) FROM appointments
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients) GROUP BY patient_id
UNION ALL
SELECT 'appointments.hospital_id->hospitals', hospital_id, count(*) FROM appointments
WHERE hospital_id IS NOT NULL AND hospital_id NOT IN (SELECT hospital_id FROM hospitals) GROUP BY hospital_id
"""


def _ddl_fields(ddl: str) -> list[tuple[str, str]]:
    """``name type`` pairs of a declared schema string (commas inside ``<>`` or ``()`` belong to the type)."""
    fields, depth, cur = [], 0, ""
    for ch in ddl + ",":
        depth += ch in "<(" and 1 or ch in ">)" and -1 or 0
        if ch == "," and depth == 0:
            name, dtype = cur.strip().split(" ", 1)
            fields.append((name, dtype.strip()))
            cur = ""
        else:
            cur += ch
    return fields


def _profile_sql() -> str:
    """One SELECT per table and column over the declared schemas, as DuckDB SQL."""
    parts = []
    for table in PROFILED_TABLES:
        for pos, (name, dtype) in enumerate(_ddl_fields(RAW_SCHEMAS[table]), start=1):
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, {pos} AS position, "
                f"'{dtype}' AS data_type, count(*) AS row_count, count(*) - count({name}) AS null_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _profile_sql()
