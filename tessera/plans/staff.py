"""Staff master reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.rows import best_per_group
from tessera.sources.tables import read_table


def payroll_by_department(staff: DataFrame) -> DataFrame:
    """Headcount, total, mean and largest salary per department, and the best-paid employee (ties to the smaller id).

    One aggregation: the best-paid employee comes from ``max_by`` in the same
    pass, so no join back is needed.
    """
    stats = staff.groupBy("department").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("salary").alias("total_salary"),
        F.avg(F.col("salary").cast("double")).alias("avg_salary"),
        F.max("salary").alias("max_salary"),
    )
    best = best_per_group(staff, ["department"], "salary", "employee_id", ["employee_id"], prefix="top_")
    out = stats.join(best, stats["department"].eqNullSafe(best["department"]), "inner").drop(best["department"])
    return out.select("department", "headcount", "total_salary", "avg_salary", "max_salary", "top_employee_id")


def payroll_by_department_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll figures per department, inactive staff included."""
    return payroll_by_department(read_table(spark, tables_dir, "staff_members"))


PAYROLL_BY_DEPARTMENT_SQL = """
SELECT department, count(*) AS headcount, CAST(sum(salary) AS DECIMAL(20,2)) AS total_salary,
       avg(CAST(salary AS DOUBLE)) AS avg_salary, max(salary) AS max_salary,
       arg_max(employee_id, (salary, -employee_id)) FILTER (WHERE salary IS NOT NULL) AS top_employee_id
FROM staff_members GROUP BY department
"""


def payroll_summary(staff: DataFrame) -> DataFrame:
    """One row for the whole staff: headcount, total and mean salary, and the best-paid employee.

    The best-paid employee comes from ``min_by`` over (-salary, id) in the same
    single aggregation (ties to the smaller id; null when no salary is known).
    """
    known = F.col("salary").isNotNull()
    best = F.min_by(
        F.when(known, F.col("employee_id")), F.when(known, F.struct((-F.col("salary")).alias("s"), F.col("employee_id")))
    )
    return staff.agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("salary").alias("total_salary"),
        F.avg(F.col("salary").cast("double")).alias("avg_salary"),
        F.max("salary").alias("max_salary"),
        best.alias("top_employee_id"),
    )


def payroll_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company-wide payroll figures, inactive staff included."""
    return payroll_summary(read_table(spark, tables_dir, "staff_members"))


PAYROLL_SUMMARY_SQL = """
SELECT count(*) AS headcount, CAST(sum(salary) AS DECIMAL(20,2)) AS total_salary,
       avg(CAST(salary AS DOUBLE)) AS avg_salary, max(salary) AS max_salary,
       arg_max(employee_id, (salary, -employee_id)) FILTER (WHERE salary IS NOT NULL) AS top_employee_id
FROM staff_members
"""
