"""School marks: per-student subject marks held as a map, and teachers by subject.

Inputs: ``students(id, name, age, grade, marks map<string,int>)`` and
``teachers(id, name, subject)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import map_arg_max, map_mean, map_total
from tessera.operators.nested import lookup_default


def marks_report(students: DataFrame) -> DataFrame:
    """Per student: total and mean mark, best subject, students in the same grade, whether top of the school.

    The top student has the highest total (ties to the smaller id); the
    subject means are in ``subject_means``.
    """
    per = students.select(
        "id", "name", "grade",
        map_total("marks").alias("total"),
        map_mean("marks").alias("mean"),
        map_arg_max("marks").alias("best_subject"),
    )
    per_grade = students.groupBy("grade").agg(F.count(F.lit(1)).alias("students_in_grade"))
    best = per.orderBy(F.desc("total"), F.asc("id")).limit(1).select("id", F.lit(True).alias("_top"))
    out = per.join(per_grade, per["grade"].eqNullSafe(per_grade["grade"]), "left").drop(per_grade["grade"])
    return out.join(best, "id", "left").select(
        "id", "name", "grade", "total", "mean", "best_subject", "students_in_grade",
        F.coalesce("_top", F.lit(False)).alias("top_student"),
    )


def subject_means(students: DataFrame) -> DataFrame:
    """Mean mark per subject over all students' maps."""
    entries = students.select(F.explode("marks").alias("subject", "mark"))
    return entries.groupBy("subject").agg(F.avg("mark").alias("mean_mark"), F.count(F.lit(1)).alias("students"))


def mentor_assignment(students: DataFrame, teachers: DataFrame) -> DataFrame:
    """Each student's best subject and that subject's teacher (the last by id when several), else ``N/A``."""
    best = students.select("id", "name", map_arg_max("marks").alias("best_subject"))
    t = teachers.select(F.col("subject"), F.col("name").alias("teacher"), F.col("id").alias("teacher_id"))
    return lookup_default(best, t, "best_subject", "subject", "teacher", "teacher_id", "N/A", "mentor")
