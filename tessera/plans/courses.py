"""Course enrollments.

Inputs: ``students(student_id, name, age, city)``, ``courses(course_id, course_name, category)``
and ``enrollments(student_id, course_id, grade)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.nested import lookup_by_array
from tessera.operators.ranking import top_k


def transcripts(students: DataFrame, courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Each enrollment with student and course (inner joins; orphan enrollments drop out)."""
    return enrollments.join(students.select("student_id", "name", "city"), "student_id", "inner").join(
        courses.select("course_id", "course_name", "category"), "course_id", "inner"
    )


def course_figures(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Per course: enrollments and grade-A count (0 when none)."""
    g = enrollments.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("enrollments"), F.count_if(F.col("grade") == "A").alias("grade_a")
    )
    out = courses.join(g, "course_id", "left")
    return out.select(
        "course_id", "course_name", F.coalesce("enrollments", F.lit(0)).alias("enrollments"),
        F.coalesce("grade_a", F.lit(0)).alias("grade_a"),
    )


def top_enrollment_city(students: DataFrame, enrollments: DataFrame) -> DataFrame:
    per_student = enrollments.groupBy("student_id").agg(F.count(F.lit(1)).alias("_n"))
    per_city = per_student.join(students.select("student_id", "city"), "student_id", "inner").groupBy("city").agg(
        F.sum("_n").alias("enrollments")
    )
    return top_k(per_city, [F.desc("enrollments"), F.asc("city")], 1)


def enrollment_report(students: DataFrame, courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Each student with the sorted list of distinct courses they enrolled in (empty when none), and counts.

    Adds the number of enrollments, grade-A results and whether the student's
    city has the most enrollments.
    """
    ids = enrollments.groupBy("student_id").agg(
        F.collect_list("course_id").alias("_course_ids"),
        F.count(F.lit(1)).alias("enrollments"),
        F.count_if(F.col("grade") == "A").alias("grade_a"),
    )
    base = students.join(ids, "student_id", "left").withColumn(
        "_course_ids", F.coalesce("_course_ids", F.array().cast("array<string>"))
    )
    nested = lookup_by_array(base, courses.select("course_id", "course_name"), "student_id", "_course_ids", "course_id", "courses")
    top = top_enrollment_city(students, enrollments).select("city", F.lit(True).alias("_top"))
    out = nested.join(top, "city", "left")
    return out.select(
        "student_id", "name", "city", "courses",
        F.coalesce("enrollments", F.lit(0)).alias("enrollments"),
        F.coalesce("grade_a", F.lit(0)).alias("grade_a"),
        F.coalesce("_top", F.lit(False)).alias("in_top_city"),
    )
