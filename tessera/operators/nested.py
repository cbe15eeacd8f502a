"""Nested records: unwinding arrays and document-style lookups.

Lookups are equi-joins. ``lookup_nest`` builds its arrays with a partial
``collect_list`` (combined per task before the shuffle); the array of one key
must still fit in a task, which is inherent in asking for nested output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unwind(df: DataFrame, array_col: str, pos_col: str | None = None, element_col: str | None = None) -> DataFrame:
    """One row per array element (``$unwind``); null and empty arrays give no row.

    Struct elements are spread into columns unless ``element_col`` names a
    single output column. ``pos_col`` adds the 1-based position.
    """
    rest = [F.col(f"`{c}`") for c in df.columns if c != array_col]
    if pos_col:
        exploded = df.select(*rest, F.posexplode(array_col).alias("_pos", "_elem"))
        exploded = exploded.withColumn(pos_col, (F.col("_pos") + 1).cast("int")).drop("_pos")
    else:
        exploded = df.select(*rest, F.explode(array_col).alias("_elem"))
    if element_col:
        return exploded.withColumnRenamed("_elem", element_col)
    return exploded.select("*", "_elem.*").drop("_elem")


def lookup_nest(
    left: DataFrame,
    right: DataFrame,
    local: str,
    foreign: str,
    into: str,
    fields: Sequence[str] | None = None,
    sort_by: Sequence[str] | None = None,
) -> DataFrame:
    """``$lookup``: each left row gets an array of matching right records, empty when none."""
    fields = list(fields or [c for c in right.columns])
    order = list(sort_by or fields)
    rec = F.struct(*[F.col(c) for c in order + [f for f in fields if f not in order]])
    grouped = right.filter(F.col(foreign).isNotNull()).groupBy(F.col(foreign).alias("_lk")).agg(
        F.array_sort(F.collect_list(rec)).alias("_arr")
    )
    joined = left.join(grouped, left[local] == grouped["_lk"], "left").drop("_lk")
    empty = F.array().cast(grouped.schema["_arr"].dataType)
    reorder = F.transform(F.coalesce(F.col("_arr"), empty), lambda x: F.struct(*[x[f].alias(f) for f in fields]))
    return joined.withColumn(into, reorder).drop("_arr")


def lookup_unwind(left: DataFrame, right: DataFrame, local: str, foreign: str, into: str) -> DataFrame:
    """``$lookup`` then ``$unwind``: one row per match with the right record embedded; unmatched rows vanish."""
    packed = right.select(F.col(foreign).alias("_fk"), F.struct(*[F.col(c) for c in right.columns]).alias(into))
    return left.join(packed, left[local] == packed["_fk"], "inner").drop("_fk")


def lookup_by_array(left: DataFrame, right: DataFrame, key: str, array_col: str, foreign: str, into: str) -> DataFrame:
    """Local key is an array: each distinct matching foreign row appears once in ``into``."""
    ids = left.select(F.col(key).alias("_k"), F.explode(F.array_distinct(array_col)).alias("_fk"))
    matched = ids.join(right, ids["_fk"] == right[foreign], "inner")
    rec = F.struct(*[F.col(c) for c in right.columns])
    grouped = matched.groupBy("_k").agg(F.array_sort(F.collect_list(rec)).alias(into))
    empty = F.array().cast(grouped.schema[into].dataType)
    out = left.join(grouped, left[key] == grouped["_k"], "left").drop("_k")
    return out.withColumn(into, F.coalesce(F.col(into), empty))


def lookup_default(
    left: DataFrame, right: DataFrame, local: str, foreign: str, value: str, order: str, default, out: str
) -> DataFrame:
    """Dictionary lookup: the last duplicate key (largest ``order``) wins and a miss gives ``default``."""
    last = right.groupBy(F.col(foreign).alias("_lk")).agg(F.max_by(F.col(value), F.col(order)).alias("_lv"))
    joined = left.join(last, left[local] == last["_lk"], "left").drop("_lk")
    return joined.withColumn(out, F.coalesce(F.col("_lv"), F.lit(default))).drop("_lv")
