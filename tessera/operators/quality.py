"""Constraints as data-quality jobs: each returns the offending rows and why.

Parquet tables do not enforce keys, so uniqueness, column rules, foreign keys
and delete restrictions are checked by these jobs instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, keys: Sequence[str], primary: bool = False) -> DataFrame:
    """Key values that occur in more than one row, with ``occurrences`` and ``distinct_rows``.

    SQL ``UNIQUE`` lets nulls repeat, so keys with a null are skipped unless
    ``primary``; then ``reason`` tells ``duplicate`` from ``null_key``.
    ``distinct_rows`` = 1 means the repeats are whole-row copies.
    """
    nonnull = None
    for k in keys:
        part = F.col(k).isNotNull()
        nonnull = part if nonnull is None else nonnull & part
    counted = df.filter(nonnull).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    repeated = counted.filter(F.col("occurrences") > 1)
    # Whole-row distinct counts are only computed for the repeated keys.
    rows = df.join(repeated.select(*keys), list(keys), "left_semi")
    distinct = rows.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_rows"))
    grouped = repeated.join(distinct, list(keys), "inner")
    if not primary:
        return grouped
    nulls = df.filter(~nonnull).select(*keys).withColumn("occurrences", F.lit(1).cast("bigint")).withColumn(
        "distinct_rows", F.lit(1).cast("bigint")
    )
    return grouped.withColumn("reason", F.lit("duplicate")).unionByName(nulls.withColumn("reason", F.lit("null_key")))


def check_columns(df: DataFrame, key_cols: Sequence[str], rules: Mapping[str, Column]) -> DataFrame:
    """Rows breaking any rule, with the sorted array of broken rule codes in ``reasons``.

    ``rules`` maps a reason code to a condition that is true when the row
    breaks it (a null condition counts as not broken). One pass over the data.
    """
    codes = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in rules.items()]))
    return df.select(*key_cols, F.array_sort(codes).alias("reasons")).filter(F.size("reasons") > 0)


def check_foreign_key(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-null child keys with no parent row, with the number of child rows holding each.

    Child rows are counted per key first (combined per task), so the anti
    join sees one row per key however skewed the child table is.
    """
    per_key = child.filter(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("key_value")).agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    parents = parent.select(F.col(pk).alias("_pk"))
    return per_key.join(parents, per_key["key_value"] == parents["_pk"], "left_anti")


def check_delete_restrict(parent: DataFrame, pk: str, cond: Column, child: DataFrame, fk: str) -> DataFrame:
    """Parents a delete would remove although child rows still refer to them; ``child_rows`` counts them."""
    doomed = parent.filter(F.coalesce(cond, F.lit(False)))
    refs = child.filter(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_fk")).agg(F.count(F.lit(1)).alias("child_rows"))
    return doomed.join(refs, doomed[pk] == refs["_fk"], "inner").drop("_fk")
