"""Picking one row per key: latest version, first by an order, best by a value.

All of these are aggregations with ``max_by``/``min_by`` over a struct, so
Spark combines partial results before the shuffle: a key that holds a third of
all rows costs one small partial row per task, not one huge task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions._util import as_col


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], largest: bool) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    value = F.struct(*[F.col(f"`{c}`") for c in others])
    ordering = F.struct(*[as_col(o) for o in order])
    agg = F.max_by(value, ordering) if largest else F.min_by(value, ordering)
    picked = df.groupBy(*keys).agg(agg.alias("_row")).select(*keys, "_row.*")
    return picked.select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the largest ``order`` tuple for each key (e.g. latest ingested version).

    Struct ordering puts nulls first, so a null in an order field loses to any value.
    """
    return _pick(df, keys, order, largest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the smallest ``order`` tuple for each key (``$first`` after a sort)."""
    return _pick(df, keys, order, largest=False)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows or tuples; null is a value."""
    return (df.select(*cols) if cols else df).distinct()


def best_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tie_break: str,
    cols: Sequence[str],
    prefix: str = "best_",
) -> DataFrame:
    """Per group, columns of the row with the largest non-null ``value``; ties go to the smallest ``tie_break``.

    Groups with no non-null value get nulls. Returns ``keys`` plus ``prefix + col`` for each col.
    One ``min_by`` over ``(-value, tie_break)``, so any orderable tie-break type works.
    """
    known = F.col(value).isNotNull()
    ordering = F.struct((-F.col(value)).alias("_neg"), F.col(tie_break).alias("_tb"))
    payload = F.struct(*[F.col(c) for c in cols])
    picked = F.min_by(F.when(known, payload), F.when(known, ordering))
    out = df.groupBy(*keys).agg(picked.alias("_best"))
    return out.select(*keys, *[F.col(f"_best.{c}").alias(prefix + c) for c in cols])


def count_distinct_by(df: DataFrame, keys: Sequence[str], col: str, count_null: bool = False, out: str = "distinct_count") -> DataFrame:
    """Exact distinct count of ``col`` per group; with ``count_null`` a null counts as one more value.

    ``COUNT(DISTINCT)`` skips nulls, while a set of values or ``distinct().count()``
    includes one null; ``count_null`` chooses the latter.
    """
    n = F.count_distinct(F.col(col))
    if count_null:
        n = n + F.max(F.col(col).isNull().cast("int"))
    return df.groupBy(*keys).agg(n.alias(out))


def join_pairs(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Pair join of ``(key, v)`` and ``(key, w)`` tables into ``(key, (v, w))``.

    ``how`` is ``inner``, ``left`` or ``right``; a right join keeps every right
    key, with a null ``v`` where the left side has none.
    """
    lv = [c for c in left.columns if c != key]
    rv = [c for c in right.columns if c != key]
    joined = left.join(right, key, how)
    return joined.select(key, F.struct(*[F.col(c) for c in lv + rv]).alias("pair"))
