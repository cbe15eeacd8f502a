"""Sorting, top-k, top-n per group and global ranks.

* ``top_k`` is ``orderBy().limit()``, which Spark runs as a per-task top-k
  followed by a merge of k rows per task (no full sort).
* ``top_n_per_group`` filters on ``row_number`` directly, so Spark inserts a
  partial group limit before the shuffle: a hot group ships at most n rows per
  task.
* ``global_rank`` ranks a whole table without funnelling it through one task:
  values are first counted (hot values collapse to one row), the distinct values
  are split into ranges by approximate quantiles, ranked within their range,
  and shifted by the counts of the ranges before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions._util import as_col


def sort_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort on one or more keys (use ``F.desc`` etc. for direction and null order)."""
    return df.orderBy(*[as_col(o) for o in order])


def head(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """Bounded preview in a repeatable order."""
    return df.orderBy(*[as_col(o) for o in order]).limit(n)


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order``; with ``rank_col``, numbered 1..k in that order."""
    ordering = [as_col(o) for o in order]
    best = df.orderBy(*ordering).limit(k)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*ordering)))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Exactly ``n`` best rows per group (fewer if the group is smaller), ties broken by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*[as_col(o) for o in order])
    rn = rank_col or "_rn"
    out = df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) <= n)
    return out if rank_col else out.drop(rn)


def top_ranked(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose competition rank by descending ``value`` is at most ``k`` (ties may add rows).

    The k-th largest value is found with a top-k, then only rows at or above
    it are ranked, so the window runs over the output rows only.
    """
    kth = df.select(value).filter(F.col(value).isNotNull()).orderBy(F.desc(value)).limit(k)
    threshold = kth.agg(F.min(value)).scalar()
    chosen = df.filter(F.col(value) >= threshold)
    return chosen.withColumn(rank_col, F.rank().over(Window.orderBy(F.desc(value))))


def global_rank(
    df: DataFrame,
    value: str,
    rank_col: str = "rank",
    descending: bool = True,
    buckets: int = 64,
) -> DataFrame:
    """Competition rank (1 + number of rows with a strictly better value) over the whole table.

    Rows with a null ``value`` get a null rank. Works at any size: only
    per-range counts (at most ``buckets + 1`` rows) are ever broadcast.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    # At most ``buckets - 1`` range bounds reach the Spark driver, whatever the data size.
    found = counts.agg(F.percentile_approx(F.col(value), probs, 10000).alias("_b")).collect()[0]["_b"] or []
    bounds = sorted(set(found))
    v = F.col(value)
    if descending:
        bucket = sum((F.when(v < F.lit(b), 1).otherwise(0) for b in bounds), F.lit(0))
        order_in_bucket = F.desc(value)
    else:
        bucket = sum((F.when(v > F.lit(b), 1).otherwise(0) for b in bounds), F.lit(0))
        order_in_bucket = F.asc(value)
    counts = counts.withColumn("_bucket", bucket)
    per_bucket = counts.groupBy("_bucket").agg(F.sum("_n").alias("_bn"))
    offsets = per_bucket.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_bn").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_bucket", "_offset")
    within = Window.partitionBy("_bucket").orderBy(order_in_bucket).rowsBetween(Window.unboundedPreceding, -1)
    ranked_values = (
        counts.join(F.broadcast(offsets), "_bucket")
        .withColumn(rank_col, (F.col("_offset") + F.coalesce(F.sum("_n").over(within), F.lit(0)) + 1).cast("int"))
        .select(F.col(value).alias("_ranked_value"), rank_col)
    )
    return df.join(ranked_values, on=F.col(value) == F.col("_ranked_value"), how="left").drop("_ranked_value")
