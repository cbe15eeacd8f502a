"""Intermediate tables and size-checked joins of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.storage import new_work_path

#: A list of keys is sent to every executor only up to this many rows (a few MB).
BROADCAST_ROWS = 50_000
#: Hash slots for each key of a longer list, and for all at most; these take 16 MB.
SLOTS, MOST_SLOTS = 16, 1 << 27
#: Slots of one of Spark's bitmaps.
BITMAP = 1 << 15


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps start from the stored rows, so a lost executor never makes
    Spark repeat the work before them.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_keys(df: DataFrame, keys: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join wide rows with a stored list of narrow keys (``how``: inner, left, left_semi or left_anti).

    Up to BROADCAST_ROWS keys are broadcast, so the wide rows stay where they
    are. A longer list would fill the driver, so only a bitmap of its hashes
    is broadcast: rows whose hash is marked are shuffled and joined exactly,
    the others have no partner and stay.
    """
    count = keys.count()
    if count <= BROADCAST_ROWS:
        return df.join(F.broadcast(keys), on, how)
    marked, unmarked = _by_mark(df, keys, on, count)
    joined = marked.join(keys, on, how)
    return joined.unionByName(unmarked, allowMissingColumns=True) if how in ("left", "left_anti") else joined


def _by_mark(df: DataFrame, keys: DataFrame, on: list[str], count: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that may have one of the keys, and those that surely have none."""
    slots = min(MOST_SLOTS, max(BITMAP, 1 << (SLOTS * count).bit_length()))
    part, marks = unused_name(df, "part"), unused_name(df, "marks")
    slot = F.pmod(F.xxhash64(*on), F.lit(slots))
    place = slot % BITMAP
    alike = keys.select(*(F.col(name).try_cast(df.select(name).schema[0].dataType).alias(name) for name in on))
    bitmaps = alike.groupBy(F.floor(slot / BITMAP).alias(part)).agg(F.bitmap_construct_agg(place).alias(marks))
    rows = df.withColumn(part, F.floor(slot / BITMAP)).join(F.broadcast(stage(bitmaps, "key-marks")), part, "left")
    byte = F.conv(F.hex(F.substring(marks, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return tuple(rows.where(side).select(df.columns) for side in (marked, ~marked))


def columns_of(df: DataFrame) -> str:
    """The columns of ``df`` as a schema string, for functions that pass its rows on."""
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it while ``df`` has a column of that name in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
