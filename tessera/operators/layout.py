"""Physical layout jobs: compaction and clustering. Rows never change.

Both write to a new location; the caller (or ``register_table``) switches a
table name to it only after the write succeeded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compact(df: DataFrame, path: str, rows_per_file: int, total_rows: int | None = None) -> DataFrame:
    """Rewrite ``df`` at ``path`` as few files of at most ``rows_per_file`` rows; returns the files read back.

    ``total_rows`` avoids a counting pass when known (Parquet counts come from
    file footers anyway).
    """
    n = total_rows if total_rows is not None else df.count()
    files = max(1, math.ceil(n / rows_per_file))
    (
        df.repartition(files)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", int(rows_per_file))
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)


#: Rows of a clustered file, and files a small table gets at least, so that filters can skip some.
ROWS_PER_FILE = 5_000_000
LEAST_FILES = 8


def cluster_by(df: DataFrame, path: str, cols: Sequence[str], files: int | None = None, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Range-partition and sort by ``cols`` so each file covers a narrow key range.

    Parquet min/max statistics then let filters on ``cols`` skip most files.
    A row hash is the last range key, so a single very frequent key value is
    split over several files instead of one. The number of files follows the
    number of rows, unless ``files`` sets it. Returns the written table read back.
    """
    n = files or max(LEAST_FILES, math.ceil(df.count() / rows_per_file))
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    ordered = df.repartitionByRange(n, *[F.col(c) for c in cols], row_hash).sortWithinPartitions(*cols)
    ordered.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
