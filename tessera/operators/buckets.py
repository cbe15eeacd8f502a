"""A stored table of which a load rewrites only the parts it touches.

Rows are dealt to a fixed number of buckets by a hash of their key. A load
reads the buckets its keys fall into, changes them and writes them to a folder
of its own; all other buckets stay where earlier loads put them. Which folder
holds a bucket is told by a small table with one row per bucket and load, and
written last: a load that was stopped before leaves the table as it was, and
running it again is safe. One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StoredBuckets:
    """The table at ``path`` with the given keys and columns; ``buckets`` is fixed when the table is made.

    Choose as many buckets as keep one of them small enough for a task.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: str, buckets: int = 16):
        self.spark, self.path, self.keys, self.buckets = spark, path.rstrip("/"), list(keys), buckets
        self.schema = spark.createDataFrame([], schema).schema
        self._places: dict[int, tuple[int, str]] | None = None

    def _exists(self, name: str) -> bool:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)

    def places(self) -> dict[int, tuple[int, str]]:
        """The load that last wrote each bucket and the folder it wrote to; at most one entry per bucket."""
        if self._places is None:
            self._places = {}
            if self._exists("places"):
                rows = self.spark.read.schema("bucket int, load int, folder string").parquet(f"{self.path}/places")
                latest = rows.groupBy("bucket").agg(F.max(F.struct("load", "folder")).alias("place")).collect()
                self._places = {r["bucket"]: (r["place"]["load"], r["place"]["folder"]) for r in latest}
        return self._places

    def read(self, only: Sequence[int] | None = None) -> DataFrame:
        """The current rows, or those of some buckets."""
        folders = [f"{self.path}/{folder}/_b={b}" for b, (_, folder) in sorted(self.places().items()) if folder and (only is None or b in only)]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def change(self, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Replace each touched bucket by ``merge(its rows, the new rows)``; returns the buckets written.

        ``merge`` must keep rows in their bucket, that is, leave keys alone.
        New rows with a null key are left out.
        """
        rows = rows.dropna(subset=self.keys)
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        touched = sorted(r[0] for r in rows.select(bucket.alias("_b")).distinct().collect())
        if not touched:
            return []
        load = 1 + max((number for number, _ in self.places().values()), default=0)
        folder = f"load-{load:06d}-{uuid.uuid4().hex[:8]}"
        merged = merge(self.read(touched), rows).withColumn("_b", bucket)
        merged.repartition(len(touched), "_b").write.partitionBy("_b").parquet(f"{self.path}/{folder}")
        # A bucket left without rows has no folder.
        places = [(b, load, folder if self._exists(f"{folder}/_b={b}") else "") for b in touched]
        self.spark.createDataFrame(places, "bucket int, load int, folder string").coalesce(1).write.mode("append").parquet(f"{self.path}/places")
        self._places = self.places() | {b: (load, place) for b, load, place in places}
        return touched
