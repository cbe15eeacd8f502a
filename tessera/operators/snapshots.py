"""Versioned tables on plain Parquet, of which every version stays readable.

A version is either a whole table or the rows that changed since the version
before, so a table of which each load touches a little grows by that little.
Reading a version takes, for every key, its latest row up to that version.

Rows lie in folders by ``snapshot_id`` and by the ``run`` that wrote them. The
small table ``versions`` has one row per version and is written last: what a
stopped write left is never read. One writer at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.rows import latest_per_key

SNAPSHOT_COLS = ("snapshot_id", "snapshot_ts", "operation")

#: ``keys`` is null for a whole table; ``run`` is null once the version was removed.
RECORD = (
    "step long, snapshot_id int, snapshot_ts timestamp_ntz, operation string, run string, "
    "keys array<string>, columns string, filled boolean"
)


class SnapshotTable:
    """A versioned Parquet table at ``path``.

    Only versions written through this object can be vacuumed by it, so
    retention never removes data that another run produced.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: set[str] = set()

    def _fs(self, path: str):
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return jpath, jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        jpath, fs = self._fs(path)
        return fs.exists(jpath)

    def _records(self) -> dict[int, Row]:
        """What is known of every present version, oldest first; one small row each."""
        if not self._exists(f"{self.path}/versions"):
            return {}
        rows = self.spark.read.schema(RECORD).parquet(f"{self.path}/versions").collect()
        latest = {r["snapshot_id"]: r for r in sorted(rows, key=lambda r: r["step"])}
        return {v: latest[v] for v in sorted(latest) if latest[v]["run"]}

    def _record(self, rows: list[tuple]) -> None:
        step = 0
        if self._exists(f"{self.path}/versions"):
            step = self.spark.read.schema(RECORD).parquet(f"{self.path}/versions").agg(F.max("step")).first()[0]
        rows = [(step + n, *row) for n, row in enumerate(rows, 1)]
        self.spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")

    def _folder(self, version: int, run: str) -> str:
        return f"{self.path}/snapshot_id={version}/run={run}"

    def versions(self) -> list[int]:
        """Ids of all finished versions."""
        return [*self._records()]

    def append(self, df: DataFrame, version: int, ts, operation: str) -> None:
        """Record ``df`` as the whole table at ``version``, with its timestamp and operation name."""
        self._write(df.withColumn("snapshot_id", F.lit(version)), {version: ts}, operation, None)

    def append_changes(self, df: DataFrame, timestamps: dict, operation: str, keys: Sequence[str]) -> None:
        """Record new versions by what changed: ``df`` has new and replaced rows, one per ``keys`` and ``snapshot_id``.

        ``timestamps`` maps each version id to its time; a version without
        rows equals the one before it.
        """
        self._write(df, timestamps, operation, list(keys))

    def _write(self, df: DataFrame, timestamps: dict, operation: str, keys: list[str] | None) -> None:
        if taken := set(timestamps) & set(self.versions()):
            raise ValueError(f"versions {sorted(taken)} already written")
        self._store(df, timestamps, operation, keys)

    def _store(self, df: DataFrame, timestamps: dict, operation: str, keys: list[str] | None) -> None:
        run = uuid.uuid4().hex
        columns = [c for c in df.columns if c not in SNAPSHOT_COLS]
        rows = df.select("snapshot_id", *[F.col(f"`{c}`") for c in columns], F.lit(run).alias("run"))
        rows.write.mode("append").partitionBy("snapshot_id", "run").parquet(self.path)
        self._written.add(run)
        time = lambda ts: dt.datetime.fromisoformat(ts) if isinstance(ts, str) else ts
        schema = df.select(*[F.col(f"`{c}`") for c in columns]).schema.json()
        self._record([(v, time(ts), operation, run, keys, schema, self._exists(self._folder(v, run))) for v, ts in sorted(timestamps.items())])

    def _rows(self, records: dict[int, Row], version: int) -> DataFrame:
        """All stored rows that versions up to ``version`` are made of, with ``snapshot_id``; columns as at ``version``."""
        parts = [v for v in records if v <= version]
        first = max(v for v in parts if records[v]["keys"] is None)
        folders = [self._folder(v, records[v]["run"]) for v in parts if v >= first and records[v]["filled"]]
        schema = StructType.fromJson(json.loads(records[version]["columns"])).add("snapshot_id", "integer")
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).select(*schema.names)

    def as_of(self, version: int | None = None) -> DataFrame:
        """The table at ``version`` (the latest when None), with the columns it had then."""
        records = self._records()
        version = max(records) if version is None else version
        rows, keys = self._rows(records, version), records[version]["keys"]
        return (latest_per_key(rows, keys, ["snapshot_id"]) if keys else rows).drop("snapshot_id")

    def history(self) -> DataFrame:
        """One row per version: id, time, operation and row count."""
        records, counts = self._records(), {}
        whole = [v for v, r in records.items() if r["keys"] is None]
        for first, after in zip(whole, [*whole[1:], None]):
            group = [v for v in records if v >= first and (after is None or v < after)]
            # A key adds to the count of every version from its first one on.
            rows, keys = self._rows(records, group[-1]), records[group[-1]]["keys"]
            new = rows.groupBy(*keys).agg(F.min("snapshot_id").alias("snapshot_id")) if keys else rows
            added = {r["snapshot_id"]: r["count"] for r in new.groupBy("snapshot_id").count().collect()}
            for v in group:
                counts[v] = added.get(v, 0) + (counts[group[group.index(v) - 1]] if v != first else 0)
        found = [(v, r["snapshot_ts"], r["operation"], counts[v]) for v, r in records.items()]
        return self.spark.createDataFrame(found, "snapshot_id int, snapshot_ts timestamp_ntz, operation string, row_count long")

    def rollback(self, version: int, as_of, new_version: int | None = None) -> int:
        """Republish an old version, with its columns, as a new latest version ('RESTORE')."""
        target = new_version if new_version is not None else max(self.versions()) + 1
        self.append(self.as_of(version), target, as_of, "RESTORE")
        return target

    def retention(self, as_of, hours: int = 168) -> list[int]:
        """Versions to drop: superseded (by the next version's time) before ``as_of - hours``; never the latest."""
        cutoff = (dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of) - dt.timedelta(hours=hours)
        records = self._records()
        following = zip(records, [*records][1:])
        return [v for v, after in following if records[after]["snapshot_ts"] is not None and records[after]["snapshot_ts"] < cutoff]

    def vacuum(self, as_of, hours: int = 168) -> list[int]:
        """Delete the data of versions dropped by ``retention``; returns the versions removed.

        A version that stays but is made of removed ones is first written as a
        whole table.
        """
        records = self._records()
        doomed = [v for v in self.retention(as_of, hours) if records[v]["run"] in self._written]
        replaced = []
        for v, before in zip([*records][1:], records):
            if before in doomed and v not in doomed and records[v]["keys"]:
                self._store(self.as_of(v).withColumn("snapshot_id", F.lit(v)), {v: records[v]["snapshot_ts"]}, records[v]["operation"], None)
                replaced.append(v)
        if doomed:
            self._record([(v, None, None, None, None, None, None) for v in doomed])
        for v in [*doomed, *(v for v in replaced if records[v]["run"] in self._written)]:
            jpath, fs = self._fs(self._folder(v, records[v]["run"]))
            fs.delete(jpath, True)
        return doomed
