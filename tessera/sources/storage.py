"""Where jobs keep the tables they write.

Jobs write below the shared folder the cluster names in ``spark.checkpoint.dir``
(the same place lineage checkpoints go). Each job run takes a fresh,
uniquely named folder, so nothing written earlier is ever overwritten or
removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, read from the session.

    Falls back to the checkpoint folder set on the context, then to the SQL
    warehouse folder, which on a cluster is shared storage as well.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(root.rstrip("/") + "/_checkpoints")
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run of the job ``name``."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{work_root(spark)}/tessera-jobs/{name}/run-{stamp}-{uuid.uuid4().hex[:10]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(spark) + "/_checkpoints")


def spread(df, min_partitions: int | None = None):
    """Repartition ``df`` round-robin when it arrives in fewer partitions than the cluster can run.

    A table stored as one large file (one Parquet row group) is scanned by a
    single task; heavy per-row work on it (tokenizing long texts) then runs
    serially. Inputs already split into enough partitions are returned as
    they are, so large multi-file tables pay no extra shuffle.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
