"""Continuous ingest of sale files with Structured Streaming.

Sale files land in a folder; a file stream with a declared schema picks them
up in arrival order. Each micro-batch is reduced to one row per sale and
appended to a version store; the current table is the latest version of each
sale. Because a re-run micro-batch only appends versions that are already
there, a restart from the checkpoint never loses or doubles a sale, and late
or corrected rows simply become newer versions.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.rows import latest_per_key
from tessera.plans.inventory import SALE_COLUMNS, month_start
from tessera.sources.tables import RAW_SCHEMAS

TIE_ORDER = ["ingested_at", "quantity_sold", "product_id", "sale_date", "region"]


def _check_columns(batch: DataFrame) -> None:
    """Raise an error if a file of the micro-batch lacks a sales column; Parquet would fill it with nulls."""
    for row in batch.select("_file").distinct().toLocalIterator():  # at most the files of one micro-batch
        missing = set(SALE_COLUMNS) - set(batch.sparkSession.read.parquet(unquote(row["_file"])).columns)
        if missing:
            raise ValueError(f"{row['_file']} lacks the columns {', '.join(sorted(missing))}")


def start_sales_ingest(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    files_per_batch: int = 1,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Start the ingest stream from ``landing`` into the version store at ``store``.

    Files must match the declared sales schema; a file that lacks a column or
    has another column type fails its micro-batch before any of it is stored.
    The batch is retried from the checkpoint once the file is fixed or removed. With ``until_caught_up`` the stream
    processes what has landed and stops (``availableNow``); otherwise it keeps
    polling.
    """
    stream = (
        spark.readStream.schema(RAW_SCHEMAS["unit_sales"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .select("*", F.col("_metadata.file_path").alias("_file"))
    )

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()  # read once for the check and the versions
        try:
            _check_columns(batch)
            reduced = latest_per_key(batch.select(*SALE_COLUMNS), ["sale_id"], TIE_ORDER)
            reduced.withColumn("epoch_id", F.lit(epoch_id)).write.mode("append").parquet(f"{store}/versions")
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _latest_base(spark: SparkSession, store: str):
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{store}/base")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    epochs = [
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(root)
        if st.getPath().getName().startswith("through_epoch=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    ]
    return max(epochs) if epochs else None


def current_sales(spark: SparkSession, store: str) -> DataFrame:
    """One row per sale_id: the version with the latest ``ingested_at`` (ties: larger quantity).

    Starts from the newest compacted base, if any, plus the versions of
    later micro-batches.
    """
    jvm = spark.sparkContext._jvm
    vpath = jvm.org.apache.hadoop.fs.Path(f"{store}/versions")
    if not vpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(vpath):
        return spark.createDataFrame([], RAW_SCHEMAS["unit_sales"])
    versions = spark.read.parquet(f"{store}/versions")
    through = _latest_base(spark, store)
    rows = versions.select(*SALE_COLUMNS)
    if through is not None:
        newer = versions.filter(F.col("epoch_id") > through).select(*SALE_COLUMNS)
        rows = spark.read.parquet(f"{store}/base/through_epoch={through}").select(*SALE_COLUMNS).unionByName(newer)
    return latest_per_key(rows, ["sale_id"], TIE_ORDER)


def compact_store(spark: SparkSession, store: str) -> str | None:
    """Store the current sales as a base through the last written micro-batch (nothing is deleted).

    Micro-batches written while compacting are newer than the base and are
    still read on top of it.
    """
    versions = spark.read.parquet(f"{store}/versions")
    last = versions.agg(F.max("epoch_id")).collect()[0][0]
    before = _latest_base(spark, store)
    if last is None or last == before:
        return None
    rows = versions.filter(F.col("epoch_id") <= last).select(*SALE_COLUMNS)
    if before is not None:
        upto = versions.filter((F.col("epoch_id") > before) & (F.col("epoch_id") <= last)).select(*SALE_COLUMNS)
        rows = spark.read.parquet(f"{store}/base/through_epoch={before}").select(*SALE_COLUMNS).unionByName(upto)
    path = f"{store}/base/through_epoch={last}"
    latest_per_key(rows, ["sale_id"], TIE_ORDER).write.parquet(path)
    return path


def monthly_units(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units per catalog category and sale month over complete current sales.

    Sales are summed per product and month first; unknown products and a
    null category form the null group.
    """
    valid = current.filter(
        F.col("product_id").isNotNull() & F.col("quantity_sold").isNotNull() & F.col("sale_date").isNotNull()
    )
    per_product = valid.groupBy("product_id", month_start("sale_date").alias("sale_month")).agg(
        F.sum("quantity_sold").alias("_units")
    )
    with_cat = per_product.join(catalog.select("product_id", "category"), "product_id", "left")
    return with_cat.groupBy("category", "sale_month").agg(F.sum("_units").cast("bigint").alias("total_units"))


def run_until_caught_up(spark: SparkSession, landing: str, store: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Process everything that has landed, then stop."""
    query = start_sales_ingest(spark, landing, store, checkpoint, files_per_batch, until_caught_up=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
