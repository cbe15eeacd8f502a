"""Loading sale lines: cleaned ingest, batch-by-batch upserts and file compaction.

Upserts use a merge-on-read layout that suits plain Parquet: every batch is
reduced to one row per sale and appended (grouped into month folders, with its
``batch_date`` kept on every row),
and a small log records which batches were applied. The current table is the
latest version of each sale across the applied batches. Appending a batch
twice, or resuming after a stop, cannot change that result, and no batch
rewrites the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.layout import compact
from tessera.operators.rows import latest_per_key
from tessera.plans.inventory import SALE_COLUMNS, latest_sale_versions, valid_sales
from tessera.sources.storage import new_work_path
from tessera.sources.tables import RAW_SCHEMAS, read_table, register_table

INGEST_COLUMNS = ["sale_id", "product_id", "quantity_sold", "sale_date", "month", "region", "ingested_at"]
TIE_ORDER = ["ingested_at", "quantity_sold", "product_id", "sale_date", "region"]


def incomplete_reason() -> F.Column:
    return F.concat_ws(
        ",",
        F.when(F.col("product_id").isNull(), F.lit("product_id_missing")),
        F.when(F.col("quantity_sold").isNull(), F.lit("quantity_missing")),
        F.when(F.col("sale_date").isNull(), F.lit("sale_date_missing")),
    )


def sales_ingest(raw: DataFrame, out: str) -> DataFrame:
    """Store valid sales partitioned by month and incomplete latest versions in a quarantine with a reason.

    Returns the stored clean sales. Loading the same rows again (or rows
    already loaded) gives the same output, because each sale resolves to its
    latest version.
    """
    spark = raw.sparkSession
    latest = latest_sale_versions(raw)
    complete = F.col("product_id").isNotNull() & F.col("quantity_sold").isNotNull() & F.col("sale_date").isNotNull()
    latest.filter(~complete).withColumn("reason", incomplete_reason()).write.parquet(f"{out}/quarantine")
    valid_sales(raw).select(*INGEST_COLUMNS).write.partitionBy("month").parquet(f"{out}/sales")
    stored = spark.read.parquet(f"{out}/sales")
    return stored.select(*[F.col(c).cast("date").alias(c) if c == "month" else F.col(c) for c in INGEST_COLUMNS])


class SalesUpsertStore:
    """Merge-on-read sales table at ``path`` (``changes`` partitions plus an ``applied`` log)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = spark.createDataFrame([], RAW_SCHEMAS["unit_sales"]).schema

    def _exists(self, sub: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{sub}")
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _log(self) -> DataFrame:
        """Applied loads: load (1, 2, ...), batch_date and the latest ``ingested_at`` taken from that day."""
        schema = "load int, batch_date date, through timestamp_ntz"
        if not self._exists("applied"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/applied")

    def applied(self) -> list:
        """Batch dates recorded as applied."""
        return sorted(r[0] for r in self._log().select("batch_date").distinct().collect())

    def _last_load(self) -> int:
        return self._log().agg(F.max("load")).first()[0] or 0

    def apply(self, sales: DataFrame, stop_after: int | None = None) -> list:
        """Apply what is new in ``sales``, by batch (a calendar date of ``ingested_at``).

        New are lines of days not seen yet and, on a day already applied, lines
        that replace or add to the stored ones, whenever they were ingested; so
        applying the same lines again changes nothing.
        The batches are appended as one numbered load, then logged. A schema
        that differs from the sales table is rejected before anything is
        written. ``stop_after`` applies only that many batches (the rest stay
        for the next call). Returns the batch dates applied.
        """
        got = [(f.name, f.dataType.simpleString()) for f in sales.schema.fields]
        want = [(f.name, f.dataType.simpleString()) for f in self.schema.fields]
        if got != want:
            raise ValueError(f"batch schema {got} does not match the sales table {want}")
        fresh = sales.withColumn("batch_date", F.to_date("ingested_at"))
        last = self._last_load()
        if last:
            stored = self.spark.read.parquet(f"{self.path}/changes").where(F.col("load") <= last).select(fresh.columns)
            best = latest_per_key(stored.unionByName(fresh), ["batch_date", "sale_id"], TIE_ORDER).alias("best")
            same = [F.col(f"best.{name}").eqNullSafe(F.col(f"stored.{name}")) for name in fresh.columns]
            fresh = best.join(stored.alias("stored"), same, "left_anti")
        days = fresh.where("batch_date is not null").groupBy("batch_date").agg(F.max("ingested_at").alias("through"))
        pending = sorted(tuple(r) for r in days.collect())[:stop_after]
        if not pending:
            return []
        todo = fresh.filter(F.col("batch_date").isin([day for day, _ in pending]))
        per_batch = latest_per_key(todo, ["batch_date", "sale_id"], TIE_ORDER)
        load = last + 1
        # Daily batches are grouped into month folders. Rows keep the balanced
        # partitioning of the reduction (no shuffle by month, which would put a
        # whole month in one task); sorting by month keeps one open file per task.
        per_batch = per_batch.withColumns({"load": F.lit(load), "batch_month": F.date_format("batch_date", "yyyy-MM")})
        (
            per_batch.sortWithinPartitions("batch_month")
            .write.mode("append")
            .partitionBy("load", "batch_month")
            .parquet(f"{self.path}/changes")
        )
        log = self.spark.createDataFrame([(load, *row) for row in pending], self._log().schema)
        log.write.mode("append").parquet(f"{self.path}/applied")
        return [day for day, _ in pending]

    def _latest_base(self) -> int:
        """Number of the last load in the newest committed base; 0 without one."""
        if not self._exists("base"):
            return 0
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(f"{self.path}/base")
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [s.getPath() for s in fs.listStatus(root) if fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
        return max((int(p.getName().split("=", 1)[1]) for p in found), default=0)

    def compact(self) -> str | None:
        """Store the current table as a base through the last load; reads then start from it.

        Change files stay in place (this store never deletes); later reads
        skip the loads the base already covers, whatever days they hold.
        """
        through = self._last_load()
        if not through:
            return None
        path = f"{self.path}/base/through={through}"
        if self._latest_base() != through:
            self.current().write.parquet(path)
        return path

    def current(self) -> DataFrame:
        """One row per sale_id: its version from the latest batch date."""
        last = self._last_load()
        if not last:
            return self.spark.createDataFrame([], self.schema)
        base = self._latest_base()
        changes = self.spark.read.parquet(f"{self.path}/changes")
        rows = changes.where((F.col("load") > base) & (F.col("load") <= last)).select(*SALE_COLUMNS)
        if base:
            rows = rows.unionByName(self.spark.read.parquet(f"{self.path}/base/through={base}").select(*SALE_COLUMNS))
        dated = rows.withColumn("batch_date", F.to_date("ingested_at"))
        return latest_per_key(dated, ["sale_id"], ["batch_date", *TIE_ORDER]).select(*SALE_COLUMNS)


def land_sales_files(sales: DataFrame, path: str, files: int) -> DataFrame:
    """Store sale lines as ``files`` small files (as a stream of daily loads leaves them)."""
    sales.repartition(files).write.parquet(path)
    return sales.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- jobs


def sales_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales stored by month, with incomplete rows quarantined."""
    return sales_ingest(read_table(spark, tables_dir, "unit_sales"), new_work_path(spark, "sales_ingest"))


def sales_incremental_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge sale lines batch by batch (one batch per ingest date) into a new sales table."""
    store = SalesUpsertStore(spark, new_work_path(spark, "sales_incremental_upsert"))
    store.apply(read_table(spark, tables_dir, "unit_sales"))
    return store.current()


def compact_sales_files_job(spark: SparkSession, tables_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite a many-file sales table into files of at most ``rows_per_file`` rows at a new location.

    The table name ``sales`` is switched to the new location only after the
    rewrite succeeded; the old files stay where they are.
    """
    out = new_work_path(spark, "compact_sales_files")
    sales = read_table(spark, tables_dir, "unit_sales")
    small = land_sales_files(sales, f"{out}/landed", 64)
    register_table(spark, "sales", f"{out}/landed")
    compacted = compact(small, f"{out}/compacted", rows_per_file)
    register_table(spark, "sales", f"{out}/compacted")
    return compacted


# ------------------------------------------------- reference SQL (DuckDB)

SALES_INGEST_SQL = """
WITH latest AS (
  SELECT * FROM unit_sales
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, quantity_sold DESC NULLS LAST,
    product_id DESC NULLS LAST, sale_date DESC NULLS LAST, region DESC NULLS LAST) = 1
)
SELECT sale_id, product_id, quantity_sold, sale_date, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       upper(substr(trim(region), 1, 1)) || lower(substr(trim(region), 2)) AS region, ingested_at
FROM latest WHERE product_id IS NOT NULL AND quantity_sold IS NOT NULL AND sale_date IS NOT NULL
"""

SALES_INCREMENTAL_UPSERT_SQL = """
SELECT sale_id, product_id, quantity_sold, sale_date, region, ingested_at FROM unit_sales
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, quantity_sold DESC NULLS LAST,
  product_id DESC NULLS LAST, sale_date DESC NULLS LAST, region DESC NULLS LAST) = 1
"""

COMPACT_SALES_FILES_SQL = "SELECT * FROM unit_sales"
