"""Clinic appointments on a bronze / silver / gold layout with versioned silver.

Bronze holds the raw appointment loads: an initial load (batch 0) and later
increments (batches 1, 2, ...) in which appointments reappear with a new status or
cost. Silver is built from the completed visits of batch 0, enriched with
patient and hospital, and then every later batch is merged in order on
``appointment_id``; each applied batch is recorded as a new snapshot version,
so earlier states stay readable, can be restored, and expire by retention.
Gold reports are rebuilt from the latest silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import blank_to_null, parse_date, parse_decimal
from tessera.operators.changes import merge_upsert
from tessera.operators.layout import cluster_by
from tessera.operators.quality import check_columns
from tessera.operators.ranking import global_rank, top_k
from tessera.operators.rows import latest_per_key
from tessera.operators.snapshots import SnapshotTable
from tessera.sources.storage import new_work_path
from tessera.sources.tables import read_table

SILVER_COLUMNS = [
    "appointment_id", "patient_id", "hospital_id", "appointment_date", "diagnosis", "cost", "status", "name", "age",
    "gender", "region", "hospital_name", "hospital_region", "year", "month", "load_batch",
]
STATUS_DOMAIN = ["Completed", "Pending", "Cancelled", "No-Show"]


def clean_appointments(raw: DataFrame) -> DataFrame:
    """Identical rows once; date and cost parsed (bad values null); diagnosis and status trimmed, case kept."""
    return raw.dropDuplicates().select(
        "appointment_id",
        "patient_id",
        "hospital_id",
        parse_date("appointment_date").alias("appointment_date"),
        F.trim("diagnosis").alias("diagnosis"),
        parse_decimal("cost", 12, 2).alias("cost"),
        F.trim("status").alias("status"),
        "load_batch",
        "loaded_at",
    )


def enrich(appointments: DataFrame, patients: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Inner-join patient and hospital (its region as ``hospital_region``) and add year and month.

    The hospital master is a small fixed table; Spark broadcasts it from its
    file size, so the skewed ``hospital_id`` never drives a shuffle.
    """
    pats = patients.dropDuplicates(["patient_id"]).select("patient_id", "name", "age", "gender", "region")
    hosp = hospitals.select("hospital_id", "hospital_name", F.col("region").alias("hospital_region"))
    joined = appointments.join(pats, "patient_id", "inner").join(hosp, "hospital_id", "inner")
    return joined.withColumn("year", F.year("appointment_date")).withColumn("month", F.month("appointment_date")).select(
        *SILVER_COLUMNS
    )


def health_silver(appointments: DataFrame, patients: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Completed visits of the initial load (batch 0), enriched."""
    first = clean_appointments(appointments).filter(
        (F.col("load_batch") == 0) & (F.lower("status") == "completed")
    )
    return enrich(first, patients, hospitals)


def batch_changes(appointments: DataFrame, patients: DataFrame, hospitals: DataFrame, batch: int) -> DataFrame:
    """Rows of one later load, without pending ones (other statuses stay), enriched."""
    rows = clean_appointments(appointments).filter(
        (F.col("load_batch") == batch) & (F.lower("status") != "pending")
    )
    return enrich(rows, patients, hospitals)


def apply_batches(
    snapshots: SnapshotTable,
    appointments: DataFrame,
    patients: DataFrame,
    hospitals: DataFrame,
    batches: list[int] | None = None,
    stop_after: int | None = None,
    every_version: bool = True,
) -> list[int]:
    """Build silver version 0 if missing, then merge each batch not yet recorded as a version.

    Version ``b`` is the table after merging batches up to ``b`` in order. A
    merge replaces whole rows and never deletes, so a version is stored as the
    rows of its batch alone, and all missing versions are written by one job
    that reads nothing of the earlier ones. Work resumes after the last
    recorded version, so a stopped run can simply be started again.
    ``batches`` defaults to all in the table. Without ``every_version`` the
    missing batches are merged into one version, numbered as the last of them.
    Returns the versions written.
    """
    done = set(snapshots.versions())
    written = []
    batch_ts = {
        r["load_batch"]: r["ts"]
        for r in appointments.groupBy("load_batch").agg(F.max("loaded_at").alias("ts")).collect()
    }
    if 0 not in done:
        snapshots.append(health_silver(appointments, patients, hospitals), 0, batch_ts.get(0), "WRITE")
        written.append(0)
        done.add(0)
    todo = [b for b in sorted(batch_ts if batches is None else batches) if b not in done and b > max(done)]
    if stop_after is not None:
        todo = todo[: max(stop_after - len(written), 0)]
    if not todo:
        return written
    versions = todo if every_version else todo[-1:]
    later = clean_appointments(appointments).filter(
        F.col("load_batch").isin(todo) & (F.lower("status") != "pending")
    )
    target = F.col("load_batch") if every_version else F.lit(versions[0])
    changes = enrich(later, patients, hospitals).withColumn("snapshot_id", target.cast("int"))
    latest = latest_per_key(changes, ["snapshot_id", "appointment_id"], ["load_batch"])
    snapshots.append_changes(latest, {b: batch_ts.get(b) for b in versions}, "MERGE", ["appointment_id"])
    return written + versions


def merge_batch(silver: DataFrame, appointments: DataFrame, patients: DataFrame, hospitals: DataFrame, batch: int) -> DataFrame:
    """One merge step: silver with one later load upserted on appointment_id."""
    return merge_upsert(silver, batch_changes(appointments, patients, hospitals, batch), ["appointment_id"])


def hospital_revenue(silver: DataFrame) -> DataFrame:
    """Total revenue (0 when no cost is known) and visits per hospital."""
    return silver.groupBy("hospital_id", "hospital_name").agg(
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
        F.count(F.lit(1)).alias("visits"),
    )


def patients_per_region(silver: DataFrame) -> DataFrame:
    """Distinct patients per patient region."""
    return silver.groupBy("region").agg(F.count_distinct("patient_id").alias("total_patients"))


def top_diagnoses(silver: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` diagnoses with the highest mean cost (ties by name)."""
    rows = silver.filter(F.col("diagnosis").isNotNull() & F.col("cost").isNotNull())
    means = rows.groupBy("diagnosis").agg(F.avg(F.col("cost").cast("double")).alias("avg_cost"))
    ranked = top_k(means, [F.desc("avg_cost"), F.asc("diagnosis")], k, "cost_rank")
    return ranked.select(F.col("cost_rank").cast("int"), "diagnosis", "avg_cost")


def diagnosis_costs(silver: DataFrame) -> DataFrame:
    """Visits, mean and total cost per diagnosis, with a competition rank by total cost."""
    g = silver.groupBy("diagnosis").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg(F.col("cost").cast("double")).alias("avg_cost"),
        F.sum("cost").cast("decimal(22,2)").alias("total_cost"),
    )
    g = g.withColumn("_rank_value", F.when(F.col("diagnosis").isNotNull(), F.col("total_cost")))
    return global_rank(g, "_rank_value", "total_rank").select("diagnosis", "visits", "avg_cost", "total_cost", "total_rank")


def monthly_visits(silver: DataFrame) -> DataFrame:
    """Visits and revenue per calendar year-month (rows with a date)."""
    return (
        silver.filter(F.col("appointment_date").isNotNull())
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        )
    )


def column_rule_violations(appointments: DataFrame) -> DataFrame:
    """Appointment rows breaking column rules, with the sorted reason codes."""
    rows = appointments.dropDuplicates()
    number = F.col("cost").try_cast("decimal(38,6)")
    rules = {
        "date_invalid": parse_date("appointment_date").isNull(),
        "cost_invalid": number.isNull(),
        "cost_range": number.isNotNull() & ((number < 0) | (number > F.lit(99999999.99).cast("decimal(38,6)"))),
        "status_domain": F.col("status").isNull() | ~F.col("status").isin(STATUS_DOMAIN),
        "diagnosis_missing": blank_to_null("diagnosis").isNull(),
    }
    return check_columns(rows, ["appointment_id", "load_batch"], rules)


def latest_appointments(appointments: DataFrame) -> DataFrame:
    """One row per appointment_id: its latest version (largest load_batch), any status, cost parsed."""
    cols = ["appointment_id", "patient_id", "hospital_id", "cost", "status", "load_batch"]
    latest = latest_per_key(appointments.select(*cols), ["appointment_id"], ["load_batch", "status", "cost", "patient_id"])
    return latest.withColumn("cost", parse_decimal("cost", 12, 2))


def hospital_visit_summary(appointments: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Visits, fees and distinct patients per known hospital over all latest appointments."""
    rows = latest_appointments(appointments)
    per = rows.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("cost").cast("decimal(22,2)").alias("total_fees"),
        F.count_distinct("patient_id").alias("distinct_patients"),
    )
    out = per.join(hospitals.select("hospital_id", "hospital_name"), "hospital_id", "inner")
    return out.select(
        "hospital_id", "hospital_name", "visits", "total_fees", "distinct_patients",
        (F.col("distinct_patients") > 1).alias("multi_patient"),
    )


def clinic_patient_spend(appointments: DataFrame, patients: DataFrame, spend: float = 3000) -> DataFrame:
    """Known patients whose total appointment fees are strictly above ``spend``."""
    rows = latest_appointments(appointments)
    per = rows.groupBy("patient_id").agg(
        F.sum("cost").cast("decimal(22,2)").alias("total_cost"), F.count(F.lit(1)).alias("appointments")
    ).filter(F.col("total_cost") > spend)
    names = patients.dropDuplicates(["patient_id"]).select("patient_id", "name")
    return per.join(names, "patient_id", "inner").select("patient_id", "name", "total_cost", "appointments")


#: Tables rebuilt from every new silver version.
GOLD_REPORTS = {
    "hospital_revenue": hospital_revenue,
    "patients_per_region": patients_per_region,
    "top_diagnoses": top_diagnoses,
}

# ---------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "appointments"),
        read_table(spark, tables_dir, "patients"),
        read_table(spark, tables_dir, "hospitals"),
    )


def build_versions(spark: SparkSession, tables_dir: str, name: str, every_version: bool = True) -> SnapshotTable:
    """Build silver version 0 and merge every later batch, by default as its own version, in a new folder.

    The raw loads are read in place; ``health_silver_job`` shows the variant
    that lands bronze copies first.
    """
    out = new_work_path(spark, name)
    snapshots = SnapshotTable(spark, f"{out}/silver")
    apply_batches(snapshots, *_inputs(spark, tables_dir), every_version=every_version)
    return snapshots


def health_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze loads stored, then silver version 0 written and read back."""
    out = new_work_path(spark, "health_silver")
    appts, pats, hosp = _inputs(spark, tables_dir)
    for label, df in (("appointments", appts), ("patients", pats), ("hospitals", hosp)):
        df.write.parquet(f"{out}/bronze/{label}")
    bronze = [spark.read.parquet(f"{out}/bronze/{t}") for t in ("appointments", "patients", "hospitals")]
    snapshots = SnapshotTable(spark, f"{out}/silver")
    apply_batches(snapshots, *bronze, [])
    return snapshots.as_of(0)


def health_incremental_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after merging all later batches in order (one version per batch); the gold tables are rebuilt from it."""
    snapshots = build_versions(spark, tables_dir, "health_incremental_upsert")
    silver = snapshots.as_of()
    for name, report in GOLD_REPORTS.items():
        report(silver).write.parquet(f"{snapshots.path.rsplit('/', 1)[0]}/gold/{name}")
    return silver


def _gold(spark: SparkSession, tables_dir: str, name: str, report) -> DataFrame:
    snapshots = build_versions(spark, tables_dir, name, every_version=False)
    path = snapshots.path.rsplit("/", 1)[0] + "/gold"
    report(snapshots.as_of()).write.parquet(path)
    return spark.read.parquet(path)


def health_hospital_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold: revenue and visits per hospital, rebuilt from the latest silver."""
    return _gold(spark, tables_dir, "health_hospital_revenue", hospital_revenue)


def health_patients_per_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold: distinct patients per patient region."""
    return _gold(spark, tables_dir, "health_patients_per_region", patients_per_region)


def health_top_diagnoses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold: three diagnoses with the highest mean cost."""
    return _gold(spark, tables_dir, "health_top_diagnoses", top_diagnoses)


def health_diagnosis_costs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost figures and total-cost rank per diagnosis."""
    return diagnosis_costs(build_versions(spark, tables_dir, "health_diagnosis_costs", every_version=False).as_of())


def health_monthly_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly visit trend over the latest silver."""
    return monthly_visits(build_versions(spark, tables_dir, "health_monthly_visits", every_version=False).as_of())


def _history(snapshots: SnapshotTable) -> DataFrame:
    return snapshots.history().select(
        F.col("snapshot_id").cast("int").alias("version"),
        "operation",
        "snapshot_ts",
        "row_count",
    )


def health_snapshot_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version, operation, time and row count of every silver version."""
    return _history(build_versions(spark, tables_dir, "health_snapshot_history"))


def health_snapshot_as_of_job(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Silver as it stood at ``version``."""
    return build_versions(spark, tables_dir, "health_snapshot_as_of").as_of(version).select(*SILVER_COLUMNS)


def health_snapshot_rollback_job(
    spark: SparkSession, tables_dir: str, version: int = 0, as_of: str = "2025-06-01 00:00:00"
) -> DataFrame:
    """Restore ``version`` as a new latest version and return the history."""
    snapshots = build_versions(spark, tables_dir, "health_snapshot_rollback")
    snapshots.rollback(version, as_of)
    return _history(snapshots)


def snapshot_retention_job(
    spark: SparkSession, tables_dir: str, as_of: str = "2025-04-25 00:00:00", hours: int = 168
) -> DataFrame:
    """Delete silver versions superseded before ``as_of - hours`` and list the survivors."""
    snapshots = build_versions(spark, tables_dir, "snapshot_retention")
    snapshots.vacuum(as_of, hours)
    return _history(snapshots).select("version", "row_count")


def cluster_appointments_by_hospital_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointments rewritten in hospital_id ranges (files skip on hospital filters), read back."""
    appts = read_table(spark, tables_dir, "appointments")
    return cluster_by(appts, new_work_path(spark, "cluster_appointments_by_hospital"), ["hospital_id"])


def column_rule_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointment rows breaking column rules."""
    return column_rule_violations(read_table(spark, tables_dir, "appointments"))


def hospital_visit_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-hospital visits, fees and patients over all appointments."""
    return hospital_visit_summary(read_table(spark, tables_dir, "appointments"), read_table(spark, tables_dir, "hospitals"))


def clinic_patient_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients with fees above 3000."""
    return clinic_patient_spend(read_table(spark, tables_dir, "appointments"), read_table(spark, tables_dir, "patients"), 3000)


# ------------------------------------------------- reference SQL (DuckDB)

CANDIDATES_CTE = """
appts AS (
  SELECT DISTINCT appointment_id, patient_id, hospital_id,
         CAST(try_strptime(appointment_date, '%Y-%m-%d') AS DATE) AS appointment_date,
         trim(diagnosis) AS diagnosis, TRY_CAST(cost AS DECIMAL(12,2)) AS cost, trim(status) AS status,
         load_batch, loaded_at
  FROM appointments
),
pats AS (SELECT DISTINCT patient_id, name, age, gender, region FROM patients),
cand AS (
  SELECT a.appointment_id, a.patient_id, a.hospital_id, a.appointment_date, a.diagnosis, a.cost, a.status,
         p.name, p.age, p.gender, p.region, h.hospital_name, h.region AS hospital_region,
         CAST(year(a.appointment_date) AS INT) AS year, CAST(month(a.appointment_date) AS INT) AS month, a.load_batch
  FROM appts a JOIN pats p ON a.patient_id = p.patient_id JOIN hospitals h ON a.hospital_id = h.hospital_id
  WHERE (a.load_batch = 0 AND lower(a.status) = 'completed') OR (a.load_batch > 0 AND lower(a.status) <> 'pending')
)"""


def _silver_at(version: int) -> str:
    return f"""
WITH {CANDIDATES_CTE}
SELECT * FROM cand WHERE load_batch <= {version}
QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY load_batch DESC) = 1
"""


HEALTH_SILVER_SQL = _silver_at(0)
HEALTH_INCREMENTAL_UPSERT_SQL = _silver_at(6)
HEALTH_SNAPSHOT_AS_OF_SQL = _silver_at(2)

HEALTH_HOSPITAL_REVENUE_SQL = f"""
SELECT hospital_id, hospital_name, CAST(coalesce(sum(cost), 0) AS DECIMAL(22,2)) AS total_revenue, count(*) AS visits
FROM ({HEALTH_INCREMENTAL_UPSERT_SQL}) GROUP BY ALL
"""

HEALTH_PATIENTS_PER_REGION_SQL = f"""
SELECT region, count(DISTINCT patient_id) AS total_patients FROM ({HEALTH_INCREMENTAL_UPSERT_SQL}) GROUP BY region
"""

HEALTH_TOP_DIAGNOSES_SQL = f"""
WITH m AS (
  SELECT diagnosis, avg(CAST(cost AS DOUBLE)) AS avg_cost FROM ({HEALTH_INCREMENTAL_UPSERT_SQL})
  WHERE diagnosis IS NOT NULL AND cost IS NOT NULL GROUP BY diagnosis
)
SELECT CAST(row_number() OVER (ORDER BY avg_cost DESC, diagnosis) AS INT) AS cost_rank, diagnosis, avg_cost
FROM m ORDER BY avg_cost DESC, diagnosis LIMIT 3
"""

HEALTH_DIAGNOSIS_COSTS_SQL = f"""
WITH g AS (
  SELECT diagnosis, count(*) AS visits, avg(CAST(cost AS DOUBLE)) AS avg_cost,
         CAST(sum(cost) AS DECIMAL(22,2)) AS total_cost
  FROM ({HEALTH_INCREMENTAL_UPSERT_SQL}) GROUP BY diagnosis
)
SELECT g.diagnosis, g.visits, g.avg_cost, g.total_cost,
       CASE WHEN g.diagnosis IS NOT NULL AND g.total_cost IS NOT NULL THEN CAST(1 + (
         SELECT count(*) FROM g g2
         WHERE g2.diagnosis IS NOT NULL AND g2.total_cost > g.total_cost) AS INT) END AS total_rank
FROM g
"""

HEALTH_MONTHLY_VISITS_SQL = f"""
SELECT year, month, count(*) AS visits, CAST(coalesce(sum(cost), 0) AS DECIMAL(22,2)) AS revenue
FROM ({HEALTH_INCREMENTAL_UPSERT_SQL}) WHERE appointment_date IS NOT NULL GROUP BY year, month
"""

HEALTH_SNAPSHOT_HISTORY_SQL = f"""
WITH {CANDIDATES_CTE},
first_seen AS (SELECT appointment_id, min(load_batch) AS v FROM cand GROUP BY 1),
ts AS (SELECT load_batch AS version, max(loaded_at) AS snapshot_ts FROM appointments GROUP BY 1)
SELECT CAST(ts.version AS INT) AS version, CASE WHEN ts.version = 0 THEN 'WRITE' ELSE 'MERGE' END AS operation,
       ts.snapshot_ts, (SELECT count(*) FROM first_seen f WHERE f.v <= ts.version) AS row_count
FROM ts WHERE ts.version BETWEEN 0 AND 6
"""

COLUMN_RULE_VIOLATIONS_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM appointments
),
c AS (
  SELECT appointment_id, load_batch, list_sort(list_filter([
    CASE WHEN try_strptime(appointment_date, '%Y-%m-%d') IS NULL THEN 'date_invalid' END,
    CASE WHEN TRY_CAST(cost AS DECIMAL(38,6)) IS NULL THEN 'cost_invalid' END,
    CASE WHEN TRY_CAST(cost AS DECIMAL(38,6)) < 0 OR TRY_CAST(cost AS DECIMAL(38,6)) > 99999999.99 THEN 'cost_range' END,
    CASE WHEN status IS NULL OR status NOT IN ('Completed', 'Pending', 'Cancelled', 'No-Show') THEN 'status_domain' END,
    CASE WHEN diagnosis IS NULL OR trim(diagnosis) = '' THEN 'diagnosis_missing' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM r
)
SELECT * FROM c WHERE len(reasons) > 0
"""

LATEST_APPOINTMENTS_CTE = """
latest AS (
  SELECT appointment_id, patient_id, hospital_id, TRY_CAST(cost AS DECIMAL(12,2)) AS cost, status, load_batch
  FROM appointments
  QUALIFY row_number() OVER (PARTITION BY appointment_id
    ORDER BY load_batch DESC, status DESC NULLS LAST, cost DESC NULLS LAST, patient_id DESC NULLS LAST) = 1
)"""

HOSPITAL_VISIT_SUMMARY_SQL = f"""
WITH {LATEST_APPOINTMENTS_CTE}
SELECT h.hospital_id, h.hospital_name, count(*) AS visits, CAST(sum(l.cost) AS DECIMAL(22,2)) AS total_fees,
       count(DISTINCT l.patient_id) AS distinct_patients, count(DISTINCT l.patient_id) > 1 AS multi_patient
FROM latest l JOIN hospitals h ON l.hospital_id = h.hospital_id GROUP BY h.hospital_id, h.hospital_name
"""

CLINIC_PATIENT_SPEND_SQL = f"""
WITH {LATEST_APPOINTMENTS_CTE},
p AS (SELECT DISTINCT patient_id, name FROM patients)
SELECT l.patient_id, p.name, CAST(sum(l.cost) AS DECIMAL(22,2)) AS total_cost, count(*) AS appointments
FROM latest l JOIN p ON l.patient_id = p.patient_id GROUP BY l.patient_id, p.name HAVING sum(l.cost) > 3000
"""

HEALTH_SNAPSHOT_ROLLBACK_SQL = f"""
WITH h AS ({HEALTH_SNAPSHOT_HISTORY_SQL})
SELECT * FROM h
UNION ALL
SELECT 7, 'RESTORE', TIMESTAMP '2025-06-01 00:00:00', row_count FROM h WHERE version = 0
"""

SNAPSHOT_RETENTION_SQL = f"""
WITH h AS ({HEALTH_SNAPSHOT_HISTORY_SQL}),
n AS (SELECT *, lead(snapshot_ts) OVER (ORDER BY version) AS next_ts FROM h)
SELECT version, row_count FROM n
WHERE next_ts IS NULL OR next_ts >= TIMESTAMP '2025-04-25 00:00:00' - INTERVAL 168 HOUR
"""

CLUSTER_APPOINTMENTS_BY_HOSPITAL_SQL = "SELECT * FROM appointments"


def patient_age_by_region(patients: DataFrame) -> DataFrame:
    """Mean age and number of distinct patients per patient region (repeated patient rows once)."""
    once = patients.dropDuplicates(["patient_id"])
    return once.groupBy("region").agg(
        F.avg("age").alias("avg_age"), F.count(F.lit(1)).alias("patients")
    )


def patient_age_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient mean age per region."""
    return patient_age_by_region(read_table(spark, tables_dir, "patients"))


PATIENT_AGE_BY_REGION_SQL = """
SELECT region, avg(age) AS avg_age, count(*) AS patients FROM (SELECT DISTINCT * FROM patients) GROUP BY region
"""
