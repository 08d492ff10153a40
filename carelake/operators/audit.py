"""Analytics over the data-access log.

Audit extracts are delivered at least once: a re-delivered row is an exact
copy with the same log_id. Jobs that count accesses first keep one row per
log_id. That shuffle is keyed on log_id, which is near-unique, so it spreads
evenly even when one account (a batch service) owns a large share of the log;
the per-account aggregation that follows is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import hour_start, iso_weekday
from ..session import checkpoint_root

AUDIT_COLUMNS = ("log_id", "user_id", "action", "table_name", "record_id", "accessed_at")
WEEKEND = (6, 7)
# Tables whose rows belong to a patient, with their keys.
PATIENT_DATA = {"patients": "patient_id", "appointments": "appointment_id", "medical_records": "record_id",
                "prescriptions": "prescription_id"}


def distinct_log_rows(audit_logs: DataFrame, columns: Sequence[str] = AUDIT_COLUMNS) -> DataFrame:
    """One row per log_id, keeping only ``columns`` (log_id always included)."""
    cols = list(dict.fromkeys(["log_id", *columns]))
    return audit_logs.where(F.col("log_id").isNotNull()).select(*cols).dropDuplicates(["log_id"])


def audit_activity_by_user_action(audit_logs: DataFrame) -> DataFrame:
    """Per (user_id, action): distinct accesses, weekend accesses, first and last access."""
    rows = distinct_log_rows(audit_logs, ("user_id", "action", "accessed_at"))
    return rows.groupBy("user_id", "action").agg(
        F.count(F.lit(1)).alias("accesses"),
        F.count_if(iso_weekday("accessed_at").isin(*WEEKEND)).alias("weekend_accesses"),
        F.min("accessed_at").alias("first_access"),
        F.max("accessed_at").alias("last_access"),
    )


def off_hours_updates(audit_logs: DataFrame, actions: Sequence[str] = ("INSERT", "UPDATE", "DELETE"),
                      open_hour: int = 8, close_hour: int = 18) -> DataFrame:
    """Data changes outside Monday-Friday ``open_hour``-``close_hour``, every account.

    The weekend audit covers one account and one day; this is the business
    need behind it. Filters run before the per-log_id deduplication, so only
    matching rows are shuffled.
    """
    ts = F.col("accessed_at")
    outside = iso_weekday(ts).isin(*WEEKEND) | (F.hour(ts) < open_hour) | (F.hour(ts) >= close_hour)
    hits = audit_logs.where(F.col("action").isin(*actions) & ts.isNotNull() & outside)
    return distinct_log_rows(hits)


def daily_access_volume_by_table(audit_logs: DataFrame) -> DataFrame:
    """Per (access_date, table_name): distinct accesses, distinct users, distinct updates."""
    rows = distinct_log_rows(
        audit_logs.where(F.col("accessed_at").isNotNull()), ("user_id", "action", "table_name", "accessed_at")
    )
    return rows.groupBy(F.to_date("accessed_at").alias("access_date"), "table_name").agg(
        F.count(F.lit(1)).alias("accesses"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_if(F.col("action") == "UPDATE").alias("updates"),
    )


def audit_access_bursts(audit_logs: DataFrame, min_accesses: int = 50) -> DataFrame:
    """Account-hours with at least ``min_accesses`` distinct accesses, with their updates."""
    rows = distinct_log_rows(audit_logs.where(F.col("user_id").isNotNull()), ("user_id", "action", "accessed_at"))
    return (
        rows.where(F.col("accessed_at").isNotNull())
        .groupBy("user_id", hour_start("accessed_at").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("accesses"),
            F.count_if(F.col("action") == "UPDATE").alias("updates"),
        )
        .where(F.col("accesses") >= min_accesses)
    )


def access_targets(patients: DataFrame, appointments: DataFrame, medical_records: DataFrame,
                   prescriptions: DataFrame) -> DataFrame:
    """(table_number, record_id, patient_id) for every row an audit entry can point at.

    Tables are numbered from 1 in the order of ``PATIENT_DATA``. Re-delivered
    copies of a row collapse map-side, so they cannot multiply the join output.
    A reused key keeps one row for each of its patients.
    """
    tables = (patients, appointments, medical_records, prescriptions)
    parts = [
        df.where(F.col(key).isNotNull() & F.col("patient_id").isNotNull()).select(
            F.lit(number).alias("table_number"), F.col(key).alias("record_id"), "patient_id")
        for number, (df, key) in enumerate(zip(tables, PATIENT_DATA.values()), 1)
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def patient_access_trail(audit_logs: DataFrame, patients: DataFrame, appointments: DataFrame,
                         medical_records: DataFrame, prescriptions: DataFrame, keep_record: bool = False) -> DataFrame:
    """Resolve each audit entry to the patient whose row it touched; ``keep_record`` adds that row's record_id.

    Audit rows are first reduced to one per log_id (copies arrive again), then
    joined on table and record_id to the distinct targets. Neither side is
    grouped on just these two columns, so both are shuffled for the join and
    adaptive execution splits the partition of a record that is read very often.
    The shuffled rows carry the number of their table instead of its name.
    """
    targets = access_targets(patients, appointments, medical_records, prescriptions)
    names = F.array(*map(F.lit, PATIENT_DATA))
    entries = distinct_log_rows(
        audit_logs.where(F.col("record_id").isNotNull() & F.col("table_name").isin(*PATIENT_DATA))
        .withColumn("table_number", F.array_position(names, F.col("table_name")).cast("int")),
        ("user_id", "action", "table_number", "record_id", "accessed_at"),
    )
    return entries.join(targets, ["table_number", "record_id"]).select(
        "patient_id", "log_id", "user_id", "action", F.element_at(names, F.col("table_number")).alias("table_name"),
        *["record_id"] * keep_record, "accessed_at"
    )


def audit_access_without_care_relationship(audit_logs: DataFrame, provider_accounts: DataFrame, patients: DataFrame,
                                           appointments: DataFrame, medical_records: DataFrame,
                                           prescriptions: DataFrame) -> DataFrame:
    """Reads of a patient's data by clinician accounts none of whose clinicians ever treated that patient.

    An account can belong to many clinicians and a clinician can have many
    accounts. So the relationship is looked up once for each account and patient,
    not for each read, and on (clinician, patient), which spreads busy accounts.
    """
    spark = audit_logs.sparkSession
    checkpoint_root(spark)
    links = provider_accounts.where("user_id is not null and provider_id is not null").select("user_id", "provider_id").distinct()
    reads = audit_logs.where(F.col("action") == "SELECT").join(links.select("user_id").distinct(), "user_id", "left_semi")
    trail = patient_access_trail(reads.select(*audit_logs.columns), patients, appointments, medical_records, prescriptions,
                                 keep_record=True).checkpoint()
    treated = (
        appointments.select("provider_id", "patient_id").unionByName(medical_records.select("provider_id", "patient_id"))
        .where("provider_id is not null and patient_id is not null").distinct()
    )
    known = trail.select("user_id", "patient_id").distinct().join(links, "user_id").join(
        treated, ["provider_id", "patient_id"], "left_semi").select("user_id", "patient_id").distinct()
    return trail.join(known.checkpoint(), ["user_id", "patient_id"], "left_anti").select(
        "log_id", "user_id", "patient_id", "table_name", "record_id", "accessed_at")
