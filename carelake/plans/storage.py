"""Load, reload, layout, view and publishing jobs."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import integrity as I
from ..operators import labels
from ..operators import patients as P
from ..operators import reports as R
from ..sources import layouts
from ..sources.runs import finish_run, new_run, point_tables, write_table
from ..sources.tables import count_rows, load_tables, read_written, register_views, replace_tables, scan_table, table_path
from .common import output_database, output_root, reporting_moment

__all__ = [
    "ingest_clinic_extracts",
    "reload_clinic_tables",
    "write_clustered_layouts",
    "register_clinic_views",
    "scan_clinic_table",
    "publish_clinic_reports",
    "merge_duplicate_patients",
    "deidentify_clinic_tables",
    "standardize_clinic_labels",
]


def ingest_clinic_extracts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Read the six raw extracts with their declared schemas, collapse exact copies,
    write query-ready tables (replacing any partial earlier run) and audit them.

    Returns table_name, rows_read, rows_written and violations, the number of
    integrity-report rows for that table computed on the written tables.
    """
    out = new_run(out_root or output_root(spark, "ingest"))
    raw = load_tables(spark, root)
    written = read_written(spark, replace_tables(I.collapse_copies(raw), out))
    finish_run(spark, out)
    read = count_rows(raw, count_label="rows_read")
    kept = count_rows(written, count_label="rows_written")
    violations = I.integrity_report(written).groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
    return (
        read.join(kept, "table_name")
        .join(violations, "table_name", "left")
        .select("table_name", "rows_read", "rows_written",
                F.coalesce("violations", F.lit(0).cast("long")).alias("violations"))
    )


def reload_clinic_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write all six tables anew and let the named tables follow; rows read back per table."""
    out = new_run(out_root or output_root(spark, "reload"))
    folders = replace_tables(load_tables(spark, root), out)
    finish_run(spark, out)
    point_tables(spark, folders, output_database(spark))
    return count_rows(read_written(spark, folders))


def write_clustered_layouts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store bookings, charts and audit rows in their access-path layouts; rows read back per table."""
    out = new_run(out_root or output_root(spark, "layouts"))
    folders = {name: layouts.write_clustered(scan_table(spark, root, name), out, name)
               for name in layouts.CLUSTER_KEYS}
    finish_run(spark, out)
    return count_rows(read_written(spark, folders))


def register_clinic_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the six typed tables as views named after them; one row per view."""
    return register_views(load_tables(spark, root))


def scan_clinic_table(spark: SparkSession, root: str, name: str = "audit_logs") -> DataFrame:
    """Read one stored table with its declared schema."""
    return scan_table(spark, root, name)


REPORTS = (
    "weekend_audit",
    "maintenance_medications",
    "age_cohort",
    "diagnosis_medication_audit",
    "note_keyword_profile",
    "refill_workload",
    "low_volume_specialties",
    "encounter_density",
    "engagement_by_gender",
    "capacity_leakage",
)


def report_frames(spark: SparkSession, root: str, as_of=None) -> dict[str, DataFrame]:
    """The ten reports with default parameters, as lazy DataFrames."""
    t = load_tables(spark, root)
    as_of = as_of or reporting_moment(spark)
    return {
        "weekend_audit": R.weekend_audit(t["audit_logs"]),
        "maintenance_medications": R.maintenance_medications(t["prescriptions"]),
        "age_cohort": R.age_cohort(t["patients"], as_of),
        "diagnosis_medication_audit": R.diagnosis_medication_audit(t["patients"], t["medical_records"],
                                                                   t["prescriptions"]),
        "note_keyword_profile": R.note_keyword_profile(t["providers"], t["medical_records"]),
        "refill_workload": R.refill_workload(t["prescriptions"]),
        "low_volume_specialties": R.low_volume_specialties(t["providers"], t["appointments"]),
        "encounter_density": R.encounter_density(t["patients"], t["medical_records"]),
        "engagement_by_gender": R.engagement_by_gender(t["patients"], t["appointments"]),
        "capacity_leakage": R.capacity_leakage(t["providers"], t["appointments"]),
    }


def publish_clinic_reports(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write each report to a folder named after it and let the named tables follow; rows written per report."""
    out = new_run(out_root or output_root(spark, "reports"))
    frames = report_frames(spark, root)
    folders = {name: write_table(frames[name], f"{out}/{name}") for name in REPORTS}
    finish_run(spark, out)
    point_tables(spark, folders, output_database(spark))
    return count_rows({name: spark.read.parquet(folder) for name, folder in folders.items()}, label="report")


PATIENT_TABLES = ("patients", "appointments", "medical_records", "prescriptions")


def merge_duplicate_patients(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the patient tables with repeated registrations merged; the merged patients with the size of their history."""
    out = new_run(out_root or output_root(spark, "merged-patients"))
    merged = P.merge_duplicate_patients(**load_tables(spark, root, PATIENT_TABLES))
    written = {name: spark.read.schema(df.schema).parquet(write_table(df, table_path(out, name))) for name, df in merged.items()}
    finish_run(spark, out)
    return P.history_sizes(written)


def deidentify_clinic_tables(spark: SparkSession, root: str, out_root: str | None = None, secret: bytes | None = None) -> DataFrame:
    """Write research copies without identities and return the charts.

    The secret comes from the environment variable CARELAKE_PSEUDONYM_SECRET. Without one, a new
    secret is drawn for this run and forgotten, so copies of two runs cannot be linked.
    """
    secret = secret or os.environ.get("CARELAKE_PSEUDONYM_SECRET", "").encode() or secrets.token_bytes(32)
    out = new_run(out_root or output_root(spark, "research"))
    copies = P.deidentified_tables(**load_tables(spark, root, PATIENT_TABLES), as_of=reporting_moment(spark), secret=secret)
    folders = {name: write_table(df, table_path(out, name)) for name, df in copies.items()}
    finish_run(spark, out)
    return spark.read.schema(copies["medical_records"].schema).parquet(folders["medical_records"]).select(
        "subject_id", "chart_id", "birth_year", "gender", "visit_year", "type_of_record", "diagnosis_code")


def standardize_clinic_labels(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the clinic tables with one spelling per label; the values that changed and how many rows held them."""
    out = new_run(out_root or output_root(spark, "standard-labels"))
    tables = load_tables(spark, root, ("patients", "providers", "appointments", "medical_records", "prescriptions"))
    found = labels.all_label_changes(tables)
    changes = spark.read.schema(found.schema).parquet(write_table(found, f"{out}/label_changes"))
    replace_tables(labels.standardized_tables(tables, changes), out)
    finish_run(spark, out)
    return changes
