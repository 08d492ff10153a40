"""Integrity jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..operators import integrity as I
from ..sources.runs import finish_run, latest_run, new_run, write_table
from ..sources.tables import count_rows, load_tables, read_written, replace_tables, table_path
from .common import output_root

__all__ = [
    "check_primary_keys",
    "check_unique_values",
    "check_foreign_keys",
    "check_enum_labels",
    "check_text_lengths",
    "check_prescription_patient",
    "integrity_report",
    "quarantine_bad_rows",
]


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return I.check_primary_keys(load_tables(spark, root))


def check_unique_values(spark: SparkSession, root: str) -> DataFrame:
    return I.check_unique_values(load_tables(spark, root, ("patients", "providers")))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return I.check_foreign_keys(
        load_tables(spark, root, ("patients", "providers", "appointments", "medical_records", "prescriptions"))
    )


def check_enum_labels(spark: SparkSession, root: str) -> DataFrame:
    return I.check_enum_labels(load_tables(spark, root, ("appointments", "medical_records")))


def check_text_lengths(spark: SparkSession, root: str) -> DataFrame:
    return I.check_text_lengths(
        load_tables(spark, root, ("patients", "providers", "medical_records", "prescriptions", "audit_logs"))
    )


def check_prescription_patient(spark: SparkSession, root: str) -> DataFrame:
    return I.check_prescription_patient(load_tables(spark, root, ("medical_records", "prescriptions")))


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return I.integrity_report(load_tables(spark, root))


def quarantine_bad_rows(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Collapse copies, then split each table into clean and quarantined rows.

    Each table without copies is stored once, so every rule reads that copy.
    The split tables are written to ``<table>.parquet`` in a new run folder,
    partitioned by ``row_status``: the ``row_status=clean`` folder holds the
    clean rows unchanged, ``row_status=quarantined`` the rule-breaking rows
    with their ``rules``. The quarantine index is written first and read
    back, so the split and the returned rows come from one materialised
    result. Returns the index: one row per quarantined (table_name, row_key)
    with its sorted rules.
    """
    out = new_run(out_root or output_root(spark, "quarantine"))
    collapsed = read_written(spark, replace_tables(I.collapse_copies(load_tables(spark, root)), f"{out}/collapsed"))
    index_path = f"{out}/quarantine_index"
    index = spark.read.parquet(write_table(I.quarantine_index(collapsed), index_path))
    for name, labelled in I.label_rows(collapsed, index).items():
        write_table(labelled, table_path(out, name), partition_by=["row_status"])
    finish_run(spark, out)
    return index


def read_split(spark: SparkSession, out_root: str, name: str, status: str = "clean") -> DataFrame:
    """Read the clean (declared columns) or quarantined (plus ``rules``) rows of a split table.

    The status is a folder column, so the filter reads only that folder; a
    status with no rows gives an empty result.
    """
    declared = S.schema_of(name)
    schema = T.StructType([*declared.fields, T.StructField("rules", T.ArrayType(T.StringType())),
                           T.StructField("row_status", T.StringType())])
    df = spark.read.schema(schema).parquet(table_path(latest_run(spark, out_root), name))
    df = df.where(F.col("row_status") == status)
    cols = [f.name for f in declared.fields]
    return df.select(*cols) if status == "clean" else df.select(*cols, "rules")


def delete_patients(spark: SparkSession, root: str, patient_ids: DataFrame, out_root: str | None = None) -> DataFrame:
    """Delete the listed patients with their charts and orders into a new location.

    If any booking still refers to a listed patient the deletion is refused:
    the blocking bookings are written to ``<out>/blockers`` and no table is
    written. Otherwise the three tables the cascade changes are written to
    a new run folder (never over ``root``); the other three stay at ``root`` as they are.
    Returns one row per table: table_name, rows_before, rows_after, blocked.
    """
    out = new_run(out_root or output_root(spark, "cascade_delete"))
    tables = load_tables(spark, root)
    ids_path = f"{out}/patient_ids"
    ids = spark.read.parquet(write_table(patient_ids.select(F.col("patient_id").cast("long")), ids_path))
    blockers, survivors = I.cascade_delete(tables, ids)
    blocked = blockers.limit(1).count() > 0
    after = dict(tables)
    if blocked:
        write_table(blockers, f"{out}/blockers")
    else:
        after.update(read_written(spark, {name: write_table(df, table_path(out, name)) for name, df in survivors.items()}))
    finish_run(spark, out)
    before = count_rows(tables, count_label="rows_before")
    return before.join(count_rows(after, count_label="rows_after"), "table_name").select(
        "table_name", "rows_before", "rows_after", F.lit(blocked).alias("blocked")
    )
