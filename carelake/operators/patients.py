"""Whole-patient jobs: merging repeated registrations, exporting records, de-identified research copies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import completed_years, date_lit
from ..functions.pseudonyms import stand_in
from ..session import scratch_path
from ..sources.runs import write_table
from .identity import connected_labels, link_edges

CHILD_TABLES = {"appointments": "appointment_id", "medical_records": "record_id", "prescriptions": "prescription_id"}


def merged_patients(patients: DataFrame, moved: DataFrame) -> DataFrame:
    """One row per group of registrations, with ``registrations``, the number of them.

    ``moved`` has patient_id and kept_id, the group's smallest id, for the ids
    that change. Every other column takes the group's first non-NULL value by
    ascending id, by itself.
    """
    def first_value(name: str) -> Column:
        return F.min(F.when(F.col(name).isNotNull(), F.struct("patient_id", name)))[name].alias(name)

    others = [c for c in patients.columns if c != "patient_id"]
    joined = moved.groupBy(F.col("kept_id").alias("label")).agg(F.count("patient_id").alias("joined"))
    kept = patients.where("patient_id is not null").join(moved, "patient_id", "left")
    return kept.groupBy(F.coalesce("kept_id", "patient_id").alias("label")).agg(
        *[first_value(c) for c in others]
    ).join(joined, "label", "left").select(
        F.col("label").alias("patient_id"), *others, (F.coalesce("joined", F.lit(0)) + 1).alias("registrations"))


def merge_duplicate_patients(patients: DataFrame, appointments: DataFrame, medical_records: DataFrame,
                             prescriptions: DataFrame) -> dict[str, DataFrame]:
    """The four tables after repeated registrations of a person became one patient.

    Registrations are linked by e-mail, or by names and birth date, to any
    depth. Only ids that change are looked up in the tables. They are stored
    first, so Spark knows their size and spares the tables a shuffle while they
    are few. Copies collapse to one row; NULL and unknown patient ids stay.
    """
    groups = connected_labels(patients.where("patient_id is not null").select("patient_id"), link_edges(patients))
    moved = groups.where("patient_id != label").select("patient_id", F.col("label").alias("kept_id"))
    moved = patients.sparkSession.read.schema(moved.schema).parquet(
        write_table(moved, scratch_path(patients.sparkSession, "moved-patients")))
    out = {"patients": merged_patients(patients, moved)}
    children = {"appointments": appointments, "medical_records": medical_records, "prescriptions": prescriptions}
    for name, df in children.items():
        out[name] = df.dropDuplicates([CHILD_TABLES[name]]).join(moved, "patient_id", "left").withColumn(
            "patient_id", F.coalesce("kept_id", "patient_id")).select(*df.columns)
    return out


def history_sizes(merged: Mapping[str, DataFrame]) -> DataFrame:
    """Merged patients with the number of bookings, charts and prescriptions each one holds."""
    out = merged["patients"]
    for name, label in (("appointments", "bookings"), ("medical_records", "charts"), ("prescriptions", "prescriptions")):
        held = merged[name].groupBy("patient_id").agg(F.count(CHILD_TABLES[name]).alias(label))
        out = out.join(held, "patient_id", "left").fillna(0, [label])
    return out


def export_patient_records(patients: DataFrame, appointments: DataFrame, medical_records: DataFrame,
                           prescriptions: DataFrame) -> DataFrame:
    """One nested document per patient: names, birth date, bookings, charts and drug orders.

    Each list is sorted by its key and holds every row once, unchanged. All four
    tables are grouped by patient, so they are shuffled once each.
    """
    out = patients.select("patient_id", "first_name", "last_name", "date_of_birth")
    for df, name, key in ((appointments, "bookings", "appointment_id"), (medical_records, "charts", "record_id"),
                          (prescriptions, "prescriptions", "prescription_id")):
        fields = [key, *[c for c in df.columns if c not in (key, "patient_id")]]
        entries = df.where("patient_id is not null").groupBy("patient_id").agg(
            F.sort_array(F.collect_set(F.struct(*fields))).alias(name))
        out = out.join(entries, "patient_id", "left").withColumn(name, F.coalesce(name, F.array().cast(entries.schema[name].dataType)))
    return out


def deidentified_tables(patients: DataFrame, appointments: DataFrame, medical_records: DataFrame,
                        prescriptions: DataFrame, as_of, secret: bytes) -> dict[str, DataFrame]:
    """Research copies that no longer identify anyone but can still be joined.

    Keys become stand-ins that only ``secret`` can reproduce. Names, e-mails,
    free text and directions go; dates keep their year. The birth year of anyone
    who has completed 90 years by ``as_of`` is left out.
    """
    old = completed_years("date_of_birth", date_lit(as_of)) >= 90
    subject = stand_in("patient_id", "patient", secret).alias("subject_id")
    clinician = stand_in("provider_id", "provider", secret).alias("clinician_id")
    chart = stand_in("record_id", "chart", secret).alias("chart_id")
    people = patients.select("patient_id", F.when(~old, F.year("date_of_birth")).alias("birth_year"), "gender", "blood_type",
                             F.year("created_at").alias("registration_year"))
    charts = medical_records.dropDuplicates(["record_id"]).join(people.select("patient_id", "birth_year", "gender"), "patient_id", "left")
    return {
        "patients": people.select(subject, "birth_year", "gender", "blood_type", "registration_year"),
        "appointments": appointments.dropDuplicates(["appointment_id"]).select(
            stand_in("appointment_id", "booking", secret).alias("booking_id"), subject, clinician,
            F.year("appointment_date").alias("booking_year"), "status"),
        "medical_records": charts.select(subject, chart, "birth_year", "gender", F.year("visit_date").alias("visit_year"),
                                         "type_of_record", "diagnosis_code"),
        "prescriptions": prescriptions.dropDuplicates(["prescription_id"]).select(
            stand_in("prescription_id", "order", secret).alias("order_id"), chart, subject, "medication_name",
            F.year("start_date").alias("start_year"), "refills_allowed"),
    }
