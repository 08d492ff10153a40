"""Headline figures derived from the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import reports as R


def _metrics(report: DataFrame, **aggregates: Column) -> DataFrame:
    """One row for each named aggregate, all from a single pass over the report."""
    totals = report.agg(*[agg.cast("long").alias(name) for name, agg in aggregates.items()])
    return totals.unpivot([], list(aggregates), "metric", "value")


def findings_summary(patients: DataFrame, providers: DataFrame, appointments: DataFrame,
                     medical_records: DataFrame, prescriptions: DataFrame, audit_logs: DataFrame,
                     as_of=None) -> DataFrame:
    """One row per headline metric, each computed from a report with default parameters.

    Every report is aggregated once, and a union lets one action run them all.
    A least or greatest over an empty report is NULL.
    """
    rows = F.count(F.lit(1))
    parts = [
        _metrics(R.weekend_audit(audit_logs), weekend_updates=rows),
        _metrics(R.maintenance_medications(prescriptions), maintenance_medications=rows),
        _metrics(R.age_cohort(patients, as_of), cohort_patients=F.sum("total_patient")),
        _metrics(R.diagnosis_medication_audit(patients, medical_records, prescriptions), diagnosis_medication_pairs=rows),
        _metrics(R.note_keyword_profile(providers, medical_records), keyword_notes=rows),
        _metrics(R.encounter_density(patients, medical_records), dense_patients=rows,
                 dense_records_min=F.min("total_records"), dense_records_max=F.max("total_records")),
        _metrics(R.refill_workload(prescriptions), refill_orders_min=F.min("total_prescriptions"),
                 refill_orders_max=F.max("total_prescriptions")),
    ]
    return reduce(DataFrame.unionByName, parts)


def leakage_extremes(providers: DataFrame, appointments: DataFrame) -> DataFrame:
    """Specialties at the highest and lowest truncated leakage rate and with the most lost visits.

    The leaderboard has one row per specialty. Each extreme is found with a
    global aggregate and matched back by an equi-join on the value itself, so
    ties give one row each and NULL rates never match.
    """
    board = R.capacity_by_specialty(providers, appointments)
    hi = board.agg(F.max("leakage_rate").alias("leakage_rate"))
    lo = board.agg(F.min("leakage_rate").alias("leakage_rate"))
    most = board.agg(F.max("lost_visit").alias("lost_visit"))
    return (
        board.join(hi, "leakage_rate").select(F.lit("highest_rate").alias("label"), "specialty",
                                              F.col("leakage_rate").alias("value"))
        .unionByName(board.join(lo, "leakage_rate").select(F.lit("lowest_rate").alias("label"), "specialty",
                                                           F.col("leakage_rate").alias("value")))
        .unionByName(board.join(most, "lost_visit").select(F.lit("most_lost").alias("label"), "specialty",
                                                           F.col("lost_visit").cast("double").alias("value")))
    )
