"""Audit, patient and provider analytics as jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit as A
from ..operators import care as C
from ..operators import followup, identity, risk, scheduling, sketches, utilization
from ..operators.patients import export_patient_records as nested_records
from ..sources.tables import scan_table
from .common import forecast_start, reporting_moment

__all__ = [
    "audit_activity_by_user_action",
    "off_hours_updates",
    "daily_access_volume_by_table",
    "audit_access_bursts",
    "patient_access_trail",
    "off_label_prescriptions",
    "diagnosis_mix_by_specialty",
    "patient_activity_profile",
    "provider_capacity_leakage",
    "monthly_specialty_leakage",
    "engagement_by_age_band",
    "charts_without_completed_visit",
    "completed_future_appointments",
    "patient_visit_sequence",
    "patient_diagnosis_history",
    "approx_distinct_records_per_user",
    "approx_provider_panel_size",
    "approx_patient_age_quantiles",
    "patient_identity_clusters",
    "no_show_risk_scores",
    "high_utilizer_risk",
    "slot_leakage",
    "provider_leakage_trend",
    "offer_released_slots",
    "prescription_refill_gaps",
    "audit_access_without_care_relationship",
    "export_patient_records",
    "monthly_refill_demand",
    "patient_retention_cohorts",
    "chronic_care_recalls",
    "polypharmacy_periods",
    "lost_visit_recovery",
    "reassign_inactive_provider_bookings",
]


def audit_activity_by_user_action(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_activity_by_user_action(scan_table(spark, root, "audit_logs"))


def off_hours_updates(spark: SparkSession, root: str) -> DataFrame:
    return A.off_hours_updates(scan_table(spark, root, "audit_logs"))


def daily_access_volume_by_table(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_access_volume_by_table(scan_table(spark, root, "audit_logs"))


def audit_access_bursts(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_access_bursts(scan_table(spark, root, "audit_logs"))


def patient_access_trail(spark: SparkSession, root: str) -> DataFrame:
    t = {n: scan_table(spark, root, n) for n in
         ("audit_logs", "patients", "appointments", "medical_records", "prescriptions")}
    return A.patient_access_trail(**t)


def off_label_prescriptions(spark: SparkSession, root: str) -> DataFrame:
    return C.off_label_prescriptions(scan_table(spark, root, "medical_records"),
                                     scan_table(spark, root, "prescriptions"))


def diagnosis_mix_by_specialty(spark: SparkSession, root: str) -> DataFrame:
    return C.diagnosis_mix_by_specialty(scan_table(spark, root, "providers"),
                                        scan_table(spark, root, "medical_records"))


def patient_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    t = {n: scan_table(spark, root, n) for n in ("patients", "appointments", "medical_records", "prescriptions")}
    return C.patient_activity_profile(**t)


def provider_capacity_leakage(spark: SparkSession, root: str) -> DataFrame:
    return C.provider_capacity_leakage(scan_table(spark, root, "providers"), scan_table(spark, root, "appointments"))


def monthly_specialty_leakage(spark: SparkSession, root: str) -> DataFrame:
    return C.monthly_specialty_leakage(scan_table(spark, root, "providers"), scan_table(spark, root, "appointments"))


def engagement_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    return C.engagement_by_age_band(scan_table(spark, root, "patients"), scan_table(spark, root, "appointments"),
                                    reporting_moment(spark))


def charts_without_completed_visit(spark: SparkSession, root: str) -> DataFrame:
    return C.charts_without_completed_visit(scan_table(spark, root, "medical_records"),
                                            scan_table(spark, root, "appointments"))


def completed_future_appointments(spark: SparkSession, root: str) -> DataFrame:
    return C.completed_future_appointments(scan_table(spark, root, "appointments"), reporting_moment(spark))


def patient_visit_sequence(spark: SparkSession, root: str) -> DataFrame:
    return C.patient_visit_sequence(scan_table(spark, root, "appointments"))


def patient_diagnosis_history(spark: SparkSession, root: str) -> DataFrame:
    return C.patient_diagnosis_history(scan_table(spark, root, "medical_records"))


def approx_distinct_records_per_user(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_records_per_user(scan_table(spark, root, "audit_logs"))


def approx_provider_panel_size(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_provider_panel_size(scan_table(spark, root, "providers"),
                                               scan_table(spark, root, "appointments"))


def approx_patient_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_patient_age_quantiles(scan_table(spark, root, "patients"), reporting_moment(spark))


def patient_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return identity.patient_identity_clusters(scan_table(spark, root, "patients"))


def no_show_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    return risk.no_show_risk_scores(scan_table(spark, root, "appointments"), scan_table(spark, root, "patients"),
                                    reporting_moment(spark))


def high_utilizer_risk(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's risk of needing many visits in the coming half year."""
    names = ("patients", "appointments", "medical_records")
    return utilization.high_utilizer_risk(**{n: scan_table(spark, root, n) for n in names}, as_of=forecast_start(spark))


def slot_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and lost share per ISO weekday and clock hour of the slot."""
    return C.slot_leakage(scan_table(spark, root, "appointments"))


def provider_leakage_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each clinician's monthly lost share against their trailing three-month mean."""
    return C.provider_leakage_trend(scan_table(spark, root, "providers"), scan_table(spark, root, "appointments"))


def offer_released_slots(spark: SparkSession, root: str) -> DataFrame:
    """Upcoming canceled slots, each offered to the clinician's next scheduled patient."""
    return scheduling.offer_released_slots(scan_table(spark, root, "appointments"), reporting_moment(spark))


def prescription_refill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Times in which patients had run out of a maintenance drug."""
    return followup.prescription_refill_gaps(scan_table(spark, root, "prescriptions"))


def audit_access_without_care_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Reads of patient data by clinician accounts that never treated the patient."""
    names = ("audit_logs", "provider_accounts", "patients", "appointments", "medical_records", "prescriptions")
    return A.audit_access_without_care_relationship(**{n: scan_table(spark, root, n) for n in names})


def export_patient_records(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's complete record as one nested document."""
    return nested_records(**{n: scan_table(spark, root, n) for n in
                             ("patients", "appointments", "medical_records", "prescriptions")})


def monthly_refill_demand(spark: SparkSession, root: str) -> DataFrame:
    """First fills and refills of each drug due per month."""
    return followup.monthly_refill_demand(scan_table(spark, root, "prescriptions"))


def patient_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's new patients who still come in the months after."""
    return followup.patient_retention_cohorts(scan_table(spark, root, "appointments"), reporting_moment(spark))


def chronic_care_recalls(spark: SparkSession, root: str) -> DataFrame:
    """Patients with a chronic diagnosis who were not seen lately and have no visit planned."""
    return followup.chronic_care_recalls(scan_table(spark, root, "patients"), scan_table(spark, root, "medical_records"),
                                         scan_table(spark, root, "appointments"), reporting_moment(spark))


def polypharmacy_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a patient has many different drugs at once."""
    return followup.polypharmacy_periods(scan_table(spark, root, "prescriptions"))


def lost_visit_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Lost visits and the later ones that made up for them."""
    return scheduling.lost_visit_recovery(scan_table(spark, root, "appointments"), scan_table(spark, root, "providers"),
                                          reporting_moment(spark))


def reassign_inactive_provider_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Upcoming bookings with clinicians who left, and a free colleague for each."""
    return scheduling.reassign_inactive_provider_bookings(
        scan_table(spark, root, "appointments"), scan_table(spark, root, "providers"), reporting_moment(spark))
