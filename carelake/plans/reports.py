"""The reports as jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import findings as K
from ..operators import reports as R
from ..sources.tables import scan_table
from .common import reporting_moment


def weekend_audit(spark: SparkSession, root: str) -> DataFrame:
    """app_backend updates on Saturdays (the report as first written)."""
    return R.weekend_audit(scan_table(spark, root, "audit_logs"))


def weekend_audit_both_days(spark: SparkSession, root: str) -> DataFrame:
    """app_backend updates on Saturdays and Sundays."""
    return R.weekend_audit_both_days(scan_table(spark, root, "audit_logs"))


def maintenance_medications(spark: SparkSession, root: str) -> DataFrame:
    """Distinct daily-schedule drugs with more than two refills, sorted."""
    return R.maintenance_medications(scan_table(spark, root, "prescriptions"))


def age_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Patients past their 50th birthday per blood type and birth date, with age."""
    return R.age_cohort(scan_table(spark, root, "patients"), reporting_moment(spark))


def age_cohort_by_blood_type(spark: SparkSession, root: str) -> DataFrame:
    """Patients past their 50th birthday per blood type."""
    return R.age_cohort_by_blood_type(scan_table(spark, root, "patients"), reporting_moment(spark))


def diagnosis_medication_audit(spark: SparkSession, root: str) -> DataFrame:
    """Name, diagnosis and every drug of each patient with an E11.9 chart."""
    return R.diagnosis_medication_audit(scan_table(spark, root, "patients"),
                                        scan_table(spark, root, "medical_records"),
                                        scan_table(spark, root, "prescriptions"))


def diagnosis_medication_by_record(spark: SparkSession, root: str) -> DataFrame:
    """Name, diagnosis and drugs ordered on the E11.9 chart itself."""
    return R.diagnosis_medication_by_record(scan_table(spark, root, "patients"),
                                            scan_table(spark, root, "medical_records"),
                                            scan_table(spark, root, "prescriptions"))


def note_keyword_profile(spark: SparkSession, root: str) -> DataFrame:
    """Non-vaccination charts with 'pain' or 'acute' (case-sensitive), with author and snippet."""
    return R.note_keyword_profile(scan_table(spark, root, "providers"), scan_table(spark, root, "medical_records"))


def note_keyword_any_case(spark: SparkSession, root: str) -> DataFrame:
    """Non-vaccination charts with 'pain' or 'acute' in any case, with author and snippet."""
    return R.note_keyword_any_case(scan_table(spark, root, "providers"), scan_table(spark, root, "medical_records"))


def refill_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per daily-schedule drug: mean refills to one decimal and order count."""
    return R.refill_workload(scan_table(spark, root, "prescriptions"))


def low_volume_specialties(spark: SparkSession, root: str) -> DataFrame:
    """Specialties with 1 to 499 completed visits."""
    return R.low_volume_specialties(scan_table(spark, root, "providers"), scan_table(spark, root, "appointments"))


def idle_specialties(spark: SparkSession, root: str) -> DataFrame:
    """Specialties with fewer than five completed visits, zero included."""
    return R.idle_specialties(scan_table(spark, root, "providers"), scan_table(spark, root, "appointments"))


def encounter_density(spark: SparkSession, root: str) -> DataFrame:
    """Patients with more than three charts, name joined without a space."""
    return R.encounter_density(scan_table(spark, root, "patients"), scan_table(spark, root, "medical_records"))


def encounter_density_spaced(spark: SparkSession, root: str) -> DataFrame:
    """Patients with more than three charts, readable name."""
    return R.encounter_density_spaced(scan_table(spark, root, "patients"),
                                      scan_table(spark, root, "medical_records"))


def engagement_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Bookings, completed and lost visits per gender."""
    return R.engagement_by_gender(scan_table(spark, root, "patients"), scan_table(spark, root, "appointments"))


def engagement_rates(spark: SparkSession, root: str) -> DataFrame:
    """Engagement per gender with completed and lost shares."""
    return R.engagement_rates(scan_table(spark, root, "patients"), scan_table(spark, root, "appointments"))


def capacity_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Specialty leaderboard by truncated lost share, unbooked specialties first."""
    return R.capacity_leakage(scan_table(spark, root, "providers"), scan_table(spark, root, "appointments"))


def capacity_leakage_exact(spark: SparkSession, root: str) -> DataFrame:
    """Specialty leaderboard by lost share rounded to two decimals."""
    return R.capacity_leakage_exact(scan_table(spark, root, "providers"), scan_table(spark, root, "appointments"))


def leakage_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Specialties with the highest and lowest rate and the most lost visits."""
    return K.leakage_extremes(scan_table(spark, root, "providers"), scan_table(spark, root, "appointments"))


def findings_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of the ten reports."""
    t = {n: scan_table(spark, root, n) for n in
         ("patients", "providers", "appointments", "medical_records", "prescriptions", "audit_logs")}
    return K.findings_summary(**t, as_of=reporting_moment(spark))
