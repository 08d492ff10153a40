"""Relations that must hold between jobs, checked on the generated and the odd tables."""

import pytest
from pyspark.sql import functions as F

from carelake.operators import integrity as I
from carelake.plans import analytics, integrity, reports
from carelake.sources.tables import load_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def _sub_multiset(small, big):
    return small.exceptAll(big).count() == 0


def test_weekend_audit_is_within_both_days(spark, root):
    one, both = reports.weekend_audit(spark, root), reports.weekend_audit_both_days(spark, root)
    assert _sub_multiset(one, both)
    assert both.where(F.weekday("accessed_at") < 5).count() == 0


def test_case_sensitive_notes_are_within_any_case(spark, root):
    assert _sub_multiset(reports.note_keyword_profile(spark, root), reports.note_keyword_any_case(spark, root))


def test_cohort_totals_agree(spark, root):
    a = reports.age_cohort(spark, root).agg(F.sum("total_patient")).first()[0]
    b = reports.age_cohort_by_blood_type(spark, root).agg(F.sum("total_patient")).first()[0]
    assert a == b


def test_engagement_outcomes_within_totals_and_bands_add_up(spark, root):
    g = reports.engagement_by_gender(spark, root)
    assert g.where(F.col("completed_visit") + F.col("lost_visit") > F.col("total_visit")).count() == 0
    bands = analytics.engagement_by_age_band(spark, root)
    assert _rows(g.agg(*[F.sum(c) for c in ("total_visit", "completed_visit", "lost_visit")])) == _rows(
        bands.agg(*[F.sum(c) for c in ("total_visit", "completed_visit", "lost_visit")]))


def test_provider_rows_sum_to_specialty_rows(spark, root):
    per = analytics.provider_capacity_leakage(spark, root).groupBy("specialty").agg(
        *[F.sum(c).alias(c) for c in ("total_visit", "completed_visit", "lost_visit")])
    board = reports.capacity_leakage(spark, root).select("specialty", "total_visit", "completed_visit", "lost_visit")
    assert _rows(per) == _rows(board)


def test_monthly_rows_sum_to_dated_bookings(spark, root):
    months = analytics.monthly_specialty_leakage(spark, root).groupBy("specialty").agg(F.sum("total_visit"))
    t = load_tables(spark, root, ("providers", "appointments"))
    dated = (t["appointments"].where(F.col("appointment_date").isNotNull())
             .join(t["providers"].select("provider_id", "specialty"), "provider_id")
             .groupBy("specialty").agg(F.count(F.lit(1))))
    assert _rows(months) == _rows(dated)


def test_integrity_report_is_the_sum_of_the_checks(spark, root):
    t = load_tables(spark, root)
    parts = [I.check_primary_keys(t), I.check_unique_values(t), I.check_foreign_keys(t), I.check_enum_labels(t),
             I.check_text_lengths(t), I.check_prescription_patient(t)]
    report = integrity.integrity_report(spark, root)
    assert report.count() == sum(p.count() for p in parts)
    assert report.count() == report.distinct().count()


def test_diagnosis_shares_sum_to_one(spark, root):
    sums = analytics.diagnosis_mix_by_specialty(spark, root).groupBy("specialty").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums.collect())


def test_diagnosis_history_counts_every_chart_once(spark, root):
    total = analytics.patient_diagnosis_history(spark, root).agg(F.sum("charts")).first()[0]
    charts = load_tables(spark, root, ("medical_records",))["medical_records"]
    want = charts.where(F.col("patient_id").isNotNull() & F.col("diagnosis_code").isNotNull()).select(
        "record_id").distinct().count()
    assert total == want


def test_bursts_shrink_as_threshold_rises(spark, root):
    from carelake.operators.audit import audit_access_bursts

    logs = load_tables(spark, root, ("audit_logs",))["audit_logs"]
    low = {tuple(r) for r in audit_access_bursts(logs, 5).collect()}
    high = {tuple(r) for r in audit_access_bursts(logs, 10).collect()}
    assert high <= low and len(low) > len(high)


def test_activity_counts_sum_to_distinct_logs(spark, root):
    total = analytics.audit_activity_by_user_action(spark, root).agg(F.sum("accesses")).first()[0]
    logs = load_tables(spark, root, ("audit_logs",))["audit_logs"]
    assert total == logs.select("log_id").distinct().count()


def test_visit_numbers_are_consecutive_per_patient(spark, root):
    seq = analytics.patient_visit_sequence(spark, root)
    per = seq.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"), F.max("visit_number").alias("m"),
                                        F.min("visit_number").alias("lo"))
    assert per.where((F.col("n") != F.col("m")) | (F.col("lo") != 1)).count() == 0
    assert seq.where((F.col("visit_number") == 1) != F.col("days_since_previous").isNull()).count() == 0
