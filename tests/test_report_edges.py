"""Reports on small hand-built tables that pin down boundary behaviour."""

import datetime as dt

from pyspark.sql import functions as F

from carelake import schema as S
from carelake.functions.dates import completed_years
from carelake.operators import findings
from carelake.operators import reports as R

D, T = dt.date, dt.datetime
# Names, notes and bookings below are made up for the tests.


def df(spark, name, rows):
    return spark.createDataFrame(rows, S.SCHEMAS[name])


def test_weekend_audit_day_boundaries(spark):
    times = [T(2024, 1, 5, 23, 59, 59), T(2024, 1, 6), T(2024, 1, 7, 12), T(2024, 1, 8)]
    logs = df(spark, "audit_logs", [(i, "app_backend", "UPDATE", "patients", 1, t) for i, t in enumerate(times)]
              + [(9, "app_backend", "update", "patients", 1, times[1]), (10, "App_backend", "UPDATE", "x", 1, times[1])])
    assert [r.log_id for r in R.weekend_audit(logs).collect()] == [1]
    assert sorted(r.log_id for r in R.weekend_audit_both_days(logs).collect()) == [1, 2]


def test_maintenance_medications_needs_daily_and_refills(spark):
    rx = df(spark, "prescriptions", [
        (1, 1, 1, "Metformin", "500mg", "Twice DAILY", D(2024, 1, 1), 3),
        (2, 1, 1, "Lisinopril", "10mg", "daily", D(2024, 1, 1), 2),
        (3, 1, 1, "Ibuprofen", "600mg", "daily", D(2024, 1, 1), None),
        (4, 1, 1, None, "x", "Daily", D(2024, 1, 1), 4),
        (5, 1, 1, "metformin", "x", "daily", D(2024, 1, 1), 4),
    ])
    assert [r.medication_name for r in R.maintenance_medications(rx).collect()] == ["Metformin", "metformin", None]


def test_age_cohort_birthday_boundaries(spark):
    pts = df(spark, "patients", [
        (1, "a", "b", D(1974, 1, 31), "F", None, "A+", None),
        (2, "a", "b", D(1974, 2, 1), "F", None, "A+", None),
        (3, "a", "b", None, "F", None, "A+", None),
    ])
    got = R.age_cohort(pts, "2024-02-01").collect()
    assert [(r.date_of_birth, r.age, r.total_patient) for r in got] == [(D(1974, 1, 31), 50, 1)]
    leap = df(spark, "patients", [(1, "a", "b", D(1974, 2, 28), "F", None, None, None)])
    assert R.age_cohort(leap, "2024-02-29").count() == 1
    assert R.age_cohort_by_blood_type(pts, "2024-02-01").collect()[0].total_patient == 1


def test_completed_years_on_leap_birthday(spark):
    row = spark.range(1).select(completed_years(F.lit(D(1976, 2, 29)), F.lit(D(2026, 2, 28))).alias("y")).first()
    assert row.y == 49


def test_diagnosis_medication_link_by_patient_or_chart(spark):
    pts = df(spark, "patients", [(1, "Ada", None, None, None, None, None, None),
                                 (2, "Bo", "Li", None, None, None, None, None),
                                 (3, "Bo", "Li", None, None, None, None, None)])
    charts = df(spark, "medical_records", [
        (10, 1, 1, D(2024, 1, 1), "visit_note", "E11.9", "T2D", "n"),
        (11, 1, 1, D(2024, 1, 2), "visit_note", "G43.909", "Migraine", "n"),
        (12, 2, 1, D(2024, 1, 2), "visit_note", "E11.9", "T2D", "n"),
        (13, 3, 1, D(2024, 1, 2), "visit_note", "E11.9", "T2D", "n"),
    ])
    rx = df(spark, "prescriptions", [
        (1, 10, 1, "Metformin", "", "", None, 0), (2, 11, 1, "Sumatriptan", "", "", None, 0),
        (3, 12, 2, "Metformin", "", "", None, 0), (4, 13, 3, "Metformin", "", "", None, 0),
    ])
    by_patient = sorted(tuple(r) for r in R.diagnosis_medication_audit(pts, charts, rx).collect())
    assert by_patient == [("Ada ", "T2D", "E11.9", "Metformin"), ("Ada ", "T2D", "E11.9", "Sumatriptan"),
                          ("Bo Li", "T2D", "E11.9", "Metformin")]
    by_chart = sorted(tuple(r) for r in R.diagnosis_medication_by_record(pts, charts, rx).collect())
    assert by_chart == [("Ada ", "T2D", "E11.9", "Metformin"), ("Bo Li", "T2D", "E11.9", "Metformin")]


def test_note_keywords_case_and_null_type(spark):
    staff = df(spark, "providers", [(1, "Ann", "Yu", "Neurology", "MD1", True)])
    charts = df(spark, "medical_records", [
        (1, 1, 1, None, "visit_note", None, None, "Acute flare"),
        (2, 1, 1, None, "visit_note", None, None, "painless"),
        (3, 1, 1, None, None, None, None, "pain"),
        (4, 1, 1, None, "vaccination", None, None, "pain"),
        (5, 1, 1, None, "imaging", None, None, "x" * 60 + "pain"),
    ])
    assert sorted(r.note_snippet for r in R.note_keyword_profile(staff, charts).collect()) == ["painless", "x" * 50]
    assert R.note_keyword_any_case(staff, charts).count() == 3


def test_refill_mean_rounds_half_up(spark):
    rx = df(spark, "prescriptions", [(i, 1, 1, "Metformin", "", "daily", None, r)
                                     for i, r in enumerate([2, 2, 2, 3, None])])
    row = R.refill_workload(rx).first()
    assert (row.avg_refills, row.total_prescriptions) == (2.3, 5)


def _bookings(spark, spec):
    return df(spark, "appointments", [(i, p, v, T(2024, 1, 1), s, None) for i, (p, v, s) in enumerate(spec)])


def test_low_volume_and_idle_specialty_thresholds(spark):
    staff = df(spark, "providers", [(1, "", "", "A", "", True), (2, "", "", "B", "", True),
                                    (3, "", "", "C", "", True)])
    appts = _bookings(spark, [(1, 2, "completed")] * 499 + [(1, 3, "completed")] * 500)
    assert [tuple(r) for r in R.low_volume_specialties(staff, appts).collect()] == [("B", 499)]
    assert [tuple(r) for r in R.idle_specialties(staff, appts).collect()] == [("A", 0)]


def test_encounter_density_names_and_threshold(spark):
    pts = df(spark, "patients", [(1, "Ada", "Lee", None, None, None, None, None),
                                 (2, "Bo", "Li", None, None, None, None, None)])
    charts = df(spark, "medical_records", [(i, 1 if i < 4 else 2, 1, None, None, None, None, None)
                                           for i in range(7)])
    assert [tuple(r) for r in R.encounter_density(pts, charts).collect()] == [(1, "AdaLee", 4)]
    assert [tuple(r) for r in R.encounter_density_spaced(pts, charts).collect()] == [(1, "Ada Lee", 4)]


def test_engagement_null_gender_group(spark):
    pts = df(spark, "patients", [(1, None, None, None, None, None, None, None)])
    appts = _bookings(spark, [(1, 1, "scheduled"), (1, 1, None), (9, 1, "completed")])
    assert [tuple(r) for r in R.engagement_by_gender(pts, appts).collect()] == [(None, 2, 0, 0)]


def test_capacity_leakage_rates_and_unbooked_specialty(spark):
    staff = df(spark, "providers", [(1, "", "", "Cardiology", "", True), (2, "", "", "Sleep", "", True)])
    appts = _bookings(spark, [(1, 1, "canceled"), (1, 1, "no_show"), (1, 1, "completed"), (1, 7, "canceled")])
    truncated = [tuple(r) for r in R.capacity_leakage(staff, appts).collect()]
    assert truncated == [("Sleep", 0, 0, 0, None), ("Cardiology", 3, 1, 2, 66.0)]
    exact = [tuple(r) for r in R.capacity_leakage_exact(staff, appts).collect()]
    assert exact[1] == ("Cardiology", 3, 1, 2, 66.67)
    extremes = sorted(tuple(r) for r in findings.leakage_extremes(staff, appts).collect())
    assert extremes == [("highest_rate", "Cardiology", 66.0), ("lowest_rate", "Cardiology", 66.0),
                        ("most_lost", "Cardiology", 2.0)]


def test_refill_mean_is_rounded_once(spark):
    # 25,000 orders whose mean is 2.04996: rounded in two steps it would become 2.1.
    n = 25_000
    rx = spark.range(n).select(
        F.col("id").alias("prescription_id"), F.lit(1).cast("long").alias("record_id"), F.lit(1).cast("long").alias("patient_id"),
        F.lit("X").alias("medication_name"), F.lit("x").alias("dosage"), F.lit("daily").alias("frequency"),
        F.lit(D(2024, 1, 1)).alias("start_date"), F.when(F.col("id") < 1249, 3).otherwise(2).alias("refills_allowed"))
    row = R.refill_workload(rx).first().asDict()
    assert 2.0 in row.values() and 2.1 not in row.values()


def test_leakage_trend_looks_back_calendar_months(spark):
    from carelake.operators.care import provider_leakage_trend

    staff = df(spark, "providers", [(1, "a", "b", "Neurology", "MD1", True)])
    months = [(1, "no_show"), (6, "completed"), (8, "no_show")]
    rows = [(i, 1, 1, T(2024, m, 5, 9), status, "") for i, (m, status) in enumerate(months)]
    got = {r.month.month: r.trailing_rate for r in provider_leakage_trend(staff, df(spark, "appointments", rows)).collect()}
    assert got == {1: None, 6: None, 8: 0.0}


def test_engagement_rates_round_half_up(spark):
    pts = df(spark, "patients", [(i, None, None, None, g, None, None, None) for i, g in enumerate("FFM")])
    appts = _bookings(spark, [(0, 1, "completed")] * 3 + [(1, 1, "no_show")] * 4 + [(1, 1, "canceled")] + [(2, 1, "scheduled")])
    assert sorted(tuple(r) for r in R.engagement_rates(pts, appts).collect()) == [
        ("F", 8, 3, 5, 37.5, 62.5), ("M", 1, 0, 0, 0.0, 0.0)]
    sixteenth = _bookings(spark, [(0, 1, "completed")] + [(0, 1, "scheduled")] * 15)
    assert R.engagement_rates(pts, sixteenth).first()["completed_pct"] == 6.3


def test_findings_summary_counts_each_report(spark):
    pts = df(spark, "patients", [(1, "Ada", "Lee", D(1960, 5, 5), "F", None, "A+", None), (2, "Bo", "Li", D(1990, 5, 5), "M", None, "A+", None)])
    staff = df(spark, "providers", [(1, "Cy", "Do", "Neurology", "", True)])
    charts = df(spark, "medical_records", [(i, 1, 1, D(2024, 1, 1), "visit_note", "E11.9" if i == 1 else "I10", "d", "shoulder pain" if i < 3 else "well")
                                           for i in range(1, 6)])
    rx = df(spark, "prescriptions", [(1, 1, 1, "Metformin", "", "daily", None, 3), (2, 2, 1, "Metformin", "", "daily", None, 1),
                                     (3, 3, 1, "Lisinopril", "", "daily", None, 1)])
    logs = df(spark, "audit_logs", [(1, "app_backend", "UPDATE", "patients", 1, T(2024, 1, 6, 12)),
                                    (2, "app_backend", "UPDATE", "patients", 1, T(2024, 1, 8, 12))])
    got = findings.findings_summary(pts, staff, _bookings(spark, []), charts, rx, logs, "2025-07-01")
    assert {r.metric: r.value for r in got.collect()} == {
        "weekend_updates": 1, "maintenance_medications": 1, "cohort_patients": 1, "diagnosis_medication_pairs": 2, "keyword_notes": 2,
        "dense_patients": 1, "dense_records_min": 5, "dense_records_max": 5, "refill_orders_min": 1, "refill_orders_max": 2}
