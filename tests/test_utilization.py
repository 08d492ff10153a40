"""High-utilizer risk: hand-counted windows, defined results on odd rows, and ranking on what really happened."""

import bisect
import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.operators import utilization
from carelake.sources.tables import scan_table

AS_OF = dt.date(2025, 1, 2)


def _tables(spark, patients, charts, bookings=()):
    """Small tables from patient ids and (key, patient, days before AS_OF)."""
    day = lambda n: AS_OF - dt.timedelta(days=n)
    return (
        spark.createDataFrame([(p,) for p in patients], "patient_id long"),
        spark.createDataFrame([(k, p, dt.datetime.combine(day(n), dt.time(9))) for k, p, n in bookings],
                              "appointment_id long, patient_id long, appointment_date timestamp_ntz"),
        spark.createDataFrame([(k, p, day(n)) for k, p, n in charts], "record_id long, patient_id long, visit_date date"),
    )


def test_events_fall_into_their_windows(spark):
    charts = [(1, 1, 0), (2, 1, 1), (2, 1, 1), (3, 1, 180), (4, 1, 181), (5, 1, 540), (6, 1, 541), (7, None, 5), (None, 1, 5)]
    tables = _tables(spark, [1, 1, 2, None], charts, [(1, 2, 1), (2, 2, 360), (3, 2, 361), (4, 9, 3)])
    got = {tuple(r) for r in utilization.visits_per_window(*tables, AS_OF).collect()}
    assert got == {(1, 2, 1, 1, 0, 0, 0), (2, 0, 0, 0, 1, 1, 1)}


def test_without_both_outcomes_everybody_gets_the_share(spark):
    many = [(k, 1, 3) for k in range(4)]
    for patients, charts, want in (([1, 2], many[:3], [0.0, 0.0]), ([1], many, [1.0]), ([], many, [])):
        assert [r.risk for r in utilization.high_utilizer_risk(*_tables(spark, patients, charts), AS_OF).collect()] == want


@pytest.fixture(scope="module")
def clinic(spark, data_dir):
    return [scan_table(spark, f"{data_dir}/sf0.1", t) for t in ("patients", "appointments", "medical_records")]


def test_high_utilizers_rank_above_others(spark, clinic):
    patients, appointments, charts = clinic
    later = charts.where(F.col("visit_date").between(AS_OF, AS_OF + dt.timedelta(days=179)))
    busy = {r.patient_id for r in later.groupBy("patient_id").agg(F.countDistinct("record_id").alias("n")).where("n > 3").collect()}
    risk = {r.patient_id: r.risk for r in utilization.high_utilizer_risk(*clinic, AS_OF).collect()}
    assert len(risk) == patients.select("patient_id").distinct().count()
    high, low = ([v for p, v in risk.items() if (p in busy) == side] for side in (True, False))
    assert len(high) >= 100
    low.sort()
    wins = sum((bisect.bisect_left(low, v) + bisect.bisect_right(low, v)) / 2 for v in high)  # ties count half
    assert wins / (len(high) * len(low)) >= 0.75
    assert 0.5 < sum(risk.values()) / len(high) < 2

    # What happens from the first day of the forecast on must not be known to it.
    past = utilization.high_utilizer_risk(patients, appointments.where(F.col("appointment_date") < F.lit(AS_OF)),
                                          charts.where(F.col("visit_date") < F.lit(AS_OF)), AS_OF)
    assert all(abs(r.risk - risk[r.patient_id]) <= 0.001 * risk[r.patient_id] for r in past.collect())
