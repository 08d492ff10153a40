"""Jobs on made-up tables where one key holds a third of all rows.

One patient owns a third of the bookings and charts, one e-mail is shared by
a third of the registrations, and one record is the target of a third of the
audit rows. Results are compared with DuckDB over the same rows.
"""

import datetime as dt

import duckdb
import pandas as pd
import pytest

from carelake import schema as S
from carelake.operators import audit, care, identity, reports

N = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows for the test: ids, names and dates carry no meaning.
    base = dt.datetime(2024, 1, 1, 8)
    n_pat = N // 10
    patients = pd.DataFrame({
        "patient_id": range(1, n_pat + 1),
        "first_name": [f"f{i % 50}" for i in range(n_pat)],
        "last_name": [f"l{i % 70}" for i in range(n_pat)],
        "date_of_birth": [dt.date(1950 + i % 50, 1 + i % 12, 1 + i % 28) for i in range(n_pat)],
        "gender": ["Female" if i % 2 else "Male" for i in range(n_pat)],
        "email": ["shared@x.org" if i % 3 == 0 else f"p{i}@x.org" for i in range(n_pat)],
        "blood_type": ["A+"] * n_pat,
        "created_at": [base] * n_pat,
    })
    appts = pd.DataFrame({
        "appointment_id": range(1, N + 1),
        "patient_id": [1 if i % 3 == 0 else 2 + i % (n_pat - 1) for i in range(N)],
        "provider_id": [1 + i % 7 for i in range(N)],
        "appointment_date": [base + dt.timedelta(hours=i % 5000) for i in range(N)],
        "status": [("completed", "canceled", "no_show", "scheduled")[i % 4] for i in range(N)],
        "reason_for_visit": ["x"] * N,
    })
    logs = pd.DataFrame({
        "log_id": range(1, N + 1),
        "user_id": ["app_backend" if i % 2 else f"u{i % 9}" for i in range(N)],
        "action": ["SELECT"] * N,
        "table_name": ["appointments"] * N,
        "record_id": [1 if i % 3 == 0 else 1 + i % N for i in range(N)],
        "accessed_at": [base + dt.timedelta(minutes=i) for i in range(N)],
    })
    frames = {"patients": patients, "appointments": appts, "audit_logs": logs}
    dfs = {k: spark.createDataFrame(v, S.SCHEMAS[k]).repartition(6) for k, v in frames.items()}
    return dfs, frames


def test_engagement_with_a_hot_patient(spark, skewed):
    dfs, frames = skewed
    got = sorted(tuple(r) for r in reports.engagement_by_gender(dfs["patients"], dfs["appointments"]).collect())
    con = duckdb.connect()
    con.register("a", frames["appointments"])
    con.register("p", frames["patients"])
    want = con.execute("""
        SELECT p.gender, count(*), count(*) FILTER (WHERE status = 'completed'),
               count(*) FILTER (WHERE status IN ('canceled', 'no_show'))
        FROM a JOIN p USING (patient_id) GROUP BY 1 ORDER BY 1""").fetchall()
    assert got == [tuple(r) for r in want]


def test_visit_sequence_with_a_hot_patient(spark, skewed):
    dfs, frames = skewed
    seq = care.patient_visit_sequence(dfs["appointments"])
    hot = seq.where("patient_id = 1").select("visit_number").collect()
    assert sorted(r.visit_number for r in hot) == list(range(1, N // 3 + 1))
    con = duckdb.connect()
    con.register("a", frames["appointments"])
    want = con.execute("""
        SELECT appointment_id, row_number() OVER w,
               date_diff('day', CAST(lag(appointment_date) OVER w AS DATE), CAST(appointment_date AS DATE))
        FROM a WINDOW w AS (PARTITION BY patient_id ORDER BY appointment_date, appointment_id)""").fetchall()
    got = {(r.appointment_id, r.visit_number, r.days_since_previous) for r in seq.collect()}
    assert got == {tuple(r) for r in want}


def test_identity_clusters_with_a_hot_email(spark, skewed):
    dfs, frames = skewed
    out = identity.patient_identity_clusters(dfs["patients"])
    sizes = {r.patient_id: (r.cluster_id, r.cluster_size) for r in out.collect()}
    shared = [pid for pid, e in zip(frames["patients"].patient_id, frames["patients"].email) if e == "shared@x.org"]
    assert {sizes[p] for p in shared} == {(min(shared), sizes[shared[0]][1])}
    assert sizes[shared[0]][1] >= len(shared)


def test_access_trail_with_a_hot_record(spark, skewed):
    dfs, frames = skewed
    trail = audit.patient_access_trail(dfs["audit_logs"], dfs["patients"], dfs["appointments"],
                                       spark.createDataFrame([], S.MEDICAL_RECORDS),
                                       spark.createDataFrame([], S.PRESCRIPTIONS))
    assert trail.count() == N
    assert trail.where("log_id % 3 = 1").select("patient_id").distinct().collect()[0].patient_id == 1


def test_access_trail_with_copies_reused_keys_and_missing_values(spark):
    """Made-up rows: booking 1 arrives twice, booking 2 is held by two patients, booking 3 by none."""
    at = dt.datetime(2024, 1, 1)
    bookings = [(key, patient, 1, at, "completed", "x") for key, patient in ((1, 10), (1, 10), (2, 10), (2, 11), (3, None), (None, 12))]
    targets = [("appointments", 1), ("appointments", 1), ("appointments", 2), ("appointments", 3), ("appointments", None),
               ("Appointments", 1), (None, 1), ("providers", 1), ("patients", 10), ("patients", 99), ("prescriptions", 1)]
    logs = [(i, None, "SELECT", table, key, at) for i, (table, key) in enumerate(targets)]
    trail = audit.patient_access_trail(
        spark.createDataFrame(logs + logs, S.AUDIT_LOGS),
        spark.createDataFrame([(10, *[None] * 7)], S.PATIENTS), spark.createDataFrame(bookings, S.APPOINTMENTS),
        spark.createDataFrame([], S.MEDICAL_RECORDS), spark.createDataFrame([], S.PRESCRIPTIONS))
    assert trail.columns == ["patient_id", "log_id", "user_id", "action", "table_name", "accessed_at"]
    assert sorted((r.log_id, r.patient_id, r.table_name) for r in trail.collect()) == [
        (0, 10, "appointments"), (1, 10, "appointments"), (2, 10, "appointments"), (2, 11, "appointments"), (8, 10, "patients")]
