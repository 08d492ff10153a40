"""Sketch error bounds, identity clusters against a brute-force union-find, and
held-out quality of the risk model."""

import datetime as dt

import duckdb
import pytest

from carelake import schema as S
from carelake.operators import identity, risk, sketches
from carelake.sources.tables import scan_table


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_records_per_user_within_bounds(spark, root):
    got = {r.user_id: (r.distinct_records, r.accesses) for r in
           sketches.approx_distinct_records_per_user(scan_table(spark, root, "audit_logs")).collect()}
    exact = duckdb.sql(
        f"SELECT user_id, count(DISTINCT (table_name, record_id)) FILTER (WHERE table_name IS NOT NULL "
        f"AND record_id IS NOT NULL), count(*) FROM '{root}/audit_logs.parquet' GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for user, n, rows in exact:
        est, acc = got[user]
        assert acc == rows
        assert (est == 0) if n == 0 else abs(est - n) <= 0.15 * n


def test_provider_panel_within_bounds(spark, root):
    got = {r.provider_id: (r.panel, r.bookings) for r in sketches.approx_provider_panel_size(
        scan_table(spark, root, "providers"), scan_table(spark, root, "appointments")).collect()}
    exact = duckdb.sql(
        f"SELECT p.provider_id, count(DISTINCT a.patient_id), count(a.provider_id) "
        f"FROM '{root}/providers.parquet' p LEFT JOIN '{root}/appointments.parquet' a "
        f"ON a.provider_id = p.provider_id GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for pid, n, rows in exact:
        est, b = got[pid]
        assert b == rows
        assert (est == 0) if n == 0 else abs(est - n) <= 0.15 * n


def test_age_quantiles_are_ranked_ages(spark, root):
    got = sketches.approx_patient_age_quantiles(scan_table(spark, root, "patients"), "2025-07-01").collect()
    ages = duckdb.sql(
        f"SELECT gender, list(date_part('year', age(TIMESTAMP '2025-07-01', CAST(date_of_birth AS TIMESTAMP))) "
        f"ORDER BY 1) FROM '{root}/patients.parquet' WHERE date_of_birth IS NOT NULL GROUP BY 1"
    ).fetchall()
    by_gender = {g: sorted(a) for g, a in ages}
    assert len(got) == len(by_gender)
    for r in got:
        a = by_gender[r.gender]
        assert r.patients == len(a)
        for q, v in ((0.5, r.age_p50), (0.9, r.age_p90)):
            assert v in a
            lo, hi = a.index(v), len(a) - 1 - a[::-1].index(v)
            target = q * len(a)
            assert lo - 0.01 * len(a) - 1 <= target <= hi + 0.01 * len(a) + 1


def _brute_clusters(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            ea, eb = a[5], b[5]
            same_mail = ea is not None and eb is not None and ea.strip().lower() == eb.strip().lower()
            names = (a[1], a[2], a[3], b[1], b[2], b[3])
            same_person = all(v is not None for v in names) and a[1].strip().lower() == b[1].strip().lower() \
                and a[2].strip().lower() == b[2].strip().lower() and a[3] == b[3]
            if same_mail or same_person:
                union(a[0], b[0])
    roots = {pid: find(pid) for pid in parent}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {pid: (r, sizes[r]) for pid, r in roots.items()}


def test_identity_clusters_match_brute_force(spark):
    d1, d2 = dt.date(1980, 1, 1), dt.date(1990, 5, 5)
    ts = dt.datetime(2024, 1, 1)
    # Made-up registrations: a long transitive chain alternating e-mail and
    # name links, case and space variants, NULLs that must not link.
    rows = [
        (1, "Ada", "Lee", d1, "F", "a@x.org", "A+", ts),
        (2, " ada", "LEE ", d1, "F", "b@x.org", "A+", ts),
        (3, "Zed", "Roe", d2, "M", " B@X.ORG ", "O+", ts),
        (4, "zed", "roe", d2, "M", "c@x.org", "O+", ts),
        (5, "Kim", "Poe", None, "F", "c@x.org", "B+", ts),
        (6, "Kim", "Poe", None, "F", None, "B+", ts),
        (7, None, None, None, None, None, None, ts),
        (8, None, "Lee", d1, None, None, None, ts),
    ]
    for i in range(9, 40):
        rows.append((i, f"n{i // 2}", "x", d2, None, f"m{(i + 1) // 2}@x.org", None, ts))
    df = spark.createDataFrame(rows, S.PATIENTS).repartition(5)
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in identity.patient_identity_clusters(df).collect()}
    assert got == _brute_clusters(rows)


def test_risk_scores_cover_upcoming_bookings_and_beat_chance(spark, root):
    appts, pts = scan_table(spark, root, "appointments"), scan_table(spark, root, "patients")
    scored = risk.no_show_risk_scores(appts, pts, "2025-07-01")
    n_upcoming = duckdb.sql(
        f"SELECT count(DISTINCT appointment_id) FROM '{root}/appointments.parquet' "
        f"WHERE appointment_date >= TIMESTAMP '2025-07-01' AND patient_id IS NOT NULL"
    ).fetchall()[0][0]
    rows = scored.select("appointment_id", "no_show_risk").collect()
    assert len(rows) == n_upcoming == len({r.appointment_id for r in rows})
    assert all(0.0 <= r.no_show_risk <= 1.0 for r in rows)
    assert risk.holdout_auc(appts, pts, "2025-07-01") > 0.52
