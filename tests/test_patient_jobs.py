"""Slot offers, merged patients, nested records and research copies against plain Python versions."""

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carelake import schema as S
from carelake.operators.followup import polypharmacy_periods, prescription_refill_gaps
from carelake.operators.identity import link_edges, shared_links
from carelake.operators.patients import deidentified_tables, merge_duplicate_patients
from carelake.operators.scheduling import offer_released_slots
from carelake.plans import analytics, storage
from carelake.session import checkpoint_root
from carelake.sources.tables import load_tables, scan_table

AS_OF = dt.datetime(2025, 7, 1)


def offers_by_loop(bookings):
    """Serve one slot after the other."""
    slots, waiting = defaultdict(lambda: defaultdict(set)), defaultdict(set)
    for b in bookings:
        if b.provider_id is None or b.appointment_date is None or b.appointment_date < AS_OF:
            continue
        slots[b.provider_id][b.appointment_date].add(b.status)
        if b.status == "scheduled" and b.patient_id is not None:
            waiting[b.provider_id].add((b.appointment_date, b.appointment_id, b.patient_id))
    out = []
    for provider, times in slots.items():
        queue = sorted(waiting[provider])
        for slot in sorted(t for t, statuses in times.items() if statuses == {"canceled"}):
            taken = next((c for c in queue if c[0] > slot), None)
            if taken:
                queue.remove(taken)
            out.append((provider, slot, *((taken[1], taken[2], taken[0]) if taken else (None, None, None))))
    return sorted(out, key=str)


def test_offers_match_a_loop_over_slots(spark):
    """Made-up bookings on few slots, a third of them with one clinician."""
    rng = random.Random(1)
    rows = []
    for i in range(3000):
        at = AS_OF + dt.timedelta(minutes=15 * rng.randrange(-50, 700))
        rows.append((i, rng.choice([None, *range(40)]), 7 if i % 3 == 0 else rng.choice([None, *range(12)]), rng.choice([None] + [at] * 30),
                     rng.choice(["canceled", "canceled", "scheduled", "completed", None]), "check"))
    bookings = spark.createDataFrame(rows + rows[:200], S.APPOINTMENTS)
    got = offer_released_slots(bookings, AS_OF)
    want = offers_by_loop(bookings.collect())
    assert sorted(map(tuple, got.collect()), key=str) == want
    assert sum(r[2] is not None for r in want) > 100 and any(r[2] is None for r in want)
    assert offer_released_slots(bookings.where("false"), AS_OF).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_offers_on_delivered_bookings(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = analytics.offer_released_slots(spark, root).collect()
    assert sorted(map(tuple, got), key=str) == offers_by_loop(scan_table(spark, root, "appointments").collect())


def merged_by_hand(patients):
    """Group of each patient id by repeated union of shared links."""
    group = {p.patient_id: p.patient_id for p in patients}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    seen = {}
    for p in patients:
        links = [("mail", p.email.strip(" ").lower())] if p.email is not None else []
        if None not in (p.first_name, p.last_name, p.date_of_birth):
            links.append((p.first_name.strip(" ").lower(), p.last_name.strip(" ").lower(), p.date_of_birth))
        for link in links:
            a, b = top(p.patient_id), top(seen.setdefault(link, p.patient_id))
            group[max(a, b)] = min(a, b)
    return {i: top(i) for i in group}


# Made-up registrations: 1, 2 and 5 are one person, 3 is listed twice, 4 has neither e-mail nor name, one has no id.
REGISTRATIONS = [(5, None, None, None, None, "b@x.org", "A+", None), (1, "Al", "Ox", dt.date(1980, 1, 1), None, "a@x.org", None, None),
                 (2, "al ", "OX", dt.date(1980, 1, 1), "Male", "B@x.org", None, None), (4, *[None] * 7), (None, "No", "Id", None, None, "a@x.org", None, None),
                 *[(3, "Bo", "Ox", dt.date(1980, 1, 1), None, "c@x.org", None, None)] * 2]


def test_only_links_of_several_registrations_are_followed(spark):
    edges = link_edges(spark.createDataFrame(REGISTRATIONS, S.PATIENTS))
    checkpoint_root(spark)
    assert sorted((r.patient_id, r.link[:2]) for r in shared_links(edges).collect()) == [(1, "n:"), (2, "e:"), (2, "n:"), (5, "e:")]


def test_merge_with_repeated_missing_and_unlinked_ids(spark):
    none = {n: spark.createDataFrame([], S.schema_of(n)) for n in ("medical_records", "prescriptions")}
    bookings = [(i, patient, None, None, None, None) for i, patient in enumerate([5, 5, 3, None, 77])]
    merged = merge_duplicate_patients(spark.createDataFrame(REGISTRATIONS, S.PATIENTS),
                                      spark.createDataFrame(bookings + bookings, S.APPOINTMENTS), **none)
    got = {r.patient_id: (r.registrations, r.first_name, r.gender, r.email, r.blood_type) for r in merged["patients"].collect()}
    assert got == {1: (3, "Al", "Male", "a@x.org", "A+"), 3: (1, "Bo", None, "c@x.org", None), 4: (1, None, None, None, None)}
    assert {r.appointment_id: r.patient_id for r in merged["appointments"].collect()} == {0: 1, 1: 1, 2: 3, 3: None, 4: 77}
    alone = merge_duplicate_patients(spark.createDataFrame(REGISTRATIONS[3:4], S.PATIENTS), spark.createDataFrame(bookings, S.APPOINTMENTS), **none)
    assert [(r.patient_id, r.registrations) for r in alone["patients"].collect()] == [(4, 1)] and alone["appointments"].count() == 5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nested_records_hold_every_row_once(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    documents = analytics.export_patient_records(spark, root).collect()
    patients = {p.patient_id for p in scan_table(spark, root, "patients").collect()}
    assert sorted(d.patient_id for d in documents) == sorted(patients)
    for table, field, key in (("appointments", "bookings", "appointment_id"), ("medical_records", "charts", "record_id"),
                              ("prescriptions", "prescriptions", "prescription_id")):
        want = {r[key]: r.asDict() for r in scan_table(spark, root, table).collect() if r.patient_id in patients}
        got = [{**e.asDict(), "patient_id": d.patient_id} for d in documents for e in d[field]]
        assert len(got) == len(want) and all(want[e[key]] == e for e in got)
        assert all([e[key] for e in d[field]] == sorted(e[key] for e in d[field]) for d in documents)


def test_secret_stays_out_of_plans(spark, data_dir):
    tables = load_tables(spark, f"{data_dir}/sf0.001", storage.PATIENT_TABLES)
    for df in deidentified_tables(**tables, as_of=AS_OF, secret=b"made-up-secret").values():
        plan = df._jdf.queryExecution().toString()
        assert "made-up-secret" not in plan


def polypharmacy_by_day(orders, min_drugs=5):
    """Count the drugs of every patient on every day."""
    days = defaultdict(lambda: defaultdict(set))
    for o in orders:
        if None not in (o.patient_id, o.medication_name, o.start_date):
            for i in range(30 * (1 + max(o.refills_allowed or 0, 0))):
                days[o.patient_id][o.start_date + dt.timedelta(i)].add(o.medication_name.strip(" ").lower())
    out = []
    for patient, held in days.items():
        run = []
        for day in sorted(d for d, drugs in held.items() if len(drugs) >= min_drugs) + [None]:
            if run and (day is None or (day - run[-1]).days > 1):
                out.append((patient, run[0], run[-1], max(len(held[d]) for d in run), sorted(set().union(*(held[d] for d in run)))))
                run = []
            run.append(day)
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_polypharmacy_matches_a_count_per_day(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    orders = scan_table(spark, root, "prescriptions")
    for least in (2, 5):
        got = polypharmacy_periods(orders, min_drugs=least)
        assert sorted(map(tuple, got.collect())) == polypharmacy_by_day(orders.collect(), least)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_as_many_bookings_move_as_colleagues_are_free(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    bookings = [b for b in {b.appointment_id: b for b in scan_table(spark, root, "appointments").collect()}.values()
                if b.appointment_date and b.appointment_date >= AS_OF]
    staff = {p.provider_id: (p.is_active, p.specialty and p.specialty.strip(" ").lower()) for p in scan_table(spark, root, "providers").collect()}
    busy = {(b.provider_id, b.appointment_date) for b in bookings if b.status != "canceled"}
    waiting = defaultdict(list)
    for b in bookings:
        if b.status == "scheduled" and b.provider_id in staff and staff[b.provider_id][0] is False:
            waiting[staff[b.provider_id][1], b.appointment_date].append(b.appointment_id)
    want = {}
    for (field, at), ids in waiting.items():
        free = sum(active is True and own == field is not None and (i, at) not in busy for i, (active, own) in staff.items()) if field else 0
        want |= {x: n < free for n, x in enumerate(sorted(ids))}
    got = analytics.reassign_inactive_provider_bookings(spark, root).collect()
    assert {r.appointment_id: r.moved for r in got} == want and len(got) == len(want) > 0
    taken = [(r.new_provider_id, r.appointment_date) for r in got if r.moved]
    assert len(taken) == len(set(taken)) and not busy.intersection(taken)
    for r in got:
        assert not r.moved or staff[r.new_provider_id] == (True, staff[r.old_provider_id][1])


def test_refill_gaps_are_dealt_by_patient_and_drug(spark):
    """One drug of very many patients must not land in one partition."""
    day = dt.date(2024, 1, 1)
    rows = [(n, n // 2, "Aspirin", "once daily", 3, day + dt.timedelta(days=400 * (n % 2))) for n in range(4000)]
    orders = spark.createDataFrame(rows, "prescription_id long, patient_id long, medication_name string, frequency string, "
                                         "refills_allowed int, start_date date")
    kept = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        sizes = prescription_refill_gaps(orders).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in sizes) == 2000 and max(r["count"] for r in sizes) < 500
