"""Streaming monitors on small made-up arrivals with late rows, copies and restarts."""

import datetime as dt

from carelake import schema as S
from carelake.streaming import monitors as M


def _rows(spec):
    # Made-up audit rows: (log_id, user, action, day of January 2027, hour).
    return [(i, u, a, "patients", i, dt.datetime(2027, 1, d, h)) for i, u, a, d, h in spec]


def _deliver(spark, source, spec):
    spark.createDataFrame(_rows(spec), S.AUDIT_LOGS).coalesce(1).write.mode("append").parquet(source)


import pytest


@pytest.mark.parametrize("compact_every", [None, 1])
def test_ingest_and_alerts_are_exactly_once_across_restarts(spark, scratch, compact_every):
    source, sink, ck, ck2 = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", f"{scratch}/ck2"
    # 2027-01-09 is a Saturday, 2027-01-10 a Sunday.
    _deliver(spark, source, [(1, "app_backend", "UPDATE", 9, 10), (2, "app_backend", "UPDATE", 8, 10),
                             (3, "x", "SELECT", 9, 11)])
    M.run_audit_dedup_ingest(spark, source, sink, ck, max_files_per_trigger=1, compact_every=compact_every)
    M.run_weekend_update_alerts(spark, source, sink, ck2, max_files_per_trigger=1, compact_every=compact_every)
    # Later arrivals: a copy of log 1, a row eight days late, a Sunday update.
    _deliver(spark, source, [(1, "app_backend", "UPDATE", 9, 10), (4, "app_backend", "UPDATE", 2, 9),
                             (5, "app_backend", "UPDATE", 10, 9)])
    _deliver(spark, source, [(4, "app_backend", "UPDATE", 2, 9), (6, "app_backend", "UPDATE", 1, 23)])
    for _ in range(2):
        M.run_audit_dedup_ingest(spark, source, sink, ck, max_files_per_trigger=1, compact_every=compact_every)
        M.run_weekend_update_alerts(spark, source, sink, ck2, max_files_per_trigger=1, compact_every=compact_every)
    assert sorted(r.log_id for r in M.stored_audit_rows(spark, sink).collect()) == [1, 2, 3, 4, 5, 6]
    # Saturdays: 2027-01-09 and 2027-01-02.
    assert sorted(r.log_id for r in M.weekend_alerts(spark, sink).collect()) == [1, 4]


@pytest.mark.parametrize("compact_every", [None, 1])
def test_daily_counts_and_bursts_count_each_log_once(spark, scratch, compact_every):
    source, sink, ck, ck2 = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", f"{scratch}/ck2"
    first = [(i, "svc", "UPDATE" if i % 2 else "SELECT", 5, 10) for i in range(1, 4)]
    _deliver(spark, source, first)
    M.run_daily_access_counts(spark, source, sink, ck, max_files_per_trigger=1, compact_every=compact_every)
    M.run_access_bursts(spark, source, sink, ck2, min_accesses=4, max_files_per_trigger=1,
                        compact_every=compact_every)
    _deliver(spark, source, first[:2] + [(10, "svc", "SELECT", 5, 10), (11, "svc", "SELECT", 4, 8)])
    for _ in range(2):
        M.run_daily_access_counts(spark, source, sink, ck, max_files_per_trigger=1, compact_every=compact_every)
        M.run_access_bursts(spark, source, sink, ck2, min_accesses=4, max_files_per_trigger=1,
                            compact_every=compact_every)
    counts = {(r.access_date.day, r.action): r.accesses for r in M.daily_access_counts(spark, sink).collect()}
    assert counts == {(5, "UPDATE"): 2, (5, "SELECT"): 2, (4, "SELECT"): 1}
    bursts = [(r.user_id, r.hour_start.day, r.accesses, r.updates) for r in M.access_bursts(spark, sink, 4).collect()]
    assert bursts == [("svc", 5, 4, 2)]
    assert M.burst_alerts(spark, sink).count() == 1
