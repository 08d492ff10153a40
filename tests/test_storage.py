"""Stored-table writes: idempotent batches, merges, reloads and clustered layouts."""

import contextlib
import datetime as dt
import io

from carelake import schema as S
from carelake.plans import reports, storage
from carelake.sources import layouts
from carelake.sources.stored import append_batch, merge_by_key, read_batches, read_snapshot, write_snapshot
from carelake.sources.tables import scan_table


# Audit rows below are made up for the tests.
def _audit(spark, ids, day=6):
    rows = [(i, "u", "SELECT", "patients", i, dt.datetime(2024, 1, day, 10)) for i in ids]
    return spark.createDataFrame(rows, S.AUDIT_LOGS)


def test_append_skips_committed_batch_and_keeps_copies(spark, scratch):
    path = f"{scratch}/audit"
    assert read_batches(spark, path, S.AUDIT_LOGS).count() == 0
    assert append_batch(_audit(spark, [1, 1, 2]), path, 1)
    assert append_batch(_audit(spark, [3]), path, 2)
    assert not append_batch(_audit(spark, [3]), path, 2)
    got = sorted(r.log_id for r in read_batches(spark, path, S.AUDIT_LOGS).collect())
    assert got == [1, 1, 2, 3]


def test_uncommitted_batch_folder_is_invisible(spark, scratch):
    path = f"{scratch}/audit"
    append_batch(_audit(spark, [1]), path, 1)
    # A batch written but never committed, as after a crash before the commit.
    _audit(spark, [9]).write.parquet(f"{path}/batch-2-uncommitted")
    assert [r.log_id for r in read_batches(spark, path, S.AUDIT_LOGS).collect()] == [1]
    assert append_batch(_audit(spark, [2]), path, 2)
    assert sorted(r.log_id for r in read_batches(spark, path, S.AUDIT_LOGS).collect()) == [1, 2]


def test_merge_replaces_by_key_and_is_idempotent(spark, scratch):
    path = f"{scratch}/bookings"
    t = dt.datetime(2024, 1, 5, 9)
    first = spark.createDataFrame([(1, 1, 1, t, "scheduled", "a"), (2, 1, 1, t, "scheduled", "b")], S.APPOINTMENTS)
    second = spark.createDataFrame([(2, 1, 1, t, "completed", "b"), (3, 2, 1, t, None, None),
                                    (3, 2, 1, t, None, None)], S.APPOINTMENTS)
    merge_by_key(first, path, "appointment_id", S.APPOINTMENTS)
    merge_by_key(second, path, "appointment_id", S.APPOINTMENTS)
    once = sorted(tuple(r) for r in read_snapshot(spark, path, S.APPOINTMENTS).collect())
    merge_by_key(second, path, "appointment_id", S.APPOINTMENTS)
    twice = sorted(tuple(r) for r in read_snapshot(spark, path, S.APPOINTMENTS).collect())
    assert once == twice
    assert [(r[0], r[4]) for r in once] == [(1, "scheduled"), (2, "completed"), (3, None)]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_ingest_collapses_copies_and_counts_violations(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    rows = {r.table_name: r for r in storage.ingest_clinic_extracts(spark, root, scratch).collect()}
    for name in S.TABLE_NAMES:
        src = scan_table(spark, root, name)
        assert rows[name].rows_read == src.count()
        assert rows[name].rows_written == src.distinct().count()
    assert sum(r.violations for r in rows.values()) > 0


def test_weekend_audit_prunes_date_folders(spark, data_dir, scratch):
    from carelake.operators.reports import weekend_audit

    root = f"{data_dir}/odd"
    layouts.write_clustered(scan_table(spark, root, "audit_logs"), scratch, "audit_logs")
    laid = spark.read.parquet(f"{scratch}/audit_logs.parquet")
    q = weekend_audit(laid, iso_days=(6, 7))
    assert "PartitionFilters: [(weekday(access_date" in _plan(q)
    flat = weekend_audit(scan_table(spark, root, "audit_logs"), iso_days=(6, 7))
    assert sorted(tuple(r) for r in q.collect()) == sorted(tuple(r) for r in flat.collect())


def test_replacing_a_snapshot_deletes_nothing(spark, scratch):
    path = f"{scratch}/t"
    first = write_snapshot(_audit(spark, [1, 2]), path)
    write_snapshot(_audit(spark, [3]), path)
    assert [r.log_id for r in read_snapshot(spark, path, S.AUDIT_LOGS).collect()] == [3]
    assert sorted(r.log_id for r in spark.read.schema(S.AUDIT_LOGS).parquet(first).collect()) == [1, 2]


def test_compaction_keeps_rows_and_committed_ids(spark, scratch):
    from carelake.sources.stored import batch_parts, compact_batches

    path = f"{scratch}/audit"
    for b in range(4):
        append_batch(_audit(spark, [10 * b + 1, 10 * b + 2]), path, b)
    before = sorted(r.log_id for r in read_batches(spark, path, S.AUDIT_LOGS).collect())
    assert compact_batches(spark, path, S.AUDIT_LOGS, upto=2) is not None
    parts = batch_parts(spark, path)
    assert len(parts.folders) == 2 and parts.has(0) and parts.has(2) and parts.has(3)
    assert sorted(r.log_id for r in read_batches(spark, path, S.AUDIT_LOGS).collect()) == before
    assert not append_batch(_audit(spark, [99]), path, 1)
    assert append_batch(_audit(spark, [41]), path, 4)
    first = batch_parts(spark, path).packs
    compact_batches(spark, path, S.AUDIT_LOGS, upto=4)
    # The first compaction's folder stays as it is; only later batches are folded.
    assert len(batch_parts(spark, path).folders) == 2 and batch_parts(spark, path).packs[:1] == first
    assert sorted(r.log_id for r in read_batches(spark, path, S.AUDIT_LOGS).collect()) == before + [41]
    assert sorted(r.log_id for r in read_batches(spark, path, S.AUDIT_LOGS, before=3).collect()) == [
        1, 2, 11, 12, 21, 22]


def test_batches_that_arrive_out_of_order_survive_compaction(spark, scratch):
    from carelake.sources.stored import compact_batches

    path = f"{scratch}/audit"
    for b in (5, 6, 8):
        append_batch(_audit(spark, [b]), path, b)
    compact_batches(spark, path, S.AUDIT_LOGS, upto=8)
    assert append_batch(_audit(spark, [3]), path, 3) and append_batch(_audit(spark, [7]), path, 7)
    assert not append_batch(_audit(spark, [60]), path, 6)
    assert sorted(r.log_id for r in read_batches(spark, path, S.AUDIT_LOGS).collect()) == [3, 5, 6, 7, 8]


def test_merge_keeps_what_another_process_stored(spark, scratch):
    import subprocess
    import sys

    path = f"{scratch}/bookings"
    assert merge_by_key.__globals__["snapshot_folder"](spark, path) is None  # looked at while still empty
    other = f"""
from pyspark.sql import SparkSession
from carelake import schema as S
from carelake.sources.stored import write_snapshot
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
rows = [(i, 1, 1, None, "scheduled", "a") for i in range(100)]
write_snapshot(spark.createDataFrame(rows, S.APPOINTMENTS), {path!r})
"""
    subprocess.run([sys.executable, "-c", other], check=True, capture_output=True)
    one = spark.createDataFrame([(100, 1, 1, None, "scheduled", "a")], S.APPOINTMENTS)
    merge_by_key(one, path, "appointment_id", S.APPOINTMENTS)
    assert read_snapshot(spark, path, S.APPOINTMENTS).count() == 101


def test_named_tables_hold_the_last_run_only(spark, data_dir, scratch):
    spark.conf.set("carelake.output_database", "reloaded_in_a_test")
    try:
        for folder in ("sf0.01", "sf0.001"):
            storage.reload_clinic_tables(spark, f"{data_dir}/{folder}", scratch)
            storage.publish_clinic_reports(spark, f"{data_dir}/{folder}", scratch + "-reports")
            for name in ("patients", "audit_logs"):
                source = spark.read.parquet(f"{data_dir}/{folder}/{name}.parquet")
                held = spark.table(f"reloaded_in_a_test.{name}")
                assert held.count() == source.count() and held.exceptAll(source).isEmpty()
            report = spark.table("reloaded_in_a_test.capacity_leakage").collect()
            assert set(report) == set(reports.capacity_leakage(spark, f"{data_dir}/{folder}").collect())
    finally:
        spark.conf.unset("carelake.output_database")
