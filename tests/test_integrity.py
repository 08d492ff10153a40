"""Integrity jobs on small hand-built tables with planted defects."""

import datetime as dt

from pyspark.sql import functions as F

from carelake import schema as S
from carelake.functions import partitions
from carelake.operators import integrity as I


# Patients, clinicians, e-mails and records below are made up for the tests.


def _tables(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), S.SCHEMAS[name]) for name in S.TABLE_NAMES}


def _patient(pid, first="Ada", last="Lee", email=None):
    return (pid, first, last, dt.date(1970, 1, 1), "Female", email, "A+", dt.datetime(2024, 1, 1))


def _provider(pid, specialty="Cardiology", lic=None):
    return (pid, "Bo", "Kim", specialty, lic or f"MD{100000 + pid}", True)


def _booking(aid, pid, prov, status="completed"):
    return (aid, pid, prov, dt.datetime(2024, 1, 5, 9, 0), status, "checkup")


def _chart(rid, pid, prov=1, code="E11.9"):
    return (rid, pid, prov, dt.date(2024, 1, 5), "visit_note", code, "Type 2 diabetes", "note")


def _order(oid, rid, pid):
    return (oid, rid, pid, "Metformin", "500mg", "Twice daily", dt.date(2024, 1, 5), 2)


def _base():
    return dict(
        patients=[_patient(1, email="a@x.org"), _patient(2, email="b@x.org")],
        providers=[_provider(1)],
        appointments=[_booking(10, 1, 1)],
        medical_records=[_chart(100, 1)],
        prescriptions=[_order(1000, 100, 1)],
        audit_logs=[(1, "app_backend", "UPDATE", "patients", 1, dt.datetime(2024, 1, 6))],
    )


def _rules(df):
    return sorted((r.table_name, r.rule, r.column_name, r.row_key) for r in df.collect())


def test_clean_tables_have_no_violations(spark):
    assert I.integrity_report(_tables(spark, **_base())).count() == 0


def test_each_planted_defect_breaks_one_rule(spark):
    rows = _base()
    rows["patients"] = rows["patients"] + [_patient(2, email="c@x.org"), _patient(3, email="a@x.org"),
                                           _patient(4, first="A" * 51)]
    rows["appointments"] = rows["appointments"] + [_booking(11, 99, 1), _booking(12, 1, 1, "cancelled")]
    rows["prescriptions"] = rows["prescriptions"] + [_order(1001, 100, 2)]
    got = _rules(I.integrity_report(_tables(spark, **rows)))
    assert got == sorted([
        ("patients", "repeated_key", "patient_id", 2),
        ("patients", "repeated_value", "email", 1),
        ("patients", "repeated_value", "email", 3),
        ("patients", "too_long", "first_name", 4),
        ("appointments", "orphan", "patient_id", 11),
        ("appointments", "unknown_label", "status", 12),
        ("prescriptions", "patient_mismatch", "patient_id", 1001),
    ])


def test_nulls_pass_unique_foreign_key_and_label_checks(spark):
    rows = _base()
    rows["patients"] = [_patient(1), _patient(2)]  # two NULL e-mails
    rows["appointments"] = [(10, None, 1, None, None, None)]
    t = _tables(spark, **rows)
    assert I.check_unique_values(t).count() == 0
    assert I.check_foreign_keys(t).count() == 0
    assert I.check_enum_labels(t).count() == 0


def test_null_key_is_reported_once_with_its_count(spark):
    rows = _base()
    rows["audit_logs"] = rows["audit_logs"] + [(None, "x", "SELECT", "patients", 1, None)] * 2
    got = [r for r in I.check_primary_keys(_tables(spark, **rows)).collect() if r.rule == "null_key"]
    assert [(r.table_name, r.row_key, r.value) for r in got] == [("audit_logs", None, "2")]


def test_trailing_spaces_do_not_count_toward_length(spark):
    rows = _base()
    rows["patients"] = [(1, "A" * 50 + "   ", " " + "B" * 50, None, None, None, None, None)]
    got = _rules(I.check_text_lengths(_tables(spark, **rows)))
    assert got == [("patients", "too_long", "last_name", 1)]


def test_apply_defaults_fills_absent_columns_only(spark):
    schema = "appointment_id long, patient_id long, provider_id long, appointment_date timestamp_ntz, reason_for_visit string"
    incoming = spark.createDataFrame([(1, 2, 3, None, "x")], schema)
    out = I.apply_defaults(incoming, "appointments").collect()
    assert out[0].status == "scheduled" and out[0].appointment_date is None
    present = spark.createDataFrame([_booking(1, 2, 3, None)], S.APPOINTMENTS)
    assert I.apply_defaults(present, "appointments").collect()[0].status is None


def test_serial_keys_do_not_depend_on_partitioning(spark):
    rows = [(i % 7, f"u{i % 3}", dt.datetime(2024, 1, 1 + i % 5)) for i in range(200)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "a long, b string, c timestamp_ntz")
    order = [F.asc_nulls_first("c"), F.asc_nulls_first("b"), F.asc_nulls_first("a")]
    one = I.assign_serial_keys(df.coalesce(1), order, "new_id").collect()
    many = I.assign_serial_keys(df.repartition(7), order, "new_id").collect()
    assert sorted(r.new_id for r in one) == list(range(1, 202))
    assert sorted(tuple(r) for r in one) == sorted(tuple(r) for r in many)
    first = min(one, key=lambda r: r.new_id)
    assert first.c is None


def test_cascade_is_blocked_by_a_booking(spark):
    t = _tables(spark, **_base())
    blockers, _ = I.cascade_delete(t, spark.createDataFrame([(1,)], "patient_id long"))
    assert [r.appointment_id for r in blockers.collect()] == [10]


def test_cascade_removes_charts_and_orders(spark):
    rows = _base()
    rows["medical_records"] = rows["medical_records"] + [_chart(101, 2)]
    rows["prescriptions"] = rows["prescriptions"] + [_order(1001, 101, 2), _order(1002, 101, 1)]
    t = _tables(spark, **rows)
    blockers, survivors = I.cascade_delete(t, spark.createDataFrame([(2,)], "patient_id long"))
    assert blockers.count() == 0
    assert [r.patient_id for r in survivors["patients"].collect()] == [1]
    assert [r.record_id for r in survivors["medical_records"].collect()] == [100]
    assert [r.prescription_id for r in survivors["prescriptions"].collect()] == [1000]


def test_quarantine_splits_collapsed_rows(spark, scratch):
    from carelake.plans.integrity import quarantine_bad_rows, read_split
    from carelake.sources.tables import replace_tables

    rows = _base()
    rows["patients"] = rows["patients"] + [rows["patients"][0], _patient(3, email="a@x.org")]
    rows["appointments"] = rows["appointments"] + [_booking(11, 99, 1), _booking(11, 99, 1)]
    src, out = f"{scratch}/in", f"{scratch}/out"
    replace_tables(_tables(spark, **rows), src)
    index = {(r.table_name, r.row_key): r.rules for r in quarantine_bad_rows(spark, src, out).collect()}
    assert index == {("patients", 1): ["repeated_value"], ("patients", 3): ["repeated_value"],
                     ("appointments", 11): ["orphan"]}
    assert sorted(r.patient_id for r in read_split(spark, out, "patients", "clean").collect()) == [2]
    held = read_split(spark, out, "patients", "quarantined").collect()
    assert sorted((r.patient_id, tuple(r.rules)) for r in held) == [(1, ("repeated_value",)), (3, ("repeated_value",))]
    assert [r.appointment_id for r in read_split(spark, out, "appointments", "clean").collect()] == [10]
    assert read_split(spark, out, "appointments", "quarantined").count() == 1


def test_quarantine_split_of_a_clean_table_reads_empty(spark, scratch):
    from carelake.plans.integrity import quarantine_bad_rows, read_split
    from carelake.sources.tables import replace_tables

    src, out = f"{scratch}/in", f"{scratch}/out"
    replace_tables(_tables(spark, **_base()), src)
    assert quarantine_bad_rows(spark, src, out).count() == 0
    assert read_split(spark, out, "patients", "quarantined").count() == 0
    assert read_split(spark, out, "patients", "clean").count() == 2


def test_delete_job_reports_each_table(spark, scratch):
    from carelake.plans.integrity import delete_patients
    from carelake.sources.tables import replace_tables

    rows = _base()
    rows["appointments"] = [b for b in rows["appointments"] if b[1] != 2]
    src = f"{scratch}/in"
    replace_tables(_tables(spark, **rows), src)
    before = {k: len(v) for k, v in rows.items()}
    gone = spark.createDataFrame([(2,)], "patient_id long")
    got = {r.table_name: (r.rows_before, r.rows_after, r.blocked) for r in delete_patients(spark, src, gone, f"{scratch}/a").collect()}
    assert got["patients"] == (before["patients"], before["patients"] - 1, False)
    assert got["appointments"] == (before["appointments"], before["appointments"], False)
    kept = spark.createDataFrame([(1,)], "patient_id long")
    assert all(r.blocked and r.rows_before == r.rows_after for r in delete_patients(spark, src, kept, f"{scratch}/b").collect())


def test_many_keys_are_counted_in_parts_of_bounded_size(spark, monkeypatch):
    """However well keys compress, Spark must not join them into a few large partitions."""
    monkeypatch.setattr(partitions, "ROWS_PER_PART", 100)
    keys = spark.range(3000).selectExpr("if(id = 7, 8, if(id < 3, null, id)) as log_id")
    found = I.check_primary_keys({"audit_logs": keys})
    assert {(r.rule, r.row_key, r.value) for r in found.collect()} == {("repeated_key", 8, "2"), ("null_key", None, "3")}
    sizes = partitions.spread(keys, 3000, "log_id").groupBy(F.spark_partition_id()).count().collect()
    assert found.rdd.getNumPartitions() == 30 and max(r["count"] for r in sizes) < 200


def test_only_rows_with_a_long_text_are_unpacked(spark):
    """Made-up patients: missing texts and trailing spaces are fine, one row breaks two limits."""
    rows = [(1, None, "x" * 50 + "  ", None, None, None, None, None), (2, "x" * 51, None, None, None, None, "y" * 6, None),
            (3, *[None] * 7), (None, "x" * 51, *[None] * 6)]
    found = I.check_text_lengths({"patients": spark.createDataFrame(rows + rows, S.PATIENTS)})
    assert sorted((r.row_key or 0, r.column_name) for r in found.collect()) == [(0, "first_name"), (2, "blood_type"), (2, "first_name")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter (" in line]
    assert filters and all(line.split("size(")[0].count("length(rtrim(") == len(S.TEXT_LIMITS["patients"]) for line in filters)
