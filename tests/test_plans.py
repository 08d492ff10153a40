"""Physical plans: no cartesian products, nested-loop joins or Python evaluation;
filters and column pruning reach the Parquet scan."""

import contextlib
import io

import pytest

from carelake.plans import analytics, reports
from carelake.plans.jobs import JOBS

READ_ONLY = [n for n in sorted(JOBS) if JOBS[n].__module__ in (reports.__name__, analytics.__name__)
             and n not in ("no_show_risk_scores", "patient_identity_clusters")]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_pairwise_or_python_operators(spark, data_dir, name):
    plan = _plan(JOBS[name](spark, f"{data_dir}/sf0.01"))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_weekend_audit_pushes_its_equalities_to_the_scan(spark, data_dir):
    plan = _plan(reports.weekend_audit(spark, f"{data_dir}/sf0.01"))
    assert "EqualTo(action,UPDATE)" in plan and "EqualTo(user_id,app_backend)" in plan


def test_refill_workload_reads_three_columns(spark, data_dir):
    plan = _plan(reports.refill_workload(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<medication_name:string,frequency:string,refills_allowed:int>" in plan


def test_capacity_leakage_aggregates_before_joining(spark, data_dir):
    plan = _plan(reports.capacity_leakage(spark, f"{data_dir}/sf0.01"))
    tree = plan.split("\n\n")[0]
    # The bookings scan feeds a partial aggregate before any join.
    assert tree.index("HashAggregate") < tree.rindex("Scan parquet")
    assert "ReadSchema: struct<provider_id:bigint,status:string>" in plan


def test_age_cohort_pushes_a_birth_date_bound(spark, data_dir):
    plan = _plan(reports.age_cohort(spark, f"{data_dir}/sf0.01"))
    assert "LessThanOrEqual(date_of_birth,1975-07-01)" in plan


def test_access_trail_shuffles_numbers_instead_of_table_names(spark, data_dir):
    """The targets are joined as they are read, not stored first."""
    plan = _plan(analytics.patient_access_trail(spark, f"{data_dir}/sf0.01"))
    assert "ExistingRDD" not in plan
    shuffles = [part for part in plan.split("\n\n") if ") Exchange\n" in part]
    assert shuffles and not any("table_name" in part for part in shuffles)
