"""The ten clinic reports and their stated-task variants.

Each report defaults to the behaviour of the SQL it was first written as, which
is what the published figures reflect; where that SQL disagrees with the task
it was written for, a parameter gives the stated task. Constants of the source
(account, code, thresholds) are parameters with the same defaults.

Plans aggregate before joining wherever the grouping key allows: counting
bookings per provider or per patient first collapses hot keys in the
map-side partial aggregate, so only one row per key is shuffled and joined.
Spark chooses how to join the small provider table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.dates import anniversary_floor, completed_years, date_lit, iso_weekday, past_anniversary
from ..functions.numeric import exact_mean, exact_percent, round_half_up, truncated_percent
from ..functions.text import contains_any, full_name

AUDIT_COLUMNS = [f.name for f in S.AUDIT_LOGS.fields]


def _lost(status: Column) -> Column:
    return status.isin(*S.LOST_STATUSES)


def booking_counts(appointments: DataFrame, key: str) -> DataFrame:
    """Per ``key``: all bookings, completed ones and lost ones (canceled or no_show).

    Labels are compared exactly, so 'cancelled' or 'COMPLETED' count only in
    the total. Rows with a NULL key are dropped, as no join would match them.
    """
    st = F.col("status")
    return (
        appointments.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("total_visit"),
            F.count_if(st == S.COMPLETED).alias("completed_visit"),
            F.count_if(_lost(st)).alias("lost_visit"),
        )
    )


# Q1 and its two-day variant ---------------------------------------------------------------

def weekend_audit(audit_logs: DataFrame, action: str = "UPDATE", user_id: str = "app_backend",
                  iso_days: Sequence[int] = (6,)) -> DataFrame:
    """One account's actions on the given ISO weekdays (Monday 1 .. Sunday 7).

    As first written the report listed ISO days 0 and 6; day 0 does not exist,
    so only Saturday is flagged. ``iso_days=(6, 7)`` gives the stated task.
    Action and account are matched exactly; re-delivered copies stay copies.
    The two equalities reach the Parquet scan as pushed filters.
    """
    cond = (F.col("action") == action) & (F.col("user_id") == user_id) & iso_weekday("accessed_at").isin(*iso_days)
    if "access_date" in audit_logs.columns:
        # Audit rows stored in one folder per access date: the same weekday
        # test on the folder column skips every other day's folder.
        cond = cond & iso_weekday("access_date").isin(*iso_days)
    return audit_logs.where(cond).select(*AUDIT_COLUMNS)


def weekend_audit_both_days(audit_logs: DataFrame, action: str = "UPDATE",
                            user_id: str = "app_backend") -> DataFrame:
    """Saturday and Sunday updates, as the compliance task states it."""
    return weekend_audit(audit_logs, action, user_id, iso_days=(6, 7))


# Q2 ------------------------------------------------------------------------------------------

def maintenance_medications(prescriptions: DataFrame, keyword: str = "daily", refills_over: int = 2) -> DataFrame:
    """Distinct drug names with the keyword in their directions (any case) and
    more than ``refills_over`` refills, in binary order with NULL last."""
    return (
        prescriptions.where(
            contains_any("frequency", [keyword], ignore_case=True) & (F.col("refills_allowed") > refills_over)
        )
        .select("medication_name")
        .distinct()
        .orderBy(F.asc_nulls_last("medication_name"))
    )


# Q3 and its per-blood-type variant ----------------------------------------------------------

def age_cohort(patients: DataFrame, as_of=None, years: int = 50,
               by: Sequence[str] = ("blood_type", "date_of_birth")) -> DataFrame:
    """Patients strictly past their ``years``-th birthday, counted per ``by``.

    As first written the report also grouped by birth date, so most counts are
    1 and an ``age`` column is shown; ``by=('blood_type',)`` gives one total
    per blood type. ``as_of`` defaults to today. The age test is applied to
    rows before grouping, which is equivalent, and a birth-date bound it
    implies is pushed to the Parquet scan.
    """
    day = date_lit(as_of)
    by = list(by)
    cond = F.col("date_of_birth").isNotNull() & past_anniversary("date_of_birth", day, years)
    floor = anniversary_floor(as_of, years)
    if floor is not None:
        # Implied by the test above, but a plain bound the Parquet reader can use.
        cond = cond & (F.col("date_of_birth") <= F.lit(floor))
    counted = (
        patients.where(cond)
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("total_patient"))
    )
    if "date_of_birth" in by:
        return counted.select("total_patient", *by, completed_years("date_of_birth", day).alias("age"))
    return counted.select(*by, "total_patient")


def age_cohort_by_blood_type(patients: DataFrame, as_of=None, years: int = 50) -> DataFrame:
    """One qualifying-patient total per blood type, as the population-health task states it."""
    return age_cohort(patients, as_of, years, by=("blood_type",))


# Q4 and its per-chart variant ---------------------------------------------------------------

def diagnosis_medication_audit(patients: DataFrame, medical_records: DataFrame, prescriptions: DataFrame,
                               code: str = "E11.9", link: str = "patient") -> DataFrame:
    """Distinct (full name, diagnosis, drug) for patients with charts carrying ``code``.

    ``link='patient'`` (as first written) pairs every diagnosed chart with
    every drug order of the same patient; ``link='record'`` keeps only orders
    placed on the diagnosed chart. The code matches exactly.

    For the patient link both fact sides are first reduced to one row per
    patient holding the set of distinct (description, code) or drug values, so
    a patient with thousands of orders costs one row, the three-way join runs
    on co-partitioned inputs, and no per-patient cross product of raw rows is
    formed.
    """
    names = patients.where(F.col("patient_id").isNotNull()).select(
        "patient_id", full_name("first_name", "last_name", " ").alias("full_name")
    )
    charts = medical_records.where(
        (F.col("diagnosis_code") == code) & F.col("patient_id").isNotNull()
    )
    if link == "record":
        chart_rows = charts.select("record_id", "patient_id", "diagnosis_description", "diagnosis_code").distinct()
        orders = prescriptions.where(F.col("record_id").isNotNull()).select("record_id", "medication_name").distinct()
        joined = chart_rows.join(orders, "record_id").join(names, "patient_id")
        return joined.select("full_name", "diagnosis_description", "diagnosis_code", "medication_name").distinct()
    if link != "patient":
        raise ValueError("link must be 'patient' or 'record'")
    # collect_set drops NULL elements, so each value is wrapped in a struct to
    # keep NULL descriptions and drug names as values of their own.
    chart_sets = charts.groupBy("patient_id").agg(
        F.collect_set(F.struct("diagnosis_description", "diagnosis_code")).alias("dx")
    )
    order_sets = (
        prescriptions.where(F.col("patient_id").isNotNull())
        .join(chart_sets.select("patient_id"), "patient_id", "left_semi")
        .groupBy("patient_id")
        .agg(F.collect_set(F.struct("medication_name")).alias("rx"))
    )
    joined = chart_sets.join(order_sets, "patient_id").join(names, "patient_id")
    return (
        joined.select("full_name", F.explode("dx").alias("d"), "rx")
        .select("full_name", "d", F.explode("rx").alias("r"))
        .select(
            "full_name",
            F.col("d.diagnosis_description").alias("diagnosis_description"),
            F.col("d.diagnosis_code").alias("diagnosis_code"),
            F.col("r.medication_name").alias("medication_name"),
        )
        .distinct()
    )


def diagnosis_medication_by_record(patients: DataFrame, medical_records: DataFrame, prescriptions: DataFrame,
                                   code: str = "E11.9") -> DataFrame:
    """Only drugs ordered on the chart that carries the diagnosis."""
    return diagnosis_medication_audit(patients, medical_records, prescriptions, code, link="record")


# Q5 and its any-case variant ----------------------------------------------------------------

def note_keyword_profile(providers: DataFrame, medical_records: DataFrame,
                         keywords: Sequence[str] = ("pain", "acute"), exclude_type: str = "vaccination",
                         width: int = 50, ignore_case: bool = False) -> DataFrame:
    """Charts whose notes hold any keyword, with author, specialty and a snippet.

    Keywords are substrings, case-sensitive as first written ('Acute' does not
    match 'acute'); ``ignore_case=True`` gives the stated task. A NULL record
    type is dropped, as ``!=`` on NULL is unknown. Repeated charts stay repeated.
    The snippet is the first ``width`` characters (code points, not bytes).
    """
    charts = medical_records.where(
        F.col("type_of_record").isNotNull()
        & (F.col("type_of_record") != exclude_type)
        & contains_any("clinical_notes", keywords, ignore_case)
        & F.col("provider_id").isNotNull()
    ).select("provider_id", "clinical_notes", "type_of_record")
    authors = (
        providers.where(F.col("provider_id").isNotNull()).select(
            "provider_id", full_name("first_name", "last_name", " ").alias("provider_name"), "specialty"
        )
    )
    return charts.join(authors, "provider_id").select(
        "provider_name",
        "specialty",
        F.substring("clinical_notes", 1, width).alias("note_snippet"),
        "type_of_record",
    )


def note_keyword_any_case(providers: DataFrame, medical_records: DataFrame,
                          keywords: Sequence[str] = ("pain", "acute"), exclude_type: str = "vaccination",
                          width: int = 50) -> DataFrame:
    """As ``note_keyword_profile`` with the keyword test ignoring letter case."""
    return note_keyword_profile(providers, medical_records, keywords, exclude_type, width, ignore_case=True)


# Q6 ------------------------------------------------------------------------------------------

def refill_workload(prescriptions: DataFrame, keyword: str = "daily") -> DataFrame:
    """Per drug with the keyword in its directions: mean refills to one decimal and order count."""
    return (
        prescriptions.where(contains_any("frequency", [keyword], ignore_case=True))
        .groupBy("medication_name")
        .agg(
            round_half_up(exact_mean("refills_allowed"), 1).alias("avg_refills"),
            F.count(F.lit(1)).alias("total_prescriptions"),
        )
    )


# Q7 and the idle-specialty variant ----------------------------------------------------------

def low_volume_specialties(providers: DataFrame, appointments: DataFrame, below: int = 500,
                           include_empty: bool = False) -> DataFrame:
    """Specialties with fewer than ``below`` completed visits.

    As first written the threshold is 500 and specialties without a completed
    visit vanish in the inner join; ``below=5, include_empty=True`` gives the
    stated task. Completed bookings are counted per provider before the join.
    """
    per_provider = (
        appointments.where((F.col("status") == S.COMPLETED) & F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    staff = providers.where(F.col("provider_id").isNotNull()).select("provider_id", "specialty")
    if include_empty:
        joined = staff.join(per_provider, "provider_id", "left")
    else:
        joined = per_provider.join(staff, "provider_id")
    return (
        joined.groupBy("specialty")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_visit"))
        .where(F.col("total_visit") < below)
    )


def idle_specialties(providers: DataFrame, appointments: DataFrame, below: int = 5) -> DataFrame:
    """Specialties with fewer than five completed visits, zero included."""
    return low_volume_specialties(providers, appointments, below, include_empty=True)


# Q8 and its spaced-name variant -------------------------------------------------------------

def encounter_density(patients: DataFrame, medical_records: DataFrame, over: int = 3,
                      name_sep: str = "") -> DataFrame:
    """Patients with more than ``over`` chart rows, fewest first, ties by patient_id.

    As first written the name parts are joined with no separator ('AdaLee');
    ``name_sep=' '`` gives a readable name. Charts are counted per patient
    before joining the names, which matches a join-then-group because
    patient_id is unique in patients.
    """
    dense = (
        medical_records.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("total_records"))
        .where(F.col("total_records") > over)
    )
    names = patients.select("patient_id", full_name("first_name", "last_name", name_sep).alias("fullname"))
    return (
        dense.join(names, "patient_id")
        .select("patient_id", "fullname", "total_records")
        .orderBy(F.asc("total_records"), F.asc("patient_id"))
    )


def encounter_density_spaced(patients: DataFrame, medical_records: DataFrame, over: int = 3) -> DataFrame:
    """As ``encounter_density`` with a space between first and last name."""
    return encounter_density(patients, medical_records, over, name_sep=" ")


# Q9 and its shares --------------------------------------------------------------------------

def engagement_by_gender(patients: DataFrame, appointments: DataFrame) -> DataFrame:
    """Per gender as stored: bookings, completed visits, lost visits.

    Bookings are first counted per patient (one shuffled row per patient),
    then joined to the patient's gender and summed.
    """
    per_patient = booking_counts(appointments, "patient_id")
    genders = patients.where(F.col("patient_id").isNotNull()).select("patient_id", "gender")
    return (
        per_patient.join(genders, "patient_id")
        .groupBy("gender")
        .agg(
            F.sum("total_visit").cast("long").alias("total_visit"),
            F.sum("completed_visit").cast("long").alias("completed_visit"),
            F.sum("lost_visit").cast("long").alias("lost_visit"),
        )
    )


def engagement_rates(patients: DataFrame, appointments: DataFrame) -> DataFrame:
    """``engagement_by_gender`` plus completed and lost shares in percent, one decimal."""
    return engagement_by_gender(patients, appointments).select(
        "*",
        exact_percent("completed_visit", "total_visit", 1).alias("completed_pct"),
        exact_percent("lost_visit", "total_visit", 1).alias("lost_pct"),
    )


# Q10 and its exact-rate variant -------------------------------------------------------------

def capacity_by_specialty(providers: DataFrame, appointments: DataFrame, exact_rate: bool = False) -> DataFrame:
    """Unsorted rows of the leakage leaderboard, one per specialty, unbooked ones included.

    The rate is the integer part of lost * 100 / total as first written (the
    integer division happens before rounding), or with ``exact_rate=True`` the
    share rounded half away from zero to two decimals. NULL when unbooked.
    """
    per_provider = booking_counts(appointments, "provider_id")
    staff = providers.where(F.col("provider_id").isNotNull()).select("provider_id", "specialty")
    grouped = (
        staff.join(per_provider, "provider_id", "left")
        .groupBy("specialty")
        .agg(
            F.coalesce(F.sum("total_visit"), F.lit(0)).cast("long").alias("total_visit"),
            F.coalesce(F.sum("completed_visit"), F.lit(0)).cast("long").alias("completed_visit"),
            F.coalesce(F.sum("lost_visit"), F.lit(0)).cast("long").alias("lost_visit"),
        )
    )
    rate = (
        exact_percent("lost_visit", "total_visit", 2)
        if exact_rate
        else truncated_percent("lost_visit", "total_visit")
    )
    return grouped.select("specialty", "total_visit", "completed_visit", "lost_visit", rate.alias("leakage_rate"))


def capacity_leakage(providers: DataFrame, appointments: DataFrame, exact_rate: bool = False) -> DataFrame:
    """Specialty leaderboard by lost share: highest first, unbooked (NULL rate) on top."""
    return capacity_by_specialty(providers, appointments, exact_rate).orderBy(
        F.desc_nulls_first("leakage_rate"), F.asc_nulls_last("specialty")
    )


def capacity_leakage_exact(providers: DataFrame, appointments: DataFrame) -> DataFrame:
    """The leaderboard with the lost share rounded to two real decimals."""
    return capacity_leakage(providers, appointments, exact_rate=True)
