"""Follow-up of patients over time: refills, recalls and retention."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start, timestamp_lit
from ..functions.partitions import spread
from ..functions.text import contains_any, full_name, normalized_code, normalized_drug

DAYS_PER_FILL = 30


def _refills() -> Column:
    """Refills that an order allows; NULL and negative values count as none."""
    return F.greatest(F.coalesce("refills_allowed", F.lit(0)), F.lit(0))


def prescription_refill_gaps(prescriptions: DataFrame, keyword: str = "daily", refills_over: int = 2,
                             days_per_fill: int = DAYS_PER_FILL) -> DataFrame:
    """Times in which a patient had run out of a maintenance drug before its next order.

    Orders are first reduced to one row per patient, drug and day, so a window
    over one patient and drug stays as short as the calendar, however many
    orders or copies there are. Orders are dealt by patient and drug: there are
    too few drugs to divide the work by drug alone.
    """
    drug = normalized_drug("medication_name").alias("medication_name")
    maintained = prescriptions.where(
        contains_any("frequency", [keyword], ignore_case=True) & (F.col("refills_allowed") > refills_over)).select(drug).distinct()
    runs_out = F.date_add("start_date", (days_per_fill * (1 + _refills())).cast("int"))
    orders = (
        prescriptions.where("patient_id is not null and medication_name is not null and start_date is not null")
        .select("patient_id", drug, "start_date", runs_out.alias("runs_out"))
        .join(maintained, "medication_name", "left_semi")
    )
    days = (
        spread(orders, prescriptions.count(), "patient_id", "medication_name")
        .groupBy("patient_id", "medication_name", "start_date").agg(F.max("runs_out").alias("runs_out"))
    )
    earlier = Window.partitionBy("patient_id", "medication_name").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    return (
        days.withColumn("covered_until", F.max("runs_out").over(earlier))
        .where(F.col("start_date") > F.col("covered_until"))
        .select("patient_id", "medication_name", "covered_until", F.col("start_date").alias("next_start_date"),
                F.datediff("start_date", "covered_until").alias("gap_days"))
    )


def monthly_refill_demand(prescriptions: DataFrame, days_per_fill: int = DAYS_PER_FILL) -> DataFrame:
    """First fills and refills of each drug that fall due in each month.

    Orders alike in drug, start and refills are counted before they are spread
    over their due dates, so the expansion grows with the calendar, not with
    the number of orders.
    """
    alike = (
        prescriptions.where("medication_name is not null and start_date is not null").dropDuplicates(["prescription_id"])
        .groupBy(normalized_drug("medication_name").alias("medication_name"), "start_date", _refills().alias("refills_left"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    fills = alike.select("medication_name", "start_date", "orders", F.explode(F.sequence(F.lit(0), "refills_left")).alias("fill"))
    due = F.date_add("start_date", F.col("fill") * days_per_fill)
    is_first = F.col("fill") == 0
    return fills.groupBy("medication_name", month_start(due).alias("month")).agg(
        F.sum(F.when(is_first, F.col("orders")).otherwise(0)).alias("first_fills"),
        F.sum(F.when(~is_first, F.col("orders")).otherwise(0)).alias("refills"))


def patient_retention_cohorts(appointments: DataFrame, as_of) -> DataFrame:
    """Share of each month's new patients who still come to visits in the months after.

    Bookings are first reduced to one row per patient and month. A window over
    one patient, or one cohort, then holds at most one row for each month.
    """
    months = (
        appointments.where((F.col("status") == "completed") & F.col("patient_id").isNotNull()
                           & (F.col("appointment_date") < timestamp_lit(as_of)))
        .select("patient_id", month_start("appointment_date").alias("month")).distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("patient_id")))
    )
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = months.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("active_patients"))
    # Everyone is active in their first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_patients"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_patients",
        (F.col("active_patients") / F.col("cohort_size")).alias("retained_share"))


def chronic_care_recalls(patients: DataFrame, medical_records: DataFrame, appointments: DataFrame, as_of,
                         codes: Iterable[str] = ("I10", "E11.9"), days: int = 180) -> DataFrame:
    """Patients with a chronic diagnosis, no visit for it in the last ``days`` days and none planned."""
    moment = timestamp_lit(as_of)
    today = moment.cast("date")
    overdue = (
        medical_records.where(F.col("patient_id").isNotNull() & normalized_code("diagnosis_code").isin(*codes))
        .groupBy("patient_id", normalized_code("diagnosis_code").alias("diagnosis_code"))
        .agg(F.max("visit_date").alias("last_visit"))
        .where(F.datediff(today, F.col("last_visit")) > days)
    )
    planned = appointments.where((F.col("status") == "scheduled") & (F.col("appointment_date") >= moment)).select("patient_id")
    return overdue.join(planned, "patient_id", "left_anti").join(patients, "patient_id").select(
        "patient_id", full_name("first_name", "last_name").alias("full_name"), "email", "diagnosis_code", "last_visit",
        F.datediff(today, F.col("last_visit")).alias("days_since_visit"))


def drug_spans(prescriptions: DataFrame, days_per_fill: int = DAYS_PER_FILL) -> DataFrame:
    """Longest runs of days on which a patient has a drug: patient_id, drug, first_day, last_day."""
    last = F.date_add("start_date", (days_per_fill * (1 + _refills()) - 1).cast("int"))
    days = (
        prescriptions.where("patient_id is not null and medication_name is not null and start_date is not null")
        .groupBy("patient_id", normalized_drug("medication_name").alias("drug"), "start_date").agg(F.max(last).alias("last_day"))
    )
    return _joined_runs(days, ["patient_id", "drug"], "start_date", "last_day")


def _joined_runs(ranges: DataFrame, group: list[str], first: str, last: str, *measures: Column) -> DataFrame:
    """Ranges of days of a group that overlap or adjoin, as one range: the group, first_day, last_day and measures."""
    in_order = Window.partitionBy(*group).orderBy(first)
    before = F.max(last).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.datediff(first, before) > 1, F.lit(True)).cast("int")
    return (
        ranges.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_order)).groupBy(*group, "run")
        .agg(F.min(first).alias("first_day"), F.max(last).alias("last_day"), *measures).drop("run")
    )


def polypharmacy_periods(prescriptions: DataFrame, days_per_fill: int = DAYS_PER_FILL, min_drugs: int = 5) -> DataFrame:
    """Periods in which a patient has at least ``min_drugs`` different drugs at once.

    A running sum of drugs that begin and end gives the number on each day.
    Orders are first joined to runs of days per drug, so what one patient brings
    to a window depends on drugs and calendar, not on the number of orders.
    """
    spans = drug_spans(prescriptions, days_per_fill)
    changes = spans.select("patient_id", F.explode(F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("change")))).alias("x")).groupBy("patient_id", "x.day").agg(
        F.sum("x.change").alias("change"))
    by_day = Window.partitionBy("patient_id").orderBy("day")
    level = changes.select("patient_id", "day", F.sum("change").over(by_day).alias("drugs"),
                           F.date_sub(F.lead("day").over(by_day), 1).alias("until")).where(F.col("drugs") >= min_drugs)
    periods = _joined_runs(level, ["patient_id"], "day", "until", F.max("drugs").cast("int").alias("most_drugs"))
    held = spans.select("patient_id", "drug", F.col("first_day").alias("begins"), F.col("last_day").alias("ends"))
    return periods.join(held, "patient_id").where("begins <= last_day and ends >= first_day").groupBy(
        "patient_id", "first_day", "last_day", "most_drugs").agg(F.sort_array(F.collect_set("drug")).alias("medications"))
