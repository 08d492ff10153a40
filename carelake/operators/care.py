"""Patient- and provider-level analytics over bookings, charts and orders.

Fact tables can hold exact copies of a row. Jobs whose contract counts
distinct keys collapse copies by key first; jobs that mirror the source
reports count every row. Per-patient and per-provider figures are computed by
aggregations (combined map-side, so a very busy patient or clinician costs a
single row per task) and joined afterwards on the already partitioned key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.dates import completed_years, date_lit, month_start, timestamp_lit
from ..functions.numeric import exact_percent
from ..functions.ordering import global_rank
from ..functions.text import full_name, normalized_code, normalized_drug
from .reports import booking_counts


def _lost():
    return F.col("status").isin(*S.LOST_STATUSES)


def off_label_prescriptions(medical_records: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Orders whose drug differs from the drug usually ordered for the chart's diagnosis.

    A code's usual drug is the normalised name on the most distinct orders of
    that code, ties to the alphabetically first. The (code, drug) tally is
    tiny, so Spark broadcasts it to the orders.
    """
    charts = (
        medical_records.where(F.col("record_id").isNotNull() & F.col("diagnosis_code").isNotNull())
        .select("record_id", normalized_code("diagnosis_code").alias("diagnosis_code"))
        .distinct()
    )
    orders = prescriptions.where(F.col("record_id").isNotNull() & F.col("medication_name").isNotNull()).select(
        "prescription_id", "record_id", "medication_name", normalized_drug("medication_name").alias("drug")
    )
    matched = orders.join(charts, "record_id")
    tally = matched.groupBy("diagnosis_code", "drug").agg(F.count_distinct("prescription_id").alias("n"))
    usual = tally.groupBy("diagnosis_code").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("drug").alias("drug"))).getField("drug")
        .alias("expected_medication")
    )
    return (
        matched.join(usual, "diagnosis_code")
        .where(F.col("drug") != F.col("expected_medication"))
        .select("prescription_id", "record_id", "diagnosis_code", "medication_name", "expected_medication")
        .dropDuplicates(["prescription_id"])
    )


def diagnosis_mix_by_specialty(providers: DataFrame, medical_records: DataFrame) -> DataFrame:
    """Share of each normalised diagnosis among each specialty's distinct charts."""
    charts = medical_records.where(F.col("provider_id").isNotNull() & F.col("diagnosis_code").isNotNull()).select(
        "record_id", "provider_id", normalized_code("diagnosis_code").alias("diagnosis_code")
    )
    staff = (
        providers.where(F.col("provider_id").isNotNull()).select("provider_id", "specialty")
    )
    mix = (
        charts.join(staff, "provider_id")
        .groupBy("specialty", "diagnosis_code")
        .agg(F.count_distinct("record_id").alias("charts"))
    )
    # One row per (specialty, code): a small table, windowed per specialty.
    total = F.sum("charts").over(Window.partitionBy("specialty"))
    return mix.select("specialty", "diagnosis_code", "charts", (F.col("charts") / total).alias("share"))


def patient_activity_profile(patients: DataFrame, appointments: DataFrame, medical_records: DataFrame,
                             prescriptions: DataFrame) -> DataFrame:
    """One wide row per patient: distinct bookings and outcomes, charts, orders,
    distinct diagnoses and the last chart date; 0 where nothing matches."""
    bookings = (
        appointments.where(F.col("patient_id").isNotNull() & F.col("appointment_id").isNotNull())
        .select("patient_id", "appointment_id", "status")
        .dropDuplicates(["patient_id", "appointment_id"])
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.count_if(F.col("status") == S.COMPLETED).alias("completed"),
            F.count_if(_lost()).alias("lost"),
        )
    )
    charts = (
        medical_records.where(F.col("patient_id").isNotNull() & F.col("record_id").isNotNull())
        .select("patient_id", "record_id", normalized_code("diagnosis_code").alias("dx"), "visit_date")
        .dropDuplicates(["patient_id", "record_id"])
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("charts"),
            F.count_distinct("dx").alias("distinct_diagnoses"),
            F.max("visit_date").alias("last_visit"),
        )
    )
    orders = (
        prescriptions.where(F.col("patient_id").isNotNull() & F.col("prescription_id").isNotNull())
        .select("patient_id", "prescription_id")
        .distinct()
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("prescriptions"))
    )
    people = patients.where(F.col("patient_id").isNotNull()).select("patient_id")
    joined = people.join(bookings, "patient_id", "left").join(charts, "patient_id", "left").join(
        orders, "patient_id", "left"
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        "patient_id",
        F.coalesce("bookings", zero).alias("bookings"),
        F.coalesce("completed", zero).alias("completed"),
        F.coalesce("lost", zero).alias("lost"),
        F.coalesce("charts", zero).alias("charts"),
        F.coalesce("prescriptions", zero).alias("prescriptions"),
        F.coalesce("distinct_diagnoses", zero).alias("distinct_diagnoses"),
        "last_visit",
    )


def provider_capacity_leakage(providers: DataFrame, appointments: DataFrame) -> DataFrame:
    """Per clinician, booked or not: bookings, completed, lost and the exact lost share."""
    per_provider = booking_counts(appointments, "provider_id")
    staff = providers.where(F.col("provider_id").isNotNull()).select(
        "provider_id", full_name("first_name", "last_name", " ").alias("provider_name"), "specialty"
    )
    zero = F.lit(0).cast("long")
    joined = staff.join(per_provider, "provider_id", "left").select(
        "provider_id",
        "provider_name",
        "specialty",
        F.coalesce("total_visit", zero).alias("total_visit"),
        F.coalesce("completed_visit", zero).alias("completed_visit"),
        F.coalesce("lost_visit", zero).alias("lost_visit"),
    )
    return joined.withColumn("leakage_rate", exact_percent("lost_visit", "total_visit", 2))


def monthly_specialty_leakage(providers: DataFrame, appointments: DataFrame) -> DataFrame:
    """Per specialty and calendar month: bookings, completed, lost and the exact lost share."""
    per_provider_month = (
        appointments.where(F.col("provider_id").isNotNull() & F.col("appointment_date").isNotNull())
        .groupBy("provider_id", month_start("appointment_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("t"),
            F.count_if(F.col("status") == S.COMPLETED).alias("c"),
            F.count_if(_lost()).alias("l"),
        )
    )
    staff = (
        providers.where(F.col("provider_id").isNotNull()).select("provider_id", "specialty")
    )
    grouped = (
        per_provider_month.join(staff, "provider_id")
        .groupBy("specialty", "month")
        .agg(
            F.sum("t").cast("long").alias("total_visit"),
            F.sum("c").cast("long").alias("completed_visit"),
            F.sum("l").cast("long").alias("lost_visit"),
        )
    )
    return grouped.withColumn("leakage_rate", exact_percent("lost_visit", "total_visit", 2))


AGE_BANDS = ((0, 17, "0-17"), (18, 34, "18-34"), (35, 49, "35-49"), (50, 64, "50-64"))


def age_band(age):
    """Bracket label of an age in whole years; 'unknown' when the age is NULL."""
    expr = F.when(age.isNull(), "unknown")
    for low, high, label in AGE_BANDS:
        expr = expr.when(age <= high, label) if low == 0 else expr.when((age >= low) & (age <= high), label)
    return expr.otherwise("65+")


def engagement_by_age_band(patients: DataFrame, appointments: DataFrame, as_of=None) -> DataFrame:
    """Bookings, completed and lost visits per patient age bracket (copies counted)."""
    day = date_lit(as_of)
    per_patient = booking_counts(appointments, "patient_id")
    people = patients.where(F.col("patient_id").isNotNull()).select(
        "patient_id",
        age_band(F.when(F.col("date_of_birth").isNotNull(), completed_years("date_of_birth", day))).alias("age_band"),
    )
    return (
        per_patient.join(people, "patient_id")
        .groupBy("age_band")
        .agg(
            F.sum("total_visit").cast("long").alias("total_visit"),
            F.sum("completed_visit").cast("long").alias("completed_visit"),
            F.sum("lost_visit").cast("long").alias("lost_visit"),
        )
    )


def charts_without_completed_visit(medical_records: DataFrame, appointments: DataFrame) -> DataFrame:
    """Charts with no completed booking of the same patient and provider on the same day.

    Bookings are first reduced to one row per (patient, provider, day) with the
    sorted set of their statuses (at most a handful of labels), so the join
    back to the charts has a unique key on the booking side.
    """
    days = (
        appointments.where(
            F.col("patient_id").isNotNull() & F.col("provider_id").isNotNull() & F.col("appointment_date").isNotNull()
        )
        .groupBy("patient_id", "provider_id", F.to_date("appointment_date").alias("visit_date"))
        .agg(
            F.sort_array(F.collect_set("status")).alias("booking_statuses"),
            F.max((F.col("status") == S.COMPLETED).cast("int")).alias("_done"),
        )
    )
    charts = medical_records.where(F.col("record_id").isNotNull()).select(
        "record_id", "patient_id", "provider_id", "visit_date"
    ).dropDuplicates(["record_id"])
    return (
        charts.join(days, ["patient_id", "provider_id", "visit_date"], "left")
        .where(F.coalesce(F.col("_done"), F.lit(0)) == 0)
        .select(
            "record_id", "patient_id", "provider_id", "visit_date",
            F.coalesce(F.col("booking_statuses"), F.array().cast("array<string>")).alias("booking_statuses"),
        )
    )


def completed_future_appointments(appointments: DataFrame, as_of=None) -> DataFrame:
    """Bookings marked completed whose slot is at or after ``as_of`` (stored local time)."""
    moment = timestamp_lit(as_of)
    return (
        appointments.where((F.col("status") == S.COMPLETED) & (F.col("appointment_date") >= moment))
        .select("appointment_id", "patient_id", "provider_id", "appointment_date")
        .dropDuplicates(["appointment_id"])
    )


def patient_visit_sequence(appointments: DataFrame) -> DataFrame:
    """Number each patient's bookings in time order with the days since the previous one.

    A window partitioned by patient would route a very busy patient's whole
    history through one task. Instead bookings get a distributed global rank
    on (patient, date, id); a patient's first rank comes from a grouped min,
    and the previous booking is the row ranked one lower, found by an
    equi-join on the (unique) rank.
    """
    bookings = (
        appointments.where(F.col("appointment_date").isNotNull() & F.col("appointment_id").isNotNull())
        .select("appointment_id", "patient_id", "appointment_date", "status")
        .dropDuplicates(["appointment_id"])
    )
    ranked = global_rank(
        bookings,
        [F.asc_nulls_first("patient_id"), F.asc("appointment_date"), F.asc("appointment_id")],
        rank_col="_rank",
    )
    firsts = ranked.groupBy("patient_id").agg(F.min("_rank").alias("_first"))
    prev = ranked.select(
        (F.col("_rank") + 1).alias("_rank"),
        F.col("patient_id").alias("_prev_patient"),
        F.col("appointment_date").alias("_prev_date"),
    )
    same = F.col("patient_id").eqNullSafe(F.col("_prev_patient"))
    return (
        ranked.join(firsts, ranked["patient_id"].eqNullSafe(firsts["patient_id"]))
        .drop(firsts["patient_id"])
        .join(prev, "_rank", "left")
        .select(
            "appointment_id",
            "patient_id",
            "appointment_date",
            "status",
            (F.col("_rank") - F.col("_first") + 1).cast("int").alias("visit_number"),
            F.when(same, F.datediff(F.to_date("appointment_date"), F.to_date("_prev_date"))).cast("int")
            .alias("days_since_previous"),
        )
    )


def patient_diagnosis_history(medical_records: DataFrame) -> DataFrame:
    """Per patient and normalised diagnosis: distinct charts, first and last chart date."""
    return (
        medical_records.where(F.col("patient_id").isNotNull() & F.col("diagnosis_code").isNotNull())
        .groupBy("patient_id", normalized_code("diagnosis_code").alias("diagnosis_code"))
        .agg(
            F.count_distinct("record_id").alias("charts"),
            F.min("visit_date").alias("first_visit"),
            F.max("visit_date").alias("last_visit"),
        )
    )


def slot_leakage(appointments: DataFrame) -> DataFrame:
    """Bookings and lost share per booking slot: ISO weekday and clock hour of the slot.

    Shows which slots leak capacity to cancellations and no-shows, for
    rescheduling and reminder timing. One grouped pass, combined map-side.
    """
    return (
        appointments.where(F.col("appointment_date").isNotNull())
        .groupBy(
            (F.weekday("appointment_date") + 1).alias("iso_weekday"),
            F.hour("appointment_date").alias("slot_hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("total_visit"),
            F.count_if(F.col("status") == S.COMPLETED).alias("completed_visit"),
            F.count_if(_lost()).alias("lost_visit"),
        )
        .withColumn("leakage_rate", exact_percent("lost_visit", "total_visit", 2))
    )


def provider_leakage_trend(providers: DataFrame, appointments: DataFrame, trailing_months: int = 3) -> DataFrame:
    """Each clinician's monthly lost share next to the mean of their previous
    ``trailing_months`` calendar months, to spot schedules that are getting worse.

    Bookings are first reduced to one row per (provider, month); the window
    then runs per provider over at most a few dozen monthly rows, so no
    clinician's raw bookings pass through one task.
    """
    monthly = (
        appointments.where(F.col("provider_id").isNotNull() & F.col("appointment_date").isNotNull())
        .groupBy("provider_id", month_start("appointment_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_visit"),
            F.count_if(_lost()).alias("lost_visit"),
        )
        .withColumn("leakage_rate", exact_percent("lost_visit", "total_visit", 2))
    )
    staff = (
        providers.where(F.col("provider_id").isNotNull()).select("provider_id", "specialty")
    )
    number = F.year("month") * 12 + F.month("month")
    trailing = Window.partitionBy("provider_id").orderBy(number).rangeBetween(-trailing_months, -1)
    return (
        monthly.join(staff, "provider_id")
        .select(
            "provider_id", "specialty", "month", "total_visit", "lost_visit", "leakage_rate",
            F.round(F.avg(F.col("leakage_rate").cast("decimal(7,2)")).over(trailing), 2).cast("double").alias("trailing_rate"),
        )
        .withColumn("change", F.round(F.col("leakage_rate") - F.col("trailing_rate"), 2))
    )
