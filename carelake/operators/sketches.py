"""Approximate aggregates for very large inputs.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles are mergeable
sketches: each task builds a fixed-size sketch per group and only sketches
are shuffled, so a group holding a third of all rows costs no more than any
other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import completed_years, date_lit

# Relative standard error of the distinct-count sketches (HyperLogLog++).
DISTINCT_RSD = 0.02
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_records_per_user(audit_logs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per account: estimated distinct (table_name, record_id) pairs touched and exact row count."""
    pair = F.when(
        F.col("table_name").isNotNull() & F.col("record_id").isNotNull(),
        F.struct("table_name", "record_id"),
    )
    return audit_logs.groupBy("user_id").agg(
        F.approx_count_distinct(pair, rsd).cast("double").alias("distinct_records"),
        F.count(F.lit(1)).alias("accesses"),
    )


def approx_provider_panel_size(providers: DataFrame, appointments: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per provider, booked or not: estimated distinct patients and exact booking rows."""
    per_provider = (
        appointments.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(
            F.approx_count_distinct("patient_id", rsd).cast("double").alias("panel"),
            F.count(F.lit(1)).alias("bookings"),
        )
    )
    staff = providers.where(F.col("provider_id").isNotNull()).select("provider_id", "specialty")
    return staff.join(per_provider, "provider_id", "left").select(
        "provider_id",
        "specialty",
        F.coalesce("panel", F.lit(0.0)).alias("panel"),
        F.coalesce("bookings", F.lit(0).cast("long")).alias("bookings"),
    )


def approx_patient_age_quantiles(patients: DataFrame, as_of=None, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per gender: number of known ages and estimated median and 90th-percentile age."""
    day = date_lit(as_of)
    ages = patients.where(F.col("date_of_birth").isNotNull()).select(
        "gender", completed_years("date_of_birth", day).alias("age")
    )
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    return ages.groupBy("gender").agg(F.count(F.lit(1)).alias("patients"), q.alias("q")).select(
        "gender",
        "patients",
        F.col("q")[0].cast("int").alias("age_p50"),
        F.col("q")[1].cast("int").alias("age_p90"),
    )
