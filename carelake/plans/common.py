"""Settings shared by the runnable jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# The moment the delivered extracts were cut: audit rows cover the 180 days
# before it and bookings run from two years before to one year after it.
# Jobs that need "today" use it unless the session sets carelake.as_of.
EXTRACT_CUTOFF = "2025-07-01"
# The latest day whose following 180 days of charts are in the extracts, so that
# a forecast from it can be held against what happened.
FORECAST_START = "2025-01-02"


def reporting_moment(spark: SparkSession) -> str:
    """The as-of date for date-dependent jobs: ``carelake.as_of`` or the extract cut-off."""
    return spark.conf.get("carelake.as_of", None) or EXTRACT_CUTOFF


def forecast_start(spark: SparkSession) -> str:
    """The day forecasts begin: ``carelake.as_of`` or the latest one that the extracts can confirm."""
    return spark.conf.get("carelake.as_of", None) or FORECAST_START


def output_root(spark: SparkSession, job: str) -> str:
    """Where a job writes its tables: ``carelake.output_dir`` or a fresh folder
    under the shared checkpoint root."""
    from ..session import scratch_path

    base = spark.conf.get("carelake.output_dir", None)
    if base:
        return f"{base.rstrip('/')}/{job}"
    return scratch_path(spark, job)


def output_database(spark: SparkSession) -> str | None:
    """Database whose tables follow a job's newest output: ``carelake.output_database``, if set."""
    return spark.conf.get("carelake.output_database", None)
