"""Streaming monitors over arriving audit and booking files.

Every monitor reads a folder of Parquet files as a stream, in arrival order,
and processes each micro-batch with ``foreachBatch`` into stores that make a
replayed batch harmless (see ``store``). Progress is kept in the
``checkpoint`` folder, so stopping and restarting a monitor resumes after the
last committed batch, with no row lost, doubled or alerted twice.

``trigger`` defaults to processing everything available and stopping, the
mode for scheduled runs; pass ``{"processingTime": "1 minute"}`` for a
continuously running monitor. Every ``compact_every`` batches the stores are
compacted, so the number of folders a batch reads stays bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schema as S
from ..functions.dates import hour_start, iso_weekday
from ..functions.numeric import exact_percent
from ..sources.stored import compact_batches, read_batches, write_batch
from .store import DeltaStore, KeyedStore

AVAILABLE_NOW = {"availableNow": True}
COMPACT_EVERY = 100


def _due(batch_id: int, every: int | None) -> bool:
    return bool(every) and (int(batch_id) + 1) % every == 0


def read_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a folder of Parquet files with the table's declared schema."""
    reader = spark.readStream.schema(S.schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _run(stream: DataFrame, handler, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    if not trigger or trigger.get("availableNow"):
        query.awaitTermination()
    return query


# Audit rows: exactly-once ingest and weekend alerts ------------------------------------

def audit_store(sink_dir: str) -> KeyedStore:
    return KeyedStore(f"{sink_dir}/audit_logs", "log_id", S.AUDIT_LOGS)


def run_audit_dedup_ingest(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None,
                           compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Ingest arriving audit rows into a stored table with one row per log_id."""
    store = audit_store(sink_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.add(batch, batch_id)
        if _due(batch_id, compact_every):
            store.compact(batch.sparkSession, batch_id)

    return _run(read_stream(spark, source_dir, "audit_logs", max_files_per_trigger), handle, checkpoint, trigger,
                "audit_dedup_ingest")


def run_weekend_update_alerts(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                              action: str = "UPDATE", user_id: str = "app_backend",
                              iso_days: Sequence[int] = (6,), trigger: dict | None = None,
                              max_files_per_trigger: int | None = None,
                              compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Append one alert per qualifying log_id, however late it arrives; copies raise nothing."""
    store = KeyedStore(f"{sink_dir}/weekend_alerts", "log_id", S.AUDIT_LOGS)
    stream = read_stream(spark, source_dir, "audit_logs", max_files_per_trigger).where(
        (F.col("action") == action) & (F.col("user_id") == user_id) & iso_weekday("accessed_at").isin(*iso_days)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.add(batch, batch_id)
        if _due(batch_id, compact_every):
            store.compact(batch.sparkSession, batch_id)

    return _run(stream, handle, checkpoint, trigger, "weekend_update_alerts")


def weekend_alerts(spark: SparkSession, sink_dir: str) -> DataFrame:
    return KeyedStore(f"{sink_dir}/weekend_alerts", "log_id", S.AUDIT_LOGS).read(spark)


def stored_audit_rows(spark: SparkSession, sink_dir: str) -> DataFrame:
    return audit_store(sink_dir).read(spark)


# Audit rows: live daily counts and access bursts ----------------------------------------

DAILY_SCHEMA = T.StructType([
    T.StructField("access_date", T.DateType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("accesses", T.LongType()),
])
BURST_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("accesses", T.LongType()),
    T.StructField("updates", T.LongType()),
])


def run_daily_access_counts(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None,
                            compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Keep per-day counts of distinct accesses by table and action as rows arrive.

    New log ids of each batch (copies removed against everything stored
    before) are counted into that batch's delta, so a late row counts on its
    own day whenever it arrives.
    """
    rows = KeyedStore(f"{sink_dir}/daily_rows", "log_id", S.AUDIT_LOGS)
    deltas = DeltaStore(f"{sink_dir}/daily_deltas", ["access_date", "table_name", "action"], DAILY_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = rows.add(batch, batch_id)
        deltas.add(
            fresh.groupBy(F.to_date("accessed_at").alias("access_date"), "table_name", "action")
            .agg(F.count(F.lit(1)).alias("accesses")),
            batch_id,
        )
        if _due(batch_id, compact_every):
            rows.compact(batch.sparkSession, batch_id)
            deltas.compact(batch.sparkSession, batch_id)

    return _run(read_stream(spark, source_dir, "audit_logs", max_files_per_trigger), handle, checkpoint, trigger,
                "daily_access_counts")


def daily_access_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The live per-day counts: one row per (access_date, table_name, action)."""
    return DeltaStore(f"{sink_dir}/daily_deltas", ["access_date", "table_name", "action"], DAILY_SCHEMA).totals(spark)


def run_access_bursts(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                      min_accesses: int = 50, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None,
                      compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Alert once when an account-hour reaches ``min_accesses`` distinct accesses.

    Each batch adds its new log ids to per-(account, hour) deltas; an alert is
    written in the batch where the running total first reaches the threshold,
    so a restart never repeats it.
    """
    rows = KeyedStore(f"{sink_dir}/burst_rows", "log_id", S.AUDIT_LOGS)
    deltas = DeltaStore(f"{sink_dir}/burst_deltas", ["user_id", "hour_start"], BURST_SCHEMA)
    alert_path = f"{sink_dir}/burst_alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        fresh = rows.add(batch.where(F.col("user_id").isNotNull() & F.col("accessed_at").isNotNull()), batch_id)
        delta = deltas.add(
            fresh.groupBy("user_id", hour_start("accessed_at").alias("hour_start")).agg(
                F.count(F.lit(1)).alias("accesses"),
                F.count_if(F.col("action") == "UPDATE").alias("updates"),
            ),
            batch_id,
        )
        before = (
            deltas.totals(spark_, before=batch_id)
            .join(delta.select("user_id", "hour_start"), ["user_id", "hour_start"], "left_semi")
            .select("user_id", "hour_start", F.col("accesses").alias("_before"))
        )
        crossed = (
            delta.join(before, ["user_id", "hour_start"], "left")
            .withColumn("_before", F.coalesce("_before", F.lit(0)))
            .where((F.col("_before") < min_accesses) & (F.col("_before") + F.col("accesses") >= min_accesses))
            .select("user_id", "hour_start", F.lit(int(batch_id)).cast("long").alias("alert_batch"))
        )
        write_batch(crossed, alert_path, batch_id)
        if _due(batch_id, compact_every):
            rows.compact(spark_, batch_id)
            deltas.compact(spark_, batch_id)
            compact_batches(spark_, alert_path, ALERT_SCHEMA, batch_id)

    return _run(read_stream(spark, source_dir, "audit_logs", max_files_per_trigger), handle, checkpoint, trigger,
                "access_bursts")


def access_bursts(spark: SparkSession, sink_dir: str, min_accesses: int = 50) -> DataFrame:
    """Account-hours at or over the threshold with their live totals."""
    totals = DeltaStore(f"{sink_dir}/burst_deltas", ["user_id", "hour_start"], BURST_SCHEMA).totals(spark)
    return totals.where(F.col("accesses") >= min_accesses)


ALERT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("alert_batch", T.LongType()),
])


def burst_alerts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Alerts emitted so far: one row per (user_id, hour_start) with the batch that raised it."""
    return read_batches(spark, f"{sink_dir}/burst_alerts", ALERT_SCHEMA)


# Bookings: live specialty leakage ---------------------------------------------------------

LEAKAGE_SCHEMA = T.StructType([
    T.StructField("specialty", T.StringType()),
    T.StructField("total_visit", T.LongType()),
    T.StructField("completed_visit", T.LongType()),
    T.StructField("lost_visit", T.LongType()),
])


def run_specialty_leakage(spark: SparkSession, source_dir: str, providers: DataFrame, sink_dir: str,
                          checkpoint: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None,
                          compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Keep booked, completed and lost counts per specialty as bookings arrive.

    Bookings are deduplicated by appointment_id across the whole stream; the
    provider table is fixed and joined to each batch.
    """
    rows = KeyedStore(f"{sink_dir}/booking_rows", "appointment_id", S.APPOINTMENTS)
    deltas = DeltaStore(f"{sink_dir}/leakage_deltas", ["specialty"], LEAKAGE_SCHEMA)
    staff = providers.where(F.col("provider_id").isNotNull()).select("provider_id", "specialty").dropDuplicates(
        ["provider_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = rows.add(batch, batch_id)
        delta = (
            fresh.where(F.col("provider_id").isNotNull())
            .join(staff, "provider_id")
            .groupBy("specialty")
            .agg(
                F.count(F.lit(1)).alias("total_visit"),
                F.count_if(F.col("status") == S.COMPLETED).alias("completed_visit"),
                F.count_if(F.col("status").isin(*S.LOST_STATUSES)).alias("lost_visit"),
            )
        )
        deltas.add(delta, batch_id)
        if _due(batch_id, compact_every):
            rows.compact(batch.sparkSession, batch_id)
            deltas.compact(batch.sparkSession, batch_id)

    return _run(read_stream(spark, source_dir, "appointments", max_files_per_trigger), handle, checkpoint, trigger,
                "specialty_leakage")


def specialty_leakage(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The live leaderboard rows: counts per specialty and the exact lost share."""
    totals = DeltaStore(f"{sink_dir}/leakage_deltas", ["specialty"], LEAKAGE_SCHEMA).totals(spark)
    return totals.where(F.col("total_visit") > 0).withColumn(
        "leakage_rate", exact_percent("lost_visit", "total_visit", 2)
    )
