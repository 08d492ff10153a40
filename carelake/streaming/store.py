"""Exactly-once building blocks for micro-batch streams.

Structured Streaming replays a micro-batch with the same batch id and the same
input after a failure, so a sink is exactly-once when writing a batch twice
leaves the same result. Both stores here are batch tables (see
``sources.stored``): each batch is written as a new attempt folder and
committed under its batch id, and readers take the newest committed attempt
of each id, so a replay replaces its own earlier output for readers and never
touches other batches.

``KeyedStore`` keeps one row per key across the whole stream, however late a
copy arrives: a batch's rows are compared only with rows stored by earlier
batches, and only within the batch's key range. Keys are assigned on arrival
(log ids, booking ids), so that range spans new keys plus the keys of
re-delivered copies, i.e. the re-delivery delay, however old the event times
are. Each batch is written sorted by key, so Parquet min/max statistics skip
the row groups of older batches. No streaming state or watermark is needed,
so no row is ever dropped for lateness.

``DeltaStore`` keeps per-batch partial aggregates; the live totals are their
sum, a small aggregate over small inputs.

Both stores can be compacted: the batches up to an id are folded into one
folder (deltas are summed first), so a monitor that has run for thousands of
micro-batches still reads a handful of folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.stored import compact_batches, read_batches, write_batch



class KeyedStore:
    """A stored table with one row per ``key``, filled batch by batch."""

    def __init__(self, path: str, key: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.key = key
        self.schema = schema

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's rows whose key no earlier batch stored; return those rows."""
        spark = batch.sparkSession
        cols = [f.name for f in self.schema.fields]
        rows = batch.where(F.col(self.key).isNotNull()).select(*cols).dropDuplicates([self.key])
        bounds = rows.agg(F.min(self.key).alias("lo"), F.max(self.key).alias("hi")).first()
        if bounds is not None and bounds["lo"] is not None:
            earlier = (
                read_batches(spark, self.path, self.schema, before=batch_id)
                .where(F.col(self.key).between(bounds["lo"], bounds["hi"]))
                .select(self.key)
            )
            rows = rows.join(earlier, self.key, "left_anti")
        folder = write_batch(rows.sortWithinPartitions(self.key), self.path, batch_id)
        return spark.read.schema(self.schema).parquet(folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """All stored rows, one per key."""
        return read_batches(spark, self.path, self.schema)

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Fold batches up to ``upto`` into one folder, kept sorted by key within files."""
        compact_batches(spark, self.path, self.schema, upto, lambda df: df.sortWithinPartitions(self.key))


class DeltaStore:
    """Per-batch partial counts whose sum is the live result."""

    def __init__(self, path: str, keys: Sequence[str], schema: T.StructType):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def add(self, delta: DataFrame, batch_id: int) -> DataFrame:
        """Commit the batch's partial counts; return them as stored."""
        folder = write_batch(delta.select(*[f.name for f in self.schema.fields]), self.path, batch_id)
        return delta.sparkSession.read.schema(self.schema).parquet(folder)

    def totals(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Summed counts per key, over all batches or those with ids below ``before``."""
        return self._sum(read_batches(spark, self.path, self.schema, before))

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Replace the deltas of batches up to ``upto`` by their sums, one row per key."""
        compact_batches(spark, self.path, self.schema, upto, self._sum)

    def _sum(self, rows: DataFrame) -> DataFrame:
        measures = [f.name for f in self.schema.fields if f.name not in self.keys]
        return rows.groupBy(*self.keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])
