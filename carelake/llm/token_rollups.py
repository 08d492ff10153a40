"""Token totals kept up to date by signed changes.

Inserted, deleted and recounted documents become signed deltas by source,
language and tokenizer version. Each batch is summed first and then committed
under its id; a batch that is delivered again changes nothing. Totals are the
sum of all committed deltas, so no document is ever counted anew.

Defined results: an event repeated in a batch (same event_id) counts once; null counts are 0;
null source, language or version form groups of their own; events of another
kind than insert, delete and revise are refused with an error when the batch is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.stored import append_batch, read_batches

KEYS = ["source", "lang", "tokenizer"]
DELTA = T.StructType([*(T.StructField(k, T.StringType()) for k in KEYS), T.StructField("documents", T.LongType()),
                      T.StructField("tokens", T.LongType())])


def signed_deltas(events: DataFrame) -> DataFrame:
    """One row per group: change in documents and tokens.

    ``events`` has event_id, kind, source, lang, tokenizer, tokens and, for
    revisions, previous_tokens.
    """
    kind, new, old = F.col("kind"), F.coalesce("tokens", F.lit(0)), F.coalesce("previous_tokens", F.lit(0))
    refused = F.raise_error(F.concat(F.lit("unknown kind of event: "), F.coalesce(kind, F.lit("null")))).cast("long")
    documents = F.when(kind == "insert", 1).when(kind == "delete", -1).when(kind == "revise", 0).otherwise(refused)
    tokens = F.when(kind == "insert", new).when(kind == "delete", -new).when(kind == "revise", new - old).otherwise(refused)
    return events.dropDuplicates(["event_id"]).groupBy(*KEYS).agg(
        F.sum(documents).cast("long").alias("documents"), F.sum(tokens).cast("long").alias("tokens"))


def commit_changes(events: DataFrame, path: str, batch_id: int) -> bool:
    """Add one batch of events to the totals at ``path``; False if it was already there."""
    return append_batch(signed_deltas(events), path, batch_id)


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """Current totals: source, lang, tokenizer, documents, tokens; emptied groups are left out."""
    return read_batches(spark, path, DELTA).groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")
