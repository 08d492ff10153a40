"""Exact deduplication that never sends a very frequent text through one task.

Texts are compared by the SHA-256 digest of their UTF-8 bytes. A Misra-Gries
summary (Spark's ``freqItems``) names every digest that may hold more than a
set share of the rows. Those few are counted exactly, and the resulting
winners are broadcast, so their copies are settled where they are read. All
other digests are too rare to overload a task and use an ordinary shuffle.

Defined results: null text counts as empty; the row with the largest id stays,
and a null id ranks below all others; rows repeated with id and text are one
document, so all of them are flagged alike, while ``without_exact_copies``
keeps only one; an empty table gives an empty result. Other columns are carried as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

# A digest on more than this share of the rows is settled by broadcast. Its inverse bounds the broadcast rows.
FREQUENT_SHARE = 0.001


def _digest(text_col: str):
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)


def _groups(digests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """text_sha256, keep_id and group_size of frequent texts, few enough to broadcast, and of all others."""
    named = digests.freqItems(["text_sha256"], FREQUENT_SHARE).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    totals = (F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    frequent = stored(digests.join(F.broadcast(named), "text_sha256").groupBy("text_sha256").agg(*totals), "frequent-texts")
    others = digests.join(F.broadcast(frequent), "text_sha256", "left_anti").groupBy("text_sha256").agg(*totals)
    return frequent, stored(others, "other-texts")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    digests = stored(docs.select(F.col(id_col).alias("doc_id"), _digest(text_col).alias("text_sha256")), "digests")
    frequent, others = _groups(digests)
    settled = digests.join(F.broadcast(frequent), "text_sha256").unionByName(
        digests.join(F.broadcast(frequent), "text_sha256", "left_anti").join(others, "text_sha256"))
    return settled.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged.

    Copies of frequent texts go where they are read. The others meet the id that
    stays, so documents are dealt out by id and text, never by text alone.
    """
    digests = stored(docs.select(F.col(id_col).alias("doc_id"), _digest(text_col).alias("text_sha256")), "digests")
    frequent, others = _groups(digests)
    rows = docs.select(F.col(id_col).alias("own_id"), _digest(text_col).alias("own_text"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    winners = frequent.select(F.col("text_sha256").alias("frequent_text"), F.col("keep_id").alias("frequent_id"))
    left = rows.join(F.broadcast(winners), F.col("own_text") == F.col("frequent_text"), "left").where(
        F.col("frequent_text").isNull() | F.col("own_id").eqNullSafe(F.col("frequent_id"))).select(*rows.columns)
    keepers = frequent.unionByName(others).select(F.col("keep_id"), "text_sha256")
    left = left.join(keepers, F.col("own_id").eqNullSafe(F.col("keep_id")) & (F.col("own_text") == F.col("text_sha256")))
    if not digests.groupBy("doc_id", "text_sha256").count().where("count > 1").isEmpty():
        left = left.dropDuplicates(["own_id", "own_text"])
    return left.select("document.*")
