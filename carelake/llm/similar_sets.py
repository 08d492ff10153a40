"""Exact join of documents whose sets of four-word shingles are alike, by relations between the sets.

The shingles of a set are put in one order for the whole corpus, rare ones
first. Two sets that are alike enough must then share several of their first
shingles, so only those are listed. A shingle's position tells how many more
the two can have in common, hence which set sizes it can still lead to; the
sorted lists are read in blocks, and an entry without a partner of such a size
is skipped. Lists hold sizes and positions, never texts. A set with too few
entries left has no partner.

Documents that are left meet in ``crowds``, where each set's partners are
derived from those of a highly similar set. Nothing is estimated: every pair at
or above the wanted similarity ends up under one component.

Defined results: letters A-Z are lower-cased; null, empty and blank texts have
no shingles and link with nothing; texts of fewer than four words are one
shingle; equal sets are linked; rows repeated under one id, or without one, are
documents of their own, and a group in which no row has an id has no
component_id. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import ByteHasher, mix64, numbered_texts, record_batches, stored, word_shingles
from .components import connected_components
from .crowds import crowd_links, homes

SHINGLE_WORDS = 4
SIMILARITY = 85
# Shingles counted at a time, and how often one must occur among them to be reported.
COUNTED = 1_000_000
REPEATS = 8
# Shingles that make up at least this share of the corpus are ordered by their number, so there are at most as many.
FREQUENT = 1 / 200_000
# Two sets that are alike share at least one listed shingle, and one more for so many percent of the smaller set.
COMMON = 5
# Entries of sorted lists read at a time.
BLOCK = 200_000

_SKETCH = pa.schema([("doc_id", pa.int64()), ("row_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                     ("shingle", pa.int64()), ("times", pa.int64())])
_ODD = np.uint64(0x9FB21C651E98DF25)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and fingerprint of each set, and the shingles that many of them share."""
    hasher = ByteHasher()

    def repeated(held: list[np.ndarray]):
        shingle, times = np.unique(np.concatenate(held), return_counts=True)
        often = times >= REPEATS
        for s, n in zip(shingle[often].view(np.int64).tolist(), times[often].tolist()):
            yield None, None, None, None, None, s, n

    def rows():
        held, n = [], 0
        for batch in batches:
            for doc_id, row_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                s = word_shingles(text.as_py(), hasher, SHINGLE_WORDS)
                a, b = s.sum(dtype=np.uint64), mix64(s * _ODD).sum(dtype=np.uint64)
                yield doc_id, row_id, len(s), int(a.view(np.int64)), int(b.view(np.int64)), None, None
                held.append(s)
                n += len(s)
                if n >= COUNTED:
                    yield from repeated(held)
                    held, n = [], 0
        if held:
            yield from repeated(held)

    return record_batches(rows(), _SKETCH)


_ENTRY = pa.schema([("key", pa.int64()), ("size", pa.int32()), ("set_a", pa.int64()), ("position", pa.int32())])


def _first_shingles(frequent: np.ndarray, times: np.ndarray, similarity: int):
    """List entries of the shingles by which a set can be found; ``frequent`` is sorted, ``times`` goes with it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher()
        for batch in batches:
            found = []
            for text in batch.column(0):
                s = word_shingles(text.as_py(), hasher, SHINGLE_WORDS)
                if not len(s):
                    continue
                fingerprint = s.sum(dtype=np.uint64).view(np.int64)
                n = len(s)
                first = min(n, n - -(-similarity * n // 100) + 1 + COMMON * n // 100)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                    s = s[np.argsort(np.where(frequent[at] == s, times[at], 0), kind="stable")]
                found.append((s[:first].view(np.int64), np.full(first, n, np.int32), np.full(first, fingerprint),
                              np.arange(first, dtype=np.int32)))
            if found:
                yield pa.record_batch([np.concatenate(c) for c in zip(*found)], schema=_ENTRY)

    return run


def with_partners(key: np.ndarray, size: np.ndarray, position: np.ndarray, similarity: int) -> np.ndarray:
    """Whether an entry of lists sorted by key and size can lead to another entry of its list.

    After a shingle at this position, two sets have at most the rest of the set
    in common, and the listed shingles before it. This bounds the partner's size
    from above.
    """
    _, group = np.unique(key, return_inverse=True)
    span = int(size.max()) * 3 + 2
    at = group * span + size
    n = size.astype(np.int64)
    least = -(-similarity * n // 100)
    most = np.minimum((n - np.maximum(position - COMMON * n // 100, 0)) * (100 + similarity) // similarity - n, span - 1)
    found = np.searchsorted(at, group * span + most, "right") - np.searchsorted(at, group * span + least, "left")
    return found - ((least <= n) & (n <= most)) > 0


def _shared_entries(similarity: int):
    """Entries with a possible partner; lists that may go on in another task or block stay whole."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, whole = [], 0, None

        def settled(table: pa.Table, last: bool) -> tuple[list[pa.RecordBatch], pa.Table]:
            nonlocal whole
            key, size, fingerprint, position = (table.column(c).to_numpy() for c in range(4))
            if whole is None:
                whole = key[0]
            end = len(key) if last else int(np.searchsorted(key, key[-1], "left")) or len(key)
            new = np.flatnonzero(np.concatenate(([True], (key[1:end] != key[: end - 1]) | (fingerprint[1:end] != fingerprint[: end - 1]))))
            keep = with_partners(key[new], size[new], position[new], similarity) | (key[new] == whole)
            if end == len(key):
                whole = key[-1]
                keep |= key[new] == whole
            return table.take(pa.array(new[keep])).select(["key", "set_a"]).to_batches(), table.slice(end)

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= BLOCK:
                out, rest = settled(pa.Table.from_batches(held).combine_chunks(), False)
                yield from out
                held, rows = rest.to_batches(), rest.num_rows
        if rows:
            yield from settled(pa.Table.from_batches(held).combine_chunks(), True)[0]

    return run


def similar_documents(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id."""
    spark = docs.sparkSession
    texts = numbered_texts(docs)
    seen = stored(texts.select("doc_id", "row_id", "text").mapInArrow(
        _sketch, "doc_id long, row_id long, n_shingles long, set_a long, set_b long, shingle long, times long"), "set-sketches")
    sketched = seen.where("n_shingles is not null").drop("shingle", "times")
    total = sketched.agg(F.sum("n_shingles")).first()[0] or 0
    # At most 1 / FREQUENT shingles reach this number, whatever the corpus holds.
    common = seen.where("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times")).where(
        F.col("times") >= max(REPEATS, total * FREQUENT)).toArrow()
    frequent, times = (common.column(c).to_numpy() for c in ("shingle", "times"))
    order = np.argsort(frequent.view(np.uint64))
    entries = stored(texts.select("text").mapInArrow(
        _first_shingles(frequent.view(np.uint64)[order], times[order], similarity),
        "key long, size int, set_a long, position int"), "first-shingles")
    by = ["key", "size", "set_a"]
    shared = stored(
        entries.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *by).sortWithinPartitions(*by)
        .mapInArrow(_shared_entries(similarity), "key long, set_a long"), "shared-shingles")
    fingerprint = ["set_a", "set_b", "n_shingles"]
    sets = stored(sketched.where("n_shingles > 0").groupBy(*fingerprint).agg(
        F.min("row_id").alias("id"), F.min("doc_id").alias("least")), "distinct-sets")
    least = F.expr(f"1 + {COMMON} * ceil({similarity} * n_shingles / 100) div 100").alias("least")
    links = crowd_links(texts, homes(shared.join(sets, "set_a").select("id", "key", least)), sets.select("id", "n_shingles"),
                        SHINGLE_WORDS, similarity)
    grouped = stored(sets.join(connected_components(links).withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")), "grouped-sets")
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = grouped.join(named, "component").select(*fingerprint, "component_id")
    return sketched.join(classes, fingerprint, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
