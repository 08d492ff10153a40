"""Near-duplicate documents found with an LSH forest and confirmed on full shingle sets.

Each document becomes its set of distinct five-word shingles and a MinHash
signature. The forest keeps several orders ("trees") of the signatures, each
starting at other hash values. Documents that stand next to each other in an
order and share a long enough prefix are candidates. Range partitioning splits
even a region of equal signatures over many tasks; the rows at the seams are
compared once more. Candidates whose set sizes or whole signatures rule the
similarity out are dropped; the others become links only if the full sets agree.

A region is as deep as its documents are dense. Where more of them share a
prefix than neighbours can cover, the region is searched exactly (``crowds``),
so that no link is lost among many texts on one template.

Defined results: letters A-Z are lower-cased; null, empty and blank texts have
no shingles and link with nothing; texts of fewer than five words are one
shingle; documents with equal sets are linked; rows repeated under one id, or
without one, are documents of their own, and a group in which no row has an id
has no component_id. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ByteHasher, mix64, numbered_texts, probably_asked, record_batches, stored, word_shingles
from .components import connected_components
from .crowds import crowd_links, homes

SHINGLE_WORDS = 5
HASHES = 48
TREES = 16
DEPTH = 8
# Two documents are compared only where at least this many hash values in a row agree. At a similarity
# of 0.75 the chance that no tree shows such a prefix is (1 - 0.75**2)**16, two in a million.
MIN_DEPTH = 2
# A document meets this many neighbours on either side, which covers regions of one more document.
REACH = 2

_FACTORS = np.random.default_rng(41).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes, hasher: ByteHasher) -> np.ndarray:
    """Sorted distinct shingle hashes of one text."""
    return word_shingles(text, hasher, SHINGLE_WORDS)


def _signature(shingles: np.ndarray) -> bytes:
    low = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):
        np.minimum(low, (shingles[i : i + 2048, None] * _FACTORS).min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(">u4").tobytes()


_SKETCH = pa.schema([("doc_id", pa.int64()), ("row_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                     ("set_b", pa.int64()), ("signature", pa.binary())])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = ByteHasher()

    def rows():
        for batch in batches:
            for doc_id, row_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                s = shingle_set(text.as_py(), hasher)
                if len(s):
                    a, b = s.sum(dtype=np.uint64), mix64(s * _FACTORS[0]).sum(dtype=np.uint64)
                    yield doc_id, row_id, len(s), int(a.view(np.int64)), int(b.view(np.int64)), _signature(s)
                else:
                    yield doc_id, row_id, 0, 0, 0, None

    return record_batches(rows(), _SKETCH)


def sketches(texts: DataFrame) -> DataFrame:
    """Set size, set fingerprint and MinHash signature of every document in ``numbered_texts``."""
    return texts.select("doc_id", "row_id", "text").mapInArrow(
        _sketch, "doc_id long, row_id long, n_shingles long, set_a long, set_b long, signature binary")


_PAIR = "a long, b long"
_PAIR_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs among sorted rows (tree, key, doc_id, label), and the partition's two outer rows."""
    first = last = None
    out = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("edge", pa.binary()), ("tree", pa.int32()),
                     ("label", pa.int64())])
    carried: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        first = first or rows.slice(0, 1).to_pylist()[0]
        last = rows.slice(rows.num_rows - 1).to_pylist()[0]
        if carried is not None:
            rows = pa.concat_tables([carried, rows])
        carried = rows.slice(max(0, rows.num_rows - REACH))
        keys = np.frombuffer(b"".join(rows.column("key").to_pylist()), np.uint32).reshape(-1, DEPTH)
        tree, ids, label = (rows.column(c).to_numpy() for c in ("tree", "doc_id", "label"))
        for step in range(1, REACH + 1):
            near = (keys[step:, :MIN_DEPTH] == keys[:-step, :MIN_DEPTH]).all(axis=1)
            near &= (tree[step:] == tree[:-step]) & (label[step:] != label[:-step])
            x, y = ids[:-step][near], ids[step:][near]
            if len(x):
                yield pa.record_batch([np.minimum(x, y), np.maximum(x, y), pa.nulls(len(x), pa.binary()),
                                       pa.nulls(len(x), pa.int32()), pa.nulls(len(x), pa.int64())], schema=out)
    if first:
        ends = [first, last]
        yield pa.record_batch([pa.array([r["doc_id"] for r in ends], pa.int64()), pa.nulls(2, pa.int64()),
                               pa.array([r["key"] for r in ends], pa.binary()),
                               pa.array([r["tree"] for r in ends], pa.int32()),
                               pa.array([r["label"] for r in ends], pa.int64())], schema=out)


def forest_rows(sets: DataFrame) -> DataFrame:
    """Each set's place in every tree: tree, key, doc_id, label. ``sets`` has label and signature."""
    keys = f"transform(sequence(0, {TREES - 1}), t -> substring(concat(signature, signature), t * {4 * HASHES // TREES} + 1, {4 * DEPTH}))"
    return sets.select(F.posexplode(F.expr(keys)).alias("tree", "key"), F.col("label").alias("doc_id"), "label")


def candidate_pairs(forest: DataFrame) -> DataFrame:
    """Neighbours in any tree: distinct pairs a < b."""
    spark = forest.sparkSession
    order = ["tree", "key", "doc_id"]
    found = stored(
        forest.select("tree", "key", "doc_id", "label")
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
        .mapInArrow(_neighbours, "a long, b long, edge binary, tree int, label long"), "neighbours")
    # Two rows per partition: the seams of the range partitions, compared in order.
    seams = (found.where("b is null").select("tree", F.col("edge").alias("key"), F.col("a").alias("doc_id"), "label")
             .coalesce(1).sortWithinPartitions(*order)
             .mapInArrow(_neighbours, "a long, b long, edge binary, tree int, label long").where("b is not null"))
    return found.where("b is not null").select("a", "b").unionByName(seams.select("a", "b")).distinct()


def crowded_regions(forest: DataFrame) -> DataFrame:
    """Sets that share a prefix with more others than their neighbours: id, key (the region) and least."""
    rows = forest.select(F.col("doc_id").alias("id"), F.xxhash64("tree", F.expr(f"substring(key, 1, {4 * MIN_DEPTH})")).alias("key"))
    crowded = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > REACH + 1)
    return stored(rows.join(stored(crowded.select("key"), "crowded-keys"), "key").withColumn("least", F.lit(1)), "crowded-regions")


def fewest_matches(similarity: int, missed: float = 1e-6) -> int:
    """Equal hash values that a pair of this similarity has, but for a chance of ``missed``."""
    p, chance = similarity / 100, 0.0
    for k in range(HASHES):
        chance += math.comb(HASHES, k) * p**k * (1 - p) ** (HASHES - k)
        if chance > missed:
            return k
    return HASHES


def likely_pairs(pairs: DataFrame, sets: DataFrame, similarity: int = 75) -> DataFrame:
    """The pairs that set sizes and signatures leave open, so that only their texts travel.

    ``sets`` has label, n_shingles and signature.
    """
    a, b = (sets.select(F.col("label").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("signature").alias(f"signature_{x}"))
            for x in "ab")
    equal = F.expr(f"""size(filter(sequence(0, {HASHES - 1}),
        i -> substring(signature_a, 4 * i + 1, 4) = substring(signature_b, 4 * i + 1, 4)))""")
    return (
        pairs.join(a, "a").join(b, "b")
        .where(100 * F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b"))
        .where(equal >= fewest_matches(similarity)).select("a", "b")
    )


_SIDE = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("shingles", pa.binary())])


def _ship_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full set of each requested document, once for each of its pairs."""
    hasher = ByteHasher()

    def rows():
        for batch in batches:
            for doc_id, text, partners in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                shingles = shingle_set(text.as_py(), hasher).tobytes()
                for other in partners:
                    yield min(doc_id, other), max(doc_id, other), shingles

    return record_batches(rows(), _SIDE, size=500)


def _confirm(similarity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            seen, held = None, b""
            for batch in batches:
                for a, b, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                    if seen != (a, b):
                        seen, held = (a, b), shingles.as_py()
                        continue
                    x, y = np.frombuffer(held, np.uint64), np.frombuffer(shingles.as_py(), np.uint64)
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    if 100 * common >= similarity * (len(x) + len(y) - common):
                        yield a, b

        return record_batches(rows(), _PAIR_SCHEMA)

    return run


def confirmed_links(texts: DataFrame, pairs: DataFrame, similarity: int = 75) -> DataFrame:
    """The pairs of row ids whose full shingle sets reach ``similarity`` percent."""
    asked = pairs.select(F.col("a").alias("asked_id"), F.col("b").alias("partner")).unionByName(
        pairs.select(F.col("b").alias("asked_id"), F.col("a").alias("partner")))
    # A document has at most a few partners in each tree, so its list is short.
    asked = stored(asked.groupBy("asked_id").agg(F.collect_list("partner").alias("partners")), "asked-sets")
    wanted = probably_asked(texts.select("row_id", "text"), asked, "row_id").join(asked, F.col("row_id") == F.col("asked_id"))
    sides = wanted.select("row_id", "text", "partners").mapInArrow(_ship_sets, "a long, b long, shingles binary")
    return sides.repartition("a", "b").sortWithinPartitions("a", "b").mapInArrow(_confirm(similarity), _PAIR)


def near_copies(docs: DataFrame, similarity: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept."""
    texts = numbered_texts(docs)
    sketched = stored(sketches(texts), "sketches")
    fingerprint = ["set_a", "set_b", "n_shingles"]
    sets = stored(sketched.where("n_shingles > 0").groupBy(*fingerprint).agg(
        F.min("row_id").alias("label"), F.min("doc_id").alias("least"), F.min_by("signature", "row_id").alias("signature")),
        "distinct-sets")
    forest = forest_rows(sets)
    # Sets of a crowded region meet there; all others have only neighbours.
    crowd = homes(crowded_regions(forest))
    likely = stored(likely_pairs(stored(candidate_pairs(forest), "candidates"), sets, similarity), "likely-pairs")
    links = stored(confirmed_links(texts, likely, similarity), "links").unionByName(crowd_links(
        texts, crowd, sets.select(F.col("label").alias("id"), "n_shingles"), SHINGLE_WORDS, similarity))
    grouped = stored(sets.drop("signature").join(connected_components(links).withColumnRenamed("node", "label"), "label", "left")
                     .withColumn("component", F.coalesce("component", "label")), "grouped-sets")
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = grouped.join(named, "component").select(*fingerprint, "component_id")
    return (
        sketched.join(classes, fingerprint, "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id",
                F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def without_near_copies(docs: DataFrame, similarity: int = 75) -> DataFrame:
    """``docs`` with one document of each group, all columns unchanged."""
    dropped = near_copies(docs, similarity).where("not kept").select("doc_id").distinct()
    return docs.join(stored(dropped, "near-copies"), "doc_id", "left_anti").select(*docs.columns)
