"""Ranked lexical search by blocked matrix multiplication.

For each item the documents with the highest scores are returned. A score sums,
over the item's terms, the term's weight in the corpus times its impact in the
document. Both are integers. Item weights and document impacts are laid out as
dense tiles over the few terms that the items use, and BLAS multiplies the
tiles in float64. A vocabulary tile ends before a sum could reach 2**53, up to
which float64 holds every integer, so the scores are exact.

The corpus is read once for each block of items: this counts terms, documents
and lengths, and leaves each document's counts of the items' terms. These are
then scored. Tasks return their best rows per item, and ties go by document id.

Defined results: terms are runs of digits, letters and non-ASCII characters,
with A-Z lower-cased; null texts have none; an item without terms gives no
rows; items repeated under one id count once, with their smallest text;
documents without an id count in the statistics but are not returned.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .best_rows import NONE, BestRows, ranked
from .common import record_batches, stored, utf8

RESULTS = 20
# Distinct terms of items, summed over the items of a block.
BLOCK_TERMS = 250_000
TILE_TERMS = 2_048
TILE_ITEMS = 256
TILE_DOCS = 1_024
EXACT = 2**53
# Every impact is below this.
IMPACT = 1_000_000

_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


_ITEM = pa.schema([("item", pa.int64()), ("term", pa.binary()), ("times", pa.int64())])


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for term, times in Counter(terms(text.as_py())).items():
                    yield item, term, times

    return record_batches(rows(), _ITEM)


_COUNTS = pa.schema([("doc_id", pa.int64()), ("documents", pa.int64()), ("length", pa.int64()), ("terms", pa.list_(pa.int32())),
                     ("times", pa.list_(pa.int64()))])


def _document_counts(vocabulary: list[bytes]):
    """Each document's length and counts of known terms.

    The last row of a task has the number of its documents and of their terms,
    and for each known term the number of documents that hold it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {t: i for i, t in enumerate(vocabulary, 1)}

        def rows():
            documents, total, holding = 0, 0, np.zeros(len(vocabulary), np.int64)
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    words = terms(text.as_py())
                    if not words:
                        continue
                    counts = Counter(filter(None, map(number.get, words)))
                    known = [i - 1 for i in counts]
                    documents, total = documents + 1, total + len(words)
                    holding[known] += 1
                    if known and doc_id is not None:
                        yield doc_id, None, len(words), known, list(counts.values())
            held = np.flatnonzero(holding)
            yield None, documents, total, held.tolist(), holding[held].tolist()

        return record_batches(rows(), _COUNTS, size=2_000)

    return run


def exact_tiles(weights: np.ndarray) -> Iterator[slice]:
    """Runs of columns over which no item's score can reach 2**53."""
    start, total = 0, np.zeros(len(weights))
    for column in range(weights.shape[1]):
        total = total + weights[:, column] * float(IMPACT)
        if column > start and (total.max() >= EXACT or column - start >= TILE_TERMS):
            yield slice(start, column)
            start, total = column, weights[:, column] * float(IMPACT)
    yield slice(start, weights.shape[1])


def multiply(weights: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """Exact integer product of item weights (items x terms) and document impacts (terms x documents)."""
    scores = np.zeros((len(weights), impacts.shape[1]), np.int64)
    for part in exact_tiles(weights):
        block = weights[:, part]
        if block.sum(axis=1, dtype=float).max() * IMPACT < EXACT:
            scores += (block.astype(np.float64) @ impacts[part]).astype(np.int64)
        else:  # a single term, repeated very often in an item
            scores += block * impacts[part].astype(np.int64)
    return scores


_BEST = pa.schema([("item", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def _score(items: np.ndarray, item_terms: np.ndarray, weights: np.ndarray, n_terms: int, documents: int, length: int, k: int):
    """Best documents per item; the three arrays hold one entry for each term of each item, sorted by item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = []
        for first in range(0, int(items[-1]) + 1, TILE_ITEMS):
            low, high = np.searchsorted(items, [first, first + TILE_ITEMS])
            vocabulary, column = np.unique(item_terms[low:high], return_inverse=True)
            dense = np.zeros((int(items[high - 1]) - first + 1, len(vocabulary)), np.int64)
            dense[items[low:high] - first, column] = weights[low:high]
            place = np.full(n_terms, -1)
            place[vocabulary] = np.arange(len(vocabulary))
            tiles.append((first, dense, place))
        best = BestRows(int(items[-1]) + 1, k)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCS):
                docs = batch.slice(start, TILE_DOCS).sort_by("doc_id")
                ids, n = docs.column(0).to_numpy(), docs.column(1).to_numpy()
                held = docs.column(2)
                owner = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy())
                term, times = held.flatten().to_numpy(), docs.column(3).flatten().to_numpy()
                size = 75 + np.array([25 * x * documents // length for x in n.tolist()], np.int64)
                impact = 1_000_000_000 * times // (1000 * times + 12 * size[owner])
                for first, dense, place in tiles:
                    column = place[term]
                    known = column >= 0
                    impacts = np.zeros((dense.shape[1], len(ids)))
                    impacts[column[known], owner[known]] = impact[known]
                    scores = multiply(dense, impacts)
                    scores[scores <= 0] = NONE
                    best.add(first, scores, ids)
        yield from record_batches(best.rows(), _BEST)

    return run


def _search(docs: DataFrame, block: DataFrame, k: int) -> DataFrame | None:
    """Best documents for the items of one block: item, doc_id, score."""
    found = block.toArrow().sort_by("item")
    if not found.num_rows:
        return None
    vocabulary, item_terms = np.unique(np.array(found["term"].to_pylist(), object), return_inverse=True)
    counts = stored(docs.select("doc_id", utf8("text").alias("text")).mapInArrow(
        _document_counts(vocabulary.tolist()),
        "doc_id long, documents long, length long, terms array<int>, times array<long>"), "term-counts")
    sums = counts.where("documents is not null")
    total = sums.agg(F.sum("documents").alias("documents"), F.sum("length").alias("length")).first()
    if not total["length"]:
        return None
    # One row for each term of the block.
    held = sums.select(F.explode(F.arrays_zip("terms", "times")).alias("x")).groupBy("x.terms").agg(
        F.sum("x.times").alias("n")).toArrow()
    holding = np.zeros(len(vocabulary), np.int64)
    holding[held["terms"].to_numpy()] = held["n"].to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * n + 1))) for n in holding.tolist()])
    names, items = np.unique(found["item"].to_numpy(), return_inverse=True)
    scored = counts.where("documents is null").select("doc_id", "length", "terms", "times").mapInArrow(
        _score(items, item_terms, weight[item_terms] * found["times"].to_numpy(), len(vocabulary), total["documents"],
               total["length"], k), "item long, doc_id long, score long")
    numbers = docs.sparkSession.createDataFrame(
        pa.table({"item": np.arange(len(names)), "name": names}))
    return scored.join(F.broadcast(numbers), "item").select(F.col("name").alias("item"), "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank, doc_id, score.

    ``items`` has item_id and text.
    """
    numbered = stored(items.groupBy("item_id").agg(F.min("text").alias("text")).withColumn(
        "item", F.monotonically_increasing_id()), "search-items")
    asked = stored(numbered.select("item", utf8("text").alias("text")).mapInArrow(
        _item_terms, "item long, term binary, times long"), "item-terms")
    blocks = -(-asked.count() // BLOCK_TERMS)
    parts = [_search(docs, asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b), k) for b in range(blocks)]
    parts = [p for p in parts if p is not None]
    if not parts:
        return docs.sparkSession.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    best = ranked(reduce(DataFrame.unionByName, parts), ["item"], "score", "doc_id", k)
    return best.join(numbered, "item").select("item_id", "rank", "doc_id", "score")
