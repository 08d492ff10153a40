"""Benchmark decontamination by latent semantic search and word-order checks.

Short passages are TF-IDF vectors over the benchmark's words, weighted by how
many documents of the corpus hold each word. A randomised SVD of the passages of
all documents gives a latent space in which they are compared with passages of
the benchmark by cosine. A candidate is a leak if a
long enough common subsequence of words shows that the document follows the
item, and if the item's answer, or else its rarest words, stand there too.
This also catches copies with some words changed, added or left out. Since the
answer or rare words are needed in any case, an index of them first tells which
items a document can hold at all; only these are searched, but in all passages.

The SVD only needs how often two words share a passage, so one pass over the
corpus counts that and its steps run on the counts. Large benchmarks are searched
in blocks of ``ITEMS`` items.

Defined results: case, punctuation and line breaks don't matter; null and empty
texts match nothing; items of fewer than ``LEAST_WORDS`` words have to stand in a
document word for word, and those of one or two words can't be told from chance
and are not searched; each document and item give one row, repeated rows included.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import record_batches, stored, utf8

PASSAGE = 12
STRIDE = 4
RANK = 128
OVERSAMPLE = 16
ITEMS = 4_000
PAIRED_PASSAGES = 40_000
LEAST_WORDS = 6
LEAST_PHRASE = 3
# Low, because short items stand in passages that are mostly other text.
MIN_COSINE = 0.2
MIN_COMMON = 0.7
MIN_ANSWER = 0.5

_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class _Numbers(dict):
    """Word numbers; unknown words are -1."""

    def __missing__(self, word: bytes) -> int:
        return -1


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def _numbered(text: bytes, numbers: _Numbers) -> np.ndarray:
    words = words_of(text)
    return np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))


def _passages(ids: np.ndarray, stride: int) -> np.ndarray:
    """Overlapping passages of word numbers; a short text is one passage, filled up with unknown words."""
    if len(ids) < PASSAGE:
        ids = np.concatenate((ids, np.full(PASSAGE - len(ids), -1, ids.dtype)))
    starts = np.arange(0, len(ids) - PASSAGE + 1, stride)
    if starts[-1] != len(ids) - PASSAGE:
        starts = np.append(starts, len(ids) - PASSAGE)
    return ids[starts[:, None] + np.arange(PASSAGE)]


_COUNT = pa.schema([("word", pa.int32()), ("other", pa.int32()), ("n", pa.int64())])


def _pair_counts(passages: np.ndarray, n_words: int) -> pa.RecordBatch:
    """How often a word shares a passage with itself or one of a higher number."""
    first, second = np.broadcast_arrays(passages[:, :, None], passages[:, None, :])
    known = (first >= 0) & (second >= first)
    pairs, n = np.unique(first[known].astype(np.int64) * n_words + second[known], return_counts=True)
    return pa.record_batch([(pairs // n_words).astype(np.int32), (pairs % n_words).astype(np.int32), n], schema=_COUNT)


def word_counts(docs: DataFrame, numbers: _Numbers) -> DataFrame:
    """word, other, n: passages of all documents that two words share; where ``other`` is -1, documents that hold the word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(numbers) + 1, np.int64)
        waiting, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                ids = _numbered(text.as_py(), numbers)
                seen = np.zeros(len(total), bool)
                seen[ids] = True
                total += seen
                passages = _passages(ids, PASSAGE)
                for part in np.array_split(passages, -(-len(passages) // PAIRED_PASSAGES)):
                    waiting.append(part)
                    size += len(part)
                    if size >= PAIRED_PASSAGES:
                        yield _pair_counts(np.concatenate(waiting), len(numbers))
                        waiting, size = [], 0
        if waiting:
            yield _pair_counts(np.concatenate(waiting), len(numbers))
        used = np.flatnonzero(total[:-1])
        yield pa.record_batch([used.astype(np.int32), np.full(len(used), -1, np.int32), total[used]], schema=_COUNT)

    counts = docs.select(utf8("text").alias("text")).mapInArrow(run, "word int, other int, n long")
    counts = counts.groupBy("word", "other").agg(F.sum("n").alias("n"))
    both = F.array(F.struct("word", "other", "n"), F.struct(F.col("other").alias("word"), F.col("word").alias("other"), "n"))
    mirrored = counts.select(F.explode(F.when(F.col("other") > F.col("word"), both).otherwise(F.slice(both, 1, 1))).alias("c"))
    return stored(mirrored.select("c.*").repartition("word"), "word-counts")


def latent_space(counts: DataFrame, items: list[np.ndarray], idf: np.ndarray, weight: float) -> np.ndarray:
    """Weighted coordinates of every word, by randomised subspace iteration; unknown words, last, are at the origin.

    Passages of the benchmark count ``weight`` times.
    """
    pieces = np.concatenate([_passages(i, PASSAGE // 2) for i in items])
    pairs = counts.where("other >= 0")

    def product(passages: np.ndarray, space: np.ndarray) -> np.ndarray:
        """X'(X space) for the TF-IDF rows X of the passages."""
        weighted = np.append(idf, 0.0)[:, None] * space
        rows = weighted[passages].sum(axis=1)
        out = np.stack([np.bincount(passages.ravel() + 1, np.repeat(rows[:, k], PASSAGE), len(idf) + 1)
                        for k in range(rows.shape[1])], axis=1)[1:]
        return np.append(idf[:, None] * out, np.zeros((1, rows.shape[1])), axis=0)

    def summed(space: np.ndarray) -> np.ndarray:
        """The same for the passages of the benchmark and of all documents."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weighted = idf[:, None] * space[:-1]
            total = np.zeros_like(weighted)
            for batch in batches:
                word, other, n = (c.to_numpy() for c in batch.columns)
                order = np.argsort(word, kind="stable")
                words, starts = np.unique(word[order], return_index=True)
                total[words] += np.add.reduceat(n[order, None] * weighted[other[order]], starts)
            used = np.flatnonzero(total.any(axis=1))
            yield pa.record_batch([pa.array(used, pa.int32()), pa.array([(idf[w] * total[w]).tobytes() for w in used], pa.binary())],
                                  names=["word", "part"])

        out = product(pieces, space) * weight
        for row in pairs.mapInArrow(run, "word int, part binary").collect():
            out[row["word"]] += np.frombuffer(bytes(row["part"]))
        return out

    space = np.random.default_rng(11).normal(size=(len(idf) + 1, RANK + OVERSAMPLE))
    space = np.linalg.qr(summed(space))[0]
    image = summed(space)
    _, turn = np.linalg.eigh(space.T @ image)
    basis = space @ turn[:, ::-1][:, :RANK]
    basis[-1] = 0
    return (np.append(idf, 0.0)[:, None] * basis).astype(np.float32)


def common_words(item: list[bytes], region: list[bytes]) -> int:
    """Length of the longest common subsequence, one machine operation per word of the region."""
    places: dict[bytes, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in region:
        hit = row & places.get(w, 0)
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


_LEAK = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("common", pa.float64()), ("cosine", pa.float64()),
                   ("first_word", pa.int64())])


def _search(docs: DataFrame, items: list[dict], numbers: _Numbers, idf: np.ndarray, space: np.ndarray) -> DataFrame:
    pieces, owner, offset, pieces_of = [], [], [], []
    for n, item in enumerate(items):
        p = _passages(item["ids"], PASSAGE // 2)
        pieces.append(p)
        pieces_of.append(np.arange(len(owner), len(owner) + len(p)))
        owner += [n] * len(p)
        offset += [min(i * (PASSAGE // 2), max(0, len(item["ids"]) - PASSAGE)) for i in range(len(p))]
    targets = space[np.concatenate(pieces)].sum(axis=1)
    targets /= np.maximum(np.linalg.norm(targets, axis=1, keepdims=True), 1e-9)
    owner, offset = np.array(owner), np.array(offset)
    needed = [item["answer"] for item in items]
    texts = [item["words"] for item in items]
    keys = [item["item_id"] for item in items]
    # Words that only answers hold get numbers too, but stay at the origin of the latent space.
    numbers = _Numbers(numbers)
    for w in sorted(set().union(*needed)):
        numbers.setdefault(w, len(numbers))
    space = np.concatenate((space[:-1], np.zeros((len(numbers) + 2 - len(space), space.shape[1]), space.dtype)))
    needed_by: dict[int, list[int]] = {}
    for n, answer in enumerate(needed):
        for w in answer:
            needed_by.setdefault(numbers[w], []).append(n)
    is_needed = np.zeros(len(numbers) + 1, bool)
    is_needed[list(needed_by)] = True
    free = [n for n, answer in enumerate(needed) if not answer]

    def leaks(raw: bytes):
        ids = _numbered(raw, numbers)
        if not len(ids):
            return
        held = Counter(n for w in np.unique(ids[is_needed[ids]]).tolist() for n in needed_by[w])
        possible = free + [n for n, k in held.items() if k >= MIN_ANSWER * len(needed[n])]
        if not possible:
            return
        chosen = np.concatenate([pieces_of[n] for n in possible])
        sought = targets[chosen].T
        last = max(0, len(ids) - PASSAGE)
        starts = np.unique(np.append(np.arange(0, last + 1, STRIDE), last))
        padded = np.append(ids, np.full(PASSAGE, -1, np.int32))
        words, best, tried = None, {}, set()
        for block in np.array_split(starts, -(-len(starts) // 512)):
            vectors = space[padded[block[:, None] + np.arange(PASSAGE)]].sum(axis=1)
            cosine = vectors @ sought / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            for w, p in zip(*np.nonzero(cosine >= MIN_COSINE)):
                n, start = int(owner[chosen[p]]), int(block[w] - offset[chosen[p]])
                if (n, start // STRIDE) in tried or n in best and best[n][0] >= 1:
                    continue
                tried.add((n, start // STRIDE))
                words = words or words_of(raw)
                slack = max(2 * STRIDE, len(texts[n]) // 4)
                region = words[max(0, start - slack) : start + len(texts[n]) + slack]
                if len(needed[n].intersection(region)) < MIN_ANSWER * len(needed[n]):
                    continue
                common = common_words(texts[n], region) / len(texts[n])
                if common >= MIN_COMMON and common > best.get(n, (0,))[0]:
                    best[n] = common, float(cosine[w, p]), max(0, start)
        for n, found in best.items():
            yield keys[n], *found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches(((doc_id, *leak) for batch in batches
                               for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                               for leak in leaks(text.as_py())), _LEAK)

    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(
        run, "doc_id long, item_id long, common double, cosine double, first_word long")


def _phrases(docs: DataFrame, items: list[dict]) -> DataFrame:
    """Documents in which the words of an item stand in a row."""
    by_first: dict[bytes, list[tuple[int, list[bytes]]]] = {}
    for item in items:
        by_first.setdefault(item["words"][0], []).append((item["item_id"], item["words"]))
    firsts = set(by_first)

    def leaks(words: list[bytes]):
        found: dict[int, int] = {}
        if firsts.isdisjoint(words):
            return found
        for i, w in enumerate(words):
            for key, phrase in by_first.get(w, ()):
                if key not in found and words[i : i + len(phrase)] == phrase:
                    found[key] = i
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches(((doc_id, key, 1.0, 1.0, at) for batch in batches
                               for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                               for key, at in leaks(words_of(text.as_py())).items()), _LEAK)

    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(
        run, "doc_id long, item_id long, common double, cosine double, first_word long")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, common, cosine, first_word.

    ``common`` is the share of the item's words found in order. The benchmark has
    item_id and text, and may have an ``answer`` that must appear as well.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", utf8("text").alias("text"), answer.alias("answer"))
    n_docs = docs.count()
    blocks = -(-items.count() // ITEMS)
    found = []
    for block in range(blocks):
        rows = [r.asDict() for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
                .orderBy("item_id", "text").collect()]
        rows = [r | {"words": words_of(bytes(r["text"]))} for r in rows]
        short = [r for r in rows if LEAST_PHRASE <= len(r["words"]) < LEAST_WORDS]
        if short:
            found.append(_phrases(docs, short))
        rows = [r for r in rows if len(r["words"]) >= LEAST_WORDS]
        if not rows:
            continue
        numbers = _Numbers({w: i for i, w in enumerate(sorted({w for r in rows for w in r["words"]}))})
        counts = word_counts(docs, numbers)
        holders = np.zeros(len(numbers))
        for row in counts.where("other = -1").collect():
            holders[row["word"]] = row["n"]
        idf = np.log((1 + n_docs) / (1 + holders)) + 0.1
        for r in rows:
            r["ids"] = np.array([numbers[w] for w in r["words"]], np.int32)
            rare = sorted(set(r["words"]), key=lambda w: (-idf[numbers[w]], w))[: max(2, len(r["words"]) // 5)]
            r["answer"] = set(words_of(r["answer"].encode())) if r["answer"] else set(rare)
        # The benchmark's own passages shape the space most, however large the corpus is.
        space = latent_space(counts, [r["ids"] for r in rows], idf, max(10, n_docs / 200))
        found.append(_search(docs, rows, numbers, idf, space))
    if not found:
        return docs.sparkSession.createDataFrame(
            [], "doc_id long, item_id long, common double, cosine double, first_word long")
    return reduce(DataFrame.unionByName, found)


def without_benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, all columns unchanged."""
    leaked = stored(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "benchmark-leaks")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
