"""Toxic spans and document scores from a linear-chain conditional random field.

Document labels first become token labels: in a toxic document the tokens count
as toxic whose word or word beginning is significantly tied to toxic documents.
A chain over two states then learns from these labels, with words and
beginnings as features, and forward-backward passes give each token's marginal
probability. A document's score is the probability that at least one of its
offending tokens is toxic, or else its highest single marginal.

Texts are read whole, in runs of ``RUN`` tokens. Runs without any learned
feature share one known result, so only the others are computed.

Defined results: null and empty texts get the score of a text without learned
features; without labels of both kinds every score is 0; conflicting or
repeated labels of one document count as toxic if any is.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from .common import record_batches, stored, utf8
from .language import in_fold

RUN = 64
HEADS = (4, 5, 6, 7, 8)
# Bounds of the training sample, by label, of the learned features and of the runs that reach the driver.
FIT_TOXIC = 1_500
FIT_CLEAN = 4_500
MAX_FEATURES = 5_000
MAX_RUNS = 3_000

_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 or c == 39 else 32 for c in range(256))
_TOKEN = re.compile(rb"[^ ]+")


def _features(word: bytes) -> list[tuple[int, bytes]]:
    """The word itself (length 0) and its beginnings, with their lengths."""
    return [(0, word), *((n, word[:n]) for n in HEADS if len(word) >= n)]


@dataclass
class Chain:
    """State 1 is toxic. ``weights`` are added to it for each feature a token has."""

    weights: dict[tuple[int, bytes], float]
    bias: float
    moves: np.ndarray
    starts: frozenset[bytes]

    def emission(self, word: bytes) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in _features(word))


def marginals(emissions: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many runs at once.

    Returns toxic marginals (runs x tokens), log partition values and expected
    moves (2 x 2). Places past a run's length have probability 0.
    """
    n, width = emissions.shape
    factor = np.exp(moves)
    local = np.ones((width, n, 2))
    local[:, :, 1] = np.exp(np.clip(emissions, -30, 30)).T
    live = np.arange(width)[:, None] < lengths
    ahead, scale = np.empty((width, n, 2)), np.ones((width, n))
    for t in range(width):
        now = local[t] * (ahead[t - 1] @ factor if t else 1.0)
        scale[t] = np.where(live[t], now.sum(axis=1), 1.0)
        ahead[t] = np.where(live[t][:, None], now / now.sum(axis=1, keepdims=True), ahead[t - 1] if t else 0.5)
    behind, expected = np.ones((n, 2)), np.zeros((2, 2))
    out = np.zeros((width, n))
    for t in range(width - 1, -1, -1):
        both = ahead[t] * behind
        out[t] = np.where(live[t], both[:, 1] / both.sum(axis=1), 0.0)
        if t:
            inner = local[t] * behind / scale[t][:, None]
            use = live[t]
            expected += factor * (ahead[t - 1][use].T @ inner[use])
            behind = np.where(use[:, None], inner @ factor.T, behind)
    return out.T, np.log(scale).sum(axis=0), expected


_COUNTED = pa.schema([("width", pa.int32()), ("head", pa.binary()), ("toxic", pa.int64()), ("clean", pa.int64())])
_HELD = pa.schema([("text_id", pa.int64()), ("features", pa.list_(pa.int32()))])
_RUN = pa.schema([("text_id", pa.int64()), ("place", pa.int64()), ("toxic", pa.int32()), ("tokens", pa.int32()), ("grid", pa.binary())])


def _sample_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, list[bytes]]]:
    for batch in batches:
        for text_id, toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            yield text_id, toxic, text.as_py().translate(_WORD_BYTES).split()


def feature_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each feature stands: width, head, toxic, clean."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for _, toxic, words in _sample_words(batches):
            counts[toxic].update({f for w in set(words) for f in _features(w)})
        return record_batches(((*f, counts[1][f], counts[0][f]) for f in counts[0].keys() | counts[1].keys()), _COUNTED)

    return sample.mapInArrow(run, "width int, head binary, toxic long, clean long").groupBy("width", "head").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def tied_features(sample: DataFrame) -> list[tuple[int, bytes]]:
    """Features that explain the toxic texts better than chance allows, over all features tried.

    The strongest feature is taken first, and the texts it explains no longer
    speak for others. So the remaining words of a text that was copied many
    times don't look toxic by company.
    """
    texts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(texts) < 2:
        return []
    share = texts[1] / (texts[0] + texts[1])
    recurring = stored(feature_counts(sample).where("toxic > 2"), "toxicity-features")
    bar = math.log(1 + recurring.count())

    def evidence(n: int, rest: int) -> float:
        p = n / (n + rest) if n else 0.0
        if p < 0.75:
            return 0.0
        return n * math.log(p / share) + (rest * math.log((1 - p) / (1 - share)) if rest else 0.0)

    strong = [((r["width"], bytes(r["head"])), r["clean"]) for r in recurring.where("toxic >= 3 * clean").collect()
              if evidence(r["toxic"], r["clean"]) > bar]
    clean = dict(strong)
    number = {f: i for i, (f, _) in enumerate(strong)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches(((text_id, sorted({number[f] for w in set(words) for f in _features(w) if f in number}))
                               for text_id, _, words in _sample_words(batches)), _HELD)

    places: dict[tuple[int, bytes], set[int]] = {f: set() for f in number}
    for r in sample.where("toxic = 1").mapInArrow(run, "text_id long, features array<int>").where("size(features) > 0").collect():
        for i in r["features"]:
            places[strong[i][0]].add(r["text_id"])
    found = []
    while places and len(found) < MAX_FEATURES:
        best = max(places, key=lambda f: (evidence(len(places[f]), clean[f]), f))
        if evidence(len(places[best]), clean[best]) <= bar:
            break
        explained = places.pop(best)
        found.append(best)
        places = {f: left for f, at in places.items() if len(left := at - explained) > 2}
    return found


def training_runs(sample: DataFrame, number: dict[tuple[int, bytes], int]) -> list[Row]:
    """Up to ``MAX_RUNS`` runs with learned features and a quarter as many without, chosen by hash.

    ``grid`` holds the numbers of each token's features; runs without any have none.
    """
    starts = frozenset(f[: HEADS[0]] for _, f in number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for text_id, toxic, words in _sample_words(batches):
                for i in range(0, len(words), RUN):
                    part = words[i : i + RUN]
                    grid = np.zeros((RUN, 1 + len(HEADS)), np.int32)
                    for t, w in enumerate(part):
                        if w[: HEADS[0]] in starts:
                            ids = [number[f] for f in _features(w) if f in number]
                            grid[t, : len(ids)] = ids
                    yield text_id, i, toxic, len(part), grid.tobytes() if grid.any() else None

        return record_batches(rows(), _RUN, 1_000)

    runs = sample.mapInArrow(run, "text_id long, place long, toxic int, tokens int, grid binary")
    order = [F.xxhash64("text_id", "place"), F.col("text_id"), F.col("place")]
    return [r for kind, n in (("grid is not null", MAX_RUNS), ("grid is null", MAX_RUNS // 4))
            for r in runs.where(kind).orderBy(*order).limit(n).collect()]


def train(runs: list[Row], number: dict[tuple[int, bytes], int], steps: int = 50) -> Chain:
    """Fit a chain to runs of tokens, whose features count as toxic in toxic texts."""
    lengths = np.array([r["tokens"] for r in runs])
    grid = np.zeros((len(runs), RUN, 1 + len(HEADS)), np.int32)
    for i, r in enumerate(runs):
        if r["grid"] is not None:
            grid[i] = np.frombuffer(r["grid"], np.int32).reshape(grid.shape[1:])
    truth = (grid.any(axis=2) & (np.array([r["toxic"] for r in runs]) == 1)[:, None]).astype(np.int8)
    live = np.arange(RUN) < lengths[:, None]
    follows = live[:, 1:]
    observed = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & follows).sum() for b in (0, 1)] for a in (0, 1)])
    theta = np.zeros(len(number) + 1 + 1 + 4)
    theta[-5] = -3.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        feature = np.append(0.0, theta[1 : len(number) + 1])
        toxic_p, _, expected = marginals(feature[grid].sum(axis=2) + theta[-5], lengths, theta[-4:].reshape(2, 2))
        gap = np.where(live, toxic_p - truth, 0.0)
        slope = np.zeros_like(theta)
        slope[: len(number) + 1] = np.bincount(grid.ravel(), np.repeat(gap.ravel(), grid.shape[2]), len(number) + 1)
        slope[0] = 0.0
        slope[-5] = gap.sum()
        slope[-4:] = (expected - observed).ravel()
        slope = slope / len(runs) + 1e-5 * theta
        first += 0.1 * (slope - first)
        second += 0.01 * (slope * slope - second)
        theta -= 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights = {f: float(theta[i]) for f, i in number.items()}
    return Chain(weights, float(theta[-5]), theta[-4:].reshape(2, 2), frozenset(f[: HEADS[0]] for _, f in number))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column) -> Chain | None:
    """Train on a bounded sample of the labelled documents where ``learn_from`` holds.

    The texts of the sample stay with the executors. The driver gets the
    features tied to toxic texts and a bounded number of short runs.
    """
    marks = labels.where(F.col("toxic").isNotNull() & learn_from).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = stored(marks.where("toxic = 1").orderBy(*order).limit(FIT_TOXIC).unionByName(
        marks.where("toxic = 0").orderBy(*order).limit(FIT_CLEAN)), "toxicity-sample")
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("doc_id").alias("text_id"), F.col("toxic").cast("int").alias("toxic"), utf8("text").alias("text")), "toxicity-texts")
    number = {f: i + 1 for i, f in enumerate(sorted(tied_features(sample)))}
    return train(training_runs(sample, number), number) if number else None


_SCORED = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()),
                     ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def score_toxicity(docs: DataFrame, chain: Chain | None) -> DataFrame:
    """Score and offending byte ranges of each whole text: doc_id, score, spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if chain is None:
            plain = 0.0
        else:
            plain = float(marginals(np.full((1, RUN), chain.bias), np.array([RUN]), chain.moves)[0].max())
        for batch in batches:
            ids = batch.column(0).to_pylist()
            texts, emissions, lengths, owners = {}, [], [], []
            for d, text in enumerate(batch.column(1) if chain else []):
                spaced = text.as_py().translate(_WORD_BYTES)
                words = spaced.split()
                hits = [i for i, w in enumerate(words) if w[: HEADS[0]] in chain.starts]
                if not hits:
                    continue
                texts[d] = spaced
                for k, held in itertools.groupby(hits, lambda i: i // RUN):
                    part = words[k * RUN : (k + 1) * RUN]
                    line = np.full(RUN, chain.bias)
                    for i in held:
                        line[i % RUN] = chain.emission(words[i])
                    emissions.append(line)
                    lengths.append(len(part))
                    owners.append((d, k))
            scores, spans = [plain] * len(ids), [[] for _ in ids]
            if owners:
                toxic = marginals(np.array(emissions), np.array(lengths), chain.moves)[0]
                offending: dict[int, list[tuple[int, float]]] = {}
                for (d, k), line in zip(owners, toxic):
                    scores[d] = max(scores[d], float(line.max()))
                    for t in np.flatnonzero(line >= 0.5).tolist():
                        offending.setdefault(d, []).append((k * RUN + t, float(line[t])))
                for d, found in offending.items():
                    scores[d] = min(1.0, 1.0 - math.prod(1.0 - p for _, p in found))
                    places = [m.span() for m in _TOKEN.finditer(texts[d])]
                    spans[d] = [{"start": places[i][0], "end": places[i][1]} for i, _ in found]
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(scores, pa.float64()),
                                   pa.array(spans, _SCORED.field("spans").type)], schema=_SCORED)

    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(
        run, "doc_id long, score double, spans array<struct<start: int, end: int>>")


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from four fifths of the labels and score all documents: doc_id, held_out, score, predicted, spans."""
    held_out = in_fold("doc_id", 5, 0)
    chain = fit_toxicity(docs, labels, ~held_out)
    return score_toxicity(docs, chain).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def without_toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted toxic, all columns unchanged."""
    rejected = stored(toxic_documents(docs, labels).where("predicted = 1").select("doc_id").distinct(), "toxic-documents")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
