"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of fixed length. Byte embeddings pass filters of
several widths, each filter keeps its largest response in the window, and a
softmax turns these into language probabilities. A document gets the average
over all its windows, weighted by their length. The network is trained in
numpy on a bounded sample of labelled texts and shipped to the executors.

Defined results: a text that is null or has no letter is ``und`` with score 0,
as is every text when no language could be learned; rows with a null language
are never learned from; texts are scored row by row, so repeated rows agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import record_batches, utf8

WINDOW = 96
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDED = 8
# Bounds of the training sample: labelled documents per language and windows per document.
FIT_DOCUMENTS = 600
FIT_WINDOWS = 6


@dataclass
class ByteNet:
    """Weights of the network; all filters are stored at the greatest width, padded with zeros."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        x = self.embedding[windows].reshape(len(windows), -1)
        n = windows.shape[1] - max(WIDTHS) + 1
        size = max(WIDTHS) * EMBEDDED
        step = x.strides[1]
        patches = np.lib.stride_tricks.as_strided(x, (len(x), n, size), (x.strides[0], EMBEDDED * step, step))
        return (patches.reshape(-1, size) @ self.filters).reshape(len(x), n, -1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for i in range(0, len(windows), 64):
            pooled = np.maximum(self.responses(windows[i : i + 64]).max(axis=1) + self.bias, 0)
            out[i : i + 64] = _softmax(pooled @ self.dense + self.offset)
        return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(text: bytes) -> np.ndarray:
    """All of ``text`` in windows of fixed length, the last one padded with zeros."""
    return np.frombuffer(text + bytes(-len(text) % WINDOW), np.uint8).reshape(-1, WINDOW)


def train(x: np.ndarray, labels: list[str], epochs: int = 6, seed: int = 5) -> ByteNet:
    """Fit a network by Adam on the given windows."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.array([languages.index(label) for label in labels])
    total, width = FILTERS * len(WIDTHS), max(WIDTHS)
    mask = np.zeros((width * EMBEDDED, total), np.float32)
    for i, w in enumerate(WIDTHS):
        mask[: w * EMBEDDED, i * FILTERS : (i + 1) * FILTERS] = 1
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = ByteNet(languages, draw(256, EMBEDDED), draw(width * EMBEDDED, total) * mask, np.zeros(total, np.float32),
                  draw(total, len(languages)), np.zeros(len(languages), np.float32))
    weights = [net.embedding, net.filters, net.bias, net.dense, net.offset]
    first, second = [np.zeros_like(p) for p in weights], [np.zeros_like(p) for p in weights]
    step = 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            bx, by, n = x[part], y[part], len(part)
            raw = net.responses(bx)
            place = raw.argmax(axis=1)
            top = np.take_along_axis(raw, place[:, None], axis=1)[:, 0] + net.bias
            pooled = np.maximum(top, 0)
            error = _softmax(pooled @ net.dense + net.offset)
            error[np.arange(n), by] -= 1
            error /= n
            back = (error @ net.dense.T) * (top > 0)
            # Only the place of the largest response passes the gradient on.
            seen = bx[np.arange(n)[:, None, None], place[:, :, None] + np.arange(width)]
            patches = net.embedding[seen].reshape(n, total, -1)
            kernel = np.einsum("nf,nfk->kf", back, patches) * mask
            to_bytes = (back[:, :, None] * net.filters.T[None]).reshape(-1, EMBEDDED)
            table = np.stack([np.bincount(seen.ravel(), to_bytes[:, k], 256) for k in range(EMBEDDED)], axis=1)
            step += 1
            for p, g, m, v in zip(weights, (table, kernel, back.sum(0), pooled.T @ error, error.sum(0)), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= (0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return net


_WINDOW = pa.schema([("lang", pa.string()), ("doc_id", pa.int64()), ("window", pa.binary())])


def _some_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """At most ``FIT_WINDOWS`` windows of each text, the same in every run."""
    def rows():
        for batch in batches:
            for lang, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                windows = cut_windows(text.as_py())
                for i in np.random.default_rng(5).permutation(len(windows))[:FIT_WINDOWS]:
                    yield lang, doc_id, windows[i].tobytes()

    return record_batches(rows(), _WINDOW)


def fit_language_net(docs: DataFrame, learn_from: Column) -> ByteNet | None:
    """Train on about ``FIT_DOCUMENTS`` documents per language among the rows where ``learn_from`` holds.

    The share of each language that is needed decides by a hash of the id, so
    documents are chosen where they are read and only windows reach the driver.
    """
    labelled = docs.where(learn_from & F.col("lang").isNotNull() & (F.length("text") > 0))
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    chosen = labelled.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), F.col("n")) < FIT_DOCUMENTS)
    rows = sorted(map(tuple, chosen.select("lang", F.col("doc_id").cast("long"), utf8("text").alias("text")).mapInArrow(
        _some_windows, "lang string, doc_id long, window binary").collect()), key=lambda r: (r[0], r[1] or 0, bytes(r[2])))
    if not rows:
        return None
    return train(np.frombuffer(b"".join(bytes(r[2]) for r in rows), np.uint8).reshape(-1, WINDOW), [r[0] for r in rows])


_SCORED = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])


def predict_languages(docs: DataFrame, net: ByteNet | None) -> DataFrame:
    """Most likely language of each whole text: doc_id, lang_pred, score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for doc_id, text, worded in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                    if net is None or not worded:
                        yield doc_id, "und", 0.0
                        continue
                    raw = text.as_py()
                    windows = cut_windows(raw)
                    size = np.full(len(windows), WINDOW, np.float32)
                    size[-1] = len(raw) - WINDOW * (len(windows) - 1)
                    share = size @ net.probabilities(windows) / len(raw)
                    best = int(share.argmax())
                    yield doc_id, net.languages[best], min(1.0, float(share[best]))

        return record_batches(rows(), _SCORED)

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", utf8("text").alias("text"), lettered.alias("lettered")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def in_fold(key: Column | str, folds: int, fold: int) -> Column:
    """Whether a key falls into one of ``folds`` fixed parts; a null key never does."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of the labelled documents and predict all: doc_id, held_out, lang_pred, score."""
    held_out = in_fold("doc_id", 4, 2)
    net = fit_language_net(docs, ~held_out)
    return predict_languages(docs, net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
