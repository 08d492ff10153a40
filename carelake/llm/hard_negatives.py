"""Hard negatives for contrastive training, mined with exact integer products.

For each anchor the closest rows of its own label are its positives. Rows of
other labels that score almost as high as a positive, but not higher, are that
positive's hard negatives.

Vectors are scaled to integers. All products of a tile of anchors with a tile
of rows come from a residue number system: the integers are reduced modulo a
few primes, BLAS multiplies the residues in float32, where these small sums are
exact, and mixed-radix digits give back the signed 64-bit product. The
magnitude of the data decides how many primes are needed.

Two passes over all rows: one for the positives, one for the rows within each
positive's window. Tasks return only their best rows for each query, and equal
scores go by ascending id.

Defined results: rows with a null id, label or vector, or with a null or
non-finite component take no part; rows repeated under one id count once, the
smallest by label and vector; a shorter vector counts as padded with zeros. A
ValueError tells when products could exceed 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .best_rows import NONE, BestRows, ranked
from .common import record_batches, stored

SCALE = 256
ANCHOR_EVERY = 100
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this share of its positive's score, in percent.
LEAST_SHARE = 80
# Anchors searched in one pass; their vectors go to every task.
BLOCK_ANCHORS = 16_384
TILE_ANCHORS = 512
TILE_ROWS = 4_096
# Columns multiplied at a time: 256 products of centred residues below 2**8 stay below 2**24, exact in float32.
COLUMNS = 256
PRIMES = np.array([509, 503, 499, 491, 487, 479, 467, 463])


def primes_for(bound: int) -> np.ndarray:
    """As many primes as tell apart all integers from -bound to bound."""
    product = 1
    for used, prime in enumerate(PRIMES.tolist(), 1):
        product *= prime
        if product > 2 * bound:
            return PRIMES[:used]
    raise ValueError(f"products of up to {bound} do not fit 64-bit integers")


def residues(numbers: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Residues around zero modulo each prime, as float32."""
    return np.stack([_centred(numbers, p) for p in primes.tolist()]).astype(np.float32)


def _centred(numbers: np.ndarray, prime: int) -> np.ndarray:
    return (numbers + prime // 2) % prime - prime // 2


def exact_products(left: np.ndarray, right: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Signed integer products of all rows of two matrices, each given by its residues."""
    remainder = []
    for prime, a, b in zip(primes.tolist(), left, right):
        total = np.zeros((len(a), len(b)), np.int64)
        for start in range(0, a.shape[1], COLUMNS):
            total += (a[:, start : start + COLUMNS] @ b[:, start : start + COLUMNS].T).astype(np.int64)
        remainder.append(total % prime)
    # Mixed-radix digits around zero: the product is digit 0 + prime 0 * (digit 1 + prime 1 * (digit 2 + ...)).
    digits: list[np.ndarray] = []
    for i, prime in enumerate(primes.tolist()):
        rest = remainder[i]
        for digit, earlier in zip(digits, primes.tolist()):
            rest = (rest - digit) * pow(earlier, -1, prime) % prime
        digits.append(_centred(rest, prime))
    out = digits[-1]
    for digit, prime in zip(digits[-2::-1], primes.tolist()[len(digits) - 2 :: -1]):
        out = out * prime + digit
    return out


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(lengths), width), np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = vectors.flatten().to_numpy()
    return out


_FOUND = pa.schema([("query", pa.int64()), ("row_id", pa.int64()), ("score", pa.int64())])
Choose = Callable[[int, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray]]]


def _best(anchors: np.ndarray, primes: np.ndarray, queries: int, k: int, choose: Choose):
    """Best rows for each query. ``choose`` gets the scores of a tile of anchors and yields those that count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(queries, k)
        left = residues(anchors, primes)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_ROWS):
                rows = batch.slice(start, TILE_ROWS).sort_by("vec_id")
                ids, labels = rows.column(0).to_numpy(), rows.column(1).to_numpy()
                right = residues(_matrix(rows.column(2), anchors.shape[1]), primes)
                for first in range(0, len(anchors), TILE_ANCHORS):
                    scores = exact_products(left[:, first : first + TILE_ANCHORS], right, primes)
                    for query, chosen in choose(first, scores, ids, labels):
                        best.add(query, chosen, ids)
        yield from record_batches(best.rows(), _FOUND)

    return run


def _of_same_label(anchor_ids: np.ndarray, anchor_labels: np.ndarray) -> Choose:
    def choose(first, scores, ids, labels):
        part = slice(first, first + len(scores))
        wanted = (anchor_labels[part, None] == labels) & (anchor_ids[part, None] != ids)
        yield first, np.where(wanted, scores, NONE)

    return choose


def _below_positives(anchor_labels: np.ndarray, positive: np.ndarray) -> Choose:
    """``positive`` has the score of each anchor's positives, one line per rank; NONE where there is none."""
    def choose(first, scores, ids, labels):
        part = slice(first, first + len(scores))
        other = anchor_labels[part, None] != labels
        for rank, score in enumerate(positive):
            top = score[part, None]
            # The least integer of at least LEAST_SHARE percent, without products that could overflow.
            least = top - top // 100 * (100 - LEAST_SHARE) - top % 100 * (100 - LEAST_SHARE) // 100
            wanted = other & (top != NONE) & (scores >= least) & (scores <= top)
            if wanted.any():
                yield rank * len(anchor_labels) + first, np.where(wanted, scores, NONE)

    return choose


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows that take part: vec_id, label and the vector scaled to integers."""
    usable = embeddings.where("vec_id is not null and label is not null and embedding is not null").where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)))
    scaled = usable.select("vec_id", F.col("label").cast("long").alias("label"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
    if not scaled.groupBy("vec_id").count().where("count > 1").isEmpty():
        scaled = scaled.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    return stored(scaled, "integer-vectors")


def _block(rows: DataFrame, anchors: DataFrame, width: int, primes: np.ndarray) -> DataFrame:
    """Negatives of one block of anchors."""
    spark = rows.sparkSession
    taken = anchors.toArrow().sort_by("vec_id").combine_chunks()
    ids, labels = taken["vec_id"].to_numpy(), taken["label"].to_numpy()
    vectors = _matrix(taken["vector"].combine_chunks(), width)
    found = "query long, row_id long, score long"
    near = ranked(rows.mapInArrow(_best(vectors, primes, len(ids), POSITIVES, _of_same_label(ids, labels)), found),
                  ["query"], "score", "row_id", POSITIVES).toArrow()
    query, rank = near["query"].to_numpy(), near["rank"].to_numpy() - 1
    score = np.full((POSITIVES, len(ids)), NONE)
    score[rank, query] = near["score"].to_numpy()
    pairs = spark.createDataFrame(pa.table({
        "query": rank.astype(np.int64) * len(ids) + query, "anchor_id": ids[query], "positive_id": near["row_id"],
        "positive_score": near["score"]}), "query long, anchor_id long, positive_id long, positive_score long")
    below = rows.mapInArrow(_best(vectors, primes, POSITIVES * len(ids), NEGATIVES, _below_positives(labels, score)), found)
    return ranked(below, ["query"], "score", "row_id", NEGATIVES).join(pairs, "query").select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def hard_negatives(embeddings: DataFrame, is_anchor: Column | None = None) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``embeddings`` has vec_id, label and embedding; by default ids divisible by
    100 are anchors. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.
    """
    rows = integer_vectors(embeddings)
    anchors = rows.where(F.col("vec_id") % ANCHOR_EVERY == 0 if is_anchor is None else is_anchor)
    width, largest = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    primes = primes_for((width or 0) * (largest or 0) ** 2)
    return reduce(DataFrame.unionByName, [
        _block(rows, anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b), width or 0, primes)
        for b in range(blocks)])
