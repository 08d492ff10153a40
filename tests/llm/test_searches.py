"""Lexical ranking and hard-negative mining against plain Python versions, with ties, odd rows and large numbers."""

import math
import random
import re

import numpy as np
import pytest

from carelake.llm.best_rows import NONE, BestRows
from carelake.llm.hard_negatives import exact_products, hard_negatives, primes_for, residues
from carelake.llm.lexical_search import multiply, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return ["".join(c.lower() if c < "\x80" else c for c in w) for w in TERM.findall(text or "")]


def ranking(docs, items, k=20):
    held = [(d, words(t)) for d, t in docs]
    n_docs, total = sum(bool(w) for _, w in held), sum(len(w) for _, w in held)
    out = []
    for item, text in items:
        scored = []
        for doc_id, doc in held:
            if not doc or doc_id is None:
                continue
            m = 100 - 25 + 25 * len(doc) * n_docs // total
            score = 0
            for term in words(text):
                df, tf = sum(term in w for _, w in held), doc.count(term)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_ranking_matches_plain_version(spark):
    rng = random.Random(3)
    pool = [f"w{i}" for i in range(60)] + ["Éa", "日本", "x-y", "A1"]
    docs = [(i, " ".join(rng.choices(pool, k=rng.randrange(1, 40)))) for i in range(150)]
    docs += [(200 + i, "w1 w2, W3!") for i in range(30)] + [(300, None), (301, ""), (302, "?!"), (303, "w5 " * 5000), (None, "w1 w7")]
    items = [(i, " ".join(rng.choices(pool, k=rng.randrange(1, 12)))) for i in range(12)]
    items += [(20, "w1 w1 w1 w2"), (21, "unseen"), (22, None), (23, "...")]
    got = search_documents(spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", docs_extra()),
                           spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == ranking(docs, items)


def docs_extra():
    from pyspark.sql import functions as F

    return F.lit("another column of this name")


def test_ranking_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.where("false"), items).count() == 0
    assert search_documents(docs, items.where("false")).columns == ["item_id", "rank", "doc_id", "score"]


def test_products_stay_exact_beyond_float_precision():
    rng = np.random.default_rng(1)
    weights = rng.integers(0, 2**33, (3, 40))
    weights[1, 5] = 2**42  # a single term past the float range
    impacts = rng.integers(0, 10**6, (40, 7)).astype(float)
    assert (multiply(weights, impacts) == weights @ impacts.astype(np.int64)).all()


@pytest.mark.parametrize("size", [3, 300, 2**27])
def test_residue_products(size):
    rng = np.random.default_rng(2)
    a, b = rng.integers(-size, size + 1, (5, 300)), rng.integers(-size, size + 1, (6, 300))
    primes = primes_for(300 * size * size)
    assert (exact_products(residues(a, primes), residues(b, primes), primes) == a @ b.T).all()


def test_products_past_64_bits_are_refused():
    with pytest.raises(ValueError):
        primes_for(2**80)


def test_best_rows_keep_smallest_ids_of_ties():
    best = BestRows(1, 3)
    best.add(0, np.array([[5, 7, 7, 7, 7]]), np.array([1, 4, 6, 8, 9]))
    best.add(0, np.array([[NONE, 7]]), np.array([2, 5]))
    assert list(best.rows()) == [(0, 4, 7), (0, 5, 7), (0, 6, 7)]


def mined(rows, every):
    usable = [(i, lab, [math.floor(256 * x) for x in v]) for i, v, lab in rows
              if None not in (i, v, lab) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, lab) for i, lab, v in usable if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            below = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            out += [(anchor, positive, r, i, -score, -s) for r, (s, i, _) in enumerate(below, 1)]
    return sorted(out)


def test_negatives_match_plain_version(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in np.round(rng.normal(0, 0.4, 6), 1)], int(rng.integers(0, 3))) for i in range(400)]
    rows += [(1000 + i, rows[i][1], 1) for i in range(60)]
    rows += [(2000, None, 1), (2010, [1.0, None], 1), (2020, [float("nan")] * 6, 1), (2030, [float("inf")] * 6, 2),
             (2040, [1.0] * 6, None), (None, [1.0] * 6, 1), (2050, [], 1), (2060, [0.5, 0.5], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "'x' as score")
    from pyspark.sql import functions as F

    got = hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    exact = [(i, v and [None if x is None else float(np.float32(x)) for x in v], lab) for i, v, lab in rows]
    assert sorted(map(tuple, got)) == mined(exact, 10)
    assert hard_negatives(frame.where("false")).count() == 0
