"""Near-duplicate groups where many texts share a template, and where ids repeat."""

import random

import numpy as np

from carelake.llm.near_copies import near_copies

from .test_similar_sets import components, edited, shingles


def test_every_link_in_a_crowd_below_the_threshold(spark):
    """Two thousand made-up texts mostly just below 0.75 alike, with pairs that reach it."""
    rng = random.Random(11)
    template = [f"t{i}" for i in range(600)]

    def changed(words, n):
        out = list(words)
        for i in rng.sample(range(len(words)), n):
            out[i] = f"w{rng.randrange(10**7)}"
        return out

    texts = [changed(template, 13) for _ in range(2000)]
    for i in range(0, 400, 2):
        texts[i + 1] = changed(texts[i], 16)
    sets = [shingles(" ".join(t), 5) for t in texts]
    token = {}
    for s in sets:
        for x in s:
            token.setdefault(x, []).append(0)
    column = {x: i for i, x in enumerate(x for x, n in token.items() if len(n) > 1)}
    table = np.zeros((len(sets), len(column)), np.float32)
    for row, s in zip(table, sets):
        row[[column[x] for x in s if x in column]] = 1
    size = np.array([len(s) for s in sets])
    common = table @ table.T
    linked = 100 * common >= 75 * (size[:, None] + size - common)
    label = np.arange(len(sets))
    while True:
        new = np.where(linked, label, len(sets)).min(axis=1)
        if (new == label).all():
            break
        label = new
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_copies(docs).collect()}
    assert len(set(label.tolist())) > 1000
    assert [got[i] for i in range(len(sets))] == label.tolist()


def test_repeated_ids_make_no_link(spark):
    rng = random.Random(12)
    template = [f"t{i}" for i in range(100)]
    rows = [(1, " ".join(template)), (1, "quite another text of a few words"), (2, " ".join(edited(rng, template, 0.08))),
            (3, "quite another text of a few words"), (None, " ".join(template)), (4, None), (4, "")]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, got.collect()), key=str) == components(rows, 75, 5)
