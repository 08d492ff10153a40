"""Exact similarity groups against brute force: random edits, crowds just below the threshold, odd rows."""

import itertools
import random

import numpy as np
import pytest

from carelake.llm.crowds import connecting_links
from carelake.llm.similar_sets import similar_documents, with_partners


def shingles(text, width=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if not words:
        return frozenset()
    width = min(width, len(words))
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def components(rows, percent, width=4):
    """Brute force over all pairs: smallest id reachable for each row, in the rows' order."""
    sets = [shingles(t, width) for _, t in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        a, b = sets[i], sets[j]
        if a and b and 100 * len(a & b) >= percent * len(a | b):
            group[top(j)] = top(i)
    members = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            members.setdefault(top(i), []).append(doc_id)
    return sorted(((d, len(s), min(members.get(top(i), [d]), default=None) if members.get(top(i)) else None)
                   for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


def edited(rng, words, share):
    return [f"w{rng.randrange(10**6)}" if rng.random() < share else w for w in words]


def crowd(rng, n, words=120, share=0.02):
    """Made-up texts on one template, each with its own words in a few places."""
    template = [f"t{i}" for i in range(words)]
    return [edited(rng, template, share) for _ in range(n)]


def test_random_edits_match_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(40):
        base = [f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.choice([3, 12, 60, 200]))]
        texts += [" ".join(edited(rng, base, rng.choice([0, 0.005, 0.02, 0.04]))) for _ in range(rng.randrange(1, 8))]
    texts += [" ".join(w) for w in crowd(rng, 80, share=0.025)]
    rows = list(enumerate(texts))
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == components(rows, 85)


def test_odd_rows(spark):
    long = " ".join(f"x{i}" for i in range(30))
    rows = [(1, None), (2, ""), (3, " \n "), (4, "One two"), (5, "one TWO"), (5, long), (6, long + " y"), (None, long),
            (None, "alone here"), (7, "one two three four"), (7, "one two three four")]
    docs = spark.createDataFrame([(*r, "k", 1) for r in rows], "doc_id long, text string, key string, size int")
    got = similar_documents(docs).collect()
    assert sorted(map(tuple, got), key=str) == components(rows, 85)
    assert similar_documents(docs.where("false")).count() == 0


@pytest.mark.parametrize("percent,share", [(85, 0.011), (75, 0.02)])
def test_crowd_search_finds_planted_pairs(percent, share):
    """Texts on one template that mostly stay just below the threshold, and pairs that reach it."""
    rng = random.Random(7)
    texts = crowd(rng, 900, 200, share)
    for i in range(0, 120, 2):
        texts[i + 1] = edited(rng, texts[i], share / 3)
    sets = [np.sort(np.array([hash(s) & (2**63 - 1) for s in shingles(" ".join(t))], np.uint64)) for t in texts]
    token = {t: i for i, t in enumerate(set(np.concatenate(sets).tolist()))}
    table = np.zeros((len(sets), len(token)), np.float32)
    for row, s in zip(table, sets):
        row[[token[t] for t in s.tolist()]] = 1
    common, size = table @ table.T, table.sum(axis=1)
    linked = 100 * common >= percent * (size[:, None] + size - common)

    def groups(pairs):
        label = list(range(len(sets)))
        for a, b in pairs:
            old, new = label[a], label[b]
            if old != new:
                label = [new if x == old else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == g) for g in set(label)}

    links = list(connecting_links(sets, np.arange(len(sets)), percent))
    assert all(linked[a, b] for a, b in links) and len(links) < len(sets)
    assert groups(links) == groups(zip(*np.nonzero(np.triu(linked, 1))))


def test_entries_without_a_partner_are_skipped():
    key, size = np.array([1, 1, 2, 2, 3]), np.array([10, 100, 50, 52, 9], np.int32)
    assert with_partners(key, size, np.zeros(5, np.int32), 85).tolist() == [False, False, True, True, False]
    # Ten shingles into a set of 50, at most 40 are left to share, and two before.
    assert with_partners(key, size, np.array([0, 0, 10, 10, 0], np.int32), 85).tolist() == [False] * 5
