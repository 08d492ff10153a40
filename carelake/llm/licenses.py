"""Licence notices found through a positional index of rare words.

Each notice template has a key phrase, whose words that are rarest over the
corpus are indexed by template and position. In each file these words are looked
up, and their postings are intersected by relative position: where they agree on
where a template would start, the words there are compared with the template,
and its key phrase must stand in place. As every template has looked-up words of
its own, a file shows all the notices it holds. Plain phrases are reported
besides, at every place where their words stand in a row.

Defined results: A-Z are lower-cased; digits, letters and all characters beyond
ASCII form words; null and empty texts have no words and no labels; rows are
scanned one by one, so repeated rows agree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import record_batches, utf8
from .decontamination import words_of

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Label, key phrase that must stand in place, and the notice it belongs to.
TEMPLATES = [
    ("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    ("gpl-3.0", "general public license version 3", "licensed under the gnu general public license version 3"),
    ("cc-by-nc-4.0", "cc by nc 4 0", "licensed under cc by nc 4 0"),
    ("mit-notice", "mit license", "released under the mit license"),
    ("mit-grant", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2.0", "mozilla public license v 2 0", "subject to the terms of the mozilla public license v 2 0"),
]
# How many words of each key phrase are looked up, rarest first. A phrase in place has them all.
RAREST = 2
MIN_SHARE = 0.7


def _templates() -> list[tuple[str, list[bytes], list[bytes], int]]:
    """Label, words, key phrase and the key phrase's place in the words of each notice."""
    templates = []
    for label, key, notice in TEMPLATES:
        words, key_words = notice.encode().split(), key.encode().split()
        at = next(i for i in range(len(words)) if words[i : i + len(key_words)] == key_words)
        templates.append((label, words, key_words, at))
    return templates


def _rare_postings(templates: list, rarity: dict[bytes, float]) -> dict[bytes, list[tuple[int, int]]]:
    """Template and place of the rarest words of each key phrase."""
    postings: dict[bytes, list[tuple[int, int]]] = {}
    for n, (_, _, key, at) in enumerate(templates):
        rarest = sorted(set(key), key=lambda w: (-rarity[w], w))[:RAREST]
        for i, w in enumerate(key, at):
            if w in rarest:
                postings.setdefault(w, []).append((n, i))
    return postings


def word_rarity(docs: DataFrame, words: set[bytes]) -> dict[bytes, float]:
    """Inverse document frequency of the given words over all documents."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = dict.fromkeys([*words, b""], 0)
        for batch in batches:
            seen[b""] += batch.num_rows
            for text in batch.column(0):
                for w in words.intersection(words_of(text.as_py())):
                    seen[w] += 1
        return record_batches(seen.items(), schema)

    counts = docs.select(utf8("text").alias("text")).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {bytes(r["word"]): r["n"] for r in counts.collect()}
    return {w: math.log((1 + found.get(b"", 0)) / (1 + found.get(w, 0))) for w in words}


_FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def license_labels(docs: DataFrame) -> DataFrame:
    """Plain phrases and aligned notices per document.

    Columns: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.
    """
    templates = _templates()
    keys = [set(key) for _, _, key, _ in templates]
    key_words = set().union(*keys)
    postings = _rare_postings(templates, word_rarity(docs, key_words))
    phrases = [(p.encode(), label) for p, label in PHRASES.items()]

    def aligned(words: list[bytes]) -> dict[str, float]:
        votes: dict[tuple[int, int], int] = {}
        for i, w in enumerate(words):
            for n, at in postings.get(w, ()):
                votes[n, i - at] = votes.get((n, i - at), 0) + 1
        out: dict[str, float] = {}
        for (n, start), agreed in votes.items():
            label, notice, key, at = templates[n]
            if agreed >= RAREST and start + at >= 0 and words[start + at : start + at + len(key)] == key:
                here = words[max(0, start) : start + len(notice)]
                share = sum(a == b for a, b in zip(here, notice[max(0, -start) :])) / len(notice)
                if share >= MIN_SHARE:
                    out[label] = max(out.get(label, 0.0), share)
        return out

    def rows(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                line = b" " + b" ".join(words) + b" "
                places, base = [], set()
                for phrase, label in phrases:
                    at = line.find(b" " + phrase + b" ")
                    before, counted = 0, 0
                    while at >= 0:
                        before, counted = before + line.count(b" ", counted, at), at
                        places.append(before)
                        base.add(label)
                        at = line.find(b" " + phrase + b" ", at + 1)
                present = key_words.intersection(words)
                found = aligned(words) if any(k <= present for k in keys) else {}
                score = max([*found.values(), 0.5 if base else 0.0])
                yield (doc_id, len(words), len(places), min(places, default=None), max(places, default=None),
                       ",".join(sorted(base)), ",".join(sorted(base | found.keys())), score)

    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(
        lambda batches: record_batches(rows(batches), _FOUND),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
