"""Corpus operators on small invented texts, against brute force, held-out labels and exact round trips."""

import collections
import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import (decontamination, exact_copies, language, licenses, mixing, near_copies, quotations,
                          repeated_strings, token_rollups, toxicity)
from carelake.llm.common import numbered_texts
from carelake.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def corpus(spark, texts, ids=None, lang="en"):
    """Documents with one column whose name an operator also uses."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, lang, f"s{n % 3}" if n % 4 else None, "x") for n, (i, t) in enumerate(zip(ids, texts))], SCHEMA)


def words(rng, n, stock=4000):
    return " ".join(f"w{rng.randrange(stock)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    shared, long = words(rng, 90), words(rng, 9000)
    base = words(rng, 120)
    near = [" ".join(w if rng.random() > 0.02 else "new" for w in base.split()) for _ in range(12)]
    return [None, "", " \n\t ", "one", "one", "Éé ß 漢字", "a b c d e", "A B C D E", base, base, *near, long, "x " * 900,
            words(rng, 30) + " " + shared + " " + words(rng, 30), shared, words(rng, 200)]


def test_repeated_strings_match_brute_force(spark, odd_texts):
    raw = [(t or "").encode() for t in odd_texts]
    seen = collections.Counter(t[p : p + 400] for t in raw for p in range(len(t) - 399))
    want = []
    for i, t in enumerate(raw):
        gone = bytearray(len(t))
        for p in range(len(t) - 399):
            if seen[t[p : p + 400]] > 1:
                gone[p : p + 400] = b"\1" * 400
        kept = bytes(c for c, g in zip(t, gone) if not g)
        want.append((i, len(t), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), hashlib.sha256(kept).hexdigest(), len(kept)))
    got = repeated_strings.removal_report(corpus(spark, odd_texts))
    assert sorted(tuple(r) for r in got.collect()) == want
    # Rows that share an id, or have none, are still told apart.
    same = repeated_strings.removal_report(corpus(spark, odd_texts, [None, 7] + [7] * (len(odd_texts) - 2)))
    assert sorted(r.n_removed for r in same.collect()) == sorted(w[2] for w in want)


def test_crowded_pieces_are_split_without_loss(spark, odd_texts, monkeypatch):
    docs = corpus(spark, odd_texts)
    whole = sorted(tuple(r) for r in repeated_strings.removal_report(docs).collect())
    monkeypatch.setattr(repeated_strings, "GROUP", 0)
    assert sorted(tuple(r) for r in repeated_strings.removal_report(docs).collect()) == whole


def test_exact_copies(spark, odd_texts):
    docs = corpus(spark, odd_texts)
    groups = collections.defaultdict(list)
    for i, t in enumerate(odd_texts):
        groups[t or ""].append(i)
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {r.doc_id: tuple(r)[1:] for r in exact_copies.exact_copies(docs).collect()} == want
    repeated = docs.unionByName(docs)
    left = exact_copies.without_exact_copies(repeated)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_near_copies_match_brute_force(spark, odd_texts):
    def shingles(text):
        w = [x for x in (text or "").lower().replace("\n", " ").replace("\t", " ").split(" ") if x]
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in odd_texts]
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = near_copies.near_copies(corpus(spark, odd_texts)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == [
        (i, len(s), label[i], label[i] == i) for i, s in enumerate(sets)]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 60)}}


def test_leaks_are_found_when_reworded(spark):
    rng = random.Random(8)
    items = [words(rng, 30) for _ in range(6)]
    changed = items[1].split()
    changed[4], changed[17], changed[22] = "other", "words", "here"
    texts = [words(rng, 300) for _ in range(40)]
    texts[3] += " " + items[0].upper() + ", " + words(rng, 50)
    texts[9] = words(rng, 80) + " " + " ".join(changed) + " " + words(rng, 80)
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, "too short")], "item_id long, text string")
    docs = corpus(spark, [*texts, None, ""])
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert found == {(3, 0), (9, 1)}
    assert decontamination.without_benchmark_leaks(docs, bench).count() == len(texts)
    assert decontamination.common_words(b"a b c d".split(), b"x a c b d".split()) == 3


def test_latent_space_rests_on_the_passages_of_all_documents(spark):
    rng = random.Random(21)
    texts = [words(rng, rng.choice((3, 12, 30)), stock=40) for _ in range(2500)]
    numbers = decontamination._Numbers({b"w%d" % n: n for n in range(25)})
    pairs, holders = collections.Counter(), collections.Counter()
    for text in texts:
        ids = [numbers[w.encode()] for w in text.split()]
        holders.update({n for n in ids if n >= 0})
        for at in sorted({*range(0, len(ids) - 11, 12), max(0, len(ids) - 12)}):
            known = [n for n in ids[at : at + 12] if n >= 0]
            pairs.update((a, b) for a in known for b in known)
    counts = decontamination.word_counts(corpus(spark, texts), numbers)
    assert {(r.word, r.other): r.n for r in counts.collect()} == {**pairs, **{(w, -1): n for w, n in holders.items()}}
    # With as many dimensions as words, the space keeps the products of the words' TF-IDF columns.
    idf, item = np.linspace(1, 2, 25), np.arange(25, dtype=np.int32)
    space = decontamination.latent_space(counts, [item], idf, 0)
    assert np.allclose(space[:-1] @ space[:-1].T, np.diag(idf**2), atol=1e-4) and not space[-1].any()


def test_very_short_items_are_found_word_for_word(spark):
    bench = spark.createDataFrame([(1, "Blue whale songs travel"), (2, "Red deer, fast."), (3, "whale")], "item_id long, text string")
    docs = corpus(spark, ["the blue  whale songs TRAVEL far", "blue whale songs rarely travel", "whale red deer fast", None])
    assert {(r.doc_id, r.item_id, r.first_word) for r in decontamination.benchmark_leaks(docs, bench).collect()} == {(0, 1, 1), (2, 2, 1)}


def test_short_and_reworded_leaks_are_found_among_unknown_words(spark):
    rng = random.Random(9)
    items = [words(rng, n) for n in (6, 7, 8, 20, 20, 20)]
    other = lambda n: " ".join(f"q{rng.randrange(9000)}" for _ in range(n))
    texts = [words(rng, 200) for _ in range(30)]
    for n, item in enumerate(items):
        w = item.split()
        inside = item if n < 3 else " ".join([*w[:8], other(4), *w[12:]])
        texts[n] = f"{other(60)} {inside} {other(60)}"
    # The answer is a word that no item holds.
    texts[20] = f"{other(50)} {items[3]} forty {other(50)}"
    bench = spark.createDataFrame([(n, t, "forty" if n == 3 else None) for n, t in enumerate(items)], "item_id long, text string, answer string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(corpus(spark, texts), bench).collect()}
    assert found == {(n, n) for n in range(6) if n != 3} | {(20, 3)}


def test_languages_on_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = language.identify_languages(docs).join(docs, "doc_id").where("held_out and lang is not null").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.95 * len(rows)


def test_toxicity_on_held_out_texts(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = toxicity.toxic_documents(docs, labels).join(labels, "doc_id").where("held_out and toxic is not null").collect()
    assert sum(r.toxic == r.predicted for r in rows) > 0.97 * len(rows)
    hit = next(r for r in rows if r.spans)
    text = docs.where(f"doc_id = {hit.doc_id}").first().text.encode()
    assert all(text[s.start : s.end].strip() for s in hit.spans)


def test_odd_rows_have_defined_labels(spark):
    docs = corpus(spark, [None, "", "123 !", "words"], [1, 1, None, 2], lang=None)
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert {(r.lang_pred, r.score) for r in language.identify_languages(docs).collect()} == {("und", 0.0)}
    assert [r.score for r in toxicity.toxic_documents(docs, labels).collect()] == [0.0] * 4


def test_license_phrases_and_notices(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "an apache, license and the MIT-license: cc by", None]
    rows = {r.doc_id: r for r in licenses.license_labels(corpus(spark, texts)).collect()}
    assert (rows[0].labels, rows[0].first_word, rows[0].score) == ("apache,apache-2.0", 3, 1.0)
    assert (rows[1].base_labels, rows[1].n_base, rows[1].first_word, rows[1].last_word) == ("apache,cc-by,mit", 3, 1, 7)
    assert (rows[2].n_words, rows[2].labels, rows[2].first_word) == (0, "", None)


def test_a_file_shows_every_notice_it_holds(spark):
    notices = {label: notice for label, _, notice in licenses.TEMPLATES}
    # Made-up files: one with all notices, and many that make the words of the short notices common.
    texts = [" code ".join(notices.values()), notices["mit-grant"] + " x " + notices["apache-2.0"], *["under the apache license version 2 0"] * 30]
    rows = {r.doc_id: r for r in licenses.license_labels(corpus(spark, texts)).collect()}
    assert notices.keys() <= set(rows[0].labels.split(","))
    assert rows[1].labels == "apache,apache-2.0,mit-grant"


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    docs = corpus(spark, [words(rng, rng.randrange(1, 200)) for _ in range(600)] + [None, ""])
    rows = mixing.mix_sources(docs).join(docs, "doc_id").collect()
    by = collections.defaultdict(list)
    for r in rows:
        assert r.taken <= 2 * r.size
        by[r.source].append(r)
    assert abs(sum(g[0].target for g in by.values()) - 1.5 * sum(r.size for r in rows)) < 1
    for group in by.values():
        assert abs(sum(r.taken for r in group) - group[0].target) <= 20 and group[0].target <= 2 * group[0].source_size + 1e-6
    mixed = mixing.mixed_documents(docs.withColumns({c: F.lit("x") for c in ("copies", "copy", "mixed_size", "document")}))
    assert mixed.count() == sum(r.copies for r in rows)
    assert mixed.columns == [*docs.columns, "copies", "mixed_size", "document", "copy"]


def test_document_rates_match_a_plain_solver(spark):
    """One multiplier per source, found here by halving, gives every document the same rate."""
    rng = random.Random(4)
    docs = corpus(spark, [words(rng, int(rng.paretovariate(0.9) * 5) % 3000 + 1) for _ in range(500)])
    sizes = mixing.document_sizes(docs)
    tilts = mixing.balanced_tilts(sizes, mixing.source_targets(sizes)).collect()
    by = collections.defaultdict(list)
    for r in sizes.collect():
        by[r.source].append(r.size)
    free = [t for t in tilts if not t.fixed]
    assert len(free) >= 2
    for t in free:
        low, high = -1e3, 1e3
        for _ in range(200):
            mid = (low + high) / 2
            taken = sum(2 * n / (1 + math.exp(min(700, -mid * n / t.scale))) for n in by[t.source])
            low, high = (mid, high) if taken < t.target else (low, mid)
        assert abs(low - t.tilt) < 1e-5 * max(1, abs(low))


def test_texts_full_of_hits_take_linear_time(spark):
    docs = corpus(spark, ["mit license " * 400_000, "MIT License"])
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word) for r in licenses.license_labels(docs).collect()}
    assert got == {0: (400_000, 0, 799_998), 1: (1, 0, 0)}


def test_token_totals_take_each_batch_once(spark, scratch):
    schema = "event_id long, kind string, source string, lang string, tokenizer string, tokens long, previous_tokens long"
    batch = lambda *rows: spark.createDataFrame([(i, k, s, "en", "v1", n, old) for i, k, s, n, old in rows], schema)
    first = batch((1, "insert", "a", 10, None), (1, "insert", "a", 10, None), (2, "insert", None, 5, None))
    assert token_rollups.commit_changes(first, scratch, 1) and not token_rollups.commit_changes(first, scratch, 1)
    token_rollups.commit_changes(batch((3, "revise", "a", 12, 10), (4, "delete", None, 5, None)), scratch, 2)
    assert [tuple(r) for r in token_rollups.token_totals(spark, scratch).collect()] == [("a", "en", "v1", 1, 12)]


def test_threads_are_rebuilt_from_quotes(spark):
    # An invented exchange; the last message quotes two levels and adds nothing known before.
    texts = [("a", 1, "Where is the report?\nThanks"), ("b", 2, "On my desk.\n> where is  the report?"),
             ("c", 3, "Found it!\n> On my desk.\n> > Where is the report?"), ("d", 4, None), ("d", 4, None), (None, 5, "> Found it!")]
    rows = quotations.conversations(spark.createDataFrame(texts, "message_id string, sent long, text string")).collect()
    assert sorted((r.conversation_id, r.depth, r.message_id, r.text) for r in rows) == [
        ("a", 0, "a", "Where is the report?\nThanks"), ("a", 1, "b", "On my desk."), ("a", 2, "c", "Found it!"), ("d", 0, "d", "")]


def test_operators_accept_an_empty_table(spark):
    none = corpus(spark, ["x"]).where("false")
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for out in (repeated_strings.removal_report(none), exact_copies.exact_copies(none), near_copies.near_copies(none),
                decontamination.benchmark_leaks(none, bench), language.identify_languages(none), licenses.license_labels(none),
                toxicity.toxic_documents(none, labels), mixing.mix_sources(none)):
        assert out.count() == 0


def test_pipeline_keeps_columns_and_order(spark, data_dir):
    import corpus_pipeline

    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert out.columns == docs.columns and out.exceptAll(docs).count() == 0, name


def test_signatures_rule_out_only_unlike_pairs(spark):
    rng = random.Random(5)
    base = words(rng, 200)
    texts = [base, base + " " + words(rng, 40), base + " " + words(rng, 90), words(rng, 200)]
    sets = near_copies.sketches(numbered_texts(corpus(spark, texts))).withColumnRenamed("row_id", "label")
    pairs = spark.createDataFrame([(0, 1), (0, 2), (0, 3)], "a long, b long")
    assert [tuple(r) for r in near_copies.likely_pairs(pairs, sets).collect()] == [(0, 1)]


def test_long_threads_keep_every_message(spark):
    # Invented messages: each quotes the line before it.
    texts = [(f"m{i}", i, f"line {i}" + (f"\n> line {i - 1}" if i else "")) for i in range(37)]
    rows = quotations.conversations(spark.createDataFrame(texts, "message_id string, sent long, text string")).collect()
    assert sorted((r.depth, r.message_id, r.conversation_id) for r in rows) == [(i, f"m{i}", "m0") for i in range(37)]


def test_frequent_lines_and_copied_threads_stay_apart(spark):
    # Invented exchanges: two threads run at once and both say thanks, and a third is copied later word for word.
    texts = [("a0", 1, "Is the lab open?"), ("b0", 2, "Who has the key?"), ("a1", 3, "Thanks\n> Is the lab open?"),
             ("b1", 4, "Thanks\n> Who has the key?"), ("a2", 5, "Bye\n> Thanks\n> > Is the lab open?"),
             ("b2", 6, "Good\n> Thanks\n> > Who has the key?")]
    for n in range(40):
        texts += [(f"c{n}", 10 + 2 * n, "Hello"), (f"d{n}", 11 + 2 * n, "Hi\n> Hello")]
    rows = quotations.conversations(spark.createDataFrame(texts, "message_id string, sent long, text string")).collect()
    want = {"a0": None, "b0": None, "a1": "a0", "b1": "b0", "a2": "a1", "b2": "b1"}
    assert {r.message_id: r.parent_id for r in rows} == want | {f"c{n}": None for n in range(40)} | {f"d{n}": f"c{n}" for n in range(40)}


def test_id_filter_keeps_every_asked_row(spark):
    docs = spark.range(-3000, 3000).withColumnRenamed("id", "doc_id")
    asked = docs.where("doc_id % 7 = 0").withColumnRenamed("doc_id", "asked_id")
    got = {r.doc_id for r in near_copies.probably_asked(docs, asked).collect()}
    want = {i for i in range(-3000, 3000) if i % 7 == 0}
    assert want <= got and len(got - want) < 60
    assert near_copies.probably_asked(docs, asked.where("false")).isEmpty()


def test_shared_pieces_are_kept_across_batches():
    import pyarrow as pa

    pieces = [1, 2, 2, 3, 4, 4, 4, 5, 6, 6, 7]
    for size in (1, 2, 3, 20):
        batches = pa.table({"piece": pieces}).to_batches(max_chunksize=size)
        got = [p for b in repeated_strings._with_twins(iter(batches)) for p in b.column(0).to_pylist()]
        assert got == [1, 2, 2, 4, 4, 4, 6, 6, 7]
    assert list(repeated_strings._with_twins(iter([]))) == []
