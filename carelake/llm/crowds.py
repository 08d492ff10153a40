"""Exact search for similar shingle sets among documents that meet under shared keys.

A key is anything that two similar documents are bound to share: a rare
shingle, or the same values in a signature. Very many documents can stand
under one key, and the same documents under very many keys. So each document
gets one home, the most crowded of its keys, and visits the more crowded homes
of those it meets. Two documents that share a key then meet in exactly one
home, however many keys they share.

Inside a home each set is compared by its difference from a similar one whose
common shingles with all others are already counted: only the lists of the few
shingles in which the two differ are read. Sets that are linked through others
need no comparison, and neither do sets that the counts rule out. A task
returns links that connect its documents, never all pairs.

Large homes are cut into tiles. A first pass compares inside the tiles, each of
which also holds the home's first document; a second one compares whatever
that left outside the home's main group with all tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import ByteHasher, probably_asked, record_batches, stored, word_shingles
from .components import connected_components

# Shingles that one tile holds; a document counts for at least MIN_SET.
TILE = 2_500_000
MIN_SET = 100
# A set is compared by its difference from another one if they are at least this similar, in percent.
RELATED = 60


class _Groups:
    """Labels of sets that are linked so far."""

    def __init__(self, n: int) -> None:
        self.of = np.arange(n)

    def join(self, one: int, others: np.ndarray) -> np.ndarray:
        """Link ``one`` with ``others``; returns one of them for each group that is new to it."""
        labels, first = np.unique(self.of[others], return_index=True)
        fresh = labels != self.of[one]
        if fresh.any():
            self.of[np.isin(self.of, labels[fresh])] = self.of[one]
        return others[first[fresh]]


def connecting_links(sets: list[np.ndarray], probes: np.ndarray, similarity: int) -> Iterator[tuple[int, int]]:
    """Links of at least ``similarity`` percent between a probe and any set, as many as connect all that are linked.

    ``sets`` are sorted distinct shingle hashes, ``probes`` positions in it.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    # Shingles that stand in one set only are left out of the lists, but count for its size.
    shared = np.bincount(token)[token] > 1
    token, owner = token[shared], owner[shared]
    _, token = np.unique(token, return_inverse=True)
    held = np.split(token, np.cumsum(np.bincount(owner, minlength=len(sets)))[:-1])
    order = np.argsort(token, kind="stable")
    lists = owner[order]
    edge = np.concatenate(([0], np.cumsum(np.bincount(token)))).astype(np.int64)
    groups = _Groups(len(sets))
    place = np.full(len(edge), -1)  # of a shingle in the leading set

    def holders(tokens: np.ndarray) -> np.ndarray:
        return np.concatenate([lists[edge[t] : edge[t + 1]] for t in tokens]) if len(tokens) else lists[:0]

    def alike(common: np.ndarray, one: int, others: np.ndarray, percent: int) -> np.ndarray:
        return 100 * common >= percent * (size[one] + size[others] - common)

    everyone, open_ = np.arange(len(sets)), np.asarray(probes)
    while len(open_):
        lead = int(open_[0])
        common = np.bincount(holders(held[lead]), minlength=len(sets))
        for other in groups.join(lead, everyone[alike(common, lead, everyone, similarity)]).tolist():
            yield lead, other
        related = alike(common[open_], lead, open_, RELATED)
        related[0] = True
        followers = open_[related][1:].tolist()
        open_ = open_[~related]
        if not followers:
            continue
        # What is similar to a related set can't be much further from the leading one.
        near = everyone[alike(common, lead, everyone, RELATED + similarity - 100)]
        spot = np.full(len(sets), -1)
        spot[near] = np.arange(len(near))
        place[held[lead]] = np.arange(len(held[lead]))
        lacks = np.ones((len(held[lead]), len(near)), bool)
        for row, t in enumerate(held[lead].tolist()):
            at = spot[lists[edge[t] : edge[t + 1]]]
            lacks[row, at[at >= 0]] = False
        for one in followers:
            wanted = groups.of[near] != groups.of[one]
            if not wanted.any():
                continue
            own = place[held[one]]
            more = held[one][own < 0]
            wanted &= alike(np.minimum(common[near] + len(more), size[near]), one, near, similarity)
            if not wanted.any():
                continue
            missing = np.ones(len(held[lead]), bool)
            missing[own[own >= 0]] = False
            missing = np.flatnonzero(missing)
            found = common[near] - len(missing) + lacks[missing].sum(axis=0)
            at = spot[holders(more)]
            found += np.bincount(at[at >= 0], minlength=len(near))
            for other in groups.join(one, near[wanted & alike(found, one, near, similarity)]).tolist():
                yield one, other
        place[held[lead]] = -1


def homes(keys: DataFrame) -> DataFrame:
    """Where the documents under shared keys meet: id, home, resident.

    ``keys`` has long columns id, key and least. Any two ids that share at
    least as many keys as either one's ``least`` get a home in common in which
    at least one of them is a resident.
    """
    lists = stored(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key-lists")
    listed = stored(keys.join(lists, "key"), "listed")
    own = stored(listed.groupBy("id").agg(F.max(F.struct("n", "key")).alias("own"), F.count(F.lit(1)).alias("held"), F.max("least").alias("least"))
                 .where("held >= least").drop("held", "least"), "own-homes")
    placed = stored(listed.select("id", "key", "least").join(own, "id"), "placed")
    met = stored(placed.select("key", F.col("own").alias("home")).distinct(), "met-homes")
    return stored(
        placed.join(met, "key").where("home >= own")
        .groupBy("id", F.col("home.key").alias("home"), (F.col("home") == F.col("own")).alias("resident"))
        .agg(F.count(F.lit(1)).alias("shared"), F.max("least").alias("least"))
        .where("shared >= least").select("id", "home", "resident"), "homes")


_UNIT = pa.schema([("unit", pa.int64()), ("id", pa.int64()), ("probe", pa.bool_()), ("shingles", pa.binary())])


def _ship(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher()

        def rows():
            for batch in batches:
                for doc_id, text, units in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                    shingles = word_shingles(text.as_py(), hasher, width).tobytes()
                    for u in units:
                        yield u["unit"], doc_id, u["probe"], shingles

        return record_batches(rows(), _UNIT, size=500)

    return run


_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _search(similarity: int):
    def solve(rows: list[tuple[int, bool, bytes]]) -> Iterator[tuple[int, int]]:
        # A document sent both as a probe and for comparison enters once.
        kept: dict[int, tuple[bool, bytes]] = {}
        for doc_id, probe, shingles in rows:
            kept[doc_id] = (probe or (doc_id in kept and kept[doc_id][0]), shingles)
        ids = sorted(kept)
        probes = np.array([i for i, x in enumerate(ids) if kept[x][0]], np.int64)
        if len(ids) > 1 and len(probes):
            for a, b in connecting_links([np.frombuffer(kept[x][1], np.uint64) for x in ids], probes, similarity):
                yield ids[a], ids[b]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            unit, held = None, []
            for batch in batches:
                for u, doc_id, probe, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                    if u != unit:
                        yield from solve(held)
                        unit, held = u, []
                    held.append((doc_id, probe, shingles))
            yield from solve(held)

        return record_batches(rows(), _LINK)

    return run


def _compared(texts: DataFrame, units: DataFrame, width: int, similarity: int) -> DataFrame:
    """Links found in the given units: rows of id, unit and probe."""
    asked = stored(units.groupBy(F.col("id").alias("asked_id")).agg(
        F.collect_set(F.struct("unit", "probe")).alias("units")), "asked-sets")
    wanted = probably_asked(texts.select("row_id", "text"), asked, "row_id").join(asked, F.col("row_id") == F.col("asked_id"))
    return stored(
        wanted.select("row_id", "text", "units").mapInArrow(_ship(width), "unit long, id long, probe boolean, shingles binary")
        .repartition("unit").sortWithinPartitions("unit").mapInArrow(_search(similarity), "a long, b long"), "crowd-links")


def crowd_links(texts: DataFrame, members: DataFrame, sizes: DataFrame, width: int, similarity: int) -> DataFrame:
    """Links a, b that connect all documents which are ``similarity`` percent alike and meet in a home.

    ``members`` comes from ``homes``; ``sizes`` has id and n_shingles.
    ``texts`` has row_id, which these ids name, and text (bytes).
    """
    sized = members.join(sizes, "id")
    rooms = stored(sized.groupBy("home").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.when(F.col("resident"), F.col("id"))).alias("first"),
        F.ceil(F.sum(F.greatest("n_shingles", F.lit(MIN_SET))) / TILE).alias("tiles")).where("n > 1"), "rooms")
    tile = F.pmod(F.xxhash64("id", "home"), F.col("tiles"))
    placed = stored(members.join(rooms, "home").select("id", "home", "resident", "tiles", tile.alias("tile")), "tiles")
    unit = F.xxhash64("home", "tile").alias("unit")
    greeted = rooms.where("tiles > 1").select(
        F.col("first").alias("id"), F.lit(True).alias("probe"), "home", F.explode(F.expr("sequence(0L, tiles - 1)")).alias("tile"))
    links = _compared(texts, placed.select("id", unit, F.col("resident").alias("probe")).unionByName(
        greeted.select("id", unit, "probe")), width, similarity)
    large = placed.where("tiles > 1")
    if large.isEmpty():
        return links
    groups = connected_components(links)
    labelled = stored(large.join(groups.select(F.col("node").alias("id"), "component"), "id", "left")
                      .withColumn("component", F.coalesce("component", "id")), "grouped-tiles")
    main = labelled.groupBy("home", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("home").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"))
    rest = stored(labelled.join(main, "home").where("component != main").select("id", "home", "tiles"), "outside-main-group")
    # Sets outside the main group go to all tiles, in as many parts as keep a unit small.
    parts = stored(rest.join(sizes, "id").groupBy("home").agg(
        F.ceil(F.sum(F.greatest("n_shingles", F.lit(MIN_SET))) / TILE).alias("parts")), "parts")
    probes = rest.join(parts, "home").select(
        "id", "home", F.pmod(F.xxhash64("home", "id"), F.col("parts")).alias("part"), F.lit(True).alias("probe"),
        F.explode(F.expr("sequence(0L, tiles - 1)")).alias("tile"))
    targets = large.join(parts, "home").select(
        "id", "home", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"), F.lit(False).alias("probe"), "tile")
    across = F.xxhash64("home", "tile", "part").alias("unit")
    return links.unionByName(_compared(
        texts, probes.unionByName(targets).select("id", across, "probe"), width, similarity))
