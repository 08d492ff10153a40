"""Removal of long strings that occur more than once anywhere in a corpus.

A column-wise Burrows-Wheeler construction finds them. Every string of
``LENGTH`` bytes is assigned to the 200-byte piece inside it whose hash is
smallest, so equal strings meet at equal pieces. Around each piece that occurs
more than once, the texts are cut out and laid side by side with the pieces
aligned. The construction then adds one symbol per cut-out each round: rows
stay sorted by the text read so far, read backwards, and next to the order it
keeps the common length of neighbours. A neighbour in common over ``LENGTH``
symbols proves a repeated string, so the comparison is exact on bytes. Spark's
sorted shuffle files are the sequential external store: a task streams groups
from them and holds one block of columns at a time.

Equal cut-outs enter once, with their number. A passage that very many documents
share in different surroundings would still make a group without bound. The
strings around such a piece are counted one by one instead, by two 64-bit
hashes, and the sums combine before they travel.

Defined results: null and empty texts have no bytes; texts shorter than
``LENGTH`` lose nothing; matches never cross documents; rows repeated under
one id count as further occurrences, and each row is reported by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import ByteHasher, record_batches, stored, utf8

LENGTH = 400
PIECE = 200
REACH = LENGTH - PIECE  # a piece starts at most this far into a string assigned to it
# The strings around a piece with more different surroundings than this are counted one by one.
GROUP = 2_000
# Cut-outs compared at a time; a group is never divided.
BLOCK = 8_000

_PLACE = pa.schema([("piece", pa.int64()), ("content", pa.int64()), ("row_id", pa.int64()), ("first", pa.int32()),
                    ("last", pa.int32()), ("at", pa.int32())])


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours, in time linear in the input."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def assigned_pieces(text: bytes, hasher: ByteHasher) -> tuple[np.ndarray, ...]:
    """For each chosen piece: hash, hash of its cut-out, first and last start assigned to it, and its own start."""
    data = np.frombuffer(text, np.uint8)
    sums = hasher.sums(data)
    starts = np.arange(len(data) - PIECE + 1, dtype=np.uint64)
    hashes = hasher.ranges(sums, starts.view(np.int64), starts.view(np.int64) + PIECE)
    order = (hashes >> np.uint64(32) << np.uint64(32)) | starts
    chosen = (_window_minima(order, REACH + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    last = np.append(first[1:], len(chosen)) - 1
    at = chosen[first]
    content = hasher.ranges(sums, first, last + LENGTH) + (at - first).astype(np.uint64)
    return hashes[at].view(np.int64), content.view(np.int64), first, last, at


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = ByteHasher()
    for batch in batches:
        for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            raw = text.as_py()
            if len(raw) >= LENGTH:
                piece, content, first, last, at = assigned_pieces(raw, hasher)
                yield pa.record_batch([piece, content, np.full(len(at), row_id), first.astype(np.int32),
                                       last.astype(np.int32), at.astype(np.int32)], schema=_PLACE)


def _with_twins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted partition whose piece also stands in a neighbouring row.

    The partition's two outer rows always stay, as their neighbours may be in another task.
    """
    held, twin = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if held is not None:
            rows = pa.concat_tables([held, rows])
        piece = rows["piece"].to_numpy()
        same = piece[1:] == piece[:-1]
        before = np.concatenate(([twin], same))
        yield from rows.slice(0, len(same)).filter(pa.array(before[:-1] | same)).to_batches()
        held, twin = rows.slice(len(same)), before[-1]
    if held is not None:
        yield from held.to_batches()


_CUT = pa.schema([("piece", pa.int64()), ("content", pa.int64()), ("copies", pa.int64()), ("lead", pa.int32()),
                  ("cut", pa.binary())])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each wanted piece."""
    def rows():
        for batch in batches:
            for text, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
                raw = text.as_py()
                for w in wanted:
                    yield w["piece"], w["content"], w["copies"], w["at"] - w["first"], raw[w["first"] : w["last"] + LENGTH]

    return record_batches(rows(), _CUT, size=2_000)


_STRING = pa.schema([("piece", pa.int64()), ("content", pa.int64()), ("low", pa.int32()), ("string", pa.int64()),
                     ("other", pa.int64()), ("copies", pa.int64())])


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string assigned to a wanted piece, by two hashes: of the whole and of its second half."""
    hasher = ByteHasher()
    for batch in batches:
        for text, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
            sums = hasher.sums(np.frombuffer(text.as_py(), np.uint8))
            for w in wanted:
                start = np.arange(w["first"], w["last"] + 1)
                n = len(start)
                yield pa.record_batch([
                    np.full(n, w["piece"]), np.full(n, w["content"]), (start - w["first"]).astype(np.int32),
                    hasher.ranges(sums, start, start + LENGTH).view(np.int64),
                    hasher.ranges(sums, start + LENGTH // 2, start + LENGTH).view(np.int64), np.full(n, w["copies"])], schema=_STRING)


def repeated_columns(symbols: np.ndarray) -> np.ndarray:
    """Column-wise construction over aligned rows.

    ``symbols`` has one line per column. Returns, per row and start column,
    whether the next ``LENGTH`` symbols also stand there in another row.
    """
    width, n = symbols.shape
    found = np.zeros((width - LENGTH + 1, n), bool)
    order = np.arange(n)
    common = np.zeros(n + 1, np.int16)  # with the row before; the last entry is a border
    for column in range(width):
        symbol = symbols[column][order]
        moved = np.argsort(symbol, kind="stable")
        symbol = symbol[moved]
        order = order[moved]
        # Rows with the same new symbol keep their order; what two of them share is the least of all between them.
        least = np.minimum.reduceat(common, moved + 1)
        common = np.zeros(n + 1, np.int16)
        common[1:n] = np.where(symbol[1:] == symbol[:-1], least[:-1] + 1, 0)
        if column >= LENGTH - 1:
            found[column - LENGTH + 1, order] = np.maximum(common[:-1], common[1:]) >= LENGTH
    return found.T


_FOUND = pa.schema([("piece", pa.int64()), ("content", pa.int64()), ("low", pa.int32()), ("high", pa.int32())])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def solve(rows: list[dict]):
        aligned = np.full((len(rows), REACH + LENGTH), 255, np.uint8)  # 255 never occurs in UTF-8
        for line, r in zip(aligned, rows):
            start = REACH - r["lead"]
            line[start : start + len(r["cut"])] = np.frombuffer(r["cut"], np.uint8)
        repeated = repeated_columns(np.ascontiguousarray(aligned.T))
        for r, flags in zip(rows, repeated):
            start = REACH - r["lead"]
            own = flags[start : start + len(r["cut"]) - LENGTH + 1] | (r["copies"] > 1)
            edges = np.flatnonzero(np.diff(np.concatenate(([0], own.astype(np.int8), [0]))))
            for low, high in zip(edges[::2].tolist(), edges[1::2].tolist()):
                yield r["piece"], r["content"], low, high - 1 + LENGTH

    def rows():
        block: list[dict] = []
        for batch in batches:
            for r in batch.to_pylist():
                if len(block) >= BLOCK and r["piece"] != block[-1]["piece"]:
                    yield from solve(block)
                    block = []
                block.append(r)
        if block:
            yield from solve(block)

    return record_batches(rows(), _FOUND)


def _around(texts: DataFrame, kinds: DataFrame) -> DataFrame:
    """Texts with the surroundings that are to be read from them: text, wanted."""
    wanted = stored(kinds.groupBy(F.col("place.row_id").alias("wanted_id")).agg(F.collect_list(
        F.struct("piece", "content", "copies", "place.first", "place.last", "place.at")).alias("wanted")), "wanted-cut-outs")
    return texts.join(wanted, F.col("row_id") == F.col("wanted_id")).select("text", "wanted")


def crowded_strings(texts: DataFrame, kinds: DataFrame) -> DataFrame:
    """Repeated strings around pieces in very many surroundings: piece, content, low, high."""
    strings = stored(_around(texts, kinds).mapInArrow(
        _single_strings, "piece long, content long, low int, string long, other long, copies long"), "single-strings")
    key = ["piece", "string", "other"]
    repeated = stored(strings.groupBy(*key).agg(F.sum("copies").alias("n")).where("n > 1").select(*key), "counted-strings")
    # Neighbouring starts make one range. A surrounding has at most REACH + 1 of them.
    run = F.col("low") - F.row_number().over(Window.partitionBy("piece", "content").orderBy("low"))
    return stored(strings.join(repeated, key, "left_semi").withColumn("run", run).groupBy("piece", "content", "run").agg(
        F.min("low").alias("low"), (F.max("low") + LENGTH).alias("high")).drop("run"), "crowded-strings")


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Byte ranges covered by repeated strings: row_id, start, end (may overlap).

    ``texts`` has row_id and text (bytes).
    """
    columns = "piece long, content long, row_id long, first int, last int, at int"
    order = ["piece", "content", "row_id", "first"]
    # A range of sorted rows may end inside a piece, so one that very many documents share is split over tasks.
    places = stored(
        stored(texts.select("row_id", "text").mapInArrow(_places, columns), "pieces")
        .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_with_twins, columns), "repeated-pieces")
    kinds = stored(places.groupBy("piece", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row_id", "first", "last", "at")).alias("place")), "surroundings")
    crowded = stored(kinds.groupBy("piece").agg(F.count(F.lit(1)).alias("surroundings"))
                     .where(F.col("surroundings") > GROUP).select("piece"), "crowded-pieces")
    columns = "piece long, content long, copies long, lead int, cut binary"
    found = stored(
        _around(texts, kinds.join(crowded, "piece", "left_anti")).mapInArrow(_cut_out, columns)
        .repartition("piece").sortWithinPartitions("piece")
        .mapInArrow(_compare, "piece long, content long, low int, high int"), "repeated-strings")
    if not crowded.isEmpty():
        found = found.unionByName(crowded_strings(texts, kinds.join(crowded, "piece", "left_semi")))
    return places.join(found, ["piece", "content"]).select(
        "row_id", (F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high")).alias("end"))


_KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                   ("kept", pa.binary())])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for doc_id, text, ranges in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                raw, kept, done, removed, spans = text.as_py(), [], 0, 0, 0
                for r in sorted(ranges or [], key=lambda r: r["start"]):
                    if r["start"] > done or not spans:
                        kept.append(raw[done : r["start"]])
                        spans += 1
                        done = r["start"]
                    if r["end"] > done:
                        removed += r["end"] - done
                        done = r["end"]
                kept.append(raw[done:])
                yield doc_id, len(raw), removed, spans, b"".join(kept)

    return record_batches(rows(), _KEPT, size=1_000)


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and the bytes kept."""
    repeated_ids = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").limit(1)
    texts = docs.select("doc_id", utf8("text").alias("text"))
    if repeated_ids.isEmpty():
        texts = texts.withColumn("row_id", F.col("doc_id"))
    else:  # ids that don't name one row each: number the rows in a stored copy
        texts = stored(texts.withColumn("row_id", F.monotonically_increasing_id()), "numbered-texts")
    ranges = stored(repeated_ranges(texts).groupBy(F.col("row_id").alias("cut_id")).agg(
        F.collect_list(F.struct("start", "end")).alias("ranges")), "repeated-ranges")
    return texts.join(ranges, F.col("row_id") == F.col("cut_id"), "left").select("doc_id", "text", "ranges").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def removal_report(docs: DataFrame) -> DataFrame:
    """``without_repeated_strings`` with the SHA-256 digest and the number of the kept bytes in their place."""
    return without_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.length("kept").cast("long").alias("kept_bytes"))
