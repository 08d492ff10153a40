"""Helpers shared by the corpus operators: table reads, staged results and stable byte hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Separators of whitespace-delimited words: space and the ASCII controls from tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# The id filter has this many blocks of BLOCK_BITS bits, the size of Spark's bitmaps: 8 MB in all.
FILTER_BLOCKS = 2048
BLOCK_BITS = 32_768


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and Spark
    knows the table's real size when it chooses joins.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(text: Column | str) -> Column:
    """Whole text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def numbered_texts(docs: DataFrame) -> DataFrame:
    """doc_id, row_id and text (bytes): ``row_id`` names one row each, even where ids repeat or are null."""
    texts = docs.select("doc_id", utf8("text").alias("text"))
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return texts.withColumn("row_id", F.col("doc_id"))
    return stored(texts.withColumn("row_id", F.monotonically_increasing_id()), "numbered-texts")


def record_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Collect row tuples into Arrow batches of at most ``size`` rows."""
    block: list[tuple] = []
    for row in rows:
        block.append(row)
        if len(block) >= size:
            yield _batch(block, schema)
            block = []
    if block:
        yield _batch(block, schema)


def _batch(block: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can order or select."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class ByteHasher:
    """Hashes of any byte range of a text from one running sum.

    Every byte value has a fixed random 64-bit weight and every position a
    power of an odd base, modulo 2**64. Equal ranges hash alike wherever they
    stand and on every executor.
    """

    _base = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self.weights = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
        self._grow(1 << 14)

    def _grow(self, n: int) -> None:
        def powers(base: int) -> np.ndarray:
            out = np.full(n, base, np.uint64)
            out[0] = 1
            return np.cumprod(out, dtype=np.uint64)

        self.up, self.down = powers(self._base), powers(pow(self._base, -1, 2**64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums of ``data`` (uint8), one longer than the data."""
        if len(data) >= len(self.up):
            self._grow(2 * len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.weights[data] * self.down[: len(data)], out=out[1:])
        return out

    def ranges(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64((sums[end] - sums[start]) * self.up[start])


_PLACES = np.random.default_rng(43).integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_shingles(text: bytes, hasher: ByteHasher, width: int) -> np.ndarray:
    """Sorted distinct hashes of every ``width`` neighbouring words; fewer words count as one shingle.

    Letters A-Z are lower-cased; a text without words has no shingles.
    """
    data = np.frombuffer(text.translate(LOWER), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    edges = np.diff(np.concatenate(([True], SPACE[data], [True])).astype(np.int8))
    start, end = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    if not len(start):
        return np.empty(0, np.uint64)
    words = hasher.ranges(hasher.sums(data), start, end)
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total += words[i : i + n] * _PLACES[i]
    total = np.sort(mix64(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]


def probably_asked(docs: DataFrame, asked: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without most of the rows whose ``key`` is not among the ``asked_id`` values.

    Every asked row stays. The filter is a bitmap of hashed ids whose size is
    fixed, so it can be broadcast at any scale; the more ids are asked for, the
    more other rows pass, and a join has to follow.
    """
    def bit(doc_id: str) -> tuple[Column, Column]:
        place = F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BLOCKS * BLOCK_BITS))
        return F.floor(place / BLOCK_BITS).alias("filter_block"), (place % BLOCK_BITS).alias("filter_bit")

    blocks = asked.select(*bit("asked_id")).repartition("filter_block").groupBy("filter_block").agg(
        F.bitmap_construct_agg("filter_bit").alias("filter_bits"))
    byte = F.conv(F.hex(F.expr("substring(filter_bits, int(filter_bit div 8) + 1, 1)")), 16, 10).cast("int")
    return (docs.select("*", *bit(key)).join(F.broadcast(blocks), "filter_block")
            .where(F.getbit(byte, (F.col("filter_bit") % 8).cast("int")) == 1).select(*docs.columns))
