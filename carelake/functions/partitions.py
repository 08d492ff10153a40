"""Partitions of a bounded number of rows for steps that hold their rows in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PART = 250_000
# Fewer parts would leave cores idle; Spark then divides the rows better by itself.
LEAST_PARTS = 8


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Bring equal ``keys`` together in parts of about ``ROWS_PER_PART`` of the ``rows`` rows.

    Spark joins shuffled partitions until they reach a size in compressed bytes.
    Keys and dates compress so well that such a partition can hold ten million
    rows, which take a gigabyte once they are grouped or sorted. A stated number
    of partitions is left as it is.
    """
    parts = -(-rows // ROWS_PER_PART)
    return df.repartition(parts, *keys) if parts >= LEAST_PARTS else df.repartition(*keys)
