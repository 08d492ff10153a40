"""Global ranking without a single-partition window.

``row_number()`` over an unpartitioned window, or over a window partitioned by
a hot key, sends every row of that group through one task. Here rows are range
partitioned on the full ordering (ties split across partitions because the
ordering continues past the group key), numbered locally, and shifted by the
row counts of earlier partitions. Only one row per partition reaches the
driver. The ranked rows are checkpointed to the shared checkpoint folder, so
the counts and the numbering read the same materialised data even if an
executor is lost and a stage is recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_POS = "_carelake_pos"
_PART = "_carelake_part"
_TIE = "_carelake_tie"


def range_ordered(df: DataFrame, order: Sequence[Column], num_partitions: int) -> DataFrame:
    """``df`` range partitioned and sorted on ``order``, with its partition id
    and in-partition position (columns ``_carelake_part`` and ``_carelake_pos``).

    Rows equal on every ordering column would all fall into one range; a
    per-row tie-breaker lets the range bounds split them. It only orders rows
    the caller treats as interchangeable.
    """
    full = [*order, F.asc(_TIE)]
    return (
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .repartitionByRange(num_partitions, *full)
        .sortWithinPartitions(*full)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .drop(_TIE)
    )


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: consecutive integers from ``start`` following ``order``.

    Rows equal on every ordering column take their ranks in an arbitrary order
    among themselves; all other rows are numbered the same for any input
    partitioning.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = range_ordered(df, order, n).checkpoint(eager=True)
    # monotonically_increasing_id packs the partition in the upper bits, so
    # the low 33 bits give the position inside the sorted partition.
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    counts = ordered.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a tiny table, so a global window here is cheap.
    offsets = counts.select(
        _PART,
        (F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    return (
        ordered.join(F.broadcast(offsets), _PART)
        .withColumn(rank_col, (F.col("_off") + local + F.lit(start)).cast("long"))
        .drop(_PART, _POS, "_off")
    )


def running(ordered: DataFrame, measures: dict[str, tuple[Callable[[Column], Column], Column]]) -> DataFrame:
    """Add running aggregates over all rows up to each one, without one task that reads them all.

    ``ordered`` is a checkpointed result of ``range_ordered``. ``measures``
    maps a new column to ``F.sum`` or ``F.max`` and the expression to aggregate.
    Each partition is summed by itself; what the earlier ones add is one small
    row per partition. A maximum of structs that start with a group key restarts
    with each group, because later groups have greater keys.
    """
    so_far = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy(_PART).agg(*[fn(value).alias(name) for name, (fn, value) in measures.items()])
    carried = totals.select(_PART, *[fn(F.col(name)).over(earlier).alias(f"_before_{name}") for name, (fn, _) in measures.items()])
    out = ordered.withColumns({name: fn(value).over(so_far) for name, (fn, value) in measures.items()}).join(F.broadcast(carried), _PART)
    for name, (fn, _) in measures.items():
        before, own = F.col(f"_before_{name}"), F.col(name)
        joined = F.greatest(before, own) if fn is F.max else F.coalesce(before, F.lit(0)) + F.coalesce(own, F.lit(0))
        out = out.withColumn(name, joined).drop(f"_before_{name}")
    return out


def last_seen(group: Sequence[str], found: Column, *values: str) -> tuple[Callable[[Column], Column], Column]:
    """A measure for ``running``: the ``values`` of the latest row for which ``found`` holds.

    ``group`` names the leading ascending columns of the order. They are part of
    the result, which may stem from an earlier group where this one has no such row yet.
    """
    return F.max, F.when(found, F.struct(*group, _PART, _POS, *values))
