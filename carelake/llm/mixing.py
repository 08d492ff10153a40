"""Mixing sources to target token weights by entropy balancing.

Each source gets a share of a word budget by its weight, at most ``cap`` times
its own size. Among all document rates between 0 and ``cap`` that meet these
word constraints, the ones chosen are closest in entropy to taking each
document once: every rate is tilted exponentially by the document's size, with
one multiplier per source. The multipliers are the optimum of a convex dual.
Each Newton step sums its gradient and curvature over the documents, which
are first counted by source and size; a step that would leave the bracket
known to hold the optimum halves it instead. Rates then become whole copies:
inside bounded groups of one source, from the longest document to the
shortest, the words still owed decide whether a rate rounds up or down, so that
a source misses its target by little more than a short document per group.

Defined results: null text has no words; null is a source of its own, after
all others; documents without words are kept once and count nothing; rows
repeated with id and size are rounded separately; an empty table gives an empty
mix; a column named copy gives way to the number of the copy.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import global_rank
from .common import stored

# About this many documents are rounded together in one task.
GROUP_ROWS = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def document_sizes(docs: DataFrame) -> DataFrame:
    """Word count per document: doc_id, source, size."""
    return docs.select("doc_id", "source",
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5,
                   cap: float = 2.0) -> DataFrame:
    """Words each source should give: source, source_size, n_docs, weight, target.

    ``weights`` repeat over the sources in code-point order. A source that
    would exceed ``cap`` times its size stops there, and the rest is shared anew.
    """
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs")),
                    "source-sizes")
    ranked = global_rank(totals, [F.asc_nulls_last("source")], rank_col="place", start=0)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    table = stored(ranked.withColumn("weight", F.element_at(cycle, (F.col("place") % len(weights) + 1).cast("int")))
                   .drop("place"), "source-weights")
    limit = F.col("source_size") * F.lit(float(cap))
    total = float(totals.agg(F.sum("source_size")).first()[0] or 0) * budget
    level = 0.0
    while True:  # the level only rises, and each pass caps at least one more source or is the last
        full = limit <= F.col("weight") * F.lit(level)
        spent, open_weight = table.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight or (new := (total - (spent or 0.0)) / open_weight) <= level * (1 + 1e-12):
            break
        level = new
    return table.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def tilted_rate(size: Column, tilt: Column, scale: Column, cap: float) -> Column:
    """Rate of a document: 1 without a tilt, between 0 and ``cap`` with any."""
    return F.lit(cap) / (1 + (cap - 1) * F.exp(-tilt * size / scale))


def balanced_tilts(sizes: DataFrame, targets: DataFrame, cap: float = 2.0, tolerance: float = 1e-9,
                   max_steps: int = 200) -> DataFrame:
    """Newton steps on the dual: source columns plus the tilt and scale that meet each target.

    Sources at their cap take the limiting rate, and those without words have
    nothing to balance; both are ``fixed``.
    """
    counted = stored(sizes.where("size > 0").groupBy(F.col("source").alias("counted_source"), F.col("size").alias("words"))
                     .agg(F.count(F.lit(1)).alias("n")), "documents-by-size")
    fixed = (F.col("target") >= F.col("source_size") * cap * (1 - 1e-12)) | (F.col("source_size") <= 0)
    state = stored(targets.withColumns({
        "fixed": fixed, "scale": F.greatest(F.col("source_size") / F.col("n_docs"), F.lit(1.0)), "tilt": F.lit(0.0),
        "low": F.lit(None).cast("double"), "high": F.lit(None).cast("double")}), "tilts")
    rate = tilted_rate(F.col("words"), F.col("tilt"), F.col("scale"), cap)
    for _ in range(max_steps):
        sums = (
            counted.join(state.where("not fixed").select("source", "tilt", "scale"), F.col("source").eqNullSafe(F.col("counted_source")))
            .groupBy("counted_source").agg(
                F.sum(F.col("n") * F.col("words") * rate).alias("taken"),
                F.sum(F.col("n") * F.col("words") ** 2 * rate * (1 - rate / cap) / F.col("scale")).alias("curve"))
        )
        gap = F.col("target") - F.col("taken")
        low, high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("low")), F.when(gap < 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") + F.greatest(F.lit(-8.0), F.least(F.lit(8.0), gap / F.col("curve")))
        inside = F.coalesce(newton > F.col("low"), F.lit(True)) & F.coalesce(newton < F.col("high"), F.lit(True))
        step = (
            state.join(sums, F.col("source").eqNullSafe(F.col("counted_source")), "left")
            .withColumns({"gap": F.coalesce(gap / F.col("source_size"), F.lit(0.0)), "low": low, "high": high})
            .withColumn("tilt", F.when(F.col("fixed") | (F.abs("gap") < tolerance), F.col("tilt")).when(inside, newton)
                        .otherwise((F.col("low") + F.col("high")) / 2))
        )
        state = stored(step.select(*state.columns, "gap"), "tilts")
        worst = state.agg(F.max(F.abs("gap"))).first()[0] or 0.0
        state = state.drop("gap")
        if worst < tolerance:
            return state
    raise RuntimeError(f"source targets still missed by {worst:.2g} of their size after {max_steps} steps")


def _round_group(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for the documents of one group, longest first."""
    group = group.sort_values(["size", "doc_id"], ascending=[False, True], na_position="last")
    owed, copies = 0.0, []
    for size, rate in zip(group["size"], group["rate"]):
        if size == 0:
            copies.append(1)
            continue
        low = int(rate + 1e-9)
        owed += rate * size
        n = low + (owed - low * size > size / 2 and rate > low + 1e-9)
        owed -= n * size
        copies.append(n)
    return group.assign(copies=copies)[["doc_id", "size", "source_size", "target", "copies"]]


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5,
                cap: float = 2.0) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken and copies."""
    sizes = stored(document_sizes(docs), "sizes")
    tilts = balanced_tilts(sizes, source_targets(sizes, weights, budget, cap), cap).select(
        F.col("source").alias("rated_source"), "source_size", "target", "fixed", "tilt", "scale",
        F.ceil(F.col("n_docs") / GROUP_ROWS).alias("groups"))
    rate = F.when(F.col("fixed"), F.lit(float(cap))).otherwise(tilted_rate(F.col("size"), F.col("tilt"), F.col("scale"), cap))
    rated = sizes.join(tilts, F.col("source").eqNullSafe(F.col("rated_source"))).withColumn("rate", rate).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "size"), F.col("groups")))
    out = rated.groupBy("rated_source", "part").applyInPandas(
        _round_group, "doc_id long, size long, source_size long, target double, copies int")
    return out.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).cast("long").alias("taken"), "copies")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` repeated by their copies, with column ``copy`` (from 1) added."""
    copies = mix_sources(docs, **options).where("copies > 0").select(
        F.col("doc_id").alias("mixed_id"), F.col("size").alias("mixed_size"), "copies"
    ).dropDuplicates(["mixed_id", "mixed_size"])
    # The document travels as one value, so that none of its columns can clash with those of the mix.
    whole = docs.select(F.struct(*docs.columns).alias("document"), F.col("doc_id").alias("own_id"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("own_size"))
    return (
        whole.join(copies, F.col("own_id").eqNullSafe(F.col("mixed_id")) & (F.col("own_size") == F.col("mixed_size")))
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select(*[F.col("document")[c].alias(c) for c in docs.columns if c != "copy"], F.col("number").alias("copy"))
    )
