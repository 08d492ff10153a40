"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the edges of one partition by links from each node to the smallest node it reaches there."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    for i in range(0, len(nodes), 50_000):
        part = nodes[i : i + 50_000]
        yield pd.DataFrame({"a": [root(x) for x in part], "b": part})


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Smallest reachable node for every linked node: node, component.

    ``links`` has long columns a and b. Edges of a partition are first reduced
    to a forest. Then each node's larger neighbours, and after that each node
    itself with its smaller ones, move to the smallest neighbour. Distances
    shrink by a constant factor per round until every edge leads to its root.
    """
    edges = stored(links.where("a != b").select("a", "b").mapInPandas(_forest, "a long, b long").distinct(), "edges")
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest")
        large = stored(both.where("b > a").join(least, "a").select(F.col("low").alias("a"), "b").distinct(), "large-star")
        lower = stored(large.groupBy("b").agg(F.min("a").alias("low"), F.count(F.lit(1)).alias("n")), "lowest")
        if lower.where("n > 1").isEmpty():
            heads = lower.select(F.col("low").alias("b")).distinct()
            if heads.join(lower, "b", "left_semi").isEmpty():
                return lower.select(F.col("b").alias("node"), F.col("low").alias("component")).unionByName(
                    heads.select(F.col("b").alias("node"), F.col("b").alias("component")))
        moved = large.join(lower, "b")
        edges = stored(
            moved.where("a != low").select(F.col("low").alias("a"), F.col("a").alias("b"))
            .unionByName(lower.select(F.col("low").alias("a"), "b")).distinct(), "small-star")
    raise RuntimeError(f"components not settled after {max_rounds} rounds")
