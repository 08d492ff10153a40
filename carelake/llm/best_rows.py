"""The best rows for each query, kept while scores arrive in tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NONE = np.iinfo(np.int64).min


class BestRows:
    """For each query the ``k`` rows with the highest score; equal scores go by ascending id."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.scores = np.full((queries, k), NONE)
        self.ids = np.zeros((queries, k), np.int64)

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in scores of the queries from ``first`` on against rows with ascending ``ids``; NONE leaves a row out."""
        held = slice(first, first + len(scores))
        k = min(self.k, scores.shape[1])
        # The k-th best score of this tile may be tied: of equal ones the first stay.
        least = np.partition(scores, -k, axis=1)[:, -k, None] if k else scores[:, :0]
        above, level = scores > least, scores == least
        room = k - above.sum(axis=1, keepdims=True)
        chosen = above | (level & (np.cumsum(level, axis=1) <= room))
        at = np.nonzero(chosen)[1].reshape(len(scores), k)
        new, names = np.take_along_axis(scores, at, 1), ids[at]
        new, names = np.concatenate([self.scores[held], new], 1), np.concatenate([self.ids[held], names], 1)
        order = np.lexsort((names, ~new), axis=1)[:, : self.k]  # ~x falls as x rises, without overflow
        self.scores[held], self.ids[held] = np.take_along_axis(new, order, 1), np.take_along_axis(names, order, 1)

    def rows(self) -> Iterator[tuple[int, int, int]]:
        """(query, id, score) of all kept rows."""
        for query, place in zip(*np.nonzero(self.scores != NONE)):
            yield int(query), int(self.ids[query, place]), int(self.scores[query, place])


def ranked(found: DataFrame, by: list[str], score: str, row_id: str, k: int) -> DataFrame:
    """The best ``k`` of the tasks' best rows for each query, with their rank from 1."""
    order: list[Column] = [F.col(score).desc(), F.col(row_id)]
    return found.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= k)
