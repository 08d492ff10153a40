"""Exact arithmetic helpers: decimal means, half-up rounding and guarded rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-NULL values computed in decimal, so rounding it is exact.

    ``avg`` of an integer is a double, and rounding a double at .x5 can go
    either way; a decimal mean rounds half away from zero as written.
    """
    return F.avg(_c(c).cast("decimal(20,10)"))


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(_c(c), digits).cast("double")


def truncated_percent(part: str | Column, whole: str | Column) -> Column:
    """Integer part of part * 100 / whole (truncating integer division), NULL when whole is 0."""
    p, w = _c(part).cast("long") * F.lit(100), _c(whole).cast("long")
    return F.when(w != 0, ((p - p % w) / w)).cast("double")


def exact_percent(part: str | Column, whole: str | Column, digits: int) -> Column:
    """part * 100 / whole in decimal, rounded half away from zero; NULL when whole is 0."""
    p = _c(part).cast("decimal(20,0)") * F.lit(100)
    w = _c(whole).cast("decimal(20,0)")
    return F.when(w != 0, F.round(p / w, digits)).cast("double")
