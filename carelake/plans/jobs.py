"""Catalogue of runnable jobs by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from . import analytics, integrity, reports, storage, synthetic

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (reports, integrity, analytics, storage, synthetic)


def _collect() -> dict[str, Job]:
    out: dict[str, Job] = {}
    for mod in _MODULES:
        for name in getattr(mod, "__all__", None) or [
            n for n, v in vars(mod).items()
            if callable(v) and not n.startswith("_") and getattr(v, "__module__", "") == mod.__name__
        ]:
            out[name] = getattr(mod, name)
    return out


JOBS: dict[str, Job] = _collect()
