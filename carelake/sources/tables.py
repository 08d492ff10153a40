"""Scans, views and whole-table writes.

A table lives at ``<root>/<name>.parquet``, a single file or a folder of part
files, whether it was delivered or written by a job's run (``sources.runs``).
Every read applies the declared schema, so nothing is inferred from the data
and zone-free timestamps stay zone-free.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from .runs import write_table


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; an unknown name raises ValueError."""
    schema = S.schema_of(name)
    return spark.read.schema(schema).parquet(table_path(root, name))


def load_tables(spark: SparkSession, root: str, names: Iterable[str] = S.TABLE_NAMES) -> dict[str, DataFrame]:
    """Lazily scan several tables; nothing is read until an action runs."""
    return {n: scan_table(spark, root, n) for n in names}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast and order ``df``'s columns to the declared schema of ``name``.

    Unlike ``DataFrame.to``, this never turns a zone-free timestamp into a
    session-zone one: every time column is declared ``timestamp_ntz``.
    """
    target = S.schema_of(name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def register_views(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Register each table as a temporary view under its own name.

    Returns one row per view: view_name, rows (as a query over the view sees
    them, copies included) and columns. Registering again replaces the views.
    The row counts of all views are computed in a single job.
    """
    spark = next(iter(tables.values())).sparkSession
    widths = {}
    for name, df in tables.items():
        typed = conform(df, name)
        typed.createOrReplaceTempView(name)
        widths[name] = len(typed.columns)
    counted = count_rows({name: spark.table(name) for name in tables}, label="view_name")
    width = F.create_map(*[x for name, n in widths.items() for x in (F.lit(name), F.lit(n))])
    return counted.select("view_name", "rows", F.element_at(width, F.col("view_name")).alias("columns"))


def replace_tables(tables: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Write every table in full under ``root``, a new run folder (the reset-and-load step).

    Returns the folder written for each table.
    """
    return {name: write_table(conform(df, name), table_path(root, name)) for name, df in tables.items()}


def read_written(spark: SparkSession, folders: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read tables back from the folders a write returned, with declared schemas."""
    return {name: spark.read.schema(S.schema_of(name)).parquet(folder) for name, folder in folders.items()}


def count_rows(frames: Mapping[str, DataFrame], label: str = "table_name", count_label: str = "rows") -> DataFrame:
    """One row per named DataFrame with its row count, all counted in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias(count_label)).select(F.lit(n).alias(label), count_label)
        for n, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
