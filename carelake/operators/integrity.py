"""Constraint checks over whole tables.

The source database refused bad rows on insert. Parquet tables cannot enforce
keys or labels, so these jobs find the rows that would have been refused.
Every ``check_*`` returns violations in one shared layout:

    table_name, rule, column_name, row_key (the offending row's key), value

Each check scans a table once and shuffles at most once per rule. Shared e-mails
are found with map-side partial aggregation, so a value held by millions of rows
costs one row per task before the shuffle. Primary keys are nearly all distinct:
they are dealt in parts of bounded size instead, where copies of a key only add
to its count. No check collects a group's members into one row.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.dates import timestamp_lit
from ..functions.ordering import global_rank
from ..functions.partitions import spread
from ..session import checkpoint_root
from ..sources.tables import count_rows


def _violation(df: DataFrame, table: str, rule: str, column: str | Column, key: Column, value: Column) -> DataFrame:
    col = F.lit(column) if isinstance(column, str) else column
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        col.alias("column_name"),
        key.cast("long").alias("row_key"),
        value.cast("string").alias("value"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL keys (one row per table, with their count) and keys held by several rows.

    One aggregation per table: grouping keeps NULL as its own group, so both
    rules come out of the same pass.
    """
    parts = []
    rows = {r["table_name"]: r["rows"] for r in count_rows(tables).collect()}
    for name, df in tables.items():
        key = S.PRIMARY_KEYS[name]
        counted = spread(df.select(key), rows[name], key).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        bad = counted.where(F.col(key).isNull() | (F.col("n") >= 2))
        parts.append(
            _violation(
                bad, name, "", key, F.col(key), F.col("n")
            ).withColumn("rule", F.when(F.col("row_key").isNull(), "null_key").otherwise("repeated_key"))
        )
    return _union(parts)


def check_unique_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose declared-unique value is also held by a row with another key.

    Values compare exactly; NULL never conflicts. A value is shared when the
    least and greatest key holding it differ, found by one grouped min/max.
    """
    parts = []
    checkpoint_root(next(iter(tables.values())).sparkSession)
    for name, column in S.UNIQUE_COLUMNS:
        if name not in tables:
            continue
        key = S.PRIMARY_KEYS[name]
        pairs = tables[name].where(F.col(column).isNotNull() & F.col(key).isNotNull()).select(key, column)
        shared = (
            pairs.groupBy(column)
            .agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
            .where(F.col("lo") != F.col("hi"))
            .select(column)
            .checkpoint()  # else a value on very many rows could not be split in the join
        )
        holders = pairs.join(shared, column, "left_semi").distinct()
        parts.append(_violation(holders, name, "repeated_value", column, F.col(key), F.col(column)))
    return _union(parts)


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key, one per (link, child key).

    All links to the same parent are checked by one anti-join: the child
    references are unioned (tagged with their table and column), so each
    parent's key set is scanned and shuffled once.
    """
    parts = []
    parents = dict.fromkeys(parent for _, _, parent, _, _ in S.FOREIGN_KEYS)
    for parent in parents:
        links = [(c, col, pk) for c, col, p, pk, _ in S.FOREIGN_KEYS if p == parent and c in tables]
        if parent not in tables or not links:
            continue
        refs = None
        for child, column, _ in links:
            ckey = S.PRIMARY_KEYS[child]
            part = tables[child].where(F.col(column).isNotNull()).select(
                F.lit(child).alias("_table"), F.lit(column).alias("_column"),
                F.col(ckey).alias("_ck"), F.col(column).alias("_ref"),
            )
            refs = part if refs is None else refs.unionByName(part)
        parent_key = links[0][2]
        keys = tables[parent].where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("_ref"))
        orphans = refs.join(keys, "_ref", "left_anti").distinct()
        parts.append(orphans.select(
            F.col("_table").alias("table_name"),
            F.lit("orphan").alias("rule"),
            F.col("_column").alias("column_name"),
            F.col("_ck").cast("long").alias("row_key"),
            F.col("_ref").cast("string").alias("value"),
        ))
    return _union(parts)


def check_enum_labels(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose status or record type is outside the declared labels (exact match; NULL passes)."""
    parts = []
    for name, column, labels in S.ENUM_COLUMNS:
        if name not in tables:
            continue
        key = S.PRIMARY_KEYS[name]
        bad = tables[name].where(F.col(column).isNotNull() & ~F.col(column).isin(*labels)).select(key, column).distinct()
        parts.append(_violation(bad, name, "unknown_label", column, F.col(key), F.col(column)))
    return _union(parts)


def check_text_lengths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Strings longer than their declared length, trailing spaces not counted.

    All limited columns of a table are tested in one pass. Only rows with a
    violation yield an array of their (column, value) pairs, which is exploded.
    """
    parts = []
    for name, limits in S.TEXT_LIMITS.items():
        if name not in tables:
            continue
        key = S.PRIMARY_KEYS[name]
        too_long = {c: F.length(F.rtrim(F.col(c))) > n for c, n in limits.items()}
        hits = F.filter(
            F.array(*[
                F.when(long, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                for c, long in too_long.items()
            ]),
            lambda x: x.isNotNull(),
        )
        found = (
            tables[name].where(reduce(or_, too_long.values())).select(key, F.explode(hits).alias("v"))
            .select(key, "v.column_name", "v.value")
            .distinct()
        )
        parts.append(_violation(found, name, "too_long", F.col("column_name"), F.col(key), F.col("value")))
    return _union(parts)


def check_prescription_patient(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Drug orders naming a different patient than the chart they were ordered on."""
    charts = (
        tables["medical_records"].where(F.col("record_id").isNotNull() & F.col("patient_id").isNotNull())
        .select("record_id", F.col("patient_id").alias("_chart_patient"))
        .distinct()
    )
    orders = tables["prescriptions"].where(
        F.col("record_id").isNotNull() & F.col("patient_id").isNotNull()
    ).select("prescription_id", "record_id", "patient_id")
    bad = (
        orders.join(charts, "record_id")
        .where(F.col("patient_id") != F.col("_chart_patient"))
        .select("prescription_id", "patient_id")
        .distinct()
    )
    return _violation(bad, "prescriptions", "patient_mismatch", "patient_id", F.col("prescription_id"),
                      F.col("patient_id"))


def integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every violation of every rule, in the shared layout."""
    return _union([
        check_primary_keys(tables),
        check_unique_values(tables),
        check_foreign_keys(tables),
        check_enum_labels(tables),
        check_text_lengths(tables),
        check_prescription_patient(tables),
    ])


QUARANTINE_RULES = ("repeated_key", "repeated_value", "orphan", "unknown_label", "too_long", "patient_mismatch")


def collapse_copies(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Collapse rows that are exact copies of each other to one row."""
    return {name: df.distinct() for name, df in tables.items()}


def quarantine_index(collapsed: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table_name, row_key) breaking any rule, with its sorted distinct rules.

    All rules are judged against the collapsed tables as given, so quarantining
    a parent does not turn its children into orphans.
    """
    return (
        integrity_report(collapsed)
        .where(F.col("rule").isin(*QUARANTINE_RULES) & F.col("row_key").isNotNull())
        .groupBy("table_name", "row_key")
        .agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    )


def label_rows(collapsed: Mapping[str, DataFrame], index: DataFrame) -> dict[str, DataFrame]:
    """Each collapsed table with ``rules`` (NULL when clean) and ``row_status``
    ('clean' or 'quarantined'), in one join per table, so clean and quarantined
    rows are produced by a single pass over the table."""
    out = {}
    for name, df in collapsed.items():
        key = S.PRIMARY_KEYS[name]
        flagged = index.where(F.col("table_name") == name).select(F.col("row_key").alias(key), "rules")
        out[name] = df.join(flagged, key, "left").select(
            *df.columns,
            "rules",
            F.when(F.col("rules").isNull(), "clean").otherwise("quarantined").alias("row_status"),
        )
    return out


def apply_defaults(df: DataFrame, table: str, now=None) -> DataFrame:
    """Give ``df`` the full declared schema of ``table``, filling absent columns.

    An absent column takes the schema default ("now" is the ``now`` argument or
    the current local time), else NULL. A present column keeps its values,
    NULLs included, so this is not ``fillna``.
    """
    target = S.schema_of(table)
    defaults = S.DEFAULTS.get(table, {})
    cols = []
    for f in target.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            d = defaults[f.name]
            value = timestamp_lit(now) if d is S.NOW else F.lit(d)
            cols.append(value.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def assign_serial_keys(df: DataFrame, order: list[Column], key: str, start: int = 1) -> DataFrame:
    """Prefix ``df`` with ``key``: consecutive 64-bit numbers from ``start`` in ``order``.

    The numbering is a distributed global rank (range partitioning plus
    per-partition offsets), so it is the same for any input partitioning and
    never routes all rows through one task.
    """
    ranked = global_rank(df, order, rank_col=key, start=start)
    return ranked.select(key, *df.columns)


def cascade_delete(tables: Mapping[str, DataFrame], patient_ids: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete patients with their charts and orders, as the declared links cascade.

    Returns (blockers, survivors). Bookings refuse the deletion of their
    patient, so ``blockers`` holds the bookings of the listed patients; when it
    is not empty nothing may be removed. ``survivors`` holds the three tables
    the cascade can change: patients without the listed ones, charts without
    theirs, and orders without those of the listed patients or of removed
    charts. The other tables are untouched by construction.
    """
    ids = patient_ids.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    blockers = tables["appointments"].join(ids, "patient_id", "left_semi")
    removed_charts = (
        tables["medical_records"].join(ids, "patient_id", "left_semi").select("record_id")
        .where(F.col("record_id").isNotNull()).distinct()
    )
    survivors = {
        "patients": tables["patients"].join(ids, "patient_id", "left_anti"),
        "medical_records": tables["medical_records"].join(ids, "patient_id", "left_anti"),
        "prescriptions": tables["prescriptions"].join(ids, "patient_id", "left_anti")
        .join(removed_charts, "record_id", "left_anti"),
    }
    return blockers, survivors
