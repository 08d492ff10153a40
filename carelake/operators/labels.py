"""One spelling per label."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalized_label
from ..schema import APPOINTMENT_STATUSES, PRIMARY_KEYS, RECORD_TYPES

LABEL_COLUMNS = (
    ("patients", "gender"), ("providers", "specialty"), ("appointments", "status"), ("medical_records", "type_of_record"),
    ("medical_records", "diagnosis_code"), ("prescriptions", "medication_name"),
)
DECLARED = {"status": APPOINTMENT_STATUSES, "type_of_record": RECORD_TYPES}
SYNONYMS = {"status": {"cancelled": "canceled"}, "gender": {"F": "Female", "M": "Male"}}


def _replaced(key: Column, pairs: Mapping[str, str], otherwise: Column) -> Column:
    """``otherwise``, unless ``key`` is the loosely compared form of a word that has a replacement."""
    for word, new in pairs.items():
        otherwise = F.when(key == normalized_label(F.lit(word)), F.lit(new)).otherwise(otherwise)
    return otherwise


def label_changes(table: DataFrame, name: str, column: str, synonyms: Mapping[str, str]) -> DataFrame:
    """Values of a column that get another spelling: table_name, column_name, old_value, new_value and rows.

    Declared labels keep their declared spelling. Any other label takes its most
    frequent one, counted over distinct keys.
    """
    values = table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("old_value")).agg(
        F.count_distinct(PRIMARY_KEYS[name]).alias("rows"))
    spelled = values.withColumn("spelling", _replaced(normalized_label("old_value"), synonyms, F.trim("old_value"))).withColumn(
        "label", normalized_label("spelling"))
    best = spelled.groupBy("label", "spelling").agg(F.sum("rows").alias("held")).groupBy("label").agg(
        F.min(F.struct(-F.col("held"), "spelling"))["spelling"].alias("usual"))
    new = _replaced(F.col("label"), {x: x for x in DECLARED.get(column, ())}, F.col("usual"))
    return spelled.join(best, "label").withColumn("new_value", new).where("old_value != new_value").select(
        F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "old_value", "new_value", "rows")


def standardized_tables(tables: Mapping[str, DataFrame], changes: DataFrame) -> dict[str, DataFrame]:
    """The tables with every changed value replaced; all rows stay.

    ``changes`` is a stored result of ``label_changes``: one short row for each
    misspelling, so it joins as a broadcast while it is small.
    """
    out = dict(tables)
    for name, column in LABEL_COLUMNS:
        new = changes.where((F.col("table_name") == name) & (F.col("column_name") == column)).select(
            F.col("old_value").alias("_old"), F.col("new_value").alias("_new"))
        out[name] = out[name].join(new, F.col(column) == F.col("_old"), "left").withColumn(
            column, F.coalesce("_new", column)).select(*tables[name].columns)
    return out


def all_label_changes(tables: Mapping[str, DataFrame], synonyms: Mapping[str, Mapping[str, str]] = SYNONYMS) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        label_changes(tables[name], name, column, synonyms.get(column, {})) for name, column in LABEL_COLUMNS])
