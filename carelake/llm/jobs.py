"""Corpus jobs over a folder of tables: each takes (spark, root), where ``root`` holds ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import (decontamination, exact_copies, language, lexical_search, licenses, mixing, near_copies, repeated_strings,
               similar_sets, toxicity)
from .common import read_table


def repeated_string_removal(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when strings that occur twice in the corpus go."""
    return repeated_strings.removal_report(read_table(spark, root, "documents"))


def benchmark_leak_search(spark: SparkSession, root: str) -> DataFrame:
    """Documents that give away benchmark items."""
    return decontamination.benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def language_labels(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document."""
    return language.identify_languages(read_table(spark, root, "documents"))


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts and the document that stays of each."""
    return exact_copies.exact_copies(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity and offending spans of each document."""
    return toxicity.toxic_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of each document."""
    return licenses.license_labels(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix by source weights takes from each document."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_copies.near_copies(read_table(spark, root, "documents"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85 percent alike."""
    return similar_sets.similar_documents(read_table(spark, root, "documents"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical_search.search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
