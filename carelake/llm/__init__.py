"""Preparation of text corpora for language-model training: cleaning, deduplication, scoring and mixing."""
