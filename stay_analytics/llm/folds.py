"""Repeatable folds of documents, so that learning and measuring never share a row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document from 0 to ``folds - 1``; null for a null id."""
    return F.crc32(doc_id.cast("string")) % folds


def in_fold(doc_id: Column, number: int, folds: int) -> Column:
    """True for the documents of one fold; a null id is in none."""
    return F.coalesce(fold(doc_id, folds) == number, F.lit(False))
