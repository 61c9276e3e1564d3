"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<name>.parquet`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def map_documents(
    docs: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str
) -> DataFrame:
    """``mapInPandas`` in which ``run`` gets and returns each ``doc_id`` as text.

    pandas would turn whole numbers into floating-point ones beside a null, and so round long ids.
    """
    inside = docs.withColumn("doc_id", F.col("doc_id").cast("string"))
    found = inside.mapInPandas(run, schema.replace("doc_id long", "doc_id string"))
    if "doc_id" not in found.columns:
        return found
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def utf8(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a null text has none."""
    return text.encode("utf-8", "replace") if isinstance(text, str) else b""


PUNCTUATION = bytes.maketrans(b""".,;:!?"'()[]{}<>|*#$%&/\\~_-=+""", b" " * 29)


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words of a text without ASCII punctuation."""
    return utf8(text and text.lower()).translate(PUNCTUATION).split()


def blocks(sizes: Iterable[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cut consecutive items into ranges of about ``limit`` total size.

    Every item is in exactly one range; an item above the limit is alone in
    its own, so work per range is bounded by the limit or by one item.
    """
    start = total = end = 0
    for end, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, end
            start, total = end, 0
        total += max(1, size)
    if total:
        yield start, end + 1


def segment_sum(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values[start:end]``; zero for an empty segment."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[ends] - total[starts]
