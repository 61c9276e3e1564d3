"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Texts of about ``per_class`` documents of each label, picked by a hash of the id.

    The ids are drawn before any text is read, so the broadcast side of the join
    has at most about ``per_class`` rows for each label.  A document with several
    labels gets the greatest; ``weight`` is the number of documents that a row
    stands for.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).alias(label))
    totals = known.groupBy(label).agg((F.count("*") / per_class).alias("per_row"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    drawn = known.join(F.broadcast(totals), label).where(draw * F.col("per_row") < 1)
    weighted = drawn.select("doc_id", label, F.greatest("per_row", F.lit(1.0)).alias("weight"))
    return docs.select("doc_id", "text").join(F.broadcast(weighted), "doc_id").select("doc_id", "text", label, "weight")


def fit_in_task(sample: DataFrame, fit: Callable[[pd.DataFrame], Any]) -> Any:
    """What ``fit`` makes of a bounded sample, trained in one task; only the model comes to the driver."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [batch for batch in batches if len(batch)]
        whole = pd.concat(rows, ignore_index=True) if rows else pd.DataFrame(columns=sample_columns)
        yield pd.DataFrame({"model": [pickle.dumps(fit(whole))]})

    sample_columns = sample.columns
    found = sample.repartition(1).mapInPandas(run, "model binary").first()
    return pickle.loads(found[0]) if found else fit(pd.DataFrame(columns=sample_columns))
