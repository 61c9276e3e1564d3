"""From raw documents to packed token rows.

Each stage takes all documents that the one before it kept, as a written table,
and returns what it keeps with the columns unchanged; the last stage returns the
packed rows.  ``run`` applies them in order::

    corpus_pipeline.run(spark, "s3://bucket/corpus")   # documents, labels and benchmark lie there

Texts without a word or with a null id pass the filters, as nothing speaks
against them; repeated rows are treated alike.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.llm import decontamination, jaccard_join, mixing, packing, toxicity
from stay_analytics.llm.queries import VOCABULARY
from stay_analytics.llm.text import read_text_table
from stay_analytics.sources.storage import new_run_dir

#: Wanted shares of tokens from documents of good and of poor quality.
QUALITY_WEIGHTS = {"good": 0.88, "poor": 0.12}


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the label table, does not reject."""
    labelled = read_text_table(spark, sf_dir, "documents")
    model = toxicity.fit_tables(labelled, read_text_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, column="_toxic").where("_toxic < 0.5").drop("_toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.one_of_each_component(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    leaks = decontamination.benchmark_leaks(docs, read_text_table(spark, sf_dir, "benchmark"))
    return decontamination.without_leaks(docs, leaks)


def mix_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of the scarcer quality repeated until the token shares are met."""
    domain = F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    labels = read_text_table(spark, sf_dir, "labels").select("doc_id", domain.alias("domain"))
    return mixing.mix(docs, labels, QUALITY_WEIGHTS)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token rows; the vocabulary is found through ``TOKENIZER_DIR``."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("quality mix", mix_by_quality),
    ("token packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = read_text_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
