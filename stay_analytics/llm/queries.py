"""The operators applied to whole tables: functions of ``(spark, folder)``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.llm import (
    decontamination,
    jaccard_join,
    language_id,
    mixing,
    packing,
    perspectives,
    pseudonyms,
    repetition,
    secret_scan,
    source_divergence,
    suffix_dedup,
    toxicity,
)
from stay_analytics.llm.folds import fold, in_fold
from stay_analytics.llm.text import read_text_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and quality verdict of every document."""
    return repetition.repetition_quality(read_text_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; one fold of five is held out of training."""
    docs = read_text_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_text_table(spark, folder, "labels")
    model = toxicity.fit_tables(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    return toxicity.score(docs, model).select(
        "doc_id",
        in_fold(F.col("doc_id"), 0, 5).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def language_by_partial_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one fold of four is held out of training."""
    docs = read_text_table(spark, folder, "documents")
    model = language_id.fit(docs.where(fold(F.col("doc_id"), 4) != 2))
    found = language_id.identify(docs, model)
    return found.select("doc_id", in_fold(F.col("doc_id"), 2, 4).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.benchmark_leaks(
        read_text_table(spark, folder, "documents"), read_text_table(spark, folder, "benchmark")
    )


def quality_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The label table as domains: ``toxic``, ``poor`` or ``good``."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return read_text_table(spark, folder, "labels").select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that 90 % of the tokens are good, 8 % poor and 2 % toxic."""
    docs = read_text_table(spark, folder, "documents")
    return mixing.mixing_rates(docs, quality_domains(spark, folder), {"good": 0.9, "poor": 0.08, "toxic": 0.02})


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as each of its speakers would have it as the assistant."""
    return perspectives.rotate_perspectives(read_text_table(spark, folder, "conversations"))


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed token rows; the vocabulary is found through ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return packing.pack_documents(read_text_table(spark, folder, "documents"), ranks)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal values replaced.

    The key comes from ``PSEUDONYM_KEY``.  Without one, each run draws its own, so
    that nobody can work back from its pseudonyms or link them to another run's.
    """
    key = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)
    return pseudonyms.pseudonymise(read_text_table(spark, folder, "documents"), key.encode())


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near duplicates of every document."""
    return jaccard_join.near_duplicate_components(read_text_table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 100 bytes that occur earlier."""
    cleaned = suffix_dedup.remove_repeated_passages(read_text_table(spark, folder, "documents"))
    return cleaned.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in the words of their documents."""
    return source_divergence.source_divergence(read_text_table(spark, folder, "documents"))


def secrets_by_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Places and numbers of the credentials in every document, and how many are live or examples."""
    scanned = secret_scan.scan_secrets(read_text_table(spark, folder, "documents"))
    patterns = [kind for kind in secret_scan.KINDS if kind != "token"]

    def number(field: str, value: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s[field] == value)).cast("long")

    def places(secrets: Column) -> Column:
        named = F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.concat_ws(",", named)

    return scanned.select(
        "doc_id",
        *(number("kind", kind).alias(f"n_{kind}") for kind in patterns),
        F.sha2(places(F.filter("secrets", lambda s: s["kind"].isin(patterns))), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
        number("verdict", "live").alias("n_live"),
        number("verdict", "example").alias("n_examples"),
    )
