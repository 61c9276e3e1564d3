"""Erasing patients from messages, patient history and stay facts.

An id counts wherever it stands in a message, in any letter case, also in a
payload that is cut short or holds it in an unexpected field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stay_analytics.operators.cleaning import payload_text

#: A patient id in its usual form, in lower case.
UUID_FORM = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def _pieces(text: Column, length: int) -> Column:
    """Every piece of ``length`` characters."""
    starts = F.sequence(F.lit(1), F.length(text) - length + 1)
    return F.when(F.length(text) >= length, F.transform(starts, lambda i: F.substring(text, i, F.lit(length))))


def messages_naming(messages: DataFrame, ids: DataFrame) -> DataFrame:
    """``event_seq`` of the messages whose payload contains one of ``ids`` (``patient_id``, in lower case).

    Ids of the usual form are found by it.  For each other length of id every piece
    of that length is looked up, which is slower and just as exact.
    """
    usual = F.col("patient_id").rlike(f"^{UUID_FORM}$")
    lengths = [r[0] for r in ids.where(~usual).select(F.length("patient_id")).distinct().collect()]
    text = F.col("_text")
    # Looking ahead finds ids that overlap, too.
    found = [F.regexp_extract_all(text, F.lit(f"(?=({UUID_FORM}))"), F.lit(1))]
    found += [F.coalesce(_pieces(text, n), F.array().cast("array<string>")) for n in lengths if n]
    texts = messages.select("event_seq", F.lower(payload_text()).alias("_text"))
    named = texts.select("event_seq", F.explode(F.array_distinct(F.concat(*found))).alias("patient_id"))
    return named.join(ids, "patient_id", "left_semi").select("event_seq").distinct()


def without_patients(messages: DataFrame, versions: DataFrame, facts: DataFrame, ids: DataFrame) -> tuple[DataFrame, ...]:
    """The three tables without the rows of the patients in ``ids`` (``patient_id``); all other rows stay as they are.

    A stay fact goes when it belongs to an erased version.  NULL and empty ids name nobody.
    """
    listed = ids.select(F.lower("patient_id").alias("patient_id")).where("patient_id != ''").distinct()
    erased = versions.join(listed, F.lower(versions["patient_id"]) == listed["patient_id"], "left_semi")
    keys = erased.select(F.col("surrogate_key").alias("patient_sk")).distinct()
    return (
        messages.join(messages_naming(messages, listed), "event_seq", "left_anti").select(*messages.columns),
        versions.join(listed, F.lower(versions["patient_id"]) == listed["patient_id"], "left_anti"),
        facts.join(keys, "patient_sk", "left_anti").select(*facts.columns),
    )
