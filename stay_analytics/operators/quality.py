"""Data-quality reports over raw messages, silver rows and the gold star."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stay_analytics import schemas
from stay_analytics.functions.columns import (
    as_timestamp,
    exact_hours_between,
    record_hash,
    trimmed,
    utc_date,
)
from stay_analytics.operators.cleaning import (
    AGE_LIMIT,
    distinct_messages,
    parse_fields,
    payload_text,
    reason_of,
    repair,
    unreadable_reason,
)
from stay_analytics.sources.storage import ensure_checkpoint_dir

# A message is late when it arrives more than this many hours after the
# admission it reports.
LATE_HOURS = 72

# Offsets are scanned in blocks of this many, so no window holds more rows.
OFFSET_BLOCK = 1 << 20


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload cannot be read as one JSON object, with why.

    A listing for review only: the messages stay in bronze.
    """
    return messages.select(
        "event_seq",
        "partition_no",
        "partition_offset",
        "arrival_ts",
        unreadable_reason("payload").alias("reason"),
        F.octet_length("payload").cast(T.IntegerType()).alias("payload_bytes"),
        payload_text("payload").alias("payload_text"),
    ).where(F.col("reason").isNotNull())


def message_outcomes(messages: DataFrame, as_of: _dt.datetime | Column) -> DataFrame:
    """Whether each message's stay reaches the KPI views, or the first thing that keeps it out.

    ``unreadable``: no JSON object; ``no_patient``: no patient id; ``superseded``:
    the patient's latest admission is another message, ``replaced_by``;
    ``no_department``: missing from the views by department; else ``reported``.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    parsed = parse_fields(messages, payload_text(), extra={"_readable": F.col("_obj")})
    placed = F.col("department").isNotNull() & F.col("hospital_id").isNotNull()
    fields = ["event_seq", "patient_id", "admission_time", "_readable", placed.alias("_placed")]
    traced = distinct_messages(repair(parsed, as_of).select(*fields)).checkpoint()
    # Written first, so that adaptive execution may split a frequent patient id in the join.
    kept = traced.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.max(F.struct("admission_time", "event_seq")).getField("event_seq").alias("_kept")
    ).checkpoint()
    superseded = F.col("_kept") != F.col("event_seq")
    outcome = (
        F.when(~F.col("_readable"), "unreadable")
        .when(F.col("patient_id").isNull(), "no_patient")
        .when(superseded, "superseded")
        .when(~F.col("_placed"), "no_department")
        .otherwise("reported")
    )
    return traced.join(kept, "patient_id", "left").select(
        "event_seq", "patient_id", outcome.alias("outcome"), F.when(superseded, F.col("_kept")).alias("replaced_by")
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Sequence numbers landed more than once, and whether the copies agree."""
    # Payloads are compared by digest, so the shuffle does not carry them.
    whole = F.struct(*[F.sha2(c, 256).alias(c) if c == "payload" else F.col(c) for c in messages.columns])
    return (
        messages.groupBy("event_seq")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(whole).alias("_variants"),
        )
        .where(F.col("copies") > 1)
        .select("event_seq", "copies", (F.col("_variants") == 1).alias("identical"))
    )


def resent_payloads(messages: DataFrame) -> DataFrame:
    """Payloads sent again under new sequence numbers, with their arrival spread."""
    rows = messages.where(F.col("payload").isNotNull()).select(
        F.sha2("payload", 256).alias("_digest"), "event_seq", "arrival_ts"
    )
    return (
        rows.groupBy("_digest")
        .agg(
            F.min("event_seq").alias("first_event_seq"),
            F.max("event_seq").alias("last_event_seq"),
            F.count_distinct("event_seq").alias("deliveries"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        .where(F.col("deliveries") >= 2)
        .select(
            "first_event_seq", "last_event_seq", "deliveries", "first_arrival", "last_arrival"
        )
    )


def offset_gaps(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Runs of offsets missing inside each source partition.

    A partition may hold a large share of all messages, so offsets are not
    ranked in one window per partition.  They are cut into blocks of
    ``block`` offsets: gaps inside a block come from a window over that block
    alone, and gaps between blocks from a window over one summary row per
    block.
    """
    offs = messages.select("partition_no", "partition_offset").distinct().withColumn(
        "_block", F.floor(F.col("partition_offset") / F.lit(block))
    )
    inner = Window.partitionBy("partition_no", "_block").orderBy("partition_offset")
    within = offs.withColumn(
        "_next", F.lead("partition_offset").over(inner)
    ).where(F.col("_next") > F.col("partition_offset") + 1).select(
        "partition_no",
        (F.col("partition_offset") + 1).alias("first_missing"),
        (F.col("_next") - 1).alias("last_missing"),
    )
    blocks = offs.groupBy("partition_no", "_block").agg(
        F.min("partition_offset").alias("_lo"), F.max("partition_offset").alias("_hi")
    )
    outer = Window.partitionBy("partition_no").orderBy("_block")
    across = blocks.withColumn("_next_lo", F.lead("_lo").over(outer)).where(
        F.col("_next_lo") > F.col("_hi") + 1
    ).select(
        "partition_no",
        (F.col("_hi") + 1).alias("first_missing"),
        (F.col("_next_lo") - 1).alias("last_missing"),
    )
    return within.unionByName(across).withColumn(
        "missing_count", F.col("last_missing") - F.col("first_missing") + 1
    )


def late_messages(messages: DataFrame, hours: float = LATE_HOURS) -> DataFrame:
    """Messages reporting an admission more than ``hours`` before arrival."""
    parsed = parse_fields(messages, payload_text("payload"), ("event_seq", "arrival_ts"))
    lag = exact_hours_between("admission_time", "arrival_ts")
    return parsed.where(
        F.col("admission_time").isNotNull()
        & (F.unix_micros("arrival_ts") - F.unix_micros("admission_time") > F.lit(int(hours * 3_600_000_000)))
    ).select("event_seq", "patient_id", "admission_time", "arrival_ts", lag.alias("lag_hours"))


def quality_flags(messages: DataFrame, as_of: _dt.datetime | Column) -> DataFrame:
    """Per message: arrival date and one 0/1 column per defect found.

    The flags are plain projections, so batch and streaming counts share them.
    """
    at = as_timestamp(as_of)
    parsed = parse_fields(
        messages.withColumn("arrival_date", utc_date("arrival_ts")),
        payload_text("payload"),
        ("event_seq", "arrival_date"),
        extra={"_reason": reason_of(F.col("_text"), F.col("_obj"))},
    )
    nulls = sum(
        (F.col(n).isNull().cast(T.LongType()) for n in schemas.EVENT_FIELDS), F.lit(0).cast(T.LongType())
    )
    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False)).cast(T.LongType())

    return parsed.select(
        "event_seq",
        "arrival_date",
        flag(F.col("_reason").isNotNull()).alias("unreadable"),
        flag(F.col("age") > F.lit(AGE_LIMIT)).alias("age_repaired"),
        flag(F.col("admission_time").isNull()).alias("admission_missing"),
        flag(F.col("admission_time") > at).alias("admission_future"),
        flag(F.col("discharge_time").isNull()).alias("discharge_missing"),
        nulls.alias("field_nulls"),
    )


QUALITY_COUNTS = [
    "unreadable",
    "age_repaired",
    "admission_missing",
    "admission_future",
    "discharge_missing",
    "field_nulls",
]


def data_quality_daily(messages: DataFrame, as_of: _dt.datetime | Column) -> DataFrame:
    """Per arrival day: messages, defects found and repaired, and repeats."""
    flags = quality_flags(messages, as_of)
    return flags.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.sum(c).alias(c) for c in QUALITY_COUNTS],
        (F.count(F.lit(1)) - F.count_distinct("event_seq")).alias("repeated"),
    )


def folded_department(department: Column | str) -> Column:
    """A department name without surrounding white space, lower-cased."""
    c = F.col(department) if isinstance(department, str) else department
    return F.lower(trimmed(c))


def department_spelling_variants(silver: DataFrame) -> DataFrame:
    """Departments written in several ways that differ only in case or spacing."""
    counts = (
        silver.where(F.col("department").isNotNull())
        .groupBy(folded_department("department").alias("folded"), F.col("department").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    w = Window.partitionBy("folded")
    return counts.withColumn("_spellings", F.count(F.lit(1)).over(w)).where(
        F.col("_spellings") >= 2
    ).select("folded", "spelling", "messages")


def patient_attribute_conflicts(stays: DataFrame) -> DataFrame:
    """Patients whose messages disagree on gender, or on age by more than 1."""
    return (
        stays.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("gender").alias("genders"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
        )
        .where((F.col("genders") >= 2) | (F.col("max_age") - F.col("min_age") > 1))
    )


def unknown_department_pairs(silver: DataFrame, departments: DataFrame) -> DataFrame:
    """Department and hospital pairs in the messages that the dimension lacks.

    A row is unknown when no dimension row has an equal department and an
    equal hospital; a NULL in either never matches.  One row per distinct
    unknown pair (NULL a value of its own) with its rows and distinct
    patients.
    """
    known = departments.select(
        F.col("department").alias("_d"), F.col("hospital_id").alias("_h")
    ).distinct()
    unknown = silver.join(
        known,
        (silver["department"] == known["_d"]) & (silver["hospital_id"] == known["_h"]),
        "left_anti",
    )
    return unknown.groupBy("department", "hospital_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("patient_id").alias("patients"),
    )


def department_dim_changes(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Pairs only in the rebuilt dimension (added) or only in the stored one (removed)."""
    a = rebuilt.select("department", "hospital_id").distinct()
    b = stored.select("department", "hospital_id").distinct()

    def only(left: DataFrame, right: DataFrame, label: str) -> DataFrame:
        r = right.select(F.col("department").alias("_d"), F.col("hospital_id").alias("_h"))
        return left.join(
            r,
            left["department"].eqNullSafe(r["_d"]) & left["hospital_id"].eqNullSafe(r["_h"]),
            "left_anti",
        ).withColumn("change", F.lit(label))

    return only(a, b, "added").unionByName(only(b, a, "removed"))


def patient_record_hashes(latest: DataFrame) -> DataFrame:
    """Each patient's tracked attributes with their fingerprint."""
    return latest.select(
        "patient_id", "gender", "age", record_hash("gender", "age").alias("record_hash")
    )


INTEGRITY_CHECKS = [
    "duplicate_patient_key",
    "duplicate_department_key",
    "duplicate_fact_id",
    "several_current",
    "overlapping_versions",
    "fact_patient_unmatched",
    "fact_department_unmatched",
]


def gold_integrity(
    patients: DataFrame, departments: DataFrame, facts: DataFrame
) -> DataFrame:
    """One row per integrity check of the star, with its number of violations."""

    def dup_rows(df: DataFrame, key: str, name: str) -> DataFrame:
        rep = df.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("_n")
        ).where(F.col("_n") > 1)
        return rep.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast(T.LongType()).alias("violations")).select(
            F.lit(name).alias("check_name"), "violations"
        )

    current = patients.where(F.col("is_current"))
    several = current.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 1
    ).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast(T.LongType()).alias("violations")).select(
        F.lit("several_current").alias("check_name"), "violations"
    )

    overlapping = _overlapping_versions(patients).select(
        F.lit("overlapping_versions").alias("check_name"), "violations"
    )

    pkeys = patients.select(F.col("surrogate_key").alias("_k")).distinct()
    dkeys = departments.select(F.col("surrogate_key").alias("_k")).distinct()

    def unmatched(col: str, keys: DataFrame, name: str) -> DataFrame:
        missing = facts.join(keys, facts[col] == keys["_k"], "left_anti")
        return missing.agg(F.count(F.lit(1)).cast(T.LongType()).alias("violations")).select(
            F.lit(name).alias("check_name"), "violations"
        )

    parts = [
        dup_rows(patients, "surrogate_key", "duplicate_patient_key"),
        dup_rows(departments, "surrogate_key", "duplicate_department_key"),
        dup_rows(facts, "fact_record_id", "duplicate_fact_id"),
        several,
        overlapping,
        unmatched("patient_sk", pkeys, "fact_patient_unmatched"),
        unmatched("department_sk", dkeys, "fact_department_unmatched"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# End of an open validity interval, in epoch microseconds (9999-12-31).
_OPEN_END_MICROS = 253402300799999999


def _overlapping_versions(patients: DataFrame) -> DataFrame:
    """Count versions whose validity overlaps another version of the patient.

    Empty intervals share no instant and are skipped.  Ordered by start, a
    version overlaps an earlier one when it starts before the latest end seen
    so far, and a later one when the next start lies before its own end.
    Both are single passes over one patient's versions.
    """
    v = patients.select(
        "patient_id",
        "surrogate_key",
        F.unix_micros("effective_from").alias("_from"),
        F.coalesce(F.unix_micros("effective_to"), F.lit(_OPEN_END_MICROS)).alias("_to"),
    ).where(F.col("_from") < F.col("_to"))
    w = Window.partitionBy("patient_id").orderBy("_from", "_to", "surrogate_key")
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    flagged = v.withColumns(
        {
            "_prev_end": F.max("_to").over(prior),
            "_next_start": F.lead("_from").over(w),
        }
    ).where(
        (F.col("_prev_end") > F.col("_from")) | (F.col("_next_start") < F.col("_to"))
    )
    return flagged.agg(F.count(F.lit(1)).cast(T.LongType()).alias("violations"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and number of rows."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
