"""Silver to gold: latest admissions, patient history, departments and facts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stay_analytics import schemas
from stay_analytics.functions.columns import (
    as_timestamp,
    hours_between,
    is_active,
    surrogate_key,
    unix_micros_text,
    utc_date,
)

# Labels of detect_changes.
NEW, CHANGED, SAME = "new", "changed", "same"


def latest_per_key(
    df: DataFrame,
    keys: list[str] | tuple[str, ...] = ("patient_id",),
    order_by: tuple[str, ...] = ("admission_time", "event_seq"),
) -> DataFrame:
    """Keep each key's row with the greatest ``order_by`` values.

    Keys compare exactly and NULL keys form one group.  The row is picked as
    the maximum of a struct led by the ordering columns: an aggregation that
    Spark pre-aggregates in each map task, so even a key holding a third of
    all rows reaches the shuffle as one row per task.  Exact copies of a row
    are one candidate.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in list(order_by) + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *[F.col(k) for k in keys],
        *[F.col("_best").getField(c).alias(c) for c in list(order_by) + rest],
    ).select(*df.columns)


def latest_admissions(silver: DataFrame) -> DataFrame:
    """Each patient's latest admission; ties go to the highest ``event_seq``."""
    return latest_per_key(silver, ("patient_id",), ("admission_time", "event_seq"))


def patient_version_key(patient_id: Column | str, effective_from: Column | str) -> Column:
    """Repeatable key of a patient version: h60 of id and start (epoch micros)."""
    return surrogate_key(patient_id, unix_micros_text(effective_from))


def department_key(department: Column | str, hospital_id: Column | str) -> Column:
    """Repeatable key of a department of one hospital."""
    return surrogate_key(department, hospital_id)


def fact_key(patient_id: Column | str, event_seq: Column | str, patient_sk: Column | str) -> Column:
    """Repeatable key of a stay fact: its message, patient and patient version."""
    return surrogate_key(patient_id, event_seq, patient_sk)


def separate_keys(rows: DataFrame, key: str, natural: list[Column]) -> DataFrame:
    """Give rows that share ``key`` by chance keys of their own, the same on each run.

    Of the rows with one key, those with the least ``natural`` key keep it; the others
    take a hash of the shared key and their natural one.  Only the shared keys are joined to
    the rows, and those are few.
    """
    parts = F.struct(*natural)
    shared = rows.groupBy(key).agg(F.min(parts).alias("_least"), F.max(parts).alias("_greatest"))
    shared = shared.where(~F.col("_least").eqNullSafe(F.col("_greatest"))).drop("_greatest")
    moved = F.col("_least").isNotNull() & ~parts.eqNullSafe(F.col("_least"))
    own = F.when(moved, surrogate_key(key, *natural)).otherwise(F.col(key))
    return rows.join(shared, key, "left").withColumn(key, own).select(*rows.columns)


def _new_versions(incoming: DataFrame, as_of: Column) -> DataFrame:
    return incoming.select(
        "patient_id",
        "gender",
        "age",
        as_of.alias("effective_from"),
        patient_version_key(F.col("patient_id"), as_of).alias("surrogate_key"),
        F.lit(None).cast(T.TimestampType()).alias("effective_to"),
        F.lit(True).alias("is_current"),
    )


def scd2_init(latest: DataFrame, as_of: _dt.datetime | Column) -> DataFrame:
    """First load of the patient dimension: one current version per patient."""
    return _new_versions(latest.select("patient_id", "gender", "age"), as_of_col(as_of))


def as_of_col(as_of: _dt.datetime | Column | str) -> Column:
    return as_timestamp(as_of)


def current_versions(dim: DataFrame) -> DataFrame:
    """The versions in force."""
    return dim.where(F.col("is_current"))


def detect_changes(incoming: DataFrame, dim: DataFrame) -> DataFrame:
    """Label each incoming row ``new``, ``changed`` or ``same``.

    An incoming row matches the current versions with the same patient id,
    NULL-safely.  ``same`` when one of them has equal gender and age (NULL
    equal to NULL, and different from the text NA), ``changed`` when some
    match but none is equal, ``new`` when none match.  Keeps every incoming
    column and adds ``change``.
    """
    current = current_versions(dim)
    ids = current.select(F.col("patient_id").alias("_cid")).distinct().withColumn(
        "_known", F.lit(True)
    )
    attrs = current.select(
        F.col("patient_id").alias("_aid"),
        F.col("gender").alias("_agender"),
        F.col("age").alias("_aage"),
    ).distinct().withColumn("_equal", F.lit(True))
    joined = incoming.join(
        ids, incoming["patient_id"].eqNullSafe(ids["_cid"]), "left"
    ).join(
        attrs,
        incoming["patient_id"].eqNullSafe(attrs["_aid"])
        & incoming["gender"].eqNullSafe(attrs["_agender"])
        & incoming["age"].eqNullSafe(attrs["_aage"]),
        "left",
    )
    change = (
        F.when(F.col("_equal"), F.lit(SAME))
        .when(F.col("_known"), F.lit(CHANGED))
        .otherwise(F.lit(NEW))
    )
    return joined.select(*[incoming[c] for c in incoming.columns], change.alias("change"))


class HistoryError(ValueError):
    """A history update would break the dimension's validity intervals."""


def scd2_apply(
    dim: DataFrame,
    incoming: DataFrame,
    as_of: _dt.datetime | Column,
    check_order: bool = True,
) -> DataFrame:
    """Merge incoming patients into the history dimension at ``as_of``.

    Current versions of changed patients close at ``as_of``; new and changed
    patients get a fresh current version starting at ``as_of``.  All other
    rows, history included, are kept unchanged, as are patients absent from
    ``incoming``.  Applying the same input again at the same ``as_of``
    changes nothing.  With ``check_order`` a change whose ``as_of`` is not
    later than the version it closes raises :class:`HistoryError`.
    """
    at = as_of_col(as_of)
    labelled = detect_changes(incoming.select("patient_id", "gender", "age"), dim)
    changed = (
        labelled.where(F.col("change") == CHANGED)
        .select(F.col("patient_id").alias("_chg"))
        .distinct()
        .withColumn("_changed", F.lit(True))
    )
    marked = dim.join(
        changed, dim["patient_id"].eqNullSafe(changed["_chg"]), "left"
    ).withColumn(
        "_close", F.coalesce(F.col("is_current") & F.col("_changed"), F.lit(False))
    )
    if check_order:
        bad = marked.where(F.col("_close") & (F.col("effective_from") >= at)).limit(1).count()
        if bad:
            raise HistoryError(
                "as_of is not later than the start of a version it would close"
            )
    kept = marked.select(
        "patient_id",
        "gender",
        "age",
        "effective_from",
        "surrogate_key",
        F.when(F.col("_close"), at).otherwise(F.col("effective_to")).alias("effective_to"),
        F.when(F.col("_close"), F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    fresh = _new_versions(
        labelled.where(F.col("change").isin(NEW, CHANGED)).select("patient_id", "gender", "age"),
        at,
    )
    return kept.unionByName(fresh)


def build_department_dim(latest: DataFrame) -> DataFrame:
    """Distinct (department, hospital) pairs of the latest rows, with keys.

    NULL is a value of its own in either column; the key is repeatable.
    """
    pairs = latest.select("department", "hospital_id").distinct()
    return pairs.select(
        department_key(F.col("department"), F.col("hospital_id")).alias("surrogate_key"),
        "department",
        "hospital_id",
    )


def stay_measures(as_of: Column) -> dict[str, Column]:
    """Derived stay columns: admission date, length of stay and active flag."""
    return {
        "admission_date": utc_date("admission_time"),
        "length_of_stay_hours": hours_between("admission_time", "discharge_time"),
        "is_currently_admitted": is_active("discharge_time", as_of),
        "record_ingestion_timestamp": as_of,
    }


def build_stay_facts(
    stays: DataFrame,
    patients: DataFrame,
    departments: DataFrame,
    as_of: _dt.datetime | Column,
) -> DataFrame:
    """One stay fact per stay and matching current patient version.

    ``patient_sk`` is the key of a current version with the same patient id
    (a NULL id never matches) and NULL when none matches; a stay matching
    several current versions gives one row each.  ``department_sk`` is the
    key of the equal (department, hospital) pair, NULL when either is NULL or
    none matches.  Returns the traced fact columns: the fact columns plus the
    source ``patient_id`` and ``event_seq``.
    """
    at = as_of_col(as_of)
    current = current_versions(patients).where(F.col("patient_id").isNotNull()).select(
        F.col("patient_id").alias("_pid"), F.col("surrogate_key").alias("patient_sk")
    )
    depts = departments.select(
        F.col("surrogate_key").alias("department_sk"),
        F.col("department").alias("_dept"),
        F.col("hospital_id").alias("_hosp"),
    )
    s = stays.select(
        "event_seq",
        "patient_id",
        "department",
        "hospital_id",
        "admission_time",
        "discharge_time",
        "bed_id",
    )
    joined = s.join(current, s["patient_id"] == current["_pid"], "left").join(
        depts,
        (s["department"] == depts["_dept"]) & (s["hospital_id"] == depts["_hosp"]),
        "left",
    )
    return joined.withColumns(stay_measures(at)).select(
        fact_key(F.col("patient_id"), F.col("event_seq"), F.col("patient_sk")).alias(
            "fact_record_id"
        ),
        *schemas.TRACED_FACT_COLUMNS[1:],
    )


def fact_table(traced: DataFrame) -> DataFrame:
    """The ten stored fact columns of traced facts."""
    return traced.select(*schemas.FACT_COLUMNS)


def scd2_daily_history(
    dim: DataFrame,
    silver: DataFrame,
    first_day: _dt.date,
    last_day: _dt.date,
) -> DataFrame:
    """Patient history after merging each UTC day's latest admissions in order.

    Equal to applying :func:`scd2_apply` once per day D from ``first_day`` to
    ``last_day`` with the latest row per patient admitted before the end of D
    and ``as_of`` = end of D, but computed in one pass:

    * rows are assigned to their admission day (earlier days count as
      ``first_day``; later days are ignored) and reduced to the latest row
      per patient and day, a pre-aggregated shuffle;
    * a running maximum over a patient's active days gives the latest row
      as of each day; a patient's days are few, whatever the row count;
    * a patient changes on its first day whose attributes match none of its
      current versions in ``dim`` (every first day for a new patient), and
      after that on each day whose attributes differ from the previous
      active day's.

    Each change adds a version starting at the end of its day; it ends where
    the patient's next change starts.  Current versions in ``dim`` of a
    patient that changes close at the end of its first change day.
    """
    first = _dt.datetime.combine(first_day, _dt.time(), _dt.timezone.utc)
    days = (last_day - first_day).days
    day_micros = 86_400_000_000
    first_us = int(first.timestamp()) * 1_000_000
    day_no = F.greatest(
        F.floor((F.unix_micros("admission_time") - F.lit(first_us)) / F.lit(day_micros)),
        F.lit(0),
    )
    rows = silver.select(
        "patient_id",
        day_no.alias("_day"),
        F.struct("admission_time", "event_seq", "gender", "age").alias("_row"),
    ).where(F.col("_day") <= F.lit(days))
    daily = rows.groupBy("patient_id", "_day").agg(F.max("_row").alias("_row"))
    by_day = Window.partitionBy("patient_id").orderBy("_day")
    running = daily.withColumn(
        "_latest",
        F.max("_row").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    ).select(
        "patient_id",
        "_day",
        F.col("_latest.gender").alias("gender"),
        F.col("_latest.age").alias("age"),
    )
    current = current_versions(dim)
    known = current.select(F.col("patient_id").alias("_kid")).distinct().withColumn(
        "_known", F.lit(True)
    )
    attrs = current.select(
        F.col("patient_id").alias("_aid"),
        F.col("gender").alias("_ag"),
        F.col("age").alias("_aa"),
    ).distinct().withColumn("_in_dim", F.lit(True))
    labelled = running.join(
        known, running["patient_id"].eqNullSafe(known["_kid"]), "left"
    ).join(
        attrs,
        running["patient_id"].eqNullSafe(attrs["_aid"])
        & running["gender"].eqNullSafe(attrs["_ag"])
        & running["age"].eqNullSafe(attrs["_aa"]),
        "left",
    ).select(
        "patient_id",
        "_day",
        "gender",
        "age",
        F.coalesce(F.col("_known"), F.lit(False)).alias("_known"),
        F.coalesce(F.col("_in_dim"), F.lit(False)).alias("_in_dim"),
    )
    first_change = labelled.where(~F.col("_in_dim")).groupBy(
        F.col("patient_id").alias("_fid")
    ).agg(F.min("_day").alias("_first"))
    prev = Window.partitionBy("patient_id").orderBy("_day")
    steps = labelled.join(
        first_change, labelled["patient_id"].eqNullSafe(first_change["_fid"]), "inner"
    ).select("patient_id", "_day", "gender", "age", "_first").withColumns(
        {
            "_pg": F.lag("gender").over(prev),
            "_pa": F.lag("age").over(prev),
        }
    )
    changes = steps.where(
        (F.col("_day") == F.col("_first"))
        | (
            (F.col("_day") > F.col("_first"))
            & ~(F.col("gender").eqNullSafe(F.col("_pg")) & F.col("age").eqNullSafe(F.col("_pa")))
        )
    )
    day_end = F.timestamp_micros(
        F.lit(first_us) + (F.col("_day") + F.lit(1)) * F.lit(day_micros)
    )
    following = Window.partitionBy("patient_id").orderBy("_day")
    fresh = changes.withColumn("effective_from", day_end).withColumn(
        "effective_to", F.lead("effective_from").over(following)
    ).select(
        "patient_id",
        "gender",
        "age",
        "effective_from",
        patient_version_key(F.col("patient_id"), F.col("effective_from")).alias("surrogate_key"),
        "effective_to",
        F.col("effective_to").isNull().alias("is_current"),
    )
    closing = first_change.select(
        F.col("_fid").alias("_cid"),
        F.timestamp_micros(
            F.lit(first_us) + (F.col("_first") + F.lit(1)) * F.lit(day_micros)
        ).alias("_close_at"),
    )
    kept = dim.join(closing, dim["patient_id"].eqNullSafe(closing["_cid"]), "left").select(
        "patient_id",
        "gender",
        "age",
        "effective_from",
        "surrogate_key",
        F.when(F.col("is_current") & F.col("_close_at").isNotNull(), F.col("_close_at"))
        .otherwise(F.col("effective_to"))
        .alias("effective_to"),
        F.when(F.col("is_current") & F.col("_close_at").isNotNull(), F.lit(False))
        .otherwise(F.col("is_current"))
        .alias("is_current"),
    )
    return kept.unionByName(fresh)
