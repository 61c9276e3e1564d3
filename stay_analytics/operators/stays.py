"""Stay analytics over all admissions: census, beds, readmissions, volumes.

Per-key sequence logic (previous stay of a patient, active stays on a bed)
is a window scan, and one patient or bed may hold a large share of all
stays, many of them at the same instant.  The rows are therefore cut into
sorted ranges by key, time and message id, which also splits a busy key and
tied times.  Each key is scanned inside one range, and what it needs from
earlier ranges (a running sum, a running maximum, the last row) comes from a
window over one summary row per key and range.  The result is exact whatever
the ranges.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stay_analytics.functions.columns import as_timestamp, exact_hours_between, utc_date
from stay_analytics.operators.cleaning import clean_messages, distinct_messages
from stay_analytics.operators.modelling import latest_per_key
from stay_analytics.operators.standards import standard_department
from stay_analytics.sources.storage import ensure_checkpoint_dir, new_run_dir

MICROS_PER_HOUR = 3_600_000_000

# End of an open interval, in epoch microseconds (9999-12-31).
OPEN_END_MICROS = 253402300799999999

# A readmission starts at most this many hours after the previous discharge.
READMISSION_HOURS = 720

# Stays on one bed are linked when one starts at most this many hours after
# the other ends.
SUCCESSION_HOURS = 24

# A stay starting at most this many hours after a patient's earlier ones ended
# belongs to the same episode of care.
EPISODE_GAP_HOURS = 24

# A node with more edges than this is a hub.
HUB_EDGES = 100_000


def stays_from_messages(messages: DataFrame, as_of: _dt.datetime | Column) -> DataFrame:
    """Cleaned stays, one per distinct message id (exact copies count once)."""
    return distinct_messages(clean_messages(messages, as_of))


def occupying(stays: DataFrame) -> DataFrame:
    """Stays that occupy their bed: no discharge yet, or one after admission."""
    return stays.where(
        F.col("discharge_time").isNull() | (F.col("discharge_time") > F.col("admission_time"))
    )


def with_scan_ranges(
    df: DataFrame, keys: list[str], order: list[str], ranges: int | None = None
) -> DataFrame:
    """Adds ``_b``, the number of the sorted range that holds each row.

    Ranges are cut by ``keys`` and ``order`` together and hold about equally
    many rows; inside a key they follow ``order``.  ``ranges`` defaults to the
    session's shuffle partitions.  Keys must not be NULL.  The rows are written
    as a reliable checkpoint, so that later reads see the same ranges.
    """
    ensure_checkpoint_dir(df.sparkSession)
    by = [*keys, *order]
    ranged = df.repartitionByRange(ranges, *by) if ranges else df.repartitionByRange(*by)
    return ranged.withColumn("_b", F.spark_partition_id()).checkpoint()


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    ranges: int | None = None,
) -> DataFrame:
    """Adds ``_prev``: the previous row's ``order`` and ``carry`` columns per key.

    Rows of a key are ordered by ``order``.  Inside a range the previous row
    comes from a window over the key's rows there; the first of them takes the
    last row of the key's latest earlier range, found by a window over one
    summary row per range.  Keys must not be NULL.
    """
    fields = list(dict.fromkeys(order + carry))
    row = F.struct(*fields)
    b = with_scan_ranges(df, keys, order, ranges)
    summary = b.groupBy(*keys, "_b").agg(F.max(row).alias("_last"))
    carried = summary.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_b"))
    ).select(*keys, "_b", "_carry")
    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    return b.join(carried, [*keys, "_b"]).withColumn(
        "_prev", F.coalesce(F.lag(row).over(w), F.col("_carry"))
    )


def with_running_sum(df: DataFrame, keys: list[str], order: list[str], value: str, ranges: int | None = None) -> DataFrame:
    """Adds ``_sum``, the total of ``value`` over the key's rows up to this one in ``order``.

    Each range is summed on its own; the total of earlier ranges comes from a
    window over one row per key and range.  Keys must not be NULL.
    """
    scanned = with_scan_ranges(df, keys, order, ranges)
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = scanned.groupBy(*keys, "_b").agg(F.sum(value).alias("_total")).select(
        *keys, "_b", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_earlier")
    )
    inside = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = scanned.withColumn("_inside", F.sum(value).over(inside)).join(carried, [*keys, "_b"])
    return summed.withColumn("_sum", F.col("_inside") + F.col("_earlier")).drop("_b", "_inside", "_earlier")


def readmissions(
    stays: DataFrame,
    hours: float = READMISSION_HOURS,
    ranges: int | None = None,
) -> DataFrame:
    """Stays starting within ``hours`` after the same patient's previous discharge.

    Stays of a patient are ordered by admission time, then ``event_seq``; the
    previous stay must have a discharge, and the admission must lie at or
    after it and at most ``hours`` later.
    """
    s = stays.where(F.col("patient_id").isNotNull()).select(
        "patient_id", "event_seq", "admission_time", "discharge_time"
    )
    scanned = with_previous(
        s, ["patient_id"], ["admission_time", "event_seq"], ["discharge_time"], ranges
    )
    prev_end = F.col("_prev.discharge_time")
    limit = F.lit(int(hours * MICROS_PER_HOUR))
    return scanned.where(
        prev_end.isNotNull()
        & (F.col("admission_time") >= prev_end)
        & (F.unix_micros("admission_time") - F.unix_micros(prev_end) <= limit)
    ).select(
        "patient_id",
        "event_seq",
        F.col("_prev.event_seq").alias("previous_event_seq"),
        exact_hours_between(prev_end, F.col("admission_time")).alias("hours_since_discharge"),
    )


def bed_turnaround(
    stays: DataFrame, ranges: int | None = None
) -> DataFrame:
    """Idle time of each bed between one stay's discharge and the next admission.

    Occupying stays of a bed are ordered by admission time, then
    ``event_seq``.  Each stay whose previous stay on the bed has a discharge
    at or before its own admission is a turnaround; the idle time is the
    gap in hours (microsecond precision).  One row per bed with at least one
    turnaround: their number and the mean, shortest and longest idle time.
    """
    beds = ["hospital_id", "bed_id"]
    s = occupying(stays).where(
        F.col("hospital_id").isNotNull() & F.col("bed_id").isNotNull()
    ).select(*beds, "event_seq", "admission_time", "discharge_time")
    scanned = with_previous(
        s, beds, ["admission_time", "event_seq"], ["discharge_time"], ranges
    )
    prev_end = F.col("_prev.discharge_time")
    idle = exact_hours_between(prev_end, F.col("admission_time"))
    turns = scanned.where(prev_end.isNotNull() & (F.col("admission_time") >= prev_end))
    return turns.groupBy(*beds).agg(
        F.count(F.lit(1)).alias("turnarounds"),
        F.avg(idle).alias("avg_idle_hours"),
        F.min(idle).alias("min_idle_hours"),
        F.max(idle).alias("max_idle_hours"),
    )


def bed_conflicts(
    stays: DataFrame, ranges: int | None = None
) -> DataFrame:
    """Beds booked for overlapping stays, with pair counts and peak concurrency.

    ``stays`` counts every stay on the bed, occupying or not.  A stay
    holds its bed over [admission, discharge); a NULL discharge is
    open-ended.  Starts and ends become +1 / -1 events; at equal times ends
    come first.  At each start the number of stays already active is the
    number of earlier-starting stays it overlaps, so summing it counts every
    overlapping pair once without forming pairs, and the active count after
    the start gives the concurrency at that instant.
    """
    beds = ["hospital_id", "bed_id"]
    on_bed = stays.where(F.col("hospital_id").isNotNull() & F.col("bed_id").isNotNull())
    s = occupying(on_bed)
    starts = s.select(
        *beds,
        F.unix_micros("admission_time").alias("_t"),
        F.lit(1).alias("_kind"),
        F.col("event_seq").alias("_seq"),
        F.lit(1).alias("_delta"),
    )
    ends = s.where(F.col("discharge_time").isNotNull()).select(
        *beds,
        F.unix_micros("discharge_time").alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("event_seq").alias("_seq"),
        F.lit(-1).alias("_delta"),
    )
    events = with_scan_ranges(starts.unionByName(ends), beds, ["_t", "_kind", "_seq"], ranges)
    active = _bucketed_running_sum(events, beds, "_b", ["_t", "_kind", "_seq"], "_delta")
    at_start = active.where(F.col("_kind") == 1)
    conflicts = (
        at_start.groupBy(*beds)
        .agg(
            F.sum(F.col("_running") - 1).alias("overlapping_pairs"),
            F.max("_running").alias("max_concurrent"),
        )
        .where(F.col("overlapping_pairs") > 0)
    )
    counted = on_bed.groupBy(*beds).agg(F.count(F.lit(1)).alias("stays"))
    return conflicts.join(counted, beds).select(
        *beds,
        "stays",
        F.col("overlapping_pairs").cast(T.LongType()),
        F.col("max_concurrent").cast(T.LongType()),
    )


def _bucketed_running_sum(
    df: DataFrame, keys: list[str], bucket: str, order: list[str], value: str
) -> DataFrame:
    """Adds ``_running``: the running sum of ``value`` per key in ``order``.

    ``order`` must sort rows of a bucket after every row of earlier buckets.
    """
    summary = df.groupBy(*keys, bucket).agg(F.sum(value).alias("_bucket_sum"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = summary.withColumn(
        "_carry", F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0))
    ).select(*keys, bucket, "_carry")
    inside = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.join(carry, [*keys, bucket]).withColumn(
        "_running", F.col("_carry") + F.sum(value).over(inside)
    )


def hourly_census(
    stays: DataFrame,
    start: _dt.datetime | str,
    end: _dt.datetime | str,
) -> DataFrame:
    """Stays in each hospital at the start of every hour from ``start`` to ``end``.

    A stay counts at hour H when it was admitted at or before H and is not
    discharged by H.  Each stay adds +1 at its first counted hour and -1
    after its last; the per-hour sums are small, and a running sum over the
    hour grid of each hospital gives the census, zeros included.
    """
    h = F.lit(MICROS_PER_HOUR)
    first = _hour_index(start)
    last = _hour_index(end)
    s = stays.where(F.col("hospital_id").isNotNull())
    hospitals = s.select("hospital_id").distinct()
    counted = occupying(s).select(
        "hospital_id",
        F.greatest(F.ceil(F.unix_micros("admission_time") / h), F.lit(first)).alias("_lo"),
        F.least(
            F.coalesce(F.ceil(F.unix_micros("discharge_time") / h), F.lit(last + 1)),
            F.lit(last + 1),
        ).alias("_hi"),
    ).where(F.col("_lo") < F.col("_hi"))
    deltas = (
        counted.select("hospital_id", F.col("_lo").alias("_i"), F.lit(1).alias("_d"))
        .unionByName(
            counted.where(F.col("_hi") <= F.lit(last)).select(
                "hospital_id", F.col("_hi").alias("_i"), F.lit(-1).alias("_d")
            )
        )
        .groupBy("hospital_id", "_i")
        .agg(F.sum("_d").alias("_d"))
    )
    grid = hospitals.select(
        "hospital_id",
        F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))).alias("_i"),
    )
    w = Window.partitionBy("hospital_id").orderBy("_i").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return grid.join(deltas, ["hospital_id", "_i"], "left").select(
        "hospital_id",
        F.timestamp_micros(F.col("_i") * h).alias("hour_start"),
        F.sum(F.coalesce(F.col("_d"), F.lit(0))).over(w).cast(T.LongType()).alias("census"),
    )


def _hour_index(value: _dt.datetime | str) -> int:
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return -(-micros // MICROS_PER_HOUR)


def admissions_by_day_department(stays: DataFrame) -> DataFrame:
    """Per admission day, hospital and department: stays and distinct patients."""
    return stays.groupBy(
        utc_date("admission_time").alias("admission_date"), "hospital_id", "department"
    ).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_distinct("patient_id").alias("patients"),
    )


def approx_distinct_patients_daily(stays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per admission day and hospital: HyperLogLog++ patient estimate, exact stays."""
    return stays.groupBy(
        utc_date("admission_time").alias("admission_date"), "hospital_id"
    ).agg(
        F.approx_count_distinct("patient_id", rsd).cast(T.LongType()).alias("patients_estimate"),
        F.count(F.lit(1)).alias("admissions"),
    )


def busiest_beds(stays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` beds of each hospital with most stays; ties to the lower bed id."""
    counts = (
        stays.where(F.col("hospital_id").isNotNull() & F.col("bed_id").isNotNull())
        .groupBy("hospital_id", "bed_id")
        .agg(F.count(F.lit(1)).alias("stays"))
    )
    w = Window.partitionBy("hospital_id").orderBy(F.desc("stays"), F.asc("bed_id"))
    return counts.withColumn("bed_rank", F.row_number().over(w)).where(
        F.col("bed_rank") <= k
    ).select("hospital_id", "bed_id", "stays", F.col("bed_rank").cast(T.IntegerType()))


def census_by_hospital_department(latest: DataFrame, as_of: _dt.datetime | Column) -> DataFrame:
    """Per hospital and department of the latest admissions: inpatients, admitted today."""
    at = as_timestamp(as_of)
    day_before = F.timestamp_micros(F.unix_micros(at) - F.lit(24 * MICROS_PER_HOUR))
    return latest.groupBy("hospital_id", "department").agg(
        F.count(F.when(F.col("discharge_time") > at, 1)).alias("inpatients"),
        F.count(
            F.when((F.col("admission_time") > day_before) & (F.col("admission_time") <= at), 1)
        ).alias("admitted_today"),
    )


def with_runs(scanned: DataFrame, keys: list[str], start: str, reach: str) -> DataFrame:
    """Adds ``_before`` and ``_run`` to rows that :func:`with_scan_ranges` cut by ``keys``, ``start`` and ``event_seq``.

    ``_before`` is the greatest ``reach`` of all earlier rows of the key.  A row
    that starts after it opens a run, all others continue the latest one.  ``_run``
    is the ``start`` and ``event_seq`` of the run's first row.
    """
    ranges = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys, "_b").orderBy(start, "event_seq")
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def carried(df: DataFrame, value: str, name: str) -> DataFrame:
        greatest = df.groupBy(*keys, "_b").agg(F.max(value).alias("_greatest"))
        carry = greatest.select(*keys, "_b", F.max("_greatest").over(ranges).alias(name))
        return df.join(carry, [*keys, "_b"])

    before = F.greatest(F.max(reach).over(earlier), F.col("_reached"))
    opens = F.col("_before").isNull() | (F.col(start) > F.col("_before"))
    opened = carried(scanned, reach, "_reached").withColumn("_before", before).withColumn(
        "_opened", F.when(opens, F.struct(start, "event_seq"))
    )
    return carried(opened, "_opened", "_opened_before").withColumn(
        "_run", F.coalesce(F.max("_opened").over(so_far), F.col("_opened_before"))
    ).drop("_reached", "_opened", "_opened_before")


def bed_clusters(
    stays: DataFrame,
    succession_hours: float = SUCCESSION_HOURS,
    ranges: int | None = None,
) -> DataFrame:
    """Each occupying stay with the id of its cluster of linked stays on its bed.

    Stays on one bed link when they overlap or one starts at most
    ``succession_hours`` after the other ends.  Ordered by admission, a stay
    starts a new cluster exactly when it begins after the latest reach
    (discharge plus the succession window; open-ended for no discharge) of
    all earlier stays on the bed; otherwise it links to the stay with that
    reach.  The cluster id is the (admission, event_seq) of its first stay.
    """
    beds = ["hospital_id", "bed_id"]
    s = occupying(stays).where(
        F.col("patient_id").isNotNull()
        & F.col("hospital_id").isNotNull()
        & F.col("bed_id").isNotNull()
    ).select(
        *beds,
        "patient_id",
        "event_seq",
        F.unix_micros("admission_time").alias("_t"),
        F.coalesce(
            F.unix_micros("discharge_time") + F.lit(int(succession_hours * MICROS_PER_HOUR)),
            F.lit(OPEN_END_MICROS),
        ).alias("_reach"),
    )
    scanned = with_scan_ranges(s, beds, ["_t", "event_seq"], ranges)
    return with_runs(scanned, beds, "_t", "_reach").select(
        *beds, "patient_id", "event_seq", F.col("_run").alias("cluster")
    )


def may_hold_bed(stays: DataFrame, as_of: _dt.datetime | Column) -> DataFrame:
    """The stays that :func:`bed_board` needs at ``as_of`` or at any later time.

    These are, of each bed, the stays that end later, the latest without an end,
    which hides all earlier ones of that kind, and the latest of all.
    """
    beds = ("hospital_id", "bed_id")
    endless = latest_per_key(stays.where(F.col("discharge_time").isNull()), beds)
    later = stays.where(F.col("discharge_time") > as_timestamp(as_of))
    return latest_per_key(stays, beds).unionByName(endless).unionByName(later).distinct()


def bed_board(stays: DataFrame, as_of: _dt.datetime | Column) -> DataFrame:
    """Each bed that a stay names, with the stay that holds it at ``as_of``.

    Of several, the one with the latest admission counts, then the highest
    ``event_seq``.  A free bed has NULL in the columns of the stay.
    """
    at = as_timestamp(as_of)
    details = ["admission_time", "event_seq", "patient_id", "department", "discharge_time"]
    holds = (F.col("admission_time") <= at) & (F.col("discharge_time").isNull() | (F.col("discharge_time") > at))
    known = stays.where(F.col("hospital_id").isNotNull() & F.col("bed_id").isNotNull())
    board = known.groupBy("hospital_id", "bed_id").agg(F.max(F.when(holds, F.struct(*details))).alias("by"))
    shown = ["event_seq", "patient_id", "department", "admission_time", "discharge_time"]
    return board.select("hospital_id", "bed_id", F.col("by").isNotNull().alias("is_taken"), *[F.col(f"by.{c}") for c in shown])


def episode_stays(stays: DataFrame, gap_hours: float = EPISODE_GAP_HOURS, ranges: int | None = None) -> DataFrame:
    """Each patient's stays with their episode of care, ``_run``, and the stay before, ``_prev``.

    A stay continues the episode when it starts at most ``gap_hours`` after the
    latest end of all earlier stays of the patient.  A stay without a discharge,
    or with one before its admission, ends at its admission.
    """
    ends = F.greatest("discharge_time", "admission_time")
    s = stays.where(F.col("patient_id").isNotNull()).select(
        "patient_id",
        "event_seq",
        "admission_time",
        ends.alias("_end"),
        "hospital_id",
        "department",
        F.unix_micros("admission_time").alias("_t"),
        (F.unix_micros(ends) + F.lit(int(gap_hours * MICROS_PER_HOUR))).alias("_reach"),
    )
    scanned = with_previous(s, ["patient_id"], ["_t", "event_seq"], ["hospital_id", "department"], ranges)
    return with_runs(scanned, ["patient_id"], "_t", "_reach")


def care_episodes(stays: DataFrame, gap_hours: float = EPISODE_GAP_HOURS, ranges: int | None = None) -> DataFrame:
    """Adjoining stays of a patient as one episode of care, with its length and transfers.

    A transfer is a stay, the episode's first excepted, in another hospital or
    department than the stay just before; NULL equals NULL.
    """
    same = F.col("hospital_id").eqNullSafe(F.col("_prev.hospital_id")) & F.col("department").eqNullSafe(F.col("_prev.department"))
    first = (F.col("_run._t") == F.col("_t")) & (F.col("_run.event_seq") == F.col("event_seq"))
    return episode_stays(stays, gap_hours, ranges).groupBy("patient_id", "_run").agg(
        F.min("admission_time").alias("episode_start"),
        F.max("_end").alias("episode_end"),
        F.count("*").alias("stays"),
        F.count(F.when(~first & ~same, 1)).alias("transfers"),
    ).drop("_run")


def patient_pathways(stays: DataFrame, ranges: int | None = None) -> DataFrame:
    """How many episodes of care take each way through the departments, and their median length.

    A pathway names the departments of an episode's stays in order, joined by
    `` > ``; equal ones directly after one another count once, and a name that
    isn't a department's is ``unknown``.  Leave out ids that stand for many
    patients: their stays would run together into one endless episode.
    """
    named = stays.withColumn("department", F.coalesce(standard_department(F.col("department")), F.lit("unknown")))
    first = (F.col("_run._t") == F.col("_t")) & (F.col("_run.event_seq") == F.col("event_seq"))
    enters = first | (F.col("department") != F.col("_prev.department"))
    step = F.when(enters, F.struct("_t", "event_seq", "department"))
    micros = F.unix_micros(F.max("_end")) - F.unix_micros(F.min("admission_time"))
    episodes = episode_stays(named, ranges=ranges).groupBy("patient_id", "_run").agg(
        F.array_join(F.array_sort(F.collect_list(step)).getField("department"), " > ").alias("pathway"),
        micros.alias("_micros"),
    ).select("patient_id", "pathway", "_micros").checkpoint()
    totals = episodes.groupBy("pathway").agg(F.count("*").alias("episodes"), F.countDistinct("patient_id").alias("patients"))
    counts = episodes.groupBy("pathway", "_micros").agg(F.count("*").alias("_n"))
    ranked = with_running_sum(counts, ["pathway"], ["_micros"], "_n", ranges)
    low, high = F.floor((F.col("episodes") + 1) / 2), F.floor(F.col("episodes") / 2) + 1
    middle = ranked.join(totals, "pathway").groupBy("pathway", "episodes", "patients").agg(
        F.min(F.when(F.col("_sum") >= low, F.col("_micros"))).alias("_low"),
        F.min(F.when(F.col("_sum") >= high, F.col("_micros"))).alias("_high"),
    )
    median = (F.col("_low") + F.col("_high")) / F.lit(2.0 * MICROS_PER_HOUR)
    return middle.select("pathway", "episodes", "patients", median.alias("median_hours"))


def events_before(events: DataFrame, asked: DataFrame, ranges: int | None = None) -> DataFrame:
    """``asked`` with ``n_before``, the number of ``events`` of the same ``key`` earlier than ``at``.

    Both have ``key`` and ``at``, and ``asked`` any further columns.  One running
    count over the two together answers every row, so no pairs are formed.
    """
    rest = [c for c in asked.columns if c not in ("key", "at")]
    both = asked.select("key", "at", F.lit(0).alias("_event"), F.struct(*rest).alias("_rest")).unionByName(
        events.select("key", "at", F.lit(1).alias("_event")), allowMissingColumns=True
    )
    # A hash tells rows with equal times apart, so that ranges may split them.
    tied = both.withColumn("_tie", F.xxhash64("_rest"))
    counted = with_running_sum(tied, ["key"], ["at", "_event", "_tie"], "_event", ranges)
    return counted.where("_event = 0").select("key", "at", "_rest.*", F.col("_sum").alias("n_before"))


def bed_utilisation(
    stays: DataFrame,
    first_day: _dt.date,
    last_day: _dt.date,
    hospitals: int,
    beds: int,
    ranges: int | None = None,
) -> DataFrame:
    """Bed-hours in use per hospital and UTC day, and their share of the hospital's capacity.

    Hospitals and their beds are numbered from 1; other stays don't count.  Of
    stays that overlap on a bed, each adds only the time after the latest end of
    all earlier ones, so no hour of a bed counts twice.
    """
    micros_per_day = 24 * MICROS_PER_HOUR
    start = (first_day - _dt.date(1970, 1, 1)).days
    end = (last_day - _dt.date(1970, 1, 1)).days + 1
    keys = ["hospital_id", "bed_id"]
    known = F.col("hospital_id").between(1, hospitals) & F.col("bed_id").between(1, beds)
    held = occupying(stays).where(known).select(
        *keys,
        "event_seq",
        F.greatest(F.unix_micros("admission_time"), F.lit(start * micros_per_day)).alias("_t"),
        F.least(F.unix_micros("discharge_time"), F.lit(end * micros_per_day)).alias("_end"),
    ).where("_t < _end")
    scanned = with_runs(with_scan_ranges(held, keys, ["_t", "event_seq"], ranges), keys, "_t", "_end")
    added = scanned.select("hospital_id", F.greatest("_t", "_before").alias("_t"), "_end").where("_t < _end")
    day = F.lit(micros_per_day)
    days = F.sequence(F.floor(F.col("_t") / day), F.floor((F.col("_end") - 1) / day))
    by_day = added.withColumn("_day", F.explode(days)).groupBy("hospital_id", "_day").agg(
        F.sum(F.least("_end", (F.col("_day") + 1) * day) - F.greatest("_t", F.col("_day") * day)).alias("_used")
    )
    numbers = stays.sparkSession.range(1, hospitals + 1).select(F.col("id").cast("int").alias("hospital_id"))
    grid = numbers.select("hospital_id", F.explode(F.expr(f"sequence({start}L, {end - 1}L)")).alias("_day"))
    hours = F.coalesce("_used", F.lit(0)) / F.lit(float(MICROS_PER_HOUR))
    return grid.join(by_day, ["hospital_id", "_day"], "left").select(
        "hospital_id",
        F.date_from_unix_date(F.col("_day").cast("int")).alias("day"),
        hours.alias("occupied_bed_hours"),
        (hours * 100 / (beds * 24)).alias("utilisation_percent"),
    )


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst``.  Alternates the large-star and
    small-star steps of Kiveris et al. (2014), which converge in a
    logarithmic number of rounds; each step is a pre-aggregated minimum per
    node and a join, so a node with many neighbours is never gathered into
    one group.  The edges are written to files every round, which cuts the
    lineage and tells Spark their size; a checkpoint would keep the estimate,
    and each join multiplies the estimates of its sides until planning takes minutes.
    Returns ``node`` and ``component``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    run_dir = new_run_dir(spark, "components")

    def written(pairs: DataFrame, step: int) -> DataFrame:
        pairs.write.parquet(f"{run_dir}/{step}")
        return spark.read.schema(pairs.schema).parquet(f"{run_dir}/{step}")

    e = written(_normalise(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))), 0)
    for step in range(max_rounds):
        if _only_stars(e):
            break
        e = written(_small_star(_large_star(e)), step + 1)
    else:
        raise RuntimeError("connected components did not converge")
    labels = e.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("component"))
    roots = e.select(F.col("lo").alias("node")).distinct().join(
        labels.select("node"), "node", "left_anti"
    ).withColumn("component", F.col("node"))
    return labels.unionByName(roots)


def _only_stars(e: DataFrame) -> bool:
    """True when every node is either a centre or has one edge, to its centre."""
    ends = e.select(F.col("lo").alias("node"), F.lit(0).alias("_out")).unionByName(
        e.select(F.col("hi").alias("node"), F.lit(1).alias("_out"))
    )
    nodes = ends.groupBy("node").agg(F.sum("_out").alias("_out"), F.min("_out").alias("_least"))
    return nodes.where((F.col("_out") > 1) | ((F.col("_out") == 1) & (F.col("_least") == 0))).isEmpty()


def _normalise(pairs: DataFrame) -> DataFrame:
    """Undirected edges as distinct (lo, hi) with lo < hi; self-loops dropped."""
    return pairs.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")
    ).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour."""
    both = e.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        e.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    )
    m = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"), F.count("*").alias("_n")).checkpoint()
    out = _with_minimum(both.where(F.col("v") > F.col("u")), m)
    return _normalise(out.select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    ends = e.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    m = ends.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("_n")).checkpoint()
    spokes = _with_minimum(ends, m).select(F.col("v").alias("a"), F.col("m").alias("b"))
    centres = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _normalise(spokes.unionByName(centres))


def _with_minimum(ends: DataFrame, minima: DataFrame, hub_edges: int = HUB_EDGES) -> DataFrame:
    """``v`` and the ``m`` of its ``u``, for each row of ``ends``.

    ``minima`` has ``m`` and the number of edges ``_n`` of each ``u``.  The few hubs with
    more than ``hub_edges`` are sent to every task, so that no task gets all rows of one.
    """
    hubs = minima.where(F.col("_n") > hub_edges).select("u", F.col("m").alias("_hub"))
    told = ends.join(F.broadcast(hubs), "u", "left")
    others = told.where(F.col("_hub").isNull()).join(minima.where(F.col("_n") <= hub_edges), "u")
    return told.where(F.col("_hub").isNotNull()).select("v", F.col("_hub").alias("m")).unionByName(others.select("v", "m"))


def bed_sharing_components(stays: DataFrame) -> DataFrame:
    """Patients linked through shared beds, grouped into connected components.

    Each bed cluster links its patients by a star to the cluster's smallest
    patient id (no pairs are formed); components then follow from
    :func:`connected_components`.  Patients never linked to another patient
    are absent.
    """
    ensure_checkpoint_dir(stays.sparkSession)
    c = bed_clusters(stays).checkpoint()
    keys = ["hospital_id", "bed_id", "cluster"]
    roots = c.groupBy(*keys).agg(F.min("patient_id").alias("_root"))
    edges = c.join(roots, keys).select(
        F.col("patient_id").alias("src"), F.col("_root").alias("dst")
    ).where(F.col("src") != F.col("dst"))
    labels = connected_components(edges)
    size = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(size, "component").select(
        F.col("node").alias("patient_id"),
        F.col("component").alias("component_id"),
        "component_size",
    )
