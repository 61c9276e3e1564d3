"""Patient history: change labels, SCD2 merges and the day-by-day rebuild."""

from __future__ import annotations

import datetime as _dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stay_analytics import schemas
from stay_analytics.functions.columns import as_timestamp
from stay_analytics.operators import modelling
from stay_analytics.plans import batch
from stay_analytics.plans.gold import scd2_daily_backfill
from stay_analytics.sources.storage import new_run_dir
from stay_analytics.sources.tables import read_star
from tests.oracle import normalise, spark_rows

UTC = _dt.timezone.utc
RUN_ONE = _dt.datetime(2025, 1, 15, tzinfo=UTC)
RUN_TWO = _dt.datetime(2025, 1, 29, 12, tzinfo=UTC)


def _incoming(spark, rows):
    return spark.createDataFrame(rows, "patient_id string, gender string, age int")


def test_scd2_scenario(spark):
    first = _incoming(
        spark,
        [("a", "Male", 40), ("b", "Female", 30), ("c", None, 50), ("d", "Male", 60), (None, None, None)],
    )
    second = _incoming(
        spark,
        [("a", "Male", 40), ("b", "Female", 31), ("c", "NA", 50), ("e", "Female", 20), (None, None, None)],
    )
    dim = modelling.scd2_init(first, RUN_ONE)
    labels = {r.patient_id: r.change for r in modelling.detect_changes(second, dim).collect()}
    assert labels == {"a": "same", "b": "changed", "c": "changed", "e": "new", None: "same"}
    after = modelling.scd2_apply(dim, second, RUN_TWO).checkpoint()
    rows = after.collect()
    assert len(rows) == 8
    assert sum(r.is_current for r in rows) == 6
    b = sorted((r for r in rows if r.patient_id == "b"), key=lambda r: r.effective_from)
    assert [r.age for r in b] == [30, 31]
    assert b[0].effective_to == RUN_TWO.replace(tzinfo=None) and not b[0].is_current
    assert b[1].effective_to is None and b[1].is_current
    d = [r for r in rows if r.patient_id == "d"]
    assert len(d) == 1 and d[0].is_current
    keys = [r.surrogate_key for r in rows]
    assert len(set(keys)) == len(keys)
    a_keys = {r.surrogate_key for r in dim.collect() if r.patient_id == "a"}
    assert a_keys == {r.surrogate_key for r in rows if r.patient_id == "a"}
    again = modelling.scd2_apply(after, second, RUN_TWO)
    assert normalise(spark_rows(again)) == normalise(rows)


def test_scd2_rejects_closing_before_start(spark):
    dim = modelling.scd2_init(_incoming(spark, [("a", "Male", 40)]), RUN_TWO)
    changed = _incoming(spark, [("a", "Male", 41)])
    try:
        modelling.scd2_apply(dim, changed, RUN_ONE).collect()
    except modelling.HistoryError:
        return
    raise AssertionError("closing a version before its start was accepted")


def _day_end(day):
    return _dt.datetime.combine(day + _dt.timedelta(days=1), _dt.time(), UTC)


def iterative_backfill(silver, dim, first_day, last_day):
    """Brute force: one full SCD2 merge per day, as the rebuild is defined.

    Each day's dimension is written and read back, which keeps the plans
    small.
    """
    spark = silver.sparkSession
    folder = new_run_dir(spark, "iterative-history")
    day = first_day
    while day <= last_day:
        end = as_timestamp(_day_end(day))
        incoming = modelling.latest_admissions(silver.where(F.col("admission_time") < end))
        path = f"{folder}/{day.isoformat()}"
        modelling.scd2_apply(dim, incoming, _day_end(day)).write.parquet(path)
        dim = spark.read.schema(schemas.PATIENT_DIM_SCHEMA).parquet(path)
        day += _dt.timedelta(days=1)
    return dim


def test_daily_history_equals_day_by_day_merges(spark, small_dir):
    folder = new_run_dir(spark, "history-silver")
    batch.clean_admissions_batch(spark, small_dir).write.parquet(f"{folder}/silver")
    silver = spark.read.schema(schemas.SILVER_SCHEMA).parquet(f"{folder}/silver")
    dim = read_star(spark, small_dir)["patients"]
    first, last = _dt.date(2025, 3, 1), _dt.date(2025, 3, 30)
    expected = iterative_backfill(silver, dim, first, last)
    out = new_run_dir(spark, "history-test")
    # A run that stopped after some days is continued; its finished blocks are not written again.
    scd2_daily_backfill(silver, dim, f"{out}/patients", first, _dt.date(2025, 3, 20))
    got = scd2_daily_backfill(silver, dim, f"{out}/patients", first, last)
    blocks = {f"through-2025-03-{day}": ["0"] for day in (10, 20, 30)}
    assert {b: os.listdir(f"{out}/patients/{b}/_versions") for b in os.listdir(f"{out}/patients")} == blocks
    assert normalise(spark_rows(got)) == normalise(spark_rows(expected))
    assert got.columns == schemas.PATIENT_DIM_COLUMNS


def test_daily_history_with_dirty_current_versions(spark):
    # Made-up rows: patient "p" has two current versions, as an interrupted
    # load leaves them; patient "q" is new.
    dim = spark.createDataFrame(
        [
            ("p", "Male", 40, _dt.datetime(2025, 2, 1), 1, None, True),
            ("p", "Male", 41, _dt.datetime(2025, 2, 2), 2, None, True),
            ("p", "Male", 39, _dt.datetime(2025, 1, 1), 3, _dt.datetime(2025, 2, 1), False),
        ],
        schemas.PATIENT_DIM_SCHEMA,
    )
    def t(d, h):
        return _dt.datetime(2025, 3, d, h, tzinfo=UTC)

    silver = spark.createDataFrame(
        [
            (1, "p", "Male", 40, "ICU", t(1, 5), None, 1, 1),
            (2, "p", "Male", 41, "ICU", t(2, 5), None, 1, 1),
            (3, "p", "Male", 42, "ICU", t(4, 5), None, 1, 1),
            (4, "p", "Male", 42, "ICU", t(5, 5), None, 1, 1),
            (5, "p", "Male", 40, "ICU", t(6, 5), None, 1, 1),
            (6, "q", None, None, None, t(3, 1), None, None, None),
            (7, "q", "Female", 30, None, t(3, 2), None, None, None),
            (8, None, None, None, None, t(2, 1), None, None, None),
        ],
        schemas.SILVER_SCHEMA,
    )
    first, last = _dt.date(2025, 3, 1), _dt.date(2025, 3, 8)
    expected = iterative_backfill(silver, dim, first, last)
    got = modelling.scd2_daily_history(dim, silver, first, last)
    assert normalise(spark_rows(got)) == normalise(spark_rows(expected))


# Made-up patients: a few ids (NULL among them), genders including the text
# NA, and small ages including NULL.
_ids = st.sampled_from(["a", "b", "c", "d", None])
_attrs = st.tuples(st.sampled_from(["Male", "Female", "NA", None]), st.sampled_from([1, 2, None]))
_loads = st.dictionaries(_ids, _attrs, max_size=5)


@settings(max_examples=6, deadline=None)
@given(_loads, _loads)
def test_scd2_merge_laws(spark, first, second):
    one = _incoming(spark, [(k, g, a) for k, (g, a) in first.items()] or [("z", None, None)])
    two = _incoming(spark, [(k, g, a) for k, (g, a) in second.items()] or [("z", None, None)])
    dim = modelling.scd2_init(one, RUN_ONE)
    after = modelling.scd2_apply(dim, two, RUN_TWO).checkpoint()
    rows = after.collect()
    keys = [r.surrogate_key for r in rows]
    assert len(keys) == len(set(keys))
    current = {}
    for r in rows:
        if r.is_current:
            assert r.patient_id not in current, r.patient_id
            current[r.patient_id] = (r.gender, r.age)
        else:
            assert r.effective_to is not None and r.effective_to > r.effective_from
    for r in two.collect():
        assert current[r.patient_id] == (r.gender, r.age)
    again = modelling.scd2_apply(after, two, RUN_TWO)
    assert normalise(spark_rows(again)) == normalise(rows)
