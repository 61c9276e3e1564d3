"""Streaming jobs: restarts, parity with batch results and late data.

Messages are fed as Parquet files in a fresh folder, one sub-folder per
delivery; every run uses ``availableNow`` and stops when drained.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stay_analytics import schemas
from stay_analytics.functions.columns import as_timestamp
from stay_analytics.operators import cleaning, stays
from stay_analytics.operators.modelling import latest_admissions
from stay_analytics.sources.tables import read_admission_messages
from stay_analytics.streaming import jobs
from tests.oracle import normalise, spark_rows

UTC = _dt.timezone.utc
CUT = _dt.datetime(2025, 3, 15, tzinfo=UTC)
AS_OF = schemas.AS_OF_DEFAULT

# Producers in the test tables send a ward from this day on.
WARD_SINCE = "2025-03-20T00:00:00Z"


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="stream-test-")


def _deliver(df, folder, name):
    df.write.parquet(os.path.join(folder, "input", name))


def _split(spark, small_dir):
    messages = read_admission_messages(spark, small_dir)
    early = messages.where(F.col("arrival_ts") < as_timestamp(CUT))
    late = messages.where(F.col("arrival_ts") >= as_timestamp(CUT))
    return messages, early, late


def _run(query):
    query.awaitTermination()


def _silver_folder(spark, messages, folder):
    path = f"{folder}/silver-src"
    cleaning.clean_messages(messages, AS_OF).write.parquet(path)
    return path


def test_evolved_silver_reads_old_and_new_files(spark, small_dir):
    from stay_analytics.plans import batch

    df = jobs.evolve_silver_schema(spark, small_dir)
    assert df.columns == schemas.SILVER_COLUMNS + ["ward"]
    base = batch.clean_admissions_batch(spark, small_dir)
    assert normalise(spark_rows(df.drop("ward"))) == normalise(spark_rows(base))
    before = df.join(
        read_admission_messages(spark, small_dir).select("event_seq", "arrival_ts"), "event_seq"
    ).where(F.col("arrival_ts") < as_timestamp(WARD_SINCE))
    assert before.where(F.col("ward").isNotNull()).count() == 0
