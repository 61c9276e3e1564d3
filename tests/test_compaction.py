"""Silver stays whole while its small files are merged."""

from __future__ import annotations

import glob
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from stay_analytics import schemas
from stay_analytics.operators import cleaning
from stay_analytics.sources.appended import AppendedTable
from stay_analytics.sources.tables import read_admission_messages
from stay_analytics.streaming import jobs
from tests.oracle import normalise, spark_rows

SCHEMA = "n long, word string"


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="compaction-test-")


def _table(spark, workdir, **limits):
    schema = spark.createDataFrame([], SCHEMA).schema
    return AppendedTable(spark, f"{workdir}/table", schema, **limits)


def _rows(spark, start, count=100, files=3):
    word = F.sha2(F.col("id").cast("string"), 256).alias("word")
    return spark.range(start, start + count, 1, files).select(F.col("id").alias("n"), word)


def _numbers(df):
    return sorted(r.n for r in df.select("n").collect())


def _files(table):
    return [f for folder in table.folders() for f in glob.glob(f"{folder}/*.parquet")]


def test_silver_is_compacted_while_the_stream_goes_on(spark, small_dir, workdir):
    messages = read_admission_messages(spark, small_dir)
    silver = AppendedTable(spark, f"{workdir}/silver", schemas.SILVER_SCHEMA)
    late = F.col("arrival_ts") >= F.lit("2025-03-15").cast("timestamp")
    for part in (~late, late):
        cleaning.decode_payload(messages.where(part)).repartition(5).write.mode("append").parquet(f"{workdir}/bronze")
        bronze = jobs.read_bronze_stream(spark, f"{workdir}/bronze", max_files_per_trigger=1)
        jobs.start_clean_appending(bronze, silver, f"{workdir}/ck", schemas.AS_OF_DEFAULT).awaitTermination()
        assert len(silver.folders()) >= 5
        assert silver.compact()
        assert len(_files(silver)) == 1
    want = cleaning.clean_messages(messages, schemas.AS_OF_DEFAULT)
    assert normalise(spark_rows(silver.read())) == normalise(spark_rows(want.select(*silver.schema.fieldNames())))
    assert not silver.compact()


def test_readers_that_began_before_a_compaction_finish(spark, workdir):
    table = _table(spark, workdir)
    assert _numbers(table.read()) == [] and not table.compact()
    for batch in range(3):
        table.append(_rows(spark, 100 * batch), batch)
    begun = table.read()
    assert table.compact()
    assert _numbers(begun) == _numbers(table.read()) == list(range(300))
    assert len(table.replaced()) == 3
    table.remove_replaced()
    assert table.replaced() == [] and _numbers(table.read()) == list(range(300))


def test_repeated_micro_batches_add_nothing(spark, workdir):
    table = _table(spark, workdir)
    table.append(_rows(spark, 0), 0)
    table.append(_rows(spark, 0), 0)
    table.append(_rows(spark, 100), 1)
    table.compact()
    table.append(_rows(spark, 100), 1)
    assert _numbers(table.read()) == list(range(200))


def test_a_compaction_broken_off_is_finished_by_the_next(spark, workdir):
    table = _table(spark, workdir)
    for batch in range(2):
        table.append(_rows(spark, 100 * batch), batch)
    # A run that ended between writing its files and their marker.
    unmarked = table.read().coalesce(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unmarked.parquet(f"{table.base}/0-1-2")
    assert _numbers(table.read()) == list(range(200))
    later = _table(spark, workdir)
    assert later.compact()
    assert len(_files(later)) == 1 and _numbers(later.read()) == list(range(200))
    # Another run's folders are left to their owner.
    later.remove_replaced()
    assert len(later.replaced()) == 2


def test_full_folders_are_not_written_again(spark, workdir):
    table = _table(spark, workdir, file_bytes=50_000)
    table.append(_rows(spark, 0, 3000, files=1), 0)
    table.compact()
    full = table.folders()
    for batch in range(1, 4):
        table.append(_rows(spark, 3000 + 10 * batch, 10), batch)
    assert table.compact()
    assert table.folders()[: len(full)] == full and len(table.folders()) == len(full) + 1
    assert not table.compact()
    assert len(_numbers(table.read())) == 3030


def test_files_of_a_fair_size_are_kept_and_many_tasks_write_new_ones(spark, workdir):
    table = _table(spark, workdir, file_bytes=50_000)
    for half in range(2):
        for batch in range(5 * half, 5 * half + 5):
            table.append(_rows(spark, 400 * batch, 400), batch)
        before = table.folders()[:half]
        assert table.compact()
        size = sum(os.path.getsize(f) for f in _files(table))
        assert table.folders()[:half] == before and len(table.folders()) == half + 1
        assert 1 < len(_files(table)) == -(-size // 50_000)
        assert not table.compact()
    assert _numbers(table.read()) == list(range(4000))


def test_every_choice_of_folders_leaves_few_enough_files(spark, workdir):
    table = _table(spark, workdir, file_bytes=100)
    draw = random.Random(5)
    for _ in range(2000):
        sizes = [(draw.randint(1, 4), draw.randint(1, 500)) for _ in range(draw.randint(1, 6))]
        total = sum(size for _, size in sizes)
        if sum(n for n, _ in sizes) <= -(-total // 100):
            continue
        start, files = table._to_merge(sizes)
        assert files >= 1 and sum(n for n, _ in sizes[:start]) + files <= -(-total // 100)
