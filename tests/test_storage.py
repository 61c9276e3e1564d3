"""Committed table versions, first-load writes and the SQL catalog."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stay_analytics import schemas
from stay_analytics.operators.cleaning import align_schema
from stay_analytics.sources.storage import (
    create_table_if_absent,
    overwrite_table,
    read_table,
    table_exists,
)
from stay_analytics.sources.tables import register_external_table, scan_registered_table


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="storage-test-")


def test_overwrite_while_reading(spark, folder):
    path = f"{folder}/t"
    overwrite_table(spark.range(5), path)
    current = read_table(spark, path)
    overwrite_table(current.withColumn("id", F.col("id") + 10), path)
    assert sorted(r.id for r in read_table(spark, path).collect()) == [10, 11, 12, 13, 14]


def test_failed_validation_keeps_previous_version(spark, folder):
    path = f"{folder}/t"
    overwrite_table(spark.range(3), path)

    def reject(df):
        raise ValueError("bad keys")

    with pytest.raises(ValueError):
        overwrite_table(spark.range(100), path, validate=reject)
    assert read_table(spark, path).count() == 3


def test_half_written_folder_is_not_a_table(spark, folder):
    path = f"{folder}/t"
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{path}/_versions/0"
    )
    assert not table_exists(spark, path)
    assert create_table_if_absent(spark.range(7), path)
    assert read_table(spark, path).count() == 7
    assert not create_table_if_absent(spark.range(9), path)
    assert read_table(spark, path).count() == 7


def test_catalog_reads_the_committed_version(spark, folder):
    path = f"{folder}/facts"
    schema = T.StructType([T.StructField("id", T.LongType())])
    overwrite_table(spark.range(3), path)
    register_external_table(spark, "storage_test_facts", path, schema)
    assert scan_registered_table(spark, "storage_test_facts").count() == 3
    overwrite_table(spark.range(4), path)
    register_external_table(spark, "storage_test_facts", path, schema)
    assert scan_registered_table(spark, "storage_test_facts").count() == 4
    assert os.path.isdir(f"{path}/_versions/0")


def test_align_schema_adds_typed_nulls_and_keeps_extras(spark):
    df = spark.createDataFrame([(1, "x")], "event_seq long, ward string")
    out = align_schema(df, schemas.SILVER_SCHEMA)
    assert out.columns[:2] == ["event_seq", "ward"]
    assert set(schemas.SILVER_COLUMNS) <= set(out.columns)
    assert dict(out.dtypes)["admission_time"] == "timestamp"
    assert out.first().patient_id is None
