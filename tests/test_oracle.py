"""Every batch job with SQL equals its DuckDB statement over the same tables.

Run over the sf0.01 tables and over the small set with NULLs, repeated rows
and repeated keys, when present.
"""

from __future__ import annotations

import os

import pytest

from stay_analytics.plans import batch, batch_sql
from tests.conftest import data_dir
from tests.oracle import assert_same

NAMES = sorted(batch_sql.ORACLE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, medium_dir, name):
    df = getattr(batch, name)(spark, medium_dir)
    assert_same(df, medium_dir, batch_sql.ORACLE_SQL[name])


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, name):
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no table set with odd rows")
    df = getattr(batch, name)(spark, folder)
    assert_same(df, folder, batch_sql.ORACLE_SQL[name])
