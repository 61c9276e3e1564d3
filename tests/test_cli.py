"""The command line runner."""

from __future__ import annotations

import tempfile

from stay_analytics.__main__ import available_jobs, main
from stay_analytics.sources.storage import read_table


def test_jobs_are_discovered():
    jobs = available_jobs()
    for name in ("refresh_gold", "bed_occupancy", "ingest_admission_messages", "predict_overstay"):
        assert name in jobs
    assert "write_silver" not in jobs


def test_main_writes_a_committed_table(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-test-") + "/result"
    assert main(["overstay_patients", small_dir, out]) == 0
    assert read_table(spark, out).columns == ["department", "gender", "overstay_count"]
