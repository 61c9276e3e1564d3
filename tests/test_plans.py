"""Physical plans: built-in expressions only, no pair explosions, pushdown."""

from __future__ import annotations

import contextlib
import io

import pytest

from stay_analytics.plans import batch

LAZY_JOBS = [
    "parse_admission_payloads",
    "clean_admissions_batch",
    "dedup_admissions_batch",
    "silver_with_dedup",
    "replay_silver_as_messages",
    "malformed_message_report",
    "latest_admission_per_patient",
    "scd2_init_patients",
    "detect_patient_changes",
    "scd2_apply_patients",
    "build_department_dim",
    "build_stay_fact",
    "admission_history_fact",
    "messages_to_overstays",
    "patient_record_hashes",
    "patient_as_of_lookup",
    "bed_occupancy",
    "bed_turnover_rate",
    "patient_demographics",
    "avg_treatment_duration",
    "patient_volume_trend",
    "department_inflow",
    "overstay_patients",
    "overstay_stays",
    "stay_report_wide",
    "bed_occupancy_by_hospital",
    "los_histogram",
    "los_percentiles_exact",
    "approx_los_percentiles",
    "duplicate_delivery_report",
    "resent_payload_report",
    "offset_gap_report",
    "late_message_report",
    "data_quality_daily",
    "department_spelling_variants",
    "patient_attribute_conflicts",
    "unknown_department_pairs",
    "department_dim_changes",
    "gold_integrity_report",
    "gold_row_counts",
    "readmissions_30d",
    "bed_conflicts",
    "bed_turnaround_hours",
    "hourly_census_timeline",
    "census_by_hospital_department",
    "admissions_by_day_department",
    "approx_distinct_patients_daily",
    "busiest_beds_top_k",
    "stays_with_patient_at_admission",
    "upsert_stay_facts",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_or_pair_explosion(spark, small_dir, name):
    text = plan_text(getattr(batch, name)(spark, small_dir))
    for word in FORBIDDEN:
        assert word not in text, f"{name} plan contains {word}"


def test_overstay_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(batch.overstay_stays(spark, small_dir))
    assert "GreaterThan(length_of_stay_hours,50.0)" in text


def test_kpi_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(batch.bed_occupancy(spark, small_dir))
    scans = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert scans
    assert all("discharge_time" not in s and "record_ingestion_timestamp" not in s for s in scans)


def test_latest_admission_is_pre_aggregated(spark, small_dir):
    text = plan_text(batch.latest_admission_per_patient(spark, small_dir))
    assert "partial_max" in text


def test_first_delivery_is_pre_aggregated(spark, small_dir):
    text = plan_text(batch.dedup_admissions_batch(spark, small_dir))
    assert "partial_min" in text
