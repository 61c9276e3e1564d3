"""Erasing patients: every message that names them goes, nobody else's row does."""

from __future__ import annotations

import pytest

from stay_analytics.operators.erasure import without_patients
from stay_analytics.plans import batch

# Made-up ids and payloads.
ONE, OTHER = "aaaaaaaa-0000-4000-8000-00000000000f", "bbbbbbbb-0000-4000-8000-00000000000f"
PAYLOADS = [
    ('{"patient_id":"' + ONE.upper() + '"}', True),
    ('{"note":"moved from bed of ' + ONE, True),  # cut short, another field
    ("0123abc" + ONE + "77", True),  # more hex digits around it
    ("aaaaaaaa-0000-4000-8000-0000" + ONE, True),  # follows the beginning of another id
    ('{"patient_id":"Ward-7"}', True),  # an id of another form
    ("ward-", False),
    ('{"patient_id":"' + OTHER + '"}', False),
    ('{"patient_id":"' + OTHER + '"}', False),  # repeated rows are kept as often
    ("", False),
    (None, False),
]


def test_only_rows_of_listed_patients_go(spark):
    rows = [(i, None if p is None else bytearray(p.encode())) for i, (p, _) in enumerate(PAYLOADS)]
    messages = spark.createDataFrame([*rows, rows[7]], "event_seq long, payload binary")
    versions = spark.createDataFrame([(1, ONE), (2, ONE.upper()), (3, OTHER), (4, None)], "surrogate_key long, patient_id string")
    facts = spark.createDataFrame([(10, 1), (11, 2), (12, 3), (13, None)], "fact_record_id long, patient_sk long")
    ids = spark.createDataFrame([(ONE.upper(),), ("WARD-7",), (None,), ("",)], "patient_id string")
    kept = without_patients(messages, versions, facts, ids)
    assert sorted(r[0] for r in kept[0].collect()) == sorted([i for i, (_, gone) in enumerate(PAYLOADS) if not gone] + [7])
    assert sorted(r[0] for r in kept[1].collect()) == [3, 4]
    assert sorted(r[0] for r in kept[2].collect()) == [12, 13]


def test_erasing_again_removes_nothing_and_used_folders_are_refused(spark, small_dir, tmp_path):
    target = str(tmp_path / "erased")
    ids = batch.ids_to_erase(spark, small_dir).checkpoint()
    first = {r.table_name: r for r in batch.erase_patients(spark, small_dir, ids, target).collect()}
    assert all(r.removed_rows > 0 for r in first.values())
    again = {r.table_name: r for r in batch.erase_patients(spark, target, ids).collect()}
    assert {k: (r.removed_rows, r.kept_rows) for k, r in again.items()} == {k: (0, r.kept_rows) for k, r in first.items()}
    with pytest.raises(ValueError):
        batch.erase_patients(spark, small_dir, ids, target)
