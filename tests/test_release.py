"""De-identified stays: no small groups, coded patients, coarse values."""

from __future__ import annotations

from collections import defaultdict

from stay_analytics.operators.release import deidentified_stays

# Made-up stays: patient, gender, age, department, hours of stay.
STAYS = [(f"p{i}", "Female", 40 + i, "ICU", 49.0) for i in range(5)]
STAYS += [("p0", "Female", 44, "ICU", -1.0), (None, "Female", 41, "ICU", None)]  # kept with their group
STAYS += [(f"q{i % 4}", "Male", 95 + i, "ICU", 10.0) for i in range(8)]  # many stays, but four patients
STAYS += [(f"r{i}", None, -3 if i % 2 else None, None, 24.0) for i in range(5)]  # NULL groups with NULL
STAYS += [(None, "Male", 20, "Surgery", 1.0)] * 9


def test_small_groups_are_held_back_and_codes_need_the_secret(spark):
    table = spark.createDataFrame(STAYS, "patient_id string, gender string, age int, department string, length_of_stay_hours double")
    got = deidentified_stays(table, "made-up secret").collect()
    groups = defaultdict(list)
    for r in got:
        groups[r["gender"], r["age_band"], r["department"]].append((r["patient_code"], r["stay_days"]))
    assert {k: len(v) for k, v in groups.items()} == {("Female", 40, "ICU"): 7, (None, None, None): 5}
    women = groups["Female", 40, "ICU"]
    assert sorted((d for _, d in women), key=repr) == [-1, 2, 2, 2, 2, 2, None]
    codes = {code for code, _ in women if code}
    assert len(codes) == 5 and sum(code is None for code, _ in women) == 1
    assert codes == {r["patient_code"] for r in deidentified_stays(table, "made-up secret").where("gender = 'Female'").collect()} - {None}
    assert not codes & {r["patient_code"] for r in deidentified_stays(table, "another").collect()}
