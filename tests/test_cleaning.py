"""Parsing, repair, de-duplication and replay of admission messages."""

from __future__ import annotations

import datetime as _dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stay_analytics import schemas
from stay_analytics.functions import columns
from stay_analytics.functions.columns import as_timestamp
from stay_analytics.operators import cleaning, modelling, quality, standards

UTC = _dt.timezone.utc
AS_OF = _dt.datetime(2024, 1, 29, 12, tzinfo=UTC)

# A made-up admission message; each case below changes some of its fields.
BASE = {
    "patient_id": "a",
    "gender": "Male",
    "age": 40,
    "department": "ICU",
    "admission_time": "2024-01-27T10:00:00",
    "discharge_time": "2024-01-28T10:00:00",
    "bed_id": 1,
    "hospital_id": 1,
}

KEPT = _dt.datetime(2024, 1, 27, 10)
CLAMPED = AS_OF.replace(tzinfo=None)

# (change to BASE, age, admission, stay hours, active)
CASES = [
    ({}, 40, KEPT, 24.0, False),
    ({"age": 100}, 100, KEPT, 24.0, False),
    ({"age": 101}, 61, KEPT, 24.0, False),
    ({"patient_id": None, "age": 101}, 84, KEPT, 24.0, False),
    ({"age": -1}, -1, KEPT, 24.0, False),
    ({"age": "42"}, None, KEPT, 24.0, False),
    ({"ward": "B"}, 40, KEPT, 24.0, False),
    ({"admission_time": "2024-01-30T00:00:00"}, 40, CLAMPED, -26.0, False),
    ({"admission_time": "junk"}, 40, CLAMPED, -26.0, False),
    ({"admission_time": "2024-01-27T10:00:00+02:00"}, 40, _dt.datetime(2024, 1, 27, 8), 26.0, False),
    ({"discharge_time": None}, 40, KEPT, None, False),
    ({"discharge_time": "2024-01-29T12:00:00"}, 40, KEPT, 50.0, False),
    ({"discharge_time": "2024-01-29T12:00:01"}, 40, KEPT, 50.000278, True),
    (
        {"admission_time": "2024-01-27T10:00:00.9", "discharge_time": "2024-01-27T10:00:01.1"},
        40,
        _dt.datetime(2024, 1, 27, 10, 0, 0, 900000),
        0.000278,
        False,
    ),
]


def _messages(spark, payloads):
    rows = [
        (i, 0, i, _dt.datetime(2024, 1, 28, tzinfo=UTC), p if p is None else bytearray(p))
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, schemas.MESSAGE_SCHEMA)


def _clean_with_measures(spark, payloads):
    silver = cleaning.clean_messages(_messages(spark, payloads), AS_OF)
    return silver.withColumns(modelling.stay_measures(as_timestamp(AS_OF))).orderBy("event_seq").collect()


def test_payload_cases(spark):
    payloads = [json.dumps({**BASE, **change}).encode() for change, *_ in CASES]
    rows = _clean_with_measures(spark, payloads)
    for (change, age, admission, stay, active), row in zip(CASES, rows):
        assert row.age == age, change
        assert row.admission_time == admission, change
        if stay is None:
            assert row.length_of_stay_hours is None, change
        else:
            assert row.length_of_stay_hours == pytest.approx(stay, abs=1e-6), change
        assert row.is_currently_admitted is active, change


def test_unreadable_payloads_give_null_fields(spark):
    # Made-up unreadable payloads: junk, empty, NULL, cut short, not objects.
    payloads = [b"junk", b"", None, b"   ", b'{"patient_id":"a","age":4', b"[1, 2]", b'"text"', b"null"]
    rows = _clean_with_measures(spark, payloads)
    for row in rows:
        assert row.patient_id is None and row.age is None and row.bed_id is None
        assert row.admission_time == CLAMPED
        assert row.length_of_stay_hours is None
        assert row.is_currently_admitted is False


def test_truncated_payloads_give_no_fields(spark):
    full = json.dumps({**BASE, "notes": "free text"}, separators=(",", ":"))
    cuts = [full[:i] for i in range(len(full))] + ["[" + full + "]", full.replace('"', "'")]
    rows = cleaning.parse_payload(_messages(spark, [c.encode() for c in cuts])).collect()
    for row in rows:
        assert all(row[f] is None for f in schemas.EVENT_FIELDS), row.event_seq


def test_malformed_reasons(spark):
    payloads = [None, b"", b" \n", b"junk", b"[1]", b'{"a":', b"<html></html>", b"{}", b'{"age":"x"}']
    report = quality.malformed_messages(_messages(spark, payloads)).orderBy("event_seq").collect()
    reasons = {r.event_seq: (r.reason, r.payload_bytes, r.payload_text) for r in report}
    assert reasons[0] == ("null", None, None)
    assert reasons[1] == ("empty", 0, "")
    assert reasons[2][0] == "empty"
    assert {reasons[i][0] for i in (3, 4, 5, 6)} == {"not_json_object"}
    assert 7 not in reasons and 8 not in reasons


# Made-up payload fragments, one field each.
FIELD_CASES = [
    ('{"bed_id": 12.0}', "bed_id", None),
    ('{"bed_id": 12}', "bed_id", 12),
    ('{"hospital_id": "3"}', "hospital_id", None),
    ('{"age": 1e2}', "age", None),
    ('{"age": 2147483648}', "age", None),
    ('{"age": -2147483648}', "age", -2147483648),
    ('{"Patient_ID": "x"}', "patient_id", None),
    ('{"patient_id": " Abé "}', "patient_id", " Abé "),
    ('{"department": "ICU "}', "department", "ICU "),
]


@pytest.mark.parametrize("text,field,expected", FIELD_CASES)
def test_field_types(spark, text, field, expected):
    row = cleaning.parse_payload(_messages(spark, [text.encode()])).first()
    assert row[field] == expected


# Made-up event time texts and the instant each means (None: rejected).
TIME_CASES = [
    ("2025-03-01T10:22:00", _dt.datetime(2025, 3, 1, 10, 22)),
    ("2025-03-01 10:22:00.123", _dt.datetime(2025, 3, 1, 10, 22, 0, 123000)),
    ("2025-03-01T10:22:00.123456Z", _dt.datetime(2025, 3, 1, 10, 22, 0, 123456)),
    ("2025-03-01T10:22:00+01:00", _dt.datetime(2025, 3, 1, 9, 22)),
    ("2025-03-01T10:22:00-05:30", _dt.datetime(2025, 3, 1, 15, 52)),
    ("1970-01-01T00:00:00", _dt.datetime(1970, 1, 1)),
    ("2025-02-30T10:00:00", None),
    ("2025-13-01T10:00:00", None),
    ("2025-03-01T24:00:00", None),
    ("03/04/2025 10:22", None),
    ("2025-03-01T10:22", None),
    ("2025-03-01T10:22:00.1234567", None),
    ("2025-03-01T10:22:00+0100", None),
    ("N/A", None),
    ("", None),
]


def test_event_times(spark):
    payloads = [json.dumps({"admission_time": t}).encode() for t, _ in TIME_CASES]
    rows = cleaning.parse_payload(_messages(spark, payloads)).orderBy("event_seq").collect()
    for (text, expected), row in zip(TIME_CASES, rows):
        assert row.admission_time == expected, text


def test_first_delivery_per_payload(spark):
    payloads = [b"x", b"y", b"x", None, None, b"X", b"x"]
    df = _messages(spark, payloads)
    out = cleaning.first_delivery_per_payload(df.unionByName(df)).collect()
    got = sorted(((bytes(r.payload) if r.payload is not None else None, r.event_seq) for r in out), key=repr)
    assert got == sorted([(b"x", 0), (b"y", 1), (None, 3), (b"X", 5)], key=repr)


text_values = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12),
)
int_values = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
time_values = st.one_of(
    st.none(),
    st.datetimes(
        min_value=_dt.datetime(1990, 1, 1), max_value=_dt.datetime(2030, 12, 31)
    ).map(lambda d: d.replace(tzinfo=UTC)),
)
silver_rows = st.lists(
    st.tuples(
        text_values, text_values, int_values, text_values, time_values, time_values, int_values, int_values
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=4, deadline=None)
@given(silver_rows)
def test_replay_round_trip(spark, rows):
    data = [(i, *r) for i, r in enumerate(rows)]
    silver = spark.createDataFrame(data, schemas.SILVER_SCHEMA)
    replayed = cleaning.encode_payload(silver)
    parsed = cleaning.parse_payload(replayed)
    assert sorted(map(tuple, parsed.collect()), key=repr) == sorted(map(tuple, silver.collect()), key=repr)


def test_replay_format(spark):
    # A made-up silver row with characters that need escaping.
    t = _dt.datetime(2025, 3, 1, 10, 0, 0, 5, tzinfo=UTC)
    silver = spark.createDataFrame(
        [(1, 'a"\\', None, 7, "Ünï", t, None, 3, None)], schemas.SILVER_SCHEMA
    )
    payload = bytes(cleaning.encode_payload(silver).first().payload)
    assert payload == (
        '{"patient_id":"a\\"\\\\","age":7,"department":"Ünï",'
        '"admission_time":"2025-03-01T10:00:00.000005","bed_id":3}'
    ).encode("utf-8")


def test_replayed_silver_is_clean(spark, small_dir):
    from stay_analytics.plans import batch

    silver = batch.clean_admissions_batch(spark, small_dir)
    again = cleaning.clean_messages(cleaning.encode_payload(silver), schemas.AS_OF_DEFAULT)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, silver.collect()), key=repr)


def test_latest_per_patient_survives_repartitioning(spark, small_dir):
    from stay_analytics.plans import batch

    silver = batch.clean_admissions_batch(spark, small_dir)
    one = modelling.latest_admissions(silver.repartition(1)).collect()
    many = modelling.latest_admissions(silver.repartition(7, "event_seq")).collect()
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, many), key=repr)
    ids = [r.patient_id for r in one]
    assert len(ids) == len(set(ids))


# Made-up deliveries: (event_seq, payload) with repeated payloads and NULLs.
_deliveries = st.lists(
    st.tuples(st.integers(min_value=0, max_value=50), st.one_of(st.none(), st.sampled_from([b"a", b"b", b"", b"A"]))),
    min_size=1,
    max_size=25,
)


@settings(max_examples=5, deadline=None)
@given(_deliveries)
def test_first_delivery_law(spark, deliveries):
    rows = [(seq, 0, seq, _dt.datetime(2025, 3, 1, tzinfo=UTC), p if p is None else bytearray(p)) for seq, p in deliveries]
    df = spark.createDataFrame(rows, schemas.MESSAGE_SCHEMA)
    out = cleaning.first_delivery_per_payload(df).collect()
    got = [((bytes(r.payload) if r.payload is not None else None), r.event_seq) for r in out]
    want = {}
    for seq, p in deliveries:
        want[p] = min(seq, want.get(p, seq))
    assert sorted(got, key=repr) == sorted(want.items(), key=repr)


def test_text_after_the_object_makes_a_message_unreadable(spark):
    """Payloads corrupted on purpose for this test; only the first two are sound."""
    sound = ['{"patient_id":"a","age":4}', ' {"patient_id":"b","age":4}\n']
    broken = [sound[0] + rest for rest in (" xyz", sound[0], "]", ",", "}", ',"x":{}', ',"v":{}')]
    payloads = [*map(str.encode, sound), *map(str.encode, broken), b'{"patient_id":"\xff"}']
    rows = spark.createDataFrame(
        [(i, bytearray(p)) for i, p in enumerate(payloads)], "event_seq long, payload binary"
    )
    parsed = {r.event_seq: r.patient_id for r in cleaning.parse_payload(rows).collect()}
    assert [parsed[i] for i in range(len(payloads))] == ["a", "b"] + [None] * (len(payloads) - 2)
    reasons = rows.select("event_seq", cleaning.unreadable_reason("payload").alias("r")).collect()
    assert {r.event_seq for r in reasons if r.r == "not_json_object"} == set(range(2, len(payloads)))


def test_time_with_a_final_newline_is_not_a_time(spark):
    """The time text is made up for this test."""
    rows = spark.createDataFrame([("2025-03-01T10:00:00\n",), ("2025-03-01T10:00:00",)], "t string")
    assert [r[0] is None for r in rows.select(columns.parse_event_time("t")).collect()] == [True, False]


def test_null_and_its_text_have_different_keys(spark):
    rows = spark.createDataFrame([(None,), ("<null>",), ("-",)], "d string")
    assert rows.select(columns.surrogate_key("d").alias("k")).distinct().count() == 3


def test_standard_values_stay_as_they_are(spark):
    """The values are made up for this test."""
    rows = [
        (1, " ABC ", "m", 0, " icu ", None, None, 500, 7),
        (2, None, " FEMALE", 100, "Icus", None, None, 501, 0),
        (3, "", "x", 101, "", None, None, 0, 8),
        (3, None, None, None, None, None, None, None, None),
    ]
    once = standards.standardise(spark.createDataFrame(rows, schemas.SILVER_SCHEMA))
    got = [(r.patient_id, r.gender, r.age, r.department, r.bed_id, r.hospital_id, r.rejected) for r in once.collect()]
    assert got == [
        ("abc", "Male", None, "ICU", 500, 7, ["age"]),
        (None, "Female", 100, None, None, None, ["department", "bed_id", "hospital_id"]),
        ("", None, None, None, None, None, ["gender", "age", "department", "bed_id", "hospital_id"]),
        (None, None, None, None, None, None, []),
    ]
    twice = standards.standardise(once)
    assert twice.drop("rejected").collect() == once.drop("rejected").collect()
    assert all(r.rejected == [] for r in twice.collect())


def test_a_rest_that_closes_the_object_is_no_json(spark):
    """Payloads corrupted on purpose for this test."""
    broken = [b'{"age":1},"end":true} junk', b'{"age":1}] junk', b'{"age":1},{"age":2}', b'{"age":1}\xff', "{'age':1}".encode()]
    rows = cleaning.parse_payload(_messages(spark, broken)).collect()
    assert all(r.age is None for r in rows)
    assert quality.malformed_messages(_messages(spark, broken)).count() == len(broken)
    bronze = cleaning.decode_payload(_messages(spark, broken), ("event_seq",))
    assert cleaning.parse_payload(bronze, "healthcare_event_payload").where("age is not null").count() == 0
