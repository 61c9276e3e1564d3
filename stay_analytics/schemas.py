"""Declared schemas of every layer.  All columns are nullable."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Load time used by the batch jobs when the caller passes none.
AS_OF_DEFAULT = _dt.datetime(2025, 3, 30, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Patient id that senders use for everybody they can't identify.
UNIDENTIFIED_PATIENT = "00000000-0000-0000-0000-000000000000"

# Raw messages as a message bus delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("event_seq", T.LongType()),
        T.StructField("partition_no", T.IntegerType()),
        T.StructField("partition_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

# The eight fields of one admission event, as JSON carries them.  Times stay
# text here; they are validated and converted separately.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("department", T.StringType()),
        T.StructField("admission_time", T.StringType()),
        T.StructField("discharge_time", T.StringType()),
        T.StructField("bed_id", T.IntegerType()),
        T.StructField("hospital_id", T.IntegerType()),
    ]
)

EVENT_FIELDS = [f.name for f in PAYLOAD_SCHEMA.fields]

# Bronze: the payload text, unparsed, with its message id and arrival time.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("event_seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("healthcare_event_payload", T.StringType()),
    ]
)

# Silver: one typed, repaired row per message.
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("event_seq", T.LongType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("department", T.StringType()),
        T.StructField("admission_time", T.TimestampType()),
        T.StructField("discharge_time", T.TimestampType()),
        T.StructField("bed_id", T.IntegerType()),
        T.StructField("hospital_id", T.IntegerType()),
    ]
)

SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# Silver as newer producers write it, with the optional ward field.
SILVER_WARD_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields + [T.StructField("ward", T.StringType())]
)

PATIENT_DIM_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("effective_from", T.TimestampType()),
        T.StructField("surrogate_key", T.LongType()),
        T.StructField("effective_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)

PATIENT_DIM_COLUMNS = [f.name for f in PATIENT_DIM_SCHEMA.fields]

DEPARTMENT_DIM_SCHEMA = T.StructType(
    [
        T.StructField("surrogate_key", T.LongType()),
        T.StructField("department", T.StringType()),
        T.StructField("hospital_id", T.IntegerType()),
    ]
)

DEPARTMENT_DIM_COLUMNS = [f.name for f in DEPARTMENT_DIM_SCHEMA.fields]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("fact_record_id", T.LongType()),
        T.StructField("patient_sk", T.LongType()),
        T.StructField("department_sk", T.LongType()),
        T.StructField("admission_time", T.TimestampType()),
        T.StructField("discharge_time", T.TimestampType()),
        T.StructField("admission_date", T.DateType()),
        T.StructField("length_of_stay_hours", T.DoubleType()),
        T.StructField("is_currently_admitted", T.BooleanType()),
        T.StructField("bed_id", T.IntegerType()),
        T.StructField("record_ingestion_timestamp", T.TimestampType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Stay facts that also name their source message.
TRACED_FACT_COLUMNS = (
    ["fact_record_id", "patient_id", "event_seq"] + FACT_COLUMNS[1:]
)
