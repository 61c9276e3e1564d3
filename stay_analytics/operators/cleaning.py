"""Bronze to silver: decode, parse, repair and de-duplicate admission messages.

One set of functions serves batch and streaming: every step here is a
projection or, for de-duplication, an aggregation that Spark pre-aggregates
on the map side, so a payload or id copied many times never lands whole in
one task.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stay_analytics import schemas
from stay_analytics.functions.columns import (
    as_timestamp,
    h60,
    parse_event_time,
)

# JSON reader options: strict JSON, so single-quoted pseudo-JSON is not read.
JSON_OPTIONS = {"allowSingleQuotes": "false"}

# Age repair: ages above AGE_LIMIT become 1 + (h60(patient_id) mod AGE_FILL).
AGE_LIMIT = 100
AGE_FILL = 90
NULL_KEY_TEXT = "<null>"


def payload_text(payload: Column | str = "payload") -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.make_valid_utf8(c.cast(T.StringType()))


def decode_payload(df: DataFrame, keep: tuple[str, ...] = ("event_seq", "arrival_ts")) -> DataFrame:
    """Bronze rows: the payload as text, unchanged, beside the kept columns."""
    return df.select(*keep, payload_text("payload").alias("healthcare_event_payload"))


# Name of a field that no message can contain, as every process draws its own.
_CLOSING = f"closing_{uuid.uuid4().hex}"
_READ_SCHEMA = T.ArrayType(T.StructType([*schemas.PAYLOAD_SCHEMA.fields, T.StructField(_CLOSING, T.BooleanType())]))


def read_json(text: Column) -> Column:
    """The text and a closing object, read as one JSON array; see :func:`is_whole_object`.

    Spark's JSON functions ignore what follows the first value.  Inside an array
    any such rest spoils the syntax, adds an element or hides the closing object.
    """
    closed = F.concat(F.lit("["), text, F.lit(f',{{"{_CLOSING}":true}}]'))
    return F.from_json(closed, _READ_SCHEMA, JSON_OPTIONS)


def is_whole_object(text: Column, read: Column) -> Column:
    """True when the text, read by :func:`read_json`, is one JSON object and nothing else; never NULL.

    U+FFFD stands for bytes that were not UTF-8; a text with it is no valid JSON.
    """
    closed = (F.size(read) == 2) & F.get(read, F.lit(1)).getField(_CLOSING)
    starts = F.ltrim(text).startswith("{") | text.rlike(r"^\s+\{")
    return F.coalesce(starts & closed & ~text.contains("\ufffd"), F.lit(False))


def unreadable_reason(payload: Column | str = "payload") -> Column:
    """Why a payload cannot be read as a JSON object, or NULL when it can.

    ``null`` for a NULL payload, ``empty`` for zero bytes or only white space,
    ``not_json_object`` for anything else that is not one JSON object.
    """
    text = payload_text(payload)
    return reason_of(text, is_whole_object(text, read_json(text)))


def reason_of(text: Column, is_object: Column) -> Column:
    """:func:`unreadable_reason` from decoded text and its object test."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text.rlike(r"^\s*$"), F.lit("empty"))
        .when(~is_object, F.lit("not_json_object"))
    )


def parse_fields(
    df: DataFrame,
    text: Column,
    keep: tuple[str, ...] | list[str] = ("event_seq",),
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """``keep`` columns plus the eight event fields parsed from ``text``, no repair.

    Field names match case-sensitively; unknown fields are ignored; a field
    of the wrong type (a string for a number, a fraction for an integer, an
    integer out of range) is NULL on its own; text that is not one JSON
    object gives eight NULLs.  ``extra`` adds columns computed from the
    payload text, available as ``_text``.

    The JSON is parsed once per row in a projection of its own and the fields
    are read from the result in a later one, so neither the parse nor the object
    test ``_obj`` is repeated for every field.
    """
    keep = list(keep)
    read = df.select(*keep, text.alias("_text")).select("*", read_json(F.col("_text")).alias("_read"))
    first = read.select(
        *keep,
        "_text",
        is_whole_object(F.col("_text"), F.col("_read")).alias("_obj"),
        F.get("_read", F.lit(0)).alias("_s"),
    )
    fields = []
    for f in schemas.PAYLOAD_SCHEMA.fields:
        c = F.col("_s").getField(f.name)
        if f.name in ("admission_time", "discharge_time"):
            c = parse_event_time(c)
        fields.append(F.when(F.col("_obj"), c).alias(f.name))
    more = [c.alias(name) for name, c in (extra or {}).items()]
    return first.select(*keep, *fields, *more)


def parse_payload(
    df: DataFrame,
    text_col: str | None = None,
    keep: tuple[str, ...] = ("event_seq",),
) -> DataFrame:
    """Raw messages to typed event fields, one row per message, no repair.

    Reads the binary ``payload`` column, or ``text_col`` when the payload has
    already been decoded (as in bronze).
    """
    return parse_fields(df, F.col(text_col) if text_col else payload_text("payload"), keep)


def repaired_age(age: Column | str = "age", key: Column | str = "patient_id") -> Column:
    """Ages above 100 become 1 + (h60(patient_id) mod 90); others are kept.

    Hashing the id instead of drawing a random number keeps a replayed
    message's age stable, so it causes no false history version.
    """
    a = F.col(age) if isinstance(age, str) else age
    k = F.col(key) if isinstance(key, str) else key
    fill = (F.lit(1) + h60(F.coalesce(k, F.lit(NULL_KEY_TEXT))) % F.lit(AGE_FILL)).cast(
        T.IntegerType()
    )
    return F.when(a > F.lit(AGE_LIMIT), fill).otherwise(a)


def clamped_time(ts: Column | str, as_of: Column) -> Column:
    """A NULL or future time becomes ``as_of``; earlier times are kept."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.when(c.isNull() | (c > as_of), as_of).otherwise(c)


def repair(df: DataFrame, as_of: _dt.datetime | Column | None = None) -> DataFrame:
    """The two silver repairs: clamp admission time, replace impossible ages.

    Discharge time is never changed, so a clamped stay may end before it
    starts.  No other value is changed and no row is removed.  Without an
    ``as_of`` the processing time is used, as a live stream does.
    """
    now = F.current_timestamp() if as_of is None else as_timestamp(as_of)
    return df.withColumns(
        {
            "admission_time": clamped_time("admission_time", now),
            "age": repaired_age("age", "patient_id"),
        }
    )


def clean_messages(
    df: DataFrame,
    as_of: _dt.datetime | Column | None = None,
    text_col: str | None = None,
    keep: tuple[str, ...] = ("event_seq",),
) -> DataFrame:
    """Parse and repair messages into silver rows, one per input row."""
    return repair(parse_payload(df, text_col=text_col, keep=keep), as_of)


def align_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add each missing column of ``schema`` as a typed NULL; keep extras."""
    present = set(df.columns)
    missing = [
        F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
        if f.name not in present
    ]
    return df.select("*", *missing) if missing else df


def ward_field(text: Column, is_object: Column) -> Column:
    """The payload's ward field when it is a JSON string, else NULL.

    Numbers, objects, JSON null, absent fields and unreadable payloads give
    NULL.  The payload is read as a variant so the field's JSON type is known.
    """
    v = F.when(is_object, F.try_parse_json(text))
    ward = F.try_variant_get(v, "$.ward", "variant")
    return F.when(
        F.schema_of_variant(ward) == F.lit("STRING"),
        F.try_variant_get(v, "$.ward", "string"),
    )


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per ``event_seq``: rows with the same id are exact copies."""
    return df.dropDuplicates(["event_seq"])


def first_delivery_per_payload(df: DataFrame) -> DataFrame:
    """Keep, for each distinct payload, its row with the lowest ``event_seq``.

    Payloads compare byte for byte; all NULL payloads form one group.  The
    minimum is taken over a struct led by ``event_seq``, which Spark
    pre-aggregates in every map task, so a payload copied a million times
    costs one row per task in the shuffle.
    """
    cols = [c for c in df.columns if c != "payload"]
    first = F.min(F.struct(*[F.col(c) for c in cols])).alias("first")
    return df.groupBy("payload").agg(first).select(
        *[F.col("first").getField(c).alias(c) for c in cols], "payload"
    ).select(*df.columns)


# Replay format: no white space, NULL fields left out, UTC times with six
# fraction digits and no zone.
REPLAY_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def replay_payload() -> Column:
    """Silver fields as UTF-8 JSON bytes, for replay into the stream."""
    fields = [F.col(name) for name in schemas.EVENT_FIELDS]
    return F.encode(F.to_json(F.struct(*fields), REPLAY_JSON_OPTIONS), "UTF-8")


def encode_payload(df: DataFrame, keep: tuple[str, ...] = ("event_seq",)) -> DataFrame:
    """Turn silver rows back into messages: ``keep`` columns plus ``payload``."""
    return df.select(*keep, replay_payload().alias("payload"))
