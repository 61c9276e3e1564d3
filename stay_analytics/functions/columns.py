"""Scalar column functions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  None depends on the session time zone: times are handled as
UTC instants through epoch microseconds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text written for a NULL attribute inside a record hash.
HASH_NULL_TEXT = "NA"

# Separator between hashed parts.
KEY_SEPARATOR = "||"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000

# Accepted event time text: date, 'T' or one space, time, an optional
# fraction of 1 to 6 digits and an optional 'Z' or +HH:MM / -HH:MM offset.
EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_timestamp(value: _dt.datetime | str | Column) -> Column:
    """A timestamp literal for a Python datetime, ISO text or a column.

    Naive datetimes and text without an offset are taken as UTC.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        text = value if value.endswith("Z") or "+" in value[10:] else value + "Z"
        return F.lit(text).cast(T.TimestampType())
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def h60(text: Column | str) -> Column:
    """First 15 hex digits of the SHA-256 of the UTF-8 text, as a bigint.

    NULL for a NULL input, so callers write NULL parts as text first.
    """
    return F.conv(F.substring(F.sha2(_col(text), 256), 1, 15), 16, 10).cast(
        T.LongType()
    )


def key_text(c: Column | str) -> Column:
    """A key part as text, marked so that NULL differs from every text."""
    return F.coalesce(F.concat(F.lit("="), _col(c).cast(T.StringType())), F.lit("-"))


def surrogate_key(*parts: Column | str) -> Column:
    """A repeatable bigint key: h60 of the parts joined by ``||``.

    The same parts give the same key on every run and cluster, unlike
    ``monotonically_increasing_id``, which depends on partitioning.  Pass
    timestamps through :func:`unix_micros_text` first.
    """
    return h60(F.concat_ws(KEY_SEPARATOR, *[key_text(p) for p in parts]))


def unix_micros_text(ts: Column | str) -> Column:
    """Epoch microseconds of a timestamp, for use as a key part."""
    return F.unix_micros(_col(ts))


def record_hash(*cols: Column | str) -> Column:
    """Lowercase hex SHA-256 of the attributes joined by ``||``, NULL as NA.

    A NULL and the literal text NA hash alike, so change detection compares
    the columns themselves.
    """
    parts = [F.coalesce(_col(c).cast(T.StringType()), F.lit(HASH_NULL_TEXT)) for c in cols]
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *parts), 256)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast(T.IntegerType())
    )


event_date = utc_date


def trimmed(text: Column | str) -> Column:
    """The text without outer white space of any kind, no-break spaces included."""
    return F.regexp_replace(_col(text), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour that contains the instant."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from start to end, each first cut to whole seconds.

    NULL when either end is NULL; negative when end precedes start.
    """
    return (
        F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))
    ).cast(T.DoubleType()) / F.lit(3600.0)


def exact_hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from start to end with microsecond precision, as a double."""
    return (
        F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    ).cast(T.DoubleType()) / F.lit(float(_MICROS_PER_HOUR))


def is_active(end: Column | str, as_of: Column) -> Column:
    """True when the discharge lies strictly after ``as_of``; never NULL."""
    return F.coalesce(_col(end) > as_of, F.lit(False))


def parse_event_time(text: Column | str) -> Column:
    """Event time text to a UTC timestamp, or NULL when it is not valid.

    Accepts ``yyyy-MM-dd``, ``T`` or one space, ``HH:mm:ss``, an optional
    fraction of one to six digits and an optional ``Z`` or ``+HH:MM`` /
    ``-HH:MM`` offset; text without an offset is UTC.  Other text and
    impossible dates or times (February 30, month 13, hour 24) give NULL.
    """
    t = _col(text)
    date = F.regexp_extract(t, EVENT_TIME_PATTERN, 1)
    clock = F.regexp_extract(t, EVENT_TIME_PATTERN, 2)
    zone = F.regexp_extract(t, EVENT_TIME_PATTERN, 3)
    normalised = F.concat(
        date, F.lit("T"), clock, F.when(zone == "", F.lit("Z")).otherwise(zone)
    )
    return F.when(t.rlike(EVENT_TIME_PATTERN), normalised.try_cast(T.TimestampType()))
