"""Column expressions shared by every layer."""

from stay_analytics.functions.columns import (
    as_timestamp,
    event_date,
    h60,
    hour_start,
    hours_between,
    is_active,
    key_text,
    parse_event_time,
    record_hash,
    surrogate_key,
    utc_date,
)

__all__ = [
    "as_timestamp",
    "event_date",
    "h60",
    "hour_start",
    "hours_between",
    "is_active",
    "key_text",
    "parse_event_time",
    "record_hash",
    "surrogate_key",
    "utc_date",
]
