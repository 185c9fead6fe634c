"""Event validation and repair of recoverable errors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.sql import quoted, with_column_computed_once, with_exprs
from logweir.functions.times import parse_instant
from logweir.schemas import NO_CORRELATION_ID

# Accepted log levels (case-insensitive).
LEVELS = ("DEBUG", "INFO", "WARN", "WARNING", "ERROR")

# Errors detected while parsing a log line.
NOT_AN_OBJECT = "not_a_json_object"
STATUS_OUT_OF_RANGE = "status_out_of_range"

# Fields that determine whether an event is valid.
CHECKED_FIELDS = ("timestamp", "service_name", "level", "correlation_id")


def validate_events(events: DataFrame) -> DataFrame:
    """Add ``event_time_ms`` and ``reason``, the first validation error or null. Values are not trimmed.

    For events decoded from bytes or lines, ``decode_error`` takes precedence over other errors.
    """
    decode_clause = (
        "WHEN decode_error IS NOT NULL THEN decode_error"
        if "decode_error" in events.columns
        else ""
    )
    reason = f"""CASE {decode_clause}
        WHEN nvl(correlation_id, '') = '' THEN 'missing_correlation_id'
        WHEN nvl(service_name, '') = '' THEN 'missing_service_name'
        WHEN upper(nvl(level, '')) NOT IN {LEVELS} THEN concat('invalid_level:', nvl(level, ''))
        WHEN event_time_ms IS NULL THEN concat('bad_timestamp:', nvl(timestamp, ''))
    END"""
    return with_exprs(
        with_column_computed_once(events, "event_time_ms", parse_instant("timestamp")),
        reason=reason,
    )


def flag_future_events(validated: DataFrame, max_ahead_ms: int) -> DataFrame:
    """Set ``reason`` on otherwise valid events more than ``max_ahead_ms`` ahead of their ingest time, if present.

    A single future-dated event would otherwise advance the watermark and make all subsequent events late.
    """
    is_future = f"ingest_ts_ms > 0 AND event_time_ms - {max_ahead_ms} > ingest_ts_ms"
    future_reason = (
        f"CASE WHEN {is_future} THEN concat('future_timestamp:', timestamp) END"
    )
    return with_exprs(validated, reason=f"coalesce(reason, {future_reason})")


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the events that passed validation, with ``level`` in upper case."""
    return with_exprs(
        validated.filter("reason IS NULL").drop("reason"), level="upper(level)"
    )


def valid_events(events: DataFrame) -> DataFrame:
    """Validate events and return the valid ones. Skips enrichment, so few columns need to be read."""
    return filter_valid(validate_events(events))


def reason_class(reason: str) -> str:
    """Build a SQL expression that strips the offending value from ``reason``, for counting errors by type."""
    return f"substring_index({reason}, ':', 1)"


def repair_events(events: DataFrame) -> DataFrame:
    """Fix common producer errors: empty id, padded or nonstandard level, timestamp without 'T' or a time zone."""
    level = "upper(trim(level))"
    iso_timestamp = "replace(timestamp, ' ', 'T')"
    return with_exprs(
        events,
        correlation_id=f"if(correlation_id = '', {quoted(NO_CORRELATION_ID)}, correlation_id)",
        level=f"if({level} IN ('CRITICAL', 'FATAL'), 'ERROR', {level})",
        timestamp=f"concat({iso_timestamp}, if({parse_instant(iso_timestamp)} IS NULL, 'Z', ''))",
    )
