"""Helpers for epoch-millisecond timestamps. Everything is UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from logweir.functions.numbers import floor_to

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Require a date, a time with seconds and a zone offset. Spark's own cast is much more lenient.
_ISO_8601_PATTERN = r"^\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:[0-5]\d)\z"


def parse_instant(text: str) -> str:
    """Parse an ISO 8601 timestamp to epoch milliseconds, truncating finer precision. Return null if malformed."""
    return f"CASE WHEN {text} RLIKE r'{_ISO_8601_PATTERN}' THEN unix_millis(try_cast({text} AS timestamp_ltz)) END"


def _format_time_field(
    epoch_ms: str, unit_ms: int, period_ms: int, width: int = 2
) -> str:
    return f"lpad(string(pmod({epoch_ms}, {period_ms}) div {unit_ms}), {width}, '0')"


def format_instant(epoch_ms: str) -> str:
    """Format epoch milliseconds as ``YYYY-MM-DDThh:mm:ss.ffffffZ``, omitting the fraction if it is zero."""
    time_fields = ", ".join(
        _format_time_field(epoch_ms, unit_ms, period_ms)
        for unit_ms, period_ms in ((HOUR, DAY), (MINUTE, HOUR), (SECOND, MINUTE))
    )
    fraction = f"if({epoch_ms} % {SECOND} = 0, '', concat('.', {_format_time_field(epoch_ms, 1, SECOND, width=3)}, '000'))"
    return f"concat({utc_day(epoch_ms)}, 'T', concat_ws(':', {time_fields}), {fraction}, 'Z')"


def utc_day(epoch_ms: str) -> str:
    """Format epoch milliseconds as ``YYYY-MM-DD``."""
    return f"string(date_from_unix_date(int({floor_to(epoch_ms, DAY)} div {DAY})))"


def utc_hour(epoch_ms: str) -> str:
    """Format epoch milliseconds as ``YYYY-MM-DD--HH``, the name of an archive partition directory."""
    return (
        f"concat({utc_day(epoch_ms)}, '--', {_format_time_field(epoch_ms, HOUR, DAY)})"
    )


def to_epoch_ms(text: str) -> int:
    """Convert an ISO 8601 date or datetime job parameter to epoch milliseconds, assuming UTC if it has no zone."""
    parsed = datetime.fromisoformat(text)
    return (parsed.replace(tzinfo=parsed.tzinfo or timezone.utc) - _EPOCH) // timedelta(
        milliseconds=1
    )


def to_datetime(epoch_ms: int) -> datetime:
    """Convert a job parameter in epoch milliseconds to a timezone-aware UTC datetime."""
    return _EPOCH + timedelta(milliseconds=epoch_ms)
