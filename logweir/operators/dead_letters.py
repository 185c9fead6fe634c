"""Dead-letter records for invalid and late events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.sql import exprs
from logweir.operators.validation import reason_class
from logweir.schemas import DEAD_LETTER, EVENT

INVALID = "invalid"
LATE = "late"
MAX_DETAIL_CHARS = 500


def _to_dead_letters(df: DataFrame, **column_exprs: str) -> DataFrame:
    """Project onto the dead-letter schema using ``column_exprs`` and any source metadata columns in ``df``."""
    metadata_cols = {
        "host",
        "ingest_ts_ms",
        "record_id",
        "partition_no",
        "record_offset",
    }.intersection(df.columns)
    column_exprs = {
        "service": "service_name",
        "cid": "correlation_id",
        **{name: name for name in metadata_cols},
        **column_exprs,
    }
    projection = [
        f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in DEAD_LETTER.items()
    ]
    return df.selectExpr(*projection)


def build_invalid_dead_letters(validated: DataFrame) -> DataFrame:
    """Build a dead letter for each event that failed validation.

    ``detail`` is a short, human-readable, single-line summary. The full event and the payload, if any,
    are also stored so the dead letter can be replayed. ``raw_len`` is the length of the source payload
    or line, falling back to the event's JSON size when it has neither.
    """
    event_expr = (
        f"CASE WHEN service_name IS NOT NULL THEN struct({', '.join(EVENT)}) END"
    )
    payload_expr = "payload" if "payload" in validated.columns else "binary(NULL)"
    raw_len_expr = (
        "raw_len"
        if "raw_len" in validated.columns
        else f"octet_length(to_json({event_expr}))"
    )
    detail_expr = f"coalesce(to_json({event_expr}), concat('undecodable bytes ', hex({payload_expr})), 'no payload')"
    return _to_dead_letters(
        validated.filter("reason IS NOT NULL"),
        kind=f"'{INVALID}'",
        reason="reason",
        raw_len=raw_len_expr,
        detail=rf"""translate(left({detail_expr}, {MAX_DETAIL_CHARS}), '"\n', '\' ')""",
        payload=payload_expr,
        event=event_expr,
    )


def build_late_dead_letters(late_logs: DataFrame, behind: str = "NULL") -> DataFrame:
    """Build a dead letter for each late log. ``behind`` is SQL for its lag behind stream time, if known exactly."""
    return _to_dead_letters(
        late_logs,
        kind=f"'{LATE}'",
        reason="'late_event'",
        event_time_ms="event_time_ms",
        behind_ms=behind,
    )


def build_dead_letters(validated: DataFrame, late_logs: DataFrame) -> DataFrame:
    """Union the invalid and late dead letters for a single dead-letter queue."""
    return build_invalid_dead_letters(validated).unionByName(
        build_late_dead_letters(late_logs)
    )


def summarize_dead_letters_by_host(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters by reason class and host, with the first and last ingest time."""
    return dead_letters.groupBy(
        *exprs(f"{reason_class('reason')} AS reason", "host")
    ).agg(
        *exprs(
            "count(*) AS dead_letters",
            "min(ingest_ts_ms) AS first_ms",
            "max(ingest_ts_ms) AS last_ms",
        )
    )
