"""Per-record late data detection that is independent of batch boundaries.

Stream time is the maximum event time seen before a log arrives. Spark's built-in watermark advances
only between batches and drops late rows silently; here every late log can be reported.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from logweir.functions.numbers import floor_to
from logweir.functions.sql import exprs, with_exprs
from logweir.functions.times import SECOND
from logweir.operators.metrics import (
    MAX_OUT_OF_ORDER_MS,
    TUMBLING,
    WindowKind,
    tick_interval_ms,
)
from logweir.operators.ordered import (
    max_before,
    cumulative_sum,
    with_bisect_right,
    with_running_aggregates,
)

# Up to this many ticks (over half a day), stream time advances are embedded in the query plan as literals.
MAX_LISTED_TICKS = 10_000

LATENESS_SETTINGS_S = (0, 10, 30, 60, 300)


def with_stream_time(
    logs: DataFrame,
    arrival_cols: Sequence[str],
    initial_stream_time_ms: int | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``seen_ms``, the maximum event time among earlier arrivals; null for the very first log.

    ``initial_stream_time_ms`` is the stream time reached before any of ``logs`` arrived.
    """
    timed_logs = with_running_aggregates(
        logs, [], arrival_cols, row_count, seen_ms=max_before("event_time_ms")
    )
    return (
        timed_logs
        if initial_stream_time_ms is None
        else with_exprs(
            timed_logs, seen_ms=f"greatest(seen_ms, {initial_stream_time_ms}L)"
        )
    )


def with_window_time(
    logs: DataFrame,
    arrival_cols: Sequence[str],
    windows: Sequence[WindowKind],
    initial_stream_time_ms: int | None = None,
    max_ticks: int = MAX_LISTED_TICKS,
) -> tuple[DataFrame, int | None]:
    """Add a ``seen_ms`` just precise enough to tell which ``windows`` had closed; also return the maximum event time.

    Windows close only on ticks, so only the first arrival to reach each tick matters. That list scales
    with the time span rather than the log volume, and each log is looked up in it by binary search,
    without a shuffle. Input spanning more than ``max_ticks`` falls back to sorting by arrival order.
    """
    arrival_key = f"struct({', '.join(arrival_cols)})"
    ticks = logs.groupBy(
        *exprs(f"{floor_to('event_time_ms', tick_interval_ms(windows))} AS tick_ms")
    ).agg(
        *exprs(f"min({arrival_key}) AS reached_at", "max(event_time_ms) AS newest_ms")
    )
    tick_rows = ticks.take(max_ticks + 1)
    if len(tick_rows) > max_ticks:
        row_count, max_event_time_ms = logs.selectExpr(
            "count(*)", "max(event_time_ms)"
        ).first()
        return (
            with_stream_time(logs, arrival_cols, initial_stream_time_ms, row_count),
            max_event_time_ms,
        )

    positions, stream_times = _stream_time_advances(tick_rows, initial_stream_time_ms)
    timeline_cols = {
        "_places": F.from_json(
            F.lit(json.dumps(positions)), ArrayType(ticks.schema["reached_at"].dataType)
        ),
        "_times": F.from_json(F.lit(json.dumps(stream_times)), "array<bigint>"),
    }
    # A log that advances stream time sees its own tick here. This is safe because its windows end after its event time.
    indexed_logs = with_bisect_right(
        logs.withColumns(timeline_cols),
        "_reached",
        "_places",
        arrival_key,
        len(positions),
    )
    timed_logs = with_exprs(indexed_logs, seen_ms="_times[_reached]").drop(
        "_reached", *timeline_cols
    )
    return timed_logs, max((tick.newest_ms for tick in tick_rows), default=None)


def _stream_time_advances(
    ticks: Sequence[Row], initial_stream_time_ms: int | None
) -> tuple[list[dict], list[int | None]]:
    """Return the sorted arrival positions where stream time advances, and its value initially and after each one."""
    positions = []
    stream_times = [initial_stream_time_ms]
    for tick in sorted(ticks, key=lambda tick: tick.reached_at):
        if stream_times[-1] is None or tick.tick_ms > stream_times[-1]:
            positions.append(tick.reached_at.asDict())
            stream_times.append(tick.tick_ms)
    return positions, stream_times


def _overdue_ms(window: WindowKind) -> str:
    """Return SQL for how far stream time was past the end of a log's last window when the log arrived."""
    return (
        f"(seen_ms - {floor_to('event_time_ms', window.slide_ms)} - {window.size_ms})"
    )


def _is_late(window: WindowKind) -> str:
    return f"{_overdue_ms(window)} >= {window.grace_ms}"


def late_logs(timed_logs: DataFrame, window: WindowKind = TUMBLING) -> DataFrame:
    """Return the logs that arrived after all their windows of the given kind had closed."""
    return timed_logs.filter(_is_late(window))


def lateness_profile(
    logs: DataFrame,
    arrival_cols: Sequence[str],
    settings_s: Sequence[int] = LATENESS_SETTINGS_S,
) -> DataFrame:
    """Count the logs per service that would be dropped under each allowed-lateness setting."""
    windows_by_lateness = {
        seconds: replace(TUMBLING, lateness_ms=seconds * SECOND)
        for seconds in settings_s
    }
    timed_logs, _ = with_window_time(
        logs, arrival_cols, list(windows_by_lateness.values())
    )
    late_count_exprs = ", ".join(
        f"({seconds}, count_if({_is_late(window)}))"
        for seconds, window in windows_by_lateness.items()
    )
    return (
        timed_logs.groupBy("service_name")
        .agg(*exprs("count(*) AS events", f"array({late_count_exprs}) AS losses"))
        .selectExpr("service_name", "events", "inline(losses) AS (lateness_s, late)")
        .selectExpr(
            "service_name",
            "lateness_s",
            "events",
            "late",
            "late / events AS late_share",
        )
    )


def fast_clock_damage(
    logs: DataFrame,
    arrival_cols: Sequence[str],
    tolerance_ms: int = MAX_OUT_OF_ORDER_MS,
) -> DataFrame:
    """Count, per host with a fast clock, its future-dated logs and the logs made late solely by that clock skew.

    An event time more than ``tolerance_ms`` ahead of ingest time advances stream time and closes windows
    early for all hosts. Each dropped log is attributed to the host that had set the stream time when it arrived.
    """
    logs_with_skew = with_exprs(logs, ahead_ms="event_time_ms - ingest_ts_ms")
    is_future_dated = f"ahead_ms > {tolerance_ms}"
    timed_logs = with_running_aggregates(
        logs_with_skew,
        [],
        arrival_cols,
        seen_ms=max_before(f"CASE WHEN NOT {is_future_dated} THEN event_time_ms END"),
        leader=max_before(
            f"CASE WHEN {is_future_dated} THEN struct(event_time_ms, host) END"
        ),
    )
    on_time_without_skew = timed_logs.filter(f"({_is_late(TUMBLING)}) IS NOT TRUE")
    late_due_to_skew = late_logs(
        with_exprs(on_time_without_skew, seen_ms="leader.event_time_ms")
    ).select("leader.host")
    by_host = (
        logs_with_skew.filter(is_future_dated)
        .select("host", "ahead_ms")
        .unionByName(late_due_to_skew, allowMissingColumns=True)
        .groupBy("host")
    )
    return by_host.agg(
        *exprs(
            "count(ahead_ms) AS fast_logs",
            "max(ahead_ms) AS max_ahead_ms",
            "count_if(ahead_ms IS NULL) AS made_late",
        )
    )


def window_increments(
    timed_logs: DataFrame, arrival_cols: Sequence[str], window: WindowKind = TUMBLING
) -> DataFrame:
    """Aggregate accepted logs into increments per tumbling window: one row for all on-time logs, one per correction.

    A correction is a log that arrived after its window was due to fire. Stream time is monotonic, so
    on-time logs precede all corrections; their row has null arrival columns and sorts first.
    """
    arrival_exprs = [
        f"CASE WHEN {_overdue_ms(window)} >= {MAX_OUT_OF_ORDER_MS} THEN {column} END AS {column}"
        for column in arrival_cols
    ]
    return (
        timed_logs.filter(
            f"seen_ms IS NULL OR {_overdue_ms(window)} < {window.grace_ms}"
        )
        .groupBy(
            *exprs(
                "service_name",
                f"{floor_to('event_time_ms', window.size_ms)} AS window_start_ms",
                *arrival_exprs,
            )
        )
        .agg(*exprs("count(*) AS logs", "count_if(level = 'ERROR') AS errors"))
    )


def corrected_totals(steps: DataFrame, arrival_cols: Sequence[str]) -> DataFrame:
    """Return the window's running totals up to and including each correction from ``window_increments``."""
    totals = with_running_aggregates(
        steps,
        ["service_name", "window_start_ms"],
        arrival_cols,
        count=cumulative_sum("logs"),
        error_count=cumulative_sum("errors"),
    )
    return totals.filter(f"{arrival_cols[0]} IS NOT NULL").drop("logs", "errors")
