"""Per-service log counts, error rates and latencies over event-time windows.

Logs are first reduced to *totals*: five partial aggregates that merge exactly across panes, batches and hours.
An error is a log with level ERROR, regardless of status. A missing latency counts as 0 ms in the mean.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from logweir.functions.numbers import floor_to
from logweir.functions.sql import exprs, quoted, with_exprs
from logweir.functions.times import HOUR, MINUTE, SECOND
from logweir.operators.ordered import latest_per_key
from logweir.schemas import MEASURES, METRIC_KEY, Schema

# How far events may arrive out of order before any window treats them as late.
MAX_OUT_OF_ORDER_MS = 5 * SECOND


@dataclass(frozen=True)
class WindowKind:
    """Epoch-aligned ``[start, end)`` windows that fire ``MAX_OUT_OF_ORDER_MS`` after the end.

    Each window closes ``lateness_ms`` after it fires.
    """

    name: str
    size_ms: int
    slide_ms: int
    lateness_ms: int = 0

    def __post_init__(self) -> None:
        if self.slide_ms <= 0 or self.size_ms <= 0 or self.size_ms % self.slide_ms:
            raise ValueError(
                "A window's size must be a positive multiple of its slide."
            )

    @property
    def grace_ms(self) -> int:
        return MAX_OUT_OF_ORDER_MS + self.lateness_ms

    @property
    def selector(self) -> str:
        """SQL predicate that selects this window type in a metrics table."""
        return f"window_type = {quoted(self.name)}"


TUMBLING = WindowKind("tumbling_1m", MINUTE, MINUTE, lateness_ms=30 * SECOND)
SLIDING = WindowKind("sliding_1m_10s", MINUTE, 10 * SECOND)
WINDOWS = (TUMBLING, SLIDING)

WINDOW: Schema = {
    "service_name": "string",
    "window_type": "string",
    "window_start_ms": "bigint",
    "window_end_ms": "bigint",
    "closes_ms": "bigint",
}
TOTALS: Schema = {
    "count": "bigint",
    "error_count": "bigint",
    "warn_count": "bigint",
    "latency_sum": "double",
    "max_latency_ms": "double",
}


def aggregate_logs(
    logs: DataFrame, *keys: Column | str, more: Sequence[str] = ()
) -> DataFrame:
    """Aggregate logs into totals per group. ``more`` holds additional aggregate expressions."""
    return logs.groupBy(*keys).agg(
        *exprs(
            *more,
            "count(*) AS count",
            "count_if(level = 'ERROR') AS error_count",
            "count_if(level IN ('WARN', 'WARNING')) AS warn_count",
            "sum(latency_ms) AS latency_sum",
            "greatest(max(latency_ms), 0d) AS max_latency_ms",
        )
    )


def merge_totals(totals: DataFrame, keys: Sequence[str], *more: str) -> DataFrame:
    """Merge partial totals per group. ``more`` holds additional aggregate expressions."""
    merge_exprs = [
        f"{'max' if name == 'max_latency_ms' else 'sum'}({name}) AS {name}"
        for name in TOTALS
    ]
    return totals.groupBy(*keys).agg(*exprs(*more, *merge_exprs))


def with_measures(totals: DataFrame) -> DataFrame:
    """Convert totals to the six measures. Error rate and mean latency are 0 when the count is 0."""
    return with_exprs(
        totals,
        error_rate="if(count = 0, 0d, error_count / count)",
        avg_latency_ms="if(count = 0, 0d, latency_sum / count)",
    ).drop("latency_sum")


def _explode_pane_windows(windows: Sequence[WindowKind]) -> str:
    window_structs = []
    for kind in windows:
        for offset_ms in range(0, kind.size_ms, kind.slide_ms):
            start = f"{floor_to('pane_ms', kind.slide_ms)} - {offset_ms}"
            end = f"{start} + {kind.size_ms}"
            window_structs.append(
                f"({quoted(kind.name)}, {start}, {end}, {end} + {kind.grace_ms})"
            )
    return f"inline(array({', '.join(window_structs)})) AS (window_type, window_start_ms, window_end_ms, closes_ms)"


def tick_interval_ms(windows: Sequence[WindowKind]) -> int:
    """Return the largest interval that evenly divides every firing and closing time of the given windows."""
    return math.gcd(
        *(kind.slide_ms for kind in windows),
        *(kind.grace_ms for kind in windows),
        MAX_OUT_OF_ORDER_MS,
    )


def partial_window_totals(
    logs: DataFrame, windows: Sequence[WindowKind], seen: str = "bigint(NULL)"
) -> DataFrame:
    """Compute partial, unmerged totals for each window of each type.

    Logs are pre-aggregated into panes before fanning out to overlapping windows, so only panes are
    shuffled and replicated. ``seen`` is a SQL expression for the stream's event time when a log arrived;
    the log is excluded from windows that had already closed. By default no logs are treated as late.
    """
    pane_start = floor_to(
        "event_time_ms", math.gcd(*(kind.slide_ms for kind in windows))
    )
    keys = exprs(
        "service_name",
        f"{pane_start} AS pane_ms",
        f"{floor_to(seen, tick_interval_ms(windows))} AS arrived_ms",
    )
    exploded = aggregate_logs(logs, *keys).selectExpr(
        "*", _explode_pane_windows(windows)
    )
    return exploded.filter("arrived_ms IS NULL OR arrived_ms < closes_ms").selectExpr(
        *WINDOW, *TOTALS
    )


def window_totals(
    logs: DataFrame, windows: Sequence[WindowKind] = WINDOWS
) -> DataFrame:
    """Compute totals for every non-empty window of each type in a single pass, treating all logs as on time."""
    return merge_totals(partial_window_totals(logs, windows), list(WINDOW))


def to_metrics(totals: DataFrame, *leading_cols: str) -> DataFrame:
    """Convert window totals to the metrics table schema, with any ``leading_cols`` first."""
    return with_measures(totals).selectExpr(
        *leading_cols,
        "timestamp_millis(window_start_ms) AS window_start",
        "timestamp_millis(window_end_ms) AS window_end",
        "service_name",
        "window_type",
        *MEASURES,
    )


def service_metrics(
    logs: DataFrame, windows: Sequence[WindowKind] = WINDOWS
) -> DataFrame:
    """Build the metrics table from a complete batch of logs, treating all of them as on time."""
    return to_metrics(window_totals(logs, windows))


def current_metrics(writes: DataFrame) -> DataFrame:
    """Deduplicate a history of upserts into the current metrics table, keeping the latest row per key."""
    return latest_per_key(writes, METRIC_KEY, "write_id")


def with_epoch_bounds(metrics: DataFrame) -> DataFrame:
    """Add the bounds of each window in epoch milliseconds."""
    return with_exprs(
        metrics,
        window_start_ms="unix_millis(window_start)",
        window_end_ms="unix_millis(window_end)",
    )


def rollup_hourly(metrics: DataFrame) -> DataFrame:
    """Roll up fully populated one-minute rows by hour, for long-range trends without rescanning the logs."""
    minute_totals = with_exprs(
        metrics.filter(TUMBLING.selector).filter(
            " AND ".join(f"{name} IS NOT NULL" for name in MEASURES)
        ),
        hour_ms=floor_to("unix_millis(window_start)", HOUR),
        latency_sum="avg_latency_ms * count",
    )
    hourly_totals = merge_totals(
        minute_totals, ["service_name", "hour_ms"], "count(*) AS windows"
    )
    return with_measures(hourly_totals).selectExpr(
        "service_name", "hour_ms", "windows", *MEASURES
    )
