"""Reconstruct the one-minute metric history within a micro-batch, as a continuous job would have written it.

The metrics store holds only each window's latest totals. Alerts need the totals as of each evaluation tick, and
a batch that catches up on a backlog spans many ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.numbers import ceil_to, floor_to
from logweir.functions.sql import exprs, quoted, with_exprs
from logweir.functions.times import MINUTE
from logweir.operators.joins import lookup_join
from logweir.operators.metrics import (
    MAX_OUT_OF_ORDER_MS,
    TOTALS,
    TUMBLING,
    aggregate_logs,
    to_metrics,
)
from logweir.operators.ordered import max_before, with_running_aggregates
from logweir.session import materialize


def build_minute_metric_writes(
    timed_logs: DataFrame,
    arrival_col: str,
    open_windows: DataFrame,
    clock_ms: int | None,
) -> DataFrame:
    """Build a metric write when the watermark passes a window, and one for each later minute in which logs update it.

    ``written_ms`` is the arrival time of the log that triggered the write. ``open_windows`` and ``clock_ms`` are the
    state before the batch. A window's count only increases, so it doubles as the ``write_id`` that orders its writes.
    """
    window_keys = ["service_name", "window_end_ms"]
    logs = with_exprs(
        timed_logs, window_end_ms=f"{floor_to('event_time_ms', MINUTE)} + {MINUTE}"
    )
    accepted = logs.filter(
        f"seen_ms IS NULL OR seen_ms < window_end_ms + {TUMBLING.grace_ms}"
    )
    tick = exprs(f"{ceil_to(arrival_col, MINUTE)} AS tick_ms")
    deltas = aggregate_logs(
        accepted, *window_keys, *tick, more=[f"max({arrival_col}) AS arrived_ms"]
    ).drop("tick_ms")
    previous_totals = open_windows.filter(TUMBLING.selector).select(
        *window_keys, *TOTALS
    )
    partials = materialize(
        deltas.unionByName(previous_totals, allowMissingColumns=True)
    )

    over_clause = (
        f"OVER (PARTITION BY {', '.join(window_keys)} ORDER BY arrived_ms NULLS FIRST)"
    )
    running_totals = {
        name: f"{'max' if name == 'max_latency_ms' else 'sum'}({name}) {over_clause}"
        for name in TOTALS
    }
    history = lookup_join(
        with_exprs(partials, **running_totals),
        _compute_window_due_times(timed_logs, arrival_col, partials),
        "window_end_ms",
    )
    was_due = (
        "false"
        if clock_ms is None
        else f"window_end_ms + {MAX_OUT_OF_ORDER_MS} <= {clock_ms}"
    )
    writes = with_exprs(
        history.filter(f"if({was_due}, arrived_ms, due_ms) IS NOT NULL"),
        write_id="count",
        written_ms=f"if({was_due}, arrived_ms, greatest(arrived_ms, due_ms))",
        window_type=quoted(TUMBLING.name),
        window_start_ms=f"window_end_ms - {MINUTE}",
    )
    return to_metrics(writes, "write_id", "written_ms")


def _compute_window_due_times(
    logs: DataFrame, arrival_col: str, windows: DataFrame
) -> DataFrame:
    """Return the arrival time of the first log that moves the watermark to or past each window end; null if none."""
    watermark_minute = floor_to(f"(event_time_ms - {MAX_OUT_OF_ORDER_MS})", MINUTE)
    arrivals = logs.selectExpr(
        f"-{watermark_minute} AS backwards", f"-{arrival_col} AS earliness"
    )
    by_window_end = arrivals.union(
        windows.selectExpr("-window_end_ms", "NULL")
    ).groupBy("backwards")
    first_arrivals = materialize(
        by_window_end.agg(*exprs("max(earliness) AS earliness"))
    )
    return with_running_aggregates(
        first_arrivals, [], ["backwards"], beyond=max_before("earliness")
    ).selectExpr(
        "-backwards AS window_end_ms", "-greatest(earliness, beyond) AS due_ms"
    )


def build_heartbeat(records: DataFrame, arrival_col: str) -> DataFrame:
    """Build a windowless write that reports the job's progress to consumers even if no metric changed."""
    heartbeat = records.selectExpr(
        f"max({arrival_col}) AS written_ms", "'heartbeat' AS window_type"
    )
    return heartbeat.filter("written_ms IS NOT NULL")
