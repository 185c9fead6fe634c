"""Streaming window metrics with exact lateness tracking: totals, corrections and late-event reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.sql import exprs
from logweir.functions.times import utc_day
from logweir.operators import lateness, metrics
from logweir.operators.dead_letters import build_late_dead_letters
from logweir.operators.metrics import TOTALS, TUMBLING, WINDOW, WINDOWS, WindowKind
from logweir.operators.validation import CHECKED_FIELDS, valid_events
from logweir.schemas import EVENT_ARRIVAL_ORDER
from logweir.session import cached
from logweir.sources.stores import DeadLetterStore, MetricsStore
from logweir.sources.table import Batch, TableLayout, Table
from logweir.streaming.job import StreamJob

WINDOW_STATE_SCHEMAS = {"open_windows": {**WINDOW, **TOTALS}}

_MINUTE_KEY_SCHEMA = {"service_name": "string", "window_start_ms": "bigint"}
CORRECTION_SCHEMA = {
    "record_id": "bigint",
    **_MINUTE_KEY_SCHEMA,
    "count": "bigint",
    "error_count": "bigint",
}


def update_open_windows(
    timestamped_logs: DataFrame, open_windows: DataFrame, windows: Sequence[WindowKind]
) -> DataFrame:
    """Merge a batch into the open window totals. ``changed`` flags the windows it updated."""
    increments = metrics.partial_window_totals(
        timestamped_logs, windows, seen="seen_ms"
    ).selectExpr("*", "true AS changed")
    combined = increments.unionByName(open_windows.selectExpr("*", "false AS changed"))
    return metrics.merge_totals(combined, list(WINDOW), "bool_or(changed) AS changed")


def filter_open_windows(totals: DataFrame, clock_ms: int | None) -> DataFrame:
    """Return the windows that can still receive updates, so that closed ones are evicted from state."""
    return totals if clock_ms is None else totals.filter(f"closes_ms > {clock_ms}")


class WindowMetricsJob(StreamJob):
    """Upsert window metrics from an event stream into the metrics store. A correction replaces the earlier row."""

    reads = (*EVENT_ARRIVAL_ORDER, *CHECKED_FIELDS, "latency_ms")
    carries = WINDOW_STATE_SCHEMAS

    def __init__(
        self,
        store: MetricsStore,
        checkpoint: str,
        windows: Sequence[WindowKind] = WINDOWS,
    ) -> None:
        super().__init__(store.spark, checkpoint)
        self.store, self.windows = store, windows

    def prepare(self, source: DataFrame) -> DataFrame:
        return valid_events(source).selectExpr(
            *EVENT_ARRIVAL_ORDER, "service_name", "event_time_ms", "level", "latency_ms"
        )

    def handle(self, batch_df: DataFrame, batch_id: Batch) -> None:
        timestamped_logs, max_event_ms = lateness.with_window_time(
            batch_df, EVENT_ARRIVAL_ORDER, self.windows, self.carried.clock_ms
        )
        clock_ms = self.carried.clock_after(max_event_ms)
        with cached(
            update_open_windows(
                timestamped_logs, self.carried.rows("open_windows"), self.windows
            )
        ) as totals:
            self.carried.commit(
                batch_id,
                lambda: self.store.upsert_totals(totals.filter("changed"), batch_id),
                clock_ms=clock_ms,
                open_windows=filter_open_windows(totals, clock_ms),
            )


class LateEventMonitor(StreamJob):
    """Write a dead letter for every event that missed its one-minute window, with its lateness in milliseconds."""

    reads = (*EVENT_ARRIVAL_ORDER, *CHECKED_FIELDS, "host")

    def __init__(self, dead_letters: DeadLetterStore, checkpoint: str) -> None:
        super().__init__(dead_letters.spark, checkpoint)
        self.dead_letters = dead_letters

    def prepare(self, source: DataFrame) -> DataFrame:
        id_columns = ["service_name", "correlation_id", "host"]
        return valid_events(source).selectExpr(
            *EVENT_ARRIVAL_ORDER, *id_columns, "event_time_ms"
        )

    def handle(self, batch_df: DataFrame, batch_id: Batch) -> None:
        with cached(batch_df) as logs:
            row_count, max_event_ms = logs.selectExpr(
                "count(*)", "max(event_time_ms)"
            ).first()
            timestamped_logs = lateness.with_stream_time(
                logs, EVENT_ARRIVAL_ORDER, self.carried.clock_ms, row_count
            )
            dead_letters = build_late_dead_letters(
                lateness.late_logs(timestamped_logs), behind="seen_ms - event_time_ms"
            )
            self.carried.commit(
                batch_id,
                lambda: self.dead_letters.write(dead_letters, batch_id, gather=False),
                clock_ms=max_event_ms,
            )


class WindowCorrections(StreamJob):
    """Log the corrected totals whenever a late event updates a one-minute window during its grace period."""

    reads = (*EVENT_ARRIVAL_ORDER, *CHECKED_FIELDS)
    carries = {
        "open_windows": {**_MINUTE_KEY_SCHEMA, "logs": "bigint", "errors": "bigint"}
    }

    def __init__(self, spark: SparkSession, target: str, checkpoint: str) -> None:
        super().__init__(spark, checkpoint)
        self.change_log = Table(
            spark,
            target,
            TableLayout(CORRECTION_SCHEMA, "day", utc_day("window_start_ms")),
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return valid_events(source).selectExpr(
            *EVENT_ARRIVAL_ORDER, "service_name", "event_time_ms", "level"
        )

    def handle(self, batch_df: DataFrame, batch_id: Batch) -> None:
        timestamped_logs, max_event_ms = lateness.with_window_time(
            batch_df, EVENT_ARRIVAL_ORDER, [TUMBLING], self.carried.clock_ms
        )
        clock_ms = self.carried.clock_after(max_event_ms)
        increments = lateness.window_increments(timestamped_logs, EVENT_ARRIVAL_ORDER)
        with cached(
            increments.unionByName(
                self.carried.rows("open_windows"), allowMissingColumns=True
            )
        ) as partial_totals:
            close_time_expr = (
                f"window_start_ms + {TUMBLING.size_ms + TUMBLING.grace_ms} AS closes_ms"
            )
            totals = partial_totals.groupBy(*_MINUTE_KEY_SCHEMA).agg(
                *exprs("sum(logs) AS logs", "sum(errors) AS errors", close_time_expr)
            )
            corrections = lateness.corrected_totals(partial_totals, EVENT_ARRIVAL_ORDER)
            self.carried.commit(
                batch_id,
                lambda: self.change_log.write(corrections, batch_id, gather=False),
                clock_ms=clock_ms,
                open_windows=filter_open_windows(totals, clock_ms),
            )
