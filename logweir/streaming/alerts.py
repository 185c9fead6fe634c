"""Streaming evaluation of the error-rate alert over metric writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.numbers import ceil_to, is_finite
from logweir.functions.sql import exprs, quoted, with_exprs
from logweir.functions.times import utc_day
from logweir.operators.alerts import ERROR_RATE_RULE, AlertRule
from logweir.operators.metrics import TUMBLING
from logweir.operators.ordered import with_consecutive_run_id
from logweir.schemas import METRIC_KEY
from logweir.session import cached
from logweir.sources.table import Batch, TableLayout, Table
from logweir.streaming.job import StreamJob

INCIDENT_SCHEMA = {
    "service_name": "string",
    "pending_ms": "bigint",
    "firing_ms": "bigint",
    "resolved_ms": "bigint",
    "peak_value": "double",
    "severity": "string",
}
INCIDENTS_LAYOUT = TableLayout(
    INCIDENT_SCHEMA, "day", utc_day("pending_ms"), key=("service_name", "pending_ms")
)
_METRIC_WRITE_SCHEMA = {
    "service_name": "string",
    "window_start_ms": "bigint",
    "write_id": "bigint",
    "error_rate": "double",
    "first_tick": "bigint",
    "last_tick": "bigint",
}
_BREACH_RUN_SCHEMA = {
    "service_name": "string",
    "pending_ms": "bigint",
    "tick_ms": "bigint",
    "peak_value": "double",
}


def find_breaching_ticks(
    writes: DataFrame, until_ms: int, rule: AlertRule
) -> DataFrame:
    """Return the ticks up to ``until_ms`` where a service's latest window, as of that tick, exceeded the threshold."""
    return (
        writes.filter(f"first_tick <= least(last_tick, {until_ms}L)")
        .selectExpr(
            "*",
            f"explode(sequence(first_tick, least(last_tick, {until_ms}L), {rule.every_ms})) AS tick_ms",
        )
        .groupBy("service_name", "tick_ms", "window_start_ms")
        .agg(*exprs("max_by(error_rate, write_id) AS error_rate"))
        .filter(is_finite("error_rate"))
        .groupBy("service_name", "tick_ms")
        .agg(*exprs("100 * max_by(error_rate, window_start_ms) AS value"))
        .filter(rule.breach)
        .selectExpr(
            "service_name", "tick_ms AS pending_ms", "tick_ms", "value AS peak_value"
        )
    )


def merge_breach_runs(runs: DataFrame, rule: AlertRule) -> DataFrame:
    """Merge breaches on consecutive ticks into runs; ``tick_ms`` is a run's last tick."""
    return (
        with_consecutive_run_id(runs, ["service_name"], "tick_ms", rule.every_ms)
        .groupBy("service_name", "run")
        .agg(
            *exprs(
                "min(pending_ms) AS pending_ms",
                "max(tick_ms) AS tick_ms",
                "max(peak_value) AS peak_value",
            )
        )
    )


class AlertMonitor(StreamJob):
    """Maintain an incident table: insert a row when an alert fires and update it when the alert resolves.

    Each tick is evaluated once, as soon as a later write shows that all writes for the tick have arrived. The job
    state holds the writes still visible to future ticks and the open breach runs.
    Windows that start after a tick because of clock skew are visible to it only if ``looks_ahead`` is set.
    """

    reads = (*METRIC_KEY, "write_id", "written_ms", "error_rate")
    carries = {"visible_writes": _METRIC_WRITE_SCHEMA, "open_runs": _BREACH_RUN_SCHEMA}

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        checkpoint: str,
        rule: AlertRule = ERROR_RATE_RULE,
        looks_ahead: bool = False,
    ) -> None:
        super().__init__(spark, checkpoint)
        self.rule = rule
        self._visible_from = (
            "written_ms" if looks_ahead else "greatest(written_ms, window_start_ms)"
        )
        self.incidents = Table(spark, target, INCIDENTS_LAYOUT)

    def prepare(self, source: DataFrame) -> DataFrame:
        return with_exprs(
            with_exprs(source, window_start_ms="unix_millis(window_start)"),
            first_tick=ceil_to(self._visible_from, self.rule.every_ms),
            last_tick=self.rule.last_tick,
        ).selectExpr(*_METRIC_WRITE_SCHEMA, "written_ms", "window_type")

    def handle(self, df: DataFrame, batch_id: Batch) -> None:
        with cached(df):
            if (
                now_ms := self.carried.clock_after(
                    df.selectExpr("max(written_ms)").first()[0]
                )
            ) is not None:
                incoming = df.filter(TUMBLING.selector).selectExpr(
                    *_METRIC_WRITE_SCHEMA
                )
                self._evaluate(
                    incoming.unionByName(self.carried.rows("visible_writes")),
                    now_ms - 1,
                    now_ms,
                    batch_id,
                )

    def finish(self) -> None:
        """Evaluate the tick that coincides with the last write, if any. Call once the stream has permanently ended."""
        now_ms = self.carried.clock_ms
        if now_ms is not None and now_ms % self.rule.every_ms == 0:
            self._evaluate(
                self.carried.rows("visible_writes"),
                now_ms,
                now_ms,
                self.closing_batch(),
            )

    def _evaluate(
        self, writes: DataFrame, watermark_ms: int, now_ms: int, batch_id: Batch
    ) -> None:
        rule = self.rule
        last_tick = watermark_ms - watermark_ms % rule.every_ms
        breaches = find_breaching_ticks(writes, last_tick, rule).unionByName(
            self.carried.rows("open_runs")
        )
        with cached(merge_breach_runs(breaches, rule)) as runs:
            incidents = with_exprs(
                runs.filter(f"tick_ms - pending_ms >= {rule.hold_ms}"),
                firing_ms=f"pending_ms + {rule.hold_ms}",
                resolved_ms=f"CASE WHEN tick_ms < {last_tick} THEN tick_ms + {rule.every_ms} END",
                severity=quoted(rule.severity),
            )
            pending_writes = with_exprs(
                writes, first_tick=f"greatest(first_tick, {last_tick + rule.every_ms}L)"
            )
            self.carried.commit(
                batch_id,
                lambda: self.incidents.write(incidents, batch_id, gather=False),
                clock_ms=now_ms,
                visible_writes=pending_writes.filter("first_tick <= last_tick"),
                open_runs=runs.filter(f"tick_ms = {last_tick}"),
            )
