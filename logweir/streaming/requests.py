"""Streaming jobs that assemble request traces and detect gateway request timeouts.

Both jobs use ingest time, which is monotonic, so they are unaffected by clock skew in a service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.numbers import floor_to
from logweir.functions.sql import exprs, quoted, with_exprs
from logweir.functions.times import SECOND, utc_day
from logweir.operators.joins import lookup_join
from logweir.operators.traces import filter_request_logs
from logweir.operators.validation import CHECKED_FIELDS, valid_events
from logweir.schemas import EVENT_ARRIVAL_ORDER, GATEWAY_SERVICE
from logweir.session import cached
from logweir.sources.table import Batch, TableLayout, Table
from logweir.streaming.job import StreamJob

_TRACE_COUNTS_SCHEMA = {
    "correlation_id": "string",
    "first_ingest_ms": "bigint",
    "last_ingest_ms": "bigint",
    "logs": "bigint",
    "errors": "bigint",
}
_OPEN_TRACE_SCHEMA = {
    **_TRACE_COUNTS_SCHEMA,
    "names": "array<string>",
    "first_event_ms": "bigint",
    "last_event_ms": "bigint",
}
TRACE = {**_TRACE_COUNTS_SCHEMA, "services": "int", "duration_ms": "bigint"}

REQUEST_START_SCHEMA = {
    "record_id": "bigint",
    "correlation_id": "string",
    "endpoint": "string",
    "host": "string",
    "ingest_ts_ms": "bigint",
}
_REQUEST_END_SCHEMA = {"correlation_id": "string", "ingest_ts_ms": "bigint"}


def build_trace_fragments(logs: DataFrame, gap_ms: int) -> DataFrame:
    """Pre-aggregate logs by correlation ID and time bucket of length ``gap_ms``.

    A bucket is too short to contain a session gap. This reduces a hot key to one row per bucket before the shuffle.
    """
    buckets = logs.groupBy(
        *exprs("correlation_id", f"{floor_to('ingest_ts_ms', gap_ms)} AS slot")
    )
    return buckets.agg(
        *exprs(
            "min(ingest_ts_ms) AS first_ingest_ms",
            "max(ingest_ts_ms) AS last_ingest_ms",
            "count(*) AS logs",
            "count_if(level = 'ERROR') AS errors",
            "collect_set(service_name) AS names",
            "min(event_time_ms) AS first_event_ms",
            "max(event_time_ms) AS last_event_ms",
        )
    ).drop("slot")


def merge_trace_fragments(fragments: DataFrame, gap_ms: int) -> DataFrame:
    """Sessionize fragments by correlation ID, merging those at most ``gap_ms`` apart into one trace."""
    over_clause = (
        "OVER (PARTITION BY correlation_id ORDER BY first_ingest_ms, last_ingest_ms)"
    )
    flagged = with_exprs(
        fragments,
        opens=f"first_ingest_ms - lag(last_ingest_ms) {over_clause} > {gap_ms}",
    )
    traces = with_exprs(flagged, trace_no=f"count_if(opens) {over_clause}").groupBy(
        "correlation_id", "trace_no"
    )
    return traces.agg(
        *exprs(
            "min(first_ingest_ms) AS first_ingest_ms",
            "max(last_ingest_ms) AS last_ingest_ms",
            "sum(logs) AS logs",
            "sum(errors) AS errors",
            "array_distinct(flatten(collect_set(names))) AS names",
            "min(first_event_ms) AS first_event_ms",
            "max(last_event_ms) AS last_event_ms",
        )
    ).drop("trace_no")


class TraceAssembler(StreamJob):
    """Write a summary of each trace after ``gap_ms`` of inactivity, then evict the trace from state."""

    reads = (*CHECKED_FIELDS, "ingest_ts_ms")
    carries = {"open_traces": _OPEN_TRACE_SCHEMA}

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        checkpoint: str,
        gap_ms: int = 30 * SECOND,
    ) -> None:
        super().__init__(spark, checkpoint)
        self.gap_ms = gap_ms
        self.traces = Table(
            spark, target, TableLayout(TRACE, "day", utc_day("first_ingest_ms"))
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        logs = filter_request_logs(valid_events(source))
        return logs.selectExpr(
            "correlation_id", "ingest_ts_ms", "service_name", "level", "event_time_ms"
        )

    def handle(self, batch_df: DataFrame, batch_id: Batch) -> None:
        fragments = build_trace_fragments(batch_df, self.gap_ms).unionByName(
            self.carried.rows("open_traces")
        )
        with cached(merge_trace_fragments(fragments, self.gap_ms)) as traces:
            now_ms = traces.selectExpr("nvl(max(last_ingest_ms), 0)").first()[0]
            self._settle(traces, f"last_ingest_ms < {now_ms - self.gap_ms}", batch_id)

    def finish(self) -> None:
        """Flush all open traces once the stream has ended permanently."""
        self._settle(self.carried.rows("open_traces"), "true", self.closing_batch())

    def _settle(self, traces: DataFrame, is_closed: str, batch_id: Batch) -> None:
        summaries = with_exprs(
            traces, services="size(names)", duration_ms="last_event_ms - first_event_ms"
        )
        closed_traces = summaries.filter(is_closed)
        open_traces = traces.filter(f"NOT {is_closed}")
        self.carried.commit(
            batch_id,
            lambda: self.traces.write(closed_traces, batch_id, gather=False),
            open_traces=open_traces,
        )


def unanswered(requests: DataFrame, responses: DataFrame, timeout_ms: int) -> DataFrame:
    """Return requests with no response for their correlation ID within ``timeout_ms`` before or after them.

    Time is split into buckets of length ``timeout_ms``. A response covers its whole bucket, the start of the
    next and the end of the previous one. Each request joins to at most one row holding its bucket's coverage
    bounds, which avoids a many-to-many join between requests and responses on hot keys.
    """
    bucket = floor_to("ingest_ts_ms", timeout_ms)
    coverage_expr = f"""stack(3,
        {bucket}, ingest_ts_ms + {timeout_ms}, NULL,
        {bucket} + {timeout_ms}, ingest_ts_ms + {timeout_ms}, NULL,
        {bucket} - {timeout_ms}, NULL, ingest_ts_ms - {timeout_ms}) AS (slot, until_ms, from_ms)"""
    coverage = (
        responses.selectExpr("correlation_id", coverage_expr)
        .groupBy("correlation_id", "slot")
        .agg(*exprs("max(until_ms) AS until_ms", "min(from_ms) AS from_ms"))
    )
    return (
        lookup_join(
            with_exprs(requests, slot=bucket), coverage, ["correlation_id", "slot"]
        )
        .filter("(ingest_ts_ms <= until_ms OR ingest_ts_ms >= from_ms) IS NOT TRUE")
        .selectExpr(*requests.columns)
    )


class UnansweredRequests(StreamJob):
    """Report each gateway request that has no response when its timeout expires."""

    reads = (*CHECKED_FIELDS, *EVENT_ARRIVAL_ORDER, "endpoint", "host", "status_code")
    carries = {"waiting": REQUEST_START_SCHEMA, "recent_closings": _REQUEST_END_SCHEMA}

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        checkpoint: str,
        timeout_ms: int = 10 * SECOND,
        gateway: str = GATEWAY_SERVICE,
    ) -> None:
        super().__init__(spark, checkpoint)
        self.wait_ms, self.gateway = timeout_ms, gateway
        self.reports = Table(
            spark,
            target,
            TableLayout(REQUEST_START_SCHEMA, "day", utc_day("ingest_ts_ms")),
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        gateway_logs = filter_request_logs(source).filter(
            f"service_name = {quoted(self.gateway)}"
        )
        return valid_events(gateway_logs).selectExpr(
            *REQUEST_START_SCHEMA, "status_code != 0 AS closes"
        )

    def handle(self, batch_df: DataFrame, batch_id: Batch) -> None:
        with cached(batch_df) as events:
            now_ms = self.carried.clock_after(
                events.selectExpr("max(ingest_ts_ms)").first()[0]
            )
            within_timeout = (
                "true" if now_ms is None else f"ingest_ts_ms >= {now_ms - self.wait_ms}"
            )
            requests = (
                events.filter("NOT closes")
                .selectExpr(*REQUEST_START_SCHEMA)
                .unionByName(self.carried.rows("waiting"))
            )
            responses = (
                events.filter("closes")
                .selectExpr(*_REQUEST_END_SCHEMA)
                .unionByName(self.carried.rows("recent_closings"))
            )
            recent_responses = responses.filter(within_timeout).groupBy(
                "correlation_id"
            )
            with cached(unanswered(requests, responses, self.wait_ms)) as pending:
                self.carried.commit(
                    batch_id,
                    lambda: self.reports.write(
                        pending.filter(f"NOT {within_timeout}"), batch_id
                    ),
                    clock_ms=now_ms,
                    waiting=pending.filter(within_timeout),
                    recent_closings=recent_responses.agg(
                        *exprs("max(ingest_ts_ms) AS ingest_ts_ms")
                    ),
                )

    def finish(self) -> None:
        """Report all pending requests once the stream has ended permanently."""
        batch_id = self.closing_batch()
        pending = self.carried.rows("waiting")
        self.carried.commit(
            batch_id,
            lambda: self.reports.write(pending, batch_id),
            waiting=pending.filter("false"),
            recent_closings=self.carried.rows("recent_closings").filter("false"),
        )
