"""Request tracing across services. A trace is the logs that share a correlation id, ordered by event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.numbers import floor_to, is_measured_latency
from logweir.functions.sql import exprs, quoted, with_exprs
from logweir.functions.times import HOUR
from logweir.operators.joins import fits_broadcast, lookup_join, bloom_prefilter
from logweir.operators.ordered import (
    top_n_per_group,
    sum_before,
    with_running_aggregates,
)
from logweir.schemas import GATEWAY_SERVICE, NO_CORRELATION_ID
from logweir.session import materialize

# Maximum number of logs per request in a trace view. The full trace is available in the archive.
MAX_TRACE_LENGTH = 200


def filter_request_logs(logs: DataFrame) -> DataFrame:
    """Return the logs that are associated with a request."""
    return logs.filter(f"correlation_id != {quoted(NO_CORRELATION_ID)}")


def filter_by_correlation_ids(logs: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the logs whose correlation id exactly matches one in ``lookups``. Duplicate lookups have no effect.

    The logs are scanned once. If there are too many ids to broadcast, the logs are prefiltered with a Bloom filter,
    and only the remaining candidates are materialized and joined.
    """
    ids = lookups.select("correlation_id").filter("correlation_id IS NOT NULL")
    if fits_broadcast(ids):
        return logs.join(F.broadcast(ids), "correlation_id", "left_semi")
    candidates = materialize(bloom_prefilter(logs, ids, "correlation_id"))
    return lookup_join(candidates, ids.distinct(), "correlation_id", "left_semi")


def trace_steps(docs: DataFrame, length: int = MAX_TRACE_LENGTH) -> DataFrame:
    """Return the first ``length`` documents per trace, with a 1-based ``step`` and their count as ``span_count``."""
    steps = top_n_per_group(
        docs, ["correlation_id"], "event_time_ms, doc_id", length, "step"
    )
    return with_exprs(steps, span_count="max(step) OVER (PARTITION BY correlation_id)")


def full_trace_steps(archive: DataFrame) -> DataFrame:
    """Add ``step``, each row's rank in its trace, with no length limit. Rows in the same millisecond share a rank.

    The input is read once and materialized with a unique row id. The id breaks ties even between exact
    duplicates, so a hot key and its duplicate rows are split across tasks, which avoids skew.
    """
    running_counts = with_running_aggregates(
        materialize(with_exprs(archive, row_no="monotonically_increasing_id()")),
        ["correlation_id"],
        ["event_time_ms", "row_no"],
        earlier=sum_before("1"),
        simultaneous=sum_before("1", tied=1),
    )
    return running_counts.selectExpr(
        *archive.columns, "earlier - simultaneous + 1 AS step"
    )


def assemble_traces(
    docs: DataFrame, *fields: str, length: int = MAX_TRACE_LENGTH
) -> DataFrame:
    """Collect ``fields`` from the first ``length`` documents per correlation id into an ordered ``trace`` array."""
    steps = top_n_per_group(
        docs, ["correlation_id"], "event_time_ms, doc_id", length, "step"
    )
    return steps.groupBy("correlation_id").agg(
        *exprs(
            f"sort_array(collect_list(struct(step, {', '.join(fields)}))) AS trace",
            "min(event_time_ms) AS first_ms",
            "max(event_time_ms) AS last_ms",
        )
    )


def route(services: str) -> str:
    """Build a SQL expression that joins an array of service names with '>', collapsing consecutive duplicates."""
    return f"array_join(filter({services}, (name, i) -> NOT name <=> get({services}, i - 1)), '>')"


def trace_summaries(docs: DataFrame, length: int = MAX_TRACE_LENGTH) -> DataFrame:
    """Summarize each trace with its span count, services and ordered documents."""
    return assemble_traces(
        docs, "doc_id", "service_name", "level", length=length
    ).selectExpr(
        "correlation_id",
        "size(trace) AS span_count",
        "sort_array(array_distinct(trace.service_name)) AS services",
        "trace.doc_id AS doc_ids",
        "trace.level AS levels",
        "first_ms",
        "last_ms",
    )


def path_variants(docs: DataFrame, length: int = MAX_TRACE_LENGTH) -> DataFrame:
    """Count the total and failed requests for each distinct service path."""
    traces = assemble_traces(
        filter_request_logs(docs), "service_name", "level", length=length
    )
    return (
        with_exprs(traces, services="trace.service_name")
        .groupBy(*exprs(f"{route('services')} AS path"))
        .agg(
            *exprs(
                "count(*) AS requests",
                "count_if(array_contains(trace.level, 'ERROR')) AS with_error",
                "avg(last_ms - first_ms) AS avg_duration_ms",
                "min(correlation_id) AS example_id",
            )
        )
    )


def request_outcomes(logs: DataFrame, gateway: str = GATEWAY_SERVICE) -> DataFrame:
    """Count requests (not log lines) by hour and outcome, using each request's latest gateway status."""
    is_response = f"service_name = {quoted(gateway)} AND status_code != 0"
    # Pack time and status into one number to keep hash aggregation; a struct would force a sort of all rows.
    sort_key = "CAST(event_time_ms AS decimal(19, 0)) * 4294967296 + status_code"
    requests = filter_request_logs(logs).groupBy("correlation_id")
    outcomes = requests.agg(
        *exprs(
            "min(event_time_ms) AS first_ms",
            f"max_by(status_code, CASE WHEN {is_response} THEN {sort_key} END) AS status",
        )
    )
    hourly = outcomes.groupBy(*exprs(f"{floor_to('first_ms', HOUR)} AS hour_ms")).agg(
        *exprs(
            "count(*) AS requests",
            "count_if(status BETWEEN 200 AND 399) AS succeeded",
            "count_if(status BETWEEN 400 AND 499) AS rejected",
            "count_if(status BETWEEN 500 AND 599) AS failed",
        )
    )
    return with_exprs(
        hourly,
        unfinished="requests - succeeded - rejected - failed",
        failure_rate="failed / requests",
    )


def slowest_requests(
    logs: DataFrame, top_n: int = 20, gateway: str = GATEWAY_SERVICE
) -> DataFrame:
    """Return the ``top_n`` slowest requests per gateway endpoint, each with its slowest downstream service."""
    is_gateway = f"service_name = {quoted(gateway)}"
    name_expr = f"if({is_gateway}, nvl(endpoint, ''), service_name)"
    call_expr = f"struct(-latency_ms AS speed, {name_expr} AS name)"
    requests = (
        filter_request_logs(logs)
        .filter(is_measured_latency("latency_ms"))
        .selectExpr(
            "correlation_id", f"{is_gateway} AS at_gateway", f"{call_expr} AS call"
        )
        .groupBy("correlation_id")
        .agg(
            *exprs(
                "min(call) FILTER (WHERE at_gateway) AS whole",
                "min(call) FILTER (WHERE NOT at_gateway) AS part",
            )
        )
        .filter("whole IS NOT NULL")
        .selectExpr(
            "whole.name AS endpoint",
            "correlation_id",
            "-whole.speed AS total_ms",
            "part.name AS slowest_service",
            "-part.speed AS slowest_ms",
        )
    )
    slowest = top_n_per_group(
        requests, ["endpoint"], "total_ms DESC, correlation_id", top_n, "position"
    )
    return slowest.selectExpr("endpoint", "position", "* EXCEPT (endpoint, position)")
