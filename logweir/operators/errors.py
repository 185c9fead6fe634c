"""Historical error analysis on the archive: error rates, signatures, failure origins and outage impact."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.numbers import floor_to
from logweir.functions.sql import exprs, quoted, with_exprs
from logweir.functions.times import HOUR
from logweir.operators.joins import lookup_join
from logweir.operators.ordered import (
    cumulative_sum,
    with_consecutive_run_id,
    with_running_aggregates,
)
from logweir.operators.traces import filter_request_logs
from logweir.schemas import NO_CORRELATION_ID
from logweir.session import materialize

_REQUEST_COUNT_EXPR = (
    f"count(DISTINCT nullif(correlation_id, {quoted(NO_CORRELATION_ID)})) AS requests"
)


def error_rates(logs: DataFrame) -> DataFrame:
    """Rank services by their percentage of ERROR logs, rounded half up to two decimals."""
    rates = materialize(
        logs.groupBy("service_name")
        .agg(*exprs("count(*) AS total", "count_if(level = 'ERROR') AS errors"))
        .selectExpr("*", "-((20000 * errors + total) div (2 * total)) AS worst_first")
    )
    return with_running_aggregates(
        rates, [], ["worst_first", "service_name"], place=cumulative_sum("1")
    ).selectExpr(
        "service_name",
        "total",
        "errors",
        "-worst_first / 100 AS err_pct",
        "int(place) AS position",
    )


def error_signatures(logs: DataFrame) -> DataFrame:
    """Group each service's errors by first message line with numbers masked, and summarize each group's impact."""
    signature_expr = (
        r"regexp_replace(substring_index(nvl(message, ''), '\n', 1), '[0-9]+', '#')"
    )
    return (
        logs.filter("level = 'ERROR'")
        .groupBy(*exprs("service_name", f"{signature_expr} AS signature"))
        .agg(
            *exprs(
                "count(*) AS logs",
                _REQUEST_COUNT_EXPR,
                "count(DISTINCT host) AS hosts",
                "min(event_time_ms) AS first_ms",
                "max(event_time_ms) AS last_ms",
            )
        )
    )


def error_origins(logs: DataFrame) -> DataFrame:
    """Count, per service, the requests in which it failed first and those in which it only propagated a failure."""
    failures = (
        filter_request_logs(logs)
        .filter("level = 'ERROR'")
        .groupBy("correlation_id", "service_name")
        .agg(*exprs("min(event_time_ms) AS first_ms"))
    )
    # Each window partition has one row per failing service, regardless of the request's log volume.
    window_spec = "OVER (PARTITION BY correlation_id ORDER BY first_ms, service_name)"
    ranked = with_exprs(
        failures,
        is_origin=f"row_number() {window_spec} = 1",
        next_service=f"lead(service_name) {window_spec}",
    )
    return ranked.groupBy("service_name").agg(
        *exprs(
            "count(*) AS requests",
            "count_if(is_origin) AS originated",
            "count_if(NOT is_origin) AS inherited",
            "count_if(is_origin AND next_service IS NOT NULL) AS spread",
        )
    )


def _outage_hours(
    logs_with_hour: DataFrame, min_errors: int, min_percent: int
) -> DataFrame:
    """Return each service's outage hours, each with the start time of its run of consecutive outage hours."""
    outage_hours = (
        logs_with_hour.groupBy("service_name", "hour_ms")
        .agg(*exprs("count(*) AS logs", "count_if(level = 'ERROR') AS errors"))
        .filter(f"errors >= {min_errors} AND 100 * errors > {min_percent} * logs")
    )
    return with_consecutive_run_id(
        outage_hours, ["service_name"], "hour_ms", HOUR
    ).selectExpr(
        "service_name",
        "hour_ms",
        "min(hour_ms) OVER (PARTITION BY service_name, run) AS start_ms",
    )


def incident_impact(
    logs: DataFrame, min_errors: int = 2, min_percent: int = 20
) -> DataFrame:
    """Return past outages with the number of requests, regions and other services each one affected.

    An outage is a run of consecutive hours, in each of which a service logged at least ``min_errors``
    errors and more than ``min_percent`` percent of its logs were errors.
    """
    logs_with_hour = with_exprs(logs, hour_ms=floor_to("event_time_ms", HOUR))
    error_counts = materialize(
        logs_with_hour.filter("level = 'ERROR'")
        .groupBy("service_name", "hour_ms", "region", "correlation_id")
        .agg(*exprs("count(*) AS errors"))
    )
    outage_keys = ["service_name", "start_ms"]
    outage_hours = materialize(_outage_hours(logs_with_hour, min_errors, min_percent))
    outage_errors = lookup_join(
        error_counts, outage_hours, ["service_name", "hour_ms"], "inner"
    )
    outage_stats = outage_errors.groupBy(*outage_keys).agg(
        *exprs(
            f"max(hour_ms) + {HOUR} AS end_ms",
            "sum(errors) AS errors",
            "count(DISTINCT region) AS regions",
            _REQUEST_COUNT_EXPR,
        )
    )
    # Both join sides are deduplicated, so even a hot correlation id has only one row per outage and one per service.
    failing_services = (
        filter_request_logs(error_counts)
        .selectExpr("correlation_id", "service_name AS other")
        .distinct()
    )
    other_service_counts = (
        outage_errors.select(*outage_keys, "correlation_id")
        .distinct()
        .join(failing_services, "correlation_id")
        .filter("other != service_name")
        .groupBy(*outage_keys)
        .agg(*exprs("count(DISTINCT other) AS other_services"))
    )
    return outage_stats.join(other_service_counts, outage_keys, "left").fillna(
        0, ["other_services"]
    )
