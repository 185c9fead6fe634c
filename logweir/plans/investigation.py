"""Queries that trace requests and failures across services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import dependencies, errors, traces
from logweir.sources.tables import read_table


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_archive")


def trace_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each request in ``trace_lookups`` across all services in the search store, in event time order."""
    output_cols = [
        "doc_id",
        "event_time_ms",
        "service_name",
        "level",
        "status_code",
        "latency_ms",
        "message",
    ]
    docs = read_table(spark, data_dir, "search_docs").selectExpr(
        "correlation_id", *output_cols
    )
    matched = traces.filter_by_correlation_ids(
        docs, read_table(spark, data_dir, "trace_lookups")
    )
    return traces.trace_steps(matched).selectExpr(
        "correlation_id", "step", "span_count", *output_cols
    )


def trace_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each request in ``trace_lookups`` in a single scan of the cold archive, with no length limit."""
    output_cols = ["event_time_ms", "timestamp", "service_name", "level", "message"]
    logs = _read_archive(spark, data_dir).selectExpr("correlation_id", *output_cols)
    matched = traces.filter_by_correlation_ids(
        logs, read_table(spark, data_dir, "trace_lookups")
    )
    return traces.full_trace_steps(matched).selectExpr(
        "correlation_id", "step", *output_cols
    )


def trace_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trace summary for every request."""
    return traces.trace_summaries(read_table(spark, data_dir, "search_docs"))


def trace_path_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and failed requests for each distinct service path."""
    return traces.path_variants(read_table(spark, data_dir, "search_docs"))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by hour and outcome, including requests that never completed."""
    return traces.request_outcomes(_read_archive(spark, data_dir))


def slowest_requests(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """List the slowest requests per gateway endpoint, each with its slowest downstream service."""
    return traces.slowest_requests(_read_archive(spark, data_dir), size)


def first_error_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish the services where failures originate from those that only propagate them."""
    return errors.error_origins(_read_archive(spark, data_dir))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the error logs that differ only in numbers or stack traces."""
    return errors.error_signatures(_read_archive(spark, data_dir))


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past outages, and count the requests, regions and other services affected by each."""
    return errors.incident_impact(_read_archive(spark, data_dir))


def service_call_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service call graph, with the callee's failure rate for the requests on each edge."""
    return dependencies.build_call_graph(_read_archive(spark, data_dir))


def service_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each service, find all services that depend on it directly or transitively."""
    return dependencies.compute_blast_radius(_read_archive(spark, data_dir))


def linked_request_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group retries and follow-ups into customer journeys: connected components over shared trip or payment ids."""
    return dependencies.group_linked_requests(_read_archive(spark, data_dir))
