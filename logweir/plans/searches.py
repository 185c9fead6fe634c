"""Search, aggregation and profiling queries over stored logs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.times import to_epoch_ms
from logweir.operators import enrichment, search
from logweir.sources.tables import read_table

FAILED_CALL_FILTERS = {
    "service_name": ("billing", "dispatch"),
    "level": ("ERROR", "WARN"),
    "status_class": ("4xx", "5xx"),
}
UPSTREAM_ERROR_SEARCHES = (
    ("any", "Upstream timeout"),
    ("all", "Upstream timeout"),
    ("exact", "call aborted, upstream fault"),
)
BOOKING_KEY_TYPES = {
    "trip_id": "string",
    "payment_id": "string",
    "amount": "double",
    "radius_km": "int",
}


def _read_search_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_docs")


def tail_logs(spark: SparkSession, data_dir: str, size: int = 30) -> DataFrame:
    """Return the latest logs in the search store."""
    output_columns = [
        "doc_id",
        "timestamp",
        "event_time_ms",
        "service_name",
        "level",
        "correlation_id",
        "message",
    ]
    return search.tail_logs(
        _read_search_docs(spark, data_dir).select(output_columns), size
    )


def filter_logs(
    spark: SparkSession,
    data_dir: str,
    terms: Mapping[str, str | Sequence[str]] = FAILED_CALL_FILTERS,
    start: str = "2025-03-09T18:00Z",
    end: str = "2025-03-10T18:00Z",
) -> DataFrame:
    """Filter logs by exact keyword values within an inclusive time range."""
    matches = search.filter_logs(
        _read_search_docs(spark, data_dir), terms, to_epoch_ms(start), to_epoch_ms(end)
    )
    return matches.select(
        "doc_id",
        "event_time_ms",
        "service_name",
        "level",
        "status_code",
        "region",
        "correlation_id",
        "message",
    )


def search_messages(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[tuple[str, str]] = UPSTREAM_ERROR_SEARCHES,
) -> DataFrame:
    """Find messages that match any search term, all terms, or the exact text."""
    matches = search.search_messages(_read_search_docs(spark, data_dir), searches)
    return matches.select("mode", "doc_id", "event_time_ms", "service_name", "message")


def top_exact_messages(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """List each service's most frequent warning and error messages."""
    return search.top_messages(_read_search_docs(spark, data_dir), size)


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per value of each keyword field for faceted search."""
    return search.facet_counts(_read_search_docs(spark, data_dir))


def log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logs by severity in 30-minute buckets, including empty buckets."""
    return search.log_histogram(_read_search_docs(spark, data_dir))


def extra_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each service's context keys to detect schema drift and keys worth promoting to columns."""
    return search.extra_key_profile(_read_search_docs(spark, data_dir))


def promote_extra_fields(
    spark: SparkSession, data_dir: str, types: Mapping[str, str] = BOOKING_KEY_TYPES
) -> DataFrame:
    """Extract context keys from the archive's JSON column into typed columns."""
    promoted = enrichment.promote_extra(
        read_table(spark, data_dir, "log_archive"), types
    )
    return promoted.selectExpr(
        "correlation_id",
        "service_name",
        "event_time_ms",
        *(f"`{key}`" for key in types),
    )


def enrich_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich stored logs with area and datacenter from the region lookup table."""
    enriched = enrichment.enrich_lookup(
        _read_search_docs(spark, data_dir), read_table(spark, data_dir, "region_sites")
    )
    return enriched.select("doc_id", "region", "matched", "area", "datacenter")
