"""Health metrics for the log pipeline itself, computed from polls of its broker and streaming job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.numbers import divide_half_even
from logweir.functions.sql import exprs, with_exprs
from logweir.functions.times import SECOND
from logweir.operators.dashboards import get_latest_windows
from logweir.operators.ordered import (
    top_n_per_group,
    max_before,
    latest_per_key,
    with_running_aggregates,
)

POLL_ORDER = ("sample_ms", "poll_id")

# Consumer lag of a single partition, where ``e`` is its entry in the offsets array.
_PARTITION_LAG_EXPR = (
    "greatest(0, nvl(e.end_offset, 0) - greatest(0, e.committed_offset))"
)

_METRICS_SECTION_TYPE = """struct<worst_error_rate double,
    per_service array<struct<service string, error_rate double, avg_latency_ms double>>>"""
_SEARCH_SECTION_TYPE = "struct<indexed_docs bigint, processing_lag_ms bigint>"


def _array_sum(array_col: str, element_expr: str) -> str:
    return f"CASE WHEN size({array_col}) > 0 THEN aggregate({array_col}, 0L, (total, e) -> total + {element_expr}) END"


def poll_readings(polls: DataFrame) -> DataFrame:
    """Sum messages, consumer lag and processed records for each poll.

    A sum is null if its source did not respond. A missing committed offset counts as 0.
    """
    return polls.selectExpr(
        "poll_id",
        "deployment",
        "sample_ms",
        f"{_array_sum('offsets', 'nvl(e.end_offset, 0)')} AS total_messages",
        f"{_array_sum('offsets', _PARTITION_LAG_EXPR)} AS consumer_lag",
        f"{_array_sum('stages', 'nvl(e.read_records, 0)')} AS records_processed",
    )


def _reading_struct(counter_col: str) -> str:
    return f"CASE WHEN {counter_col} IS NOT NULL THEN struct(sample_ms, poll_id, {counter_col} AS total) END"


def _rate(counter_col: str, previous_col: str) -> str:
    """Return SQL for the per-second rate to one decimal; 0 after a counter reset, null if no time elapsed."""
    elapsed = f"(sample_ms - {previous_col}.sample_ms)"
    delta = f"greatest(0, {counter_col} - {previous_col}.total)"
    # Only the remainder is scaled in integer arithmetic, so a very large counter delta cannot overflow.
    remainder_tenths = divide_half_even(f"{delta} % {elapsed} * {10 * SECOND}", elapsed)
    rate_tenths = (
        f"(double({delta} div {elapsed}) * {10 * SECOND} + {remainder_tenths})"
    )
    return f"CASE WHEN {counter_col} IS NOT NULL AND {elapsed} > 0 THEN {rate_tenths} / 10 END"


def with_rate(
    readings: DataFrame, counter_col: str, rate_col: str, row_count: int | None = None
) -> DataFrame:
    """Add ``rate_col``, the per-second increase in ``counter_col`` since the deployment's previous non-null reading."""
    with_previous = with_running_aggregates(
        readings,
        ["deployment"],
        POLL_ORDER,
        row_count,
        previous=max_before(_reading_struct(counter_col)),
    )
    return with_exprs(with_previous, **{rate_col: _rate(counter_col, "previous")}).drop(
        "previous"
    )


def consumer_lag_series(polls: DataFrame) -> DataFrame:
    """Return the consumer lag and ingest rate at each poll."""
    return with_rate(
        poll_readings(polls).drop("records_processed"), "total_messages", "ingest_rate"
    )


def processing_rate_series(polls: DataFrame) -> DataFrame:
    """Return the streaming job's record count and processing rate at each poll."""
    readings = poll_readings(polls).drop("total_messages", "consumer_lag")
    return with_rate(readings, "records_processed", "processing_rate")


def backlog_episodes(polls: DataFrame, threshold: int = 1_000) -> DataFrame:
    """Return each run of consecutive polls with consumer lag above ``threshold``, with its peak and recovery time.

    An episode's polls and the poll that ends it share the same preceding healthy poll, which is the grouping key.
    """
    lags = poll_readings(polls.filter("size(offsets) > 0")).selectExpr(
        "deployment",
        *POLL_ORDER,
        "consumer_lag",
        f"consumer_lag > {threshold} AS behind",
    )
    last_healthy_poll = max_before(
        "CASE WHEN NOT behind THEN struct(sample_ms, poll_id) END"
    )
    return (
        with_running_aggregates(
            lags, ["deployment"], POLL_ORDER, last_calm=last_healthy_poll
        )
        .groupBy("deployment", "last_calm.poll_id")
        .agg(
            *exprs(
                "min(struct(sample_ms, poll_id)) AS opening",
                "count_if(behind) AS polls",
                "min(struct(-consumer_lag AS depth, sample_ms)) AS peak",
                "max(sample_ms) FILTER (WHERE NOT behind) AS drained_ms",
            )
        )
        .filter("polls > 0")
        .selectExpr(
            "opening.poll_id AS first_poll_id",
            "deployment",
            "opening.sample_ms AS start_ms",
            "polls",
            "-peak.depth AS lag_peak",
            "peak.sample_ms AS peak_ms",
            "drained_ms",
        )
    )


def partition_lag_profile(polls: DataFrame) -> DataFrame:
    """Summarize lag per deployment and partition. One that often lags the most suggests a hot key or slow consumer."""
    lags = polls.selectExpr(
        "deployment",
        f"transform(offsets, e -> (e.partition_no, {_PARTITION_LAG_EXPR} AS lag)) AS lags",
    )
    readings = with_exprs(lags, worst="array_max(lags.lag)").selectExpr(
        "deployment", "worst", "inline(lags)"
    )
    return readings.groupBy("deployment", "partition_no").agg(
        *exprs(
            "count(*) AS readings",
            "avg(lag) AS lag_avg",
            "max(lag) AS lag_peak",
            "count_if(lag > 0 AND lag = worst) AS times_worst",
        )
    )


def _latest_readings(polls: DataFrame) -> DataFrame:
    """Return each deployment's latest reading, with its previous non-null broker and job readings."""
    # Only the last two polls per null pattern are needed, so each deployment is reduced to eight rows during the scan.
    readings = with_exprs(
        poll_readings(polls),
        answers="struct(isnull(total_messages), isnull(records_processed))",
    )
    recent = top_n_per_group(
        readings, ["deployment", "answers"], "sample_ms DESC, poll_id DESC", 2, "age"
    )
    window_spec = "OVER (PARTITION BY deployment ORDER BY sample_ms, poll_id)"
    with_previous = with_exprs(
        recent,
        broker_before=f"lag({_reading_struct('total_messages')}) IGNORE NULLS {window_spec}",
        job_before=f"lag({_reading_struct('records_processed')}) IGNORE NULLS {window_spec}",
    )
    return latest_per_key(with_previous, ["deployment"], *POLL_ORDER)


def service_readings(metrics: DataFrame) -> DataFrame:
    """Return each service's latest moving error rate and mean latency."""
    return get_latest_windows(metrics).selectExpr(
        "service_name AS service", "error_rate", "avg_latency_ms"
    )


def _metrics_section(services: DataFrame | None) -> Column:
    if services is None:
        return F.lit(None).cast(_METRICS_SECTION_TYPE)
    per_service_expr = "sort_array(collect_list(struct(service, bround(error_rate, 4), bround(avg_latency_ms, 1))))"
    return services.selectExpr(
        f"CAST(struct(max(error_rate), {per_service_expr}) AS {_METRICS_SECTION_TYPE})"
    ).scalar()


def search_store_reading(docs: DataFrame) -> DataFrame:
    """Return one row with the document count and the latest document's lag from event time to processing time."""
    lag_expr = "nullif(processing_ts_ms, 0) - nullif(event_time_ms, 0)"
    latest_lag_expr = f"max(struct(event_time_ms, doc_id, {lag_expr} AS lag_ms)).lag_ms"
    return docs.selectExpr(
        "count(*) AS indexed_docs", f"{latest_lag_expr} AS processing_lag_ms"
    )


def _search_section(docs: DataFrame | None) -> Column:
    if docs is None:
        return F.lit(None).cast(_SEARCH_SECTION_TYPE)
    return search_store_reading(docs).selectExpr("struct(*)").scalar()


def health_snapshots(
    polls: DataFrame, services: DataFrame | None, docs: DataFrame | None
) -> DataFrame:
    """Build one snapshot per deployment, with a struct per source. A missing source yields nulls, not an error.

    Each snapshot embeds all ``service_readings``, so its size scales with the number of services, not with traffic.
    """
    ingest_rate = _rate("total_messages", "broker_before")
    processing_rate = _rate("records_processed", "job_before")
    return (
        _latest_readings(polls)
        .selectExpr(
            "deployment",
            "sample_ms",
            f"struct(total_messages, consumer_lag, {ingest_rate} AS ingest_rate) AS broker",
            f"struct(records_processed, {processing_rate} AS processing_rate) AS stream_job",
        )
        .withColumns(
            {
                "metrics_store": _metrics_section(services),
                "search_store": _search_section(docs),
            }
        )
    )
