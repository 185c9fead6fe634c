"""Service monitoring queries: window metrics, dashboards, alerts and percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.times import to_epoch_ms
from logweir.operators import (
    alerts,
    dashboards,
    errors,
    lateness,
    metrics,
    percentiles,
    sketches,
)
from logweir.operators.validation import valid_events
from logweir.schemas import EVENT_ARRIVAL_ORDER, MEASURES
from logweir.session import materialize, scratch_folder
from logweir.sources.table import TableLayout, Table
from logweir.sources.tables import read_table

REQUEST_SKETCHES = TableLayout(
    {"service_name": "string", "day": "string", "logs": "bigint", "sketch": "binary"},
    "day",
    key=("service_name",),
)


def _read_current_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.current_metrics(read_table(spark, data_dir, "metric_writes"))


def archive_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank services by error percentage over the full archive."""
    return errors.error_rates(read_table(spark, data_dir, "log_archive"))


def archive_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all tumbling and sliding window metrics from the archive."""
    metrics_df = metrics.with_epoch_bounds(
        metrics.service_metrics(read_table(spark, data_dir, "log_archive"))
    )
    return metrics_df.selectExpr(
        "service_name", "window_type", "window_start_ms", "window_end_ms", *MEASURES
    )


def rollup_metrics_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored one-minute metrics by hour."""
    return metrics.rollup_hourly(_read_current_metrics(spark, data_dir))


def dashboard_panels(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-03-10T23:05Z",
    end: str = "2025-03-11T00:05Z",
) -> DataFrame:
    """Return the dashboard time series per service: error rate, latency, volume and moving error rate."""
    return dashboards.get_panel_series(
        _read_current_metrics(spark, data_dir), to_epoch_ms(start), to_epoch_ms(end)
    )


def latest_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest moving error rate and mean latency for each service."""
    return dashboards.get_latest_metrics(read_table(spark, data_dir, "metric_writes"))


def alert_condition(
    spark: SparkSession, data_dir: str, now: str = "2025-03-11T00:10Z"
) -> DataFrame:
    """Check whether each service's latest error rate exceeds the 2% alert threshold."""
    return alerts.alert_condition(
        _read_current_metrics(spark, data_dir), to_epoch_ms(now)
    )


def alert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the alert rule (error rate above 2% for five minutes) over the full metrics history."""
    return alerts.compute_alert_states(_read_current_metrics(spark, data_dir))


def silent_service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a service sent no logs."""
    return alerts.find_log_gaps(read_table(spark, data_dir, "metric_writes"))


def latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the minutes in which a service's latency far exceeded its trailing one-hour baseline."""
    return alerts.latency_anomalies(_read_current_metrics(spark, data_dir))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that would be dropped under each allowed-lateness setting."""
    return lateness.lateness_profile(
        valid_events(read_table(spark, data_dir, "log_events")), EVENT_ARRIVAL_ORDER
    )


def fast_clock_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts with forward clock skew and count the otherwise on-time events each one made late."""
    logs = valid_events(read_table(spark, data_dir, "log_events")).select(
        *EVENT_ARRIVAL_ORDER, "host", "event_time_ms"
    )
    return lateness.fast_clock_damage(materialize(logs), EVENT_ARRIVAL_ORDER)


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail latencies per service and endpoint."""
    return percentiles.latency_percentiles(read_table(spark, data_dir, "log_archive"))


def processing_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between event time and processing time per host and day."""
    return percentiles.processing_lag_profile(
        read_table(spark, data_dir, "log_archive")
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall latency percentiles per service in bounded memory."""
    return sketches.approx_latency_percentiles(
        read_table(spark, data_dir, "log_archive")
    )


def approx_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a request sketch per service and day, then estimate daily and overall distinct counts from them."""
    sketch_table = Table(spark, scratch_folder(spark, "sketches"), REQUEST_SKETCHES)
    sketch_table.write(
        sketches.request_sketches(read_table(spark, data_dir, "log_archive"))
    )
    return sketches.distinct_requests(sketch_table.read())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent correlation IDs, hosts and messages in bounded memory."""
    return sketches.hot_keys(read_table(spark, data_dir, "log_archive"))
