"""Operational queries for the log pipeline: backlog, health metrics, load tests and benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import health, load_reports
from logweir.schemas import HEALTH_POLL
from logweir.session import scratch_folder
from logweir.sources.table import create_empty_df
from logweir.sources.tables import read_table, read_table_if_present


def _publish_report(report: DataFrame, folder: str) -> DataFrame:
    """Write a report as JSON, including null fields, and read it back."""
    report.write.json(folder, ignoreNullFields=False)
    return report.sparkSession.read.schema(report.schema).json(folder)


def health_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a nested health snapshot per deployment and return its key metrics. Missing sources yield nulls."""
    polls = read_table_if_present(spark, data_dir, "health_polls")
    metrics = read_table_if_present(spark, data_dir, "metric_writes")
    docs = read_table_if_present(spark, data_dir, "search_docs")
    service_metrics = None if metrics is None else health.service_readings(metrics)
    snapshots = health.health_snapshots(
        create_empty_df(spark, HEALTH_POLL) if polls is None else polls,
        service_metrics,
        docs,
    )
    return _publish_report(snapshots, scratch_folder(spark, "health")).selectExpr(
        "deployment",
        "sample_ms",
        "broker.*",
        "stream_job.*",
        "search_store.*",
        "metrics_store.worst_error_rate",
    )


def consumer_lag_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag and ingest rate time series per deployment from polled topic offsets."""
    return health.consumer_lag_series(read_table(spark, data_dir, "health_polls"))


def backlog_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, peak lag and drain time of each period of high consumer lag."""
    return health.backlog_episodes(read_table(spark, data_dir, "health_polls"))


def partition_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize consumer lag per deployment and partition."""
    return health.partition_lag_profile(read_table(spark, data_dir, "health_polls"))


def load_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-run statistics for each load test."""
    return load_reports.run_summaries(read_table(spark, data_dir, "load_requests"))


def throughput_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-second throughput and in-flight request counts for each load test."""
    return load_reports.throughput_series(read_table(spark, data_dir, "load_requests"))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load test's responses by HTTP status class, plus requests that failed without a response."""
    return load_reports.status_counts(read_table(spark, data_dir, "load_requests"))


def benchmark_ramp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON report of sustained rates, backlog and lag at each load step of every benchmark."""
    report = load_reports.ramp_report(read_table(spark, data_dir, "bench_samples"))
    return _publish_report(report, scratch_folder(spark, "ramp-report"))


def benchmark_burst_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the backlog drained after each benchmark's traffic burst."""
    return load_reports.burst_report(read_table(spark, data_dir, "bench_samples"))


def benchmark_burst_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumer lag and drain rate time series for each benchmark's burst phase."""
    return load_reports.burst_series(read_table(spark, data_dir, "bench_samples"))
