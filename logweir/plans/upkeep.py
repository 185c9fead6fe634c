"""Store maintenance: backfills, replays, compaction, retention and audits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.times import to_epoch_ms
from logweir.jobs import maintenance
from logweir.jobs.backfill import backfill, restore_search
from logweir.jobs.quarantine import count_quarantined_by_reason, replay_letters
from logweir.operators import audits
from logweir.operators.dead_letters import build_invalid_dead_letters
from logweir.operators.metrics import current_metrics, with_epoch_bounds
from logweir.operators.validation import reason_class, validate_events
from logweir.schemas import MEASURES
from logweir.session import run_concurrently, scratch_folder
from logweir.sources.replay import split_evenly
from logweir.sources.search_bulk import daily_index
from logweir.sources.stores import Archive, Stores
from logweir.sources.tables import read_table


def backfill_time_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-03-10T23:40Z",
    end: str = "2025-03-11T00:05Z",
) -> DataFrame:
    """Backfill a time range into the stores and return the metrics with recomputed rows flagged."""
    stores = Stores.under(spark, scratch_folder(spark, "backfill"))
    initial_commit = stores.metrics.write(
        current_metrics(read_table(spark, data_dir, "metric_writes"))
    )
    backfill(
        read_table(spark, data_dir, "log_events"),
        stores,
        to_epoch_ms(start),
        to_epoch_ms(end),
    )
    return with_epoch_bounds(
        stores.metrics.read_commits(stores.metrics.commits())
    ).selectExpr(
        "service_name",
        "window_type",
        "window_start_ms",
        *MEASURES,
        f"commit != '{initial_commit}' AS backfilled",
    )


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and repair invalid events, archive the recovered ones, and return each record's outcome."""
    scratch_dir = scratch_folder(spark, "replay")
    stores = Stores.under(spark, scratch_dir, search=False, metrics=False)
    stores.dead_letters.write(
        build_invalid_dead_letters(
            validate_events(read_table(spark, data_dir, "log_events"))
        )
    )
    outcomes_df = replay_letters(stores)
    count_quarantined_by_reason(stores.dead_letters).write.json(
        f"{scratch_dir}/still_quarantined"
    )
    return outcomes_df.selectExpr(
        "letter.record_id",
        f"{reason_class('letter.reason')} AS reason",
        f"{reason_class('reason')} AS remaining_reason",
        "correlation_id",
        "level",
        "CASE WHEN reason IS NULL THEN event_time_ms END AS event_time_ms",
    )


def restore_search_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the search store from the archive and return its documents with the restored ones flagged."""
    stores = Stores.under(spark, scratch_folder(spark, "restore"), metrics=False)
    docs_df, logs_df = (
        read_table(spark, data_dir, name) for name in ("search_docs", "log_archive")
    )
    run_concurrently(
        spark,
        [lambda: stores.search.write(docs_df), lambda: stores.archive.write(logs_df)],
    )
    restore_commit = restore_search(stores.archive, stores.search)
    return stores.search.read_commits(stores.search.commits()).selectExpr(
        "doc_id",
        f"{daily_index('event_time_ms')} AS log_index",
        f"commit = '{restore_commit}' AS restored",
        *("event_time_ms", "level", "message", "host", "processing_ts_ms"),
        "nvl(array_size(map_keys(extra)), 0) AS extra_keys",
    )


def read_archive_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-03-08T22:30Z",
    end: str = "2025-03-09T10:15Z",
) -> DataFrame:
    """Write the archive partitioned by hour, then read ``[start, end)`` with partition pruning."""
    archive = Archive(spark, scratch_folder(spark, "archive"))
    archive.write(read_table(spark, data_dir, "log_archive"))
    columns = [
        "timestamp",
        "event_time_ms",
        "service_name",
        "level",
        "correlation_id",
        "message",
        "processing_ts_ms",
    ]
    return archive.read_range(to_epoch_ms(start), to_epoch_ms(end)).selectExpr(
        "log_hour", *columns, "extra_json"
    )


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the logs in one commit per group of hosts, compact the resulting small files, and report per hour."""
    archive = Archive(spark, scratch_folder(spark, "archive"))
    for chunk_df in split_evenly(
        read_table(spark, data_dir, "log_archive"), "xxhash64(host)"
    ):
        archive.write(chunk_df)
    return maintenance.compact_archive(archive)


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2025-03-11",
    search_days: int = 1,
    metrics_days: int = 7,
) -> DataFrame:
    """Drop expired daily partitions from the search and metrics stores, and report row counts before and after."""
    stores = Stores.under(spark, scratch_folder(spark, "retention"), archive=False)
    docs_df = read_table(spark, data_dir, "search_docs")
    metrics_df = current_metrics(read_table(spark, data_dir, "metric_writes"))
    run_concurrently(
        spark,
        [
            lambda: stores.search.write(docs_df),
            lambda: stores.metrics.write(metrics_df),
        ],
    )
    return maintenance.apply_retention(
        stores, date.fromisoformat(as_of), search_days, metrics_days
    )


def remask_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask user IDs that were archived unmasked and report the hosts that leaked them."""
    masked_archive = Archive(spark, scratch_folder(spark, "masked"))
    return maintenance.remask_archive(
        read_table(spark, data_dir, "log_archive"), masked_archive
    )


def reconcile_search_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logs present in either the search store or the archive, but not both."""
    return audits.reconcile_stores(
        read_table(spark, data_dir, "search_docs"),
        read_table(spark, data_dir, "log_archive"),
    )


def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much at-least-once delivery inflates the archive's volume and error counts."""
    return audits.count_duplicate_deliveries(read_table(spark, data_dir, "log_archive"))
