"""Store maintenance jobs: compaction, retention and retroactive masking."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from logweir.functions.sql import exprs, with_exprs
from logweir.functions.text import has_digit
from logweir.operators.audits import count_leaks_by_host
from logweir.operators.records import mask_fields
from logweir.session import materialize
from logweir.sources.stores import Archive, Stores
from logweir.sources.table import Table

_INPUT_FILE_EXPR = "input_file_name()"


def compact_archive(archive: Archive) -> DataFrame:
    """Compact fragmented hourly partitions into files sorted for trace lookups, and return stats for every hour.

    The new files are committed atomically, and only after their row counts have been verified.
    """
    hours_before = with_exprs(archive.read(), file=_INPUT_FILE_EXPR).groupBy("log_hour")
    files_before = materialize(
        hours_before.agg(*exprs("count(DISTINCT file) AS files_before"))
    )
    archive.compact()
    hourly_stats = (
        with_exprs(archive.read(), file=_INPUT_FILE_EXPR)
        .groupBy("log_hour")
        .agg(
            *exprs(
                "count(*) AS row_count",
                "count(DISTINCT correlation_id) AS request_ids",
                "min(event_time_ms) AS first_ms",
                "max(event_time_ms) AS last_ms",
                "count(DISTINCT file) AS files_after",
            )
        )
    )
    return hourly_stats.join(files_before, "log_hour").selectExpr(
        "* EXCEPT (files_after)", "files_after"
    )


def expire_days(store: Table, as_of: date, keep_days: int) -> DataFrame:
    """Drop daily partitions more than ``keep_days`` before ``as_of``, and return daily row counts before and after.

    Partitions are dropped whole and future dates are retained, so no retained row is rewritten.
    """
    if keep_days < 0:
        raise ValueError("The number of days to keep cannot be negative.")
    cutoff_day = (as_of - timedelta(days=keep_days)).isoformat()

    def count_rows_by_day(alias: str) -> DataFrame:
        return (
            store.read()
            .groupBy(*exprs(f"{store.layout.partition} AS day"))
            .agg(*exprs(f"count(*) AS {alias}"))
        )

    counts_before = materialize(count_rows_by_day("rows_before"))
    store.drop(store.commits([day for day in store.partitions() if day < cutoff_day]))
    return counts_before.join(
        count_rows_by_day("rows_after"), "day", "left"
    ).selectExpr(
        "day",
        f"day < '{cutoff_day}' AS expired",
        "rows_before",
        "nvl(rows_after, 0) AS rows_after",
    )


def apply_retention(
    stores: Stores, as_of: date, search_days: int, metrics_days: int
) -> DataFrame:
    """Drop expired partitions from the search and metrics stores. The archive is retained indefinitely."""
    search_report = expire_days(stores.search, as_of, search_days).selectExpr(
        "'search' AS store", "*"
    )
    return search_report.unionByName(
        expire_days(stores.metrics, as_of, metrics_days).selectExpr(
            "'metrics' AS store", "*"
        )
    )


def remask_archive(archive_df: DataFrame, target: Archive) -> DataFrame:
    """Write ``archive_df`` to a new archive with all user ids masked, and report which hosts had leaked them."""

    def validate_masked(written_df: DataFrame) -> None:
        if not written_df.filter(has_digit("user_id")).isEmpty():
            raise RuntimeError(
                "A user id was still unmasked after rewriting; the new archive was not published."
            )

    target.replace(target.commits(), mask_fields(archive_df), check=validate_masked)
    by_host = target.read().groupBy(*exprs("nvl(host, '') AS host"))
    return (
        by_host.agg(
            *exprs("count(*) AS row_count", "count(DISTINCT user_id) AS masked_ids")
        )
        .join(count_leaks_by_host(archive_df), "host")
        .selectExpr("* EXCEPT (masked_ids)", "masked_ids")
    )
