"""Backfill historical data into stores that are already populated."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from logweir.functions.sql import exprs, with_exprs
from logweir.operators.enrichment import (
    DEBUG_KEEP_RATE,
    DOC_ID,
    from_archive_rows,
    sample_debug,
    get_valid_logs,
)
from logweir.operators.metrics import to_metrics, window_totals
from logweir.operators.ordered import (
    latest_per_key,
    cumulative_sum,
    with_running_aggregates,
)
from logweir.operators.topic import to_numbered_events
from logweir.schemas import EVENT_ARRIVAL_ORDER
from logweir.session import cached, materialize, run_concurrently
from logweir.sources.stores import Archive, SearchStore, Stores


def backfill(
    events: DataFrame,
    stores: Stores,
    start_ms: int,
    end_ms: int,
    debug_keep_rate: float = 1.0,
) -> None:
    """Reprocess the valid events with an event time in ``[start_ms, end_ms)``. No event is treated as late.

    Windows fully inside the range overwrite the stored ones; partially covered windows are skipped because
    they would be incomplete. Search documents are upserted, and only missing rows are appended to the archive.
    Ingest time is used as the processing time, so rerunning a backfill writes the same values.
    """
    if start_ms >= end_ms:
        raise ValueError("A backfill's start must lie before its end.")
    logs_in_range = get_valid_logs(events, clock="ingest_ts_ms").filter(
        f"event_time_ms BETWEEN {start_ms} AND {end_ms - 1}"
    )
    archived_logs = stores.archive and stores.archive.read_range(start_ms, end_ms)
    is_whole = f"window_start_ms >= {start_ms} AND window_end_ms <= {end_ms}"
    _reprocess(
        sample_debug(logs_in_range, debug_keep_rate), stores, archived_logs, is_whole
    )


def rewind(
    records: DataFrame, stores: Stores, debug_keep_rate: float = DEBUG_KEEP_RATE
) -> None:
    """Backfill the entire topic, correcting windows that were undercounted because of late data or clock skew.

    Records that fail to decode are skipped, since the streaming job has already reported them.
    """
    logs = sample_debug(
        get_valid_logs(to_numbered_events(records), clock="ingest_ts_ms"),
        debug_keep_rate,
    )
    _reprocess(logs, stores, stores.archive and stores.archive.read(), is_whole="true")


def _reprocess(
    logs: DataFrame, stores: Stores, archived_logs: DataFrame | None, is_whole: str
) -> None:
    with cached(logs, eager=True):
        write_tasks = []
        if stores.metrics:
            write_tasks.append(
                lambda: stores.metrics.write(
                    to_metrics(window_totals(logs).filter(is_whole))
                )
            )
        if stores.search:
            write_tasks.append(
                lambda: stores.search.upsert_logs(
                    logs, EVENT_ARRIVAL_ORDER, gather=True
                )
            )
        if stores.archive:
            write_tasks.append(
                lambda: stores.archive.append_logs(
                    find_unarchived_logs(logs, archived_logs), gather=True
                )
            )
        run_concurrently(logs.sparkSession, write_tasks)


def find_unarchived_logs(logs: DataFrame, archived_logs: DataFrame) -> DataFrame:
    """Return the multiset difference of ``logs`` and ``archived_logs``, treating the earliest arrivals as archived.

    Each log's running sum starts at minus its archived count, and every occurrence in ``logs`` adds one. This
    avoids a join, and a heavily duplicated log (a skewed key) is split into slices like any other group.
    """
    log_hash = "xxhash64(correlation_id, service_name, level, nvl(message, ''))"
    negated_counts = archived_logs.groupBy(
        *exprs("event_time_ms", f"{log_hash} AS identity")
    ).agg(*exprs("-count(*) AS copies"))
    count_deltas = with_exprs(logs, identity=log_hash, copies="1L").unionByName(
        negated_counts, allowMissingColumns=True
    )
    keys = ["event_time_ms", "identity"]
    order_by = ["copies", *EVENT_ARRIVAL_ORDER]
    running_totals = with_running_aggregates(
        materialize(count_deltas), keys, order_by, balance=cumulative_sum("copies")
    )
    return running_totals.filter("balance > 0").selectExpr(*logs.columns)


def restore_search(
    archive: Archive, search: SearchStore, days: Collection[str] | None = None
) -> str:
    """Restore missing search documents from the archive and return the commit that contains them.

    ``days`` selects UTC event dates (default: all). Existing documents are left unchanged. Archive rows are
    deduplicated by ``doc_id``, keeping the most recently processed row.
    """
    archived_logs = with_exprs(archive.read_days(days), doc_id=DOC_ID)
    latest_logs = latest_per_key(
        archived_logs,
        ["doc_id"],
        "processing_ts_ms",
        "level",
        "message",
        "host",
        "extra_json",
    )
    return search.write(
        from_archive_rows(
            latest_logs.join(
                search.read_days(days).select("doc_id"), "doc_id", "left_anti"
            )
        )
    )
