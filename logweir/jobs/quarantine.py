"""Quarantine bad records in the dead-letter store and replay them after a fix."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from logweir.functions.sql import exprs, with_exprs
from logweir.functions.times import utc_day
from logweir.operators.dead_letters import (
    INVALID,
    build_dead_letters,
    build_invalid_dead_letters,
)
from logweir.operators.enrichment import get_valid_logs
from logweir.operators.lateness import late_logs, with_window_time
from logweir.operators.metrics import TUMBLING
from logweir.operators.validation import (
    NOT_AN_OBJECT,
    STATUS_OUT_OF_RANGE,
    filter_valid,
    reason_class,
    repair_events,
    validate_events,
)
from logweir.operators.wire import decode_events
from logweir.schemas import DEAD_LETTER, EVENT, EVENT_ARRIVAL_ORDER
from logweir.session import cached, materialize, run_concurrently
from logweir.sources.stores import DeadLetterStore, Stores
from logweir.sources.table import Batch, TableLayout, Table

VALID_RECORDS_LAYOUT = TableLayout(
    {"partition_no": "int", "record_offset": "bigint", "append_ms": "bigint", **EVENT},
    "day",
    utc_day("append_ms"),
)

# The ``kind`` of a dead letter that has been repaired and is staged for the archive.
_RECOVERED = "recovered"


def quarantine_topic(
    records: DataFrame,
    valid_table: Table,
    dead_letters: DeadLetterStore,
    batch: Batch | None = None,
) -> None:
    """Route each topic record to exactly one sink: decoded to ``valid_table``, or with its payload to ``dead_letters``."""
    with cached(
        validate_events(decode_events(records.drop("record_key"))), eager=True
    ) as validated:
        run_concurrently(
            valid_table.spark,
            [
                lambda: dead_letters.write(
                    build_invalid_dead_letters(validated), batch
                ),
                lambda: valid_table.write(
                    validated.filter("reason IS NULL"), batch, gather=False
                ),
            ],
        )


def quarantine_events(
    events: DataFrame, dead_letters: DeadLetterStore, batch: Batch | None = None
) -> None:
    """Write the invalid and late events in a bounded dataset to the same dead-letter store."""
    validated = validate_events(events)
    timestamped, _ = with_window_time(
        filter_valid(validated), EVENT_ARRIVAL_ORDER, [TUMBLING]
    )
    dead_letters.write(build_dead_letters(validated, late_logs(timestamped)), batch)


def replay_letters(
    stores: Stores,
    repair: Callable[[DataFrame], DataFrame] = repair_events,
    days: Collection[str] | None = None,
) -> DataFrame:
    """Apply ``repair`` to the events quarantined on ``days`` (default: all), and replay those that are now valid.

    Recovered events are written to the archive, and to the search store if enabled. The rest stay quarantined, with
    only their reason updated. Returns each original ``letter`` with its repaired fields and remaining ``reason``, if any.
    Recovered events are first staged in the dead-letter store in a single commit, and removed only once written,
    so a replay interrupted at any point neither loses nor duplicates events.
    """
    if not stores.archive:
        raise ValueError(
            "Recovered events go to the archive, so it must be switched on."
        )
    dead_letters = stores.dead_letters
    _store_recovered(stores)
    invalid_commits = dead_letters.commits(dead_letters.shelves(INVALID, days))
    quarantined = dead_letters.read_commits(invalid_commits).selectExpr(
        f"struct({', '.join(DEAD_LETTER)}) AS letter", "event.*"
    )
    revalidated = materialize(_revalidate(repair(quarantined)))
    if not revalidated.filter("reason IS DISTINCT FROM letter.reason").isEmpty():
        reclassified = revalidated.selectExpr(
            "letter.* EXCEPT (kind, reason, event)",
            f"if(reason IS NULL, '{_RECOVERED}', '{INVALID}') AS kind",
            "reason",
            f"if(reason IS NULL, struct({', '.join(EVENT)}), letter.event) AS event",
        )
        dead_letters.replace(invalid_commits, reclassified)
        _store_recovered(stores)
    return revalidated


def _revalidate(repaired: DataFrame) -> DataFrame:
    """Revalidate repaired events. A decode error is kept until the repair fills in the missing field."""
    error_expr = f"""CASE WHEN letter.event IS NULL AND service_name IS NULL THEN letter.reason
        WHEN letter.reason = '{NOT_AN_OBJECT}' AND service_name = '' THEN letter.reason
        WHEN status_code IS NULL THEN '{STATUS_OUT_OF_RANGE}' END"""
    return validate_events(with_exprs(repaired, decode_error=error_expr))


def _store_recovered(stores: Stores) -> None:
    dead_letters = stores.dead_letters
    if pending_commits := dead_letters.commits(dead_letters.shelves(_RECOVERED)):
        # All pending events were staged by one commit, because each replay first flushes any left by the previous one.
        batch = Batch(f"replay-{min(min(ids) for ids in pending_commits.values())}", 0)
        logs = get_valid_logs(
            dead_letters.read_commits(pending_commits).select("record_id", "event.*")
        )
        stores.archive.append_logs(logs, batch, gather=True)
        if stores.search:
            stores.search.upsert_logs(logs, EVENT_ARRIVAL_ORDER, batch, gather=True)
        dead_letters.drop(pending_commits)


def count_quarantined_by_reason(dead_letters: DeadLetterStore) -> DataFrame:
    """Count the events still in quarantine, grouped by reason."""
    classified = with_exprs(
        dead_letters.read_kind(INVALID), reason=reason_class("reason")
    )
    return classified.groupBy("reason").agg(*exprs("count(*) AS dead_letters"))
