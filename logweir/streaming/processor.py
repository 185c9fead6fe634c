"""The main job: write the log stream to the search, archive, metrics and dead-letter sinks in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from logweir.functions.sql import exprs, with_exprs
from logweir.operators.dead_letters import build_dead_letters
from logweir.operators.enrichment import (
    DEBUG_KEEP_RATE,
    WALL_CLOCK,
    enrich,
    passes_debug_sampling,
)
from logweir.operators.lateness import late_logs, with_window_time
from logweir.operators.metrics import TUMBLING, WINDOWS, WindowKind
from logweir.operators.validation import flag_future_events, validate_events
from logweir.operators.wire import decode_events
from logweir.schemas import EVENT_ARRIVAL_ORDER, TOPIC_ARRIVAL_ORDER
from logweir.session import cached
from logweir.sources.feed import Feed
from logweir.sources.stores import Stores
from logweir.sources.table import Batch
from logweir.streaming.job import StreamJob
from logweir.streaming.metric_writes import build_heartbeat, build_minute_metric_writes
from logweir.streaming.windows import (
    WINDOW_STATE_SCHEMAS,
    update_open_windows,
    filter_open_windows,
)


class EventProcessor(StreamJob):
    """Validate, enrich and sample decoded events, and fan them out to the stores.

    Invalid events become dead letters. Late events are excluded from the metrics and reported as dead
    letters, but still reach search and archive. Neither invalid nor sampled-out events advance
    stream time. ``clock`` is the SQL expression for the processing time; Spark fixes the default
    per batch, so a retried batch gets the same timestamp. If ``max_ahead_ms`` is set, events
    timestamped further than that into the future are also invalid. If given, ``metric_feed`` receives
    the history of the one-minute metrics for the streaming alert job to consume.
    """

    carries = WINDOW_STATE_SCHEMAS
    arrival: Sequence[str] = EVENT_ARRIVAL_ORDER

    def __init__(
        self,
        stores: Stores,
        checkpoint: str,
        debug_keep_rate: float = DEBUG_KEEP_RATE,
        windows: Sequence[WindowKind] = WINDOWS,
        clock: str = WALL_CLOCK,
        max_ahead_ms: int | None = None,
        metric_feed: Feed | None = None,
    ) -> None:
        if metric_feed and TUMBLING not in windows:
            raise ValueError("A metric feed needs the one-minute windows.")
        super().__init__(stores.dead_letters.spark, checkpoint)
        self.stores = stores
        self.windows = windows
        self.clock = clock
        self.max_ahead_ms = max_ahead_ms
        self.metric_feed = metric_feed
        self._is_kept = passes_debug_sampling(debug_keep_rate)

    def prepare(self, source: DataFrame) -> DataFrame:
        validated = validate_events(source)
        if self.max_ahead_ms is not None:
            validated = flag_future_events(validated, self.max_ahead_ms)
        return with_exprs(validated, kept=self._is_kept, processing_ts_ms=self.clock)

    def handle(self, df: DataFrame, batch_id: Batch) -> None:
        state = self.carried
        with cached(df) as validated:
            logs = enrich(validated.filter("kept"), clock="processing_ts_ms")
            timed_logs, max_event_ms = with_window_time(
                logs, self.arrival, [TUMBLING, *self.windows], state.clock_ms
            )
            clock_ms = state.clock_after(max_event_ms)
            with cached(
                update_open_windows(
                    timed_logs, state.rows("open_windows"), self.windows
                )
            ) as totals:
                sink_writes = self._outputs(
                    validated, logs, timed_logs, totals, batch_id
                )
                state_tables = {
                    "open_windows": filter_open_windows(totals, clock_ms),
                    **self._progress(validated),
                }
                state.commit(batch_id, *sink_writes, clock_ms=clock_ms, **state_tables)

    def _outputs(
        self,
        validated: DataFrame,
        logs: DataFrame,
        timed_logs: DataFrame,
        totals: DataFrame,
        batch_id: Batch,
    ) -> list[Callable[[], object]]:
        stores = self.stores
        sink_writes = [
            lambda: stores.dead_letters.write(
                build_dead_letters(validated, late_logs(timed_logs)), batch_id
            )
        ]
        if stores.search:
            sink_writes.append(
                lambda: stores.search.upsert_logs(logs, self.arrival, batch_id)
            )
        if stores.archive:
            sink_writes.append(lambda: stores.archive.append_logs(logs, batch_id))
        if stores.metrics:
            sink_writes.append(
                lambda: stores.metrics.upsert_totals(totals.filter("changed"), batch_id)
            )
        if self.metric_feed:
            sink_writes.append(
                lambda: self._feed_metrics(validated, timed_logs, batch_id)
            )
        return sink_writes

    def _feed_metrics(
        self, validated: DataFrame, timed_logs: DataFrame, batch_id: Batch
    ) -> None:
        arrival_col, state = self.arrival[0], self.carried
        writes = build_minute_metric_writes(
            timed_logs, arrival_col, state.rows("open_windows"), state.clock_ms
        )
        self.metric_feed.append(
            writes.unionByName(
                build_heartbeat(validated, arrival_col), allowMissingColumns=True
            ),
            batch_id,
        )

    def _progress(self, validated: DataFrame) -> dict[str, DataFrame]:
        return {}


class TopicProcessor(EventProcessor):
    """An event processor for the log topic's binary records. Payloads that fail to decode become dead letters."""

    arrival = TOPIC_ARRIVAL_ORDER

    def prepare(self, source: DataFrame) -> DataFrame:
        validated = super().prepare(
            decode_events(source.selectExpr(*TOPIC_ARRIVAL_ORDER, "payload"))
        )
        return with_exprs(
            validated, payload="CASE WHEN reason IS NOT NULL THEN payload END"
        )


class PolledProcessor(TopicProcessor):
    """A topic processor that tracks committed offsets per partition, so health polls can report consumer lag."""

    carries = {
        **WINDOW_STATE_SCHEMAS,
        "offsets": {"partition_no": "int", "next_offset": "bigint"},
    }

    def committed_offsets(self) -> dict[int, int]:
        """Return the next offset to consume for each partition with at least one processed record."""
        return dict(self.carried.rows("offsets").collect())

    def _progress(self, validated: DataFrame) -> dict[str, DataFrame]:
        offsets = self.carried.rows("offsets").union(
            validated.selectExpr("partition_no", "record_offset + 1")
        )
        return {
            "offsets": offsets.groupBy("partition_no").agg(
                *exprs("max(next_offset) AS next_offset")
            )
        }
