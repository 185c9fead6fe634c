"""Streaming jobs that each write to a single store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.operators.enrichment import WALL_CLOCK, get_valid_logs
from logweir.operators.metrics import current_metrics
from logweir.schemas import EVENT_ARRIVAL_ORDER
from logweir.sources.stores import Archive, MetricsStore, SearchStore
from logweir.sources.table import Batch
from logweir.streaming.job import StreamJob


class SearchIndexer(StreamJob):
    """Upsert valid events into the search store, so redelivered logs do not create duplicate documents."""

    def __init__(
        self, store: SearchStore, checkpoint: str, clock: str = WALL_CLOCK
    ) -> None:
        super().__init__(store.spark, checkpoint)
        self.store, self.clock = store, clock

    def prepare(self, source: DataFrame) -> DataFrame:
        return get_valid_logs(source, self.clock)

    def handle(self, batch_df: DataFrame, batch_id: Batch) -> None:
        self.store.upsert_logs(batch_df, EVENT_ARRIVAL_ORDER, batch_id)


class Archiver(StreamJob):
    """Append valid events to the hourly archive with exactly-once semantics."""

    def __init__(
        self, archive: Archive, checkpoint: str, clock: str = WALL_CLOCK
    ) -> None:
        super().__init__(archive.spark, checkpoint)
        self.archive, self.clock = archive, clock

    def prepare(self, source: DataFrame) -> DataFrame:
        return get_valid_logs(source, self.clock)

    def handle(self, batch_df: DataFrame, batch_id: Batch) -> None:
        self.archive.append_logs(batch_df, batch_id)


class MetricsWriter(StreamJob):
    """Upsert a stream of window results and corrections. The last write per key wins; values are not accumulated."""

    def __init__(self, store: MetricsStore, checkpoint: str) -> None:
        super().__init__(store.spark, checkpoint)
        self.store = store

    def handle(self, batch_df: DataFrame, batch_id: Batch) -> None:
        self.store.write(current_metrics(batch_df), batch_id)
