"""Base classes for streaming jobs with exactly-once micro-batches and state persisted between them.

Spark's keyed state sends all rows of a key to one task and cannot see the global order of a stream.
These jobs need both parallelism and global order, so each micro-batch runs as a distributed batch computation,
and the small amount of state is stored in tables alongside Spark's checkpoint.
"""

from __future__ import annotations

import logging
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logweir.schemas import Schema, to_ddl
from logweir.session import job_settings, run_concurrently
from logweir.sources.files import Folder
from logweir.sources.table import Batch, Table, create_empty_df

_log = logging.getLogger(__name__)


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Trigger a micro-batch every ``interval``, or process the available data and stop if no interval is given."""
    configured_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with job_settings(spark):
        return configured_writer.start(checkpointLocation=checkpoint)


class JobState:
    """State persisted between micro-batches: named state tables and a monotonic clock."""

    def __init__(
        self, spark: SparkSession, root: str, schemas: Mapping[str, Schema]
    ) -> None:
        self._spark, self._schemas = spark, schemas
        self._folder = Folder(spark, root)
        self.steps = max(
            (
                int(name.removesuffix(".json"))
                for name in self._folder.glob("[0-9]*.json")
            ),
            default=0,
        )
        self._state = self._folder.read_json(f"{self.steps}.json") if self.steps else {}
        self._own_files: list[str] = []

    @property
    def clock_ms(self) -> int | None:
        """The maximum timestamp reported by any batch, or ``None`` if none has been reported yet."""
        return self._state.get("clock_ms")

    def clock_after(self, timestamp_ms: int | None) -> int | None:
        """Return the later of the current clock and ``timestamp_ms``, ignoring ``None``."""
        return max(
            (ms for ms in (self.clock_ms, timestamp_ms) if ms is not None), default=None
        )

    def holds(self, batch_id: Batch) -> bool:
        """Return whether the batch has been fully committed."""
        return batch_id.number <= self._state.get("batches", {}).get(
            batch_id.writer, -1
        )

    def rows(self, name: str) -> DataFrame:
        """Read a state table from the latest snapshot. The result is empty if the last batch did not write it."""
        if name not in self._state.get("tables", ()):
            return create_empty_df(self._spark, self._schemas[name])
        path = self._folder.path(f"{self._state['snapshot']}/{name}")
        return self._spark.read.schema(to_ddl(self._schemas[name])).parquet(path)

    def commit(
        self,
        batch_id: Batch,
        *sink_writes: Callable[[], object],
        clock_ms: int | None = None,
        **tables: DataFrame,
    ) -> None:
        """Run ``sink_writes`` and save the new state ``tables`` concurrently, then commit the new state.

        After a crash at any point before the commit, the batch is replayed from the previous state, and
        sinks that have already committed it skip it.
        """
        snapshot = f"rows-{uuid.uuid4().hex}"
        manifest_file = f"{self.steps + 1}.json"
        state_writes = [
            partial(
                df.selectExpr(*self._schemas[name]).write.parquet,
                self._folder.path(f"{snapshot}/{name}"),
            )
            for name, df in tables.items()
        ]
        run_concurrently(self._spark, [*sink_writes, *state_writes])
        state = {
            "snapshot": snapshot,
            "tables": list(tables),
            "clock_ms": self.clock_after(clock_ms),
            "batches": self._state.get("batches", {})
            | {batch_id.writer: batch_id.number},
        }
        self._folder.publish_json(manifest_file, state)
        self.steps, self._state = self.steps + 1, state
        for name in self._own_files:
            self._folder.discard(name)
        self._own_files = [manifest_file, snapshot]


class StreamJob(ABC):
    """Base class for micro-batch jobs. Batches must be in arrival order, but their boundaries can be arbitrary.

    Subclasses declare their source columns in ``reads`` and their state table schemas in ``carries``.
    """

    reads: ClassVar[Sequence[str]] = ("*",)
    carries: ClassVar[Mapping[str, Schema]] = {}
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        self.spark = spark
        self._checkpoint = Folder(spark, checkpoint)
        self.carried = JobState(spark, self._checkpoint.path("carried"), self.carries)

    def prepare(self, source: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return source

    @abstractmethod
    def handle(self, df: DataFrame, batch_id: Batch) -> None:
        """Process one micro-batch of the prepared stream."""

    def start(
        self,
        source: DataFrame,
        interval: str | None = None,
        after_batch: Callable[[Batch], None] | None = None,
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``, or process the available data and stop if no interval is given.

        ``after_batch`` is called after a batch is written and before Spark acknowledges it.
        """

        def process_batch(df: DataFrame, epoch_id: int) -> None:
            # Batch numbers restart at 0 with a new checkpoint, but its query ID is different.
            batch_id = Batch(self._stream_id(), epoch_id)
            started = time.monotonic()
            if not self.carried.holds(batch_id):
                self.handle(df, batch_id)
                _log.info(
                    "%s handled batch %d in %.1f s",
                    type(self).__name__,
                    epoch_id,
                    time.monotonic() - started,
                )
            if after_batch:
                after_batch(batch_id)

        writer = (
            self.prepare(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        return start_stream(self.spark, writer, self._checkpoint.root, interval)

    def closing_batch(self) -> Batch:
        """Return the batch ID for a final step that flushes pending state after the stream has ended."""
        return Batch(f"{self._stream_id()}-end", self.carried.steps)

    def _stream_id(self) -> str:
        return self._checkpoint.read_json("metadata")["id"]


class AggregationJob(StreamJob):
    """A streaming aggregation backed by Spark's state store. Updated rows are upserted after each batch."""

    output_mode = "update"

    def __init__(self, totals: Table, checkpoint: str) -> None:
        super().__init__(totals.spark, checkpoint)
        self.totals = totals

    def handle(self, df: DataFrame, batch_id: Batch) -> None:
        if self.totals.holds(batch_id):
            # The state store only advances when the batch is computed, so run it even if its output is committed.
            df.write.format("noop").mode("append").save()
        else:
            self.totals.write(df, batch_id)
