"""The four stores: searchable documents, the cold archive, window metrics and dead letters."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.numbers import floor_to
from logweir.functions.times import MINUTE, to_datetime, to_epoch_ms, utc_day, utc_hour
from logweir.operators.enrichment import to_archive_rows, to_search_docs
from logweir.operators.metrics import WindowKind, to_metrics
from logweir.operators.ordered import latest_per_key
from logweir.schemas import (
    ARCHIVE_ROW,
    DEAD_LETTER,
    METRIC,
    METRIC_KEY,
    SEARCH_DOC,
    to_ddl,
)
from logweir.sources.table import Batch, TableLayout, Table
from logweir.sources.topic import DeadLetterTopic

# Trace lookups skip most row groups using Bloom filters, and most remaining pages using min/max statistics.
_TRACE_ORDER = ("correlation_id", "event_time_ms")
_TRACE_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#correlation_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

# doc_id already encodes the event time. Keying on both lets time filters also prune the keys of later commits.
_SEARCH_LAYOUT = TableLayout(
    SEARCH_DOC,
    "log_day",
    utc_day("event_time_ms"),
    key=("event_time_ms", "doc_id"),
    file_order=_TRACE_ORDER,
    spread=("doc_id",),
    file_options=_TRACE_BLOOM_FILTER_OPTIONS,
)
_METRICS_LAYOUT = TableLayout(
    METRIC,
    "day",
    utc_day("unix_millis(window_start)"),
    key=METRIC_KEY,
    file_order=("window_type", "window_start"),
    spread=(floor_to("unix_millis(window_start)", 10 * MINUTE),),
)
# Malformed records may have a null or out-of-range ingest time; fall back to the epoch.
_INGEST_DAY = utc_day(
    f"if(ingest_ts_ms BETWEEN 0 AND {to_epoch_ms('9999-01-01')}, ingest_ts_ms, 0)"
)
_DEAD_LETTER_LAYOUT = TableLayout(
    DEAD_LETTER,
    "shelf",
    f"concat(kind, '-', {_INGEST_DAY})",
    spread=("record_id", "record_offset", "detail"),
    file_format="json",
)


class _TimePartitionedTable(Table):
    """A table partitioned by UTC day or hour, with partition names that sort chronologically."""

    time_column = "event_time_ms"
    time_literal = "{}"

    @staticmethod
    def partition_at(epoch_ms: int) -> str:
        return to_datetime(epoch_ms).date().isoformat()

    def read_range(self, start_ms: int, end_ms: int) -> DataFrame:
        """Read the rows in ``[start_ms, end_ms)``, scanning only the partitions that overlap the range."""
        first_partition = self.partition_at(start_ms)
        last_partition = self.partition_at(end_ms - 1)
        start = self.time_literal.format(start_ms)
        end = self.time_literal.format(end_ms)
        df = self.read(
            {
                name
                for name in self.partitions()
                if first_partition <= name <= last_partition
            }
        )
        return df.filter(
            f"{self.time_column} >= {start} AND {self.time_column} < {end}"
        )

    def read_days(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the given UTC days (``YYYY-MM-DD``), or the full table if ``days`` is ``None``."""
        return self.read(
            None
            if days is None
            else {name for name in self.partitions() if name[:10] in days}
        )


class SearchStore(_TimePartitionedTable):
    """Recent logs, partitioned by event day and deduplicated by ``doc_id`` so redelivered logs are stored once."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, _SEARCH_LAYOUT)

    def upsert_logs(
        self,
        logs_df: DataFrame,
        arrival_cols: Sequence[str],
        batch_id: Batch | None = None,
        gather: bool = False,
    ) -> None:
        """Upsert enriched logs, keeping the latest arrival per ``doc_id``. Set ``gather`` if they span many days."""
        self.write(
            latest_per_key(to_search_docs(logs_df), self.layout.key, *arrival_cols),
            batch_id,
            gather,
        )

    def read_request(self, correlation_id: str) -> DataFrame:
        """Read the documents for one request.

        Each ``doc_id`` starts with the correlation ID, and filtering on the key also prunes the keys of later commits.
        """
        candidates_df = self.read().filter(
            F.col("doc_id").startswith(f"{correlation_id}:")
        )
        return candidates_df.filter(F.col("correlation_id") == correlation_id)

    def read_newest(self, num_docs: int) -> DataFrame:
        """Read all documents at the latest ``num_docs`` distinct event times, a superset of the newest ``num_docs``."""
        days, num_days = self.partitions(), 1
        while True:
            event_times_df = (
                self._scan(self.commits(days[-num_days:]))
                .select("event_time_ms")
                .distinct()
            )
            latest_times_df = event_times_df.orderBy(F.desc("event_time_ms")).limit(
                num_docs
            )
            num_times, cutoff_ms = latest_times_df.selectExpr(
                "count(*)", "nvl(min(event_time_ms), 0)"
            ).first()
            if num_times == num_docs or num_days >= len(days):
                return self.read(days[-num_days:]).filter(
                    f"event_time_ms >= {cutoff_ms}"
                )
            num_days *= 2


class Archive(_TimePartitionedTable):
    """All processed logs, including duplicates, as flat Parquet partitioned by the hour of ``time_column``.

    With event time, a replay writes to the same partitions. With ``processing_ts_ms``, past partitions never change.
    """

    def __init__(
        self, spark: SparkSession, root: str, time_column: str = "event_time_ms"
    ) -> None:
        layout_kwargs = {
            "file_order": _TRACE_ORDER,
            "file_options": _TRACE_BLOOM_FILTER_OPTIONS,
        }
        super().__init__(
            spark,
            root,
            TableLayout(
                ARCHIVE_ROW, "log_hour", utc_hour(time_column), **layout_kwargs
            ),
        )
        self.time_column = time_column

    @staticmethod
    def partition_at(epoch_ms: int) -> str:
        timestamp = to_datetime(epoch_ms)
        return f"{timestamp.date().isoformat()}--{timestamp:%H}"

    def append_logs(
        self, logs_df: DataFrame, batch_id: Batch | None = None, gather: bool = False
    ) -> None:
        """Append enriched logs. Set ``gather`` to repartition them unless they are already roughly in time order."""
        self.write(to_archive_rows(logs_df), batch_id, gather)


class MetricsStore(_TimePartitionedTable):
    """One row per service, window type and window start, partitioned by day. A correction replaces the whole row."""

    time_column = "window_start"
    time_literal = "timestamp_millis({})"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, _METRICS_LAYOUT)

    def upsert_totals(
        self, totals_df: DataFrame, batch_id: Batch | None = None
    ) -> None:
        """Upsert a live batch's window totals without repartitioning, since they span only a day or two."""
        self.write(to_metrics(totals_df), batch_id, gather=False)

    def read_windows(
        self, window_kind: WindowKind, start_ms: int, end_ms: int
    ) -> DataFrame:
        """Read the windows of the given kind that start in ``[start_ms, end_ms)``."""
        return self.read_range(start_ms, end_ms).filter(window_kind.selector)


class DeadLetterStore(Table):
    """The shared sink for invalid and late records, stored as JSON Lines partitioned by kind and ingest day."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, _DEAD_LETTER_LAYOUT)

    def shelves(self, kind: str, days: Collection[str] | None = None) -> list[str]:
        """List the partitions for one kind of dead letter, optionally limited to ``days``."""
        name_parts = (name.partition("-") for name in self.partitions())
        return [
            f"{kind}-{day}"
            for prefix, _, day in name_parts
            if prefix == kind and (days is None or day in days)
        ]

    def read_kind(self, kind: str) -> DataFrame:
        """Read the dead letters of the given kind."""
        return self.read(self.shelves(kind))


@dataclass(frozen=True)
class Stores:
    """A job's sinks. A store set to ``None`` is disabled; the dead-letter sink is always enabled."""

    dead_letters: DeadLetterStore | DeadLetterTopic
    search: SearchStore | None = None
    archive: Archive | None = None
    metrics: MetricsStore | None = None

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        search: bool = True,
        archive: bool = True,
        metrics: bool = True,
    ) -> Stores:
        """Return the enabled stores, each in its own subdirectory of ``root``."""
        return cls(
            DeadLetterStore(spark, f"{root}/dead_letters"),
            SearchStore(spark, f"{root}/search") if search else None,
            Archive(spark, f"{root}/archive") if archive else None,
            MetricsStore(spark, f"{root}/metrics") if metrics else None,
        )

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Stores:
        """Open the stores under ``root``, raising if none exist so a mistyped path is not mistaken for empty stores."""
        stores = cls.under(spark, root)
        if not any(table.exists() for table in stores.tables()):
            raise FileNotFoundError(f"There are no stores under {root}.")
        return stores

    def tables(self) -> list[Table]:
        """Return the enabled stores that are backed by tables."""
        return [
            store
            for store in (self.dead_letters, self.search, self.archive, self.metrics)
            if isinstance(store, Table)
        ]


def read_external_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read archive rows from Parquet files written by another tool, in any directory layout."""
    return (
        spark.read.schema(to_ddl(ARCHIVE_ROW))
        .option("recursiveFileLookup", "true")
        .parquet(root)
    )
