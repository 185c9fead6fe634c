"""The partitioned log topic, backed by files or Kafka. Both backends expose the same schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.sql import exprs, quoted, with_exprs
from logweir.operators.enrichment import WALL_CLOCK
from logweir.operators.ordered import top_n_per_group, slice_count
from logweir.operators.topic import assign_partition_offsets
from logweir.schemas import DEAD_LETTER, NO_CORRELATION_ID, TOPIC_RECORD, Schema, to_ddl
from logweir.session import cached, task_count
from logweir.sources.feed import Feed
from logweir.sources.table import Batch, gathered

# Number of records that justifies a separate output file.
_MAX_RECORDS_PER_FILE = 1_000_000


class Topic(Feed):
    """A file-backed topic. Each append writes one directory per partition, with each file sorted by offset.

    ``headers`` defines extra columns stored with each record, such as its origin.
    """

    placed_by = "record_key"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partitions: int = 3,
        headers: Schema | None = None,
    ) -> None:
        super().__init__(
            spark, root, {**TOPIC_RECORD, **(headers or {})}, ["partition_no"]
        )
        self.partitions = partitions

    @property
    def partition_of(self) -> str:
        """SQL expression for a record's partition: CRC-32 of its key (empty if null) modulo the partition count."""
        return f"int(nvl(crc32({self.placed_by}), 0) % {self.partitions})"

    def next_offsets(self) -> dict[int, int]:
        """Return the next offset to assign in each non-empty partition."""
        return dict(self.note.get("next_offsets", []))

    def publish(
        self,
        records: DataFrame,
        order_by: Sequence[str],
        batch_id: Batch | None = None,
        counts: Mapping[int, int] | None = None,
    ) -> None:
        """Append records, partitioning them by key and assigning offsets in ``order_by`` order.

        Pass ``counts``, the record counts grouped by ``partition_of``, if they are already known.
        """
        if self.holds(batch_id):
            return
        counts = (
            dict(records.groupBy(*exprs(self.partition_of)).count().collect())
            if counts is None
            else counts
        )
        total = sum(counts.values())
        start_offsets = self.next_offsets()
        assigned = assign_partition_offsets(
            records, self.partition_of, order_by, start_offsets, total
        )
        df = with_exprs(
            assigned, partition_no="new_partition", record_offset="new_offset"
        ).selectExpr(*self.schema)
        # Offset assignment yields evenly sized slices. Large ones produce well-sized files without another shuffle.
        if total < _MAX_RECORDS_PER_FILE * slice_count(self.spark, total):
            df = gathered(df, "partition_no", ["record_offset div 100000"])
        end_offsets = start_offsets | {
            part: start_offsets.get(part, 0) + count for part, count in counts.items()
        }
        self.append(
            df.sortWithinPartitions("partition_no", "record_offset"),
            batch_id,
            next_offsets=list(end_offsets.items()),
        )


class DeadLetterTopic(Topic):
    """A topic of keyless JSON dead letters for other consumers. Can replace the main job's dead-letter table."""

    placed_by = "payload"
    _SOURCE = ("partition_no", "record_offset", "record_id")

    def __init__(self, spark: SparkSession, root: str, partitions: int = 1) -> None:
        super().__init__(spark, root, partitions)

    def write(self, dead_letters: DataFrame, batch_id: Batch | None = None) -> None:
        """Publish each dead letter as a JSON object, in source record order. Payloads are Base64-encoded."""
        records = dead_letters.selectExpr(
            f"{WALL_CLOCK} AS append_ms",
            "binary(NULL) AS record_key",
            f"binary(to_json(struct({', '.join(DEAD_LETTER)}))) AS payload",
            *(f"{name} AS source_{name}" for name in self._SOURCE),
        )
        with cached(records):
            self.publish(records, [f"source_{name}" for name in self._SOURCE], batch_id)

    def letters(self) -> DataFrame:
        """Read and parse the dead letters, deduplicated by source record."""
        parsed = self.read().selectExpr(
            f"from_json(string(payload), {quoted(to_ddl(DEAD_LETTER))}) AS letter"
        )
        return top_n_per_group(
            parsed.select("letter.*"), self._SOURCE, "reason", 1, "delivery"
        ).drop("delivery")


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records."""
    return df.selectExpr(
        "`offset` AS record_offset",
        "`partition` AS partition_no",
        "unix_millis(timestamp) AS append_ms",
        "key AS record_key",
        "value AS payload",
    )


def stream_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "logs",
    max_records_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Kafka topic from the earliest offsets. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    if max_records_per_batch:
        options["maxOffsetsPerTrigger"] = str(max_records_per_batch)
    return from_kafka_rows(spark.readStream.format("kafka").options(**options).load())


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert topic records to rows for Spark's Kafka sink.

    Kafka only guarantees ordering per producer, so all records with the same key are sent by one task, in offset order.
    Keyless records and logs without a correlation ID need no ordering and are distributed across all tasks.
    """
    needs_ordering = f"record_key != binary({quoted(NO_CORRELATION_ID)})"
    shuffle_keys = exprs("record_key", f"if({needs_ordering}, NULL, record_offset)")
    repartitioned = records.repartition(task_count(records.sparkSession), *shuffle_keys)
    ordered = repartitioned.sortWithinPartitions("partition_no", "record_offset")
    return ordered.selectExpr(
        "partition_no AS `partition`", "record_key AS key", "payload AS value"
    )


def publish_to_kafka(
    records: DataFrame, bootstrap_servers: str, topic: str = "logs"
) -> None:
    """Publish a batch of topic records to Kafka, at least once. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.compression.type": "lz4",
        "topic": topic,
    }
    to_kafka_rows(records).write.format("kafka").options(**options).save()
