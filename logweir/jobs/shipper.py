"""Log shipper: publish JSON records, posted in batches or collected from files, to the log topic as binary events."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from logweir.functions.sql import exprs
from logweir.functions.times import parse_instant
from logweir.operators.records import (
    explode_batches,
    is_acceptable,
    normalize_records,
    parse_lines,
    record_text,
)
from logweir.operators.wire import encode_events
from logweir.session import cached
from logweir.sources.table import Batch
from logweir.sources.topic import Topic
from logweir.streaming.job import StreamJob

_log = logging.getLogger(__name__)

# Headers identifying the posted batch a record came from and its position in that batch.
POST_HEADERS = {"batch_id": "bigint", "position": "int"}


class PublishResult(NamedTuple):
    """Counts of published and rejected records."""

    accepted: int
    failed: int


def _publish(
    records: DataFrame, topic: Topic, order_by: Sequence[str], batch: Batch | None
) -> PublishResult:
    with cached(
        encode_events(normalize_records(records, clock="append_ms"))
    ) as encoded:
        partition_counts = dict(
            encoded.groupBy(*exprs(f"if(accepted, {topic.partition_of}, NULL)"))
            .count()
            .collect()
        )
        result = PublishResult(
            failed=partition_counts.pop(None, 0),
            accepted=sum(partition_counts.values()),
        )
        topic.publish(
            encoded.filter("accepted"),
            ["append_ms", *order_by],
            batch,
            partition_counts,
        )
    _log.info(
        "Shipped %d records to %s; %d failed",
        result.accepted,
        topic.root,
        result.failed,
    )
    return result


def ship_batches(
    batches: DataFrame, topic: Topic, batch: Batch | None = None
) -> PublishResult:
    """Publish all accepted records, keyed by correlation id so that each request stays ordered in one partition."""
    posted_batches = batches.selectExpr("batch_id", "received_ms AS append_ms", "body")
    return _publish(explode_batches(posted_batches), topic, list(POST_HEADERS), batch)


def ship_collected(
    lines: DataFrame, topic: Topic, batch: Batch | None = None
) -> PublishResult:
    """Publish a collector's ``(line, read_ms)`` records. Files are unordered, so event time breaks ties in read time."""
    records = parse_lines(lines).selectExpr(
        "record",
        "read_ms AS append_ms",
        f"{is_acceptable('record')} AS accepted",
        f"{parse_instant(record_text('timestamp'))} AS written_ms",
        "xxhash64(line) AS tie_break",
    )
    return _publish(records, topic, ["written_ms", "tie_break"], batch)


class Shipper(StreamJob):
    """Publish a stream of posted batches exactly once. Pass ``ship_collected`` to publish collected records instead."""

    def __init__(
        self,
        topic: Topic,
        checkpoint: str,
        ship: Callable[[DataFrame, Topic, Batch], PublishResult] = ship_batches,
    ) -> None:
        super().__init__(topic.spark, checkpoint)
        self.topic, self.ship = topic, ship

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        self.ship(batch_df, self.topic, batch)
