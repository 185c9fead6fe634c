"""Streaming processing rates, computed from the polled counters of each deployment's streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.times import utc_day
from logweir.operators.health import POLL_ORDER, poll_readings, with_rate
from logweir.operators.ordered import latest_per_key
from logweir.session import cached
from logweir.sources.table import Batch, TableLayout, Table
from logweir.streaming.job import StreamJob

READING_SCHEMA = {
    "poll_id": "bigint",
    "deployment": "string",
    "sample_ms": "bigint",
    "records_processed": "bigint",
}
RATE_SCHEMA = {**READING_SCHEMA, "processing_rate": "double"}


class ProcessingRate(StreamJob):
    """Append a processing rate for every poll. Only the latest reading per deployment is kept in state."""

    carries = {"last_readings": READING_SCHEMA}

    def __init__(self, spark: SparkSession, target: str, checkpoint: str) -> None:
        super().__init__(spark, checkpoint)
        self.rates = Table(
            spark, target, TableLayout(RATE_SCHEMA, "day", utc_day("sample_ms"))
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return poll_readings(source).selectExpr(*READING_SCHEMA, "true AS is_new")

    def handle(self, df: DataFrame, batch_id: Batch) -> None:
        with cached(
            df.unionByName(self.carried.rows("last_readings"), allowMissingColumns=True)
        ) as readings:
            rates = with_rate(readings, "records_processed", "processing_rate").filter(
                "is_new"
            )
            latest = latest_per_key(
                readings.filter("records_processed IS NOT NULL"),
                ["deployment"],
                *POLL_ORDER,
            )
            self.carried.commit(
                batch_id,
                lambda: self.rates.write(rates, batch_id, gather=False),
                last_readings=latest,
            )
