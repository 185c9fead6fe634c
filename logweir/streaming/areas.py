"""Streaming error counts per geographic area."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.numbers import floor_to
from logweir.functions.sql import exprs
from logweir.functions.times import MINUTE, utc_day
from logweir.operators.enrichment import enrich_lookup, get_valid_logs
from logweir.operators.validation import CHECKED_FIELDS
from logweir.sources.table import TableLayout, Table
from logweir.streaming.job import AggregationJob

AREA_TOTAL_SCHEMA = {
    "area": "string",
    "window_start_ms": "bigint",
    "count": "bigint",
    "error_count": "bigint",
    "error_rate": "double",
}


class AreaErrorAggregator(AggregationJob):
    """Look up each event's area and maintain totals per area and window in Spark's state store.

    Arbitrarily late events are counted, so there is no watermark. The state holds one row per area
    and window, so it grows with elapsed time rather than event volume.
    """

    reads = (*CHECKED_FIELDS, "ingest_ts_ms", "status_code", "region")

    def __init__(
        self,
        sites: DataFrame,
        target: str,
        checkpoint: str,
        window_ms: int = 5 * MINUTE,
    ) -> None:
        layout = TableLayout(
            AREA_TOTAL_SCHEMA,
            "day",
            utc_day("window_start_ms"),
            key=("area", "window_start_ms"),
        )
        super().__init__(Table(sites.sparkSession, target, layout), checkpoint)
        self.sites, self.window_ms = sites, window_ms

    def prepare(self, source: DataFrame) -> DataFrame:
        logs = get_valid_logs(source).selectExpr("region", "event_time_ms", "level")
        window_start = floor_to("event_time_ms", self.window_ms)
        return (
            enrich_lookup(logs, self.sites.select("region", "area"))
            .groupBy(
                *exprs(
                    "nvl(area, 'unknown') AS area", f"{window_start} AS window_start_ms"
                )
            )
            .agg(
                *exprs("count(*) AS count", "count_if(level = 'ERROR') AS error_count")
            )
            .selectExpr("*", "error_count / count AS error_rate")
        )
