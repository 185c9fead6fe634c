"""Window metrics using Spark's built-in watermark, a cheaper option when late logs need not be reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.sql import quoted, with_exprs
from logweir.functions.times import DAY
from logweir.operators.metrics import TUMBLING, WindowKind, aggregate_logs, to_metrics
from logweir.sources.stores import MetricsStore
from logweir.streaming.job import AggregationJob

# Spark's watermark starts at the epoch, so it would drop logs with pre-epoch timestamps from an unset clock.
# This shift is large enough to move any four-digit year past the epoch.
_PRE_EPOCH_SHIFT_MS = 720_000 * DAY


def with_event_time(logs: DataFrame, delay_ms: int, shift_ms: int = 0) -> DataFrame:
    """Add an ``event_time`` column shifted forward by ``shift_ms``, with a watermark delay of ``delay_ms``."""
    timestamped_logs = with_exprs(
        logs, event_time=f"timestamp_millis(event_time_ms + {shift_ms})"
    )
    return timestamped_logs.withWatermark("event_time", f"{delay_ms} milliseconds")


def aggregate_watermarked_metrics(
    logs: DataFrame, kind: WindowKind = TUMBLING
) -> DataFrame:
    """Return a stream of window metrics: one final row each in append mode, or with corrections in update mode.

    Each micro-batch is read once and Spark manages the state. However, the watermark only advances
    between batches, so which late logs are counted depends on the batch boundaries.
    """
    shift_ms = (_PRE_EPOCH_SHIFT_MS // kind.slide_ms + 1) * kind.slide_ms
    window = F.window(
        "event_time", f"{kind.size_ms} milliseconds", f"{kind.slide_ms} milliseconds"
    )
    totals = with_exprs(
        aggregate_logs(
            with_event_time(logs, kind.grace_ms, shift_ms), "service_name", window
        ),
        window_type=quoted(kind.name),
        window_start_ms=f"unix_millis(window.start) - {shift_ms}",
        window_end_ms=f"unix_millis(window.end) - {shift_ms}",
    )
    return to_metrics(totals)


class WatermarkedMetricsJob(AggregationJob):
    """Update the metrics store for one window type from a stream of enriched logs."""

    reads = ("service_name", "event_time_ms", "level", "latency_ms")

    def __init__(
        self, store: MetricsStore, checkpoint: str, kind: WindowKind = TUMBLING
    ) -> None:
        super().__init__(store, checkpoint)
        self.kind = kind

    def prepare(self, source: DataFrame) -> DataFrame:
        return aggregate_watermarked_metrics(source, self.kind)
