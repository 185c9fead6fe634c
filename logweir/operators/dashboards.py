"""Dashboard time series and gauges queried from the metrics table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logweir.operators.metrics import SLIDING, TUMBLING
from logweir.operators.ordered import latest_per_key

# Window kind and value expression for each panel. Volume counts log lines, not requests.
PANELS = {
    "error_rate": (TUMBLING, "100 * error_rate"),
    "latency": (TUMBLING, "avg_latency_ms"),
    "volume": (TUMBLING, "double(count)"),
    "moving_error_rate": (SLIDING, "100 * error_rate"),
}


def get_panel_series(
    metrics: DataFrame,
    start_ms: int,
    end_ms: int,
    panels: Sequence[str] = tuple(PANELS),
) -> DataFrame:
    """Return ``(panel, service_name, time_ms, value)`` for windows that start in the inclusive time range.

    All panels are computed in a single scan. Missing windows are not filled.
    """
    stack_args = ", ".join(
        f"'{name}', {PANELS[name][0].selector}, {PANELS[name][1]}" for name in panels
    )
    return (
        metrics.filter(
            f"window_start >= timestamp_millis({start_ms}) AND window_start <= timestamp_millis({end_ms})"
        )
        .selectExpr(
            "service_name",
            "window_start",
            f"stack({len(panels)}, {stack_args}) AS (panel, drawn, value)",
        )
        .filter("drawn")
        .selectExpr(
            "panel", "service_name", "unix_millis(window_start) AS time_ms", "value"
        )
    )


def get_latest_windows(metrics: DataFrame) -> DataFrame:
    """Return each service's latest sliding window, regardless of age. ``metrics`` may also be a write history."""
    order_cols = [
        name for name in ("window_start", "write_id") if name in metrics.columns
    ]
    return latest_per_key(
        metrics.filter(SLIDING.selector), ["service_name"], *order_cols
    )


def get_latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return each service's latest moving error rate and mean latency, rounded for display."""
    return get_latest_windows(metrics).selectExpr(
        "service_name",
        "unix_millis(window_start) AS window_start_ms",
        "bround(error_rate, 4) AS error_rate",
        "bround(avg_latency_ms, 1) AS avg_latency_ms",
    )
