"""Exact percentiles for groups of any size, and the latency and lag reports built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logweir.functions.numbers import divide_half_even, is_measured_latency
from logweir.functions.sql import exprs
from logweir.functions.times import SECOND, utc_day
from logweir.operators.ordered import group_sum, sum_before, with_running_aggregates
from logweir.session import materialize

PERCENTS = (50, 95, 99)


def percentile_index(percent: int, size: str) -> str:
    """Return SQL for a percentile's 0-based index among ``size`` sorted values. The p50 of 10, 20, 30, 40 is 30."""
    return divide_half_even(f"{percent} * ({size} - 1)", "100")


def value_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value.

    Each row has the value's frequency (``copies``), the number of rows with a smaller value (``below``)
    and the ``group_size``.
    """
    value_counts = materialize(
        df.groupBy(*keys, value_col).agg(*exprs("count(*) AS copies"))
    )
    return with_running_aggregates(
        value_counts,
        keys,
        [value_col],
        below=sum_before("copies"),
        group_size=group_sum("copies"),
    )


def percentile_from_ranks(value_col: str, percent: int) -> str:
    """Return a SQL aggregate that computes a discrete (non-interpolated) percentile from ``value_ranks`` output."""
    contains_percentile = (
        f"{percentile_index(percent, 'group_size')} - below BETWEEN 0 AND copies - 1"
    )
    return f"max(CASE WHEN {contains_percentile} THEN {value_col} END)"


def latency_percentiles(
    logs: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute exact percentiles and the maximum of measured latencies per service and endpoint."""
    keys = ["service_name", "endpoint"]
    measured_logs = logs.filter(is_measured_latency("latency_ms")).fillna(
        "", ["endpoint"]
    )
    percentile_exprs = [
        f"{percentile_from_ranks('latency_ms', percent)} AS p{percent}"
        for percent in percents
    ]
    return (
        value_ranks(measured_logs, keys, "latency_ms")
        .groupBy(*keys)
        .agg(
            *exprs(
                "sum(copies) AS n",
                *percentile_exprs,
                "max(latency_ms) AS max_latency_ms",
            )
        )
    )


def processing_lag_profile(logs: DataFrame) -> DataFrame:
    """Summarize lag from event time to processing time per host and day. Negative lag indicates a fast host clock."""
    lags = logs.filter("processing_ts_ms != 0 AND event_time_ms != 0").selectExpr(
        "nvl(host, '') AS host",
        f"{utc_day('event_time_ms')} AS day",
        "processing_ts_ms - event_time_ms AS lag_ms",
    )
    agg_exprs = exprs(
        "sum(copies) AS logs",
        "sum(if(lag_ms < 0, copies, 0)) AS negative",
        f"sum(if(lag_ms > {5 * SECOND}, copies, 0)) AS over_5s",
        "sum(double(lag_ms) * copies) / sum(copies) AS avg_lag_ms",
        f"{percentile_from_ranks('lag_ms', 95)} AS p95_lag_ms",
        "max(lag_ms) AS max_lag_ms",
    )
    return (
        value_ranks(lags, ["host", "day"], "lag_ms")
        .groupBy("host", "day")
        .agg(*agg_exprs)
    )
