"""Approximate aggregations in bounded memory, using Spark's built-in mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from logweir.functions.numbers import floor_to, is_measured_latency
from logweir.functions.sql import exprs, quoted, with_exprs
from logweir.functions.times import DAY, utc_day
from logweir.operators.percentiles import PERCENTS
from logweir.operators.traces import filter_request_logs
from logweir.session import coalesce_for_sketches

ALL_DAYS = "all"
FLOOD_FIELDS = ("correlation_id", "host", "message")


def approx_latency_percentiles(
    logs: DataFrame, percents: Sequence[int] = PERCENTS, accuracy: int = 2_000
) -> DataFrame:
    """Estimate daily and overall latency percentiles per service, with a rank error of at most ``1 / accuracy``."""
    quantiles = ", ".join(f"{percent / 100}d" for percent in percents)
    measured_logs = with_exprs(
        logs.filter(is_measured_latency("latency_ms")),
        day_ms=floor_to("event_time_ms", DAY),
    )
    return (
        coalesce_for_sketches(measured_logs)
        .groupingSets(
            [["service_name", "day_ms"], ["service_name"]], "service_name", "day_ms"
        )
        .agg(
            *exprs(
                "count(*) AS n",
                f"percentile_approx(latency_ms, array({quantiles}), {accuracy}) AS picks",
            )
        )
        .selectExpr(
            "service_name",
            f"nvl({utc_day('day_ms')}, '{ALL_DAYS}') AS day",
            "n",
            *(f"picks[{i}] AS p{percent}" for i, percent in enumerate(percents)),
        )
    )


def request_sketches(logs: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of request ids per service and day (by default at most 16 KB, about 0.8% error)."""
    return (
        coalesce_for_sketches(filter_request_logs(logs))
        .groupBy(*exprs("service_name", f"{floor_to('event_time_ms', DAY)} AS day_ms"))
        # Hash the id first, because the sketch ignores empty strings.
        .agg(
            *exprs(
                "count(*) AS logs",
                f"hll_sketch_agg(xxhash64(correlation_id), {log2_buckets}) AS sketch",
            )
        )
        .selectExpr("service_name", f"{utc_day('day_ms')} AS day", "logs", "sketch")
    )


def distinct_requests(sketches: DataFrame) -> DataFrame:
    """Estimate daily and overall distinct requests per service from sketches, without rescanning the logs."""
    merged = sketches.groupBy("service_name").agg(
        *exprs(
            f"'{ALL_DAYS}' AS day",
            "sum(logs) AS logs",
            "hll_union_agg(sketch) AS sketch",
        )
    )
    return with_exprs(
        sketches.unionByName(merged), requests="hll_sketch_estimate(sketch)"
    ).drop("sketch")


def hot_keys(
    logs: DataFrame, fields: Sequence[str] = FLOOD_FIELDS, min_share: float = 0.01
) -> DataFrame:
    """Find values that account for at least ``min_share`` of all rows, in a single pass with one sketch per field.

    The frequent-items sketch has an error below 5% of ``min_share``. The reporting threshold is 75% of
    ``min_share``, so every value that reaches ``min_share`` is returned and no value below half of it is.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(60 / min_share)
    sketch_exprs = ", ".join(
        f"({quoted(field)}, approx_top_k(string({field}), {top_k}, {max_items_tracked}))"
        for field in fields
    )
    return (
        coalesce_for_sketches(logs)
        .selectExpr("count(*) AS total_rows", f"array({sketch_exprs}) AS sketches")
        .selectExpr("total_rows", "inline(sketches) AS (field, items)")
        .selectExpr("field", "inline(items) AS (value, estimate)", "total_rows")
        .filter(
            f"value IS NOT NULL AND estimate >= double({0.75 * min_share}) * total_rows"
        )
    )
