"""Order-dependent computations that stay parallel under heavy data skew.

A standard window function processes each group in a single task. Some log groups are too large for that:
a topic partition, the placeholder id for logs outside any request, or the whole stream in arrival order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from logweir.functions.numbers import floor_to
from logweir.functions.sql import exprs, with_column_computed_once, with_exprs

SLICE_ROWS_SETTING = "spark.logweir.maxRowsPerSlice"
_MAX_SLICE_ROWS = 4_000_000
_MIN_SLICE_ROWS = 50_000
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 20

_FRAME_CUMULATIVE = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_PRECEDING = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FRAME_UNBOUNDED = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class RunningAggregate:
    """A sum or maximum over a window frame within a group. Both ignore nulls; an empty sum is 0.

    ``tied`` is the number of leading ordering columns to treat as additional partition keys.
    """

    function: str
    value: str
    frame: str
    tied: int = 0

    def over(
        self, value: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> str:
        """Return a standard SQL window expression that applies this aggregate to ``value``."""
        window = f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} {self.frame})"
        return (
            f"coalesce(sum({value}) {window}, 0)"
            if self.function == "sum"
            else f"max({value}) {window}"
        )

    def merged(self, left: str, right: str) -> str:
        """Return a SQL expression that merges two partial aggregates. ``right`` may be null."""
        return (
            f"{left} + nvl({right}, 0)"
            if self.function == "sum"
            else f"greatest({left}, {right})"
        )


def cumulative_sum(value: str) -> RunningAggregate:
    """Define a sum over the group's rows up to and including the current row."""
    return RunningAggregate("sum", value, _FRAME_CUMULATIVE)


def sum_before(value: str, tied: int = 0) -> RunningAggregate:
    """Define a sum over the group's preceding rows."""
    return RunningAggregate("sum", value, _FRAME_PRECEDING, tied)


def max_before(value: str) -> RunningAggregate:
    """Define a maximum over the group's preceding rows.

    For a struct that starts with the ordering columns, this gives the most recent non-null value.
    """
    return RunningAggregate("max", value, _FRAME_PRECEDING)


def group_sum(value: str) -> RunningAggregate:
    """Define a sum over the whole group."""
    return RunningAggregate("sum", value, _FRAME_UNBOUNDED)


def group_max(value: str) -> RunningAggregate:
    """Define a maximum over the whole group."""
    return RunningAggregate("max", value, _FRAME_UNBOUNDED)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_count: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running sums and maxima per ``keys``, sorted by ``order_by``, which must be unique within a group.

    Rows are range-partitioned on (keys, order_by) into evenly sized slices. Windows are evaluated per
    slice, and groups that span a boundary are merged with the totals from their other slices. Boundaries
    are literals in the plan, so a retried task sees the same slices; they affect only load balance, never
    the result. Rows are counted first, and only inputs too small to be worth splitting use a single slice.

    ``df`` is read several times, so it should be a scan, cached or materialized. Pass ``row_count``
    if it is known.
    """
    sort_key = f"struct({', '.join([*keys, *order_by])})"
    row_count = df.count() if row_count is None else row_count
    num_slices = slice_count(df.sparkSession, row_count)
    if num_slices == 1:
        return _with_window_aggregates(
            with_exprs(df, _slice="0"), keys, order_by, aggregates
        ).drop("_slice")

    with_boundaries = df.withColumn("_cuts", _cuts(df, sort_key, row_count, num_slices))
    sliced = with_bisect_right(
        with_boundaries, "_slice", "_cuts", sort_key, num_slices - 1
    )
    result = _with_window_aggregates(
        sliced.drop("_cuts").repartitionById(num_slices, "_slice"),
        keys,
        order_by,
        aggregates,
    )
    for tied in sorted({agg.tied for agg in aggregates.values()}):
        group_keys, group_aggs = [*keys, *order_by[:tied]], {
            name: agg for name, agg in aggregates.items() if agg.tied == tied
        }
        # Safe to broadcast: at most two rows per slice, and the number of slices is bounded.
        cross_slice_totals = F.broadcast(
            _cross_slice_aggregates(sliced, group_keys, group_aggs)
        )
        joined = with_exprs(result, _part=_part(group_keys)).join(
            cross_slice_totals, "_part", "left"
        )
        merge_exprs = {
            name: agg.merged(name, f"_other.{name}") for name, agg in group_aggs.items()
        }
        result = with_exprs(joined, **merge_exprs).drop("_part", "_other")
    return result.drop("_slice")


def _with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window_exprs = {
        name: agg.over(
            agg.value, ["_slice", *keys, *order_by[: agg.tied]], order_by[agg.tied :]
        )
        for name, agg in aggregates.items()
    }
    return with_exprs(df, **window_exprs)


def _part(keys: Sequence[str]) -> str:
    """Build the join key for one group within one slice. Using a struct makes the comparison null-safe."""
    return f"struct({', '.join(['_slice', *keys])})"


def slice_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of slices (one per task) that ``with_running_aggregates`` uses for ``row_count`` rows."""
    slices_for_size = math.ceil(
        row_count / int(spark.conf.get(SLICE_ROWS_SETTING, str(_MAX_SLICE_ROWS)))
    )
    slices_for_parallelism = min(
        4 * spark.sparkContext.defaultParallelism, row_count // _MIN_SLICE_ROWS
    )
    return min(max(slices_for_size, slices_for_parallelism, 1), _MAX_SLICES)


def _cuts(df: DataFrame, sort_key: str, row_count: int, num_slices: int) -> Column:
    """Estimate up to ``num_slices - 1`` sorted range boundaries, each starting a slice, from a bounded sample."""
    sort_keys = df.selectExpr(f"{sort_key} AS position")
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count)
    sample = sort_keys.sample(fraction, seed=0).selectExpr(
        "sort_array(collect_list(position)) AS drawn"
    )
    boundaries_expr = (
        f"filter(drawn, (cut, i) -> i > 0 AND i % ceil(size(drawn) / {num_slices}) = 0)"
    )
    boundaries_json = sample.selectExpr(f"to_json({boundaries_expr})").first()[0]
    return F.from_json(F.lit(boundaries_json), ArrayType(sort_keys.schema[0].dataType))


def with_bisect_right(
    df: DataFrame, output_col: str, sorted_array: str, value: str, max_size: int
) -> DataFrame:
    """Add the number of elements <= ``value`` in ``sorted_array``, whose length must not exceed ``max_size``.

    The binary search is unrolled into projections: Spark generates code for those, but would interpret a lambda.
    """
    df = with_exprs(df, _sought=value, _passed="0")
    for stride in (1 << power for power in reversed(range(max_size.bit_length()))):
        next_index = f"_passed + if(get({sorted_array}, _passed + {stride - 1}) <= _sought, {stride}, 0)"
        df = df.withColumn("_passed", F.expr(next_index))
    return with_column_computed_once(df, output_col, "_passed").drop(
        "_sought", "_passed"
    )


def _cross_slice_aggregates(
    sliced: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each slice of a group that spans a boundary, aggregate the contributions from the group's other slices."""

    def matches_boundary_keys(index: str) -> str:
        return " AND ".join(
            [f"get(_cuts, {index}).{key} <=> {key}" for key in keys] or ["true"]
        )

    def cross_slice_expr(name: str, agg: RunningAggregate) -> str:
        outer_agg = RunningAggregate(
            agg.function,
            name,
            _FRAME_UNBOUNDED if agg.frame == _FRAME_UNBOUNDED else _FRAME_PRECEDING,
        )
        total = outer_agg.over(name, keys or ["_slice >= 0"], ["_slice"])
        return f"{total} - nvl({name}, 0)" if outer_agg == group_sum(name) else total

    partial_aggs = (
        sliced.filter(
            f"({matches_boundary_keys('_slice - 1')}) OR ({matches_boundary_keys('_slice')})"
        )
        .groupBy("_slice", *keys)
        .agg(
            *exprs(
                *(
                    f"{agg.function}({agg.value}) AS {name}"
                    for name, agg in aggregates.items()
                )
            )
        )
    )
    struct_args = ", ".join(
        f"'{name}', {cross_slice_expr(name, agg)}" for name, agg in aggregates.items()
    )
    return partial_aggs.selectExpr(
        f"{_part(keys)} AS _part", f"named_struct({struct_args}) AS _other"
    )


def with_lookback(
    df: DataFrame, keys: Sequence[str], order_col: str, lookback: int, **aggregates: str
) -> DataFrame:
    """Add per-group aggregates over the trailing integer range ``[order_col - lookback, order_col)``.

    The series is partitioned into blocks. Rows near a block's end are replicated into the next block, so
    each block is evaluated independently and a long history is distributed across many tasks.
    """
    block_size = 64 * max(lookback, 1)
    own_block = floor_to(order_col, block_size)
    last_block = floor_to(f"({order_col} + {lookback})", block_size)
    window = f"""PARTITION BY {", ".join([*keys, "_block"])} ORDER BY {order_col}
        RANGE BETWEEN {lookback} PRECEDING AND 1 PRECEDING"""
    replicated = with_exprs(
        df, _block=f"explode(sequence({own_block}, {last_block}, {block_size}))"
    )
    aggregated = with_exprs(
        replicated,
        **{name: f"{expr} OVER ({window})" for name, expr in aggregates.items()},
    )
    return aggregated.filter(f"_block = {own_block}").drop("_block")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the limit
    before the shuffle, so each task sends at most ``limit`` rows for a hot key.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return with_exprs(df, **{rank_col: row_number}).filter(f"{rank_col} <= {limit}")


def latest_per_key(df: DataFrame, keys: Sequence[str], *recency_cols: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the latest row according to ``recency_cols``."""
    order_by = ", ".join(f"{column} DESC" for column in recency_cols)
    return top_n_per_group(df, keys, order_by, 1, "_newness").drop("_newness")


def with_consecutive_run_id(
    steps: DataFrame, keys: Sequence[str], order_col: str, step: int
) -> DataFrame:
    """Add a ``run`` id shared by a group's consecutive rows that are exactly ``step`` apart (gaps and islands).

    The input has one row per group and time step, so group size is bounded by the time range, not by log volume.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_col})"
    )
    return with_exprs(steps, run=f"{order_col} - bigint({row_number}) * {step}")
