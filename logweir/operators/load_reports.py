"""Load test reports built from client requests and gauge samples collected during the test."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logweir.functions.numbers import ceil_to, divide_half_even, floor_to
from logweir.functions.sql import exprs, with_exprs
from logweir.functions.times import SECOND
from logweir.operators.joins import lookup_join
from logweir.operators.ordered import (
    group_max,
    max_before,
    cumulative_sum,
    with_running_aggregates,
)
from logweir.operators.percentiles import PERCENTS, percentile_index
from logweir.session import materialize

# Lookback windows for the achieved rate (in seconds) and the latency percentiles (in requests).
RATE_WINDOW_S = 2
RECENT_REQUESTS = 5_000

_SALT_BUCKETS = 64


def status_counts(requests: DataFrame) -> DataFrame:
    """Count completed requests per run and status class. Requests with no response count as 'error'."""
    bucket = "nvl(concat(floor(status_code / 100), 'xx'), 'error') AS bucket"
    return (
        requests.filter("completed_ms IS NOT NULL")
        .groupBy(*exprs("run_id", bucket))
        .agg(*exprs("count(*) AS n"))
    )


def run_summaries(
    requests: DataFrame,
    recent: int = RECENT_REQUESTS,
    window_s: int = RATE_WINDOW_S,
    percents: Sequence[int] = PERCENTS,
) -> DataFrame:
    """Return each run's final totals, achieved rate and percentiles of its last ``recent`` latencies.

    Per-second counts provide the totals and a time cutoff that retains enough latencies. Only requests from
    the cutoff onward are sorted. The sort is salted to handle skew, since one second may contain most requests.
    """
    totals = materialize(_run_totals(requests, recent, window_s))
    tail_requests = lookup_join(requests, totals, "run_id", "inner").filter(
        "completed_ms >= tail_ms"
    )
    recency_rank = """row_number() OVER (
        PARTITION BY run_id, salt ORDER BY isnull(latency_ms), completed_ms DESC, request_id DESC)"""
    ranked = with_exprs(
        with_exprs(tail_requests, salt=f"pmod(hash(request_id), {_SALT_BUCKETS})"),
        newness=recency_rank,
    )
    partial_aggs = ranked.groupBy("run_id", "salt").agg(
        *exprs(
            f"count_if(completed_ms >= as_of_ms - {window_s * SECOND}) AS lately",
            f"""collect_list(struct(completed_ms, request_id, latency_ms))
                FILTER (WHERE latency_ms IS NOT NULL AND newness <= {recent}) AS timed""",
        )
    )
    recent_latencies = f"slice(sort_array(flatten(collect_list(timed)), false), 1, {recent}).latency_ms"
    tail_stats = partial_aggs.groupBy("run_id").agg(
        *exprs("sum(lately) AS lately", f"sort_array({recent_latencies}) AS latencies")
    )
    runs = totals.join(tail_stats, "run_id", "left").selectExpr(
        "* EXCEPT (tail_ms, lately)",
        "sent - completed AS in_flight",
        f"nvl(lately, 0) / {window_s} AS achieved_rps",
    )
    percentile_exprs = {
        percent: f"get(latencies, int({percentile_index(percent, 'size(latencies)')}))"
        for percent in percents
    }
    return runs.selectExpr(
        "* EXCEPT (latencies)",
        *(
            f"nvl(bround({expr}, 1), 0d) AS p{p}"
            for p, expr in percentile_exprs.items()
        ),
    )


def _run_totals(requests: DataFrame, recent: int, window_s: int) -> DataFrame:
    """Return each run's latest timestamp, counts and ``tail_ms``, the completion cutoff for its rate and latencies."""
    per_second = requests.groupBy(
        *exprs("run_id", f"{floor_to('completed_ms', SECOND)} AS second_ms")
    ).agg(
        *exprs(
            "count(*) AS n",
            "count(latency_ms) AS timed",
            "max(greatest(sent_ms, completed_ms)) AS last_ms",
        )
    )
    with_later_counts = with_exprs(
        per_second,
        timed_later="sum(timed) OVER (PARTITION BY run_id ORDER BY second_ms DESC) - timed",
    )
    latency_cutoff = (
        f"min(second_ms) FILTER (WHERE timed > 0 AND timed_later < {recent})"
    )
    return with_later_counts.groupBy("run_id").agg(
        *exprs(
            "max(last_ms) AS as_of_ms",
            "sum(n) AS sent",
            "sum(if(second_ms IS NULL, 0, n)) AS completed",
            f"least({latency_cutoff}, max(last_ms) - {window_s * SECOND}) AS tail_ms",
        )
    )


def throughput_series(requests: DataFrame, window_s: int = RATE_WINDOW_S) -> DataFrame:
    """Return each run's running totals, in-flight requests and trailing rate for every second with activity."""
    per_second = (
        requests.selectExpr(
            "run_id",
            "stack(2, sent_ms, false, completed_ms, true) AS (at_ms, is_completion)",
        )
        .filter("at_ms IS NOT NULL")
        .groupBy(*exprs("run_id", f"{ceil_to('at_ms', SECOND)} AS tick_ms"))
        .agg(
            *exprs(
                "count_if(NOT is_completion) AS sends",
                "count_if(is_completion) AS completions",
                f"count_if(is_completion AND at_ms % {SECOND} = 0) AS on_the_tick",
            )
        )
    )
    # Each second's completions also count toward later windows; the last includes only those exactly on its boundary.
    rates = (
        per_second.selectExpr("*", f"explode(sequence(0, {window_s})) AS ahead")
        .groupBy(*exprs("run_id", f"tick_ms + ahead * {SECOND} AS as_of_ms"))
        .agg(
            *exprs(
                "sum(sends) FILTER (WHERE ahead = 0) AS sends",
                "sum(completions) FILTER (WHERE ahead = 0) AS completions",
                f"sum(if(ahead < {window_s}, completions, on_the_tick)) / {window_s} AS achieved_rps",
            )
        )
        .filter("sends IS NOT NULL")
    )
    totals = with_running_aggregates(
        materialize(rates),
        ["run_id"],
        ["as_of_ms"],
        sent=cumulative_sum("sends"),
        completed=cumulative_sum("completions"),
    )
    return totals.selectExpr(
        "run_id",
        "as_of_ms",
        "sent",
        "completed",
        "sent - completed AS in_flight",
        "achieved_rps",
    )


def ramp_report(samples: DataFrame) -> DataFrame:
    """Return sustained rates, backlog and lag per load step. Averages exclude 0, which marks a missing reading."""
    steps = (
        samples.filter("phase = 'ramp' AND target_rps IS NOT NULL")
        .groupBy("bench_id", "target_rps")
        .agg(
            *exprs(
                "count(*) AS samples",
                "bround(avg(nullif(ingest_rate, 0)), 1) AS ingest_rate_avg",
                "bround(avg(nullif(processing_rate, 0)), 1) AS processing_rate_avg",
                "max(consumer_lag) AS consumer_lag_max",
                "sum(processing_lag_ms) AS lag_sum",
                "count_if(processing_lag_ms != 0) AS lag_readings",
            )
        )
    )
    mean_lag = divide_half_even("lag_sum", "nullif(lag_readings, 0)")
    return steps.selectExpr(
        "* EXCEPT (lag_sum, lag_readings)", f"{mean_lag} AS processing_lag_ms_avg"
    )


def burst_report(samples: DataFrame, tolerance: int = 50) -> DataFrame:
    """Report whether each benchmark's backlog drained to at most ``tolerance`` records above its pre-burst level."""
    return (
        samples.filter("phase = 'burst'")
        .selectExpr(
            "*",
            "CASE WHEN consumer_lag IS NOT NULL THEN struct(sample_ms, sample_id) END AS read_at",
        )
        .groupBy("bench_id")
        .agg(
            *exprs(
                "min_by(consumer_lag, read_at) AS lag_first",
                "max(consumer_lag) AS lag_peak",
                "max_by(consumer_lag, read_at) AS lag_final",
            )
        )
        .selectExpr("*", f"nvl(lag_final <= lag_first + {tolerance}, false) AS drained")
    )


def burst_series(samples: DataFrame) -> DataFrame:
    """Return each burst's backlog over time, with the drain rate in records per second since the last lag reading."""
    order_by = ["sample_ms", "sample_id"]
    burst_samples = samples.filter("phase = 'burst'").select(
        "bench_id", *order_by, "consumer_lag", "processing_rate"
    )
    with_previous = with_running_aggregates(
        burst_samples,
        ["bench_id"],
        order_by,
        minus_start_ms=group_max("-sample_ms"),
        last=max_before(
            "CASE WHEN consumer_lag IS NOT NULL THEN struct(sample_ms, sample_id, consumer_lag) END"
        ),
    )
    return with_previous.selectExpr(
        "bench_id",
        "sample_id",
        "sample_ms + minus_start_ms AS elapsed_ms",
        "consumer_lag",
        "processing_rate",
        f"try_divide({SECOND}d * (last.consumer_lag - consumer_lag), sample_ms - last.sample_ms) AS drain_rate",
    )
