"""Alerting on sustained error rates, plus checks for the log gaps and latency anomalies that the alert misses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from logweir.functions.numbers import ceil_to, floor_to, is_finite, is_measured_latency
from logweir.functions.sql import exprs, quoted, with_exprs
from logweir.functions.times import HOUR, MINUTE
from logweir.operators.metrics import MAX_OUT_OF_ORDER_MS, TUMBLING, with_epoch_bounds
from logweir.operators.ordered import (
    group_max,
    max_before,
    with_lookback,
    with_running_aggregates,
)
from logweir.session import materialize


@dataclass(frozen=True)
class AlertRule:
    """Fire when a service's latest error percentage has stayed above the threshold for ``hold_ms``."""

    threshold_pct: float = 2.0
    lookback_ms: int = 10 * MINUTE
    hold_ms: int = 5 * MINUTE
    every_ms: int = MINUTE
    severity: str = "warning"

    def __post_init__(self) -> None:
        if self.every_ms <= 0 or self.hold_ms <= 0 or self.hold_ms % self.every_ms:
            raise ValueError(
                "The hold time must be a positive multiple of the evaluation interval."
            )

    @property
    def breach(self) -> str:
        return f"(value > double({self.threshold_pct}))"

    @property
    def last_tick(self) -> str:
        """SQL expression for the last evaluation time whose lookback still includes the window."""
        return floor_to(f"(window_start_ms + {self.lookback_ms - 1})", self.every_ms)


ERROR_RATE_RULE = AlertRule()


def _compute_error_percentages(metrics: DataFrame) -> DataFrame:
    valid_metrics = metrics.filter(TUMBLING.selector).filter(is_finite("error_rate"))
    return with_exprs(with_epoch_bounds(valid_metrics), value="100 * error_rate")


def alert_condition(
    metrics: DataFrame, now_ms: int, rule: AlertRule = ERROR_RATE_RULE
) -> DataFrame:
    """Evaluate the threshold once, on each service's latest minute within the lookback."""
    return (
        _compute_error_percentages(
            metrics.filter(
                f"window_start > timestamp_millis({now_ms - rule.lookback_ms})"
            )
        )
        .groupBy("service_name")
        .agg(
            *exprs(
                "max(window_start_ms) AS window_start_ms",
                "max_by(value, window_start) AS value",
            )
        )
        .selectExpr("*", f"{rule.breach} AS breach")
    )


def compute_alert_states(
    metrics: DataFrame, rule: AlertRule = ERROR_RATE_RULE
) -> DataFrame:
    """Replay the rule over historical metrics, returning Normal, Pending, Firing or NoData per service and tick.

    A window is visible from when the watermark passes its end until it leaves the lookback, so values are
    forward-filled over minutes without data. To avoid a dense grid, each window is exploded to only those ticks
    plus one trailing tick with a null value. The trailing tick is NoData unless another window covers it.
    """
    first_tick = ceil_to(f"(window_end_ms + {MAX_OUT_OF_ORDER_MS})", rule.every_ms)
    ticks = (
        with_exprs(
            _compute_error_percentages(metrics),
            first_tick=first_tick,
            last_tick=rule.last_tick,
        )
        .filter("first_tick <= last_tick")
        .selectExpr(
            "*",
            f"explode(sequence(first_tick, last_tick + {rule.every_ms}, {rule.every_ms})) AS eval_ms",
        )
        .groupBy("service_name", "eval_ms")
        .agg(
            *exprs(
                "max_by(value, window_start) FILTER (WHERE eval_ms <= last_tick) AS value"
            )
        )
    )
    breach_counts = with_lookback(
        ticks,
        ["service_name"],
        "eval_ms",
        rule.hold_ms,
        breaches=f"count_if({rule.breach})",
    )
    state_expr = f"""CASE WHEN value IS NULL THEN 'NoData' WHEN NOT {rule.breach} THEN 'Normal'
        WHEN breaches = {rule.hold_ms // rule.every_ms} THEN 'Firing' ELSE 'Pending' END"""
    states = breach_counts.selectExpr(
        "service_name", "eval_ms", "value", f"{state_expr} AS state"
    )
    return with_exprs(
        states, severity=f"CASE WHEN state = 'Firing' THEN {quoted(rule.severity)} END"
    )


def find_log_gaps(metrics: DataFrame, min_minutes: int = 3) -> DataFrame:
    """Find intervals in which a service sent no logs. A gap is ``ongoing`` if it reaches the fleet's latest minute."""
    active_minutes = materialize(
        metrics.filter(TUMBLING.selector)
        .selectExpr(
            "service_name",
            f"{floor_to('unix_millis(window_start)', MINUTE)} AS minute_ms",
        )
        .distinct()
    )
    row_count, fleet_end_ms = active_minutes.selectExpr(
        "count(*)", f"nvl(max(minute_ms), 0) + {MINUTE}"
    ).first()
    with_previous = with_running_aggregates(
        active_minutes,
        ["service_name"],
        ["minute_ms"],
        row_count,
        previous=max_before("minute_ms"),
        final=group_max("minute_ms"),
    )
    gap_before = f"previous + {MINUTE}, minute_ms, false"
    gap_after = f"CASE WHEN minute_ms = final THEN minute_ms + {MINUTE} END, {fleet_end_ms}L, true"
    gaps = with_previous.selectExpr(
        "*",
        f"stack(2, {gap_before}, {gap_after}) AS (gap_start_ms, gap_end_ms, ongoing)",
    )
    return gaps.selectExpr(
        "service_name",
        "gap_start_ms",
        "gap_end_ms",
        f"(gap_end_ms - gap_start_ms) div {MINUTE} AS minutes",
        "ongoing",
    ).filter(f"minutes >= {min_minutes}")


def latency_anomalies(
    metrics: DataFrame,
    factor: float = 2.0,
    history_ms: int = HOUR,
    min_history: int = 5,
) -> DataFrame:
    """Find minutes where a service's average latency exceeds ``factor`` times its median over the prior ``history_ms``."""
    latencies = with_epoch_bounds(
        metrics.filter(TUMBLING.selector).filter(is_measured_latency("avg_latency_ms"))
    ).select("service_name", "window_start_ms", "avg_latency_ms")
    with_history = with_lookback(
        latencies,
        ["service_name"],
        "window_start_ms",
        history_ms,
        past="collect_list(avg_latency_ms)",
    )
    with_sorted_history = with_exprs(
        with_history, past="sort_array(past)", history="size(past)"
    ).filter(f"history >= {min_history}")
    median_expr = (
        "get(past, int((history - 1) div 2)) / 2 + get(past, int(history div 2)) / 2"
    )
    return (
        with_exprs(with_sorted_history, baseline_ms=median_expr)
        .filter(f"avg_latency_ms > double({factor}) * baseline_ms")
        .selectExpr(
            *latencies.columns,
            "baseline_ms",
            "history",
            "avg_latency_ms / baseline_ms AS ratio",
        )
    )
