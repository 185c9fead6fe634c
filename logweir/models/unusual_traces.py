"""Rank requests by anomaly score.

A request is described by categorical features called *traits*: its hops between services, log levels per
service, latency buckets per endpoint, and size. The model is each trait's request frequency within its context.
A request's score sums the surprisal of its rarest trait in each aspect, as in the histogram-based
outlier score (HBOS) of Goldstein and Dengel (2012), so every score can be attributed to specific traits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.numbers import is_measured_latency
from logweir.functions.sql import exprs, with_exprs
from logweir.operators.joins import lookup_join
from logweir.operators.ordered import (
    group_sum,
    max_before,
    cumulative_sum,
    with_running_aggregates,
)
from logweir.operators.traces import filter_request_logs
from logweir.session import materialize

ASPECTS = ("route", "level", "latency", "size")


def _power_of_two_bucket(value_expr: str, unit: str) -> str:
    """Return SQL that labels a value by rounding it up to a power of two. The last bucket is open-ended."""
    return f"concat('up to ', shiftleft(1L, int(least(62, greatest(0, ceil(log2({value_expr})))))), ' {unit}')"


def extract_request_traits(docs: DataFrame) -> DataFrame:
    """Extract each request's distinct ``(aspect, context, outcome)`` traits from all of its logs."""
    order_by = ["event_time_ms", "doc_id"]
    steps = with_running_aggregates(
        filter_request_logs(docs).selectExpr(
            "correlation_id",
            *order_by,
            "service_name",
            "level",
            "endpoint",
            "latency_ms",
        ),
        ["correlation_id"],
        order_by,
        previous=max_before("struct(event_time_ms, doc_id, service_name)"),
        step=cumulative_sum("1"),
        logs=group_sum("1"),
    )
    traits_expr = f"""stack(5,
        'route', nvl(concat('after ', previous.service_name), 'first'), service_name,
        'route', concat('after ', service_name), CASE WHEN step = logs THEN 'nothing more' END,
        'level', service_name, level,
        'latency', concat_ws(' ', service_name, endpoint),
            CASE WHEN {is_measured_latency("latency_ms")} THEN {_power_of_two_bucket("latency_ms", "ms")} END,
        'size', 'request', CASE WHEN step = logs THEN {_power_of_two_bucket("logs", "logs")} END) AS (aspect, context, outcome)"""
    traits = (
        steps.selectExpr("correlation_id", "logs", traits_expr)
        .filter("outcome IS NOT NULL")
        .distinct()
    )
    return materialize(with_exprs(traits, trait="xxhash64(aspect, context, outcome)"))


def learn_trait_baseline(traits: DataFrame) -> DataFrame:
    """Compute each trait's ``surprise`` in nats. Count requests, not logs, so one noisy ID cannot skew the baseline."""
    counts = traits.groupBy("trait", "aspect", "context", "outcome").agg(
        *exprs("count(*) AS requests")
    )
    context_totals = counts.groupBy("aspect", "context").agg(
        *exprs("sum(requests) AS chances")
    )
    return with_exprs(
        counts.join(context_totals, ["aspect", "context"]),
        surprise="ln(chances / requests)",
    )


def rank_requests(traits: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return each request's ``score``, ``position`` (most anomalous first) and ``rarest_trait``.

    A trait missing from the baseline is assigned the baseline's maximum surprisal plus one.
    """
    unseen_surprisal = baseline.selectExpr("nvl(max(surprise), 0d) + 1").first()[0]
    scored_traits = lookup_join(
        traits, baseline.select("trait", "surprise"), "trait"
    ).fillna(unseen_surprisal, ["surprise"])
    requests = scored_traits.groupBy("correlation_id", "logs").agg(
        *exprs(
            *(
                f"max(if(aspect = '{aspect}', surprise, 0d)) AS {aspect}_surprise"
                for aspect in ASPECTS
            ),
            "max(struct(surprise, concat(context, ': ', outcome) AS text)).text AS rarest_trait",
        )
    )
    score_expr = " + ".join(f"{aspect}_surprise" for aspect in ASPECTS)
    scored = materialize(with_exprs(requests, normality=f"-({score_expr})"))
    return with_running_aggregates(
        scored, [], ["normality", "correlation_id"], position=cumulative_sum("1")
    ).selectExpr(
        "position", "correlation_id", "abs(normality) AS score", *requests.columns[1:]
    )
