"""Service dependencies and links between requests, derived from log context keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logweir.functions.sql import exprs
from logweir.operators.enrichment import context_name, filter_by_context_keys
from logweir.operators.graphs import connected_components, shortest_path_lengths
from logweir.operators.joins import lookup_join
from logweir.operators.traces import filter_request_logs
from logweir.session import materialize

# The context key that identifies the callee, and the keys whose shared values link related requests.
CALLEE_KEY = "downstream"
REQUEST_LINK_KEYS = ("trip_id", "payment_id")


def extract_service_calls(archive: DataFrame) -> DataFrame:
    """Return ``(correlation_id, caller, callee)`` for each row that references a downstream service."""
    candidates = filter_by_context_keys(archive, CALLEE_KEY)
    calls = candidates.selectExpr(
        "correlation_id",
        "service_name AS caller",
        f"{context_name(CALLEE_KEY)} AS callee",
    )
    return calls.filter("callee IS NOT NULL")


def build_call_graph(archive: DataFrame) -> DataFrame:
    """Count calls, requests and requests in which the callee logged an error, per caller-callee pair."""
    request_logs = filter_request_logs(archive)
    calls = (
        extract_service_calls(request_logs)
        .groupBy("correlation_id", "caller", "callee")
        .agg(*exprs("count(*) AS calls"))
    )
    failures = request_logs.filter("level = 'ERROR'").selectExpr(
        "correlation_id", "service_name AS callee", "true AS failed"
    )
    return (
        calls.join(failures.distinct(), ["correlation_id", "callee"], "left")
        .groupBy("caller", "callee")
        .agg(
            *exprs(
                "sum(calls) AS calls",
                "count(*) AS requests",
                "count(failed) AS failed_requests",
            )
        )
        .selectExpr("*", "failed_requests / requests AS failure_rate")
    )


def compute_blast_radius(archive: DataFrame) -> DataFrame:
    """Return each service's direct and transitive dependents, with their distance in hops."""
    edges = extract_service_calls(archive).selectExpr(
        "caller AS source", "callee AS target"
    )
    return shortest_path_lengths(edges).selectExpr(
        "target AS service_name", "source AS dependent", "hops"
    )


def group_linked_requests(
    archive: DataFrame, keys: Sequence[str] = REQUEST_LINK_KEYS
) -> DataFrame:
    """Group requests that are transitively linked by shared values of the context ``keys``.

    Requests that share a value are linked to their minimum correlation id rather than pairwise, so a
    value used by n requests produces n edges. The group id is the group's minimum correlation id.
    """
    request_logs = filter_request_logs(archive)
    link_values = materialize(
        filter_by_context_keys(request_logs, *keys)
        .selectExpr(
            "correlation_id",
            f"posexplode(array({', '.join(map(context_name, keys))})) AS (key_no, value)",
        )
        .filter("value IS NOT NULL")
        .distinct()
    )
    anchors = link_values.groupBy("key_no", "value").agg(
        *exprs("min(correlation_id) AS anchor", "count(*) AS requests")
    )
    edges = lookup_join(
        link_values,
        materialize(anchors.filter("requests > 1")),
        ["key_no", "value"],
        "inner",
    )
    components = materialize(
        connected_components(edges.selectExpr("anchor AS a", "correlation_id AS b"))
    )
    groups = components.groupBy("component").agg(
        *exprs("min(node) AS group_id", "count(*) AS group_size")
    )
    linked_requests = lookup_join(components, groups, "component").selectExpr(
        "node AS correlation_id", "group_id", "group_size"
    )
    return (
        request_logs.select("correlation_id")
        .distinct()
        .join(linked_requests, "correlation_id", "left")
        .selectExpr(
            "correlation_id",
            "nvl(group_id, correlation_id) AS group_id",
            "nvl(group_size, 1) AS group_size",
        )
    )
