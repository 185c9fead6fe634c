"""Test that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

from logweir.functions.times import to_datetime
from logweir.operators import sketches
from logweir.plans import monitoring
from tests.odd_tables import read_rows


def group_by_service_and_day(logs, field):
    groups = defaultdict(list)
    for log in logs:
        for day in (to_datetime(log["event_time_ms"]).date().isoformat(), "all"):
            groups[log["service_name"], day].append(log[field])
    return groups


def test_latency_percentiles_are_within_rank_error_bound(spark, tables):
    logs_with_latency = [
        log
        for log in read_rows(tables, "log_archive")
        if 0 < log["latency_ms"] < math.inf
    ]
    groups = group_by_service_and_day(logs_with_latency, "latency_ms")
    rows = monitoring.approx_latency_percentiles(spark, tables).collect()
    assert {(row.service_name, row.day): row.n for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for row in rows:
        latencies = groups[row.service_name, row.day]
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert (
                sum(latency < estimate for latency in latencies)
                <= (quantile + 0.001) * row.n + 1
            )
            assert (
                sum(latency <= estimate for latency in latencies)
                >= (quantile - 0.001) * row.n - 1
            )


def test_distinct_request_counts_are_within_error_bound(spark, tables):
    logs = [
        log for log in read_rows(tables, "log_archive") if log["correlation_id"] != "-"
    ]
    groups = group_by_service_and_day(logs, "correlation_id")
    rows = monitoring.approx_distinct_requests(spark, tables).collect()
    assert {(row.service_name, row.day): row.logs for row in rows} == {
        key: len(ids) for key, ids in groups.items()
    }
    for row in rows:
        exact = len(set(groups[row.service_name, row.day]))
        assert abs(row.requests - exact) <= max(1, 0.03 * exact)


def test_merged_sketches_deduplicate_ids_across_days(spark):
    logs_df = spark.range(300_000).selectExpr(
        "'billing' AS service_name",
        "string(id % 120000) AS correlation_id",
        "id * 864 AS event_time_ms",
    )
    sketches_df = sketches.request_sketches(logs_df)
    estimates = {
        row.day: row.requests
        for row in sketches.distinct_requests(sketches_df).collect()
    }
    assert abs(estimates.pop("all") - 120_000) < 3_600
    assert len(estimates) == 3 and all(
        abs(estimate - 100_000) < 3_000 for estimate in estimates.values()
    )
    assert max(len(row.sketch) for row in sketches_df.collect()) < 17_000


def assert_hot_keys(rows, logs):
    exact = Counter(
        (field, log[field])
        for log in logs
        for field in sketches.FLOOD_FIELDS
        if log[field] is not None
    )
    estimates = {(row.field, row.value): row.estimate for row in rows}
    assert {row.total_rows for row in rows} == {len(logs)}
    assert {key for key, count in exact.items() if count >= 0.01 * len(logs)} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert exact[key] >= 0.005 * len(logs) and abs(
            estimate - exact[key]
        ) <= 0.001 * len(logs)


def test_detects_hot_keys_in_archive(spark, tables):
    assert_hot_keys(
        monitoring.approx_hot_keys(spark, tables).collect(),
        read_rows(tables, "log_archive"),
    )


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    logs_df = spark.range(100_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'just hot' WHEN id % 205 = 1 THEN 'not hot' ELSE string(id) END AS correlation_id",
        "CASE id % 3 WHEN 0 THEN '' WHEN 1 THEN string(id) END AS host",
        "string(id % 100) AS message",
    )
    assert_hot_keys(sketches.hot_keys(logs_df).collect(), logs_df.toArrow().to_pylist())
