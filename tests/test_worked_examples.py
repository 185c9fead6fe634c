"""Small examples with hand-computed expected results that document each rule's edge cases."""

import pytest

from logweir import schemas
from logweir.functions.times import MINUTE, to_datetime
from logweir.operators import alerts, health, load_reports, search, traces
from logweir.operators.enrichment import promote_extra, sample_debug, get_valid_logs
from logweir.operators.metrics import (
    SLIDING,
    TUMBLING,
    WindowKind,
    service_metrics,
    with_epoch_bounds,
)
from logweir.plans import streams_sql
from logweir.plans.operations import health_snapshot
from logweir.sources.tables import read_table
from tests.compare import assert_matches_sql, collect_rows
from tests.odd_tables import event, frame


def create_logs_df(spark, events):
    return get_valid_logs(frame(spark, events, schemas.NUMBERED_EVENT))


def test_tumbling_and_sliding_window_aggregates(spark):
    samples = [
        (0, "INFO", 10.0),
        (10_000, "ERROR", 50.0),
        (20_000, "WARN", 0.0),
        (59_999, "warning", 20.0),
        (60_000, "INFO", -5.0),
    ]
    logs_df = create_logs_df(
        spark,
        [
            event(ts, ts, level=level, latency_ms=latency, status_code=500)
            for ts, level, latency in samples
        ],
    )
    metrics_df = with_epoch_bounds(service_metrics(logs_df)).orderBy("window_start")
    assert collect_rows(
        metrics_df.filter(TUMBLING.selector).select(
            "window_start_ms", *schemas.MEASURES
        )
    ) == [
        (0, 4, 1, 2, 0.25, 20.0, 50.0),
        (60_000, 1, 0, 0, 0.0, -5.0, 0.0),
    ]
    sliding_counts = dict(
        metrics_df.filter(SLIDING.selector).select("window_start_ms", "count").collect()
    )
    assert list(sliding_counts) == list(range(-50_000, 70_000, 10_000))
    assert sum(sliding_counts.values()) == 30


def test_custom_window_sizes(spark):
    logs_df = create_logs_df(
        spark, [event(minute, minute * MINUTE) for minute in range(7)]
    )
    metrics_df = with_epoch_bounds(
        service_metrics(logs_df, [WindowKind("tumbling_5m", 5 * MINUTE, 5 * MINUTE)])
    )
    assert dict(metrics_df.select("window_start_ms", "count").collect()) == {
        0: 5,
        5 * MINUTE: 2,
    }
    with pytest.raises(ValueError, match="multiple"):
        WindowKind("uneven", MINUTE, 7_000)


@pytest.mark.parametrize(
    ("rate", "least", "most"), [(0.0, 0, 0), (0.1, 160, 240), (1.0, 2_000, 2_000)]
)
def test_debug_sampling_respects_sample_rate(spark, rate, least, most):
    logs_df = create_logs_df(
        spark, [event(n, n, level="debug" if n % 2 else "INFO") for n in range(4_000)]
    )
    level_counts = dict(sample_debug(logs_df, rate).groupBy("level").count().collect())
    assert (
        level_counts["INFO"] == 2_000 and least <= level_counts.get("DEBUG", 0) <= most
    )


def test_alert_fires_on_sixth_breach_and_forward_fills_missing_windows(spark):
    metric_rows = [
        {"service_name": "a", "window_type": TUMBLING.name, "error_rate": percent / 100}
        | {
            "window_start": to_datetime(minute * MINUTE),
            "window_end": to_datetime((minute + 1) * MINUTE),
        }
        for minute, percent in enumerate([1, 3, 3, 3, 3, 3, 3, 2, 3])
    ]
    states = (
        alerts.compute_alert_states(frame(spark, metric_rows, schemas.METRIC))
        .orderBy("eval_ms")
        .collect()
    )
    assert [row.eval_ms // MINUTE for row in states] == list(range(2, 19))
    alert_cycle = ["Normal", *["Pending"] * 5, "Firing"]
    assert [row.state for row in states] == [
        *alert_cycle,
        *alert_cycle,
        "Firing",
        "Firing",
        "NoData",
    ]


def test_trace_view_is_capped_at_200_steps_but_full_trace_is_not(spark):
    docs_df = frame(
        spark,
        [
            {"doc_id": f"d{n}", "correlation_id": "r", "event_time_ms": n}
            for n in range(201)
        ],
        schemas.SEARCH_DOC,
    )
    assert collect_rows(
        traces.trace_steps(docs_df).selectExpr("max(event_time_ms)", "min(span_count)")
    ) == [(199, 200)]
    assert collect_rows(
        traces.full_trace_steps(docs_df).selectExpr("count(*)", "max(step)")
    ) == [(201, 201)]


def make_poll(poll_id, sample_ms, *offsets):
    entries = [
        {"partition_no": n, "end_offset": end, "committed_offset": committed}
        for n, (end, committed) in enumerate(offsets)
    ]
    return {
        "poll_id": poll_id,
        "deployment": "cell",
        "sample_ms": sample_ms,
        "offsets": entries,
    }


def test_consumer_lag_and_ingest_rate(spark):
    polls = [
        make_poll(1, 0, (110, 110)),
        make_poll(2, 1_000),
        make_poll(3, 2_000, (100, 90), (50, -1001), (20, 25)),
        make_poll(4, 4_000, (10, 10)),
    ]
    lag_df = health.consumer_lag_series(
        frame(spark, polls, schemas.HEALTH_POLL)
    ).orderBy("poll_id")
    assert collect_rows(
        lag_df.select("total_messages", "consumer_lag", "ingest_rate")
    ) == [
        (110, 0, None),
        (None, None, None),
        (170, 60, 30.0),
        (10, 0, 0.0),
    ]


def test_batch_processing_rates_match_streaming_rates(spark, odd_dir):
    rates_df = health.processing_rate_series(read_table(spark, odd_dir, "health_polls"))
    assert_matches_sql(rates_df, odd_dir, streams_sql.STREAM_PROCESSING_RATE)


def test_health_snapshot_handles_missing_and_empty_stores(spark, tmp_path):
    frame(spark, [make_poll(1, 5, (7, 4))], schemas.HEALTH_POLL).write.parquet(
        f"{tmp_path}/health_polls.parquet"
    )
    assert collect_rows(health_snapshot(spark, str(tmp_path))) == [
        ("cell", 5, 7, 3, None, None, None, None, None, None)
    ]
    frame(spark, [], schemas.SEARCH_DOC).write.parquet(
        f"{tmp_path}/search_docs.parquet"
    )
    frame(spark, [], schemas.METRIC_WRITE).write.parquet(
        f"{tmp_path}/metric_writes.parquet"
    )
    assert collect_rows(health_snapshot(spark, str(tmp_path))) == [
        ("cell", 5, 7, 3, None, None, None, 0, None, None)
    ]


def test_health_snapshot_lists_all_services_regardless_of_broadcast_limit(
    spark, tiny_limits
):
    polls_df = frame(spark, [make_poll(1, 5, (7, 4))], schemas.HEALTH_POLL)
    service_rows = [("dispatch", 0.5, None), ("billing", 0.00125, 20.25)]
    services_df = spark.createDataFrame(
        service_rows, "service string, error_rate double, avg_latency_ms double"
    )
    metrics_summary = (
        health.health_snapshots(polls_df, services_df, None).first().metrics_store
    )
    assert metrics_summary == (
        0.5,
        [("billing", 0.0012, 20.2), ("dispatch", 0.5, None)],
    )


def test_run_summary_uses_only_recent_latencies(spark, tiny_limits):
    completions = [(n, 999.0) for n in range(30)] + [
        (7_900, 40.0),
        (8_000, 10.0),
        (9_000, 30.0),
        (10_000, 20.0),
    ]
    requests = [
        {
            "request_id": ts,
            "run_id": 1,
            "sent_ms": 0,
            "completed_ms": ts,
            "latency_ms": latency,
        }
        for ts, latency in completions
    ]
    summary_df = load_reports.run_summaries(
        frame(spark, requests, schemas.LOAD_REQUEST), recent=4
    )
    assert collect_rows(summary_df) == [(1, 10_000, 34, 34, 0, 1.5, 30.0, 40.0, 40.0)]


def test_any_extra_key_can_be_promoted_to_a_column(spark):
    archive_df = frame(
        spark,
        [{"extra_json": '{"retry.count": "3", "ok": "true"}'}, {"extra_json": "{}"}],
        schemas.ARCHIVE_ROW,
    )
    promoted_df = promote_extra(archive_df, {"retry.count": "bigint", "ok": "boolean"})
    assert collect_rows(promoted_df.select("`retry.count`", "ok")) == [(3, True)]


def test_searches_reject_unknown_fields_and_modes(spark):
    docs_df = frame(
        spark, [{"doc_id": "d", "message": "it's 100%"}], schemas.SEARCH_DOC
    )
    result_df = search.search_messages(
        docs_df, [("exact", "it's 100%"), ("all", "?!"), ("any", "100 apples")]
    )
    assert [row.mode for row in result_df.collect()] == ["exact", "any"]
    with pytest.raises(ValueError, match="message"):
        search.filter_logs(docs_df, {"message": "x"})
    with pytest.raises(ValueError, match="fuzzy"):
        search.search_messages(docs_df, [("fuzzy", "x")])
