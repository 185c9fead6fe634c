"""Tests that streaming results are unaffected by micro-batch boundaries and crashes."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from logweir import schemas
from logweir.functions.times import DAY, MINUTE, SECOND
from logweir.jobs.recovery_drill import fail_before_checkpoint_commit
from logweir.operators import lateness
from logweir.operators.dead_letters import LATE
from logweir.operators.metrics import (
    SLIDING,
    TUMBLING,
    WINDOW,
    WINDOWS,
    WindowKind,
    merge_totals,
    partial_window_totals,
)
from logweir.plans import streams_sql
from logweir.session import JOB_SETTINGS
from logweir.sources.replay import stream_in_chunks, compute_chunk_boundaries
from logweir.sources.stores import Stores
from logweir.sources.tables import read_table
from logweir.streaming.alerts import AlertMonitor
from logweir.streaming.areas import AreaErrorAggregator
from logweir.streaming.processor import EventProcessor
from logweir.streaming.rates import ProcessingRate
from logweir.streaming.requests import TraceAssembler, UnansweredRequests
from logweir.streaming.sinks import Archiver
from logweir.streaming.windows import WindowCorrections
from tests.compare import assert_matches_sql, snapshot_stores, collect_rows
from tests.odd_tables import event, to_arrow


class EventFileSource:
    """A directory of Parquet event files used as a streaming source."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = Path(folder, "inbox")
        self.folder.mkdir()

    def send(self, *events):
        """Atomically write the events to a new file and return a streaming DataFrame over the directory."""
        staging_path = self.folder / ".draft"
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(to_arrow(events, schemas.NUMBERED_EVENT), staging_path)
        staging_path.rename(self.folder / filename)
        return self.spark.readStream.schema(
            schemas.to_ddl(schemas.NUMBERED_EVENT)
        ).parquet(str(self.folder))


@pytest.fixture
def inbox(spark, tmp_path):
    return EventFileSource(spark, tmp_path)


def processor(spark, folder, **store_flags):
    return EventProcessor(
        Stores.under(spark, str(folder), **store_flags),
        f"{folder}/checkpoint",
        clock="ingest_ts_ms",
    )


def crash(*_, **__):
    raise OSError("made-up crash")


@pytest.mark.parametrize("max_ticks", [3, lateness.MAX_LISTED_TICKS])
def test_logs_are_excluded_only_from_closed_windows(spark, max_ticks):
    rng = random.Random(5)
    kinds = [
        *WINDOWS,
        WindowKind("odd", 21 * SECOND, 7 * SECOND, lateness_ms=2 * SECOND),
    ]
    skews_ms = [0, 0, -1, -4_999, -5_000, -35_000, -95_000, 75_000]
    logs = [
        (n // 3, n, 2_500 * n - 3 * MINUTE + rng.choice(skews_ms)) for n in range(200)
    ]
    expected, expected_max_ms = {}, -2 * MINUTE
    for *_, event_ms in logs:
        for kind in kinds:
            for start in range(
                event_ms - event_ms % kind.slide_ms,
                event_ms - kind.size_ms,
                -kind.slide_ms,
            ):
                if expected_max_ms < start + kind.size_ms + kind.grace_ms:
                    expected[kind.name, start] = expected.get((kind.name, start), 0) + 1
        expected_max_ms = max(expected_max_ms, event_ms)

    logs_df = spark.createDataFrame(
        rng.sample(logs, len(logs)), "tie long, id long, event_time_ms long"
    )
    logs_df = logs_df.selectExpr(
        "*", "'billing' AS service_name", "'INFO' AS level", "0d AS latency_ms"
    )
    annotated_df, max_event_ms = lateness.with_window_time(
        logs_df, ["tie", "id"], kinds, -2 * MINUTE, max_ticks
    )
    totals_df = merge_totals(
        partial_window_totals(annotated_df, kinds, seen="seen_ms"), list(WINDOW)
    )
    assert {
        (row.window_type, row.window_start_ms): row["count"]
        for row in totals_df.collect()
    } == expected
    assert max_event_ms == expected_max_ms


def test_late_event_is_stored_but_excluded_from_metrics(spark, inbox, tmp_path):
    first_batch = [
        event(1, 10_000),
        event(2, 94_999),
        event(3, 20_000),
        event(4, 400_000, level="LOUD"),
    ]
    processor(spark, tmp_path).start(inbox.send(*first_batch)).awaitTermination()
    job = processor(spark, tmp_path)
    job.start(
        inbox.send(event(5, 30_000, level="error"), event(6, 95_000), event(7, 40_000))
    ).awaitTermination()

    stores = job.stores
    assert collect_rows(
        stores.metrics.read_windows(TUMBLING, 0, MINUTE).select("count", "error_count")
    ) == [(3, 1)]
    assert collect_rows(stores.metrics.read_windows(SLIDING, 0, 1).select("count")) == [
        (1,)
    ]
    late_df = stores.dead_letters.read_kind(LATE)
    assert collect_rows(late_df.select("record_id", "cid", "event_time_ms")) == [
        (7, "r7", 40_000)
    ]
    assert stores.archive.read().count() == stores.search.read().count() == 6
    assert job.carried.rows("open_windows").filter("closes_ms <= 95000").isEmpty()


def test_max_ahead_prevents_future_timestamps_from_advancing_watermark(
    spark, inbox, tmp_path
):
    job = EventProcessor(
        Stores.under(spark, str(tmp_path)),
        f"{tmp_path}/checkpoint",
        max_ahead_ms=MINUTE,
    )
    events = [
        event(1, 365 * DAY),
        event(2, MINUTE + 2),
        event(3, MINUTE + 4),
        event(4, 0),
    ]
    job.start(inbox.send(*events)).awaitTermination()
    assert sorted(
        collect_rows(job.stores.dead_letters.read().select("record_id", "reason"))
    ) == [
        (1, "future_timestamp:1971-01-01T00:00:00.000Z"),
        (3, "future_timestamp:1970-01-01T00:01:00.004Z"),
    ]
    assert job.stores.metrics.read_windows(TUMBLING, 0, DAY).count() == 2


def test_crash_between_store_writes_does_not_lose_or_duplicate_rows(
    spark, inbox, tmp_path, monkeypatch
):
    stream = inbox.send(
        event(1, 0), event(2, 200_000), event(3, 1), event(4, 200_001, level="LOUD")
    )
    baseline_job = processor(spark, tmp_path / "calm")
    failing_job = processor(spark, tmp_path / "troubled")
    baseline_job.start(stream).awaitTermination()
    monkeypatch.setattr(failing_job.stores.search, "write", crash)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        failing_job.start(stream).awaitTermination()
    processor(spark, tmp_path / "troubled").start(stream).awaitTermination()
    assert snapshot_stores(failing_job.stores) == snapshot_stores(baseline_job.stores)


def test_dead_letters_are_written_when_optional_stores_are_disabled(
    spark, inbox, tmp_path
):
    job = processor(
        spark, tmp_path / "stores", search=False, archive=False, metrics=False
    )
    job.start(
        inbox.send(event(1, 200_000), event(2, 0), event(3, 0, service_name=""))
    ).awaitTermination()
    assert sorted(collect_rows(job.stores.dead_letters.read().select("reason"))) == [
        ("late_event",),
        ("missing_service_name",),
    ]
    assert {path.name for path in (tmp_path / "stores").iterdir()} == {
        "checkpoint",
        "dead_letters",
    }


def test_job_preserves_session_config(spark, tmp_path):
    session, (explicit_key, *unset_keys) = spark.newSession(), JOB_SETTINGS
    session.conf.set(explicit_key, "true")
    for key in unset_keys:
        session.conf.unset(key)
    processor(session, tmp_path).start(
        EventFileSource(session, tmp_path).send(event(1, 0))
    ).awaitTermination()
    assert [session.conf.get(key, None) for key in JOB_SETTINGS] == ["true"] + [
        None
    ] * len(unset_keys)


def test_closed_traces_are_written_immediately_and_evicted_from_state(
    spark, inbox, tmp_path
):
    job = TraceAssembler(spark, f"{tmp_path}/traces", f"{tmp_path}/checkpoint")
    arrivals = [("a", 0), ("a", 30_000), ("b", 30_001), ("c", 60_001)]
    events = [
        event(n, 0, correlation_id=key, ingest_ts_ms=ts)
        for n, (key, ts) in enumerate(arrivals)
    ]
    job.start(inbox.send(*events)).awaitTermination()
    assert collect_rows(job.traces.read().select("correlation_id", "logs")) == [
        ("a", 2)
    ]
    assert sorted(
        collect_rows(job.carried.rows("open_traces").select("correlation_id"))
    ) == [("b",), ("c",)]


def test_unanswered_request_is_reported_only_after_timeout(spark, inbox, tmp_path):
    def make_gateway_event(ingest_ms, correlation_id, status):
        return event(
            ingest_ms,
            0,
            service_name=schemas.GATEWAY_SERVICE,
            correlation_id=correlation_id,
            status_code=status,
        )

    job = UnansweredRequests(spark, f"{tmp_path}/unanswered", f"{tmp_path}/checkpoint")
    first_batch = [
        make_gateway_event(1, "lost", 0),
        make_gateway_event(2, "slow", 0),
        make_gateway_event(10_001, "x", 200),
    ]
    job.start(inbox.send(*first_batch)).awaitTermination()
    assert job.reports.read().isEmpty()
    job.start(inbox.send(make_gateway_event(10_002, "slow", 504))).awaitTermination()
    assert collect_rows(job.reports.read().select("correlation_id")) == [("lost",)]
    assert job.carried.rows("waiting").isEmpty()


MONITORS = {
    "incidents": (
        AlertMonitor,
        "metric_writes",
        "written_ms",
        streams_sql.STREAM_ALERT_INCIDENTS,
    ),
    "traces": (
        TraceAssembler,
        "log_events",
        "ingest_ts_ms",
        streams_sql.STREAM_TRACE_ASSEMBLY,
    ),
    "reports": (
        UnansweredRequests,
        "log_events",
        "ingest_ts_ms",
        streams_sql.STREAM_UNANSWERED_REQUESTS,
    ),
    "change_log": (
        WindowCorrections,
        "log_events",
        "ingest_ts_ms",
        streams_sql.STREAM_WINDOW_CORRECTIONS,
    ),
    "rates": (
        ProcessingRate,
        "health_polls",
        "sample_ms",
        streams_sql.STREAM_PROCESSING_RATE,
    ),
    "totals": (
        AreaErrorAggregator,
        "log_events",
        "ingest_ts_ms",
        streams_sql.STREAM_AREA_ERRORS,
    ),
}


@pytest.mark.parametrize("output", MONITORS)
def test_output_is_unaffected_by_retries_and_batch_boundaries_within_a_millisecond(
    spark, odd_dir, tmp_path, output
):
    monitor_cls, table_name, time_column, expected_sql = MONITORS[output]
    source_df = read_table(spark, odd_dir, table_name)
    arrival_expr = f"({time_column} * 10000 + {source_df.columns[0]})"

    def create_job():
        first_arg = (
            read_table(spark, odd_dir, "region_sites")
            if monitor_cls is AreaErrorAggregator
            else spark
        )
        return monitor_cls(first_arg, f"{tmp_path}/target", f"{tmp_path}/checkpoint")

    for chunk_index, stream in enumerate(
        stream_in_chunks(
            source_df,
            arrival_expr,
            compute_chunk_boundaries(source_df, arrival_expr, 5),
            f"{tmp_path}/inbox",
        )
    ):
        if chunk_index % 2:
            fail_before_checkpoint_commit(create_job(), stream)
        create_job().start(stream).awaitTermination()
    job = create_job()
    if hasattr(job, "finish"):
        job.finish()
    assert (
        assert_matches_sql(
            getattr(job, output).read().drop("day"), odd_dir, expected_sql
        )
        > 0
    )


def test_large_table_is_split_into_bounded_chunks(spark):
    boundaries = compute_chunk_boundaries(spark.range(10_000), "id", stretch_rows=1_000)
    assert len(boundaries) == 9 and all(
        abs(boundary - 1_000 * i) < 50 for i, boundary in enumerate(boundaries, start=1)
    )


def test_checkpointed_input_is_not_reprocessed(spark, inbox, tmp_path):
    job = Archiver(Stores.under(spark, str(tmp_path)).archive, f"{tmp_path}/checkpoint")
    job.start(inbox.send(event(1, 0), event(2, 0))).awaitTermination()
    query = job.start(inbox.send(event(3, 0)))
    query.awaitTermination()
    assert (
        sum(
            json.loads(progress.json)["numInputRows"]
            for progress in query.recentProgress
        )
        == 1
    )


def test_job_with_trigger_interval_keeps_running_and_retains_only_latest_state(
    spark, inbox, tmp_path
):
    job = processor(spark, tmp_path)
    query = job.start(inbox.send(event(1, 0)), interval="200 milliseconds")
    try:
        query.processAllAvailable()
        inbox.send(event(2, 1, level="ERROR"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(
        job.stores.metrics.read_windows(TUMBLING, 0, MINUTE).select(
            "count", "error_rate"
        )
    ) == [(2, 0.5)]
    assert len(list(tmp_path.glob("checkpoint/carried/rows-*"))) == 1
