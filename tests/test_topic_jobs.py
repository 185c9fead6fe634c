"""Tests for jobs that consume the topic: live alerting, rewind and dead-letter publishing."""

import base64
import json
import math
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException

from logweir import schemas
from logweir.functions.times import MINUTE, SECOND
from logweir.jobs.alerting import AlertingPipeline
from logweir.jobs.backfill import rewind
from logweir.jobs.recovery_drill import fail_before_checkpoint_commit
from logweir.operators.metrics import TUMBLING, WINDOWS
from logweir.plans import streams
from logweir.sources.stores import Stores
from logweir.sources.topic import DeadLetterTopic, Topic
from logweir.streaming.processor import PolledProcessor, TopicProcessor
from tests import by_hand
from tests.compare import assert_same_rows, snapshot_stores, collect_rows
from tests.odd_tables import event, frame
from tests.test_ingestion import read_decoded_topic, place


def publish(topic, *events):
    records = [
        {
            "append_ms": log["ingest_ts_ms"],
            "record_key": log["correlation_id"].encode(),
            "payload": by_hand.encode(log),
        }
        for log in events
    ]
    topic.publish(frame(topic.spark, records, schemas.TOPIC_RECORD), ["append_ms"])


def read_retained_records(folder):
    """Yield (record, decoded event, event time, max prior event time) for valid records that pass sampling."""
    max_event_ms = -math.inf
    for row, log in read_decoded_topic(folder):
        if not by_hand.get_rejection_reason(log) and by_hand.passes_sampling(log):
            yield row, log, (
                event_ms := by_hand.event_time(log["timestamp"])
            ), max_event_ms
            max_event_ms = max(max_event_ms, event_ms)


def test_incidents_match_per_tick_reference_evaluation(spark, tables):
    append_times = [row["append_ms"] for row, _ in read_decoded_topic(tables)]
    retained = list(read_retained_records(tables))
    ticks = range(min(append_times) // MINUTE * MINUTE, max(append_times) + 1, MINUTE)
    error_pcts = defaultdict(dict)
    for tick in ticks:
        arrived, windows = [
            record for record in retained if record[0]["append_ms"] <= tick
        ], defaultdict(list)
        stream_time_ms = max((event_ms for _, _, event_ms, _ in arrived), default=0)
        for _, log, event_ms, max_event_ms in arrived:
            start = event_ms - event_ms % MINUTE
            if (
                max_event_ms < start + 95 * SECOND
                and stream_time_ms >= start + 65 * SECOND
                and start > tick - 10 * MINUTE
            ):
                windows[start, log["service_name"]].append(
                    log["level"].upper() == "ERROR"
                )
        for (_, service), error_flags in sorted(windows.items()):
            error_pcts[service][tick] = 100 * sum(error_flags) / len(error_flags)
    expected = []
    for service, series in error_pcts.items():
        for is_breaching, run in groupby(ticks, lambda tick: series.get(tick, 0) > 2):
            if is_breaching and len(run := list(run)) >= 6:
                resolved_ms = run[-1] + MINUTE if run[-1] < ticks[-1] else None
                expected.append(
                    (service, run[0], run[5], resolved_ms, max(map(series.get, run)))
                )
    assert expected
    assert_same_rows(collect_rows(streams.topic_to_incidents(spark, tables)), expected)


def test_alert_fires_on_sixth_breaching_evaluation_then_resolves(spark, tmp_path):
    topic = Topic(spark, f"{tmp_path}/topic")

    def publish_and_get_incidents(minutes):
        timestamps = [minute * MINUTE + 10 * SECOND for minute in minutes]
        publish(
            topic,
            *(
                event(ts, ts, level="ERROR" if MINUTE < ts < 8 * MINUTE else "INFO")
                for ts in timestamps
            ),
        )
        stores = Stores.under(spark, str(tmp_path), search=False, archive=False)
        restarted_job = AlertingPipeline(
            stores, str(tmp_path), f"{tmp_path}/checkpoint"
        )
        restarted_job.run(topic.stream())
        return collect_rows(
            restarted_job.monitor.incidents.read().select(
                "pending_ms", "firing_ms", "resolved_ms", "severity"
            )
        )

    assert publish_and_get_incidents(range(8)) == []
    assert publish_and_get_incidents([8]) == [(3 * MINUTE, 8 * MINUTE, None, "warning")]
    assert publish_and_get_incidents([9, 10, 11]) == [
        (3 * MINUTE, 8 * MINUTE, 10 * MINUTE, "warning")
    ]


def test_alert_query_stops_when_main_job_fails(spark, tmp_path):
    def crash(_):
        raise OSError("made-up crash")

    topic = Topic(spark, f"{tmp_path}/topic")
    stores = Stores.under(spark, str(tmp_path), search=False, archive=False)
    publish(topic, event(1, 0))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        AlertingPipeline(stores, str(tmp_path), f"{tmp_path}/checkpoint").run(
            topic.stream(), "1 second", crash
        )
    assert spark.streams.active == []


def test_rewind_recomputes_windows_including_late_records(spark, tables):
    windows = defaultdict(list)
    live_counts = Counter()
    for _, log, event_ms, max_event_ms in read_retained_records(tables):
        for kind in WINDOWS:
            for start in range(
                event_ms - event_ms % kind.slide_ms, event_ms - MINUTE, -kind.slide_ms
            ):
                windows[window_key := (log["service_name"], kind.name, start)].append(
                    log
                )
                live_counts[window_key] += (
                    max_event_ms
                    < start + MINUTE + (35 if kind == TUMBLING else 5) * SECOND
                )
    expected = []
    for window_key, events in windows.items():
        level_counts = Counter(log["level"].upper()[0] for log in events)
        latencies = [log["latency_ms"] for log in events]
        max_latency = (
            math.nan if any(map(math.isnan, latencies)) else max(0.0, *latencies)
        )
        counts = (
            live_counts[window_key],
            len(events),
            level_counts["E"],
            level_counts["W"],
        )
        expected.append(
            (
                *window_key,
                *counts,
                level_counts["E"] / len(events),
                sum(latencies) / len(events),
                max_latency,
            )
        )
    assert_same_rows(collect_rows(streams.rewind_topic(spark, tables)), expected)


def test_running_job_consumes_new_records_and_rewind_is_idempotent(spark, tmp_path):
    topic = Topic(spark, f"{tmp_path}/topic")
    stores = Stores.under(spark, str(tmp_path))
    job = PolledProcessor(stores, f"{tmp_path}/checkpoint")
    late_event = event(3, 1)
    query = job.start(topic.stream(), interval="200 milliseconds")
    try:
        for events in (
            [event(1, 0), event(2, 5 * MINUTE)],
            [late_event, late_event, event(4, 0, level="LOUD")],
        ):
            publish(topic, *events)
            query.processAllAvailable()
    finally:
        query.stop()
    assert job.committed_offsets() == topic.next_offsets()
    assert collect_rows(
        stores.metrics.read_windows(TUMBLING, 0, 1).select("count")
    ) == [(1,)]
    rewind(topic.read(), stores)
    assert collect_rows(
        stores.metrics.read_windows(TUMBLING, 0, 1).select("count")
    ) == [(3,)]
    assert (stores.archive.read().count(), stores.search.read().count()) == (4, 3)
    after_first_run = snapshot_stores(stores)
    rewind(topic.read(), stores)
    assert snapshot_stores(stores) == after_first_run


def test_all_invalid_and_late_records_are_published_to_dead_letter_topic(spark, tables):
    expected = [
        (
            *place(row),
            by_hand.get_rejection_reason(log),
            len(row["payload"] or b""),
            None,
            None,
            None,
        )
        for row, log in read_decoded_topic(tables)
        if by_hand.get_rejection_reason(log)
    ]
    expected += [
        (
            *place(row),
            "late_event",
            None,
            log["service_name"],
            log["correlation_id"],
            event_ms,
        )
        for row, log, event_ms, max_event_ms in read_retained_records(tables)
        if max_event_ms >= event_ms - event_ms % MINUTE + 95 * SECOND
    ]
    dead_letters_df = streams.publish_dead_letter_topic(spark, tables)
    assert_same_rows(collect_rows(dead_letters_df.drop("detail")), expected)
    assert dead_letters_df.filter("isnull(detail) != (reason = 'late_event')").isEmpty()


def test_dead_letter_is_published_as_json_with_payload_and_deduplicated_on_read(
    spark, tmp_path
):
    topic = Topic(spark, f"{tmp_path}/topic")
    dlq_topic = DeadLetterTopic(spark, f"{tmp_path}/letters")
    # The level is a synthetic value chosen to exercise JSON escaping.
    publish(
        topic, invalid_event := event(1, 0, level='"\\\n\x00🚕', latency_ms=math.nan)
    )
    fail_before_checkpoint_commit(
        TopicProcessor(Stores(dlq_topic), f"{tmp_path}/first"), topic.stream()
    )
    for checkpoint in ("first", "second"):
        TopicProcessor(Stores(dlq_topic), f"{tmp_path}/{checkpoint}").start(
            topic.stream()
        ).awaitTermination()
    records = dlq_topic.read().orderBy("record_offset").collect()
    assert [
        (row.partition_no, row.record_offset, row.record_key) for row in records
    ] == [(0, 0, None), (0, 1, None)]
    assert (
        by_hand.load_object(records[0].payload.decode())["reason"]
        == f"invalid_level:{invalid_event['level']}"
    )
    assert base64.b64decode(
        json.loads(records[0].payload)["payload"]
    ) == by_hand.encode(invalid_event)
    assert collect_rows(dlq_topic.letters().select("payload")) == [
        (by_hand.encode(invalid_event),)
    ]
