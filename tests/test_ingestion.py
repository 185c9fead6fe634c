"""Compare the JSON and binary ingestion queries with a row-by-row Python reference implementation."""

import json
import math
import time
import zlib
from collections import Counter, defaultdict

from logweir.functions.times import MINUTE, to_datetime
from logweir.plans import ingestion, streams
from logweir.schemas import EVENT
from tests import by_hand
from tests.compare import assert_same_rows, collect_rows
from tests.odd_tables import read_rows

FLAT_FIELDS = [name for name in EVENT if name != "extra"]


def read_parsed_lines(folder):
    return [
        (row, by_hand.load_object(row["line"]))
        for row in read_rows(folder, "log_lines")
    ]


def is_skipped(row):
    return not 0 < len(row["line"].encode()) <= 32_768


def read_sorted_posts(folder):
    return sorted(
        read_rows(folder, "shipper_batches"),
        key=lambda row: (row["received_ms"], row["batch_id"]),
    )


def get_accepted_events(post):
    elements = enumerate(by_hand.load_elements(post["body"]) or [])
    events = [
        (position, by_hand.parse_event(element))
        for position, element in elements
        if isinstance(element, dict)
    ]
    return [
        (position, event)
        for position, event in events
        if event["status_code"] is not None
    ]


def read_decoded_topic(folder):
    rows = read_rows(folder, "topic_records")
    rows.sort(
        key=lambda row: (row["append_ms"], row["partition_no"], row["record_offset"])
    )
    return [(row, by_hand.decode(row["payload"])) for row in rows]


def place(row):
    return row["partition_no"], row["record_offset"]


def test_normalizes_lines_to_typed_events(spark, tables):
    expected = []
    for row, record in read_parsed_lines(tables):
        if record is not None:
            event = by_hand.parse_event(record) | {
                "host": row["host"],
                "collector": "tailer",
                "ingest_ts_ms": row["read_ms"],
            }
            event["user_id"] = by_hand.masked(event["user_id"])
            expected.append((row["line_id"], *(event[name] for name in FLAT_FIELDS)))
    assert_same_rows(
        collect_rows(ingestion.normalize_log_lines(spark, tables)), expected
    )


def test_preserves_extra_fields_as_strings(spark, tables):
    expected = [
        (row["line_id"], key, value)
        for row, record in read_parsed_lines(tables)
        for key, value in by_hand.parse_event(record or {})["extra"].items()
    ]
    assert_same_rows(
        collect_rows(ingestion.collect_extra_fields(spark, tables)), expected
    )


def test_collector_emits_each_line_once(spark, tables):
    expected = []
    for row, record in read_parsed_lines(tables):
        if row["file_name"].endswith(".log") and not is_skipped(row):
            *values, user_id = (
                by_hand.to_text((record or {}).get(key))
                for key in ("timestamp", "correlation_id", "message", "user_id")
            )
            log = by_hand.masked(row["line"]) if record is None else None
            expected.append(
                (
                    row["host"],
                    "tailer",
                    record is not None,
                    *values,
                    by_hand.masked(user_id),
                    log,
                )
            )
    assert_same_rows(collect_rows(ingestion.collect_log_files(spark, tables)), expected)


def test_file_ingest_accounts_for_every_line(spark, tables):
    counts_by_host = defaultdict(Counter)
    for row, record in read_parsed_lines(tables):
        if not row["file_name"].endswith(".log"):
            continue
        event = by_hand.parse_event(record or {})
        if is_skipped(row):
            outcomes = ["skipped"]
        elif event["status_code"] is None or by_hand.get_rejection_reason(event):
            outcomes = ["invalid"]
        elif not by_hand.passes_sampling(event):
            outcomes = ["sampled_out"]
        else:
            outcomes = ["archived", event["level"].upper()]
        counts_by_host[row["host"]].update(["lines", *outcomes])
    columns = ["lines", "skipped", "invalid", "sampled_out", "archived", "ERROR"]
    expected = [
        (host, *(counts[name] for name in columns))
        for host, counts in counts_by_host.items()
    ]
    assert_same_rows(collect_rows(ingestion.files_to_stores(spark, tables)), expected)


def test_delivery_funnel_counts_records_per_stage(spark, tables):
    stages_by_host = defaultdict(list)
    for row, record in read_parsed_lines(tables):
        if row["file_name"].endswith(".log"):
            event = by_hand.parse_event(record or {})
            shipped = not is_skipped(row) and event["status_code"] is not None
            invalid = shipped and by_hand.get_rejection_reason(event) is not None
            archived = shipped and not invalid and by_hand.passes_sampling(event)
            stages_by_host[row["host"]].append(
                (True, not is_skipped(row), shipped, invalid, archived)
            )
    expected = [
        (host, *map(sum, zip(*stages))) for host, stages in stages_by_host.items()
    ]
    assert_same_rows(collect_rows(ingestion.delivery_funnel(spark, tables)), expected)


def test_wire_sizes_match_encoded_payloads(spark, tables):
    sizes_by_service = defaultdict(list)
    for row, record in read_parsed_lines(tables):
        if (
            record is not None
            and (event := by_hand.parse_event(record))["status_code"] is not None
        ):
            event |= {
                "host": row["host"],
                "collector": "tailer",
                "ingest_ts_ms": row["read_ms"],
            }
            sizes_by_service[event["service_name"]].append(
                (len(row["line"].encode()), len(by_hand.encode(event)))
            )
    expected = []
    for service, sizes in sizes_by_service.items():
        lines, payloads = zip(*sizes)
        expected.append(
            (
                service,
                len(sizes),
                sum(lines),
                sum(payloads),
                max(payloads),
                sum(lines) / sum(payloads),
            )
        )
    assert_same_rows(collect_rows(ingestion.wire_size_savings(spark, tables)), expected)


def test_counts_accepted_and_failed_events_per_batch(spark, tables):
    produced = Counter()
    failed = Counter()
    expected = []
    for post in read_sorted_posts(tables):
        elements = by_hand.load_elements(post["body"])
        accepted = len(get_accepted_events(post))
        shipper = post["shipper"]
        errors = len(elements or []) - accepted
        produced[shipper] += accepted
        failed[shipper] += errors
        expected.append(
            (
                post["batch_id"],
                shipper,
                elements is None,
                accepted,
                errors,
                produced[shipper],
                failed[shipper],
            )
        )
    assert_same_rows(collect_rows(ingestion.ingest_counts(spark, tables)), expected)


def test_shipper_partitions_by_correlation_id_and_preserves_order(spark, tables):
    offsets, expected = Counter(), []
    for post in read_sorted_posts(tables):
        for position, event in get_accepted_events(post):
            partition = zlib.crc32(event["correlation_id"].encode()) % 3
            values = [
                event[name]
                for name in (
                    "correlation_id",
                    "service_name",
                    "timestamp",
                    "status_code",
                )
            ]
            expected.append(
                (
                    post["batch_id"],
                    position,
                    partition,
                    offsets[partition],
                    *values,
                    post["received_ms"],
                )
            )
            offsets[partition] += 1
    assert_same_rows(
        collect_rows(ingestion.ship_batches_to_topic(spark, tables)), expected
    )


def test_encoded_events_match_reference_encoding(spark, tables):
    events = {row["record_id"]: row for row in read_rows(tables, "log_events")}
    for record_id, key, payload, raw_len in collect_rows(
        ingestion.encode_events(spark, tables)
    ):
        event = events.pop(record_id)
        assert key == event["correlation_id"].encode()
        assert sorted(by_hand.decode_wire_fields(payload)) == sorted(
            by_hand.decode_wire_fields(by_hand.encode(event))
        )
        assert raw_len == len(payload) == len(by_hand.encode(event))
    assert not events


def test_topic_records_decode_or_are_flagged(spark, tables):
    expected = []
    for row, event in read_decoded_topic(tables):
        if event is None:
            fields = ["protobuf_parse_error"] + [None] * 14
        else:
            fields = [
                None,
                *(event[name] for name in FLAT_FIELDS),
                sorted(map("=".join, event["extra"].items())),
            ]
        expected.append((*place(row), len(row["payload"] or b""), *fields))
    assert_same_rows(
        collect_rows(ingestion.decode_topic_records(spark, tables)), expected
    )


def test_topic_audits_detect_keys_split_across_partitions(spark, tables):
    counts = Counter()
    partitions_by_key = defaultdict(list)
    for row, event in read_decoded_topic(tables):
        counts["total", "undecodable" if event is None else "decoded"] += 1
        if event is not None:
            counts.update(
                [
                    ("partition", str(row["partition_no"])),
                    ("service", event["service_name"]),
                ]
            )
            partitions_by_key[event["correlation_id"]].append(row["partition_no"])
    split_keys = [
        (key, len(set(partitions)), sorted(set(partitions)), len(partitions))
        for key, partitions in partitions_by_key.items()
        if len(set(partitions)) > 1
    ]
    counts["total", "split_ids"] = len(split_keys)
    assert_same_rows(collect_rows(ingestion.split_key_audit(spark, tables)), split_keys)
    assert_same_rows(
        collect_rows(ingestion.verify_topic(spark, tables)),
        [(*label, n) for label, n in counts.items()],
    )


def test_repartitioning_colocates_keys_and_preserves_order(spark, tables):
    offsets, expected = Counter(), []
    for row, _ in read_decoded_topic(tables):
        partition = zlib.crc32(row["record_key"] or b"") % 6
        expected.append(
            (*place(row), partition, offsets[partition], len(row["payload"] or b""))
        )
        offsets[partition] += 1
    assert_same_rows(collect_rows(ingestion.repartition_topic(spark, tables)), expected)


def test_quarantines_invalid_records_with_first_rejection_reason(spark, tables):
    dead_letters = collect_rows(ingestion.quarantine_invalid_events(spark, tables))
    reasons = [
        (*place(row), by_hand.get_rejection_reason(event), len(row["payload"] or b""))
        for row, event in read_decoded_topic(tables)
    ]
    assert_same_rows(
        [dead_letter[:-1] for dead_letter in dead_letters],
        [row for row in reasons if row[2]],
    )
    assert all(
        0 < len(detail) <= 500 and not {'"', "\n"} & set(detail)
        for *_, detail in dead_letters
    )


def test_valid_events_are_enriched(spark, tables):
    started_ms = int(time.time() * 1000)
    enriched = collect_rows(ingestion.enrich_logs(spark, tables))
    expected = [
        (
            event["record_id"],
            event["timestamp"],
            by_hand.event_time(event["timestamp"]),
            event["service_name"],
            event["level"].upper(),
            (
                f"{event['status_code'] // 100}xx"
                if 200 <= event["status_code"] < 600
                else "none"
            ),
            event["region"] or "unknown",
        )
        for event in read_rows(tables, "log_events")
        if not by_hand.get_rejection_reason(event)
    ]
    assert_same_rows([row[:-1] for row in enriched], expected)
    assert all(started_ms <= row[-1] <= time.time() * 1000 for row in enriched)


def test_exported_lines_match_search_docs(spark, tables):
    docs = {doc["doc_id"]: doc for doc in read_rows(tables, "search_docs")}
    for doc_id, line, timestamp, level, message, keys in collect_rows(
        ingestion.export_log_lines(spark, tables)
    ):
        doc = docs.pop(doc_id)
        optional = ["status_code", "latency_ms", "region", "endpoint", "user_id"]
        fields = {
            "timestamp": to_datetime(doc["event_time_ms"])
            .isoformat()
            .replace("+00:00", "Z"),
            "service_name": doc["service_name"],
            "level": {"WARNING": "WARN"}.get(doc["level"], doc["level"]),
            "correlation_id": doc["correlation_id"],
            "message": doc["message"] or "",
        }
        extra_fields = {
            key: value
            for key, value in (doc["extra"] or {}).items()
            if value is not None
            and not key.startswith("_")
            and key not in [*fields, *optional]
        }
        fields |= {
            key: doc[key]
            for key in optional
            if doc[key] and (key != "latency_ms" or math.isfinite(doc[key]))
        }
        assert json.loads(line) == fields | extra_fields
        assert len(line.splitlines()) == 1
        assert (timestamp, level, message) == (
            fields["timestamp"],
            fields["level"],
            fields["message"],
        )
        assert keys == sorted(fields | extra_fields)
    assert not docs


def test_topic_stream_writes_to_all_sinks(spark, tables):
    counts = defaultdict(Counter)
    doc_ids = defaultdict(set)
    max_event_time_ms = -math.inf
    for _, event in read_decoded_topic(tables):
        if by_hand.get_rejection_reason(event):
            counts["", 0]["dead_letters"] += 1
        elif by_hand.passes_sampling(event):
            event_time_ms = by_hand.event_time(event["timestamp"])
            window = event["service_name"], event_time_ms - event_time_ms % MINUTE
            is_late = max_event_time_ms >= window[1] + 95_000
            counts[window].update(
                [
                    "archived",
                    *(
                        ["dead_letters"]
                        if is_late
                        else ["count", event["level"].upper()]
                    ),
                ]
            )
            doc_ids[window].add(by_hand.doc_id(event))
            max_event_time_ms = max(max_event_time_ms, event_time_ms)
    expected = [
        (
            *window,
            totals["archived"],
            len(doc_ids[window]),
            totals["dead_letters"],
            totals["count"],
            totals["ERROR"],
        )
        for window, totals in counts.items()
    ]
    assert_same_rows(
        collect_rows(streams.process_topic_stream(spark, tables)), expected
    )
