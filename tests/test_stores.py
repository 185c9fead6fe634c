"""Tests for the stores and their batch jobs: atomic commits, idempotency and no data loss."""

import json
import re
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logweir import schemas
from logweir.functions.sql import with_exprs
from logweir.functions.times import DAY, HOUR, MINUTE, to_datetime
from logweir.jobs import maintenance
from logweir.jobs.backfill import backfill, restore_search
from logweir.jobs.ingest import FileIngest
from logweir.jobs.quarantine import (
    VALID_RECORDS_LAYOUT,
    quarantine_topic,
    count_quarantined_by_reason,
    replay_letters,
)
from logweir.jobs.shipper import POST_HEADERS, ship_batches
from logweir.operators.dead_letters import build_invalid_dead_letters
from logweir.operators.enrichment import get_valid_logs
from logweir.operators.metrics import service_metrics
from logweir.operators.search import filter_logs
from logweir.operators.validation import validate_events
from logweir.plans import upkeep
from logweir.sources.files import Folder
from logweir.sources.stores import Archive, Stores
from logweir.sources.table import Batch, Table
from logweir.sources.tables import read_table
from logweir.sources.topic import Topic, from_kafka_rows, to_kafka_rows
from tests import by_hand
from tests.compare import (
    assert_same_rows,
    snapshot_stores,
    get_physical_plan,
    collect_rows,
    run_sql,
)
from tests.odd_tables import MIDNIGHT_MS, event, frame, read_rows, format_timestamp


@pytest.fixture
def stores(spark, tmp_path):
    return Stores.under(spark, str(tmp_path))


def create_events_df(spark, *events):
    return frame(spark, events, schemas.NUMBERED_EVENT)


def create_logs_df(spark, *events):
    return get_valid_logs(
        create_events_df(spark, *events), clock="ingest_ts_ms"
    ).coalesce(1)


def crash(*_, **__):
    raise OSError("made-up crash")


def test_duplicate_batch_is_skipped_after_restart(spark, stores):
    stores.archive.append_logs(create_logs_df(spark, event(1, 0)), Batch("job", 0))
    reopened = Archive(spark, stores.archive.root)
    reopened.append_logs(create_logs_df(spark, event(1, 0)), Batch("job", 0))
    assert reopened.read().count() == 1
    reopened.append_logs(create_logs_df(spark, event(1, 0)), Batch("another job", 0))
    assert stores.archive.read().count() == 2


def test_uncommitted_files_are_invisible_to_readers(spark, stores, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "publish_json", crash)
        stores.archive.append_logs(create_logs_df(spark, event(1, 0)), Batch("job", 0))
    assert stores.archive.read().isEmpty()
    stores.archive.append_logs(create_logs_df(spark, event(1, 0)), Batch("job", 0))
    assert stores.archive.read().count() == 1
    assert len(stores.archive.unused_folders()) == 1


def test_concurrent_upsert_takes_precedence_over_replaced_commits(spark, stores):
    def upsert(message):
        concurrent_writer = Stores.under(
            spark, stores.search.root.removesuffix("/search")
        ).search
        concurrent_writer.upsert_logs(
            create_logs_df(spark, event(1, 0, message=message)),
            schemas.EVENT_ARRIVAL_ORDER,
        )

    upsert("Aa")
    old_commits = stores.search.commits()
    stores.search.replace(
        old_commits,
        stores.search.read_commits(old_commits),
        check=lambda _: upsert("BB"),
    )
    assert collect_rows(stores.search.read().select("message")) == [("BB",)]


def test_commit_does_not_list_or_read_previous_commits(spark, stores, monkeypatch):
    stores.archive.append_logs(create_logs_df(spark, event(1, 0)), Batch("job", 0))
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "glob", crash)
        patch.setattr(Folder, "read_json", crash)
        for batch_id in (0, 1):
            Archive(spark, stores.archive.root).append_logs(
                create_logs_df(spark, event(2, 0)), Batch("job", batch_id)
            )
    assert stores.archive.read().count() == 2
    assert (
        len(
            {
                marker.stat().st_size
                for marker in Path(stores.archive.root).glob("_commits/[!.]*")
            }
        )
        == 1
    )


def test_upsert_keeps_latest_message_on_hash_collision(spark, stores):
    first, second = (
        event(n, 0, correlation_id="r", message=text)
        for n, text in enumerate(["Aa", "BB"])
    )
    for colliding_event in (first, second):
        stores.search.upsert_logs(
            create_logs_df(spark, colliding_event, event(9, 0, correlation_id="r:x")),
            schemas.EVENT_ARRIVAL_ORDER,
        )
    assert collect_rows(
        stores.search.read_request("r").select("doc_id", "message")
    ) == [("r:billing:0:2112", "BB")]
    before = snapshot_stores(stores)
    assert stores.search.compact() == ["1970-01-01"]
    assert snapshot_stores(stores) == before


def test_reads_prune_partitions(spark, stores):
    logs_df = create_logs_df(
        spark,
        *(
            event(n, MIDNIGHT_MS + offset_ms)
            for n, offset_ms in enumerate([-2 * DAY, -1, 0, HOUR - 1, HOUR])
        ),
    )
    stores.archive.append_logs(logs_df)
    result_df = stores.archive.read_range(MIDNIGHT_MS, MIDNIGHT_MS + HOUR)
    assert result_df.count() == 2
    assert {
        re.search("log_hour=([^/]+)", path)[1] for path in result_df.inputFiles()
    } == {"2025-03-11--00"}
    stores.search.upsert_logs(logs_df, schemas.EVENT_ARRIVAL_ORDER)
    assert [stores.search.read_newest(min_rows).count() for min_rows in (3, 4, 9)] == [
        3,
        4,
        5,
    ]


def write_small_files(spark, archive):
    for commit in range(3):
        archive.append_logs(
            create_logs_df(
                spark,
                *(event(7 * n % 20, n % 2 * HOUR + commit % 2) for n in range(20)),
            )
        )


def test_compaction_preserves_rows_in_fewer_sorted_files(spark, stores):
    write_small_files(spark, stores.archive)
    before = snapshot_stores(stores)
    report_df = maintenance.compact_archive(stores.archive)
    assert (
        collect_rows(report_df.select("row_count", "files_before", "files_after"))
        == [(30, 3, 1)] * 2
    )
    assert snapshot_stores(stores) == before
    for path in stores.archive.read().inputFiles():
        arrow_table = pq.ParquetFile(path.removeprefix("file://")).read()
        assert arrow_table.column_names == list(schemas.ARCHIVE_ROW)
        assert arrow_table["correlation_id"].to_pylist() == sorted(
            arrow_table["correlation_id"].to_pylist()
        )
    assert stores.archive.compact() == []


def test_compaction_merges_files_from_single_batch(spark, stores):
    stores.archive.append_logs(
        create_logs_df(spark, *(event(n, n) for n in range(20))).repartition(4),
        Batch("job", 0),
    )
    report_df = maintenance.compact_archive(stores.archive)
    assert collect_rows(
        report_df.select("row_count", "files_before", "files_after")
    ) == [(20, 4, 1)]


def test_compaction_aborts_on_row_count_mismatch(spark, stores, monkeypatch):
    write_small_files(spark, stores.archive)
    before = stores.archive.commits(), snapshot_stores(stores)
    monkeypatch.setattr(
        "logweir.sources.table.gathered",
        lambda df, *_: df.filter("correlation_id != 'r7'"),
    )
    with pytest.raises(RuntimeError, match="row count"):
        stores.archive.compact()
    assert (stores.archive.commits(), snapshot_stores(stores)) == before


def test_compaction_reports_stats_per_hourly_partition(spark, odd_dir):
    report = collect_rows(upkeep.compact_archive(spark, odd_dir))
    hourly_sql = """SELECT strftime(epoch_ms(event_time_ms), '%Y-%m-%d--%H'), count(*), count(DISTINCT correlation_id),
        min(event_time_ms), max(event_time_ms) FROM log_archive GROUP BY 1"""
    assert_same_rows(
        [row[:5] for row in report],
        [tuple(row.values()) for row in run_sql(odd_dir, hourly_sql).to_pylist()],
    )
    assert {files_after for *_, files_after in report} == {1} and max(
        files_before for *_, files_before, _ in report
    ) > 1


def test_retention_drops_daily_partitions_and_deletes_only_own_files(
    spark, stores, tmp_path
):
    timestamps = [MIDNIGHT_MS - DAY - 1, MIDNIGHT_MS - DAY, MIDNIGHT_MS + 9 * DAY]
    stores.search.upsert_logs(
        create_logs_df(spark, *(event(n, ts) for n, ts in enumerate(timestamps))),
        schemas.EVENT_ARRIVAL_ORDER,
    )
    reopened = Stores.under(spark, str(tmp_path)).search
    assert sorted(
        collect_rows(maintenance.expire_days(reopened, date(2025, 3, 11), keep_days=1))
    ) == [
        ("2025-03-09", True, 1, 0),
        ("2025-03-10", False, 1, 1),
        ("2025-03-20", False, 1, 1),
    ]
    files = sorted(tmp_path.rglob("*"))
    maintenance.expire_days(reopened, date(2025, 3, 11), keep_days=1)
    assert sorted(tmp_path.rglob("*")) == files
    (expired_dir,) = reopened.unused_folders()
    assert "log_day=2025-03-09" in expired_dir and Path(expired_dir).exists()
    maintenance.expire_days(stores.search, date(2025, 3, 12), keep_days=1)
    assert (
        not list(tmp_path.glob("search/log_day=2025-03-10/*/*.parquet"))
        and reopened.read().count() == 1
    )


def test_remasking_changes_only_digits_in_user_ids(spark, stores, odd_dir):
    original_df = read_table(spark, odd_dir, "log_archive")
    maintenance.remask_archive(original_df, stores.archive)
    expected = [
        tuple((row.asDict() | {"user_id": by_hand.masked(row.user_id)}).values())
        for row in original_df.collect()
    ]
    assert_same_rows(collect_rows(stores.archive.read().drop("log_hour")), expected)


def test_backfill_is_idempotent(spark, stores):
    archived = event(1, 10)
    missing = event(2, 20)
    out_of_range = event(3, 2 * MINUTE)
    stores.archive.append_logs(create_logs_df(spark, archived))
    events_df = create_events_df(
        spark, archived, missing, missing | {"record_id": 4}, out_of_range
    )
    backfill(events_df, stores, 0, 2 * MINUTE)
    assert sorted(row.correlation_id for row in stores.archive.read().collect()) == [
        "r1",
        "r2",
        "r2",
    ]
    assert stores.search.read().count() == 2
    assert (
        collect_rows(
            stores.metrics.read().selectExpr("unix_millis(window_start)", "count")
        )
        == [(0, 3)] * 2
    )
    after_first_run = snapshot_stores(stores)
    backfill(events_df, stores, 0, 2 * MINUTE)
    assert snapshot_stores(stores) == after_first_run


@pytest.mark.parametrize("held", [0, 1, 29, 30, 31])
def test_backfill_appends_only_duplicates_missing_from_archive(
    spark, stores, tiny_limits, held
):
    duplicates = [event(n, 10, correlation_id="r") for n in range(31)]
    stores.archive.append_logs(create_logs_df(spark, *duplicates[:held]))
    backfill(
        create_events_df(spark, *duplicates[:30]),
        Stores(stores.dead_letters, archive=stores.archive),
        0,
        MINUTE,
    )
    assert sorted(
        row.processing_ts_ms for row in stores.archive.read().collect()
    ) == list(range(max(held, 30)))


def test_restores_search_store_from_archive(spark, tables):
    def get_recency_key(row):
        tiebreakers = (row[name] for name in ("level", "message", "host", "extra_json"))
        return row["processing_ts_ms"], *(
            (text is not None, text or "") for text in tiebreakers
        )

    docs = {
        by_hand.doc_id(row): row
        | {"restored": True, "extra": by_hand.load_object(row["extra_json"] or "")}
        for row in sorted(read_rows(tables, "log_archive"), key=get_recency_key)
    }
    docs |= {
        doc["doc_id"]: doc | {"restored": False}
        for doc in read_rows(tables, "search_docs")
    }
    output_columns = (
        "restored",
        "event_time_ms",
        "level",
        "message",
        "host",
        "processing_ts_ms",
    )
    expected = [
        (
            doc_id,
            f"logs-{to_datetime(doc['event_time_ms']):%Y.%m.%d}",
            *map(doc.get, output_columns),
            len(doc["extra"] or {}),
        )
        for doc_id, doc in docs.items()
    ]
    assert_same_rows(
        collect_rows(upkeep.restore_search_from_archive(spark, tables)), expected
    )


def test_restore_loads_only_requested_days_and_is_idempotent(spark, stores):
    stores.archive.append_logs(
        create_logs_df(
            spark, event(1, MIDNIGHT_MS - 1), event(2, MIDNIGHT_MS, extra={"k": "1.50"})
        )
    )
    restore_search(stores.archive, stores.search, ["2025-03-11"])
    assert collect_rows(stores.search.read().select("correlation_id", "extra")) == [
        ("r2", {"k": "1.50"})
    ]
    before = stores.search.commits(), stores.archive.commits()
    restore_search(stores.archive, stores.search, ["2025-03-11"])
    assert (stores.search.commits(), stores.archive.commits()) == before


@pytest.mark.parametrize("failing_step", [None, "append_logs", "drop"])
def test_replay_recovers_events_exactly_once_despite_failures(
    spark, stores, monkeypatch, failing_step
):
    recoverable = event(1, 0, level=" fatal", timestamp="2025-03-10 23:00:00")
    unrecoverable = event(2, 0, level="LOUD")
    stores.dead_letters.write(
        build_invalid_dead_letters(
            validate_events(create_events_df(spark, recoverable, unrecoverable))
        )
    )
    if failing_step:
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(
                stores.dead_letters if failing_step == "drop" else stores.archive,
                failing_step,
                crash,
            )
            replay_letters(stores)
    for _ in range(2):
        replay_letters(stores)
        assert collect_rows(stores.archive.read().select("level", "timestamp")) == [
            ("ERROR", "2025-03-10T23:00:00Z")
        ]
        assert collect_rows(stores.search.read().select("correlation_id")) == [("r1",)]
        assert collect_rows(count_quarantined_by_reason(stores.dead_letters)) == [
            ("invalid_level", 1)
        ]


def test_replay_updates_rejection_reasons_when_no_events_recover(spark, stores):
    multi_error_events = event(1, 0, correlation_id="", service_name=""), event(
        2, 0, level="fatal", timestamp="soon"
    )
    stores.dead_letters.write(
        build_invalid_dead_letters(
            validate_events(create_events_df(spark, *multi_error_events))
        )
    )
    assert sorted(
        collect_rows(replay_letters(stores).select("letter.reason", "reason"))
    ) == [
        ("invalid_level:fatal", "bad_timestamp:soonZ"),
        ("missing_correlation_id", "missing_service_name"),
    ]
    assert dict(count_quarantined_by_reason(stores.dead_letters).collect()) == {
        "missing_service_name": 1,
        "bad_timestamp": 1,
    }
    commits_after_replay = stores.dead_letters.commits()
    replay_letters(stores)
    assert (
        stores.dead_letters.commits() == commits_after_replay
        and not stores.archive.exists()
    )


def test_replay_processes_only_requested_days(spark, stores):
    recoverable = [
        event(n, 0, level="fatal", ingest_ts_ms=ts)
        for n, ts in enumerate([MIDNIGHT_MS - 1, MIDNIGHT_MS, 2**62])
    ]
    stores.dead_letters.write(
        build_invalid_dead_letters(
            validate_events(create_events_df(spark, *recoverable))
        )
    )
    assert collect_rows(
        replay_letters(stores, days=["2025-03-11"]).select("correlation_id")
    ) == [("r1",)]
    assert list(stores.dead_letters.commits()) == [
        "invalid-1970-01-01",
        "invalid-2025-03-10",
    ]


def test_out_of_range_status_stays_quarantined_until_repaired(spark, stores, tmp_path):
    fields = {
        "timestamp": format_timestamp(0),
        "service_name": "café",
        "level": "INFO",
        "status_code": 99_999_999_999,
    }
    line = json.dumps(fields, ensure_ascii=False).encode()
    (tmp_path / "logs/host=node-1").mkdir(parents=True)
    (tmp_path / "logs/host=node-1/a.log").write_bytes(line)
    FileIngest(stores, f"{tmp_path}/counts", f"{tmp_path}/checkpoint").run(
        f"{tmp_path}/logs"
    )
    replay_letters(stores)
    assert collect_rows(stores.dead_letters.read().select("reason", "raw_len")) == [
        ("status_out_of_range", len(line))
    ]
    assert stores.archive.read().isEmpty()
    replay_letters(
        stores, repair=lambda df: with_exprs(df, status_code="nvl(status_code, 500)")
    )
    assert (
        collect_rows(stores.archive.read().select("status_code")) == [(500,)]
        and stores.dead_letters.read().isEmpty()
    )


def test_each_topic_record_is_routed_to_exactly_one_output(
    spark, stores, odd_dir, tmp_path
):
    records_df = read_table(spark, odd_dir, "topic_records")
    valid_table = Table(spark, f"{tmp_path}/valid", VALID_RECORDS_LAYOUT)
    quarantine_topic(records_df, valid_table, stores.dead_letters)
    join_keys = ["partition_no", "record_offset"]
    invalid_df = records_df.join(valid_table.read(), join_keys, "left_anti").select(
        *join_keys, "payload"
    )
    assert_same_rows(
        collect_rows(stores.dead_letters.read().select(*join_keys, "payload")),
        collect_rows(invalid_df),
    )
    lines = [
        line
        for file in tmp_path.glob("dead_letters/shelf=*/*/*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert (
        len([json.loads(line) for line in lines])
        == records_df.count() - valid_table.read().count()
    )
    replay_letters(stores)
    assert stores.dead_letters.read().count() + stores.archive.read().count() == len(
        lines
    )


def test_shipper_assigns_contiguous_offsets_and_preserves_fields(spark, tmp_path):
    topic = Topic(spark, str(tmp_path), headers=POST_HEADERS)
    record = {
        "correlation_id": "r",
        "status_code": "404",
        "latency_ms": 2,
        "host": "h",
        "date": 1.5,
        "amount": 1.25,
    }
    for batch_id in (0, 1, 1):
        batch = {
            "batch_id": batch_id,
            "received_ms": 50 + batch_id,
            "body": json.dumps([record, 5, record]),
        }
        assert ship_batches(
            frame(spark, [batch], schemas.POSTED_BATCH), topic, Batch("posts", batch_id)
        ) == (2, 1)
    records = topic.read().orderBy("record_offset").collect()
    assert [(row.record_offset, row.batch_id, row.position) for row in records] == [
        (0, 0, 0),
        (1, 0, 2),
        (2, 1, 0),
        (3, 1, 2),
    ]
    assert by_hand.decode(records[-1].payload) == by_hand.parse_event(
        by_hand.load_object(json.dumps(record))
    ) | {"ingest_ts_ms": 51}


def test_topic_files_are_in_offset_order(spark, odd_dir, tmp_path, tiny_limits):
    Topic(spark, str(tmp_path), partitions=6).publish(
        read_table(spark, odd_dir, "topic_records"), schemas.TOPIC_ARRIVAL_ORDER
    )
    offsets_per_file = [
        pq.ParquetFile(path).read()["record_offset"].to_pylist()
        for path in tmp_path.glob("*/*/*.parquet")
    ]
    assert len(offsets_per_file) == 6 and all(
        offsets == list(range(len(offsets))) for offsets in offsets_per_file
    )


def test_kafka_rows_round_trip_through_topic_records(spark):
    schema = {
        "key": "binary",
        "value": "binary",
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
    }
    rows = [
        dict(zip(schema, (b"k", bytes([offset]), 2, offset, to_datetime(7))))
        for offset in (9, 8)
    ]
    records_df = from_kafka_rows(frame(spark, rows, schema))
    assert (
        dict(records_df.dtypes) == schemas.TOPIC_RECORD
        and records_df.first().append_ms == 7
    )
    assert collect_rows(to_kafka_rows(records_df)) == [
        (2, b"k", b"\x08"),
        (2, b"k", b"\x09"),
    ]


def test_kafka_rows_colocate_request_keys_and_spread_placeholder_key_across_tasks(
    spark,
):
    key_expr = "binary(if(id % 2 = 0, '-', string(id % 100))) AS record_key"
    records_df = spark.range(2000).selectExpr(
        "id AS record_offset", "0 AS partition_no", key_expr, "binary('') AS payload"
    )
    key_partitions = (
        to_kafka_rows(records_df)
        .selectExpr("string(key)", "spark_partition_id()")
        .distinct()
        .collect()
    )
    tasks_per_key = Counter(key for key, _ in key_partitions)
    assert tasks_per_key.pop("-") > 3 and set(tasks_per_key.values()) == {1}


def test_file_ingest_loads_each_file_once_and_masks_user_ids_in_all_stores(
    spark, stores, tmp_path
):
    def write_log_file(name, *timestamps):
        # The user IDs and the truncated line are synthetic.
        fields = {"service_name": "a", "level": "INFO", "user_id": "rider-4711"}
        lines = [
            json.dumps(fields | {"timestamp": format_timestamp(ts)})
            for ts in timestamps
        ] + ['{"user_id": "rider-4711']
        (tmp_path / "logs/host=node-1").mkdir(parents=True, exist_ok=True)
        (tmp_path / "logs/host=node-1" / name).write_text(
            "\n".join([*lines, json.dumps(fields)])
        )

    def run_ingest():
        FileIngest(stores, f"{tmp_path}/counts", f"{tmp_path}/checkpoint").run(
            f"{tmp_path}/logs"
        )
        return snapshot_stores(stores)

    write_log_file("first.log", HOUR - 2, HOUR - 1)
    write_log_file("ignored.log.1", 5)
    assert run_ingest() == run_ingest()
    write_log_file("second.log", HOUR + 1)
    assert "rider-4" not in str(run_ingest())
    assert stores.archive.read().count() == 3
    assert dict(count_quarantined_by_reason(stores.dead_letters).collect()) == {
        "not_a_json_object": 2,
        "bad_timestamp": 2,
    }
    assert_same_rows(
        collect_rows(stores.metrics.read().drop("day")),
        collect_rows(service_metrics(stores.archive.read())),
    )


def test_incremental_compaction_merges_new_commits_and_skips_large_old_commit(
    spark, stores
):
    def upsert(*events):
        stores.search.upsert_logs(
            create_logs_df(spark, *events), schemas.EVENT_ARRIVAL_ORDER
        )

    upsert(*(event(n, n, message=str(n**9)) for n in range(3000)))
    (large_commit,) = stores.search.commits()["1970-01-01"]
    for number in range(5):
        upsert(
            event(5, 5, message=str(5**9), host=f"node-{number}"),
            event(9000 + number, 0),
        )
        assert stores.search.fold(min_commits=3) == ["1970-01-01"] * (number in (2, 4))
    first_commit, *merged_commits = stores.search.commits()["1970-01-01"]
    assert first_commit == large_commit and len(merged_commits) == 1
    assert collect_rows(stores.search.read_request("r5").select("host")) == [
        ("node-4",)
    ]
    assert stores.search.read().count() == 3005


def test_archive_supports_partitioning_by_processing_time(spark, tmp_path):
    archive = Archive(spark, str(tmp_path), time_column="processing_ts_ms")
    archive.append_logs(
        create_logs_df(
            spark, event(1, 0, ingest_ts_ms=MIDNIGHT_MS), event(2, MIDNIGHT_MS)
        )
    )
    result_df = archive.read_range(MIDNIGHT_MS, MIDNIGHT_MS + 1).select(
        "log_hour", "correlation_id"
    )
    assert collect_rows(result_df) == [("2025-03-11--00", "r1")]


def test_time_filter_is_pushed_down_on_uncompacted_partition(spark, stores):
    for n in range(2):
        logs_df = create_logs_df(
            spark, event(n, 5, correlation_id="r"), event(2 + n, HOUR + n)
        )
        stores.search.upsert_logs(logs_df, schemas.EVENT_ARRIVAL_ORDER)
    result_df = stores.search.read_range(5, HOUR)
    assert collect_rows(result_df.select("correlation_id", "processing_ts_ms")) == [
        ("r", 1)
    ]
    assert "GreaterThanOrEqual(event_time_ms,5)" in get_physical_plan(result_df)


def test_search_on_uncompacted_partition_pushes_down_filters_and_excludes_overwritten_docs(
    spark, stores
):
    for level in ("ERROR", "WARN", "INFO"):
        logs_df = create_logs_df(
            spark,
            event(1, 0, level=level),
            event(2, 0, level=level, correlation_id=level),
        )
        stores.search.upsert_logs(logs_df, schemas.EVENT_ARRIVAL_ORDER)
    for level, expected_ids in {
        "ERROR": ["ERROR"],
        "WARN": ["WARN"],
        "INFO": ["INFO", "r1"],
    }.items():
        result_df = filter_logs(stores.search.read(), {"level": level})
        assert f"EqualTo(level,{level})" in get_physical_plan(
            result_df
        ) and "Exchange hash" not in get_physical_plan(result_df)
        assert sorted(row.correlation_id for row in result_df.collect()) == expected_ids
