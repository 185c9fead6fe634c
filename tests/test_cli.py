"""End-to-end CLI tests, from ingesting posted batches and log files to querying the stores."""

import json
import math
import os
import time

import pyarrow.parquet as pq
import pytest

from logweir import schemas
from logweir.cli import main
from logweir.functions.times import DAY, MINUTE
from logweir.jobs.health_poll import POLLS_LAYOUT
from logweir.sources.log_files import read_log_lines
from logweir.sources.stores import Stores
from logweir.sources.table import Table
from logweir.sources.topic import DeadLetterTopic
from logweir.streaming.collector import read_collected
from logweir.streaming.requests import TraceAssembler
from tests import by_hand
from tests.compare import collect_rows
from tests.odd_tables import MIDNIGHT_MS, event, frame, format_timestamp, to_arrow

FIRST_HOUR_ARGS = "--start 2025-03-11T00:00 --end 2025-03-11T01:00"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands '@' to ``tmp_path`` and returns sorted result rows if given ``columns``."""

    def run_command(command, *columns):
        arguments = command.replace("@", f"{tmp_path}/").split()
        if not columns:
            return main(arguments, spark)
        output_path = f"{tmp_path}/result-{len(list(tmp_path.iterdir()))}"
        main([*arguments, "--output", output_path], spark)
        return sorted(
            zip(*pq.read_table(output_path).select(columns).to_pydict().values())
        )

    return run_command


def record(minute, **fields):
    """Build a synthetic log record with a fake user ID."""
    defaults = {
        "timestamp": format_timestamp(MIDNIGHT_MS + minute * MINUTE),
        "service_name": "billing",
        "level": "ERROR",
    }
    return (
        defaults
        | {
            "correlation_id": f"r{minute // 2}",
            "message": f"try {minute} failed",
            "user_id": "u-42",
        }
        | fields
    )


def write_parquet_table(folder, rows, schema):
    folder.mkdir()
    pq.write_table(to_arrow(rows, schema), folder / "rows.parquet")


def test_posted_batches_end_to_end(run, tmp_path, capsys):
    bodies = [[record(minute)] for minute in range(7)] + [
        [record(7, level="fatal"), record(7, level="LOUD")]
    ]
    batches = [
        {"batch_id": n, "received_ms": n, "body": json.dumps(body)}
        for n, body in enumerate(bodies)
    ]
    write_parquet_table(tmp_path / "posts", batches, schemas.POSTED_BATCH)
    for expected_lag, expected_docs, topic_path in (
        (9, 0, "@topic"),
        (0, 7, "@posts/../topic"),
    ):
        run("ship @posts @topic @shipping")
        ((broker, search),) = run(
            "health @stores @topic @processing", "broker", "search_store"
        )
        assert (
            broker["total_messages"],
            broker["consumer_lag"],
            search["indexed_docs"],
        ) == (9, expected_lag, expected_docs)
        run(f"process @stores @processing --topic {topic_path}")

    assert run("trace @stores r1", "step", "message") == [
        (1, "try 2 failed"),
        (2, "try 3 failed"),
    ]
    assert run("tail @stores --rows 2", "position", "message") == [
        (1, "try 6 failed"),
        (2, "try 5 failed"),
    ]
    assert run(f"search @stores FAILED,4 {FIRST_HOUR_ARGS}", "message") == [
        ("try 4 failed",)
    ]
    assert (
        len(
            run(
                f"search @stores {FIRST_HOUR_ARGS} --where correlation_id=r0 --where correlation_id=r3",
                "doc_id",
            )
        )
        == 3
    )
    assert (
        run(f"panels @stores {FIRST_HOUR_ARGS}", "panel", "value").count(
            ("error_rate", 100.0)
        )
        == 7
    )
    states = [
        state
        for _, state in run(f"alerts @stores {FIRST_HOUR_ARGS}", "eval_ms", "state")
    ]
    assert states == ["Pending"] * 5 + ["Firing"] * 9 + ["NoData"]

    assert run("replay @stores", "reason", "dead_letters") == [("invalid_level", 1)]
    run("compact @stores")
    assert run("trace @stores r3 --cold", "step", "level") == [
        (1, "ERROR"),
        (2, "ERROR"),
    ]
    assert run("trace @stores r3 --cold --near 2025-03-09", "step") == []
    retention_report = run(
        "retain @stores --as-of 2025-03-13 --search-days 1 --metrics-days 2",
        "store",
        "day",
        "expired",
    )
    assert retention_report == [
        ("metrics", "2025-03-10", True),
        ("metrics", "2025-03-11", False),
        ("search", "2025-03-11", True),
    ]
    run("unused @stores")
    unused_output = capsys.readouterr().out
    assert (
        "search/log_day=2025-03-11/" in unused_output
        and "metrics/day=2025-03-11" not in unused_output
    )
    run("restore @stores --days 2025-03-11")
    assert run("trace @stores r3", "step", "level") == [(1, "ERROR"), (2, "ERROR")]


def test_topic_supports_alerting_monitoring_and_rewind(spark, run, tmp_path):
    bodies = [
        *([record(minute)] for minute in range(9)),
        [record(0), record(9, level="LOUD")],
    ]
    batches = [
        {"batch_id": n, "received_ms": MIDNIGHT_MS + n * MINUTE, "body": json.dumps(b)}
        for n, b in enumerate(bodies)
    ]
    write_parquet_table(tmp_path / "posts", batches, schemas.POSTED_BATCH)
    run("ship @posts @topic @shipping")
    run(
        "process @stores @processing --topic @topic --alert --dead-letter-topic @letters --fold-every 1"
    )
    assert run("incidents @stores", "service_name", "firing_ms") == [
        ("billing", MIDNIGHT_MS + 7 * MINUTE)
    ]
    dead_letters_df = DeadLetterTopic(spark, f"{tmp_path}/letters").letters()
    assert sorted(collect_rows(dead_letters_df.select("reason"))) == [
        ("invalid_level:LOUD",),
        ("late_event",),
    ]
    run("rewind @topic @stores")
    run(f"backfill @topic @copy --topic {FIRST_HOUR_ARGS}")
    for stores_path in ("@stores", "@copy"):
        assert ("volume", MIDNIGHT_MS, 2.0) in run(
            f"panels {stores_path} {FIRST_HOUR_ARGS}", "panel", "time_ms", "value"
        )
    run("watch @topic @traces @watching --monitor traces --topic")
    assert (
        TraceAssembler(spark, f"{tmp_path}/traces", f"{tmp_path}/watching")
        .traces.read()
        .count()
        == 9
    )


def test_health_includes_deployments_with_stale_polls(spark, run, tmp_path):
    polls = [
        {"poll_id": day, "deployment": f"cell-{day}", "sample_ms": day * DAY}
        for day in range(4)
    ]
    Table(spark, f"{tmp_path}/stores/health_polls", POLLS_LAYOUT).write(
        frame(spark, polls, schemas.HEALTH_POLL)
    )
    assert len(run("health @stores @topic @processing", "deployment")) == 5


def test_log_files_end_to_end(spark, run, tmp_path):
    host_dir = tmp_path / "logs" / "host=node-1"
    host_dir.mkdir(parents=True)
    (host_dir / "billing.log").write_text(
        f"{json.dumps(record(0))}\n\nworker 60 is up\n"
    )
    (host_dir / "billing.txt").write_text("no log\n")
    assert read_log_lines(spark, f"{tmp_path}/logs").count() == 3
    run("collect @logs @records @collecting --max-files 10")
    lines = [
        json.loads(row.line)
        for row in read_collected(spark, f"{tmp_path}/records").collect()
    ]
    assert {line.get("user_id") or line["log"] for line in lines} == {
        "u-**",
        "worker ** is up",
    }
    run("ship @records @topic @shipping --collected")
    run("process @brokered @processing --topic @topic --no-metrics")
    assert run("tail @brokered", "host", "user_id") == [("node-1", "u-**")]
    assert run(
        "ingest @logs @stores @loading", "host", "skipped", "invalid", "archived"
    ) == [("node-1", 1, 1, 1)]


def test_backfill_adopt_and_watch_commands_on_historical_events(spark, run, tmp_path):
    events = [event(1, MIDNIGHT_MS), event(40_000, MIDNIGHT_MS - 1)]
    write_parquet_table(tmp_path / "events", events, schemas.NUMBERED_EVENT)
    run(f"backfill @events @stores {FIRST_HOUR_ARGS}")
    for _ in range(2):
        run("adopt @stores/archive @copy")
    assert collect_rows(
        Stores.under(spark, f"{tmp_path}/copy").archive.read().select("correlation_id")
    ) == [("r1",)]
    run("watch @events @traces @watching --monitor traces")
    assert (
        TraceAssembler(spark, f"{tmp_path}/traces", f"{tmp_path}/watching")
        .traces.read()
        .count()
        == 1
    )


def test_export_writes_json_lines_and_bulk_requests(run, tmp_path):
    def read_json_lines(pattern):
        return [
            json.loads(line)
            for path in tmp_path.glob(pattern)
            for line in path.read_text().splitlines()
        ]

    log_event = event(
        1,
        MIDNIGHT_MS,
        message="two\nlines",
        latency_ms=math.inf,
        extra={"trip_id": "t1"},
    )
    write_parquet_table(tmp_path / "events", [log_event], schemas.NUMBERED_EVENT)
    run(f"backfill @events @stores {FIRST_HOUR_ARGS}")
    run(f"export @stores @lines {FIRST_HOUR_ARGS}")
    run(f"export @stores @bulk {FIRST_HOUR_ARGS} --bulk")
    assert [
        line["trip_id"] for line in read_json_lines("lines/service=billing.log/*.txt")
    ] == ["t1"]
    action, document = read_json_lines("bulk/log_index=logs-2025.03.11/*.txt")
    assert action == {
        "index": {"_index": "logs-2025.03.11", "_id": by_hand.doc_id(log_event)}
    }
    assert (document["@timestamp"], document["extra"]) == (
        log_event["timestamp"],
        log_event["extra"],
    )
    assert document["message"] == "two\nlines" and "latency_ms" not in document


def test_query_prints_results_and_rejects_unknown_name(run, odd_dir, capsys):
    run(f"query archive_error_rates {odd_dir}")
    assert "edge-gateway" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run(f"query no_such_query {odd_dir}")


def test_missing_stores_directory_exits_with_error(run, capsys):
    with pytest.raises(SystemExit):
        run("tail @nowhere")
    assert "no stores under" in capsys.readouterr().err


def test_collect_includes_late_arriving_files(spark, run, tmp_path):
    host_dir = tmp_path / "logs" / "host=node-1"
    host_dir.mkdir(parents=True)
    for age_days in (0, 30):
        log_file = host_dir / f"{age_days}.log"
        mtime = time.time() - age_days * 86_400
        log_file.write_text(json.dumps(record(0)))
        os.utime(log_file, (mtime, mtime))
        run("collect @logs @records @collecting")
    assert read_collected(spark, f"{tmp_path}/records").count() == 2
