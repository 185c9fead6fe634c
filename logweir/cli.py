"""The command line: ``python -m logweir <command>``, or the same through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logweir import schemas
from logweir.functions.times import DAY, to_epoch_ms
from logweir.jobs.alerting import AlertingPipeline
from logweir.jobs.backfill import backfill, restore_search, rewind
from logweir.jobs.health_poll import POLLS_LAYOUT, poll_deployment
from logweir.jobs.ingest import FileIngest, reconcile_line_counts
from logweir.jobs.maintenance import apply_retention
from logweir.jobs.quarantine import count_quarantined_by_reason, replay_letters
from logweir.jobs.shipper import POST_HEADERS, Shipper, ship_collected
from logweir.operators import alerts, dashboards, health, records, search, traces
from logweir.operators.enrichment import DEBUG_KEEP_RATE
from logweir.operators.topic import to_numbered_events
from logweir.plans import named_queries
from logweir.session import build_session
from logweir.sources.files import Folder
from logweir.sources.log_files import file_stream_reader, write_service_logs
from logweir.sources.search_bulk import write_bulk_requests
from logweir.sources.stores import Stores, read_external_archive
from logweir.sources.table import Batch, Table
from logweir.sources.topic import (
    DeadLetterTopic,
    Topic,
    publish_to_kafka,
    stream_kafka_topic,
)
from logweir.streaming.alerts import INCIDENTS_LAYOUT, AlertMonitor
from logweir.streaming.collector import start_collector, stream_collected
from logweir.streaming.processor import PolledProcessor
from logweir.streaming.rates import ProcessingRate
from logweir.streaming.requests import TraceAssembler, UnansweredRequests
from logweir.streaming.windows import WindowCorrections

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]

# Each live monitor's job, and the layout of the rows that it follows.
STREAMING_MONITORS = {
    "incidents": (AlertMonitor, schemas.METRIC_WRITE),
    "traces": (TraceAssembler, schemas.NUMBERED_EVENT),
    "unanswered": (UnansweredRequests, schemas.NUMBERED_EVENT),
    "corrections": (WindowCorrections, schemas.NUMBERED_EVENT),
    "rates": (ProcessingRate, schemas.HEALTH_POLL),
}


def _collect(spark: SparkSession, options: Options) -> None:
    """Follow log files, and write their lines as tagged, masked JSON records."""
    pace = {"interval": options.interval, "max_files_per_batch": options.max_files}
    start_collector(
        spark, options.logs, options.records, options.checkpoint, **pace
    ).awaitTermination()


def _read_parquet_stream(
    spark: SparkSession, options: Options, folder: str, schema: schemas.Schema
) -> DataFrame:
    return (
        file_stream_reader(spark, options.max_files)
        .schema(schemas.to_ddl(schema))
        .parquet(folder)
    )


def _ship(spark: SparkSession, options: Options) -> None:
    """Publish a folder of posted batches, or of collected records, to a topic folder."""
    if options.collected:
        job = Shipper(
            Topic(spark, options.topic, options.partitions),
            options.checkpoint,
            ship_collected,
        )
        source = stream_collected(spark, options.source, options.max_files)
    else:
        job = Shipper(
            Topic(spark, options.topic, options.partitions, POST_HEADERS),
            options.checkpoint,
        )
        source = _read_parquet_stream(
            spark, options, options.source, schemas.POSTED_BATCH
        )

    def forward(_: Batch) -> None:
        publish_to_kafka(
            job.topic.read(last_only=True), options.kafka, options.kafka_topic
        )

    job.start(
        source, options.interval, after_batch=forward if options.kafka else None
    ).awaitTermination()


def _process(spark: SparkSession, options: Options) -> None:
    """Fan the log topic out to search, archive, metrics and dead letters, and optionally run the alert on it."""
    stores = Stores.under(
        spark, options.stores, options.search, options.archive, options.metrics
    )
    if options.dead_letter_topic:
        stores = replace(
            stores, dead_letters=DeadLetterTopic(spark, options.dead_letter_topic)
        )

    def tidy(batch: Batch) -> None:
        if (batch.number + 1) % options.fold_every == 0:
            for table in stores.tables():
                table.fold()

    if options.topic:
        source = Topic(spark, options.topic).stream()
    elif options.kafka:
        source = stream_kafka_topic(
            spark, options.kafka, options.kafka_topic, options.max_records
        )
    else:
        source = _read_parquet_stream(
            spark, options, options.records, schemas.TOPIC_RECORD
        )
    settings = {
        "debug_keep_rate": options.debug_keep_rate,
        "max_ahead_ms": options.max_ahead_ms,
    }
    if options.alert:
        AlertingPipeline(stores, options.stores, options.checkpoint, **settings).run(
            source, options.interval, tidy
        )
    else:
        PolledProcessor(stores, options.checkpoint, **settings).start(
            source, options.interval, tidy
        ).awaitTermination()


def _watch(spark: SparkSession, options: Options) -> None:
    """Run a live monitor on a folder of arriving Parquet files, or on the events of a topic folder."""
    monitor, schema = STREAMING_MONITORS[options.monitor]
    if not options.topic:
        source = _read_parquet_stream(spark, options, options.source, schema)
    elif schema == schemas.NUMBERED_EVENT:
        source = to_numbered_events(Topic(spark, options.source).stream())
    else:
        raise ValueError(
            f"The monitor '{options.monitor}' does not follow events, so it cannot read a topic."
        )
    monitor(spark, options.target, options.checkpoint).start(
        source, options.interval
    ).awaitTermination()


def _ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Load new log files straight into the stores, and account for every line."""
    stores = Stores.under(spark, options.stores)
    job = FileIngest(
        stores,
        f"{options.stores}/line_counts",
        options.checkpoint,
        options.debug_keep_rate,
    )
    job.run(options.logs, options.max_files)
    return reconcile_line_counts(job.line_counts.read(), stores.archive.read())


def _backfill(spark: SparkSession, options: Options) -> None:
    """Reprocess a time range into the stores, from a folder of events or from a topic folder."""
    if options.topic:
        events = to_numbered_events(Topic(spark, options.source).read())
    else:
        events = spark.read.schema(schemas.to_ddl(schemas.NUMBERED_EVENT)).parquet(
            options.source
        )
    backfill(
        events,
        Stores.under(spark, options.stores),
        options.start,
        options.end,
        options.debug_keep_rate,
    )


def _rewind(spark: SparkSession, options: Options) -> None:
    """Reprocess a whole topic folder into the stores, with nothing counted as late."""
    rewind(
        Topic(spark, options.topic).read(),
        Stores.under(spark, options.stores),
        options.debug_keep_rate,
    )


def _restore(spark: SparkSession, options: Options) -> None:
    """Refill the search store from the archive."""
    stores = Stores.existing(spark, options.stores)
    restore_search(stores.archive, stores.search, options.days)


def _adopt(spark: SparkSession, options: Options) -> None:
    """Add an existing Parquet archive, in folders of any shape, to the archive."""
    archive = Stores.under(spark, options.stores).archive
    archive.write(
        read_external_archive(spark, options.folder),
        Batch(Folder(spark, options.folder).uri, 0),
    )


def _replay(spark: SparkSession, options: Options) -> DataFrame:
    """Repair quarantined events, store those that recover, and count the rest."""
    stores = Stores.existing(spark, options.stores)
    replay_letters(stores, days=options.days)
    return count_quarantined_by_reason(stores.dead_letters)


def _compact(spark: SparkSession, options: Options) -> None:
    """Fold each partition's commits into few ordered files."""
    for table in Stores.existing(spark, options.stores).tables():
        table.compact()


def _retain(spark: SparkSession, options: Options) -> DataFrame:
    """Drop expired days from the search and metrics stores."""
    stores = Stores.existing(spark, options.stores)
    return apply_retention(
        stores, options.as_of, options.search_days, options.metrics_days
    )


def _unused(spark: SparkSession, options: Options) -> None:
    """List the paths that compaction, retention or a crash left behind, for deletion."""
    for table in Stores.existing(spark, options.stores).tables():
        for path in table.unused_folders():
            print(path)


def _trace(spark: SparkSession, options: Options) -> DataFrame:
    """Follow one request across all services."""
    stores = Stores.existing(spark, options.stores)
    request = {"correlation_id": options.correlation_id}
    if options.cold:
        archive, near_ms = stores.archive, options.near
        rows = (
            archive.read()
            if near_ms is None
            else archive.read_range(near_ms - DAY, near_ms + DAY)
        )
        steps = traces.full_trace_steps(search.filter_logs(rows, request))
    else:
        steps = traces.trace_steps(stores.search.read_request(options.correlation_id))
    return steps.select(
        "step", "timestamp", "service_name", "level", "status_code", "message"
    ).orderBy("step")


def _tail(spark: SparkSession, options: Options) -> DataFrame:
    """Show the newest logs."""
    return search.tail_logs(
        Stores.existing(spark, options.stores).search.read_newest(options.rows),
        options.rows,
    )


def _search(spark: SparkSession, options: Options) -> DataFrame:
    """Find the logs of a time range by the words of their message, by exact keyword values, or by both."""
    docs = Stores.existing(spark, options.stores).search.read_range(
        options.start, options.end
    )
    terms: dict[str, list[str]] = {}
    for field, _, value in (term.partition("=") for term in options.where):
        terms.setdefault(field, []).append(value)
    found = search.filter_logs(docs, terms)
    return (
        found
        if options.text is None
        else search.search_messages(found, [(options.mode, options.text)])
    )


def _panels(spark: SparkSession, options: Options) -> DataFrame:
    """Give the dashboard's series for a time range."""
    metrics = Stores.existing(spark, options.stores).metrics.read_range(
        options.start, options.end + 1
    )
    return dashboards.get_panel_series(metrics, options.start, options.end).orderBy(
        "panel", "service_name", "time_ms"
    )


def _alerts(spark: SparkSession, options: Options) -> DataFrame:
    """Give each service's alert state at every tick of a time range."""
    rule = alerts.AlertRule(threshold_pct=options.threshold)
    first_ms = options.start - rule.lookback_ms - rule.hold_ms
    states = alerts.compute_alert_states(
        Stores.existing(spark, options.stores).metrics.read_range(
            first_ms, options.end
        ),
        rule,
    )
    return states.filter(
        f"eval_ms >= {options.start} AND eval_ms < {options.end}"
    ).orderBy("eval_ms", "service_name")


def _incidents(spark: SparkSession, options: Options) -> DataFrame:
    """List the incidents that 'process --alert' has recorded."""
    return (
        Table(spark, f"{options.stores}/incidents", INCIDENTS_LAYOUT)
        .read()
        .drop("day")
        .orderBy("pending_ms")
    )


def _health(spark: SparkSession, options: Options) -> DataFrame:
    """Poll a topic folder and the main job, and give one reading of backlog, rates and stores."""
    stores = Stores.under(spark, options.stores)
    polls = Table(spark, f"{options.stores}/health_polls", POLLS_LAYOUT)
    job = PolledProcessor(stores, options.checkpoint)
    now_ms = time.time_ns() // 1_000_000
    polls.write(
        poll_deployment(
            Topic(spark, options.topic), job, options.deployment, time.time_ns(), now_ms
        )
    )
    return health.health_snapshots(
        polls.read(),
        health.service_readings(stores.metrics.read()),
        stores.search.read(),
    )


def _export(spark: SparkSession, options: Options) -> None:
    """Write the documents of a time range as the services' log lines, or as bulk requests for a search server."""
    docs = Stores.existing(spark, options.stores).search.read_range(
        options.start, options.end
    )
    if options.bulk:
        write_bulk_requests(docs, options.folder)
    else:
        write_service_logs(records.render_log_lines(docs), options.folder)


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a named query over a folder of recorded tables."""
    return named_queries()[options.name](spark, options.data_dir)


def _day(text: str) -> str:
    return date.fromisoformat(text).isoformat()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logweir", description="Collect, store and analyse service logs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    paced, live, ranged, shown = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    paced.add_argument(
        "--max-files", type=int, help="the most input files in one batch"
    )
    live.add_argument(
        "--interval", help="keep running, with a batch this often, such as '30 seconds'"
    )
    ranged.add_argument(
        "--start",
        type=to_epoch_ms,
        required=True,
        help="ISO 8601; UTC unless it names a zone",
    )
    ranged.add_argument("--end", type=to_epoch_ms, required=True)
    shown.add_argument("--rows", type=int, default=30, help="how many rows to print")
    shown.add_argument(
        "--output", help="write the whole result as Parquet to this new folder instead"
    )

    def command(
        run: Command, places: str, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        about = inspect.getdoc(run)
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=about, description=about, parents=shared
        )
        added.set_defaults(run=run)
        for place in places.split():
            added.add_argument(place)
        return added

    command(_collect, "logs records checkpoint", paced, live)
    ship = command(_ship, "source topic checkpoint", paced, live)
    ship.add_argument("--partitions", type=int, default=3)
    ship.add_argument(
        "--collected", action="store_true", help="the source is what 'collect' wrote"
    )
    ship.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="also send each batch to Kafka, at least once",
    )

    process = command(_process, "stores checkpoint", paced, live)
    source = process.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic", help="follow a topic folder that 'ship' wrote")
    source.add_argument(
        "--records", help="follow a folder of Parquet files of topic records"
    )
    source.add_argument("--kafka", metavar="SERVERS", help="follow a Kafka topic")
    for brokered in (ship, process):
        brokered.add_argument("--kafka-topic", default="logs")
    process.add_argument(
        "--max-records", type=int, help="the most Kafka records in one batch"
    )
    process.add_argument(
        "--max-ahead-ms",
        type=int,
        help="quarantine events stamped further ahead of their arrival",
    )
    process.add_argument(
        "--fold-every",
        type=int,
        default=50,
        help="merge the stores' new files after so many batches",
    )
    process.add_argument(
        "--dead-letter-topic",
        help="publish dead letters to this topic folder instead of the stores",
    )
    process.add_argument(
        "--alert",
        action="store_true",
        help="also run the error-rate alert, and keep its incidents",
    )
    for store in ("search", "archive", "metrics"):
        process.add_argument(
            f"--{store}", action=argparse.BooleanOptionalAction, default=True
        )

    watch = command(_watch, "source target checkpoint", paced, live)
    watch.add_argument("--monitor", choices=STREAMING_MONITORS, required=True)

    ingest = command(_ingest, "logs stores checkpoint", paced, shown)
    reprocess = command(_backfill, "source stores", ranged)
    for of_events in (watch, reprocess):
        of_events.add_argument(
            "--topic",
            action="store_true",
            help="the source is a topic folder that 'ship' wrote",
        )
    for sampling in (process, ingest, reprocess, command(_rewind, "topic stores")):
        sampling.add_argument("--debug-keep-rate", type=float, default=DEBUG_KEEP_RATE)

    command(_adopt, "folder stores")
    for daily in (command(_replay, "stores", shown), command(_restore, "stores")):
        daily.add_argument(
            "--days",
            nargs="+",
            type=_day,
            metavar="YYYY-MM-DD",
            help="only these UTC days",
        )
    command(_compact, "stores")
    retain = command(_retain, "stores", shown)
    retain.add_argument("--as-of", type=date.fromisoformat, required=True)
    retain.add_argument("--search-days", type=int, required=True)
    retain.add_argument("--metrics-days", type=int, required=True)
    command(_unused, "stores")

    trace = command(_trace, "stores correlation_id", shown)
    trace.add_argument(
        "--cold",
        action="store_true",
        help="use the archive, which has the whole trace however old",
    )
    trace.add_argument(
        "--near",
        type=to_epoch_ms,
        help="read only the archive's hours within a day of this time",
    )
    command(_tail, "stores", shown)
    find = command(_search, "stores", ranged, shown)
    find.add_argument("text", nargs="?")
    find.add_argument("--mode", choices=search.MODES, default="all")
    find.add_argument(
        "--where",
        action="append",
        default=[],
        metavar="FIELD=VALUE",
        help="may be repeated",
    )
    command(_panels, "stores", ranged, shown)
    command(_alerts, "stores", ranged, shown).add_argument(
        "--threshold", type=float, default=2.0, help="in percent"
    )
    command(_incidents, "stores", shown)
    command(_health, "stores topic checkpoint", shown).add_argument(
        "--deployment", default="main"
    )
    command(_export, "stores folder", ranged).add_argument(
        "--bulk", action="store_true"
    )

    query = command(_query, "", shown)
    query.add_argument("name", choices=sorted(named_queries()), metavar="name")
    query.add_argument("data_dir")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, and print or store its result."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig()
    logging.getLogger("logweir").setLevel(logging.INFO)
    try:
        result = options.run(spark or build_session(), options)
    except (FileNotFoundError, ValueError) as mistake:
        parser.error(str(mistake))
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)
