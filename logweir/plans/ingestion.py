"""Log ingestion queries: from files and posted batches, through the topic, to validated and enriched events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.sql import with_exprs
from logweir.jobs.ingest import FileIngest, reconcile_line_counts
from logweir.jobs.quarantine import (
    VALID_RECORDS_LAYOUT,
    quarantine_events,
    quarantine_topic,
)
from logweir.jobs.shipper import POST_HEADERS, Shipper, ship_batches, ship_collected
from logweir.operators import records, topic, wire
from logweir.operators.dead_letters import INVALID, summarize_dead_letters_by_host
from logweir.operators.enrichment import sample_debug, get_valid_logs
from logweir.operators.joins import merge_counts
from logweir.schemas import EVENT, TOPIC_ARRIVAL_ORDER
from logweir.session import job_settings, scratch_folder
from logweir.sources.files import Folder
from logweir.sources.log_files import restore_log_files, write_service_logs
from logweir.sources.replay import split_evenly
from logweir.sources.stores import DeadLetterStore, Stores
from logweir.sources.table import Table
from logweir.sources.tables import read_table
from logweir.sources.topic import Topic
from logweir.streaming.collector import (
    read_collected,
    start_collector,
    stream_collected,
)
from logweir.streaming.processor import TopicProcessor

_FLAT_FIELDS = [name for name in EVENT if name != "extra"]


def _read_line_events(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = records.parse_lines(read_table(spark, data_dir, "log_lines")).filter(
        "record IS NOT NULL"
    )
    return records.lines_to_events(parsed, clock="read_ms")


def collect_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the service log files through the collector, and return its tagged and masked output records.

    The hosts' files arrive in two batches, and the collector is stopped between them.
    """
    folder = scratch_folder(spark, "collector")
    batches = split_evenly(
        read_table(spark, data_dir, "log_lines"), "crc32(host)", parts=2
    )
    with job_settings(spark):
        for lines in batches:
            restore_log_files(lines, f"{folder}/logs")
            start_collector(
                spark, f"{folder}/logs", f"{folder}/records", f"{folder}/checkpoint"
            ).awaitTermination()
    return records.parse_lines(read_collected(spark, f"{folder}/records")).selectExpr(
        *(f"{records.record_text(key)} AS {key}" for key in ("host", "collector")),
        "parsed",
        *(
            f"{records.record_text(key)} AS {key}"
            for key in ("timestamp", "correlation_id", "message", "user_id")
        ),
        f"CASE WHEN NOT parsed THEN {records.record_text('log')} END AS log",
    )


def files_to_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw log files into all stores, and reconcile the line counts per host."""
    folder = scratch_folder(spark, "file-ingest")
    restore_log_files(read_table(spark, data_dir, "log_lines"), f"{folder}/logs")
    job = FileIngest(
        Stores.under(spark, folder), f"{folder}/line_counts", f"{folder}/checkpoint"
    )
    job.run(f"{folder}/logs")
    return reconcile_line_counts(job.line_counts.read(), job.stores.archive.read())


def delivery_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log files through the collector, shipper, topic and processor, and count logs per host at each stage."""
    folder = scratch_folder(spark, "delivery")
    lines = read_table(spark, data_dir, "log_lines")
    logs_dir = f"{folder}/logs"
    records_dir = f"{folder}/records"
    broker = Topic(spark, f"{folder}/topic")
    stores = Stores.under(spark, folder)
    restore_log_files(lines, logs_dir)
    with job_settings(spark):
        start_collector(
            spark, logs_dir, records_dir, f"{folder}/collecting"
        ).awaitTermination()
        shipper = Shipper(broker, f"{folder}/shipping", ship_collected)
        shipper.start(stream_collected(spark, records_dir)).awaitTermination()
        TopicProcessor(stores, f"{folder}/processing").start(
            broker.stream()
        ).awaitTermination()
    return merge_counts(
        ["host"],
        lines.filter("endswith(file_name, '.log')").selectExpr("host", "1 AS lines"),
        read_collected(spark, records_dir).selectExpr(
            "get_json_object(line, '$.host') AS host", "1 AS collected"
        ),
        wire.decode_events(broker.read().select("payload"), ["host"]).selectExpr(
            "host", "1 AS shipped"
        ),
        stores.dead_letters.read_kind(INVALID).selectExpr("host", "1 AS invalid"),
        stores.archive.read().selectExpr("host", "1 AS archived"),
    )


def normalize_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert loosely typed JSON lines to typed events with defaults and masked user ids."""
    return _read_line_events(spark, data_dir).selectExpr("line_id", *_FLAT_FIELDS)


def collect_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line's ``extra`` map into one row per key, with the value as a string."""
    # With a plain explode, Catalyst would infer a filter that builds each map a second time.
    entries = _read_line_events(spark, data_dir).selectExpr(
        "line_id", "explode_outer(extra) AS (extra_key, extra_value)"
    )
    return entries.filter("extra_key IS NOT NULL")


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted and failed records in each posted batch, with running totals per shipper."""
    return records.ingest_counts(read_table(spark, data_dir, "shipper_batches"))


def ship_batches_to_topic(
    spark: SparkSession, data_dir: str, partitions: int = 3
) -> DataFrame:
    """Publish the posted batches as binary events, then read them back from the topic and decode them."""
    folder = scratch_folder(spark, "shipper")
    target = Topic(spark, f"{folder}/topic", partitions, POST_HEADERS)
    ship_result = ship_batches(read_table(spark, data_dir, "shipper_batches"), target)
    Folder(spark, folder).publish_json("shipment.json", ship_result._asdict())
    meta_cols = [*POST_HEADERS, "partition_no", "record_offset"]
    fields = [
        "correlation_id",
        "service_name",
        "timestamp",
        "status_code",
        "ingest_ts_ms",
    ]
    return wire.decode_events(
        target.read().selectExpr(*meta_cols, "payload"), fields
    ).selectExpr(*meta_cols, *fields)


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize every event to the binary wire format, keyed by correlation id."""
    return wire.encode_events(read_table(spark, data_dir, "log_events"))


def wire_size_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare wire format and JSON line sizes per service, for broker capacity planning."""
    events = _read_line_events(spark, data_dir).filter("status_code IS NOT NULL")
    return topic.wire_savings(
        events.selectExpr(*EVENT, "octet_length(line) AS line_len")
    )


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic into typed events, flagging the records that fail to decode."""
    meta_cols = ["partition_no", "record_offset"]
    pairs = "sort_array(transform(map_entries(extra), entry -> concat(entry.key, '=', entry.value))) AS extra_pairs"
    decoded = wire.decode_events(
        read_table(spark, data_dir, "topic_records").selectExpr(*meta_cols, "payload")
    )
    return decoded.selectExpr(
        *meta_cols, "raw_len", "decode_error", *_FLAT_FIELDS, pairs
    )


def verify_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of topic records across partitions and services."""
    return topic.topic_distribution(read_table(spark, data_dir, "topic_records"))


def split_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the correlation ids whose records span multiple partitions."""
    return topic.split_key_audit(read_table(spark, data_dir, "topic_records"))


def repartition_topic(
    spark: SparkSession, data_dir: str, partitions: int = 6
) -> DataFrame:
    """Republish the topic with more partitions, and return each record's old and new partition and offset."""
    header_schema = {"old_partition": "int", "old_offset": "bigint"}
    target = Topic(spark, scratch_folder(spark, "topic"), partitions, header_schema)
    source = read_table(spark, data_dir, "topic_records")
    target.publish(
        with_exprs(source, old_partition="partition_no", old_offset="record_offset"),
        TOPIC_ARRIVAL_ORDER,
    )
    return target.read().selectExpr(
        "old_partition AS partition_no",
        "old_offset AS record_offset",
        "partition_no AS new_partition",
        "record_offset AS new_offset",
        "nvl(octet_length(payload), 0) AS raw_len",
    )


def quarantine_invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every topic record, and return the quarantined records with their first validation error."""
    folder = scratch_folder(spark, "quarantine")
    dead_letters = DeadLetterStore(spark, f"{folder}/dead_letters")
    valid_table = Table(spark, f"{folder}/valid", VALID_RECORDS_LAYOUT)
    quarantine_topic(
        read_table(spark, data_dir, "topic_records"), valid_table, dead_letters
    )
    return dead_letters.read().select(
        "partition_no", "record_offset", "reason", "raw_len", "detail"
    )


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid and late events to one dead-letter store, and summarize them by host and reason."""
    dead_letters = DeadLetterStore(spark, scratch_folder(spark, "dead-letters"))
    quarantine_events(read_table(spark, data_dir, "log_events"), dead_letters)
    return summarize_dead_letters_by_host(dead_letters.read())


def enrich_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid events with event time, status class, default region and processing time."""
    return get_valid_logs(read_table(spark, data_dir, "log_events")).select(
        "record_id",
        "timestamp",
        "event_time_ms",
        "service_name",
        "level",
        "status_class",
        "region",
        "processing_ts_ms",
    )


def sample_debug_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a deterministic 10% sample of DEBUG logs, and all logs at other levels."""
    sampled = sample_debug(get_valid_logs(read_table(spark, data_dir, "log_events")))
    return sampled.select("record_id", "service_name", "correlation_id", "level")


def export_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored logs as JSON lines in the service log format, and return each line with its parsed fields."""
    rendered = records.render_log_lines(read_table(spark, data_dir, "search_docs"))
    write_service_logs(rendered, scratch_folder(spark, "export"))
    return rendered.selectExpr(
        "doc_id",
        "line",
        "json_tuple(line, 'timestamp', 'level', 'message') AS (timestamp, level, message)",
        "sort_array(json_object_keys(line)) AS json_keys",
    )
