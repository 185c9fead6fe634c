"""Run streaming jobs by replaying recorded tables in batches, restarting the job between batches."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.numbers import floor_to
from logweir.functions.times import MINUTE, to_epoch_ms
from logweir.jobs.alerting import AlertingPipeline
from logweir.jobs.backfill import rewind
from logweir.jobs.recovery_drill import fail_before_checkpoint_commit
from logweir.operators.dead_letters import INVALID, LATE
from logweir.operators.joins import merge_counts
from logweir.operators.metrics import SLIDING, TUMBLING, WindowKind, with_epoch_bounds
from logweir.schemas import MEASURES, METRIC_KEY
from logweir.session import materialize, scratch_folder
from logweir.sources.replay import stream_in_chunks, compute_chunk_boundaries, replay
from logweir.sources.search_bulk import daily_index
from logweir.sources.stores import (
    Archive,
    DeadLetterStore,
    MetricsStore,
    SearchStore,
    Stores,
)
from logweir.sources.tables import read_table
from logweir.sources.topic import DeadLetterTopic
from logweir.streaming.alerts import AlertMonitor
from logweir.streaming.areas import AreaErrorAggregator
from logweir.streaming.job import StreamJob
from logweir.streaming.processor import EventProcessor, TopicProcessor
from logweir.streaming.rates import ProcessingRate
from logweir.streaming.requests import TraceAssembler, UnansweredRequests
from logweir.streaming.sinks import Archiver, MetricsWriter, SearchIndexer
from logweir.streaming.watermarked import WatermarkedMetricsJob
from logweir.streaming.windows import (
    LateEventMonitor,
    WindowCorrections,
    WindowMetricsJob,
)


def _create_stream_paths(spark: SparkSession, job_name: str) -> tuple[str, str]:
    base_dir = scratch_folder(spark, job_name)
    return f"{base_dir}/target", f"{base_dir}/checkpoint"


def _replay_table(
    job: StreamJob,
    data_dir: str,
    table: str = "log_events",
    arrival_column: str = "ingest_ts_ms",
) -> None:
    source_df = read_table(job.spark, data_dir, table).selectExpr(*job.reads)
    replay(source_df, arrival_column, scratch_folder(job.spark, "inbox"), job.start)


def process_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the topic processor and return each store's record counts per service and minute.

    Invalid records have no service or minute, so they are counted under service '' and minute 0.
    """
    target, checkpoint = _create_stream_paths(spark, "processor")
    stores = Stores.under(spark, target)
    _replay_table(
        TopicProcessor(stores, checkpoint), data_dir, "topic_records", "append_ms"
    )
    minute_expr = f"{floor_to('event_time_ms', MINUTE)} AS minute_ms"
    tumbling_metrics = stores.metrics.read().filter(TUMBLING.selector)
    invalid_records = stores.dead_letters.read_kind(INVALID)
    return merge_counts(
        ["service_name", "minute_ms"],
        stores.archive.read().selectExpr("service_name", minute_expr, "1 AS archived"),
        stores.search.read().selectExpr("service_name", minute_expr, "1 AS documents"),
        stores.dead_letters.read_kind(LATE).selectExpr(
            "service AS service_name", minute_expr, "1 AS dead_letters"
        ),
        invalid_records.selectExpr(
            "'' AS service_name", "0 AS minute_ms", "count(*) AS dead_letters"
        ),
        tumbling_metrics.selectExpr(
            "service_name",
            "unix_millis(window_start) AS minute_ms",
            "count",
            "error_count",
        ),
    )


def topic_to_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the topic processor with error-rate alerting on its metrics and return the incidents."""
    target, checkpoint = _create_stream_paths(spark, "alerting")
    stores = Stores.under(spark, target, search=False, archive=False)
    pipeline = AlertingPipeline(stores, target, checkpoint, windows=[TUMBLING])
    records = read_table(spark, data_dir, "topic_records")
    for stream in stream_in_chunks(
        records,
        "append_ms",
        compute_chunk_boundaries(records, "append_ms"),
        scratch_folder(spark, "inbox"),
    ):
        pipeline.run(stream)
    pipeline.monitor.finish()
    return pipeline.monitor.incidents.read().drop("day", "severity")


def rewind_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic, backfill it in full, and return each window's metrics with its original streaming count."""
    target, checkpoint = _create_stream_paths(spark, "rewind")
    stores = Stores.under(spark, target)
    _replay_table(
        TopicProcessor(stores, checkpoint), data_dir, "topic_records", "append_ms"
    )
    live_counts = materialize(
        stores.metrics.read().selectExpr(*METRIC_KEY, "count AS live_count")
    )
    rewind(read_table(spark, data_dir, "topic_records"), stores)
    return with_epoch_bounds(
        stores.metrics.read().join(live_counts, list(METRIC_KEY), "left")
    ).selectExpr(
        "service_name",
        "window_type",
        "window_start_ms",
        "nvl(live_count, 0) AS live_count",
        *MEASURES,
    )


def publish_dead_letter_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the processor's invalid and late records to a dead-letter topic, then read and parse them."""
    target, checkpoint = _create_stream_paths(spark, "dead-letter-topic")
    topic = DeadLetterTopic(spark, target)
    _replay_table(
        TopicProcessor(Stores(topic), checkpoint, windows=[TUMBLING]),
        data_dir,
        "topic_records",
        "append_ms",
    )
    late_event_exprs = [
        f"if(kind = '{LATE}', {column}, NULL) AS {column}"
        for column in ("service", "cid", "event_time_ms")
    ]
    return topic.letters().selectExpr(
        "partition_no",
        "record_offset",
        "reason",
        "raw_len",
        "detail",
        *late_event_exprs,
    )


def resume_after_stop(
    spark: SparkSession, data_dir: str, stop_at: str = "2025-03-11T00:00Z"
) -> DataFrame:
    """Crash the processor between a batch write and its checkpoint commit, restart it, and count the stored records."""
    target, checkpoint = _create_stream_paths(spark, "recovery")
    events = read_table(spark, data_dir, "log_events")
    stop_ms = to_epoch_ms(stop_at)
    boundaries_before = compute_chunk_boundaries(
        events.filter(f"ingest_ts_ms < {stop_ms}"), "ingest_ts_ms", stretches=2
    )
    boundaries_after = compute_chunk_boundaries(
        events.filter(f"ingest_ts_ms > {stop_ms}"), "ingest_ts_ms", stretches=1
    )
    chunk_streams = stream_in_chunks(
        events,
        "ingest_ts_ms",
        [*boundaries_before, stop_ms, *boundaries_after],
        scratch_folder(spark, "inbox"),
    )

    initial_job = EventProcessor(
        Stores.under(spark, target), checkpoint, windows=[TUMBLING]
    )
    for stream in islice(chunk_streams, len(boundaries_before)):
        initial_job.start(stream).awaitTermination()
    fail_before_checkpoint_commit(initial_job, next(chunk_streams))

    stores = Stores.under(spark, target)
    restarted_job = EventProcessor(stores, checkpoint, windows=[TUMBLING])
    for stream in chunk_streams:
        restarted_job.start(stream).awaitTermination()
    dead_letter_flags = [f"int(kind = '{kind}') AS {kind}" for kind in (INVALID, LATE)]
    return merge_counts(
        ["service_name"],
        stores.dead_letters.read().selectExpr(
            "service AS service_name", *dead_letter_flags
        ),
        stores.archive.read().selectExpr("service_name", "1 AS archived"),
        stores.search.read().selectExpr("service_name", "1 AS documents"),
        stores.metrics.read().selectExpr(
            "service_name", "1 AS windows", "count AS metric_count"
        ),
    )


def _select_window_metrics(metrics: DataFrame) -> DataFrame:
    return with_epoch_bounds(metrics).selectExpr(
        "service_name", "window_start_ms", "window_end_ms", *MEASURES
    )


def _run_window_metrics(
    spark: SparkSession, data_dir: str, window_kind: WindowKind
) -> DataFrame:
    target, checkpoint = _create_stream_paths(spark, "metrics")
    job = WindowMetricsJob(MetricsStore(spark, target), checkpoint, [window_kind])
    _replay_table(job, data_dir)
    return _select_window_metrics(job.store.read())


def stream_tumbling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one-minute metrics per service with a 5 s watermark delay and a further 30 s of allowed lateness."""
    return _run_window_metrics(spark, data_dir, TUMBLING)


def stream_sliding_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream error rate and latency over one-minute windows sliding every ten seconds, with no allowed lateness."""
    return _run_window_metrics(spark, data_dir, SLIDING)


def stream_archive_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive in event-time order and compute one-minute metrics using Spark's built-in watermark."""
    target, checkpoint = _create_stream_paths(spark, "metrics")
    job = WatermarkedMetricsJob(MetricsStore(spark, target), checkpoint)
    _replay_table(job, data_dir, "log_archive", "event_time_ms")
    return _select_window_metrics(job.totals.read())


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every event that arrived too late for its one-minute window."""
    target, checkpoint = _create_stream_paths(spark, "late-events")
    job = LateEventMonitor(DeadLetterStore(spark, target), checkpoint)
    _replay_table(job, data_dir)
    return job.dead_letters.read().select(
        "record_id", "reason", "service", "cid", "event_time_ms", "behind_ms"
    )


def stream_window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log corrected totals whenever an event within the allowed lateness updates a window the watermark has passed."""
    job = WindowCorrections(spark, *_create_stream_paths(spark, "corrections"))
    _replay_table(job, data_dir)
    return job.change_log.read().drop("day")


def stream_hourly_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid logs into the hourly archive with exactly-once semantics and read them back."""
    target, checkpoint = _create_stream_paths(spark, "archive")
    job = Archiver(Archive(spark, target), checkpoint)
    _replay_table(job, data_dir)
    passthrough_columns = [
        "event_time_ms",
        "service_name",
        "level",
        "correlation_id",
        "message",
        "status_class",
        "region",
    ]
    extra_key_count_expr = "array_size(json_object_keys(extra_json)) AS extra_keys"
    return job.archive.read().selectExpr(
        "log_hour", *passthrough_columns, "extra_json", extra_key_count_expr
    )


def upsert_search_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed logs into the existing search store, deduplicating retries, and return its contents."""
    target, checkpoint = _create_stream_paths(spark, "search")
    store = SearchStore(spark, target)
    store.write(read_table(spark, data_dir, "search_docs"))
    _replay_table(SearchIndexer(store, checkpoint, clock="ingest_ts_ms"), data_dir)
    index_expr = f"{daily_index('event_time_ms')} AS log_index"
    return store.read().selectExpr(
        "doc_id",
        index_expr,
        "event_time_ms",
        "level",
        "message",
        "host",
        "processing_ts_ms",
    )


def upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed window results and corrections into the metrics store and return its contents."""
    target, checkpoint = _create_stream_paths(spark, "metrics")
    job = MetricsWriter(MetricsStore(spark, target), checkpoint)
    _replay_table(job, data_dir, "metric_writes", "write_id")
    stored_metrics = with_epoch_bounds(job.store.read())
    return stored_metrics.selectExpr(
        "service_name", "window_type", "window_start_ms", "window_end_ms", *MEASURES
    )


def stream_alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the error-rate alert on streaming metrics and record when each incident fired and was resolved."""
    job = AlertMonitor(spark, *_create_stream_paths(spark, "incidents"))
    _replay_table(job, data_dir, "metric_writes", "written_ms")
    job.finish()
    return job.incidents.read().drop("day")


def stream_trace_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble request traces from the log stream, closing each after 30 seconds of inactivity."""
    job = TraceAssembler(spark, *_create_stream_paths(spark, "traces"))
    _replay_table(job, data_dir)
    job.finish()
    return job.traces.read().drop("day")


def stream_unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gateway requests in the log stream that did not complete within ten seconds."""
    job = UnansweredRequests(spark, *_create_stream_paths(spark, "unanswered"))
    _replay_table(job, data_dir)
    job.finish()
    return job.reports.read().drop("day")


def stream_area_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming events with their area and count errors per area in five-minute windows."""
    job = AreaErrorAggregator(
        read_table(spark, data_dir, "region_sites"),
        *_create_stream_paths(spark, "areas"),
    )
    _replay_table(job, data_dir)
    return job.totals.read().drop("day")


def stream_processing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the processing rate from a stream of polled counters, handling counter resets."""
    job = ProcessingRate(spark, *_create_stream_paths(spark, "rates"))
    _replay_table(job, data_dir, "health_polls", "sample_ms")
    return job.rates.read().drop("day")
