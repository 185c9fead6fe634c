"""Log collector: stream service log files and emit tagged, masked JSON records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.records import COLLECTOR, SENSITIVE_FIELDS, collect_records
from logweir.sources.log_files import file_stream_reader, stream_log_lines
from logweir.streaming.job import start_stream


def start_collector(
    spark: SparkSession,
    log_dir: str,
    target: str,
    checkpoint: str,
    collector: str = COLLECTOR,
    sensitive_fields: Sequence[str] = SENSITIVE_FIELDS,
    interval: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Collect logs every ``interval``, or process the available logs and stop if no interval is given.

    There is no shuffle, and Spark's file sink commits each batch exactly once, so a restart produces no duplicates.
    """
    records = collect_records(
        stream_log_lines(spark, log_dir, max_files_per_batch),
        collector,
        sensitive_fields,
    )
    writer = (
        records.selectExpr("value", "string(parsed) AS parsed")
        .writeStream.format("text")
        .partitionBy("parsed")
    )
    return start_stream(spark, writer.option("path", target), checkpoint, interval)


def read_collected(spark: SparkSession, target: str) -> DataFrame:
    """Read committed records. ``line`` is the JSON text; ``parsed`` is true if the source line was a JSON object."""
    is_parsed = "split_part(_metadata.file_path, '/', -2) = 'parsed=true'"
    return spark.read.text(target).selectExpr("value AS line", f"{is_parsed} AS parsed")


def stream_collected(
    spark: SparkSession, target: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream committed records as ``(line, read_ms)`` for a shipper to consume."""
    records = (
        file_stream_reader(spark, max_files_per_batch)
        .schema("value string, parsed string")
        .text(target)
    )
    return records.selectExpr(
        "value AS line", "unix_millis(current_timestamp()) AS read_ms"
    )
