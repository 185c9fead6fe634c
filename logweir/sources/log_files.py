"""Service log files: ``<folder>/host=<host>/<name>.log``, one JSON record per line.

Spark reads each file once, so a file must be complete when it appears: rotate it in under a new name.
A log may also be a ``<name>.log/`` directory of such files. Names in paths are URL-encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from logweir.session import task_count
from logweir.sources.table import gathered

# Jobs cache each micro-batch, so cap its size at 1 TiB when the caller sets no limit.
MAX_BATCH_BYTES = 2**40


def _load_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    text_reader = reader.schema("value string, host string").options(
        basePath=folder, lineSep="\n"
    )
    return text_reader.text(f"{folder}/host=*/*.log").selectExpr(
        "coalesce(try_url_decode(host), host, '') AS host",
        "value AS line",
        "_metadata.file_path",
        "unix_millis(current_timestamp()) AS read_ms",
    )


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all existing log files as one ``(host, line, file_path, read_ms)`` row per line."""
    return _load_lines(spark.read, folder)


def stream_log_lines(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``(host, line, file_path, read_ms)`` rows, reading each log file from the start as it appears."""
    return _load_lines(file_stream_reader(spark, max_files_per_batch), folder)


def file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes a file backlog in bounded micro-batches, oldest first."""
    # By default, Spark silently skips files that arrive more than a week after they were written.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_batch:
        return reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def restore_log_files(lines_df: DataFrame, folder: str) -> None:
    """Write recorded ``(host, file_name, line_id, line)`` rows back to log files, in order, for a collector to ingest.

    Each host's files are merged by extension, since opening a small file costs more than reading it.
    Lines from a high-volume host are split across several files.
    """
    output_df = lines_df.selectExpr(
        "url_encode(host) AS host",
        r"concat('services', url_encode(regexp_extract(file_name, r'\.[^.]*\z', 0))) AS name",
        "line_id",
        "line",
    )
    sort_cols = ("host", "name", "line_id")
    num_tasks = task_count(lines_df.sparkSession)
    sorted_df = (
        output_df.repartitionByRange(num_tasks, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("line_id")
    )
    sorted_df.write.mode("append").partitionBy("host", "name").text(folder)


def write_service_logs(lines_df: DataFrame, folder: str) -> None:
    """Write the ``line`` column as UTF-8 text, partitioned into one ``service=<name>.log`` directory per service."""
    output_df = lines_df.selectExpr(
        "concat(url_encode(service_name), '.log') AS service", "line"
    )
    gathered(output_df, "service", spread=["line"]).write.partitionBy("service").text(
        folder
    )
