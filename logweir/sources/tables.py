"""Readers for recorded tables, each stored as a Parquet dataset at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir import schemas
from logweir.sources.files import Folder

TABLE_SCHEMAS: dict[str, schemas.Schema] = {
    "log_lines": schemas.LOG_LINE,
    "shipper_batches": schemas.POSTED_BATCH,
    "topic_records": schemas.TOPIC_RECORD,
    "log_events": schemas.NUMBERED_EVENT,
    "log_archive": schemas.ARCHIVE_ROW,
    "search_docs": schemas.SEARCH_DOC,
    "trace_lookups": schemas.TRACE_LOOKUP,
    "metric_writes": schemas.METRIC_WRITE,
    "health_polls": schemas.HEALTH_POLL,
    "load_requests": schemas.LOAD_REQUEST,
    "bench_samples": schemas.BENCH_SAMPLE,
    "region_sites": schemas.REGION_SITE,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a recorded table with its declared schema."""
    return spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{folder}/{name}.parquet"
    )


def read_table_if_present(
    spark: SparkSession, folder: str, name: str
) -> DataFrame | None:
    """Read a recorded table, or return ``None`` if it does not exist in ``folder``."""
    return (
        read_table(spark, folder, name)
        if Folder(spark, folder).exists(f"{name}.parquet")
        else None
    )
