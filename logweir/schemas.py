"""Record schemas, as mappings from column name to Spark SQL type. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

# Placeholder correlation ID for logs written outside a request.
NO_CORRELATION_ID = "-"

# The service that logs the start and end of every request.
GATEWAY_SERVICE = "edge-gateway"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


# A log event in wire format. Field order matches the wire tags, 1 to 14.
EVENT: Schema = {
    "timestamp": "string",
    "service_name": "string",
    "level": "string",
    "correlation_id": "string",
    "message": "string",
    "status_code": "int",
    "latency_ms": "double",
    "region": "string",
    "endpoint": "string",
    "user_id": "string",
    "host": "string",
    "collector": "string",
    "ingest_ts_ms": "bigint",
    "extra": "map<string,string>",
}

NUMBERED_EVENT: Schema = {"record_id": "bigint", **EVENT}
EVENT_ARRIVAL_ORDER = ("ingest_ts_ms", "record_id")

TOPIC_RECORD: Schema = {
    "record_offset": "bigint",
    "partition_no": "int",
    "append_ms": "bigint",
    "record_key": "binary",
    "payload": "binary",
}
TOPIC_ARRIVAL_ORDER = ("append_ms", "partition_no", "record_offset")

STORED_LOG: Schema = {
    "timestamp": "string",
    "event_time_ms": "bigint",
    "service_name": "string",
    "level": "string",
    "correlation_id": "string",
    "message": "string",
    "status_code": "int",
    "status_class": "string",
    "latency_ms": "double",
    "region": "string",
    "endpoint": "string",
    "user_id": "string",
    "host": "string",
    "processing_ts_ms": "bigint",
}
ARCHIVE_ROW: Schema = {**STORED_LOG, "extra_json": "string"}
SEARCH_DOC: Schema = {"doc_id": "string", **STORED_LOG, "extra": "map<string,string>"}

MEASURES: Schema = {
    "count": "bigint",
    "error_count": "bigint",
    "warn_count": "bigint",
    "error_rate": "double",
    "avg_latency_ms": "double",
    "max_latency_ms": "double",
}
METRIC: Schema = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "service_name": "string",
    "window_type": "string",
    **MEASURES,
}
# Highest-cardinality column first: Spark sorts fastest when the leading column resolves the comparison.
METRIC_KEY = ("window_start", "service_name", "window_type")
METRIC_WRITE: Schema = {"write_id": "bigint", "written_ms": "bigint", **METRIC}

# Invalid and late records share one schema; columns that apply only to the other kind are null.
DEAD_LETTER: Schema = {
    "kind": "string",
    "reason": "string",
    "service": "string",
    "cid": "string",
    "host": "string",
    "ingest_ts_ms": "bigint",
    "record_id": "bigint",
    "partition_no": "int",
    "record_offset": "bigint",
    "raw_len": "int",
    "detail": "string",
    "payload": "binary",
    "event": f"struct<{to_ddl(EVENT)}>",
    "event_time_ms": "bigint",
    "behind_ms": "bigint",
}

HEALTH_POLL: Schema = {
    "poll_id": "bigint",
    "deployment": "string",
    "sample_ms": "bigint",
    "offsets": "array<struct<partition_no int, end_offset bigint, committed_offset bigint>>",
    "stages": "array<struct<stage string, read_records bigint>>",
}

LOG_LINE: Schema = {
    "line_id": "bigint",
    "host": "string",
    "file_name": "string",
    "read_ms": "bigint",
    "line": "string",
}

POSTED_BATCH: Schema = {
    "batch_id": "bigint",
    "shipper": "string",
    "received_ms": "bigint",
    "body": "string",
}

TRACE_LOOKUP: Schema = {
    "lookup_id": "bigint",
    "asked_ms": "bigint",
    "correlation_id": "string",
}

LOAD_REQUEST: Schema = {
    "request_id": "bigint",
    "run_id": "bigint",
    "sent_ms": "bigint",
    "completed_ms": "bigint",
    "status_code": "int",
    "latency_ms": "double",
}

BENCH_SAMPLE: Schema = {
    "sample_id": "bigint",
    "bench_id": "bigint",
    "sample_ms": "bigint",
    "phase": "string",
    "target_rps": "double",
    "ingest_rate": "double",
    "processing_rate": "double",
    "consumer_lag": "bigint",
    "processing_lag_ms": "bigint",
}

REGION_SITE: Schema = {"region": "string", "area": "string", "datacenter": "string"}
