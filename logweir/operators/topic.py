"""Offset assignment, decoding and partition audits for topic records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from logweir.functions.sql import exprs, with_exprs
from logweir.operators.ordered import sum_before, with_running_aggregates
from logweir.operators.wire import decode_events, encode_events
from logweir.schemas import NUMBERED_EVENT
from logweir.session import materialize


def assign_partition_offsets(
    records: DataFrame,
    partition_expr: str,
    order_by: Sequence[str],
    next_offsets: Mapping[int, int],
    row_count: int,
) -> DataFrame:
    """Add ``new_partition``, computed from ``partition_expr``, and ``new_offset``, assigned in ``order_by`` order.

    Offsets are contiguous and start at the partition's entry in ``next_offsets``, or 0 if it has none.
    """
    keyed = with_exprs(records, new_partition=partition_expr)
    numbered = with_running_aggregates(
        keyed, ["new_partition"], order_by, row_count, new_offset=sum_before("1")
    )
    base_offsets = ", ".join(
        f"{next_offsets.get(i, 0)}L" for i in range(max(next_offsets, default=0) + 1)
    )
    return with_exprs(
        numbered,
        new_offset=f"new_offset + nvl(get(array({base_offsets}), new_partition), 0)",
    )


def to_numbered_events(records: DataFrame) -> DataFrame:
    """Decode batch or streaming topic records into events, dropping those that fail to decode.

    Arrival order follows the topic: the append time is used as the ingest time, and ``record_id`` is derived from
    the partition and offset.
    """
    decoded = decode_events(records).filter("decode_error IS NULL")
    record_id = "shiftleft(bigint(partition_no), 48) + record_offset"
    return with_exprs(
        decoded, record_id=record_id, ingest_ts_ms="append_ms"
    ).selectExpr(*NUMBERED_EVENT)


def _multi_partition_ids(decoded: DataFrame) -> DataFrame:
    return (
        decoded.filter("decode_error IS NULL")
        .groupBy("correlation_id")
        .agg(
            *exprs(
                "sort_array(collect_set(partition_no)) AS partitions",
                "count(*) AS records",
            )
        )
        .filter("size(partitions) > 1")
        .selectExpr(
            "correlation_id",
            "size(partitions) AS n_partitions",
            "partitions",
            "records",
        )
    )


def split_key_audit(records: DataFrame) -> DataFrame:
    """Return the correlation ids that span multiple partitions and therefore have no ordering guarantee."""
    return _multi_partition_ids(
        decode_events(records.select("partition_no", "payload"), ["correlation_id"])
    )


def topic_distribution(records: DataFrame) -> DataFrame:
    """Count decoded records by partition and by service, as ``(dimension, value, n)`` rows.

    The ``decoded``, ``undecodable`` and ``split_ids`` totals are always included, even for an empty topic.
    The topic is decoded only once.
    """
    decoded = decode_events(
        records.select("partition_no", "payload"), ["service_name", "correlation_id"]
    )
    decoded = materialize(decoded.drop("payload", "raw_len"))
    labels = """if(decode_error IS NULL,
        array(('partition', string(partition_no)), ('service', concat(service_name)), ('total', 'decoded')),
        array(('total', 'undecodable')))"""
    default_totals = [
        ("total", name, 0) for name in ("decoded", "undecodable", "split_ids")
    ]
    return (
        decoded.selectExpr(f"inline({labels}) AS (dimension, value)", "1 AS n")
        .union(_multi_partition_ids(decoded).selectExpr("'total'", "'split_ids'", "1"))
        .union(
            records.sparkSession.sql(f"VALUES {', '.join(map(str, default_totals))}")
        )
        .groupBy("dimension", "value")
        .agg(*exprs("sum(n) AS n"))
    )


def wire_savings(events: DataFrame) -> DataFrame:
    """Compare JSON line size (``line_len``) with encoded payload size, in bytes per service."""
    encoded = encode_events(with_exprs(events, service="service_name"))
    return encoded.groupBy(*exprs("service AS service_name")).agg(
        *exprs(
            "count(*) AS logs",
            "sum(line_len) AS json_bytes",
            "sum(raw_len) AS wire_bytes",
            "max(raw_len) AS largest_payload",
            "sum(line_len) / sum(raw_len) AS ratio",
        )
    )
