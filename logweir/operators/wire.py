"""Serialization of event DataFrames to and from the binary wire format, a proto3 message.

Spark's built-in Protobuf functions need a connector that the standard distribution lacks. If it is on the classpath,
set ``spark.logweir.protobufConnector`` to ``true`` to run entirely in the JVM; that code path is untested. Otherwise
Arrow UDFs process each batch with the ``protobuf`` package, and only the required columns are sent to Python.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from operator import attrgetter
from typing import Iterator

import pyarrow as pa
from google.protobuf import descriptor_pb2
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.protobuf.functions import from_protobuf, to_protobuf
from pyspark.sql.types import StructType

from logweir.functions.sql import with_exprs
from logweir.schemas import EVENT, to_ddl

PARSE_ERROR = "protobuf_parse_error"
CONNECTOR_SETTING = "spark.logweir.protobufConnector"

_MESSAGE_NAME = "Event"

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def descriptor_set(extra_as_map: bool = True) -> bytes:
    """Build the serialized event descriptor set. Maps and repeated key-value entries have the same wire format."""
    field = descriptor_pb2.FieldDescriptorProto
    scalars = {
        "string": field.TYPE_STRING,
        "int": field.TYPE_INT32,
        "bigint": field.TYPE_INT64,
    }
    scalars["double"] = field.TYPE_DOUBLE
    file_proto = descriptor_pb2.FileDescriptorProto(name="event.proto", syntax="proto3")
    event = file_proto.message_type.add(name=_MESSAGE_NAME)
    entry = event.nested_type.add(
        name="ExtraEntry", options={"map_entry": extra_as_map}
    )
    entry.field.add(name="key", number=1, type=field.TYPE_STRING)
    entry.field.add(name="value", number=2, type=field.TYPE_STRING)
    map_spec = {
        "label": field.LABEL_REPEATED,
        "type": field.TYPE_MESSAGE,
        "type_name": f".{_MESSAGE_NAME}.ExtraEntry",
    }
    for tag, (name, sql_type) in enumerate(EVENT.items(), start=1):
        event.field.add(
            name=name,
            number=tag,
            **({"type": scalars[sql_type]} if sql_type in scalars else map_spec),
        )
    return descriptor_pb2.FileDescriptorSet(file=[file_proto]).SerializeToString()


def _message_class(descriptors: bytes) -> type:
    from google.protobuf import descriptor_pb2, message_factory

    return message_factory.GetMessages(
        descriptor_pb2.FileDescriptorSet.FromString(descriptors).file
    )[_MESSAGE_NAME]


def _has_connector(df: DataFrame) -> bool:
    return df.sparkSession.conf.get(CONNECTOR_SETTING, "false") == "true"


def _with_raw_len(records: DataFrame) -> DataFrame:
    return with_exprs(records, raw_len="nvl(octet_length(payload), 0)")


def _to_python_values(column: pa.Array) -> list:
    if not pa.types.is_map(column.type):
        return (
            column.to_pylist()
            if column.null_count
            else column.to_numpy(zero_copy_only=False).tolist()
        )
    pairs = list(
        zip(
            _to_python_values(column.keys),
            _to_python_values(column.items.fill_null("")),
        )
    )
    offsets = column.offsets.to_numpy().tolist()
    return [dict(pairs[start:end]) for start, end in zip(offsets, offsets[1:])]


def encode_events(events: DataFrame) -> DataFrame:
    """Replace the event fields with ``record_key`` (the UTF-8 correlation id), ``payload`` and ``raw_len``."""
    # Normalize -0.0 to 0.0: proto3 omits zeros from the payload, but the encoder would write a negative zero.
    keyed = with_exprs(
        events,
        record_key="binary(correlation_id)",
        latency_ms="if(latency_ms = 0, 0d, latency_ms)",
    )
    event = F.expr(f"struct({', '.join(EVENT)})")
    if _has_connector(events):
        payload = to_protobuf(
            event, _MESSAGE_NAME, binaryDescriptorSet=descriptor_set()
        )
    else:
        payload = _encode_with_udf(event)
    return _with_raw_len(keyed.withColumn("payload", payload).drop(*EVENT))


def _encode_with_udf(event: Column) -> Column:
    descriptors = descriptor_set()

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        message_cls = _message_class(descriptors)
        for events in batches:
            rows = zip(*map(_to_python_values, events.flatten()))
            payloads = [
                message_cls(**dict(zip(EVENT, row))).SerializeToString(
                    deterministic=True
                )
                for row in rows
            ]
            yield pa.array(payloads, pa.binary())

    return F.arrow_udf(encode, "binary").asNondeterministic()(event)


def decode_events(
    records: DataFrame, fields: Sequence[str] = tuple(EVENT)
) -> DataFrame:
    """Decode the given event ``fields`` from ``payload``, and add ``raw_len`` and ``decode_error``.

    Malformed payloads never fail the job: their fields are null and ``decode_error`` is set. Catalyst cannot
    prune the output of a Python UDF, so request only the fields you need.
    """
    if _has_connector(records):
        options = {"mode": "PERMISSIVE", "emit.default.values": "true"}
        event = from_protobuf(
            "payload",
            _MESSAGE_NAME,
            options=options,
            binaryDescriptorSet=descriptor_set(),
        )
    else:
        event = _decode_with_udf(fields)
    error_expr = f"if(_event IS NULL, '{PARSE_ERROR}', NULL) AS decode_error"
    decoded = records.withColumn("_event", event)
    return _with_raw_len(
        decoded.selectExpr(
            "* EXCEPT (_event)", error_expr, *(f"_event.{name}" for name in fields)
        )
    )


def _decode_with_udf(fields: Sequence[str]) -> Column:
    schema = StructType.fromDDL(to_ddl({name: EVENT[name] for name in fields}))
    arrow_fields = list(to_arrow_schema(schema))
    descriptors = descriptor_set(extra_as_map=False)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from google.protobuf.message import DecodeError

        message_cls = _message_class(descriptors)
        error_sentinel = message_cls()

        def parse(payload: bytes | None) -> object:
            try:
                return (
                    error_sentinel
                    if payload is None
                    else message_cls.FromString(payload)
                )
            except (DecodeError, UnicodeDecodeError):
                return error_sentinel

        for payloads in batches:
            events = list(map(parse, payloads.to_numpy(zero_copy_only=False)))
            columns = [
                pa.array(_field_values(events, field.name), field.type)
                for field in arrow_fields
            ]
            error_mask = pa.array(
                [event is error_sentinel for event in events], pa.bool_()
            )
            yield pa.StructArray.from_arrays(
                columns, fields=arrow_fields, mask=error_mask
            )

    # Mark the UDF nondeterministic so Catalyst does not inline it into each downstream filter and reparse the payload.
    return F.arrow_udf(decode, schema).asNondeterministic()("payload")


def _field_values(events: list, name: str) -> list:
    values = map(attrgetter(name), events)
    return (
        [{pair.key: pair.value for pair in pairs} for pairs in values]
        if name == "extra"
        else list(values)
    )
