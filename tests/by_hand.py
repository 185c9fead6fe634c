"""Row-by-row Python reference implementations for checking Spark logic that SQL cannot express."""

import hashlib
import json
import re
import struct
from datetime import datetime, timedelta, timezone

from logweir.schemas import EVENT

TEXT_KEYS = [
    "timestamp",
    "service_name",
    "level",
    "correlation_id",
    "message",
    "region",
    "endpoint",
    "user_id",
]
KNOWN_KEYS = {*TEXT_KEYS, "status_code", "latency_ms", "host", "collector", "date"}


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def _reject_json_constant(constant):
    raise ValueError(constant)


def load_json(text):
    """Parse strict JSON, returning None if it is malformed."""
    try:
        return json.loads(
            text,
            parse_float=RawJsonNumber,
            parse_int=RawJsonNumber,
            parse_constant=_reject_json_constant,
        )
    except (ValueError, TypeError):
        return None


def load_object(text):
    value = load_json(text)
    return value if isinstance(value, dict) else None


def load_elements(body):
    value = load_json(body)
    return (
        value
        if isinstance(value, list)
        else [value] if isinstance(value, dict) else None
    )


def compact(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(item)}" for key, item in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        str(value)
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def to_text(value, default=None):
    return (
        default
        if value is None
        else str(value) if isinstance(value, str) else compact(value)
    )


def masked(text):
    return text and re.sub("[0-9]", "*", text)


def _parse_number(value, pattern):
    if isinstance(value, RawJsonNumber) or (
        isinstance(value, str) and re.fullmatch(pattern, value)
    ):
        return float(value)
    return float(value is True)


def parse_event(record):
    """Convert a JSON record to an event with typed fields."""
    event = {
        key: to_text(record.get(key), "-" if key == "correlation_id" else "")
        for key in KNOWN_KEYS - {"date"}
    }
    status = _parse_number(record.get("status_code"), "[+-]?[0-9]+")
    event["status_code"] = int(status) if -(2**31) - 1 < status < 2**31 else None
    event["latency_ms"] = _parse_number(
        record.get("latency_ms"), r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    )
    event["extra"] = {
        key: to_text(v)
        for key, v in record.items()
        if key not in KNOWN_KEYS and v is not None
    }
    return event


def event_time(text):
    """Parse a timestamp to epoch milliseconds, returning None if it is malformed."""
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)"
    )
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    if not re.fullmatch(pattern, text, re.ASCII) or abs(
        timestamp.utcoffset()
    ) > timedelta(hours=18):
        return None
    return (timestamp - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(
        milliseconds=1
    )


def get_rejection_reason(event):
    if event is None:
        return "protobuf_parse_error"
    checks = [
        (not event["correlation_id"], "missing_correlation_id"),
        (not event["service_name"], "missing_service_name"),
        (
            event["level"].upper() not in "DEBUG INFO WARN WARNING ERROR".split(),
            f"invalid_level:{event['level']}",
        ),
        (event_time(event["timestamp"]) is None, f"bad_timestamp:{event['timestamp']}"),
    ]
    return next((reason for failed, reason in checks if failed), None)


def passes_sampling(event):
    sampling_key = "|".join(
        event[key] for key in ("correlation_id", "service_name", "timestamp", "message")
    )
    return (
        event["level"].upper() != "DEBUG"
        or hashlib.md5(sampling_key.encode()).hexdigest() < "1999999a"
    )


def doc_id(event):
    code_units = [
        unit
        for (unit,) in struct.iter_unpack(
            ">H", (event["message"] or "").encode("utf-16-be")
        )
    ]
    signed_hash = (
        sum(
            unit * pow(31, power, 2**32)
            for power, unit in enumerate(reversed(code_units))
        )
        + 2**31
    ) % 2**32 - 2**31
    abs_hash = signed_hash if signed_hash == -(2**31) else abs(signed_hash)
    return f"{event['correlation_id']}:{event['service_name']}:{event_time(event['timestamp'])}:{abs_hash}"


def _decode_varint(data, offset):
    value = 0
    for index, byte in enumerate(data[offset : offset + 10]):
        value |= (byte & 127) << (7 * index)
        if byte < 128:
            return value, offset + index + 1
    raise ValueError("endless varint")


def decode_wire_fields(data):
    """Yield (field number, wire type, value) for each field of a protobuf message."""
    offset = 0
    while offset < len(data):
        tag, offset = _decode_varint(data, offset)
        field_number, wire_type = divmod(tag, 8)
        if field_number == 0 or wire_type not in (0, 1, 2, 5):
            raise ValueError("bad tag")
        value, offset = (
            _decode_varint(data, offset)
            if wire_type in (0, 2)
            else (8 if wire_type == 1 else 4, offset)
        )
        if wire_type != 0:
            if offset + value > len(data):
                raise ValueError("cut off")
            value, offset = data[offset : offset + value], offset + value
        yield field_number, wire_type, value


def decode(payload):
    """Decode an event without the protobuf package, returning None if the payload is malformed."""
    field_names = dict(enumerate(EVENT, start=1))
    event = dict.fromkeys(EVENT, "") | {
        "status_code": 0,
        "latency_ms": 0.0,
        "ingest_ts_ms": 0,
        "extra": {},
    }
    try:
        for field_number, wire_type, value in decode_wire_fields(payload):
            match EVENT.get(field_names.get(field_number)), wire_type:
                case "string", 2:
                    event[field_names[field_number]] = value.decode()
                case "int", 0:
                    event[field_names[field_number]] = (value + 2**31) % 2**32 - 2**31
                case "bigint", 0:
                    event[field_names[field_number]] = (value + 2**63) % 2**64 - 2**63
                case "double", 1:
                    event[field_names[field_number]] = struct.unpack("<d", value)[0]
                case "map<string,string>", 2:
                    entry = {
                        entry_field: text.decode()
                        for entry_field, entry_type, text in decode_wire_fields(value)
                        if entry_field < 3 and entry_type == 2
                    }
                    event["extra"][entry.get(1, "")] = entry.get(2, "")
    except (ValueError, TypeError):
        return None
    return event


def _encode_varint(value):
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def encode_wire_field(field_number, value):
    """Encode one protobuf field, inferring the wire type from the value's Python type."""
    if isinstance(value, int):
        return _encode_varint(field_number * 8) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number * 8 + 1) + struct.pack("<d", value)
    if isinstance(value, dict):
        return b"".join(
            encode_wire_field(
                field_number,
                encode_wire_field(1, key) + encode_wire_field(2, text or ""),
            )
            for key, text in value.items()
        )
    data = value.encode() if isinstance(value, str) else value
    return _encode_varint(field_number * 8 + 2) + _encode_varint(len(data)) + data


def encode(event):
    return b"".join(
        encode_wire_field(field_number, event[name])
        for field_number, name in enumerate(EVENT, start=1)
        if event[name]
    )
