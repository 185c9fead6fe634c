"""Parse JSON log lines and posted batches into typed events, and serialize stored logs back to lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logweir.functions import loose_json
from logweir.functions.numbers import integer_text_or_null, is_finite, parse_decimal
from logweir.functions.sql import quoted, with_column_computed_once, with_exprs
from logweir.functions.text import mask_digits
from logweir.functions.times import format_instant
from logweir.operators.ordered import cumulative_sum, with_running_aggregates
from logweir.schemas import EVENT, NO_CORRELATION_ID
from logweir.session import materialize

COLLECTOR = "tailer"
MAX_LINE_BYTES = 32_768
SENSITIVE_FIELDS = ("user_id",)

# JSON keys promoted to typed fields. The collector's own timestamp is dropped.
PROMOTED_KEYS = tuple(name for name in EVENT if name not in ("ingest_ts_ms", "extra"))
DROPPED_KEYS = ("date",)


def is_collectable(line: str, max_bytes: int = MAX_LINE_BYTES) -> str:
    """Return a SQL predicate for lines a collector accepts: non-empty and at most ``max_bytes`` long."""
    return f"(octet_length({line}) BETWEEN 1 AND {max_bytes})"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into a ``record`` column, which is null unless the line is exactly one JSON object."""
    return with_column_computed_once(lines, "record", loose_json.parse_object("line"))


def record_text(key: str) -> str:
    """Return a SQL expression that extracts ``key`` from ``record`` as text, or null if it is missing."""
    return loose_json.as_text(loose_json.get_member("record", key))


def _lenient_number(value: str, parsed_string: str) -> str:
    return f"coalesce({loose_json.as_number(value)}, {parsed_string}, if({value} = 'true', 1d, 0d))"


def _status_code(record: str) -> str:
    value = loose_json.get_member(record, "status_code")
    parsed_string = (
        f"try_cast({integer_text_or_null(loose_json.as_string(value))} AS double)"
    )
    return f"try_cast({_lenient_number(value, parsed_string)} AS int)"


def normalize_records(records: DataFrame, clock: str, **overrides: str) -> DataFrame:
    """Replace ``record`` with the fourteen event fields; other columns pass through.

    Missing strings default to '' ('-' for the correlation id) and unparseable numbers to 0. The only null
    is a status that overflows the event schema's 32-bit integer. ``clock`` is the ingest time and ``overrides``
    replace record fields; both are SQL expressions. Unknown keys are kept as text in ``extra``,
    so a service can add a field without a schema change.
    """
    latency = loose_json.get_member("record", "latency_ms")
    fields = {name: f"nvl({record_text(name)}, '')" for name in PROMOTED_KEYS} | {
        "correlation_id": f"nvl({record_text('correlation_id')}, {quoted(NO_CORRELATION_ID)})",
        "status_code": _status_code("record"),
        "latency_ms": _lenient_number(
            latency, parse_decimal(loose_json.as_string(latency))
        ),
        "ingest_ts_ms": f"bigint({clock})",
        "extra": f"coalesce({loose_json.get_extra_members('record', PROMOTED_KEYS + DROPPED_KEYS)}, map())",
    }
    return with_exprs(records, **(fields | overrides)).drop("record")


def mask_fields(df: DataFrame, fields: Sequence[str] = SENSITIVE_FIELDS) -> DataFrame:
    """Mask the digits in sensitive columns."""
    return with_exprs(df, **{field: mask_digits(field) for field in fields})


def lines_to_events(
    records: DataFrame, clock: str, collector: str = COLLECTOR
) -> DataFrame:
    """Convert parsed lines to masked events, tagged with their source ``host`` and collector."""
    return mask_fields(
        normalize_records(records, clock, host="host", collector=quoted(collector))
    )


def collect_records(
    lines: DataFrame,
    collector: str = COLLECTOR,
    sensitive_fields: Sequence[str] = SENSITIVE_FIELDS,
) -> DataFrame:
    """Convert each collectable ``(host, line)`` row to a tagged and masked JSON record in ``value``.

    A line that is not a JSON object is wrapped under the key ``log``. Its ids cannot be located, so
    all of its digits are masked.
    """
    masked_fields = {
        field: mask_digits(record_text(field)) for field in sensitive_fields
    }
    tagged_json = loose_json.render_object(
        "record", masked_fields | {"host": "host", "collector": quoted(collector)}
    )
    fallback_json = f"to_json(named_struct('log', {mask_digits('line')}, 'host', host, 'collector', {quoted(collector)}))"
    return parse_lines(lines.filter(is_collectable("line"))).selectExpr(
        "record IS NOT NULL AS parsed",
        f"if(record IS NULL, {fallback_json}, {tagged_json}) AS value",
    )


def is_acceptable(record: str) -> str:
    """Return a SQL predicate for valid records: JSON objects whose status fits in a 32-bit integer."""
    return f"({record} IS NOT NULL AND {_status_code(record)} IS NOT NULL)"


def explode_batches(batches: DataFrame) -> DataFrame:
    """Explode each posted ``body`` into one row per element, with ``position``, ``record`` and ``accepted``.

    Elements are validated independently, so an invalid one does not fail the rest of the batch.
    """
    parsed = with_column_computed_once(
        batches, "elements", loose_json.parse_elements("body")
    ).drop("body")
    elements = parsed.selectExpr(
        "* EXCEPT (elements)", "posexplode(elements) AS (position, element)"
    )
    records = with_column_computed_once(
        elements, "record", loose_json.as_object("element")
    ).drop("element")
    return with_exprs(records, accepted=is_acceptable("record"))


def ingest_counts(batches: DataFrame) -> DataFrame:
    """Count accepted and failed elements in each posted batch, with running totals per shipper."""
    records = f"transform(elements, element -> {loose_json.as_object('element')})"
    accepted_count = f"bigint(coalesce(array_size(filter({records}, record -> {is_acceptable('record')})), 0))"
    parsed = with_column_computed_once(
        batches, "elements", loose_json.parse_elements("body")
    )
    counts = with_column_computed_once(parsed, "accepted", accepted_count).selectExpr(
        "batch_id",
        "shipper",
        "received_ms",
        "elements IS NULL AS rejected",
        "accepted",
        "coalesce(array_size(elements), 0) - accepted AS errors",
    )
    return with_running_aggregates(
        materialize(counts),
        ["shipper"],
        ["received_ms", "batch_id"],
        total_produced=cumulative_sum("accepted"),
        total_errors=cumulative_sum("errors"),
    ).drop("received_ms")


def render_log_lines(docs: DataFrame) -> DataFrame:
    """Add ``line``: the stored log serialized in the services' JSON format, ready for re-ingestion.

    Missing values are omitted. Context keys are flattened to the top level, except private keys that
    start with '_'.
    """
    fields = {
        "timestamp": format_instant("event_time_ms"),
        "service_name": "service_name",
        "level": "if(level = 'WARNING', 'WARN', level)",
        "correlation_id": "correlation_id",
        "message": "nvl(message, '')",
        "status_code": "nullif(status_code, 0)",
        "latency_ms": f"CASE WHEN {is_finite('latency_ms')} THEN nullif(latency_ms, 0) END",
        "region": "nullif(region, '')",
        "endpoint": "nullif(endpoint, '')",
        "user_id": "nullif(user_id, '')",
    }
    struct_args = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    is_context = f"v IS NOT NULL AND NOT startswith(k, '_') AND k NOT IN ({', '.join(map(quoted, fields))})"
    serialized = with_exprs(
        docs,
        _fields=f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'true'))",
        _context=f"to_json(map_filter(extra, (k, v) -> {is_context}))",
    )
    line = "if(_context != '{}', concat(left(_fields, length(_fields) - 1), ',', substr(_context, 2)), _fields)"
    for line_break in ("0085", "2028", "2029"):
        line = rf"replace({line}, '\u{line_break}', r'\u{line_break}')"
    return with_exprs(serialized, line=line).drop("_fields", "_context")
