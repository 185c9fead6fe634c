"""Enrich valid events and convert the resulting logs to search documents and archive rows."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from logweir.functions import loose_json
from logweir.functions.numbers import integer_text_or_null, is_finite, parse_decimal
from logweir.functions.sql import with_column_computed_once, with_exprs
from logweir.functions.text import message_hash
from logweir.operators.joins import lookup_join
from logweir.operators.validation import filter_valid, validate_events

DEBUG_KEEP_RATE = 0.1
WALL_CLOCK = "unix_millis(current_timestamp())"
DOC_ID = f"concat_ws(':', correlation_id, service_name, event_time_ms, {message_hash('message')})"


def enrich(validated: DataFrame, clock: str = WALL_CLOCK) -> DataFrame:
    """Return the events that passed validation, with upper-case level, status class, region and processing time.

    ``clock`` is a SQL expression; pass a column such as ``ingest_ts_ms`` for a deterministic result.
    """
    return with_exprs(
        filter_valid(validated),
        status_class="if(status_code BETWEEN 200 AND 599, concat(status_code div 100, 'xx'), 'none')",
        region="if(region != '', region, 'unknown')",
        processing_ts_ms=f"bigint({clock})",
    )


def get_valid_logs(events: DataFrame, clock: str = WALL_CLOCK) -> DataFrame:
    """Validate and enrich in one step, for jobs that do not need the invalid events."""
    return enrich(validate_events(events), clock)


def passes_debug_sampling(keep_rate: float = DEBUG_KEEP_RATE) -> str:
    """Return a SQL predicate that is true for logs retained by DEBUG sampling.

    Sampling uses a content hash rather than a random number, so it is consistent across retries, reruns and stores.
    """
    if not 0 <= keep_rate <= 1:
        raise ValueError(f"The keep rate must lie between 0 and 1, not {keep_rate}.")
    digest = "md5(concat_ws('|', correlation_id, service_name, timestamp, message))"
    return f"(upper(level) != 'DEBUG' OR bigint(conv(left({digest}, 8), 16, 10)) < {math.ceil(keep_rate * 2**32)})"


def sample_debug(logs: DataFrame, keep_rate: float = DEBUG_KEEP_RATE) -> DataFrame:
    """Sample DEBUG logs deterministically and keep all other levels. Counts are not scaled back up."""
    return logs.filter(passes_debug_sampling(keep_rate))


def to_search_docs(logs: DataFrame) -> DataFrame:
    """Add a ``doc_id`` that is stable across redeliveries, and replace an empty ``extra`` with null."""
    return with_exprs(
        logs, doc_id=DOC_ID, extra="CASE WHEN size(extra) > 0 THEN extra END"
    )


def to_archive_rows(logs: DataFrame) -> DataFrame:
    """Serialize ``extra`` to ``extra_json`` to keep the archive schema flat; null if there are no context keys."""
    return with_exprs(
        logs, extra_json="CASE WHEN size(extra) > 0 THEN to_json(extra) END"
    ).drop("extra")


def from_archive_rows(archive: DataFrame) -> DataFrame:
    """Replace ``extra_json`` with the parsed string map ``extra``; null if it is empty or not a JSON object."""
    parsed = with_column_computed_once(
        archive, "extra", loose_json.parse_object("extra_json")
    ).drop("extra_json")
    string_map_expr = f"transform_values(extra, (k, v) -> {loose_json.as_text('v')})"
    return with_exprs(
        parsed, extra=f"CASE WHEN size(extra) > 0 THEN {string_map_expr} END"
    )


def enrich_lookup(logs: DataFrame, lookup: DataFrame, key: str = "region") -> DataFrame:
    """Left join batch or streaming logs to ``lookup``; ``matched`` indicates whether the join key was found."""
    joined = lookup_join(logs, with_exprs(lookup, matched="true"), key)
    return with_exprs(joined, matched="matched IS NOT NULL")


def filter_by_context_keys(archive: DataFrame, *keys: str) -> DataFrame:
    """Filter to rows whose ``extra_json`` may contain any of ``keys``, and parse those keys into ``context``."""
    candidates = archive.filter(loose_json.may_contain_keys("extra_json", keys))
    return with_column_computed_once(
        candidates, "context", loose_json.parse_members("extra_json", keys)
    )


def context_name(key: str) -> str:
    """Return a SQL expression for the value of ``key`` in ``context``; null unless it is a non-empty string."""
    return f"nullif({loose_json.as_string(loose_json.get_member('context', key))}, '')"


def _try_cast(expr: str, dtype: str) -> str:
    if dtype == "double":
        return f"CASE WHEN {is_finite(parse_decimal(expr))} THEN try_cast({expr} AS double) END"
    return f"try_cast({integer_text_or_null(expr) if dtype in ('int', 'bigint') else expr} AS {dtype})"


def promote_extra(archive: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return archive rows containing any of the context keys in ``types``, with a typed column for each key.

    Values that cannot be cast become null and never cause the row to be dropped.
    """
    text_exprs = {
        key: loose_json.as_text(loose_json.get_member("context", key)) for key in types
    }
    has_any_key = " OR ".join(
        f"{loose_json.get_member('context', key)} IS NOT NULL" for key in types
    )
    extracted = with_exprs(
        filter_by_context_keys(archive, *types).filter(has_any_key), **text_exprs
    ).drop("context")
    return with_exprs(
        extracted, **{key: _try_cast(f"`{key}`", dtype) for key, dtype in types.items()}
    )
