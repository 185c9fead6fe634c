"""Search, tail and aggregate documents in the search store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.numbers import floor_to
from logweir.functions.sql import exprs, quoted, with_exprs
from logweir.functions.text import search_tokens
from logweir.functions.times import DAY, MINUTE
from logweir.operators.ordered import top_n_per_group

# Fields that support exact-match filters and facet counts.
KEYWORD_FIELDS = (
    "service_name",
    "level",
    "correlation_id",
    "status_class",
    "region",
    "endpoint",
    "user_id",
    "host",
)

MODES = ("any", "all", "exact")

# Longer messages remain searchable by token, but are excluded from exact-text rankings.
EXACT_MESSAGE_CHARS = 256


def filter_logs(
    docs: DataFrame,
    terms: Mapping[str, str | Sequence[str]],
    start_ms: int | None = None,
    end_ms: int | None = None,
) -> DataFrame:
    """Return documents matching one of the values for every keyword field in ``terms``. Time bounds are inclusive."""
    if unknown_fields := set(terms) - set(KEYWORD_FIELDS):
        raise ValueError(f"Not keyword fields: {', '.join(sorted(unknown_fields))}.")
    for field, values in terms.items():
        docs = docs.filter(
            F.col(field).isin([values] if isinstance(values, str) else list(values))
        )
    if start_ms is not None:
        docs = docs.filter(f"event_time_ms >= {start_ms}")
    return docs if end_ms is None else docs.filter(f"event_time_ms <= {end_ms}")


def _match_condition(spark: SparkSession, mode: str, query: str) -> str:
    if mode not in MODES:
        raise ValueError(
            f"The search mode must be one of {', '.join(MODES)}, not {mode!r}."
        )
    if mode == "exact":
        return f"message = {quoted(query)}"
    # Tokenize the query in Spark too, so queries and messages use the same character classes.
    tokens = map(quoted, spark.sql(f"SELECT {search_tokens(quoted(query))}").first()[0])
    # The cheap substring check short-circuits tokenization for most messages.
    conditions = [
        f"(contains(_lowered, {token}) AND array_contains({search_tokens('message')}, {token}))"
        for token in tokens
    ]
    return (" OR " if mode == "any" else " AND ").join(conditions) or "false"


def search_messages(docs: DataFrame, searches: Sequence[tuple[str, str]]) -> DataFrame:
    """Run ``(mode, query)`` searches in a single scan, returning one row per search and matching document.

    Modes 'any' and 'all' match tokens, ignoring case and punctuation. Mode 'exact' matches the whole message.
    """
    spark = docs.sparkSession
    stack_args = ", ".join(
        f"{quoted(mode)}, {quoted(query)}, {_match_condition(spark, mode, query)}"
        for mode, query in searches
    )
    return (
        with_exprs(docs, _lowered="lower(message)")
        .selectExpr(
            "* EXCEPT (_lowered)",
            f"stack({len(searches)}, {stack_args}) AS (mode, query, _found)",
        )
        .filter("_found")
        .drop("_found")
    )


def tail_logs(docs: DataFrame, limit: int = 30) -> DataFrame:
    """Return the latest documents by event time, numbered from 1. Each task emits only its local top ``limit``."""
    latest_docs = docs.orderBy(F.desc("event_time_ms"), F.desc("doc_id")).limit(limit)
    left_key = "(a.event_time_ms, a.doc_id)"
    right_key = "(b.event_time_ms, b.doc_id)"
    sorted_array = f"array_sort(collect_list(struct(*)), (a, b) -> int({left_key} < {right_key}) - int({left_key} > {right_key}))"
    return latest_docs.selectExpr(f"posexplode({sorted_array})").selectExpr(
        "pos + 1 AS position", "col.*"
    )


def top_messages(docs: DataFrame, limit: int = 10) -> DataFrame:
    """Return each service's most frequent warning and error messages, grouped by exact text."""
    counts = (
        docs.filter(
            f"level IN ('WARN', 'WARNING', 'ERROR') AND length(message) <= {EXACT_MESSAGE_CHARS}"
        )
        .groupBy("service_name", "message")
        .agg(*exprs("count(*) AS documents", "max(event_time_ms) AS last_ms"))
    )
    ranked = top_n_per_group(
        counts, ["service_name"], "documents DESC, message", limit, "position"
    )
    return ranked.select("service_name", "position", "message", "documents", "last_ms")


def facet_counts(docs: DataFrame, fields: Sequence[str] = KEYWORD_FIELDS) -> DataFrame:
    """Count documents per field and non-null value, with each value's share of all documents."""
    counts = (
        docs.unpivot([], list(fields), "field", "value")
        .filter("value IS NOT NULL")
        .groupBy("field", "value")
        .agg(*exprs("count(*) AS documents"))
    )
    return counts.withColumn(
        "share", F.col("documents") / docs.selectExpr("count(*)").scalar()
    )


def log_histogram(docs: DataFrame, interval_ms: int = 30 * MINUTE) -> DataFrame:
    """Count documents by severity in fixed-width time buckets, zero-filling empty buckets on days with documents."""
    if interval_ms <= 0 or DAY % interval_ms:
        raise ValueError("A day must hold a whole number of bars.")
    buckets = docs.groupBy(
        *exprs(f"{floor_to('event_time_ms', interval_ms)} AS bar")
    ).agg(
        *exprs(
            "array(count(*), count_if(level = 'ERROR'), count_if(level IN ('WARN', 'WARNING'))) AS counts"
        )
    )
    buckets_by_day = buckets.groupBy(*exprs(f"{floor_to('bar', DAY)} AS day_ms")).agg(
        *exprs("map_from_entries(collect_list((bar, counts))) AS bars")
    )
    count_exprs = [
        f"nvl(bars[bucket_ms][{i}], 0) AS {name}"
        for i, name in enumerate(("documents", "errors", "warnings"))
    ]
    return (
        buckets_by_day.selectExpr(
            "bars",
            f"explode(sequence(day_ms, day_ms + {DAY - interval_ms}, {interval_ms})) AS bucket_ms",
        )
        .selectExpr("bucket_ms", *count_exprs)
        .selectExpr("*", "documents - errors - warnings AS others")
    )


def extra_key_profile(docs: DataFrame) -> DataFrame:
    """Profile each context key per service: frequency, coverage, cardinality, numeric count and first-seen time."""
    value_counts = (
        docs.selectExpr(
            "service_name", "event_time_ms", "explode(extra) AS (extra_key, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("service_name", "extra_key", "value")
        .agg(*exprs("count(*) AS uses", "min(event_time_ms) AS first_ms"))
    )
    key_stats = value_counts.groupBy("service_name", "extra_key").agg(
        *exprs(
            "sum(uses) AS documents",
            "count(*) AS distinct_values",
            r"sum(if(value RLIKE r'^-?[0-9]+(\.[0-9]+)?\z', uses, 0)) AS numeric_values",
            "min(first_ms) AS first_ms",
        )
    )
    service_counts = docs.groupBy("service_name").agg(
        *exprs("count(*) AS service_documents")
    )
    return key_stats.join(service_counts, "service_name").selectExpr(
        "service_name",
        "extra_key",
        "documents",
        "documents / service_documents AS coverage",
        "distinct_values",
        "numeric_values",
        "first_ms",
    )
