"""Data quality audits for the stores: missing logs, duplicate deliveries and unmasked user ids."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.numbers import floor_to
from logweir.functions.sql import exprs, with_exprs
from logweir.functions.text import has_digit
from logweir.functions.times import DAY, utc_day
from logweir.operators.joins import lookup_join


def reconcile_stores(docs: DataFrame, archive: DataFrame) -> DataFrame:
    """Return logs present in only one of the two stores, for the days the search store still retains.

    Both stores are unioned into one aggregation, so duplicates are partially aggregated before the shuffle.
    """
    key_cols = ["correlation_id", "service_name", "event_time_ms", "message"]
    day_expr = floor_to("event_time_ms", DAY)
    retained_days = docs.selectExpr(f"{day_expr} AS day_ms").distinct()
    retained_archive = lookup_join(
        with_exprs(archive, day_ms=day_expr), retained_days, "day_ms", "left_semi"
    )
    return (
        docs.selectExpr(*key_cols, "true AS searchable")
        .unionByName(retained_archive.selectExpr(*key_cols, "false AS searchable"))
        .fillna("", ["message"])
        .groupBy(*key_cols)
        .agg(*exprs("count(*) AS copies", "count_if(searchable) AS in_search"))
        .filter("in_search IN (0, copies)")
        .selectExpr(
            *key_cols,
            "if(in_search = 0, 'search', 'archive') AS missing_from",
            "copies",
        )
    )


def count_duplicate_deliveries(archive: DataFrame) -> DataFrame:
    """Measure how much at-least-once delivery inflates each service's daily volume and error count."""
    deduplicated = (
        archive.fillna("", ["message"])
        .groupBy("correlation_id", "service_name", "event_time_ms", "level", "message")
        .agg(
            *exprs(
                "count(*) AS copies",
                "max(processing_ts_ms) - min(processing_ts_ms) AS spread_ms",
            )
        )
    )
    return deduplicated.groupBy(
        *exprs("service_name", f"{utc_day('event_time_ms')} AS day")
    ).agg(
        *exprs(
            "sum(copies) AS row_count",
            "count(*) AS logs",
            "count_if(copies > 1) AS repeated_logs",
            "sum(if(level = 'ERROR', copies - 1, 0)) AS surplus_errors",
            "max(spread_ms) AS max_redelivery_ms",
        )
    )


def count_leaks_by_host(logs: DataFrame) -> DataFrame:
    """Count logs with an unmasked user id per host, with the event times of the first and last leak."""
    leak_time_expr = (
        f"CASE WHEN {has_digit('user_id')} THEN event_time_ms END AS leak_ms"
    )
    return (
        logs.selectExpr("nvl(host, '') AS host", leak_time_expr)
        .groupBy("host")
        .agg(
            *exprs(
                "count(leak_ms) AS leaked",
                "min(leak_ms) AS first_leak_ms",
                "max(leak_ms) AS last_leak_ms",
            )
        )
    )
