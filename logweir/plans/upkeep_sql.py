"""DuckDB reference queries for the store maintenance plans."""

from logweir.plans.shared_sql import (
    CURRENT_METRICS,
    LOG_WINDOWS,
    MEASURES,
    VALID_LOGS,
    validated_events,
    day_of,
    hour_of,
    parse_epoch_ms,
)

BACKFILL_TIME_RANGE = f"""
SELECT * FROM (
    SELECT * EXCLUDE (window_end_ms), false AS backfilled FROM {CURRENT_METRICS}
    UNION ALL BY NAME
    SELECT service_name, window_type, window_start_ms, {MEASURES}, true AS backfilled
    FROM {VALID_LOGS}, {LOG_WINDOWS}
    WHERE window_start_ms BETWEEN epoch_ms(TIMESTAMP '2025-03-10 23:40') AND epoch_ms(TIMESTAMP '2025-03-11 00:04')
    GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY service_name, window_type, window_start_ms ORDER BY backfilled DESC) = 1
"""

REPLAY_DEAD_LETTERS = f"""
WITH letters AS (
    SELECT *, upper(trim(level, ' ')) AS plain_level,
        if(event_time_ms IS NULL, replace("timestamp", ' ', 'T'), "timestamp") AS joined
    FROM {validated_events("log_events")} WHERE reason IS NOT NULL),
repaired AS (
    SELECT record_id, reason AS first_reason, service_name,
        if(correlation_id = '', '-', correlation_id) AS correlation_id,
        if(plain_level IN ('CRITICAL', 'FATAL'), 'ERROR', plain_level) AS level,
        if({parse_epoch_ms("joined")} IS NULL, joined || 'Z', joined) AS "timestamp"
    FROM letters)
SELECT record_id, first_reason AS reason, mended.reason AS remaining_reason, correlation_id, level,
    CASE WHEN mended.reason IS NULL THEN event_time_ms END AS event_time_ms
FROM {validated_events("repaired")} mended
"""

READ_ARCHIVE_RANGE = f"""
SELECT {hour_of("event_time_ms")} AS log_hour, "timestamp", event_time_ms, service_name, level, correlation_id, message,
    processing_ts_ms, extra_json
FROM log_archive
WHERE event_time_ms >= epoch_ms(TIMESTAMP '2025-03-08 22:30') AND event_time_ms < epoch_ms(TIMESTAMP '2025-03-09 10:15')
"""

APPLY_RETENTION = f"""
SELECT store, day, day < first_kept AS expired, count(*) AS rows_before,
    count(*) FILTER (day >= first_kept) AS rows_after
FROM (
    SELECT 'search' AS store, {day_of("event_time_ms")} AS day, '2025-03-10' AS first_kept FROM search_docs
    UNION ALL
    SELECT 'metrics', {day_of("window_start_ms")}, '2025-03-04' FROM {CURRENT_METRICS})
GROUP BY ALL
"""

REMASK_ARCHIVE = """
SELECT coalesce(host, '') AS host, count(*) AS row_count, count(*) FILTER (leak) AS leaked,
    min(event_time_ms) FILTER (leak) AS first_leak_ms, max(event_time_ms) FILTER (leak) AS last_leak_ms,
    count(DISTINCT regexp_replace(user_id, '[0-9]', '*', 'g')) AS masked_ids
FROM (SELECT *, regexp_matches(user_id, '[0-9]') AS leak FROM log_archive) GROUP BY ALL
"""

RECONCILE_SEARCH_ARCHIVE = f"""
WITH hot AS (
    SELECT correlation_id, service_name, event_time_ms, coalesce(message, '') AS message, count(*) AS n
    FROM search_docs GROUP BY ALL),
cold AS (
    SELECT correlation_id, service_name, event_time_ms, coalesce(message, '') AS message, count(*) AS n
    FROM log_archive WHERE {day_of("event_time_ms")} IN (SELECT {day_of("event_time_ms")} FROM search_docs)
    GROUP BY ALL)
SELECT correlation_id, service_name, event_time_ms, message, if(hot.n IS NULL, 'search', 'archive') AS missing_from,
    coalesce(hot.n, cold.n) AS copies
FROM hot FULL JOIN cold USING (correlation_id, service_name, event_time_ms, message)
WHERE hot.n IS NULL OR cold.n IS NULL
"""

DUPLICATE_DELIVERY_AUDIT = f"""
SELECT service_name, {day_of("event_time_ms")} AS day, count(*) AS row_count, count(*) FILTER (copy_no = 1) AS logs,
    count(*) FILTER (copy_no = 2) AS repeated_logs, count(*) FILTER (copy_no > 1 AND level = 'ERROR') AS surplus_errors,
    max(delay_ms) AS max_redelivery_ms
FROM (
    SELECT *, row_number() OVER copies AS copy_no, processing_ts_ms - min(processing_ts_ms) OVER copies AS delay_ms
    FROM log_archive
    WINDOW copies AS (
        PARTITION BY correlation_id, service_name, event_time_ms, level, coalesce(message, '')
        ORDER BY processing_ts_ms))
GROUP BY ALL
"""
