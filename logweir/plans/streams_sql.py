"""DuckDB reference queries that compute each streaming job's expected output in batch over the full table."""

from logweir.plans.shared_sql import (
    CURRENT_METRICS,
    DOC_ID,
    KEPT_LOGS,
    LOG_WINDOWS,
    MEASURES,
    VALID_LOGS,
    arrived,
    validated_events,
    counter_rates,
    floor_to_step,
    hour_of,
)

RESUME_AFTER_STOP = f"""
SELECT service_name,
    count(*) FILTER (doc_id IS NULL) AS invalid,
    count(*) FILTER (overdue_ms >= 35000) AS late,
    count(doc_id) AS archived,
    count(DISTINCT doc_id) AS documents,
    count(DISTINCT minute_ms) FILTER (overdue_ms < 35000) AS windows,
    count(*) FILTER (overdue_ms < 35000) AS metric_count
FROM (
    SELECT service_name, {DOC_ID} AS doc_id, minute_ms, overdue_ms FROM {arrived(KEPT_LOGS)}
    UNION ALL BY NAME
    SELECT service_name FROM {validated_events("log_events")} WHERE reason IS NOT NULL)
GROUP BY ALL
"""

STREAM_TUMBLING_METRICS = f"""
SELECT service_name, minute_ms AS window_start_ms, minute_ms + 60000 AS window_end_ms, {MEASURES}
FROM {arrived(VALID_LOGS)} WHERE overdue_ms < 35000 GROUP BY ALL
"""

STREAM_SLIDING_METRICS = f"""
SELECT service_name, window_start_ms, window_start_ms + 60000 AS window_end_ms, {MEASURES}
FROM {arrived(VALID_LOGS)}, {LOG_WINDOWS}
WHERE window_type = 'sliding_1m_10s' AND (seen_ms IS NULL OR seen_ms < window_start_ms + 65000)
GROUP BY ALL
"""

STREAM_ARCHIVE_METRICS = f"""
SELECT service_name, minute_ms AS window_start_ms, minute_ms + 60000 AS window_end_ms, {MEASURES}
FROM (SELECT *, {floor_to_step("event_time_ms", 60_000)} AS minute_ms FROM log_archive) GROUP BY ALL
"""

STREAM_LATE_EVENTS = f"""
SELECT record_id, 'late_event' AS reason, service_name AS service, correlation_id AS cid, event_time_ms,
    seen_ms - event_time_ms AS behind_ms
FROM {arrived(VALID_LOGS)} WHERE overdue_ms >= 35000
"""

STREAM_WINDOW_CORRECTIONS = f"""
SELECT record_id, service_name, minute_ms AS window_start_ms,
    count(*) OVER so_far AS count, count(*) FILTER (level = 'ERROR') OVER so_far AS error_count
FROM {arrived(VALID_LOGS)} WHERE overdue_ms < 35000
WINDOW so_far AS (PARTITION BY service_name, minute_ms ORDER BY ingest_ts_ms, record_id)
QUALIFY overdue_ms >= 5000
"""

STREAM_HOURLY_ARCHIVE = f"""
SELECT {hour_of("event_time_ms")} AS log_hour, event_time_ms, service_name, level, correlation_id, message,
    status_class, region, CASE WHEN cardinality(extra) > 0 THEN to_json(extra)::VARCHAR END AS extra_json,
    nullif(cardinality(extra), 0)::INT AS extra_keys
FROM {VALID_LOGS}
"""

UPSERT_SEARCH_DOCS = f"""
SELECT doc_id, strftime(epoch_ms(event_time_ms), 'logs-%Y.%m.%d') AS log_index, event_time_ms, level, message, host,
    processing_ts_ms
FROM (
    SELECT * FROM search_docs
    UNION ALL BY NAME
    SELECT *, {DOC_ID} AS doc_id, ingest_ts_ms AS processing_ts_ms FROM {VALID_LOGS})
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY ingest_ts_ms DESC NULLS LAST, record_id DESC) = 1
"""

UPSERT_METRICS = f"SELECT * FROM {CURRENT_METRICS}"

STREAM_ALERT_INCIDENTS = f"""
WITH last_write AS (SELECT max(written_ms) AS ms FROM metric_writes),
seen AS (
    SELECT * FROM (
        SELECT *, epoch_ms(window_start) AS start_ms, {floor_to_step("start_ms", 60_000)} + 60000 * unnest(range(11)) AS tick
        FROM metric_writes WHERE window_type = 'tumbling_1m')
    WHERE written_ms <= tick AND start_ms <= tick AND start_ms > tick - 600000 AND tick <= (FROM last_write)
    QUALIFY write_id = max(write_id) OVER (PARTITION BY service_name, tick, window_start)),
breaches AS (
    SELECT service_name, tick, 100 * arg_max(error_rate, start_ms) AS value
    FROM seen WHERE isfinite(error_rate) GROUP BY ALL HAVING value > 2)
SELECT service_name, min(tick) AS pending_ms, min(tick) + 300000 AS firing_ms,
    CASE WHEN max(tick) + 60000 <= (FROM last_write) THEN max(tick) + 60000 END AS resolved_ms,
    max(value) AS peak_value, 'warning' AS severity
FROM (SELECT *, tick - 60000 * row_number() OVER (PARTITION BY service_name ORDER BY tick) AS run FROM breaches)
GROUP BY service_name, run HAVING count(*) >= 6
"""

STREAM_TRACE_ASSEMBLY = f"""
WITH marked AS (
    SELECT *, ingest_ts_ms - lag(ingest_ts_ms) OVER (PARTITION BY correlation_id ORDER BY ingest_ts_ms) > 30000 AS opens
    FROM {VALID_LOGS} WHERE correlation_id != '-')
SELECT correlation_id, min(ingest_ts_ms) AS first_ingest_ms, max(ingest_ts_ms) AS last_ingest_ms, count(*) AS logs,
    count(*) FILTER (level = 'ERROR') AS errors, count(DISTINCT service_name)::INT AS services,
    max(event_time_ms) - min(event_time_ms) AS duration_ms
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY correlation_id ORDER BY ingest_ts_ms) AS trace FROM marked)
GROUP BY correlation_id, trace
"""

STREAM_UNANSWERED_REQUESTS = f"""
WITH gateway AS (SELECT * FROM {VALID_LOGS} WHERE service_name = 'edge-gateway' AND correlation_id != '-')
SELECT record_id, correlation_id, endpoint, host, ingest_ts_ms
FROM gateway opening
WHERE status_code = 0 AND NOT EXISTS (
    FROM gateway closing
    WHERE closing.status_code != 0 AND closing.correlation_id = opening.correlation_id
        AND abs(closing.ingest_ts_ms - opening.ingest_ts_ms) <= 10000)
"""

STREAM_AREA_ERRORS = f"""
SELECT coalesce(area, 'unknown') AS area, {floor_to_step("event_time_ms", 300_000)} AS window_start_ms, count(*) AS count,
    count(*) FILTER (level = 'ERROR') AS error_count, count(*) FILTER (level = 'ERROR') / count(*) AS error_rate
FROM {VALID_LOGS} LEFT JOIN region_sites USING (region) GROUP BY ALL
"""

STREAM_PROCESSING_RATE = f"""
SELECT poll_id, deployment, sample_ms, records_processed, processing_rate
FROM {counter_rates("records_processed", "processing_rate")}
"""
