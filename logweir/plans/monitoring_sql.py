"""DuckDB reference SQL for the monitoring queries that have exact results."""

from logweir.plans.shared_sql import (
    CURRENT_METRICS,
    LOG_WINDOWS,
    MEASURES,
    VALID_LOGS,
    arrived,
    day_of,
    display_rounded,
    floor_to_step,
    divide_half_even,
)


def _percentile_sql(column: str, percentile: int) -> str:
    return f"list({column} ORDER BY {column})[1 + {divide_half_even(f'{percentile} * (count(*) - 1)', '100')}]"


ARCHIVE_ERROR_RATES = """
SELECT *, row_number() OVER (ORDER BY err_pct DESC, service_name)::INT AS position
FROM (
    SELECT service_name, count(*) AS total, count(*) FILTER (level = 'ERROR') AS errors,
        (10000 * errors // total + (2 * (10000 * errors % total) >= total)::INT) / 100 AS err_pct
    FROM log_archive GROUP BY service_name)
"""

ARCHIVE_WINDOW_METRICS = f"""
SELECT service_name, window_type, window_start_ms, window_start_ms + 60000 AS window_end_ms, {MEASURES}
FROM log_archive, {LOG_WINDOWS} GROUP BY ALL
"""

ROLLUP_METRICS_HOURLY = f"""
SELECT service_name, {floor_to_step("window_start_ms", 3_600_000)} AS hour_ms, count(*) AS windows,
    sum(m.count)::BIGINT AS count, sum(m.error_count)::BIGINT AS error_count, sum(warn_count)::BIGINT AS warn_count,
    if(sum(m.count) = 0, 0, sum(m.error_count) / sum(m.count)) AS error_rate,
    if(sum(m.count) = 0, 0, sum(m.avg_latency_ms * m.count) / sum(m.count)) AS avg_latency_ms,
    max(max_latency_ms) AS max_latency_ms
FROM {CURRENT_METRICS} m WHERE window_type = 'tumbling_1m' AND COLUMNS(*) IS NOT NULL GROUP BY 1, 2
"""

DASHBOARD_PANELS = f"""
WITH shown AS (
    SELECT *, window_start_ms AS time_ms, window_type = 'tumbling_1m' AS tumbling FROM {CURRENT_METRICS}
    WHERE window_start_ms BETWEEN epoch_ms(TIMESTAMP '2025-03-10 23:05') AND epoch_ms(TIMESTAMP '2025-03-11 00:05'))
SELECT 'error_rate' AS panel, service_name, time_ms, 100 * error_rate AS value FROM shown WHERE tumbling
UNION ALL SELECT 'latency', service_name, time_ms, avg_latency_ms FROM shown WHERE tumbling
UNION ALL SELECT 'volume', service_name, time_ms, count FROM shown WHERE tumbling
UNION ALL SELECT 'moving_error_rate', service_name, time_ms, 100 * error_rate FROM shown
    WHERE window_type = 'sliding_1m_10s'
"""

LATEST_SERVICE_METRICS = f"""
SELECT DISTINCT ON (service_name) service_name, window_start_ms,
    {display_rounded("error_rate", 4)} AS error_rate, {display_rounded("avg_latency_ms", 1)} AS avg_latency_ms
FROM {CURRENT_METRICS} WHERE window_type = 'sliding_1m_10s' ORDER BY service_name, window_start_ms DESC
"""

ALERT_CONDITION = f"""
SELECT DISTINCT ON (service_name) service_name, window_start_ms, 100 * error_rate AS value, value > 2 AS breach
FROM {CURRENT_METRICS}
WHERE window_type = 'tumbling_1m' AND isfinite(error_rate) AND window_start_ms > epoch_ms(TIMESTAMP '2025-03-11 00:00')
ORDER BY service_name, window_start_ms DESC
"""

ALERT_STATES = f"""
WITH ticks AS (
    SELECT service_name, eval_ms, 100 * arg_max(error_rate, window_start_ms) AS value
    FROM (
        SELECT *, {floor_to_step("window_start_ms", 60_000)} + 60000 * unnest(range(11)) AS eval_ms
        FROM {CURRENT_METRICS} WHERE window_type = 'tumbling_1m' AND isfinite(error_rate))
    WHERE window_end_ms + 5000 <= eval_ms AND window_start_ms > eval_ms - 600000 GROUP BY ALL),
states AS (
    SELECT *, CASE WHEN value <= 2 THEN 'Normal' WHEN 5 = (
        SELECT count(*) FROM ticks earlier
        WHERE earlier.service_name = tick.service_name AND earlier.value > 2
            AND earlier.eval_ms BETWEEN tick.eval_ms - 300000 AND tick.eval_ms - 60000
    ) THEN 'Firing' ELSE 'Pending' END AS state
    FROM ticks tick
    UNION ALL
    SELECT *, NULL, 'NoData'
    FROM (SELECT service_name, eval_ms + 60000 FROM ticks EXCEPT SELECT service_name, eval_ms FROM ticks))
SELECT *, CASE WHEN state = 'Firing' THEN 'warning' END AS severity FROM states
"""

SILENT_SERVICE_GAPS = f"""
WITH active AS (
    SELECT DISTINCT service_name, {floor_to_step("epoch_ms(window_start)", 60_000)} AS minute_ms
    FROM metric_writes WHERE window_type = 'tumbling_1m')
SELECT service_name, minute_ms + 60000 AS gap_start_ms, coalesce(next_ms, last_ms + 60000) AS gap_end_ms,
    (gap_end_ms - gap_start_ms) // 60000 AS minutes, next_ms IS NULL AS ongoing
FROM (
    SELECT *, lead(minute_ms) OVER (PARTITION BY service_name ORDER BY minute_ms) AS next_ms,
        max(minute_ms) OVER () AS last_ms
    FROM active)
WHERE minutes >= 3
"""

LATENCY_ANOMALIES = f"""
SELECT service_name, window_start_ms, avg_latency_ms, median(avg_latency_ms) OVER past AS baseline_ms,
    (count(*) OVER past)::INT AS history, avg_latency_ms / baseline_ms AS ratio
FROM {CURRENT_METRICS} WHERE window_type = 'tumbling_1m' AND isfinite(avg_latency_ms) AND avg_latency_ms > 0
WINDOW past AS (PARTITION BY service_name ORDER BY window_start_ms RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING)
QUALIFY history >= 5 AND avg_latency_ms > 2 * baseline_ms
"""

LATENESS_PROFILE = f"""
SELECT service_name, lateness_s, count(*) AS events, count(*) FILTER (overdue_ms >= 1000 * (5 + lateness_s)) AS late,
    late / count(*) AS late_share
FROM (SELECT *, unnest([0, 10, 30, 60, 300]) AS lateness_s FROM {arrived(VALID_LOGS)}) GROUP BY 1, 2
"""

FAST_CLOCK_DAMAGE = f"""
WITH logs AS (SELECT *, event_time_ms - ingest_ts_ms AS ahead_ms FROM {arrived(VALID_LOGS)}),
fast AS (FROM logs WHERE ahead_ms > 5000),
lost AS (
    FROM logs QUALIFY overdue_ms >= 35000 AND coalesce(max(if(ahead_ms > 5000, NULL, event_time_ms))
        OVER (ORDER BY ingest_ts_ms, record_id), minute_ms) < minute_ms + 95000),
blamed AS (
    SELECT first(fast.host ORDER BY fast.host DESC) AS host FROM lost JOIN fast ON fast.event_time_ms = lost.seen_ms
    WHERE (fast.ingest_ts_ms, fast.record_id) < (lost.ingest_ts_ms, lost.record_id) GROUP BY lost.record_id)
SELECT host, count(*) AS fast_logs, max(ahead_ms) AS max_ahead_ms,
    (SELECT count(*) FROM blamed WHERE blamed.host = fast.host) AS made_late
FROM fast GROUP BY host
"""

LATENCY_PERCENTILES = f"""
SELECT service_name, coalesce(endpoint, '') AS endpoint, count(*) AS n, {_percentile_sql("latency_ms", 50)} AS p50,
    {_percentile_sql("latency_ms", 95)} AS p95, {_percentile_sql("latency_ms", 99)} AS p99, max(latency_ms) AS max_latency_ms
FROM log_archive WHERE isfinite(latency_ms) AND latency_ms > 0 GROUP BY 1, 2
"""

PROCESSING_LAG_PROFILE = f"""
SELECT coalesce(host, '') AS host, {day_of("event_time_ms")} AS day, count(*) AS logs,
    count(*) FILTER (lag_ms < 0) AS negative, count(*) FILTER (lag_ms > 5000) AS over_5s, avg(lag_ms) AS avg_lag_ms,
    {_percentile_sql("lag_ms", 95)} AS p95_lag_ms, max(lag_ms) AS max_lag_ms
FROM (SELECT *, processing_ts_ms - event_time_ms AS lag_ms FROM log_archive)
WHERE processing_ts_ms != 0 AND event_time_ms != 0 GROUP BY 1, 2
"""
