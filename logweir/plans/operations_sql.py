"""DuckDB reference SQL for the pipeline health and load test queries."""

from logweir.plans.shared_sql import (
    CURRENT_METRICS,
    POLL_READINGS,
    counter_rates,
    display_rounded,
    floor_to_step,
    divide_half_even,
)


def _recent_percentile(percentile: int) -> str:
    percentile_expr = f"latencies[1 + {divide_half_even(f'{percentile} * (len(latencies) - 1)', '100')}]"
    return f"coalesce({display_rounded(percentile_expr, 1)}, 0) AS p{percentile}"


HEALTH_SNAPSHOT = f"""
SELECT broker.deployment, broker.sample_ms, broker.total_messages, broker.consumer_lag, ingest_rate,
    job.records_processed, processing_rate,
    (SELECT count(*) FROM search_docs) AS indexed_docs,
    (SELECT nullif(processing_ts_ms, 0) - nullif(event_time_ms, 0) FROM search_docs
        ORDER BY event_time_ms DESC, doc_id DESC LIMIT 1) AS processing_lag_ms,
    (SELECT max(error_rate) FROM (
        SELECT DISTINCT ON (service_name) error_rate FROM {CURRENT_METRICS}
        WHERE window_type = 'sliding_1m_10s' ORDER BY service_name, window_start_ms DESC)) AS worst_error_rate
FROM {counter_rates("total_messages", "ingest_rate")} broker
JOIN {counter_rates("records_processed", "processing_rate")} job USING (poll_id)
QUALIFY row_number() OVER (PARTITION BY broker.deployment ORDER BY broker.sample_ms DESC, poll_id DESC) = 1
"""

CONSUMER_LAG_SERIES = f"""
SELECT poll_id, deployment, sample_ms, total_messages, consumer_lag, ingest_rate
FROM {counter_rates("total_messages", "ingest_rate")}
"""

BACKLOG_EPISODES = f"""
SELECT first(poll_id ORDER BY sample_ms, poll_id) AS first_poll_id, deployment, min(sample_ms) AS start_ms,
    count(*) AS polls, max(consumer_lag) AS lag_peak, first(sample_ms ORDER BY consumer_lag DESC, sample_ms) AS peak_ms,
    last(next_ms ORDER BY sample_ms, poll_id) AS drained_ms
FROM (
    SELECT *, lead(sample_ms) OVER in_order AS next_ms, count(*) FILTER (consumer_lag <= 1000) OVER in_order AS run
    FROM {POLL_READINGS} WHERE consumer_lag IS NOT NULL
    WINDOW in_order AS (PARTITION BY deployment ORDER BY sample_ms, poll_id))
WHERE consumer_lag > 1000 GROUP BY deployment, run
"""

LOAD_RUN_SUMMARY = f"""
WITH totals AS (
    SELECT run_id, as_of_ms, count(*) AS sent, count(completed_ms) AS completed,
        count(*) - count(completed_ms) AS in_flight,
        count(*) FILTER (completed_ms >= as_of_ms - 2000) / 2 AS achieved_rps
    FROM (SELECT *, max(greatest(sent_ms, completed_ms)) OVER (PARTITION BY run_id) AS as_of_ms FROM load_requests)
    GROUP BY ALL),
recent AS (
    SELECT run_id, list_sort(list(latency_ms ORDER BY completed_ms DESC, request_id DESC)[:5000]) AS latencies
    FROM load_requests WHERE completed_ms IS NOT NULL AND latency_ms IS NOT NULL GROUP BY run_id)
SELECT totals.*, {_recent_percentile(50)}, {_recent_percentile(95)}, {_recent_percentile(99)}
FROM totals LEFT JOIN recent USING (run_id)
"""

THROUGHPUT_SERIES = f"""
WITH ticks AS (
    SELECT DISTINCT run_id, {floor_to_step("(at_ms + 999)", 1000)} AS as_of_ms
    FROM (SELECT run_id, unnest([sent_ms, completed_ms]) AS at_ms FROM load_requests) WHERE at_ms IS NOT NULL)
SELECT run_id, as_of_ms, count(*) FILTER (sent_ms <= as_of_ms) AS sent,
    count(*) FILTER (completed_ms <= as_of_ms) AS completed, sent - completed AS in_flight,
    count(*) FILTER (completed_ms BETWEEN as_of_ms - 2000 AND as_of_ms) / 2 AS achieved_rps
FROM ticks JOIN load_requests USING (run_id) GROUP BY run_id, as_of_ms
"""

STATUS_COUNTS = """
SELECT run_id, coalesce(floor(status_code / 100)::BIGINT || 'xx', 'error') AS bucket, count(*) AS n
FROM load_requests WHERE completed_ms IS NOT NULL GROUP BY ALL
"""

BENCHMARK_RAMP_REPORT = f"""
SELECT bench_id, target_rps, count(*) AS samples,
    {display_rounded("avg(nullif(ingest_rate, 0))", 1)} AS ingest_rate_avg,
    {display_rounded("avg(nullif(processing_rate, 0))", 1)} AS processing_rate_avg,
    max(consumer_lag) AS consumer_lag_max,
    {divide_half_even("sum(processing_lag_ms)", "nullif(count(nullif(processing_lag_ms, 0)), 0)")} AS processing_lag_ms_avg
FROM bench_samples WHERE phase = 'ramp' AND target_rps IS NOT NULL GROUP BY bench_id, target_rps
"""

BENCHMARK_BURST_REPORT = """
SELECT bench_id, lags[1] AS lag_first, list_max(lags) AS lag_peak, lags[-1] AS lag_final,
    coalesce(lags[-1] <= lags[1] + 50, false) AS drained
FROM (
    SELECT bench_id, list(consumer_lag ORDER BY sample_ms, sample_id) FILTER (consumer_lag IS NOT NULL) AS lags
    FROM bench_samples WHERE phase = 'burst' GROUP BY bench_id)
"""

BENCHMARK_BURST_SERIES = """
SELECT bench_id, sample_id, sample_ms - min(sample_ms) OVER burst AS elapsed_ms, consumer_lag, processing_rate,
    1000 * (lag(consumer_lag IGNORE NULLS) OVER burst - consumer_lag)
        / nullif(sample_ms - lag(if(consumer_lag IS NULL, NULL, sample_ms) IGNORE NULLS) OVER burst, 0) AS drain_rate
FROM bench_samples WHERE phase = 'burst' WINDOW burst AS (PARTITION BY bench_id ORDER BY sample_ms, sample_id)
"""

PARTITION_LAG_PROFILE = """
SELECT deployment, partition_no, count(*) AS readings, avg(lag) AS lag_avg, max(lag) AS lag_peak,
    count(*) FILTER (lag > 0 AND place = 1) AS times_worst
FROM (
    SELECT *, greatest(coalesce(end_offset, 0) - if(committed_offset > 0, committed_offset, 0), 0) AS lag,
        rank() OVER (PARTITION BY poll_id ORDER BY lag DESC) AS place
    FROM (SELECT poll_id, deployment, unnest(offsets, recursive := true) FROM health_polls))
GROUP BY deployment, partition_no
"""
