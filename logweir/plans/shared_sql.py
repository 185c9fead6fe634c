"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations


def parse_epoch_ms(text: str) -> str:
    """Build SQL that parses a timestamp string to epoch milliseconds, or null if it is malformed."""
    timestamp_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    return rf"""CASE WHEN regexp_full_match({text}, '{timestamp_pattern}') THEN
        epoch_ms(try_cast(left({text}, 19) AS TIMESTAMP))
        + left(regexp_extract({text}, '\.(\d+)', 1) || '000', 3)::INT
        - CASE WHEN suffix({text}, 'Z') THEN 0 ELSE
            if({text}[-6] = '-', -60000, 60000) * (try_cast({text}[-5:-4] AS INT) * 60 + try_cast({text}[-2:] AS INT))
        END
    END"""


def floor_to_step(ms: str, step: int) -> str:
    """Build SQL that rounds ``ms`` down to a multiple of ``step``, including for timestamps before 1970."""
    return f"({ms} - (({ms} % {step}) + {step}) % {step})"


def day_of(ms: str) -> str:
    return f"strftime(epoch_ms({ms}), '%Y-%m-%d')"


def hour_of(ms: str) -> str:
    return f"strftime(epoch_ms({ms}), '%Y-%m-%d--%H')"


def divide_half_even(dividend: str, divisor: str) -> str:
    """Build SQL for exact integer division with half-even rounding."""
    abs_dividend = f"abs(({dividend})::HUGEINT)"
    quotient = f"({abs_dividend} // ({divisor}))"
    twice_remainder = f"(2 * ({abs_dividend} % ({divisor})))"
    round_up = f"({twice_remainder} > ({divisor}) OR ({twice_remainder} = ({divisor}) AND {quotient} % 2 = 1))::INT"
    return f"(sign({dividend}) * ({quotient} + {round_up}))::BIGINT"


def display_rounded(number: str, places: int) -> str:
    """Build SQL that applies half-even rounding to a double's shortest decimal representation."""
    scaled = f"(try_cast({number}::VARCHAR AS DECIMAL(38, 20)) * {10**places})"
    tie_adjustment = f"(abs({scaled}) % 2 = 0.5)::INT"
    return f"coalesce((round({scaled}) - sign({scaled}) * {tie_adjustment})::DOUBLE / {10**places}, {number})"


def validated_events(events: str) -> str:
    """Build a subquery that adds ``event_time_ms`` and each event's first validation error as ``reason``."""
    return f"""(
    SELECT *, CASE
        WHEN correlation_id = '' THEN 'missing_correlation_id'
        WHEN service_name = '' THEN 'missing_service_name'
        WHEN upper(level) NOT IN ('DEBUG', 'INFO', 'WARN', 'WARNING', 'ERROR') THEN 'invalid_level'
        WHEN event_time_ms IS NULL THEN 'bad_timestamp' END AS reason
    FROM (SELECT *, {parse_epoch_ms('"timestamp"')} AS event_time_ms FROM {events}))"""


def arrived(logs: str) -> str:
    """Build a subquery that adds ``minute_ms``, the max event time of prior arrivals, and its offset from the minute's end."""
    return f"""(
    SELECT *, {floor_to_step("event_time_ms", 60_000)} AS minute_ms,
        max(event_time_ms) OVER (ORDER BY ingest_ts_ms, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS seen_ms,
        coalesce(seen_ms - minute_ms - 60000, -1) AS overdue_ms
    FROM {logs})"""


def context_string(key: str) -> str:
    """Build SQL that extracts ``key`` from ``extra_json`` if its value is a non-empty string, otherwise null."""
    json_expr = "if(json_valid(extra_json), extra_json, NULL)"
    return f"CASE WHEN json_type({json_expr}, '$.{key}') = 'VARCHAR' THEN nullif(({json_expr}) ->> '$.{key}', '') END"


def counter_rates(counter_column: str, rate_column: str) -> str:
    """Build a subquery that adds a counter's per-second rate of increase to ``POLL_READINGS``."""
    return f"""(
    SELECT *, CASE WHEN {counter_column} IS NOT NULL AND sample_ms > before_ms THEN
        {divide_half_even(f"greatest(0, {counter_column} - before)::HUGEINT * 10000", "sample_ms - before_ms")} / 10 END AS {rate_column}
    FROM (
        SELECT *, lag({counter_column} IGNORE NULLS) OVER polls AS before,
            lag(CASE WHEN {counter_column} IS NOT NULL THEN sample_ms END IGNORE NULLS) OVER polls AS before_ms
        FROM {POLL_READINGS} WINDOW polls AS (PARTITION BY deployment ORDER BY sample_ms, poll_id)))"""


VALID_LOGS = f"""(
    SELECT * REPLACE (upper(level) AS level, if(region = '', 'unknown', region) AS region),
        if(status_code BETWEEN 200 AND 599, (status_code // 100) || 'xx', 'none') AS status_class
    FROM {validated_events("log_events")} WHERE reason IS NULL)"""

KEPT_LOGS = f"""(
    SELECT * FROM {VALID_LOGS}
    WHERE level != 'DEBUG' OR md5(concat_ws('|', correlation_id, service_name, "timestamp", message)) < '1999999a')"""

_UTF16_UNITS = """flatten([
    if(unicode(letter) < 65536, [unicode(letter)],
        [55296 + (unicode(letter) - 65536) // 1024, 56320 + (unicode(letter) - 65536) % 1024])
    FOR letter IN regexp_extract_all(message, '(?s).')])"""
_UNSIGNED_HASH = f"list_reduce([0::BIGINT] || {_UTF16_UNITS}, lambda h, u: (31 * h + u) % 4294967296)"
DOC_ID = f"""concat_ws(':', correlation_id, service_name, event_time_ms,
    [if(h = 2147483648, -h, least(h, 4294967296 - h)) FOR h IN [{_UNSIGNED_HASH}]][1])"""

MEASURES = """count(*) AS count,
    count(*) FILTER (level = 'ERROR') AS error_count,
    count(*) FILTER (level IN ('WARN', 'WARNING')) AS warn_count,
    count(*) FILTER (level = 'ERROR') / count(*) AS error_rate,
    avg(latency_ms) AS avg_latency_ms,
    greatest(max(latency_ms), 0) AS max_latency_ms"""

# Lateral join that assigns each log to seven windows: one tumbling and six sliding.
LOG_WINDOWS = f"""LATERAL (
    SELECT 'tumbling_1m' AS window_type, {floor_to_step("event_time_ms", 60_000)} AS window_start_ms
    UNION ALL
    SELECT 'sliding_1m_10s', {floor_to_step("event_time_ms", 10_000)} - 10000 * back FROM range(6) steps(back))"""

CURRENT_METRICS = """(
    SELECT service_name, window_type, epoch_ms(window_start) AS window_start_ms, epoch_ms(window_end) AS window_end_ms,
        count, error_count, warn_count, error_rate, avg_latency_ms, max_latency_ms
    FROM metric_writes
    QUALIFY write_id = max(write_id) OVER (PARTITION BY service_name, window_type, window_start))"""

POLL_READINGS = """(
    SELECT poll_id, deployment, sample_ms,
        list_sum([coalesce(o.end_offset, 0) FOR o IN offsets])::BIGINT AS total_messages,
        list_sum([greatest(0, coalesce(o.end_offset, 0) - greatest(0, coalesce(o.committed_offset, 0)))
            FOR o IN offsets])::BIGINT AS consumer_lag,
        list_sum([coalesce(s.read_records, 0) FOR s IN stages])::BIGINT AS records_processed
    FROM health_polls)"""
