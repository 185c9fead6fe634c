"""DuckDB reference SQL for the ingestion queries that use neither loosely typed JSON nor the wire format."""

from logweir.plans.shared_sql import KEPT_LOGS, VALID_LOGS, arrived, validated_events

SAMPLE_DEBUG_LOGS = (
    f"SELECT record_id, service_name, correlation_id, level FROM {KEPT_LOGS}"
)

DEAD_LETTER_SUMMARY = f"""
SELECT reason, host, count(*) AS dead_letters, min(ingest_ts_ms) AS first_ms, max(ingest_ts_ms) AS last_ms
FROM (
    SELECT reason, host, ingest_ts_ms FROM {validated_events("log_events")} WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'late_event', host, ingest_ts_ms FROM {arrived(VALID_LOGS)} WHERE overdue_ms >= 35000)
GROUP BY ALL
"""
