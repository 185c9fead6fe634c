"""DuckDB reference SQL for the search queries."""

from logweir.plans.shared_sql import floor_to_step

TAIL_LOGS = """
SELECT row_number() OVER (ORDER BY event_time_ms DESC, doc_id DESC)::INT AS position, doc_id, "timestamp",
    event_time_ms, service_name, level, correlation_id, message
FROM search_docs QUALIFY position <= 30
"""

FILTER_LOGS = """
SELECT doc_id, event_time_ms, service_name, level, status_code, region, correlation_id, message
FROM search_docs
WHERE service_name IN ('billing', 'dispatch') AND level IN ('ERROR', 'WARN') AND status_class IN ('4xx', '5xx')
    AND event_time_ms BETWEEN epoch_ms(TIMESTAMP '2025-03-09 18:00') AND epoch_ms(TIMESTAMP '2025-03-10 18:00')
"""

SEARCH_MESSAGES = r"""
SELECT mode, doc_id, event_time_ms, service_name, message
FROM (
    SELECT *, regexp_extract_all(lower(message), '[\pL\pN]+') AS tokens, unnest(['any', 'all', 'exact']) AS mode
    FROM search_docs)
WHERE CASE mode
    WHEN 'any' THEN list_has_any(tokens, ['upstream', 'timeout'])
    WHEN 'all' THEN list_has_all(tokens, ['upstream', 'timeout'])
    ELSE message = 'call aborted, upstream fault' END
"""

TOP_EXACT_MESSAGES = """
SELECT service_name, row_number() OVER (PARTITION BY service_name ORDER BY count(*) DESC, message)::INT AS position,
    message, count(*) AS documents, max(event_time_ms) AS last_ms
FROM search_docs WHERE level IN ('WARN', 'WARNING', 'ERROR') AND length(message) <= 256
GROUP BY service_name, message QUALIFY position <= 10
"""

FACET_COUNTS = """
SELECT field, value, count(*) AS documents, count(*) / (SELECT count(*) FROM search_docs) AS share
FROM (
    UNPIVOT search_docs ON service_name, level, correlation_id, status_class, region, endpoint, user_id, host
    INTO NAME field VALUE value)
GROUP BY field, value
"""

LOG_HISTOGRAM = f"""
SELECT bucket_ms, count(doc_id) AS documents, count(*) FILTER (level = 'ERROR') AS errors,
    count(*) FILTER (level IN ('WARN', 'WARNING')) AS warnings,
    count(*) FILTER (level NOT IN ('ERROR', 'WARN', 'WARNING')) AS "others"
FROM (
    SELECT day_ms + 1800000 * unnest(range(48)) AS bucket_ms
    FROM (SELECT DISTINCT {floor_to_step("event_time_ms", 86_400_000)} AS day_ms FROM search_docs))
LEFT JOIN search_docs ON bucket_ms = {floor_to_step("event_time_ms", 1_800_000)}
GROUP BY bucket_ms
"""

EXTRA_KEY_PROFILE = r"""
SELECT service_name, entry.key AS extra_key, count(*) AS documents, count(*) / min(service_documents) AS coverage,
    count(DISTINCT entry.value) AS distinct_values,
    count(*) FILTER (regexp_full_match(entry.value, '-?[0-9]+(\.[0-9]+)?')) AS numeric_values,
    min(event_time_ms) AS first_ms
FROM (
    SELECT *, unnest(map_entries(extra)) AS entry
    FROM (SELECT *, count(*) OVER (PARTITION BY service_name) AS service_documents FROM search_docs))
WHERE entry.value IS NOT NULL GROUP BY 1, 2
"""

PROMOTE_EXTRA_FIELDS = r"""
SELECT correlation_id, service_name, event_time_ms, texts[1] AS trip_id, texts[2] AS payment_id,
    CASE WHEN regexp_full_match(texts[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(texts[3] AS DOUBLE)) THEN try_cast(texts[3] AS DOUBLE) END AS amount,
    CASE WHEN regexp_full_match(texts[4], '[+-]?[0-9]+') THEN try_cast(texts[4] AS INT) END AS radius_km
FROM (
    SELECT *, json_extract_string(
        if(json_valid(extra_json), extra_json, NULL), ['$.trip_id', '$.payment_id', '$.amount', '$.radius_km']) AS texts
    FROM log_archive)
WHERE list_count(texts) > 0
"""

ENRICH_REGION_LOOKUP = """
SELECT doc_id, doc.region, site.region IS NOT NULL AS "matched", area, datacenter
FROM search_docs doc LEFT JOIN region_sites site ON doc.region = site.region
"""
