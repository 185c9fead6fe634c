"""DuckDB reference SQL for the queries that trace requests and failures."""

from logweir.plans.shared_sql import context_string, floor_to_step

_TRACE_STEPS = """(
    SELECT *, row_number() OVER (PARTITION BY correlation_id ORDER BY event_time_ms, doc_id)::INT AS step
    FROM search_docs QUALIFY step <= 200)"""

TRACE_REQUESTS = f"""
SELECT correlation_id, step, (count(*) OVER (PARTITION BY correlation_id))::INT AS span_count, doc_id, event_time_ms,
    service_name, level, status_code, latency_ms, message
FROM {_TRACE_STEPS} WHERE correlation_id IN (SELECT correlation_id FROM trace_lookups)
"""

TRACE_ARCHIVE = """
SELECT correlation_id, rank() OVER (PARTITION BY correlation_id ORDER BY event_time_ms) AS step, event_time_ms,
    "timestamp", service_name, level, message
FROM log_archive WHERE correlation_id IN (SELECT correlation_id FROM trace_lookups)
"""

TRACE_SUMMARIES = f"""
SELECT correlation_id, count(*)::INT AS span_count, list_sort(list(DISTINCT service_name)) AS services,
    list(doc_id ORDER BY step) AS doc_ids, list(level ORDER BY step) AS levels, min(event_time_ms) AS first_ms,
    max(event_time_ms) AS last_ms
FROM {_TRACE_STEPS} GROUP BY correlation_id
"""

TRACE_PATH_VARIANTS = f"""
WITH traces AS (
    SELECT correlation_id, string_agg(service_name, '>' ORDER BY step) FILTER (moved) AS path,
        bool_or(level = 'ERROR') AS failed, max(event_time_ms) - min(event_time_ms) AS duration_ms
    FROM (
        SELECT *, service_name IS DISTINCT FROM lag(service_name) OVER steps AS moved
        FROM {_TRACE_STEPS} WINDOW steps AS (PARTITION BY correlation_id ORDER BY step))
    WHERE correlation_id != '-' GROUP BY correlation_id)
SELECT path, count(*) AS requests, count(*) FILTER (failed) AS with_error, avg(duration_ms) AS avg_duration_ms,
    min(correlation_id) AS example_id
FROM traces GROUP BY path
"""

REQUEST_OUTCOMES = f"""
SELECT {floor_to_step("first_ms", 3_600_000)} AS hour_ms, count(*) AS requests,
    count(*) FILTER (status BETWEEN 200 AND 399) AS succeeded, count(*) FILTER (status BETWEEN 400 AND 499) AS rejected,
    count(*) FILTER (status BETWEEN 500 AND 599) AS failed,
    count(*) FILTER (status IS NULL OR status NOT BETWEEN 200 AND 599) AS unfinished, failed / requests AS failure_rate
FROM (
    SELECT min(event_time_ms) AS first_ms,
        last(status_code ORDER BY event_time_ms, status_code)
            FILTER (service_name = 'edge-gateway' AND status_code != 0) AS status
    FROM log_archive WHERE correlation_id != '-' GROUP BY correlation_id)
GROUP BY 1
"""

SLOWEST_REQUESTS = """
WITH calls AS (SELECT * FROM log_archive WHERE correlation_id != '-' AND isfinite(latency_ms) AND latency_ms > 0),
wholes AS (
    SELECT DISTINCT ON (correlation_id) correlation_id, coalesce(endpoint, '') AS endpoint, latency_ms AS total_ms
    FROM calls WHERE service_name = 'edge-gateway' ORDER BY 1, 3 DESC, 2),
parts AS (
    SELECT DISTINCT ON (correlation_id) correlation_id, service_name AS slowest_service, latency_ms AS slowest_ms
    FROM calls WHERE service_name != 'edge-gateway' ORDER BY 1, 3 DESC, 2)
SELECT endpoint, row_number() OVER (PARTITION BY endpoint ORDER BY total_ms DESC, correlation_id)::INT AS position,
    correlation_id, total_ms, slowest_service, slowest_ms
FROM wholes LEFT JOIN parts USING (correlation_id) QUALIFY position <= 20
"""

FIRST_ERROR_SERVICES = """
SELECT service_name, count(*) AS requests, count(*) FILTER (service_name = origin) AS originated,
    count(*) FILTER (service_name != origin) AS inherited,
    count(*) FILTER (service_name = origin AND services > 1) AS spread
FROM (
    SELECT unnest(list(DISTINCT service_name)) AS service_name, count(DISTINCT service_name) AS services,
        first(service_name ORDER BY event_time_ms, service_name) AS origin
    FROM log_archive WHERE correlation_id != '-' AND level = 'ERROR' GROUP BY correlation_id)
GROUP BY service_name
"""

ERROR_SIGNATURES = """
SELECT service_name, regexp_replace(split_part(coalesce(message, ''), chr(10), 1), '[0-9]+', '#', 'g') AS signature,
    count(*) AS logs, count(DISTINCT correlation_id) FILTER (correlation_id != '-') AS requests,
    count(DISTINCT host) AS hosts, min(event_time_ms) AS first_ms, max(event_time_ms) AS last_ms
FROM log_archive WHERE level = 'ERROR' GROUP BY ALL
"""

INCIDENT_IMPACT = f"""
WITH bad AS (
    SELECT service_name, {floor_to_step("event_time_ms", 3_600_000)} AS hour_ms FROM log_archive
    GROUP BY ALL HAVING count_if(level = 'ERROR') >= 2 AND 5 * count_if(level = 'ERROR') > count(*)),
outages AS (
    SELECT service_name, min(hour_ms) AS start_ms, max(hour_ms) + 3600000 AS end_ms
    FROM (SELECT *, hour_ms - 3600000 * row_number() OVER (PARTITION BY service_name ORDER BY hour_ms) AS run FROM bad)
    GROUP BY service_name, run),
failures AS (SELECT *, nullif(correlation_id, '-') AS request FROM log_archive WHERE level = 'ERROR'),
sizes AS (
    SELECT service_name, start_ms, end_ms, count(*) AS errors, count(DISTINCT region) AS regions,
        count(DISTINCT request) AS requests, list(DISTINCT request) AS ids
    FROM outages JOIN failures USING (service_name)
    WHERE event_time_ms >= start_ms AND event_time_ms < end_ms GROUP BY ALL)
SELECT * EXCLUDE (ids), (
    SELECT count(DISTINCT other.service_name) FROM failures other
    WHERE other.service_name != sizes.service_name AND list_contains(ids, other.request)) AS other_services
FROM sizes
"""

SERVICE_CALL_EDGES = f"""
SELECT caller, callee, count(*) AS calls, count(DISTINCT correlation_id) AS requests,
    count(DISTINCT correlation_id) FILTER (failed) AS failed_requests, failed_requests / requests AS failure_rate
FROM (
    SELECT *, EXISTS (
        FROM log_archive log
        WHERE log.correlation_id = named.correlation_id AND log.service_name = callee AND log.level = 'ERROR') AS failed
    FROM (
        SELECT correlation_id, service_name AS caller, {context_string("downstream")} AS callee
        FROM log_archive WHERE correlation_id != '-') named
    WHERE callee IS NOT NULL)
GROUP BY caller, callee
"""

SERVICE_BLAST_RADIUS = f"""
WITH RECURSIVE calls AS (
    SELECT DISTINCT service_name AS caller, {context_string("downstream")} AS callee FROM log_archive),
chains AS (
    SELECT caller, callee, 1 AS hops FROM calls
    UNION
    SELECT chains.caller, calls.callee, hops + 1 FROM chains JOIN calls ON chains.callee = calls.caller
    WHERE hops < (SELECT count(DISTINCT callee) FROM calls))
SELECT callee AS service_name, caller AS dependent, min(hops) AS hops FROM chains WHERE caller != callee GROUP BY ALL
"""

LINKED_REQUEST_GROUPS = f"""
WITH RECURSIVE mentions AS (
    SELECT DISTINCT correlation_id,
        unnest(['trip ' || {context_string("trip_id")}, 'payment ' || {context_string("payment_id")}]) AS mention
    FROM log_archive WHERE correlation_id != '-'),
links AS (
    SELECT DISTINCT one.correlation_id AS here, other.correlation_id AS there
    FROM mentions one JOIN mentions other USING (mention)),
reach AS (
    SELECT DISTINCT correlation_id, correlation_id AS here FROM mentions
    UNION
    SELECT correlation_id, there FROM reach JOIN links USING (here))
SELECT correlation_id, min(here) AS group_id, count(*) AS group_size FROM reach GROUP BY correlation_id
"""
