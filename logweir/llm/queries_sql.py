"""DuckDB reference SQL for the columns that the named queries compute exactly. Model predictions are not covered."""

import string

from logweir.llm.words import WORD_PATTERN


def _lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


# DuckDB has no built-in CRC-32, so the caller must register a `crc32(text)` function.
UNIGRAM_SCORES = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, text FROM documents
), tokens AS MATERIALIZED (
    SELECT row_no, doc_id, held_out,
        unnest(list_append(regexp_extract_all({_lower("coalesce(text, '')")}, '{WORD_PATTERN}'), '')) AS token
    FROM docs
), counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (SELECT coalesce(sum(n), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY row_no, doc_id, held_out"""

LONGEST_URL_RULES = f"""
WITH rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
), addresses AS (
    SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS rest,
        split_part(split_part(rest, '?', 1), '#', 1) AS address,
        {_lower("split_part(address, '/', 1)")} AS host, address[length(host) + 1:] AS path
    FROM pages
)
SELECT page_id, host, path, (
    SELECT arg_max(domain || prefix, length(domain || prefix)) FROM rules
    WHERE (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)) AS rule
FROM addresses"""

TEXT_MEASURES = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '{WORD_PATTERN}') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM documents
), runs AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS run
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW along AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1
), covered AS (
    SELECT row_no, count(DISTINCT word_no) AS n
    FROM (SELECT row_no, unnest(range(place, place + 3)) AS word_no FROM repeated) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
    length(body) - length(regexp_replace(body, '{WORD_PATTERN}', '', 'g')) AS word_chars,
    length(body) - length(translate(body, '#*$%&|<>', '')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (row_no)"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), placed AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER copies > 1 AS is_revisit, min(page_id) OVER copies AS original
    FROM payloads WINDOW copies AS (PARTITION BY payload_digest ORDER BY page_id)
)
SELECT page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, original, NULL) AS refers_to
FROM placed"""
