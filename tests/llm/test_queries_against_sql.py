"""Tests that each named query's exactly reproducible columns match DuckDB on recorded and synthetic edge-case data."""

import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from logweir.llm import queries, queries_sql
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, junk, prose, table

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "http://EXAMPLE.org",
    "http://a.example.org/en/17?x=://b/#c",
    "https://notexample.org/es/2",
    "x://É.COM/de/?",
    "a?b://shop.com/fr/#/de/",
    "http://shop.com:80/de/3",
    "://",
]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    line = prose("line", 12)
    texts = [
        *EDGE_CASE_TEXTS,
        junk(0, 60),
        "a a a a",
        f"{line}\n\n{line}\n \n{line}",
        prose(1, 20_000),
        prose(2, 50) * 2,
    ]
    docs = [
        (doc_id, text, None, "web", None) for doc_id, text in enumerate(texts * 3, -4)
    ]
    html_bodies = [None, "", "x" * 99, "é" * 50, prose(3, 80)]
    pages = [
        (page_id, url, html_bodies[page_id % len(html_bodies)])
        for page_id, url in enumerate(EDGE_CASE_URLS * 2)
    ]
    tables = {
        "documents": table(spark, [*docs, docs[-1]], DOCUMENT_SCHEMA),
        "pages": table(
            spark, [*pages, pages[3]], "page_id long, url string, html string"
        ),
        "labels": table(
            spark,
            [(1, 1, None), (2, None, 0), (3, 0, 1)],
            "doc_id long, quality int, toxic int",
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("corpus", ["data_dir", "odd_corpus"])
@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.class_model_scores, queries_sql.UNIGRAM_SCORES, id="scores"
        ),
        pytest.param(queries.url_verdicts, queries_sql.LONGEST_URL_RULES, id="urls"),
        pytest.param(
            queries.quality_verdicts, queries_sql.TEXT_MEASURES, id="measures"
        ),
        pytest.param(queries.warc_round_trip, queries_sql.ARCHIVED_PAGES, id="archive"),
    ],
)
def test_query_matches_duckdb(spark, request, corpus, query, statement):
    corpus_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for name in ("documents", "pages"):
            conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        relation = conn.sql(statement)
        columns = relation.columns
        expected = relation.order("ALL").fetchall()
    actual = query(spark, corpus_dir).select(columns).orderBy(columns).collect()
    assert expected and [list(row) for row in actual] == [
        [
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        ]
        for row in expected
    ]
