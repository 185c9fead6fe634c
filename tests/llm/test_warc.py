"""Tests for lossless WARC round trips, deterministic output, file rollover and commits, using synthetic pages."""

import gzip
import hashlib

import pyarrow.parquet as pq
import pytest

from logweir.llm import queries
from logweir.llm.warc import WarcLayout, read_warc, write_warc
from tests.llm.corpora import prose, table, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = WarcLayout(file_bytes=8000, shard_bytes=60_000)


def crawl(spark):
    rows = [
        (n, f"http://example.org/{n}", prose(n if n % 3 else "same", 200))
        for n in range(-20, 200)
    ]
    return table(spark, rows, PAGE_SCHEMA)


def read_warc_files(folder):
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def test_edge_case_pages_round_trip(spark, tmp_path):
    dedupable_html = "é" * 50
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 50_000
    pages = [
        (1, None, None, "response", None),
        (2, "", "", "response", None),
        (3, "u", "x" * 99, "response", None),
        (4, "u", "x" * 99, "response", None),
        (5, "http://a/ b\r\nWARC-Type: fake", dedupable_html, "response", None),
        (5, "http://a/ b\r\nWARC-Type: fake", dedupable_html, "revisit", 5),
        (6, "v", dedupable_html, "revisit", 5),
        (6, "w", warc_like_html, "response", None),
        (None, "v", dedupable_html, "revisit", 5),
    ]
    write_warc(
        with_conflicting_columns(
            table(spark, reversed(pages), PAGE_SCHEMA), "key", "payload", "shard"
        ),
        str(tmp_path),
        SMALL_LAYOUT,
    )
    rows = read_warc(spark, str(tmp_path)).collect()
    rows.sort(key=lambda row: (row.page_id or 99, row.url, row.record_type))
    assert [(row.page_id, row.record_type, row.refers_to) for row in rows] == [
        (page[0], *page[3:]) for page in pages
    ]
    records_by_id = {row.record_id: row for row in rows}
    assert len(records_by_id) == len(pages)
    for row, (_, _, html, _, _) in zip(rows, pages):
        payload = (html or "").encode()
        assert (
            records_by_id[row.refers_to_record_id or row.record_id].payload == payload
        )
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )
    assert (rows[0].url, rows[4].url) == (
        "about:blank",
        "http://a/%20b%0D%0AWARC-Type:%20fake",
    )


def test_files_are_ordered_size_limited_and_independent_of_partitioning(
    spark, tmp_path
):
    manifest = (
        write_warc(crawl(spark), str(tmp_path / "a"), SMALL_LAYOUT)
        .orderBy("shard", "part")
        .collect()
    )
    write_warc(crawl(spark).repartition(7), str(tmp_path / "b c"), SMALL_LAYOUT)
    files = read_warc_files(tmp_path / "a")
    assert files == read_warc_files(tmp_path / "b c")
    assert [(row.file, row.bytes, row.sha256) for row in manifest] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert manifest[-1].shard > 2 and max(row.part for row in manifest) > 1
    assert all(len(data) <= SMALL_LAYOUT.file_bytes for data in files.values())
    assert [
        n for row in manifest for n in range(row.first_page_id, row.last_page_id + 1)
    ] == list(range(-20, 200))
    assert all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for data in files.values()
    )
    assert not list((tmp_path / "a").glob(".draft*"))
    revisits = (
        read_warc(spark, str(tmp_path / "a"))
        .filter("record_type = 'revisit'")
        .collect()
    )
    assert sorted((row.page_id, row.refers_to) for row in revisits) == [
        (n, -18) for n in range(-15, 200, 3)
    ]


def test_rerun_completes_partial_write_and_does_not_overwrite_committed_archive(
    spark, tmp_path
):
    complete_dir = tmp_path / "whole"
    partial_dir = tmp_path / "broken"
    write_warc(crawl(spark), str(complete_dir), SMALL_LAYOUT)
    partial_dir.mkdir()
    name, data = next(iter(read_warc_files(complete_dir).items()))
    (partial_dir / name).write_bytes(data)
    (partial_dir / ".draft-of-a-lost-task").write_bytes(data[:100])
    write_warc(crawl(spark), str(partial_dir), SMALL_LAYOUT)
    assert read_warc_files(partial_dir) == read_warc_files(complete_dir)
    with pytest.raises(FileExistsError):
        write_warc(crawl(spark), str(partial_dir), SMALL_LAYOUT)

    (partial_dir / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"200 OK", b"404 NO"))
    )
    with pytest.raises(Exception, match="is damaged"):
        read_warc(spark, str(partial_dir)).collect()


def test_empty_input(spark, tmp_path):
    assert write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_recorded_pages_round_trip(spark, data_dir):
    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    payloads = sorted(
        (page["page_id"], (page["html"] or "").encode()) for page in pages
    )
    rows = sorted(row[:3] for row in queries.warc_round_trip(spark, data_dir).collect())
    assert rows == [
        (page_id, len(payload), hashlib.sha256(payload).hexdigest())
        for page_id, payload in payloads
    ]
