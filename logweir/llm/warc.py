"""Read and write pages as sharded WARC files.

Output is deterministic: the same pages produce identical file names and bytes regardless of input partitioning.
Shard ranges, record order, record ids and file rollover points are all derived from the content.

Each task writes to a temporary file and renames it once complete. The final name includes the file's digest, so
retried and speculative tasks are idempotent. After all tasks succeed, the manifest of their files is committed by
rename in the same way. Readers rely only on the manifest.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logweir.functions.sql import exprs, with_exprs
from logweir.llm.warc_format import (
    PAGE_ID,
    PAYLOAD_LENGTH,
    REFERS_TO_PAGE_ID,
    Capture,
    build_warcinfo_record,
    build_page_record,
    read_records,
    sha256,
)
from logweir.operators.joins import lookup_join
from logweir.operators.ordered import with_bisect_right
from logweir.session import materialize, task_count
from logweir.sources.files import Folder

MANIFEST = "manifest"

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "part": pa.int32(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_id": pa.string(),
        "refers_to_record_id": pa.string(),
        "file": pa.string(),
    }
)
_HEADER_BYTES = 512
_SAMPLES_PER_SHARD = 16
_MIN_SHARD_BYTES = 16 << 20
_MAX_SHARDS = 32_768
_BATCH_BYTES = 8 << 20
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class WarcLayout:
    """File size, sharding and payload deduplication settings for an archive."""

    file_bytes: int = 1_000_000_000
    """Maximum compressed file size. A file with a single page may exceed it."""
    shard_bytes: int = 8 << 30
    """Target number of uncompressed bytes written per task."""
    min_shards: int = 256
    """Minimum number of tasks for a small crawl, provided each gets at least several megabytes."""
    min_revisit_bytes: int = 100
    date: str = "1970-01-01T00:00:00Z"
    """Capture timestamp written to all record headers."""


def write_warc(
    pages: DataFrame, folder: str, layout: WarcLayout = WarcLayout()
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row, ordered by id, and return the manifest.

    The payload is the UTF-8 encoded html. Payloads of at least ``min_revisit_bytes`` are deduplicated: the first page
    is a response record and the rest, including duplicate rows, are revisit records. A null html is written as empty
    and a null url as ``about:blank``. Null ids sort last, other columns are ignored, and empty input produces an
    empty manifest.

    ``folder`` must be accessible from the executors via ``pyarrow.fs`` and must not contain a committed archive.
    """
    spark = pages.sparkSession
    target = Folder(pages.sparkSession, folder)
    if target.exists(MANIFEST):
        raise FileExistsError(f"{folder} already holds an archive.")
    target.make("")
    rows = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(nvl(html, '')) AS payload",
    )
    rows = with_exprs(rows, key=f"nvl(page_id, {2**63 - 1})")
    index = materialize(
        with_exprs(rows, digest="sha2(payload, 256)", size="length(payload)").drop(
            "payload"
        )
    )
    boundaries = _compute_shard_boundaries(index, layout)

    # Each revisit marker sorts just before its page, so the payloads are shuffled once and need no join.
    entries = rows.unionByName(_find_revisits(index, layout), allowMissingColumns=True)
    entries = entries.withColumn(
        "cuts", F.from_json(F.lit(json.dumps(boundaries)), "array<long>")
    )
    sharded = with_bisect_right(entries, "shard", "cuts", "key", len(boundaries)).drop(
        "cuts"
    )
    sorted_entries = sharded.repartitionById(
        len(boundaries) + 1, "shard"
    ).sortWithinPartitions(
        "key", F.isnotnull("payload"), F.asc_nulls_last("page_id"), "url", "payload"
    )
    manifest = sorted_entries.mapInArrow(
        partial(_write_shards, folder=target.uri, layout=layout),
        from_arrow_schema(_MANIFEST_SCHEMA),
    )
    temp_name = f".draft-{uuid.uuid4().hex}"
    manifest.write.parquet(target.path(temp_name))
    target.move(temp_name, MANIFEST)
    return read_manifest(spark, folder)


def _compute_shard_boundaries(index: DataFrame, layout: WarcLayout) -> list[int]:
    """Return the keys at which new shards start, using a hash-based sample of keys weighted by record size."""
    total_bytes = index.selectExpr(f"nvl(sum(size + {_HEADER_BYTES}L), 1)").first()[0]
    min_parallelism = min(layout.min_shards, total_bytes / _MIN_SHARD_BYTES)
    num_shards = min(
        math.ceil(max(total_bytes / layout.shard_bytes, min_parallelism)), _MAX_SHARDS
    )
    probability_expr = (
        f"(size + {_HEADER_BYTES}L) * {num_shards * _SAMPLES_PER_SHARD / total_bytes}D"
    )
    sampled = (
        index.where(
            f"shiftrightunsigned(xxhash64(key), 11) / pow(2, 53) < {probability_expr}"
        )
        .select("key")
        .distinct()
    )
    keys = np.sort(sampled.toArrow()["key"].to_numpy())
    return (
        np.unique(keys[np.arange(1, num_shards) * len(keys) // num_shards]).tolist()
        if len(keys)
        else []
    )


def _find_revisits(index: DataFrame, layout: WarcLayout) -> DataFrame:
    """Return a ``(key, digest, original)`` revisit marker for each page that duplicates an earlier page's payload."""
    sort_key_expr = "struct(key, page_id IS NULL AS unnamed, page_id, url)"
    eligible = index.where(f"size >= {layout.min_revisit_bytes}")
    groups = eligible.groupBy("digest").agg(
        *exprs(f"min({sort_key_expr}) AS original", "count(*) AS n")
    )
    duplicates = lookup_join(
        eligible, materialize(groups.where("n > 1").drop("n")), "digest", "inner"
    )
    return duplicates.where(f"{sort_key_expr} != original").select(
        "key", "digest", "original"
    )


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", folder)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, layout: WarcLayout
) -> Iterator[pa.RecordBatch]:
    for shard, entries in groupby(_iter_rows(batches), itemgetter("shard")):
        yield pa.RecordBatch.from_pylist(
            list(_write_files(_iter_records(entries, layout), folder, shard, layout)),
            _MANIFEST_SCHEMA,
        )


def _iter_records(
    entries: Iterable[dict], layout: WarcLayout
) -> Iterator[tuple[Capture, bytes]]:
    for _, group in groupby(entries, itemgetter("key")):
        originals = {}
        prev_entry = None
        duplicate_index = 0
        for entry in group:
            if original_ref := entry["original"]:
                originals[entry["digest"]] = Capture(
                    original_ref["page_id"], original_ref["url"], entry["digest"]
                )
                continue
            prev_entry, duplicate_index, payload = (
                entry,
                duplicate_index + 1 if entry == prev_entry else 0,
                entry["payload"],
            )
            capture = Capture(
                entry["page_id"], entry["url"], sha256(payload), duplicate_index
            )
            original = originals.setdefault(capture.digest, capture)
            is_revisit = (
                original != capture and len(payload) >= layout.min_revisit_bytes
            )
            yield capture, build_page_record(
                capture, payload, layout.date, original if is_revisit else None
            )


def _write_files(
    records: Iterator[tuple[Capture, bytes]],
    folder: str,
    shard: int,
    layout: WarcLayout,
) -> Iterator[dict]:
    """Write one shard's records and yield a manifest row for each file."""
    fs, root = _resolve_file_system(folder)
    part, (capture, record) = 0, next(records, (None, b""))
    while capture:
        temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
        warcinfo = build_warcinfo_record(capture, layout.date)
        row = {
            "shard": shard,
            "part": part,
            "records": 0,
            "bytes": len(warcinfo),
            "first_page_id": capture.page_id,
        }
        digest = hashlib.sha256(warcinfo)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            while capture and (
                not row["records"] or row["bytes"] + len(record) <= layout.file_bytes
            ):
                stream.write(record)
                digest.update(record)
                row.update(
                    records=row["records"] + 1,
                    bytes=row["bytes"] + len(record),
                    last_page_id=capture.page_id,
                )
                capture, record = next(records, (None, b""))
        file_name = f"pages-{shard:05}-{part:05}-{digest.hexdigest()[:16]}.warc.gz"
        if fs.get_file_info(f"{root}/{file_name}").is_file:
            fs.delete_file(temp_path)
        else:
            fs.move(temp_path, f"{root}/{file_name}")
        yield row | {"file": file_name, "sha256": digest.hexdigest()}
        part += 1


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed archive's manifest: each file's shard, part, page count, size, digest and page id range."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        Folder(spark, folder).path(MANIFEST)
    )


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read a committed archive as one row per page. Files are streamed, and a corrupt file fails the read.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. They are computed for response records and
    taken from the header for revisit records, whose own ``payload`` is null. If ``payloads`` is false, payloads are
    verified but not returned.
    """
    read_partition = partial(
        _read_files, folder=Folder(spark, folder).uri, payloads=payloads
    )
    files = read_manifest(spark, folder).select("file", "records")
    return files.repartition(task_count(spark), "file").mapInArrow(
        read_partition, from_arrow_schema(_PAGE_SCHEMA)
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, payloads: bool
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    for manifest_row in _iter_rows(batches):
        rows, buffered_bytes, page_count = [], 0, 0
        with fs.open_input_stream(
            f"{root}/{manifest_row['file']}", compression=None, buffer_size=1 << 20
        ) as stream:
            for headers, payload in read_records(stream):
                if headers["WARC-Type"] != "warcinfo":
                    rows.append(
                        _parse_page(headers, payload, payloads)
                        | {"file": manifest_row["file"]}
                    )
                    buffered_bytes, page_count = (
                        buffered_bytes + len(payload) + _HEADER_BYTES,
                        page_count + 1,
                    )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _PAGE_SCHEMA)
                    rows, buffered_bytes = [], 0
        if page_count != manifest_row["records"]:
            raise ValueError(
                f"{manifest_row['file']} has {page_count} pages instead of {manifest_row['records']}."
            )
        yield pa.RecordBatch.from_pylist(rows, _PAGE_SCHEMA)


def _parse_page(headers: dict[str, str], payload: bytes, keep_payload: bool) -> dict:
    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    is_response = headers["WARC-Type"] == "response"
    return {
        "page_id": get_int_header(PAGE_ID),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": get_int_header(REFERS_TO_PAGE_ID),
        "payload": payload if is_response and keep_payload else None,
        "payload_bytes": (
            len(payload) if is_response else get_int_header(PAYLOAD_LENGTH)
        ),
        "payload_digest": (
            sha256(payload)
            if is_response
            else headers["WARC-Payload-Digest"].removeprefix("sha256:")
        ),
        "record_id": headers["WARC-Record-ID"],
        "refers_to_record_id": headers.get("WARC-Refers-To"),
    }
