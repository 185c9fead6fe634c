"""SimHash near-duplicate detection using an inverted index of positional bytes and a count filter.

Fingerprints within Hamming distance d have at least 8 - d equal bytes in the same positions. The index keeps a
posting list for each (position, byte), counts the lists in which each pair co-occurs, and computes the Hamming
distance only for pairs that reach that minimum.

With a single index, each posting list would hold 1/256 of the corpus, so the index is sharded without losing matches:
if the bits are split into d + 1 blocks, matching fingerprints agree on at least one block. A shard holds the
fingerprints that agree on one block. Oversized shards, such as those around a heavily duplicated text, are split
recursively on their remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.sql import exprs, with_exprs
from logweir.llm.columns import DOCUMENT_KEY, ColumnPacker, with_document_key
from logweir.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    concat_ranges,
    make_text_udf,
)
from logweir.operators.graphs import connected_components, min_component_labels
from logweir.operators.joins import hot_key_join, lookup_join
from logweir.session import materialize

_SEED = 42
_PAIRS_PER_BATCH = 250_000


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with ASCII letters lowercased, duplicates included. A text with fewer than
    ``shingle_words`` words is a single shingle. Null texts and texts without words have fingerprint 0.
    """
    return make_text_udf(partial(_fingerprints, shingle_words=shingle_words), "long")(
        text
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts(texts, lower=True)
    text_indices, shingle_starts, shingle_stops = words.shingles(shingle_words)
    data = words.data.copy()
    keep_mask = words.in_word.copy()
    data[words.stops], keep_mask[words.stops] = 0x20, True
    normalized = data[keep_mask].tobytes()
    offsets = sizes_to_offsets(words.stops - words.starts + 1)
    spans = zip(offsets[shingle_starts].tolist(), (offsets[shingle_stops] - 1).tolist())
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.array(
        [hash_fn(normalized[start:stop], _SEED) for start, stop in spans], np.uint64
    )

    nonempty_indices, starts, shingle_counts = np.unique(
        text_indices, return_index=True, return_counts=True
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        is_set = 2 * np.add.reduceat((hashes >> bit) & 1, starts) > shingle_counts
        fingerprints[nonempty_indices[is_set]] |= np.uint64(1 << bit)
    return pa.array(fingerprints.view(np.int64))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row of ``docs``, ignoring other columns.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the minimum id in the
    connected component. Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. Rows with a null id are included, but a group of only such rows has a null ``component_id``.
    """
    doc_fingerprints, representatives = _compute_fingerprints_and_representatives(
        docs, shingle_words, max_distance
    )
    grouped = hot_key_join(doc_fingerprints, representatives, ["fingerprint"])
    return grouped.selectExpr("doc_id", "fingerprint", "leader.doc_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum id in each of the ``near_duplicate_groups``, preserving all columns.

    Ties are broken deterministically. A row with a null id is kept only if every id in its group is null.
    """
    _, representatives = _compute_fingerprints_and_representatives(
        docs, shingle_words, max_distance
    )
    retained_keys = representatives.filter("leader.fingerprint = fingerprint").select(
        "leader.doc", "leader.version"
    )
    packer = ColumnPacker(docs, "doc_id", "text")
    # Each task deduplicates its rows before the shuffle, which the join then reuses. A semi join would be pushed
    # below the window and send all duplicates of a row to one task.
    row_number_expr = (
        "row_number() OVER (PARTITION BY doc, version ORDER BY to_json(carried))"
    )
    deduplicated = with_exprs(
        with_document_key(packer.rows), copy=row_number_expr
    ).filter("copy = 1")
    return packer.unpack(deduplicated.join(retained_keys, DOCUMENT_KEY))


def _compute_fingerprints_and_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and a mapping from each distinct fingerprint to its group's first document."""
    keyed = with_document_key(docs.select("doc_id", "text"))
    hashed = materialize(
        keyed.select(
            *DOCUMENT_KEY, "doc_id", simhash("text", shingle_words).alias("fingerprint")
        )
    )
    first_doc_expr = "min(struct(doc, version, doc_id, fingerprint)) AS first"
    distinct = materialize(hashed.groupBy("fingerprint").agg(*exprs(first_doc_expr)))
    components = connected_components(find_spanning_edges(distinct, max_distance)).toDF(
        "fingerprint", "component"
    )
    with_components = materialize(distinct.join(components, "fingerprint", "left"))
    connected = with_components.filter("component IS NOT NULL")
    representatives = materialize(
        connected.groupBy("component").agg(*exprs("min(first) AS leader"))
    )
    singletons = with_components.filter("component IS NULL").selectExpr(
        "fingerprint", "first AS leader"
    )
    return hashed, materialize(
        hot_key_join(connected, representatives, ["component"])
        .select(*singletons.columns)
        .unionByName(singletons)
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 3, shard_size: int = 512
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values that span each near-duplicate component.

    Each task reduces its matches to a spanning forest, so the edge count of a dense group is linear in its size.
    """
    if not 0 <= max_distance < 8 or shard_size < 2**max_distance:
        raise ValueError(
            "The distance must be 0 to 7 bits, and a shard must hold 2 ** distance fingerprints."
        )
    shards = _shard_fingerprints(
        fingerprints.select("fingerprint"), max_distance, shard_size
    )
    sorted_shards = shards.repartition("mask", "bits").sortWithinPartitions(
        "mask", "bits"
    )
    return materialize(
        sorted_shards.mapInArrow(
            partial(_find_shard_edges, max_distance=max_distance), "a long, b long"
        )
    )


def _shard_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Assign fingerprints to shards, returning ``(mask, bits, fingerprint)`` where ``fingerprint & mask = bits``."""
    num_blocks = max_distance + 1
    free_bits_expr = "filter(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), bit -> bit & mask = 0)"
    masks_expr = f"""transform(sequence(0, {max_distance}), block -> aggregate(
        filter(free, (bit, i) -> i * {num_blocks} div size(free) = block), mask, (all, bit) -> all | bit))"""
    small_shards = []
    to_split = fingerprints.selectExpr("0L AS mask", "fingerprint")
    while True:
        exploded = with_exprs(to_split, free=free_bits_expr).selectExpr(
            f"explode({masks_expr}) AS mask", "fingerprint"
        )
        shards = materialize(
            exploded.selectExpr("mask", "fingerprint & mask AS bits", "fingerprint")
        )
        oversized = materialize(
            shards.groupBy("mask", "bits").count().filter(f"count > {shard_size}")
        )
        if oversized.isEmpty():
            break
        flagged = lookup_join(shards, oversized, ["mask", "bits"])
        small_shards.append(flagged.filter("count IS NULL").drop("count"))
        to_split = (
            flagged.filter("count IS NOT NULL").select("mask", "fingerprint").distinct()
        )
    for level_shards in small_shards:
        shards = shards.unionByName(level_shards)
    return shards


def _find_shard_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for shard_ids, masks, fingerprints in _batch_complete_shards(batches):
        left, right = _find_candidate_pairs(
            shard_ids, masks, fingerprints, min_shared=8 - max_distance
        )
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = fingerprints[
            min_component_labels(left[is_match], right[is_match], len(fingerprints))
        ]
        yield pa.record_batch({"a": fingerprints, "b": roots}).filter(
            fingerprints != roots
        )


def _batch_complete_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rebatch sorted rows into (shard id, mask, fingerprint) arrays of complete shards with a bounded pair count."""

    def split_by_pair_count(
        rows: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        sizes = np.diff(bounds)
        shard_ids = np.repeat(np.arange(len(sizes)), sizes)
        split_points = bounds[1:-1][
            np.diff(np.cumsum(sizes**2 // 2) // _PAIRS_PER_BATCH) > 0
        ]
        for start, stop in pairwise([0, *split_points, bounds[-1]]):
            yield shard_ids[start:stop], rows[0, start:stop], rows[2, start:stop]

    pending_rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                pending_rows,
                [batch[name].to_numpy() for name in ("mask", "bits", "fingerprint")],
            ]
        )
        shard_starts = np.append(0, np.flatnonzero(np.diff(rows[:2]).any(axis=0)) + 1)
        yield from split_by_pair_count(rows, shard_starts)
        pending_rows = rows[:, shard_starts[-1] :]
    yield from split_by_pair_count(pending_rows, np.array([0, pending_rows.shape[1]]))


def _find_candidate_pairs(
    shard_ids: np.ndarray, masks: np.ndarray, fingerprints: np.ndarray, min_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs within each shard whose fingerprints share at least ``min_shared`` positional bytes."""
    size = len(fingerprints)
    encoded_pairs = []
    implicit_matches = np.zeros(size, np.int64)
    for shift in range(0, 64, 8):
        # A byte fully covered by the mask is equal across the shard, so count it without indexing it.
        # A pair is only found if it co-occurs in a posting list, so cap implicit matches at min_shared - 1.
        is_implicit = ((masks >> shift) & 0xFF == 0xFF) & (
            implicit_matches < min_shared - 1
        )
        implicit_matches += is_implicit
        indexed_rows = np.flatnonzero(~is_implicit)
        keys = (
            shard_ids[indexed_rows] << 8 | (fingerprints[indexed_rows] >> shift) & 0xFF
        )
        order = np.argsort(keys, kind="stable")
        postings = indexed_rows[order]
        keys = keys[order]
        next_indices = np.arange(1, len(indexed_rows) + 1)
        pair_counts = np.searchsorted(keys, keys, side="right") - next_indices
        encoded_pairs.append(
            np.repeat(postings, pair_counts) * size
            + postings[concat_ranges(next_indices, pair_counts)]
        )
    pairs, match_counts = np.unique(np.concatenate(encoded_pairs), return_counts=True)
    left, right = np.divmod(pairs, max(size, 1))
    is_candidate = match_counts + implicit_matches[left] >= min_shared
    return left[is_candidate], right[is_candidate]


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
