"""Exact substring deduplication of a corpus using a sparse suffix array.

A *window* is a sequence of ``min_words`` consecutive words. A word is removed if it lies in a window that also occurs
earlier in the corpus, ordered by document id and position, so the first occurrence of a passage is kept.

1. For each window, select only the suffix whose leading words, its *seed*, have the minimum hash. Identical windows
   select the same offset regardless of their context (minimisers; Grabowski and Raniszewski, 2015).
2. Drop suffixes with a unique seed, since they cannot match. Range-partition and sort the rest, which spreads a
   heavily duplicated passage over many tasks, and compare adjacent suffixes.
3. Extend each match word by word in both directions, across the windows that selected the suffixes. Matches of
   consecutive suffixes overlap and merge into complete passages.
4. Two suffixes that match mainly to the left can be separated by a third suffix or a partition boundary. Wherever
   that is possible, compare the windows that no adjacent suffix resolved by hash, so no duplicate is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.sql import exprs, with_exprs
from logweir.llm.columns import DOCUMENT_KEY, ColumnPacker, with_document_key
from logweir.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    from_binary,
    iter_chunks,
    hash_ranges,
    concat_ranges,
    mix64,
    make_text_udf,
    to_binary,
)

_SEED_SCHEMA = "seed long, doc long, version long, position int"
# Words are stored as 32-bit codes: `suffix` starts at `position`, and `before` holds the preceding words in reverse.
_SUFFIX_SCHEMA = f"{_SEED_SCHEMA}, suffix binary, before binary"
_SUFFIX_ORDER = ("seed", "suffix", "before", "doc", "version", "position")
# Null hash: the windows starting at `first` through `last` are duplicates, except any found to be a first occurrence.
# Non-null hash: the window at `first` is the first occurrence if no earlier window has the same hash.
_MATCH_SCHEMA = "doc long, version long, first int, last int, window_hash long"
_DEDUPED_TEXT_SCHEMA = "text string, spans array<struct<start: int, stop: int>>"


def remove_duplicate_passages(
    docs: DataFrame, min_words: int = 50, seed_words: int = 12
) -> DataFrame:
    """Remove duplicate passages from each row's ``text``, and add ``removed_spans`` and ``removed_words``.

    Spans are zero-based, half-open word ranges; the whitespace around them is preserved. Matching is case-sensitive
    and treats all whitespace between words as equal. Duplicates within a single text are removed too.

    Null, empty and short texts are unchanged. Rows with the same id and text count as one document and get the same
    result. Documents with a null id sort last. Other columns pass through unless named like the two new columns.
    """
    if not 0 < seed_words <= min_words:
        raise ValueError(
            "A seed has at least one word and at most as many as a repeat."
        )
    params = {"min_words": min_words, "seed_words": seed_words}
    packer = ColumnPacker(docs, "doc_id", "text")
    # Both joins below use this same DataFrame, so Spark shuffles the texts once and reuses the exchange.
    keyed = with_document_key(packer.rows)

    seeds = keyed.select(*DOCUMENT_KEY, "text").mapInArrow(
        partial(_extract_seeds, **params), _SEED_SCHEMA
    )
    suffixes = keyed.join(
        _find_unique_seed_positions(seeds), DOCUMENT_KEY, "left"
    ).mapInArrow(partial(_extract_suffixes, **params), _SUFFIX_SCHEMA)
    suffix_array = suffixes.repartitionByRange(*_SUFFIX_ORDER).sortWithinPartitions(
        *_SUFFIX_ORDER
    )
    matches = suffix_array.mapInArrow(
        partial(_compare_adjacent_suffixes, **params), _MATCH_SCHEMA
    )

    with_matches = keyed.join(_aggregate_matches(matches), DOCUMENT_KEY, "left")
    remove_spans_udf = make_text_udf(
        partial(_remove_spans, min_words=min_words), _DEDUPED_TEXT_SCHEMA
    )
    result = with_exprs(
        with_matches.withColumn(
            "cut", remove_spans_udf(F.expr("if(marks IS NULL, NULL, text)"), "marks")
        ),
        text="if(marks IS NULL, text, cut.text)",
        removed_spans="cut.spans",
        removed_words="aggregate(cut.spans, 0L, (sum, span) -> sum + span.stop - span.start)",
    )
    return packer.unpack(result, "removed_spans", "removed_words")


class _Minimisers:
    """Minimisers of a document batch. The suffix at word ``at`` is selected by windows ``first`` through ``last``."""

    def __init__(self, docs: pa.RecordBatch, min_words: int, seed_words: int) -> None:
        self.docs = docs
        self.words = TokenizedTexts(docs["text"])
        self.hashes = self.words.hashes()
        positions = np.arange(max(len(self.hashes) - seed_words + 1, 0))
        self.seeds = hash_ranges(self.hashes, positions, positions + seed_words)

        # Sliding-window minimum, doubling the span each step. The position in the low 32 bits breaks ties leftmost.
        minima = self.seeds >> 32 << 32 | positions.astype(np.uint64)
        span = 1
        width = min_words - seed_words + 1
        while span < width:
            step = min(span, width - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        windows = concat_ranges(
            self.words.bounds[:-1], np.maximum(self.words.counts - min_words + 1, 0)
        )
        selected = (minima[windows] & 0xFFFFFFFF).astype(np.int64)
        is_run_start = np.diff(selected, prepend=-1) != 0
        is_run_end = np.diff(selected, append=-1) != 0
        self.at = selected[is_run_start]
        self.first = windows[is_run_start]
        self.last = windows[is_run_end]

    def describe(self, positions: np.ndarray) -> dict:
        """Return the ``_SEED_SCHEMA`` columns for the suffixes at the given word positions in the batch."""
        doc_indices = np.searchsorted(self.words.bounds, positions, side="right") - 1
        return {
            "seed": self.seeds[positions].view(np.int64),
            **{name: self.docs[name].take(doc_indices) for name in DOCUMENT_KEY},
            "position": (positions - self.words.bounds[doc_indices]).astype(np.int32),
        }


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        minimisers = _Minimisers(chunk, min_words, seed_words)
        yield pa.record_batch(minimisers.describe(minimisers.at))


def _find_unique_seed_positions(seeds: DataFrame) -> DataFrame:
    """Collect the positions of globally unique seeds per document. Frequent seeds are counted, never collected."""
    location_exprs = [f"min({name}) AS {name}" for name in (*DOCUMENT_KEY, "position")]
    unique_seeds = (
        seeds.groupBy("seed")
        .agg(*exprs("count(*) AS n", *location_exprs))
        .filter("n = 1")
    )
    return unique_seeds.groupBy(*DOCUMENT_KEY).agg(
        *exprs("collect_list(position) AS lone")
    )


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], min_words: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        minimisers = _Minimisers(chunk, min_words, seed_words)
        unique_seed_positions = (
            _get_text_offsets(minimisers.words, chunk["lone"])
            + chunk["lone"].flatten().to_numpy()
        )
        is_shared = ~np.isin(minimisers.at, unique_seed_positions)
        positions = minimisers.at[is_shared]
        codes = minimisers.hashes.astype(np.uint32)
        right_lens = minimisers.last[is_shared] + min_words - positions
        left_lens = positions - minimisers.first[is_shared]
        suffix = to_binary(
            codes[concat_ranges(positions, right_lens)], sizes_to_offsets(right_lens)
        )
        before = to_binary(
            codes[::-1][concat_ranges(len(codes) - positions, left_lens)],
            sizes_to_offsets(left_lens),
        )
        yield pa.record_batch(
            {**minimisers.describe(positions), "suffix": suffix, "before": before}
        )


def _get_text_offsets(words: TokenizedTexts, lists: pa.ListArray) -> np.ndarray:
    """Given one list per text, return the index of the text's first word for each list element."""
    return np.repeat(
        words.bounds[:-1], pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def _compare_adjacent_suffixes(
    batches: Iterator[pa.RecordBatch], min_words: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the matches in each batch of the suffix array. Windows are indexed by their offset before the suffix."""
    offsets = np.arange(min_words - seed_words + 1)

    def build_window_mask(left_lens: np.ndarray, right_lens: np.ndarray) -> np.ndarray:
        return (offsets <= left_lens[:, None]) & (
            min_words - offsets <= right_lens[:, None]
        )

    for batch in batches:
        right_codes, right_lens, right_lcp = _compute_common_prefixes(
            batch["suffix"], min_words
        )
        left_codes, left_lens, left_lcp = _compute_common_prefixes(
            batch["before"], len(offsets) - 1
        )
        is_valid = build_window_mask(left_lens, right_lens)
        is_shared = build_window_mask(left_lcp, right_lcp)
        locations = np.column_stack(
            [batch[name].to_numpy() for name in (*DOCUMENT_KEY, "position")]
        )
        rank_diff = np.diff(
            np.unique(locations, axis=0, return_inverse=True)[1].ravel()
        )[:, None]
        is_duplicate = np.zeros_like(is_valid)
        is_duplicate[1:] |= is_shared & (rank_diff > 0)
        is_duplicate[:-1] |= is_shared & (rank_diff < 0)

        is_unresolved = is_valid & ~is_duplicate
        is_unresolved[
            ~_may_miss_match(batch["seed"].to_numpy(), is_unresolved.any(axis=1))
        ] = False
        rows, edges = np.nonzero(
            np.diff(is_duplicate | is_unresolved, axis=1, prepend=False, append=False)
        )
        yield _build_match_batch(
            batch,
            rows[0::2],
            edges[1::2] - 1,
            edges[0::2],
            pa.nulls(len(rows) // 2, pa.int64()),
        )

        unresolved_rows = np.flatnonzero(is_unresolved.any(axis=1))
        context = np.hstack(
            [left_codes[unresolved_rows, ::-1], right_codes[unresolved_rows]]
        )
        rows, window_offsets = np.nonzero(is_unresolved[unresolved_rows])
        starts = rows * context.shape[1] + left_codes.shape[1] - window_offsets
        hashes = hash_ranges(mix64(context.ravel()), starts, starts + min_words)
        yield _build_match_batch(
            batch,
            unresolved_rows[rows],
            window_offsets,
            window_offsets,
            pa.array(hashes.view(np.int64)),
        )


def _compute_common_prefixes(
    column: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a padded word-code matrix, its row lengths, and longest common prefix (LCP) lengths of adjacent rows."""
    codes, bounds = from_binary(column, np.uint32)
    lengths = np.diff(bounds)
    is_valid = np.arange(width) < lengths[:, None]
    matrix = np.zeros(is_valid.shape, np.uint32)
    matrix[is_valid] = codes
    matches_next = (matrix[1:] == matrix[:-1]) & is_valid[1:] & is_valid[:-1]
    return matrix, lengths, np.logical_and.accumulate(matches_next, axis=1).sum(axis=1)


def _may_miss_match(seeds: np.ndarray, has_unresolved: np.ndarray) -> np.ndarray:
    """Flag suffixes whose seed may span batches, or has two unresolved suffixes that a third could separate."""
    _, group_ids, group_sizes = np.unique(
        seeds, return_inverse=True, return_counts=True
    )
    needs_hash_check = (group_sizes > 2) & (np.bincount(group_ids, has_unresolved) > 1)
    needs_hash_check[[0, -1]] = True
    return needs_hash_check[group_ids]


def _build_match_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    max_offsets: np.ndarray,
    min_offsets: np.ndarray,
    hashes: pa.Array,
) -> pa.RecordBatch:
    positions = batch["position"].to_numpy()[rows]
    first, last = (
        (positions - offsets).astype(np.int32) for offsets in (max_offsets, min_offsets)
    )
    keys = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
    return pa.record_batch(
        {**keys, "first": first, "last": last, "window_hash": hashes}
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Collect each document's ranges of duplicate windows and the first occurrences within them.

    A single aggregation keeps the earliest window per hash and passes each range through as its own group. This reads
    the suffix array only once and avoids joining on the hash, which may be a hot key.
    """
    location_expr = "struct(doc, version, first, last)"
    grouped = matches.groupBy(
        *exprs("window_hash", f"if(window_hash IS NULL, {location_expr}, NULL)")
    )
    earliest = grouped.agg(*exprs(f"min({location_expr}) AS place")).selectExpr(
        "place.*", "window_hash IS NOT NULL AS original"
    )
    return earliest.groupBy(*DOCUMENT_KEY).agg(
        *exprs("collect_list(struct(first, last, original)) AS marks")
    )


def _build_coverage_mask(
    starts: np.ndarray, stops: np.ndarray, size: int
) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the indices covered by any ``[start, stop)`` range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:-1]
        > 0
    )


def _remove_spans(texts: pa.Array, marks: pa.ListArray, min_words: int) -> pa.Array:
    words = TokenizedTexts(texts)
    first, last, is_original = (
        field.to_numpy(zero_copy_only=False) for field in marks.flatten().flatten()
    )
    text_offsets = _get_text_offsets(words, marks)
    is_duplicate = _build_coverage_mask(
        text_offsets + first, text_offsets + last + 1, len(words.starts)
    )
    is_duplicate[(text_offsets + first)[is_original]] = False

    # Pad each text with one extra position so that spans from adjacent texts do not merge.
    windows = np.flatnonzero(is_duplicate)
    windows += np.searchsorted(words.bounds, windows, side="right") - 1
    is_removed = _build_coverage_mask(
        windows, windows + min_words, len(words.starts) + len(texts)
    )
    edges = np.flatnonzero(np.diff(is_removed, prepend=False))
    padded_bounds = sizes_to_offsets(words.counts + 1)
    span_bounds = np.searchsorted(edges[0::2], padded_bounds)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(span_bounds))
    starts = edges[0::2] - text_indices
    stops = edges[1::2] - text_indices

    removed_bytes = words.stops[stops - 1] - words.starts[starts]
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(words.starts[starts], removed_bytes)] = False
    keep_mask[words.byte_bounds[1:] - 1] = False
    text_bounds = (
        words.byte_bounds
        - np.arange(len(texts) + 1)
        - sizes_to_offsets(removed_bytes)[span_bounds]
    )
    spans = [
        (positions - words.bounds[text_indices]).astype(np.int32)
        for positions in (starts, stops)
    ]
    result = {
        "text": to_binary(words.data[keep_mask], text_bounds).view(pa.string()),
        "spans": pa.ListArray.from_arrays(
            span_bounds, pa.StructArray.from_arrays(spans, ["start", "stop"])
        ),
    }
    return pa.record_batch(result).to_struct_array()
