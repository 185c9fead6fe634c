"""Tokenize and hash a task's texts in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_BYTES = 2 << 20
# Per-row overhead added to the text size, so that chunks of empty texts are bounded too.
_ROW_BYTES = 256
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _get_chunk_slices(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
        if start < stop
    ]


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with a few megabytes of ``text`` each."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in _get_chunk_slices(batch["text"], _CHUNK_BYTES)
    )


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, chunk_bytes: int = _CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel`` on each chunk of texts and the matching rows of any other arguments."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in _get_chunk_slices(columns[0], chunk_bytes):
                yield kernel(*(column[chunk] for column in columns))

    # Mark as nondeterministic, or Catalyst inlines the UDF into each filter on its result and reprocesses the texts.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array, with one row per slice between consecutive ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into a flat array of values and the row offsets into it."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = values.astype(np.uint64) + np.uint64(_HASH_MULTIPLIER)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ranges(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a position-independent rolling hash of each ``hashes[start:stop]``, in constant time per range."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes) + 1, factor, np.uint64))
        for factor in (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 2**64))
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])]
    )
    return mix64((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts])


class TokenizedTexts:
    """A batch of tokenized texts in a flat buffer. Nulls are treated as empty, and ``lower`` affects only ASCII.

    Word ``i`` is ``data[starts[i]:stops[i]]``. Text ``t`` has ``counts[t]`` words starting at index ``bounds[t]``.
    Its bytes start at ``byte_bounds[t]`` and end with one appended space.
    """

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self.data, self.byte_bounds = from_binary(
            pc.ascii_lower(texts) if lower else texts
        )
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        word_boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = word_boundaries[0::2]
        self.stops = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary as bytes and each word's index into it."""
        encoded = to_binary(
            self.data[self.in_word], sizes_to_offsets(self.stops - self.starts)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, word_ids = self.distinct()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )[word_ids]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and the start and exclusive stop word indices of each shingle of ``size`` words.

        A shorter text produces one shingle, and a text without words produces none.
        """
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        starts = concat_ranges(self.bounds[:-1], counts)
        return (
            text_indices,
            starts,
            np.minimum(starts + size, self.bounds[1:][text_indices]),
        )
