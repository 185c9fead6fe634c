"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' shingle sets.

Each shingle is hashed once, and the minimum hash in each bin is kept (one-permutation MinHash; Li, Owen and Zhang,
2012). An empty bin copies the first non-empty bin in its own random probe sequence (optimal densification;
Shrivastava, 2017). Only the lowest bits of each bin are stored, and the estimate is corrected for random collisions
(b-bit MinHash; Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.words import (
    TokenizedTexts,
    hash_ranges,
    mix64,
    make_text_udf,
    to_binary,
)

_EMPTY = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration. The defaults give 128-byte fingerprints and a standard error of at most 0.04."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.bins * self.bits % 32:
            raise ValueError(
                "A bin keeps 1, 2, 4 or 8 bits, and all bins together a multiple of 32."
            )

    def with_fingerprint(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add a binary fingerprint of each full text as ``output_col``, replacing any column with that name.

        Requires no shuffle, and identical texts get identical fingerprints. Shingles are ASCII-lowercased word
        n-grams; a text with fewer than ``shingle_words`` words is a single shingle. Null texts and texts without
        words all share one fingerprint.
        """
        return docs.withColumn(
            output_col, make_text_udf(self._fingerprints, "binary")(text_col)
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null."""
        low_bit_mask = sum(1 << bit for bit in range(0, 32, self.bits))

        def count_mismatched_bins(pair: Column, block_idx: Column) -> Column:
            left_block, right_block = (
                F.conv(F.hex(F.substring(pair[side], 4 * block_idx + 1, 4)), 16, 10)
                for side in (0, 1)
            )
            diff_bits = left_block.cast("long").bitwiseXOR(right_block.cast("long"))
            for shift in (shift for shift in (1, 2, 4) if shift < self.bits):
                diff_bits = diff_bits.bitwiseOR(F.shiftright(diff_bits, shift))
            return F.bit_count(diff_bits.bitwiseAND(low_bit_mask))

        block_mismatches = F.transform(
            F.array_repeat(F.array(left, right), self.bins * self.bits // 32),
            count_mismatched_bins,
        )
        total_mismatches = F.aggregate(
            block_mismatches, F.lit(0), lambda acc, x: acc + x
        )
        estimate = 1 - total_mismatches / (self.bins * (1 - 0.5**self.bits))
        return F.when(
            F.isnotnull(left) & F.isnotnull(right), F.greatest(estimate, F.lit(0.0))
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, lower=True)
        text_indices, starts, stops = words.shingles(self.shingle_words)
        hashes = hash_ranges(words.hashes(), starts, stops) >> 1
        min_hashes = np.full(len(texts) * self.bins, _EMPTY)
        np.minimum.at(
            min_hashes,
            text_indices * self.bins + (hashes % self.bins).astype(np.int64),
            hashes,
        )
        min_hashes = min_hashes.reshape(len(texts), self.bins)
        min_hashes[words.counts == 0] = 0

        # Salt with the bin index so that densified copies of one value do not all collide with another text's at once.
        low_bits = mix64(self._densify(min_hashes) + mix64(np.arange(self.bins))) % (
            1 << self.bits
        )
        shifted = low_bits.reshape(-1, 8 // self.bits) << np.arange(
            0, 8, self.bits, dtype=np.uint64
        )
        return to_binary(
            shifted.sum(axis=1).astype(np.uint8),
            np.arange(len(texts) + 1) * self.bins * self.bits // 8,
        )

    def _densify(self, min_hashes: np.ndarray) -> np.ndarray:
        densified = min_hashes.copy()
        rows, bins = np.nonzero(min_hashes == _EMPTY)
        for attempt in count():
            if not len(rows):
                return densified
            probes = mix64(np.arange(self.bins) + attempt * self.bins) % self.bins
            candidates = min_hashes[rows, probes[bins]]
            densified[rows, bins] = candidates
            rows = rows[candidates == _EMPTY]
            bins = bins[candidates == _EMPTY]
