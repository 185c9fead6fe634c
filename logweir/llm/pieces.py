"""SentencePiece encoding and decoding of a corpus.

Pieces never cross word boundaries, so each task deduplicates and sorts the space-prefixed words of its texts and
segments them in one Viterbi pass over their trie. Token ids match SentencePiece's for both unigram and BPE models.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from logweir.functions.sql import with_exprs
from logweir.llm.columns import ColumnPacker
from logweir.llm.viterbi import Step, bpe_step, segment, unigram_step
from logweir.llm.words import from_binary, make_text_udf, to_binary

# SentencePiece's whitespace marker. This module represents it as a plain space throughout.
_MARK = "▁"
# Larger chunks reuse more work across repeated words and shared prefixes.
_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary and settings of a SentencePiece model."""

    ids: dict[str, int]
    """Token id of each piece that can match input text."""
    scores: dict[str, float]
    surfaces: list[bytes]
    """Decoded bytes, indexed by token id."""
    byte_ids: list[int]
    """Byte-fallback token ids for unknown characters, if the model has them."""
    unknown_id: int
    is_bpe: bool
    adds_prefix: bool
    squeezes_spaces: bool


def read_sentencepiece_model(path: str | Path) -> Vocabulary:
    """Read a unigram or BPE ``.model`` file on the driver; Spark distributes the vocabulary to the tasks.

    Raises ``ValueError`` for models with character normalisation, user-defined symbols or pieces that span words.
    """
    model = ModelProto.FromString(Path(path).read_bytes())
    piece_types = ModelProto.SentencePiece
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    ids, surfaces, byte_ids = {}, [], {}
    for token_id, entry in enumerate(model.pieces):
        surface = b""
        if entry.type == piece_types.NORMAL:
            surface = entry.piece.replace(_MARK, " ").encode()
            ids[surface.decode()] = token_id
        elif entry.type == piece_types.BYTE:
            surface = bytes.fromhex(entry.piece[3:-1])
            byte_ids[surface[0]] = token_id
        elif entry.type == piece_types.UNKNOWN:
            surface = trainer.unk_surface.encode()
        elif entry.type != piece_types.CONTROL:
            raise ValueError(
                f"The piece {entry.piece!r} is user-defined or unused, which is not supported."
            )
        surfaces.append(surface)
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or normalizer.precompiled_charsmap
    ):
        raise ValueError(
            "Only unigram and BPE models without character normalisation are supported."
        )
    if any(" " in piece.lstrip(" ") for piece in ids):
        raise ValueError("The model has pieces that span words.")
    return Vocabulary(
        ids,
        {piece: model.pieces[token_id].score for piece, token_id in ids.items()},
        surfaces,
        [token_id for _, token_id in sorted(byte_ids.items())],
        trainer.unk_id,
        trainer.model_type == TrainerSpec.BPE,
        normalizer.add_dummy_prefix,
        normalizer.remove_extra_whitespaces,
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each full ``text`` and add ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text. Empty text has no tokens, and null text gives null
    in all three columns. As in SentencePiece, U+2581 is treated as a space and so does not round-trip. Every row,
    including duplicates, is encoded independently without a shuffle. Other columns are preserved unless an output
    column has the same name.
    """
    packer = ColumnPacker(docs, "text")
    encode_udf = make_text_udf(
        _PieceCodec(vocabulary).encode,
        "token_ids array<int>, round_trip boolean",
        _CHUNK_BYTES,
    )
    encoded = packer.rows.withColumn("encoded", encode_udf("text")).select(
        "*", "encoded.*"
    )
    return packer.unpack(
        with_exprs(encoded, n_tokens="array_size(token_ids)"),
        "token_ids",
        "n_tokens",
        "round_trip",
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, output_col: str = "text"
) -> DataFrame:
    """Decode ``token_ids`` into ``output_col``, replacing any column with that name. A null list decodes to null.

    Control ids produce no text, null and out-of-range ids are treated as unknown, and invalid UTF-8 bytes are
    replaced with U+FFFD.
    """
    codec = _PieceCodec(vocabulary)

    @F.arrow_udf("binary")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return codec.decode(token_ids)

    return df.withColumn(
        output_col, F.make_valid_utf8(decode_udf("token_ids").cast("string"))
    )


class _PieceCodec:
    """Encodes and decodes Arrow chunks within a Spark task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._surfaces = pa.array(vocabulary.surfaces, pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = self._marked_words(texts)
        dict_encoded = words.dictionary_encode()
        sort_order = pc.sort_indices(dict_encoded.dictionary).to_numpy()
        segmented = self._ids_of(dict_encoded.dictionary.take(sort_order))
        tokens = segmented.take(np.argsort(sort_order)[dict_encoded.indices.to_numpy()])
        token_ids = pa.ListArray.from_arrays(
            tokens.offsets.take(text_offsets), tokens.values, mask=texts.is_null()
        )
        round_trip = pc.equal(self.decode(token_ids), texts.cast(pa.binary()))
        return pa.record_batch(
            {"token_ids": token_ids, "round_trip": round_trip}
        ).to_struct_array()

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self.vocabulary.unknown_id
        )
        data, byte_offsets = from_binary(self._surfaces.take(ids))
        list_offsets = token_ids.offsets.to_numpy()
        texts = to_binary(data, byte_offsets[list_offsets - list_offsets[0]])
        if self.vocabulary.adds_prefix:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        return pc.if_else(token_ids.is_valid(), texts, None)

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of words, including their leading spaces, and each text's offset into that array."""
        texts = pc.replace_substring(texts.cast(pa.string()).fill_null(""), _MARK, " ")
        if self.vocabulary.squeezes_spaces:
            texts = pc.replace_substring_regex(pc.utf8_trim(texts, " "), " +", " ")
        if self.vocabulary.adds_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        data, text_offsets = from_binary(texts)
        is_space = data == 0x20
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_binary(data, word_offsets).view(pa.string()), np.searchsorted(
            word_offsets, text_offsets
        )

    def _ids_of(self, sorted_words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word.

        Out-of-vocabulary characters use byte fallback if available; otherwise each run of them becomes one unknown id.
        """
        piece_ids = self.vocabulary.ids
        byte_ids = self.vocabulary.byte_ids
        unknown_id = self.vocabulary.unknown_id
        ids, offsets = [], [0]
        for pieces in segment(sorted_words.to_numpy(zero_copy_only=False), self._step):
            for piece in pieces:
                if piece in piece_ids:
                    ids.append(piece_ids[piece])
                elif byte_ids:
                    ids += [byte_ids[byte] for byte in piece.encode()]
                elif len(ids) == offsets[-1] or ids[-1] != unknown_id:
                    ids.append(unknown_id)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
        )

    @cached_property
    def _step(self) -> Step:
        return (bpe_step if self.vocabulary.is_bpe else unigram_step)(
            self.vocabulary.scores
        )
