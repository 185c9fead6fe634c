"""Tests for encoding and decoding, using the SentencePiece library as the reference."""

import os
import random

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from logweir.llm import pieces, queries
from logweir.llm.recipe import TOKENIZER_FILE, load_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    prose,
    table,
    create_texts_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def write_model(path, model_type, scores):
    """Write a SentencePiece model with the given piece scores and no byte fallback."""
    model = ModelProto(trainer_spec=TrainerSpec(model_type=model_type))
    model.normalizer_spec.name = "identity"
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    path.write_bytes(model.SerializeToString())
    return path


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, library):
    rng = random.Random(0)
    fragments = [" ", "  ", " " * 17, "\n", "\r", "the", "ing", "=", "==", "-"]
    fragments += ["é", "梦", "🦜", "<s>", "<0x41>", "1", ");"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=25)) for _ in range(500)),
        *(" " * n for n in range(40)),
    ]
    texts += [prose(1, 50_000), "ab" * 20_000, "=" * 3001, "a▁b"]
    docs = with_conflicting_columns(
        create_texts_df(spark, texts), "encoded", "token_ids"
    )
    encoded_df = pieces.encode(docs, load_vocabulary())
    rows = pieces.decode(encoded_df, load_vocabulary(), "decoded").collect()
    assert [row.token_ids for row in rows] == [
        None if text is None else library.encode(text) for text in texts
    ]
    assert [row.n_tokens for row in rows] == [
        None,
        *(len(row.token_ids) for row in rows[1:]),
    ]
    assert [row.decoded for row in rows] == [*texts[:-1], "a b"]
    assert [row.round_trip for row in rows] == [None, *[True] * (len(texts) - 2), False]
    assert rows[0].encoded == "mine" and "Exchange" not in get_physical_plan(encoded_df)


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
def test_random_models_with_unknown_characters(spark, tmp_path, kind):
    rng = random.Random(kind)
    vocab = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(120)
    }
    scores = {piece: -rng.uniform(1, 9) for piece in sorted({*vocab, *"▁abc"})}
    path = write_model(tmp_path / "random.model", kind, scores)
    texts = [
        "".join(rng.choices("aaabbbccc  xy", k=rng.randint(0, 40))) for _ in range(400)
    ]
    rows = pieces.encode(
        create_texts_df(spark, texts), pieces.read_sentencepiece_model(path)
    ).collect()
    processor = SentencePieceProcessor(model_file=str(path))
    expected = processor.encode(texts)
    if kind == TrainerSpec.UNIGRAM:
        # Ignore order: permutations of the same pieces have equal scores, so floating-point rounding breaks the tie.
        assert [sorted(row.token_ids) for row in rows] == list(map(sorted, expected))
        assert [processor.decode(row.token_ids) for row in rows] == list(
            map(processor.decode, expected)
        )
    else:
        assert [row.token_ids for row in rows] == expected


def test_decode_handles_null_special_and_invalid_token_ids(spark, library):
    hello_ids = library.encode("hello")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    sequences = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, invalid_byte_id],
        [*hello_ids, None, 10**6],
    ]
    encoded_df = table(spark, zip(sequences), "token_ids array<int>")
    texts = [row.text for row in pieces.decode(encoded_df, load_vocabulary()).collect()]
    assert texts == [None, "", "hello", "hello�", "hello ⁇  ⁇ "]


def test_handles_empty_input_and_rejects_unsupported_model(spark, tmp_path):
    assert pieces.encode(create_texts_df(spark, []), load_vocabulary()).isEmpty()
    assert (
        pieces.encode(create_texts_df(spark, [None]), load_vocabulary())
        .first()
        .token_ids
        is None
    )
    with pytest.raises(ValueError, match="span words"):
        pieces.read_sentencepiece_model(
            write_model(tmp_path / "wide.model", TrainerSpec.UNIGRAM, {"a▁b": -1})
        )


def test_recorded_corpus_matches_sentencepiece(spark, data_dir, library):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    rows = queries.piece_encodings(spark, data_dir).collect()
    assert {row.doc_id: row.token_ids for row in rows} == dict(
        zip(docs["doc_id"], library.encode(docs["text"]))
    )
    assert all(row.round_trip for row in rows)
