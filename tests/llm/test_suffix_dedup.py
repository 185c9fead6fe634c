"""Tests for sparse suffix array deduplication against a brute-force sliding window search."""

import random

import pyarrow.parquet as pq
import pytest

from logweir.llm import queries
from logweir.llm.suffix_dedup import remove_duplicate_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    prose,
    table,
    create_texts_df,
    with_conflicting_columns,
    split_words,
)


def assert_exact_deduplication(rows, texts, window_size):
    seen, rows = set(), {row.doc_id: row for row in rows}
    assert rows.keys() == texts.keys()
    for doc_id, text in sorted(texts.items()):
        words, duplicate_positions, row = split_words(text), set(), rows[doc_id]
        for start in range(len(words) - window_size + 1):
            window = " ".join(words[start : start + window_size])
            if window in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(window)
        assert [pos for span in row.removed_spans for pos in range(*span)] == sorted(
            duplicate_positions
        )
        assert row.removed_words == len(duplicate_positions)
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
        assert duplicate_positions or row.text == text


@pytest.mark.parametrize(
    ("size", "seed_words", "batch"), [(12, 3, 10_000), (13, 9, 23), (11, 11, 10_000)]
)
def test_two_word_vocabulary_with_interleaved_suffixes(spark, size, seed_words, batch):
    rng = random.Random(size)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 70))) for _ in range(80)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        rows = remove_duplicate_passages(
            create_texts_df(spark, texts), size, seed_words
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_exact_deduplication(rows, dict(enumerate(texts)), size)


def test_handles_duplicate_passages_and_edge_case_texts(spark):
    passage = prose("shared", 50)
    long_text = prose("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(seed, seed)}\n{passage} é{seed} {prose(-seed - 1000, 30)}"
            for seed in range(60)
        ),
        "\t".join(split_words(passage)),
        " ".join(split_words(passage)[1:]),
        passage.upper(),
        long_text,
        long_text[:200_000] + "! " + long_text[200_000:],
        "again " * 3000,
    ]
    assert_exact_deduplication(
        remove_duplicate_passages(
            create_texts_df(spark, texts).repartition(7)
        ).collect(),
        dict(enumerate(texts)),
        50,
    )


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x a b c y"),
        (2, "x a b c y"),
        (2, "p q r"),
        (None, "p q r s"),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"),
        "doc",
        "marks",
        "cut",
        "removed_words",
    )
    result = remove_duplicate_passages(docs, min_words=3, seed_words=2)
    assert result.columns == [
        "doc_id",
        "text",
        "doc",
        "marks",
        "cut",
        "a.b c",
        "removed_spans",
        "removed_words",
    ]
    assert sorted(
        (str(row.doc_id), row.text, row.marks) for row in result.collect()
    ) == [
        ("1", "a b c", "mine"),
        ("1", "a b c", "mine"),
        ("2", "p q r", "mine"),
        ("2", "x  y", "mine"),
        ("2", "x  y", "mine"),
        ("None", " s", "mine"),
    ]
    assert remove_duplicate_passages(docs.limit(0)).isEmpty()


def test_recorded_corpus_matches_brute_force_and_reuses_text_shuffle(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        result = queries.passage_dedup(spark, data_dir)
        assert_exact_deduplication(
            result.collect(), dict(zip(docs["doc_id"], docs["text"])), 50
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert any(
        "ReusedExchange" in line and "text#" in line
        for line in get_physical_plan(result).splitlines()
    )
