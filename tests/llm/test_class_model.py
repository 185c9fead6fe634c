"""Test the class bigram model against a reference implementation, and its clustering against a known grammar."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logweir.llm import class_model, queries, word_classes
from logweir.llm.class_model import ClassModelConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    create_texts_df,
    with_conflicting_columns,
    split_words,
)


def tokenize(text):
    return [*split_words(text, lower=True), ""]


def get_word_classes(model, words):
    words = sorted(set(words) - {""})
    unit_ids, _ = model.tables.lexicon.look_up(
        pa.array([word.encode() for word in words], pa.binary())
    )
    rare_word_classes = {
        bytes(row.word).decode(): row.asDict().get("class")
        for row in model.rare_words.collect()
    }
    return {
        word: rare_word_classes.get(word) or lexicon_class
        for word, lexicon_class in zip(words, model.tables.classes[unit_ids].tolist())
    } | {"": 0}


def test_scores_match_reference_with_rare_word_join_and_salted_counts(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 80) for seed in range(30)),
        prose(99, 30_000),
        "x" * 100_000,
        "the " * 9000,
    ]
    eval_rows = [
        *enumerate([*train_texts, prose(500, 60), "never seen"]),
        (3, "one"),
        (3, "Two WORDS"),
        (None, "one"),
    ]
    config = ClassModelConfig(
        classes=6, passes=1, min_count=3, lexicon_words=2000, tokens_per_salt=10_000
    )
    model = class_model.train(
        create_texts_df(spark, train_texts).repartition(5), config
    )
    docs = with_conflicting_columns(
        table(spark, eval_rows, "doc_id long, text string"),
        "row",
        "partial",
        "score",
        "word",
    )

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    classes = get_word_classes(
        model, [token for _, text in eval_rows for token in tokenize(text)]
    )
    bigram_counts = Counter(
        pairwise(
            [0, *(classes[token] for text in train_texts for token in tokenize(text))]
        )
    )
    class_counts = Counter(classes[token] for token in counts.elements())
    class_vocab_sizes = Counter(map(classes.get, counts))

    def compute_expected_row(doc_id, text):
        tokens, score = tokenize(text), 0
        for prev_token, token in pairwise(["", *tokens]):
            prev_class = classes[prev_token]
            token_class = classes[token]
            score += math.log10(
                (
                    bigram_counts[prev_class, token_class]
                    + 6 * (class_counts[token_class] + 1) / (total + 6)
                )
                / (class_counts[prev_class] + 6)
            )
            if token:
                score += math.log10(
                    (counts[token] + 0.5)
                    / (
                        class_counts[token_class]
                        + 0.5 * (class_vocab_sizes[token_class] + 1)
                    )
                )
        unigram_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        return (
            doc_id,
            len(tokens),
            n_known,
            unigram_score,
            score,
            10 ** (-score / len(tokens)),
        )

    def sort_key(row):
        return str(row[0]), row[1]

    assert (model.n_tokens, model.n_distinct) == (total, len(counts))
    assert 0 < len(model.tables.lexicon.words) < model.rare_words.count()
    expected = sorted((compute_expected_row(*row) for row in eval_rows), key=sort_key)
    assert sorted(
        map(tuple, class_model.score(docs, model).collect()), key=sort_key
    ) == list(map(pytest.approx, expected))


def test_clustering_recovers_grammar_word_classes(spark):
    rng = random.Random(1)
    categories = [
        [f"{pos_tag}{number}" for number in range(8)]
        for pos_tag in ("det", "noun", "verb")
    ]
    texts = [
        " ".join(rng.choice(category) for _ in range(5) for category in categories)
        for _ in range(300)
    ]
    model = class_model.train(
        create_texts_df(spark, texts), ClassModelConfig(classes=4)
    )
    assigned_classes = [
        set(map(get_word_classes(model, category).get, category))
        for category in categories
    ]
    assert sorted(map(sorted, assigned_classes)) == [[1], [2], [3]]


@pytest.mark.parametrize("lexicon_words", [2_000_000, 100])
def test_long_tail_words_are_classified_by_context(spark, lexicon_words):
    rng = random.Random(1)
    categories = [
        [f"{pos_tag}{number}" for number in range(8)]
        for pos_tag in ("det", "noun", "verb")
    ]
    texts = [
        " ".join(rng.choice(category) for _ in range(5) for category in categories)
        for _ in range(300)
    ]
    # These synthetic words share a suffix, so only their context can determine their class.
    tail_words = {
        f"{stem}{position}ing": position
        for position in range(3)
        for stem in ("a", "b", "long" * 10)
    }
    for word, position in [*tail_words.items()] * 10 + [
        ("seldom0ing", 0),
        ("seldom1ing", 1),
    ] * 9:
        texts.append(
            " ".join(
                word if category is categories[position] else rng.choice(category)
                for category in categories
            )
        )
    config = ClassModelConfig(
        classes=4, clustered_words=24, lexicon_words=lexicon_words
    )
    classes = get_word_classes(
        class_model.train(create_texts_df(spark, texts), config),
        " ".join([*texts, "unseeing"]).split(),
    )
    assert {classes[category[0]] for category in categories} == {1, 2, 3}
    assert [classes[word] for word in tail_words] == [
        classes[categories[position][0]] for position in tail_words.values()
    ]
    assert classes["seldom0ing"] == classes["seldom1ing"] == classes["unseeing"]


def test_contexts_are_summed_across_batches_with_self_bigrams_counted_separately():
    sequence = (
        pa.array([b"a", b"b"]),
        np.array([0, 0, -1, 1, -1]),
        np.array([1, 1, 1, 1, 0]),
    )
    [contexts] = word_classes.extract_contexts([sequence], 2)
    summed = word_classes.sum_contexts(
        [contexts[:1], contexts, contexts[1:], contexts[1:]], 2
    )
    actual = [
        pair
        for words, counts in summed
        for pair in zip(words.to_pylist(), counts.tolist())
    ]
    assert actual == [(b"a", [0, 2, 2, 0, 2, 2]), (b"b", [3, 0, 0, 3, 0, 0])]


def test_reassignment_gain_equals_log_likelihood_change():
    rng = np.random.default_rng(0)
    bigram_counts = rng.integers(0, 30, (5, 5)).astype(float)
    next_counts = rng.integers(0, 9, 5).astype(float)
    prev_counts = rng.permutation(next_counts)
    log_likelihoods = []
    for target_class in range(5):
        updated_counts = bigram_counts.copy()
        word_classes._update_bigram_counts(
            updated_counts, target_class, next_counts, prev_counts, 3
        )
        log_likelihoods.append(word_classes.log_likelihood(updated_counts))
    assert np.diff(
        word_classes._compute_likelihood_gains(
            bigram_counts, next_counts, prev_counts, 3
        )
    ) == pytest.approx(np.diff(log_likelihoods))


def test_handles_empty_corpus(spark):
    model = class_model.train(create_texts_df(spark, []), ClassModelConfig(passes=1))
    [row] = class_model.score(create_texts_df(spark, ["a b"]), model).collect()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (
        3,
        0,
        0,
    ) and math.isfinite(row.score)
    assert class_model.score(create_texts_df(spark, []), model).isEmpty()


def test_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    held_out_ids = {
        doc["doc_id"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc in docs
        if doc["doc_id"] not in held_out_ids
        for token in tokenize(doc["text"])
    )
    total = counts.total()
    rows_by_id = {
        row.doc_id: row for row in queries.class_model_scores(spark, data_dir).collect()
    }
    assert len(rows_by_id) == len(docs)
    for doc in docs:
        row, tokens = rows_by_id[doc["doc_id"]], tokenize(doc["text"])
        baseline_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        assert row[1:6] == (
            row.doc_id in held_out_ids,
            len(tokens),
            n_known,
            total,
            pytest.approx(baseline_score),
        )
    assert sum(rows_by_id[doc_id].score for doc_id in held_out_ids) > 0.95 * sum(
        rows_by_id[doc_id].base_score for doc_id in held_out_ids
    )
