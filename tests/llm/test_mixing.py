"""Tests that raking matches the target marginals and sampling follows the fitted probabilities."""

import random
from collections import Counter

import pytest

from logweir.llm import mixing, queries, recipe
from logweir.llm.mixing import Margin
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    create_texts_df,
    with_conflicting_columns,
    split_words,
)

PROFILE_SCHEMA = "doc_id long, source string, lang string, topic long, n_words long"


def sum_tokens_by(rows, group_col, weight_col):
    totals = Counter()
    for row in rows:
        totals[row[group_col]] += (row.n_words or 0) * row[weight_col]
    return totals


def test_raking_matches_three_correlated_margins(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "forum"], [7, 1, 2])[0]
        lang = rng.choices(["en", "de"], [9, 1] if source == "web" else [1, 1])[0]
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.choices([0, 1], [3, 1 + (lang == "de")])[0],
                rng.randint(1, 200),
            )
        )
    shares = {
        "source": {"web": 0.5, "books": 0.2, "forum": 0.3},
        "lang": {"en": 0.6, "de": 0.4},
    }
    shares["topic"] = {0: 0.5, 1: 0.5}
    docs = with_conflicting_columns(
        table(spark, rows, PROFILE_SCHEMA), "margin_0", "tokens", "probability"
    )
    mixture = mixing.fit(
        docs, [Margin(*margin) for margin in shares.items()], keep_share=0.25
    )
    result = mixing.sample(docs, mixture).collect()
    token_budget = 0.25 * sum(row[-1] for row in rows)
    for column, target_shares in shares.items():
        targets = {
            value: share * token_budget for value, share in target_shares.items()
        }
        assert sum_tokens_by(result, column, "probability") == pytest.approx(
            targets, rel=1e-6
        )
        assert sum_tokens_by(result, column, "sampled") == pytest.approx(
            targets, rel=0.06
        )

    def sample_ids(df, seed):
        return {
            row.doc_id
            for row in mixing.sample(df, mixture, seed).filter("sampled").collect()
        }

    assert (
        sample_ids(docs.repartition(5), 0)
        == {row.doc_id for row in result if row.sampled}
        != sample_ids(docs, 1)
    )


def test_handles_rare_missing_unlisted_and_null_categories(spark):
    rows = [
        (1, "big", None, None, 900),
        (2, "tiny", None, None, 10),
        (3, None, None, None, 90),
    ]
    rows += [(None, "big", None, None, None), (None, "big", None, None, -5)]
    docs = table(spark, rows, PROFILE_SCHEMA)
    mixture = mixing.fit(
        docs,
        [Margin("source", {"big": 0.4, "tiny": 0.4, "absent": 0.2}), Margin("lang")],
        0.18,
    )
    assert [
        row.probability for row in mixing.sample(docs, mixture).collect()
    ] == pytest.approx([170 / 900, 1, 0, 170 / 900, 170 / 900])
    factors = mixture.factors[0].collect()
    expected_tokens = {"": 0, "=big": 170, "=tiny": 10, "=absent": 0}
    assert {row.key: row.target for row in factors} == pytest.approx(expected_tokens)
    assert {row.key: row.expected for row in factors} == pytest.approx(expected_tokens)


def test_dominant_source_gets_same_share_as_each_long_tail_source(spark):
    rows = [
        (0, "hot", "en", 0, 100_000),
        *((doc_id, f"small{doc_id}", "en", 0, 100) for doc_id in range(1, 2001)),
    ]
    docs = table(spark, rows, PROFILE_SCHEMA)
    result = mixing.sample(
        docs, mixing.fit(docs, recipe.MARGINS, recipe.KEEP_SHARE)
    ).collect()
    tokens_by_source = sum_tokens_by(result, "source", "probability")
    assert tokens_by_source["hot"] == pytest.approx(150_000 / 2001)
    assert list(tokens_by_source.values()) == pytest.approx([150_000 / 2001] * 2001)


def test_distributed_raking_matches_local_and_meets_targets(spark, tiny_limits):
    sources = {"hot": 9000, "": 3, None: 5, "small": 4}
    langs = {"en": 3, "de": 2, "fr": 1}
    cells = [
        (source, lang, 0, size * weight)
        for source, size in sources.items()
        for lang, weight in langs.items()
    ]
    rows = [
        (doc_id, *cell)
        for doc_id, cell in enumerate(
            [*cells, ("hot", "de", 0, 9), ("wordless", "en", 0, 0)]
        )
    ]
    docs = with_conflicting_columns(
        table(spark, rows, PROFILE_SCHEMA), "doc", "draw", "key_0", "factor_1"
    )
    margins = [
        Margin("source", exponent=0),
        Margin("lang", {"en": 0.4, "de": 0.3, "absent": 0.1}),
    ]
    local, distributed = (
        mixing.fit(docs, margins, 0.0005, local_bytes=limit) for limit in (10**6, 0)
    )
    for expected, actual in zip(local.factors, distributed.factors):
        assert sorted(map(tuple, actual.collect())) == list(
            map(pytest.approx, sorted(map(tuple, expected.collect())))
        )
    sampled_df = mixing.sample(docs, distributed)
    token_budget = 0.0005 * sum(row[-1] for row in rows)
    result = sampled_df.collect()
    assert sampled_df.columns == [*docs.columns, "probability", "sampled"] and len(
        result
    ) == len(rows)
    expected_tokens = dict.fromkeys(sources, token_budget / 4) | {"wordless": 0}
    assert sum_tokens_by(result, "source", "probability") == pytest.approx(
        expected_tokens
    )


def test_empty_input(spark):
    docs = table(spark, [], PROFILE_SCHEMA)
    assert mixing.sample(
        docs, mixing.fit(docs, [Margin("source"), Margin("topic", {0: 1})], 0.5)
    ).isEmpty()


def test_token_counts_and_topics_for_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 100_000),
        "Apples and APPLES or pears",
        "apples",
    ]
    rows = mixing.with_tokens_and_topic(
        with_conflicting_columns(create_texts_df(spark, texts), "new", "topic")
    ).collect()
    assert [row.n_words for row in rows] == [len(split_words(text)) for text in texts]
    assert [row.topic for row in rows[:4]] == [None] * 4
    assert rows[-1].topic == rows[-2].topic in range(8)


def test_recorded_corpus_sources_get_equal_shares(spark, data_dir):
    rows = queries.raked_mixture(spark, data_dir).collect()
    totals = sum_tokens_by(rows, "source", "probability")
    assert totals == pytest.approx(
        dict.fromkeys(totals, sum(row.n_words for row in rows) / 2 / len(totals))
    )
