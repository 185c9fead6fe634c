"""Test MinHash estimates against the exact Jaccard similarity of shingle sets."""

import statistics

import pytest

from logweir.llm.minhash import MinHash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    prose,
    table,
    create_texts_df,
    with_conflicting_columns,
    split_words,
)


def jaccard(*texts):
    left, right = (
        set(zip(*(split_words(text, lower=True)[offset:] for offset in range(5))))
        for text in texts
    )
    return len(left & right) / len(left | right)


def estimate_similarities(spark, minhash, pairs):
    df = table(spark, pairs, "one string, other string")
    df = minhash.with_fingerprint(
        minhash.with_fingerprint(df, "one", "a"), "other", "b"
    )
    return [row[0] for row in df.select(minhash.likeness("a", "b")).collect()]


@pytest.mark.parametrize(
    ("bits", "n_words"), [(4, 1000), (4, 12), (1, 300), (2, 40), (8, 40)]
)
def test_estimates_are_unbiased_even_when_most_bins_are_empty(spark, bits, n_words):
    pairs = [
        (prose(n, n_words), f"{prose(n, n_words)} {prose(f'more {n}', n_words // 2)}")
        for n in range(150)
    ]
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(
            estimate_similarities(spark, MinHash(bits=bits), pairs), pairs
        )
    ]
    assert abs(statistics.mean(errors)) < 0.015
    assert statistics.stdev(errors) < (0.06 if bits < 4 else 0.045)


def test_similarity_of_equal_and_unrelated_texts(spark):
    long_text = prose(0, 100_000)
    equal_pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, " "),
        ("Two WORDS", "two\nwords"),
        (long_text, long_text),
    ]
    unrelated_pairs = [(f"a{n}", f"b{n}") for n in range(100)] + [
        ("", "word"),
        ("a b", "b a"),
    ]
    similarities = estimate_similarities(
        spark,
        MinHash(),
        equal_pairs + unrelated_pairs + [(long_text, long_text[: len(long_text) // 2])],
    )
    assert similarities[: len(equal_pairs)] == [1.0] * len(equal_pairs)
    assert all(
        0 <= similarity < 0.08 for similarity in similarities[len(equal_pairs) : -1]
    )
    assert similarities[-1] == pytest.approx(0.5, abs=0.1)


def test_fingerprint_depends_only_on_text(spark):
    docs = create_texts_df(
        spark, [*EDGE_CASE_TEXTS, *(prose(n, n) for n in range(20))] * 2
    )
    minhash = MinHash()
    fingerprinted = minhash.with_fingerprint(
        with_conflicting_columns(docs, "fingerprint")
    )
    repartitioned = minhash.with_fingerprint(docs.repartition(9))
    distinct_pairs = {
        (row.text, bytes(row.fingerprint))
        for row in fingerprinted.collect() + repartitioned.collect()
    }
    assert len(distinct_pairs) == len(EDGE_CASE_TEXTS) + 19
    assert len(
        fingerprinted.first().fingerprint
    ) == 128 and "Exchange" not in get_physical_plan(fingerprinted)
    assert minhash.with_fingerprint(create_texts_df(spark, [])).isEmpty()
    with_null = fingerprinted.selectExpr("*", "binary(NULL) AS none")
    assert with_null.select(minhash.likeness("fingerprint", "none")).first()[0] is None
