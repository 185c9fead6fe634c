"""Tests for text metrics against a Python reference, and for the false rejection bound of calibrated thresholds."""

import math
import random
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from logweir.llm import queries
from logweir.llm.quality_rules import (
    METRIC_COLUMNS,
    FalseRejectionBound,
    binomial_cdf,
    calibrate_thresholds,
    apply_quality_rules,
    compute_text_metrics,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    junk,
    get_physical_plan,
    prose,
    table,
    create_texts_df,
    with_conflicting_columns,
    split_words,
)


def measures_of(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, gram in enumerate(trigrams)
            if counts[gram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def create_symbol_counts_df(spark, rows):
    """Create text metrics for 1,000-word documents that differ only in ``(lang, good, n_symbols)``."""
    constants = [
        "1000L AS n_words",
        "5000L AS word_chars",
        "0L AS n_dup_lines",
        "0L AS n_repeat_words",
        "9L AS n_lines",
    ]
    df = table(spark, rows, "lang string, good boolean, n_symbols long")
    return df.selectExpr("*", *constants, "false AS base_failed")


def test_metrics_match_reference_for_edge_case_and_long_texts(spark):
    passage = prose(1, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n \nx\n \nx \nx\r\n",
        junk(2, 50),
        prose(3, 49),
        prose(4, 60_000),
    ]
    texts += [
        f"{passage} {prose(5, 50)} {passage}",
        f"{passage} {prose(5, 49)} {passage}",
        "a b " * 30_000,
        "z" * 300_000,
    ]
    metrics_df = compute_text_metrics(
        with_conflicting_columns(
            create_texts_df(spark, texts), "words", "runs", "counts", "N_WORDS"
        )
    )
    assert metrics_df.columns == [
        "doc_id",
        "text",
        "words",
        "runs",
        "counts",
        "a.b c",
        *METRIC_COLUMNS,
    ]
    rows = metrics_df.drop("n_lines").orderBy("doc_id").collect()
    assert [row[-6:] for row in rows] == list(map(measures_of, texts))


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 200), (20, 20), (4096, 20_000), (4900, 20_000)]
    rows = (
        table(spark, cases, "k long, n long")
        .selectExpr(binomial_cdf("k", "n", 0.25))
        .collect()
    )

    def compute_exact_cdf(successes, trials):
        term = total = 3**trials
        for k in range(1, successes + 1):
            term = term * (trials - k + 1) // (3 * k)
            total += term
        return float(Fraction(total, 4**trials))

    assert [row[0] for row in rows] == [
        pytest.approx(compute_exact_cdf(*case), rel=1e-6, abs=0) for case in cases
    ]


def test_false_rejection_bound_holds_per_stratum_when_stricter_threshold_is_more_accurate(
    spark,
):
    rng, rows = random.Random(0), []
    scales = {f"lang{i}": 20 + 5 * i for i in range(20)}
    for lang, scale in scales.items():
        rows += [(lang, True, int(rng.expovariate(1 / scale))) for _ in range(500)]
        rows += [
            (lang, False, int(scale * (1 + rng.expovariate(1 / 3))))
            for _ in range(1500)
        ]
    calibration = calibrate_thresholds(
        create_symbol_counts_df(spark, rows),
        guarantee=FalseRejectionBound(max_false_rejection=0.05),
    ).collect()
    assert len(calibration) == 20
    for row in calibration:
        assert (
            0.003 < math.exp(-1000 * row.cutoffs.symbols / scales[row.stratum]) < 0.05
        )
        assert row.p_value <= 0.05 / 20
        symbol_ratios = [
            n_symbols / 1000
            for lang, is_good, n_symbols in rows
            if is_good and lang == row.stratum
        ]
        assert row.good_rejected == sum(
            ratio > row.cutoffs.symbols for ratio in symbol_ratios
        )


def test_small_strata_are_pooled_and_unvalidated_thresholds_reject_nothing(spark):
    rows = (
        [("big", True, 0)] * 100
        + [("big", False, 500)] * 5
        + [("noisy", True, 900)] * 100
        + [("noisy", False, 900)]
    )
    rows += [(lang, True, 0) for lang in ("a", "b", None) for _ in range(40)] + [
        ("a", False, 100),
        ("a", None, 2000),
    ]
    calibration = calibrate_thresholds(create_symbol_counts_df(spark, rows))
    assert {
        row.stratum: (row.n_good, row.bad_rejected) for row in calibration.collect()
    } == {
        "big": (100, 5),
        "noisy": (100, None),
        None: (120, 1),
    }
    cases = [
        ("big", 200),
        ("big", 500),
        ("noisy", 5000),
        ("b", 200),
        ("new", 200),
        (None, 200),
        (None, 0),
    ]
    docs = with_conflicting_columns(
        create_symbol_counts_df(spark, [(lang, None, n) for lang, n in cases]),
        "_own",
        "_stratum",
        "kept",
    )
    results = {
        (row.lang, row.n_symbols): (row.kept, row.broken_rules)
        for row in apply_quality_rules(docs, calibration).collect()
    }
    accepted = (True, [])
    rejected = (False, ["symbols"])
    assert list(map(results.get, cases)) == [
        accepted,
        rejected,
        accepted,
        rejected,
        rejected,
        rejected,
        accepted,
    ]


@pytest.mark.parametrize(("n_good", "kept"), [(0, True), (58, True), (59, False)])
def test_threshold_requires_minimum_label_count(spark, n_good, kept):
    bad_rows = [("en", False, 500)]
    calibration = calibrate_thresholds(
        create_symbol_counts_df(
            spark, [("en", True, 0)] * n_good + bad_rows * bool(n_good)
        )
    )
    assert (
        apply_quality_rules(create_symbol_counts_df(spark, bad_rows), calibration)
        .first()
        .kept
        == kept
    )
    assert apply_quality_rules(
        create_symbol_counts_df(spark, []), calibration
    ).isEmpty()


def test_recorded_corpus_matches_quality_labels_without_python_udfs(spark, data_dir):
    result = queries.quality_verdicts(spark, data_dir)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    expected = {doc["doc_id"]: measures_of(doc["text"]) for doc in docs}
    assert {doc_id: row[1:7] for doc_id, row in rows_by_id.items()} == expected
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    labeled = [(rows_by_id[label["doc_id"]], label["quality"]) for label in labels]
    assert sum(
        row.kept != bool(quality) for row, quality in labeled if not row.base_failed
    ) <= 0.01 * len(labeled)
    assert "Python" not in get_physical_plan(result) + get_physical_plan(
        compute_text_metrics(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
