"""Spark SQL quality rules with thresholds calibrated on labelled documents to bound the false rejection rate.

All rules tighten together over a fixed grid of strictness levels. For each stratum and level, an exact binomial test
checks the false rejection rate: the level passes if and only if the Clopper-Pearson upper bound on that rate is
within the limit. The significance level is split equally across strata (Bonferroni). Within a stratum, levels are
tested in a fixed sequence from lenient to strict, which needs no further correction. The bound therefore holds for
all passing levels simultaneously, so the same labels can be used to select among them. See Angelopoulos et al.,
"Learn then Test" (2021).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from logweir.functions.sql import exprs, quoted, with_column_computed_once, with_exprs
from logweir.llm.columns import ColumnPacker
from logweir.llm.words import WORD_PATTERN
from logweir.operators.joins import lookup_join
from logweir.session import materialize

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "base_failed",
)

_WORD = quoted(WORD_PATTERN)
_SYMBOL = quoted("[#*$%&|<>]")
_TERMS_PER_BLOCK = 4096


@dataclass(frozen=True)
class QualityRule:
    """Rejects documents whose ``signal`` violates a threshold that ranges from ``lenient`` to ``strict``."""

    name: str
    signal: str
    lenient: float
    strict: float

    def cutoff(self, strictness: str) -> str:
        """Return a SQL expression for the threshold at a ``strictness`` between 0 and 1."""
        return f"{self.lenient}D * pow({self.strict / self.lenient}D, {strictness})"

    def rejects(self, threshold: str) -> str:
        """Return a SQL predicate for whether the signal violates ``threshold``; false if either is null."""
        return f"nvl({self.signal} {'>' if self.strict < self.lenient else '<'} {threshold}, false)"


QUALITY_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", lenient=1.0, strict=0.01),
    QualityRule(
        "short_words", "try_divide(word_chars, n_words)", lenient=1.5, strict=4.5
    ),
    QualityRule(
        "long_words", "try_divide(word_chars, n_words)", lenient=20.0, strict=6.0
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", lenient=0.9, strict=0.15
    ),
    QualityRule(
        "repeated_words", "try_divide(n_repeat_words, n_words)", lenient=0.9, strict=0.2
    ),
)


@dataclass(frozen=True)
class FalseRejectionBound:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``max_false_rejection``.

    The bound applies to documents that pass the base rule. Strata with fewer than ``min_good`` documents labelled
    good have little statistical power, so they are pooled and the bound holds for the pool as a whole.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_good: int = 100


def compute_text_metrics(
    docs: DataFrame, min_words: int = 50, max_repeat_pct: int = 50
) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` for each ``text``, replacing columns with those names.

    ``word_chars`` counts code points within words, ``n_lines`` counts lines containing a word, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that occurs more
    than once in the text. All counts are zero for null or empty text. ``base_failed`` flags texts that are too short
    or too repetitive to be usable.
    """
    packer = ColumnPacker(docs, "text")
    tokenized_df = with_exprs(
        _with_repeated_trigrams(
            with_column_computed_once(
                packer.rows, "words", f"regexp_extract_all(nvl(text, ''), {_WORD}, 0)"
            )
        ),
        lines=f"filter(split(nvl(text, ''), '\\n'), line -> line RLIKE {_WORD})",
    )
    counts_expr = f"""named_struct(
        'n_words', size(words),
        'word_chars', length(concat_ws('', words)),
        'n_symbols', regexp_count(nvl(text, ''), {_SYMBOL}),
        'n_dup_lines', size(lines) - size(array_distinct(lines)),
        'n_repeat_words', aggregate(
            transform(starts, (start, i) -> least(3, start - get(starts, i - 1))), 0, (sum, n) -> sum + n),
        'n_lines', size(lines))"""
    metrics_df = with_exprs(
        with_column_computed_once(tokenized_df, "counts", counts_expr),
        **{name: f"bigint(counts.{name})" for name in METRIC_COLUMNS[:-1]},
    )
    fails_base_rule = (
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_pct} * n_words"
    )
    return packer.unpack(
        with_exprs(metrics_df, base_failed=fails_base_rule), *METRIC_COLUMNS
    )


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add ``starts``, the sorted start positions of the trigrams that occur more than once in ``words``.

    Sorting makes equal trigrams adjacent, which costs O(n log n) per text and needs no shuffle. Trigrams are first
    sorted as integers that pack a hash and a start position. Only the few with matching hashes are compared as strings.
    """
    packed_hashes = """sort_array(transform(
        slice(words, 1, greatest(size(words) - 2, 0)),
        (word, i) -> shiftleft(xxhash64(word || words[i + 1] || words[i + 2]), 32) | i))"""
    hash_matches = "filter(arrays_zip(numbers, following), pair -> shiftright(pair.numbers ^ pair.following, 32) = 0)"
    candidates = f"""sort_array(transform(
        transform(array_union(twins.numbers, twins.following), number -> int(number & {2**32 - 1})),
        i -> struct(concat_ws(' ', slice(words, i + 1, 3)) AS run, i AS start)))"""
    starts = """sort_array(filter(
        runs, (this, i) -> this.run = get(runs, i - 1).run OR this.run = get(runs, i + 1).run).start)"""
    next_hashes = "slice(numbers, 2, size(numbers))"
    for name, expr in dict(
        numbers=packed_hashes,
        following=next_hashes,
        twins=hash_matches,
        runs=candidates,
        starts=starts,
    ).items():
        df = with_exprs(df, **{name: expr})
    return df


def binomial_cdf(successes: str, trials: str, probability: float) -> str:
    """Return SQL for the exact probability of at most ``successes`` in ``trials``, summed blockwise in log space."""
    log_pmf_zero = f"{trials} * log1p(-{probability}D)"
    log_pmf = (
        f"state.term + ln(({trials} - i + 1) / i * {probability / (1 - probability)}D)"
    )
    log_cdf = f"greatest(state.total, {log_pmf}) + log1p(exp(-abs(state.total - ({log_pmf}))))"
    block = f"sequence(start, least(start + {_TERMS_PER_BLOCK - 1}, {successes}))"
    return f"""aggregate(
        sequence(0L, {successes}, {_TERMS_PER_BLOCK}L),
        named_struct('term', {log_pmf_zero}, 'total', {log_pmf_zero}),
        (so_far, start) -> aggregate(
            {block}, so_far, (state, i) -> if(i = 0, state, named_struct('term', {log_pmf}, 'total', {log_cdf}))),
        state -> exp(state.total))"""


def calibrate_thresholds(
    holdout: DataFrame,
    stratum_col: str = "lang",
    guarantee: FalseRejectionBound = FalseRejectionBound(),
    rules: Sequence[QualityRule] = QUALITY_RULES,
    n_levels: int = 32,
) -> DataFrame:
    """Calibrate per-stratum thresholds on the full ``holdout``, which needs text metrics and a boolean ``good`` label.

    Returns ``(stratum, n_good, good_rejected, bad_rejected, p_value, cutoffs)``, where ``cutoffs`` has one field per
    rule. Among the levels that pass the test, selects the one with the fewest misclassifications, breaking ties in
    favour of the most lenient. If no passing level rejects more bad documents than good ones, the last four columns
    are null. The pooled stratum has a null ``stratum`` and also includes rows without one. Unlabelled rows are
    ignored, and rows are not deduplicated.
    """
    is_rejected = " OR ".join(
        rule.rejects(rule.cutoff(f"level / {n_levels - 1}")) for rule in rules
    )
    rejection_levels = holdout.filter(
        "good IS NOT NULL AND NOT base_failed"
    ).selectExpr(
        f"string({stratum_col}) AS stratum",
        "good",
        f"size(filter(sequence(0, {n_levels - 1}), level -> NOT ({is_rejected}))) AS level",
    )
    counts = rejection_levels.groupBy("stratum", "level").agg(
        *exprs("count_if(good) AS good", "count_if(NOT good) AS bad")
    )
    has_enough_labels = f"sum(good) OVER (PARTITION BY stratum) >= {guarantee.min_good}"
    pooled = with_exprs(
        counts, stratum=f"if({has_enough_labels}, stratum, NULL)"
    ).groupBy("stratum", "level")
    histogram = materialize(pooled.agg(*exprs("sum(good) AS good", "sum(bad) AS bad")))
    significance = (1 - guarantee.confidence) / max(
        histogram.select("stratum").distinct().count(), 1
    )

    # Rejection counts and p-values never decrease with the level, so the passing levels form a prefix of the sequence.
    max_risk = guarantee.max_false_rejection
    level_stats = histogram.selectExpr(
        "stratum",
        "level",
        "sum(good) OVER (PARTITION BY stratum) AS n_good",
        "sum(good) OVER (PARTITION BY stratum ORDER BY level) AS good_rejected",
        "sum(bad) OVER (PARTITION BY stratum ORDER BY level) AS bad_rejected",
    ).selectExpr("*", f"{binomial_cdf('good_rejected', 'n_good', max_risk)} AS p_value")
    thresholds = ", ".join(
        f"{rule.cutoff(f'level / {n_levels - 1}')} AS {rule.name}" for rule in rules
    )
    best_level_expr = f"""min_by(
        struct(good_rejected, bad_rejected, p_value, struct({thresholds}) AS cutoffs),
        struct(good_rejected - bad_rejected, level)
    ) FILTER (WHERE level < {n_levels} AND p_value <= {significance}D AND bad_rejected > good_rejected) AS best"""
    return materialize(
        level_stats.groupBy("stratum", "n_good")
        .agg(*exprs(best_level_expr))
        .select("stratum", "n_good", "best.*")
    )


def apply_quality_rules(
    metrics_df: DataFrame,
    calibration: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Add ``broken_rules`` and ``kept`` based on each document's metrics, replacing columns with those names.

    A document is kept if it passes the base rule and every threshold for its stratum; a signal equal to its threshold
    passes. Null and unlisted strata fall back to the pooled thresholds. Without thresholds, only the base rule applies.
    """
    pooled_thresholds = (
        calibration.filter("stratum IS NULL AND cutoffs IS NOT NULL")
        .select("cutoffs.*")
        .first()
    )
    packer = ColumnPacker(metrics_df, stratum_col, *METRIC_COLUMNS)
    stratum_thresholds = calibration.selectExpr(
        "stratum AS _stratum", "struct(cutoffs) AS _own"
    ).filter("_stratum IS NOT NULL")
    df = lookup_join(
        with_exprs(packer.rows, _stratum=f"string({stratum_col})"),
        stratum_thresholds,
        "_stratum",
    )

    def build_violation_expr(rule: QualityRule) -> str:
        threshold = f"if(_own IS NULL, {f'{pooled_thresholds[rule.name]}D' if pooled_thresholds else 'NULL'}, _own.cutoffs.{rule.name})"
        return f"if({rule.rejects(threshold)}, {quoted(rule.name)}, NULL)"

    df = with_exprs(
        df,
        broken_rules=f"array_compact(array({', '.join(map(build_violation_expr, rules))}))",
    )
    return packer.unpack(
        with_exprs(df, kept="NOT base_failed AND size(broken_rules) = 0"),
        "broken_rules",
        "kept",
    )
