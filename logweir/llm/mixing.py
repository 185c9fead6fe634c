"""Corpus sampling that matches target token shares by source, language and topic simultaneously.

Token counts are aggregated by cell, where a cell combines one value from each margin. Iterative proportional fitting,
or raking (Deming and Stephan, 1940), adjusts one factor per value until the expected sample matches the target
shares. A document's sampling probability is the product of its factors, capped at 1.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.sql import exprs, with_exprs
from logweir.llm.columns import ColumnPacker
from logweir.llm.words import TokenizedTexts, make_text_udf
from logweir.operators.joins import lookup_join
from logweir.session import materialize

_MAX_COLLECT_BYTES = 32 * 1024 * 1024
_CONTENT_WORD_BYTES = 5
_MAX_SWEEPS = 1000
_TOLERANCE = 1e-9
_TOKEN_TOLERANCE = 1e-8
# Keeps a factor finite when its value cannot reach the target.
_MAX_FACTOR = 1e30


@dataclass(frozen=True)
class Margin:
    """Target token distribution over the values of one column.

    Set ``shares`` to give explicit targets for some values; all other values are pooled and get the remainder.
    Alternatively, set ``exponent`` to make shares proportional to each value's token count raised to that power:
    1 preserves the distribution and 0 makes it uniform. In that case every value has its own target, including
    null and very rare values.
    """

    column: str
    shares: Mapping[str, float] | None = None
    exponent: float = 1.0


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling factors: one ``(key, target, factor, expected)`` DataFrame per margin, with one row per value.

    ``key`` is the value prefixed with ``=``. It is empty for null and for values not listed in a margin's ``shares``.
    The ``expected`` token count equals ``target`` unless the margins conflict.
    """

    margins: list[Margin]
    factors: list[DataFrame]


def with_tokens_and_topic(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Add ``n_words`` and a synthetic ``topic`` for corpora without topic labels, replacing columns with those names.

    Words are hashed into ``topics`` buckets. The topic is the bucket with the most content (longer) words, with ties
    going to the first bucket. Texts without content words, including null and empty texts, get a null topic.
    """
    packer = ColumnPacker(docs, "text")
    profile_udf = make_text_udf(
        partial(_profile_texts, topics=topics), "n_words long, topic long"
    )
    return packer.unpack(
        packer.rows.withColumn("new", profile_udf("text")).select("*", "new.*"),
        "n_words",
        "topic",
    )


def _profile_texts(texts: pa.Array, topics: int) -> pa.Array:
    words = TokenizedTexts(texts, lower=True)
    bucket_indices = words.owners() * topics + (words.hashes() % topics).astype(
        np.int64
    )
    is_content = words.stops - words.starts >= _CONTENT_WORD_BYTES
    topic_counts = np.bincount(
        bucket_indices[is_content], minlength=len(texts) * topics
    ).reshape(-1, topics)
    topic = pa.array(topic_counts.argmax(axis=1), mask=~topic_counts.any(axis=1))
    return pa.record_batch({"n_words": words.counts, "topic": topic}).to_struct_array()


def fit(
    docs: DataFrame,
    margins: Sequence[Margin],
    keep_share: float,
    token_count_col: str = "n_words",
    local_bytes: int = _MAX_COLLECT_BYTES,
) -> Mixture:
    """Fit sampling factors on all of ``docs`` so that a sample with ``keep_share`` of the tokens matches ``margins``.

    Null and negative token counts are treated as 0, and rows are not deduplicated. A value with too few tokens to
    reach its share is kept in full, and the shortfall is redistributed to the other values. There is no limit on the
    number of values or cells. If the measured size of the cells is within ``local_bytes``, they are collected to the
    driver, which gives the same factors without running Spark jobs on every iteration.
    """
    if not 0 < keep_share <= 1:
        raise ValueError(
            "The share of the tokens to keep must be above 0 and at most 1."
        )
    cells = materialize(
        docs.filter(F.col(token_count_col) > 0)
        .groupBy(*_build_margin_keys(margins))
        .agg(F.sum(token_count_col).alias("tokens"))
    )
    row_bytes = " + ".join(
        ["8L", *(f"8 + octet_length(key_{i})" for i in range(len(margins)))]
    )
    total_tokens, total_bytes = cells.selectExpr(
        "nvl(sum(tokens), 0)", f"nvl(sum({row_bytes}), 0)"
    ).first()
    targets = [
        _compute_token_targets(
            margin,
            cells.selectExpr(f"key_{i} AS key", "tokens"),
            keep_share * total_tokens,
        )
        for i, margin in enumerate(margins)
    ]
    return Mixture(
        list(margins),
        (_rake_on_driver if total_bytes <= local_bytes else _rake_distributed)(
            cells, targets
        ),
    )


def _build_margin_keys(margins: Sequence[Margin]) -> list[Column]:
    """Build one key column per margin (``key_0``, ``key_1``, ...). Keys are never null, so they are safe to join on."""
    keys = []
    for i, margin in enumerate(margins):
        value = F.col(margin.column).cast("string")
        if margin.shares is not None:
            value = F.when(value.isin(list(map(str, margin.shares))), value)
        keys.append(
            F.coalesce(F.concat(F.lit("="), value), F.lit("")).alias(f"key_{i}")
        )
    return keys


def _sampling_probability(n_margins: int) -> str:
    return (
        f"least({' * '.join(['1D', *(f'factor_{i}' for i in range(n_margins))])}, 1D)"
    )


def _compute_token_targets(
    margin: Margin, cells: DataFrame, budget: float
) -> DataFrame:
    """Return ``(key, target)``: each value's share of the token budget, capped at its available tokens."""
    values = cells.groupBy("key").agg(*exprs("double(sum(tokens)) AS present"))
    if margin.shares is None:
        values = values.withColumn("weight", F.pow("present", float(margin.exponent)))
    else:
        shares = [(f"={value}", float(share)) for value, share in margin.shares.items()]
        shares.append(("", max(1.0 - sum(margin.shares.values()), 0.0)))
        weights = cells.sparkSession.createDataFrame(
            shares, "key string, weight double"
        )
        values = weights.join(values, "key", "left").fillna(0, "present")
    values, rate = materialize(values), 0.0
    # Water-filling: each capped value frees up budget for the rest, so raise the rate until no more values are capped.
    while True:
        is_capped = f"weight * {rate}D >= present"
        capped_tokens, uncapped_weight = values.selectExpr(
            f"sum(if({is_capped}, present, 0))", f"sum(if({is_capped}, 0, weight))"
        ).first()
        if not uncapped_weight or (budget - capped_tokens) / uncapped_weight <= rate:
            return values.selectExpr(
                "key", f"least(weight * {rate}D, present) AS target"
            )
        rate = (budget - capped_tokens) / uncapped_weight


def _rake_on_driver(cells: DataFrame, targets: Sequence[DataFrame]) -> list[DataFrame]:
    *keys, token_counts = cells.toArrow().columns
    tables = [target.toArrow() for target in targets]
    value_indices = [
        pc.index_in(key, table["key"].combine_chunks()).to_numpy()
        for key, table in zip(keys, tables)
    ]
    factors, totals = rake(
        value_indices,
        token_counts.to_numpy(),
        [table["target"].to_numpy() for table in tables],
    )
    return [
        cells.sparkSession.createDataFrame(
            table.append_column("factor", [factor]).append_column(
                "expected", [expected.astype(float)]
            )
        )
        for table, factor, expected in zip(tables, factors, totals)
    ]


def _rake_distributed(
    cells: DataFrame, targets: Sequence[DataFrame]
) -> list[DataFrame]:
    """Run ``rake`` as Spark aggregations and joins. Factors are stored on each cell, and no cells are collected."""
    margin_indices = range(len(targets))
    cells = cells.withColumns({f"factor_{i}": F.lit(1.0) for i in margin_indices})
    updated_factor = (
        f"least(factor * if(expected > 0, target / expected, 1), {_MAX_FACTOR}D)"
    )
    exceeds_tolerance = (
        f"abs(expected - target) > {_TOKEN_TOLERANCE}D + {_TOLERANCE}D * target"
    )

    def compute_totals(margin_idx: int) -> DataFrame:
        aggregations = exprs(
            f"max(factor_{margin_idx}) AS factor",
            f"sum(tokens * {_sampling_probability(len(targets))}) AS expected",
        )
        return materialize(
            targets[margin_idx].join(
                cells.groupBy(*exprs(f"key_{margin_idx} AS key")).agg(*aggregations),
                "key",
                "left",
            )
        )

    for _ in range(_MAX_SWEEPS):
        converged = True
        for i in margin_indices:
            totals = compute_totals(i)
            converged = converged and totals.filter(exceeds_tolerance).isEmpty()
            cells = materialize(
                _with_factor(cells, with_exprs(totals, factor=updated_factor), i)
            )
        if converged:
            break
    return [
        compute_totals(i).fillna({"factor": 1.0, "expected": 0.0})
        for i in margin_indices
    ]


def _with_factor(df: DataFrame, factors: DataFrame, margin_idx: int) -> DataFrame:
    key_col = f"key_{margin_idx}"
    factor_col = f"factor_{margin_idx}"
    return lookup_join(
        df.drop(factor_col),
        factors.select("key", "factor").toDF(key_col, factor_col),
        key_col,
    ).fillna(1.0, factor_col)


def rake(
    cells: Sequence[np.ndarray], token_counts: np.ndarray, targets: Sequence[np.ndarray]
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Run iterative proportional fitting and return each margin's factors and fitted totals.

    ``cells[m][c]`` is the index of cell c's value in margin m.
    """
    factors = [np.ones(len(target)) for target in targets]

    def compute_totals(margin_idx: int) -> np.ndarray:
        rates = np.minimum(
            math.prod(factor[cell] for factor, cell in zip(factors, cells)), 1
        )
        return np.bincount(
            cells[margin_idx], token_counts * rates, len(targets[margin_idx])
        )

    for _ in range(_MAX_SWEEPS):
        converged = True
        for i, target in enumerate(targets):
            totals = compute_totals(i)
            converged &= np.allclose(
                totals, target, rtol=_TOLERANCE, atol=_TOKEN_TOLERANCE
            )
            correction = np.divide(
                target, totals, out=np.ones(len(target)), where=totals > 0
            )
            factors[i] = np.minimum(factors[i] * correction, _MAX_FACTOR)
        if converged:
            break
    return factors, [compute_totals(i) for i in range(len(targets))]


def sample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add each document's sampling ``probability`` and a ``sampled`` flag, replacing columns with those names.

    Sampling uses a hash of ``seed`` and ``doc_id``, so it is deterministic across task retries and repartitioning.
    Rows with the same id share one random draw, and rows with a null id are hashed on all their columns. A document
    without tokens gets its cell's probability, using a factor of 1 for values that had no tokens during fitting.
    """
    row_json = F.when(F.isnull("doc_id"), F.to_json(F.struct("*")))
    draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), row_json), 11
    ) / float(2**53)
    df = docs.select(
        F.struct("*").alias("doc"),
        draw.alias("draw"),
        *_build_margin_keys(mixture.margins),
    )
    for i, factors in enumerate(mixture.factors):
        df = _with_factor(df, factors, i)
    probability = F.expr(_sampling_probability(len(mixture.margins)))
    annotated_doc = (
        F.col("doc")
        .withField("probability", probability)
        .withField("sampled", F.col("draw") < probability)
    )
    return df.select(annotated_doc.alias("doc")).select("doc.*")
