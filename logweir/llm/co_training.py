"""Semi-supervised document quality classifier using two-view co-training (Blum and Mitchell, COLT 1998).

One logistic regression uses the text and another only the metadata. In each round, both score all unlabelled documents,
and each view's most confident predictions become pseudo-labels for the other. Held-out true labels calibrate both views
and weight them in the combined score, so a weak view is rarely confident and gets a low weight.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from logweir.functions.sql import exprs, quoted, with_exprs
from logweir.llm.words import (
    WORD_PATTERN,
    TokenizedTexts,
    from_binary,
    hash_ranges,
    make_text_udf,
    to_binary,
)
from logweir.session import materialize

VIEWS = ("content", "metadata")

_WORD_BUCKETS = 128
_METADATA_BUCKETS = 256
_SALT_BUCKETS = 64
_NEWTON_STEPS = 50
# Character classes whose byte frequencies are used as features. All other bytes form one extra class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".!?",
    ",;:",
    "#*$%&|<>",
)
_CONTENT_FEATURE_DIM = len(_CHAR_CLASSES) + 1 + 5 + _WORD_BUCKETS


@dataclass(frozen=True)
class CoTrainingConfig:
    """Hyperparameters for co-training."""

    rounds: int = 3
    labels_per_round: int = 1000
    """Maximum pseudo-labels per view per round, split between good and bad in the same ratio as the true labels."""
    confidence: float = 0.95
    pseudo_label_weight: float = 0.25
    max_labelled: int = 30_000
    """Maximum number of labelled documents used for fitting, sampled by hash. Pseudo-labels are not counted."""
    calibration_share: float = 0.3


def describe(docs: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Extract ``(row, doc_id, content, metadata)`` features for each row of ``docs``, materialized for reuse.

    Content features cover character class frequencies, length, repetition and hashed words over the full ``text``, with
    null text treated as empty. Metadata features cover ``source``, ``lang`` and ``n_chars``, plus the URL, title and
    markup of one matching ``(doc_id, url, html)`` page, if any. Null metadata is treated as its own category.
    """
    features_df = docs.select(
        "doc_id",
        make_text_udf(_extract_content_features, "binary")("text").alias("content"),
        *exprs(
            _hash_features(source="source", lang="lang", length=_log2_bucket("n_chars"))
            + " AS metadata"
        ),
    )
    if pages is not None:
        title_expr = "regexp_extract(html, '(?i)<title[^<>]*>([^<]*)', 1)"
        page_features_expr = _hash_features(
            scheme="regexp_extract(url, '^([a-z]+):', 1)",
            host="lower(regexp_extract(url, '://([^/?#]*)', 1))",
            has_query="contains(url, '?')",
            links=_log2_bucket("regexp_count(html, '<a ')"),
            bytes_per_tag=_log2_bucket(
                "octet_length(html) / (1 + regexp_count(html, '<'))"
            ),
            title_words=_log2_bucket(
                f"regexp_count({title_expr}, {quoted(WORD_PATTERN)})"
            ),
            title_symbols=_log2_bucket(
                f"regexp_count({title_expr}, {quoted('[#*$%&|]')})"
            ),
        )
        page_features = pages.groupBy("doc_id").agg(
            *exprs(f"min({page_features_expr}) AS page")
        )
        joined = features_df.join(page_features, "doc_id", "left")
        features_df = with_exprs(
            joined, metadata="concat(metadata, nvl(page, array()))"
        ).drop("page")
    return materialize(
        features_df.selectExpr("xxhash64(doc_id, content, metadata) AS row", "*")
    )


def _hash_features(**features: str) -> str:
    return f"array({', '.join(f'pmod(hash({name!r}, {expr}), {_METADATA_BUCKETS})' for name, expr in features.items())})"


def _log2_bucket(expr: str) -> str:
    return f"floor(log2(1 + {expr}))"


def _extract_content_features(texts: pa.Array) -> pa.Array:
    words, n_texts = TokenizedTexts(texts), len(texts)
    byte_to_class = np.zeros(256, np.int32)
    for class_id, characters in enumerate(_CHAR_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    n_bytes = np.diff(words.byte_bounds)
    n_words = words.counts + 1
    hashes = words.hashes()
    class_counts = _build_count_matrix(
        np.repeat(np.arange(n_texts, dtype=np.int32), n_bytes),
        byte_to_class[words.data],
        n_texts,
        byte_to_class.max() + 1,
    )
    word_counts = _build_count_matrix(
        words.owners(),
        (hashes % _WORD_BUCKETS).astype(np.int64),
        n_texts,
        _WORD_BUCKETS,
    )

    def compute_repetition_ratio(ngram_size: int) -> np.ndarray:
        text_ids, starts, stops = words.shingles(ngram_size)
        ngrams = np.sort(
            text_ids.astype(np.uint64) << 40 | hash_ranges(hashes, starts, stops) >> 24
        )
        return (
            np.bincount(
                (ngrams[1:][ngrams[1:] == ngrams[:-1]] >> 40).astype(np.int64),
                minlength=n_texts,
            )
            / n_words
        )

    # Log and square-root transforms put all features on a similar scale, so they can share one L2 penalty.
    features = [
        np.log(class_counts / n_bytes[:, None] + 0.005),
        np.log(n_words),
        10 / np.sqrt(n_words),
        np.log(n_bytes / n_words),
        5 * compute_repetition_ratio(1),
        5 * compute_repetition_ratio(3),
        np.sqrt(word_counts / n_words[:, None]),
    ]
    return to_binary(
        np.column_stack(features).astype(np.float16).ravel(),
        np.arange(n_texts + 1) * _CONTENT_FEATURE_DIM,
    )


def _build_count_matrix(
    row_indices: np.ndarray, col_indices: np.ndarray, n_rows: int, n_cols: int
) -> np.ndarray:
    return np.bincount(
        row_indices * n_cols + col_indices, minlength=n_rows * n_cols
    ).reshape(n_rows, n_cols)


def _build_feature_matrix(rows: pa.RecordBatch | pa.Table, view: str) -> np.ndarray:
    column = rows[view].combine_chunks() if isinstance(rows, pa.Table) else rows[view]
    if view == "content":
        return (
            from_binary(column, np.float16)[0]
            .reshape(-1, _CONTENT_FEATURE_DIM)
            .astype(np.float32)
        )
    features = np.zeros((len(column), _METADATA_BUCKETS), np.float32)
    features[pc.list_parent_indices(column).to_numpy(), column.flatten().to_numpy()] = 1
    return features


@dataclass(frozen=True)
class LogisticModel:
    """A linear model of the log odds that a document is good."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row. Results do not depend on the other rows in the batch."""
        return (features * self.weights).sum(axis=1) + self.intercept

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        sample_weight: np.ndarray | float = 1.0,
    ) -> LogisticModel:
        """Fit with damped Newton steps. An L2 penalty keeps the weights finite even for single-class or empty input."""
        feature_means = features.sum(axis=0) / max(len(features), 1)
        design_matrix = np.column_stack(
            [features - feature_means, np.ones(len(features))]
        )
        penalty, weights = np.append(np.ones(len(feature_means)), 0.01), np.zeros(
            len(feature_means) + 1
        )

        def loss(weights: np.ndarray) -> float:
            logits = design_matrix @ weights
            return (
                sample_weight * (np.logaddexp(0, logits) - labels * logits)
            ).sum() + penalty @ weights**2 / 2

        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(design_matrix @ weights)
            gradient = (
                design_matrix.T @ (sample_weight * (probs - labels)) + penalty * weights
            )
            weighted_design = (
                design_matrix * np.sqrt(sample_weight * probs * (1 - probs))[:, None]
            )
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.diag(penalty), gradient
            )
            if gradient @ step < 1e-6:
                break
            while loss(weights - step) > loss(weights):
                step /= 2
            weights -= step
        return cls(weights[:-1], weights[-1] - feature_means @ weights[:-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view models, the model that combines them, and the number of pseudo-labels each view received."""

    views: dict[str, LogisticModel]
    combined: LogisticModel
    labels_received: dict[str, int]

    def log_odds(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the log odds for each row, with one column per view."""
        return np.column_stack(
            [
                self.views[view].log_odds(_build_feature_matrix(batch, view))
                for view in VIEWS
            ]
        )


def co_train(
    features_df: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train on the features from ``describe`` and ``(doc_id, good)`` labels.

    Null labels are ignored, and conflicting labels resolve to bad. With no labels, all scores are 0.5.
    """
    doc_labels = labels.groupBy("doc_id").agg(*exprs("bool_and(good) AS good"))
    examples = materialize(
        features_df.join(doc_labels, "doc_id", "left").drop("doc_id")
    )
    labelled = _sample_by_hash(examples.filter("good IS NOT NULL"), config.max_labelled)
    n_calibration = round(len(labelled) * config.calibration_share)
    calibration = labelled[:n_calibration]
    training = labelled[n_calibration:]
    n_good = round(config.labels_per_round * (pc.mean(labelled["good"]).as_py() or 0))

    pseudo_labels = dict.fromkeys(VIEWS, labelled[:0])
    model = _fit(training, pseudo_labels, calibration, config)
    for _ in range(config.rounds):
        assigned_ids = {view: pseudo_labels[view]["row"].to_numpy() for view in VIEWS}
        generate_candidates = partial(
            _generate_pseudo_labels,
            model=model,
            given=assigned_ids,
            confidence=config.confidence,
        )
        candidates = examples.filter("good IS NULL").mapInArrow(
            generate_candidates,
            f"{examples.schema.toDDL()}, pupil string, doubt double",
        )
        selected = _select_most_confident(
            candidates, n_good, config.labels_per_round - n_good
        )
        for view in VIEWS:
            new_labels = selected.filter(pc.field("pupil") == view).select(
                labelled.column_names
            )
            pseudo_labels[view] = pa.concat_tables(
                [pseudo_labels[view], new_labels.cast(labelled.schema)]
            )
        model = _fit(training, pseudo_labels, calibration, config)
    return model


def _sample_by_hash(df: DataFrame, size: int) -> pa.Table:
    """Collect the ``size`` rows with the smallest hashes, pre-filtering to about twice that many before sorting."""
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(f"row / pow(2, 64) + 0.5 <= {fraction}D")
        .orderBy("row")
        .limit(size)
        .toArrow()
    )


def _select_most_confident(candidates: DataFrame, n_good: int, n_bad: int) -> pa.Table:
    """Select the most confident candidates per target view and label. Salted groups are ranked first to avoid skew."""
    candidates = with_exprs(candidates, salt=f"spark_partition_id() % {_SALT_BUCKETS}")
    for keys in ("pupil, good, salt", "pupil, good"):
        ranked = with_exprs(
            candidates,
            rank=f"row_number() OVER (PARTITION BY {keys} ORDER BY doubt, row)",
        )
        candidates = ranked.filter(f"rank <= {max(n_good, n_bad)}")
    return (
        candidates.filter(f"rank <= if(good, {n_good}, {n_bad})")
        .toArrow()
        .sort_by("row")
    )


def _fit(
    training: pa.Table,
    pseudo_labels: dict[str, pa.Table],
    calibration: pa.Table,
    config: CoTrainingConfig,
) -> QualityModel:
    true_labels = calibration["good"].to_numpy()
    view_models = {}
    for view in VIEWS:
        examples = pa.concat_tables([training, pseudo_labels[view]])
        sample_weight = np.repeat(
            [1.0, config.pseudo_label_weight], [len(training), len(pseudo_labels[view])]
        )
        base_model = LogisticModel.fit(
            _build_feature_matrix(examples, view),
            examples["good"].to_numpy(),
            sample_weight,
        )
        platt = LogisticModel.fit(
            base_model.log_odds(_build_feature_matrix(calibration, view))[:, None],
            true_labels,
        )
        view_models[view] = LogisticModel(
            base_model.weights * platt.weights[0],
            base_model.intercept * platt.weights[0] + platt.intercept,
        )
    view_logits = np.column_stack(
        [
            view_models[view].log_odds(_build_feature_matrix(calibration, view))
            for view in VIEWS
        ]
    )
    return QualityModel(
        view_models,
        LogisticModel.fit(view_logits, true_labels),
        {view: len(pseudo_labels[view]) for view in VIEWS},
    )


def _generate_pseudo_labels(
    batches: Iterator[pa.RecordBatch],
    model: QualityModel,
    given: dict[str, np.ndarray],
    confidence: float,
) -> Iterator[pa.RecordBatch]:
    """Yield each view's confident predictions as pseudo-labels for the other view, skipping rows it already has."""
    for batch in batches:
        for logits, target_view in zip(model.log_odds(batch).T, reversed(VIEWS)):
            uncertainty = _sigmoid(-np.abs(logits))
            columns = dict(zip(batch.column_names, batch.columns))
            candidates = pa.record_batch(
                columns
                | {
                    "good": logits > 0,
                    "pupil": pa.repeat(target_view, len(logits)),
                    "doubt": uncertainty,
                }
            )
            yield candidates.filter(
                (uncertainty <= 1 - confidence)
                & ~np.isin(batch["row"].to_numpy(), given[target_view])
            )


def score(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, content_score, metadata_score, score, kept)`` for each feature row, labelled or not.

    Scores are the probability that a document is good, and ``kept`` is ``score >= 0.5``. Rows are not deduplicated.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = model.log_odds(batch)
            view_scores = {
                f"{view}_score": _sigmoid(view_logits)
                for view, view_logits in zip(VIEWS, logits.T)
            }
            combined_score = _sigmoid(model.combined.log_odds(logits))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **view_scores, "score": combined_score}
            )

    input_df = features_df.selectExpr("bigint(doc_id) AS doc_id", *VIEWS)
    scored = input_df.mapInArrow(
        score_batches,
        "doc_id long, content_score double, metadata_score double, score double",
    )
    return with_exprs(scored, kept="score >= 0.5")
