"""Test co-training on documents whose labels were held out from training."""

import random
import statistics

import pyarrow.parquet as pq

from logweir.llm import queries
from logweir.llm.co_training import CoTrainingConfig, co_train, describe, score
from logweir.llm.recipe import read_corpus, read_labels, read_linked_pages
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    junk,
    prose,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, good boolean"


def test_content_pseudo_labels_improve_metadata_view_on_unlabelled_sources(spark):
    rows = [
        (n, (junk if n % 2 else prose)(n, 60), "en", f"site{n % 4 + 4 * (n >= 200)}", 0)
        for n in range(800)
    ]
    features = describe(table(spark, rows, DOCUMENT_SCHEMA))
    labels = table(spark, [(n, n % 2 == 0) for n in range(200)], LABEL_SCHEMA)

    def compute_accuracy(model):
        scores = score(features, model).filter("doc_id >= 200").collect()
        return statistics.mean(
            (row.metadata_score > 0.5) == (row.doc_id % 2 == 0) for row in scores
        )

    baseline, co_trained = (
        co_train(features, labels, CoTrainingConfig(rounds, labels_per_round=100))
        for rounds in (0, 3)
    )
    assert compute_accuracy(baseline) <= 0.75 and compute_accuracy(co_trained) == 1
    assert (
        co_trained.labels_received["metadata"] == 300
        and co_trained.labels_received["content"] > 0
    )


def test_held_out_accuracy_and_calibration_on_recorded_corpus(spark, recordings):
    data_dir = f"{recordings}/sf0.1"
    features = describe(
        read_corpus(spark, data_dir, "documents"), read_linked_pages(spark, data_dir)
    )
    labels = read_labels(spark, data_dir)
    model = co_train(
        features,
        labels.filter("hash(doc_id) % 2 = 0"),
        CoTrainingConfig(max_labelled=1000),
    )
    rows = (
        score(features, model)
        .join(labels.filter("hash(doc_id) % 2 != 0"), "doc_id")
        .collect()
    )
    assert statistics.mean(row.kept == row.good for row in rows) > 0.98
    assert statistics.mean(row.kept for row in rows if row.good) > 0.99
    for score_column in ("content_score", "metadata_score", "score"):
        assert abs(statistics.mean(row[score_column] - row.good for row in rows)) < 0.04


def test_scores_all_edge_case_rows(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, prose(0, 100_000), *(prose(n, 60) for n in range(20))]
    rows = [
        (n, text, rng.choice(["en", None]), None, rng.choice([None, -5, 9]))
        for n, text in enumerate(texts)
    ]
    rows += [rows[9], (None, "no id", None, None, None)]
    pages = table(
        spark,
        [(1, None, None), (1, "", "<title>"), (None, "x", "")],
        "doc_id long, url string, html string",
    )
    features = describe(
        with_conflicting_columns(
            table(spark, rows, DOCUMENT_SCHEMA), "row", "content", "good"
        ),
        pages,
    )
    labels = table(
        spark,
        [
            (0, False),
            (1, None),
            (2, True),
            (2, False),
            (None, True),
            (10, True),
            (777, True),
        ],
        LABEL_SCHEMA,
    )
    scores = score(
        features, co_train(features, labels, CoTrainingConfig(rounds=1))
    ).collect()
    assert len(scores) == len(rows) and all(0 < row.score < 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id == 9}) == 1
    assert {
        row.score
        for row in score(
            features, co_train(features, labels.limit(0), CoTrainingConfig(1))
        ).collect()
    } == {0.5}


def test_handles_empty_corpus(spark):
    features = describe(table(spark, [], DOCUMENT_SCHEMA))
    assert score(
        features,
        co_train(features, table(spark, [], LABEL_SCHEMA), CoTrainingConfig(rounds=1)),
    ).isEmpty()


def test_query_scores_every_document(spark, data_dir):
    doc_ids = pq.read_table(f"{data_dir}/documents.parquet")["doc_id"].to_pylist()
    assert sorted(
        row.doc_id for row in queries.co_trained_scores(spark, data_dir).collect()
    ) == sorted(doc_ids)
