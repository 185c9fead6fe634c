"""Tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

import corpus_pipeline
from logweir.llm import pieces
from logweir.llm.recipe import load_vocabulary
from logweir.session import materialize
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    junk,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)


def write_corpus(spark, folder, texts, labels):
    sizes = [len(text or "") for _, text in texts]
    rows = [
        (*doc, ["en", "de", None][size % 3], ["web", None][size % 2], size)
        for doc, size in zip(texts, sizes)
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA),
        "kept",
        "good",
        "doc",
        "topic",
        "sampled",
        "carried",
        "n_words",
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {n: prose(n, 100) for n in range(200)}
    passage = prose("shared", 60)
    edge_cases = {
        300: junk(300, 100),
        301: junk(301, 100),
        302: None,
        303: "",
        304: clean_texts[5].upper(),
        305: f"{prose(305, 100)} {passage}",
        306: f"{passage} {prose(306, 100)}",
        307: passage,
        308: prose(308, 30_000),
        None: prose("no id", 100),
    }
    texts = [*clean_texts.items(), *edge_cases.items(), (7, clean_texts[7])]
    docs = write_corpus(
        spark,
        tmp_path,
        texts,
        [*((n, 1) for n in clean_texts), (300, 0), (1, 1), (2, None)],
    )
    columns, outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
        outputs.append(docs.collect())
    filtered, deduped, passage_deduped, sampled = (
        {row.doc_id: row.text for row in rows} for rows in outputs
    )

    assert (
        filtered.keys() == {*clean_texts, 304, 305, 306, 307, 308, None}
        and len(outputs[0]) == len(filtered) + 1
    )
    assert deduped.keys() == filtered.keys() - {304} and len(outputs[1]) == len(deduped)
    assert passage_deduped == {n: text for n, text in deduped.items() if n != 307} | {
        306: f" {prose(306, 100)}"
    }
    assert all(
        row.n_chars == len(row.text) and row.kept == row.topic == "mine"
        for row in outputs[2] + outputs[3]
    )
    assert (
        sampled.items() < passage_deduped.items()
        and sum(len(split_words(text)) for text in sampled.values()) > 5000
    )

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {
        row.doc_id: row.text
        for row in pieces.decode(encoded_df, load_vocabulary()).collect()
    } == sampled


def test_each_stage_handles_unfiltered_edge_case_rows(spark, tmp_path):
    text, long_word = prose(0, 80), "x" * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, text),
        (4, text),
        (5, text),
        (6, long_word),
        (None, None),
    ]
    docs = write_corpus(spark, tmp_path, rows, [(None, 1), (4, None)])
    *outputs, sampled, encoded = (
        stage(spark, docs, str(tmp_path)).collect()
        for _, stage in corpus_pipeline.STAGES
    )
    assert [sorted(row.doc_id or 0 for row in rows) for rows in outputs] == [
        [4, 4, 5],
        [1, 4, 6],
        [0, 1, 2, 3, 4, 4, 6],
    ]
    assert {row[:2] for row in sampled} <= set(rows) and [
        row.doc_id for row in sampled
    ].count(4) in (0, 2)
    assert len(encoded) == len(rows) and {
        row.doc_id for row in encoded if not row.round_trip
    } == {1, None}


def test_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
