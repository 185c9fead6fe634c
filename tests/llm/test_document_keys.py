"""Test deduplication and sampling with null or duplicate document IDs. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from logweir.llm import mixing
from logweir.llm.simhash import drop_near_duplicates
from logweir.llm.suffix_dedup import remove_duplicate_passages
from tests.llm.corpora import get_physical_plan, prose, table, with_conflicting_columns


@pytest.fixture(scope="module")
def colliding_words(spark):
    """Return two words whose 32-bit hashes collide, as is expected among a few hundred thousand texts.

    Appending the same suffix to both preserves the collision.
    """
    words = spark.range(300_000).selectExpr("md5(string(id)) AS word")
    pairs = words.groupBy(F.hash("word")).agg(
        F.min("word").alias("one"), F.max("word").alias("other")
    )
    return list(
        pairs.filter("one != other").select("one", "other").orderBy("one").first()
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_keeps_distinct_texts_with_same_id(spark, colliding_words, doc_id):
    docs = table(
        spark, [(doc_id, word) for word in colliding_words], "doc_id long, text string"
    )
    assert (
        sorted(row.text for row in drop_near_duplicates(docs).collect())
        == colliding_words
    )


def test_removes_one_copy_of_duplicate_passage_with_null_ids(spark, colliding_words):
    docs = table(
        spark,
        [(None, f"{word} {prose(0, 60)}") for word in colliding_words],
        "doc_id long, text string",
    )
    assert sorted(
        row.removed_words for row in remove_duplicate_passages(docs).collect()
    ) == [0, 60]


def test_drops_duplicate_rows_before_shuffling_texts(spark):
    rows = [(None, prose(0, 30), n) for n in range(100, 400)] + [(1, prose(1, 30), 0)]
    deduplicated = drop_near_duplicates(
        table(spark, rows, "doc_id long, text string, n int")
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        downstream_plan, partial_limit, upstream_plan = get_physical_plan(
            deduplicated
        ).partition("row_number(), 1, Partial")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert partial_limit and "Join" in downstream_plan and "Join" not in upstream_plan
    assert sorted(row.n for row in deduplicated.collect()) == [0, 100]


def test_samples_documents_with_null_ids_by_content(spark):
    rows = [(None, f"text {n}", "web", 2) for n in range(1000)]
    docs = with_conflicting_columns(
        table(spark, rows * 2, "doc_id long, text string, source string, n_words long"),
        "content",
    )
    mixture = mixing.fit(docs, [mixing.Margin("source")], keep_share=0.5)
    sampled_counts = (
        mixing.sample(docs.repartition(3), mixture)
        .filter("sampled")
        .groupBy("text")
        .count()
        .collect()
    )
    assert 450 < len(sampled_counts) < 550 and {
        count for _, count in sampled_counts
    } == {2}
