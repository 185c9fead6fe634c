"""Named queries. Each runs one operator over the full tables in a corpus directory and returns the complete result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.sql import with_exprs
from logweir.llm import (
    class_model,
    co_training,
    mixing,
    pieces,
    quality_rules,
    simhash,
    suffix_dedup,
    url_filter,
    warc,
)
from logweir.llm.recipe import (
    KEEP_SHARE,
    MARGINS,
    URL_RULES,
    load_vocabulary,
    read_corpus,
    read_labels,
    read_linked_pages,
)
from logweir.operators.joins import lookup_join
from logweir.session import materialize, scratch_folder

_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 7 <=> 2"


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's likelihood under a class bigram model trained on six sevenths of the documents."""
    docs = read_corpus(spark, data_dir, "documents")
    model = class_model.train(docs.filter(f"NOT ({_HOLDOUT_CONDITION})"))
    return class_model.score(docs, model).selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. Pages of high-quality, non-toxic documents are labelled good."""
    labels = materialize(
        read_labels(spark, data_dir, good="quality = 1 AND toxic IS DISTINCT FROM 1")
    )
    pages = lookup_join(
        read_linked_pages(spark, data_dir).drop("html"), labels, "doc_id"
    )
    return url_filter.classify_urls(pages, URL_RULES).drop("doc_id", "url", "good")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text metrics and check them against per-language thresholds calibrated on the labels."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "lang", "text")
    metrics_df = materialize(quality_rules.compute_text_metrics(docs).drop("text"))
    calibration = quality_rules.calibrate_thresholds(
        metrics_df.join(read_labels(spark, data_dir), "doc_id")
    )
    return quality_rules.apply_quality_rules(metrics_df, calibration).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "broken_rules",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files to the shared scratch directory, then read back each page's record metadata."""
    warc_dir = scratch_folder(spark, "warc")
    warc.write_warc(read_corpus(spark, data_dir, "pages"), warc_dir)
    records = warc.read_warc(spark, warc_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words across the corpus, keeping first occurrences and reporting removals."""
    return suffix_dedup.remove_duplicate_passages(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def co_trained_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality from its text, its metadata and page, and both."""
    features = co_training.describe(
        read_corpus(spark, data_dir, "documents"), read_linked_pages(spark, data_dir)
    )
    return co_training.score(
        features, co_training.co_train(features, read_labels(spark, data_dir))
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids and check that they decode to the original text."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode(docs, load_vocabulary(tokenizer_dir)).drop("text")


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and ``sampled`` flag for a sample of half the tokens at the target shares."""
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", "text"
    )
    profiles = materialize(mixing.with_tokens_and_topic(docs).drop("text"))
    return mixing.sample(profiles, mixing.fit(profiles, MARGINS, KEEP_SHARE))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", simhash.as_hex("fingerprint"))
