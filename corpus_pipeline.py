"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All but the last preserve the
columns of ``docs``, including any beyond ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.sql import with_exprs
from logweir.llm import mixing, pieces, quality_rules, recipe, simhash, suffix_dedup
from logweir.llm.columns import ColumnPacker
from logweir.llm.words import WORD_PATTERN
from logweir.operators.joins import bloom_prefilter
from logweir.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules calibrated on the labelled set. Null and empty texts are dropped."""
    packer = ColumnPacker(docs, "doc_id", "text", "lang")
    labels = materialize(recipe.read_labels(spark, sf_dir))
    # Prefilter to the labelled documents and compute their metrics before the join to avoid shuffling the text.
    candidates = bloom_prefilter(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text", "lang"), labels, "doc_id"
    )
    calibration = quality_rules.calibrate_thresholds(
        quality_rules.compute_text_metrics(candidates).join(labels, "doc_id")
    )
    return packer.unpack(
        quality_rules.apply_quality_rules(
            quality_rules.compute_text_metrics(packer.rows), calibration
        ).filter("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest-id row of each cluster linked by a SimHash Hamming distance <= 3.

    Null texts and texts without words form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each passage of 50 or more words. Drop documents that lose every word.

    Null and empty texts are kept, and duplicate rows have the same passages removed.
    """
    packer = ColumnPacker(docs, "doc_id", "text", "n_chars")
    deduplicated = suffix_dedup.remove_duplicate_passages(packer.rows)
    remaining_docs = deduplicated.filter(
        (deduplicated.removed_words == 0) | deduplicated.text.rlike(WORD_PATTERN)
    )
    return packer.unpack(
        with_exprs(
            remaining_docs, n_chars="if(removed_words = 0, n_chars, length(text))"
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens to match the target source, language and topic proportions. Null is its own category.

    Texts without words are sampled like others of their source and language. Duplicate rows get the same decision.
    """
    packer = ColumnPacker(docs, "doc_id", "text", "source", "lang")
    profiles = mixing.with_tokens_and_topic(packer.rows)
    mixture = mixing.fit(profiles, recipe.MARGINS, recipe.KEEP_SHARE)
    return packer.unpack(mixing.sample(profiles, mixture).filter("sampled"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize ``text``, replacing it with ``token_ids``, ``n_tokens`` and ``round_trip`` (all null for null text)."""
    return pieces.encode(docs, recipe.load_vocabulary()).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to the shared directory."""
    docs = recipe.read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
