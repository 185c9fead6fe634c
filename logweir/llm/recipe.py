"""Operator configuration and table readers shared by the named queries and the corpus pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.sql import exprs, with_exprs
from logweir.llm.mixing import Margin
from logweir.llm.pieces import Vocabulary, read_sentencepiece_model

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Weight all sources equally, and slightly upweight underrepresented languages and topics.
MARGINS = (
    Margin("source", exponent=0.0),
    Margin("lang", exponent=0.7),
    Margin("topic", exponent=0.9),
)
KEEP_SHARE = 0.5

TOKENIZER_FILE = "piece_bpe_32k.model"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``labels`` table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_labels(
    spark: SparkSession, data_dir: str, good: str = "quality = 1"
) -> DataFrame:
    """Return one ``(doc_id, good)`` row per labelled document. It is good if no label fails the ``good`` predicate."""
    labels = with_exprs(read_corpus(spark, data_dir, "labels"), doc_id="bigint(doc_id)")
    return labels.groupBy("doc_id").agg(*exprs(f"bool_and({good}) AS good"))


def read_linked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages and add ``doc_id``, parsed from the trailing number in the URL path (null if there is none)."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    doc_id_expr = "regexp_extract(url, '^[^?#]*/([0-9]+)([.]html|/)?([?#]|$)', 1)"
    return with_exprs(pages, doc_id=f"try_cast({doc_id_expr} AS bigint)")


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the tokenizer vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return read_sentencepiece_model(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
