"""Small test corpora. All texts, addresses and low-quality content are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Two WORDS",
    "ÄÖ İ ſ x   😀 \x00\x1c z",
    "a\x0bb\x0cc\r\nd  e ",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def prose(seed, n_words):
    """Generate prose-like text that shares no long substring with text from another seed."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def junk(seed, n_words):
    return " ".join(f"{word}###" for word in split_words(prose(seed, n_words)))


def table(spark, rows, ddl):
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def create_texts_df(spark, texts):
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df, *names):
    """Add columns that collide with an operator's internal columns, plus a map column whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in names), "map('k', 1) AS `a.b c`"
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
