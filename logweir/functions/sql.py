"""Helpers for using SQL expression strings with the DataFrame API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for ``groupBy`` and ``agg``."""
    return [F.expr(expression) for expression in expressions]


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def with_exprs(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in columns.items()}
    )


def with_column_computed_once(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column that is computed once per row, regardless of how many downstream filters use it.

    Predicate pushdown makes Catalyst inline a plain projection into each filter, which would parse the
    same text several times. A filter on a generator's output is not pushed below the generator.
    """
    return rows.withColumn(name, F.expr(f"explode(array({expression}))"))
