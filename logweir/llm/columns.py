"""Helpers for building document keys and avoiding name collisions between input and intermediate columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.sql import with_exprs

DOCUMENT_KEY = ["doc", "version"]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the non-null ``DOCUMENT_KEY`` columns, which sort documents by id with null ids last.

    Rows with the same id and text get the same key. Different texts with the same id are distinguished by a text
    hash, which is 64 bits wide because a large part of a corpus may share one id or have a null id.
    """
    return with_exprs(
        docs, doc=f"nvl(bigint(doc_id), {2**63 - 1})", version="xxhash64(text)"
    )


class ColumnPacker:
    """Packs pass-through columns into a struct so they cannot collide with an operator's intermediate columns.

    ``rows`` contains the ``used_columns`` plus a ``carried`` struct that holds all other columns.
    """

    def __init__(self, df: DataFrame, *used_columns: str) -> None:
        self._names = df.columns
        self._used = {name.lower() for name in used_columns}
        passthrough_columns = [
            F.col(_quote_identifier(name)).alias(f"c{i}")
            for i, name in enumerate(self._names)
            if name.lower() not in self._used
        ]
        self.rows = df.select(
            *map(_quote_identifier, used_columns),
            F.struct(*passthrough_columns or [F.lit(0)]).alias("carried"),
        )

    def unpack(self, result_df: DataFrame, *added_columns: str) -> DataFrame:
        """Restore the input columns in order, then append ``added_columns``, replacing any with the same name."""
        columns = [
            F.col(
                _quote_identifier(name)
                if name.lower() in self._used
                else f"carried.c{i}"
            ).alias(name)
            for i, name in enumerate(self._names)
            if name.lower() not in added_columns
        ]
        return result_df.select(*columns, *added_columns)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
