"""Replay a recorded table as a stream, to reprocess it or to test a job against real traffic."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.sql import with_exprs
from logweir.session import coalesce_for_sketches
from logweir.sources.files import Folder

# Small row groups let all cores read a batch in parallel even when it has only a few files.
_SPLITTABLE_WRITE_OPTIONS = {"parquet.block.size": str(4 * 1024 * 1024)}

# Large tables are replayed in more chunks, so each batch stays small enough to cache.
ROWS_PER_CHUNK = 2_000_000_000
_MAX_CHUNKS = 240


def compute_chunk_boundaries(
    df: DataFrame,
    order_expr: str,
    stretches: int = 3,
    stretch_rows: int = ROWS_PER_CHUNK,
) -> list[int]:
    """Return the values of an integer expression that split ``df`` into roughly equal chunks.

    Targets ``stretches`` chunks, or more if they would exceed ``stretch_rows`` rows each, up to ``_MAX_CHUNKS``.
    """
    fractions = ", ".join(f"{step / _MAX_CHUNKS}d" for step in range(_MAX_CHUNKS))
    agg_exprs = [
        "count(*)",
        f"percentile_approx({order_expr}, array({fractions}), 1000)",
    ]
    row_count, quantiles = coalesce_for_sketches(df).selectExpr(*agg_exprs).first()
    stretches = (
        min(max(stretches, math.ceil(row_count / stretch_rows)), _MAX_CHUNKS)
        if row_count
        else 0
    )
    return sorted(
        {quantiles[index * _MAX_CHUNKS // stretches] for index in range(1, stretches)}
    )


def _chunk_index(order_expr: str, boundaries: Sequence[int]) -> str:
    return " + ".join(
        ["0", *(f"int({order_expr} >= {boundary})" for boundary in boundaries)]
    )


def split_evenly(df: DataFrame, order_expr: str, parts: int = 3) -> list[DataFrame]:
    """Split ``df`` into about ``parts`` chunks covering consecutive ranges of a non-null integer expression."""
    boundaries = compute_chunk_boundaries(df, order_expr, parts)
    return [
        df.filter(f"{_chunk_index(order_expr, boundaries)} = {index}")
        for index in range(len(boundaries) + 1)
    ]


def stream_in_chunks(
    df: DataFrame, arrival_expr: str, boundaries: Sequence[int], folder: str
) -> Iterator[DataFrame]:
    """Split ``df`` at ``boundaries`` and yield a file stream after moving each chunk into its source directory.

    The table is read once. Wait until the job has caught up and is idle before advancing the iterator, so
    it never sees a partial chunk.
    """
    spark = df.sparkSession
    replay_dir = Folder(df.sparkSession, folder)
    chunked_df = with_exprs(df, stretch=_chunk_index(arrival_expr, boundaries))
    chunked_df.write.options(**_SPLITTABLE_WRITE_OPTIONS).partitionBy(
        "stretch"
    ).parquet(replay_dir.path("waiting"))
    replay_dir.make("arrived")
    for index in range(len(boundaries) + 1):
        if replay_dir.exists(f"waiting/stretch={index}"):
            replay_dir.move(f"waiting/stretch={index}", f"arrived/{index}")
        yield spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", "true"
        ).parquet(replay_dir.path("arrived"))


def replay(
    df: DataFrame,
    arrival_expr: str,
    folder: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Replay a table through a streaming job in arrival order, restarting from its checkpoint for each chunk."""
    for stream_df in stream_in_chunks(
        df, arrival_expr, compute_chunk_boundaries(df, arrival_expr), folder
    ):
        start_query(stream_df).awaitTermination()
