"""Export search documents as requests in the Elasticsearch bulk format."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.numbers import is_finite
from logweir.functions.times import utc_day
from logweir.schemas import SEARCH_DOC
from logweir.sources.table import gathered


def daily_index(epoch_ms_expr: str) -> str:
    """Return a SQL expression for the ``logs-YYYY.MM.DD`` index name of a timestamp's UTC day."""
    return f"concat('logs-', replace({utc_day(epoch_ms_expr)}, '-', '.'))"


def write_bulk_requests(docs_df: DataFrame, folder: str) -> None:
    """Write an action line and a source line per document, in one ``log_index=<index>`` directory per day.

    The action uses ``doc_id`` as the ``_id``, so reloading a file is idempotent. Each file is small
    enough to send as a single request.
    """
    fields = {name: name for name in SEARCH_DOC if name not in ("doc_id", "timestamp")}
    fields |= {
        "@timestamp": "timestamp",
        "latency_ms": f"CASE WHEN {is_finite('latency_ms')} THEN latency_ms END",
    }
    doc_args = ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
    action = "named_struct('index', named_struct('_index', log_index, '_id', doc_id))"
    indexed_df = gathered(
        docs_df.selectExpr("*", f"{daily_index('event_time_ms')} AS log_index"),
        "log_index",
        ["doc_id"],
    )
    bulk_df = indexed_df.selectExpr(
        "log_index",
        rf"concat(to_json({action}), '\n', to_json(named_struct({doc_args})))",
    )
    bulk_df.write.option("maxRecordsPerFile", 20_000).partitionBy("log_index").text(
        folder
    )
