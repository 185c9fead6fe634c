"""Ingest raw log files directly into the stores, without a broker, and record the outcome of every line."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.numbers import floor_to
from logweir.functions.sql import exprs, with_exprs
from logweir.functions.text import mask_digits
from logweir.functions.times import HOUR, utc_day, utc_hour
from logweir.operators.dead_letters import build_invalid_dead_letters
from logweir.operators.enrichment import DEBUG_KEEP_RATE, enrich, passes_debug_sampling
from logweir.operators.metrics import WINDOW, WINDOWS, to_metrics, window_totals
from logweir.operators.records import (
    COLLECTOR,
    is_collectable,
    lines_to_events,
    parse_lines,
)
from logweir.operators.validation import (
    NOT_AN_OBJECT,
    STATUS_OUT_OF_RANGE,
    validate_events,
)
from logweir.session import cached, job_settings, run_concurrently
from logweir.sources.log_files import stream_log_lines
from logweir.sources.stores import Stores
from logweir.sources.table import Batch, TableLayout, Table
from logweir.streaming.job import StreamJob

OUTCOMES = ("skipped", "invalid", "sampled_out", "archived")
LINE_COUNTS_LAYOUT = TableLayout(
    {"read_ms": "bigint", "host": "string", "outcome": "string", "lines": "bigint"},
    "day",
    utc_day("read_ms"),
)


def classify_lines(
    lines: DataFrame,
    debug_keep_rate: float = DEBUG_KEEP_RATE,
    collector: str = COLLECTOR,
) -> DataFrame:
    """Convert each line to a masked, validated event with an ``outcome`` column.

    A line that is not a JSON object becomes an invalid event whose message is the raw line with all digits masked.
    """
    records = parse_lines(
        with_exprs(lines, line=f"CASE WHEN {is_collectable('line')} THEN line END")
    )
    error_expr = f"CASE WHEN NOT parsed THEN '{NOT_AN_OBJECT}' WHEN status_code IS NULL THEN '{STATUS_OUT_OF_RANGE}' END"
    events = with_exprs(
        lines_to_events(
            with_exprs(records, parsed="record IS NOT NULL"), "read_ms", collector
        ),
        decode_error=error_expr,
        raw_len="octet_length(line)",
        message=f"if(parsed, message, {mask_digits('line')})",
    )
    outcome_expr = f"""CASE WHEN line IS NULL THEN 'skipped' WHEN reason IS NOT NULL THEN 'invalid'
        WHEN {passes_debug_sampling(debug_keep_rate)} THEN 'archived' ELSE 'sampled_out' END"""
    return with_exprs(validate_events(events), outcome=outcome_expr).drop(
        "line", "parsed"
    )


class FileIngest(StreamJob):
    """Ingest log files incrementally, using the checkpoint to skip files that were already processed.

    Files arrive in no particular order, so no event is treated as late. Windows affected by a run are
    recomputed from the archive, so they include lines from earlier runs.
    """

    def __init__(
        self,
        stores: Stores,
        line_counts_path: str,
        checkpoint: str,
        debug_keep_rate: float = DEBUG_KEEP_RATE,
    ) -> None:
        if stores.metrics and not stores.archive:
            raise ValueError(
                "Metrics of loaded files are worked out from the archive, so it must be switched on."
            )
        super().__init__(stores.dead_letters.spark, checkpoint)
        self.stores = stores
        self.debug_keep_rate = debug_keep_rate
        self.line_counts = Table(self.spark, line_counts_path, LINE_COUNTS_LAYOUT)

    def run(self, log_dir: str, max_files_per_batch: int | None = None) -> None:
        """Ingest the files currently in ``log_dir`` and block until all writes finish."""
        with job_settings(self.spark):
            self.start(
                stream_log_lines(self.spark, log_dir, max_files_per_batch)
            ).awaitTermination()

    def prepare(self, source: DataFrame) -> DataFrame:
        return classify_lines(source, self.debug_keep_rate)

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        stores = self.stores
        with cached(batch_df, eager=True) as lines:
            logs = enrich(lines.filter("outcome = 'archived'"), clock="read_ms")
            counts = lines.groupBy("read_ms", "host", "outcome").agg(
                *exprs("count(*) AS lines")
            )
            write_tasks = [
                lambda: self.line_counts.write(counts, batch),
                lambda: stores.dead_letters.write(
                    build_invalid_dead_letters(lines.filter("outcome = 'invalid'")),
                    batch,
                ),
            ]
            if stores.search:
                write_tasks.append(
                    lambda: stores.search.upsert_logs(
                        logs, ["file_path", "timestamp", "message"], batch
                    )
                )
            if stores.archive:
                write_tasks.append(lambda: self._archive_and_measure(logs, batch))
            run_concurrently(self.spark, write_tasks)

    def _archive_and_measure(self, logs: DataFrame, batch: Batch) -> None:
        archive = self.stores.archive
        metrics = self.stores.metrics
        is_first_load = not archive.exists()
        archive.append_logs(logs, batch)
        if metrics:
            metrics.write(
                to_metrics(
                    window_totals(logs)
                    if is_first_load
                    else recompute_window_totals(logs, archive)
                ),
                batch,
            )


def recompute_window_totals(logs: DataFrame, archive: Archive) -> DataFrame:
    """Recompute totals for the windows containing ``logs``, reading only the surrounding hourly archive partitions."""
    max_window_ms = max(window.size_ms for window in WINDOWS)
    hour_bounds = ", ".join(
        floor_to(f"(event_time_ms + {offset})", HOUR)
        for offset in (-max_window_ms, max_window_ms)
    )
    hours = (
        logs.selectExpr(f"explode(array({hour_bounds})) AS hour_ms")
        .distinct()
        .selectExpr(utc_hour("hour_ms"))
    )
    # The collect is bounded: the logs are already archived, and each partition written yields at most three hours.
    totals = window_totals(archive.read({hour for (hour,) in hours.collect()}))
    return totals.join(window_totals(logs), list(WINDOW), "left_semi")


def reconcile_line_counts(line_counts: DataFrame, archive: DataFrame) -> DataFrame:
    """Return line counts by outcome for each host. Archived lines are counted from the archive itself."""
    dropped = line_counts.filter("outcome != 'archived'").selectExpr(
        "host", "outcome", "lines", "false AS is_error"
    )
    archived = archive.selectExpr(
        "host", "'archived' AS outcome", "1L AS lines", "level = 'ERROR' AS is_error"
    )
    outcome_sums = [
        f"sum(if(outcome = '{outcome}', lines, 0)) AS {outcome}" for outcome in OUTCOMES
    ]
    agg_exprs = exprs(
        "sum(lines) AS lines", *outcome_sums, "count_if(is_error) AS errors"
    )
    return dropped.unionByName(archived).groupBy("host").agg(*agg_exprs)
