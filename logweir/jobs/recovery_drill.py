"""Fault injection for the worst-case crash: after a batch is written but before its checkpoint is committed."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from logweir.sources.table import Batch
from logweir.streaming.job import StreamJob


class InjectedFailure(Exception):
    """Raised deliberately to stop a job during a recovery drill."""


def fail_before_checkpoint_commit(job: StreamJob, source: DataFrame) -> None:
    """Fail ``job`` right after it writes its next batch, so that the batch is reprocessed on restart."""
    failed_batches: list[Batch] = []

    def inject_failure(batch: Batch) -> None:
        failed_batches.append(batch)
        raise InjectedFailure(
            f"Recovery drill: stopping before batch {batch.number} is acknowledged."
        )

    try:
        job.start(source, after_batch=inject_failure).awaitTermination()
    except StreamingQueryException:
        if not failed_batches:
            raise
