"""Poll a deployment's topic and main job for health reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.times import utc_day
from logweir.schemas import HEALTH_POLL, to_ddl
from logweir.sources.table import TableLayout
from logweir.sources.topic import Topic
from logweir.streaming.processor import PolledProcessor

POLLS_LAYOUT = TableLayout(HEALTH_POLL, "day", utc_day("sample_ms"))


def poll_deployment(
    topic: Topic, job: PolledProcessor, deployment: str, poll_id: int, now_ms: int
) -> DataFrame:
    """Return one health poll row with each topic partition's end offset and the consuming job's committed offset."""
    committed = job.committed_offsets()
    offsets = [
        (partition, end_offset, committed.get(partition))
        for partition, end_offset in sorted(topic.next_offsets().items())
    ]
    stages = [("source", sum(committed.values()))]
    return topic.spark.createDataFrame(
        [(poll_id, deployment, now_ms, offsets, stages)], to_ddl(HEALTH_POLL)
    )
