"""Spark session helpers and the shared directory for intermediate job results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Performance settings that never affect results. Applied temporarily to any session that has not set them.
JOB_SETTINGS = {
    # A batch is cached only while its outputs are written, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Streams run in a cloned session. With isolation, the clone recompiles all code and starts new Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # No job emits output without new input, and state eviction can wait for the next micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Listing a few hundred directories on the driver is faster than scheduling a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
}

SETTINGS = {
    **JOB_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SKETCH_WAVES = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("logweir").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session sized for a single machine."""
    return build_session(
        f"local[{cores}]",
        {
            "spark.driver.memory": memory,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
        },
    )


@contextmanager
def job_settings(spark: SparkSession) -> Iterator[None]:
    """Apply any ``JOB_SETTINGS`` not already set on the session, and unset them on exit."""
    missing_keys = [key for key in JOB_SETTINGS if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, JOB_SETTINGS[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logweir-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/logweir/{prefix}-{uuid.uuid4().hex}"


def task_count(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, even if some executors have not registered yet."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def coalesce_for_sketches(rows: DataFrame) -> DataFrame:
    """Coalesce ``rows`` to at most ``SKETCH_WAVES`` waves of tasks, without a shuffle.

    A single task merges all partial sketches, so the partition count must scale with the cluster rather than
    the data. With only one wave, however, a single task retry would double the scan time.
    """
    return rows.coalesce(SKETCH_WAVES * task_count(rows.sparkSession))


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to the shared directory and reading them back.

    The copy survives executor loss and gives the optimizer accurate size statistics for downstream joins.
    """
    path = scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed.

    Set ``eager`` if the first actions run concurrently; otherwise each may compute the rows separately.
    """
    with job_settings(rows.sparkSession):
        rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently, wait for all to finish, and raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
