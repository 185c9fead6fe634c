"""Test that intermediate results use the shared checkpoint directory and concurrent actions propagate errors."""

import pytest

from logweir.session import (
    SKETCH_WAVES,
    coalesce_for_sketches,
    materialize,
    run_concurrently,
    shared_folder,
    task_count,
)


def session_with_folder(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", folder)
    return session


@pytest.fixture
def without_folder(spark, monkeypatch):
    """Return a session with no checkpoint directory configured, regardless of local defaults."""
    checkpoint_dirs = [None]
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    return session_with_folder(spark, "")


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    materialized_df = materialize(session_with_folder(spark, f"{tmp_path}/").range(5))
    assert materialized_df.count() == 5
    assert all(f"{tmp_path}/logweir/" in path for path in materialized_df.inputFiles())


def test_local_mode_reuses_one_temp_dir(without_folder):
    assert materialize(without_folder.range(5)).count() == 5
    assert shared_folder(without_folder) == shared_folder(without_folder)


def test_cluster_requires_checkpoint_dir(without_folder, monkeypatch):
    monkeypatch.setattr(without_folder.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(without_folder)


def test_run_concurrently_raises_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(7).count())]
        )
    assert counts == [7]


def test_sketch_partition_count_is_capped_by_cluster_parallelism(spark):
    coalesced_df = coalesce_for_sketches(
        spark.range(0, 10_000, 1, 20 * task_count(spark))
    )
    partition_ids = [
        partition_id
        for (partition_id,) in coalesced_df.selectExpr("spark_partition_id()").collect()
    ]
    assert len(partition_ids) == 10_000 and len(
        set(partition_ids)
    ) == SKETCH_WAVES * task_count(spark)
