"""Partitioned tables with atomic, idempotent commits, so jobs can be stopped and retried at any point.

Spark writes each change to new directories, ``<partition>=<value>/commit=<id>``. They become visible once a small
commit marker is published. The marker is named after its batch, so the same batch is never applied twice, and it may
list older commits that the new one replaces. A commit neither reads nor lists the data files of earlier commits.

A table supports one writer at a time, plus at most one concurrent job that replaces commits.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.sql import with_exprs
from logweir.schemas import Schema, to_ddl
from logweir.session import job_settings
from logweir.sources.files import Folder

# Maps partition values to commit IDs, oldest first.
Commits = Mapping[str, Sequence[str]]

_COMMIT_MARKER_DIR = "_commits"
_SMALL_FILE_BYTES = 32 * 1024 * 1024
# Number of hash buckets that a coarse partition is split into before rebalancing.
_BUCKETS_PER_PARTITION = 16


class Batch(NamedTuple):
    """Idempotency key for an input batch. Batch numbers increase monotonically per writer."""

    writer: str
    number: int

    @property
    def name(self) -> str:
        """The batch ID as a filename-safe string."""
        return f"{hashlib.sha256(self.writer.encode()).hexdigest()[:16]}-{self.number}"


@dataclass(frozen=True)
class TableLayout:
    """The schema, partitioning and file layout of a table.

    If a table has too few partitions to use all cores, ``spread`` lists expressions to hash-bucket each one by.
    """

    schema: Schema
    partition: str
    partition_value: str | None = None
    key: tuple[str, ...] = ()
    file_order: tuple[str, ...] = ()
    spread: tuple[str, ...] = ()
    file_format: str = "parquet"
    file_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> Schema:
        return {
            **self.schema,
            self.partition: self.schema.get(self.partition, "string"),
        }


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any query plan."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def gathered(df: DataFrame, folder: str, spread: Sequence[str] = ()) -> DataFrame:
    """Rebalance rows by the partition column ``folder`` into evenly sized tasks, splitting large partitions.

    Adaptive query execution (AQE) only splits partitions that are too large for one task. Bucketing by the
    ``spread`` expressions also parallelizes medium-sized ones. This is a no-op when AQE is disabled.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") != "true":
        return df
    if not spread:
        return df.hint("rebalance", folder)
    bucketed = with_exprs(
        df, _share=f"pmod(xxhash64({', '.join(spread)}), {_BUCKETS_PER_PARTITION})"
    )
    return bucketed.hint("rebalance", folder, "_share").drop("_share")


class Table:
    """A file-backed table. If its layout defines a key, writes are upserts on that key.

    Upserts are merge-on-read: they only add files, so their cost scales with the batch rather than the partition.
    Commits are ordered by the writer's clock, and readers skip rows that a later commit has overwritten.
    """

    def __init__(self, spark: SparkSession, root: str, layout: TableLayout) -> None:
        self.spark = spark
        self.layout = layout
        self._folder = Folder(spark, root)
        self._markers: dict[str, dict] = {}
        self._own_commits: set[str] = set()

    @property
    def root(self) -> str:
        """The table's root directory."""
        return self._folder.root

    def exists(self) -> bool:
        """Return whether anything has ever been committed."""
        return self._folder.exists(_COMMIT_MARKER_DIR)

    def holds(self, batch_id: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id is not None and self._folder.exists(
            f"{_COMMIT_MARKER_DIR}/{batch_id.name}"
        )

    def partitions(self) -> list[str]:
        """List the partition values in sorted order. Some partitions may be empty."""
        return [
            name.partition("=")[2]
            for name in self._folder.glob(f"{self.layout.partition}=*")
        ]

    def commits(
        self, partitions: Collection[str] | None = None
    ) -> dict[str, list[str]]:
        """Return the active commits per partition, oldest first, optionally limited to ``partitions``."""
        active_commits = defaultdict(list)
        for partition, commit_ids in self._found(partitions).items():
            replaced: set[str] = set()
            for commit in reversed(commit_ids):
                if commit not in replaced and (marker := self._marker(commit)):
                    replaced.update(marker["replaces"].get(partition, ()))
                    if partition not in marker["empties"]:
                        active_commits[partition].insert(0, commit)
        return dict(active_commits)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows. If ``partitions`` is given, all others are pruned without being listed."""
        return self.read_commits(self.commits(partitions)).drop("commit")

    def read_commits(self, commits: Commits) -> DataFrame:
        """Read the merged rows of the given commits, including the ``commit`` column.

        Overwritten rows are removed by an anti join against just the keys of later commits. Unlike a window function,
        this allows the caller's filters to be pushed down to the scan, so only matching rows are checked.
        """
        to_merge = {
            name: ids
            for name, ids in commits.items()
            if self.layout.key and len(ids) > 1
        }
        df = self._scan(
            {name: ids for name, ids in commits.items() if name not in to_merge}
        )
        if not to_merge:
            return df
        updates = self._scan({name: ids[1:] for name, ids in to_merge.items()})
        update_keys = updates.selectExpr(
            *(f"{name} AS later_{name}" for name in (*self.layout.key, "commit"))
        )
        join_expr = " AND ".join(
            [
                *(f"later_{name} = {name}" for name in self.layout.key),
                "later_commit > commit",
            ]
        )
        return df.unionByName(
            self._scan(to_merge).join(update_keys, F.expr(join_expr), "left_anti")
        )

    def write(
        self, df: DataFrame, batch_id: Batch | None = None, gather: bool = True
    ) -> str | None:
        """Append or upsert ``df`` and return the commit ID, or ``None`` if the batch was already committed.

        Rows must be unique on the table's key. With ``gather=False`` there is no shuffle and each task writes its own
        files, which suits data that spans few partitions.
        """
        if self.holds(batch_id):
            return None
        commit = (
            f"{time.time_ns():020}-{batch_id.name if batch_id else uuid.uuid4().hex}"
        )
        self._write_files(df, commit, gather)
        self._mark(commit, {})
        return commit

    def replace(
        self,
        old_commits: Commits,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically replace ``old_commits`` with ``df``. ``check`` validates the new files and raises to abort."""
        commit = _next_commit_id(old_commits)
        self._write_files(df, commit, gather=True)
        if check:
            check(self._scan({name: [commit] for name in self._found(commit=commit)}))
        self._mark(commit, old_commits)

    def drop(self, commits: Commits) -> None:
        """Logically delete commits. Only files written by this instance are also physically deleted."""
        if commits:
            self._mark(_next_commit_id(commits), commits)
        for name in self._names(
            {name: self._own_commits.intersection(ids) for name, ids in commits.items()}
        ):
            self._folder.discard(name)

    def compact(self, partitions: Collection[str] | None = None) -> list[str]:
        """Compact partitions with multiple commits or small files into a few sorted files; return those partitions."""

        def is_fragmented(partition: str, ids: list[str]) -> bool:
            if len(ids) > 1:
                return True
            num_files, size = self._folder.usage(self._name(partition, ids[0]))
            return (
                num_files > 1
                and size < num_files * _SMALL_FILE_BYTES
                and not self._marker(ids[0])["replaces"]
            )

        return self._rewrite(
            {
                name: ids
                for name, ids in self.commits(partitions).items()
                if is_fragmented(name, ids)
            }
        )

    def fold(self, min_commits: int = 4) -> list[str]:
        """Compact each partition's recent commits if at least ``min_commits`` qualify. Safe during concurrent writes.

        A commit that is larger than all later ones combined is skipped, so a row is rewritten only a logarithmic
        number of times, however often a streaming job calls this.
        """
        to_compact = {}
        for partition, ids in self.commits().items():
            if len(ids) >= min_commits:
                sizes = [
                    self._folder.usage(self._name(partition, commit))[1]
                    for commit in ids
                ]
                while sizes and sizes[0] > sum(sizes[1:]):
                    del sizes[0]
                if len(sizes) >= min_commits:
                    to_compact[partition] = ids[-len(sizes) :]
        return self._rewrite(to_compact)

    def unused_folders(self) -> list[str]:
        """List directories with obsolete or uncommitted files. They are safe to delete while no job is running."""
        unused = set(self._names(self._found())) - set(self._names(self.commits()))
        return [
            self._folder.path(name)
            for name in sorted(unused)
            if self._folder.usage(name)[0]
        ]

    def _name(self, partition: str, commit: str) -> str:
        return f"{self.layout.partition}={partition}/commit={commit}"

    def _names(self, commits: Mapping[str, Collection[str]]) -> list[str]:
        return [
            self._name(partition, commit)
            for partition, ids in commits.items()
            for commit in ids
        ]

    def _found(
        self, partitions: Collection[str] | None = None, commit: str = "*"
    ) -> dict[str, list[str]]:
        commits_by_partition = defaultdict(list)
        for pattern in ["*"] if partitions is None else sorted(partitions):
            for name in self._folder.glob(self._name(pattern, commit)):
                partition, commit_id = (
                    part.partition("=")[2] for part in name.split("/")
                )
                commits_by_partition[partition].append(commit_id)
        return commits_by_partition

    def _marker(self, commit: str) -> dict | None:
        """Return the commit's marker, or ``None`` if its write failed, even if a retry of the batch succeeded."""
        name = f"{_COMMIT_MARKER_DIR}/{commit.partition('-')[2]}"
        if name not in self._markers and self._folder.exists(name):
            self._markers[name] = self._folder.read_json(name)
        marker = self._markers.get(name)
        return marker if marker and marker["commit"] == commit else None

    def _mark(self, commit: str, old_commits: Commits) -> None:
        replaces = {
            name: [
                *ids,
                *(
                    ancestor
                    for old_id in ids
                    for ancestor in self._marker(old_id)["replaces"].get(name, ())
                ),
            ]
            for name, ids in old_commits.items()
        }
        # A partition that received no rows needs an empty commit directory so that readers find the marker.
        empty_partitions = [
            name
            for name in old_commits
            if not self._folder.exists(self._name(name, commit))
        ]
        for name in [
            _COMMIT_MARKER_DIR,
            *self._names(dict.fromkeys(empty_partitions, [commit])),
        ]:
            self._folder.make(name)
        marker = {"commit": commit, "replaces": replaces, "empties": empty_partitions}
        self._folder.publish_json(
            f"{_COMMIT_MARKER_DIR}/{commit.partition('-')[2]}", marker
        )

    def _scan(self, commits: Commits) -> DataFrame:
        paths = list(map(self._folder.path, self._names(commits)))
        columns = {**self.layout.columns, "commit": "string"}
        if not paths:
            return create_empty_df(self.spark, columns)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self.root)
        with job_settings(self.spark):
            return reader.load(paths, self.layout.file_format).selectExpr(*columns)

    def _write_files(self, df: DataFrame, commit: str, gather: bool) -> None:
        layout = self.layout
        partition_cols = [self.layout.partition, "commit"]
        derived_cols = (
            [f"{layout.partition_value} AS {layout.partition}"]
            if layout.partition_value
            else []
        )
        projected = df.selectExpr(*layout.schema, *derived_cols)
        if gather:
            projected = gathered(projected, layout.partition, layout.spread)
        ordered = with_exprs(projected, commit=f"'{commit}'").sortWithinPartitions(
            *partition_cols, *layout.file_order
        )
        ordered.write.save(
            self.root,
            layout.file_format,
            mode="append",
            partitionBy=partition_cols,
            **layout.file_options,
        )
        self._own_commits.add(commit)

    def _rewrite(self, commits: Commits) -> list[str]:
        df = self.read_commits(commits)
        partition = self.layout.partition

        def validate_row_counts(compacted: DataFrame) -> None:
            deltas = df.selectExpr(partition, "1 AS sign").union(
                compacted.selectExpr(partition, "-1")
            )
            if (
                mismatch := deltas.groupBy(partition)
                .sum("sign")
                .filter("`sum(sign)` != 0")
                .head()
            ):
                raise RuntimeError(
                    f"Not published: compaction changed the row count of {partition}={mismatch[0]}."
                )

        if commits:
            self.replace(commits, df, validate_row_counts)
        return list(commits)


def _next_commit_id(old_commits: Commits) -> str:
    """Generate an ID that sorts immediately after ``old_commits``, so concurrent writes still take precedence."""
    timestamps = [
        int(commit.partition("-")[0]) for ids in old_commits.values() for commit in ids
    ]
    return f"{max(timestamps, default=time.time_ns()) + 1:020}-{uuid.uuid4().hex}"
