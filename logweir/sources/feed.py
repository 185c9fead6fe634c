"""An append-only directory that one job writes and others consume with Structured Streaming."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logweir.schemas import Schema, to_ddl
from logweir.sources.files import Folder
from logweir.sources.log_files import file_stream_reader
from logweir.sources.table import Batch, create_empty_df

_METADATA_FILE = "_note.json"


class Feed:
    """Parquet data in ``append=<n>`` directories, each committed by rename so streams never see a partial write.

    A feed supports a single writer. A metadata file in each directory records the last committed batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._partition_by = list(partition_by)
        self._folder = Folder(spark, root)
        self._appends = max(
            (int(name.partition("=")[2]) for name in self._folder.glob("append=*")),
            default=0,
        )
        self.note = (
            self._folder.read_json(f"append={self._appends}/{_METADATA_FILE}")
            if self._appends
            else {}
        )
        data_schema = {
            name: data_type
            for name, data_type in schema.items()
            if name not in partition_by
        }
        self._stored = to_ddl({**data_schema, "append": "bigint", **schema})

    @property
    def root(self) -> str:
        """The feed's root directory."""
        return self._folder.root

    def holds(self, batch_id: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id is not None and batch_id.number <= self.note.get(
            "batches", {}
        ).get(batch_id.writer, -1)

    def append(
        self, df: DataFrame, batch_id: Batch | None = None, **extra_metadata: object
    ) -> None:
        """Append ``df`` and save ``extra_metadata`` in ``note``, unless ``batch_id`` is already committed."""
        if self.holds(batch_id):
            return
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        df.selectExpr(*self.schema).write.parquet(
            self._folder.path(staging_dir), partitionBy=self._partition_by
        )
        metadata = {
            "batches": self.note.get("batches", {})
            | dict([batch_id] if batch_id else []),
            **extra_metadata,
        }
        self._folder.publish_json(f"{staging_dir}/{_METADATA_FILE}", metadata)
        self._folder.move(staging_dir, f"append={self._appends + 1}")
        self._appends, self.note = self._appends + 1, metadata

    def read(self, last_only: bool = False) -> DataFrame:
        """Read all rows, or only the latest append if ``last_only`` is set."""
        if not self._appends:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self._stored).option("basePath", self.root)
        return reader.parquet(
            self._folder.path(f"append={self._appends}" if last_only else "")
        ).select(*self.schema)

    def stream(self) -> DataFrame:
        """Stream the feed from the earliest append, picking up new appends as they are committed."""
        self._folder.make("")
        return (
            file_stream_reader(self.spark)
            .schema(self._stored)
            .parquet(self.root)
            .select(*self.schema)
        )
