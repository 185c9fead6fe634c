"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Path arguments are relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        sc = spark.sparkContext
        self.root = root.rstrip("/")
        self._apache = sc._jvm.org.apache
        self._new_path = self._apache.hadoop.fs.Path
        self._system = self._new_path(self.root).getFileSystem(
            sc._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, regardless of how ``root`` was specified."""
        return self._system.makeQualified(self._new_path(self.root)).toString()

    def path(self, rel_path: str) -> str:
        """Return the full path for a relative path."""
        return f"{self.root}/{rel_path}"

    def exists(self, rel_path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._new_path(self.path(rel_path)))

    def usage(self, rel_path: str) -> tuple[int, int]:
        """Return a directory's file count and total size in bytes."""
        summary = self._system.getContentSummary(self._new_path(self.path(rel_path)))
        return summary.getFileCount(), summary.getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        escaped_root = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.root)
        statuses = self._system.globStatus(self._new_path(f"{escaped_root}/{pattern}"))
        if not statuses:
            return []
        # Fetch all paths from the JVM as a single "{a,b}" string; a loop would make three Py4J calls per path.
        paths = self._apache.commons.lang3.ArrayUtils.toString(
            self._apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        return sorted(f",{paths[1:-1]}".split(f",{self.uri}/")[1:])

    def read_json(self, rel_path: str) -> dict:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._new_path(self.path(rel_path)))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, rel_path: str, content: dict) -> None:
        """Create a new JSON file atomically by writing a temporary file and renaming it."""
        temp_file = f".draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._new_path(self.path(temp_file)), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_file, rel_path)

    def move(self, src: str, dst: str) -> None:
        """Rename a file or directory, failing if the destination exists."""
        target = self._new_path(self.path(dst))
        if self._system.exists(target) or not self._system.rename(
            self._new_path(self.path(src)), target
        ):
            raise FileExistsError(f"Another writer created {self.path(dst)} first.")

    def make(self, rel_path: str) -> None:
        """Create a directory if it does not exist."""
        self._system.mkdirs(self._new_path(self.path(rel_path)))

    def discard(self, rel_path: str) -> None:
        """Recursively delete a file or directory. Use only on paths the caller wrote during this run."""
        self._system.delete(self._new_path(self.path(rel_path)), True)
