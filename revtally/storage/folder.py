"""Folder operations and small metadata files on any file system Spark can write to."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class Folder:
    """A folder on HDFS, an object store or local disk, accessed through Spark's Hadoop client."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{str(self.path).rstrip('/')}/{name}")

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._locate()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a file rather than a folder."""
        fs, path = self._locate()
        return fs.isFile(path)

    def modification_times(self) -> dict[str, datetime]:
        """Return the UTC modification time of each file directly in this folder, keyed by name."""
        fs, path = self._locate()
        return {
            status.getPath().getName(): EPOCH
            + timedelta(milliseconds=status.getModificationTime())
            for status in fs.listStatus(path)
            if status.isFile()
        }

    def new_temporary_child(self, prefix: str) -> "Folder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid4().hex}"
        fs, path = child._locate()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return child

    @contextmanager
    def brief_child(self) -> Iterator["Folder"]:
        """Create a uniquely named subfolder that is deleted when the `with` block exits."""
        child = self / f"brief-{uuid4().hex}"
        fs, path = child._locate()
        fs.mkdirs(path)
        try:
            yield child
        finally:
            fs.delete(path, True)

    def move_to(self, target: "Folder") -> None:
        """Move this folder to `target`, which must not already exist."""
        fs, path = self._locate()
        _, target_path = target._locate()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"{self.path} could not be moved to {target.path}")

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        """Read this folder as Parquet, returning an empty DataFrame if it does not exist."""
        paths = [self.path] if self.exists() else []
        return self.spark.read.schema(schema).parquet(*paths)

    def read_text(self, name: str) -> str:
        """Read a small text file from this folder."""
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        fs, target_path = (self / name)._locate()
        _, temp_path = (self / f"_draft-{uuid4().hex}")._locate()
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another run")


class VersionedMetadata:
    """A small JSON document stored as sequentially numbered version files in a folder.

    Files are immutable, so a crash at any point leaves the latest version readable. Saving uses
    optimistic concurrency control: it fails if another run has saved since this instance was read.
    """

    def __init__(self, folder: Folder, initial):
        self._folder = folder
        self.version = self._newest_version()
        self.content = initial
        if self.version:
            self.content = json.loads(folder.read_text(self._name(self.version)))

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by galloping search; versions have no gaps, so skip listing."""
        latest, step = 0, 1
        while step:
            if (self._folder / self._name(latest + step)).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def save(self, content) -> None:
        """Save `content` as the next version, serializing dates and decimals as strings."""
        text = json.dumps(content, default=str)
        self._folder.create_text(self._name(self.version + 1), text)
        self.version, self.content = self.version + 1, json.loads(text)
