"""Marker files and renames on any file system that Spark can write to."""

import json
import uuid
from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._hadoop("fs.Path")(path)
        self._system = self._path.getFileSystem(self._settings)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def matches_anything(self) -> bool:
        """Return whether the path has any matches when treated as a glob pattern."""
        return bool(self._system.globStatus(self._path))

    def file_sizes(self) -> Iterator[int]:
        """Yield the size in bytes of each file at or under this path. Directories are listed lazily."""
        pending_paths = [self._path] if self.exists() else []
        while pending_paths:
            for status in self._system.listStatus(pending_paths.pop()):
                if status.isDirectory():
                    pending_paths.append(status.getPath())
                else:
                    yield status.getLen()

    def names(self) -> list[str]:
        """Return the sorted names of the entries in this directory."""
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def read_json(self) -> Any:
        """Parse a small JSON file, or return None if it does not exist."""
        if not self.exists():
            return None
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Write a small JSON file via a temp file and rename, so readers never see a partial write."""
        temp_file = self._draft()
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def join_files(self, parts: Sequence["Location"]) -> None:
        """Concatenate `parts` into this file, streaming their bytes through a small buffer."""
        temp_file = self._draft()
        output_stream = self._system.create(temp_file._path, False)
        try:
            for part in parts:
                input_stream = part._system.open(part._path)
                try:
                    input_stream.transferTo(output_stream)
                finally:
                    input_stream.close()
        finally:
            output_stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename within the same file system, overwriting any existing file at `target`."""
        self._system.mkdirs(target._path.getParent())
        if not target.exists() and self._system.rename(self._path, target._path):
            return
        rename_enum = self._hadoop("fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("fs.FileContext").getFileContext(
            self._system.getUri(), self._settings
        )
        file_context.rename(self._path, target._path, options)

    def _draft(self) -> "Location":
        return Location(
            self.spark, f"{self._path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
        )

    def _hadoop(self, name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.{name}")


class NewFolder(Location):
    """A uniquely named directory, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        """Recursively delete the directory, which contains only files written by this run."""
        self._system.delete(self._path, True)

    def __enter__(self):
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
