"""Directory operations that PySpark does not expose, for any Hadoop-compatible file system."""

import posixpath
import re
import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession


def write_new_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Write Parquet, failing if ``path`` exists. Skips the ``_SUCCESS`` marker, which is unused."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(path, mode="errorifexists", partitionBy=partition_by)


def literally(path: str) -> str:
    """Escape glob metacharacters so that the path matches only itself."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around a location's Hadoop file system, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        fs_package = spark._jvm.org.apache.hadoop.fs
        self._path = fs_package.Path
        self._glob = fs_package.GlobFilter
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, so that every reader resolves it the same way."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def children(self, folder: str, pattern: str = "[!.]*") -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if ``folder`` is missing."""
        return sorted(
            status.getPath().getName() for status in self._list(folder, pattern)
        )

    def count_children(self, folder: str, pattern: str) -> int:
        return len(self._list(folder, pattern))

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``folder`` matching a glob, which may span several levels."""
        statuses = (
            self._hadoop.globStatus(self._path(f"{literally(folder)}/{pattern}")) or ()
        )
        return sorted(status.getPath().toString() for status in statuses)

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def remove_own(self, path: str) -> None:
        """Recursively delete a directory created by this run. The library never deletes any others."""
        self._hadoop.delete(self._path(path), True)

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a directory, raising ``FileExistsError`` if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def _list(self, folder: str, pattern: str) -> Sequence:
        if not self.exists(folder):
            return ()
        return self._hadoop.listStatus(self._path(folder), self._glob(pattern))


class TemporaryFolder(FileSystem):
    """A randomly named temporary directory, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.name = f"t{uuid.uuid4().hex}"
        self.path = self.absolute(f"{parent}/{self.name}")
        self.make_folder(self.path)

    def remove(self) -> None:
        self.remove_own(self.path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()
