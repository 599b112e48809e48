"""Metadata operations on Spark's configured file system (HDFS, object store or local)."""

import uuid
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from lorelake.errors import ConcurrentWriteError


@dataclass(frozen=True)
class FileInfo:
    """File metadata: path, size and modification time."""

    path: str
    size_bytes: int
    modified_at: datetime


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI that is also valid outside Spark."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def absolute(self, path: str) -> str:
        """Return the absolute path with its scheme, in the format Spark uses."""
        return self._fs.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``."""
        return sorted(status.getPath().toString() for status in self._matches(pattern))

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches ``pattern``, without iterating over the matches."""
        return bool(self._fs.globStatus(self._path(pattern)))

    def is_plain_folder(self, path: str) -> bool:
        """Return whether the path is a directory without Hive-style partitions."""
        return self._fs.getFileStatus(
            self._path(path)
        ).isDirectory() and not self.has_match(f"{path}/*=*")

    def describe(self, pattern: str) -> list[FileInfo]:
        """Return the size and modification time of each file that matches ``pattern``."""
        return [
            FileInfo(
                status.getPath().toString(),
                status.getLen(),
                datetime.fromtimestamp(
                    status.getModificationTime() / 1000, timezone.utc
                ),
            )
            for status in self._matches(pattern)
        ]

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file, such as a commit record."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Atomically create a small file."""
        self.publish(self._draft(path, content), path)

    def replace_text(self, path: str, text: str) -> None:
        """Create or overwrite a small file. Readers never see partial content."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        rename_options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(
            self._path(self._draft(path, text.encode())),
            self._path(path),
            rename_options,
        )

    def publish(self, staging_path: str, target_path: str) -> None:
        """Rename a staged file or directory to ``target_path``, which must not already exist."""
        destination = self._path(target_path)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._path(staging_path), destination
        ):
            raise ConcurrentWriteError(f"{target_path} was written by another job")

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def _draft(self, path: str, content: bytes) -> str:
        staging_path = f"{path}.{uuid.uuid4().hex}.draft"
        with closing(self._fs.create(self._path(staging_path), False)) as stream:
            stream.write(content)
        return staging_path

    def _matches(self, pattern: str) -> list:
        return list(self._fs.globStatus(self._path(pattern)) or ())


class TemporaryFolder:
    """A uniquely named temporary directory, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/lorelake-{uuid.uuid4().hex}"
        fs = FileSystem(spark, parent)
        self._fs, self._folder = fs._fs, fs._path(self.path)
        self._fs.mkdirs(self._folder)
        self._fs.deleteOnExit(self._folder)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        self._fs.delete(self._folder, True)
        self._fs.cancelDeleteOnExit(self._folder)
