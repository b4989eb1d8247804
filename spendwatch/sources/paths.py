"""Paths on whatever file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class SharedPath:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers don't offer."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{child}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def uri(self) -> str:
        """Return the path as an encoded URI, matching Spark's ``_metadata.file_path``."""
        return self._new_path(self._text).toUri().toString().rstrip("/")

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def files(self) -> Iterator[tuple[str, int]]:
        """Yield the path and size of every file at or under this path, including hidden files."""
        pending_paths = [self._path]
        while pending_paths:
            for status in self._fs.listStatus(pending_paths.pop()):
                if status.isDirectory():
                    pending_paths.append(status.getPath())
                else:
                    yield status.getPath().toString(), status.getLen()

    def read_start(self, num_bytes: int) -> bytes:
        """Read the first ``num_bytes`` of a file, decompressing it based on its extension."""
        codec_factory = (
            self._spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
        )
        codec = codec_factory(self._fs.getConf()).getCodec(self._path)
        stream = self._fs.open(self._path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def children(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if there is no such folder."""
        if not self.is_folder():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, text: str) -> None:
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, target: SharedPath) -> bool:
        """Rename unless the target exists. Readers never see a partial file."""
        return not target.exists() and self._fs.rename(self._path, target._path)


class OwnedFolder(SharedPath):
    """A uniquely named folder created by this run. Only these folders can be deleted."""

    def __init__(self, parent: SharedPath, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent._spark, f"{parent}/{self.name}")
        self.make_folder()

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
