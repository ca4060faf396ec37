"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
from contextlib import closing
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# Safe as a delimiter: a file name cannot contain a slash or be a single dot, so no listed path contains this.
_PATH_SEPARATOR = "/./"


def escape_glob(path: str) -> str:
    """Escape glob syntax such as ``*`` and ``[a]`` so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on HDFS, an object store or a local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._to_path = self._java_class("org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(self._settings)
        self._created = False

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def resolve(self) -> str:
        """Return the fully qualified path, which is stable across sessions. The path must exist."""
        return self._fs.getFileStatus(self._path).getPath().toString()

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.isDirectory(self._path):
            return []
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        # Fetch the paths as a single string to avoid one JVM round trip per entry.
        listing = (
            self._java_class("scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString(_PATH_SEPARATOR)
        )
        return sorted(
            path.rpartition("/")[2] for path in listing.split(_PATH_SEPARATOR) if path
        )

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_start(self, name: str, num_bytes: int) -> bytes:
        """Read the first ``num_bytes`` bytes of a file, decompressing it first if its extension matches a codec."""
        codec_factory = self._java_class(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._settings)
        codec = codec_factory.getCodec(self._child(name))
        with closing(self._fs.open(self._child(name))) as raw_stream:
            with closing(
                codec.createInputStream(raw_stream) if codec else raw_stream
            ) as stream:
                return bytes(stream.readNBytes(num_bytes))

    def parquet_rows(self) -> int:
        """Count the rows in the directory's Parquet files from their footers, without running a Spark job."""
        reader_class = self._java_class("org.apache.parquet.hadoop.ParquetFileReader")
        row_count = 0
        for name in self.names():
            if name.endswith(".parquet"):
                with closing(
                    reader_class.open(self._settings, self._child(name))
                ) as reader:
                    row_count += reader.getRecordCount()
        return row_count

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid4().hex}"
        with closing(self._fs.create(self._child(temp_name), False)) as stream:
            stream.write(content)
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry, failing if the new name already exists."""
        if self.contains(new_name) or not self._system_for(new_name).rename(
            self._child(old_name), self._child(new_name)
        ):
            raise FileExistsError(f"{self._path}/{new_name} was written by another job")

    def copy(self, name: str, target: "Folder", new_name: str) -> None:
        """Copy a file to another directory, failing if the new name already exists there."""
        with closing(self._system_for(name).open(self._child(name))) as source:
            with closing(target._fs.create(target._child(new_name), False)) as sink:
                source.transferTo(sink)

    def create_new(self) -> None:
        """Create the directory, failing if it already exists."""
        if self.exists() or not self._fs.mkdirs(self._path):
            raise FileExistsError(f"cannot create {self._path}")
        self._created = True

    def discard(self) -> None:
        """Delete the directory recursively, but only if this instance created it."""
        if self._created:
            self._fs.delete(self._path, True)

    def _child(self, name: str) -> Any:
        return self._to_path(self._path, f"./{name}")

    def _system_for(self, name: str) -> Any:
        """Return the file system for ``name``, bypassing Hadoop's local checksum layer for colons, which break it."""
        return (
            self._fs.getRawFileSystem()
            if ":" in name and self._fs.getUri().getScheme() == "file"
            else self._fs
        )

    def _java_class(self, name: str) -> Any:
        return getattr(self._jvm, name)
