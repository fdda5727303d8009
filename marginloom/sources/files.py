"""File utilities for any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Files:
    """Hadoop FileSystem wrapper for directory listings and small-file I/O (markers, headers, reports)."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.isDirectory(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self.locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory is missing."""
        fs, hadoop_path = self.locate(directory)
        if not fs.isDirectory(hadoop_path):
            return []
        entry_names = (
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def open(self, path: str) -> io.BufferedReader:
        """Open a file for reading bytes."""
        fs, hadoop_path = self.locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(f"no file at {path}")
        return io.BufferedReader(_JavaInput(fs.open(hadoop_path)))

    def read_text(self, path: str) -> str:
        with self.open(path) as stream:
            return stream.read().decode("utf-8")

    def write_text(self, path: str, text: str) -> None:
        """Write a UTF-8 file, replacing any existing file only after the write completes."""
        self.write_bytes(path, text.encode("utf-8"))

    def write_bytes(self, path: str, content: bytes) -> None:
        with self._replacing(path) as output:
            output.write(content)

    def concatenate(self, directory: str, path: str) -> None:
        """Concatenate a directory's files in name order, replacing ``path`` only after the write completes."""
        with self._replacing(path) as output:
            for name in self.names(directory):
                fs, hadoop_path = self.locate(f"{directory}/{name}")
                with closing(fs.open(hadoop_path)) as part_stream:
                    part_stream.transferTo(output)

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    @contextmanager
    def _replacing(self, path: str) -> Iterator[JavaObject]:
        fs, hadoop_path = self.locate(path)
        temp_path = self._hadoop.Path(f"{path}.draft")
        with closing(fs.create(temp_path, True)) as output:
            yield output
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        self._hadoop.FileUtil.rename(fs, temp_path, hadoop_path, options)


class _JavaInput(io.RawIOBase):
    def __init__(self, stream: JavaObject):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        chunk = self._stream.readNBytes(len(buffer))
        buffer[: len(chunk)] = chunk
        return len(chunk)

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()
