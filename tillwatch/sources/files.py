"""File operations on any Hadoop-compatible file system that Spark is configured to access."""

import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    name: str
    path: str
    is_folder: bool


class FileSystemClient:
    """Thin wrapper around the Hadoop FileSystem API. Files are overwritten only when explicitly requested."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def entries(self, directory: str) -> list[FileEntry]:
        """List ``directory`` non-recursively, sorted by name. Return an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        children = (
            (status.getPath().getName(), status.isDirectory())
            for status in fs.listStatus(hadoop_path)
        )
        return [
            FileEntry(name, f"{directory}/{name}", is_dir)
            for name, is_dir in sorted(children)
        ]

    def data_entries(self, directory: str) -> list[FileEntry]:
        """List ``directory``, excluding the marker and hidden files that Spark's readers also skip."""
        return [
            entry
            for entry in self.entries(directory)
            if not entry.name.startswith(("_", "."))
        ]

    @staticmethod
    def draft_in(directory: str) -> str:
        """Return a unique temporary path in ``directory``, hidden from readers, for staging output before a move."""
        return f"{directory}/_draft-{uuid.uuid4().hex}"

    def make_folder(self, directory: str) -> None:
        fs, hadoop_path = self._locate(directory)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if ":" in posixpath.basename(target) and fs.getScheme() == "file":
            # Hadoop's local file system cannot build a checksum path for a file name containing a colon.
            fs = fs.getRawFileSystem()
        if not fs.rename(self._path_class(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def discard_at_exit(self, temp_dir: str) -> None:
        """Register a temporary directory the caller has just created for deletion when the application exits."""
        fs, hadoop_path = self._locate(temp_dir)
        fs.deleteOnExit(hadoop_path)

    def discard(self, temp_dir: str) -> None:
        """Delete a temporary directory immediately, if it was registered with ``discard_at_exit``."""
        fs, hadoop_path = self._locate(temp_dir)
        if fs.cancelDeleteOnExit(hadoop_path):
            fs.delete(hadoop_path, True)

    def size(self, path: str) -> int:
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_bytes(self, path: str, max_bytes: int | None = None) -> bytes:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(
                stream.readAllBytes()
                if max_bytes is None
                else stream.readNBytes(max_bytes)
            )
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes, overwrite: bool = False) -> None:
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()
