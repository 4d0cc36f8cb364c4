"""File utilities for any file system accessible to the Spark session."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system, for markers and other small text files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._as_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, for readers that don't know the session's file system."""
        return self._files.makeQualified(self._as_path(self.path)).toUri().toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._as_path(self / name))

    def encloses(self, uris: Iterable[str]) -> bool:
        """Return whether any of the URIs is under this folder, at any depth."""
        folder_uri = _normalize_uri(self.uri)
        return any(_normalize_uri(uri).startswith(folder_uri) for uri in uris)

    def names(self, subfolder: str = "") -> list[str]:
        """List the sorted entry names of this folder or a subfolder; empty if it doesn't exist."""
        if not self.has(subfolder):
            return []
        entries = self._files.listStatus(self._as_path(self / subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._as_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a file atomically. Return False if it already exists.

        A race between two processes is only detected on file systems where a rename fails if the
        target exists, such as HDFS.
        """
        target = self._as_path(self / name)
        temp_path = self._as_path(target.getParent(), f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._files.exists(target) and self._files.rename(temp_path, target):
            return True
        self._files.delete(temp_path, False)
        if not self._files.exists(target):
            raise OSError(f"Could not create {self / name}")
        return False


class OwnedFolder(Folder):
    """A uniquely named folder that only this run uses and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._as_path(self.path), True)


def require_no_path_overlap(input_df: DataFrame, output_path: str) -> None:
    """Raise if the output folder contains input files, as an overwrite would delete them first."""
    if Folder(input_df.sparkSession, output_path).encloses(input_df.inputFiles()):
        raise ValueError(
            f"{output_path} holds input files; choose another output folder"
        )


def _normalize_uri(uri: str) -> str:
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path).rstrip('/')}/"
