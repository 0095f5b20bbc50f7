"""Helpers for small metadata files on any file system that Spark can access."""

import re
import uuid
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession

_READ_BYTES = 65_536


@dataclass(frozen=True)
class FileInfo:
    name: str
    path: str
    size: int
    modified: int
    is_folder: bool
    # Set only if the file system provides ETags.
    etag: str | None = None


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark

    @cached_property
    def _hadoop_path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _location(self):
        return self._hadoop_path(self.path)

    @cached_property
    def _fs(self):
        return self._location.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)

    def subfolder(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves consistently on every node."""
        return self._fs.makeQualified(self._location).toUri().toASCIIString()

    def arrow_address(self) -> str:
        """Return the path or URI that tasks use with Arrow file systems (local, HDFS, S3, GCS)."""
        uri = self.uri()
        return (
            unquote(urlparse(uri).path)
            if urlparse(uri).scheme == "file"
            else re.sub("^s3[an]:", "s3:", uri)
        )

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def entries(self) -> list[FileInfo]:
        """List the folder's direct children, sorted by name."""
        if not self.exists():
            return []
        children = []
        has_etags = self._fs.hasPathCapability(
            self._location, "fs.capability.etags.available"
        )
        for status in self._fs.listStatus(self._location):
            path = status.getPath()
            is_folder = status.isDirectory()
            size = status.getLen()
            modified = status.getModificationTime()
            etag = status.getEtag() if has_etags and not is_folder else None
            children.append(
                FileInfo(
                    path.getName(), path.toString(), size, modified, is_folder, etag
                )
            )
        return sorted(children, key=lambda entry: entry.name)

    def names_matching(self, pattern: str) -> set[str]:
        """Return the base names of paths under the folder that match a glob pattern."""
        escaped = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        return {
            status.getPath().getName()
            for status in self._fs.globStatus(self._hadoop_path(f"{escaped}/{pattern}"))
        }

    def move_to(self, target: "Folder") -> None:
        """Move the folder and its contents to `target`, which must not already exist."""
        self._fs.mkdirs(target._location.getParent())
        if target.exists() or not self._fs.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            chunks = [bytes(stream.readNBytes(_READ_BYTES))]
            while len(chunks[-1]) == _READ_BYTES and not re.search(
                b"[\r\n]", chunks[-1]
            ):
                chunks.append(bytes(stream.readNBytes(_READ_BYTES)))
        finally:
            stream.close()
        return next(iter(b"".join(chunks).splitlines()), b"").decode(
            "utf-8-sig", errors="replace"
        )

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")


class ScratchFolder(Folder):
    """A uniquely named temporary folder owned by the current run. No other kind of folder is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/fleetloom-{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._fs.delete(self._location, True)
