"""A thin wrapper around the Hadoop FileSystem API, using the session's storage configuration."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

# Spark ignores files and folders whose names start with one of these prefixes.
HIDDEN_FILE_PREFIXES = ("_", ".")

_GLOB_ESCAPES = str.maketrans({char: f"\\{char}" for char in "\\*?[]{}"})


class Folder:
    """A folder on any Hadoop-compatible file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def qualified_path(self) -> str:
        """Return the folder's absolute path, including scheme and host."""
        return self._fs.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """The sorted names of the direct entries; empty if the folder does not exist."""
        if not self.exists(subfolder):
            return []
        entries = self._fs.listStatus(self._at(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def data_files(self, subfolder: str = "") -> Iterator[str]:
        """Recursively yield the relative paths of files in ``subfolder`` that Spark would read."""
        for entry in self._fs.listStatus(self._at(subfolder)):
            name = entry.getPath().getName()
            rel_path = f"{subfolder}/{name}".lstrip("/")
            if "=" in name or not name.startswith(HIDDEN_FILE_PREFIXES):
                yield from (
                    self.data_files(rel_path) if entry.isDirectory() else [rel_path]
                )

    def glob(self, pattern: str) -> Iterator[tuple[str, bool]]:
        """Yield the relative path of each matching entry and whether it is a folder."""
        root = self._fs.makeQualified(self._at("")).toUri().getPath().rstrip("/")
        glob_path = self._hadoop_path(f"{self.path.translate(_GLOB_ESCAPES)}/{pattern}")
        for entry in self._fs.globStatus(glob_path) or ():
            yield entry.getPath().toUri().getPath()[
                len(root) + 1 :
            ], entry.isDirectory()

    def size_bytes(self) -> int:
        """Return the total size of all files in the folder and its subfolders."""
        return self._fs.getContentSummary(self._at("")).getLength()

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so it cannot be partially written."""
        self._fs.create(self._at(name), True).close()

    def read_text(self, name: str) -> str:
        """The content of a small file; empty if it does not exist."""
        if not self.exists(name):
            return ""
        with closing(self._fs.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def write_bytes(self, name: str, content: bytes) -> None:
        with closing(self._fs.create(self._at(name), True)) as stream:
            stream.write(content)

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode("utf-8"))

    def rename(self, source: str, target: str) -> None:
        """Rename an entry, creating parent folders as needed. Raise if ``target`` exists."""
        destination = self._at(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._at(source), destination
        ):
            raise OSError(f"cannot rename {source} to {target} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Only use on folders created by this application."""
        if not name.strip("/"):
            raise ValueError("only a subfolder can be removed")
        self._fs.cancelDeleteOnExit(self._at(name))
        self._fs.delete(self._at(name), True)

    def make_temporary(self, name: str) -> str:
        """Create a new subfolder that is removed when the application exits; return its path."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"
