"""Small-file I/O and renames on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

VERSIONS_FOLDER = "_versions"
VERSION_FILE = VERSIONS_FOLDER + "/{:012d}.json"


class Folder:
    """A folder on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._fs.makeQualified(root).toString()

    def _path(self, name: str = ""):
        return self._path_class(f"{self.uri}/{name}")

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._path(name))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def names(self) -> Iterator[str]:
        """List the names of this folder's files and subfolders, non-recursively."""
        return (
            entry.getPath().getName()
            for entry in (self._fs.listStatus(self._path()) if self.exists() else [])
        )

    def size(self, name: str = "") -> int:
        """Return the total size of `name` in bytes, including subfolders."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a new file atomically. Raise `FileExistsError` if it already exists."""
        staging_path = f"_drafts/{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(staging_path, name)

    def last_version(self) -> str | None:
        """Return the contents of the latest version written by `add_version`, or None if there is none."""
        version = self._last_version_number()
        return self.read_text(VERSION_FILE.format(version)) if version else None

    def add_version(self, text: str, version: int | None = None) -> None:
        """Write `text` as the given `version`, by default the next one. Fails if that version already exists."""
        self.add_text(
            VERSION_FILE.format(version or self._last_version_number() + 1), text
        )

    def _last_version_number(self) -> int:
        """Return the highest version or 0, even if older ones were deleted. Relies on Hadoop sorting glob results."""
        escaped_uri = re.sub(r"([][{}*?\\])", r"\\\1", self.uri)
        versions = (
            self._fs.globStatus(
                self._path_class(f"{escaped_uri}/{VERSIONS_FOLDER}/[0-9]*.json")
            )
            or []
        )
        return (
            int(versions[len(versions) - 1].getPath().getName().removesuffix(".json"))
            if versions
            else 0
        )

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder without overwriting an existing target."""
        target = self._path(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path(name), target):
            raise FileExistsError(f"cannot move {name} to {self.uri}/{new_name}")

    def new_temporary(self, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.create(name)
        self._fs.deleteOnExit(self._path(name))
        return f"{self.uri}/{name}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder that is deleted when the `with` block exits."""
        temp_path = self.new_temporary(prefix)
        try:
            yield temp_path
        finally:
            self._fs.delete(self._path_class(temp_path), True)
            self._fs.cancelDeleteOnExit(self._path_class(temp_path))
