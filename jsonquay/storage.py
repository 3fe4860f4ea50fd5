"""File system access outside of Spark's readers and writers. This module never deletes files."""

import re
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class Entry:
    """A file or folder directly inside a :class:`Folder`."""

    name: str
    is_folder: bool
    size_bytes: int


class Folder:
    """A folder on any Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        context = spark.sparkContext
        self._path = getattr(context._jvm, "org.apache.hadoop.fs.Path")
        root = self._path(location)
        self._filesystem = root.getFileSystem(context._jsc.hadoopConfiguration())
        self.location: str = (
            self._filesystem.makeQualified(root).toString().removesuffix("/")
        )

    def child(self, name: str) -> str:
        """Return the fully qualified location of a child path."""
        return f"{self.location}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named child, exists."""
        return self._filesystem.exists(self._at(name))

    def is_file(self) -> bool:
        """Return whether the location is a file."""
        return self._filesystem.isFile(self._at(""))

    def create(self, name: str = "") -> None:
        """Create the folder, or the named subfolder."""
        self._filesystem.mkdirs(self._at(name))

    def entries(self) -> list[Entry]:
        """List the folder's direct children, excluding hidden ones."""
        all_entries = (
            Entry(status.getPath().getName(), status.isDirectory(), status.getLen())
            for status in self._filesystem.listStatus(self._at(""))
        )
        return [entry for entry in all_entries if not entry.name.startswith(("_", "."))]

    def size_bytes(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._filesystem.getContentSummary(self._at("")).getLength()

    def move(self, name: str, destination: str) -> None:
        """Move an entry to a fully qualified location on the same file system."""
        if not self._filesystem.rename(self._at(name), self._path(destination)):
            raise OSError(f"could not move {self.child(name)} to {destination}")

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._filesystem.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"_{name}.draft"
        stream = self._filesystem.create(self._at(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self.child(name))

    def _at(self, name: str):
        return self._path(self.child(name))


def escape_glob(location: str) -> str:
    """Escape a location so that Spark's readers do not expand it as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def open_task_filesystem(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Open a ``Folder.location`` with Arrow, since Python tasks cannot use the Hadoop API."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), rest
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    return arrow_fs.FileSystem.from_uri(uri)
