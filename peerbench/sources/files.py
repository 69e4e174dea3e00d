"""Basic file operations on any file system that Spark can read."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_owned_folders: set[str] = set()


def allocate_owned_folder(prefix: str) -> str:
    """Return a unique path starting with `prefix` and register it as deletable by this process."""
    path = f"{prefix}{uuid.uuid4().hex}"
    _owned_folders.add(path)
    return path


class FileSystem:
    """Wrapper around the Hadoop file system for `location`.

    Never overwrites files, and deletes only folders from `allocate_owned_folder` in this process.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def subfolders(self, path: str) -> list[str]:
        """Return the sorted paths of a folder's immediate subfolders."""
        entries = self._system.listStatus(self._path(path))
        return sorted(
            f"{path}/{e.getPath().getName()}" for e in entries if e.isDirectory()
        )

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def remove_if_own(self, path: str) -> bool:
        """Delete a folder only if `allocate_owned_folder` returned it in this process."""
        if path not in _owned_folders:
            return False
        _owned_folders.discard(path)
        return self._system.delete(self._path(path), True)

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, path: str, content: bytes) -> None:
        """Create a small file."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(bytearray(content))
