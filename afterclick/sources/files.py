"""Hadoop FileSystem helpers for small control files and staged writes on HDFS, object stores or local disk."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession

# Subdirectory of the output root that holds backups of replaced output.
SUPERSEDED = "_superseded"


class Folder:
    """A directory on any file system available to the session. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._to_path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry exists. Defaults to the directory itself."""
        return self._fs.exists(self._child(name))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._child(""))

    def is_file(self, name: str) -> bool:
        """Return whether the named entry exists and is a file."""
        return self.exists(name) and self._fs.getFileStatus(self._child(name)).isFile()

    def holds(self, pattern: str) -> bool:
        """Return whether any entry matches the glob pattern."""
        return bool(self._fs.globStatus(self._child(pattern)))

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match the glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._child(pattern)) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self.exists(name):
            return None
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small file."""
        stream = self._fs.create(self._child(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        self.write_text(temp_name, text)
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        self._fs.mkdirs(self._child(new_name).getParent())
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._child("")).getLength()


class ManagedFolder(Folder):
    """A uniquely named directory owned by the current run, and therefore the only kind that is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self, name: str = "") -> None:
        """Recursively delete the named entry. Defaults to the whole directory."""
        self._fs.delete(self._child(name), True)


@contextmanager
def replacing(
    spark: SparkSession, root: str, *patterns: str, adding: str | None = None
) -> Iterator[str]:
    """Replace the directories under ``root`` that match ``patterns``, leaving them intact if the write fails.

    Yields a staging path to write to, using the same layout as ``root``. If the block succeeds, each staged directory
    is renamed into place. Replaced directories are moved to ``root/_superseded`` to allow rollback.
    ``adding`` is a glob for additional staged directories, each of which replaces only the directory of the same name.
    """
    target = Folder(spark, root)
    staging = ManagedFolder(spark, root, "_staged")
    try:
        yield staging.path
        old, new = (
            {name for pattern in patterns for name in folder.find(pattern)}
            for folder in (target, staging)
        )
        added = staging.find(adding) if adding else ()
        new.update(added)
        old.update(filter(target.exists, added))
        backup_dir = (
            f"{SUPERSEDED}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        )
        for name in sorted(old | new):
            if name in old:
                target.move(name, f"{backup_dir}/{name}")
            if name in new:
                target.move(f"{staging.name}/{name}", name)
    finally:
        staging.remove()
