"""File operations used by tables, for any file system that Spark supports."""

import os
import re
import shutil
import sys
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

# On a local or mounted file system, Hadoop adds a hidden checksum file for each file that it
# writes. Parquet pages have their own checksums, so these options disable it.
PARQUET_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Remote file system calls are I/O-bound, so run this many concurrently.
PARALLEL_CALLS = 16


@dataclass(frozen=True)
class Location:
    """A file or directory, identified by a path or URI."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    @property
    def absolute(self) -> "Location":
        """This location with its fully qualified URI as the path."""
        return Location(self.spark, self.uri)

    @cached_property
    def local_path(self) -> str | None:
        """The local path of a `file:` URI, which Python can access without a JVM call."""
        match = re.fullmatch(r"file:(?://)?(/(?!/).*)", self.path, re.DOTALL)
        return match[1] if match and sys.getfilesystemencoding() == "utf-8" else None

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self.uri.rpartition("/")[0])

    @property
    def pattern(self) -> str:
        """The path with wildcards escaped, since Spark readers treat paths as globs."""
        return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", self.path)

    def exists(self) -> bool:
        if self.local_path:
            return os.path.exists(self.local_path)
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def takes_accented_names(self) -> bool:
        """Return whether file names can contain accented characters.

        False on a local file system if the JVM started without a UTF-8 locale, e.g. under cron.
        """
        encoding = self.spark._jvm.java.lang.System.getProperty("sun.jnu.encoding")
        return encoding == "UTF-8" or not self.uri.startswith("file:")

    def children(self) -> Iterator["Location"]:
        """Yield the entries visible to Spark readers, or nothing if the directory is missing."""
        for name in self.entry_names():
            if not name.startswith(".") and ("=" in name or not name.startswith("_")):
                yield self / name

    def entry_names(self) -> Iterator[str]:
        """Yield all entry names, including hidden ones, or nothing if the directory is missing."""
        if not self.exists():
            return
        if (local_dir := self.local_path or self.absolute.local_path) and os.path.isdir(
            local_dir
        ):
            # Hadoop would stat every entry in a local directory before returning the first.
            with os.scandir(local_dir) as entries:
                yield from (entry.name for entry in entries)
            return
        entries = self._system.listStatusIterator(self._path)
        while entries.hasNext():
            yield entries.next().getPath().getName()

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_files_into(self, target: "Location") -> None:
        """Move data files into `target`, preserving relative paths and any existing files."""
        target = target.absolute
        with ThreadPoolExecutor(PARALLEL_CALLS) as pool:
            map_fn = map if target.local_path else pool.map
            moves = [(child, target / child.name) for child in self.absolute.children()]
            while moves:
                moves = [
                    move
                    for child_moves in map_fn(Location._move, *zip(*moves))
                    for move in child_moves
                ]

    def _move(self, target: "Location") -> list[tuple["Location", "Location"]]:
        """Move a file or new partition. For an existing partition, return its children's moves."""
        if "=" in self.name and target.exists():
            return [(child, target / child.name) for child in self.children()]
        if self.local_path and target.local_path:
            shutil.move(self.local_path, target.local_path)
        elif not self._system.rename(self._path, target._path):
            raise OSError(f"{self.path} could not be moved to {target.path}")
        return []

    @cached_property
    def _path(self):
        # Looking up the fully qualified class name takes one JVM call instead of one per package.
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class UniqueFolder(Location):
    """A uniquely named directory. This is the only kind of location that can be deleted."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)

    def discard(self) -> None:
        self._system.delete(self._path, True)
