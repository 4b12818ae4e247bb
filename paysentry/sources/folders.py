"""Directory operations on any Hadoop-compatible file system.

Output is written to a staging path and then renamed into place, so readers never see a partial
write. Like Structured Streaming checkpoints, this requires a file system with atomic renames.
"""

from collections.abc import Callable
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here = False

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def parent(self) -> "Folder":
        """Return the parent directory."""
        return Folder(self.spark, self._location.getParent().toString() or ".")

    def hidden(self) -> "Folder":
        """Return a unique staging path under this directory that Spark readers ignore."""
        return self / f"_staging/{uuid4().hex}"

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._location)

    def create(self) -> "Folder":
        """Create the directory and its parents if they don't exist."""
        if not self.exists():
            self._made_here = self._files.mkdirs(self._location)
        return self

    def labels(self, key: str) -> list[str]:
        """Return the sorted partition values of the subdirectories named `key=value`."""
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            f"{key}=*"
        )
        entries = self._files.listStatus(self._location, glob_filter)
        return sorted(entry.getPath().getName().partition("=")[2] for entry in entries)

    def publish(self, write_fn: Callable[[str], None]) -> bool:
        """Call `write_fn` with a staging path, then atomically rename that path to this directory.

        Returns False without calling `write_fn` if the directory already exists.
        """
        if self.exists():
            return False
        staging_dir = self.parent().hidden()
        write_fn(staging_dir.path)
        staging_dir.move_to(self)
        return True

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file in this directory. The file must not already exist."""
        with closing(self._files.create((self / name)._location, False)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file from this directory."""
        with closing(self._files.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move_to(self, target: "Folder") -> None:
        """Rename a directory staged by this run to `target`, which must not exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")
        target._made_here = True

    def discard(self) -> None:
        """Delete the directory only if this instance created or published it."""
        if self._made_here:
            self._files.delete(self._location, True)
            self._made_here = False

    def pinned(self, key: str, default_factory: Callable[[], object]) -> str:
        """Return the value for `key`, initialized on first use and persisted across restarts."""
        if not self.labels(key):
            (self / f"{key}={default_factory()}").create()
        return self.labels(key)[0]
