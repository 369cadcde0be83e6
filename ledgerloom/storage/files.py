"""File utilities for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory whose contents are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path = self._files.makeQualified(hadoop_path).toString()

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI, for libraries other than Spark."""
        return self._path_class(self.path).toUri().toASCIIString()

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match `pattern`."""
        matches = self._files.globStatus(self._child(pattern)) or ()
        return [
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in matches
        ]

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._path_class(self.path)).getLength()

    def fingerprint(self) -> str:
        """Return a size and modification time fingerprint to detect added files or a rewrite."""
        modified_at = self._files.getFileStatus(
            self._path_class(self.path)
        ).getModificationTime()
        return f"{self.size()} bytes at {modified_at}"

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. The target must not already exist."""
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer has created {self.path}/{name}")
