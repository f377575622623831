"""Small metadata operations on any file system that Spark can read: HDFS, S3, local disk."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def address(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._resolve(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def find_last(self, pattern: str) -> str | None:
        """Return the lexicographically last file name that matches a glob pattern, or None."""
        matches = self._files.globStatus(self._resolve(pattern))
        return matches[-1].getPath().getName() if matches else None

    def file_sizes(self) -> Iterator[int]:
        """Yield file sizes in bytes from a lazy, recursive listing."""
        files = self._files.listFiles(self._hadoop_path(self.path), True)
        while files.hasNext():
            yield files.next().getLen()

    def size(self, name: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._files.getContentSummary(self._resolve(name)).getLength()

    def make(self, name: str) -> None:
        self._files.mkdirs(self._resolve(name))

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or folder to `name`, which must not already exist."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        if not self._files.rename(self._resolve(temp_name), self._resolve(name)):
            raise OSError(f"Could not publish {self.path}/{name}")

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str, offset: int = 0) -> bytes:
        """Read from byte `offset` to the end of the file."""
        stream = self._files.open(self._resolve(name))
        try:
            stream.seek(offset)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._resolve(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.publish(temp_name, name)


class ManagedFolder(Folder):
    """A uniquely named folder created by this process. Only managed folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._own_path = self._hadoop_path(self.path)
        self._files.mkdirs(self._own_path)

    def remove_now(self) -> None:
        self._files.delete(self._own_path, True)


class TemporaryFolder(ManagedFolder):
    """A managed folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._files.deleteOnExit(self._own_path)

    def remove_now(self) -> None:
        super().remove_now()
        self._files.cancelDeleteOnExit(self._own_path)
