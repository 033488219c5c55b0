"""Folder operations on any Hadoop-compatible file system: HDFS, an object store or a shared disk."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """Wrapper around Hadoop's FileSystem for file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in the folder or a subfolder, or an empty list if it does not exist."""
        path = self._child(subfolder)
        if not self._fs.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(path)
        )

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._fs.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or the total size of a subfolder."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


class TemporaryFolder(Folder):
    """A new, empty, uniquely named subfolder that is deleted by `discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/ebbwatch-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def discard(self) -> None:
        """Recursively delete this temporary folder."""
        self._fs.delete(self._root, True)
