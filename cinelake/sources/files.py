"""A minimal Hadoop FileSystem wrapper that works with any file system Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or directory on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the file system's scheme and host."""
        return self._system.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def child(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def temporary_child(self, name: str) -> Location:
        """Create a new subdirectory that is deleted on application exit."""
        temp_dir = self.child(name)
        if temp_dir.exists():
            raise FileExistsError(temp_dir.path)
        self._system.mkdirs(temp_dir._path)
        self._system.deleteOnExit(temp_dir._path)
        return temp_dir

    def exists(self) -> bool:
        """Return whether the path exists. As in Spark's readers, the path may be a glob."""
        return bool(self._system.globStatus(self._path))

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names matching a glob, or ``[]`` if the directory is missing."""
        entries = self._system.globStatus(self.child(pattern)._path) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of every file under this directory, keyed by relative path."""
        sizes = {}
        for entry in self._system.listStatus(self._path):
            name = entry.getPath().getName()
            if entry.isFile():
                sizes[name] = entry.getLen()
            else:
                child_sizes = self.child(name).file_sizes()
                sizes.update(
                    {f"{name}/{path}": size for path, size in child_sizes.items()}
                )
        return sizes

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def remove(self) -> None:
        self._system.delete(self._path, True)
