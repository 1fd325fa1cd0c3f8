"""Directory operations using the Hadoop FileSystem API, so paths resolve the same way as in Spark reads."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self._make_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(str(path))
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._make_path(self._path, name))

    def write(self, name: str, text: str) -> None:
        stream = self._files.create(self._make_path(self._path, name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read(self, name: str) -> str:
        """Read a small text file into memory."""
        try:
            stream = self._files.open(self._make_path(self._path, name))
            try:
                return stream.readAllBytes().decode()
            finally:
                stream.close()
        except Py4JJavaError as error:
            raise OSError(f"{self._path}/{name} can't be read.") from error

    def uri(self) -> str:
        """Return the directory's fully qualified, percent-encoded URI, which any executor can resolve."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def glob(self, pattern: str) -> list[str]:
        statuses = self._files.globStatus(self._make_path(self._path, pattern))
        return sorted(status.getPath().toString() for status in statuses or [])

    def mark(self, name: str) -> None:
        """Create an empty marker file. Fails if it already exists."""
        self._files.create(self._make_path(self._path, name), False).close()

    def temporary_subfolder(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_path = self._make_path(self._path, f"job-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_path)
        self._files.deleteOnExit(temp_path)
        return temp_path.toString()

    def discard(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current job."""
        self._files.delete(self._path, True)
