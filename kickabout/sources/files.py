"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system, which is resolved from the URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(unqualified_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> "Location":
        return Location(self._spark, f"{self}/{child}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        """Return the full paths of this directory's entries."""
        return [
            status.getPath().toString()
            for status in self._system.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def move_to(self, destination: "Location") -> None:
        """Move this path with a single rename, raising if the destination already exists."""
        if destination.exists() or not self._system.rename(
            self._path, destination._path
        ):
            raise FileExistsError(str(destination))

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self._spark, f"{self}.{uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)
