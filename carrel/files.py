"""Small-file operations on the file system Spark is configured for: local, HDFS or an object store."""

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with this name."""
        return self._file_system.exists(self._hadoop_path(self.path, name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._file_system.create(self._hadoop_path(self.path, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete the directory recursively. Intended only for scratch directories created by the current run."""
        self._file_system.delete(self._hadoop_path(self.path), True)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, failing if the target already exists."""
        source = self._hadoop_path(self.path, name)
        target = self._hadoop_path(self.path, new_name)
        if self.exists(new_name) or not self._file_system.rename(source, target):
            raise FileExistsError(f"{self.path}/{new_name}")
