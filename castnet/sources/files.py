"""File system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `root`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size of a file or directory in bytes."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern))
        return [status.getPath().toString() for status in statuses or ()]

    def remove(self, path: str) -> None:
        """Recursively delete a scratch directory written by this run."""
        self._system.delete(self._path(path), True)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to a path that does not exist yet."""
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")
