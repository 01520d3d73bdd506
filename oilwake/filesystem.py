"""File utilities for any storage Spark is configured to use (HDFS, object stores, local disk)."""

from pyspark.sql import SparkSession


def file_bytes(spark: SparkSession, uris: list[str]) -> int:
    """Return the total size in bytes of the files listed by ``DataFrame.inputFiles``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    java_uri = spark._jvm.java.net.URI
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    paths = (hadoop_path(java_uri(uri)) for uri in uris)
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )


class Folder:
    """A directory accessed through the session's Hadoop FileSystem. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def join(self, name: str) -> str:
        return f"{self.path}/{name}"

    def subfolder(self, name: str) -> "Folder":
        return Folder(self._spark, self.join(name))

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        return self._last_segments(self._files.listStatus(self._at(subfolder)), 1)

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        statuses = self._files.globStatus(self._at(pattern))
        return self._last_segments(statuses, pattern.count("/") + 1)

    def make(self, subfolder: str) -> None:
        self._files.mkdirs(self._at(subfolder))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> bool:
        """Rename a file unless the destination exists, and return whether it succeeded."""
        return not self.exists(new_name) and self._files.rename(
            self._at(name), self._at(new_name)
        )

    def move(self, name: str, new_name: str) -> None:
        if not self.rename(name, new_name):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        self._files.delete(self._at(name), True)

    def _last_segments(self, statuses, depth: int) -> list[str]:
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Concatenate the paths in the JVM to avoid one Py4J round trip per entry.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\n") if path
        )

    def _at(self, name: str):
        return self._hadoop_path(self.join(name))
