"""File operations using the Hadoop FileSystem API, so that any supported URI scheme works."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on the local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._child("").getFileSystem(hadoop_conf)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._child("")).toString()

    def has(self, name: str = "") -> bool:
        """Return whether an entry exists. Without a name, check the folder itself."""
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self.has():
            return []
        # Fetch as one string: a stream's folder has too many entries for one Py4J call each.
        statuses = self._fs.listStatus(self._child(""))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)

    def make(self, name: str = "") -> None:
        """Create the folder, or the named subfolder, if it does not exist."""
        self._fs.mkdirs(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry within the folder."""
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def discard(self) -> None:
        """Delete the folder recursively. Only use this on folders created by the current run."""
        self._fs.delete(self._child(""), True)

    def modified_ms(self, name: str) -> int:
        """Return an entry's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._child(name)).getModificationTime()

    def set_modified_ms(self, name: str, timestamp_ms: int) -> None:
        """Set an entry's modification time. This is a no-op on object stores."""
        self._fs.setTimes(self._child(name), timestamp_ms, -1)


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/cardscreen-{uuid.uuid4().hex}")
        self.make()
        self._fs.deleteOnExit(self._child(""))

    def discard(self) -> None:
        """Delete the folder immediately."""
        super().discard()
        self._fs.cancelDeleteOnExit(self._child(""))
