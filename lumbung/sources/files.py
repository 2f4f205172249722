"""Small-file I/O through the Hadoop FileSystem API, which supports any path Spark can read."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str = ""):
        return self._to_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._at()).toString()

    def exists(self, name: str = "") -> bool:
        """Check whether an entry exists, or the directory itself if no name is given."""
        return self._files.exists(self._at(name))

    def is_file(self) -> bool:
        """Check whether the path is a file rather than a directory."""
        return self._files.getFileStatus(self._at()).isFile()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._at())
        )

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._at())

    def create_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._at(name))
        self._files.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    def remove(self, name: str) -> None:
        """Recursively delete an entry created by this run."""
        self._files.delete(self._at(name), True)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Atomically write a small UTF-8 file. The file must not already exist."""
        temp_path = self._at(f"draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")
