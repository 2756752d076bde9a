"""Metadata and small-file operations on any Hadoop-compatible file system. Not for table data."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on the file system inferred from its path. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def resolved(self) -> tuple[str, str]:
        """Resolve any mounts and return the file system URI and the absolute path within it."""
        if not self.has(""):
            raise FileNotFoundError(self.path)
        uri = self._files.resolvePath(self._locate("")).toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}/", uri.getPath().rstrip(
            "/"
        )

    def create(self) -> None:
        self._files.mkdirs(self._locate(""))

    def names(self) -> list[str]:
        """List the names of the directory's immediate children."""
        if not self.has(""):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(""))
        ]

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def files_in(self, name: str) -> int:
        """Count the files under a directory recursively. Returns 1 for a file."""
        return self._files.getContentSummary(self._locate(name)).getFileCount()

    def read_text(self, name: str) -> str:
        """Read a small file as text, returning an empty string if it is missing."""
        if not self.has(name):
            return ""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._files.create(self._locate(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        if self.has(name):
            raise FileExistsError(self.child(name))
        self._files.mkdirs(self._locate(name))
        self._files.deleteOnExit(self._locate(name))
        return self.child(name)

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Only use on entries the caller created in this run."""
        self._files.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))
