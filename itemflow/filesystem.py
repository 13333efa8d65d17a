"""Directory and small-file operations on any file system Spark is configured for."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including scheme and host."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return (
            self.exists(path)
            and self._hadoop.getFileStatus(self._path(path)).isDirectory()
        )

    def size(self, directory: str) -> int:
        """Return the total size of ``directory`` in bytes."""
        return self._hadoop.getContentSummary(self._path(directory)).getLength()

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob pattern, or None."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def make_folder(self, directory: str) -> None:
        self._hadoop.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        destination = self._path(target)
        if self._hadoop.exists(destination):
            raise FileExistsError(target)
        self._hadoop.mkdirs(destination.getParent())
        if not self._hadoop.rename(self._path(source), destination):
            raise OSError(f"cannot move {source} to {target}")

    def remove_folder(self, directory: str) -> None:
        self._hadoop.delete(self._path(directory), True)

    def remove_on_exit(self, directory: str) -> None:
        self._hadoop.deleteOnExit(self._path(directory))

    def _glob(self, pattern: str):
        return self._hadoop.globStatus(self._path(pattern)) or []
