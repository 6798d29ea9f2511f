"""Small-file and directory access on any Hadoop-compatible file system (HDFS, S3, local, ...)."""

from collections.abc import Iterable
from contextlib import closing
from itertools import islice

from pyspark.sql import SparkSession

_CHUNKS_PER_WRITE = 20_000


def join_path(directory: str, *parts: str) -> str:
    """Join path parts with slashes, leaving a scheme such as ``s3a://`` intact."""
    return "/".join([str(directory).rstrip("/"), *parts])


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file with this name."""
    return name.startswith(("_", "."))


class Location:
    """A file or directory, resolved through the Hadoop FileSystem API as in Spark's readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this location or is nested under it."""
        base_uri, other_uri = (
            join_path(loc._fs.makeQualified(loc._path).toString(), "")
            for loc in (self, other)
        )
        return other_uri.startswith(base_uri)

    def names(self) -> list[str]:
        """The names directly inside the folder; none if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def first_data_file(self) -> str | None:
        """Return the first non-empty, non-hidden file at or under this path, or None."""
        pending = [self._fs.getFileStatus(self._path)]
        while pending:
            entries = self._fs.listStatusIterator(pending.pop().getPath())
            while entries.hasNext():
                entry = entries.next()
                if is_hidden(entry.getPath().getName()):
                    continue
                if entry.isDirectory():
                    pending.append(entry)
                elif entry.getLen():
                    return entry.getPath().toString()
        return None

    def starts_with(self, signature: bytes) -> bool:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readNBytes(len(signature))) == signature

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def write_text(self, chunks: Iterable[str]) -> None:
        """Write text chunks in batches, creating parent directories and overwriting the file."""
        chunks = iter(chunks)
        with closing(self._fs.create(self._path, True)) as stream:
            while batch := list(islice(chunks, _CHUNKS_PER_WRITE)):
                stream.write(bytearray("".join(batch), "utf-8"))


class ManagedDirectory(Location):
    """A directory created by this run. Only these directories are safe for the run to delete.

    Unless ``lasting`` is set, it is deleted on application exit if it has not been removed earlier.
    """

    def __init__(self, spark: SparkSession, path: str, lasting: bool = False):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._fs.mkdirs(self._path)
        self._removed = False
        if not lasting:
            self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        if not self._removed:
            self._removed = True
            self._fs.cancelDeleteOnExit(self._path)
            self._fs.delete(self._path, True)


def require_location(
    spark: SparkSession, path: str, description: str = "Input path"
) -> Location:
    """Return the location at ``path``, or raise ``FileNotFoundError`` if it does not exist."""
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"{description} does not exist: {path}")
    return location
