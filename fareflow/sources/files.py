"""File system operations that Spark's readers do not provide, for any Hadoop-compatible storage."""

import re
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = (".", "_")
_PARALLEL_REQUESTS = 16


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def map_concurrently[Key, Answer](
    request_fn: Callable[[Key], Answer], keys: Collection[Key]
) -> dict[Key, Answer]:
    """Run a storage request for each key in a thread pool, since object store requests are I/O-bound."""
    with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
        return dict(zip(keys, pool.map(request_fn, keys), strict=True))


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._storage = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme that tools other than Spark require."""
        return self._storage.makeQualified(self._path).toUri().toASCIIString()

    def exists(self, name: str = ".") -> bool:
        """Return whether the folder, or the named entry under it, exists."""
        return self._storage.exists(self._below(name))

    def touch(self, name: str) -> None:
        """Create an empty marker file if it does not already exist."""
        self._storage.createNewFile(self._below(name))

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._storage.create(self._below(name), False)) as stream:
            stream.write(content)

    def read_bytes(self, name: str) -> bytes:
        with closing(self._storage.open(self._below(name))) as stream:
            return bytes(stream.readAllBytes())

    def publish(self, staged_name: str, name: str) -> None:
        """Rename a staged file to its final name. An existing target is assumed to be identical and is kept."""
        self._storage.mkdirs(self._below(name).getParent())
        if not self.exists(name) and not self._storage.rename(
            self._below(staged_name), self._below(name)
        ):
            raise OSError(
                f"could not publish {staged_name} as {name} in {self._path.toString()}"
            )

    def names(self, subfolder: str = ".") -> list[str]:
        return [entry.getPath().getName() for entry in self._entries(subfolder)]

    def data_files(self, subfolder: str = ".") -> Iterator[str]:
        """Lazily yield the names of the files that Spark would read, skipping hidden and empty files."""
        for entry in self._entries(subfolder):
            name = entry.getPath().getName()
            if (
                not name.startswith(_HIDDEN_PREFIXES)
                and entry.isFile()
                and entry.getLen() > 0
            ):
                yield name

    def subfolders(self, subfolder: str = ".") -> list[str]:
        """Return the names of the non-hidden subfolders."""
        names = (
            entry.getPath().getName()
            for entry in self._entries(subfolder)
            if entry.isDirectory()
        )
        return [name for name in names if not name.startswith(_HIDDEN_PREFIXES)]

    def _below(self, name: str):
        return self._new_path(self._path, name)

    def _entries(self, subfolder: str):
        folder = self._below(subfolder)
        return self._storage.listStatus(folder) if self._storage.exists(folder) else ()
