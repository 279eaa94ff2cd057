"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

CONCURRENT_MOVES = 16


class Folder:
    """A directory accessed through the Hadoop FileSystem API. `path` is absolute; names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(hadoop_path).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._child(name))

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._child(""))

    def names(self, pattern: str) -> Iterator[str]:
        """Yield relative paths matching a glob pattern in descending order, fetching each lazily from the JVM."""
        matches = self._files.globStatus(self._child(pattern)) or []
        depth = pattern.count("/") + 1
        for index in reversed(range(len(matches))):
            yield "/".join(matches[index].getPath().toString().split("/")[-depth:])

    def last_name(self, pattern: str) -> str | None:
        return next(self.names(pattern), None)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._rename(temp_path, self._child(name))

    def move_into(self, target_dir: str, patterns: Sequence[str]) -> None:
        """Move matching files into `target_dir`, one glob pattern at a time.

        Files matching the same pattern are moved concurrently, because object stores implement renames as
        copies. All moves for one pattern finish before the next pattern starts.
        """

        def move_file(name: str) -> None:
            self._rename(self._child(name), self._new_path(f"{target_dir}/{name}"))

        self._files.mkdirs(self._new_path(target_dir))
        with ThreadPoolExecutor(CONCURRENT_MOVES) as pool:
            for pattern in patterns:
                list(pool.map(move_file, self.names(pattern)))

    def _rename(self, source, target) -> None:
        if not self._files.rename(source, target):
            raise OSError(f"could not move {source} to {target}")

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")
