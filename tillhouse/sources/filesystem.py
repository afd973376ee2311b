"""Small-file I/O through the Hadoop FileSystem API, for uniform access to any file system Spark supports."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats `path` as a literal path."""
    return re.sub(r"[][{}*?,\\]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualify(self, path: str) -> str:
        """Return `path` as a fully qualified URI."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or []
        ]

    def parquet_files(self, path: str) -> tuple[int, int]:
        """Return the Parquet file count and total bytes of a file or directory, including partition directories."""
        patterns = (
            self._path(f"{escape_glob(path)}/{partition_glob}*.parquet")
            for partition_glob in ("", "*=*/")
        )
        count = sum(len(self._fs.globStatus(pattern) or []) for pattern in patterns)
        return (
            count + self._fs.isFile(self._path(path)),
            self._fs.getContentSummary(self._path(path)).getLength(),
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write `content` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> bool:
        """Rename `source` to `target`. Return False if `target` already exists or the rename fails."""
        return not self.exists(target) and self._fs.rename(
            self._path(source), self._path(target)
        )

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)
