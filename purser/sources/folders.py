"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

import io
import shutil
from pathlib import Path
from urllib.parse import unquote, urlparse
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_BYTES_PER_CALL = 2**22


class _HadoopOutputStream(io.RawIOBase):
    def __init__(self, stream):
        self._stream = stream

    def writable(self) -> bool:
        return True

    def write(self, data) -> int:
        chunk = bytes(data[:_BYTES_PER_CALL])
        self._stream.write(chunk)
        return len(chunk)

    def close(self) -> None:
        self._stream.close()
        super().close()


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def escaped_uri(self) -> str:
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """List the directory's entry names, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str) -> io.BufferedWriter:
        """Create a new file and open it for writing."""
        return io.BufferedWriter(
            _HadoopOutputStream(
                self._files.create(self._to_path(self._path, name), False)
            )
        )

    def copy(self, name: str, target: "Folder", new_name: str) -> None:
        source = self._to_path(self._path, name)
        destination = self._to_path(target._path, new_name)
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            self._files,
            source,
            target._files,
            destination,
            False,
            self._files.getConf(),
        )

    def distribute(self, name: str) -> None:
        """Distribute a file to all current and future executors, where it is available via ``SparkFiles.get``."""
        uri = f"{self.escaped_uri()}/{name}"
        local_copy = Path(SparkFiles.get(name))
        if local_copy.exists():
            return
        # Serve a copy of locally mounted files: if an added file were deleted, every later task would fail.
        parsed_uri = urlparse(uri)
        source = (
            shutil.copyfile(unquote(parsed_uri.path), local_copy)
            if parsed_uri.scheme == "file"
            else uri
        )
        self._spark.sparkContext.addFile(str(source))

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = self._to_path(self._path, f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._to_path(self._path, name)):
            raise OSError(
                f"Could not publish {name} in {self._path}; is another job writing there?"
            )


class TemporaryFolder(Folder):
    """A new directory that is deleted on application exit, or earlier by calling ``remove``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists() or not self._files.mkdirs(self._path):
            raise OSError(f"Could not create {path} as a new folder")
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
