"""Utilities to list, rename and inspect files on any Spark-accessible file system."""

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple, TypeVar
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

MAX_CONCURRENT_CALLS = 8
READ_AHEAD_BYTES = 256
MAX_HEADER_BYTES = 1 << 20


class FileEntry(NamedTuple):
    """A file or folder returned by :meth:`FileSystem.entries`."""

    name: str
    path: str
    is_folder: bool


class WorkingFolder(NamedTuple):
    """A folder created by :meth:`FileSystem.working_folder`, with its cleanup callback."""

    path: str
    remove: Callable[[], None]


def _to_file_entry(status: JavaObject) -> FileEntry:
    path = status.getPath().toString()
    return FileEntry(path.rpartition("/")[2], path, status.isDirectory())


def is_hidden(name: str) -> bool:
    """Return True for file names that Spark's readers ignore, such as ``_SUCCESS``."""
    return name.startswith(("_", "."))


def escape_pattern(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def map_files_concurrently(func: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """Apply ``func`` to each item in a thread pool, since small file system calls are I/O-bound."""
    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))


def _resolve_arrow_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return pyarrow.fs.LocalFileSystem(), path.removeprefix("file://").removeprefix(
            "file:"
        )
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def open_on_executor(path: str) -> pa.NativeFile:
    """Open a file from a Python worker, which has no access to the Hadoop API. See :meth:`FileSystem.resolve`."""
    fs, path = _resolve_arrow_filesystem(path)
    return fs.open_input_file(path)


@contextmanager
def create_in_task(path: str) -> Iterator[pa.NativeFile]:
    """Write to a per-attempt temporary file, then rename it, so a failed task leaves no partial file at ``path``."""
    fs, path = _resolve_arrow_filesystem(path)
    temp_path = f"{path}.{uuid4().hex}.unfinished"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. It never reads or writes record data.

    Deletion is limited to the randomly named folders that it creates itself.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop.Path
        self._fs = self._path(location).getFileSystem(self._settings)
        self._is_local = self._fs.getUri().getScheme() == "file"
        if self._is_local:
            # Skip .crc checksum files, which would make a report unreadable after a manual edit.
            self._fs = self._fs.getRawFileSystem()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def entries(self, folder: str) -> list[FileEntry]:
        """List a folder's direct children, sorted by name. Return an empty list if the folder does not exist."""
        if not self.exists(folder):
            return []
        return sorted(map(_to_file_entry, self._fs.listStatus(self._path(folder))))

    def entry(self, path: str) -> FileEntry:
        """Return the entry for a file or folder, which must exist."""
        return _to_file_entry(self._fs.getFileStatus(self._path(path)))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern))
        ]

    def uri(self, path: str) -> str:
        """Convert a listed path to the URI format of Spark's ``_metadata.file_path`` column."""
        return self._path(path).toUri().toString()

    def resolve(self, path: str) -> str:
        """Fully qualify an existing path and resolve mount points, as required by :func:`open_on_executor`."""
        return self._fs.resolvePath(self._path(path)).toString()

    def first_line(self, path: str) -> bytes | None:
        """Return a file's bytes up to the first line feed, or None if the line exceeds ``MAX_HEADER_BYTES``."""
        stream = self._fs.open(self._path(path))
        try:
            buffer = b""
            while b"\n" not in buffer and len(buffer) <= MAX_HEADER_BYTES:
                chunk = stream.readNBytes(max(READ_AHEAD_BYTES, len(buffer)))
                if not chunk:
                    break
                buffer += chunk
        finally:
            stream.close()
        line = buffer.partition(b"\n")[0]
        return line if len(line) <= MAX_HEADER_BYTES else None

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def write_empty(self, path: str) -> None:
        self._fs.create(self._path(path), True).close()

    def write_line(self, path: str, line: str) -> None:
        """Atomically create or overwrite a single-line file."""
        stream = self._fs.create(
            self._path(temp_path := f"{path}.{uuid4().hex}.unfinished"), False
        )
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()
        self.publish(temp_path, path)

    def publish(self, source: str, target: str) -> None:
        """Atomically rename ``source`` to ``target``, overwriting any existing file."""
        source_path = self._path(source)
        target_path = self._path(target)
        if self._is_local or not self._fs.exists(target_path):
            if not self._fs.rename(source_path, target_path):
                raise OSError(f"cannot rename {source} to {target}")
            return
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._settings
        ).rename(source_path, target_path, options)

    def new_folder(self, prefix: str) -> str:
        """Create a folder named ``prefix`` plus a random suffix."""
        path = f"{prefix}-{uuid4().hex}"
        self.make_folder(path)
        return path

    def working_folder(self, prefix: str, until_exit: bool) -> WorkingFolder:
        """Create a :meth:`new_folder` with a cleanup callback. With ``until_exit``, also delete it on application exit."""
        path = self.new_folder(prefix)
        hadoop_path = self._path(path)
        if until_exit:
            self._fs.deleteOnExit(hadoop_path)

        def remove() -> None:
            self._fs.delete(hadoop_path, True)
            self._fs.cancelDeleteOnExit(hadoop_path)

        return WorkingFolder(path, remove)

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Yield a :meth:`new_folder` that is deleted when the ``with`` block exits."""
        path = self.new_folder(prefix)
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)

    @contextmanager
    def recovery_folder(self, prefix: str) -> Iterator[str]:
        """Yield a :meth:`new_folder` that is deleted on success and retained for a retry on failure."""
        path = self.new_folder(prefix)
        yield path
        self._fs.delete(self._path(path), True)
