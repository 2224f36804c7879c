"""Executor-side reads and writes of whole files at exact paths in shared storage.

Spark's writers generate their own file names, and its readers skip empty and hidden files and fail
on missing ones. That is unsuitable for reports and deliveries, so they use Arrow's file systems.
"""

from __future__ import annotations

import errno
import hashlib
import io
import posixpath
import uuid
from collections.abc import Callable, Iterator
from typing import Any, BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseloom.session import pickle_module_by_value, repartition_evenly

pickle_module_by_value(__name__)

BATCH_BYTES = 32 << 20

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and authority that Spark would use."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists in the Hadoop file system that Spark reads from."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def _get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class Folder:
    """A folder at a qualified path. File names are relative to this root and cannot escape it."""

    def __init__(self, location: str) -> None:
        scheme, _, rest = location.partition(":")
        if scheme == "file":
            self._fs, self._root = fs.LocalFileSystem(), rest
        else:
            uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
            self._fs, self._root = fs.FileSystem.from_uri(uri)

    def is_folder(self, name: str) -> bool | None:
        """Return True for a folder, False for a file, or None if not found under the root."""
        return self.describe(name)[0]

    def describe(self, name: str) -> tuple[bool | None, int | None]:
        """Return ``(is_folder, size)``, where ``size`` is None for anything but a file."""
        if not _is_safe_relative_path(name):
            return None, None
        try:
            entry = self._fs.get_file_info(self._path(name))
        except OSError as error:
            if error.errno == errno.ENAMETOOLONG:
                return None, None
            raise
        if entry.type == fs.FileType.NotFound:
            return None, None
        return entry.type == fs.FileType.Directory, entry.size

    def sizes(self, subfolder: str) -> dict[str, int | None]:
        """Map the name of each direct child of ``subfolder`` to its size, or None for folders."""
        entries = self._fs.get_file_info(fs.FileSelector(self._path(subfolder), True))
        file_types = (fs.FileType.File, fs.FileType.Directory)
        return {
            entry.base_name: entry.size for entry in entries if entry.type in file_types
        }

    def open(self, name: str) -> BinaryIO:
        """Open a file for reading."""
        return self._fs.open_input_file(self._path(name))

    def read(self, name: str) -> bytes:
        """Read a whole file as bytes."""
        with self.open(name) as source:
            return source.read()

    def write(self, name: str, content: bytes) -> None:
        """Atomically create or replace a file so that readers never see a partial write."""
        temp_name = posixpath.join(posixpath.dirname(name), f".{uuid.uuid4().hex}")
        self.create(posixpath.dirname(name))
        with self._fs.open_output_stream(
            self._path(temp_name), compression=None
        ) as sink:
            sink.write(content)
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a file. The target's parent folder must already exist."""
        self._fs.move(self._path(source), self._path(target))

    def create(self, subfolder: str) -> None:
        """Create a subfolder and its parents if they do not exist."""
        self._fs.create_dir(self._path(subfolder))

    def create_temporary(self, prefix: str) -> tuple[str, Callable[[], None]]:
        """Create a randomly named subfolder and return its name and a cleanup callback."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.create(name)
        return name, lambda: self._fs.delete_dir(self._path(name))

    def _path(self, name: str) -> str:
        if not _is_safe_relative_path(name):
            raise ValueError(f"{name!r} does not lie inside {self._root}")
        return posixpath.join(self._root, name)


class Extent(NamedTuple):
    """A file's content, stored as ``size`` bytes at ``offset`` in the open file ``source``."""

    source: pa.NativeFile
    offset: int
    size: int

    def read(self, start: int, end: int) -> bytes:
        """Read the byte range ``[start, end)``, clamped to the end of the extent."""
        n_bytes = min(end, self.size) - start
        content = self.source.read_at(n_bytes, self.offset + start)
        if len(content) < n_bytes:
            raise OSError("a file shrank while it was being read")
        return content

    def whole(self) -> BinaryIO:
        """Return a file-like object containing only this extent."""
        spans_source = self.size == self.source.size()
        return self.source if spans_source else io.BytesIO(self.read(0, self.size))

    def sha256(self) -> str:
        """Return the SHA-256 hex digest of the content."""
        digest = hashlib.sha256()
        for start in range(0, self.size, BATCH_BYTES):
            digest.update(self.read(start, start + BATCH_BYTES))
        return digest.hexdigest()


def _is_safe_relative_path(name: str) -> bool:
    return not (name.startswith("/") or ".." in name.split("/") or "\0" in name)


def list_children(subfolders: DataFrame, folder: str) -> DataFrame:
    """List the direct children of each ``file_path``, with ``is_folder`` and ``n_bytes``."""
    location = qualify_path(subfolders.sparkSession, folder)
    schema = StructType.fromDDL("file_path string, is_folder boolean, n_bytes bigint")
    arrow_schema = to_arrow_schema(schema)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = Folder(location)
        for parent in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            sizes = root.sizes(parent)
            paths = [posixpath.join(parent, name) for name in sizes]
            folder_flags = [size is None for size in sizes.values()]
            yield pa.record_batch(
                [paths, folder_flags, list(sizes.values())], schema=arrow_schema
            )

    return repartition_evenly(subfolders.select("file_path"), "file_path").mapInArrow(
        list_entries, schema
    )


def list_root_entries(spark: SparkSession, folder: str) -> DataFrame:
    """List the direct children of ``folder``, with the same schema as ``list_children``."""
    return list_children(
        spark.range(1, numPartitions=1).selectExpr("'' as file_path"), folder
    )


def fetch_files(files: DataFrame, folder: str) -> DataFrame:
    """Add ``is_folder`` and ``file_bytes`` for each ``file_path``; both are null if it is missing.

    Tasks open files directly by path, so the folder is never listed.
    """
    location = qualify_path(files.sparkSession, folder)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = Folder(location)
        for batch in batches:
            folder_flags, contents, buffered_bytes = [], [], 0
            for n_processed, name in enumerate(
                batch.column("file_path").to_pylist(), start=1
            ):
                folder_flags.append(root.is_folder(name))
                contents.append(root.read(name) if folder_flags[-1] is False else None)
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= BATCH_BYTES or n_processed == batch.num_rows:
                    chunk = batch.slice(
                        n_processed - len(folder_flags), len(folder_flags)
                    )
                    chunk = chunk.append_column(
                        "is_folder", pa.array(folder_flags, pa.bool_())
                    )
                    yield chunk.append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    folder_flags, contents, buffered_bytes = [], [], 0

    schema = (
        StructType(list(files.schema))
        .add("is_folder", "boolean")
        .add("file_bytes", "binary")
    )
    return files.mapInArrow(fetch_batches, schema)


def run_action_per_row(
    df: DataFrame, folder: str, action: Callable[..., Any], arg_columns: list[str]
) -> DataFrame:
    """Call ``action(Folder, *values)`` with each row's ``arg_columns``, then drop those columns.

    A row is emitted only after its action has run. Failed tasks are retried, so ``action`` must be
    idempotent.
    """
    location = qualify_path(df.sparkSession, folder)

    def apply_action(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = Folder(location)
        for batch in batches:
            for values in zip(*batch.select(arg_columns).columns):
                action(root, *(value.as_py() for value in values))
            yield batch.drop_columns(arg_columns)

    return df.mapInArrow(apply_action, df.drop(*arg_columns).schema)


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``file_bytes`` to its ``file_path``, then emit its remaining columns."""
    Folder(qualify_path(files.sparkSession, folder)).create("")
    return run_action_per_row(files, folder, Folder.write, ["file_path", "file_bytes"])
