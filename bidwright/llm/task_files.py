"""Direct file I/O from Spark tasks, on a filesystem or object store shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from bidwright.sources import files


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` with Spark's default scheme and host, which tasks cannot look up."""
    return files.resolve_path(spark, path)[1].toString()


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file, then rename it, so a failed task never leaves `path` partial."""
    file_system, fs_path = _resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.unfinished-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as sink:
        yield sink
    file_system.move(temp_path, fs_path)


def stream(path: str) -> pa.NativeFile:
    """Open a file for sequential reading."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_stream(fs_path, compression=None)


def open_memory_mapped(path: str) -> pa.NativeFile:
    """Memory-map a local file. Remote files cannot be mapped and are opened for random access."""
    file_system, fs_path = _resolve_filesystem(path)
    if isinstance(file_system, LocalFileSystem):
        return pa.memory_map(fs_path)
    return file_system.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe="/:@"))
