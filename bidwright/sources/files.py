"""Helpers for small files and directory listings on any Hadoop-compatible file system."""

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

from bidwright.errors import MissingInputError

_PARQUET_MAGIC = b"PAR1"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and fully qualified Path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def make_if_mounted(spark: SparkSession, path: str) -> str | None:
    """Create a temporary directory and return its local path; skip and return None if remote."""
    fs, hadoop_path = resolve_path(spark, path)
    if hadoop_path.toUri().getScheme() != "file":
        return None
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def require_input(spark: SparkSession, path: str, description: str) -> None:
    """Raise a `MissingInputError` naming the input if `path` does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"Cannot find {description} at {path}")


def require_disjoint_paths(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise `ValueError` if the output would overwrite the input or be read as input on a rerun."""
    outer, inner = sorted(
        resolve_path(spark, path)[1].toString().rstrip("/") + "/"
        for path in (input_path, output_path)
    )
    if inner.startswith(outer):
        raise ValueError(
            f"The output at {output_path} overlaps the input at {input_path}"
        )


def child_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of entries matching a glob; empty if `folder` does not exist."""
    fs, hadoop_path = resolve_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
    )


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the path of a file at or under `path` that Spark would read, or None."""
    fs, hadoop_path = resolve_path(spark, path)
    file_iterator = fs.listFiles(hadoop_path, True)
    while file_iterator.hasNext():
        file_path = file_iterator.next().getPath().toString()
        parts = file_path.removeprefix(hadoop_path.toString()).split("/")
        if not any(part.startswith(("_", ".")) for part in parts):
            return file_path
    return None


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Detect Parquet from the magic bytes of the first data file, regardless of its extension."""
    file_path = find_data_file(spark, path)
    if file_path is None:
        return False
    fs, hadoop_path = resolve_path(spark, file_path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(len(_PARQUET_MAGIC))) == _PARQUET_MAGIC


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a cheap metadata fingerprint that changes when files are added or replaced."""
    fs, hadoop_path = resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{hadoop_path.toString()}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    content = json.dumps(document, indent=2) + "\n"
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content.encode())


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a small JSON document; return None if it is missing or invalid (e.g. truncated)."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None
