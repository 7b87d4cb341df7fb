"""Distribute the package to executors for steps that run in Python workers."""

import io
import zipfile
from contextlib import closing
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from bidwright.sources import files
from bidwright.sources.scratch import new_shared_path

_shipped_contexts = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in the executors' Python workers, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    # If the package is not a directory, it was already submitted as an archive.
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        fs, hadoop_path = files.resolve_path(
            spark, new_shared_path(spark, "code") + ".zip"
        )
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(zip_buffer.getvalue())
        fs.deleteOnExit(hadoop_path)
        spark.sparkContext.addPyFile(hadoop_path.toUri().toString())
    _shipped_contexts.add(spark.sparkContext)
