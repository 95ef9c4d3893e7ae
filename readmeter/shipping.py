"""Distribute this library's Python code to the executors, so that it need not be installed on them."""

from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from io import BytesIO
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from readmeter.sources.files import Folder
from readmeter.sources.scratch import new_scratch_path

ARCHIVE_NAME = "readmeter-tasks.zip"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source and distribute it to the executors via shared storage, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(files(__package__), __package__):
            archive.writestr(name, source)
    folder = Folder(spark, new_scratch_path(spark, "code"))
    folder.create_file(ARCHIVE_NAME, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(folder.uri(ARCHIVE_NAME))
    _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
