"""Helpers for running the library's NumPy kernels inside Spark tasks."""

import io
from collections.abc import Callable
from importlib.resources import files as package_files
from importlib.resources.abc import Traversable
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tillhouse.llm.texts import Texts, iter_chunks
from tillhouse.session import new_scratch_path
from tillhouse.sources import files

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def apply_text_kernel(
    spark: SparkSession, kernel: Callable[[Texts], pa.Array], return_type: str
) -> Column:
    """Apply ``kernel`` to the ``text`` column as an Arrow UDF, one cache-sized chunk of texts at a time."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in iter_chunks(texts)])

    ship_library(spark)
    return arrow_udf(process_batch, return_type)(valid_utf8_text())


def valid_utf8_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD. Spark allows invalid bytes, but the kernels do not."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it does not need to be installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        _add_sources(archive, package_files("tillhouse"), "tillhouse")
    path = f"{new_scratch_path(spark, 'code')}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def _add_sources(archive: ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
