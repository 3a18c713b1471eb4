"""Shared pieces of the streaming jobs: file-backed sources and run helpers.

Every stream reads a Parquet table or folder of Parquet parts with a fixed
schema (a broker source plugs in with the same columns), runs with its own
checkpoint folder, and writes its sinks idempotently so a replayed
micro-batch or a restart from the checkpoint repeats nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming read of a Parquet folder, or of a single Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    # A file source needs a folder; a one-file glob under the parent reads just this file.
    return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")


@contextmanager
def started_for(spark: SparkSession, trigger: dict) -> Iterator[None]:
    """Start a query with state timers inside this block, whatever its trigger.

    Timers make Spark plan batches without data for ever, so an ``availableNow``
    query would never end; such a query is started without those batches.
    """
    name = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "false" if "availableNow" in trigger else before)
        yield
    finally:
        spark.conf.set(name, before)


def run_to_end(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed everything, re-raising failures."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def touch(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, True).close()
