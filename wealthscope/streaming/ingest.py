"""Ingest newly arrived files exactly once.

The file source remembers in its checkpoint which files it has read, so a
restart skips them.  Each micro-batch is written with overwrite to a folder
named by its batch id: when a batch is replayed after a failure it rewrites the
same folder, so the store never holds a batch twice.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wealthscope.sources import io

log = logging.getLogger(__name__)


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder to watch and file-name pattern.  A table stored as one file
    (``<folder>/<name>.parquet``) is watched as its folder, filtered to files
    named ``<name>*.parquet``, so later exports of the same table are picked up."""
    if io.is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        stem = name[: -len(".parquet")] if name.endswith(".parquet") else name
        return folder, f"{stem}*.parquet"
    return path, None


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of ``path`` with a declared schema."""
    folder, pattern = stream_location(spark, path)
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def ingest_files(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    transform: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> int:
    """Process every file not yet seen, append the transformed rows to ``sink`` and
    stop; returns the number of micro-batches run."""
    batches = []

    def write_batch(df: DataFrame, batch_id: int) -> None:
        io.write_parquet(transform(df), f"{sink}/batch={batch_id}")
        batches.append(batch_id)

    query = (
        file_stream(spark, source, schema, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"ingest of {source} failed") from query.exception()
    log.info("ingested %s micro-batches from %s", len(batches), source)
    return len(batches)
