"""Helpers shared by the corpus operators: staged tables and distributed running totals."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import wealthscope
from wealthscope.sources.workspace import staged

_SENT: set[str] = set()

#: A word is a run of characters other than ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def send_package(spark: SparkSession) -> None:
    """Let this session's Python workers import this package, installed there or not."""
    context = spark.sparkContext
    if context.applicationId not in _SENT:
        home = Path(wealthscope.__file__).parent
        path = os.path.join(tempfile.mkdtemp(prefix="wealthscope-"), "wealthscope.zip")
        with zipfile.ZipFile(path, "w") as packed:
            for file in home.rglob("*.py"):
                packed.write(file, file.relative_to(home.parent))
        context.addPyFile(path)
        _SENT.add(context.applicationId)


def by_batch(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """Run ``work`` over the Arrow batches of every partition."""
    send_package(df.sparkSession)
    return df.mapInArrow(work, schema)


def words(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def running_total(df: DataFrame, order: Sequence[str], value: str, name: str, group: Sequence[str] = ()) -> DataFrame:
    """Add the running total of ``value`` under ``order`` within each group, this row included.

    ``order`` must end in a unique column.  The rows are range-partitioned on
    group and order and written once, so a group holding most rows is spread
    over many tasks.  A window totals the rows inside each partition; one row
    per partition and group carries the totals of earlier partitions.
    """
    keys = [F.col(c).asc_nulls_last() for c in (*group, *order)]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = staged(df.repartitionByRange(parts, *keys).withColumn("_part", F.spark_partition_id()), "ranged")
    inside = Window.partitionBy("_part", *group).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_part", *group).agg(F.sum(value).alias("_sum"))
    offsets = sums.select(
        F.col("_part").alias("_in"),
        *[F.col(g).alias(f"_of{i}") for i, g in enumerate(group)],
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"),
    )
    same = [F.col("_part") == F.col("_in"), *[F.col(g).eqNullSafe(F.col(f"_of{i}")) for i, g in enumerate(group)]]
    total = ranged.withColumn(name, F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    return total.join(offsets, same).withColumn(name, F.col(name) + F.col("_offset")).select(*df.columns, name)
