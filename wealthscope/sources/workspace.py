"""Run folders in the cluster's shared checkpoint location.

Jobs that write (sinks, incremental loads, streams) take their folders from
``spark.checkpoint.dir``, the shared location every executor can reach.  Each
run gets a fresh sub-folder, so reruns and retries never see stale files and
nothing has to be deleted.  Where the setting is missing, the folder lies in the
warehouse, which executors share too.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "wealthscope"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; ``DataFrame.checkpoint`` writes there too."""
    context = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    folder = (conf or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints").rstrip("/")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop the shuffle files of each statement as soon as it ends."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach: nothing
    before this point runs twice, and a lost executor costs only its own tasks.
    """
    path = run_dir(df.sparkSession, name)
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{_PREFIX}/{job}/{uuid.uuid4().hex}"


def catalog_name(job: str) -> str:
    """A catalog table name unique to one run of ``job``."""
    return f"{job}_{uuid.uuid4().hex[:12]}"
