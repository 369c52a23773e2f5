"""Running counts of marketing contact outcomes per month, kept as streaming state.

The counts live in the state store under the checkpoint, so a restarted query
resumes without double counting.  In update mode each micro-batch emits the
groups it changed with their new totals; those rows are written per batch id
(idempotent under replay), and the current table is each group's row from the
latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wealthscope.functions import expressions as X
from wealthscope.sources import io
from wealthscope.streaming.ingest import file_stream


def outcome_counts(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: contacts per (stat_month, trimmed contact_result)."""
    return stream.groupBy("stat_month", X.strip_spaces("contact_result").alias("contact_result")).agg(
        F.count(F.lit(1)).alias("contacts")
    )


def run_outcome_counts(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process all available files, emitting updated counts after each micro-batch."""

    def write_batch(df: DataFrame, batch_id: int) -> None:
        io.write_parquet(df.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{sink}/epoch={batch_id}")

    query = (
        outcome_counts(file_stream(spark, source, schema, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"outcome stream over {source} failed") from query.exception()


def current_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest total of every group across the emitted batches."""
    rows = spark.read.schema("stat_month string, contact_result string, contacts long, batch_id long").parquet(sink)
    w = Window.partitionBy("stat_month", "contact_result").orderBy(F.col("batch_id").desc())
    return (
        rows.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("stat_month", "contact_result", "contacts")
    )
