"""Keep the cleaned panel current while corrections stream in.

The panel is stored by month.  A micro-batch merges its newest versions into the months
that it touches and writes those alone, to a folder of its own; the newest folder of each
month is the panel.  A batch reads only folders of earlier batches, so one that is run
again after a stop writes the same rows again.  Every stored row keeps the time of the
correction applied to it: a late but older version changes nothing, and a newer one always wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wealthscope.operators import incremental
from wealthscope.sources import io
from wealthscope.streaming.ingest import file_stream

#: The batch number of the panel as it was before any correction.
FIRST = -1


def _store(rows: DataFrame, store: str, batch: int) -> None:
    month = F.when(F.btrim("stat_month") != "", F.col("stat_month")).otherwise("none")
    io.write_parquet(rows.withColumn("month", month), f"{store}/batch={batch}", partition_by=["month"])


def panel_at(spark: SparkSession, store: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The stored panel with its ``month`` folders, as it was before a batch, or as it is now."""
    folders = T.StructType([*schema.fields, T.StructField("batch", T.IntegerType()), T.StructField("month", T.StringType())])
    rows = spark.read.schema(folders).parquet(store)
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    newest = rows.groupBy("month").agg(F.max("batch").alias("batch"))  # one row per month
    return rows.join(F.broadcast(newest), ["month", "batch"])


def apply_corrections(
    spark: SparkSession, panel: DataFrame, source: str, schema: T.StructType, store: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Apply all corrections not yet seen in ``source`` to the panel in ``store``; returns the panel.

    ``panel`` is the cleaned panel to begin with; it is stored by the first run and ignored later.
    """
    columns = incremental.MERGED_BEHAVIOR_COLUMNS
    if not io.exists(spark, f"{store}/batch={FIRST}/_SUCCESS"):
        new = {"preferred_channel": F.lit(None).cast("string"), "updated_at": F.lit(None).cast("timestamp")}
        _store(panel.withColumns(new).select(*columns), store, FIRST)
    stored = T.StructType([spark.read.parquet(f"{store}/batch={FIRST}").schema[c] for c in columns])

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = incremental.behavior_delta_rules(batch).select(*columns)
        touched = new.select("stat_month").distinct()
        old = panel_at(spark, store, stored, before=batch_id)
        old = old.join(touched.select(F.col("stat_month").alias("month")).distinct(), "month", "left_semi").select(*columns)
        _store(incremental.newest_versions(old.unionByName(new)), store, batch_id)

    query = (
        file_stream(spark, source, schema, max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"corrections from {source} failed") from query.exception()
    return panel_at(spark, store, stored).select(*columns)
