"""Streaming jobs over the raw behaviour files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wealthscope import schemas
from wealthscope.operators import cleansing
from wealthscope.plans import jobs, layers
from wealthscope.sources import io, workspace
from wealthscope.streaming import corrections, ingest, outcomes


def behavior_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw behaviour files into the cleaned store, exactly once, with the
    value rules applied and no deduplication; returns the store's contents."""
    root = workspace.run_dir(spark, "behavior_file_ingest")
    source = io.table_path(data_dir, "customer_behavior_raw")
    ingest.ingest_files(
        spark,
        source,
        schemas.RAW_BEHAVIOR_SCHEMA,
        cleansing.behavior_value_rules,
        f"{root}/store",
        f"{root}/checkpoint",
    )
    return jobs.read_cleaned_behavior(spark, f"{root}/store")


def contact_outcome_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running contact-result counts per month over the streamed raw rows."""
    root = workspace.run_dir(spark, "contact_outcome_stream")
    source = io.table_path(data_dir, "customer_behavior_raw")
    outcomes.run_outcome_counts(spark, source, schemas.RAW_BEHAVIOR_SCHEMA, f"{root}/counts", f"{root}/checkpoint")
    return outcomes.current_counts(spark, f"{root}/counts")


def live_behavior_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned panel after all corrections have streamed in."""
    root = workspace.run_dir(spark, "live_behavior_corrections")
    delta = layers.table(spark, data_dir, "customer_behavior_delta")
    return corrections.apply_corrections(
        spark,
        layers.cleaned_behavior(spark, data_dir),
        io.table_path(data_dir, "customer_behavior_delta"),
        delta.schema,
        f"{root}/panel",
        f"{root}/checkpoint",
    )
