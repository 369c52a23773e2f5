"""The production jobs: cleansing, scoring and the daily run that chains them.

Each job reads its inputs, checks that they are not empty before writing
anything, writes its outputs in parallel to folders the run owns, and returns
lazy DataFrames over what it wrote.  Counters in reports are aggregates over the
written outputs, so they stay exact when executors are lost and tasks re-run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wealthscope import schemas
from wealthscope.config import CleansingRules, ScoringRules
from wealthscope.operators import cleansing, features, insights, quality
from wealthscope.operators import relational as R
from wealthscope.sources import io, workspace

log = logging.getLogger(__name__)


@dataclass
class CleansingRun:
    base_path: str
    behavior_path: str
    report: DataFrame
    metrics: DataFrame
    cleaned_base: DataFrame
    cleaned_behavior: DataFrame


@dataclass
class FeatureRun:
    features_path: str
    features: DataFrame
    metrics: DataFrame


def read_cleaned_base(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CLEAN_BASE_SCHEMA).parquet(path).select(*schemas.CLEAN_BASE_COLUMNS)


def read_cleaned_behavior(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CLEAN_BEHAVIOR_SCHEMA).parquet(path).select(*schemas.CLEAN_BEHAVIOR_COLUMNS)


def write_cleaned_base(df: DataFrame, path: str) -> str:
    return io.write_parquet(df, path)


#: Columns that name the folders of the cleaned panel.
BEHAVIOR_PARTITIONS = ("month",)


def write_cleaned_behavior(df: DataFrame, path: str) -> str:
    """Monthly partition folders; each task writes its own files per month.

    The folders are named by a column of their own, so the files keep ``stat_month``
    as it is, blank or null."""
    named = F.when(F.btrim("stat_month") != "", F.col("stat_month")).otherwise("none")
    return io.write_parquet(df.withColumn("month", named), path, partition_by=BEHAVIOR_PARTITIONS)


def publish_metrics(spark: SparkSession, metrics: DataFrame, sink: str | None, job: str) -> None:
    """Append run metrics to the monitoring table; a failure only warns."""
    try:
        rows = metrics.select(
            F.lit(job).alias("job"), F.current_timestamp().alias("published_at"), "metric",
            F.col("value").cast("double").alias("value"), "unit",
        )
        if sink:
            io.append_parquet(rows, sink)
        for r in metrics.collect():  # a few metric rows
            log.info("metric %s %s = %s %s", job, r["metric"], r["value"], r["unit"])
    except Exception as exc:
        log.warning("publishing metrics of %s failed: %s", job, exc)


def _log_null_counts(rows: DataFrame, table: str) -> None:
    """Log nulls per column before deduplication (one aggregate, a few rows back)."""
    for r in quality.null_counts(rows, table).collect():
        log.info("%s nulls before deduplication: %s = %s", table, r["column_name"], r["null_count"])


def run_cleansing(
    spark: SparkSession,
    raw_base: DataFrame,
    raw_behavior: DataFrame,
    out_dir: str,
    rules: CleansingRules = CleansingRules(),
    metrics_sink: str | None = None,
) -> CleansingRun:
    """Cleanse both raw tables, write the cleaned layer and report on quality.

    Stops before writing when a raw table is empty.  Null counts per column
    before deduplication are counted exactly and logged.  The panel is parsed once and
    written typed to the shared checkpoint folder; counts and deduplication read that.
    """
    quality.require_non_empty(raw_base, "customer_base_raw")
    quality.require_non_empty(raw_behavior, "customer_behavior_raw")

    base_rows = cleansing.base_value_rules(raw_base, rules)
    beh_rows = workspace.staged(cleansing.behavior_value_rules(raw_behavior, rules), "typed_panel")
    _log_null_counts(base_rows, "customer_base")
    _log_null_counts(beh_rows, "customer_behavior")

    base_path = f"{out_dir}/customer_base"
    behavior_path = f"{out_dir}/customer_behavior"
    write_cleaned_base(R.dedup_by_key(base_rows, ["customer_id"]), base_path)
    write_cleaned_behavior(
        R.dedup_latest(beh_rows, ["customer_id", "stat_month"], "last_app_login_time", "id"), behavior_path
    )

    cleaned_base = read_cleaned_base(spark, base_path)
    cleaned_behavior = read_cleaned_behavior(spark, behavior_path)
    report = quality.quality_report(raw_base, cleaned_base, raw_behavior, cleaned_behavior)
    metrics = quality.cleansing_metrics(cleaned_base, cleaned_behavior)
    publish_metrics(spark, metrics, metrics_sink, "cleansing")
    return CleansingRun(base_path, behavior_path, report, metrics, cleaned_base, cleaned_behavior)


def run_csv_cleansing(
    spark: SparkSession, base_csv: str, behavior_csv: str, db: str, out_dir: str, rules: CleansingRules = CleansingRules()
) -> tuple[DataFrame, DataFrame]:
    """Cleanse both raw CSV exports and save them as catalog tables ``cleaned_customer_base``
    and ``cleaned_customer_behavior`` of database ``db``, replacing what these held.

    Columns are found by the names in the header.  A missing or empty export, or a missing
    column, stops the job before it writes anything.  The rows go to new folders in
    ``out_dir``; a table switches to its folder once that is written.  Returns both tables.
    """
    raw_base = io.read_csv(spark, base_csv, schemas.RAW_BASE_SCHEMA)
    raw_behavior = io.read_csv(spark, behavior_csv, schemas.RAW_BEHAVIOR_SCHEMA)
    quality.require_non_empty(raw_base, "customer_base_raw")
    quality.require_non_empty(raw_behavior, "customer_behavior_raw")
    base = io.write_table(cleansing.clean_customer_base(raw_base, rules), db, "cleaned_customer_base", f"{out_dir}/customer_base")
    behavior = io.write_table(
        cleansing.clean_customer_behavior(raw_behavior, rules), db, "cleaned_customer_behavior", f"{out_dir}/customer_behavior"
    )
    return base, behavior


def run_features(
    spark: SparkSession,
    base_path: str,
    behavior_path: str,
    out_dir: str,
    rules: ScoringRules = ScoringRules(),
    metrics_sink: str | None = None,
) -> FeatureRun:
    """Read the cleaned layer, build and write the feature table, log its tier
    and activity distributions and publish the scoring metrics."""
    base = read_cleaned_base(spark, base_path)
    behavior = read_cleaned_behavior(spark, behavior_path)
    path = f"{out_dir}/customer_features"
    io.write_parquet(features.customer_features(base, behavior, rules), path)
    feats = spark.read.parquet(path).select(*schemas.FEATURE_COLUMNS)
    for name, dist in (
        ("tier", insights.tier_distribution(feats)),
        ("activity", insights.activity_distribution(feats)),
    ):
        for r in dist.collect():  # one row per tier or activity type
            log.info("%s distribution: %s = %s", name, r[0], r[1])
    metrics = quality.feature_metrics(feats)
    publish_metrics(spark, metrics, metrics_sink, "feature_engineering")
    return FeatureRun(path, feats, metrics)


def run_daily_batch(
    spark: SparkSession,
    raw_base: DataFrame,
    raw_behavior: DataFrame,
    out_dir: str,
    cleansing_rules: CleansingRules = CleansingRules(),
    scoring_rules: ScoringRules = ScoringRules(),
) -> tuple[CleansingRun, FeatureRun, DataFrame]:
    """Raw exports to cleaned, feature and quality outputs; scoring starts only
    after cleansing succeeded.  Returns both runs and the six run metrics."""
    sink = f"{out_dir}/metrics"
    clean = run_cleansing(spark, raw_base, raw_behavior, f"{out_dir}/cleaned", cleansing_rules, sink)
    io.write_parquet(clean.report, f"{out_dir}/quality_report", files=1)
    feats = run_features(spark, clean.base_path, clean.behavior_path, f"{out_dir}/features", scoring_rules, sink)
    six = clean.metrics.unionByName(feats.metrics.select("metric", F.col("value").cast("double"), "unit"))
    return clean, feats, six
