"""Learned and derived customer views: segments, churn probability, lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wealthscope.operators import models
from wealthscope.plans import layers
from wealthscope.sources import workspace


def _materialised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table written once to the shared checkpoint folder: model
    training makes many passes, and each should read it rather than re-derive it."""
    workspace.shared_dir(spark)
    return layers.feature_table(spark, data_dir).checkpoint(eager=True)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve behavioural segments by k-means on standardised scores."""
    return models.customer_segments(_materialised_features(spark, data_dir))


def churn_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of leaving within three months, learned from observed outcomes."""
    feats = _materialised_features(spark, data_dir)
    return models.churn_probability(feats, layers.table(spark, data_dir, "churn_labels"))


def lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual and lifetime value of every customer."""
    return models.lifetime_value(layers.feature_table(spark, data_dir), layers.table(spark, data_dir, "customer_orders"))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean measures and VIP and at-risk shares of each k-means segment."""
    feats = _materialised_features(spark, data_dir)
    return models.segment_profiles(models.customer_segments(feats), feats)
