import os
import subprocess
import sys
from pathlib import Path

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from wealthscope.operators import models
from wealthscope.plans import layers
from wealthscope.plans import models as plans


def test_segments_are_a_kmeans_fixed_point(spark, small_dir):
    seg = plans.customer_segments(spark, small_dir).toPandas()
    feats = layers.feature_table(spark, small_dir)
    rows = feats
    for c in models.SEGMENT_MEASURES:
        rows = rows.where(F.col(c).isNotNull())
    z = models.standardise(rows.select("customer_id", *models.SEGMENT_MEASURES), models.SEGMENT_MEASURES).toPandas()
    zcols = [f"z_{c}" for c in models.SEGMENT_MEASURES]
    m = z.merge(seg, on="customer_id")
    assert len(m) == len(z) == len(seg)
    assert set(m.segment) <= set(range(12))
    centres = m.groupby("segment")[zcols].mean()
    x = m[zcols].to_numpy()
    d = np.sqrt(((x[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2))
    own = d[np.arange(len(m)), [list(centres.index).index(s) for s in m.segment]]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-9)
    assert np.allclose(own, m.distance.to_numpy(), rtol=1e-6, atol=1e-9)


_ON_EXECUTORS = """
import sys
from pyspark.sql import SparkSession, functions as F
from wealthscope.operators import models
spark = (
    SparkSession.builder.master("local-cluster[3,1,1024]")
    .config("spark.ui.enabled", "false")
    .config("spark.driver.host", "127.0.0.1")
    .config("spark.checkpoint.dir", sys.argv[1] + "/checkpoints")
    .config("spark.local.dir", sys.argv[1] + "/local")
    .getOrCreate()
)
spark.sparkContext.setCheckpointDir(sys.argv[1] + "/checkpoints")
group = F.col("id") % 12
rows = spark.range(0, 6000, 1, 12).select(
    F.col("id").cast("string").alias("customer_id"), *[(group * (i + 3) % 13 + F.randn(i) / 9).alias(c) for i, c in enumerate(models.SEGMENT_MEASURES)]
)
segments = models.customer_segments(rows, runs=1)
print("segmented", segments.count())
tiers = rows.withColumns({"customer_tier": F.lit("-"), "is_at_risk": F.lit(0)})
print("profiled", models.segment_profiles(segments, tiers).agg(F.sum("customers")).first()[0])
spark.stop()
"""


def test_churn_probability_is_bounded_and_learns(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    probs = plans.churn_probability(spark, d)
    stats = probs.agg(F.count("*").alias("n"), F.count("churn_probability").alias("nn"), F.min("churn_probability").alias("lo"), F.max("churn_probability").alias("hi")).first()
    assert stats.n == stats.nn == layers.feature_table(spark, d).count()
    assert 0.0 <= stats.lo and stats.hi <= 1.0
    # held-out check on the larger tables, where a fifth of the labels is enough
    # to measure AUC and calibration: train on four fifths, score the rest
    big = os.path.join(data_root, "sf0.1")
    prepared = models.churn_inputs(layers.feature_table(spark, big))
    labels = spark.read.parquet(os.path.join(big, "churn_labels.parquet")).select("customer_id", "churned")
    train, test = prepared.join(labels, "customer_id").randomSplit([0.8, 0.2], seed=11)
    scored = models.fit_churn_model(train).transform(test.withColumn("churned", F.col("churned").cast("double")))
    auc = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="probability").evaluate(scored)
    calib = scored.agg(F.avg(vector_to_array("probability")[1]).alias("p"), F.avg("churned").alias("y")).first()
    assert auc >= 0.62
    assert abs(calib.p - calib.y) <= 0.05


def test_lifetime_value_is_annual_value_times_expected_life(spark, small_dir):
    out = plans.lifetime_value(spark, small_dir).toPandas()
    assert out.customer_id.is_unique
    assert np.allclose(out.lifetime_value, out.annual_value * out.expected_years)
    assert (out.expected_years > 0).all() and (out.yearly_retention <= 1).all()


def test_segment_profiles_add_up(spark, small_dir):
    prof = plans.segment_profiles(spark, small_dir).toPandas()
    assert prof.segment.is_unique and set(prof.segment) <= set(range(12))
    assert np.isclose(prof.share.sum(), 100.0)
    assert ((prof.vip_percent >= 0) & (prof.vip_percent <= 100)).all()
