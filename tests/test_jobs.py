import os
import tempfile

import pytest

from wealthscope import schemas
from wealthscope.operators.quality import EmptyInputError
from wealthscope.plans import jobs, layers


def test_cleansing_writes_the_cleaned_layer(spark, small_dir):
    out = tempfile.mkdtemp(prefix="clean-")
    run = jobs.run_cleansing(spark, layers.raw_base(spark, small_dir), layers.raw_behavior(spark, small_dir), out)
    assert any(f.endswith(".parquet") for f in os.listdir(run.base_path))
    months = [d for d in os.listdir(run.behavior_path) if d.startswith("month=")]
    assert len(months) >= 12
    report = {(r.table_name, r.metric): r.value for r in run.report.collect()}
    assert report[("customer_base", "output_rows")] == run.cleaned_base.count()
    assert report[("customer_behavior", "output_rows")] == run.cleaned_behavior.count()
    assert run.cleaned_behavior.columns == list(schemas.CLEAN_BEHAVIOR_COLUMNS)


def test_scoring_runs_only_after_cleansing_succeeded(spark, small_dir):
    out = tempfile.mkdtemp(prefix="batch-")
    empty = spark.createDataFrame([], schemas.RAW_BEHAVIOR_SCHEMA)
    with pytest.raises(EmptyInputError):
        jobs.run_daily_batch(spark, layers.raw_base(spark, small_dir), empty, out)
    assert not os.path.exists(os.path.join(out, "features"))


def test_daily_batch_returns_six_metrics(spark, small_dir):
    out = tempfile.mkdtemp(prefix="batch-")
    clean, feats, metrics = jobs.run_daily_batch(spark, layers.raw_base(spark, small_dir), layers.raw_behavior(spark, small_dir), out)
    got = {r.metric: r.value for r in metrics.collect()}
    assert set(got) == {
        "CustomerBaseRows",
        "CustomerBehaviorRows",
        "ContactResultMissingRate",
        "TotalCustomersWithFeatures",
        "VIPCustomersCount",
        "AtRiskCustomersCount",
    }
    assert got["TotalCustomersWithFeatures"] == got["CustomerBaseRows"] == feats.features.count()
    assert os.path.isdir(os.path.join(out, "metrics"))
