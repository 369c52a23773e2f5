import tempfile

import pytest
from pyspark.sql import functions as F

from wealthscope import schemas
from wealthscope.plans import cleansing, layers
from wealthscope.sources import io, workspace


def test_unreadable_table_aborts_with_its_name(spark):
    missing = tempfile.mkdtemp(prefix="nodata-")
    with pytest.raises(RuntimeError, match="customer_base_raw"):
        layers.raw_base(spark, missing)


def test_csv_export_round_trips_the_feature_table(spark, small_dir):
    exported = cleansing.features_csv_export(spark, small_dir)
    assert exported.columns == list(schemas.FEATURE_COLUMNS)
    feats = layers.feature_table(spark, small_dir)
    as_text = feats.select(*[F.col(c).cast("string").alias(c) for c in feats.columns])
    assert exported.count() == feats.count()
    keys = ["customer_id", "name", "customer_tier", "activity_type", "rfm_score"]
    a = sorted(tuple(r) for r in exported.select(*keys).collect())
    b = sorted(tuple(r) for r in as_text.select(*keys).collect())
    assert a == b


def test_publish_switches_only_after_the_write(spark):
    name = workspace.catalog_name("publish_test")
    first = spark.createDataFrame([(1,)], "v int")
    root = tempfile.mkdtemp(prefix="publish-")
    io.publish(spark, first, name, f"{root}/v1")
    assert [r.v for r in spark.table(name).collect()] == [1]
    io.publish(spark, spark.createDataFrame([(2,), (3,)], "v int"), name, f"{root}/v2")
    assert sorted(r.v for r in spark.table(name).collect()) == [2, 3]
    # the previous version is still on disk until its owner removes it
    assert [r.v for r in spark.read.parquet(f"{root}/v1").collect()] == [1]


def test_run_folders_live_under_the_checkpoint_dir(spark):
    a, b = workspace.run_dir(spark, "job"), workspace.run_dir(spark, "job")
    base = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_discover_table_and_run_sql(spark):
    from wealthscope.sources import catalog

    root = tempfile.mkdtemp(prefix="discover-")
    df = spark.createDataFrame([("2025-06", 1), ("2025-07", 2)], "stat_month string, v int")
    df.write.partitionBy("stat_month").parquet(f"{root}/t")
    name = workspace.catalog_name("cleaned_t")
    table = catalog.discover_table(spark, f"{root}/t", "parquet", name, ["stat_month"])
    assert sorted(r.v for r in table.collect()) == [1, 2]
    out = catalog.run_sql(spark, "SELECT sum(v) AS s FROM a", a=table)
    assert out.first().s == 3


def test_quantiles_exact_and_approximate(spark):
    from wealthscope.operators import profiling

    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "x double")
    assert tuple(profiling.quantiles(df, "x", [0.25, 0.5], exact=True).first()) == (1.75, 2.5)
    assert tuple(profiling.quantiles(df, "x", [0.25, 0.5]).first()) == (1.0, 2.0)
