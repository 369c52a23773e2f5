"""Ranks over many partitions, text at the edges of a cell, and orders without a status."""

import datetime as dt

from pyspark.sql import functions as F

from wealthscope.functions import expressions as X
from wealthscope.operators import contacts, models
from wealthscope.operators.relational import global_rank
from wealthscope.plans import jobs
from wealthscope.sources import io


def test_ranks_have_no_gaps_on_two_million_rows(spark, tmp_path):
    rows = spark.range(2_000_000).select((F.xxhash64("id") % 1000).alias("score"), "id", F.repeat(F.lit("x"), 20).alias("other"))
    path = io.write_parquet(global_rank(rows, [F.col("score").desc(), F.col("id").asc()]), f"{tmp_path}/ranked")
    got = spark.read.parquet(path)
    assert got.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first() == (1, 2_000_000, 2_000_000)
    samples = got.where("rank % 9973 = 0").orderBy("rank").select("score", "id").collect()
    assert samples == sorted(samples, key=lambda r: (-r.score, r.id))


def test_a_final_line_break_is_not_part_of_a_number_or_address(spark):
    row = spark.createDataFrame([("12\n", "13800000000\n", "a@b.com\n")], "n string, phone string, email string")
    got = row.select(X.parse_decimal("n"), contacts.clean_phone(), contacts.clean_email()).first()
    assert tuple(got) == (None, None, None)


def test_csv_keeps_outer_white_space(spark, tmp_path):
    rows = spark.createDataFrame([("\tC1 ", 'a "b", \\c\nd')], "customer_id string, note string")
    back = io.read_csv(spark, io.write_csv(rows, f"{tmp_path}/out"), rows.schema)
    assert back.collect() == rows.collect()


def test_blank_months_stay_blank(spark, tmp_path):
    rows = spark.createDataFrame([("a", ""), ("b", None), ("c", "2025-06")], "customer_id string, stat_month string")
    back = spark.read.parquet(jobs.write_cleaned_behavior(rows, f"{tmp_path}/panel")).drop("month")
    assert sorted(map(tuple, back.collect())) == [("a", ""), ("b", None), ("c", "2025-06")]


def test_orders_without_a_status_count(spark):
    features = spark.createDataFrame([("a", 24, 50)], "customer_id string, months_as_customer int, churn_risk_score int")
    day = dt.datetime(2025, 6, 1)
    orders = spark.createDataFrame(
        [(1, "a", day, 10.0, None), (2, "a", day, 5.0, "completed"), (3, "a", day, 99.0, "cancelled")],
        "order_id long, customer_id string, order_ts timestamp, amount double, status string",
    )
    got = models.lifetime_value(features, orders).first()
    assert (got.annual_value, got.expected_years, got.lifetime_value) == (15.0, 2.0, 30.0)
