"""Panel, campaign, history and catalog features on small rows that the tests make up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wealthscope import schemas
from wealthscope.operators import asof, campaigns, history, insights, panel
from wealthscope.plans import campaigns as campaign_plans
from wealthscope.plans import contacts, incremental, jobs
from wealthscope.plans import panel as panel_plans
from wealthscope.sources import catalog, io, workspace
from wealthscope.streaming import corrections

UTC = dt.timezone.utc


def at(month, day, hour=0, year=2025):
    return dt.datetime(year, month, day, hour, tzinfo=UTC)


# --- CSV and catalog ---------------------------------------------------------------------------

AWKWARD = ["", " padded ", "\ttab", 'a "quoted" one', "comma, here", "line\nbreak", "both\r\nends", "back\\slash\\", '"', "NULL", "\\N", "乐", None]


def test_csv_keeps_every_text_and_finds_columns_by_name(spark, tmp_path):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(zip(AWKWARD, AWKWARD[::-1]))], "i int, a string, b string")
    io.write_csv(rows.select("b", "i", "a"), f"{tmp_path}/out")
    assert sorted(io.read_csv(spark, f"{tmp_path}/out", rows.schema).collect()) == sorted(rows.collect())


def raw_tables(spark, n=40):
    base = spark.range(n).select(*[F.concat(F.lit(f"{c} "), "id").alias(c) for c in schemas.BASE_COLUMNS])
    behavior = spark.range(n).select(*[F.when(F.col("id") > 3, F.concat(F.lit(" "), "id")).alias(c) for c in schemas.BEHAVIOR_COLUMNS if c != "stat_month"], F.lit("").alias("stat_month"))
    return base, behavior


def test_csv_job_replaces_both_tables_and_needs_both_exports(spark, tmp_path):
    base, behavior = raw_tables(spark)
    db = workspace.catalog_name("cleaned_db")
    for run, rows in enumerate((behavior, behavior.where("id is null"))):
        io.write_csv(base, f"{tmp_path}/{run}/base")
        io.write_csv(rows.select(*reversed(rows.columns)), f"{tmp_path}/{run}/behavior")
        jobs.run_csv_cleansing(spark, f"{tmp_path}/{run}/base", f"{tmp_path}/{run}/behavior", db, f"{tmp_path}/{run}/out")
        assert spark.table(f"{db}.cleaned_customer_behavior").count() == (37, 1)[run]
        assert {r.stat_month for r in spark.table(f"{db}.cleaned_customer_behavior").collect()} == {""}
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        jobs.run_csv_cleansing(spark, f"{tmp_path}/0/base", f"{tmp_path}/missing", db, f"{tmp_path}/2/out")
    assert not io.exists(spark, f"{tmp_path}/2/out") and spark.table(f"{db}.cleaned_customer_behavior").count() == 1


def test_second_crawl_takes_new_columns_and_keeps_removed_ones(spark, tmp_path):
    name = workspace.catalog_name("crawled")
    spark.createDataFrame([("1", "x", 1.0)], "a string, b string, c double").write.parquet(f"{tmp_path}/1")
    spark.createDataFrame([(2.5, 3, 1), (2.0, None, 7)], "c double, a int, d int").write.parquet(f"{tmp_path}/2")
    catalog.discover_table(spark, f"{tmp_path}/1", "parquet", name)
    for _ in range(2):
        table = catalog.discover_table(spark, f"{tmp_path}/2", "parquet", name)
        assert table.schema.simpleString() == "struct<a:int,b:string,c:double,d:int>"
        assert sorted(map(str, table.collect())) == sorted(map(str, table.sparkSession.createDataFrame([(3, None, 2.5, 1), (None, None, 2.0, 7)], table.schema).collect()))
    assert io.exists(spark, f"{tmp_path}/1/_SUCCESS")


def test_catalog_lists_the_partition_column_of_the_files(spark, small_dir):
    listed = {r.table_name: r for r in incremental.catalog_discovery(spark, small_dir).collect()}
    assert listed["cleaned_customer_behavior"].partition_columns == "month"
    assert listed["cleaned_customer_behavior"].partitions > 12 and listed["raw_customer_base"].partitions == 0


def test_schema_update_reports_every_column(spark, small_dir):
    got = {r.column_name: r for r in incremental.catalog_schema_update(spark, small_dir).collect()}
    rows = io.read_table(spark, small_dir, "customer_behavior_delta")
    assert (got["asset_level"].change, got["asset_level"].non_null) == ("removed", 0)
    assert (got["updated_at"].change, got["updated_at"].data_type) == ("added", "timestamp")
    assert (got["app_login_count"].change, got["app_login_count"].data_type) == ("retyped", "int")
    assert got["id"].change == "kept" and got["id"].non_null == rows.where("id is not null").count()


# --- as-of joins and campaigns -----------------------------------------------------------------


def test_latest_fact_matches_a_search(spark):
    r = random.Random(1)
    key = lambda: r.choice(["hot"] * 6 + ["a", "b", None])
    rows = [(i, key(), r.choice([None, *range(-50, 300)])) for i in range(400)]
    facts = [(key(), r.randrange(-50, 300), r.randrange(9)) for _ in range(150)]
    got = asof.attach_latest(spark.createDataFrame(rows, "i int, k string, t long"), spark.createDataFrame(facts, "k string, t long, v int"), "k", "t", ["v"], width=20)
    best = lambda k, t: max(((ft, v) for fk, ft, v in facts if fk == k and t is not None and k is not None and ft <= t), default=None)
    assert {x.i: x.latest and tuple(x.latest) for x in got.collect()} == {i: best(k, t) for i, k, t in rows}


CAMPAIGNS = "campaign_id long, product string, channel string, fixed_cost double"
CONTACTS = "contact_id long, campaign_id long, customer_id string, contacted_at timestamp, contact_result string, contact_cost double"
ORDERS = "order_id long, customer_id string, order_ts timestamp, amount double, status string"


def campaign_tables(spark):
    registered = [(1, "fund", "app", 10.0), (2, "fund", None, None), (3, None, "web", 5.0)]
    made = [
        (1, 1, "a ", at(1, 1), "成功", 4.0), (1, 1, "a ", at(1, 1), "成功", 4.0), (2, 2, "a", at(1, 11), " 成功", 2.0),
        (3, 1, "b", at(1, 1), "拒绝", 1.0), (4, 9, "b", at(1, 1), "成功", 1.0), (5, 2, "c", at(3, 1), None, None),
    ]
    sales = [
        (1, "a", at(1, 5), 50.0, "completed"), (1, "a", at(1, 5), 50.0, "completed"), (2, " a", at(1, 12), 30.0, None), (3, "a", at(1, 13), -5.0, "refunded"),
        (4, "a", at(1, 14), 99.0, "cancelled"), (5, "a", at(2, 10), 70.0, "completed"), (6, "a", at(2, 10, 1), 7.0, "completed"), (7, "b", at(1, 2), 8.0, "completed"),
    ]
    return spark.createDataFrame(registered, CAMPAIGNS), spark.createDataFrame(made, CONTACTS), spark.createDataFrame(sales, ORDERS)


def test_revenue_goes_to_the_latest_success_before_an_order(spark):
    got = {r.campaign_id: r for r in campaigns.campaign_return(*campaign_tables(spark)).collect()}
    assert {k: (r.contacts, r.successes, r.cost, r.attributed_orders, r.attributed_revenue) for k, r in got.items()} == {
        1: (2, 1, 15.0, 1, 50.0), 2: (2, 1, 2.0, 2, 25.0), 3: (0, 0, 5.0, 0, 0.0)
    }
    assert got[2].return_on_cost == 11.5


def test_funnel_includes_both_ends_of_the_purchase_window(spark):
    registered, made, sales = campaign_tables(spark)
    counts = lambda orders: {(r.channel, r.stage): r.leads for r in campaigns.conversion_funnel(registered, made, orders).collect()}
    late = sales.where("order_id = 5")  # exactly 30 days after the second success
    assert counts(late)[(None, "purchased")] == 1 and counts(late)[("app", "purchased")] == 0
    assert counts(sales.where("order_id = 6"))[(None, "purchased")] == 0
    assert [counts(sales)[("app", s)] for s in campaigns.STAGES] == [2, 2, 1, 1, 1]
    assert [counts(sales.limit(0))[(None, s)] for s in campaigns.STAGES] == [2, 1, 1, 1, 0]


def test_marketing_targets_keep_all_recommendations(spark, small_dir):
    from wealthscope.plans import scoring

    same = ["customer_id", "product", "priority", "score"]
    got = campaign_plans.marketing_targets(spark, small_dir)
    assert sorted(got.select(*same).collect()) == sorted(scoring.product_recommendations(spark, small_dir).select(*same).collect())
    assert got.groupBy("product").agg(F.count_distinct("best_hour").alias("n")).where("n > 1").count() == 0


# --- panel ----------------------------------------------------------------------------------------


def test_gaps_are_filled_from_earlier_months_only(spark):
    columns = ", ".join(f"{c} double" for c in panel.HOLDINGS)
    row = lambda k, month, value, result=None: (k, month, value, *[1.0] * (len(panel.HOLDINGS) - 1), result)
    rows = [row("a", "2024-11", None), row("a", "2024-12", -5.0, "成功"), row("a", "2025-02", None), row("a", "2025-03", 7.0), row("b", "2025-01", 1.0), row("b", "2025/02", 2.0), row(None, "2025-01", 3.0)]
    df = spark.createDataFrame(rows, f"customer_id string, stat_month string, {columns}, contact_result string")
    got = {(r.customer_id, r.stat_month): (r.month_present, r.total_assets, r.contact_result) for r in panel.fill_gaps(df).collect()}
    assert got == {
        ("a", "2024-11"): (True, None, ""), ("a", "2024-12"): (True, -5.0, "成功"), ("a", "2025-01"): (False, -5.0, ""),
        ("a", "2025-02"): (True, -5.0, ""), ("a", "2025-03"): (True, 7.0, ""), ("b", "2025-01"): (True, 1.0, ""),
    }


def test_training_rows_know_nothing_of_the_outcome_window(spark, small_dir):
    labels, orders = (io.read_table(spark, small_dir, t) for t in ("churn_labels", "customer_orders"))
    months = panel_plans.layers.cleaned_behavior(spark, small_dir)
    start = F.lit("2025-04-01").cast("timestamp")
    labels = labels.withColumn("observed_through", F.lit("2025-06"))
    everything = panel.churn_training_rows(labels, months, orders).collect()
    known = panel.churn_training_rows(labels, months.where("stat_month < '2025-04'"), orders.where(F.col("order_ts") < start)).collect()
    assert sorted(map(str, everything)) == sorted(map(str, known))
    assert any(r.purchases_90d for r in known) and any(r.login_change for r in known)
    odd = panel.churn_training_rows(labels.withColumn("observed_through", F.lit("soon")), months, orders).first()
    assert tuple(odd)[2:] == (None,) * 8


def test_monthly_summaries_merge_and_replace_only_their_month(spark, tmp_path):
    def rows(month, first, n):
        return spark.range(first, first + n).select(F.concat(F.lit("c"), "id").alias("customer_id"), F.lit(month).alias("stat_month"), F.col("id").cast("double").alias("total_assets"))

    store = f"{tmp_path}/summaries"
    for part in (rows("2025-02", 5_000, 10_000), rows("2025-01", 0, 3), rows("none", 0, 5), rows("2025-01", 0, 10_000)):
        panel_plans.store_summaries(part, store)
    got = {r.stat_month: r for r in panel.summaries_to_date(spark.read.schema(panel_plans.SUMMARY_SCHEMA).parquet(store)).collect()}
    assert {k: r.rows for k, r in got.items()} == {"2025-01": 10_000, "2025-02": 10_000}
    assert got["2025-02"].customers_to_date == pytest.approx(15_000, rel=0.05) and got["2025-01"].customers_to_date == pytest.approx(10_000, rel=0.05)
    assert abs(got["2025-02"].median_assets_to_date - 7_500) <= 100 and abs(got["2025-01"].median_assets - 5_000) <= 100


def test_drilldown_levels_add_up_and_nulls_are_groups(spark):
    schema = "branch_name string, customer_tier string, activity_type string, total_assets double, is_at_risk int, customer_value_score double"
    rows = [("x", "t", "a", 1.0, 1, 10.0), ("x", None, None, None, None, None), (None, None, None, 5.0, 0, 20.0), ("x", "t", "b", 2.0, 0, None)]
    got = insights.branch_drilldown(spark.createDataFrame(rows, schema)).collect()
    for level, groups in enumerate((1, 2, 3, 4)):
        own = [r for r in got if r.level == level]
        assert len(own) == groups and sum(r.customers for r in own) == 4 and sum(r.total_assets or 0 for r in own) == 8.0
    assert [tuple(r) for r in insights.branch_drilldown(spark.createDataFrame([], schema)).collect()] == [(0, None, None, None, 0, None, 0, None)]


# --- history and streamed corrections ----------------------------------------------------------


def test_a_late_version_splits_a_period_and_repeats_change_nothing(spark, tmp_path):
    schema = "customer_id string, name string, email string, phone string, updated_at timestamp, year int, month int, day int"
    day = lambda d, *rows: spark.createDataFrame([(*r, 2025, 6, d) for r in rows], schema)
    first = day(1, ("a ", "n", "old", None, at(6, 1)), ("a", "n", "old", None, at(6, 9)))
    late = day(2, ("a", "n", "new", None, at(6, 5)), ("b", None, None, None, at(6, 5)))
    store, days = f"{tmp_path}/h", [dt.date(2025, 6, d) for d in (1, 2)]
    versions = contacts.load_history_day(spark, first, store, days[0], None)
    assert [(r.email, r.valid_to) for r in history.periods(versions).collect()] == [("old", None)]
    for _ in range(2):
        versions = contacts.load_history_day(spark, late, store, days[1], days[0])
    again = contacts.load_history_day(spark, late, store, dt.date(2025, 6, 3), days[1])
    for state in (versions, again):
        got = history.periods(state).where("customer_id = 'a'").orderBy("valid_from").collect()
        assert [r.email for r in got] == ["old", "new", "old"] and [r.is_current for r in got] == [False, False, True]
        assert [r.valid_to for r in got[:2]] == [r.valid_from for r in got[1:]]


def test_streamed_corrections_survive_restarts_and_any_order(spark, small_dir, tmp_path):
    delta = io.read_table(spark, small_dir, "customer_behavior_delta")
    months = panel_plans.layers.cleaned_behavior(spark, small_dir)
    source = f"{tmp_path}/in"
    newest_first = delta.orderBy(F.col("updated_at").desc()).collect()
    parts = [newest_first[k::3] for k in range(3)] + [newest_first[:20]]  # the last one repeats some
    for part in parts:
        spark.createDataFrame(part, delta.schema).coalesce(1).write.mode("append").parquet(source)
        got = corrections.apply_corrections(spark, months, source, delta.schema, f"{tmp_path}/panel", f"{tmp_path}/state", max_files_per_trigger=1)
    compared = ["customer_id", "stat_month", "updated_at", "preferred_channel"]
    expected = incremental.merged_panel(spark, small_dir).select(*compared[:3])
    assert sorted(map(str, got.select(*compared[:3]).collect())) == sorted(map(str, expected.collect()))
