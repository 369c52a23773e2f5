"""Statistical profiles: summaries, frequencies, histograms, correlations, bands and KPIs.

Wide inputs are turned into long ``(column_name, value)`` rows so that one
shuffle serves every column; no input rows are collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wealthscope import config as C
from wealthscope.functions import expressions as X
from wealthscope.operators import relational as R
from wealthscope.operators.cleansing import bin_values
from wealthscope.sources.workspace import staged


def _numeric_long(df: DataFrame, cols: Sequence[str], table_name: str | None = None) -> DataFrame:
    """(table_name?, column_name, value double) for non-null values; NaN becomes null."""
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("value"))
                    for c in cols
                ]
            )
        ).alias("_s")
    ).select("_s.column_name", "_s.value")
    if table_name is not None:
        stacked = stacked.select(F.lit(table_name).alias("table_name"), "column_name", "value")
    return stacked


def describe(df: DataFrame, cols: Sequence[str], table_name: str, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, p25, median, p75, max per column, over non-null values.

    With ``exact`` the quartiles interpolate linearly between order statistics;
    otherwise they are approximate actual values within ``1 / accuracy`` of the rank.
    """
    return describe_tables([(df, cols, table_name)], exact, accuracy)


def describe_tables(specs, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """:func:`describe` for several ``(df, columns, table_name)`` inputs in one plan.

    All inputs become one long (table, column, value) table.  In exact mode it
    is combined map-side into one row per distinct value with its count, and
    these rows are written once; the moments (two passes: mean, then squared
    deviations) and the rank blocks of the quartiles are computed from them, so a
    flag column's two values never gather a column's rows in one task.
    """
    groups = ["table_name", "column_name"]
    long = None
    for df, cols, name in specs:
        part = _numeric_long(df, cols, name)
        long = part if long is None else long.unionByName(part)
    spark = specs[0][0].sparkSession
    names = spark.createDataFrame([(n, c) for _, cols, n in specs for c in cols], "table_name string, column_name string")
    if exact:
        comp = long.where(F.col("value").isNotNull()).groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("_cnt"))
        comp = staged(comp, "value_counts")
        first = comp.groupBy(*groups).agg(
            F.sum("_cnt").alias("count"),
            (F.sum(F.col("value") * F.col("_cnt")) / F.sum("_cnt")).alias("mean"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        # one row per measured column: a proven small side
        dev = (
            comp.join(F.broadcast(first.select(*groups, F.col("mean").alias("_m"))), groups)
            .groupBy(*groups)
            .agg(F.sum(F.col("_cnt") * (F.col("value") - F.col("_m")) * (F.col("value") - F.col("_m"))).alias("_ss"))
        )
        moments = first.join(dev, groups).withColumn(
            "std", F.when(F.col("count") >= 2, F.sqrt(F.col("_ss") / (F.col("count") - 1)))
        )
        quarts = R.quantiles_from_blocks(
            R.counted_blocks(comp, "value", groups), "value", [0.25, 0.5, 0.75], groups, ["p25", "median", "p75"]
        )
    else:
        moments = long.groupBy(*groups).agg(
            F.count("value").alias("count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
        quarts = long.groupBy(*groups).agg(q.alias("_q")).select(
            *groups, F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("p75")
        )
    out = names.join(moments, groups, "left").join(quarts, groups, "left")
    return out.select(
        "table_name",
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.col("mean").cast("double").alias("mean"),
        "std",
        "min",
        "p25",
        "median",
        "p75",
        "max",
    )


def quantiles(df: DataFrame, col: str, probs: Sequence[float], exact: bool = False, accuracy: int = 10_000) -> DataFrame:
    """One row of quantiles of ``col``: approximate actual values (within
    ``1 / accuracy`` of the rank) by default, or exact linear interpolation."""
    names = [f"q{int(round(p * 100))}" for p in probs]
    if exact:
        return R.exact_quantiles(df, col, probs, names=names)
    q = F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy)
    return df.agg(q.alias("_q")).select(*[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, share and rank of each non-null value per column (rank ties by value)."""
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("_s")
    ).select("_s.column_name", "_s.value")
    counts = stacked.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w_total = Window.partitionBy("column_name")
    w_rank = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.select(
        "column_name",
        "value",
        "count",
        (F.col("count") / F.sum("count").over(w_total)).alias("share"),
        F.row_number().over(w_rank).alias("rank"),
    )


def histogram(df: DataFrame, bins_by_col: dict[str, int]) -> DataFrame:
    """Equal-width bins from min to max (last bin closed); empty bins give 0.
    A constant column is widened by 0.5 each way."""
    cols = list(bins_by_col)
    long = _numeric_long(df, cols).where(F.col("value").isNotNull())
    nbins = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(bins_by_col[c]))])
    ranges = long.groupBy("column_name").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    ranges = ranges.select(
        "column_name",
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
        nbins[F.col("column_name")].alias("_n"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_n"))
    # ranges has one row per column: a proven small side.
    binned = long.join(F.broadcast(ranges), "column_name").select(
        "column_name",
        F.least(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")).cast("int"), F.col("_n") - 1).alias("bin"),
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("column_name", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("bin"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def group_mean(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Mean of ``value`` and row count per non-null ``key``, ranked by mean descending."""
    g = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(value).alias(name), F.count(F.lit(1)).alias("customers"))
    return R.rank_rows(g, [F.col(name).desc_nulls_last(), F.col(key).asc()])


def product_holding(snapshot: DataFrame) -> DataFrame:
    """Holders of each product and their percent of all snapshot rows."""
    agg = snapshot.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(f"{p}_flag") == 1).alias(p) for p in C.PRODUCTS]
    )
    long = agg.unpivot(["_n"], list(C.PRODUCTS), "product", "holders")
    return long.select("product", F.col("holders").cast("bigint"), X.percent("holders", "_n").alias("holding_percent"))


def balance_stats(snapshot: DataFrame) -> DataFrame:
    """Mean, exact median and count above zero of each balance."""
    long = _numeric_long(snapshot, C.BALANCE_COLUMNS)
    moments = long.groupBy("column_name").agg(
        F.avg("value").alias("mean"), F.count_if(F.col("value") > 0).alias("positive_count")
    )
    med = R.exact_quantiles(long, "value", [0.5], ["column_name"], ["median"])
    names = snapshot.sparkSession.createDataFrame([(c,) for c in C.BALANCE_COLUMNS], "column_name string")
    return (
        names.join(moments, "column_name", "left")
        .join(med, "column_name", "left")
        .select(
            F.col("column_name").alias("balance"),
            "mean",
            "median",
            F.coalesce(F.col("positive_count"), F.lit(0)).cast("bigint").alias("positive_count"),
        )
    )


def product_count_profile(snapshot: DataFrame) -> DataFrame:
    """Customers and mean assets per stored product count, with the overall mean count."""
    overall = snapshot.agg(F.avg("product_count").alias("overall_avg_product_count"))
    groups = (
        snapshot.where(F.col("product_count").isNotNull())
        .groupBy("product_count")
        .agg(F.count(F.lit(1)).alias("customers"), F.avg("total_assets").alias("avg_total_assets"))
    )
    return R.attach_scalars(groups, overall)


def contact_outcomes(snapshot: DataFrame) -> DataFrame:
    """Count and percent of each non-null contact result, over results and over rows."""
    totals = snapshot.agg(
        F.count(F.lit(1)).alias("_rows"), F.count("contact_result").alias("_results")
    )
    counts = snapshot.where(F.col("contact_result").isNotNull()).groupBy("contact_result").agg(
        F.count(F.lit(1)).alias("count")
    )
    return R.attach_scalars(counts, totals).select(
        "contact_result",
        "count",
        X.percent("count", "_results").alias("percent_of_results"),
        X.percent("count", "_rows").alias("percent_of_rows"),
    )


def login_activity(snapshot: DataFrame) -> DataFrame:
    """Customers with zero logins, the rest (null included) and the mean login count."""
    agg = snapshot.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("app_login_count") == 0).alias("zero_login_customers"),
        F.avg("app_login_count").alias("avg_logins"),
    )
    return agg.select(
        "zero_login_customers",
        X.percent("zero_login_customers", "_n").alias("zero_login_percent"),
        (F.col("_n") - F.col("zero_login_customers")).alias("other_customers"),
        X.percent(F.col("_n") - F.col("zero_login_customers"), "_n").alias("other_percent"),
        "avg_logins",
    )


# Band labels of the exploratory report, in order.
LOGIN_BANDS = ("未登录", "低(1-5次)", "中(6-10次)", "高(11-20次)", "非常高(20次以上)")
LOGIN_EDGES = (-1.0, 0.0, 5.0, 10.0, 20.0, float("inf"))
INCOME_BANDS = ("<1万", "1-2万", "2-3万", "3-5万", "5万以上")
INCOME_EDGES = (0.0, 10_000.0, 20_000.0, 30_000.0, 50_000.0, float("inf"))
AGE_BANDS = ("<25岁", "25-35岁", "35-45岁", "45-55岁", "55岁以上")
AGE_EDGES = (0.0, 25.0, 35.0, 45.0, 55.0, 100.0)


def _band_list(spark, labels: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(lab, i + 1) for i, lab in enumerate(labels)], "band string, band_order int")


def login_bands(snapshot: DataFrame) -> DataFrame:
    """Customers per right-closed login band; all five bands, empty ones with 0."""
    binned = bin_values(snapshot, "app_login_count", LOGIN_EDGES, LOGIN_BANDS, "band", "band_order")
    counts = binned.where(F.col("band").isNotNull()).groupBy("band", "band_order").agg(F.count(F.lit(1)).alias("customers"))
    return _band_list(snapshot.sparkSession, LOGIN_BANDS).join(counts, ["band", "band_order"], "left").select(
        "band", "band_order", F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers")
    )


def assets_by_band(joined: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str]) -> DataFrame:
    """Mean and non-null count of total assets per right-closed band of ``col``."""
    binned = bin_values(joined, col, edges, labels, "band", "band_order")
    agg = binned.where(F.col("band").isNotNull()).groupBy("band", "band_order").agg(
        F.avg("total_assets").alias("avg_total_assets"), F.count("total_assets").alias("asset_count")
    )
    return _band_list(joined.sparkSession, labels).join(agg, ["band", "band_order"], "left").select(
        "band", "band_order", "avg_total_assets", F.coalesce(F.col("asset_count"), F.lit(0)).cast("bigint").alias("asset_count")
    )


def city_profile(joined: DataFrame) -> DataFrame:
    return (
        joined.where(F.col("city_level").isNotNull())
        .groupBy("city_level")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("total_assets").alias("avg_total_assets"),
            F.avg("monthly_income").alias("avg_monthly_income"),
        )
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise non-null rows.

    Each row is exploded into its column pairs (i <= j) and the co-moments are
    aggregated per pair: one shuffle of at most one partial row per pair and
    task, and a handful of aggregate buffers that stay in generated code.  A
    zero variance or fewer than two rows gives null instead of an error.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("a"),
                        F.lit(b).alias("b"),
                        F.col(a).cast("double").alias("x"),
                        F.col(b).cast("double").alias("y"),
                    )
                    for a, b in pairs
                ]
            )
        ).alias("_p")
    ).select("_p.*")
    # regr_* skip rows where either side is null: pairwise deletion for free
    moments = stacked.groupBy("a", "b").agg(
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_count("y", "x").alias("n"),
    )
    names = literal_rows(df.sparkSession, [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    full = names.join(moments, ["a", "b"], "left")
    r = F.when(
        (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))),
    )
    # both orientations from the one aggregate; the diagonal once
    forward = F.struct(F.col("a").alias("column_a"), F.col("b").alias("column_b"))
    mirror = F.struct(F.col("b").alias("column_a"), F.col("a").alias("column_b"))
    oriented = full.select(
        F.explode(F.when(F.col("a") == F.col("b"), F.array(forward)).otherwise(F.array(forward, mirror))).alias("_o"),
        r.alias("correlation"),
    )
    return oriented.select("_o.column_a", "_o.column_b", "correlation")


def literal_rows(spark, structs) -> DataFrame:
    """A small table of literal rows built in the JVM (no data from Python)."""
    return spark.range(1).select(F.inline(F.array(*structs)))


def top_correlations(matrix: DataFrame, target: str = "total_assets", k: int = 10) -> DataFrame:
    """The k measures most positively correlated with ``target`` (signed, nulls last)."""
    rows = matrix.where((F.col("column_a") == target) & (F.col("column_b") != target)).select(
        F.col("column_b").alias("column_name"), "correlation"
    )
    return R.top_k(rows, [F.col("correlation").desc_nulls_last(), F.col("column_name").asc()], k)


def opportunity_summary(snapshot: DataFrame) -> DataFrame:
    """Non-holders of wealth, fund and insurance products; inactive app users,
    non-investors and high-net-worth customers."""
    agg = snapshot.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("financial_flag") == 1).alias("_fin"),
        F.count_if(F.col("fund_flag") == 1).alias("_fund"),
        F.count_if(F.col("insurance_flag") == 1).alias("_ins"),
        F.count_if(F.col("app_login_count") == 0).alias("no_login"),
        F.count_if(F.col("investment_monthly_count") == 0).alias("no_investment"),
        F.count_if(F.col("total_assets") >= 1_000_000).alias("high_net_worth"),
    )
    gaps = agg.select(
        "_n",
        (F.col("_n") - F.col("_fin")).alias("financial_gap"),
        (F.col("_n") - F.col("_fund")).alias("fund_gap"),
        (F.col("_n") - F.col("_ins")).alias("insurance_gap"),
        "no_login",
        "no_investment",
        "high_net_worth",
    )
    names = ["financial_gap", "fund_gap", "insurance_gap", "no_login", "no_investment", "high_net_worth"]
    long = gaps.unpivot(["_n"], names, "opportunity", "customers")
    return long.select("opportunity", F.col("customers").cast("bigint"), X.percent("customers", "_n").alias("percent"))


def asset_mix(snapshot: DataFrame) -> DataFrame:
    """Per product: mean balance, share of all balances and holding percent."""
    agg = snapshot.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(f"{p}_balance").alias(f"mean_{p}") for p in C.PRODUCTS],
        *[F.sum(f"{p}_balance").alias(f"sum_{p}") for p in C.PRODUCTS],
        *[F.count_if(F.col(f"{p}_flag") == 1).alias(f"hold_{p}") for p in C.PRODUCTS],
    )
    total = None
    for p in C.PRODUCTS:
        s = F.coalesce(F.col(f"sum_{p}"), F.lit(0.0))
        total = s if total is None else total + s
    rows = F.array(
        *[
            F.struct(
                F.lit(p).alias("product"),
                F.col(f"mean_{p}").alias("mean_balance"),
                F.when(total != 0, F.coalesce(F.col(f"sum_{p}"), F.lit(0.0)) / total * 100.0).alias("balance_share"),
                X.percent(f"hold_{p}", "_n").alias("holding_percent"),
            )
            for p in C.PRODUCTS
        ]
    )
    return agg.select(F.explode(rows).alias("_r")).select("_r.*")


def asset_level_profile(snapshot: DataFrame) -> DataFrame:
    """Share of customers and of assets per asset level recomputed from total assets."""
    from wealthscope.operators.insights import asset_level, asset_level_order

    rows = snapshot.where(F.col("total_assets").isNotNull()).select(
        asset_level().alias("asset_level"), asset_level_order().alias("level_order"), "total_assets"
    )
    totals = rows.agg(F.count(F.lit(1)).alias("_n"), F.sum("total_assets").alias("_sum"))
    per = rows.groupBy("asset_level", "level_order").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_assets").alias("_s")
    )
    levels = snapshot.sparkSession.createDataFrame(
        [(label, i + 1) for i, (label, _) in enumerate(C.ASSET_LEVELS)], "asset_level string, level_order int"
    )
    full = levels.join(per, ["asset_level", "level_order"], "left")
    return R.attach_scalars(full, totals).select(
        "asset_level",
        "level_order",
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        X.percent(F.coalesce(F.col("customers"), F.lit(0)), "_n").alias("customer_share"),
        F.when(F.col("_sum") != 0, F.coalesce(F.col("_s"), F.lit(0.0)) / F.col("_sum") * 100.0).alias("asset_share"),
    )


def opening_cohorts(base: DataFrame) -> DataFrame:
    """Accounts opened per year, share of dated accounts, running total.

    The running total is a window over the yearly counts (one row per year).
    """
    per = base.where(F.col("open_account_year").isNotNull()).groupBy("open_account_year").agg(
        F.count(F.lit(1)).alias("accounts")
    )
    w_all = Window.partitionBy(F.lit(1))
    w_cum = Window.orderBy("open_account_year").rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        "open_account_year",
        "accounts",
        (F.col("accounts") / F.sum("accounts").over(w_all) * 100.0).alias("share"),
        F.sum("accounts").over(w_cum).alias("cumulative_accounts"),
    )


def assets_by_login_count(snapshot: DataFrame, k: int = 20) -> DataFrame:
    """Mean total assets for the k smallest distinct login counts."""
    g = snapshot.where(F.col("app_login_count").isNotNull()).groupBy("app_login_count").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("total_assets").alias("avg_total_assets")
    )
    return g.orderBy("app_login_count").limit(k)


#: The snapshot's columns that the KPIs are computed from.
KPI_COLUMNS = (
    "customer_id",
    "total_assets",
    "app_login_count",
    "investment_monthly_count",
    *[f"{p}_flag" for p in C.PRODUCTS],
    "product_count",
    "credit_card_monthly_expense",
    "contact_result",
)


def kpi_summary(base: DataFrame, behavior: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Headline KPIs as (metric, value) rows: one aggregate per input plus the exact median.

    ``behavior`` is only counted: one row per customer-month, with any columns.  ``base``
    and ``snapshot`` hold one row per customer.
    """
    seen = snapshot.where(F.col("customer_id").isNotNull()).select("customer_id", F.lit(1).alias("_seen"))
    b = base.join(seen, "customer_id", "left").agg(
        F.count(F.lit(1)).cast("double").alias("customers"),
        F.avg("age").alias("mean_age"),
        F.count_if(F.col("gender") == "男").cast("double").alias("male_customers"),
        F.count_if(F.col("gender") == "女").cast("double").alias("female_customers"),
        F.avg("monthly_income").alias("mean_income"),
        F.max("monthly_income").alias("max_income"),
        F.count("_seen").cast("double").alias("customers_with_behavior"),
    )
    h = behavior.agg(F.count(F.lit(1)).cast("double").alias("behavior_rows"))
    s = snapshot.agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("total_assets").alias("mean_assets"),
        F.max("total_assets").alias("max_assets"),
        F.count_if(F.col("total_assets") >= 1_000_000).alias("_hnw"),
        F.count_if(F.col("app_login_count") > 0).alias("_app"),
        F.count_if(F.col("investment_monthly_count") > 0).alias("_inv"),
        *[F.count_if(F.col(f"{p}_flag") == 1).alias(f"_{p}") for p in C.PRODUCTS],
        F.avg("product_count").alias("mean_product_count"),
        F.avg("app_login_count").alias("mean_logins"),
        F.avg("credit_card_monthly_expense").alias("mean_card_spend"),
        F.count_if(F.col("contact_result") == C.CONTACT_SUCCESS).alias("_success"),
    ).select(
        F.col("_n").cast("double").alias("snapshot_customers"),
        "mean_assets",
        "max_assets",
        F.col("_hnw").cast("double").alias("hnw_customers"),
        X.percent("_hnw", "_n").alias("hnw_share"),
        F.col("_app").cast("double").alias("active_app_customers"),
        X.percent("_app", "_n").alias("active_app_share"),
        F.col("_inv").cast("double").alias("investing_customers"),
        X.percent("_inv", "_n").alias("investing_share"),
        *[X.percent(f"_{p}", "_n").alias(f"{p}_rate") for p in C.PRODUCTS],
        "mean_product_count",
        "mean_logins",
        "mean_card_spend",
        X.percent("_success", "_n").alias("success_rate"),
    )
    med = R.exact_quantiles(snapshot, "total_assets", [0.5], names=["median_assets"])
    wide = R.attach_scalars(R.attach_scalars(R.attach_scalars(b, h), s), med)
    names = [c for c in wide.columns]
    wide = wide.select(*[F.col(c).cast("double").alias(c) for c in names])
    return wide.unpivot([], names, "metric", "value")
