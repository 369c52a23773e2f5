"""Exploratory profiles of the customer master, the behaviour panel and the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wealthscope import schemas
from wealthscope.operators import insights, profiling, relational
from wealthscope.plans import layers
from wealthscope.sources import workspace

HISTOGRAM_BINS = {
    "monthly_income": 40,
    "total_assets": 40,
    "credit_card_monthly_expense": 40,
    "age": 30,
    "deposit_balance": 30,
    "financial_balance": 30,
    "fund_balance": 30,
    "insurance_balance": 30,
    "app_login_count": 30,
    "app_financial_view_time": 30,
    "investment_monthly_count": 20,
    "app_product_compare_count": 20,
    "financial_repurchase_count": 15,
}
BASE_HISTOGRAM_COLUMNS = ("age", "monthly_income")


def _summaries(base: DataFrame, panel: DataFrame) -> DataFrame:
    """Exact summaries of a cleaned master and panel and of the panel's snapshot; reads the panel twice."""
    measures = schemas.BEHAVIOR_NUMERIC_COLUMNS
    return profiling.describe_tables(
        [
            (base, ["age", "monthly_income"], "customer_base"),
            (panel, measures, "customer_behavior"),
            (relational.latest_snapshot(panel), measures, "snapshot"),
        ]
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary statistics of the cleaned base, the cleaned panel and the snapshot."""
    panel = layers.cleaned_behavior(spark, data_dir).select("customer_id", "stat_month", *schemas.BEHAVIOR_NUMERIC_COLUMNS)
    return _summaries(layers.cleaned_base(spark, data_dir), workspace.staged(panel, "panel"))


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the cleaned panel with approximate quartiles (within 1% of rank)."""
    return profiling.describe(
        layers.cleaned_behavior(spark, data_dir), schemas.BEHAVIOR_NUMERIC_COLUMNS, "customer_behavior", exact=False, accuracy=1000
    ).drop("table_name")


def _frequencies(base: DataFrame, snapshot: DataFrame) -> DataFrame:
    groups = ["gender", "marriage_status", "city_level", "occupation_type", "lifecycle_stage"]
    return profiling.value_counts(base, groups).unionByName(profiling.value_counts(snapshot, ["asset_level"]))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency, share and rank of each demographic value and of the snapshot asset level."""
    return _frequencies(layers.cleaned_base(spark, data_dir), layers.snapshot(spark, data_dir))


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of the main numeric columns."""
    base_bins = {c: HISTOGRAM_BINS[c] for c in BASE_HISTOGRAM_COLUMNS}
    snap_bins = {c: n for c, n in HISTOGRAM_BINS.items() if c not in BASE_HISTOGRAM_COLUMNS}
    return profiling.histogram(layers.cleaned_base(spark, data_dir), base_bins).unionByName(
        profiling.histogram(layers.materialised_snapshot(spark, data_dir), snap_bins)
    )


def income_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly income per occupation sector, highest first."""
    return profiling.group_mean(layers.cleaned_base(spark, data_dir), "occupation_type", "monthly_income", "avg_income").select(
        "occupation_type", "avg_income", "customers", "rank"
    )


def product_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders of each product and their share of all snapshot customers."""
    return profiling.product_holding(layers.snapshot(spark, data_dir))


def balance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median and count of positive balances for each product."""
    return profiling.balance_stats(layers.materialised_snapshot(spark, data_dir))


def product_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and mean assets per number of products held, with the overall mean."""
    return profiling.product_count_profile(layers.snapshot(spark, data_dir))


def contact_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each contact result, over results and over all customers."""
    return profiling.contact_outcomes(layers.snapshot(spark, data_dir))


def login_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who never logged in to the app, the rest, and the mean login count."""
    return profiling.login_activity(layers.snapshot(spark, data_dir))


def login_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per app-login band of the latest month."""
    return profiling.login_bands(layers.snapshot(spark, data_dir))


def _with_assets(base: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Customers of both tables with their assets."""
    return base.select("customer_id", "age", "monthly_income", "city_level").join(
        snapshot.select("customer_id", "total_assets"), "customer_id", "inner"
    )


def _base_with_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_assets(layers.cleaned_base(spark, data_dir), layers.snapshot(spark, data_dir))


def assets_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total assets per monthly-income band, for customers with behaviour."""
    return profiling.assets_by_band(
        _base_with_snapshot(spark, data_dir), "monthly_income", profiling.INCOME_EDGES, profiling.INCOME_BANDS
    )


def assets_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total assets per age band, for customers with behaviour."""
    return profiling.assets_by_band(_base_with_snapshot(spark, data_dir), "age", profiling.AGE_EDGES, profiling.AGE_BANDS)


def city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, mean assets and mean income per city tier."""
    return profiling.city_profile(_base_with_snapshot(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among eleven asset and behaviour measures of the snapshot."""
    return profiling.correlation_matrix(
        layers.materialised_snapshot(spark, data_dir, schemas.CORRELATION_COLUMNS), schemas.CORRELATION_COLUMNS
    )


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten measures most positively correlated with total assets."""
    return profiling.top_correlations(correlation_matrix(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs over customers, assets, activity, holdings and contact success."""
    return profiling.kpi_summary(
        layers.cleaned_base(spark, data_dir),
        layers.panel_keys(spark, data_dir),
        layers.materialised_snapshot(spark, data_dir, profiling.KPI_COLUMNS),
    )


def opportunity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-sell and activation opportunities in the latest month."""
    return profiling.opportunity_summary(layers.snapshot(spark, data_dir))


def asset_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean balance, share of all balances and holding rate per product."""
    return profiling.asset_mix(layers.snapshot(spark, data_dir))


def asset_level_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers and of assets per asset level recomputed from total assets."""
    return profiling.asset_level_profile(layers.snapshot(spark, data_dir))


def opening_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts opened per year with their share and running total."""
    return profiling.opening_cohorts(layers.cleaned_base(spark, data_dir))


def assets_by_login_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total assets for the twenty smallest app-login counts."""
    return profiling.assets_by_login_count(layers.snapshot(spark, data_dir), 20)


def monthly_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-month customers, valid assets, app activity, contact success and logins."""
    return insights.monthly_kpi_trend(layers.cleaned_behavior(spark, data_dir))


def asset_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements between asset levels from one calendar month to the next."""
    return insights.asset_level_transitions(layers.cleaned_behavior(spark, data_dir))


def wealth_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini coefficient and top-decile share of valid total assets in the snapshot."""
    return insights.wealth_inequality(layers.snapshot(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an approximate distinct-customer count per month of the raw export."""
    return insights.approx_distinct_customers(layers.raw_behavior(spark, data_dir))


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory profile as one long table of (section, item, key, value) rows:
    missing cells, summaries, demographics, snapshot behaviour, correlations, bands and KPIs.

    Each cleaned layer is written once, and every section reads it from there."""
    base = workspace.staged(layers.cleaned_base(spark, data_dir), "base")
    panel = workspace.staged(layers.cleaned_behavior(spark, data_dir), "panel")
    snap = workspace.staged(relational.latest_snapshot(panel), "snapshot")
    joined = _with_assets(base, snap)

    def section(name: str, df: DataFrame, item: str, key: str, value: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("section"),
            F.col(item).cast("string").alias("item"),
            F.col(key).cast("string").alias("key"),
            F.col(value).cast("double").alias("value"),
        )

    parts = [
        section("missing", _missing(spark, data_dir), "table_name", "column_name", "missing_percent"),
        section("summary", _summaries(base, panel).withColumn("k", F.concat_ws(".", "table_name", "column_name")), "k", "column_name", "mean"),
        section("demographics", _frequencies(base, snap), "column_name", "value", "share"),
        section("contact", profiling.contact_outcomes(snap), "contact_result", "contact_result", "percent_of_rows"),
        section("login_bands", profiling.login_bands(snap), "band", "band_order", "customers"),
        section("correlation", profiling.correlation_matrix(snap, schemas.CORRELATION_COLUMNS), "column_a", "column_b", "correlation"),
        section(
            "income_bands",
            profiling.assets_by_band(joined, "monthly_income", profiling.INCOME_EDGES, profiling.INCOME_BANDS),
            "band",
            "band_order",
            "avg_total_assets",
        ),
        section(
            "age_bands",
            profiling.assets_by_band(joined, "age", profiling.AGE_EDGES, profiling.AGE_BANDS),
            "band",
            "band_order",
            "avg_total_assets",
        ),
        section("city", profiling.city_profile(joined), "city_level", "city_level", "avg_total_assets"),
        section("kpi", profiling.kpi_summary(base, panel, snap), "metric", "metric", "value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _missing(spark: SparkSession, data_dir: str) -> DataFrame:
    from wealthscope.plans.cleansing import missing_profile

    return missing_profile(spark, data_dir)


# --- reference SQL (DuckDB) of the profiling queries ----------------------------------------

_SNAP = layers.SNAPSHOT_SQL
_BASE = layers.CLEANED_BASE_SQL
_BEH = layers.CLEANED_BEHAVIOR_SQL
_JOINED = f"SELECT b.customer_id, b.age, b.monthly_income, b.city_level, s.total_assets FROM ({_BASE}) b JOIN ({_SNAP}) s ON b.customer_id = s.customer_id"


def _describe_sql(src: str, cols, table: str) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, "
        f"stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS p25, "
        f"quantile_cont({c}::DOUBLE, 0.5) AS median, quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM ({src}) t"
        for c in cols
    )


DESCRIBE_NUMERIC_SQL = "\nUNION ALL ".join(
    [
        _describe_sql(_BASE, ("age", "monthly_income"), "customer_base"),
        _describe_sql(_BEH, schemas.BEHAVIOR_NUMERIC_COLUMNS, "customer_behavior"),
        _describe_sql(_SNAP, schemas.BEHAVIOR_NUMERIC_COLUMNS, "snapshot"),
    ]
)

_VC_BASE = ("gender", "marriage_status", "city_level", "occupation_type", "lifecycle_stage")
VALUE_COUNTS_SQL = f"""
WITH v AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM ({_BASE}) b" for c in _VC_BASE)}
  UNION ALL SELECT 'asset_level', asset_level FROM ({_SNAP}) s
), c AS (SELECT column_name, value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, count, count::DOUBLE / sum(count) OVER (PARTITION BY column_name) AS share,
  row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC)::INTEGER AS rank
FROM c
"""

INCOME_BY_OCCUPATION_SQL = f"""
SELECT occupation_type, avg(monthly_income) AS avg_income, count(*) AS customers,
  row_number() OVER (ORDER BY avg(monthly_income) DESC NULLS LAST, occupation_type ASC)::INTEGER AS rank
FROM ({_BASE}) b WHERE occupation_type IS NOT NULL GROUP BY occupation_type
"""

PRODUCT_HOLDING_SQL = "\nUNION ALL ".join(
    f"SELECT '{p}' AS product, count(*) FILTER (WHERE {p}_flag = 1) AS holders, "
    f"count(*) FILTER (WHERE {p}_flag = 1)::DOUBLE / nullif(count(*), 0) * 100 AS holding_percent FROM ({_SNAP}) s"
    for p in ("deposit", "financial", "fund", "insurance")
)

BALANCE_STATS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS balance, avg({c}) AS mean, quantile_cont({c}, 0.5) AS median, count(*) FILTER (WHERE {c} > 0) AS positive_count FROM ({_SNAP}) s"
    for c in ("deposit_balance", "financial_balance", "fund_balance", "insurance_balance")
)

PRODUCT_COUNT_PROFILE_SQL = f"""
SELECT product_count, count(*) AS customers, avg(total_assets) AS avg_total_assets,
  (SELECT avg(product_count) FROM ({_SNAP}) s2) AS overall_avg_product_count
FROM ({_SNAP}) s WHERE product_count IS NOT NULL GROUP BY product_count
"""

CONTACT_OUTCOMES_SQL = f"""
SELECT contact_result, count(*) AS count,
  count(*)::DOUBLE / (SELECT count(contact_result) FROM ({_SNAP}) a) * 100 AS percent_of_results,
  count(*)::DOUBLE / (SELECT count(*) FROM ({_SNAP}) b) * 100 AS percent_of_rows
FROM ({_SNAP}) s WHERE contact_result IS NOT NULL GROUP BY contact_result
"""

LOGIN_ACTIVITY_SQL = f"""
SELECT count(*) FILTER (WHERE app_login_count = 0) AS zero_login_customers,
  count(*) FILTER (WHERE app_login_count = 0)::DOUBLE / nullif(count(*), 0) * 100 AS zero_login_percent,
  count(*) - count(*) FILTER (WHERE app_login_count = 0) AS other_customers,
  (count(*) - count(*) FILTER (WHERE app_login_count = 0))::DOUBLE / nullif(count(*), 0) * 100 AS other_percent,
  avg(app_login_count) AS avg_logins
FROM ({_SNAP}) s
"""


def _bands_sql(labels, edges, col, src, value_sql):
    rows = []
    for i, lab in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        cond = f"{col} > {lo}" + ("" if hi == float("inf") else f" AND {col} <= {hi}")
        rows.append(f"SELECT '{lab}' AS band, {i + 1} AS band_order, {value_sql} FROM ({src}) t WHERE {cond}")
    return "\nUNION ALL ".join(rows)


LOGIN_BANDS_SQL = _bands_sql(profiling.LOGIN_BANDS, profiling.LOGIN_EDGES, "app_login_count", _SNAP, "count(*) AS customers")
ASSETS_BY_INCOME_BAND_SQL = _bands_sql(
    profiling.INCOME_BANDS, profiling.INCOME_EDGES, "monthly_income", _JOINED,
    "avg(total_assets) AS avg_total_assets, count(total_assets) AS asset_count",
)
ASSETS_BY_AGE_BAND_SQL = _bands_sql(
    profiling.AGE_BANDS, profiling.AGE_EDGES, "age", _JOINED,
    "avg(total_assets) AS avg_total_assets, count(total_assets) AS asset_count",
)

CITY_PROFILE_SQL = f"""
SELECT city_level, count(*) AS customers, avg(total_assets) AS avg_total_assets, avg(monthly_income) AS avg_monthly_income
FROM ({_JOINED}) j WHERE city_level IS NOT NULL GROUP BY city_level
"""


def _corr_sql() -> str:
    cols = schemas.CORRELATION_COLUMNS
    parts = []
    for a in cols:
        for b in cols:
            x, y = f"{a}::DOUBLE", f"{b}::DOUBLE"
            ok = f"{x} IS NOT NULL AND {y} IS NOT NULL"
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN count(*) FILTER (WHERE {ok}) >= 2 "
                f"AND var_pop({x}) FILTER (WHERE {ok}) > 0 AND var_pop({y}) FILTER (WHERE {ok}) > 0 "
                f"THEN corr({y}, {x}) FILTER (WHERE {ok}) END AS correlation FROM s"
            )
    return f"WITH s AS ({_SNAP})\n" + "\nUNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()

TOP_CORRELATIONS_SQL = f"""
SELECT column_b AS column_name, correlation,
  row_number() OVER (ORDER BY correlation DESC NULLS LAST, column_b ASC)::INTEGER AS rank
FROM ({CORRELATION_MATRIX_SQL}) m WHERE column_a = 'total_assets' AND column_b <> 'total_assets'
ORDER BY rank LIMIT 10
"""

OPPORTUNITY_SUMMARY_SQL = f"""
WITH s AS ({_SNAP}), n AS (SELECT count(*) AS n FROM s),
c AS (
  SELECT 'financial_gap' AS opportunity, (SELECT n FROM n) - count(*) FILTER (WHERE financial_flag = 1) AS customers FROM s
  UNION ALL SELECT 'fund_gap', (SELECT n FROM n) - count(*) FILTER (WHERE fund_flag = 1) FROM s
  UNION ALL SELECT 'insurance_gap', (SELECT n FROM n) - count(*) FILTER (WHERE insurance_flag = 1) FROM s
  UNION ALL SELECT 'no_login', count(*) FILTER (WHERE app_login_count = 0) FROM s
  UNION ALL SELECT 'no_investment', count(*) FILTER (WHERE investment_monthly_count = 0) FROM s
  UNION ALL SELECT 'high_net_worth', count(*) FILTER (WHERE total_assets >= 1000000) FROM s
)
SELECT opportunity, customers, customers::DOUBLE / nullif((SELECT n FROM n), 0) * 100 AS percent FROM c
"""

ASSET_MIX_SQL = f"""
WITH s AS ({_SNAP}),
t AS (SELECT coalesce(sum(deposit_balance), 0) + coalesce(sum(financial_balance), 0) + coalesce(sum(fund_balance), 0)
             + coalesce(sum(insurance_balance), 0) AS total, count(*) AS n FROM s)
{" UNION ALL ".join(
    f"SELECT '{p}' AS product, avg({p}_balance) AS mean_balance, "
    f"CASE WHEN (SELECT total FROM t) <> 0 THEN coalesce(sum({p}_balance), 0) / (SELECT total FROM t) * 100 END AS balance_share, "
    f"count(*) FILTER (WHERE {p}_flag = 1)::DOUBLE / nullif((SELECT n FROM t), 0) * 100 AS holding_percent FROM s"
    for p in ("deposit", "financial", "fund", "insurance"))}
"""

ASSET_LEVEL_PROFILE_SQL = f"""
WITH s AS (SELECT total_assets,
  CASE WHEN total_assets >= 1000000 THEN '100万+' WHEN total_assets >= 800000 THEN '80-100万'
       WHEN total_assets >= 500000 THEN '50-80万' ELSE '50万以下' END AS asset_level
  FROM ({_SNAP}) x WHERE total_assets IS NOT NULL),
l AS (SELECT * FROM (VALUES ('50万以下', 1), ('50-80万', 2), ('80-100万', 3), ('100万+', 4)) v(asset_level, level_order)),
t AS (SELECT count(*) AS n, sum(total_assets) AS total FROM s)
SELECT l.asset_level, l.level_order, count(s.total_assets) AS customers,
  count(s.total_assets)::DOUBLE / nullif((SELECT n FROM t), 0) * 100 AS customer_share,
  CASE WHEN (SELECT total FROM t) <> 0 THEN coalesce(sum(s.total_assets), 0) / (SELECT total FROM t) * 100 END AS asset_share
FROM l LEFT JOIN s ON l.asset_level = s.asset_level GROUP BY l.asset_level, l.level_order
"""

OPENING_COHORTS_SQL = f"""
WITH c AS (SELECT open_account_year, count(*) AS accounts FROM ({_BASE}) b WHERE open_account_year IS NOT NULL GROUP BY 1)
SELECT open_account_year, accounts, accounts::DOUBLE / sum(accounts) OVER () * 100 AS share,
  sum(accounts) OVER (ORDER BY open_account_year)::BIGINT AS cumulative_accounts FROM c
"""

ASSETS_BY_LOGIN_COUNT_SQL = f"""
SELECT app_login_count, count(*) AS customers, avg(total_assets) AS avg_total_assets
FROM ({_SNAP}) s WHERE app_login_count IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 20
"""

MONTHLY_KPI_TREND_SQL = f"""
SELECT stat_month, count(*) AS customers, avg(total_assets) FILTER (WHERE total_assets_valid = 'valid') AS avg_total_assets,
  count(*) FILTER (WHERE app_login_count > 0)::DOUBLE / count(*) * 100 AS active_app_percent,
  count(*) FILTER (WHERE contact_result = '成功') AS contact_success, avg(app_login_count) AS avg_logins
FROM ({_BEH}) h WHERE stat_month IS NOT NULL GROUP BY stat_month
"""

ASSET_LEVEL_TRANSITIONS_SQL = f"""
WITH r AS (
  SELECT customer_id, (substr(stat_month, 1, 4)::INTEGER * 12 + substr(stat_month, 6, 2)::INTEGER) AS m,
    CASE WHEN total_assets >= 1000000 THEN '100万+' WHEN total_assets >= 800000 THEN '80-100万'
         WHEN total_assets >= 500000 THEN '50-80万' ELSE '50万以下' END AS lvl
  FROM ({_BEH}) h WHERE regexp_full_match(stat_month, '[0-9]{{4}}-[0-9]{{2}}') AND total_assets IS NOT NULL
)
SELECT a.lvl AS from_level, b.lvl AS to_level, count(*) AS transitions, count(DISTINCT b.customer_id) AS customers
FROM r a JOIN r b ON a.customer_id = b.customer_id AND b.m = a.m + 1
GROUP BY 1, 2
"""

WEALTH_INEQUALITY_SQL = f"""
WITH v AS (SELECT total_assets AS x FROM ({_SNAP}) s WHERE total_assets_valid = 'valid'),
agg AS (SELECT count(*) AS n, sum(x) AS total FROM v),
pairs AS (SELECT sum(abs(a.x - b.x)) AS d FROM v a, v b),
top AS (SELECT sum(x) AS t FROM (SELECT x FROM v ORDER BY x DESC LIMIT (SELECT ceil(count(*) / 10.0)::BIGINT FROM v)) q)
SELECT n AS customers,
  CASE WHEN n > 0 AND total <> 0 THEN (SELECT d FROM pairs) / (2e0 * n * n * (total / n)) END AS gini,
  CASE WHEN total <> 0 THEN (SELECT t FROM top) / total * 100 END AS top10_share
FROM agg
"""

APPROX_DISTINCT_EXACT_SQL = """
SELECT stat_month, count(*) AS rows,
  count(DISTINCT trim(customer_id, ' ')) FILTER (WHERE trim(customer_id, ' ') <> '')::DOUBLE AS approx_customers
FROM customer_behavior_raw WHERE stat_month IS NOT NULL GROUP BY stat_month
"""

KPI_SUMMARY_SQL = f"""
WITH b AS ({_BASE}), h AS ({_BEH}), s AS ({_SNAP}),
kb AS (SELECT count(*)::DOUBLE AS customers, avg(age) AS mean_age, count(*) FILTER (WHERE gender = '男')::DOUBLE AS male_customers,
              count(*) FILTER (WHERE gender = '女')::DOUBLE AS female_customers, avg(monthly_income) AS mean_income,
              max(monthly_income) AS max_income FROM b),
kh AS (SELECT count(*)::DOUBLE AS behavior_rows FROM h),
ks AS (SELECT count(*) AS n, avg(total_assets) AS mean_assets, quantile_cont(total_assets, 0.5) AS median_assets, max(total_assets) AS max_assets,
              count(*) FILTER (WHERE total_assets >= 1000000) AS hnw, count(*) FILTER (WHERE app_login_count > 0) AS app,
              count(*) FILTER (WHERE investment_monthly_count > 0) AS inv, count(*) FILTER (WHERE deposit_flag = 1) AS dep,
              count(*) FILTER (WHERE financial_flag = 1) AS fin, count(*) FILTER (WHERE fund_flag = 1) AS fund,
              count(*) FILTER (WHERE insurance_flag = 1) AS ins, avg(product_count) AS mean_product_count,
              avg(app_login_count) AS mean_logins, avg(credit_card_monthly_expense) AS mean_card_spend,
              count(*) FILTER (WHERE contact_result = '成功') AS success FROM s),
kj AS (SELECT count(*)::DOUBLE AS customers_with_behavior FROM b JOIN s ON b.customer_id = s.customer_id)
SELECT metric, value FROM (
  SELECT 'customers' AS metric, customers AS value FROM kb UNION ALL SELECT 'mean_age', mean_age FROM kb
  UNION ALL SELECT 'male_customers', male_customers FROM kb UNION ALL SELECT 'female_customers', female_customers FROM kb
  UNION ALL SELECT 'mean_income', mean_income FROM kb UNION ALL SELECT 'max_income', max_income FROM kb
  UNION ALL SELECT 'behavior_rows', behavior_rows FROM kh
  UNION ALL SELECT 'snapshot_customers', n::DOUBLE FROM ks UNION ALL SELECT 'mean_assets', mean_assets FROM ks
  UNION ALL SELECT 'median_assets', median_assets FROM ks UNION ALL SELECT 'max_assets', max_assets FROM ks
  UNION ALL SELECT 'hnw_customers', hnw::DOUBLE FROM ks UNION ALL SELECT 'hnw_share', hnw::DOUBLE / nullif(n, 0) * 100 FROM ks
  UNION ALL SELECT 'active_app_customers', app::DOUBLE FROM ks UNION ALL SELECT 'active_app_share', app::DOUBLE / nullif(n, 0) * 100 FROM ks
  UNION ALL SELECT 'investing_customers', inv::DOUBLE FROM ks UNION ALL SELECT 'investing_share', inv::DOUBLE / nullif(n, 0) * 100 FROM ks
  UNION ALL SELECT 'deposit_rate', dep::DOUBLE / nullif(n, 0) * 100 FROM ks UNION ALL SELECT 'financial_rate', fin::DOUBLE / nullif(n, 0) * 100 FROM ks
  UNION ALL SELECT 'fund_rate', fund::DOUBLE / nullif(n, 0) * 100 FROM ks UNION ALL SELECT 'insurance_rate', ins::DOUBLE / nullif(n, 0) * 100 FROM ks
  UNION ALL SELECT 'mean_product_count', mean_product_count FROM ks UNION ALL SELECT 'mean_logins', mean_logins FROM ks
  UNION ALL SELECT 'mean_card_spend', mean_card_spend FROM ks UNION ALL SELECT 'success_rate', success::DOUBLE / nullif(n, 0) * 100 FROM ks
  UNION ALL SELECT 'customers_with_behavior', customers_with_behavior FROM kj
) q
"""
