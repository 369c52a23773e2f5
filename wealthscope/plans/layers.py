"""The raw, cleaned, snapshot and feature layers of one data folder, as lazy DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wealthscope import schemas
from wealthscope.config import CleansingRules, ScoringRules
from wealthscope.operators import cleansing, features
from wealthscope.operators import relational as R
from wealthscope.sources import io, workspace


def raw_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw customer master, as exported: twelve text columns."""
    return io.read_table(spark, data_dir, "customer_base_raw").select(*schemas.BASE_COLUMNS)


def raw_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw monthly behaviour panel, as exported: twenty-four text columns."""
    return io.read_table(spark, data_dir, "customer_behavior_raw").select(*schemas.BEHAVIOR_COLUMNS)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return io.read_table(spark, data_dir, name)


def cleaned_base(spark: SparkSession, data_dir: str, rules: CleansingRules = CleansingRules()) -> DataFrame:
    return cleansing.clean_customer_base(raw_base(spark, data_dir), rules)


def cleaned_behavior(spark: SparkSession, data_dir: str, rules: CleansingRules = CleansingRules()) -> DataFrame:
    return cleansing.clean_customer_behavior(raw_behavior(spark, data_dir), rules)


def panel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer and month of every row of the cleaned panel, without reading the rest of it."""
    return cleansing.panel_keys(raw_behavior(spark, data_dir))


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's newest cleaned behaviour month (one shuffle from the raw panel)."""
    return cleansing.clean_latest_snapshot(raw_behavior(spark, data_dir))


def materialised_snapshot(spark: SparkSession, data_dir: str, columns: Sequence[str] = schemas.CLEAN_BEHAVIOR_COLUMNS) -> DataFrame:
    """The snapshot, or some of its columns, written once to the shared checkpoint folder.

    Scoring reads the snapshot twice (the quartile cuts, then every row); the two
    reads prune different columns, so Spark cannot share one computation between
    them.  Writing the snapshot (one row per customer) once is cheaper than
    deriving it twice from the whole panel, and it cuts the lineage.
    """
    return workspace.staged(snapshot(spark, data_dir).select(*columns), "snapshot")


def scored_snapshot(spark: SparkSession, data_dir: str, rules: ScoringRules = ScoringRules()) -> DataFrame:
    return features.score_snapshot(materialised_snapshot(spark, data_dir), rules)


def own_scores(spark: SparkSession, data_dir: str, rules: ScoringRules = ScoringRules()) -> DataFrame:
    """The snapshot with the scores that need no other customer's row, so nothing is written or ranked."""
    return features.own_scores(snapshot(spark, data_dir), rules)


def feature_table(spark: SparkSession, data_dir: str, rules: ScoringRules = ScoringRules(), keep: tuple[str, ...] = ()) -> DataFrame:
    """The 44-column customer feature table from the raw exports, and the columns named in ``keep``."""
    return features.customer_features(
        cleaned_base(spark, data_dir), None, rules, snapshot=materialised_snapshot(spark, data_dir), keep=keep
    )


# --- reference SQL (DuckDB) of the layers, used to test the Spark plans ----------------
# Written independently of the Spark code: each raw table is a view of the same name.

_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _dec(col: str) -> str:
    t = f"trim({col}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '{_NUM}') THEN try_cast({t} AS DOUBLE) END)"


def _int(col: str) -> str:
    return f"try_cast(trunc({_dec(col)}) AS INTEGER)"


def _date(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({col} AS DATE) END)"


def _ts(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)"
    )


def sql_round(expr: str, places: int) -> str:
    """Half-up rounding on the decimal text of a double."""
    return f"round(({expr})::VARCHAR::DECIMAL(38,20), {places})::DOUBLE"


BASE_VALUE_RULES_SQL = f"""
SELECT customer_id, name,
       CASE WHEN age_i BETWEEN 18 AND 100 THEN age_i END AS age,
       gender, occupation, occupation_type,
       CASE WHEN income_d BETWEEN 0 AND 1000000 THEN income_d END AS monthly_income,
       open_account_date, lifecycle_stage, marriage_status, city_level, branch_name,
       CASE WHEN gender IN ('男', '女') THEN 'valid' ELSE 'invalid' END AS gender_flag,
       year(open_account_date)::INTEGER AS open_account_year,
       month(open_account_date)::INTEGER AS open_account_month
FROM (
  SELECT trim(customer_id, ' ') AS customer_id, trim(name, ' ') AS name, {_int('age')} AS age_i,
         trim(gender, ' ') AS gender, trim(occupation, ' ') AS occupation,
         trim(occupation_type, ' ') AS occupation_type, {_dec('monthly_income')} AS income_d,
         {_date('open_account_date')} AS open_account_date, trim(lifecycle_stage, ' ') AS lifecycle_stage,
         trim(marriage_status, ' ') AS marriage_status, trim(city_level, ' ') AS city_level,
         trim(branch_name, ' ') AS branch_name
  FROM customer_base_raw
)
"""

CLEANED_BASE_SQL = f"""
SELECT * FROM ({BASE_VALUE_RULES_SQL}) b
QUALIFY row_number() OVER (
  PARTITION BY customer_id
  ORDER BY name NULLS FIRST, age NULLS FIRST, gender NULLS FIRST, occupation NULLS FIRST,
           occupation_type NULLS FIRST, monthly_income NULLS FIRST, open_account_date NULLS FIRST,
           lifecycle_stage NULLS FIRST, marriage_status NULLS FIRST, city_level NULLS FIRST,
           branch_name NULLS FIRST, gender_flag NULLS FIRST, open_account_year NULLS FIRST,
           open_account_month NULLS FIRST) = 1
"""

_MONEY = ("total_assets", "deposit_balance", "financial_balance", "fund_balance", "insurance_balance", "credit_card_monthly_expense")
_CLAMPED = ("credit_card_monthly_expense", "investment_monthly_count", "app_login_count", "app_financial_view_time", "app_product_compare_count")
_FLAGS = ("deposit_flag", "financial_flag", "fund_flag", "insurance_flag")
_COUNTS = _FLAGS + ("product_count", "financial_repurchase_count", "investment_monthly_count", "app_login_count", "app_financial_view_time", "app_product_compare_count")


def _behavior_typed(trim_text: bool = True) -> str:
    cols = []
    for c in schemas.BEHAVIOR_COLUMNS:
        if c in _MONEY:
            cols.append(f"{_dec(c)} AS {c}")
        elif c in _COUNTS:
            cols.append(f"{_int(c)} AS {c}")
        elif c in ("last_app_login_time", "last_contact_time"):
            cols.append(f"{_ts(c)} AS {c}")
        elif c == "marketing_cool_period":
            cols.append(f"{_date(c)} AS {c}")
        elif trim_text and c in ("id", "customer_id", "contact_result"):
            cols.append(f"trim({c}, ' ') AS {c}")
        else:
            cols.append(c)
    return "SELECT " + ", ".join(cols) + " FROM customer_behavior_raw"


def _behavior_rules_select() -> str:
    cols = []
    for c in schemas.BEHAVIOR_COLUMNS:
        if c in _CLAMPED:
            cols.append(f"CASE WHEN {c} < 0 THEN 0 ELSE {c} END AS {c}")
        elif c in _FLAGS:
            cols.append(f"CASE WHEN {c} IN (0, 1) THEN {c} END AS {c}")
        else:
            cols.append(c)
    cols += [
        "CASE WHEN total_assets >= 0 AND total_assets < 100000000 THEN 'valid' ELSE 'invalid' END AS total_assets_valid",
        "CASE WHEN deposit_balance + financial_balance + fund_balance + insurance_balance > 0 THEN 'valid' ELSE 'invalid' END AS assets_balance_check",
        "CASE WHEN contact_result IS NULL THEN 'missing' ELSE 'present' END AS contact_result_flag",
    ]
    return ", ".join(cols)


BEHAVIOR_VALUE_RULES_SQL = f"SELECT {_behavior_rules_select()} FROM ({_behavior_typed()}) t"

CLEANED_BEHAVIOR_SQL = f"""
SELECT * FROM ({BEHAVIOR_VALUE_RULES_SQL}) r
QUALIFY row_number() OVER (
  PARTITION BY customer_id, stat_month ORDER BY last_app_login_time DESC NULLS LAST, id ASC NULLS LAST) = 1
"""

def snapshot_sql(panel: str) -> str:
    return f"""
SELECT * FROM ({panel}) c
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY stat_month DESC NULLS LAST) = 1
"""


SNAPSHOT_SQL = snapshot_sql(CLEANED_BEHAVIOR_SQL)

_AS_OF = "DATE '2025-06-30'"


def scored_snapshot_sql(panel: str = CLEANED_BEHAVIOR_SQL, as_of: str = _AS_OF) -> str:
    return f"""
WITH s AS ({snapshot_sql(panel)}),
ranked AS (SELECT total_assets, row_number() OVER (ORDER BY total_assets) AS rk, count(*) OVER () AS n
           FROM s WHERE total_assets IS NOT NULL),
cuts AS (SELECT max(CASE WHEN rk = ceil(0.25 * n) THEN total_assets END) AS p25,
                max(CASE WHEN rk = ceil(0.5 * n) THEN total_assets END) AS p50,
                max(CASE WHEN rk = ceil(0.75 * n) THEN total_assets END) AS p75 FROM ranked),
a AS (
  SELECT s.*,
    coalesce(date_diff('day', last_contact_time::DATE, {as_of}), 999)::INTEGER AS recency_days,
    CASE WHEN app_login_count >= 10 THEN 100 WHEN app_login_count >= 5 THEN 75 WHEN app_login_count >= 2 THEN 50 ELSE 25 END AS frequency_score,
    CASE WHEN total_assets >= p75 THEN 100 WHEN total_assets >= p50 THEN 75 WHEN total_assets >= p25 THEN 50 ELSE 25 END AS monetary_score,
    {sql_round("(app_login_count::DOUBLE * 10 + investment_monthly_count::DOUBLE * 20) / 30", 2)} AS engagement_score,
    {sql_round("CASE WHEN total_assets <> 0 THEN (deposit_balance*deposit_balance + financial_balance*financial_balance + fund_balance*fund_balance + insurance_balance*insurance_balance) / (total_assets*total_assets) END", 4)} AS asset_concentration,
    (deposit_flag + financial_flag + fund_flag + insurance_flag)::INTEGER AS investment_product_diversity,
    CASE WHEN app_login_count >= 3 THEN 1 ELSE 0 END AS is_active_app,
    CASE WHEN investment_monthly_count >= 1 THEN 1 ELSE 0 END AS is_active_investor,
    CASE WHEN credit_card_monthly_expense > 0 THEN 1 ELSE 0 END AS is_active_consumer
  FROM s, cuts
),
b AS (
  SELECT a.*,
    {sql_round("frequency_score * 0.4e0 + monetary_score * 0.4e0 + (100e0 - recency_days / 999e0 * 100e0) * 0.2e0", 2)} AS rfm_score,
    CASE WHEN is_active_app = 1 AND is_active_investor = 1 THEN '多元活跃' WHEN is_active_investor = 1 THEN '投资活跃'
         WHEN is_active_app = 1 THEN '应用活跃' WHEN is_active_consumer = 1 THEN '消费活跃' ELSE '低活跃' END AS activity_type,
    CASE investment_product_diversity WHEN 4 THEN 100 WHEN 3 THEN 75 WHEN 2 THEN 50 WHEN 1 THEN 25 ELSE 0 END AS diversification_score,
    CASE WHEN recency_days > 180 THEN 80 WHEN recency_days > 90 THEN 60 WHEN recency_days > 30 THEN 40
         WHEN trim(contact_result, ' ') = '拒绝' THEN 50 ELSE 20 END AS churn_risk_score
  FROM a
),
c AS (
  SELECT b.*,
    {sql_round("rfm_score * 0.4e0 + engagement_score * 0.3e0 + diversification_score * 0.3e0", 2)} AS customer_value_score,
    CASE WHEN churn_risk_score >= 60 THEN 1 ELSE 0 END AS is_at_risk,
    CASE WHEN deposit_flag = 1 AND financial_flag = 0 THEN {sql_round("engagement_score * 1.2e0", 2)} ELSE 0e0 END AS financial_upgrade_score,
    CASE WHEN financial_flag = 1 AND fund_flag = 0 THEN {sql_round("engagement_score * 0.9e0", 2)} ELSE 0e0 END AS fund_upgrade_score,
    CASE WHEN insurance_flag = 0 THEN {sql_round("rfm_score * engagement_score / 100e0", 2)} ELSE 0e0 END AS insurance_upgrade_score,
    CASE WHEN credit_card_monthly_expense > 0 THEN 50e0 + {sql_round("engagement_score * 0.5e0", 2)} ELSE 30e0 END AS credit_card_upgrade_score
  FROM b
)
SELECT c.*,
  CASE WHEN customer_value_score >= 80 THEN 'VIP高价值' WHEN customer_value_score >= 60 THEN '核心客户'
       WHEN customer_value_score >= 40 THEN '重点培育' ELSE '低价值' END AS customer_tier,
  last_contact_time::DATE AS last_contact_date
FROM c
"""


SCORED_SNAPSHOT_SQL = scored_snapshot_sql()


def _months_between_sql(start: str, end: str = _AS_OF) -> str:
    whole = f"(12 * (year({end}) - year({start})) + month({end}) - month({start}))"
    same_day = f"(day({end}) = day({start}) OR ({end} = last_day({end}) AND {start} = last_day({start})))"
    return f"CASE WHEN {same_day} THEN {whole}::DOUBLE ELSE round({whole} + (day({end}) - day({start})) / 31e0, 8) END"


def base_features_sql(as_of: str = _AS_OF) -> str:
    return f"""
SELECT customer_id,
  date_diff('day', open_account_date, {as_of})::INTEGER AS days_as_customer,
  CASE WHEN open_account_date IS NOT NULL THEN {_months_between_sql('open_account_date', as_of)} END AS months_as_customer,
  CASE WHEN monthly_income >= 50000 THEN 100 WHEN monthly_income >= 30000 THEN 75 WHEN monthly_income >= 15000 THEN 50 ELSE 25 END AS income_score,
  CASE WHEN age < 30 THEN '18-30' WHEN age < 40 THEN '30-40' WHEN age < 50 THEN '40-50' WHEN age < 60 THEN '50-60' ELSE '60+' END AS age_group,
  CASE trim(lifecycle_stage, ' ') WHEN '价值客户' THEN 100 WHEN '忠诚客户' THEN 85 WHEN '成熟客户' THEN 70
       WHEN '成长客户' THEN 55 WHEN '新客户' THEN 30 ELSE 0 END AS lifecycle_score,
  name, age, gender, occupation_type, monthly_income, marriage_status, city_level, lifecycle_stage, branch_name
FROM ({CLEANED_BASE_SQL}) cb
"""


BASE_FEATURES_SQL = base_features_sql()


def features_sql(panel: str = CLEANED_BEHAVIOR_SQL, as_of: str = _AS_OF) -> str:
    return f"""
SELECT bf.customer_id, bf.name, bf.age, bf.age_group, bf.gender, bf.occupation_type, bf.monthly_income,
  bf.marriage_status, bf.city_level, bf.lifecycle_stage, bf.days_as_customer, bf.months_as_customer,
  s.total_assets, s.deposit_balance, s.financial_balance, s.fund_balance, s.insurance_balance,
  s.asset_concentration, s.investment_product_diversity, s.app_login_count, s.credit_card_monthly_expense,
  s.investment_monthly_count, s.activity_type, s.is_active_app, s.is_active_investor, s.is_active_consumer,
  s.recency_days, s.frequency_score, s.monetary_score, s.rfm_score, s.engagement_score, bf.income_score,
  bf.lifecycle_score, s.diversification_score, s.customer_value_score, s.customer_tier,
  s.financial_upgrade_score, s.fund_upgrade_score, s.insurance_upgrade_score, s.credit_card_upgrade_score,
  s.churn_risk_score, s.is_at_risk, s.last_contact_date, s.last_app_login_time
FROM ({base_features_sql(as_of)}) bf LEFT JOIN ({scored_snapshot_sql(panel, as_of)}) s ON bf.customer_id = s.customer_id
"""


FEATURES_SQL = features_sql()
