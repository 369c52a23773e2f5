"""Cleansing and quality queries over one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wealthscope import schemas
from wealthscope.operators import cleansing, quality
from wealthscope.plans import jobs, layers
from wealthscope.sources import io, workspace

INPUT_TABLES = (
    "customer_base_raw",
    "customer_behavior_raw",
    "customer_behavior_delta",
    "customer_contacts",
    "customer_orders",
    "churn_labels",
    "alert_rules",
)
CUSTOMER_KEYED_TABLES = INPUT_TABLES[:-1]


def clean_customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the raw customer master, write it as Parquet and return what was written."""
    path = f"{workspace.run_dir(spark, 'clean_customer_base')}/customer_base"
    jobs.write_cleaned_base(layers.cleaned_base(spark, data_dir), path)
    return jobs.read_cleaned_base(spark, path)


def clean_customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the raw behaviour panel, write it partitioned by month and return what was written."""
    path = f"{workspace.run_dir(spark, 'clean_customer_behavior')}/customer_behavior"
    jobs.write_cleaned_behavior(layers.cleaned_behavior(spark, data_dir), path)
    return jobs.read_cleaned_behavior(spark, path)


def cleansing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleansing job; returns its quality report (table_name, metric, value)."""
    out = workspace.run_dir(spark, "cleansing_job")
    run = jobs.run_cleansing(
        spark, layers.raw_base(spark, data_dir), layers.raw_behavior(spark, data_dir), out, metrics_sink=f"{out}/metrics"
    )
    return run.report


def feature_engineering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansing, then the scoring job over the written cleaned layer; returns the feature table."""
    out = workspace.run_dir(spark, "feature_engineering_job")
    clean = jobs.run_cleansing(spark, layers.raw_base(spark, data_dir), layers.raw_behavior(spark, data_dir), f"{out}/cleaned")
    return jobs.run_features(spark, clean.base_path, clean.behavior_path, out, metrics_sink=f"{out}/metrics").features


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scheduled run from raw exports to all outputs; returns the six run metrics."""
    out = workspace.run_dir(spark, "daily_batch_run")
    _, _, metrics = jobs.run_daily_batch(spark, layers.raw_base(spark, data_dir), layers.raw_behavior(spark, data_dir), out)
    return metrics


def feature_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with features, VIP customers and at-risk customers."""
    out = workspace.run_dir(spark, "feature_metrics")
    m = quality.feature_metrics(layers.feature_table(spark, data_dir))
    jobs.publish_metrics(spark, m, f"{out}/metrics", "feature_engineering")
    return m


def cleansing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three run metrics of the cleansing job."""
    out = workspace.run_dir(spark, "cleansing_metrics")
    m = quality.cleansing_metrics(layers.cleaned_base(spark, data_dir), layers.cleaned_behavior(spark, data_dir))
    jobs.publish_metrics(spark, m, f"{out}/metrics", "cleansing")
    return m


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the raw, cleaned and feature tables."""
    parts = [
        quality.table_shape(layers.raw_base(spark, data_dir), "customer_base_raw"),
        quality.table_shape(layers.raw_behavior(spark, data_dir), "customer_behavior_raw"),
        quality.table_shape(layers.cleaned_base(spark, data_dir), "customer_base_cleaned"),
        quality.table_shape(layers.cleaned_behavior(spark, data_dir), "customer_behavior_cleaned"),
        quality.table_shape(layers.feature_table(spark, data_dir), "customer_features"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per cleaned column before deduplication, for both tables."""
    base = cleansing.base_value_rules(layers.raw_base(spark, data_dir))
    beh = cleansing.behavior_value_rules(layers.raw_behavior(spark, data_dir))
    return quality.null_counts(base, "customer_base").unionByName(quality.null_counts(beh, "customer_behavior"))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the raw exports that have missing cells, with count and percent."""
    return quality.missing_profile(layers.raw_base(spark, data_dir), "customer_base_raw").unionByName(
        quality.missing_profile(layers.raw_behavior(spark, data_dir), "customer_behavior_raw")
    )


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of non-missing cells of each raw export."""
    return quality.completeness(layers.raw_base(spark, data_dir), "customer_base_raw").unionByName(
        quality.completeness(layers.raw_behavior(spark, data_dir), "customer_behavior_raw")
    )


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each cleansing rule, before deduplication."""
    return quality.rule_violations(
        cleansing.base_value_rules(layers.raw_base(spark, data_dir)),
        cleansing.behavior_value_rules(layers.raw_behavior(spark, data_dir)),
    )


def retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of raw rows kept by cleansing, per table."""
    report = quality.quality_report(
        layers.raw_base(spark, data_dir),
        layers.cleaned_base(spark, data_dir),
        layers.raw_behavior(spark, data_dir),
        layers.cleaned_behavior(spark, data_dir),
    )
    return quality.retention_rate(report.where(F.col("metric").isin("input_rows", "output_rows")))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of identical rows in every input table."""
    out = None
    for name in INPUT_TABLES:
        part = quality.duplicate_rows(io.read_table(spark, data_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers in each table with a customer key."""
    out = None
    for name in CUSTOMER_KEYED_TABLES:
        part = quality.distinct_count(io.read_table(spark, data_dir, name), "customer_id", name)
        out = part if out is None else out.unionByName(part)
    return out


def monitored_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cleansing then scoring and return the metrics the alerts watch:
    CustomerBehaviorRows, ContactResultMissingRate and JobFailures (jobs that
    raised; scoring is skipped when cleansing fails)."""
    out = workspace.run_dir(spark, "monitored_run")
    failures = 0
    metrics = spark.createDataFrame([], "metric string, value double, unit string")
    try:
        clean = jobs.run_cleansing(spark, layers.raw_base(spark, data_dir), layers.raw_behavior(spark, data_dir), f"{out}/cleaned")
        metrics = clean.metrics
        try:
            jobs.run_features(spark, clean.base_path, clean.behavior_path, f"{out}/features")
        except Exception as exc:
            jobs.log.warning("scoring job failed: %s", exc)
            failures += 1
    except Exception as exc:
        jobs.log.warning("cleansing job failed: %s", exc)
        failures += 1
    jf = spark.createDataFrame([("JobFailures", float(failures), "Count")], "metric string, value double, unit string")
    return metrics.where(F.col("metric").isin("CustomerBehaviorRows", "ContactResultMissingRate")).unionByName(jf)


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run metrics that breach the monitoring thresholds of the alert rules table."""
    rules = io.read_table(spark, data_dir, "alert_rules").select("metric", "comparison", "threshold", "severity")
    return quality.threshold_alerts(monitored_run(spark, data_dir), rules)


def require_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input and output row counts with the guard's status (error, warning or ok)."""
    rows = [
        ("customer_base_raw", "input", layers.raw_base(spark, data_dir)),
        ("customer_behavior_raw", "input", layers.raw_behavior(spark, data_dir)),
        ("customer_base_cleaned", "output", layers.cleaned_base(spark, data_dir)),
        ("customer_behavior_cleaned", "output", layers.cleaned_behavior(spark, data_dir)),
        ("customer_features", "output", layers.feature_table(spark, data_dir)),
    ]
    out = None
    for name, role, df in rows:
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(role).alias("role"), "rows"
        )
        out = part if out is None else out.unionByName(part)
    return quality.non_empty_status(out)


def exact_duplicate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the raw behaviour export, all 24 text columns compared."""
    return layers.raw_behavior(spark, data_dir).distinct()


def features_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as UTF-8 CSV with a header; returns the CSV read back."""
    path = f"{workspace.run_dir(spark, 'features_csv_export')}/customer_features_csv"
    return io.read_csv(spark, io.write_csv(layers.feature_table(spark, data_dir), path))


def schema_columns() -> tuple[int, int, int, int, int]:
    """Column counts of raw base, raw behaviour, cleaned base, cleaned behaviour and features."""
    return (
        len(schemas.BASE_COLUMNS),
        len(schemas.BEHAVIOR_COLUMNS),
        len(schemas.CLEAN_BASE_COLUMNS),
        len(schemas.CLEAN_BEHAVIOR_COLUMNS),
        len(schemas.FEATURE_COLUMNS),
    )


# --- reference SQL (DuckDB) of the cleansing and quality queries -----------------------------

CLEAN_CUSTOMER_BASE_SQL = layers.CLEANED_BASE_SQL
CLEAN_CUSTOMER_BEHAVIOR_SQL = layers.CLEANED_BEHAVIOR_SQL
EXACT_DUPLICATE_REMOVAL_SQL = "SELECT DISTINCT * FROM customer_behavior_raw"

CLEANSING_JOB_SQL = f"""
WITH b AS ({layers.CLEANED_BASE_SQL}), h AS ({layers.CLEANED_BEHAVIOR_SQL}),
bi AS (SELECT count(*) AS n FROM customer_base_raw), hi AS (SELECT count(*) AS n FROM customer_behavior_raw)
SELECT 'customer_base' AS table_name, 'input_rows' AS metric, (SELECT n FROM bi) AS value
UNION ALL SELECT 'customer_base', 'output_rows', (SELECT count(*) FROM b)
UNION ALL SELECT 'customer_base', 'duplicate_removed', (SELECT n FROM bi) - (SELECT count(*) FROM b)
UNION ALL SELECT 'customer_base', 'age_invalid_count', (SELECT count(*) FROM b WHERE age IS NULL)
UNION ALL SELECT 'customer_base', 'income_invalid_count', (SELECT count(*) FROM b WHERE monthly_income IS NULL)
UNION ALL SELECT 'customer_base', 'gender_invalid_count', (SELECT count(*) FROM b WHERE gender_flag = 'invalid')
UNION ALL SELECT 'customer_behavior', 'input_rows', (SELECT n FROM hi)
UNION ALL SELECT 'customer_behavior', 'output_rows', (SELECT count(*) FROM h)
UNION ALL SELECT 'customer_behavior', 'duplicate_removed', (SELECT n FROM hi) - (SELECT count(*) FROM h)
UNION ALL SELECT 'customer_behavior', 'contact_result_missing', (SELECT count(*) FROM h WHERE contact_result_flag = 'missing')
UNION ALL SELECT 'customer_behavior', 'assets_invalid_count', (SELECT count(*) FROM h WHERE total_assets_valid = 'invalid')
"""

CLEANSING_METRICS_SQL = f"""
WITH b AS ({layers.CLEANED_BASE_SQL}), h AS ({layers.CLEANED_BEHAVIOR_SQL})
SELECT 'CustomerBaseRows' AS metric, (SELECT count(*) FROM b)::DOUBLE AS value, 'Count' AS unit
UNION ALL SELECT 'CustomerBehaviorRows', (SELECT count(*) FROM h)::DOUBLE, 'Count'
UNION ALL SELECT 'ContactResultMissingRate',
  (SELECT count(*) FILTER (WHERE contact_result_flag = 'missing')::DOUBLE / nullif(count(*), 0) * 100 FROM h), 'Percent'
"""

FEATURE_METRICS_SQL = f"""
WITH f AS ({layers.FEATURES_SQL})
SELECT 'TotalCustomersWithFeatures' AS metric, (SELECT count(*) FROM f) AS value, 'Count' AS unit
UNION ALL SELECT 'VIPCustomersCount', (SELECT count(*) FROM f WHERE customer_tier = 'VIP高价值'), 'Count'
UNION ALL SELECT 'AtRiskCustomersCount', (SELECT count(*) FROM f WHERE is_at_risk = 1), 'Count'
"""

TABLE_SHAPE_SQL = f"""
SELECT 'customer_base_raw' AS table_name, (SELECT count(*) FROM customer_base_raw) AS rows, 12 AS columns
UNION ALL SELECT 'customer_behavior_raw', (SELECT count(*) FROM customer_behavior_raw), 24
UNION ALL SELECT 'customer_base_cleaned', (SELECT count(*) FROM ({layers.CLEANED_BASE_SQL}) b), 15
UNION ALL SELECT 'customer_behavior_cleaned', (SELECT count(*) FROM ({layers.CLEANED_BEHAVIOR_SQL}) h), 27
UNION ALL SELECT 'customer_features', (SELECT count(*) FROM ({layers.FEATURES_SQL}) f), 44
"""

REQUIRE_NON_EMPTY_SQL = f"""
SELECT table_name, role, rows,
  CASE WHEN rows = 0 AND role = 'input' THEN 'error' WHEN rows = 0 THEN 'warning' ELSE 'ok' END AS status
FROM ({TABLE_SHAPE_SQL.replace(", 12 AS columns", ", 'input' AS role").replace(", 24", ", 'input'").replace(", 15", ", 'output'").replace(", 27", ", 'output'").replace(", 44", ", 'output'")}) q
"""

RULE_VIOLATIONS_SQL = f"""
WITH b AS ({layers.BASE_VALUE_RULES_SQL}), h AS ({layers.BEHAVIOR_VALUE_RULES_SQL})
SELECT 'customer_base' AS table_name, 'age_null' AS rule, (SELECT count(*) FROM b WHERE age IS NULL) AS violations
UNION ALL SELECT 'customer_base', 'income_null', (SELECT count(*) FROM b WHERE monthly_income IS NULL)
UNION ALL SELECT 'customer_base', 'gender_invalid', (SELECT count(*) FROM b WHERE gender_flag = 'invalid')
UNION ALL SELECT 'customer_behavior', 'assets_invalid', (SELECT count(*) FROM h WHERE total_assets_valid = 'invalid')
UNION ALL SELECT 'customer_behavior', 'balance_invalid', (SELECT count(*) FROM h WHERE assets_balance_check = 'invalid')
UNION ALL SELECT 'customer_behavior', 'contact_missing', (SELECT count(*) FROM h WHERE contact_result_flag = 'missing')
"""

RETENTION_RATE_SQL = f"""
SELECT 'customer_base' AS table_name, (SELECT count(*) FROM customer_base_raw) AS input_rows,
  (SELECT count(*) FROM ({layers.CLEANED_BASE_SQL}) b) AS output_rows,
  (SELECT count(*) FROM ({layers.CLEANED_BASE_SQL}) b)::DOUBLE / nullif((SELECT count(*) FROM customer_base_raw), 0) * 100 AS retention_percent
UNION ALL
SELECT 'customer_behavior', (SELECT count(*) FROM customer_behavior_raw),
  (SELECT count(*) FROM ({layers.CLEANED_BEHAVIOR_SQL}) h),
  (SELECT count(*) FROM ({layers.CLEANED_BEHAVIOR_SQL}) h)::DOUBLE / nullif((SELECT count(*) FROM customer_behavior_raw), 0) * 100
"""


def _null_counts_sql() -> str:
    parts = []
    for table, src, cols in (
        ("customer_base", layers.BASE_VALUE_RULES_SQL, schemas.CLEAN_BASE_COLUMNS),
        ("customer_behavior", layers.BEHAVIOR_VALUE_RULES_SQL, schemas.CLEAN_BEHAVIOR_COLUMNS),
    ):
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM ({src}) t")
    return "\nUNION ALL ".join(parts)


NULL_COUNTS_SQL = _null_counts_sql()

_MARKERS = ", ".join(f"'{m}'" for m in quality.MISSING_MARKERS)


def _missing_sql(table: str, cols: tuple[str, ...]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR {c}::VARCHAR IN ({_MARKERS})) AS missing_count, count(*) AS n FROM {table}"
        for c in cols
    )


MISSING_PROFILE_SQL = f"""
SELECT table_name, column_name, missing_count, {layers.sql_round("missing_count::DOUBLE / n * 100", 2)} AS missing_percent
FROM ({_missing_sql('customer_base_raw', schemas.BASE_COLUMNS)} UNION ALL {_missing_sql('customer_behavior_raw', schemas.BEHAVIOR_COLUMNS)}) q
WHERE missing_count > 0
"""

COMPLETENESS_SQL = f"""
SELECT table_name, (max(n) * count(*)) AS cells, sum(missing_count) AS missing_cells,
  (1 - sum(missing_count)::DOUBLE / nullif(max(n) * count(*), 0)) * 100 AS completeness_percent
FROM ({_missing_sql('customer_base_raw', schemas.BASE_COLUMNS)} UNION ALL {_missing_sql('customer_behavior_raw', schemas.BEHAVIOR_COLUMNS)}) q
GROUP BY table_name
"""

DUPLICATE_ROWS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS duplicate_rows, "
    f"(SELECT count(*) FROM {t}) > (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS has_duplicates"
    for t in INPUT_TABLES
)

DISTINCT_CUSTOMERS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(DISTINCT trim(customer_id, ' ')) FILTER (WHERE trim(customer_id, ' ') <> '') AS distinct_customers FROM {t}"
    for t in CUSTOMER_KEYED_TABLES
)

THRESHOLD_ALERTS_SQL = f"""
WITH m AS (
  SELECT metric, value FROM ({CLEANSING_METRICS_SQL}) c WHERE metric IN ('CustomerBehaviorRows', 'ContactResultMissingRate')
  UNION ALL SELECT 'JobFailures', 0e0
)
SELECT m.metric, m.value, r.comparison, r.threshold, r.severity
FROM m JOIN alert_rules r ON m.metric = r.metric
WHERE (r.comparison = '>=' AND m.value >= r.threshold) OR (r.comparison = '>' AND m.value > r.threshold)
   OR (r.comparison = '<' AND m.value < r.threshold)
"""
