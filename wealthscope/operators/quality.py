"""Data-quality counters and run metrics.

Each counter set is one aggregate per input (a single scan) that is then
unpivoted into long rows, so adding a column or a rule never adds a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wealthscope import config as C
from wealthscope.functions import expressions as X
from wealthscope.operators import relational as R

# Whole-cell texts that CSV readers treat as missing values.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")


def _long(one_row: DataFrame, names: Sequence[str], key: str, value: str) -> DataFrame:
    """Unpivot a one-row aggregate into (key, value) rows."""
    return one_row.unpivot([], list(names), key, value)


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table name, row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")
    )


def column_types(df: DataFrame) -> list[tuple[str, str]]:
    """Column names and types, from the schema (no job)."""
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls per column, zero included: (table_name, column_name, null_count)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return _long(agg, df.columns, "column_name", "null_count").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("null_count").cast("bigint")
    )


def is_missing(c: str | Column) -> Column:
    """Null, or a whole text that CSV readers read as missing (spaces are not missing)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | col.cast("string").isin(list(MISSING_MARKERS))


def missing_counts(df: DataFrame) -> DataFrame:
    """One row with the total rows and the missing cells of each column."""
    return df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(c)).alias(c) for c in df.columns],
    )


def missing_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Only columns with missing cells: count and percent of rows (2 places)."""
    counts = missing_counts(df)
    long = counts.unpivot(["_rows"], list(df.columns), "column_name", "missing_count")
    return long.where(F.col("missing_count") > 0).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("missing_count").cast("bigint"),
        X.round_half_up(X.percent("missing_count", "_rows"), 2).alias("missing_percent"),
    )


def completeness(df: DataFrame, table_name: str) -> DataFrame:
    """(1 - missing cells / cells) * 100 over the whole table."""
    counts = missing_counts(df)
    ncols = len(df.columns)
    missing = None
    for c in df.columns:
        missing = F.col(c) if missing is None else missing + F.col(c)
    cells = F.col("_rows") * F.lit(ncols)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        cells.cast("bigint").alias("cells"),
        missing.cast("bigint").alias("missing_cells"),
        (F.lit(1.0) - F.try_divide(missing.cast("double"), cells.cast("double"))) * 100.0,
    ).toDF("table_name", "cells", "missing_cells", "completeness_percent")


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Surplus copies of fully identical rows: rows minus distinct rows.

    Counted as ``sum(n - 1)`` over groups of identical rows; the grouping
    combines map-side, so a row sent a million times costs one map-side entry.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")).select(
        F.lit(table_name).alias("table_name"), "duplicate_rows", (F.col("duplicate_rows") > 0).alias("has_duplicates")
    )


def distinct_count(df: DataFrame, col: str, table_name: str) -> DataFrame:
    """Exact number of distinct non-empty values after stripping U+0020 spaces."""
    key = X.strip_spaces(col)
    return (
        df.select(key.alias("_k"))
        .where(F.col("_k").isNotNull() & (F.col("_k") != ""))
        .agg(F.count_distinct("_k").alias("distinct_customers"))
        .select(F.lit(table_name).alias("table_name"), F.col("distinct_customers").cast("bigint"))
    )


def rule_violations(base_rows: DataFrame, behavior_rows: DataFrame) -> DataFrame:
    """Rows breaking each cleansing rule, counted before deduplication.

    ``base_rows`` and ``behavior_rows`` are the value-ruled rows (one per raw row).
    """
    base = base_rows.agg(
        F.count_if(F.col("age").isNull()).alias("age_null"),
        F.count_if(F.col("monthly_income").isNull()).alias("income_null"),
        F.count_if(F.col("gender_flag") == "invalid").alias("gender_invalid"),
    )
    beh = behavior_rows.agg(
        F.count_if(F.col("total_assets_valid") == "invalid").alias("assets_invalid"),
        F.count_if(F.col("assets_balance_check") == "invalid").alias("balance_invalid"),
        F.count_if(F.col("contact_result_flag") == "missing").alias("contact_missing"),
    )
    return _long(base, ["age_null", "income_null", "gender_invalid"], "rule", "violations").select(
        F.lit("customer_base").alias("table_name"), "rule", F.col("violations").cast("bigint")
    ).unionByName(
        _long(beh, ["assets_invalid", "balance_invalid", "contact_missing"], "rule", "violations").select(
            F.lit("customer_behavior").alias("table_name"), "rule", F.col("violations").cast("bigint")
        )
    )


BASE_REPORT_METRICS = (
    "input_rows",
    "output_rows",
    "duplicate_removed",
    "age_invalid_count",
    "income_invalid_count",
    "gender_invalid_count",
)
BEHAVIOR_REPORT_METRICS = (
    "input_rows",
    "output_rows",
    "duplicate_removed",
    "contact_result_missing",
    "assets_invalid_count",
)


def base_report_counts(cleaned_base: DataFrame) -> list[Column]:
    """Counters of the cleaned base (after deduplication)."""
    return [
        F.count(F.lit(1)).alias("output_rows"),
        F.count_if(F.col("age").isNull()).alias("age_invalid_count"),
        F.count_if(F.col("monthly_income").isNull()).alias("income_invalid_count"),
        F.count_if(F.col("gender_flag") == "invalid").alias("gender_invalid_count"),
    ]


def behavior_report_counts(cleaned_behavior: DataFrame) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("output_rows"),
        F.count_if(F.col("contact_result_flag") == "missing").alias("contact_result_missing"),
        F.count_if(F.col("total_assets_valid") == "invalid").alias("assets_invalid_count"),
    ]


def _report(raw: DataFrame, cleaned: DataFrame, counters: list[Column], metrics: Sequence[str], table_name: str) -> DataFrame:
    inputs = raw.agg(F.count(F.lit(1)).alias("input_rows"))
    outputs = cleaned.agg(*counters)
    both = R.attach_scalars(inputs, outputs).withColumn(
        "duplicate_removed", F.col("input_rows") - F.col("output_rows")
    )
    both = both.select(*[F.col(m).cast("bigint").alias(m) for m in metrics])
    return _long(both, metrics, "metric", "value").select(F.lit(table_name).alias("table_name"), "metric", "value")


def quality_report(raw_base: DataFrame, cleaned_base: DataFrame, raw_behavior: DataFrame, cleaned_behavior: DataFrame) -> DataFrame:
    """The cleansing job's report: (table_name, metric, value), eleven rows."""
    return _report(raw_base, cleaned_base, base_report_counts(cleaned_base), BASE_REPORT_METRICS, "customer_base").unionByName(
        _report(
            raw_behavior,
            cleaned_behavior,
            behavior_report_counts(cleaned_behavior),
            BEHAVIOR_REPORT_METRICS,
            "customer_behavior",
        )
    )


def retention_rate(report: DataFrame) -> DataFrame:
    """Output rows over input rows * 100, per table, from a quality report."""
    wide = report.groupBy("table_name").agg(
        F.max(F.when(F.col("metric") == "input_rows", F.col("value"))).alias("input_rows"),
        F.max(F.when(F.col("metric") == "output_rows", F.col("value"))).alias("output_rows"),
    )
    return wide.select(
        "table_name",
        F.col("input_rows").cast("bigint"),
        F.col("output_rows").cast("bigint"),
        X.percent("output_rows", "input_rows").alias("retention_percent"),
    )


def metrics_frame(rows: Sequence[tuple[str, object, str]], spark) -> DataFrame:
    return spark.createDataFrame(
        [(m, None if v is None else float(v), u) for m, v, u in rows], "metric string, value double, unit string"
    )


def cleansing_metrics(cleaned_base: DataFrame, cleaned_behavior: DataFrame) -> DataFrame:
    """CustomerBaseRows, CustomerBehaviorRows and ContactResultMissingRate (percent)."""
    b = cleaned_base.agg(F.count(F.lit(1)).alias("base_rows"))
    h = cleaned_behavior.agg(
        F.count(F.lit(1)).alias("behavior_rows"),
        F.count_if(F.col("contact_result_flag") == "missing").alias("missing"),
    )
    wide = R.attach_scalars(b, h).select(
        F.col("base_rows").cast("double").alias("CustomerBaseRows"),
        F.col("behavior_rows").cast("double").alias("CustomerBehaviorRows"),
        X.percent("missing", "behavior_rows").alias("ContactResultMissingRate"),
    )
    long = _long(wide, ["CustomerBaseRows", "CustomerBehaviorRows", "ContactResultMissingRate"], "metric", "value")
    return long.withColumn(
        "unit", F.when(F.col("metric") == "ContactResultMissingRate", F.lit("Percent")).otherwise(F.lit("Count"))
    )


def feature_metrics(features: DataFrame) -> DataFrame:
    """TotalCustomersWithFeatures, VIPCustomersCount, AtRiskCustomersCount."""
    wide = features.agg(
        F.count(F.lit(1)).alias("TotalCustomersWithFeatures"),
        F.count_if(F.col("customer_tier") == C.TIER_VIP).alias("VIPCustomersCount"),
        F.count_if(F.col("is_at_risk") == 1).alias("AtRiskCustomersCount"),
    )
    names = ["TotalCustomersWithFeatures", "VIPCustomersCount", "AtRiskCustomersCount"]
    return _long(wide, names, "metric", "value").select(
        "metric", F.col("value").cast("bigint"), F.lit("Count").alias("unit")
    )


def threshold_alerts(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules that hold against the metric values: (metric, value, comparison, threshold, severity).

    The rules table is a handful of rows; it is joined by metric name.
    """
    joined = metrics.select("metric", "value").join(F.broadcast(rules), "metric")
    v, t = F.col("value"), F.col("threshold")
    holds = (
        F.when(F.col("comparison") == ">=", v >= t)
        .when(F.col("comparison") == ">", v > t)
        .when(F.col("comparison") == "<", v < t)
        .when(F.col("comparison") == "<=", v <= t)
        .when(F.col("comparison") == "==", v == t)
    )
    return joined.where(F.coalesce(holds, F.lit(False))).select("metric", "value", "comparison", "threshold", "severity")


def non_empty_status(counts: DataFrame) -> DataFrame:
    """Guard status per table from (table_name, role, rows): empty input is an
    error, empty output a warning."""
    return counts.withColumn(
        "status",
        F.when((F.col("rows") == 0) & (F.col("role") == "input"), F.lit("error"))
        .when((F.col("rows") == 0) & (F.col("role") == "output"), F.lit("warning"))
        .otherwise(F.lit("ok")),
    )


class EmptyInputError(RuntimeError):
    """A job's input table is empty; the run stops before writing."""


def require_non_empty(df: DataFrame, name: str, severity: str = "error") -> bool:
    """Check that ``df`` has a row (one short job); raise on an empty input,
    return False on an empty output so the caller can warn."""
    empty = df.isEmpty()
    if empty and severity == "error":
        raise EmptyInputError(f"input {name!r} is empty")
    return not empty
