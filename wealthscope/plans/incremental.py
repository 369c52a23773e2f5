"""Incremental loads, merges and refreshes over the contact feed and the behaviour panel.

Every writer here is idempotent: a batch is written to a folder named by what
it covers (its starting mark, its partition), with overwrite, so a retried run
replaces its own output instead of appending twice.  State (the load mark) is a
small Parquet table advanced only after the batch it covers has been written.
Tables that readers use are switched to new data only after a write succeeded.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wealthscope import schemas
from wealthscope.operators import features, incremental
from wealthscope.plans import jobs, layers
from wealthscope.sources import catalog, io, workspace

log = logging.getLogger(__name__)

STATE_SCHEMA = "run_time timestamp, mark timestamp, rows bigint"


def _ts(value: dt.datetime) -> F.Column:
    """A wall-clock time of the session's time zone."""
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))


def read_mark(spark: SparkSession, state_path: str) -> int | None:
    """The mark saved by the latest completed run, in microseconds since 1970, or None before the first run."""
    if not io.exists(spark, state_path):
        return None
    row = spark.read.schema(STATE_SCHEMA).parquet(state_path).orderBy(F.col("run_time").desc()).select(F.unix_micros("mark")).first()
    return None if row is None else row[0]


def load_since_mark(
    spark: SparkSession,
    source: DataFrame,
    ts: str,
    run_time: dt.datetime,
    sink: str,
    state_path: str,
    first_lookback: dt.timedelta = dt.timedelta(days=7),
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> int:
    """One incremental run: append rows with ``ts`` after the saved mark and at most
    ``run_time``, then advance the mark to the greatest ``ts`` taken.  Returns the mark.

    Marks are exact microseconds, whatever the time zones of session and machine.  The
    batch folder is named by the starting mark, so a retry after a failure rewrites the
    same folder.  The mark moves only once the batch is written; a run with no new rows
    writes nothing and keeps the mark.
    """
    mark = read_mark(spark, state_path)
    if mark is None:
        mark = spark.range(1).select(F.unix_micros(_ts(run_time - first_lookback))).first()[0]
    since = F.timestamp_micros(F.lit(mark))
    batch = source.where((F.col(ts) > since) & (F.col(ts) <= _ts(run_time)))
    folder = f"{sink}/batch={mark}"
    io.write_parquet(transform(batch).withColumn("batch_mark", since), folder)
    stats = spark.read.parquet(folder).agg(F.unix_micros(F.max(ts)).alias("m"), F.count(F.lit(1)).alias("n")).first()
    new_mark = mark if stats["m"] is None else stats["m"]
    state = spark.range(1).select(
        _ts(run_time).alias("run_time"), F.timestamp_micros(F.lit(new_mark)).alias("mark"), F.lit(stats["n"]).cast("bigint").alias("rows")
    )
    io.write_parquet(state, f"{state_path}/run={run_time.strftime('%Y%m%d%H%M%S')}", files=1)
    log.info("incremental run %s: %s rows, mark now %s", run_time, stats["n"], new_mark)
    return new_mark


# --- behaviour corrections ---------------------------------------------------------

MERGE_NOW = dt.datetime(2025, 7, 3)


def _corrections(spark: SparkSession, data_dir: str, window: dt.timedelta | None) -> DataFrame:
    delta = layers.table(spark, data_dir, "customer_behavior_delta")
    if window is not None:
        delta = incremental.lookback(delta, "updated_at", MERGE_NOW, window)
    return incremental.behavior_delta_rules(delta)


def merged_panel(spark: SparkSession, data_dir: str, window: dt.timedelta | None = None) -> DataFrame:
    return incremental.merge_corrections(layers.cleaned_behavior(spark, data_dir), _corrections(spark, data_dir, window))


def _publish_panel(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = f"{workspace.run_dir(spark, job)}/customer_behavior_merged"
    return io.publish(spark, df, f"{job}_panel", path).select(*incremental.MERGED_BEHAVIOR_COLUMNS)


def behavior_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every late or corrected row to the cleaned panel, newest version winning."""
    return _publish_panel(spark, merged_panel(spark, data_dir), "behavior_correction_merge")


WINDOW_COLUMNS = ("customer_id", "stat_month", "id", "total_assets", "app_login_count", "contact_result", "total_assets_valid", "updated_at")


def late_data_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections of the last 24 hours before 2025-07-03 00:00."""
    merged = _publish_panel(spark, merged_panel(spark, data_dir, dt.timedelta(hours=24)), "late_data_window")
    return merged.select(*WINDOW_COLUMNS)


def backfill_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections of the last 30 days before 2025-07-03 00:00."""
    merged = _publish_panel(spark, merged_panel(spark, data_dir, dt.timedelta(days=30)), "backfill_window")
    return merged.select(*WINDOW_COLUMNS)


def rescore_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections, write the panel, then rebuild and publish the whole feature table
    from it: one corrected row can move the quartile cuts and so anyone's score."""
    panel = _publish_panel(spark, merged_panel(spark, data_dir), "rescore_after_corrections")
    feats = features.customer_features(layers.cleaned_base(spark, data_dir), panel)
    path = f"{workspace.run_dir(spark, 'rescore_after_corrections')}/customer_features"
    return io.publish(spark, feats, "rescored_customer_features", path).select(*schemas.FEATURE_COLUMNS)


def schema_evolution_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the old all-text export with the newer typed one, every column and row kept."""
    old = layers.raw_behavior(spark, data_dir).withColumn("source", F.lit("raw"))
    new = layers.table(spark, data_dir, "customer_behavior_delta").withColumn("source", F.lit("delta"))
    merged = incremental.evolve_schema(old, new)
    cols = ["source", "id", "customer_id", "stat_month"] + [
        c for c in incremental.MERGED_BEHAVIOR_COLUMNS if c not in ("id", "customer_id", "stat_month")
        and c not in ("total_assets_valid", "assets_balance_check", "contact_result_flag")
    ]
    return merged.select(*cols)


# --- catalog -----------------------------------------------------------------------------

def catalog_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw exports as raw_ tables and the cleaned layer (written by the
    cleansing job) as cleaned_ tables with their partitions; list what was registered."""
    out = workspace.run_dir(spark, "catalog_discovery")
    run = jobs.run_cleansing(spark, layers.raw_base(spark, data_dir), layers.raw_behavior(spark, data_dir), out)
    entries = [
        ("raw_customer_base", "raw", io.table_path(data_dir, "customer_base_raw"), ()),
        ("raw_customer_behavior", "raw", io.table_path(data_dir, "customer_behavior_raw"), ()),
        ("raw_customer_contacts", "raw", io.table_path(data_dir, "customer_contacts"), ()),
        ("cleaned_customer_base", "cleaned", run.base_path, ()),
        ("cleaned_customer_behavior", "cleaned", run.behavior_path, jobs.BEHAVIOR_PARTITIONS),
    ]
    rows = []
    for name, layer, path, parts in entries:
        schema = catalog.discover_table(spark, path, "parquet", name, parts).schema
        parts = catalog.partition_columns(spark, name)
        npart = spark.sql(f"SHOW PARTITIONS {name}").count() if parts else 0
        rows.append((name, layer, path, len(schema.fields), ",".join(parts), npart, schema.simpleString()))
    return spark.createDataFrame(
        rows,
        T.StructType(
            [
                T.StructField("table_name", T.StringType()),
                T.StructField("layer", T.StringType()),
                T.StructField("location", T.StringType()),
                T.StructField("columns", T.IntegerType()),
                T.StructField("partition_columns", T.StringType()),
                T.StructField("partitions", T.LongType()),
                T.StructField("schema", T.StringType()),
            ]
        ),
    )


def catalog_schema_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the old behaviour export, then the newer one under the same name; list what became of each column."""
    name = workspace.catalog_name("behavior_exports")
    old = catalog.discover_table(spark, io.table_path(data_dir, "customer_behavior_raw"), "parquet", name).schema
    new = io.read_parquet(spark, io.table_path(data_dir, "customer_behavior_delta")).schema
    table = catalog.discover_table(spark, io.table_path(data_dir, "customer_behavior_delta"), "parquet", name)
    changes = {c.column: c.change for c in incremental.schema_changes(old, new)}
    columns = [
        F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(changes.get(f.name, "kept")).alias("change"), F.count(f.name).alias("non_null"),
        )
        for f in table.schema.fields
    ]
    return table.agg(F.array(*columns).alias("c")).select(F.inline("c"))


# --- reference SQL (DuckDB) of the incremental queries -----------------------------------

_MERGED_COLS = incremental.MERGED_BEHAVIOR_COLUMNS
_TIE_COLS = [c for c in _MERGED_COLS if c not in ("id", "customer_id", "stat_month", "updated_at")]


def _delta_rules_sql(where: str = "TRUE") -> str:
    cols = []
    for c in _MERGED_COLS:
        if c in ("id", "customer_id", "contact_result"):
            cols.append(f"trim({c}, ' ') AS {c}")
        elif c in ("credit_card_monthly_expense", "investment_monthly_count", "app_login_count", "app_financial_view_time", "app_product_compare_count"):
            cols.append(f"CASE WHEN {c} < 0 THEN 0 ELSE {c} END AS {c}")
        elif c in ("deposit_flag", "financial_flag", "fund_flag", "insurance_flag"):
            cols.append(f"CASE WHEN {c} IN (0, 1) THEN {c} END AS {c}")
        elif c == "asset_level":
            cols.append("NULL::VARCHAR AS asset_level")
        elif c == "total_assets_valid":
            cols.append("CASE WHEN total_assets >= 0 AND total_assets < 100000000 THEN 'valid' ELSE 'invalid' END AS total_assets_valid")
        elif c == "assets_balance_check":
            cols.append("CASE WHEN deposit_balance + financial_balance + fund_balance + insurance_balance > 0 THEN 'valid' ELSE 'invalid' END AS assets_balance_check")
        elif c == "contact_result_flag":
            cols.append("CASE WHEN contact_result IS NULL THEN 'missing' ELSE 'present' END AS contact_result_flag")
        elif c in ("last_app_login_time", "last_contact_time", "updated_at"):
            cols.append(f"{c}::TIMESTAMP AS {c}")
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM customer_behavior_delta WHERE {where}"


def merged_panel_sql(where: str = "TRUE") -> str:
    existing = ", ".join(
        [c for c in _MERGED_COLS if c not in ("preferred_channel", "updated_at")]
        + ["NULL::VARCHAR AS preferred_channel", "NULL::TIMESTAMP AS updated_at"]
    )
    ties = ", ".join(f"{c} ASC NULLS LAST" for c in _TIE_COLS)
    return f"""
SELECT {', '.join(_MERGED_COLS)} FROM (
  SELECT {existing}, 0 AS src FROM ({layers.CLEANED_BEHAVIOR_SQL}) e
  UNION ALL SELECT *, 1 AS src FROM ({_delta_rules_sql(where)}) d
) u
QUALIFY row_number() OVER (PARTITION BY customer_id, stat_month
  ORDER BY src DESC, updated_at DESC NULLS LAST, id ASC NULLS LAST, {ties}) = 1
"""


_NOW = "TIMESTAMP '2025-07-03 00:00:00'"
BEHAVIOR_CORRECTION_MERGE_SQL = merged_panel_sql()
LATE_DATA_WINDOW_SQL = f"SELECT {', '.join(WINDOW_COLUMNS)} FROM ({merged_panel_sql(f'updated_at > {_NOW} - INTERVAL 24 HOUR AND updated_at <= {_NOW}')}) m"
BACKFILL_WINDOW_SQL = f"SELECT {', '.join(WINDOW_COLUMNS)} FROM ({merged_panel_sql(f'updated_at > {_NOW} - INTERVAL 30 DAY AND updated_at <= {_NOW}')}) m"
RESCORE_AFTER_CORRECTIONS_SQL = layers.features_sql(BEHAVIOR_CORRECTION_MERGE_SQL)
POINT_IN_TIME_FEATURES_SQL = layers.features_sql(
    f"SELECT * FROM ({layers.CLEANED_BEHAVIOR_SQL}) h WHERE stat_month <= '2024-12'", "DATE '2024-12-31'"
)


def _schema_evolution_sql() -> str:
    raw_cols = []
    typed = layers._behavior_typed(trim_text=False)
    for c in ["source", "id", "customer_id", "stat_month"] + [
        c for c in _MERGED_COLS if c not in ("id", "customer_id", "stat_month", "total_assets_valid", "assets_balance_check", "contact_result_flag")
    ]:
        if c == "source":
            raw_cols.append("'raw' AS source")
        elif c == "preferred_channel":
            raw_cols.append("NULL::VARCHAR AS preferred_channel")
        elif c == "updated_at":
            raw_cols.append("NULL::TIMESTAMP AS updated_at")
        else:
            raw_cols.append(c)
    delta_cols = [
        "'delta' AS source" if c == "source" else ("NULL::VARCHAR AS asset_level" if c == "asset_level" else (f"{c}::TIMESTAMP AS {c}" if c in ("last_app_login_time", "last_contact_time", "updated_at") else c))
        for c in [x.split(" AS ")[-1] for x in raw_cols]
    ]
    return f"SELECT {', '.join(raw_cols)} FROM ({typed}) r UNION ALL SELECT {', '.join(delta_cols)} FROM customer_behavior_delta"


SCHEMA_EVOLUTION_MERGE_SQL = _schema_evolution_sql()
