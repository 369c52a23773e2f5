"""Incremental building blocks: look-back windows, versioned merges and schema drift."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wealthscope import schemas
from wealthscope.config import CleansingRules
from wealthscope.functions import expressions as X
from wealthscope.operators import cleansing
from wealthscope.operators import relational as R

log = logging.getLogger(__name__)

MERGED_BEHAVIOR_COLUMNS = (
    "id",
    "customer_id",
    "stat_month",
    *[c for c in schemas.CLEAN_BEHAVIOR_COLUMNS if c not in ("id", "customer_id", "stat_month")],
    "preferred_channel",
    "updated_at",
)


def lookback(df: DataFrame, ts: str, now: dt.datetime, interval: dt.timedelta) -> DataFrame:
    """Rows with ``ts`` strictly after ``now - interval`` and not after ``now``.

    Bounds are timestamp literals written in the session time zone, so the
    filter is pushed into the Parquet scan.
    """
    lo = (now - interval).strftime("%Y-%m-%d %H:%M:%S")
    hi = now.strftime("%Y-%m-%d %H:%M:%S")
    return df.where((F.col(ts) > F.to_timestamp(F.lit(lo))) & (F.col(ts) <= F.to_timestamp(F.lit(hi))))


def behavior_delta_rules(delta: DataFrame, rules: CleansingRules = CleansingRules()) -> DataFrame:
    """The value rules of the cleaned panel applied to typed correction rows:
    ids and contact results stripped of spaces, negatives clamped, bad flags
    nulled and the three validity flags added.  ``asset_level`` is absent there."""
    typed = delta.withColumns(
        {
            "id": X.strip_spaces("id"),
            "customer_id": X.strip_spaces("customer_id"),
            "contact_result": X.strip_spaces("contact_result"),
            "asset_level": F.lit(None).cast("string"),
        }
    )
    return cleansing.behavior_flags(typed, rules)


def merge_corrections(existing: DataFrame, delta_rows: DataFrame) -> DataFrame:
    """Newest version per (customer_id, stat_month): the correction with the greatest
    ``updated_at`` if the key has any, else the existing cleaned row."""
    old = existing.select(
        *[F.col(c) for c in schemas.CLEAN_BEHAVIOR_COLUMNS],
        F.lit(None).cast("string").alias("preferred_channel"),
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(0).alias("_src"),
    )
    new = delta_rows.select(*MERGED_BEHAVIOR_COLUMNS, F.lit(1).alias("_src"))
    both = old.unionByName(new)
    # Corrections beat existing rows, newer versions beat older ones; equal
    # versions fall back to the smallest id and then the other columns, so the
    # pick is the same on every run and every task retry.
    rest = [F.col(c).asc_nulls_last() for c in MERGED_BEHAVIOR_COLUMNS if c not in ("id", "customer_id", "stat_month", "updated_at")]
    order = [F.col("_src").desc(), F.col("updated_at").desc_nulls_last(), F.col("id").asc_nulls_last(), *rest]
    return R.top_per_key(both, ["customer_id", "stat_month"], order).select(*MERGED_BEHAVIOR_COLUMNS)


def newest_versions(rows: DataFrame) -> DataFrame:
    """One row per (customer_id, stat_month): the greatest ``updated_at``, rows without one last.

    Equal versions fall back to the smallest id and then the other columns."""
    rest = [F.col(c).asc_nulls_last() for c in MERGED_BEHAVIOR_COLUMNS if c not in ("id", "customer_id", "stat_month", "updated_at")]
    return R.top_per_key(rows, ["customer_id", "stat_month"], [F.col("updated_at").desc_nulls_last(), F.col("id").asc_nulls_last(), *rest])


@dataclass(frozen=True)
class SchemaChange:
    column: str
    change: str  # "added", "removed" or "retyped"
    old_type: str | None
    new_type: str | None


def schema_changes(old: T.StructType, new: T.StructType) -> list[SchemaChange]:
    """Columns added, removed or retyped between two schemas (by name)."""
    o = {f.name: f.dataType for f in old.fields}
    n = {f.name: f.dataType for f in new.fields}
    out = [SchemaChange(c, "added", None, n[c].simpleString()) for c in n if c not in o]
    out += [SchemaChange(c, "removed", o[c].simpleString(), None) for c in o if c not in n]
    out += [SchemaChange(c, "retyped", o[c].simpleString(), n[c].simpleString()) for c in n if c in o and o[c] != n[c]]
    return out


def _convert(col: str, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return F.col(col)
    if isinstance(source, T.StringType):
        if isinstance(target, T.DoubleType):
            return X.parse_decimal(col)
        if isinstance(target, T.IntegerType):
            return X.parse_integer(col)
        if isinstance(target, T.TimestampType):
            return X.parse_timestamp(col)
        if isinstance(target, T.DateType):
            return X.parse_date(col)
    return F.col(col).try_cast(target)


def evolve_schema(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union two batches whose schema drifted: columns in both take the newer type
    (old text parsed as the cleansing rules parse it), added columns are null on
    old rows, removed ones are kept and null on new rows.  Changes are logged."""
    changes = schema_changes(old.schema, new.schema)
    for ch in changes:
        level = logging.WARNING if ch.change == "removed" else logging.INFO
        log.log(level, "schema change: %s %s (%s -> %s)", ch.column, ch.change, ch.old_type, ch.new_type)
    new_types = {f.name: f.dataType for f in new.schema.fields}
    old_types = {f.name: f.dataType for f in old.schema.fields}
    converted = old.select(
        *[_convert(c, old_types[c], new_types.get(c, old_types[c])).alias(c) for c in old.columns]
    )
    return converted.unionByName(new, allowMissingColumns=True)
