"""Catalog registration and ad-hoc SQL over any layer."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wealthscope.operators.incremental import SchemaChange, schema_changes
from wealthscope.sources.io import drop_entry

log = logging.getLogger(__name__)


def discover_table(
    spark: SparkSession,
    path: str,
    fmt: str,
    name: str,
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Register the files at ``path`` as catalog table ``name``, with their columns and partitions.

    The schema is read from the files.  An existing table moves to ``path`` and takes its
    columns: new ones are added and changed types replaced, while columns that the files no
    longer have stay, with nulls (see :func:`update_columns`).
    """
    opts = dict(options or {})
    if fmt == "csv":
        opts.setdefault("header", "true")
        opts.setdefault("inferSchema", "true")
    found = spark.read.format(fmt).options(**opts).load(path).schema
    if spark.catalog.tableExists(name):
        update_columns(spark, name, found, path, fmt, partition_by, opts)
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        _create(spark, name, found, path, fmt, partition_by, opts)
    if partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _create(spark: SparkSession, name: str, schema: T.StructType, path: str, fmt: str, partition_by: Sequence[str], options: dict[str, str]) -> None:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    set_to = ", ".join(f"'{k}' '{v}'" for k, v in options.items())
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} {f'OPTIONS ({set_to})' if set_to else ''} {parts} LOCATION '{path}'")


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def update_columns(
    spark: SparkSession, name: str, found: T.StructType, path: str, fmt: str, partition_by: Sequence[str] = (), options: dict[str, str] | None = None
) -> list[SchemaChange]:
    """Bring a table's columns up to date with the schema ``found`` in newer files.

    Columns are matched by name.  Added and retyped ones are taken over; removed ones stay
    in the table and are logged as warnings.  Added columns are appended in place; for a
    changed type or partitioning the catalog entry is written anew, and no file is touched.
    """
    old = spark.table(name).schema
    changes = schema_changes(old, found)
    for c in changes:
        log.log(logging.WARNING if c.change == "removed" else logging.INFO, "table %s: column %s %s (%s -> %s)", name, c.column, c.change, c.old_type, c.new_type)
    new = {f.name: f for f in found.fields}
    added = [new[c.column] for c in changes if c.change == "added"]
    if any(c.change == "retyped" for c in changes) or partition_columns(spark, name) != list(partition_by):
        merged = T.StructType([new.get(f.name, f) for f in old.fields] + added)
        drop_entry(spark, name)
        _create(spark, name, merged, path, fmt, partition_by, options or {})
    elif added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in added)})")
    return changes


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for view, df in tables.items():
        df.createOrReplaceTempView(view)
    return spark.sql(query)
