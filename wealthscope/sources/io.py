"""Scans and sinks.

Writers never funnel a dataset through one task: files are written in parallel
unless a caller asks for a fixed number of files.  Every write is an overwrite
of a folder that the run owns, so a retried job replaces its own output.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir_or_db: str, table: str) -> DataFrame:
    """Scan a table: a catalog table if ``data_dir_or_db`` names a database that holds
    it, else ``<folder>/<table>.parquet``.  A failure aborts the job with the table named."""
    try:
        if spark.catalog.databaseExists(data_dir_or_db) and spark.catalog.tableExists(table, data_dir_or_db):
            return spark.table(f"{data_dir_or_db}.{table}")
    except Exception:  # a path is not a database name
        pass
    path = table_path(data_dir_or_db, table)
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        raise RuntimeError(f"cannot read table {table!r} at {path}") from exc


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


#: Text that no export holds: read as null, so that an empty field (null) and a quoted blank ("") stay apart.
_NO_TEXT = "\ufdd0"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, header: bool = True) -> DataFrame:
    """Read UTF-8 CSV: an empty field is null, ``""`` is blank text, and quoted text may
    hold commas, quotes and line breaks.

    With a header, columns are found by name, whatever their order in the file; a
    ``schema`` then picks and types columns and fails if one is missing.  Without a
    schema all columns are text.  Since a line break may lie inside a value, each file is
    read by one task: large exports should come as many files, as :func:`write_csv` writes them.
    """
    reader = spark.read.options(
        header=header, encoding="UTF-8", multiLine=True, escape='"', nullValue=_NO_TEXT, emptyValue="", enforceSchema=False
    )
    if schema is None or not header:
        return reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
    return reader.csv(path).select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_partition(df: DataFrame, **values: object) -> DataFrame:
    """Only the named partitions, e.g. ``read_partition(df, year=2025, month=6, day=15)``.
    On a partitioned dataset the filter prunes folders; on a flat one it is pushed
    into the Parquet scan."""
    cond = None
    for k, v in values.items():
        c = F.col(k) == F.lit(v)
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def write_parquet(df: DataFrame, path: str, files: int | None = None, partition_by: Sequence[str] = ()) -> str:
    """Overwrite a Parquet dataset; ``files`` fixes the file count on request."""
    if files:
        df = df.repartition(files) if files > 1 else df.coalesce(1)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Overwrite UTF-8 CSV, with or without a header.  Nulls become empty fields and blank text ``""``."""
    df.write.mode("overwrite").options(
        header=header, encoding="UTF-8", escape='"', emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)
    return path


def append_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("append").parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], dynamic: bool = False) -> str:
    """Write ``by`` partition folders (e.g. year/month/day).  With ``dynamic`` only
    the partitions present in ``df`` are replaced and the others survive."""
    writer = df.write.mode("overwrite").partitionBy(*by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path


def write_table(df: DataFrame, db: str, table: str, path: str) -> DataFrame:
    """Make ``df`` the contents of a catalog table, whatever it held before.

    The rows are written to ``path``, which must be new, and the table then switches to
    them (see :func:`publish`).  Database and table are created if absent.
    """
    df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    return publish(df.sparkSession, df, f"`{db}`.`{table}`", path)


def drop_entry(spark: SparkSession, name: str) -> None:
    """Remove a table from the catalog and leave its files.  A managed table, whose files would go too, is refused."""
    if spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"table {name} is managed by the catalog: dropping it would delete its files")
    spark.sql(f"DROP TABLE {name}")


def publish(spark: SparkSession, df: DataFrame, name: str, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new ``path``, then point catalog table ``name`` at it.

    Readers of ``name`` keep seeing the previous version until the write has
    succeeded; the switch is one catalog update.  Returns the published table.
    """
    write_parquet(df, path, partition_by=partition_by)
    schema_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    current = {f.name: f.dataType for f in df.schema.fields}
    if spark.catalog.tableExists(name) and {f.name: f.dataType for f in spark.table(name).schema.fields} != current:
        drop_entry(spark, name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING parquet{parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a single file, on the file system that Spark resolves it to."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return exists(spark, path) and hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on the file system that Spark resolves the path to."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)
