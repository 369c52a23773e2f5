"""Jobs over the contact-detail feed: validation, quality trend, upserts,
partition refreshes and the timestamp-mark incremental load."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wealthscope.operators import contacts as K
from wealthscope.operators import history
from wealthscope.plans import layers
from wealthscope.plans.incremental import load_since_mark
from wealthscope.sources import io, workspace


def validate_contact_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated contact rows; rows with a bad e-mail or phone also go to a quarantine table."""
    contacts = layers.table(spark, data_dir, "customer_contacts")
    validated = K.validate_contact_formats(contacts)
    io.write_parquet(K.quarantine(validated), f"{workspace.run_dir(spark, 'validate_contact_formats')}/quarantine")
    return validated


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day invalid e-mail and phone rates with the change from the previous day."""
    contacts = layers.table(spark, data_dir, "customer_contacts")
    return K.quality_trend(K.validate_contact_formats(contacts, keep=("year", "month", "day")))


CONTACT_LOAD_SCHEMA = (
    "customer_id string, name string, email string, phone string, created_at timestamp, "
    "updated_at timestamp, year int, month int, day int, batch_mark timestamp"
)


def incremental_contacts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty daily runs over June 2025, each at the next midnight seeing only the
    load days so far; returns every appended row with the mark its run started from."""
    contacts = layers.table(spark, data_dir, "customer_contacts")
    root = workspace.run_dir(spark, "incremental_contacts_load")
    sink, state = f"{root}/contacts", f"{root}/state"
    for d in range(1, 31):
        visible = contacts.where(F.make_date("year", "month", "day") <= F.lit(dt.date(2025, 6, d)))
        load_since_mark(spark, visible, "updated_at", dt.datetime(2025, 6, d) + dt.timedelta(days=1), sink, state)
    cols = [c.split()[0] for c in CONTACT_LOAD_SCHEMA.split(", ")]
    return spark.read.schema(CONTACT_LOAD_SCHEMA).parquet(sink).select(*cols)


def contacts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the second half of June into the first: newest version per customer,
    written to a new folder and then published as the merged contact table."""
    contacts = layers.table(spark, data_dir, "customer_contacts")
    existing = contacts.where(F.col("day") <= 15)
    incoming = contacts.where(F.col("day") >= 16)
    merged = K.contacts_upsert(existing, incoming)
    path = f"{workspace.run_dir(spark, 'contacts_upsert')}/contacts_merged"
    return io.publish(spark, merged, "contacts_merged", path)


VALIDATED_CONTACT_SCHEMA = (
    "customer_id string, updated_at timestamp, email_clean string, phone_clean string, "
    "email_valid boolean, phone_valid boolean, year int, month int, day int"
)


def refresh_partition(
    spark: SparkSession, source: DataFrame, out: str, day: dt.date, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Reprocess one load day and overwrite only its partition (dynamic overwrite)."""
    rows = io.read_partition(source, year=day.year, month=day.month, day=day.day)
    io.write_partitioned(transform(rows), out, ["year", "month", "day"], dynamic=True)


def daily_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every load day's validated contacts, then reprocess 2025-06-15 alone."""
    contacts = layers.table(spark, data_dir, "customer_contacts")
    out = f"{workspace.run_dir(spark, 'daily_partition_refresh')}/contacts_validated"

    def transform(df: DataFrame) -> DataFrame:
        return K.validate_contact_formats(df, keep=("year", "month", "day"))

    io.write_partitioned(transform(contacts), out, ["year", "month", "day"])
    refresh_partition(spark, contacts, out, dt.date(2025, 6, 15), transform)
    cols = [c.split()[0] for c in VALIDATED_CONTACT_SCHEMA.split(", ")]
    return spark.read.schema(VALIDATED_CONTACT_SCHEMA).parquet(out).select(*cols)


def load_history_day(spark: SparkSession, loaded: DataFrame, store: str, day: dt.date, before: dt.date | None) -> DataFrame:
    """Merge one load day into the versions stored after the day ``before`` (None: none yet).

    The result goes to a folder named by the day, so a repeated load replaces its own output
    and readers keep the previous state until it is written.  Returns the stored versions.
    """
    schema = history.VERSION_SCHEMA
    stored = spark.createDataFrame([], schema) if before is None else spark.read.schema(schema).parquet(f"{store}/after={before}")
    io.write_parquet(history.merge_versions(stored, history.versions_of(loaded)), f"{store}/after={day}")
    return spark.read.schema(schema).parquet(f"{store}/after={day}")


def contact_detail_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All load days applied in turn; every period in which a customer's details held."""
    contacts = layers.table(spark, data_dir, "customer_contacts")
    store = f"{workspace.run_dir(spark, 'contact_detail_history')}/versions"
    load_day = F.make_date("year", "month", "day")
    days = [r[0] for r in contacts.select(load_day).distinct().orderBy(load_day).collect()]  # one small row per load
    versions, before = spark.createDataFrame([], history.VERSION_SCHEMA), None
    for day in days:
        rows = io.read_partition(contacts, year=day.year, month=day.month, day=day.day)
        versions, before = load_history_day(spark, rows, store, day, before), day
    return history.periods(versions)


# --- reference SQL (DuckDB) of the contact-feed queries -------------------------------------

VALIDATE_CONTACT_FORMATS_SQL = """
WITH c AS (
  SELECT trim(customer_id, ' ') AS customer_id, updated_at,
    CASE WHEN regexp_full_match(lower(trim(email, ' ')), '[a-z0-9._%+-]+@([a-z0-9-]+\\.)+[a-z]{2,}') THEN lower(trim(email, ' ')) END AS email_clean,
    CASE WHEN regexp_full_match(regexp_replace(regexp_replace(phone, '[ -]', '', 'g'), '^\\+86', ''), '1[0-9]{10}')
         THEN regexp_replace(regexp_replace(phone, '[ -]', '', 'g'), '^\\+86', '') END AS phone_clean
  FROM customer_contacts
)
SELECT customer_id, updated_at, email_clean, phone_clean, email_clean IS NOT NULL AS email_valid, phone_clean IS NOT NULL AS phone_valid FROM c
"""

QUALITY_TREND_SQL = """
WITH c AS (
  SELECT make_date(year, month, day) AS load_date,
    regexp_full_match(lower(trim(email, ' ')), '[a-z0-9._%+-]+@([a-z0-9-]+\\.)+[a-z]{2,}') IS TRUE AS email_valid,
    regexp_full_match(regexp_replace(regexp_replace(phone, '[ -]', '', 'g'), '^\\+86', ''), '1[0-9]{10}') IS TRUE AS phone_valid
  FROM customer_contacts
), d AS (
  SELECT load_date, count(*) AS rows,
    count(*) FILTER (WHERE NOT email_valid)::DOUBLE / count(*) * 100 AS invalid_email_percent,
    count(*) FILTER (WHERE NOT phone_valid)::DOUBLE / count(*) * 100 AS invalid_phone_percent
  FROM c GROUP BY load_date
)
SELECT load_date, rows, invalid_email_percent, invalid_phone_percent,
  invalid_email_percent - lag(invalid_email_percent) OVER (ORDER BY load_date) AS email_change,
  invalid_phone_percent - lag(invalid_phone_percent) OVER (ORDER BY load_date) AS phone_change
FROM d
"""

CONTACT_DETAIL_HISTORY_SQL = """
WITH v AS (
  SELECT trim(customer_id, ' ') AS customer_id, name, email, phone, updated_at FROM customer_contacts
  QUALIFY row_number() OVER (PARTITION BY trim(customer_id, ' '), updated_at
    ORDER BY make_date(year, month, day) DESC, name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST) = 1
), s AS (
  SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR email IS DISTINCT FROM lag(email) OVER w
    OR phone IS DISTINCT FROM lag(phone) OVER w AS starts
  FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
), p AS (SELECT *, lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to FROM s WHERE starts)
SELECT customer_id, name, email, phone, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current FROM p
"""

CONTACTS_UPSERT_SQL = """
SELECT customer_id, name, email, phone, created_at, updated_at FROM (
  SELECT trim(customer_id, ' ') AS customer_id, name, email, phone, created_at, updated_at, CASE WHEN day >= 16 THEN 1 ELSE 0 END AS src
  FROM customer_contacts
) c
QUALIFY row_number() OVER (PARTITION BY customer_id
  ORDER BY updated_at DESC NULLS LAST, src DESC, name ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST, created_at ASC NULLS LAST) = 1
"""


def _refresh_sql() -> str:
    return VALIDATE_CONTACT_FORMATS_SQL.replace(
        "updated_at,\n    CASE", "updated_at, year, month, day,\n    CASE", 1
    ).replace("phone_clean IS NOT NULL AS phone_valid FROM c", "phone_clean IS NOT NULL AS phone_valid, year, month, day FROM c")


DAILY_PARTITION_REFRESH_SQL = _refresh_sql()
