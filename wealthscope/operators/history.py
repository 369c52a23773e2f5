"""Contact details over time: every version with the period in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wealthscope.functions import expressions as X

DETAILS = ("name", "email", "phone")
VERSION_SCHEMA = "customer_id string, name string, email string, phone string, load_day date, valid_from timestamp, valid_to timestamp"


def versions_of(contacts: DataFrame) -> DataFrame:
    """Feed rows as versions, valid from their ``updated_at``."""
    return contacts.select(
        X.strip_spaces("customer_id").alias("customer_id"), *DETAILS, F.make_date("year", "month", "day").alias("load_day"), F.col("updated_at").alias("valid_from")
    )


def merge_versions(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Put loaded versions into the stored ones, each valid until the customer's next.

    Versions are ordered by the time they took effect, not by arrival, so a late one splits
    the period that it falls into.  Of several with one time the latest load day counts,
    then the greatest details.  Loading the same rows again changes nothing.
    """
    both = stored.drop("valid_to").unionByName(loaded).repartition("customer_id")  # serves both windows
    same_time = Window.partitionBy("customer_id", "valid_from").orderBy(F.col("load_day").desc(), *[F.col(c).desc_nulls_last() for c in DETAILS])
    single = both.withColumn("_rn", F.row_number().over(same_time)).where("_rn = 1").drop("_rn")
    return single.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from")))


def periods(versions: DataFrame) -> DataFrame:
    """The history that versions add up to: neighbours with equal details form one period."""
    by_time = Window.partitionBy("customer_id").orderBy("valid_from")
    details = F.struct(*DETAILS)
    starts = F.lag("valid_from").over(by_time).isNull() | ~details.eqNullSafe(F.lag(details).over(by_time))
    first = versions.withColumn("_starts", starts).where("_starts").withColumn("valid_to", F.lead("valid_from").over(by_time))
    return first.select("customer_id", *DETAILS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))
