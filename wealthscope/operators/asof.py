"""As-of joins: the newest fact known at the time of each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Microseconds of a day, the usual width of a bucket.
DAY = 86_400_000_000


def attach_latest(rows: DataFrame, facts: DataFrame, key: str, at: str, carry: Sequence[str], name: str = "latest", width: int = DAY) -> DataFrame:
    """Add to each row the fact of its ``key`` with the greatest ``at`` that is not after the row's.

    ``at`` is a whole number in both tables, such as microseconds; negated on both sides it
    finds the next fact instead.  ``name`` becomes a struct of ``at`` and the ``carry``
    columns, null if there is no such fact or the row's key or time is null.  Of facts with
    equal ``at`` the greatest by ``carry`` counts.

    Time is cut into buckets.  Inside one, rows and facts are sorted together; the newest
    fact of earlier buckets comes from one row per key and bucket.  A key with a large share
    of all rows is so spread over its buckets, and no pairs are formed.
    """
    fact = F.struct(at, *carry)
    known = facts.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(key, at, fact.alias("_fact"))
    both = rows.select(key, at, F.struct(*rows.columns).alias("_row")).unionByName(known, allowMissingColumns=True)
    both = both.withColumn("_bucket", F.floor(F.col(at) / F.lit(width)))

    # facts come before rows of the same time
    inside = Window.partitionBy(key, "_bucket").orderBy(F.col(at), F.col("_row").isNotNull(), "_fact")
    near = both.withColumn("_near", F.last("_fact", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    newest = both.groupBy(key, "_bucket").agg(F.max("_fact").alias("_newest"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = newest.select(key, "_bucket", F.last("_newest", ignorenulls=True).over(earlier).alias("_before")).where("_before is not null")
    found = near.where("_row is not null").join(before, [key, "_bucket"], "left")
    return found.select("_row.*", F.coalesce("_near", "_before").alias(name))
