"""Projection, filtering, deduplication, joins, set operations and ordering.

Top-1-per-key is written as ``row_number() == 1`` over a window: Spark plans it
as a partial ``WindowGroupLimit`` before the shuffle and a final one after, so
a hot key (an aggregate account holding a third of all rows) leaves each map
task as at most one row and never lands whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wealthscope.sources.workspace import staged

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def project(df: DataFrame, columns: Sequence[str | Column] | dict[str, str | Column]) -> DataFrame:
    """Select and rename columns; a dict maps output name to source column or expression."""
    if isinstance(columns, dict):
        return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])
    return df.select(*columns)


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``; null keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One row per key.  Without an order the other columns, ascending, break
    ties so the kept row is the same on every run and every task retry."""
    if order is None:
        order = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]
    return top_per_key(df, keys, order)


def dedup_latest(df: DataFrame, keys: Sequence[str], version: str, tie_break: str | None = None) -> DataFrame:
    """Per key keep the newest ``version`` (nulls last); ties go to the smallest ``tie_break``."""
    order = [F.col(version).desc_nulls_last()]
    if tie_break:
        order.append(F.col(tie_break).asc_nulls_last())
    return top_per_key(df, keys, order)


def latest_snapshot(df: DataFrame, key: str = "customer_id", period: str = "stat_month") -> DataFrame:
    """Each key's whole row with the greatest period, compared as text (null lowest)."""
    return top_per_key(df, [key], [F.col(period).desc_nulls_last()])


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table to every row.

    The one-row side is an aggregate with no grouping, so its size is proven;
    Spark plans a broadcast nested-loop join and the plan stays lazy.
    """
    return df.crossJoin(F.broadcast(one_row))


def join_left(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Left equi-join; both sides grow with the data, so no broadcast is forced."""
    return left.join(right, key, "left")


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank", partition: Sequence[str] = ()) -> DataFrame:
    """Add a gap-free 1-based rank under a total order (ties broken by the order's last key).

    Meant for small results (aggregates, top-k reports); for ranking whole input
    tables use :func:`global_rank`.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows under ``order`` with their rank; Spark runs it as a
    ``TakeOrderedAndProject`` that keeps only k rows per task."""
    limited = df.orderBy(*order).limit(k)
    return rank_rows(limited, order, name)


def preview(df: DataFrame, columns: Sequence[str], n: int, order: Sequence[Column]) -> DataFrame:
    """First n rows of chosen columns under a given order."""
    return df.select(*columns).orderBy(*order).limit(n)


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a gap-free 1-based rank under a total order (unique keys), computed
    without gathering the rows in one task.

    The rows are range-partitioned on the order and written once with their
    partition and their index in it; ranks and partition sizes come from that one
    result, so they agree whatever bounds the partitioning drew.  Each partition's
    offset is one row, broadcast.
    """
    nparts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(nparts, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    ordered = staged(ordered.withColumns({"_pid": F.shiftright(mid, _LOCAL_BITS), "_at": mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))}), "ranked")
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_at") + 1)
        .drop("_pid", "_at", "_offset")
    )


def value_blocks(df: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Exact rank blocks of the non-null values of ``value`` within each group.

    Output: the group columns, ``value``, ``_cnt`` (rows holding it), ``_before``
    (rows of the group with a smaller value) and ``_n`` (rows of the group); the
    value occupies ranks ``_before + 1 .. _before + _cnt``.

    Equal values are first combined map-side into one (value, count) row, so a
    value held by a third of all rows costs one row per task, never one task.
    The distinct values are then range-partitioned; a running sum inside each
    range partition plus the partition's offset (from one small row per
    partition and group, broadcast) gives every block its start.  ``groups``
    must be few, such as measured column names.
    """
    data = df.select(*groups, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    comp = data.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_cnt"))
    return counted_blocks(comp.withColumnRenamed("_v", value), value, groups)


def counted_blocks(comp: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """:func:`value_blocks` over rows already combined to one per (groups, value)
    with their row count in ``_cnt``."""
    comp = comp.select(*groups, F.col(value).alias("_v"), "_cnt")
    keys = [F.col(g).asc_nulls_first() for g in groups] + [F.col("_v").asc()]
    nparts = int(comp.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = staged(comp.repartitionByRange(nparts, *keys).withColumn("_pid", F.spark_partition_id()), "blocks")
    inside = Window.partitionBy("_pid", *groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_cnt").over(inside), F.lit(0)))
    totals = ranged.groupBy("_pid", *groups).agg(F.sum("_cnt").alias("_tot"))
    prior = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = totals.select(
        *[F.col(g).alias(f"_k{i}") for i, g in enumerate(groups)],
        F.col("_pid").alias("_opid"),
        F.coalesce(F.sum("_tot").over(prior), F.lit(0)).alias("_offset"),
        F.sum("_tot").over(whole).alias("_n"),
    )
    cond = [F.col("_pid") == F.col("_opid")] + [F.col(g).eqNullSafe(F.col(f"_k{i}")) for i, g in enumerate(groups)]
    joined = local.join(F.broadcast(offsets), cond)
    return joined.select(
        *groups,
        F.col("_v").alias(value),
        "_cnt",
        (F.col("_offset") + F.col("_local")).alias("_before"),
        "_n",
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Iterable[float],
    groups: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact quantiles by linear interpolation between the order statistics at
    position ``p * (n - 1)`` (0-based), per group.  Built on :func:`value_blocks`,
    so neither a hot value nor a whole group ever sits in one buffer."""
    return quantiles_from_blocks(value_blocks(df, value, groups), value, probs, groups, names)


def quantiles_from_blocks(
    blocks: DataFrame,
    value: str,
    probs: Iterable[float],
    groups: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Linear-interpolation quantiles read off rank blocks (see :func:`value_blocks`)."""
    probs = list(probs)
    names = list(names) if names else [f"q{int(round(p * 100))}" for p in probs]
    first, last = F.col("_before") + 1, F.col("_before") + F.col("_cnt")

    def holds(rank: Column) -> Column:
        return (first <= rank) & (rank <= last)

    aggs = []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        lo, hi = F.floor(h) + 1, F.ceil(h) + 1
        aggs += [
            F.max(F.when(holds(lo), F.col(value))).alias(f"_lo{i}"),
            F.max(F.when(holds(hi), F.col(value))).alias(f"_hi{i}"),
            F.max(h - F.floor(h)).alias(f"_f{i}"),
        ]
    grouped = blocks.groupBy(*groups) if groups else blocks.groupBy()
    inner = grouped.agg(*aggs)
    return inner.select(
        *groups,
        *[
            (F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).cast("double").alias(name)
            for i, name in enumerate(names)
        ],
    )
