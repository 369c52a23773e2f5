"""A Merkle manifest of a dataset, with a proof for every row.

Every node carries the interval of leaf positions that it covers.  A node lies below
another if its interval lies inside the other's, so ancestors are attached by joins on
containment, kept small by a bucket for each possible parent; what a parent's interval
holds besides the node's own are its siblings.

Trees have a fixed fan-out and grow level by level, from joined digests.  Proofs are
handed down the same levels: a parent passes its own on to its few children, so no node
ever meets all rows below it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wealthscope.llm.common import running_total, staged
from wealthscope.operators.relational import attach_scalars

#: Children of a node.
FAN_OUT = 8
#: One level of a proof: the digests before and after the node's own, joined.
PATH = "array<struct<before:string,after:string>>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 over some columns of a row, each as its UTF-8 byte count, ``:`` and value, or ``-`` if null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def _joined(digests: str | Column) -> Column:
    return F.array_join(F.transform(digests, lambda x: x["digest"]), "")


def _parent(level: int) -> Column:
    """Which node of the level above holds a node, counted from 0."""
    return F.expr(f"lo div {FAN_OUT ** (level + 1)}").alias("bucket")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of each level, from the leaves up: ``tree``, its ``size``, ``lo`` and ``hi``
    (leaf positions covered, without ``hi``), ``digest`` and, above the leaves, ``children``."""
    levels = [leaves]
    longest = leaves.agg(F.max("size")).first()[0] or 0
    while FAN_OUT ** (len(levels) - 1) < longest:
        level = len(levels) - 1
        several = levels[-1].where(F.col("size") > FAN_OUT**level)  # a tree ends with a single node
        children = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest")))
        nodes = several.groupBy("tree", "size", _parent(level)).agg(children.alias("children")).drop("bucket")
        covered = {"lo": F.col("children")[0]["lo"], "hi": F.element_at("children", -1)["hi"], "digest": F.sha2(_joined("children").cast("binary"), 256)}
        levels.append(staged(nodes.withColumns(covered), "nodes"))
    return levels


def _top(nodes: DataFrame) -> DataFrame:
    return nodes.where("lo = 0 and hi = size")


def _proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with a ``path`` and the other columns that ``tops`` has for their ``tree``.

    The path given for a tree belongs to its top; every node puts its siblings before the
    path of the parent that contains it.
    """
    given = [c for c in tops.columns if c != "tree"]
    found = None
    for level in range(len(levels) - 1, -1, -1):
        nodes = levels[level]
        placed = _top(nodes).join(tops, "tree").select(*nodes.columns, *given)
        if found is not None:
            parents = found.select("tree", _parent(level), F.col("lo").alias("from"), F.col("hi").alias("to"), F.col("children").alias("inside"), *given)
            held = nodes.withColumn("bucket", _parent(level)).join(parents, ["tree", "bucket"]).where("from <= lo and hi <= to")
            before, after = F.filter("inside", lambda x: x["hi"] <= F.col("lo")), F.filter("inside", lambda x: x["lo"] >= F.col("hi"))
            step = F.struct(_joined(before).alias("before"), _joined(after).alias("after"))
            placed = placed.unionByName(held.withColumn("path", F.concat(F.array(step), "path")).select(*nodes.columns, *given))
        found = placed
    return found


def _over_groups(levels: list[DataFrame]) -> DataFrame:
    """``tree``, ``subroot``, ``root`` and ``path`` of every group: its top is a leaf of one more tree."""
    tops = reduce(DataFrame.unionByName, [_top(nodes).select("tree", "digest") for nodes in levels])
    leaves = tops.select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("lo"), F.col("tree").alias("hi"), "digest")
    above = _levels(staged(attach_scalars(leaves, leaves.agg(F.max("hi").alias("size"))), "subroots"))
    root = reduce(DataFrame.unionByName, [_top(nodes).select("tree", F.col("digest").alias("root")) for nodes in above])
    found = _proofs(above, root.withColumn("path", F.array().cast(PATH)))
    return staged(found.select(F.col("hi").alias("tree"), F.col("digest").alias("subroot"), "root", "path"), "group_proofs")


def manifest(rows: DataFrame, group: str, order: str, digest: str = "leaf") -> DataFrame:
    """Digests of a dataset's groups and of the whole, and a proof for every row.

    ``digest`` names the column with each row's own digest (see :func:`row_digest`).  The
    rows of a group, sorted by ``order`` (nulls last, equal ones by digest), are joined
    eight by eight to nodes, these again, until one is left: the group's ``subroot``, which
    for a single row is its own digest.  The subroots, sorted by group (null first, then
    bytewise), give the ``root`` in the same way.

    Returns all columns of ``rows``, which should be few and small, and ``subroot``,
    ``root`` and ``path``: for each level from the row up to the root, the joined digests
    ``before`` and ``after`` the one that leads to the row.  Columns of ``rows`` with these
    names are replaced.  An empty table gives no rows.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    own = rows.select(F.struct(*kept).alias("row"), F.col(group).alias("group"), F.col(order).alias("by"), F.col(digest).alias("digest"), F.lit(1).alias("one"))
    ranked = staged(running_total(own, ["by", "digest"], "one", "hi", ["group"]), "ranked_rows")
    sizes = ranked.groupBy("group").agg(F.max("hi").alias("size")).withColumns({"named": F.col("group").isNotNull(), "one": F.lit(1)})
    trees = running_total(sizes, ["named", "group"], "one", "tree").select(F.col("group").alias("of"), "tree", "size")
    placed = ranked.join(trees, F.col("group").eqNullSafe(F.col("of")))
    levels = _levels(staged(placed.select("row", "tree", "size", (F.col("hi") - 1).alias("lo"), "hi", "digest"), "leaves"))
    return _proofs(levels, _over_groups(levels)).select("row.*", "subroot", "root", "path")


def folded(digest: str | Column, path: str | Column) -> Column:
    """The root that a row's digest leads to along a proof; the true one only if the row is unchanged."""
    return F.aggregate(path, F.col(digest) if isinstance(digest, str) else digest, lambda at, level: F.sha2(F.concat(level["before"], at, level["after"]).cast("binary"), 256))


def siblings(path: str | Column) -> Column:
    """All digests of a proof, joined level by level from the row up, left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")
