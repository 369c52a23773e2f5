"""Links among nodes that share buckets, and connected components by alternating stars."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wealthscope.llm.common import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    smaller = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``(a, b)``, the
    component being its smallest node.  Loops and repeated edges do no harm; a node
    without a link to another node is left out.

    Every step is a map-side minimum and a join, so a node with links to a third of
    all nodes is split like any skewed join, and no component is gathered anywhere.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    stars = staged(edges.where("a <> b").select("a", "b").distinct(), "edges")
    before = None
    while (now := state(stars)) != before:
        before = now
        stars = staged(_small_star(_large_star(stars)), "stars")
    leaves = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return leaves.unionByName(centres)


def _classed(df: DataFrame, of: DataFrame, node: str, name: str) -> DataFrame:
    """Add the class of a node, which is the node itself if it has no links."""
    named = of.select(F.col("node").alias(node), F.col("component").alias(name))
    return df.join(named, node, "left").withColumn(name, F.coalesce(name, node))


def across_classes(members: DataFrame, of: DataFrame) -> DataFrame:
    """The rows ``(bucket, node, ...)`` of buckets whose nodes are not all of one class, with the ``class``."""
    named = _classed(members, of, "node", "class")
    several = named.groupBy("bucket").agg(F.min("class").alias("lo"), F.max("class").alias("hi")).where("lo <> hi")
    return named.join(several.select("bucket"), "bucket", "left_semi")


def with_classes(rows: DataFrame, of: DataFrame) -> DataFrame:
    """Add the ``class`` of each ``node`` and its ``size``; a node without links is a class of its own."""
    sizes = of.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    classes = staged(of.join(sizes, "component").select("node", F.col("component").alias("class"), "size"), "class_sizes")
    return rows.join(classes, "node", "left").withColumns({"class": F.coalesce("class", "node"), "size": F.coalesce("size", F.lit(1))})


def pairs_in_parts(parts: DataFrame, of: DataFrame, alike: str = "true") -> DataFrame:
    """Pairs ``(node, other)`` of different classes that may share enough elements.

    ``parts`` has one row for each element (``bucket``) by which a ``node`` can be found.
    All nodes list their elements in one order, rare ones first; ``rest`` counts the
    elements from this one on, and two nodes are similar only if they share at least the
    sum of their ``need``.  At the first element they share, both must have that many left,
    so the one that needs less has twice its own need left.  ``alike`` is a further condition
    that similar nodes meet, on other columns of ``parts``; those of the second node end in
    ``_``.  Nodes of a part's largest class are not paired with each other, so a class of
    many copies costs no square of its size.  ``parts`` may already have the columns that
    :func:`with_classes` adds, which is cheaper where a node has many elements.
    """
    rows = staged(parts if "class" in parts.columns else with_classes(parts, of), "parts")
    several = rows.groupBy("bucket").agg(F.min("class").alias("lo"), F.max("class").alias("hi")).where("lo <> hi").select("bucket")
    rows = staged(rows.join(several, "bucket"), "mixed_parts")
    main = rows.groupBy("bucket").agg(F.max(F.struct("size", "class"))["class"].alias("main"))
    rows = rows.join(main, "bucket").drop("size")
    less = rows.where("rest >= 2 * need")
    more = rows.select("bucket", *[F.col(c).alias(f"{c}_") for c in rows.columns if c != "bucket"])
    fits = f"class <> class_ and need <= need_ and least(rest, rest_) >= need + need_ and {alike}"
    found = [
        low.join(high, "bucket").where(fits).select("node", F.col("node_").alias("other"))
        for low, high in ((less.where("class <> main"), more), (less.where("class = main"), more.where("class_ <> main_")))
    ]
    return found[0].unionByName(found[1])


def bucket_links(
    entries: DataFrame, confirmed: Callable[[DataFrame], DataFrame], parts: Callable[[DataFrame], DataFrame], small: int = 64
) -> DataFrame:
    """Links ``(a, b)`` that hold together the classes of nodes linked within buckets.

    ``entries`` has ``bucket`` and ``node``; ``confirmed`` takes pairs ``(a, b)`` with
    a < b and returns those that are links.  Each node is tested against two of its
    bucket: first the one that shares most buckets with others, as the original of many
    copies does; then, where that left the two in different classes, one drawn anew for
    each bucket.  Where a bucket of up to ``small`` nodes then still spans several classes,
    all its nodes of different classes are tested against each other.  The nodes of larger
    such buckets go to ``parts``, which lists them by their rare elements as
    :func:`pairs_in_parts` takes them; every pair that can be a link meets there.
    """

    def tested(pairs: DataFrame) -> DataFrame:
        ends = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
        return staged(confirmed(ends.where("a < b").distinct()), "links")

    sizes = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = staged(entries.join(sizes, "bucket").select("bucket", "node", "n"), "buckets")
    shared = members.groupBy("node").agg(F.sum("n").alias("shared"))
    central = F.max(F.struct("shared", F.negative("node").alias("node")))["node"]
    drawn = F.min(F.struct(F.xxhash64("bucket", "node"), "node"))["node"]
    partners = members.join(shared, "node").groupBy("bucket").agg(F.negative(central).alias("central"), drawn.alias("drawn"))
    tried = staged(members.join(partners, "bucket").select("node", "central", "drawn"), "partners")
    first = tested(tried.select("node", F.col("central").alias("other")))
    of = staged(components(first), "classes")
    apart = _classed(_classed(tried.select("node", F.col("drawn").alias("other")).distinct(), of, "node", "x"), of, "other", "y").where("x <> y")
    links = first.unionByName(tested(apart))
    of = staged(components(links), "classes")
    mixed = staged(across_classes(members, of), "mixed")
    few = mixed.where(F.col("n") <= small)
    across = few.join(few.select("bucket", F.col("node").alias("other"), F.col("class").alias("of")), "bucket")
    pairs = across.where("node < other and class <> of").select("node", "other")
    many = staged(mixed.where(F.col("n") > small).select("node").distinct(), "many")
    if not many.isEmpty():
        pairs = pairs.unionByName(pairs_in_parts(parts(many), of))
    return links.unionByName(tested(pairs))
