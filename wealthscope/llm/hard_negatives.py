"""Hard negatives for contrastive training, from exact integer products.

Components become whole numbers.  Several items' components are raised above zero and
packed into separate fields of one wide integer, so one multiplication by an anchor's
component serves all of them; the sums are then read from the fields, exactly.

All items are scored against a block of anchors at a time.  A block is small enough to
broadcast whatever the size of the table, and every partition of the items returns only
the few best rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wealthscope.llm.common import by_batch, staged

#: Anchors scored in one pass over the items, which also bounds what is broadcast.
BLOCK = 8192
#: Anchors whose scores a task holds at once.
ROWS = 64


def packed_products(anchors: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every item (rows of whole numbers).

    With both sides raised to zero or more, no sum exceeds the width of a field.  If only
    one field fits into 64 bits, sums wrap around and are right for every product that
    64 bits can hold.
    """
    low_a, low_i = (int(x.min(initial=0)) for x in (anchors, items))
    a, i = ((x - low).astype(np.uint64) for x, low in ((anchors, low_a), (items, low_i)))
    width = max(1, (int(a.max(initial=0)) * int(i.max(initial=0)) * items.shape[1]).bit_length())
    fields = max(1, 64 // width)
    each = -(-len(i) // fields)
    wide = np.zeros((each, i.shape[1]), dtype=np.uint64)
    for k in range(fields):
        part = i[k * each : (k + 1) * each]
        wide[: len(part)] |= part << np.uint64(k * width)
    sums = np.zeros((len(a), each), dtype=np.uint64)
    for component, packed in zip(a.T, np.ascontiguousarray(wide.T)):
        sums += component[:, None] * packed
    mask = np.uint64((1 << min(64, width)) - 1) if fields > 1 else np.uint64(0xFFFFFFFFFFFFFFFF)
    raised = np.concatenate([(sums >> np.uint64(k * width)) & mask for k in range(fields)], axis=1)[:, : len(i)]
    extra = low_i * a.sum(axis=1).astype(np.int64)[:, None] + low_a * i.sum(axis=1).astype(np.int64)
    return raised.astype(np.int64) + extra + low_a * low_i * items.shape[1]


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """Lists of numbers as rows, short ones filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))), dtype=np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def _first(scores: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` highest scores; of equal ones the earlier come first."""
    if len(scores) <= most:
        return np.arange(len(scores))
    last = np.partition(scores, len(scores) - most)[len(scores) - most]
    above = np.flatnonzero(scores > last)
    return np.concatenate([above, np.flatnonzero(scores == last)[: most - len(above)]])


_FOUND = "anchor long, place int, item long, score long"


def _best(items: DataFrame, anchors: pa.Table, chosen: Callable[[int, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray]]], most: int) -> DataFrame:
    """Score all items against some anchors: the best ``most`` for every anchor and place.

    ``chosen`` takes an anchor's position, its scores and whether each item has its
    label; it yields places and the positions of the items that compete there.
    """
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    sent = items.sparkSession.sparkContext.broadcast((ids, labels, _matrix(anchors["vector"])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = sent.value
        found = np.zeros((4, 0), dtype=np.int64)
        for batch in batches:
            batch = batch.sort_by("id")
            own, item_labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            rows = _matrix(batch["vector"], vectors.shape[1])
            against = np.pad(vectors, ((0, 0), (0, rows.shape[1] - vectors.shape[1])))
            new = [found]
            for at in range(0, len(ids), ROWS):
                for k, scores in enumerate(packed_products(against[at : at + ROWS], rows), at):
                    for place, among in chosen(k, scores, item_labels == labels[k]):
                        among = among[own[among] != ids[k]]
                        best = among[_first(scores[among], most)]
                        new.append(np.stack([np.full(len(best), k), np.full(len(best), place), own[best], scores[best]]))
            found = np.concatenate(new, axis=1)
            found = found[:, np.lexsort((found[2], -found[3], found[1], found[0]))]
            start = np.ones(found.shape[1], dtype=bool)
            start[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
            at = np.arange(len(start))
            found = found[:, at - np.maximum.accumulate(np.where(start, at, 0)) < most]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[found[0]]), pa.array(found[1].astype(np.int32)), pa.array(found[2]), pa.array(found[3])], names=["anchor", "place", "item", "score"]
        )

    by_anchor = Window.partitionBy("anchor", "place").orderBy(F.col("score").desc(), "item")
    found = by_batch(items, search, _FOUND).withColumn("rank", F.row_number().over(by_anchor)).where(F.col("rank") <= most)
    return staged(found, "best_scores")


def whole_number_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``id``, ``label`` and ``vector``, every component x being floor(``scale`` * x).

    Rows with a null id, label or vector, or with a null or non-finite component, are left
    out.  Of rows that share an id the smallest by label, then components, counts.
    """
    x = F.transform("vector", lambda v: v.cast("double") * scale)
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.transform(x, lambda v: F.floor(v)).alias("vector"))
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")


def hard_negatives(
    vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)
) -> DataFrame:
    """Negatives that score nearly as high as a positive, for contrastive training.

    ``vectors`` has ``id`` (integer), ``label`` (integer) and ``vector`` (array of
    numbers); other columns are ignored, and :func:`whole_number_vectors` says which rows
    count.  ``anchors`` is a condition on ``id`` and ``label``.  The positives of an anchor
    are its ``positives`` highest-scoring other rows of the same label.  For each, the
    ``negatives`` highest-scoring rows of other labels are returned whose score lies within
    ``window``, in percent of the positive's (none for a positive below zero).  Equal scores
    are ordered by id.  Shorter vectors count as filled up with zeros.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; an anchor without such rows gives none.
    """
    low, high = window
    items = staged(whole_number_vectors(vectors, scale), "vectors")
    chosen = items.where(anchors)
    blocks = -(-chosen.count() // BLOCK)
    mined = items.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for block in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()  # one bounded block of anchors

        def same_label(k: int, scores: np.ndarray, same: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
            yield 0, np.flatnonzero(same)

        near = _best(items, part, same_label, positives)
        goals: dict[int, list[tuple[int, int]]] = {}
        for row in near.select("anchor", "rank", "score").toArrow().to_pylist():  # at most `positives` for each anchor
            goals.setdefault(row["anchor"], []).append((row["rank"], row["score"]))
        wanted = [goals.get(a, []) for a in part["id"].to_pylist()]

        def within(k: int, scores: np.ndarray, same: np.ndarray, wanted: list = wanted) -> Iterator[tuple[int, np.ndarray]]:
            for rank, goal in wanted[k]:
                yield rank, np.flatnonzero(~same & (100 * scores >= low * goal) & (100 * scores <= high * goal))

        far = _best(items, part, within, negatives)
        pairs = near.select("anchor", F.col("rank").alias("place"), F.col("item").alias("positive_id"), F.col("score").alias("positive_score"))
        found = far.join(pairs, ["anchor", "place"])
        mined = mined.unionByName(
            found.select(
                F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("item").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
            )
        )
    return mined
