"""One order for all elements of a corpus, rare ones first.

Similar sets share one of their first few elements under any common order; with rare
ones first, few other sets do.  Counts are kept for slots of hashes: elements in one
slot share a count, which makes the order coarser but keeps it common to all sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wealthscope.llm.common import by_batch
from wealthscope.llm.textarrays import Texts, slices

SLOT_BITS = 20


def _slots(elements: np.ndarray) -> np.ndarray:
    return (elements >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def commonness(
    docs: DataFrame, elements: Callable[[Texts], np.ndarray], prepared: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch
) -> np.ndarray:
    """A level for every slot, which grows with the logarithm of its count: 0 if empty, 1 for a single element."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for batch in batches:
            for _, texts in slices(prepared(batch)):
                np.add.at(total, _slots(elements(texts)), 1)
        used = np.flatnonzero(total)
        for at in range(0, len(used), 1 << 16):
            slot = used[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], names=["slot", "n"])

    found = by_batch(docs, counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(1 << SLOT_BITS, dtype=np.uint8)
    levels[found["slot"].to_numpy()] = np.minimum(255, 1 + 6 * np.log2(found["n"].to_numpy()))
    return levels


def levels_of(elements: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return levels[_slots(elements)]


def rare_first(elements: np.ndarray, levels: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``most`` of some distinct elements and their places in the order, without
    those that no other set has."""
    level = levels_of(elements, levels)
    at = np.lexsort((elements, level))[:most]
    place = np.flatnonzero(level[at] > 1)
    return elements[at[place]], place
