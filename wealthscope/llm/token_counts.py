"""Token counts by greedy longest match, in one pass over each word.

The vocabulary forms a trie.  Where no edge continues a partial match, the automaton
follows the node's failure link instead of starting over; the pieces that the greedy
split would emit on the way are known in advance, so the link carries only their
number.  No piece is ever built, and a word takes time linear in its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wealthscope.llm.common import by_batch, documents
from wealthscope.llm.textarrays import slices

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"


class LongestMatch:
    """Counts the pieces of the greedy longest-match split of a string.

    A character that is no piece of its own is spelled in bytes: it counts as many
    tokens as it has UTF-8 bytes.
    """

    def __init__(self, pieces: Iterable[str]):
        pieces = {p for p in pieces if p}
        self.next: list[dict[str, int]] = [{}]
        cost = {}
        for piece in pieces | {c for p in pieces for c in p}:
            at = 0
            for c in piece:
                to = self.next[at].get(c)
                if to is None:
                    to = self.next[at][c] = len(self.next)
                    self.next.append({})
                at = to
            cost[at] = 1 if piece in pieces else len(piece.encode())
        self.link, self.popped = [0] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for c, node in self.next[parent].items():
                    below.append(node)
                    if node in cost:
                        self.popped[node] = cost[node]
                        continue
                    at, out = self.link[parent], self.popped[parent]
                    while c not in self.next[at]:
                        out += self.popped[at]
                        at = self.link[at]
                    self.link[node], self.popped[node] = self.next[at][c], out
            level = below

    def count(self, text: str) -> int:
        at, total = 0, 0
        follow, link, popped = self.next, self.link, self.popped
        for c in text:
            to = follow[at].get(c)
            while to is None:
                if not at:
                    total += len(c.encode())
                    to = 0
                    break
                total += popped[at]
                at = link[at]
                to = follow[at].get(c)
            at = to
        while at:
            total += popped[at]
            at = link[at]
        return total


class _WordCounts(dict):
    """Counts of words met before; emptied when it has grown large."""

    def __init__(self, match: LongestMatch, most: int = 500_000):
        super().__init__()
        self.match, self.most = match, most

    def __missing__(self, word: bytes) -> int:
        n = self.match.count(WORD_START + word.decode())
        if len(word) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = n
        return n


def token_counts(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Per document ``doc_id``, ``n_words`` and ``n_tokens`` of its whole text.

    Words are split at ASCII white space; each is matched with :data:`WORD_START` in
    front against ``pieces``, a tokenizer's vocabulary.  A null, empty or blank text
    has no words and no tokens.  Other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(sorted(set(pieces)))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _WordCounts(LongestMatch(vocabulary.value))
        for batch in batches:
            for rows, texts in slices(batch):
                found = [texts.text(i).split() for i in range(len(texts))]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array(map(len, found), pa.int64()),
                        pa.array((sum(map(counts.__getitem__, words)) for words in found), pa.int64()),
                    ],
                    names=["doc_id", "n_words", "n_tokens"],
                )

    return by_batch(docs.select("doc_id", "text"), count, f"doc_id {kind}, n_words long, n_tokens long")


def pieces_of(path: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model file (no control or byte entries)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(f(i) for f in special)]


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Words and tokens of every document under a 32,000-piece vocabulary.

    ``vocabulary`` is a SentencePiece model file; by default ``piece_bpe_32k.model``
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(documents(spark, folder), pieces_of(path))
