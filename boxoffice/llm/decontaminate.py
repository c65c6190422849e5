"""Benchmark passages in documents.

Every benchmark item is compared with the windows of a document that are as long as the item.
Windows and items get SimHash fingerprints over their shingles; a multi-index of Hamming blocks
finds all pairs within a radius, and the exact similarity of their weighted shingles decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.words import majority_bits, run_hashes, window_bits, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Texts of 0.8 similarity differ in about 10 of 64 bits, with a deviation of 3.
RADIUS = 19
BLOCK_BITS = 16
# Characters of benchmark text that one pass over the documents compares.
BLOCK_CHARS = 2_000_000


class HammingIndex:
    """Finds fingerprints within ``radius`` bits of a query.

    The 64 bits are cut into four blocks. If two fingerprints differ in ``radius`` bits at most,
    one block differs in ``radius // 4`` at most, so every fingerprint is filed under all block
    values that near to its own: a table of bits per block value and fingerprint.
    """

    def __init__(self, prints: np.ndarray, radius: int):
        self.prints, self.radius = prints, radius
        flips = np.array([sum(1 << i for i in chosen) for n in range(radius // 4 + 1)
                          for chosen in combinations(range(BLOCK_BITS), n)], np.uint16)
        self.tables = []
        for block in self._blocks(prints):
            values = (block[:, None] ^ flips).ravel()
            order = np.argsort(values, kind="stable")
            self.tables.append((np.searchsorted(values[order], np.arange((1 << BLOCK_BITS) + 1)),
                                (order // len(flips)).astype(np.int32)))

    @staticmethod
    def _blocks(prints: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(prints, "<u8").view("<u2").reshape(-1, 4).T

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the query and of the fingerprint for every pair within the radius."""
        pairs = [np.empty(0, np.int64)]
        for block, (starts, filed) in zip(self._blocks(queries), self.tables):
            first = starts[block]
            counts = starts[block.astype(np.int64) + 1] - first
            query = np.repeat(np.arange(len(queries)), counts)
            item = filed[np.arange(len(query)) + np.repeat(first - np.cumsum(counts) + counts, counts)]
            close = np.bitwise_count(self.prints[item] ^ queries[query]) <= self.radius
            pairs.append(query[close] * len(self.prints) + item[close])
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(self.prints), 1))


def shingle_similarity(a: Counter, b: Counter) -> float:
    """Shared over joint weight of two bags of shingles."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


class Benchmark:
    """Benchmark items, ready to be looked for in documents."""

    def __init__(self, ids: list, texts: list[bytes], threshold: float, radius: int):
        shingles = [run_hashes(word_hashes(t.lower().split()), SHINGLE_WORDS) for t in texts]
        kept = [i for i, s in enumerate(shingles) if len(s)]
        self.ids = [ids[i] for i in kept]
        self.bags = [Counter(shingles[i].tolist()) for i in kept]
        self.sizes = np.array([len(shingles[i]) for i in kept], np.int64)
        self.known = np.unique(np.concatenate([np.empty(0, np.uint64), *[shingles[i] for i in kept]]))
        self.index = HammingIndex(np.array([majority_bits(shingles[i]) for i in kept], np.uint64), radius)
        self.threshold = threshold

    def find(self, text: bytes) -> list[tuple]:
        """(item id, first word, words, similarity) of the most similar window for each item found.

        A window can only reach the threshold if that share of its own shingles occurs in some
        item; the others are passed over, which loses nothing.
        """
        shingles = run_hashes(word_hashes(text.lower().split()), SHINGLE_WORDS)
        if not len(shingles) or not len(self.known):
            return []
        place = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        known = np.concatenate([[0], np.cumsum(self.known[place] == shingles)])
        if not known[-1]:
            return []
        best: dict[int, tuple] = {}
        for size in np.unique(self.sizes[self.sizes <= len(shingles)]).tolist():
            starts = np.flatnonzero(known[size:] - known[:-size] >= self.threshold * size)
            if not len(starts):
                continue
            window, items = self.index.near(window_bits(shingles, starts, size))
            fitting = self.sizes[items] == size
            for start, item in zip(starts[window[fitting]].tolist(), items[fitting].tolist()):
                alike = shingle_similarity(Counter(shingles[start:start + size].tolist()), self.bags[item])
                if alike >= self.threshold and (alike, -start) > best.get(item, (0,))[:2]:
                    best[item] = (alike, -start, size)
        # A text that lacks a little of an item is shorter than it: as a whole it is a window, too.
        size = len(shingles)
        if known[-1] >= self.threshold * size:
            _, items = self.index.near(np.array([majority_bits(shingles)], np.uint64))
            for item in items[(self.sizes[items] > size) & (self.threshold * self.sizes[items] <= size)].tolist():
                alike = shingle_similarity(Counter(shingles.tolist()), self.bags[item])
                if alike >= self.threshold:
                    best[item] = (alike, 0, size)
        return [(self.ids[i], -start, size + SHINGLE_WORDS - 1, alike)
                for i, (alike, start, size) in sorted(best.items())]


def _search_column(sent: Broadcast, threshold: float, radius: int, item_type: str) -> Column:

    @F.pandas_udf(f"array<struct<item: {item_type}, first_word: int, n_words: int, similarity: double>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        held = Benchmark(*sent.value, threshold, radius)
        for batch in batches:
            yield pd.Series([held.find(text or b"") for text in batch], dtype=object)

    return search("text")


def find_passages(docs: DataFrame, benchmark: DataFrame, threshold: float = SIMILARITY,
                  radius: int = RADIUS, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items that occur in documents, one row per document row and item.

    Returns the document's id, the item's id, ``first_word`` and ``n_words`` of the most similar
    window and its ``similarity``. Words are cut at ASCII white space, ASCII letters lower-cased.
    A document shorter than an item is compared with it as a whole; items under five words, empty or
    null have no shingle and are never found. Repeated document rows give their matches each, repeated
    items one. The benchmark goes to the tasks in blocks of
    bounded size, with one pass over the documents for each block.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    item_type = items.schema["item"].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("text"))
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        sent = docs.sparkSession.sparkContext.broadcast(
            ([r["item"] for r in rows], [bytes(r["text"] or b"") for r in rows]))

        part = texts.select("doc", F.inline(_search_column(sent, threshold, radius, item_type)))
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("doc").alias(id_col), F.col("item").alias(item_col),
                        "first_word", "n_words", "similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = SIMILARITY,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Rows without an id are judged
    by the group of all such rows: they stay unless one of them holds an item."""
    found = find_passages(docs, benchmark, threshold, id_col=id_col, text_col=text_col)
    hit = found.select(F.col(id_col).alias("hit")).distinct()
    return docs.join(hit, docs[id_col].eqNullSafe(hit["hit"]), "left_anti")
