"""Ranked lexical search: the best documents for every item of a query set, by the terms they share.

Documents are reduced to the terms that occur in any item, then ranked block by block. Each block
gets an inverted index, the largest impact of every term in it, and for pairs of terms that items
use together the largest impact that one document gets from both. Rare terms seldom meet, so a
pair's bound is far below the sum of its terms' bounds. An item's pairs, strongest first, are
read until the bounds of the rest cannot lift a document into the best; documents that hold
terms of the rest only are never looked at.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from boxoffice.llm.tables import keep

# Upper to lower case, and every ASCII character other than letters and digits to a space.
_TERMS = bytes(x if x > 127 or chr(x).isalnum() else 32 for x in bytes(range(256)).lower())
# Terms of items that are searched for at a time: their index is broadcast.
QUERY_TERMS = 1 << 20
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Queries:
    """Items as pairs of terms. A term's number is its place in ``weights``; item ``i`` has the pairs
    ``pairs[i]``, places in ``left`` and ``right``. A term without partner is paired with itself."""

    ids: pa.Array
    weights: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: list[np.ndarray]


def split_terms(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text, in order: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return (text or b"").translate(_TERMS).split()


def term_counts(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``id``, number of ``words``, and the ``terms`` of every text that has words, with their ``counts``."""
    table = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = table.value, len(table.value)
        for batch in batches:
            words = np.zeros(len(batch), np.int64)
            keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for i, text in enumerate(batch["text"]):
                found = split_terms(text.as_py())
                words[i] = len(found)
                numbers = np.fromiter(map(number.get, found, repeat(size)), np.int64, len(found))
                own, n = np.unique(numbers[numbers < size], return_counts=True)
                keys.append(own)
                counts.append(n)
            ends = np.cumsum([len(x) for x in keys]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), pa.int32())) for x in (keys, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(words), *lists], ["id", "words", "terms", "counts"]).filter(pa.array(words > 0))

    return docs.mapInArrow(count, "id long, words long, terms array<int>, counts array<int>")


def pair_terms(ids: pa.Array, items: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> Queries:
    """Pair every item's terms by weight: the two heaviest, the next two, and so on. ``items`` and
    ``terms`` hold the number of an item and of one of its terms."""
    order = np.lexsort((terms, -weights[terms], items))
    places: dict[tuple[int, int], int] = {}
    pairs = []
    for own in np.split(terms[order], np.cumsum(np.bincount(items, minlength=len(ids)))[:-1]):
        couples = zip(own[::2].tolist(), [*own[1::2].tolist(), int(own[-1])][:len(own[::2])], strict=True)
        pairs.append(np.array([places.setdefault(couple, len(places)) for couple in couples], np.int64))
    left, right = np.array(list(places), np.int64).reshape(-1, 2).T
    return Queries(ids, weights, left, right, pairs)


class Best:
    """The best documents so far for one item: highest score first, then lowest id."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document must reach to be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.top]
        self.scores, self.ids = scores[order], ids[order]


class Block:
    """Inverted index of some documents: places of the documents that hold a term, and its impact in each."""

    def __init__(self, size: int, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, queries: Queries):
        order = np.argsort(terms, kind="stable")
        self.docs, self.impacts = docs[order], impacts[order]
        self.ends = np.searchsorted(terms[order], np.arange(len(queries.weights) + 1))
        self.scores = np.zeros(size, np.int64)
        held = np.flatnonzero(np.diff(self.ends))
        strongest = np.zeros(len(queries.weights), np.int64)
        if len(held):
            strongest[held] = np.maximum.reduceat(self.impacts, self.ends[held])
        # Most that a pair adds to one document's score: through one of its terms, or where both meet.
        self.left, self.right = queries.left, queries.right
        self.bounds = np.maximum(strongest[self.left], strongest[self.right])
        meeting = (strongest[self.left] > 0) & (strongest[self.right] > 0) & (self.left != self.right)
        for pair in np.flatnonzero(meeting):
            self.bounds[pair] = max(self.bounds[pair], self.joint_impact(pair))

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.ends[term], self.ends[term + 1])
        return self.docs[own], self.impacts[own]

    def joint_impact(self, pair: int) -> int:
        """Largest sum of both terms' impacts over the documents that hold both."""
        (docs, impacts), (others, more) = self.postings(self.left[pair]), self.postings(self.right[pair])
        self.scores[docs] = impacts
        joint = self.scores[others]
        self.scores[docs] = 0
        return int(np.max(joint + more, where=joint > 0, initial=0))

    def terms_of(self, pair: int) -> set[int]:
        return {int(self.left[pair]), int(self.right[pair])}

    def search(self, pairs: np.ndarray, least: int, looked_at: list[int] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents that score ``least`` or more. ``looked_at`` gets the number of documents scored."""
        pairs = pairs[np.argsort(-self.bounds[pairs], kind="stable")]
        # What the pairs from each one on can add together.
        rest = np.append(np.cumsum(self.bounds[pairs][::-1])[::-1], 0)
        needed = int(np.count_nonzero(rest[:-1] >= least))
        for pair in pairs[:needed]:
            for term in self.terms_of(pair):
                docs, impacts = self.postings(term)
                self.scores[docs] += impacts
        found = np.flatnonzero(self.scores)
        scores = self.scores[found]
        self.scores[found] = 0
        if looked_at is not None:
            looked_at.append(len(found))
        for pair, more in zip(pairs[needed:], rest[needed:], strict=False):
            able = scores + more >= least
            found, scores = found[able], scores[able]
            for term in self.terms_of(pair):
                docs, impacts = self.postings(term)
                if len(docs):
                    at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                    scores += np.where(docs[at] == found, impacts[at], 0)
        return found[scores >= least], scores[scores >= least]


def best_documents(index: DataFrame, queries: Queries, n_docs: int, n_words: int, top: int, fields: StructType) -> DataFrame:
    """The ``top`` documents of every part of the index for every item."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        best = [Best(top) for _ in asked.pairs]
        for batch in batches:
            sizes = batch["terms"].value_lengths().to_numpy()
            docs = np.repeat(np.arange(len(batch)), sizes)
            terms, counts = (batch[x].flatten().to_numpy().astype(np.int64) for x in ("terms", "counts"))
            lengths = 50 + 50 * batch["words"].to_numpy() * n_docs // n_words
            impacts = asked.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * lengths[docs]))
            block = Block(len(batch), docs, terms, impacts, asked)
            ids = batch["id"].fill_null(_NO_ID).to_numpy()
            for own, pairs in zip(best, asked.pairs, strict=True):
                found, scores = block.search(pairs, own.least)
                if len(found):
                    own.add(scores, ids[found])
        items = np.repeat(np.arange(len(best)), [len(x.ids) for x in best])
        ids, scores = (np.concatenate([np.empty(0, np.int64), *x]) for x in ([b.ids for b in best], [b.scores for b in best]))
        yield pa.RecordBatch.from_arrays(
            [asked.ids.take(pa.array(items)), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], fields.names)

    return index.mapInArrow(rank, fields)


def search(docs: DataFrame, items: DataFrame, top: int = 50, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents of every item by the weight of the terms they share.

    Terms are runs of letters, digits and characters beyond ASCII; only A to Z are lower-cased. A rare term
    weighs more, repeats count less each time and in longer documents. All scores are exact whole numbers, equal
    ones rank by ascending ``doc_id`` (an integer; null comes last). Documents that share no
    term of weight are left out, so an item can have fewer rows or none. Rows that repeat an item's id are one item
    with all their terms; repeated documents rank one by one. Null texts have no terms.

    Columns: ``item_id``, rank (from 1), ``doc_id``, score.
    """
    spark = docs.sparkSession
    split = F.pandas_udf(lambda texts: texts.map(lambda x: sorted(set(split_terms(x)))), "array<binary>")
    asked = keep(items.select(F.col(item_id).alias("item"), F.explode(split(F.col(item_text).cast("binary"))).alias("term")).distinct())
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    fields = StructType([StructField("item", items.schema[item_id].dataType), StructField("id", LongType()),
                         StructField("score", LongType())])
    groups = 1 + asked.count() // QUERY_TERMS
    parts = []
    for group in range(groups):
        rows = asked.filter(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).toArrow().combine_chunks()
        terms = {term: i for i, term in enumerate(sorted(set(rows["term"].to_pylist())))}
        if not terms:
            continue
        index = keep(term_counts(texts, terms))
        n_docs, n_words = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("words"), F.lit(0))).first()
        held = index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        holding = np.zeros(len(terms), np.int64)
        holding[held["term"].to_numpy()] = held["count"].to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        numbers: dict = {}
        of = np.array([numbers.setdefault(x, len(numbers)) for x in rows["item"].to_pylist()], np.int64)
        queries = pair_terms(pa.array(list(numbers), rows["item"].type), of,
                             np.array([terms[x] for x in rows["term"].to_pylist()], np.int64), weights)
        parts.append(best_documents(index, queries, n_docs, n_words, top, fields))
    found = reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], fields)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        F.col("item").alias(item_id), "rank", F.col("id").alias(doc_id), "score")
