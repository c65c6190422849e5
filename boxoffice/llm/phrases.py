"""Phrases whose words occur together far more often than their parts' frequencies suggest.

Frequent phrases are mined from a sample first, at a lowered threshold. One pass over all texts
then counts exactly the sample's phrases and their negative border: every phrase whose two
sub-phrases, one word shorter, are both known, though it isn't known itself. A frequent phrase on
the border shows that the sample missed something. An expansion pass then counts every phrase
around those, of any length, that was not counted before; with it, no frequent phrase is missing.

Most phrases on the border are rare. So plain 64-bit hashes of its phrases are added up first, and
then only the words of phrases whose hash is frequent are written out and counted. Phrases with one
hash are counted together there, so a hash is never rarer than its phrase, and the words decide.

Tasks look known phrases up in a bit table of fixed size. Two phrases may share a bit: then more
phrases are counted than necessary, and none is lost.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.llm.tables import discard, keep
from boxoffice.llm.words import run_hashes, word_hashes

# A byte that UTF-8 never has stands for whatever ends a piece.
_END = b"\xff"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + _END * 10)
# Bytes of text whose phrases are counted at once.
_BLOCK = 1 << 20

# Text that a task takes over from Spark at once.
BATCH = "8m"

# Bits of the table of known phrases: 16 MB.
TABLE_BITS = 1 << 27
SAMPLE = 0.05


class Known:
    """A set of phrases, held as one bit for each phrase's hash."""

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = np.zeros(TABLE_BITS >> 6, np.uint64) if bits is None else bits

    def __reduce__(self):
        """Few phrases leave the table mostly empty: compressed, a broadcast is as small as they are."""
        return _restore, (zlib.compress(self.bits.tobytes(), 1),)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes % np.uint64(TABLE_BITS)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1

    def having(self, phrases: DataFrame) -> Known:
        """This set and ``phrases``. The driver gets one row for every 64 bits of the table at most."""

        @F.pandas_udf("long")
        def hashed(x: pd.Series) -> pd.Series:
            return pd.Series(phrase_hashes(x).view(np.int64))

        return self.having_hashes(phrases.select(hashed("phrase").alias("hash")))

    def having_hashes(self, hashes: DataFrame) -> Known:
        """This set and the phrases whose hashes are in column ``hash``."""
        found = hashes.select((F.col("hash").bitwiseAND(TABLE_BITS - 1)).alias("at")).groupBy(F.shiftright("at", 6).alias("slot")).agg(
            F.bit_or(F.expr("shiftleft(1L, CAST(at & 63 AS INT))")).alias("bits")).toArrow()
        bits = self.bits.copy()
        bits[found["slot"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
        return Known(bits)

    def lacking(self, phrases: DataFrame) -> DataFrame:
        """The rows of ``phrases`` that are not in this set."""
        table = phrases.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("boolean")
        def lacks(x: pd.Series) -> pd.Series:
            return pd.Series(~table.value.has(phrase_hashes(x)))

        return phrases.filter(lacks("phrase"))


def _restore(packed: bytes) -> Known:
    return Known(np.frombuffer(zlib.decompress(packed), np.uint64))


def phrase_hashes(phrases: pd.Series) -> np.ndarray:
    """Hash of every phrase, given as UTF-8 bytes."""
    words = [bytes(x).split(b" ") for x in phrases]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    out = np.zeros(len(words), np.uint64)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        out[rows] = run_hashes(word_hashes([word for i in rows for word in words[i]]), size)[::size]
    return out


def block_phrases(text: bytes, longest: int, known: Known | None = None, counted: Known | None = None,
                  frequent: Known | None = None, hashed: bool = False) -> Iterator[tuple[list[bytes] | np.ndarray, np.ndarray]]:
    """Phrases of ``text``, or their hashes if ``hashed``, and how often they occur, for each number of words.

    Counted are all words, and phrases whose sub-phrases are known; without ``known``, all. The empty
    phrase stands before every word. Given what was ``counted`` before, only phrases that a pass
    with it left out are counted, and these count as known themselves. Phrases that are not among the
    ``frequent`` ones, if given, are left out of the result.
    """
    words = text.translate(_PLAIN).replace(_END, b" " + _END + b" ").split()
    if not words:
        return
    hashes = word_hashes(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    begins, joined = ends - lengths, b" ".join(words)

    def tally(starts: np.ndarray, runs: np.ndarray, size: int) -> tuple[list[bytes] | np.ndarray, np.ndarray]:
        if hashed:
            found, counts = np.unique(runs, return_counts=True)
            return found.view(np.int64), counts
        if frequent:
            often = frequent.has(runs)
            starts, runs = starts[often], runs[often]
        _, first, counts = np.unique(runs, return_index=True, return_counts=True)
        first = starts[first]
        return [joined[i:j] for i, j in zip(begins[first].tolist(), ends[first + size - 1].tolist(), strict=True)], counts

    inside, runs = hashes != word_hashes([_END])[0], run_hashes(hashes, 1)
    member = inside if known is None else inside & known.has(runs)
    before = np.zeros(len(words), bool) if counted is None else inside & counted.has(runs)
    if counted is None:
        yield tally(np.flatnonzero(inside), runs[inside], 1)
        if not hashed:
            yield [b""], np.array([np.count_nonzero(inside)])
    for size in range(2, min(longest, len(words)) + 1):
        # Both sub-phrases are known, so the phrase lies within one piece.
        starts = np.flatnonzero(member[:-1] & member[1:])
        runs = run_hashes(hashes, size)
        new = ~(before[starts] & before[starts + 1]) if counted else np.ones(len(starts), bool)
        own = runs[starts]
        yield tally(starts[new], own[new], size)
        member, before = np.zeros(len(runs), bool), np.zeros(len(runs), bool)
        member[starts] = True if known is None else known.has(own)
        if counted:
            member[starts[new]] = True
            before[starts[~new]] = counted.has(own[~new])


def count_phrases(docs: DataFrame, longest: int, known: Known | None = None, counted: Known | None = None,
                  frequent: Known | None = None, hashed: bool = False) -> DataFrame:
    """``lang``, ``phrase`` (UTF-8, words joined by one space) and its exact number of occurrences ``n``.

    If ``hashed``, the phrase's ``hash`` and ``n`` over all languages instead."""
    sets = docs.sparkSession.sparkContext.broadcast((known, counted, frequent))

    def tallies(held: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, texts in held.items():
            for found, counts in block_phrases(_END.join(texts), longest, *sets.value, hashed):
                yield (pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["hash", "n"]) if hashed else
                       pa.RecordBatch.from_arrays(
                           [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.binary()), pa.array(counts)],
                           ["lang", "phrase", "n"]))
        held.clear()

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = defaultdict(list)
        size = 0
        for batch in rows:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                held[lang].append(text.as_py())
                size += len(held[lang][-1])
                if size >= _BLOCK:
                    yield from tallies(held)
                    size = 0
        yield from tallies(held)

    keys = ["hash"] if hashed else ["lang", "phrase"]
    return docs.mapInArrow(count, "hash long, n long" if hashed else "lang string, phrase binary, n long").groupBy(
        *keys).agg(F.sum("n").alias("n"))


def count_frequent(docs: DataFrame, least: int, longest: int, known: Known) -> DataFrame:
    """Those rows of ``count_phrases`` with ``least`` occurrences or more."""
    often = keep(count_phrases(docs, longest, known, hashed=True).filter(F.col("n") >= least).select("hash"), BATCH)
    frequent = Known().having_hashes(often)
    discard(often)
    return keep(count_phrases(docs, longest, known, frequent=frequent).filter(F.col("n") >= least), BATCH)


def frequent_phrases(docs: DataFrame, least: int, longest: int, sample: float) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every phrase of 1 to ``longest`` words that occurs ``least`` times or
    more in its language; the empty phrase has the number of words. ``docs`` has ``lang`` and
    ``text`` (UTF-8), neither of them null."""
    drawn = count_phrases(docs.sample(sample, seed=1), longest - 1)
    known = Known().having(drawn.filter(F.col("n") >= max(2, least * sample * 0.4)))
    found = count_frequent(docs, least, longest, known)
    extensible = F.size(F.split(F.col("phrase").cast("string"), " ")) < longest
    border = known.lacking(found.filter("phrase != X''").filter(extensible))
    if border.isEmpty():
        return found
    # Few phrases stand around those that the sample missed, so their words are counted straight away.
    return found.union(keep(count_phrases(docs, longest, known.having(border), known).filter(F.col("n") >= least), BATCH))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, sample: float = SAMPLE,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of every language by how much more often their words stand together than apart.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, pieces into words at spaces and tabs;
    only A to Z are lower-cased. A phrase is a run of 2 to ``longest`` words of one piece, found ``a >= least``
    times, overlaps and repeated rows included. Cut in two parts found ``l`` and ``r`` times among
    the language's ``n`` words, it scores ``floor(1000 * a * n / (l * r))``; its lowest-scoring cut counts. A phrase that never
    occurs outside one longer frequent phrase is left out. Ties go to the more frequent phrase, then
    to byte order. Null languages are ``und``; null and empty texts have no words; an empty table gives no rows.

    Columns: lang, rank (from 1), phrase, a, l, r, n, score.
    """
    plain = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text).cast("binary").alias("text")).filter("text IS NOT NULL")
    counts = frequent_phrases(plain, least, longest, sample)
    parts = counts.select("lang", F.col("phrase").cast("string").alias("phrase"), "n")
    totals = parts.filter("phrase = ''").select("lang", "n")
    phrases = parts.withColumn("words", F.split("phrase", " ")).filter(F.size("words") > 1).withColumnRenamed("n", "a")
    joined = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    size = F.size("words")
    shorter = phrases.filter(size > 2).select("lang", "a", F.explode(
        F.array(joined(F.lit(1), size - 1), joined(F.lit(2), size - 1))).alias("phrase"))
    cuts = (phrases.join(shorter, ["lang", "phrase", "a"], "left_anti")
            .withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumns({"first": joined(F.lit(1), F.col("cut")), "rest": joined(F.col("cut") + 1, size - F.col("cut"))}))
    of = lambda part, name: parts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    scored = cuts.join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    # Products of counts pass 64 bits; decimals of 38 digits hold them exactly.
    score = F.expr("CAST(1000 * CAST(a AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(17, 0)) "
                   "DIV (CAST(l AS DECIMAL(17, 0)) * CAST(r AS DECIMAL(17, 0))) AS LONG)")
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
