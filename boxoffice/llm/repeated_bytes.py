"""Removal of long byte strings that occur earlier in the corpus.

Every byte covered by a 100-byte string that also starts earlier goes. The strings of a document
are filed under anchors: each belongs to the least hash among the 32-byte runs inside it, so
equal strings have equal anchors wherever they stand, and neighbours mostly share theirs. A
segment is a stretch of neighbours with one anchor. Only segments whose anchor occurs again are
looked at further; equal segments are settled as a whole, and just where segments under one
anchor differ, at the borders of matches, are their strings compared one by one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice.llm.tables import discard, keep

LENGTH = 100
RUN = 32
# Places of a run in a string.
SPAN = LENGTH - RUN + 1
# Neighbouring strings that are compared together before they are compared one by one.
BLOCK = 16

LONGS, INTS = T.ArrayType(T.LongType()), T.ArrayType(T.IntegerType())

# A random number for each byte value, the same everywhere.
_BYTES = np.random.default_rng(32).integers(0, 1 << 64, 256, np.uint64)
_STEPS = np.random.default_rng(33).integers(0, 1 << 63, 8, np.uint64) * np.uint64(2) + np.uint64(1)


def hash_runs(data: bytes) -> np.ndarray:
    """Hash of the ``RUN`` bytes from every place of a text that is at least that long."""
    runs = _BYTES[np.frombuffer(data, np.uint8)]
    size = 1
    while size < RUN:
        runs = runs[:-size] * _STEPS[size.bit_length()] + runs[size:]
        size *= 2
    runs ^= runs >> np.uint64(31)
    return runs * _STEPS[0]


def cut_segments(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first start and number of strings of each segment of a text."""
    count = len(data) - LENGTH + 1
    if count < 1:
        return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
    runs = hash_runs(data)
    own = runs[:count]
    span = SPAN
    size = 1
    while 2 * size <= span:
        runs = np.minimum(runs[:-size], runs[size:])
        size *= 2
    anchor = np.minimum(runs[:count], runs[span - size:span - size + count])
    # A segment ends where the anchor changes, and where its run is left behind: in periodic
    # text the next period then has an equal anchor of its own.
    start = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (own[:-1] == anchor[:-1])]))
    return anchor[start].view(np.int64), start.astype(np.int32), np.diff(start, append=count).astype(np.int32)


@F.pandas_udf(LONGS)
def _anchor_list(texts: pd.Series) -> pd.Series:
    return pd.Series([cut_segments(text or b"")[0] for text in texts], dtype=object)


@F.pandas_udf(T.StructType().add("anchor", LONGS).add("content", LONGS).add("start", INTS).add("size", INTS))
def _segments(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        anchor, start, size = cut_segments(text or b"")
        content = np.fromiter((xxhash.xxh3_64_intdigest(text[i:i + n + LENGTH - 1])
                               for i, n in zip(start.tolist(), size.tolist())), np.uint64, len(start))
        rows.append((anchor, content.view(np.int64), start, size))
    return pd.DataFrame(rows, columns=["anchor", "content", "start", "size"], dtype=object)


@F.pandas_udf(T.StructType().add("anchor", LONGS).add("start", INTS).add("size", INTS).add("run", INTS)
              .add("piece", T.ArrayType(T.BinaryType())))
def _pieces(texts: pd.Series, segments: pd.Series) -> pd.DataFrame:
    """The bytes of the given segments of a text, and where in them the anchor's run begins."""
    rows = []
    for text, found in zip(texts, segments):
        anchor, start, size = (np.array([s[k] for s in found], np.int64) for k in ("anchor", "start", "size"))
        near = hash_runs(text)[start[:, None] + np.arange(SPAN)]
        run = (near == anchor.view(np.uint64)[:, None]).argmax(axis=1)
        rows.append((anchor, start.astype(np.int32), size.astype(np.int32), run.astype(np.int32),
                     [text[i:i + n + LENGTH - 1] for i, n in zip(start.tolist(), size.tolist())]))
    return pd.DataFrame(rows, columns=["anchor", "start", "size", "run", "piece"], dtype=object)


@F.pandas_udf(T.StructType().add("n_removed", "long").add("n_spans", "long").add("kept", "binary"))
def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, spans):
        held, end, removed, runs = [], 0, 0, 0
        for start, stop in sorted((s["start"], s["stop"]) for s in found) if found is not None else ():
            if start > end or not runs:
                held.append(text[end:start])
                runs += 1
                removed -= start
            else:
                removed -= end
            end = max(end, stop)
            removed += end
        held.append(text[end:])
        rows.append((removed, runs, b"".join(held)))
    return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])


def _single_strings(pieces: DataFrame) -> DataFrame:
    """``anchor``, ``string`` (a hash), ``id`` and ``start`` of the strings in ``pieces`` that may
    have an equal.

    Equal strings have the anchor's run at the same offset. Offsets are put into blocks; strings
    of a block share all but ``BLOCK`` - 1 of their bytes, and only blocks that agree in these are
    taken apart.
    """
    first, last = (F.floor(x / BLOCK).cast("int") for x in (F.col("run") - F.col("size") + 1, F.col("run")))
    blocks = pieces.select(
        "id", "anchor", "start", "size", "run", "piece",
        F.explode(F.sequence(first, last)).alias("block"))
    core = F.col("piece").substr(F.col("run") - F.col("block") * BLOCK + 1, F.lit(LENGTH - BLOCK + 1))
    low = F.greatest(F.lit(0), F.col("run") - F.col("block") * BLOCK - (BLOCK - 1))
    high = F.least(F.col("size") - 1, F.col("run") - F.col("block") * BLOCK)
    cored = blocks.select("id", "anchor", (F.col("start") + low).alias("start"), (high - low).alias("more"),
                          F.col("piece").substr(low + 1, high - low + LENGTH).alias("piece"),
                          F.xxhash64("anchor", "block", core).alias("core"))
    again = keep(cored.groupBy("core").count().filter("count > 1").select("core"))
    return (cored.join(again, "core", "left_semi")
            .select("id", "anchor", "start", "piece", F.explode(F.sequence(F.lit(0), "more")).alias("i"))
            .select("anchor", F.xxhash64(F.col("piece").substr(F.col("i") + 1, F.lit(LENGTH))).alias("string"),
                    "id", (F.col("start") + F.col("i")).alias("start")))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``id``, ``start`` and ``stop`` of stretches whose strings all start earlier too, for the
    columns ``id`` and ``data`` (binary). Stretches may overlap."""
    again = keep(texts.select(F.explode(_anchor_list("data")).alias("anchor")).groupBy("anchor").count()
                 .filter("count > 1").select("anchor"))
    found = texts.select("id", _segments("data").alias("s"))
    segments = keep(found.select("id", F.inline(F.arrays_zip("s.anchor", "s.content", "s.start", "s.size")))
                    .join(again, "anchor", "left_semi"))
    discard(again)
    first = keep(segments.groupBy("anchor", "content").agg(
        F.min(F.struct("id", "start")).alias("first"), F.max("size").alias("size")))
    whole = keep(segments.join(first.select("anchor", "content", "first"), ["anchor", "content"])
                 .filter(F.struct("id", "start") > F.col("first"))
                 .select("id", "start", (F.col("start") + F.col("size") + LENGTH - 1).alias("stop")))
    discard(segments)
    differing = keep(first.groupBy("anchor").count().filter("count > 1").select("anchor"))
    borders = keep(first.join(differing, "anchor", "left_semi").groupBy(F.col("first.id").alias("id")).agg(
        F.collect_list(F.struct("anchor", F.col("first.start").alias("start"), "size")).alias("segments")))
    discard(first, differing)
    pieces = keep(texts.join(borders, "id").select("id", _pieces("data", "segments").alias("s")).select(
        "id", F.inline(F.arrays_zip("s.anchor", "s.start", "s.size", "s.run", "s.piece"))))
    discard(borders)
    strings = keep(_single_strings(pieces))
    discard(pieces)
    earliest = keep(strings.groupBy("anchor", "string").agg(
        F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    single = keep(strings.join(earliest, ["anchor", "string"]).filter(F.struct("id", "start") > F.col("first"))
                  .select("id", "start", (F.col("start") + LENGTH).alias("stop")))
    discard(strings, earliest)
    return whole.unionByName(single)


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a 100-byte string that also starts earlier: in a document with
    a smaller id, or before it in the same one. Strings are judged on the input, and overlapping
    ones count.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``,
    the remaining bytes, for every row of ``docs``. A null text is empty. Ids must be unique; rows
    without one are neither searched nor cut.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("data"))
    spans = keep(repeated_spans(texts.filter("id is not null")).groupBy("id").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")))
    return (texts.join(spans, "id", "left").withColumn("cut", _cut("data", "spans"))
            .select(F.col("id").alias(id_col), F.length("data").cast("long").alias("n_bytes"), "cut.*"))
