"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint's bits are a majority vote over the hashes of the text's word shingles, so
similar texts get fingerprints that differ in few bits. The bits are cut into ``distance + 3``
blocks: two fingerprints within ``distance`` bits then agree in at least three whole blocks,
and every choice of three blocks is a join key. Candidates are verified on all 64 bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.components import connected_components
from boxoffice.llm.tables import keep
from boxoffice.llm.words import majority_bits

SHARED_BLOCKS = 3


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one UTF-8 text: ASCII letters lower-cased, shingles joined by one space and
    hashed by XXH64 with seed 42. A text with fewer words is one shingle; without words: 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(shingle_words, len(words))
    starts = (ends - lengths)[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[i:j], 42) for i, j in zip(starts, ends[size - 1:].tolist())]
    return majority_bits(np.array(hashes, np.uint64))


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column, as a signed long with the same 64 bits."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(x, shingle_words) for x in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    return simhash(text.cast("binary"))


def _bits_apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Components of the distinct longs in column ``print`` when those within ``distance`` bits
    are linked: ``node`` and ``root``, as ``connected_components`` returns them.

    Dense groups never become pairs: fingerprints of a block first hang on the block's least and
    greatest one; the join within blocks then only looks for links between what is still apart.
    """
    edges = np.linspace(0, 64, distance + SHARED_BLOCKS + 1).astype(int).tolist()
    masks = [sum((1 << j) - (1 << i) for i, j in chosen)
             for chosen in combinations(zip(edges, edges[1:]), SHARED_BLOCKS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m).cast("long")))
                     for i, m in enumerate(signed)])
    blocks = prints.select("print", F.explode(keys).alias("block"))
    ends = keep(blocks.groupBy("block").agg(F.min("print").alias("low"), F.max("print").alias("high")).filter("low < high"))
    shared = keep(blocks.join(ends, "block"))
    hung = shared.select("print", F.explode(F.array("low", "high")).alias("end"))
    near = connected_components(hung.filter(_bits_apart("print", "end") <= distance)
                                .filter("print != end").distinct())
    rooted = keep(shared.select("block", "print").join(
        near.withColumnRenamed("node", "print"), "print", "left")
        .select("block", "print", F.coalesce("root", "print").alias("root")))
    # Where all of a block hang together already, there is no link to look for.
    apart = keep(rooted.groupBy("block").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                 .filter("low < high").select("block"))
    rooted = keep(rooted.join(apart, "block", "left_semi"))
    other = rooted.select("block", F.col("print").alias("print2"), F.col("root").alias("root2"))
    across = (rooted.join(other, "block").filter("root < root2")
              .filter(_bits_apart("print", "print2") <= distance).select("root", "root2").distinct())
    return connected_components(near.unionByName(
        across.select(F.col("root").alias("node"), F.col("root2").alias("root"))))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by chains of at most ``distance`` bits.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id in the group. Null and empty texts have fingerprint zero
    and are linked like any other. Rows with a null id get the group's id, null if no member has
    one. Repeated rows are repeated in the result; other columns are not read.
    """
    prints = keep(docs.select(F.col(id_col).alias("id"),
                              fingerprint_column(F.col(text_col), shingle_words).alias("print")))
    firsts = keep(prints.groupBy("print").agg(F.min("id").alias("first")))
    linked = link_fingerprints(firsts.select("print"), distance)
    rooted = firsts.join(linked.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = keep(rooted.select("print", "root").join(groups, "root").select("print", "component_id"))
    return prints.join(members, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of every group; all columns stay as they are.

    Of rows that repeat an id one stays. Rows without an id can't be told apart and all stay.
    """
    groups = near_duplicates(docs, shingle_words, distance, id_col, text_col)
    first = groups.filter(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    return (docs.join(first, id_col, "left_semi").dropDuplicates([id_col])
            .unionByName(docs.filter(F.col(id_col).isNull())))
