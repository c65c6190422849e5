"""Importance resampling towards a target text.

Two generative models count hashed words and word pairs, one over the target documents and one
over all documents. The ratio of the probabilities that they give a document is its importance
weight; adding Gumbel noise to the logarithms and taking the largest draws documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.ranking import global_rank
from boxoffice.llm.tables import keep
from boxoffice.llm.words import run_hashes, word_hashes

# Buckets for words, and as many for pairs.
BUCKETS = 1 << 18
# Expected target occurrences that it takes to count as evidence.
PRIOR = 20.0


def ngram_buckets(text: bytes | None) -> np.ndarray:
    """Buckets of a text's words and word pairs, ASCII letters lower-cased."""
    words = word_hashes((text or b"").lower().split())
    mask = np.uint64(BUCKETS - 1)
    return np.concatenate([(words & mask).astype(np.int64),
                           (run_hashes(words, 2) & mask).astype(np.int64) + BUCKETS])


def count_ngrams(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all of column ``text``. Tasks count in a fixed table, so
    what is sent depends on the buckets and not on the texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(2 * BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(table, ngram_buckets(text), 1)
        used = np.flatnonzero(table)
        yield pd.DataFrame({"bucket": used, "n": table[used]})

    rows = (texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros(2 * BUCKETS, np.int64)
    table[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return table


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio of the two models by bucket."""
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + PRIOR) / (expected + PRIOR))


def resample(docs: DataFrame, target: DataFrame, share: float, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Draw ``share`` of the rows of ``docs``, favouring texts like those of ``target``.

    Returns for every row the id, ``log_weight`` (the ratio of the two models), ``log_length`` (the ratio that a target text of
    its length has on average), ``score`` and ``kept``, true for the rows drawn. The score is the weight less the
    average, as a text of the target's kind would else weigh the more the longer it is, with noise
    fixed by the id. Null and empty texts have weight one. Rows that tie are
    taken by id; repeated rows count each.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wanted = count_ngrams(target)
    ratios = log_ratios(wanted, count_ngrams(texts))
    mean = float(ratios @ wanted / max(wanted.sum(), 1))
    table = docs.sparkSession.sparkContext.broadcast(ratios.astype(np.float32))

    @F.pandas_udf("log_weight double, log_length double")
    def weigh(column: pd.Series) -> pd.DataFrame:
        found = [ngram_buckets(x) for x in column]
        return pd.DataFrame({"log_weight": [float(table.value[x].sum(dtype=np.float64)) for x in found],
                             "log_length": [mean * len(x) for x in found]}, dtype=float)

    draw = (F.pmod(F.xxhash64("id", F.lit("gumbel")), F.lit((1 << 40) - 1)) + 1) / F.lit(float(1 << 40))
    scored = keep(texts.select("id", weigh(F.col("text").cast("binary")).alias("w")).select("id", "w.*")
                  .withColumn("score", F.col("log_weight") - F.col("log_length") - F.log(-F.log(draw))))
    taken = round(share * scored.count())
    return global_rank(scored, [F.desc("score"), F.asc("id")]).select(
        F.col("id").alias(id_col), "log_weight", "log_length", "score", (F.col("rank") <= taken).alias("kept"))
