"""Labelled documents: bounded samples, and word stems that mark an unwanted label."""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most labelled rows that a model is fitted on.
MAX_LABELLED = 20_000
STEM_LETTERS = 5

_STEM = re.compile(rf"(?<![^\W\d_])[^\W\d_]{{{STEM_LETTERS}}}")


def label_documents(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and the label columns of at most ``max_rows`` labelled documents, drawn by a hash
    of the id. Labels without an id are left out; of labels that repeat an id the largest count."""
    names = [c for c in labels.columns if c not in (id_col, "text")]
    drawn = (labels.filter(F.col(id_col).isNotNull())
             .groupBy(id_col).agg(*[F.max(c).alias(c) for c in names])
             .orderBy(F.xxhash64(id_col), id_col).limit(max_rows))
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(drawn), id_col).select("text", *names)


def word_starts(text: Column, letters: int = STEM_LETTERS) -> Column:
    """The first ``letters`` characters of every word, lower-cased: endings change, stems stay."""
    return F.transform(F.split(F.lower(F.trim(text)), r"\s+"), lambda w: F.substring(w, 1, letters))


def stem_score(text: str, weights: dict[str, float]) -> float:
    """Sum of ``weights`` over the stems (the first letters of longer words) of a text."""
    return sum(weights.get(stem, 0.0) for stem in _STEM.findall(text.lower()))


def marking_stems(labelled: DataFrame, label: str, min_share: float = 0.01, min_docs: int = 4,
                  min_ratio: float = 10.0) -> dict[str, float]:
    """Weights of stems that documents with ``label`` = 1 use at least ``min_ratio`` times as often
    as other labelled ones. A text whose ``stem_score`` is 1 or more is taken to have the label.

    A stem weighs the logarithm of that ratio, over the limit that misjudges fewest labelled
    documents; so a word that others use now and then must occur more often than one they never use.
    A stem needs ``min_docs`` documents and ``min_share`` of those with the label, so there are
    at most as many as ``1 / min_share`` documents have distinct words. ``labelled`` is read
    several times: pass a written table.
    """
    stems = F.regexp_extract_all(F.lower("text"), F.lit(rf"(?<!\p{{L}})\p{{L}}{{{STEM_LETTERS}}}"), F.lit(0))
    texts = labelled.select("text", stems.alias("stems"), F.coalesce(F.col(label) == 1, F.lit(False)).alias("marked"))
    with_label, others = texts.agg(F.count_if("marked"), F.count_if(~F.col("marked"))).first()
    spread = (texts.filter("marked").select(F.explode(F.array_distinct("stems")).alias("stem")).groupBy("stem").count()
              .filter(F.col("count") >= max(min_docs, min_share * with_label)))
    uses = texts.select("marked", F.explode("stems").alias("stem")).groupBy("stem").agg(
        F.count_if("marked").alias("inside"), F.count_if(~F.col("marked")).alias("outside"))
    # One more use by the others stands for those that the labelled documents happen not to show.
    ratio = F.col("inside") * max(others, 1) / (F.col("outside") + 1) / max(with_label, 1)
    weights = {r["stem"]: math.log(r["ratio"]) for r in uses.join(spread, "stem").select("stem", ratio.alias("ratio"))
               .filter(F.col("ratio") >= min_ratio).collect()}

    @F.pandas_udf("double")
    def half_steps(column: pd.Series) -> pd.Series:
        return pd.Series([math.floor(2 * stem_score(text or "", weights)) / 2 for text in column], dtype=float)

    scores = texts.select("marked", half_steps("text").alias("score")).groupBy("score").agg(
        F.count_if("marked").alias("inside"), F.count_if(~F.col("marked")).alias("outside")).collect()
    limits = sorted(r["score"] for r in scores if r["score"] > 0)
    if not limits:
        return {}
    limit = max(limits, key=lambda x: sum(r["inside"] - r["outside"] for r in scores if r["score"] >= x))
    return {stem: weight / limit for stem, weight in weights.items()}
