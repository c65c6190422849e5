"""Mixing documents of several domains to target weights by soft membership.

A classifier fitted on labelled documents gives every document a probability for each domain.
Each document then gets a sampling rate such that the expected tokens of every domain come as
near to their targets as possible: a least-squares problem with one unknown per document, solved
by projected gradient steps whose sums are taken on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.labelled import word_starts
from boxoffice.llm.tables import keep

FEATURES = 1 << 16


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str],
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``tokens`` (white-space words) and ``posterior``, an array in the order of
    ``domains``, for every row of ``docs``.

    ``labelled`` has ``text`` and ``domain``. Domains without a labelled document get probability
    zero; without any labelled document all domains are equally likely.
    """
    hashed = HashingTF(inputCol="starts", outputCol="features", numFeatures=FEATURES, binary=True)
    domain = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    known = keep(labelled.select(domain.cast("double").alias("label"), "text").filter("label >= 0"))
    seen = sorted(int(r["label"]) for r in known.select("label").distinct().collect())
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = texts.select("id", word_starts(F.col("text")).alias("starts")).withColumn(
        "tokens", F.when(F.element_at("starts", 1) == "", 0).otherwise(F.size("starts")))
    if len(seen) < 2:
        share = [1.0 * (i in seen) if seen else 1 / len(domains) for i in range(len(domains))]
        return words.select("id", "tokens", F.array(*map(F.lit, share)).alias("posterior"))
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60, standardization=False).fit(
        hashed.transform(known.select("label", word_starts(F.col("text")).alias("starts"))))
    scored = model.transform(hashed.transform(words))
    posterior = vector_to_array("probability")
    return scored.select("id", "tokens", F.array(*[
        F.get(posterior, i) if i in seen else F.lit(0.0) for i in range(len(domains))]).alias("posterior"))


def replay_rates(posterior: np.ndarray, steps: list[np.ndarray], max_rate: float) -> np.ndarray:
    """Rates after the given steps: all start at 1, and after each step are put back into
    [0, max_rate]. A step moves a document by its domains' shares of it."""
    rates = np.full(len(posterior), min(1.0, max_rate))
    for step in steps:
        rates = np.clip(rates - posterior @ step, 0.0, max_rate)
    return rates


def fit_rates(members: DataFrame, targets: list[float], max_rate: float = 1.0,
              tolerance: float = 1e-3, max_steps: int = 60) -> list[np.ndarray]:
    """Projected-gradient steps that bring the domains' expected tokens to ``targets``.

    ``targets`` are weights; they are scaled so that the heaviest one asks for all tokens of its
    domain. Steps are measured in a metric that weighs documents by their tokens and domains by
    their share, which makes a step of length one safe. A pass over ``members`` replays earlier
    steps, so the only state is the list of steps: one number per domain each.
    """
    wanted = np.array(targets, float) / sum(targets)
    k = len(wanted)

    def totals(steps: list[np.ndarray]) -> np.ndarray:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(k)
            for batch in batches:
                if len(batch):
                    posterior = np.stack(batch["posterior"].to_numpy())
                    total += (replay_rates(posterior, steps, max_rate) * batch["tokens"].to_numpy()) @ posterior
            yield pd.DataFrame({"domain": range(k), "tokens": total})

        rows = members.mapInPandas(add, "domain int, tokens double").groupBy("domain").agg(
            F.sum("tokens").alias("tokens")).collect()
        out = np.zeros(k)
        for r in rows:
            out[r["domain"]] = r["tokens"]
        return out

    steps: list[np.ndarray] = []
    present = totals(steps)
    if not present.sum():
        return steps
    heaviest = int(np.argmax(wanted))
    goal = wanted * (present[heaviest] / wanted[heaviest] if present[heaviest] else present.sum())
    scale = np.maximum(present, 1e-9 * present.sum())
    now, error = present, np.inf
    while len(steps) < max_steps:
        residual = (now - goal) / scale
        steps.append(residual)
        now = totals(steps)
        before, error = error, np.abs(now - goal).sum() / goal.sum()
        if error < tolerance or before - error < tolerance / 100:
            break
    return steps


def sampling_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], max_rate: float = 1.0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rate of every document row, with which the mix meets ``targets`` (weight by domain).

    Returns the id, ``tokens``, ``posterior`` (map from domain to probability) and ``rate``. An
    empty table gives an empty result; empty and null texts have no tokens and rate like others.
    """
    domains = sorted(targets)
    members = keep(domain_posteriors(docs, labelled, domains, id_col, text_col))
    steps = fit_rates(members, [targets[d] for d in domains], max_rate)

    @F.pandas_udf("double")
    def rate(posterior: pd.Series) -> pd.Series:
        return pd.Series(replay_rates(np.stack(posterior.to_numpy()), steps, max_rate) if len(posterior) else [])

    return members.select(
        F.col("id").alias(id_col), "tokens",
        F.map_from_arrays(F.array(*map(F.lit, domains)), "posterior").alias("posterior"),
        rate("posterior").alias("rate"))


def copies(rate: Column, key: Column) -> Column:
    """How often a document is taken: its rate, rounded up or down by a draw fixed by its key."""
    draw = F.pmod(F.xxhash64(key, F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return F.floor(rate + draw)


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents drawn at their sampling rates, at most once each, with all columns unchanged.
    Rows without an id all stay."""
    rates = sampling_rates(docs, labelled, targets, 1.0, id_col, text_col)
    left = (rates.groupBy(id_col).agg(F.max("rate").alias("rate"))
            .filter(copies(F.col("rate"), F.col(id_col)) < 1).select(id_col))
    return docs.join(left, id_col, "left_anti")
