"""From raw documents to sharded training data, one table per stage.

Each stage takes all documents that the stage before kept, is written as Parquet on shared
storage and read again by the next one, so a lost executor never sends work back to the start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from boxoffice.llm import queries
from boxoffice.llm.decontaminate import drop_contaminated
from boxoffice.llm.mixing import mix_to_targets
from boxoffice.llm.quality import filter_quality
from boxoffice.llm.sharding import assign_shards
from boxoffice.llm.simhash import drop_near_duplicates
from boxoffice.llm.tables import keep, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return filter_quality(docs, queries.quality_rules(spark, sf_dir, base=True))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return drop_near_duplicates(docs, shingle_words=4, distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that the domains' tokens meet their target weights."""
    return mix_to_targets(docs, queries.labelled_domains(spark, sf_dir), queries.DOMAIN_TARGETS)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the training shard of every document."""
    return assign_shards(docs, queries.SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``: the kept documents and their ``shard``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs
