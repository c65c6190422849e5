"""The operators over whole corpus tables with production parameters: functions of
(spark, folder with the exported tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm import quality
from boxoffice.llm.decontaminate import find_passages
from boxoffice.llm.labelled import label_documents, marking_stems
from boxoffice.llm.line_templates import drop_recurring_lines
from boxoffice.llm.mixing import sampling_rates
from boxoffice.llm.phrases import collocations
from boxoffice.llm.repeated_bytes import remove_repeated
from boxoffice.llm.resample import resample
from boxoffice.llm.search import search
from boxoffice.llm.sharding import number_slots, shard_column
from boxoffice.llm.simhash import near_duplicates
from boxoffice.llm.tables import keep, read_table, work_folder
from boxoffice.llm.tokens import count_tokens
from boxoffice.llm.warc import read_archive, write_archive

SHARDS = 8
# A file in the folder that the environment variable TOKENIZER_DIR names, and the longest context in its tokens.
TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

# Shares of the mix's tokens.
DOMAIN_TARGETS = {"clean": 0.98, "low_quality": 0.02, "toxic": 0.0}


def labelled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``text``, ``quality`` and ``toxic`` of a bounded sample of the labelled documents."""
    return label_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def labelled_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``text`` and ``domain`` of a bounded sample of the labelled documents."""
    return labelled_documents(spark, sf_dir).select("text", F.when(F.col("toxic") == 1, "toxic").when(
        F.col("quality") == 0, "low_quality").otherwise("clean").alias("domain"))


def quality_rules(spark: SparkSession, sf_dir: str, base: bool = False) -> tuple[quality.Rule, ...]:
    """The standard rules and one against abuse, whose words come from documents labelled toxic."""
    stems = marking_stems(keep(labelled_documents(spark, sf_dir)), "toxic")
    return (quality.BASE_RULES if base else ()) + quality.RULES + (quality.stem_rule("abuse", stems),)


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard of every document by its id, the shard it would have were there one more, and its
    place in the shard. Null texts have size 1 and checksum 0."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = keep(read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_column(F.col("doc_id"), SHARDS).alias("shard"),
        shard_column(F.col("doc_id"), SHARDS + 1).alias("grown_shard")))
    return number_slots(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampling rate of every document that brings the domains to their target weights."""
    return sampling_rates(read_table(spark, sf_dir, "documents"), labelled_domains(spark, sf_dir),
                          DOMAIN_TARGETS)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=4, distance=4)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base measures and verdict of the quality rules for every document."""
    return quality.measure_quality(
        read_table(spark, sf_dir, "documents"), quality_rules(spark, sf_dir)).drop("rejected_by")


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    return find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives, read the archives back and describe every record."""
    folder = work_folder(spark, "archives")
    index = write_archive(read_table(spark, sf_dir, "pages"), folder)
    return read_archive(spark, folder, index).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def document_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Importance weight of every document for clean text, and the draw of as large a share of
    them as is clean among the labelled documents."""
    labelled = keep(labelled_domains(spark, sf_dir))
    clean = labelled.filter("domain = 'clean'")
    return resample(read_table(spark, sf_dir, "documents"), clean, clean.count() / max(labelled.count(), 1))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_recurring_lines(read_table(spark, sf_dir, "documents"))


def document_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier."""
    return remove_repeated(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it exceeds the model's context."""
    counted = count_tokens(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def language_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most."""
    return collocations(read_table(spark, sf_dir, "documents"))


def benchmark_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that share most with every benchmark item."""
    return search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
