"""Typed ingest and table writing.

Writes always replace their target folder (``mode('overwrite')``), so a rerun after a lost
executor or a failed attempt leaves exactly one copy. Dated facts are split by UTC creation
month so readers of a month range prune partitions.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.functions.core import utc_month
from boxoffice.sources.schemas import ALL_TABLES, DATED_FACTS, SCHEMAS, STATE_TABLES
from boxoffice.sources.tables import Tables, conform, read_table

MONTH = "month"


def load_tables(spark: SparkSession, source: str, target: str, fmt: str = "parquet",
                options: Mapping[str, str] | None = None,
                tables: Iterable[str] = ALL_TABLES) -> DataFrame:
    """Read each export with its declared schema (absent columns NULL, credentials and other
    undeclared columns dropped) and write one typed Parquet table per source under
    ``target``. Returns (table_name, rows_loaded) counted from the written tables."""
    counts = []
    for name in tables:
        df = read_table(spark, source, name, fmt, options)
        path = os.path.join(target, name)
        df.write.mode("overwrite").parquet(path)
        written = spark.read.schema(SCHEMAS[name]).parquet(path)
        counts.append(written.agg(F.count(F.lit(1)).alias("rows_loaded"))
                      .select(F.lit(name).alias("table_name"), "rows_loaded"))
    return reduce(lambda a, b: a.unionByName(b), counts)


def write_tables(t: Tables, location: str, tables: Iterable[str] = STATE_TABLES) -> DataFrame:
    """Write each table to ``<location>/<table>``; bookings, tickets and notifications are
    split by UTC creation month. Returns (table_name, month, rows_written) read back from the
    written folders (month NULL for unsplit tables)."""
    spark = t.spark
    results = []
    for name in tables:
        path = os.path.join(location, name)
        df = t[name]
        if name in DATED_FACTS:
            (df.withColumn(MONTH, utc_month(DATED_FACTS[name]))
             .write.mode("overwrite").partitionBy(MONTH).parquet(path))
            back = spark.read.parquet(path)
            results.append(back.groupBy(F.col(MONTH).cast("string").alias(MONTH))
                           .agg(F.count(F.lit(1)).alias("rows_written"))
                           .select(F.lit(name).alias("table_name"), MONTH, "rows_written"))
        else:
            df.write.mode("overwrite").parquet(path)
            back = spark.read.parquet(path)
            results.append(back.agg(F.count(F.lit(1)).alias("rows_written")).select(
                F.lit(name).alias("table_name"), F.lit(None).cast("string").alias(MONTH),
                "rows_written"))
    return reduce(lambda a, b: a.unionByName(b), results)


def read_written_tables(spark: SparkSession, location: str,
                        tables: Iterable[str] = STATE_TABLES) -> Tables:
    """Read folders written by :func:`write_tables` back into a typed bundle."""
    frames = {}
    for name in tables:
        df = spark.read.parquet(os.path.join(location, name))
        frames[name] = conform(df.drop(MONTH) if name in DATED_FACTS else df, name)
    return Tables(spark, None, frames=frames)


def export_json(df: DataFrame, key: str, location: str) -> DataFrame:
    """One JSON document per row: every column but ``key``, NULL fields written as null,
    decimals as numbers, dates as yyyy-MM-dd. The rows are computed once and written as JSON
    lines to ``location``; (key, doc) is then built from the written files, so the source plan
    is not run twice."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(location)
    written = df.sparkSession.read.schema(df.schema).json(location)
    fields = [c for c in df.columns if c != key]
    return written.select(key, F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("doc"))
