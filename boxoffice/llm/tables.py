"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from boxoffice.plans.runtime import shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The corpus table ``name`` exported as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the cluster's shared work folder, never used before."""
    return os.path.join(shared_dir(spark), "boxoffice", purpose, uuid.uuid4().hex)


# Tables that ``keep`` wrote in this process, and their folders.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Change settings of the session for what runs inside."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def keep(df: DataFrame, batch: str | None = None) -> DataFrame:
    """Write ``df`` once to shared storage and return a frame that reads it back.

    Later stages reuse the result, a lost executor does not send work back to the sources,
    and a join on the result gets shuffles of its own, which Spark can split where a key is
    hot. The files stay in the work folder, as Spark's own checkpoints do, unless ``discard``
    removes them. Shuffle files go as soon as the table is written. ``batch``, such as "8m", is the
    most text that Python gets at once, where memory is short.
    """
    spark = df.sparkSession
    path = work_folder(spark, "tables")
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with _settings(spark, settings | ({"spark.sql.execution.arrow.maxBytesPerBatch": batch} if batch else {})):
        df.write.parquet(path)
    kept = spark.read.schema(df.schema).parquet(path)
    _folders[kept] = path
    return kept


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``keep`` returned. Nothing may read them any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
