"""The table bundle every operator reads: one typed DataFrame per ticketing table."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice.sources.schemas import SCHEMAS


def use_utc(spark: SparkSession) -> None:
    """All platform times are UTC; dates and month labels are taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast a frame to the declared schema of ``table``: absent columns become NULL and
    extra columns (credentials included) are dropped."""
    present = set(df.columns)
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, location: str, table: str, fmt: str = "parquet",
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Scan one exported table with its declared schema; nothing is inferred.

    The file is ``<location>/<table>.<fmt>`` or, failing that, the folder ``<location>/<table>``.
    A column absent from the file reads as NULL; a column the schema does not declare (such as
    a password) is never read.
    """
    if fmt == "jdbc":
        return read_jdbc(spark, location, table, options)
    path = table_path(spark, location, table, fmt)
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if fmt != "csv":
        return reader.schema(SCHEMAS[table]).load(path)
    # CSV columns are known by the file's header, whatever their order and number.
    declared = {f.name: f for f in SCHEMAS[table].fields}
    header = reader.option("header", True).load(path).columns
    found = T.StructType([declared.get(c, T.StructField(c, T.StringType())) for c in header])
    return conform(reader.option("header", True).schema(found).load(path), table)


def table_path(spark: SparkSession, location: str, table: str, fmt: str = "parquet") -> str:
    """``<location>/<table>.<fmt>`` if it exists in the location's file system, else the folder
    ``<location>/<table>``."""
    path = os.path.join(location, f"{table}.{fmt}")
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    exists = hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop)
    return path if exists else os.path.join(location, table)


# Tables whose name in the operational database differs from the export's name.
DATABASE_NAMES = {"app_users": "users", "app_events": "events"}


def read_jdbc(spark: SparkSession, url: str, table: str,
              options: Mapping[str, str] | None = None) -> DataFrame:
    """Scan one table of the operational database over JDBC, split into parallel reads on
    ranges of its id (``lowerBound``/``upperBound``/``numPartitions`` in ``options``), then
    conform it to the declared schema (credential columns are never selected)."""
    source = DATABASE_NAMES.get(table, table)
    opts = {"url": url, **dict(options or {})}
    if "lowerBound" in opts and "partitionColumn" not in opts:
        opts["partitionColumn"] = SCHEMAS[table].fields[0].name
    columns = ", ".join(SCHEMAS[table].fieldNames())
    if "query" not in opts:
        opts["dbtable"] = f"(SELECT {columns} FROM {source}) AS src"
    return conform(spark.read.format("jdbc").options(**opts).load(), table)


class Tables:
    """A lazily loaded bundle of the twelve ticketing tables.

    ``Tables(spark, location)`` scans ``<location>/<table>.parquet``; ``Tables.of(spark, frames)``
    wraps frames already in hand (a change's output, a test's rows). ``replace`` returns a new
    bundle with some tables swapped, which is how changes hand state to the next step.
    """

    def __init__(self, spark: SparkSession, location: str | None = None, fmt: str = "parquet",
                 options: Mapping[str, str] | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        use_utc(spark)
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self.options = dict(options or {})
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> Tables:
        return cls(spark, None, frames={k: conform(v, k) for k, v in frames.items()})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS:
                raise KeyError(name)
            if self.location is None:
                self._frames[name] = self.spark.createDataFrame([], SCHEMAS[name])
            else:
                self._frames[name] = read_table(self.spark, self.location, name, self.fmt,
                                                self.options)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> Tables:
        merged = {n: self[n] for n in self._frames}
        merged.update(frames)
        return Tables(self.spark, self.location, self.fmt, self.options, merged)
