"""Tables kept by month, of which a change rewrites only the months that it touches.

A month's rows lie in a folder of their own that is never written to again. Which folder holds a month is
said by the table's newest manifest, and a manifest appears in one step, after all rows that it
names. So a reader sees a table before a change or after it, and a change that was interrupted or runs
again does no harm. Folders that no manifest names any more stay until a retention rule removes them.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice.functions.core import utc_month
from boxoffice.plans.runtime import materialize
from boxoffice.sources.schemas import DATED_FACTS, SCHEMAS
from boxoffice.sources.tables import conform

# The month of rows without a date.
UNDATED = "undated"


def month_label(column: str) -> F.Column:
    return F.coalesce(utc_month(column), F.lit(UNDATED))


class MonthStore:
    """Tables under ``location``. There may be many readers, but one writer at a time for a table."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def _names(self, *parts: str) -> list[str]:
        folder = self._path(os.path.join(self.location, *parts))
        return [x.getPath().getName() for x in self._files.listStatus(folder)] if self._files.exists(folder) else []

    def _latest(self, table: str) -> int:
        return max((int(name.removesuffix(".json")) for name in self._names(table, "manifests") if name.endswith(".json")), default=0)

    def months(self, table: str) -> dict[str, str]:
        """The folder of every month of ``table``."""
        latest = self._latest(table)
        if not latest:
            return {}
        stream = self._files.open(self._path(os.path.join(self.location, table, "manifests", f"{latest}.json")))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def read(self, table: str, schema: T.StructType, months: list[str] | None = None) -> DataFrame:
        """All rows of ``table``, or those of some ``months``, as they are now: later changes don't reach the frame."""
        held = self.months(table)
        paths = [os.path.join(self.location, table, folder) for month, folder in held.items() if months is None or month in months]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace(self, table: str, rows: DataFrame, months: list[str] | None = None, by: str = "month") -> None:
        """Put ``rows``, whose column ``by`` names their month, in place of ``months``, or of the whole table. The column
        itself is not stored."""
        data = f"data-{uuid.uuid4().hex}"
        rows.repartition(by, F.pmod(F.xxhash64(*rows.columns), F.lit(8))).write.partitionBy(by).parquet(
            os.path.join(self.location, table, data))
        kept = {} if months is None else {m: folder for m, folder in self.months(table).items() if m not in months}
        new = {name.removeprefix(f"{by}="): f"{data}/{name}" for name in self._names(table, data) if name.startswith(f"{by}=")}
        target = os.path.join(self.location, table, "manifests", f"{self._latest(table) + 1}.json")
        draft = self._path(f"{target}.{uuid.uuid4().hex}")
        stream = self._files.create(draft)
        stream.write(bytearray(json.dumps(kept | new).encode()))
        stream.close()
        if not self._files.rename(draft, self._path(target)):
            raise RuntimeError(f"another writer changed {table} in {self.location} meanwhile")


def load_months(store: MonthStore, table: str, rows: DataFrame) -> None:
    """Load ``rows`` as the whole of ``table``; identical repeated rows are one."""
    store.replace(table, conform(rows, table).distinct().withColumn("month", month_label(DATED_FACTS[table])))


def merge_export(store: MonthStore, table: str, rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Merge a partial export into ``table``: a row replaces the stored one with its id or is added.

    Only months that get an added or changed row, or lose one to another month, are rewritten. Returns, for every
    month (NULL for undated rows), the rows ``added``, ``changed`` and ``unchanged``, and the list of rewritten months.
    """
    schema, date = SCHEMAS[table], DATED_FACTS[table]
    columns = schema.names
    new = materialize(conform(rows, table).dropDuplicates(["id"]).withColumn("month", month_label(date)))
    dates = store.read(table, T.StructType([schema["id"], schema[date]])).withColumn("month", month_label(date))
    # A stored row can be of another month than the exported one, so ids are looked up in all; this reads two columns.
    touched = [r.month for r in new.select("month").union(dates.join(new.select("id"), "id", "left_semi").select("month")).distinct().collect()]
    old = store.read(table, schema, touched).withColumn("month", month_label(date))
    pack = lambda df, name: df.select("id", F.struct(*columns, "month").alias(name))
    both = pack(old, "old").join(pack(new, "new"), "id", "full")
    state = F.when(F.col("old").isNull(), F.lit("added")).when(
        F.col("new").isNull() | F.col("new").eqNullSafe(F.col("old")), F.lit("unchanged")).otherwise(F.lit("changed"))
    merged = materialize(both.select(F.coalesce("new", "old").alias("row"), state.alias("state"), F.col("old.month").alias("left")))
    differing = merged.filter("state != 'unchanged'")
    changed = [r.month for r in differing.select(F.explode(F.array("row.month", "left")).alias("month")).filter(
        "month IS NOT NULL").distinct().collect()]
    counts = merged.groupBy("row.month").pivot("state", ["added", "changed", "unchanged"]).count().unionByName(
        dates.filter(~F.col("month").isin(touched)).groupBy("month").agg(F.count(F.lit(1)).alias("unchanged")), True)
    report = materialize(counts.select(
        F.lit(table).alias("table_name"), F.when(F.col("month") != UNDATED, F.col("month")).alias("month"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("added", "changed", "unchanged")]))
    if changed:
        store.replace(table, merged.select("row.*").filter(F.col("month").isin(changed)), changed)
    return report, changed
