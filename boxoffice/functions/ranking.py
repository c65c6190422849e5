"""Global ranking without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task. ``global_rank`` sorts
with a range-partitioned ``orderBy`` instead, numbers rows inside each sorted partition, and
adds the sizes of the partitions before it. The per-partition sizes form a frame with one row
per shuffle partition, which is the only thing combined in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.plans.runtime import materialize

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (which must be a total order,
    so ties are broken by a key).

    The sorted rows are computed once and kept: sorting them again for the partition sizes
    could draw other partition boundaries, and ranks would repeat.
    """
    ranked = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    ranked = ranked.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per shuffle partition: bounded by the partition count, not by the data.
    return (ranked.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.coalesce("_offset", F.lit(0)) + F.col("_local") + 1)
            .drop("_mid", "_part", "_local", "_offset"))
