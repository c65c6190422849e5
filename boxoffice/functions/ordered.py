"""Skew-safe running totals in arrival order.

A running total per key (``Window.partitionBy(key).orderBy(seq)``) puts every row of a key
in one task, and one event or coupon may hold a third of all requests. ``running_total``
cuts the ``seq`` range into ``n_buckets`` equal slices, sums each (key, slice) (a partial
aggregation), turns the slice sums into offsets with a window over the small (key, slice)
frame (at most ``n_buckets`` rows per key), and finishes with a running total inside each
(key, slice) partition. The seq range comes from scalar subqueries, so nothing is collected
to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096


def seq_bucket(df: DataFrame, seq: str, n_buckets: int = DEFAULT_BUCKETS) -> Column:
    """Slice number (0 .. n_buckets-1) of ``seq`` within the frame's seq range."""
    bounds = df.select(F.struct(F.min(seq).alias("lo"), F.max(seq).alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    span = (hi - lo + F.lit(1)).cast("double")
    return F.floor((F.col(seq) - lo).cast("double") / span * F.lit(n_buckets)).cast("int")


def running_total(df: DataFrame, keys: list[str], seq: str, value: Column, name: str,
                  n_buckets: int = DEFAULT_BUCKETS, inclusive: bool = True) -> DataFrame:
    """Add ``name``: the sum of ``value`` over rows of the same ``keys`` with a smaller
    ``seq`` (plus the row itself when ``inclusive``). ``seq`` must be unique within a key."""
    part = df.withColumn("_v", value).withColumn("_b", seq_bucket(df, seq, n_buckets))
    sums = part.groupBy(*keys, "_b").agg(F.sum("_v").alias("_bs"))
    offsets = sums.select(*keys, "_b", F.coalesce(F.sum("_bs").over(
        Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    end = 0 if inclusive else -1
    within = Window.partitionBy(*keys, "_b").orderBy(seq).rowsBetween(Window.unboundedPreceding, end)
    return (part.join(offsets, [*keys, "_b"])
            .withColumn(name, F.col("_off") + F.coalesce(F.sum("_v").over(within), F.lit(0)))
            .drop("_v", "_b", "_off"))
