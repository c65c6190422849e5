"""Nightly loads of changes only, and dashboard totals that are recounted for changed months only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice.functions.core import counted, money_sum
from boxoffice.sources.schemas import SCHEMAS
from boxoffice.sources.store import UNDATED, MonthStore, merge_export, month_label

TOTALS = T.StructType([
    T.StructField("organizer_id", T.LongType()), T.StructField("month", T.StringType()), T.StructField("bookings", T.LongType()),
    T.StructField("revenue", T.DecimalType(20, 2)), T.StructField("attendees", T.LongType())])


def merge_exports(store: MonthStore, exports: dict[str, DataFrame]) -> tuple[DataFrame, list[str]]:
    """Merge partial exports into the stored tables: what happened to every table and month, and all changed months."""
    reports, months = zip(*[merge_export(store, table, rows) for table, rows in exports.items()], strict=True)
    return reduce(DataFrame.unionByName, reports), sorted({month for changed in months for month in changed})


def month_totals(events: DataFrame, bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    """Counted bookings, revenue and attendees per organizer and month of creation. Rows without a
    date or of unknown events are left out. Both facts are summed per event before they meet its organizer."""
    sales = bookings.filter(counted()).groupBy("event_id", month_label("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"), money_sum("total_amount").alias("revenue"))
    seats = tickets.filter(F.col("status").isin("active", "used")).groupBy(
        "event_id", month_label("created_at").alias("month")).agg(F.count(F.lit(1)).alias("attendees"))
    owners = events.select(F.col("id").alias("event_id"), "organizer_id")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(TOTALS[c].dataType).alias(c)
    return (sales.unionByName(seats, True).filter(F.col("month") != UNDATED).join(owners, "event_id")
            .groupBy("organizer_id", "month").agg(total("bookings"), total("revenue"), total("attendees")))


def refresh_month_totals(store: MonthStore, events: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Bring the stored totals up to date: recount ``months`` from the stored tables, or all of them.

    Returns all totals. ``restated`` marks those that the run before had with another value. A
    second run over the same tables changes none."""
    before = store.read("month_totals", TOTALS)
    bookings, tickets = (store.read(name, SCHEMAS[name], months) for name in ("bookings", "tickets"))
    fresh = month_totals(events, bookings, tickets)
    # The month is a column of the totals and also says where they lie.
    store.replace("month_totals", fresh.withColumn("label", F.col("month")), months, by="label")
    now = store.read("month_totals", TOTALS)
    values = F.struct("bookings", "revenue", "attendees")
    return now.withColumn("now", values).join(
        before.select("organizer_id", "month", values.alias("was")), ["organizer_id", "month"], "left").select(
        *TOTALS.names, F.coalesce(F.col("was") != F.col("now"), F.lit(False)).alias("restated"))
