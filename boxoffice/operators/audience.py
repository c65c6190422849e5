"""Who books what again: suggestions from shared bookers, returning buyers and discount codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice.functions.core import counted, money_sum, utc_month
from boxoffice.sources.tables import Tables

# A user's events that meet all their events in one task; a busier user's are dealt to several.
EVENTS_TOGETHER = 1000


def also_booked(t: Tables, top: int = 5) -> DataFrame:
    """For each event, the ``top`` published events that most of its bookers also booked.

    Each pair of events is counted once, from one side, before it is turned round. A user with
    k events gives k * k / 2 pairs, so a busy user's events are dealt to several tasks; the pairs
    are summed where they arise, so an event that everybody booked is no single task's burden.
    """
    events = t.app_events.select(F.col("id").alias("event_id"), "status")
    booked = (t.bookings.filter(counted()).select("user_id", "event_id").distinct()
              .join(events.select("event_id"), "event_id", "left_semi"))
    parts = booked.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(
        "user_id", F.ceil(F.col("n") / EVENTS_TOGETHER).cast("int").alias("parts"))
    booked = booked.join(parts, "user_id")
    one = booked.select("user_id", "event_id", F.pmod(F.xxhash64("event_id"), "parts").cast("int").alias("part"))
    others = booked.select("user_id", F.col("event_id").alias("other_event_id"),
                           F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = (one.join(others, ["user_id", "part"]).filter("event_id < other_event_id")
             .groupBy("event_id", "other_event_id").agg(F.count(F.lit(1)).alias("shared_users")))
    both = pairs.select(F.explode(F.array(
        F.struct("event_id", "other_event_id"),
        F.struct(F.col("other_event_id").alias("event_id"), F.col("event_id").alias("other_event_id")))).alias("p"),
        "shared_users").select("p.*", "shared_users")
    published = events.filter("status = 'published'").select(F.col("event_id").alias("other_event_id"))
    order = Window.partitionBy("event_id").orderBy(F.desc("shared_users"), "other_event_id")
    return (both.join(published, "other_event_id", "left_semi").withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= top).select("event_id", "rank", "other_event_id", "shared_users"))


def buyer_retention(t: Tables) -> DataFrame:
    """How many first-time buyers of each month buy again, by months passed, and what they spend.

    Bookings are summed per user and month first; a user then has one row per month at most."""
    months = (t.bookings.filter(counted() & F.col("created_at").isNotNull())
              .groupBy("user_id", utc_month("created_at").alias("month"))
              .agg(money_sum("total_amount").alias("revenue")))
    since = months.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    number = lambda c: F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")
    rows = since.groupBy("cohort", (number("month") - number("cohort")).alias("months_later")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("revenue").cast(T.DecimalType(20, 2)).alias("revenue"))
    # Everybody buys in their first month. One row per pair of months is left here.
    size = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort"))
    rate = F.round(F.lit(100).cast("decimal(20,0)") * F.col("buyers") / F.col("cohort_size"), 1).cast("decimal(5,1)")
    return rows.withColumn("cohort_size", size).select(
        "cohort", "months_later", "cohort_size", "buyers", "revenue", rate.alias("retention"))


def coupon_report(t: Tables) -> DataFrame:
    """Uses, counted bookings, revenue and discount of every code, and how far its use counter is off.

    A booking redeems each coupon whose code equals its own, whatever the case, and that holds for
    its event. Bookings are summed by code and event before they meet the coupons."""
    used = (t.bookings.filter(F.col("coupon_code").isNotNull() & (F.col("discount_amount") > 0))
            .groupBy(F.lower("coupon_code").alias("_code"), F.col("event_id").alias("_event"))
            .agg(F.count(F.lit(1)).alias("uses"), F.count_if(counted()).alias("counted"),
                 F.sum(F.when(counted(), F.col("total_amount"))).alias("revenue"),
                 F.sum(F.when(counted(), F.col("discount_amount"))).alias("discount")))
    coupons = t.coupons.withColumn("_code", F.lower("code"))
    sums = (coupons.join(used, "_code").filter(F.col("event_id").isNull() | (F.col("event_id") == F.col("_event")))
            .groupBy("id").agg(*[F.sum(c).alias(c) for c in ("uses", "counted", "revenue", "discount")]))
    whole = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    money = lambda c: F.coalesce(c, F.lit(0)).cast(T.DecimalType(20, 2)).alias(c)
    return t.coupons.join(sums, "id", "left").select(
        F.col("id").alias("coupon_id"), "code", whole("uses").alias("uses"), whole("counted").alias("counted"),
        money("revenue"), money("discount"), (whole("used_count") - whole("uses")).alias("drift"))
