"""Changes that reach from accounts into many tables: erasing accounts with all that hangs on
them, merging accounts of one person, and offering free seats to those who wait."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.core import as_timestamp
from boxoffice.operators.booking import next_ids
from boxoffice.operators.changes import Change
from boxoffice.operators.views import queue_places
from boxoffice.plans.runtime import materialize
from boxoffice.sources.schemas import DEFAULTS
from boxoffice.sources.tables import Tables, conform


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def erase_users(t: Tables, users: DataFrame) -> Change:
    """Remove the accounts in ``users.user_id`` with their notifications, reviews, bookmarks and
    events, and with the tiers, coupons, reviews and bookmarks of these events.

    'in_use' if a reference forbids it: a booking, ticket or waitlist row of the user or for one of
    their events, a coupon that they created, or a ticket or order line that names a tier of their
    events. Nothing of such an account goes. Each request is counted against the tables as given, so
    a row that two of them remove counts for both.
    """
    asked = users.select("user_id").distinct()
    events = materialize(t.app_events.select(F.col("organizer_id").alias("user_id"), F.col("id").alias("event_id"))
                         .join(asked, "user_id", "left_semi"))
    tiers = materialize(t.ticket_types.select("event_id", F.col("id").alias("ticket_type_id")).join(events, "event_id"))
    facts = ("bookings", "tickets", "waitlist")

    def owners(rows: DataFrame, table: str, key: str) -> DataFrame:
        """Users whose ``rows`` hold a ``key`` that ``table`` refers to."""
        return rows.join(t[table].select(key).distinct(), key, "left_semi").select("user_id")

    blocked = materialize(_union([
        *[owners(asked, table, "user_id") for table in facts], *[owners(events, table, "event_id") for table in facts],
        asked.join(t.coupons.select(F.col("created_by").alias("user_id")), "user_id", "left_semi"),
        *[owners(tiers, table, "ticket_type_id") for table in ("tickets", "booking_items")]]).distinct())
    free = materialize(asked.join(blocked, "user_id", "left_anti"))
    own = events.join(free, "user_id", "left_semi")

    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    def of_both(table: str) -> DataFrame:
        """Rows by the user or on one of their events; a row that is both is one."""
        rows = t[table].select("id", "user_id", "event_id")
        return rows.join(free, "user_id", "left_semi").select("user_id", "id").union(
            rows.select("event_id", "id").join(own, "event_id").select("user_id", "id")).distinct()

    removed = {
        "events_removed": own, "tiers_removed": tiers.join(free, "user_id", "left_semi"),
        "coupons_removed": t.coupons.select("event_id").join(own, "event_id"),
        "reviews_removed": of_both("reviews"), "saved_removed": of_both("saved_events"),
        "notifications_removed": t.notifications.select("user_id").join(free, "user_id", "left_semi")}
    outcomes = asked.join(blocked.withColumn("_blocked", F.lit(True)), "user_id", "left").select(
        "user_id", F.when(F.col("_blocked"), F.lit("in_use")).otherwise(F.lit("ok")).alias("outcome"))
    for name, rows in removed.items():
        outcomes = outcomes.join(count(rows, name), "user_id", "left")
    gone = own.select("event_id").distinct()
    without = lambda table, rows, key: t[table].join(rows, key, "left_anti").select(*t[table].columns)
    tables = {"app_users": without("app_users", free.withColumnRenamed("user_id", "id"), "id"),
              "app_events": without("app_events", gone.withColumnRenamed("event_id", "id"), "id"),
              "notifications": without("notifications", free, "user_id")}
    tables |= {table: without(table, gone, "event_id") for table in ("ticket_types", "coupons", "reviews", "saved_events")}
    tables |= {table: tables[table].join(free, "user_id", "left_anti").select(*t[table].columns) for table in ("reviews", "saved_events")}
    return Change(outcomes.select("user_id", "outcome", *[
        F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in removed]), tables)


# Columns that name an account, and what the report calls rows that pass to another account by them.
ACCOUNT_COLUMNS = [
    ("app_events", "organizer_id", "events"), ("coupons", "created_by", "coupons"), ("bookings", "user_id", "bookings"),
    ("tickets", "user_id", "tickets"), ("notifications", "user_id", "notifications"), ("tickets", "checked_in_by", None),
    ("reviews", "user_id", None), ("saved_events", "user_id", None), ("waitlist", "user_id", None),
]
# What an account may hold once only, and the report's name for further rows.
HELD_ONCE = [
    ("reviews", ["event_id"], "reviews_dropped"), ("saved_events", ["event_id"], "saved_dropped"),
    ("waitlist", ["event_id", "ticket_type_id"], "waitlist_dropped"),
]


def merge_accounts(t: Tables) -> Change:
    """Merge accounts whose emails differ in case only into the one with the lowest id.

    That account keeps its own values, and every row that names one of the others names it instead.
    It then keeps one review and one bookmark per event, those with the lowest id, and one waitlist row
    per tier, the first joined. Accounts without a double keep all their rows.
    """
    email = F.lower("email")
    people = t.app_users.groupBy(email.alias("email")).agg(F.min("id").alias("user_id"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    moved = materialize(t.app_users.select(email.alias("email"), F.col("id").alias("merged_id")).join(people, "email")
                        .filter("merged_id != user_id").select("merged_id", "user_id"))
    outcomes = moved.groupBy("user_id").agg(F.array_sort(F.collect_list("merged_id")).alias("merged_ids"))
    stay = outcomes.select("user_id")
    tables = {"app_users": t.app_users.join(moved, F.col("id") == F.col("merged_id"), "left_anti")}
    counts = {}
    for table, column, name in ACCOUNT_COLUMNS:
        new_owner = moved.select(F.col("merged_id").alias(column), F.col("user_id").alias("_owner"))
        if name:
            counts[name] = t[table].select(column).join(new_owner, column).groupBy(F.col("_owner").alias("user_id")).agg(
                F.count(F.lit(1)).alias(name))
        tables[table] = tables.get(table, t[table]).join(new_owner, column, "left").withColumn(
            column, F.coalesce("_owner", column)).drop("_owner")
    for table, key, name in HELD_ONCE:
        rows = tables[table].join(stay, "user_id", "left_semi")
        joined = F.col("joined_at") if table == "waitlist" else F.lit(None).cast("timestamp")
        first = rows.groupBy("user_id", *key).agg(F.min(F.struct(joined.isNull().alias("late"), joined.alias("at"), "id")).alias("kept"))
        extra = materialize(rows.select("user_id", "id").join(first.select("kept.id"), "id", "left_anti"))
        counts[name] = extra.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))
        tables[table] = tables[table].join(extra.select("id"), "id", "left_anti")
    for rows in counts.values():
        outcomes = outcomes.join(rows, "user_id", "left")
    return Change(outcomes.select("user_id", "merged_ids", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counts]),
                  {table: conform(rows, table) for table, rows in tables.items()})


def notify_waitlist(t: Tables, as_of: str | dt.datetime) -> Change:
    """Tell the first in the queue of every open tier that a seat is free, as many as there are seats.

    A tier is open if it is active, has seats left, and its event is published and takes bookings at ``as_of``.
    Users stand in a queue once, by their earliest row, and leave it once told: a second run on the
    written waitlist tells nobody again."""
    events = t.app_events.filter((F.col("status") == "published") & (
        F.col("registration_deadline").isNull() | (F.col("registration_deadline") >= as_timestamp(as_of)))).select(
        F.col("id").alias("event_id"), F.col("title").alias("_event"))
    seats = (F.col("total_quantity") - F.coalesce("sold_quantity", F.lit(0))).cast("bigint")
    tiers = t.ticket_types.filter("is_active").select(
        F.col("id").alias("ticket_type_id"), "event_id", F.col("name").alias("_tier"), seats.alias("free_seats")).filter(
        "free_seats > 0").join(events, "event_id")
    place = F.struct(F.col("joined_at").isNull().alias("late"), "joined_at", "id")
    queue = (t.waitlist.join(tiers.select("ticket_type_id", "event_id"), ["ticket_type_id", "event_id"], "left_semi")
             .groupBy("ticket_type_id", "event_id", "user_id")
             .agg(F.min(place).alias("joined"), F.bool_or(F.coalesce("notified", F.lit(False))).alias("told"))
             .filter("NOT told").drop("told"))
    told = materialize(queue_places(queue).join(tiers, ["ticket_type_id", "event_id"]).filter("position <= free_seats"))
    marks = told.select("ticket_type_id", "event_id", "user_id", F.lit(True).alias("_told"))
    waitlist = t.waitlist.join(marks, ["ticket_type_id", "event_id", "user_id"], "left").withColumn(
        "notified", F.when(F.col("_told"), F.lit(True)).otherwise(F.col("notified")))
    messages = told.withColumns({
        "type": F.lit("ticket"), "icon": F.lit(DEFAULTS["notifications"]["icon"]), "is_read": F.lit(False),
        "title": F.lit("A seat is free"), "created_at": as_timestamp(as_of),
        "message": F.concat(F.col("_tier"), F.lit(" — "), F.col("_event"), F.lit(": book before the seats are gone."))})
    order = [F.col("ticket_type_id"), F.col("position")]
    return Change(told.select("ticket_type_id", "event_id", "user_id", "position", "free_seats"),
                  {"waitlist": conform(waitlist, "waitlist")},
                  {"notifications": conform(next_ids(messages, t.notifications, order, "id"), "notifications")})
