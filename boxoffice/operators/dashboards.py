"""Admin, organizer and attendee dashboards as grouped jobs over every key at once.

Each fact table is aggregated by its own key before any join (partial, map-side
aggregation), so a join never multiplies rows and the hot event or organizer is combined
on the map side rather than in one reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice.functions.core import (
    ATTENDEE_TICKET_STATUSES,
    as_timestamp,
    attendance_rate,
    counted,
    decimal_mean,
    is_staff,
    lookback_start,
    money_sum,
    to_utc_datetime,
    utc_date,
    utc_month,
)
from boxoffice.functions.keys import keyed
from boxoffice.sources.tables import Tables

def zero_money() -> Column:
    return F.lit(0).cast(T.DecimalType(20, 2))


def _empty_array(element: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(element))


def _sorted_list(col: Column) -> Column:
    """Sorted array of the non-NULL structs of a group (struct order is field by field)."""
    return F.array_sort(F.collect_list(col))


# ---------------------------------------------------------------- platform (admin) view


def users_by_role(t: Tables) -> DataFrame:
    """Accounts per role, banned accounts included."""
    return t.app_users.groupBy("role").agg(F.count(F.lit(1)).alias("count"))


def events_by_status(t: Tables) -> DataFrame:
    """Events per status."""
    return t.app_events.groupBy("status").agg(F.count(F.lit(1)).alias("count"))


def events_by_category(t: Tables) -> DataFrame:
    """Events of any status per category."""
    return t.app_events.groupBy("category").agg(F.count(F.lit(1)).alias("count"))


def platform_totals(t: Tables) -> DataFrame:
    """Number and net value of counted bookings over the whole platform (one row)."""
    sold = t.bookings.filter(counted())
    return sold.agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.coalesce(money_sum("total_amount"), zero_money()).alias("total_revenue"),
    )


def daily_sales(t: Tables, as_of: str | dt.datetime, days: int = 30) -> DataFrame:
    """Counted bookings and revenue per UTC creation date since midnight ``days`` days
    before as_of; no upper bound, empty dates have no row."""
    start = lookback_start(as_of, days=days)
    recent = t.bookings.filter(counted() & (F.col("created_at") >= as_timestamp(start)))
    return recent.groupBy(utc_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("count"), money_sum("total_amount").alias("revenue"))


def monthly_revenue(t: Tables, as_of: str | dt.datetime, months: int = 6) -> DataFrame:
    """Counted revenue per UTC month label since midnight ``months`` calendar months before
    as_of's date."""
    start = lookback_start(as_of, months=months)
    recent = t.bookings.filter(counted() & (F.col("created_at") >= as_timestamp(start)))
    return recent.groupBy(utc_month("created_at").alias("month")).agg(
        money_sum("total_amount").alias("revenue"))


def event_sales(bookings: DataFrame) -> DataFrame:
    """Per event id: number and revenue of counted bookings (revenue NULL when none)."""
    return bookings.filter(counted()).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("bookings"), money_sum("total_amount").alias("revenue"))


def top_events(t: Tables, n: int = 5) -> DataFrame:
    """The ``n`` events of any status with most counted bookings (ties by id); events with
    no bookings qualify."""
    per_event = (
        t.app_events.select(F.col("id").alias("event_id"), "title")
        .join(event_sales(t.bookings), "event_id", "left")
        .withColumn("bookings", F.coalesce("bookings", F.lit(0).cast("bigint")))
    )
    top = per_event.orderBy(F.col("bookings").desc(), F.col("event_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("bookings").desc(), F.col("event_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "event_id", "title", "bookings", "revenue")


def admin_dashboard(t: Tables, as_of: str | dt.datetime, days: int = 30, months: int = 6,
                    n: int = 5) -> DataFrame:
    """The admin dashboard as one nested row.

    The seven parts are small aggregates; they are tagged into one narrow union and folded by
    a single global aggregation, so empty parts become empty arrays and zero totals.
    """
    parts = [
        users_by_role(t).select(F.struct("role", "count").alias("total_users")),
        events_by_status(t).select(F.struct("status", "count").alias("total_events")),
        platform_totals(t),
        daily_sales(t, as_of, days).select(F.struct("date", "count", "revenue").alias("daily_sales")),
        top_events(t, n).select(
            F.struct("rank", "event_id", "title", "bookings", "revenue").alias("top_events")),
        events_by_category(t).select(F.struct("category", "count").alias("category_stats")),
        monthly_revenue(t, as_of, months).select(F.struct("month", "revenue").alias("monthly_revenue")),
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    lists = ["total_users", "total_events", "daily_sales", "top_events", "category_stats",
             "monthly_revenue"]
    agg = {name: _sorted_list(F.col(name)).alias(name) for name in lists}
    return union.agg(
        agg["total_users"], agg["total_events"],
        F.coalesce(F.max("total_bookings"), F.lit(0).cast("bigint")).alias("total_bookings"),
        F.coalesce(F.max("total_revenue"), zero_money()).alias("total_revenue"),
        agg["daily_sales"], agg["top_events"], agg["category_stats"], agg["monthly_revenue"],
    )


# ---------------------------------------------------------------- organizer view


def staff(t: Tables) -> DataFrame:
    """Users who may run events: one row per organizer or admin."""
    return t.app_users.filter(is_staff()).select(F.col("id").alias("organizer_id"))


def _event_counts_by_org(t: Tables) -> DataFrame:
    return t.app_events.groupBy("organizer_id").agg(F.count(F.lit(1)).alias("total_events"))


def _sales_by_org(t: Tables) -> DataFrame:
    return (event_sales(t.bookings).join(_event_owner(t), "event_id")
            .groupBy("organizer_id")
            .agg(F.sum("bookings").alias("total_bookings"),
                 money_sum("revenue").alias("total_revenue")))


def _attendees_by_org(t: Tables) -> DataFrame:
    per_event = (t.tickets.filter(F.col("status").isin(*ATTENDEE_TICKET_STATUSES))
                 .groupBy("event_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_event.join(_event_owner(t), "event_id").groupBy("organizer_id")
            .agg(F.sum("n").alias("total_attendees")))


def _with_defaults(base: DataFrame, key: str, parts: list[DataFrame],
                   defaults: dict[str, Column]) -> DataFrame:
    """Left-join per-key aggregates (each unique on ``key``) to ``base`` and fill defaults."""
    out = base
    for part in parts:
        out = out.join(part, key, "left")
    return out.select(key, *[F.coalesce(c, d).alias(c) for c, d in defaults.items()])


@keyed("organizer_id", "organizer_id")
def organizer_event_counts(t: Tables) -> DataFrame:
    """Events each organizer or admin owns, any status; 0 when none."""
    return _with_defaults(staff(t), "organizer_id", [_event_counts_by_org(t)],
                          {"total_events": F.lit(0).cast("bigint")})


def _event_owner(t: Tables) -> DataFrame:
    return t.app_events.select(F.col("id").alias("event_id"), "organizer_id")


@keyed("organizer_id", "organizer_id")
def organizer_sales(t: Tables) -> DataFrame:
    """Counted bookings and revenue across each organizer's events (pre-aggregated per
    event, then rolled up to the organizer)."""
    return _with_defaults(staff(t), "organizer_id", [_sales_by_org(t)],
                          {"total_bookings": F.lit(0).cast("bigint"), "total_revenue": zero_money()})


@keyed("organizer_id", "organizer_id")
def organizer_attendees(t: Tables) -> DataFrame:
    """Active or used tickets across each organizer's events (tickets, not people)."""
    return _with_defaults(staff(t), "organizer_id", [_attendees_by_org(t)],
                          {"total_attendees": F.lit(0).cast("bigint")})


@keyed("organizer_id", "organizer_id")
def event_performance(t: Tables) -> DataFrame:
    """Per event: counted bookings and revenue, used and held tickets, approved-review
    rating and attendance rate. Each fact is aggregated on its own before the joins."""
    sales = event_sales(t.bookings)
    ticket_counts = t.tickets.groupBy("event_id").agg(
        F.count_if(F.col("status") == "used").alias("attended_count"),
        F.count_if(F.col("status") != "cancelled").alias("total_tickets"))
    ratings = (t.reviews.filter(F.col("is_approved"))
               .groupBy("event_id").agg(decimal_mean("rating").alias("avg_rating")))
    zero = F.lit(0).cast("bigint")
    return (
        t.app_events.select("organizer_id", F.col("id").alias("event_id"), "title")
        .join(sales, "event_id", "left")
        .join(ticket_counts, "event_id", "left")
        .join(ratings, "event_id", "left")
        .select(
            "organizer_id", "event_id", "title",
            F.coalesce("bookings", zero).alias("bookings"),
            "revenue",
            F.coalesce("attended_count", zero).alias("attended_count"),
            F.coalesce("total_tickets", zero).alias("total_tickets"),
            "avg_rating",
            attendance_rate(F.coalesce("attended_count", zero),
                            F.coalesce("total_tickets", zero)).alias("attendance_rate"),
        )
    )


@keyed("organizer_id", "organizer_id")
def organizer_daily_sales(t: Tables, as_of: str | dt.datetime, days: int = 30) -> DataFrame:
    """Counted bookings and revenue per (organizer, UTC date) over the look-back range.
    Bookings are pre-aggregated per (event, date) before meeting the events table."""
    start = lookback_start(as_of, days=days)
    per_event_day = (
        t.bookings.filter(counted() & (F.col("created_at") >= as_timestamp(start)))
        .groupBy("event_id", utc_date("created_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"), money_sum("total_amount").alias("amount"))
    )
    return (per_event_day.join(_event_owner(t), "event_id")
            .groupBy("organizer_id", "date")
            .agg(F.sum("n").alias("count"), money_sum("amount").alias("revenue")))


@keyed("organizer_id", "organizer_id")
def ticket_type_breakdown(t: Tables) -> DataFrame:
    """Non-cancelled tickets per (organizer, tier name), names merged case-insensitively and
    shown by their smallest spelling. Tickets are counted per tier before any join."""
    per_tier = (t.tickets.filter(F.col("status") != "cancelled")
                .groupBy("ticket_type_id").agg(F.count(F.lit(1)).alias("n")))
    tiers = t.ticket_types.select(F.col("id").alias("ticket_type_id"), "event_id", "name")
    return (
        per_tier.join(tiers, "ticket_type_id").join(_event_owner(t), "event_id")
        .groupBy("organizer_id", F.lower("name").alias("key"))
        .agg(F.min("name").alias("name"), F.sum("n").alias("count"))
        .select("organizer_id", "name", "count")
    )


@keyed("organizer_id", "organizer_id")
def organizer_sales_series(t: Tables, as_of: str | dt.datetime, days: int = 30) -> DataFrame:
    """Chart series of daily revenue per organizer; an organizer with no sales in range gets
    seven zero days ending on as_of's date. Other gaps are not filled."""
    sales = organizer_daily_sales(t, as_of, days).select("organizer_id", "date", "revenue")
    quiet = staff(t).join(sales.select("organizer_id").distinct(), "organizer_id", "left_anti")
    end = to_utc_datetime(as_of).date()
    week = F.sequence(F.lit(end - dt.timedelta(days=6)), F.lit(end))
    zeros = quiet.select("organizer_id", F.explode(week).alias("date"), zero_money().alias("revenue"))
    return sales.join(staff(t), "organizer_id", "left_semi").unionByName(zeros)


PERFORMANCE_FIELDS = ["event_id", "title", "bookings", "revenue", "attended_count",
                      "total_tickets", "avg_rating", "attendance_rate"]


@keyed("organizer_id", "organizer_id")
def organizer_dashboard(t: Tables, as_of: str | dt.datetime, days: int = 30) -> DataFrame:
    """One nested row per organizer or admin: totals, per-event performance sorted by event
    id, daily sales sorted by date and the tier-name breakdown sorted by name."""
    perf = event_performance(t)
    perf_lists = perf.groupBy("organizer_id").agg(
        _sorted_list(F.struct(*PERFORMANCE_FIELDS)).alias("event_performance"))
    daily_lists = organizer_daily_sales(t, as_of, days).groupBy("organizer_id").agg(
        _sorted_list(F.struct("date", "count", "revenue")).alias("daily_sales"))
    breakdown_lists = ticket_type_breakdown(t).groupBy("organizer_id").agg(
        _sorted_list(F.struct("name", "count")).alias("ticket_breakdown"))
    zero = F.lit(0).cast("bigint")
    joined = _with_defaults(
        staff(t), "organizer_id",
        [_event_counts_by_org(t), _sales_by_org(t), _attendees_by_org(t), perf_lists,
         daily_lists, breakdown_lists],
        {"total_events": zero, "total_bookings": zero, "total_revenue": zero_money(),
         "total_attendees": zero, "event_performance": F.lit(None),
         "daily_sales": F.lit(None), "ticket_breakdown": F.lit(None)})
    schema = {f.name: f.dataType for f in perf_lists.schema.fields + daily_lists.schema.fields
              + breakdown_lists.schema.fields}
    return joined.select(
        "organizer_id", "total_events", "total_bookings", "total_revenue", "total_attendees",
        *[F.coalesce(name, _empty_array(schema[name].elementType)).alias(name)
          for name in ("event_performance", "daily_sales", "ticket_breakdown")],
    )


# ---------------------------------------------------------------- attendee view


def _users(t: Tables) -> DataFrame:
    return t.app_users.select(F.col("id").alias("user_id"))


def _attended_by_user(t: Tables) -> DataFrame:
    return (t.tickets.filter(F.col("status") == "used")
            .groupBy("user_id").agg(F.count_distinct("event_id").alias("events_attended")))


def _upcoming_by_user(t: Tables, as_of: str | dt.datetime) -> DataFrame:
    future = t.app_events.filter(F.col("start_datetime") > as_timestamp(as_of)).select(
        F.col("id").alias("event_id"))
    return (t.tickets.filter(F.col("status") == "active").select("user_id", "event_id")
            .join(future, "event_id", "left_semi")
            .groupBy("user_id").agg(F.count_distinct("event_id").alias("upcoming_events")))


def _spent_by_user(t: Tables) -> DataFrame:
    return (t.bookings.filter(counted()).groupBy("user_id")
            .agg(money_sum("total_amount").alias("total_spent")))


def _favorite_by_user(t: Tables) -> DataFrame:
    per_event = t.bookings.filter(counted()).groupBy("user_id", "event_id").agg(
        F.count(F.lit(1)).alias("n"))
    categories = t.app_events.select(F.col("id").alias("event_id"), "category")
    per_cat = (per_event.join(categories, "event_id")
               .groupBy("user_id", "category").agg(F.sum("n").alias("n")))
    best = per_cat.groupBy("user_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("category"))).alias("best"))
    return best.select("user_id", F.col("best.category").alias("favorite_category"))


@keyed("user_id", "user_id")
def events_attended(t: Tables) -> DataFrame:
    """Distinct events each user holds a used ticket for; 0 when none."""
    return _with_defaults(_users(t), "user_id", [_attended_by_user(t)],
                          {"events_attended": F.lit(0).cast("bigint")})


@keyed("user_id", "user_id")
def upcoming_events(t: Tables, as_of: str | dt.datetime) -> DataFrame:
    """Distinct events, any status, starting strictly after as_of for which the user holds an
    active ticket; tickets of missing events do not count."""
    return _with_defaults(_users(t), "user_id", [_upcoming_by_user(t, as_of)],
                          {"upcoming_events": F.lit(0).cast("bigint")})


@keyed("user_id", "user_id")
def total_spent(t: Tables) -> DataFrame:
    """Net amount of each user's counted bookings; 0.00 when none."""
    return _with_defaults(_users(t), "user_id", [_spent_by_user(t)], {"total_spent": zero_money()})


@keyed("user_id", "user_id")
def favorite_category(t: Tables) -> DataFrame:
    """Category of the events with most of the user's counted bookings (ties to the smallest
    category), else 'None yet'. Bookings are counted per (user, event) before the join."""
    return _with_defaults(_users(t), "user_id", [_favorite_by_user(t)],
                          {"favorite_category": F.lit("None yet")})


@keyed("user_id", "user_id")
def attendee_dashboard(t: Tables, as_of: str | dt.datetime) -> DataFrame:
    """One row per account: events attended, upcoming events, total spent and favorite
    category, with their defaults."""
    zero = F.lit(0).cast("bigint")
    return _with_defaults(
        _users(t), "user_id",
        [_attended_by_user(t), _upcoming_by_user(t, as_of), _spent_by_user(t), _favorite_by_user(t)],
        {"events_attended": zero, "upcoming_events": zero, "total_spent": zero_money(),
         "favorite_category": F.lit("None yet")})
