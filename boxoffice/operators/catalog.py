"""The searchable event catalog: prices, capacity, ratings, facets, search, sorting, paging,
listing cards and the nested detail document.

Child tables (tiers, reviews) are aggregated by event before they meet the events table, so
each join is one row per event; filters are written on catalog columns and Catalyst pushes
them below the joins into the scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice.functions.core import (
    OPEN_STATUSES,
    as_timestamp,
    decimal_mean,
    money_sum,
    nonempty,
    to_utc_datetime,
)
from boxoffice.functions.ranking import global_rank
from boxoffice.functions.keys import keyed
from boxoffice.sources.tables import Tables

CATALOG_COLUMNS = [
    "id", "slug", "title", "category", "format", "status", "start_datetime", "created_at",
    "is_featured", "venue_city", "organizer_id", "organizer_name", "organization_name",
    "organization_logo", "min_price", "total_capacity", "total_sold", "avg_rating",
    "total_reviews",
]

def tier_summary(ticket_types: DataFrame) -> DataFrame:
    """Per event, over its active tiers: least price, capacity and sales (no row when the
    event has no active tier)."""
    return ticket_types.filter(F.col("is_active")).groupBy("event_id").agg(
        F.min("price").alias("min_price"),
        F.sum("total_quantity").cast("bigint").alias("total_capacity"),
        F.sum("sold_quantity").cast("bigint").alias("total_sold"))


def rating_stats(reviews: DataFrame) -> DataFrame:
    """Per event, over approved reviews: exact mean rating to four decimals and count."""
    return reviews.filter(F.col("is_approved")).groupBy("event_id").agg(
        decimal_mean("rating").alias("avg_rating"), F.count(F.lit(1)).alias("total_reviews"))


def organizers(t: Tables) -> DataFrame:
    return t.app_users.select(
        F.col("id").alias("organizer_id"), F.col("full_name").alias("organizer_name"),
        "organization_name", "organization_logo", F.col("bio").alias("organizer_bio"))


def event_catalog(t: Tables) -> DataFrame:
    """Every event whose organizer exists, with all event columns plus organizer fields,
    active-tier price/capacity/sales and approved-review rating."""
    events = t.app_events.join(organizers(t), "organizer_id")
    tiers = tier_summary(t.ticket_types).withColumnRenamed("event_id", "id")
    ratings = rating_stats(t.reviews).withColumnRenamed("event_id", "id")
    return (events.join(tiers, "id", "left").join(ratings, "id", "left")
            .withColumn("total_reviews", F.coalesce("total_reviews", F.lit(0).cast("bigint"))))


def _same_text(col: str, value: str) -> Column:
    return F.lower(F.col(col)) == F.lit(value.lower())


def filter_events(catalog: DataFrame, status: str | None = "published", category: str | None = None,
                  format: str | None = None, featured: bool | None = None) -> DataFrame:
    """AND of facet filters. Status 'all', an empty category or format, and featured False
    or None turn that filter off. Values compare case-insensitively, untrimmed."""
    cond = F.lit(True)
    if status and status.lower() != "all":
        cond = cond & _same_text("status", status)
    if category:
        cond = cond & _same_text("category", category)
    if format:
        cond = cond & _same_text("format", format)
    if featured:
        cond = cond & F.col("is_featured")
    return catalog.filter(cond)


def _like_any(text: str, cols: list[str]) -> Column:
    pattern = "%" + text.replace("\\", "") + "%"
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c).ilike(pattern), F.lit(False))
    return cond


def search_events(catalog: DataFrame, search: str | None = None, city: str | None = None) -> DataFrame:
    """Free text in title, tagline or tags (not description) and a city in venue city or
    address, both case-insensitive substrings where % and _ are wildcards; an empty
    parameter matches everything."""
    cond = F.lit(True)
    if search:
        cond = cond & _like_any(search, ["title", "tagline", "tags"])
    if city:
        cond = cond & _like_any(city, ["venue_city", "venue_address"])
    return catalog.filter(cond)


def sort_order(sort: str) -> list[Column]:
    """The order of a catalog sort, ties broken by id ascending."""
    if sort == "upcoming":
        keys = [F.col("start_datetime").asc()]
    elif sort == "newest":
        keys = [F.col("created_at").desc_nulls_last()]
    elif sort == "popular":
        keys = [F.col("total_sold").desc_nulls_last()]
    elif sort == "rating":
        keys = [F.col("avg_rating").desc_nulls_last()]
    else:
        keys = []
    return keys + [F.col("id").asc()]


def sort_events(catalog: DataFrame, sort: str = "upcoming") -> DataFrame:
    """Catalog rows in the order of ``sort`` with their 1-based ``rank`` (distributed ranking,
    no single-partition window)."""
    return global_rank(catalog, sort_order(sort))


def paginate(df: DataFrame, order: list[Column], page: int = 1, limit: int = 12) -> DataFrame:
    """Rows at positions (page-1)*limit+1 .. page*limit of ``order`` with their position on
    the page, the total before paging and the page count. The page is a distributed top-k
    (each partition keeps at most page*limit rows); the total is a scalar subquery."""
    offset = (page - 1) * limit
    rows = df.orderBy(*order).offset(offset).limit(limit)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    total = df.select(F.count(F.lit(1))).scalar()
    return (rows.withColumn("pos", pos)
            .withColumn("total", total)
            .withColumn("total_pages", F.ceil(F.col("total") / F.lit(limit)).cast("bigint")))


def open_booking_pairs(bookings: DataFrame) -> DataFrame:
    return (bookings.filter(F.col("status").isin(*OPEN_STATUSES))
            .select("user_id", "event_id").distinct())


def viewer_flags(t: Tables, pairs: DataFrame) -> DataFrame:
    """For each (user_id, event_id) pair: whether a bookmark exists and whether a pending or
    confirmed booking exists."""
    saved = t.saved_events.select("user_id", "event_id").distinct().withColumn("is_saved", F.lit(True))
    booked = open_booking_pairs(t.bookings).withColumn("is_booked", F.lit(True))
    return (pairs.join(saved, ["user_id", "event_id"], "left")
            .join(booked, ["user_id", "event_id"], "left")
            .select("user_id", "event_id",
                    F.coalesce("is_saved", F.lit(False)).alias("is_saved"),
                    F.coalesce("is_booked", F.lit(False)).alias("is_booked")))


def active_viewer(t: Tables, viewer_id: int | None) -> DataFrame:
    """The viewer's id if that account exists and is not banned (else no row: anonymous)."""
    if viewer_id is None:
        return t.app_users.filter(F.lit(False)).select(F.col("id").alias("user_id"))
    return (t.app_users.filter((F.col("id") == F.lit(viewer_id)) & ~F.coalesce("is_banned", F.lit(False)))
            .select(F.col("id").alias("user_id")).distinct())


def catalog_page(t: Tables, viewer_id: int | None = None, status: str | None = "published",
                 category: str | None = None, format: str | None = None,
                 featured: bool | None = None, search: str | None = None, city: str | None = None,
                 sort: str = "upcoming", page: int = 1, limit: int = 12) -> DataFrame:
    """One catalog request end to end: build, filter, search, sort, page and mark the
    viewer's saved and booked events (an unknown or banned viewer is anonymous)."""
    matches = search_events(filter_events(event_catalog(t), status, category, format, featured),
                            search, city)
    rows = paginate(matches, sort_order(sort), page, limit)
    if viewer_id is None:
        return rows.withColumn("is_saved", F.lit(False)).withColumn("is_booked", F.lit(False))
    pairs = (rows.select(F.lit(viewer_id).cast("bigint").alias("user_id"),
                         F.col("id").alias("event_id"))
             .join(active_viewer(t, viewer_id), "user_id", "left_semi"))
    flags = viewer_flags(t, pairs).withColumnRenamed("event_id", "id").drop("user_id")
    return (rows.join(flags, "id", "left")
            .withColumn("is_saved", F.coalesce("is_saved", F.lit(False)))
            .withColumn("is_booked", F.coalesce("is_booked", F.lit(False))))


def featured_events(t: Tables, as_of: str | dt.datetime, n: int = 6) -> DataFrame:
    """The next ``n`` featured, published events starting strictly after as_of, with organizer
    name and least active price (a distributed top-n)."""
    cands = (t.app_events
             .filter(F.col("is_featured") & (F.col("status") == "published")
                     & (F.col("start_datetime") > as_timestamp(as_of)))
             .join(organizers(t).select("organizer_id", "organizer_name"), "organizer_id"))
    order = [F.col("start_datetime").asc(), F.col("id").asc()]
    top = cands.orderBy(*order).limit(n)
    tiers = tier_summary(t.ticket_types).select(F.col("event_id").alias("id"), "min_price")
    return (top.join(tiers, "id", "left")
            .select("id", "title", "start_datetime", "organizer_name", "min_price",
                    F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos")))


@keyed("organizer_id", "organizer_id")
def managed_events(t: Tables) -> DataFrame:
    """Every event with its active tier count and revenue of bookings whose status is exactly
    'confirmed' (0.00 when none)."""
    tiers = t.ticket_types.filter(F.col("is_active")).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("ticket_types_count"))
    revenue = t.bookings.filter(F.col("status") == "confirmed").groupBy("event_id").agg(
        money_sum("total_amount").alias("total_revenue"))
    return (t.app_events.select("organizer_id", F.col("id").alias("event_id"), "title", "status",
                                "created_at")
            .join(tiers, "event_id", "left").join(revenue, "event_id", "left")
            .select("organizer_id", "event_id", "title", "status", "created_at",
                    F.coalesce("ticket_types_count", F.lit(0).cast("bigint")).alias("ticket_types_count"),
                    F.coalesce("total_revenue", F.lit(0).cast(T.DecimalType(20, 2))).alias("total_revenue")))


def parse_perks(perks: Column) -> Column:
    """Perks text as an array of strings: a JSON array gives its elements in order; malformed
    text or JSON that is not an array gives an empty array; NULL and '' give NULL."""
    strings = T.ArrayType(T.StringType())
    # Read as the only element of an outer array, so text behind the array makes it malformed.
    outer = F.from_json(F.concat(F.lit("["), perks, F.lit("]")), T.ArrayType(strings),
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    parsed = F.when(F.size(outer) == 1, F.get(outer, 0))
    is_array = perks.rlike(r"^\s*\[")
    empty = F.array().cast(strings)
    return (F.when(perks.isNull() | (perks == ""), F.lit(None).cast(T.ArrayType(T.StringType())))
            .when(is_array & parsed.isNotNull(), parsed)
            .otherwise(empty))


@keyed("event_id", "event_id")
def ticket_availability(t: Tables) -> DataFrame:
    """Active tiers with remaining quantity (not clamped), sold-out flag and parsed perks."""
    avail = (F.col("total_quantity") - F.col("sold_quantity")).cast("int")
    return t.ticket_types.filter(F.col("is_active")).select(
        F.col("id").alias("ticket_type_id"), "event_id", "name", "price",
        avail.alias("available_quantity"), (avail <= 0).alias("is_sold_out"),
        parse_perks(F.col("perks")).alias("perks"))


def event_tags(t: Tables) -> DataFrame:
    """One row per kept tag: split on commas, trim surrounding white space, drop empty
    pieces, keep order, case and repeats."""
    pieces = F.transform(F.split(F.col("tags"), ","),
                         lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    kept = F.filter(pieces, lambda x: x != "")
    return (t.app_events.filter(F.col("tags").isNotNull())
            .select(F.col("id").alias("event_id"), F.posexplode(kept).alias("pos", "tag"))
            .select("event_id", F.col("pos").cast("int").alias("pos"), "tag"))


def event_cards(t: Tables, as_of: str | dt.datetime) -> DataFrame:
    """Listing-card labels for every catalog event: price, venue, date, rating, countdown."""
    cat = event_catalog(t)
    price = F.when(F.col("min_price").isNull(), F.lit("Free")).otherwise(
        F.concat(F.lit("from ₹"), F.col("min_price").cast("string")))
    city = F.when(nonempty("venue_city"), F.col("venue_city")).otherwise(F.lit("Online"))
    venue = F.concat(F.when(nonempty("venue_name"), F.concat(F.col("venue_name"), F.lit(", ")))
                     .otherwise(F.lit("")), city)
    date = F.date_format("start_datetime", "EEE, MMM d • h:mm a")
    rating = F.when(F.col("total_reviews") == 0, F.lit("New")).otherwise(
        F.concat(F.round("avg_rating", 1).cast(T.DecimalType(14, 1)).cast("string"), F.lit(" ("),
                 F.col("total_reviews").cast("string"), F.lit(")")))
    clock = to_utc_datetime(as_of)
    left = F.unix_seconds("start_datetime") - F.lit(int(clock.timestamp()))
    countdown = F.when(left < 0, F.lit("Event Started / Complete")).otherwise(F.format_string(
        "%dd %dh %dm %ds", F.floor(left / 86400), F.floor(left % 86400 / 3600),
        F.floor(left % 3600 / 60), left % 60))
    return cat.select("id", price.alias("price_label"), venue.alias("venue_label"),
                      date.alias("date_label"), rating.alias("rating_label"),
                      countdown.alias("countdown"))


def recent_review_rows(t: Tables, n: int = 5) -> DataFrame:
    """The newest ``n`` approved reviews of each event whose reviewer exists (created_at
    descending, ties by id descending). The rank filter plans as a per-partition group
    limit before the shuffle, so a popular event sends at most ``n`` rows per partition."""
    feed = t.reviews.filter(F.col("is_approved")).join(
        t.app_users.select(F.col("id").alias("user_id"), F.col("full_name").alias("user_name"),
                           "avatar_url"), "user_id")
    w = Window.partitionBy("event_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    return feed.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def event_detail(t: Tables, n_reviews: int = 5, viewer_id: int | None = None,
                 slugs: list[str] | None = None) -> DataFrame:
    """One nested document per event whose organizer exists (or per slug asked for):
    organizer name and bio, rating, active tiers (by id) with availability and perks, the
    newest approved reviews, and whether the viewer (an existing, unbanned account) has saved
    or booked it; with no viewer both flags are false."""
    events = t.app_events.select(F.col("id").alias("event_id"), "slug", "title", "organizer_id") \
        .join(organizers(t).select("organizer_id", "organizer_name", "organizer_bio"), "organizer_id")
    ratings = rating_stats(t.reviews)
    tiers = ticket_availability(t).groupBy("event_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("ticket_type_id").alias("id"), "name", "price", "available_quantity", "perks"
    ))).alias("ticket_types"))
    recent = recent_review_rows(t, n_reviews).groupBy("event_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("rank"), F.col("id"), F.col("rating"), F.col("title"), F.col("user_name"),
        ))).alias("ranked"))
    recent = recent.select("event_id", F.transform("ranked", lambda r: F.struct(
        r["id"].alias("id"), r["rating"].alias("rating"), r["title"].alias("title"),
        r["user_name"].alias("user_name"))).alias("recent_reviews"))
    if slugs:
        events = events.filter(F.lower("slug").isin(*[x.lower() for x in slugs]))
    out = events.join(ratings, "event_id", "left").join(tiers, "event_id", "left") \
        .join(recent, "event_id", "left")
    if viewer_id is not None:
        pairs = (events.select(F.lit(viewer_id).cast("bigint").alias("user_id"), "event_id")
                 .join(active_viewer(t, viewer_id), "user_id", "left_semi"))
        out = out.join(viewer_flags(t, pairs).drop("user_id"), "event_id", "left")
    else:
        out = out.withColumn("is_saved", F.lit(None).cast("boolean")).withColumn(
            "is_booked", F.lit(None).cast("boolean"))
    types = {f.name: f.dataType for f in out.schema.fields}
    return out.select(
        "event_id", "slug", "title", "organizer_name", "organizer_bio", "avg_rating",
        F.coalesce("total_reviews", F.lit(0).cast("bigint")).alias("total_reviews"),
        F.coalesce("ticket_types", F.array().cast(types["ticket_types"])).alias("ticket_types"),
        F.coalesce("recent_reviews", F.array().cast(types["recent_reviews"])).alias("recent_reviews"),
        F.coalesce("is_saved", F.lit(False)).alias("is_saved"),
        F.coalesce("is_booked", F.lit(False)).alias("is_booked"))


@keyed("event_id", "event_id")
def rating_summary(t: Tables) -> DataFrame:
    """Per event: approved-review mean, count and star histogram; mean and stars NULL when
    there is no approved review. Ratings outside 1..5 count in mean and total only."""
    stars = [F.count_if(F.col("rating") == k).alias(f"stars_{k}") for k in range(1, 6)]
    per_event = t.reviews.filter(F.col("is_approved")).groupBy("event_id").agg(
        decimal_mean("rating").alias("avg_rating"), F.count(F.lit(1)).alias("total_reviews"), *stars)
    return (t.app_events.select(F.col("id").alias("event_id")).join(per_event, "event_id", "left")
            .select("event_id", "avg_rating",
                    F.coalesce("total_reviews", F.lit(0).cast("bigint")).alias("total_reviews"),
                    *[f"stars_{k}" for k in range(1, 6)]))
