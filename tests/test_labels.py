"""Golden cases for display labels and search semantics on small made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from boxoffice.operators import catalog, views
from boxoffice.sources.tables import Tables

UTC = dt.timezone.utc
CLOCK = dt.datetime(2026, 10, 1, tzinfo=UTC)


def test_age_labels(spark):
    cases = {0: "0 seconds ago", 60: "60 seconds ago", 61: "1 minutes ago", 3600: "60 minutes ago",
             3601: "1 hours ago", 86400: "24 hours ago", 86401: "1 days ago",
             2592001: "1 months ago", 31536001: "1 years ago", 95000000: "3 years ago"}
    df = spark.createDataFrame([(s,) for s in cases], "s long")
    got = {r.s: r.age for r in df.select("s", views.age_label(F.col("s")).alias("age")).collect()}
    assert got == cases


def test_notification_page_and_badges(spark):
    # Made-up inbox: user 1 has 12 unread, one row delivered twice; user 2 has none.
    rows = [(i, 1, f"n{i}", "m", "system", None, None, False, CLOCK - dt.timedelta(hours=i))
            for i in range(1, 13)]
    rows.append(rows[0])
    inbox = spark.createDataFrame(rows, "id long, user_id long, title string, message string, type string, "
                                        "icon string, link string, is_read boolean, created_at timestamp")
    users = spark.createDataFrame([(1,), (2,)], "id long")
    t = Tables.of(spark, {"notifications": inbox, "app_users": users})
    badges = {r.user_id: (r.unread, r.badge) for r in views.unread_counts(t).collect()}
    assert badges == {1: (12, "9+"), 2: (0, None)}
    page = views.notification_feed(t, CLOCK, limit=5, offset=5).collect()
    assert [r.id for r in sorted(page, key=lambda r: r.pos)] == [6, 7, 8, 9, 10]
    assert {r.pos for r in page} == {6, 7, 8, 9, 10}


def _catalog(spark):
    # Made-up events: wildcard characters in the search text, accents, padded city, no tiers.
    events = spark.createDataFrame(
        [(1, "s-1", "Rock 100% Live", "loud", None, "Bay City", None, 9, CLOCK + dt.timedelta(days=1, hours=2, seconds=5)),
         (2, "s-2", "Rock_Night", None, "a,b", None, "12 Bayview Rd", 9, CLOCK - dt.timedelta(days=1)),
         (3, "s-3", "Café Jazz", None, None, "  bay", None, 9, CLOCK + dt.timedelta(hours=1))],
        "id long, slug string, title string, tagline string, tags string, venue_city string, "
        "venue_address string, organizer_id long, start_datetime timestamp")
    users = spark.createDataFrame([(9, "Org")], "id long, full_name string")
    tiers = spark.createDataFrame([(10, 1, Decimal("0.00"), True), (11, 2, Decimal("250.50"), True)],
                                  "id long, event_id long, price decimal(10,2), is_active boolean")
    reviews = spark.createDataFrame([(1, 1, 5, True), (2, 1, 4, True), (3, 1, 4, True)],
                                    "id long, event_id long, rating int, is_approved boolean")
    return Tables.of(spark, {"app_events": events, "app_users": users, "ticket_types": tiers,
                             "reviews": reviews})


def test_search_wildcards_and_city(spark):
    cat = catalog.event_catalog(_catalog(spark))
    ids = lambda df: sorted(r.id for r in df.collect())
    assert ids(catalog.search_events(cat, search="100%")) == [1]
    assert ids(catalog.search_events(cat, search="rock_n")) == [2]
    assert ids(catalog.search_events(cat, search="rock%live")) == [1]
    assert ids(catalog.search_events(cat, search="r\\ock")) == [1, 2]
    assert ids(catalog.search_events(cat, search="cafe")) == []
    assert ids(catalog.search_events(cat, city="BAY")) == [1, 2, 3]
    assert ids(catalog.search_events(cat, search="", city="")) == [1, 2, 3]


def test_card_labels(spark):
    cards = {r.id: r for r in catalog.event_cards(_catalog(spark), CLOCK).collect()}
    assert cards[1].price_label == "from ₹0.00" and cards[3].price_label == "Free"
    assert cards[1].rating_label == "4.3 (3)" and cards[2].rating_label == "New"
    assert cards[1].countdown == "1d 2h 0m 5s" and cards[2].countdown == "Event Started / Complete"
    assert cards[1].venue_label == "Bay City" and cards[2].venue_label == "Online"
    assert cards[3].date_label == "Thu, Oct 1 • 1:00 AM"
