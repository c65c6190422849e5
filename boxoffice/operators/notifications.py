"""Inbox message templates, rendered for whole tables of changes at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.sources.tables import Tables

# Message templates of the platform's inbox: (type, title, message) per change.
BOOKING_CONFIRMED = ("booking", "Booking Confirmed!", "🎟️ Booking Confirmed! {title} — Ref: {ref}")
BOOKING_CANCELLED = ("refund", "Booking Cancelled", "🔄 Booking Cancelled & Refunded — {ref}")
EVENT_CANCELLED = ("system", "Event Cancelled",
                   "❌ Event Cancelled: {title}. Booking {ref} has been cancelled and refunded.")
WELCOME = ("system", "Welcome to {brand}!", "🎉 Welcome to {brand}! Your account is ready.")

COLUMNS = ["source", "source_id", "user_id", "type", "title", "message", "is_read"]


def _rows(df: DataFrame, source: str, source_id: str, kind: str, title, message,
          at: str | None = None) -> DataFrame:
    return df.select(F.lit(source).alias("source"), F.col(source_id).alias("source_id"),
                     F.col("user_id"), F.lit(kind).alias("type"), title.alias("title"),
                     message.alias("message"), F.lit(False).alias("is_read"),
                     *([F.col(at).alias("created_at")] if at else []))


def booking_confirmed(bookings: DataFrame, events: DataFrame) -> DataFrame:
    """'Booking Confirmed!' for each booking whose event exists, sent when it was booked."""
    joined = bookings.join(events.select(F.col("id").alias("event_id"), F.col("title").alias("_title")),
                           "event_id")
    kind, title, _ = BOOKING_CONFIRMED
    message = F.concat(F.lit("🎟️ Booking Confirmed! "), F.col("_title"), F.lit(" — Ref: "),
                       F.col("booking_ref"))
    return _rows(joined, "booking", "id", kind, F.lit(title), message, "created_at")


def booking_cancelled(bookings: DataFrame, at: str | None = None) -> DataFrame:
    """'Booking Cancelled' refund message for each booking, sent at the time in column ``at``."""
    kind, title, _ = BOOKING_CANCELLED
    message = F.concat(F.lit("🔄 Booking Cancelled & Refunded — "), F.col("booking_ref"))
    return _rows(bookings, "booking", "id", kind, F.lit(title), message, at)


def event_cancelled(bookings_with_title: DataFrame, at: str | None = None) -> DataFrame:
    """'Event Cancelled' system message per cancelled booking (columns id, user_id,
    booking_ref and event title ``title``)."""
    kind, title, _ = EVENT_CANCELLED
    message = F.concat(F.lit("❌ Event Cancelled: "), F.col("title"), F.lit(". Booking "),
                       F.col("booking_ref"), F.lit(" has been cancelled and refunded."))
    return _rows(bookings_with_title, "booking", "id", kind, F.lit(title), message, at)


def welcome(users: DataFrame, brand: str, at: str | None = None) -> DataFrame:
    """Welcome message for each new account (columns id and user_id)."""
    kind = WELCOME[0]
    title = F.lit(f"Welcome to {brand}!")
    message = F.lit(f"🎉 Welcome to {brand}! Your account is ready.")
    return _rows(users, "user", "id", kind, title, message, at)


def build_notifications(t: Tables, brand: str) -> DataFrame:
    """Inbox messages for every confirmed booking of an existing event, every cancelled
    booking, and every account."""
    confirmed = booking_confirmed(t.bookings.filter(F.col("status") == "confirmed"),
                                  t.app_events).select(*COLUMNS)
    cancelled = booking_cancelled(t.bookings.filter(F.col("status") == "cancelled"))
    welcomes = welcome(t.app_users.withColumn("user_id", F.col("id")), brand)
    return reduce(lambda a, b: a.unionByName(b), [confirmed, cancelled, welcomes])
