"""Nightly jobs over all changes of a day: each step works on the tables as the step before it
left them. The exports are never overwritten; a rerun replaces what the job wrote."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.operators import accounts, audience, dashboards
from boxoffice.operators import changes as ch
from boxoffice.plans.bookings import decide_bookings, write_bookings
from boxoffice.plans.changes import run_change
from boxoffice.plans.runtime import REPORT_CLOCK, job_dir
from boxoffice.sources.schemas import SCHEMAS
from boxoffice.sources.tables import Tables

# Editable columns of an event that an edit request can supply.
EDITABLE = [f for f in ch.EVENT_PATCH_FIELDS if f in SCHEMAS["event_edits"].names]

# The exported edits were requested up to the end of August 2026 (UTC) and take effect then.
EDITS_APPLIED = "2026-09-01 00:00:00"


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def written_tables(t: Tables, location: str, change: ch.Change) -> Tables:
    """The tables after ``change``, whose results ``run_change`` wrote to ``location``."""
    frames = {name: _read(t.spark, os.path.join(location, "tables", name), name) for name in change.tables}
    for name in change.appended:
        frames[name] = frames.get(name, t[name]).unionByName(_read(t.spark, os.path.join(location, "appended", name), name))
    return t.replace(**frames)


def patch_events(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the requested event edits and return every event that an accepted one names."""
    t = Tables(spark, folder)
    change = ch.patch_events(t, t.event_edits)
    location = job_dir(spark, "patch_events", "latest")
    edited = run_change(spark, "patch_events", change, location).filter("outcome = 'ok'").select(
        F.col("event_id").alias("id")).distinct()
    return written_tables(t, location, change).app_events.join(edited, "id").select(
        F.col("id").alias("event_id"), "slug", *EDITABLE)


def patch_ticket_types(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the requested tier edits and return every request's outcome with the tier's new terms."""
    t = Tables(spark, folder)
    change = ch.patch_ticket_types(t, t.tier_edits)
    location = job_dir(spark, "patch_ticket_types", "latest")
    outcomes = run_change(spark, "patch_ticket_types", change, location)
    tiers = written_tables(t, location, change).ticket_types.select(
        F.col("id").alias("ticket_type_id"), "event_id", "name", "price", "total_quantity", "max_per_booking", "is_active")
    return outcomes.join(tiers, ["ticket_type_id", "event_id"], "left").select(
        "request_id", "ticket_type_id", "event_id", "outcome", *tiers.columns[2:])


def apply_changes(t: Tables, cancellations: DataFrame, salt: str, location: str) -> Tables:
    """Event cancellations, event edits, tier edits, booking requests and door scans, in this order.

    Every step writes its outcomes and each changed table under ``location`` and hands the
    written tables on: a cancelled event takes no new booking, an edited price holds for it.
    """
    spark = t.spark
    for name, step in (("cancel_events", lambda now: ch.cancel_events(now, cancellations)),
                       ("edit_events", lambda now: ch.patch_events(now, now.event_edits)),
                       ("edit_tiers", lambda now: ch.patch_ticket_types(now, now.tier_edits))):
        change = step(t)
        run_change(spark, name, change, os.path.join(location, name))
        t = written_tables(t, os.path.join(location, name), change)

    booked = os.path.join(location, "bookings")
    decide_bookings(t, t.booking_requests).write.mode("overwrite").parquet(os.path.join(booked, "outcomes"))
    write_bookings(t, t.booking_requests, spark.read.parquet(os.path.join(booked, "outcomes")), salt,
                   lambda table: os.path.join(booked, table))
    new = {name: _read(spark, os.path.join(booked, name), name) for name in
           ("bookings", "booking_items", "tickets", "notifications", "ticket_types", "coupons")}
    t = t.replace(ticket_types=new.pop("ticket_types"), coupons=new.pop("coupons"),
                  **{name: t[name].unionByName(rows) for name, rows in new.items()})

    scanned = ch.check_in_tickets(t, t.ticket_scans)
    run_change(spark, "check_in", scanned, os.path.join(location, "check_in"))
    t = written_tables(t, os.path.join(location, "check_in"), scanned)
    final = os.path.join(location, "final")
    for name in ("bookings", "booking_items", "notifications"):
        t[name].write.mode("overwrite").parquet(os.path.join(final, name))
    return t.replace(**{name: _read(spark, os.path.join(final, name), name) for name in (
        "bookings", "booking_items", "notifications")})


def event_standing(t: Tables) -> DataFrame:
    """Status, sales and attendance of every event."""
    status = t.app_events.select(F.col("id").alias("event_id"), "status")
    return dashboards.event_performance(t).join(status, "event_id").select(
        "event_id", "status", "bookings", "revenue", "attended_count", "total_tickets")


def notify_waitlist(spark: SparkSession, folder: str) -> DataFrame:
    return run_change(spark, "notify_waitlist", accounts.notify_waitlist(Tables(spark, folder), REPORT_CLOCK))


def erase_banned_users(spark: SparkSession, folder: str) -> DataFrame:
    """Erase every banned account that nothing holds back."""
    t = Tables(spark, folder)
    banned = t.app_users.filter("is_banned").select(F.col("id").alias("user_id"))
    return run_change(spark, "erase_users", accounts.erase_users(t, banned))


def merge_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return run_change(spark, "merge_accounts", accounts.merge_accounts(Tables(spark, folder)))


def notify_event_changes(spark: SparkSession, folder: str, as_of: str = EDITS_APPLIED) -> DataFrame:
    t = Tables(spark, folder)
    return run_change(spark, "notify_event_changes", ch.notify_event_changes(t, t.event_edits, as_of))


def also_booked(spark: SparkSession, folder: str) -> DataFrame:
    return audience.also_booked(Tables(spark, folder))


def buyer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return audience.buyer_retention(Tables(spark, folder))


def coupon_report(spark: SparkSession, folder: str) -> DataFrame:
    return audience.coupon_report(Tables(spark, folder))
