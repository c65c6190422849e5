"""Booking jobs over the booking request feed: each stage on its own, and the end-to-end
batch that writes every changed table.

The end-to-end job decides once and reuses the decision: outcomes (validation, allocation,
coupons, new ids) are written first and read back, and every table write derives from that
written table, so six writes never re-run the allocation.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.operators import booking as bk
from boxoffice.operators.notifications import booking_confirmed
from boxoffice.plans.runtime import job_dir, materialize
from boxoffice.sources.schemas import DEFAULTS
from boxoffice.sources.tables import Tables, conform

OUTCOME_COLUMNS = ["request_id", "outcome", "booking_id", "booking_ref", "status", "payment_status",
                   "payment_method", "discount_amount", "total_amount", "n_tickets"]


def validate_bookings(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return bk.validate_bookings(t, t.booking_requests)


def allocate_inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    valid = bk.validated(t, t.booking_requests).filter(F.col("reason").isNull())
    return bk.allocate_inventory(t, valid)


def price_booking_items(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return bk.price_booking_items(t, bk.accepted_requests(t, t.booking_requests))


def apply_coupons(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    accepted = bk.accepted_requests(t, t.booking_requests)
    gross = bk.request_gross(bk.price_booking_items(t, accepted))
    return bk.apply_coupons(t, accepted, gross)


def adjust_counters(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    accepted = bk.accepted_requests(t, t.booking_requests)
    priced = bk.price_booking_items(t, accepted)
    coupons = bk.apply_coupons(t, accepted, bk.request_gross(priced))
    return bk.adjust_counters(t, priced, coupons)


def decide_bookings(t: Tables, requests: DataFrame) -> DataFrame:
    """One row per distinct request: outcome and, for accepted ones, the new booking's id,
    reference, payment fields, discount, net total and ticket count."""
    checked = materialize(bk.validated(t, requests))
    valid = checked.filter(F.col("reason").isNull()).drop("reason")
    alloc = materialize(bk.allocate_inventory(t, valid))
    accepted = valid.join(alloc.filter(F.col("outcome") == "ok").select("request_id"),
                          "request_id", "left_semi")
    priced = bk.price_booking_items(t, accepted)
    coupons = bk.apply_coupons(t, accepted, bk.request_gross(priced))
    ids = bk.next_ids(accepted.select("request_id", "seq"), t.bookings,
                      [F.col("seq").asc(), F.col("request_id").asc()], "booking_id")
    units = accepted.select("request_id", F.aggregate(
        "items", F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0)).cast("bigint")).alias("n_tickets"))
    ok = (ids.join(coupons, "request_id").join(units, "request_id")
          .join(accepted.select("request_id", "payment_method"), "request_id"))
    ok = ok.select("request_id", "booking_id", bk.booking_ref(F.col("booking_id")).alias("booking_ref"),
                   F.lit("confirmed").alias("status"), F.lit("paid").alias("payment_status"),
                   F.coalesce("payment_method", F.lit("free")).alias("payment_method"),
                   "coupon_id", "discount_amount", "total_amount", "n_tickets")
    outcome = F.coalesce(F.col("reason"), F.col("alloc_outcome"), F.lit("ok"))
    return (checked.select("request_id", "reason")
            .join(alloc.withColumnRenamed("outcome", "alloc_outcome"), "request_id", "left")
            .join(ok, "request_id", "left")
            .select("request_id", outcome.alias("outcome"), *OUTCOME_COLUMNS[2:], "coupon_id"))


def create_bookings(spark: SparkSession, folder: str, salt: str,
                    location: str | None = None) -> DataFrame:
    """End-to-end batch booking over the request feed. Writes under ``location`` (default: the
    job's folder in the shared work area): ``outcomes``; new rows of ``bookings``,
    ``booking_items``, ``tickets`` and ``notifications``; and ``ticket_types`` and ``coupons``
    with updated counters. Inputs are never overwritten; a rerun replaces the outputs."""
    t = Tables(spark, folder)
    out = location or job_dir(spark, "create_bookings", "latest")
    requests = t.booking_requests
    decided = decide_bookings(t, requests)
    decided.write.mode("overwrite").parquet(os.path.join(out, "outcomes"))
    outcomes = spark.read.parquet(os.path.join(out, "outcomes"))

    write_bookings(t, requests, outcomes, salt, lambda table: os.path.join(out, table))
    return outcomes.select(*OUTCOME_COLUMNS)


def write_bookings(t: Tables, requests: DataFrame, outcomes: DataFrame, salt: str,
                   target: Callable[[str], str]) -> None:
    """Write what the accepted requests in ``outcomes`` change, each table to the folder that
    ``target`` names for it: new rows of ``bookings``, ``booking_items``, ``tickets`` and
    ``notifications`` with ids above those in ``t``, and ``ticket_types`` and ``coupons`` with
    updated counters."""
    ok = outcomes.filter(F.col("outcome") == "ok")
    # The accepted requests and their priced lines feed four writes each: compute them once.
    reqs = materialize(bk.distinct_requests(requests).drop("payment_method")
                       .join(ok.select("request_id", "booking_id"), "request_id"))
    priced = materialize(bk.price_booking_items(t, reqs))
    when = F.col("requested_at")
    new_bookings = reqs.drop("booking_id").join(ok, "request_id").select(
        F.col("booking_id").alias("id"), "booking_ref", F.col("actor_id").alias("user_id"), "event_id",
        "status", "total_amount", "payment_method", "payment_status", "coupon_code",
        "discount_amount", F.lit(None).cast("string").alias("notes"),
        when.alias("created_at"), when.alias("updated_at"))
    conform(new_bookings, "bookings").write.mode("overwrite").parquet(target("bookings"))

    items = bk.next_ids(priced.join(reqs.select("request_id", "booking_id", "seq"), "request_id"),
                        t.booking_items, [F.col("seq").asc(), F.col("request_id").asc(), F.col("pos").asc()],
                        "id")
    conform(items.select("id", "booking_id", "ticket_type_id", "quantity", "unit_price", "subtotal"),
            "booking_items").write.mode("overwrite").parquet(target("booking_items"))

    issued = bk.issue_tickets(reqs, salt).join(
        reqs.select("request_id", "booking_id", "seq", F.col("actor_id").alias("user_id"),
                    F.col("requested_at").alias("created_at")), "request_id")
    tickets = bk.next_ids(issued, t.tickets, [F.col("seq").asc(), F.col("request_id").asc(),
                                              F.col("pos").asc()], "id")
    conform(tickets, "tickets").write.mode("overwrite").parquet(target("tickets"))

    counters = bk.adjust_counters(t, priced, ok.select("request_id", "coupon_id"))
    tiers, coupons = bk.apply_counter_changes(t, counters)
    tiers.write.mode("overwrite").parquet(target("ticket_types"))
    coupons.write.mode("overwrite").parquet(target("coupons"))

    confirmations = booking_confirmed(
        t.spark.read.parquet(target("bookings")), t.app_events)
    notes = bk.next_ids(confirmations, t.notifications, [F.col("source_id").asc()], "id")
    conform(notes.withColumn("icon", F.lit(DEFAULTS["notifications"]["icon"])), "notifications") \
        .write.mode("overwrite").parquet(target("notifications"))
