"""Bulk booking: cart quotes, validation, first-come allocation of tier stock, pricing,
coupons with limited uses, ticket issue, counter updates and the end-to-end batch job.

Requests take effect in ``seq`` (arrival) order. All of it is DataFrame work: joins, grouped
aggregates and skew-safe running totals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice.functions.core import base36
from boxoffice.functions.ordered import running_total
from boxoffice.functions.ranking import global_rank
from boxoffice.plans.runtime import materialize
from boxoffice.sources.tables import Tables

# Payment methods a booking may carry.
PAYMENT_METHODS = ["card", "upi", "wallet", "free"]
MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Repeated deliveries of one request_id are one request."""
    return requests.dropDuplicates(["request_id"])


def _total_quantity(items: Column) -> Column:
    return F.aggregate(items, F.lit(0).cast("bigint"),
                       lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0)).cast("bigint"))


def _with_tier_totals(items: Column) -> Column:
    """Each item with ``tier_qty``: the request's quantities of that tier summed (computed
    inside the row, so no shuffle is needed for it)."""
    return F.transform(items, lambda x: F.struct(
        x["ticket_type_id"].alias("ticket_type_id"), x["quantity"].alias("quantity"),
        F.aggregate(F.filter(items, lambda y: y["ticket_type_id"].eqNullSafe(x["ticket_type_id"])),
                    F.lit(0).cast("bigint"),
                    lambda acc, y: acc + F.coalesce(y["quantity"], F.lit(0)).cast("bigint"))
        .alias("tier_qty")))


def _tiers(t: Tables) -> DataFrame:
    return t.ticket_types.select(
        F.col("id").alias("ticket_type_id"), F.col("event_id").alias("tier_event_id"),
        F.col("is_active").alias("tier_active"), "max_per_booking", "price",
        (F.col("total_quantity") - F.coalesce("sold_quantity", F.lit(0))).alias("stock"))


def quote_carts(t: Tables, carts: DataFrame) -> DataFrame:
    """Price carts before booking, reserving nothing: each line is clamped on its own to
    0 .. min(quantity, max_per_booking, stock); unknown, inactive or sold-out tiers add
    nothing. Returns (cart_id, total_quantity, total_price); empty carts total 0."""
    lines = carts.select(F.col("request_id").alias("cart_id"), F.explode("items").alias("item"))
    lines = lines.join(_tiers(t), F.col("item.ticket_type_id") == F.col("ticket_type_id"))
    sellable = F.coalesce(F.col("tier_active"), F.lit(False)) & (F.col("stock") > 0)
    clamped = F.greatest(F.lit(0), F.least(F.coalesce(F.col("item.quantity"), F.lit(0)),
                                           F.coalesce(F.col("max_per_booking"), F.col("stock")),
                                           F.col("stock")))
    lines = lines.withColumn("n", F.when(sellable, clamped).otherwise(F.lit(0)).cast("bigint"))
    sums = lines.groupBy("cart_id").agg(
        F.sum("n").alias("total_quantity"),
        F.sum(F.col("n") * F.col("price")).cast(MONEY_SUM).alias("total_price"))
    return (carts.select(F.col("request_id").alias("cart_id")).join(sums, "cart_id", "left")
            .select("cart_id", F.coalesce("total_quantity", F.lit(0).cast("bigint")).alias("total_quantity"),
                    F.coalesce("total_price", F.lit(0).cast(MONEY_SUM)).alias("total_price")))


def validated(t: Tables, requests: DataFrame) -> DataFrame:
    """Distinct requests with ``reason``: the first validation failure, or NULL."""
    reqs = distinct_requests(requests)
    lines = reqs.select("request_id", "event_id",
                        F.posexplode(_with_tier_totals(F.col("items"))).alias("pos", "item"))
    lines = lines.join(_tiers(t), F.col("item.ticket_type_id") == F.col("ticket_type_id"), "left")
    bad_tier = (F.col("ticket_type_id").isNull() | ~F.coalesce("tier_active", F.lit(False))
                | ~F.col("tier_event_id").eqNullSafe(F.col("event_id")))
    qty = F.col("item.quantity")
    line_reason = (F.when(bad_tier, F.lit("invalid_ticket_type"))
                   .when(qty.isNull() | (qty < 1), F.lit("invalid_quantity"))
                   .when(F.col("item.tier_qty") > F.col("max_per_booking"), F.lit("over_limit")))
    item_fail = (lines.withColumn("line_reason", line_reason).filter(F.col("line_reason").isNotNull())
                 .groupBy("request_id").agg(F.min_by("line_reason", "pos").alias("item_reason")))
    users = t.app_users.select(F.col("id").alias("actor_id"), F.col("is_banned").alias("_banned"),
                               F.lit(True).alias("_known")).dropDuplicates(["actor_id"])
    events = t.app_events.select(F.col("id").alias("event_id"), F.col("status").alias("_event_status"),
                                 F.col("registration_deadline").alias("_deadline")) \
        .dropDuplicates(["event_id"])
    joined = (reqs.join(users, "actor_id", "left").join(events, "event_id", "left")
              .join(item_fail, "request_id", "left"))
    total_qty = _total_quantity(F.col("items"))
    n_attendees = F.coalesce(F.size("attendees"), F.lit(0))
    bad_attendee = F.coalesce(F.exists("attendees", lambda a: a.isNull() | a["name"].isNull()
                                       | a["email"].isNull()), F.lit(False))
    pm = F.col("payment_method")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_user"))
              .when(F.coalesce("_banned", F.lit(False)), F.lit("banned"))
              .when(~F.coalesce(F.col("_event_status") == "published", F.lit(False)),
                    F.lit("event_unavailable"))
              .when(F.coalesce(F.col("_deadline") < F.col("requested_at"), F.lit(False)),
                    F.lit("registration_closed"))
              .when(F.coalesce(F.size("items"), F.lit(0)) == 0, F.lit("empty_cart"))
              .when(F.col("item_reason").isNotNull(), F.col("item_reason"))
              .when(n_attendees != total_qty, F.lit("attendee_mismatch"))
              .when(bad_attendee, F.lit("invalid_attendee"))
              .when(pm.isNotNull() & ~pm.isin(*PAYMENT_METHODS), F.lit("invalid_payment_method")))
    return joined.select(*reqs.columns, reason.alias("reason"))


def validate_bookings(t: Tables, requests: DataFrame) -> DataFrame:
    """First validation failure of each distinct request (NULL and valid when none)."""
    return validated(t, requests).select("request_id", F.col("reason").isNull().alias("valid"),
                                         "reason")


def allocate_inventory(t: Tables, valid: DataFrame) -> DataFrame:
    """First-come, all-or-nothing allocation of valid requests against tier stock
    (total minus sold). Returns (request_id, outcome 'ok' or 'sold_out').

    Demand per (request, tier) meets tier stock, then each round, for every event at once:

    1. a skew-safe running total per tier in seq order finds the event's first request at
       which some tier runs short (its *break*);
    2. every request before the break is accepted: all of them fit together;
    3. the break request itself cannot fit (that is what makes it the break) and is rejected;
    4. after it, a request asking for more of a tier than is now left can never fit (stock
       only shrinks) and is rejected.

    Rounds run until nothing is undecided. They end: whatever outlives a break asks for less
    of the tier that ran short than the rejected request did, so the largest open demand on
    that tier falls each time, and it is bounded by the limit per booking.
    """
    demand = (valid.select("request_id", "seq", "event_id", F.explode("items").alias("item"))
              .groupBy("request_id", "seq", "event_id", F.col("item.ticket_type_id").alias("ticket_type_id"))
              .agg(F.sum("item.quantity").cast("bigint").alias("qty")))
    columns = ["request_id", "seq", "event_id", "ticket_type_id", "qty", "left"]
    pending = materialize(demand.join(_tiers(t).select("ticket_type_id", F.col("stock").alias("left")),
                                      "ticket_type_id").select(*columns))
    decided = [pending.limit(0).select("request_id", F.lit("ok").alias("outcome"))]
    while not pending.isEmpty():
        run = running_total(pending, ["ticket_type_id"], "seq", F.col("qty"), "cum")
        breaks = (run.filter(F.col("cum") > F.col("left"))
                  .groupBy("event_id").agg(F.min("seq").alias("break_seq")))
        marked = materialize(pending.join(breaks, "event_id", "left"))
        before = F.col("break_seq").isNull() | (F.col("seq") < F.col("break_seq"))
        decided.append(marked.filter(before).select("request_id").distinct()
                       .withColumn("outcome", F.lit("ok")))
        decided.append(marked.filter(F.col("seq") == F.col("break_seq")).select("request_id").distinct()
                       .withColumn("outcome", F.lit("sold_out")))
        used = marked.filter(before).groupBy("ticket_type_id").agg(F.sum("qty").alias("used"))
        tail = (marked.filter(F.col("seq") > F.col("break_seq")).join(used, "ticket_type_id", "left")
                .withColumn("left", F.col("left") - F.coalesce("used", F.lit(0))))
        fits = tail.groupBy("request_id").agg(F.bool_and(F.col("qty") <= F.col("left")).alias("may_fit"))
        decided.append(fits.filter(~F.col("may_fit")).select("request_id", F.lit("sold_out").alias("outcome")))
        pending = materialize(tail.join(fits.filter("may_fit").select("request_id"), "request_id",
                                        "left_semi").select(*columns))
    return reduce(lambda a, b: a.unionByName(b), decided)


def accepted_requests(t: Tables, requests: DataFrame) -> DataFrame:
    """Distinct requests that pass validation and win stock (validation and allocation are
    materialized once, since pricing, coupons and counters all read them)."""
    valid = materialize(validated(t, requests).filter(F.col("reason").isNull()).drop("reason"))
    ok = materialize(allocate_inventory(t, valid)).filter(F.col("outcome") == "ok").select("request_id")
    return valid.join(ok, "request_id", "left_semi")


def price_booking_items(t: Tables, accepted: DataFrame) -> DataFrame:
    """Order lines of accepted requests at the tier's current price, with each request's gross
    total. A repeated tier stays as separate lines."""
    lines = (accepted.select("request_id", F.posexplode("items").alias("pos", "item"))
             .select("request_id", F.col("pos").cast("int").alias("pos"),
                     F.col("item.ticket_type_id").alias("ticket_type_id"),
                     F.col("item.quantity").alias("quantity"))
             .join(_tiers(t).select("ticket_type_id", F.col("price").alias("unit_price")),
                   "ticket_type_id"))
    lines = lines.withColumn("subtotal", (F.col("unit_price") * F.col("quantity")).cast(MONEY_SUM))
    gross = F.sum("subtotal").over(Window.partitionBy("request_id")).cast(MONEY_SUM)
    return lines.select("request_id", "pos", "ticket_type_id", "quantity", "unit_price", "subtotal",
                        gross.alias("gross"))


def request_gross(priced: DataFrame) -> DataFrame:
    return priced.groupBy("request_id").agg(F.first("gross").alias("gross"))


def apply_coupons(t: Tables, accepted: DataFrame, gross: DataFrame) -> DataFrame:
    """Discount and net total per accepted request. A code matches case-insensitively
    (untrimmed); the coupon must be active, global or for the request's event, and the gross
    must reach its minimum. The k-th eligible request of a coupon in seq order applies only
    if used_count + k <= max_uses (ranked with a skew-safe running count per coupon).
    Discount is a percentage or a flat sum, not capped; net is floored at 0."""
    coupons = (t.coupons.groupBy(F.lower("code").alias("_code"))
               .agg(F.min_by(F.struct(F.col("id").alias("coupon_id"), "event_id", "discount_type",
                                      "discount_value", "max_uses", "used_count",
                                      "min_booking_amount", "is_active"), F.col("id")).alias("c")))
    reqs = accepted.select("request_id", "seq", "event_id", "coupon_code").join(gross, "request_id")
    matched = (reqs.filter(F.col("coupon_code").isNotNull())
               .join(coupons, F.lower("coupon_code") == F.col("_code")))
    eligible = matched.filter(
        F.coalesce(F.col("c.is_active"), F.lit(False))
        & (F.col("c.event_id").isNull() | (F.col("c.event_id") == F.col("event_id")))
        & (F.col("gross") >= F.coalesce(F.col("c.min_booking_amount"), F.lit(0))))
    eligible = materialize(eligible.withColumn("coupon_id", F.col("c.coupon_id")))
    ranked = running_total(eligible, ["coupon_id"], "seq", F.lit(1), "k")
    applied = ranked.filter(F.coalesce(F.col("c.used_count"), F.lit(0)) + F.col("k")
                            <= F.col("c.max_uses"))
    raw = F.when(F.col("c.discount_type") == "percent",
                 F.col("gross") * F.col("c.discount_value") / F.lit(100)).otherwise(
        F.col("c.discount_value"))
    discounts = applied.select(
        "request_id", "coupon_id", F.round(raw, 2).cast(MONEY).alias("discount_amount"),
        F.round(F.greatest(F.col("gross") - raw, F.lit(0)), 2).cast(MONEY).alias("total_amount"))
    return (reqs.join(discounts, "request_id", "left")
            .select("request_id", "coupon_id",
                    F.coalesce("discount_amount", F.lit(0).cast(MONEY)).alias("discount_amount"),
                    F.coalesce("total_amount", F.col("gross").cast(MONEY)).alias("total_amount")))


def issue_tickets(accepted: DataFrame, salt: str) -> DataFrame:
    """One active ticket per unit: units are numbered across items in array order and unit
    ``pos`` gets attendee ``pos``. The code is 'TKT-' + the first 24 upper-case hex digits of
    SHA-256 over salt:request_id:pos, so a retried task issues the same codes."""
    units = F.flatten(F.transform("items", lambda x: F.array_repeat(
        x["ticket_type_id"], F.coalesce(x["quantity"], F.lit(0)))))
    exploded = accepted.select("request_id", "event_id", "attendees",
                               F.posexplode(units).alias("pos", "ticket_type_id"))
    code = F.concat(F.lit("TKT-"), F.upper(F.substring(F.sha2(F.concat_ws(
        ":", F.lit(salt), F.col("request_id").cast("string"), F.col("pos").cast("string")), 256), 1, 24)))
    attendee = F.get(F.col("attendees"), F.col("pos"))
    return exploded.select("request_id", F.col("pos").cast("int").alias("pos"), "ticket_type_id",
                           "event_id", attendee["name"].alias("attendee_name"),
                           attendee["email"].alias("attendee_email"),
                           F.lit("active").alias("status"), code.alias("ticket_code"))


def adjust_counters(t: Tables, priced: DataFrame, coupon_results: DataFrame) -> DataFrame:
    """New sold counters of tiers and use counters of coupons: one row per tier or coupon with
    a non-zero delta (old value NULL taken as 0)."""
    tier_delta = priced.groupBy("ticket_type_id").agg(F.sum("quantity").alias("delta"))
    tiers = (t.ticket_types.select(F.col("id").alias("ticket_type_id"),
                                   F.coalesce("sold_quantity", F.lit(0)).alias("old_value"))
             .join(tier_delta, "ticket_type_id")
             .select(F.lit("ticket_type").alias("kind"), F.col("ticket_type_id").alias("id"),
                     "old_value", "delta"))
    coupon_delta = (coupon_results.filter(F.col("coupon_id").isNotNull())
                    .groupBy("coupon_id").agg(F.count(F.lit(1)).alias("delta")))
    coupons = (t.coupons.select(F.col("id").alias("coupon_id"),
                                F.coalesce("used_count", F.lit(0)).alias("old_value"))
               .join(coupon_delta, "coupon_id")
               .select(F.lit("coupon").alias("kind"), F.col("coupon_id").alias("id"), "old_value",
                       "delta"))
    both = tiers.unionByName(coupons).filter(F.col("delta") != 0)
    return both.select("kind", "id", F.col("old_value").cast("int").alias("old_value"),
                       (F.col("old_value") + F.col("delta")).cast("int").alias("new_value"))


def apply_counter_changes(t: Tables, counters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """ticket_types and coupons with the new counter values applied."""
    tier_new = counters.filter(F.col("kind") == "ticket_type").select(
        F.col("id"), F.col("new_value").alias("_new"))
    coupon_new = counters.filter(F.col("kind") == "coupon").select(
        F.col("id"), F.col("new_value").alias("_new"))
    tiers = (t.ticket_types.join(tier_new, "id", "left")
             .withColumn("sold_quantity", F.coalesce("_new", "sold_quantity")).drop("_new")
             .select(*t.ticket_types.columns))
    coupons = (t.coupons.join(coupon_new, "id", "left")
               .withColumn("used_count", F.coalesce("_new", "used_count")).drop("_new")
               .select(*t.coupons.columns))
    return tiers, coupons


def booking_ref(booking_id: Column) -> Column:
    """'EVT-' + upper-case base 36 of the booking id, zero-padded to at least 6 digits."""
    return F.concat(F.lit("EVT-"), base36(booking_id, 6))


def next_ids(df: DataFrame, existing: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Consecutive ids above the largest existing id, in ``order`` (distributed rank; the
    current maximum is a scalar subquery)."""
    top = existing.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    return global_rank(df, order, "_rank").withColumn(name, top + F.col("_rank")).drop("_rank")
