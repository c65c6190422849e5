"""Booking pipeline against a plain sequential model of the same rules."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from boxoffice.operators import booking as bk
from boxoffice.sources.schemas import SCHEMAS
from boxoffice.sources.tables import Tables


def sequential_allocation(valid: pd.DataFrame, tiers: pd.DataFrame) -> dict:
    """First-come, all-or-nothing allocation, one request at a time."""
    stock = {r.id: r.total_quantity - (0 if pd.isna(r.sold_quantity) else r.sold_quantity)
             for r in tiers.itertuples()}
    out = {}
    for r in valid.sort_values("seq").itertuples():
        need = {}
        for item in r.items:
            need[item["ticket_type_id"]] = need.get(item["ticket_type_id"], 0) + item["quantity"]
        if all(q <= stock[tier] for tier, q in need.items()):
            for tier, q in need.items():
                stock[tier] -= q
            out[r.request_id] = "ok"
        else:
            out[r.request_id] = "sold_out"
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_allocation_matches_sequential_model(spark, data_root, sf):
    t = Tables(spark, os.path.join(data_root, sf))
    valid = bk.validated(t, t.booking_requests).filter(F.col("reason").isNull()).drop("reason")
    got = {r.request_id: r.outcome
           for r in bk.allocate_inventory(t, valid).collect()}
    model = sequential_allocation(valid.toPandas(), t.ticket_types.toPandas())
    assert got == model
    assert "sold_out" in model.values() or sf == "odd"


def _tables(spark, stock, requests):
    """A tiny made-up event with one tier and the given requests (seq order = list order)."""
    ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    users = spark.createDataFrame([(1, "A", "a@x.test", "attendee", False)],
                                  "id long, full_name string, email string, role string, is_banned boolean")
    events = spark.createDataFrame([(10, "published", 1)], "id long, status string, organizer_id long")
    tiers = spark.createDataFrame([(100, 10, stock, 0, 10, True)],
                                  "id long, event_id long, total_quantity int, sold_quantity int, "
                                  "max_per_booking int, is_active boolean")
    rows = [(i + 1, i + 1, ts, 1, "c", 10, [(100, q)], [("n", "e")] * q, None, "card")
            for i, q in enumerate(requests)]
    reqs = spark.createDataFrame(rows, SCHEMAS["booking_requests"])
    return Tables.of(spark, {"app_users": users, "app_events": events, "ticket_types": tiers,
                             "booking_requests": reqs})


def test_rejected_request_takes_nothing(spark):
    t = _tables(spark, 5, [3, 4, 2])
    valid = bk.validated(t, t.booking_requests).filter(F.col("reason").isNull()).drop("reason")
    got = {r.request_id: r.outcome for r in bk.allocate_inventory(t, valid).collect()}
    assert got == {1: "ok", 2: "sold_out", 3: "ok"}


def test_validation_order_and_reasons(spark):
    t = _tables(spark, 50, [2, 0, 11])
    got = {r.request_id: r.reason for r in bk.validate_bookings(t, t.booking_requests).collect()}
    assert got == {1: None, 2: "invalid_quantity", 3: "over_limit"}


def test_ticket_codes_are_stable(spark):
    t = _tables(spark, 50, [2])
    first = bk.issue_tickets(bk.accepted_requests(t, t.booking_requests), "s").collect()
    again = bk.issue_tickets(bk.accepted_requests(t, t.booking_requests), "s").collect()
    assert [r.ticket_code for r in first] == [r.ticket_code for r in again]
    assert len(first) == 2 and all(len(r.ticket_code) == 28 for r in first)


def _none(v):
    return v is None or (isinstance(v, float) and v != v) or v is pd.NaT


def sequential_bookings(tables) -> dict:
    """The whole booking run, one request at a time in seq order: screen, validate, allocate,
    price, apply a coupon, number the booking. Returns request_id -> (outcome, booking_id,
    booking_ref, discount, total, n_tickets)."""
    from decimal import ROUND_HALF_UP, Decimal

    users = {r.id: r for r in tables["app_users"].itertuples()}
    events = {r.id: r for r in tables["app_events"].itertuples()}
    tiers = {r.id: r for r in tables["ticket_types"].itertuples()}
    left = {r.id: r.total_quantity - (0 if _none(r.sold_quantity) else r.sold_quantity) for r in tiers.values()}
    coupons = {}
    for r in tables["coupons"].sort_values("id").itertuples():
        coupons.setdefault(r.code.lower(), r)
    uses = {r.id: 0 if _none(r.used_count) else r.used_count for r in coupons.values()}
    next_id = int(tables["bookings"]["id"].max())
    out = {}
    reqs = tables["booking_requests"].drop_duplicates("request_id").sort_values("seq")
    for r in reqs.itertuples():
        items = list(r.items) if r.items is not None else []
        attendees = list(r.attendees) if r.attendees is not None else []
        user, event = users.get(r.actor_id), events.get(r.event_id)
        reason = None
        if user is None:
            reason = "unknown_user"
        elif user.is_banned:
            reason = "banned"
        elif event is None or event.status != "published":
            reason = "event_unavailable"
        elif not _none(event.registration_deadline) and event.registration_deadline < r.requested_at:
            reason = "registration_closed"
        elif not items:
            reason = "empty_cart"
        else:
            per_tier = {}
            for it in items:
                per_tier[it["ticket_type_id"]] = per_tier.get(it["ticket_type_id"], 0) + (it["quantity"] or 0)
            for it in items:
                tier = tiers.get(it["ticket_type_id"])
                if tier is None or tier.is_active is not True or tier.event_id != r.event_id:
                    reason = "invalid_ticket_type"
                elif it["quantity"] is None or it["quantity"] < 1:
                    reason = "invalid_quantity"
                elif not _none(tier.max_per_booking) and per_tier[it["ticket_type_id"]] > tier.max_per_booking:
                    reason = "over_limit"
                if reason:
                    break
            if reason is None:
                if len(attendees) != sum(per_tier.values()):
                    reason = "attendee_mismatch"
                elif any(a is None or a["name"] is None or a["email"] is None for a in attendees):
                    reason = "invalid_attendee"
                elif r.payment_method is not None and r.payment_method not in ("card", "upi", "wallet", "free"):
                    reason = "invalid_payment_method"
        if reason is None and not all(q <= left[t] for t, q in per_tier.items()):
            reason = "sold_out"
        if reason:
            out[r.request_id] = (reason, None, None, None, None, None)
            continue
        for t, q in per_tier.items():
            left[t] -= q
        gross = sum(Decimal(str(tiers[it["ticket_type_id"]].price)) * it["quantity"] for it in items)
        discount, total = Decimal("0.00"), gross
        c = coupons.get(r.coupon_code.lower()) if r.coupon_code is not None else None
        if (c is not None and c.is_active is True and (_none(c.event_id) or c.event_id == r.event_id)
                and gross >= Decimal(str(0 if _none(c.min_booking_amount) else c.min_booking_amount))
                and uses[c.id] + 1 <= c.max_uses):
            uses[c.id] += 1
            value = Decimal(str(c.discount_value))
            raw = gross * value / 100 if c.discount_type == "percent" else value
            cents = Decimal("0.01")
            discount = raw.quantize(cents, ROUND_HALF_UP)
            total = max(gross - raw, Decimal(0)).quantize(cents, ROUND_HALF_UP)
        next_id += 1
        digits, n = "", next_id
        while n:
            n, d = divmod(n, 36)
            digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"[d] + digits
        out[r.request_id] = ("ok", next_id, "EVT-" + digits.rjust(6, "0"), discount, total,
                             sum(per_tier.values()))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_booking_run_matches_sequential_model(spark, data_root, sf):
    from decimal import Decimal

    from boxoffice.plans.bookings import decide_bookings

    t = Tables(spark, os.path.join(data_root, sf))
    names = ["app_users", "app_events", "ticket_types", "coupons", "bookings", "booking_requests"]
    model = sequential_bookings({n: t[n].toPandas() for n in names})
    got = {r.request_id: (r.outcome, r.booking_id, r.booking_ref, r.discount_amount, r.total_amount,
                          r.n_tickets)
           for r in decide_bookings(t, t.booking_requests).collect()}
    assert set(got) == set(model)
    bad = {k: (got[k], model[k]) for k in got
           if tuple(Decimal(str(x)) if isinstance(x, Decimal) else x for x in got[k]) != model[k]}
    assert not bad, list(bad.items())[:5]
    outcomes = {v[0] for v in model.values()}
    assert "ok" in outcomes and "sold_out" in outcomes or sf == "odd"


def test_batch_booking_writes_consistent_tables(spark, data_root, tmp_path):
    from decimal import Decimal

    from boxoffice.operators import integrity
    from boxoffice.plans.bookings import create_bookings

    folder = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "run")
    outcomes = create_bookings(spark, folder, "salt", out)
    ok = outcomes.filter(F.col("outcome") == "ok")
    t = Tables(spark, folder)
    new = {name: spark.read.parquet(os.path.join(out, name))
           for name in ["bookings", "booking_items", "tickets"]}
    after = t.replace(bookings=t.bookings.unionByName(new["bookings"]),
                      booking_items=t.booking_items.unionByName(new["booking_items"]),
                      tickets=t.tickets.unionByName(new["tickets"]),
                      ticket_types=spark.read.parquet(os.path.join(out, "ticket_types")))
    assert new["bookings"].count() == ok.count()
    assert new["tickets"].count() == ok.agg(F.sum("n_tickets")).first()[0]
    # New rows point only at existing parents and keep every key unique.
    new_ids = {name: df.select("id") for name, df in new.items()}
    orphans = integrity.check_foreign_keys(after).filter(
        F.col("table_name").isin("bookings", "booking_items", "tickets"))
    for name, ids in new_ids.items():
        assert orphans.filter(F.col("table_name") == name).join(
            ids.withColumnRenamed("id", "row_id"), "row_id", "left_semi").count() == 0, name
    dup_ids = integrity.check_unique(after).filter(F.col("key_name") == "id")
    assert dup_ids.filter(F.col("table_name").isin("bookings", "booking_items", "tickets")).count() == 0
    # Lines, tickets and amounts of the new bookings agree.
    checks = integrity.booking_consistency(after).join(
        new["bookings"].select(F.col("id").alias("booking_id"), "total_amount"), "booking_id")
    rows = checks.collect()
    assert rows and all(r.line_quantity == r.ticket_count for r in rows)
    assert all(abs(r.expected_total - r.total_amount) <= Decimal("0.01") for r in rows)
    # Stock moved exactly by the units sold.
    sold_before = t.ticket_types.agg(F.sum("sold_quantity")).first()[0]
    sold_after = after.ticket_types.agg(F.sum("sold_quantity")).first()[0]
    assert sold_after - sold_before == new["booking_items"].agg(F.sum("quantity")).first()[0]


def test_coupon_uses_caps_and_floors(spark):
    # Made-up event with one tier priced 300.00 and two coupons: a flat one larger than any
    # cart, allowed two more uses, and a percentage one for another event.
    from decimal import Decimal

    ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    users = spark.createDataFrame([(1, "A", "a@x.test", "attendee", False)],
                                  "id long, full_name string, email string, role string, is_banned boolean")
    events = spark.createDataFrame([(10, "published", 1)], "id long, status string, organizer_id long")
    tiers = spark.createDataFrame([(100, 10, 50, 0, 10, True, Decimal("300.00"))],
                                  "id long, event_id long, total_quantity int, sold_quantity int, "
                                  "max_per_booking int, is_active boolean, price decimal(10,2)")
    coupons = spark.createDataFrame(
        [(7, "BIG500", None, "flat", Decimal("500.00"), 3, 1, Decimal("0.00"), True),
         (8, "THIRD", 99, "percent", Decimal("33.33"), 100, 0, None, True)],
        "id long, code string, event_id long, discount_type string, discount_value decimal(10,2), "
        "max_uses int, used_count int, min_booking_amount decimal(10,2), is_active boolean")
    codes = ["big500", "BIG500", " BIG500", "Big500", "third"]
    rows = [(i + 1, i + 1, ts, 1, "c", 10, [(100, 1)], [("n", "e")], code, "card")
            for i, code in enumerate(codes)]
    reqs = spark.createDataFrame(rows, SCHEMAS["booking_requests"])
    t = Tables.of(spark, {"app_users": users, "app_events": events, "ticket_types": tiers,
                          "coupons": coupons, "booking_requests": reqs})
    accepted = bk.accepted_requests(t, t.booking_requests)
    gross = bk.request_gross(bk.price_booking_items(t, accepted))
    got = {r.request_id: (r.coupon_id, r.discount_amount, r.total_amount)
           for r in bk.apply_coupons(t, accepted, gross).collect()}
    zero, full = Decimal("0.00"), Decimal("300.00")
    assert got == {1: (7, Decimal("500.00"), zero), 2: (7, Decimal("500.00"), zero),
                   3: (None, zero, full), 4: (None, zero, full), 5: (None, zero, full)}
