"""Bulk changes against plain sequential models and small made-up cases."""

import datetime as dt
import os

import pytest

from boxoffice.operators import changes as ch
from boxoffice.sources.tables import Tables


def sequential_check_in(scans, tickets, events, users):
    """Door check-in one scan at a time, in seq order: scan_id -> (ticket_id, outcome)."""
    owner = dict(zip(events["id"], events["organizer_id"]))
    by_code = {}
    for r in tickets.sort_values("id").itertuples():
        if r.event_id in owner:
            by_code.setdefault(r.ticket_code.lower(), r)
    role = dict(zip(users["id"], users["role"]))
    banned = dict(zip(users["id"], users["is_banned"]))
    status = {r.id: r.status for r in tickets.itertuples()}
    out = {}
    for s in scans.drop_duplicates("scan_id").sort_values("seq").itertuples():
        ticket = by_code.get(s.ticket_code.strip().lower())
        if ticket is None:
            out[s.scan_id] = (None, "not_found")
            continue
        r = role.get(s.actor_id)
        allowed = (s.actor_id in role and not banned.get(s.actor_id)
                   and (r == "admin" or (r == "organizer" and owner[ticket.event_id] == s.actor_id)))
        if not allowed:
            out[s.scan_id] = (ticket.id, "forbidden")
        elif status[ticket.id] == "active":
            status[ticket.id] = "used"
            out[s.scan_id] = (ticket.id, "ok")
        else:
            out[s.scan_id] = (ticket.id, f"ticket_{status[ticket.id] or 'unknown'}")
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_check_in_matches_sequential_model(spark, data_root, sf):
    t = Tables(spark, os.path.join(data_root, sf))
    got = {r.scan_id: (r.ticket_id, r.outcome) for r in ch.check_in_tickets(t, t.ticket_scans).outcomes.collect()}
    want = sequential_check_in(t.ticket_scans.toPandas(), t.tickets.toPandas(),
                               t.app_events.toPandas(), t.app_users.toPandas())
    assert got == want
    assert "ok" in {outcome for _, outcome in want.values()}


def test_publish_parity(spark):
    # Made-up events and an organizer who owns both.
    users = spark.createDataFrame([(1, "organizer", False)], "id long, role string, is_banned boolean")
    events = spark.createDataFrame([(10, "published", 1), (11, "cancelled", 1)],
                                   "id long, status string, organizer_id long")
    t = Tables.of(spark, {"app_users": users, "app_events": events})
    req = spark.createDataFrame([(1, 1, 10, 1), (2, 2, 10, 1), (3, 3, 11, 1), (4, 4, 11, 99)],
                                "request_id long, seq long, event_id long, actor_id long")
    got = {r.event_id: (r.toggles, r.status) for r in ch.toggle_published(t, req).outcomes.collect()}
    assert got == {10: (2, "published"), 11: (1, "published")}


def test_register_first_claim_wins(spark):
    # Made-up sign-ups: two claims to one address in different case, one bad role.
    ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    req = spark.createDataFrame(
        [(1, 1, "Ann", "a@x.test", None, None, None, ts), (2, 2, "Bob", "A@X.test", "", None, None, ts),
         (3, 3, "Cy", "c@x.test", "admin", None, None, ts), (4, 4, "", "d@x.test", None, None, None, ts)],
        "request_id long, seq long, full_name string, email string, role string, phone string, "
        "organization_name string, requested_at timestamp")
    t = Tables.of(spark, {"app_users": spark.createDataFrame([], "id long, email string")})
    change = ch.register_users(t, req, "BRAND")
    got = {r.request_id: (r.outcome, r.role) for r in change.outcomes.collect()}
    assert got == {1: ("ok", "attendee"), 2: ("email_taken", None), 3: ("invalid_role", None),
                   4: ("missing_fields", None)}
    assert change.appended["notifications"].count() == 1


def test_slugs_fold_accents_and_suffix_repeats(spark):
    rows = spark.createDataFrame([(1, "Café  Ünïcode -- Night!"), (2, "cafe unicode night"), (3, "  ")],
                                 "id long, title string")
    got = {r.id: r.slug for r in ch.assign_slugs(rows).collect()}
    assert got == {1: "cafe-unicode-night", 2: "cafe-unicode-night-2", 3: ""}


def test_cancel_booking_restores_stock_once(spark):
    # Made-up booking with two lines and one used ticket; the owner cancels twice.
    users = spark.createDataFrame([(1, "attendee", False)], "id long, role string, is_banned boolean")
    bookings = spark.createDataFrame([(100, 1, "confirmed", "EVT-000001")],
                                     "id long, user_id long, status string, booking_ref string")
    items = spark.createDataFrame([(1, 100, 7, 2), (2, 100, 8, 1)],
                                  "id long, booking_id long, ticket_type_id long, quantity int")
    tickets = spark.createDataFrame([(1, 100, "active"), (2, 100, "used"), (3, 100, "active")],
                                    "id long, booking_id long, status string")
    tiers = spark.createDataFrame([(7, 5), (8, 1)], "id long, sold_quantity int")
    t = Tables.of(spark, {"app_users": users, "bookings": bookings, "booking_items": items,
                          "tickets": tickets, "ticket_types": tiers})
    req = spark.createDataFrame([(1, 1, 100, 1), (2, 2, 100, 1)],
                                "request_id long, seq long, booking_id long, actor_id long")
    change = ch.cancel_bookings(t, req)
    got = sorted((r.outcome, r.tickets_cancelled, r.units_restored) for r in change.outcomes.collect())
    assert got == [("not_cancellable", 0, 0), ("ok", 3, 3)]
    sold = {r.id: r.sold_quantity for r in change.tables["ticket_types"].collect()}
    assert sold == {7: 3, 8: 0}
    assert {r.status for r in change.tables["tickets"].collect()} == {"cancelled"}


def test_access_rules(spark):
    # Made-up accounts and resources: 1 attendee (buyer), 2 organizer (owner), 3 other
    # organizer, 4 admin, 5 banned admin.
    users = spark.createDataFrame(
        [(1, "attendee", False), (2, "organizer", False), (3, "organizer", False), (4, "admin", False),
         (5, "admin", True)], "id long, role string, is_banned boolean")
    events = spark.createDataFrame([(10, 2)], "id long, organizer_id long")
    bookings = spark.createDataFrame([(100, 1, 10)], "id long, user_id long, event_id long")
    tickets = spark.createDataFrame([(1000, 1, 10)], "id long, user_id long, event_id long")
    reviews = spark.createDataFrame([(7, 1, 10)], "id long, user_id long, event_id long")
    t = Tables.of(spark, {"app_users": users, "app_events": events, "bookings": bookings,
                          "tickets": tickets, "reviews": reviews})
    cases = [
        (1, 1, "read_booking", 100, "ok"), (2, 3, "read_booking", 100, "ok"),
        (3, 4, "cancel_booking", 100, "forbidden"), (4, 1, "cancel_booking", 100, "ok"),
        (5, 3, "check_in", 1000, "forbidden"), (6, 2, "check_in", 1000, "ok"),
        (7, 4, "check_in", 1000, "ok"), (8, 2, "delete_event", 10, "forbidden"),
        (9, 4, "feature_event", 10, "ok"), (10, 5, "feature_event", 10, "forbidden"),
        (11, 1, "delete_review", 7, "ok"), (12, 3, "delete_review", 7, "forbidden"),
        (13, 2, "edit_event", 99, "not_found"), (14, 1, "create_event", None, "forbidden"),
        (15, 3, "create_event", None, "ok"), (16, 42, "read_ticket", 1000, "forbidden"),
    ]
    from boxoffice.operators.views import check_access
    acc = spark.createDataFrame([c[:4] for c in cases],
                                "access_id long, actor_id long, action string, resource_id long")
    got = {r.access_id: r.label for r in check_access(t, acc).collect()}
    assert got == {c[0]: c[4] for c in cases}


def _people(spark):
    # Made-up accounts: an organizer, an admin and a banned admin.
    return spark.createDataFrame([(1, "organizer", False), (2, "admin", False), (3, "admin", True)],
                                 "id long, role string, is_banned boolean")


def test_created_event_gets_free_slug(spark):
    ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    held = spark.createDataFrame([(10, "jazz"), (11, "jazz-12"), (5, "open-day")], "id long, slug string")
    t = Tables.of(spark, {"app_users": _people(spark), "app_events": held})
    req = spark.createDataFrame(
        [(i, i, 1, title, "d", "concert", ts, ts, None, None, None, None, ts)
         for i, title in enumerate(["Jazz", "Jazz", "Open day", "New"], 1)],
        "request_id long, seq long, actor_id long, title string, description string, category string, "
        "start_datetime timestamp, end_datetime timestamp, format string, min_age int, "
        "registration_deadline timestamp, tagline string, requested_at timestamp")
    change = ch.create_events(t, req)
    assert {r.outcome for r in change.outcomes.collect()} == {"ok"}
    slugs = {r.id: r.slug for r in change.tables["app_events"].collect()}
    assert len(slugs) == 7 and len(set(slugs.values())) == 7 and None not in slugs.values()
    assert slugs[15] == "new"


def test_cancelled_event_is_off_sale(spark):
    ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame([(10, "published", 1, "A"), (11, "published", 1, "B")],
                                   "id long, status string, organizer_id long, title string")
    bookings = spark.createDataFrame([(100, 10, 7, "confirmed", "EVT-1"), (101, 11, 7, "confirmed", "EVT-2")],
                                     "id long, event_id long, user_id long, status string, booking_ref string")
    t = Tables.of(spark, {"app_users": _people(spark), "app_events": events, "bookings": bookings})
    req = spark.createDataFrame([(1, 1, 10, 1, ts)],
                                "request_id long, seq long, event_id long, actor_id long, requested_at timestamp")
    change = ch.cancel_events(t, req)
    assert {r.id: r.status for r in change.tables["app_events"].collect()} == {10: "cancelled", 11: "published"}
    assert {r.id: r.status for r in change.tables["bookings"].collect()} == {100: "cancelled", 101: "confirmed"}
    notices = t.notifications.unionByName(change.appended["notifications"]).collect()
    assert [(n.id, n.user_id, n.icon, n.created_at is not None) for n in notices] == [(1, 7, "🔔", True)]


def test_repeated_and_banned_deletions(spark):
    events = spark.createDataFrame([(10, 1), (11, 1)], "id long, organizer_id long")
    tiers = spark.createDataFrame([(5, 11, 0), (6, 10, 0)], "id long, event_id long, sold_quantity int")
    reviews = spark.createDataFrame([(7, 1, 10)], "id long, user_id long, event_id long")
    t = Tables.of(spark, {"app_users": _people(spark), "app_events": events, "ticket_types": tiers, "reviews": reviews})

    def outcomes(job, key, rows):
        req = spark.createDataFrame(rows, f"request_id long, seq long, {key}, actor_id long")
        return sorted(tuple(r) for r in job(t, req).outcomes.collect())

    assert outcomes(ch.delete_events, "event_id long", [(1, 1, 10, 3), (2, 2, 10, 2), (3, 3, 10, 2)]) == [
        (10, "forbidden", 0, 0, 0, 0), (10, "ok", 0, 0, 0, 0), (10, "ok", 1, 0, 1, 0)]
    assert outcomes(ch.delete_reviews, "review_id long", [(1, 1, 7, 1), (2, 2, 7, 1)]) == [(7, "not_found"), (7, "ok")]
    assert outcomes(ch.delete_ticket_types, "event_id long, ticket_type_id long",
                    [(1, 1, 11, 5, 1), (2, 2, 11, 5, 1)]) == [(5, "not_found"), (5, "ok")]


def test_sparse_edits_take_the_last_value_per_field(spark):
    # Made-up edits: the third clears a required field and is refused whole, the fourth clears an optional one.
    events = spark.createDataFrame([(10, 1, "Old", "old", "t", "d", "x"), (11, 1, "Jazz", "Jazz", "t", "d", "x")],
                                   "id long, organizer_id long, title string, slug string, tagline string, description string, tags string")
    t = Tables.of(spark, {"app_users": _people(spark), "app_events": events})
    req = spark.createDataFrame(
        [(1, 1, 10, 1, ["title", "tagline"], "First", "x", None, None), (2, 2, 10, 1, ["title"], "Jazz", "stray", None, None),
         (3, 3, 10, 1, ["description", "tagline"], None, "refused", None, None), (4, 4, 10, 2, ["tags"], None, None, None, None)],
        "request_id long, seq long, event_id long, actor_id long, set_fields array<string>, title string, "
        "tagline string, description string, tags string")
    change = ch.patch_events(t, req)
    row = change.tables["app_events"].filter("id = 10").first()
    assert (row.title, row.tagline, row.description, row.tags, row.slug) == ("Jazz", "x", "d", None, "jazz-10")
    assert {r.request_id: r.outcome for r in change.outcomes.collect()} == {1: "ok", 2: "ok", 3: "missing_fields", 4: "ok"}


def test_no_slug_is_held_twice(spark):
    # Made-up events: the title's slug and the one with the id are both held by others.
    events = spark.createDataFrame([(10, 1, "Old", "old"), (11, 1, "A", "jazz"), (12, 1, "B", "JAZZ-10")],
                                   "id long, organizer_id long, title string, slug string")
    t = Tables.of(spark, {"app_users": _people(spark), "app_events": events})
    req = spark.createDataFrame([(1, 1, 10, 1, ["title"], "Jazz")],
                                "request_id long, seq long, event_id long, actor_id long, set_fields array<string>, title string")
    slugs = [r.slug.lower() for r in ch.patch_events(t, req).tables["app_events"].collect()]
    assert len(set(slugs)) == 3 and "jazz-10-10" in slugs


def test_tier_edits_take_lists_of_perks(spark):
    tiers = spark.createDataFrame([(5, 10, "VIP", '["Old"]', 3), (6, 10, "Hall", '["Old"]', 3)],
                                  "id long, event_id long, name string, perks string, total_quantity int")
    events = spark.createDataFrame([(10, 1)], "id long, organizer_id long")
    t = Tables.of(spark, {"app_users": _people(spark), "app_events": events, "ticket_types": tiers})
    req = spark.createDataFrame(
        [(1, 1, 10, 5, 1, ["perks"], ["Drink", "Seat"], None), (2, 2, 10, 6, 1, ["perks"], None, None),
         (3, 3, 10, 6, 1, ["total_quantity"], None, None), (4, 4, 99, 6, 1, ["total_quantity"], None, 9)],
        "request_id long, seq long, event_id long, ticket_type_id long, actor_id long, set_fields array<string>, "
        "perks array<string>, total_quantity int")
    change = ch.patch_ticket_types(t, req)
    assert {r.id: (r.perks, r.total_quantity) for r in change.tables["ticket_types"].collect()} == {
        5: ('["Drink","Seat"]', 3), 6: ('["Old"]', 3)}
    assert sorted(r.outcome for r in change.outcomes.collect()) == ["missing_fields", "not_found", "ok", "ok"]


def test_a_ticket_without_event_hides_no_other(spark):
    # Made-up tickets whose codes differ in case only; the first one's event is unknown.
    events = spark.createDataFrame([(10, 1)], "id long, organizer_id long")
    tickets = spark.createDataFrame([(1, "TKT-A", 99, "active"), (2, "tkt-a", 10, "active"), (3, "TKT-B", 99, "active")],
                                    "id long, ticket_code string, event_id long, status string")
    t = Tables.of(spark, {"app_users": _people(spark), "app_events": events, "tickets": tickets})
    scans = spark.createDataFrame([(1, 1, 1, " TKT-A "), (2, 2, 1, "TKT-B")], "scan_id long, seq long, actor_id long, ticket_code string")
    scans = scans.selectExpr("*", "CAST(NULL AS TIMESTAMP) AS scanned_at")
    got = {r.scan_id: (r.ticket_id, r.outcome) for r in ch.check_in_tickets(t, scans).outcomes.collect()}
    assert got == {1: (2, "ok"), 2: (None, "not_found")}
