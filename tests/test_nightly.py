"""The nightly run against a plain model that handles one request at a time."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from boxoffice.operators import accounts, audience
from boxoffice.operators import changes as ch
from boxoffice.plans import nightly
from boxoffice.sources.schemas import NOT_NULL
from boxoffice.sources.tables import Tables
from test_booking import sequential_bookings
from test_changes import sequential_check_in

CLOCK = "2026-10-01 00:00:00"


def sequential_edits(requests, rows, table, key, owner, users, fields):
    """Apply edits in order to ``rows``, a dict of dicts by id, and return the ids that a counted one names."""
    counted = set()
    for r in requests.drop_duplicates("request_id").sort_values("seq").to_dict("records"):
        user, named = users.get(r["actor_id"]), set(r["set_fields"]) & set(fields)
        if r["event_id"] not in owner or user is None or user["is_banned"] is True:
            continue
        if user["role"] != "admin" and not (user["role"] == "organizer" and owner[r["event_id"]] == r["actor_id"]):
            continue
        if any(c in named and pd.isna(r[c]) for c in NOT_NULL[table]):
            continue
        counted.add(r[key])
        row = rows.get(r[key])
        if row is not None and (key == "event_id" or row["event_id"] == r["event_id"]):
            row.update({c: r[c] for c in named if c != "perks"})
    return counted


def sequential_night(tables):
    """Event id -> (status, bookings, revenue, attended, tickets) after a whole night."""
    users = {r["id"]: r for r in tables["app_users"].to_dict("records")}
    events = {r["id"]: r for r in tables["app_events"].to_dict("records")}
    tiers = {r["id"]: r for r in tables["ticket_types"].to_dict("records")}
    owner = {i: e["organizer_id"] for i, e in events.items()}
    bookings, tickets = tables["bookings"].copy(), tables["tickets"].copy()
    gone = {i for i, e in events.items() if e["status"] == "published" and e["format"] == "hybrid"
            and owner[i] in users and users[owner[i]]["is_banned"] is not True}
    still_open = bookings.event_id.isin(gone) & bookings.status.isin(["pending", "confirmed"])
    emptied = set(bookings.event_id[still_open])
    bookings.loc[still_open, "status"] = "cancelled"
    tickets.loc[tickets.event_id.isin(emptied) & (tickets.status == "active"), "status"] = "cancelled"
    for i in gone:
        events[i]["status"] = "cancelled"
    sequential_edits(tables["event_edits"], events, "app_events", "event_id", owner, users, nightly.EDITABLE)
    sequential_edits(tables["tier_edits"], tiers, "ticket_types", "ticket_type_id", owner, users, ch.TIER_PATCH_FIELDS)
    frame = lambda rows, like: pd.DataFrame({c: pd.Series([r[c] for r in rows.values()], dtype=object) for c in like.columns})
    now = tables | {"app_events": frame(events, tables["app_events"]), "ticket_types": frame(tiers, tables["ticket_types"])}
    made = {k: v for k, v in sequential_bookings(now).items() if v[0] == "ok"}
    event_of = dict(zip(tables["booking_requests"].request_id, tables["booking_requests"].event_id, strict=True))
    admitted = sequential_check_in(tables["ticket_scans"], tickets, now["app_events"], tables["app_users"])
    out = {i: [e["status"], 0, None, 0, 0] for i, e in events.items()}
    counted = bookings[bookings.status.isin(["confirmed", "completed"])]
    for i, total, n in [*((e, a, 0) for e, a in zip(counted.event_id, counted.total_amount, strict=True)),
                        *((event_of[k], v[4], v[5]) for k, v in made.items())]:
        if i in out:
            out[i][1] += 1
            out[i][2] = (out[i][2] or 0) + total
            out[i][4] += n
    for i, status in zip(tickets.event_id, tickets.status, strict=True):
        if i in out and status is not None:
            out[i][3] += status == "used"
            out[i][4] += status != "cancelled"
    event_of_ticket = dict(zip(tickets.id, tickets.event_id, strict=True))
    for ticket, outcome in admitted.values():
        if outcome == "ok":
            out[event_of_ticket[ticket]][3] += 1
    return {i: tuple(v) for i, v in out.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_a_whole_night(spark, data_root, tmp_path, sf):
    t = Tables(spark, os.path.join(data_root, sf))
    names = ["app_users", "app_events", "ticket_types", "bookings", "tickets", "coupons", "event_edits", "tier_edits",
             "booking_requests", "ticket_scans"]
    want = sequential_night({name: t[name].toPandas() for name in names})
    cancelled = ch.requests_at(t.app_events.filter("status = 'published' AND format = 'hybrid'").select(
        F.col("id").alias("request_id"), F.col("id").alias("seq"), F.col("id").alias("event_id"),
        F.col("organizer_id").alias("actor_id")), CLOCK)
    for _ in range(2):  # a second run on the same exports gives the same rows
        after = nightly.apply_changes(t, cancelled, "salt", str(tmp_path))
        got = {r.event_id: tuple(r)[1:] for r in nightly.event_standing(after).collect()}
        assert got == want
    for name in ("bookings", "booking_items", "tickets"):
        assert after[name].count() == after[name].select("id").distinct().count() > t[name].count()
    fresh = after.notifications.join(t.notifications.select("id"), "id", "left_anti")
    assert fresh.count() > 0 and fresh.filter("title IS NULL OR icon IS NULL OR created_at IS NULL").count() == 0
    assert after.app_events.groupBy(F.lower("slug")).count().filter("count > 1").count() <= t.app_events.groupBy(
        F.lower("slug")).count().filter("count > 1").count()


def test_busy_users_are_split(spark, monkeypatch):
    """However a user's events are dealt out, each pair counts once."""
    rows = [(i, u, e) for i, (u, e) in enumerate((u, e) for u in range(4) for e in range(3 * u))]
    bookings = spark.createDataFrame(rows, "id long, user_id long, event_id long").withColumn("status", F.lit("confirmed"))
    events = spark.range(20).withColumn("status", F.lit("published"))
    t = Tables.of(spark, {"bookings": bookings.union(bookings), "app_events": events})
    whole = sorted(map(tuple, audience.also_booked(t, 50).collect()))
    monkeypatch.setattr(audience, "EVENTS_TOGETHER", 2)
    assert sorted(map(tuple, audience.also_booked(t, 50).collect())) == whole
    assert len(whole) == 9 * 8 and (0, 1, 1, 3) in whole


def test_told_once(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "odd"))
    seen = set()
    for run in range(2):
        change = accounts.notify_waitlist(t, CLOCK)
        told = {(r.ticket_type_id, r.user_id) for r in nightly.run_change(
            spark, "notify", change, str(tmp_path / str(run))).collect()}
        assert not told & seen
        seen |= told
        t = nightly.written_tables(t, str(tmp_path / str(run)), change)
    assert seen


def test_erased_accounts_leave_no_rows(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    change = accounts.erase_users(t, t.app_users.filter("is_banned").select(F.col("id").alias("user_id")))
    gone = change.outcomes.filter("outcome = 'ok'").select("user_id")
    after = t.replace(**change.tables)
    assert gone.count() == t.app_users.count() - after.app_users.count() > 0
    for name in ("reviews", "notifications", "saved_events", "bookings", "tickets"):
        assert after[name].join(gone, "user_id", "left_semi").count() == 0
    lost = t.app_events.join(after.app_events, "id", "left_anti").select(F.col("id").alias("event_id"))
    assert all(after[x].join(lost, "event_id", "left_semi").count() == 0 for x in (
        "ticket_types", "coupons", "reviews", "saved_events", "bookings"))


def test_merged_accounts_hand_over_everything(spark, data_root, tmp_path):
    """No row is lost but repeats, none names a merged account, and a second run finds nothing to merge."""
    t = Tables(spark, os.path.join(data_root, "odd"))
    change = accounts.merge_accounts(t)
    merged = nightly.run_change(spark, "merge", change, str(tmp_path)).toPandas()
    after = nightly.written_tables(t, str(tmp_path), change)
    gone = {i for ids in merged.merged_ids for i in ids}
    assert gone and after.app_users.count() == t.app_users.count() - len(gone)
    dropped = {"reviews": merged.reviews_dropped.sum(), "saved_events": merged.saved_dropped.sum(), "waitlist": merged.waitlist_dropped.sum()}
    for table, column, _ in accounts.ACCOUNT_COLUMNS:
        assert after[table].filter(F.col(column).isin(*gone)).count() == 0
        assert after[table].count() == t[table].count() - dropped.get(table, 0)
    assert accounts.merge_accounts(after).outcomes.count() == 0


def test_first_in_the_queue_stays(spark):
    """Of an invented person's rows for one tier the first joined is kept; others keep their repeats."""
    day = lambda n: dt.datetime(2026, 5, n)
    t = Tables.of(spark, {
        "app_users": spark.createDataFrame([(1, "Ann@x.org"), (2, "ann@X.org"), (3, "ann@x.org "), (4, "bo@x.org")], "id long, email string"),
        "waitlist": spark.createDataFrame([(1, 1, 9, 5, None), (2, 2, 9, 5, day(3)), (3, 1, 9, 5, day(4)), (4, 2, 9, 6, day(1)),
                                           (5, 4, 9, 5, day(1)), (6, 4, 9, 5, day(2)), (7, 2, 9, 5, day(3))],
                                          "id long, user_id long, event_id long, ticket_type_id long, joined_at timestamp")})
    change = accounts.merge_accounts(t)
    assert [tuple(r) for r in change.outcomes.collect()] == [(1, [2], 0, 0, 0, 0, 0, 0, 0, 3)]
    assert {(r.id, r.user_id) for r in change.tables["waitlist"].collect()} == {(2, 1), (4, 1), (5, 4), (6, 4)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_holders_learn_of_moved_events(spark, data_root, tmp_path, sf):
    t = Tables(spark, os.path.join(data_root, sf))
    users, events = ({r["id"]: r for r in t[name].toPandas().to_dict("records")} for name in ("app_users", "app_events"))
    before = {i: dict(e) for i, e in events.items()}
    sequential_edits(t.event_edits.toPandas(), events, "app_events", "event_id", {i: e["organizer_id"] for i, e in events.items()},
                     users, nightly.EDITABLE)
    same = lambda a, b: a == b or (pd.isna(a) and pd.isna(b))
    news = {i: [c for c in ch.ANNOUNCED_FIELDS if not same(before[i][c], e[c])] for i, e in events.items()
            if e["end_datetime"] > pd.Timestamp(nightly.EDITS_APPLIED)}
    tickets = t.tickets.toPandas()
    held = tickets[tickets.status == "active"].groupby(["event_id", "user_id"]).size()
    want = {(e, u): (n, news[e], before[e]["start_datetime"], events[e]["start_datetime"]) for (e, u), n in held.items() if news.get(e)}
    change = ch.notify_event_changes(t, t.event_edits, nightly.EDITS_APPLIED)
    told = nightly.run_change(spark, "moved", change, str(tmp_path))
    assert want and {(r.event_id, r.user_id): tuple(r)[2:] for r in told.collect()} == want
    after = nightly.written_tables(t, str(tmp_path), change)
    assert after.notifications.count() == t.notifications.count() + len(want)
    assert ch.notify_event_changes(after, t.event_edits, nightly.EDITS_APPLIED).outcomes.count() == 0
