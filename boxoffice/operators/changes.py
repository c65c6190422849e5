"""Bulk changes: tables of requests applied in arrival (``seq``) order, returning new table
states instead of updating in place.

Each operator screens requests (actor known, not banned, allowed by the ownership rules),
drops invalid and unauthorized ones before any ranking, resolves several requests for one
key by its own rule (first wins, last wins, last per field wins, or parity of a count) with
grouped aggregates rather than per-key windows, and returns a :class:`Change`: one outcome
row per request plus the changed tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice.functions.core import OPEN_STATUSES, as_timestamp, nonempty
from boxoffice.functions.text import slug_base, trim_space
from boxoffice.operators import notifications as notes
from boxoffice.operators.booking import next_ids
from boxoffice.operators.catalog import parse_perks
from boxoffice.operators.views import tickets_with_codes
from boxoffice.plans.runtime import materialize
from boxoffice.sources.schemas import DEFAULTS, NOT_NULL
from boxoffice.sources.tables import Tables, conform

# Roles that may register themselves.
SELF_SERVICE_ROLES = ["attendee", "organizer"]
# Defaults applied to new tiers when a field is missing, empty or zero.
TIER_DEFAULTS = DEFAULTS["ticket_types"]
# Join hint for the few rows that a change touches: they are hashed, so the whole table beside them is not sorted.
HASHED = "shuffle_hash"


@dataclass
class Change:
    """Outcome per request, the new state of each changed table, and rows appended to
    append-only tables."""

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    appended: dict[str, DataFrame] = field(default_factory=dict)


def _actors(t: Tables, name: str = "actor_id") -> DataFrame:
    return (t.app_users.select(F.col("id").alias(name), F.col("role").alias("actor_role"),
                               F.col("is_banned").alias("actor_banned"), F.lit(True).alias("actor_known"))
            .dropDuplicates([name]))


def with_actor(t: Tables, requests: DataFrame, name: str = "actor_id") -> DataFrame:
    if "requested_at" not in requests.columns:
        requests = requests.withColumn("requested_at", F.lit(None).cast("timestamp"))
    return (requests.join(_actors(t, name), name, "left")
            .withColumn("actor_known", F.coalesce("actor_known", F.lit(False)))
            .withColumn("actor_banned", F.coalesce("actor_banned", F.lit(False))))


def _is(role: str) -> Column:
    return F.coalesce(F.col("actor_role") == role, F.lit(False))


def may_manage(owner: Column) -> Column:
    """Event management rule: a known, unbanned organizer or admin who owns the event, or any
    admin."""
    staff = _is("organizer") | _is("admin")
    return (F.col("actor_known") & ~F.col("actor_banned") & staff
            & (_is("admin") | F.coalesce(owner == F.col("actor_id"), F.lit(False))))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _inbox(t: Tables, messages: DataFrame) -> DataFrame:
    """Messages as rows of the notifications table, with ids above the present ones."""
    rows = next_ids(messages.withColumn("icon", F.lit(DEFAULTS["notifications"]["icon"])), t.notifications, [F.col("source_id").asc()], "id")
    return conform(rows, "notifications")


def _first_allowed(r: DataFrame, key: str) -> DataFrame:
    """Turn the outcome 'ok' into 'repeat' for all but the first such request per ``key``."""
    first = r.filter(F.col("outcome") == "ok").groupBy(key).agg(F.min(_order(r)).alias("_first"))
    repeat = (F.col("outcome") == "ok") & (_order(r) > F.col("_first"))
    return r.join(first, key, "left").withColumn("outcome", F.when(repeat, F.lit("repeat")).otherwise(F.col("outcome")))


def _or_gone() -> Column:
    """The outcome, where a repeated deletion no longer finds its row."""
    return F.when(F.col("outcome") == "repeat", F.lit("not_found")).otherwise(F.col("outcome")).alias("outcome")


def _order(r: DataFrame) -> Column:
    return F.col("seq") if "seq" in r.columns else F.lit(0)


def _count(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


# ---------------------------------------------------------------- accounts


def register_users(t: Tables, req: DataFrame, brand: str) -> Change:
    """Account import without passwords. In seq order: 'missing_fields' (name or email NULL or
    empty), 'invalid_role' (not attendee or organizer), 'email_taken' (an existing account or
    an earlier accepted request holds the email, case-insensitively), else 'ok'. The first
    valid claim to an email wins, found with a grouped minimum rather than a window."""
    role = F.col("role")
    base = req.withColumn("_email", F.lower("email")).withColumn(
        "_reason",
        F.when(~nonempty("full_name") | ~nonempty("email"), F.lit("missing_fields"))
        .when(nonempty(role) & ~F.coalesce(role.isin(*SELF_SERVICE_ROLES), F.lit(False)),
              F.lit("invalid_role")))
    taken = t.app_users.select(F.lower("email").alias("_email")).distinct()
    winners = (base.filter(F.col("_reason").isNull()).join(taken, "_email", "left_anti")
               .groupBy("_email").agg(F.min("seq").alias("_first")))
    decided = base.join(winners, "_email", "left").withColumn(
        "outcome", F.coalesce(F.col("_reason"),
                              F.when(F.col("seq") == F.col("_first"), F.lit("ok"))
                              .otherwise(F.lit("email_taken"))))
    final_role = F.when(nonempty(role), role).otherwise(F.lit("attendee"))
    outcomes = decided.select("request_id", "outcome",
                              F.when(F.col("outcome") == "ok", final_role).alias("role"))
    accepted = decided.filter(F.col("outcome") == "ok").withColumn("role", final_role)
    new_users = next_ids(accepted, t.app_users, [F.col("seq").asc()], "id").select(
        "id", "full_name", "email", "role", "phone", "organization_name",
        F.lit(True).alias("is_verified"), F.lit(False).alias("is_banned"),
        F.lit(0).alias("total_points"), F.col("requested_at").alias("created_at"))
    new_users = materialize(new_users)
    welcome = _inbox(t, notes.welcome(new_users.withColumn("user_id", F.col("id")), brand, "created_at"))
    return Change(outcomes, {"app_users": t.app_users.unionByName(conform(new_users, "app_users"))},
                  {"notifications": welcome})


# ---------------------------------------------------------------- events


def assign_slugs(rows: DataFrame) -> DataFrame:
    """Slug per new event (id order) where none is held before: the first row with a given base
    gets the base, later ones base-id; a result held by an earlier row is NULL."""
    based = rows.select("id", slug_base(F.col("title")).alias("_base"))
    first = based.groupBy("_base").agg(F.min("id").alias("_first"))
    cand = based.join(first, "_base").select(
        "id", F.when(F.col("id") == F.col("_first"), F.col("_base"))
        .otherwise(F.concat("_base", F.lit("-"), F.col("id").cast("string"))).alias("_cand"))
    holder = cand.groupBy("_cand").agg(F.min("id").alias("_holder"))
    return cand.join(holder, "_cand").select(
        "id", F.when(F.col("id") == F.col("_holder"), F.col("_cand")).alias("slug"))


def free_slugs(rows: DataFrame, held: DataFrame) -> DataFrame:
    """A slug for every new or retitled event that neither another event in ``held`` nor another of these has,
    whatever its case. A slug that is taken gets the event's id, again if that is taken too."""
    taken = held.select(F.lower("slug").alias("slug"), F.col("id").alias("_holder"))
    slugs = assign_slugs(rows).join(rows.select("id", slug_base(F.col("title")).alias("_base")), "id").select(
        "id", F.coalesce("slug", F.concat("_base", F.lit("-"), F.col("id").cast("string"), F.lit("-"),
                                          F.col("id").cast("string"))).alias("slug"))
    done = []
    while True:
        slugs = materialize(slugs)
        clash = slugs.join(taken, (slugs["slug"] == taken["slug"]) & (slugs["id"] != taken["_holder"]), "left_semi")
        done.append(slugs.join(clash.select("id"), "id", "left_anti").select("id", "slug"))
        if clash.isEmpty():
            return _union(done)
        taken = taken.unionByName(done[-1].select("slug", F.col("id").alias("_holder")))
        slugs = clash.select("id", F.concat("slug", F.lit("-"), F.col("id").cast("string")).alias("slug"))


def create_events(t: Tables, req: DataFrame) -> Change:
    """Create draft events: 'unknown_user', 'banned', 'wrong_role', 'missing_fields' (title,
    description, category, start or end missing or empty), else 'ok' with the source's
    falsy defaults (format in-person, min_age 0, deadline = start, empty tagline NULL)."""
    r = with_actor(t, req)
    missing = reduce(lambda a, b: a | b, [~nonempty(c) for c in
                                          ["title", "description", "category", "start_datetime",
                                           "end_datetime"]])
    outcome = (F.when(~F.col("actor_known"), F.lit("unknown_user"))
               .when(F.col("actor_banned"), F.lit("banned"))
               .when(~(_is("organizer") | _is("admin")), F.lit("wrong_role"))
               .when(missing, F.lit("missing_fields")).otherwise(F.lit("ok")))
    r = r.withColumn("outcome", outcome)
    ok = F.col("outcome") == "ok"
    fields = {
        "status": F.lit("draft"),
        "format": F.when(nonempty("format"), F.col("format")).otherwise(F.lit("in-person")),
        "min_age": F.when(F.coalesce(F.col("min_age"), F.lit(0)) != 0, F.col("min_age")).otherwise(F.lit(0)),
        "registration_deadline": F.coalesce("registration_deadline", "start_datetime"),
        "tagline": F.when(nonempty("tagline"), F.col("tagline")),
    }
    outcomes = r.select("request_id", "outcome",
                        *[F.when(ok, v).alias(k) for k, v in fields.items()])
    accepted = r.filter(ok)
    for k, v in fields.items():
        accepted = accepted.withColumn(k, v)
    new = next_ids(accepted.drop("id"), t.app_events, [F.col("seq").asc()], "id")
    new = materialize(new)
    slugs = free_slugs(new, t.app_events)
    new = (new.drop("slug").join(slugs, "id")
           .withColumn("organizer_id", F.col("actor_id"))
           .withColumn("is_featured", F.lit(False))
           .withColumn("created_at", F.col("requested_at")).withColumn("updated_at", F.col("requested_at")))
    events = t.app_events.unionByName(conform(new, "app_events"))
    return Change(outcomes, {"app_events": events})


def _last_per_field(req: DataFrame, key: list[str], fields: list[str]) -> DataFrame:
    """Per key, for each field: the value of the latest request (by seq) that set it, and
    whether any did. A field counts as set when it is listed in ``set_fields``."""
    aggs = []
    for f in fields:
        is_set = F.array_contains(F.coalesce("set_fields", F.array().cast("array<string>")), f)
        aggs.append(F.max_by(F.struct(F.col(f).alias("v")), F.when(is_set, F.col("seq"))).alias(f"_{f}"))
        aggs.append(F.max(is_set.cast("int")).alias(f"_{f}_set"))
    return req.groupBy(*key).agg(*aggs)


def _patch(current: DataFrame, patches: DataFrame, key: list[str], fields: list[str]) -> DataFrame:
    out = current.join(patches, key, "left")
    for f in fields:
        out = out.withColumn(f, F.when(F.col(f"_{f}_set") == 1, F.col(f"_{f}.v")).otherwise(F.col(f)))
    return out.drop(*[c for f in fields for c in (f"_{f}", f"_{f}_set")])


EVENT_PATCH_FIELDS = ["title", "tagline", "description", "category", "format", "banner_url",
                      "venue_name", "venue_address", "venue_city", "virtual_link",
                      "start_datetime", "end_datetime", "registration_deadline", "min_age", "tags"]


def _screen_edits(t: Tables, req: DataFrame, table: str) -> DataFrame:
    """Distinct edits with ``outcome``: 'not_found' (no such event), 'forbidden' (neither its organizer nor an
    admin), 'missing_fields' (clears a column that must hold a value), else 'ok'."""
    owners = t.app_events.select(F.col("id").alias("event_id"), F.col("organizer_id").alias("_owner"),
                                 F.lit(True).alias("_exists")).dropDuplicates(["event_id"])
    cleared = [F.array_contains("set_fields", c) & F.col(c).isNull() for c in NOT_NULL[table] if c in req.columns and c not in
               ("id", "event_id")]
    missing = F.coalesce(reduce(lambda a, b: a | b, cleared, F.lit(False)), F.lit(False))
    return (with_actor(t, req.dropDuplicates(["request_id"])).join(owners, "event_id", "left")
            .withColumn("outcome", F.when(F.col("_exists").isNull(), F.lit("not_found"))
                        .when(~may_manage(F.col("_owner")), F.lit("forbidden"))
                        .when(missing, F.lit("missing_fields")).otherwise(F.lit("ok"))))


def patch_events(t: Tables, req: DataFrame) -> Change:
    """Sparse event edits by the owner or an admin: only fields named in ``set_fields`` change
    (an explicit NULL clears), the latest request per field wins, and a changed title gets a
    new slug from it, with the event's id where another event holds that. An edit that clears a
    required field is refused whole. ``updated_at`` becomes the time of the latest edit."""
    r = _screen_edits(t, req, "app_events")
    fields = [f for f in EVENT_PATCH_FIELDS if f in req.columns]
    counted = r.filter(F.col("outcome") == "ok")
    patches = _last_per_field(counted, ["event_id"], fields)
    stamp = counted.groupBy("event_id").agg(F.max("requested_at").alias("_at"))
    before = t.app_events.withColumnRenamed("id", "event_id").withColumn("_was", F.col("title"))
    patched = materialize(_patch(before, patches, ["event_id"], fields).join(stamp, "event_id", "left")
                          .withColumn("updated_at", F.coalesce("_at", "updated_at")).withColumnRenamed("event_id", "id"))
    retitled = patched.filter(nonempty("title") & ~F.col("title").eqNullSafe(F.col("_was")))
    slugs = free_slugs(retitled, t.app_events).withColumnRenamed("slug", "_slug")
    events = patched.join(slugs, "id", "left").withColumn("slug", F.coalesce("_slug", "slug"))
    return Change(r.select("request_id", "event_id", "outcome"), {"app_events": conform(events, "app_events")})


# What ticket holders are told about when an edit changes it.
ANNOUNCED_FIELDS = ["format", "venue_name", "venue_address", "venue_city", "virtual_link", "start_datetime", "end_datetime"]


def notify_event_changes(t: Tables, edits: DataFrame, as_of: str | dt.datetime) -> Change:
    """Apply event edits and tell everyone with an active ticket whose event moved to another time,
    place or format.

    The event before all edits is compared with the event after them, so an edit that a later one
    undoes is no news, and neither are edits that were applied before. Events over at ``as_of`` are
    left out. A holder of several tickets is told once.
    """
    edited = patch_events(t, edits).tables
    before = t.app_events.select("id", F.struct(*ANNOUNCED_FIELDS).alias("_old"))
    changes = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in ANNOUNCED_FIELDS]))
    moved = materialize(edited["app_events"].filter(F.col("end_datetime") > as_timestamp(as_of)).join(before, "id").select(
        F.col("id").alias("event_id"), F.col("title").alias("_event"), changes.alias("changes"),
        F.col("_old.start_datetime").alias("old_start"), F.col("start_datetime").alias("new_start")).filter(F.size("changes") > 0))
    told = materialize(t.tickets.filter("status = 'active'").join(moved, "event_id", "left_semi").groupBy("event_id", "user_id")
                       .agg(F.count(F.lit(1)).alias("tickets")).join(moved, "event_id"))
    what = F.array_join(F.transform("changes", lambda c: F.replace(c, F.lit("_"), F.lit(" "))), ", ")
    messages = told.withColumns({
        "type": F.lit("event"), "icon": F.lit(DEFAULTS["notifications"]["icon"]), "is_read": F.lit(False),
        "title": F.lit("Event Changed"), "created_at": as_timestamp(as_of),
        "message": F.concat(F.col("_event"), F.lit(" has changed: "), what)})
    order = [F.col("event_id"), F.col("user_id")]
    return Change(told.select("event_id", "user_id", "tickets", "changes", "old_start", "new_start"), edited,
                  {"notifications": conform(next_ids(messages, t.notifications, order, "id"), "notifications")})


def toggle_published(t: Tables, req: DataFrame) -> Change:
    """Publish/unpublish toggles by the owner or an admin. With k counted toggles an event that
    began 'published' is published when k is even; any other is published when k is odd."""
    owners = t.app_events.select(F.col("id").alias("event_id"), F.col("organizer_id").alias("_owner"),
                                 F.col("status").alias("_status")).dropDuplicates(["event_id"])
    r = with_actor(t, req).join(owners, "event_id")
    counted = r.filter(may_manage(F.col("_owner")))
    k = counted.groupBy("event_id", "_status").agg(F.count(F.lit(1)).alias("toggles"),
                                                     F.max("requested_at").alias("_at"))
    began = F.coalesce(F.col("_status") == "published", F.lit(False))
    odd = (F.col("toggles") % 2) == 1
    status = F.when(began != odd, F.lit("published")).otherwise(F.lit("draft"))
    out = k.select("event_id", "toggles", status.alias("status"))
    events = (t.app_events.join(k.select(F.col("event_id").alias("id"), status.alias("_new"), "_at"), "id", "left")
              .withColumn("status", F.coalesce("_new", "status"))
              .withColumn("updated_at", F.coalesce("_at", "updated_at")).drop("_new", "_at"))
    return Change(out, {"app_events": events})


def toggle_featured(t: Tables, req: DataFrame) -> Change:
    """Admin feature toggles: each counted request flips the stored flag (NULL as false)."""
    flags = t.app_events.select(F.col("id").alias("event_id"), F.col("is_featured").alias("_flag")) \
        .dropDuplicates(["event_id"])
    r = with_actor(t, req).join(flags, "event_id")
    counted = r.filter(F.col("actor_known") & ~F.col("actor_banned") & _is("admin"))
    k = counted.groupBy("event_id", "_flag").agg(F.count(F.lit(1)).alias("toggles"),
                                                     F.max("requested_at").alias("_at"))
    flag = F.coalesce("_flag", F.lit(False)) != ((F.col("toggles") % 2) == 1)
    out = k.select("event_id", "toggles", flag.alias("is_featured"))
    events = (t.app_events.join(k.select(F.col("event_id").alias("id"), flag.alias("_new"), "_at"), "id", "left")
              .withColumn("is_featured", F.coalesce("_new", "is_featured"))
              .withColumn("updated_at", F.coalesce("_at", "updated_at")).drop("_new", "_at"))
    return Change(out, {"app_events": events})


def cancel_events(t: Tables, req: DataFrame) -> Change:
    """Cancel events and what was booked for them: refused ('forbidden') for a missing or banned actor or one who is neither
    the owner nor an admin. Otherwise the event's status becomes 'cancelled', its pending or confirmed
    bookings are cancelled and refunded, and if there was at least one, its active tickets are cancelled; one
    notification per cancelled booking. Stock and coupon uses are unchanged. Only the first
    allowed request per event acts; a repeat changes nothing."""
    owners = t.app_events.select(F.col("id").alias("event_id"), F.col("organizer_id").alias("_owner"),
                                 F.col("title").alias("_title")).dropDuplicates(["event_id"])
    r = with_actor(t, req).join(owners, "event_id", "left")
    allowed = (F.col("actor_known") & ~F.col("actor_banned")
               & (_is("admin") | F.coalesce(F.col("_owner") == F.col("actor_id"), F.lit(False))))
    r = r.withColumn("_allowed", allowed)
    first = r.filter("_allowed").groupBy("event_id").agg(F.min("seq").alias("_first"))
    acting = r.join(first, "event_id").filter(F.col("seq") == F.col("_first")).select("event_id", "_title", "requested_at")
    open_bookings = (t.bookings.filter(F.col("status").isin(*OPEN_STATUSES))
                     .join(acting.select("event_id"), "event_id", "left_semi"))
    per_event = _count(open_bookings, "event_id", "bookings_cancelled")
    hit_events = per_event.select("event_id")
    active = t.tickets.filter(F.col("status") == "active").join(hit_events, "event_id", "left_semi")
    tickets_per_event = _count(active, "event_id", "tickets_cancelled")
    zero = F.lit(0).cast("bigint")
    counts = r.join(first, "event_id", "left").join(per_event, "event_id", "left") \
        .join(tickets_per_event, "event_id", "left")
    acts = F.col("_allowed") & (F.col("seq") == F.col("_first"))
    outcomes = counts.select(
        "event_id", F.when(F.col("_allowed"), F.lit("ok")).otherwise(F.lit("forbidden")).alias("outcome"),
        F.when(acts, F.coalesce("bookings_cancelled", zero)).otherwise(zero).alias("bookings_cancelled"),
        F.when(acts, F.coalesce("tickets_cancelled", zero)).otherwise(zero).alias("tickets_cancelled"),
        F.when(acts, F.coalesce("bookings_cancelled", zero)).otherwise(zero).alias("notifications"))
    at = acting.select("event_id", F.col("requested_at").alias("_at"), F.lit(True).alias("_hit"))
    open_now = F.col("_hit") & F.col("status").isin(*OPEN_STATUSES)
    cancelled = F.lit("cancelled")
    bookings = (t.bookings.join(at, "event_id", "left")
                .withColumn("payment_status", F.when(open_now, F.lit("refunded")).otherwise(F.col("payment_status")))
                .withColumn("updated_at", F.when(open_now, F.coalesce("_at", "updated_at")).otherwise(F.col("updated_at")))
                .withColumn("status", F.when(open_now, cancelled).otherwise(F.col("status"))))
    ticket_hit = hit_events.withColumn("_hit", F.lit(True))
    tickets = (t.tickets.join(ticket_hit, "event_id", "left")
               .withColumn("status", F.when(F.col("_hit") & (F.col("status") == "active"), cancelled)
                           .otherwise(F.col("status"))))
    events = (t.app_events.join(at.withColumnRenamed("event_id", "id"), "id", "left")
              .withColumn("status", F.when(F.col("_hit"), cancelled).otherwise(F.col("status")))
              .withColumn("updated_at", F.coalesce("_at", "updated_at")))
    messages = notes.event_cancelled(open_bookings.join(
        acting.select("event_id", F.col("_title").alias("title"), F.col("requested_at").alias("cancelled_at")),
        "event_id"), "cancelled_at")
    return Change(outcomes, {"app_events": conform(events, "app_events"), "bookings": conform(bookings, "bookings"),
                             "tickets": conform(tickets, "tickets")}, {"notifications": _inbox(t, messages)})


def delete_events(t: Tables, req: DataFrame) -> Change:
    """Admin deletion: 'forbidden' unless the actor is a known, unbanned admin, 'in_use' while any
    booking, ticket or waitlist entry points at the event; otherwise the event goes with its tiers, its own coupons
    (global ones stay), reviews and bookmarks. An unknown id, or one that an
    earlier request deleted, succeeds and removes nothing."""
    children = {"ticket_types": "tiers_removed", "coupons": "coupons_removed",
                "reviews": "reviews_removed", "saved_events": "saved_removed"}
    # What points at an event is counted for all tables at once, so requests are joined to it once.
    pointing = _union([t[x].select("event_id", F.lit(x in children).alias("_child"), *[F.lit(x == c).alias(n) for c, n in children.items()])
                       for x in ("bookings", "tickets", "waitlist", *children)])
    pointing = pointing.groupBy("event_id").agg(F.count_if(~F.col("_child")).alias("_used"), *[
        F.count_if(F.col(n)).alias(n) for n in children.values()])
    r = with_actor(t, req).join(pointing, "event_id", "left")
    outcome = (F.when(~(F.col("actor_known") & ~F.col("actor_banned") & _is("admin")), F.lit("forbidden"))
               .when(F.col("_used") > 0, F.lit("in_use")).otherwise(F.lit("ok")))
    keys = ["event_id", *(["seq"] if "seq" in r.columns else [])]
    # The outcomes and every table are written from these rows: compute them once.
    r = materialize(r.select(*keys, *children.values(), outcome.alias("outcome")))
    gone = r.filter(F.col("outcome") == "ok").select("event_id").distinct().hint(HASHED)
    tables = {"app_events": t.app_events.join(gone.withColumnRenamed("event_id", "id").hint(HASHED), "id", "left_anti")}
    for table in children:
        tables[table] = t[table].join(gone, "event_id", "left_anti")
    zero = F.lit(0).cast("bigint")
    outcomes = _first_allowed(r, "event_id").select(
        "event_id", F.when(F.col("outcome") == "repeat", F.lit("ok")).otherwise(F.col("outcome")).alias("outcome"),
        *[F.when(F.col("outcome") == "ok", F.coalesce(name, zero)).otherwise(zero).alias(name)
          for name in children.values()])
    return Change(outcomes, tables)


# ---------------------------------------------------------------- tiers


def create_ticket_types(t: Tables, req: DataFrame) -> Change:
    """New tiers on existing events by their manager: 'not_found', 'forbidden' or 'ok' with
    falsy defaults (price 0.00, limit 10 when missing or 0, colour when missing or empty,
    perks stored as a JSON array, nothing sold, active)."""
    owners = t.app_events.select(F.col("id").alias("event_id"), F.col("organizer_id").alias("_owner")) \
        .dropDuplicates(["event_id"])
    r = with_actor(t, req).join(owners, "event_id", "left")
    outcome = (F.when(F.col("_owner").isNull(), F.lit("not_found"))
               .when(~may_manage(F.col("_owner")), F.lit("forbidden")).otherwise(F.lit("ok")))
    r = r.withColumn("outcome", outcome)
    ok = F.col("outcome") == "ok"
    fields = {
        "price": F.coalesce(F.col("price"), F.lit(0)).cast(T.DecimalType(10, 2)),
        "max_per_booking": F.when(F.coalesce("max_per_booking", F.lit(0)) != 0, F.col("max_per_booking"))
        .otherwise(F.lit(TIER_DEFAULTS["max_per_booking"])).cast("int"),
        "color": F.when(nonempty("color"), F.col("color")).otherwise(F.lit(TIER_DEFAULTS["color"])),
        "perks": F.coalesce(parse_perks(F.col("perks")), F.array().cast("array<string>")),
        "sold_quantity": F.lit(0).cast("int"),
        "is_active": F.lit(True),
    }
    outcomes = r.select("request_id", "outcome", *[F.when(ok, v).alias(k) for k, v in fields.items()])
    new = r.filter(ok)
    for k, v in fields.items():
        new = new.withColumn(k, F.to_json(v) if k == "perks" else v)
    new = next_ids(new.drop("id"), t.ticket_types, [F.col("seq").asc()], "id")
    return Change(outcomes, {"ticket_types": t.ticket_types.unionByName(conform(new, "ticket_types"))})


TIER_PATCH_FIELDS = ["name", "description", "price", "total_quantity", "max_per_booking",
                     "sale_start", "sale_end", "perks", "color", "is_active"]


def patch_ticket_types(t: Tables, req: DataFrame) -> Change:
    """Sparse tier edits keyed on (tier, event) by the event's manager, including activation;
    the latest request per field wins; an empty patch or no matching tier changes nothing, and
    neither does a missing list of perks. An edit that clears a required field is refused
    whole. Capacity may fall below sales."""
    r = _screen_edits(t, req, "ticket_types")
    if "perks" in req.columns:
        r = r.withColumn("set_fields", F.when(F.col("perks").isNull(), F.array_remove("set_fields", "perks"))
                         .otherwise(F.col("set_fields")))
        if isinstance(req.schema["perks"].dataType, T.ArrayType):
            r = r.withColumn("perks", F.to_json("perks"))
    fields = [f for f in TIER_PATCH_FIELDS if f in req.columns]
    patches = _last_per_field(r.filter(F.col("outcome") == "ok"), ["ticket_type_id", "event_id"], fields)
    tiers = t.ticket_types.withColumnRenamed("id", "ticket_type_id")
    patched = _patch(tiers, patches, ["ticket_type_id", "event_id"], fields).withColumnRenamed("ticket_type_id", "id")
    return Change(r.select("request_id", "event_id", "ticket_type_id", "outcome"),
                  {"ticket_types": conform(patched, "ticket_types")})


def delete_ticket_types(t: Tables, req: DataFrame) -> Change:
    """Delete tiers: 'not_found' (event or tier missing), 'forbidden', 'has_sales' (sold > 0),
    'in_use' (any ticket or order line points at it, even cancelled), else 'ok'."""
    owners = t.app_events.select(F.col("id").alias("event_id"), F.col("organizer_id").alias("_owner")) \
        .dropDuplicates(["event_id"])
    tiers = t.ticket_types.select(F.col("id").alias("ticket_type_id"), F.col("event_id").alias("_tier_event"),
                                  F.col("sold_quantity").alias("_sold")).dropDuplicates(["ticket_type_id"])
    used = t.tickets.select("ticket_type_id").unionByName(t.booking_items.select("ticket_type_id")) \
        .distinct().withColumn("_used", F.lit(True))
    r = (with_actor(t, req).join(owners, "event_id", "left").join(tiers, "ticket_type_id", "left")
         .join(used, "ticket_type_id", "left"))
    missing = F.col("_owner").isNull() | ~F.coalesce(F.col("_tier_event") == F.col("event_id"), F.lit(False))
    outcome = (F.when(missing, F.lit("not_found"))
               .when(~may_manage(F.col("_owner")), F.lit("forbidden"))
               .when(F.coalesce(F.col("_sold") > 0, F.lit(False)), F.lit("has_sales"))
               .when(F.col("_used").isNotNull(), F.lit("in_use")).otherwise(F.lit("ok")))
    r = _first_allowed(r.withColumn("outcome", outcome), "ticket_type_id")
    gone = r.filter(F.col("outcome") == "ok").select(F.col("ticket_type_id").alias("id")).distinct()
    return Change(r.select("ticket_type_id", _or_gone()),
                  {"ticket_types": t.ticket_types.join(gone, "id", "left_anti")})


# ---------------------------------------------------------------- bookings and tickets


def cancel_bookings(t: Tables, req: DataFrame) -> Change:
    """Owner cancellations: 'unknown_user', 'banned', 'forbidden' (not the booking's user,
    admins included), 'not_cancellable' (not pending or confirmed, or already cancelled by an
    earlier request), else 'ok': refund the booking, cancel all its tickets (used ones too),
    give its line quantities back to tier stock and notify. Coupon uses are not returned."""
    wanted = req.select("booking_id").distinct().hint(HASHED)
    bookings = t.bookings.select(
        F.col("id").alias("booking_id"), F.col("user_id").alias("_owner"),
        F.coalesce(F.col("status").isin(*OPEN_STATUSES), F.lit(False)).alias("_open")).join(
            wanted, "booking_id", "left_semi").dropDuplicates(["booking_id"])
    r = with_actor(t, req).join(bookings, "booking_id", "left")
    pre = (F.when(~F.col("actor_known"), F.lit("unknown_user"))
           .when(F.col("actor_banned"), F.lit("banned"))
           .when(~F.coalesce(F.col("_owner") == F.col("actor_id"), F.lit(False)), F.lit("forbidden"))
           .when(~F.coalesce("_open", F.lit(False)), F.lit("not_cancellable")))
    # The outcomes and every table are written from these rows: compute them once.
    r = materialize(r.select("booking_id", "seq", "requested_at", pre.alias("_pre")))
    first = r.filter(F.col("_pre").isNull()).groupBy("booking_id").agg(F.min("seq").alias("_first")).hint(HASHED)
    r = r.join(first, "booking_id", "left").withColumn(
        "outcome", F.coalesce("_pre", F.when(F.col("seq") == F.col("_first"), F.lit("ok"))
                              .otherwise(F.lit("not_cancellable"))))
    acting = materialize(r.filter(F.col("outcome") == "ok").groupBy("booking_id").agg(F.max("requested_at").alias("_at")))
    done = acting.select("booking_id").hint(HASHED)
    zero = F.lit(0).cast("bigint")
    live_tickets = t.tickets.filter(~F.col("status").eqNullSafe(F.lit("cancelled")))
    lines = t.booking_items.join(done, "booking_id", "left_semi")
    held = _union([live_tickets.select("booking_id", F.lit(1).alias("_ticket"), zero.alias("_units")).join(done, "booking_id", "left_semi"),
                   lines.select("booking_id", F.lit(0).alias("_ticket"), F.col("quantity").cast("bigint").alias("_units"))])
    held = held.groupBy("booking_id").agg(F.sum("_ticket").alias("tickets_cancelled"), F.sum("_units").alias("units_restored"))
    ok = F.col("outcome") == "ok"
    outcomes = (r.join(held.hint(HASHED), "booking_id", "left")
                .select("booking_id", "outcome",
                        F.when(ok, F.coalesce("tickets_cancelled", zero)).otherwise(zero).alias("tickets_cancelled"),
                        F.when(ok, F.coalesce("units_restored", zero)).otherwise(zero).alias("units_restored")))
    hit = acting.select(F.col("booking_id").alias("id"), "_at", F.lit(True).alias("_hit")).hint(HASHED)
    new_bookings = (t.bookings.join(hit, "id", "left")
                    .withColumn("status", F.when(F.col("_hit"), F.lit("cancelled")).otherwise(F.col("status")))
                    .withColumn("payment_status", F.when(F.col("_hit"), F.lit("refunded")).otherwise(F.col("payment_status")))
                    .withColumn("updated_at", F.coalesce("_at", "updated_at")).drop("_hit", "_at"))
    tick_hit = acting.select("booking_id", F.lit(True).alias("_hit")).hint(HASHED)
    new_tickets = (t.tickets.join(tick_hit, "booking_id", "left")
                   .withColumn("status", F.when(F.col("_hit"), F.lit("cancelled")).otherwise(F.col("status")))
                   .drop("_hit").select(*t.tickets.columns))
    restore = lines.groupBy(F.col("ticket_type_id").alias("id")).agg(F.sum("quantity").alias("_back")).hint(HASHED)
    new_tiers = (t.ticket_types.join(restore, "id", "left")
                 .withColumn("sold_quantity", F.when(F.col("_back").isNotNull(),
                                                     (F.coalesce("sold_quantity", F.lit(0)) - F.col("_back")).cast("int"))
                             .otherwise(F.col("sold_quantity"))).drop("_back"))
    messages = notes.booking_cancelled(t.bookings.join(hit, "id"), "_at")
    return Change(outcomes, {"bookings": new_bookings, "tickets": new_tickets, "ticket_types": new_tiers},
                  {"notifications": _inbox(t, messages)})


def match_scans(t: Tables, scans: DataFrame, tickets: DataFrame) -> DataFrame:
    """Scans, whose ``_key`` is the typed code, with ``ticket_id`` and stored ``ticket_status`` of the ticket in ``tickets`` that has this
    ``_key``, and with ``refused``: 'not_found', 'forbidden' or NULL."""
    owners = t.app_events.select(F.col("id").alias("event_id"), F.col("organizer_id").alias("_owner")) \
        .dropDuplicates(["event_id"])
    matched = tickets.join(owners, "event_id").groupBy("_key").agg(
        F.min_by(F.struct(F.col("id").alias("ticket_id"), "_owner", "status"), F.col("id")).alias("_t"))
    r = with_actor(t, scans.join(matched, "_key", "left"))
    refused = F.when(F.col("_t").isNull(), F.lit("not_found")).when(~may_manage(F.col("_t._owner")), F.lit("forbidden"))
    return r.withColumns({"ticket_id": F.col("_t.ticket_id"), "ticket_status": F.col("_t.status"), "refused": refused})


def scan_key() -> Column:
    """The typed code of a scan as it is looked up."""
    return F.lower(trim_space(F.col("ticket_code")))


def check_in_tickets(t: Tables, scans: DataFrame) -> Change:
    """Door check-in. Repeated deliveries of a scan are one scan; the trimmed code matches a
    ticket case-insensitively, the one with the lowest id among those whose event exists. Outcome:
    'not_found' (no such ticket),
    'forbidden' (actor missing, banned, not staff, or an organizer who does not own the event),
    else by the ticket's status at that moment: 'ok' for the first authorized scan of an
    active ticket (which marks it used), 'ticket_used' after that, 'ticket_<status>' for other
    stored statuses ('ticket_unknown' when none is stored)."""
    distinct = scans.dropDuplicates(["scan_id"]).withColumn("_key", scan_key())
    r = match_scans(t, distinct, tickets_with_codes(t, distinct))
    status = F.col("ticket_status")
    first = (r.filter(F.col("refused").isNull() & (status == "active")).groupBy("ticket_id")
             .agg(F.min("seq").alias("_first")))
    r = r.join(first, "ticket_id", "left").withColumn("outcome", F.coalesce(
        F.col("refused"),
        F.when(status == "active", F.when(F.col("seq") == F.col("_first"), F.lit("ok")).otherwise(F.lit("ticket_used")))
        .otherwise(F.concat(F.lit("ticket_"), F.coalesce(status, F.lit("unknown"))))))
    outcomes = r.select("scan_id", "ticket_id", "outcome", "seq", "scanned_at", "actor_id")
    admits = outcomes.filter(F.col("outcome") == "ok").select(
        F.col("ticket_id").alias("id"), F.col("scanned_at").alias("_at"), F.col("actor_id").alias("_by"))
    new_tickets = (t.tickets.join(admits, "id", "left")
                   .withColumn("status", F.when(F.col("_at").isNotNull(), F.lit("used")).otherwise(F.col("status")))
                   .withColumn("checked_in_at", F.coalesce("_at", "checked_in_at"))
                   .withColumn("checked_in_by", F.coalesce("_by", "checked_in_by"))
                   .drop("_at", "_by"))
    return Change(outcomes, {"tickets": new_tickets})


# ---------------------------------------------------------------- reviews and inbox


def upsert_reviews(t: Tables, req: DataFrame) -> Change:
    """Review submissions: valid with a rating of 1 to 5 and a counted booking of the event
    (attendance not needed). Per (user, event) the first valid request fixes id and creation
    time, the last sets rating, title and comment (a missing title clears it); an existing
    review keeps its id, creation time and approval."""
    booked = (t.bookings.filter(F.col("status").isin("confirmed", "completed"))
              .select("user_id", "event_id").distinct())
    valid = (req.filter(F.col("rating").between(1, 5))
             .join(booked, ["user_id", "event_id"], "left_semi"))
    agg = valid.groupBy("user_id", "event_id").agg(
        F.min_by(F.struct(F.col("request_id").alias("review_id"), "created_at"), F.col("seq")).alias("_first"),
        F.max_by(F.struct("rating", "title", "comment"), F.col("seq")).alias("_last"))
    existing = t.reviews.select("user_id", "event_id", F.col("id").alias("_id"),
                                F.col("created_at").alias("_created"), F.col("is_approved").alias("_approved")) \
        .dropDuplicates(["user_id", "event_id"])
    merged = agg.join(existing, ["user_id", "event_id"], "left")
    rows = merged.select(
        "user_id", "event_id", F.coalesce("_id", "_first.review_id").alias("review_id"),
        F.col("_last.rating").alias("rating"), F.col("_last.title").alias("title"),
        F.col("_last.comment").alias("comment"),
        F.coalesce("_approved", F.lit(True)).alias("is_approved"),
        F.coalesce("_created", "_first.created_at").alias("created_at"))
    untouched = t.reviews.join(agg.select("user_id", "event_id"), ["user_id", "event_id"], "left_anti")
    reviews = untouched.unionByName(conform(rows.withColumnRenamed("review_id", "id"), "reviews"))
    return Change(rows, {"reviews": reviews})


def delete_reviews(t: Tables, req: DataFrame) -> Change:
    """Remove reviews for their author or an admin: 'not_found' when the review is missing,
    'forbidden' for a missing or banned actor or anyone else."""
    reviews = t.reviews.select(F.col("id").alias("review_id"), F.col("user_id").alias("_author"),
                               F.lit(True).alias("_exists")).dropDuplicates(["review_id"])
    r = with_actor(t, req).join(reviews, "review_id", "left")
    outcome = (F.when(F.col("_exists").isNull(), F.lit("not_found"))
               .when(~F.col("actor_known") | F.col("actor_banned"), F.lit("forbidden"))
               .when((F.col("_author") == F.col("actor_id")) | _is("admin"), F.lit("ok"))
               .otherwise(F.lit("forbidden")))
    r = _first_allowed(r.withColumn("outcome", outcome), "review_id")
    gone = r.filter(F.col("outcome") == "ok").select(F.col("review_id").alias("id")).distinct()
    return Change(r.select("review_id", _or_gone()), {"reviews": t.reviews.join(gone, "id", "left_anti")})


def mark_notifications_read(t: Tables, req: DataFrame) -> Change:
    """Mark one of the actor's notifications read, or all of them when the id is NULL;
    someone else's id changes nothing. Copies from overlapping exports are one notification."""
    inbox = t.notifications.dropDuplicates(["id"])
    ones = (req.filter(F.col("notification_id").isNotNull())
            .select(F.col("notification_id").alias("id"), F.col("actor_id").alias("user_id"))
            .distinct().withColumn("_one", F.lit(True)))
    alls = (req.filter(F.col("notification_id").isNull()).select(F.col("actor_id").alias("user_id"))
            .distinct().withColumn("_all", F.lit(True)))
    marked = (inbox.join(ones, ["id", "user_id"], "left").join(alls, "user_id", "left")
              .withColumn("_was", F.col("is_read"))
              .withColumn("is_read", F.col("is_read") | F.col("_one").isNotNull() | F.col("_all").isNotNull()))
    counts = marked.groupBy("user_id").agg(
        F.count_if(F.col("_was") == F.lit(False)).alias("unread_before"),
        F.count_if(F.col("is_read") == F.lit(False)).alias("unread_after"))
    return Change(counts, {"notifications": conform(marked, "notifications")})


def requests_at(df: DataFrame, when: str | dt.datetime) -> DataFrame:
    """Stamp request rows with a request time."""
    return df.withColumn("requested_at", as_timestamp(when))
