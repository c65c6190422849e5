"""Read views for every user at once: booking history and detail, ticket wallet, print
manifest, public ticket verification, profiles, actor screening and access audit, review
feeds and the notification inbox."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice.functions.core import to_utc_datetime, utc_date
from boxoffice.functions.ranking import global_rank
from boxoffice.functions.text import trim_space
from boxoffice.operators.catalog import recent_review_rows
from boxoffice.functions.keys import keyed
from boxoffice.sources.tables import Tables


def _events(t: Tables) -> DataFrame:
    return t.app_events.select(F.col("id").alias("event_id"), F.col("title").alias("event_title"),
                               "start_datetime", "venue_name", "venue_city", "banner_url",
                               "organizer_id")


def _tiers(t: Tables) -> DataFrame:
    return t.ticket_types.select(F.col("id").alias("ticket_type_id"),
                                 F.col("name").alias("ticket_type_name"), "color")


@keyed("user_id", "user_id")
def booking_history(t: Tables) -> DataFrame:
    """Every booking of an existing event, any status, with event title, date and banner and
    its number of tickets of any status (counted per booking before the join)."""
    counts = t.tickets.groupBy("booking_id").agg(F.count(F.lit(1)).alias("ticket_count"))
    return (t.bookings.select(F.col("id").alias("booking_id"), "user_id", "booking_ref", "status",
                              "total_amount", "created_at", "event_id")
            .join(_events(t).select("event_id", "event_title",
                                    F.col("start_datetime").alias("event_date"), "banner_url"),
                  "event_id")
            .join(counts, "booking_id", "left")
            .select("booking_id", "user_id", "booking_ref", "status", "total_amount", "created_at",
                    "event_title", "event_date", "banner_url",
                    F.coalesce("ticket_count", F.lit(0).cast("bigint")).alias("ticket_count")))


@keyed("booking_ref", "refs")
def booking_detail(t: Tables) -> DataFrame:
    """Nested booking document: event venue fields and its tickets (whose tier exists, by
    ticket id) with tier name and colour; an empty array when none."""
    tickets = (t.tickets.join(_tiers(t), "ticket_type_id")
               .groupBy("booking_id").agg(F.array_sort(F.collect_list(F.struct(
                   F.col("id"), "ticket_code", "attendee_name", "status", "ticket_type_name",
                   "color"))).alias("sorted")))
    tickets = tickets.select("booking_id", F.transform("sorted", lambda r: F.struct(
        r["ticket_code"].alias("ticket_code"), r["attendee_name"].alias("attendee_name"),
        r["status"].alias("status"), r["ticket_type_name"].alias("ticket_type_name"),
        r["color"].alias("color"))).alias("tickets"))
    out = (t.bookings.select(F.col("id").alias("booking_id"), "booking_ref", "user_id", "status",
                             "total_amount", "discount_amount", "event_id")
           .join(_events(t), "event_id")
           .join(tickets, "booking_id", "left"))
    element = tickets.schema["tickets"].dataType
    return out.select("booking_id", "booking_ref", "user_id", "status", "total_amount",
                      "discount_amount", "event_title", "start_datetime", "venue_name",
                      "venue_city", "banner_url",
                      F.coalesce("tickets", F.array().cast(element)).alias("tickets"))


@keyed("user_id", "user_id")
def ticket_wallet(t: Tables) -> DataFrame:
    """Every ticket whose tier and event exist, with tier, event and venue fields."""
    return (t.tickets.join(_tiers(t), "ticket_type_id").join(_events(t), "event_id")
            .select(F.col("id").alias("ticket_id"), "user_id", "ticket_code", "status",
                    "ticket_type_name", "color", "event_title", "start_datetime", "venue_name",
                    "venue_city", "banner_url"))


@keyed("event_id", "event_id")
def ticket_manifest(t: Tables) -> DataFrame:
    """Print data per ticket: event, venue line, upper-cased tier, attendee, code and the
    compact JSON payload a scanner reads."""
    venue = F.concat(F.coalesce("venue_name", F.lit("null")), F.lit(", "),
                     F.coalesce("venue_city", F.lit("")))
    return (t.tickets.join(_tiers(t), "ticket_type_id").join(_events(t), "event_id")
            .select("ticket_code", "event_id", "event_title", "start_datetime",
                    venue.alias("venue_line"), F.upper("ticket_type_name").alias("tier_label"),
                    "attendee_name",
                    F.to_json(F.struct("ticket_code", "event_id")).alias("qr_payload")))


def resolve_codes(t: Tables, codes: DataFrame, code_col: str = "code") -> DataFrame:
    """Match typed codes to tickets case-insensitively (one ticket per code: the lowest id)."""
    keyed_codes = codes.withColumn("_key", F.lower(code_col))
    tickets = (tickets_with_codes(t, keyed_codes).groupBy("_key")
               .agg(F.min_by(F.struct("id", "status", "attendee_name", "ticket_type_id",
                                      "event_id"), F.col("id")).alias("_t")))
    return keyed_codes.join(tickets, "_key", "left").drop("_key")


def tickets_with_codes(t: Tables, codes: DataFrame) -> DataFrame:
    """The tickets whose lower-case code is among ``codes._key``, with that ``_key``. A few codes
    are broadcast, and no other ticket is shuffled."""
    return t.tickets.withColumn("_key", F.lower("ticket_code")).join(codes.select("_key").distinct(), "_key", "left_semi")


def verify_tickets(t: Tables, codes: DataFrame) -> DataFrame:
    """Public validity check per distinct trimmed code: valid only for an active ticket whose
    tier and event exist; unknown codes are invalid with reason 'not_found'."""
    typed = codes.select(trim_space(F.col("ticket_code")).alias("code")).distinct().withColumn("_key", F.lower("code"))
    tickets = (tickets_with_codes(t, typed).join(_tiers(t), "ticket_type_id").join(_events(t), "event_id")
               .groupBy("_key")
               .agg(F.min_by(F.struct("status", "attendee_name", "ticket_type_name", "event_title"),
                             F.col("id")).alias("_t")))
    found = typed.join(tickets, "_key", "left")
    return found.select(
        "code",
        F.coalesce(F.col("_t.status") == "active", F.lit(False)).alias("valid"),
        F.when(F.col("_t").isNull(), F.lit("not_found")).alias("reason"),
        F.col("_t.status").alias("status"), F.col("_t.attendee_name").alias("attendee_name"),
        F.col("_t.ticket_type_name").alias("ticket_type_name"),
        F.col("_t.event_title").alias("event_title"))


@keyed("id", "user_id")
def user_profiles(t: Tables) -> DataFrame:
    """Public profile per account without the ban flag, with initials and joining year."""
    return t.app_users.select(
        "id", "full_name", "email", "role", "phone", "avatar_url", "bio", "organization_name",
        "is_verified", "created_at",
        F.upper(F.substring("full_name", 1, 2)).alias("initials"),
        F.year(utc_date("created_at")).alias("joined_year"))


def with_actor(t: Tables, requests: DataFrame, actor_col: str = "actor_id") -> DataFrame:
    """Requests joined to their actor's role and ban flag, with ``_known``."""
    users = t.app_users.select(F.col("id").alias(actor_col), F.col("role").alias("actor_role"),
                               F.col("is_banned").alias("actor_banned"), F.lit(True).alias("_k"))
    users = users.dropDuplicates([actor_col])
    return (requests.join(users, actor_col, "left")
            .withColumn("_known", F.coalesce("_k", F.lit(False))).drop("_k"))


def screen_actors(t: Tables, requests: DataFrame, roles: list[str] | None = None) -> DataFrame:
    """Label each distinct request 'unknown_user', 'banned', 'wrong_role' (when ``roles`` is
    given and the actor's role is not among them) or 'ok', tested in that order."""
    reqs = requests.dropDuplicates(["request_id"]).select("request_id", "actor_id")
    joined = with_actor(t, reqs)
    label = F.when(~F.col("_known"), F.lit("unknown_user")).when(
        F.coalesce("actor_banned", F.lit(False)), F.lit("banned"))
    if roles:
        label = label.when(~F.coalesce(F.col("actor_role").isin(*roles), F.lit(False)),
                           F.lit("wrong_role"))
    return joined.select("request_id", "actor_id", label.otherwise(F.lit("ok")).alias("label"))


def audit_access(t: Tables, scans: DataFrame) -> DataFrame:
    """Label each distinct check-in scan 'not_found' (no ticket for the trimmed code, or its
    event is missing), 'ok' (actor is an admin, or the organizer who owns the event) or
    'forbidden'. Ban status is not part of this rule."""
    distinct = scans.dropDuplicates(["scan_id"]).select(
        "scan_id", "actor_id", trim_space(F.col("ticket_code")).alias("code"))
    found = resolve_codes(t, distinct)
    owners = t.app_events.select(F.col("id").alias("_eid"), F.col("organizer_id").alias("_owner"),
                                 F.lit(True).alias("_event_exists")).dropDuplicates(["_eid"])
    found = found.join(owners, F.col("_t.event_id") == F.col("_eid"), "left")
    joined = with_actor(t, found)
    ok = joined["_known"] & ((F.col("actor_role") == "admin") | (
        (F.col("actor_role") == "organizer") & (F.col("_owner") == F.col("actor_id"))))
    label = (F.when(F.col("_t").isNull() | F.col("_event_exists").isNull(), F.lit("not_found"))
             .when(F.coalesce(ok, F.lit(False)), F.lit("ok")).otherwise(F.lit("forbidden")))
    return joined.select("scan_id", "actor_id", label.alias("label"))


@keyed("event_id", "event_id")
def review_feed(t: Tables) -> DataFrame:
    """Approved reviews whose reviewer exists, with reviewer name and avatar."""
    users = t.app_users.select(F.col("id").alias("user_id"), F.col("full_name").alias("user_name"),
                               "avatar_url")
    return (t.reviews.filter(F.col("is_approved")).join(users, "user_id")
            .select(F.col("id").alias("review_id"), "event_id", "user_id", "rating", "title",
                    "comment", "created_at", "user_name", "avatar_url"))


@keyed("event_id", "event_id")
def recent_reviews(t: Tables, n: int = 5) -> DataFrame:
    """The newest ``n`` approved reviews of each event, with their rank."""
    return recent_review_rows(t, n).select(
        "event_id", F.col("id").alias("review_id"), F.col("rank").cast("int").alias("rank"),
        "rating", "user_name")


def distinct_notifications(t: Tables) -> DataFrame:
    """Notifications with overlapping-export copies removed (rows equal in id are copies)."""
    return t.notifications.dropDuplicates(["id"])


def age_label(seconds: Column) -> Column:
    """Relative age: the largest unit among years (365 days), months (30 days), days, hours
    and minutes whose ratio is strictly above 1, floored and always plural; else seconds."""
    units = [(31536000, "years"), (2592000, "months"), (86400, "days"), (3600, "hours"),
             (60, "minutes")]
    label = None
    for size, name in units:
        text = F.concat(F.floor(seconds / size).cast("string"), F.lit(f" {name} ago"))
        cond = seconds > size
        label = F.when(cond, text) if label is None else label.when(cond, text)
    return label.otherwise(F.concat(seconds.cast("string"), F.lit(" seconds ago")))


@keyed("user_id", "user_id")
def notification_feed(t: Tables, as_of: str | dt.datetime, limit: int = 20,
                      offset: int = 0) -> DataFrame:
    """One inbox page per user, newest first (ties by id descending), with an age label.
    The rank filter plans as a per-partition group limit before the shuffle."""
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    clock = int(to_utc_datetime(as_of).timestamp())
    # Whole seconds of the age, not of the time: a part of a second has not passed yet.
    seconds = F.floor((F.lit(clock * 1_000_000) - F.unix_micros("created_at")) / F.lit(1_000_000))
    ranked = distinct_notifications(t).withColumn("pos", F.row_number().over(w))
    return (ranked.filter((F.col("pos") > offset) & (F.col("pos") <= offset + limit))
            .select("user_id", "id", F.col("pos").cast("int").alias("pos"), "title", "is_read",
                    age_label(seconds).alias("age")))


@keyed("user_id", "user_id")
def unread_counts(t: Tables) -> DataFrame:
    """Unread notifications per account and the badge text: NULL at 0, '9+' above 9."""
    unread = (distinct_notifications(t).filter(F.col("is_read") == F.lit(False))
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("unread")))
    out = (t.app_users.select(F.col("id").alias("user_id")).join(unread, "user_id", "left")
           .select("user_id", F.coalesce("unread", F.lit(0).cast("bigint")).alias("unread")))
    badge = (F.when(F.col("unread") == 0, F.lit(None).cast(T.StringType()))
             .when(F.col("unread") > 9, F.lit("9+")).otherwise(F.col("unread").cast("string")))
    return out.withColumn("badge", badge)


# Which table each action reads its resource from.
ACTION_RESOURCES = {
    "read_booking": "booking", "cancel_booking": "booking",
    "read_ticket": "ticket", "check_in": "ticket",
    "edit_event": "event", "publish_event": "event", "cancel_event": "event",
    "manage_tiers": "event", "feature_event": "event", "delete_event": "event",
    "delete_review": "review",
    "create_event": None,
}


def _resources(t: Tables) -> DataFrame:
    """(kind, resource_id, owner_id, event_owner_id) for bookings, tickets, events, reviews."""
    owners = t.app_events.select(F.col("id").alias("event_id"), F.col("organizer_id").alias("event_owner_id")) \
        .dropDuplicates(["event_id"])
    bookings = t.bookings.select(F.lit("booking").alias("kind"), F.col("id").alias("resource_id"),
                                 F.col("user_id").alias("owner_id"), "event_id")
    tickets = t.tickets.select(F.lit("ticket").alias("kind"), F.col("id").alias("resource_id"),
                               F.col("user_id").alias("owner_id"), "event_id")
    events = t.app_events.select(F.lit("event").alias("kind"), F.col("id").alias("resource_id"),
                                 F.col("organizer_id").alias("owner_id"), F.col("id").alias("event_id"))
    reviews = t.reviews.select(F.lit("review").alias("kind"), F.col("id").alias("resource_id"),
                               F.col("user_id").alias("owner_id"), "event_id")
    return (bookings.unionByName(tickets).unionByName(events).unionByName(reviews)
            .dropDuplicates(["kind", "resource_id"]).join(owners, "event_id", "left"))


def check_access(t: Tables, accesses: DataFrame) -> DataFrame:
    """Label each (access_id, actor_id, action, resource_id) 'not_found', 'forbidden' or 'ok'
    under the platform's ownership rules: bookings and tickets are read by their owner, an
    admin or any organizer; a booking is cancelled by its owner only; events are created by
    organizers and admins; events are edited, published, cancelled, their tiers managed and
    their tickets checked in by the event's organizer or an admin; featuring and deleting an
    event takes an admin; a review is deleted by its author or an admin. An unknown or banned
    actor is forbidden."""
    kinds = F.create_map(*[x for action, kind in ACTION_RESOURCES.items() if kind
                           for x in (F.lit(action), F.lit(kind))])
    req = accesses.withColumn("kind", kinds[F.col("action")])
    joined = with_actor(t, req.join(_resources(t), ["kind", "resource_id"], "left"))
    role = F.col("actor_role")
    admin = F.coalesce(role == "admin", F.lit(False))
    staff = F.coalesce(role.isin("organizer", "admin"), F.lit(False))
    owner = F.coalesce(F.col("owner_id") == F.col("actor_id"), F.lit(False))
    event_owner = F.coalesce(F.col("event_owner_id") == F.col("actor_id"), F.lit(False))
    action = F.col("action")
    allowed = (F.when(action.isin("read_booking", "read_ticket"), owner | staff)
               .when(action == "cancel_booking", owner)
               .when(action == "create_event", staff)
               .when(action.isin("feature_event", "delete_event"), admin)
               .when(action == "delete_review", owner | admin)
               .when(F.col("kind").isNotNull(), staff & (admin | event_owner))
               .otherwise(F.lit(False)))
    missing = F.col("kind").isNotNull() & F.col("owner_id").isNull() & F.col("event_id").isNull()
    label = (F.when(missing, F.lit("not_found"))
             .when(~F.col("_known") | F.coalesce("actor_banned", F.lit(False)), F.lit("forbidden"))
             .when(allowed, F.lit("ok")).otherwise(F.lit("forbidden")))
    return joined.select("access_id", "actor_id", "action", "resource_id", label.alias("label"))


def ticket_lookup(t: Tables, lookups: DataFrame) -> DataFrame:
    """Tickets looked up by code: one row per distinct ``scan_id`` with the ticket, its tier and
    its event if the actor may see them. Case and surrounding white space of the code don't
    matter; of several tickets with one code the lowest id counts. Outcomes: 'forbidden' (actor
    missing or banned), 'not_found', 'forbidden' (neither the holder nor staff), 'ok'."""
    asked = (lookups.dropDuplicates(["scan_id"])
             .select("scan_id", "actor_id", F.upper(trim_space(F.col("ticket_code"))).alias("code")))
    found = (t.tickets.withColumn("code", F.upper(trim_space(F.col("ticket_code"))))
             .join(asked.select("code").distinct(), "code", "left_semi")
             .join(t.ticket_types.select(F.col("id").alias("ticket_type_id"), F.col("name").alias("ticket_type_name")),
                   "ticket_type_id")
             .join(t.app_events.select(F.col("id").alias("event_id"), F.col("title").alias("event_title"),
                                       "start_datetime", "venue_name"), "event_id"))
    shown = ["status", "attendee_name", "seat_number", "ticket_type_name", "event_title", "start_datetime",
             "venue_name"]
    first = found.groupBy("code").agg(F.min_by(F.struct(F.col("id").alias("ticket_id"), "user_id", *shown), "id")
                                      .alias("ticket"))
    actors = t.app_users.select(F.col("id").alias("actor_id"), "role", F.coalesce("is_banned", F.lit(False)).alias("banned"))
    may_see = F.coalesce(F.col("role").isin("organizer", "admin"), F.lit(False)) | F.coalesce(
        F.col("ticket.user_id") == F.col("actor_id"), F.lit(False))
    outcome = (F.when(F.coalesce("banned", F.lit(True)), "forbidden").when(F.col("ticket").isNull(), "not_found")
               .when(~may_see, "forbidden").otherwise("ok"))
    return (asked.join(first, "code", "left").join(actors, "actor_id", "left").withColumn("outcome", outcome)
            .select("scan_id", "outcome", *[F.when(F.col("outcome") == "ok", F.col(f"ticket.{c}")).alias(c)
                                            for c in ["ticket_id", *shown]]))


def waitlist_positions(t: Tables) -> DataFrame:
    """Places 1, 2, 3, ... in the queue of every sold-out tier, by time of joining, then id. A user
    stands in a queue once, by the earliest row; rows for another event than the tier's are not
    in its queue, and rows without a time come last."""
    sold_out = (t.ticket_types.filter(F.coalesce("sold_quantity", F.lit(0)) >= F.col("total_quantity"))
                .select(F.col("id").alias("ticket_type_id"), "event_id"))
    joined = F.struct(F.col("joined_at").isNull().alias("late"), "joined_at", "id")
    queue = (t.waitlist.join(sold_out, ["ticket_type_id", "event_id"])
             .groupBy("ticket_type_id", "event_id", "user_id").agg(F.min(joined).alias("joined")))
    return queue_places(queue).select(
        "ticket_type_id", "event_id", "user_id", F.col("joined.joined_at").alias("joined_at"), "position")


def queue_places(queue: DataFrame) -> DataFrame:
    """Add ``position``: the place 1, 2, 3, ... in the queue of ``ticket_type_id`` by the struct
    ``joined``. However long a queue is, no task gets it whole."""
    ranked = global_rank(queue, [F.col("ticket_type_id"), F.col("joined")])
    # The rank over all queues less the one where the tier's own queue begins.
    start = ranked.groupBy("ticket_type_id").agg(F.min("rank").alias("start"))
    return ranked.join(start, "ticket_type_id").withColumn("position", F.col("rank") - F.col("start") + 1).drop("rank", "start")
