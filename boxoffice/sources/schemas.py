"""Declared schemas and constraint specs of the ticketing tables.

Spark file sources enforce no keys, enums or NOT NULL rules, so the rules of the
operational database are stated here once and checked by jobs in
:mod:`boxoffice.operators.integrity`.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampType()
MONEY = T.DecimalType(10, 2)
COORD = T.DecimalType(10, 7)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ITEM = _struct(("ticket_type_id", LONG), ("quantity", INT))
ATTENDEE = _struct(("name", STR), ("email", STR))

SCHEMAS: dict[str, T.StructType] = {
    "app_users": _struct(
        ("id", LONG), ("full_name", STR), ("email", STR), ("role", STR), ("phone", STR),
        ("avatar_url", STR), ("bio", STR), ("organization_name", STR),
        ("organization_logo", STR), ("is_verified", BOOL), ("is_banned", BOOL),
        ("total_points", INT), ("created_at", TS),
    ),
    "app_events": _struct(
        ("id", LONG), ("slug", STR), ("title", STR), ("tagline", STR), ("description", STR),
        ("category", STR), ("format", STR), ("status", STR), ("banner_url", STR),
        ("venue_name", STR), ("venue_address", STR), ("venue_city", STR),
        ("venue_lat", COORD), ("venue_lng", COORD), ("virtual_link", STR),
        ("start_datetime", TS), ("end_datetime", TS), ("registration_deadline", TS),
        ("organizer_id", LONG), ("is_featured", BOOL), ("min_age", INT), ("tags", STR),
        ("created_at", TS), ("updated_at", TS),
    ),
    "ticket_types": _struct(
        ("id", LONG), ("event_id", LONG), ("name", STR), ("description", STR),
        ("price", MONEY), ("total_quantity", INT), ("sold_quantity", INT),
        ("max_per_booking", INT), ("sale_start", TS), ("sale_end", TS), ("perks", STR),
        ("color", STR), ("is_active", BOOL),
    ),
    "bookings": _struct(
        ("id", LONG), ("booking_ref", STR), ("user_id", LONG), ("event_id", LONG),
        ("status", STR), ("total_amount", MONEY), ("payment_method", STR),
        ("payment_status", STR), ("coupon_code", STR), ("discount_amount", MONEY),
        ("notes", STR), ("created_at", TS), ("updated_at", TS),
    ),
    "booking_items": _struct(
        ("id", LONG), ("booking_id", LONG), ("ticket_type_id", LONG), ("quantity", INT),
        ("unit_price", MONEY), ("subtotal", MONEY),
    ),
    "tickets": _struct(
        ("id", LONG), ("ticket_code", STR), ("booking_id", LONG), ("ticket_type_id", LONG),
        ("user_id", LONG), ("event_id", LONG), ("attendee_name", STR),
        ("attendee_email", STR), ("qr_code_url", STR), ("status", STR),
        ("checked_in_at", TS), ("checked_in_by", LONG), ("seat_number", STR),
        ("created_at", TS),
    ),
    "coupons": _struct(
        ("id", LONG), ("code", STR), ("event_id", LONG), ("discount_type", STR),
        ("discount_value", MONEY), ("max_uses", INT), ("used_count", INT),
        ("valid_from", TS), ("valid_until", TS), ("min_booking_amount", MONEY),
        ("created_by", LONG), ("is_active", BOOL),
    ),
    "reviews": _struct(
        ("id", LONG), ("user_id", LONG), ("event_id", LONG), ("rating", INT), ("title", STR),
        ("comment", STR), ("is_approved", BOOL), ("created_at", TS),
    ),
    "notifications": _struct(
        ("id", LONG), ("user_id", LONG), ("title", STR), ("message", STR), ("type", STR),
        ("icon", STR), ("link", STR), ("is_read", BOOL), ("created_at", TS),
    ),
    "saved_events": _struct(("id", LONG), ("user_id", LONG), ("event_id", LONG), ("saved_at", TS)),
    "booking_requests": _struct(
        ("request_id", LONG), ("seq", LONG), ("requested_at", TS), ("actor_id", LONG),
        ("client", STR), ("event_id", LONG), ("items", T.ArrayType(ITEM)),
        ("attendees", T.ArrayType(ATTENDEE)), ("coupon_code", STR), ("payment_method", STR),
    ),
    "ticket_scans": _struct(
        ("scan_id", LONG), ("seq", LONG), ("scanned_at", TS), ("actor_id", LONG),
        ("client", STR), ("ticket_code", STR),
    ),
    "waitlist": _struct(
        ("id", LONG), ("user_id", LONG), ("event_id", LONG), ("ticket_type_id", LONG),
        ("joined_at", TS), ("notified", BOOL),
    ),
    "event_edits": _struct(
        ("request_id", LONG), ("seq", LONG), ("requested_at", TS), ("actor_id", LONG), ("event_id", LONG),
        ("set_fields", T.ArrayType(STR)), ("title", STR), ("tagline", STR), ("description", STR),
        ("category", STR), ("format", STR), ("venue_name", STR), ("venue_address", STR), ("venue_city", STR),
        ("virtual_link", STR), ("start_datetime", TS), ("end_datetime", TS), ("registration_deadline", TS),
        ("min_age", INT), ("tags", STR),
    ),
    "tier_edits": _struct(
        ("request_id", LONG), ("seq", LONG), ("requested_at", TS), ("actor_id", LONG), ("event_id", LONG),
        ("ticket_type_id", LONG), ("set_fields", T.ArrayType(STR)), ("name", STR), ("description", STR),
        ("price", MONEY), ("total_quantity", INT), ("max_per_booking", INT), ("sale_start", TS), ("sale_end", TS),
        ("perks", T.ArrayType(STR)), ("color", STR), ("is_active", BOOL),
    ),
}

# The ten tables of the operational database; the last two are raw request feeds.
STATE_TABLES = [
    "app_users", "app_events", "ticket_types", "bookings", "booking_items", "tickets",
    "coupons", "reviews", "notifications", "saved_events",
]
FEED_TABLES = ["booking_requests", "ticket_scans"]
ALL_TABLES = STATE_TABLES + FEED_TABLES

# Columns that hold credentials in account exports and never enter a table.
CREDENTIAL_COLUMNS = ["password", "password_hash"]

# Columns the database declares NOT NULL, per table.
NOT_NULL: dict[str, list[str]] = {
    "app_users": ["email", "full_name", "id"],
    "app_events": ["category", "description", "end_datetime", "id", "organizer_id", "slug",
                   "start_datetime", "title"],
    "ticket_types": ["event_id", "id", "name", "price", "total_quantity"],
    "bookings": ["booking_ref", "event_id", "id", "total_amount", "user_id"],
    "booking_items": ["booking_id", "id", "quantity", "subtotal", "ticket_type_id", "unit_price"],
    "tickets": ["attendee_email", "attendee_name", "booking_id", "event_id", "id", "ticket_code",
                "ticket_type_id", "user_id"],
    "coupons": ["code", "created_by", "discount_type", "discount_value", "id"],
    "reviews": ["event_id", "id", "rating", "user_id"],
    "notifications": ["id", "message", "title", "user_id"],
    "saved_events": ["event_id", "id", "user_id"],
}

# Enumerated columns and their legal values, as declared by the database.
DOMAINS: dict[str, dict[str, list[str]]] = {
    "app_users": {"role": ["admin", "organizer", "attendee"]},
    "app_events": {
        "category": ["concert", "conference", "workshop", "sports", "festival", "networking",
                     "webinar", "exhibition", "comedy", "other"],
        "format": ["in-person", "virtual", "hybrid"],
        "status": ["draft", "published", "cancelled", "completed"],
    },
    "bookings": {
        "status": ["pending", "confirmed", "cancelled", "refund_requested", "refunded"],
        "payment_method": ["card", "upi", "wallet", "free"],
        "payment_status": ["pending", "paid", "failed", "refunded"],
    },
    "tickets": {"status": ["active", "used", "cancelled", "transferred"]},
    "coupons": {"discount_type": ["percent", "flat"]},
    "notifications": {"type": ["booking", "event", "ticket", "system", "reminder", "refund"]},
}

# Declared character limits of text columns.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "app_users": {"full_name": 100, "email": 150, "phone": 20, "avatar_url": 255, "organization_name": 150,
                  "organization_logo": 255},
    "app_events": {"slug": 250, "title": 200, "tagline": 300, "banner_url": 255, "venue_name": 200, "venue_city": 100,
                   "virtual_link": 500, "tags": 500},
    "ticket_types": {"name": 100, "color": 20},
    "bookings": {"booking_ref": 20, "coupon_code": 50},
    "tickets": {"ticket_code": 50, "attendee_name": 100, "attendee_email": 150,
                "qr_code_url": 500, "seat_number": 20},
    "coupons": {"code": 50},
    "reviews": {"title": 200},
    "notifications": {"title": 200, "icon": 10, "link": 500},
}

# Inclusive value ranges (the database's CHECK constraints).
RANGES: dict[str, dict[str, tuple[int, int]]] = {"reviews": {"rating": (1, 5)}}

# Unique keys besides the id: text keys compare case-insensitively; tuples are composite.
UNIQUE_TEXT_KEYS: dict[str, list[str]] = {
    "app_users": ["email"],
    "app_events": ["slug"],
    "bookings": ["booking_ref"],
    "tickets": ["ticket_code"],
    "coupons": ["code"],
}
UNIQUE_PAIR_KEYS: dict[str, list[tuple[str, str]]] = {
    "reviews": [("user_id", "event_id")],
    "saved_events": [("user_id", "event_id")],
}

# Foreign keys: (child table, column, parent table). The parent column is always id.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("app_events", "organizer_id", "app_users"),
    ("bookings", "user_id", "app_users"),
    ("tickets", "user_id", "app_users"),
    ("coupons", "created_by", "app_users"),
    ("reviews", "user_id", "app_users"),
    ("notifications", "user_id", "app_users"),
    ("saved_events", "user_id", "app_users"),
    ("ticket_types", "event_id", "app_events"),
    ("bookings", "event_id", "app_events"),
    ("tickets", "event_id", "app_events"),
    ("coupons", "event_id", "app_events"),
    ("reviews", "event_id", "app_events"),
    ("saved_events", "event_id", "app_events"),
    ("tickets", "booking_id", "bookings"),
    ("booking_items", "booking_id", "bookings"),
    ("tickets", "ticket_type_id", "ticket_types"),
    ("booking_items", "ticket_type_id", "ticket_types"),
]

# Declared column defaults, applied to absent columns of incoming rows. Times of creation and
# change default to the time of the load.
DEFAULTS: dict[str, dict[str, object]] = {
    "app_users": {"role": "attendee", "is_verified": False, "is_banned": False, "total_points": 0},
    "app_events": {"format": "in-person", "status": "draft", "is_featured": False, "min_age": 0},
    "ticket_types": {"price": 0, "sold_quantity": 0, "max_per_booking": 10, "color": "#7c3aed", "is_active": True},
    "bookings": {"status": "pending", "payment_method": "free", "payment_status": "pending", "discount_amount": 0},
    "tickets": {"status": "active"},
    "coupons": {"max_uses": 100, "used_count": 0, "min_booking_amount": 0, "is_active": True},
    "reviews": {"is_approved": True},
    "notifications": {"type": "system", "icon": "🔔", "is_read": False},
    "waitlist": {"notified": False},
}
LOAD_TIMES = ["created_at", "updated_at", "saved_at", "joined_at"]

# Dated fact tables, written split by creation month.
DATED_FACTS = {"bookings": "created_at", "tickets": "created_at", "notifications": "created_at"}


def id_column(table: str) -> str:
    """First column of a table: its row identifier."""
    return SCHEMAS[table].fields[0].name
