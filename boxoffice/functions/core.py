"""Business predicates, exact decimal arithmetic and UTC calendar helpers."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Booking statuses that count as sales in every dashboard. 'completed' is not a legal booking
# status, but the reports have always accepted it, so both stay in this one predicate.
COUNTED_STATUSES = ["confirmed", "completed"]
# Booking statuses that still hold seats and can be cancelled.
OPEN_STATUSES = ["pending", "confirmed"]
# Roles allowed to run events.
STAFF_ROLES = ["organizer", "admin"]
# Ticket statuses that count as attendees on the organizer dashboard.
ATTENDEE_TICKET_STATUSES = ["active", "used"]


def counted(status: Column | str = "status") -> Column:
    """A booking that counts as a sale."""
    return _col(status).isin(*COUNTED_STATUSES)


def is_staff(role: Column | str = "role") -> Column:
    return _col(role).isin(*STAFF_ROLES)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_utc_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A clock value as an aware UTC datetime ('2026-10-01', '2026-10-01 00:00:00' or a datetime)."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    text = value.strip().replace("T", " ").removesuffix("Z").removesuffix(" UTC")
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def as_timestamp(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp literal for a UTC clock value, independent of the session time zone."""
    return F.lit(to_utc_datetime(value)).cast(T.TimestampType())


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_day_start(ts: Column | str) -> Column:
    """Midnight UTC of the day holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 86400) * 86400)


def utc_month(ts: Column | str) -> Column:
    """'yyyy-MM' label of the UTC month holding ``ts``."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def lookback_start(as_of: str | dt.datetime, days: int = 0, months: int = 0) -> dt.datetime:
    """Midnight UTC of as_of's date minus ``days`` days or ``months`` calendar months (day
    clamped to month end)."""
    clock = to_utc_datetime(as_of)
    day = clock.date() - dt.timedelta(days=days)
    if months:
        total = day.year * 12 + (day.month - 1) - months
        year, month = divmod(total, 12)
        month += 1
        last = calendar.monthrange(year, month)[1]
        day = dt.date(year, month, min(day.day, last))
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def decimal_mean(rating: Column | str) -> Column:
    """Exact mean of an integer column to four decimals, rounded half up: decimal(14,4)."""
    return F.avg(_col(rating).cast(T.DecimalType(10, 0)))


def money_sum(amount: Column | str) -> Column:
    """Sum of a decimal(10,2) money column: decimal(20,2)."""
    return F.sum(_col(amount)).cast(T.DecimalType(20, 2))



def attendance_rate(attended: Column | str, total: Column | str) -> Column:
    """Percent of tickets used, to one decimal half up; 0.0 with no tickets."""
    num = _col(attended).cast(T.DecimalType(20, 0)) * F.lit(100)
    rate = F.try_divide(num, _col(total).cast(T.DecimalType(20, 0)))
    return F.coalesce(F.round(rate, 1), F.lit(0)).cast(T.DecimalType(5, 1))


def nonempty(c: Column | str) -> Column:
    """Present and not the empty string (the source treats '' as missing)."""
    return _col(c).isNotNull() & (_col(c).cast("string") != F.lit(""))



def base36(n: Column | str, width: int = 6) -> Column:
    """Upper-case base 36 of a non-negative integer, left-padded with zeros to ``width``."""
    digits = F.upper(F.conv(_col(n).cast("string"), 10, 36))
    return F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)
