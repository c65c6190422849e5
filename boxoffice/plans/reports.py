"""Scheduled read-only reports: each job takes a session and the folder of table exports
and returns its result as a DataFrame, at the reporting clock of the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxoffice.operators import catalog as cat
from boxoffice.operators import dashboards as dash
from boxoffice.operators import views
from boxoffice.plans.runtime import REPORT_CLOCK
from boxoffice.streaming import jobs as streams
from boxoffice.sources.tables import Tables


def users_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return dash.users_by_role(Tables(spark, folder))


def events_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return dash.events_by_status(Tables(spark, folder))


def events_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return dash.events_by_category(Tables(spark, folder))


def platform_totals(spark: SparkSession, folder: str) -> DataFrame:
    return dash.platform_totals(Tables(spark, folder))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return dash.daily_sales(Tables(spark, folder), REPORT_CLOCK, days=30)


def top_events(spark: SparkSession, folder: str) -> DataFrame:
    return dash.top_events(Tables(spark, folder), n=5)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return dash.monthly_revenue(Tables(spark, folder), REPORT_CLOCK, months=6)


def admin_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return dash.admin_dashboard(Tables(spark, folder), REPORT_CLOCK)


def events_attended(spark: SparkSession, folder: str) -> DataFrame:
    return dash.events_attended(Tables(spark, folder))


def upcoming_events(spark: SparkSession, folder: str) -> DataFrame:
    return dash.upcoming_events(Tables(spark, folder), REPORT_CLOCK)


def total_spent(spark: SparkSession, folder: str) -> DataFrame:
    return dash.total_spent(Tables(spark, folder))


def favorite_category(spark: SparkSession, folder: str) -> DataFrame:
    return dash.favorite_category(Tables(spark, folder))


def attendee_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return dash.attendee_dashboard(Tables(spark, folder), REPORT_CLOCK)


def organizer_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return dash.organizer_event_counts(Tables(spark, folder))


def organizer_sales(spark: SparkSession, folder: str) -> DataFrame:
    return dash.organizer_sales(Tables(spark, folder))


def organizer_attendees(spark: SparkSession, folder: str) -> DataFrame:
    return dash.organizer_attendees(Tables(spark, folder))


def event_performance(spark: SparkSession, folder: str) -> DataFrame:
    return dash.event_performance(Tables(spark, folder))


def organizer_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return dash.organizer_daily_sales(Tables(spark, folder), REPORT_CLOCK, days=30)


def ticket_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return dash.ticket_type_breakdown(Tables(spark, folder))


def organizer_sales_series(spark: SparkSession, folder: str) -> DataFrame:
    return dash.organizer_sales_series(Tables(spark, folder), REPORT_CLOCK)


def organizer_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return dash.organizer_dashboard(Tables(spark, folder), REPORT_CLOCK)


# ---------------------------------------------------------------- catalog


def event_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return cat.event_catalog(Tables(spark, folder)).select(*cat.CATALOG_COLUMNS)


def featured_events(spark: SparkSession, folder: str) -> DataFrame:
    return cat.featured_events(Tables(spark, folder), REPORT_CLOCK, n=6)


def managed_events(spark: SparkSession, folder: str) -> DataFrame:
    return cat.managed_events(Tables(spark, folder))


def event_detail(spark: SparkSession, folder: str) -> DataFrame:
    return cat.event_detail(Tables(spark, folder))


def ticket_availability(spark: SparkSession, folder: str) -> DataFrame:
    return cat.ticket_availability(Tables(spark, folder))


def event_tags(spark: SparkSession, folder: str) -> DataFrame:
    return cat.event_tags(Tables(spark, folder))


def event_cards(spark: SparkSession, folder: str) -> DataFrame:
    return cat.event_cards(Tables(spark, folder), REPORT_CLOCK)


def rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cat.rating_summary(Tables(spark, folder))


# ---------------------------------------------------------------- views


def booking_history(spark: SparkSession, folder: str) -> DataFrame:
    return views.booking_history(Tables(spark, folder))


def booking_detail(spark: SparkSession, folder: str) -> DataFrame:
    return views.booking_detail(Tables(spark, folder))


def ticket_wallet(spark: SparkSession, folder: str) -> DataFrame:
    return views.ticket_wallet(Tables(spark, folder))


def ticket_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return views.ticket_manifest(Tables(spark, folder))


def verify_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Verify every code typed at the doors."""
    t = Tables(spark, folder)
    return views.verify_tickets(t, t.ticket_scans)


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return views.user_profiles(Tables(spark, folder))


def screen_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Screen the actor of every booking request (booking needs no role)."""
    t = Tables(spark, folder)
    return views.screen_actors(t, t.booking_requests)


def audit_access(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every door scan against the check-in ownership rule."""
    t = Tables(spark, folder)
    return views.audit_access(t, t.ticket_scans)


def review_feed(spark: SparkSession, folder: str) -> DataFrame:
    return views.review_feed(Tables(spark, folder))


def recent_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return views.recent_reviews(Tables(spark, folder), n=5)


def notification_feed(spark: SparkSession, folder: str) -> DataFrame:
    return views.notification_feed(Tables(spark, folder), REPORT_CLOCK, limit=20, offset=0)


def unread_counts(spark: SparkSession, folder: str) -> DataFrame:
    return views.unread_counts(Tables(spark, folder))


# ---------------------------------------------------------------- request log


def flag_rate_limited(spark: SparkSession, folder: str) -> DataFrame:
    """Per client and fifteen-minute window: booking requests and door scans, and how many
    fall beyond 200."""
    t = Tables(spark, folder)
    return streams.flag_rate_limited(streams.request_log(t), window_seconds=900, limit=200)


def ticket_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every door scan as a lookup of its ticket by the scanning account."""
    t = Tables(spark, folder)
    return views.ticket_lookup(t, t.ticket_scans)


def waitlist_positions(spark: SparkSession, folder: str) -> DataFrame:
    return views.waitlist_positions(Tables(spark, folder))
