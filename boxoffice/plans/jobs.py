"""Catalogue of the runnable jobs: name -> function of (spark, folder of exports)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from boxoffice.plans import bookings, maintenance, nightly, notices, reports

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(reports, name)
    for name in [
        "users_by_role", "events_by_status", "events_by_category", "platform_totals",
        "daily_sales", "top_events", "monthly_revenue", "admin_dashboard",
        "events_attended", "upcoming_events", "total_spent", "favorite_category",
        "attendee_dashboard", "organizer_event_counts", "organizer_sales",
        "organizer_attendees", "event_performance", "organizer_daily_sales",
        "ticket_type_breakdown", "organizer_sales_series", "organizer_dashboard",
        "event_catalog", "featured_events", "managed_events", "event_detail",
        "ticket_availability", "event_tags", "event_cards", "rating_summary",
        "booking_history", "booking_detail", "ticket_wallet", "ticket_manifest",
        "verify_tickets", "ticket_lookup", "waitlist_positions", "user_profiles", "screen_actors", "audit_access", "review_feed",
        "recent_reviews", "notification_feed", "unread_counts", "flag_rate_limited",
    ]
}
JOBS.update({
    name: getattr(maintenance, name)
    for name in [
        "load_tables", "check_columns", "check_unique", "check_foreign_keys",
        "integrity_report", "counter_drift", "booking_consistency", "write_tables",
        "export_json", "refresh_dashboards",
    ]
})
JOBS["build_notifications"] = notices.build_notifications
JOBS.update({
    name: getattr(bookings, name)
    for name in ["validate_bookings", "allocate_inventory", "price_booking_items", "apply_coupons",
                 "adjust_counters"]
})
JOBS.update({
    name: getattr(nightly, name)
    for name in ["also_booked", "buyer_retention", "coupon_report", "merge_accounts", "notify_event_changes",
                 "notify_waitlist", "patch_events",
                 "patch_ticket_types"]
})
JOBS["erase_users"] = nightly.erase_banned_users
