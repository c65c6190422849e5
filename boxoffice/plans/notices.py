"""Inbox rendering job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxoffice.operators.notifications import build_notifications as render
from boxoffice.sources.tables import Tables

# Product name shown in welcome messages.
BRAND = "SHOWPASS"


def build_notifications(spark: SparkSession, folder: str, brand: str = BRAND) -> DataFrame:
    """Messages for confirmed and cancelled bookings and for every account."""
    return render(Tables(spark, folder), brand)
