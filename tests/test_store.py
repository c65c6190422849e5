"""Monthly tables: merges touch only changed months, and totals of these equal a full count."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxoffice.plans import monthly
from boxoffice.sources import store as store_module
from boxoffice.sources.schemas import SCHEMAS
from boxoffice.sources.store import MonthStore, load_months, merge_export


def booking(spark, *rows):
    """Made-up bookings: (id, event, month or None, status, amount)."""
    at = lambda m: m and dt.datetime(2026, m, 3, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, e, at(m), s, a) for i, e, m, s, a in rows],
                                 "id long, event_id long, created_at timestamp, status string, total_amount int")


@pytest.fixture()
def store(spark, tmp_path):
    store = MonthStore(spark, str(tmp_path))
    load_months(store, "bookings", booking(
        spark, (1, 10, 1, "confirmed", 5), (2, 10, 2, "confirmed", 7), (2, 10, 2, "confirmed", 7), (3, 11, 3, "confirmed", 9), (4, 10, None, "pending", 1)))
    return store


def test_only_changed_months_are_rewritten(spark, store):
    before = store.months("bookings")
    old = store.read("bookings", SCHEMAS["bookings"])
    # Row 2 changes, row 3 moves to another month, row 1 comes as it was, row 5 is new.
    export = booking(spark, (1, 10, 1, "confirmed", 5), (2, 10, 2, "cancelled", 7), (3, 11, 4, "confirmed", 9), (5, 11, 2, "confirmed", 2),
                     (5, 11, 2, "confirmed", 2))
    report, months = merge_export(store, "bookings", export)
    assert sorted(months) == ["2026-02", "2026-03", "2026-04"]
    assert {r.month: tuple(r)[2:] for r in report.collect()} == {
        "2026-01": (0, 0, 1), "2026-02": (1, 1, 0), "2026-04": (0, 1, 0), None: (0, 0, 1)}
    after = store.months("bookings")
    assert {m for m in before if after.get(m) == before[m]} == {"2026-01", "undated"} and "2026-03" not in after
    now = store.read("bookings", SCHEMAS["bookings"])
    assert {(r.id, r.status) for r in now.collect()} == {
        (1, "confirmed"), (2, "cancelled"), (3, "confirmed"), (4, "pending"), (5, "confirmed")} and now.count() == 5
    assert old.count() == 4  # who read before the merge goes on with what was there
    report, months = merge_export(store, "bookings", export)
    assert months == [] and store.months("bookings") == after
    assert report.agg(F.sum("added") + F.sum("changed")).first()[0] == 0


def test_an_interrupted_merge_changes_nothing(spark, store, monkeypatch):
    before = store.months("bookings")
    export = booking(spark, (2, 10, 2, "cancelled", 7))

    def lost(*_):
        raise OSError("lost after the rows were written, before the manifest was")

    with monkeypatch.context() as patch:
        patch.setattr(store_module, "bytearray", lost, raising=False)
        with pytest.raises(OSError):
            merge_export(store, "bookings", export)
    assert store.months("bookings") == before
    merge_export(store, "bookings", export)
    assert store.read("bookings", SCHEMAS["bookings"]).filter("id = 2").first().status == "cancelled"


def test_totals_of_changed_months_equal_a_full_count(spark, store):
    events = spark.createDataFrame([(10, 1), (11, 2)], "id long, organizer_id long")
    tickets = booking(spark, (1, 10, 1, "used", 0), (2, 11, 3, "cancelled", 0), (3, 99, 1, "active", 0)).drop("total_amount")
    load_months(store, "tickets", tickets)
    first = monthly.refresh_month_totals(store, events)
    assert sorted(map(tuple, first.collect())) == [
        (1, "2026-01", 1, 5, 1, False), (1, "2026-02", 1, 7, 0, False), (2, "2026-03", 1, 9, 0, False)]
    _, months = monthly.merge_exports(store, {"bookings": booking(spark, (2, 10, 2, "cancelled", 7), (3, 11, 3, "confirmed", 8))})
    second = monthly.refresh_month_totals(store, events, months)
    assert sorted(map(tuple, second.collect())) == [(1, "2026-01", 1, 5, 1, False), (2, "2026-03", 1, 8, 0, True)]
    again = monthly.refresh_month_totals(store, events, months)
    full = monthly.month_totals(events, *(store.read(x, SCHEMAS[x]) for x in ("bookings", "tickets")))
    assert sorted(map(tuple, again.drop("restated").collect())) == sorted(map(tuple, full.select(*monthly.TOTALS.names).collect()))
    assert again.filter("restated").isEmpty()
