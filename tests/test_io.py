"""Exact round trips of the writers and rerun behaviour of ingest."""

import json
import os

import pytest

from boxoffice.operators import dashboards
from boxoffice.sources import io
from boxoffice.sources.schemas import STATE_TABLES
from boxoffice.sources.tables import Tables


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_write_tables_round_trip(spark, data_root, sf, tmp_path):
    t = Tables(spark, os.path.join(data_root, sf))
    where = str(tmp_path / "snapshot")
    counts = io.write_tables(t, where).collect()
    assert {r.table_name for r in counts} == set(STATE_TABLES)
    io.write_tables(t, where).collect()  # a rerun replaces, never appends
    back = io.read_written_tables(spark, where)
    for name in STATE_TABLES:
        assert back[name].schema == t[name].schema, name
        assert back[name].exceptAll(t[name]).count() == 0, name
        assert t[name].exceptAll(back[name]).count() == 0, name
    by_table = {}
    for r in counts:
        by_table[r.table_name] = by_table.get(r.table_name, 0) + r.rows_written
    assert by_table == {name: t[name].count() for name in STATE_TABLES}


def test_load_tables_rerun_replaces(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    target = str(tmp_path / "loaded")
    first = {r.table_name: r.rows_loaded for r in io.load_tables(spark, source, target).collect()}
    again = {r.table_name: r.rows_loaded for r in io.load_tables(spark, source, target).collect()}
    assert first == again and len(first) == 12
    assert first["tickets"] == Tables(spark, source).tickets.count()


def test_export_json_keeps_nulls_and_values(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    board = dashboards.organizer_dashboard(t, "2026-10-01")
    docs = {r.organizer_id: json.loads(r.doc)
            for r in io.export_json(board, "organizer_id", str(tmp_path / "json")).collect()}
    rows = {r.organizer_id: r for r in board.collect()}
    assert set(docs) == set(rows)
    some = next(k for k, r in rows.items() if r.event_performance)
    doc = docs[some]
    assert doc["total_events"] == rows[some].total_events
    assert len(doc["event_performance"]) == len(rows[some].event_performance)
    assert all("avg_rating" in e for e in doc["event_performance"])  # NULL fields are kept
    lines = [ln for f in os.listdir(tmp_path / "json") if f.endswith(".json")
             for ln in open(tmp_path / "json" / f)]
    assert len(lines) == len(rows)


def test_csv_columns_are_read_by_name(spark, tmp_path):
    # A made-up account export with a password column in the middle.
    rows = spark.createDataFrame([(1, "a@x.test", "secret", "Ann", "admin")],
                                 "id long, email string, password string, full_name string, role string")
    rows.write.option("header", True).csv(str(tmp_path / "app_users"))
    for location in (str(tmp_path), f"file://{tmp_path}"):
        got = Tables(spark, location, "csv").app_users.first()
        assert (got.id, got.email, got.full_name, got.role, got.phone) == (1, "a@x.test", "Ann", "admin", None)
