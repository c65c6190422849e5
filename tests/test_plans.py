"""Physical plans of the scheduled jobs: no cartesian products or nested-loop joins, no
row-at-a-time Python, and filters and column pruning reach the scans."""

import os

import pytest

from boxoffice.operators import changes as ch
from boxoffice.plans import jobs
from boxoffice.sources.tables import Tables

READ_ONLY = [name for name in jobs.JOBS if name not in {
    "load_tables", "check_columns", "integrity_report", "write_tables", "export_json",
    "refresh_dashboards"}]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_cartesian_or_row_udf(spark, data_root, name):
    plan = physical_plan(jobs.JOBS[name](spark, os.path.join(data_root, "sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name} plans a {bad}"


def test_flagship_prunes_and_pushes_down(spark, data_root):
    plan = physical_plan(jobs.JOBS["event_performance"](spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [In(status, [completed,confirmed])" in plan
    assert "ReadSchema: struct<event_id:bigint,status:string,total_amount:decimal(10,2)>" in plan
    assert "description" not in plan


def test_one_key_is_a_pushed_filter(spark, data_root):
    from boxoffice.operators import dashboards, views
    from boxoffice.sources.tables import Tables

    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    full = dashboards.event_performance(t)
    some = full.first().organizer_id
    one = dashboards.event_performance(t, organizer_id=some)
    assert sorted(one.collect()) == sorted(full.filter(full.organizer_id == some).collect())
    assert f"EqualTo(organizer_id,{some})" in physical_plan(one)
    users = [r.user_id for r in views.booking_history(t).limit(3).collect()]
    picked = views.booking_history(t, user_id=users)
    assert {r.user_id for r in picked.collect()} == set(users)


@pytest.fixture()
def no_broadcast(spark):
    """Plans as they are where no table is small enough to go to every executor."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def sorted_joins(change) -> dict[str, int]:
    return {name: physical_plan(df).count("SortMergeJoin") for name, df in {"outcomes": change.outcomes, **change.tables}.items()}


def test_deleting_events_sorts_no_table(spark, data_root, no_broadcast):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    req = t.app_events.selectExpr("id AS event_id", "id AS seq", "organizer_id AS actor_id")
    joins = sorted_joins(ch.delete_events(t, req))
    assert joins.pop("outcomes") <= 1 and not any(joins.values()), joins


def test_cancelling_bookings_sorts_no_table(spark, data_root, no_broadcast):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    req = t.bookings.selectExpr("id AS booking_id", "id AS seq", "user_id AS actor_id")
    assert not any(sorted_joins(ch.cancel_bookings(t, req)).values())
