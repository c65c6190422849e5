"""Property tests: allocation never oversells, equals a sequential model, and does not depend
on how rows are partitioned."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boxoffice.operators import booking as bk
from boxoffice.sources.schemas import SCHEMAS
from boxoffice.sources.tables import Tables

TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
# A made-up event: two events, three tiers (one shared stock per tier).
TIERS = [(100, 10), (101, 10), (200, 20)]

requests_strategy = st.lists(
    st.tuples(st.sampled_from([10, 20]),
              st.lists(st.tuples(st.sampled_from([0, 1]), st.integers(1, 4)), min_size=1, max_size=3)),
    min_size=1, max_size=25)


def model(reqs, stock):
    left = dict(stock)
    out = {}
    for rid, (event, lines) in enumerate(reqs, start=1):
        need = {}
        for tier, q in lines:
            need[tier] = need.get(tier, 0) + q
        if all(q <= left[tier] for tier, q in need.items()):
            for tier, q in need.items():
                left[tier] -= q
            out[rid] = "ok"
        else:
            out[rid] = "sold_out"
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(requests_strategy, st.integers(1, 9), st.integers(1, 6))
def test_allocation_model_and_partitioning(spark, reqs, stock_a, partitions):
    stock = {100: stock_a, 101: 3, 200: 5}
    tiers = spark.createDataFrame([(tid, ev, stock[tid], 0, 20, True) for tid, ev in TIERS],
                                  "id long, event_id long, total_quantity int, sold_quantity int, "
                                  "max_per_booking int, is_active boolean")
    resolved = [(ev, [((100 if ev == 10 else 200) + (k if ev == 10 else 0), q) for k, q in lines])
                for ev, lines in reqs]
    rows = [(i, i, TS, 1, "c", ev, [(tier, q) for tier, q in lines],
             [("n", "e")] * sum(q for _, q in lines), None, "card")
            for i, (ev, lines) in enumerate(resolved, start=1)]
    valid = spark.createDataFrame(rows, SCHEMAS["booking_requests"]).repartition(partitions)
    t = Tables.of(spark, {"ticket_types": tiers})
    got = {r.request_id: r.outcome for r in bk.allocate_inventory(t, valid).collect()}
    assert got == model(resolved, stock)
    taken = {}
    for rid, (_, lines) in enumerate(resolved, start=1):
        if got[rid] == "ok":
            for tier, q in lines:
                taken[tier] = taken.get(tier, 0) + q
    assert all(taken.get(tier, 0) <= stock[tier] for tier in stock)
    assert valid.filter(F.col("request_id") > 0).count() == len(rows)
