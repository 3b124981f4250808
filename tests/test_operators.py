"""Operators: latest row per key, repeats, global ranks, lookups and flags."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlens.operators import global_rank, keep_repeated, latest_per_key, membership_flag
from gridlens.operators.windows import latest_ties_per_key
from gridlens.plans.extract import latest_orders
from tests.builders import T0, frame, order, order_tuple


def test_latest_completion_wins(spark):
    rows = [order(1, completed_at=dt.datetime(2025, 1, 2)), order(1, order_seq=2, completed_at=dt.datetime(2025, 1, 5)),
            order(1, order_seq=3, completed_at=None)]
    got = latest_orders(frame(spark, "service_orders", rows)).collect()
    assert len(got) == 1 and got[0]["order_seq"] == 2


def test_latest_creation_breaks_null_completion_ties(spark):
    rows = [order(1, created_at=dt.datetime(2025, 1, 1)), order(1, order_seq=2, created_at=dt.datetime(2025, 1, 3))]
    got = latest_orders(frame(spark, "service_orders", rows)).collect()
    assert got[0]["order_seq"] == 2


def test_latest_is_stable_under_repartitioning(spark):
    rnd = random.Random(7)
    rows = [order(rnd.randrange(30), order_seq=rnd.randrange(3), cpu_code=rnd.randrange(2),
                  completed_at=rnd.choice([None, T0, dt.datetime(2025, 5, 1)]),
                  created_by=rnd.choice([None, "SYS", "C1"])) for _ in range(300)]
    df = frame(spark, "service_orders", rows)
    a = sorted(map(tuple, latest_orders(df).collect()), key=str)
    b = sorted(map(tuple, latest_orders(df.repartition(7)).collect()), key=str)
    assert a == b


def test_keep_repeated_exact_match(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "A"), (4, "a "), (5, None), (6, None)], "id int, d string")
    got = sorted(r["id"] for r in keep_repeated(df, "d").collect())
    assert got == [1, 2]
    once = keep_repeated(df, "d")
    assert sorted(map(tuple, keep_repeated(once, "d").collect())) == sorted(map(tuple, once.collect()))


def test_keep_repeated_counts(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "id int, d string")
    got = sorted(map(tuple, keep_repeated(df, "d", "n").collect()))
    assert got == [(1, "x", 2), (1, "x", 2)]


def _brute_rank(values, key):
    keys = [key(v) for v in values]
    return [1 + sum(1 for k2 in keys if k2 < k) for k in keys]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.one_of(st.none(), st.integers(0, 3))),
                min_size=1, max_size=40))
def test_global_rank_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "a int, b int")
    got = global_rank(df, [("a", True), ("b", True)], partitions=3).collect()

    def key(v):  # descending, nulls last
        a, b = v
        return ((a is None), -(a or 0), (b is None), -(b or 0))

    expected = sorted(zip(rows, _brute_rank(rows, key)), key=str)
    assert sorted(((tuple(r)[:2], r["rank"]) for r in got), key=str) == expected


def test_membership_flag_keeps_rows(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (2,)], "g long")
    members = spark.createDataFrame([(2,), (2,), (None,)], "m long")
    got = sorted((r["g"] is None, r["g"], r["f"]) for r in membership_flag(df, "g", members, "m", "f").collect())
    assert got == [(False, 1, False), (False, 2, True), (False, 2, True), (True, None, False)]


def test_latest_per_key_generic(spark):
    df = spark.createDataFrame([(1, None), (1, 3), (2, None)], "k int, v int")
    got = sorted(map(tuple, latest_per_key(df, ["k"], ["v"]).collect()), key=str)
    assert got == [(1, 3), (2, None)]


def test_rows_that_tie_for_the_latest_all_stay(spark):
    df = spark.createDataFrame([(1, 3, "a"), (1, 3, "b"), (1, 2, "c"), (1, None, "d"), (2, None, "e"), (None, 1, "f")],
                               "k int, v int, w string")
    assert sorted(r["w"] for r in latest_ties_per_key(df, ["k"], ["v"]).collect()) == ["a", "b", "e", "f"]


def test_order_tuple_helper():
    assert order_tuple(order(5))[0] == 5


def test_skew_safe_join_equals_plain_join(spark):
    from gridlens.operators.joins import left_join, skew_safe_left_join
    rnd = random.Random(3)
    left = spark.createDataFrame([(i, rnd.choice([1, 1, 1, 1, 2, 3, None, 9])) for i in range(400)], "id int, k long")
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n")], "rk long, v string")
    got = sorted(map(tuple, skew_safe_left_join(left, dim, "k", "rk").collect()), key=str)
    want = sorted(map(tuple, left_join(left, dim, [("k", "rk")]).collect()), key=str)
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(["E1", "E2", "E3", "e1"])), min_size=0, max_size=30),
       st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["E1", "E2", "E4"])),
                          st.sampled_from(["PT", "CH", "JP", None]),
                          st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))), max_size=20))
def test_lookups_preserve_row_count(spark, codes, facts):
    from gridlens.plans.outages import attach_outage_impact, equipment_impact
    from tests.builders import frame as build

    req = spark.createDataFrame([(c,) for c in codes], "equipment_id string")
    o = build(spark, "outages", [dict(reference_date=dt.datetime(2026, 5, 1), outage_type="ACIDENTAL",
                                      network_area="REDE", equipment_id=e, equipment_type=k, net_ci=v)
                                 for e, k, v in facts])
    out = attach_outage_impact(req, equipment_impact(o))
    assert out.count() == len(codes)
    assert all((r["net_ci"] is None) == (r["equipment_id"] is None) for r in out.collect())
    members = spark.createDataFrame([(e,) for e, _, _ in facts], "m string")
    assert membership_flag(req, "equipment_id", members, "m", "f").count() == len(codes)


def test_rows_of_a_busy_key_are_dealt_over_tasks(spark, split_joins):
    from gridlens.operators.joins import busy_keys, left_join, skew_safe_left_join

    left = spark.range(4000).selectExpr("id", "CASE WHEN id % 4 > 0 THEN 7 WHEN id % 8 > 0 THEN id END AS k")
    dim = spark.createDataFrame([(7, "a"), (7, "b"), (4, "c"), (None, "d")], "rk long, v string")
    busy = busy_keys(left, "k", 100)
    assert [tuple(r) for r in busy.collect()] == [(7, 30)]
    joined = skew_safe_left_join(left, dim, "k", "rk", busy)
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(
        map(tuple, left_join(left, dim, [("k", "rk")]).collect()), key=str)
    rows = joined.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in rows) < 3000
