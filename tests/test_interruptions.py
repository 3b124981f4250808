"""Jobs on interruptions and the search for the nearest pole, on small histories made up for the tests."""

import datetime as dt

import numpy as np

from gridlens.plans.interruptions import (
    critical_group_causes,
    equipment_failing_together,
    group_critical_days,
    requests_during_interruptions,
)
from gridlens.plans.nearest import nearest_active_pole, nearest_places
from tests.builders import T0, order, tables

HOUR = dt.timedelta(hours=1)


def cut(number, start, hours=2.0, group=1, equipment="a", consumers=10) -> dict:
    return dict(interruption_id=number, reference_date=start, restored_at=start and start + hours * HOUR, group_id=group,
                equipment_id=equipment, consumers=consumers)


def test_a_request_is_explained_from_the_first_to_the_last_moment(spark):
    t = tables(spark, service_orders=[order(1), order(2, created_at=T0 + 3 * HOUR), order(3, consumer_id=None)],
               consumer_groups=[dict(consumer_id=100, group_id=1)],
               interruptions=[cut(7, T0), cut(7, T0), cut(8, T0 - 100 * HOUR, 101), cut(9, T0 - 2 * HOUR), cut(10, T0, group=2),
                              cut(6, T0 - HOUR, 1e5), cut(5, None), cut(None, T0)])
    found = {r.request_id: (r.group_id, r.interruptions, r.interruption_id) for r in requests_during_interruptions(t).collect()}
    assert found == {1: (1, 3, 7), 2: (1, 1, 6), 3: (None, 0, None)}
    assert requests_during_interruptions(tables(spark)).count() == 0


def test_critical_days_count_quiet_days_too(spark):
    start = dt.datetime(2025, 1, 1)
    storm = [cut(i, start + i * dt.timedelta(seconds=1)) for i in range(20)]
    steady = [cut(1000 + i, dt.datetime(2024, 7, 1) + i * dt.timedelta(days=1), group=2) for i in range(730)]
    t = tables(spark, interruptions=storm + storm[:3] + steady + [cut(5000, start + 48 * HOUR)], group_info=[dict(group_id=1, group_name="G")])
    counts = np.zeros(730)
    counts[:2] = 20, 1
    found = group_critical_days(t).collect()
    assert [(r.group_id, r.day, r.group_name, r.interruptions) for r in found] == [
        (1, dt.date(2025, 1, 1), "G", 20)]
    assert abs(found[0].threshold - counts.mean() - 3 * counts.std()) < 1e-9


def test_causes_are_ranked_with_ties_and_without_consumers(spark):
    start = dt.datetime(2026, 5, 1)
    rows = [cut(1, start, 3, equipment="b"), cut(2, start, 3, equipment="B"), cut(3, start, 1, equipment="c"), cut(3, start, 1, equipment="c"),
            cut(4, start, -1, equipment="d"), cut(5, start, group=2, consumers=None), cut(6, start, group=3)]
    t = tables(spark, interruptions=rows, watch_list=[dict(group_id=g, status=" força TAREFA\t") for g in ("1", "2.0", "x")])
    found = [tuple(r) for r in critical_group_causes(t).orderBy("group_id", "rank").collect()]
    assert found == [(1, 1, "B", 30.0, 3 / 7), (1, 2, "b", 30.0, 6 / 7), (1, 3, "c", 10.0, 1.0), (2, 1, "a", 0.0, None)]


def test_sets_of_any_size_are_counted_once_a_day(spark):
    day = dt.timedelta(days=1)
    rows = [cut(i, T0 + (i % 3) * day, equipment=e) for i in range(6) for e in ("x", "X", "y")[:3 - i % 3]] + [cut(9, T0, equipment=None)]
    frame = tables(spark, interruptions=rows)["interruptions"]
    found = [(r.equipment_ids, r.group_days) for r in equipment_failing_together(frame).collect()]
    assert found == [(["X", "x"], 2)]
    assert sorted(len(r.equipment_ids) for r in equipment_failing_together(frame, least_days=1).collect()) == [2, 2, 2, 3]
    assert equipment_failing_together(frame.limit(0)).count() == 0


def test_nearest_places_match_a_full_comparison(spark):
    rng = np.random.default_rng(8)
    # A dense town, a few far away poles and an empty country between them.
    places = np.concatenate([rng.uniform(0, 300, (800, 2)), rng.uniform(-4e5, 4e5, (12, 2)), [[1000.0, 0.0], [1000.0, 2000.0]]]).round(1)
    points = np.concatenate([rng.uniform(-500, 900, (60, 2)), rng.uniform(-9e5, 9e5, (40, 2)), [[1000.0, 1000.0]]]).round(1)
    targets = spark.createDataFrame([(i, tuple(p)) for i, p in enumerate(places.tolist())],
                                    "id long, place struct<easting: double, northing: double>")
    asked = spark.createDataFrame([(tuple(p),) for p in points.tolist() * 2], "point struct<easting: double, northing: double>")
    square = ((points[:, None] - places) ** 2).sum(2)
    found = {tuple(r.point): (r.square, r.id) for r in nearest_places(asked, targets).collect()}
    assert found == {tuple(p): (s.min(), int(s.argmin())) for p, s in zip(points.tolist(), square)}
    assert nearest_places(asked, targets.limit(0)).count() == 0 == nearest_places(asked.limit(0), targets).count()


def test_only_consumers_without_an_active_pole_get_one(spark):
    def pole(number, status, east, north=5.0) -> dict:
        return dict(pole_id=number, pole_status=status, easting=east, northing=north)
    t = tables(spark, consumers=[dict(consumer_id=c, pole_id=p) for c, p in ((1, 1), (2, 2), (2, 2), (3, 3), (4, 1), (4, 2), (5, None), (None, 2))],
               poles=[pole(1, "AT", 10.0), pole(2, "at", 40.0), pole(2, None, 13.0), pole(3, "AT", 0.0, 0.0), pole(9, "AT", 16.0)])
    assert [tuple(r) for r in nearest_active_pole(t).collect()] == [(2, 1, 3.0)]
