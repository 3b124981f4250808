"""Hand-written histories of failures, visits and groups. All rows are made up for the tests."""

import datetime as dt

import pytest

from gridlens import jobs
from gridlens.plans import history, repairs, visits
from tests.builders import T0, frame, order, tables

FORECAST = dt.datetime(2026, 4, 2)


def hours(n: float) -> dt.timedelta:
    return dt.timedelta(hours=n)


def outage(equipment: str, at: dt.datetime, net_ci: float | None = 1.0, kind: str = "CH") -> dict:
    return dict(reference_date=at, outage_type="ACIDENTAL", network_area="REDE", equipment_type=kind,
                equipment_id=equipment, net_ci=None if net_ci is None else float(net_ci))


def test_visits_over_midnight_nested_and_signed_off_twice(spark):
    def start(seq: int, at: dt.datetime) -> dict:
        return dict(request_id=1, cpu_code=1, order_seq=seq, crew_id=9, service_started_at=at)

    def end(seq: int, at: dt.datetime) -> dict:
        return dict(request_id=1, cpu_code=1, order_seq=seq, crew_id=9, service_ended_at=at)

    noon = dt.datetime(2025, 3, 8, 12)
    starts = [start(1, noon), start(2, noon + hours(1)), start(3, noon + hours(11)), start(4, noon), start(5, noon)]
    # Order 2 lies inside order 1, order 3 lasts past two midnights, order 4 ended before it began, order 5 at once.
    ends = [end(1, noon + hours(5)), end(1, noon + hours(2)), end(1, noon - hours(1)), end(2, noon + hours(1.5)),
            end(3, noon + hours(36.5)), end(4, noon - hours(1)), end(5, noon)]
    found = visits.time_on_site(visits.crew_visits(frame(spark, "order_resources", starts * 2), frame(spark, "service_ends", ends)))
    assert sorted((r.day.day, r.orders, r.hours) for r in found.collect()) == [(8, 3, 3.0), (9, 1, 24.0), (10, 1, 0.5)]


def test_repair_effect_counts_the_bounds_exactly(spark):
    done, period, tick = T0 + hours(50), dt.timedelta(days=90), dt.timedelta(microseconds=1)
    code = "81234ABCDE"
    facts = [outage(code, T0 - period - tick, 1), outage(code, T0 - period, 2), outage(code, T0 - tick, 4), outage(code, T0, 8),
             outage(code, done - tick, 16), outage(code, done, 32), outage(code, done + period - tick, 64),
             outage(code, done + period, 128), outage(code, T0 - hours(5), 1000, "PT"), outage("89999ZZZZZ", T0 - hours(9), 0.1, "PT")]
    notes = [dict(request_id=i, cpu_code=1, order_seq=1, description=f"x {c} y") for i, c in ((1, code), (2, "89999ZZZZZ"), (3, "none"))]
    t = tables(spark, service_orders=[order(i, completed_at=done) for i in (1, 2, 3)], order_notes=notes, outages=facts)
    found = {r.request_id: (r.impact_before, r.impact_after) for r in repairs.request_repair_effect(t).collect()}
    assert found == {1: (6.0, 96.0), 2: (0.1, 0.0)}


def test_group_at_creation_follows_the_history(spark, split_joins):
    groups = [dict(consumer_id=1, group_id=10, valid_to=T0), dict(consumer_id=1, group_id=11, valid_to=T0 + hours(1)),
              dict(consumer_id=1, group_id=12, valid_to=None), dict(consumer_id=2, group_id=20, valid_to=T0),
              dict(consumer_id=3, group_id=None, valid_to=None), dict(consumer_id=3, group_id=31, valid_to=None)]
    orders = [order(1, consumer_id=1, created_at=T0 - hours(1)), order(2, consumer_id=1), order(3, consumer_id=1, created_at=T0 + hours(1)),
              order(4, consumer_id=2), order(5, consumer_id=3), order(6, consumer_id=None),
              *(order(i, consumer_id=1) for i in range(100, 400))]
    t = tables(spark, service_orders=orders, consumer_groups=groups, group_info=[dict(group_id=10, group_name="ten")])
    found = {r.request_id: (r.group_id, r.group_name) for r in history.request_group_at_creation(t).collect()}
    assert [found[i] for i in range(1, 7)] == [(10, "ten"), (11, None), (12, None), (None, None), (31, None), (None, None)]
    assert len(found) == 306 and all(found[i] == (11, None) for i in range(100, 400))


def test_jobs_store_what_they_learn(spark, data_dir, scratch):
    jobs.equipment_outage_risk(spark, f"{data_dir}/sf0.001", f"{scratch}/model").collect()
    assert spark.read.text(f"{scratch}/model/metadata").count() == 1
