"""Report stages on hand-written rows: users, groups, tags, outage impact, repeats, extract."""

import datetime as dt

from gridlens.config import DEFAULT_CONFIG as CFG
from gridlens.plans import enrich, outages, report
from gridlens.plans.extract import request_extract
from tests.builders import T0, frame, order, tables


def test_user_labels(spark):
    df = frame(spark, "service_orders", [order(1, created_by="C7", status_by="C7"),
                                         order(2, created_by="SYS", status_by=None)])
    emp = frame(spark, "employees", [
        dict(employee_id="007", employee_name="Ana", org_unit="OPS", employee_status="active"),
        dict(employee_id="n/a", employee_name="Nobody", org_unit="X", employee_status="x")])
    got = {r["request_id"]: r for r in enrich.label_users(df, emp, CFG).collect()}
    assert got[1]["created_by"] == "C7 - Ana - OPS - active"
    assert got[1]["status_by"] == "C7 - Ana - OPS"
    assert got[1]["status_by_employee_status"] == "active"
    assert got[2]["created_by"] == "SYS" and got[2]["status_by"] is None


def test_user_labels_null_unit_and_duplicates(spark):
    df = frame(spark, "service_orders", [order(1, created_by="C7", status_by="C7")])
    emp = frame(spark, "employees", [dict(employee_id="7", employee_name="Ana", org_unit=None, employee_status="a")])
    got = enrich.label_users(df, emp, CFG).collect()
    assert got[0]["created_by"] is None and got[0]["status_by"] is None
    emp2 = frame(spark, "employees", [dict(employee_id="7", employee_name="Ana", org_unit="A", employee_status="a"),
                                      dict(employee_id="7.0", employee_name="Ana", org_unit="B", employee_status="a")])
    assert enrich.label_users(df, emp2, CFG).count() == 4


def test_critical_groups(spark):
    df = spark.createDataFrame([(5, "North"), (6, "South"), (None, "X"), (7, None)], "group_id long, group_name string")
    watch = frame(spark, "watch_list", [dict(group_id=" 5 ", status=" Força Tarefa "),
                                        dict(group_id="5.0", status="FORÇA TAREFA\t"),
                                        dict(group_id="7", status="forca tarefa")])
    got = {r["group_id"]: (r["critical_flag"], r["group_label"])
           for r in enrich.flag_critical_groups(df, watch, CFG).collect()}
    assert got == {5: ("SIM", "North (5) - CRÍTICO"), 6: ("NÃO", "South (6)"), None: ("NÃO", None), 7: ("NÃO", None)}


def test_outage_classes_and_totals(spark):
    base = dict(reference_date=dt.datetime(2026, 5, 1), outage_type="ACIDENTAL", network_area="REDE")
    rows = [dict(base, equipment_type="PT", equipment_id="E1", net_ci=5.0),
            dict(base, equipment_type="T", equipment_id="E1", net_ci=2.0),
            dict(base, equipment_type=None, equipment_id="E1", net_ci=3.0),
            dict(base, equipment_type="JP", equipment_id="E1", net_ci=100.0),
            dict(base, equipment_type="CH", equipment_id="E2", net_ci=None),
            dict(base, equipment_type="PT", equipment_id="E2", net_ci=99.0),
            dict(base, equipment_type="PT", equipment_id="E3", net_ci=99.0),
            dict(base, reference_date=dt.datetime(2026, 4, 2), equipment_type="PT", equipment_id="E4", net_ci=1.0),
            dict(base, reference_date=dt.datetime(2026, 4, 1, 23, 59, 59), equipment_type="PT", equipment_id="E4", net_ci=50.0),
            dict(base, reference_date=dt.datetime(2027, 1, 1), equipment_type="PT", equipment_id="E4", net_ci=2.0),
            dict(base, outage_type="acidental", equipment_type="PT", equipment_id="E5", net_ci=1.0)]
    o = frame(spark, "outages", rows)
    totals = {(r[0], r[1]): r[2] for r in outages.outage_totals(o, CFG).collect()}
    assert totals == {("E1", "T"): 5.0, ("E1", "C"): 5.0, ("E2", "C"): 0.0, ("E2", "T"): 99.0,
                      ("E3", "T"): 99.0, ("E4", "T"): 3.0}
    req = spark.createDataFrame([("E1",), ("E2",), ("E3",), ("E9",), (None,)], "equipment_id string")
    got = {r[0]: r[1] for r in outages.attach_outage_impact(req, outages.equipment_impact(o, CFG)).collect()}
    assert got == {"E1": 5.0, "E2": 0.0, "E3": 99.0, "E9": 0.0, None: None}


def test_extract_keeps_unmatched_and_empty_description(spark):
    t = tables(
        spark,
        service_orders=[order(1, consumer_id=10), order(2, consumer_id=11, created_at=dt.datetime(2024, 12, 31)),
                        order(3, consumer_id=12, subtype=" 722")],
        order_notes=[dict(request_id=1, cpu_code=1, order_seq=1, description="")],
        consumers=[dict(consumer_id=10, pole_id=5)],
        poles=[dict(pole_id=5, pole_status="IN", easting=1.0, northing=2.0)],
        consumer_groups=[dict(consumer_id=10, group_id=3, valid_to=T0)],
    )
    got = request_extract(t, CFG).collect()
    assert [r["request_id"] for r in got] == [1]
    assert got[0]["description"] is None and got[0]["easting"] is None and got[0]["group_id"] is None


def _report_tables(spark, descriptions):
    rows = [order(i + 1, consumer_id=10, completed_at=T0) for i in range(len(descriptions))]
    notes = [dict(request_id=i + 1, cpu_code=1, order_seq=1, description=d) for i, d in enumerate(descriptions)]
    return tables(spark, service_orders=rows, order_notes=notes)


def test_repeated_descriptions(spark):
    t = _report_tables(spark, ["a", "a", "A", "a ", None, None, "", ""])
    got = sorted(r["request_id"] for r in report.repeated_description_report(t, CFG).collect())
    assert got == [1, 2]


def test_identical_rows_are_not_repeats(spark):
    t = _report_tables(spark, ["same"])
    t["service_orders"] = t["service_orders"].unionByName(t["service_orders"])
    assert report.repeated_description_report(t, CFG).count() == 0
    assert report.service_request_report(t, CFG).count() == 1


def test_report_columns_and_null_coordinates(spark):
    t = _report_tables(spark, ["x 81234AB567 #VCQSD"])
    rows = report.service_request_report(t, CFG).collect()
    assert len(rows[0]) == 33 and rows[0]["latitude"] is None and rows[0]["tag"] == "#VCQSD"
    assert rows[0]["equipment_id"] == "81234AB567" and rows[0]["net_ci"] == 0.0
    rep = report.repeated_description_report(t, CFG)
    assert len(rep.columns) == 33 and "easting" in rep.columns


def test_recent_window_has_no_upper_bound(spark):
    o = frame(spark, "outages", [dict(reference_date=dt.datetime(2026, 4, 2)),
                                 dict(reference_date=dt.datetime(2026, 4, 1, 23, 59, 59)),
                                 dict(reference_date=dt.datetime(2026, 9, 1)), dict(reference_date=None)])
    got = sorted(r[0] for r in outages.recent(o, CFG).select("reference_date").collect())
    assert got == [dt.datetime(2026, 4, 2), dt.datetime(2026, 9, 1)]
