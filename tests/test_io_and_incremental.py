"""Publishing, sinks, workbooks, incremental merges and streams."""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from gridlens.plans import incremental, report
from gridlens.sources.workbook import first_sheet_rows, workbook_scan
from gridlens import jobs
from tests.builders import T0, frame, order, tables


def test_publish_writes_marker_last(spark, scratch):
    t = tables(spark, service_orders=[order(1), order(2)],
               order_notes=[dict(request_id=1, cpu_code=1, order_seq=1, description="d"),
                            dict(request_id=2, cpu_code=1, order_seq=1, description="d")])
    out = report.publish_outputs(spark, t, scratch, "run1")
    assert sorted(map(tuple, out.collect())) == [("repeated_requests", 2), ("requests", 2)]
    assert os.path.exists(f"{scratch}/_markers/run1")


def test_publish_failure_leaves_no_marker(spark, scratch, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    original = DataFrameWriter.parquet

    def failing(self, path, *args, **kwargs):
        if path.endswith("repeated_requests"):
            raise OSError("simulated failure of the second write")
        return original(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    t = tables(spark, service_orders=[order(1), order(2)],
               order_notes=[dict(request_id=1, cpu_code=1, order_seq=1, description="d"),
                            dict(request_id=2, cpu_code=1, order_seq=1, description="d")])
    with pytest.raises(OSError):
        report.publish_outputs(spark, t, scratch, "run2")
    assert not os.path.exists(f"{scratch}/_markers/run2")

    # A rerun after the failure replaces the partial output and then writes its marker.
    monkeypatch.setattr(DataFrameWriter, "parquet", original)
    out = report.publish_outputs(spark, t, scratch, "run2")
    assert sorted(map(tuple, out.collect())) == [("repeated_requests", 2), ("requests", 2)]
    assert os.path.exists(f"{scratch}/_markers/run2")


def test_publish_checks_schemas(spark, scratch):
    t = tables(spark)
    t["outages"] = t["outages"].drop("net_ci")
    with pytest.raises(ValueError, match="outages"):
        report.publish_outputs(spark, t, scratch, "run3")


def _xlsx(rows):
    shared = sorted({v for r in rows for v in r if v is not None})
    idx = {v: i for i, v in enumerate(shared)}

    def cell(c, r, v):
        return "" if v is None else f'<c r="{"ABC"[c]}{r}" t="s"><v>{idx[v]}</v></c>'

    sheet = "".join(f'<row r="{i}">' + "".join(cell(c, i, v) for c, v in enumerate(r)) + "</row>"
                    for i, r in enumerate(rows, 1))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets><sheet name="s" sheetId="1" r:id="rId9"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId9" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{v}</t></si>" for v in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{sheet}</sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_scan_shared_strings_and_gaps(spark, scratch):
    rows = [["id", "name", "status"], ["50", None, "Força Tarefa"], [None, "B", None], ["50", None, "Força Tarefa"],
            ["7", "", "x"]]
    data = _xlsx(rows)
    assert first_sheet_rows(data)[2] == [None, "B"]
    assert first_sheet_rows(data)[4] == ["7", "", "x"]
    for i in range(2):
        with open(f"{scratch}/book{i}.xlsx", "wb") as fh:
            fh.write(data)
    got = sorted(map(tuple, workbook_scan(spark, scratch, ["group_id", "group_name", "status"]).collect()), key=str)
    assert len(got) == 8 and ("50", None, "Força Tarefa") in got and (None, "B", None) in got
    assert ("7", "", "x") in got


def test_upsert_is_idempotent(spark, scratch):
    first = frame(spark, "service_orders", [order(1), order(2)])
    second = frame(spark, "service_orders", [order(1, order_seq=2, completed_at=T0), order(3)])
    path = f"{scratch}/latest"
    incremental.write_latest_orders(first, path, range_bits=1)
    incremental.merge_latest_orders(spark, path, second, range_bits=1)
    once = sorted(map(tuple, incremental.read_latest_orders(spark, path).collect()), key=str)
    incremental.merge_latest_orders(spark, path, second, range_bits=1)
    twice = sorted(map(tuple, incremental.read_latest_orders(spark, path).collect()), key=str)
    assert once == twice and len(once) == 3
    assert {r[0]: r[2] for r in once}[1] == 2


def test_outage_batches_counted_once(spark, scratch):
    import datetime as dt
    base = dict(reference_date=dt.datetime(2026, 5, 1), outage_type="ACIDENTAL", network_area="REDE",
                equipment_type="PT", equipment_id="E1", net_ci=2.0)
    b1 = frame(spark, "outages", [base])
    b2 = frame(spark, "outages", [dict(base, reference_date=dt.datetime(2026, 6, 1))])
    incremental.fold_outage_batch(spark, scratch, "2026-05", b1)
    incremental.fold_outage_batch(spark, scratch, "2026-06", b2)
    got = incremental.fold_outage_batch(spark, scratch, "2026-06", b2).collect()
    assert [tuple(r) for r in got] == [("E1", "T", 4.0)]


def _write_in_parts(df, folder, parts):
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).write.mode("append").parquet(folder)


def test_upsert_into_empty_table(spark, scratch):
    path = f"{scratch}/latest"
    incremental.write_latest_orders(frame(spark, "service_orders", []), path, range_bits=1)
    assert incremental.read_latest_orders(spark, path).count() == 0
    incremental.merge_latest_orders(spark, path, frame(spark, "service_orders", [order(1), order(1)]), range_bits=1)
    assert incremental.read_latest_orders(spark, path).count() == 1


def test_stream_reads_every_file_of_a_folder_table_and_later_ones(spark, data_dir, scratch):
    notes = spark.read.parquet(f"{data_dir}/sf0.001/order_notes.parquet")
    notes.repartition(3).write.parquet(f"{scratch}/order_notes.parquet")
    where = dict(out=f"{scratch}/out", checkpoint=f"{scratch}/progress")
    assert jobs.note_tags_stream(spark, scratch, **where).count() == notes.count()
    notes.limit(5).coalesce(1).write.mode("append").parquet(f"{scratch}/order_notes.parquet")
    assert jobs.note_tags_stream(spark, scratch, **where).count() == notes.count() + 5


def test_small_merge_leaves_other_parts_and_a_stopped_one_changes_nothing(spark, scratch, monkeypatch):
    from gridlens.sources import parts

    def folders():
        return set(parts._newest_index(spark, path)[1]["folders"].values())

    path = f"{scratch}/latest"
    incremental.write_latest_orders(frame(spark, "service_orders", [order(i) for i in range(64)]), path, range_bits=2)
    before, rows = folders(), sorted(map(str, incremental.read_latest_orders(spark, path).collect()))
    batch = frame(spark, "service_orders", [order(63, order_seq=2, completed_at=T0), order(64)])
    with monkeypatch.context() as stopped:
        def stop(*args):
            raise OSError("stopped before the switch")
        stopped.setattr(parts, "_switch", stop)
        with pytest.raises(OSError):
            incremental.merge_latest_orders(spark, path, batch, range_bits=2)
    assert sorted(map(str, incremental.read_latest_orders(spark, path).collect())) == rows
    incremental.merge_latest_orders(spark, path, batch, range_bits=2)
    assert len(before) == 16 and len(before & folders()) == 15
    assert incremental.read_latest_orders(spark, path).count() == 65


def test_corrected_batch_without_counting_rows_clears_the_old_totals(spark, scratch):
    import datetime as dt
    fact = dict(reference_date=dt.datetime(2026, 5, 1), outage_type="ACIDENTAL", network_area="REDE",
                equipment_type="PT", equipment_id="E1", net_ci=2.0)
    assert incremental.fold_outage_batch(spark, scratch, "2026-05", frame(spark, "outages", [fact])).count() == 1
    corrected = frame(spark, "outages", [dict(fact, outage_type="PROGRAMADA")])
    assert incremental.fold_outage_batch(spark, scratch, "2026-05", corrected).count() == 0


def test_refresh_of_an_empty_extract(spark, scratch):
    empty, path = tables(spark), f"{scratch}/extract"
    incremental.write_extract(empty, path)
    now = tables(spark, service_orders=[order(1)])
    incremental.refresh_extract(spark, path, now, now["service_orders"])
    assert incremental.read_extract(spark, path).count() == 1
