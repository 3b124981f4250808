"""Column functions on hand-written rows, including odd inputs."""

import pytest
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG as CFG
from gridlens.functions import (
    classify_keywords,
    concat_label,
    extract_code,
    has_prefix,
    login_number,
    parse_year_first,
    strip_whitespace,
    utm_to_latlon,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_extract_code(spark):
    rows = ["at 81234AB567 and 89999ZZZZZ", "x9812345678901y", "81234AB56", None, "", "8000ABCDEF1"]
    got = [r[0] for r in one_col(spark, rows).select(extract_code(F.col("v"), CFG.equipment_pattern)).collect()]
    assert got == ["81234AB567", "8123456789", None, None, None, None]


def test_login_number(spark):
    rows = ["c007", "T12x34", "X12", " C12", "EXTERNAL", None, "C99999999999999999999", "e5"]
    df = one_col(spark, rows).select(login_number(F.col("v"), CFG.login_prefixes),
                                     has_prefix(F.col("v"), CFG.login_prefixes))
    got = [tuple(r) for r in df.collect()]
    assert got == [(7, True), (12, True), (None, False), (None, False), (None, True), (None, None),
                   (None, True), (5, True)]


def test_strip_and_lower_status(spark):
    rows = [" FORÇA Tarefa\t", "forca tarefa", None, "força  tarefa", " Força Tarefa "]
    df = one_col(spark, rows).select(F.lower(strip_whitespace(F.col("v"))) == CFG.task_force_status)
    assert [r[0] for r in df.collect()] == [True, False, None, False, True]


def test_classify_keywords(spark):
    rows = ["#VCQSD then #GML", "#GMLX", "#gml", None, "", "only #VCQSD"]
    df = one_col(spark, rows).select(classify_keywords(F.col("v"), CFG.tag_rules, CFG.tag_default))
    assert [r[0] for r in df.collect()] == ["#GML", "#GML", "OUTROS", "OUTROS", "OUTROS", "#VCQSD"]


def test_concat_label_null_propagates(spark):
    df = spark.createDataFrame([("a", 5), (None, 6), ("b", None)], "n string, i long")
    got = [r[0] for r in df.select(concat_label(F.col("n"), " (", F.col("i"), ")")).collect()]
    assert got == ["a (5)", None, None]


def test_parse_year_first(spark):
    rows = ["2026-04-02 10:11:12", "2026-04-02", "2026/04/02 10:11:12", None]
    got = [r[0] for r in one_col(spark, rows).select(parse_year_first(F.col("v"))).collect()]
    import datetime as dt
    assert got == [dt.datetime(2026, 4, 2, 10, 11, 12), dt.datetime(2026, 4, 2),
                   dt.datetime(2026, 4, 2, 10, 11, 12), None]


def test_parse_year_first_fails_on_junk(spark):
    with pytest.raises(Exception):
        one_col(spark, ["02/04/2026"]).select(parse_year_first(F.col("v"))).collect()


# Independently derived anchors: forward projection integrated numerically.
ANCHORS = [
    (500000.0000, 10000000.0000, 0.0, -51.0),
    (500000.0000, 7235052.2525, -25.0, -51.0),
    (675887.9722, 7178529.4610, -25.5, -49.25),
    (243739.3066, 7454294.8136, -23.0, -53.5),
    (148120.0460, 7175055.3177, -25.5, -54.5),
]


def test_utm_anchors(spark):
    df = spark.createDataFrame([(e, n) for e, n, _, _ in ANCHORS], "e double, n double")
    lat, lon = utm_to_latlon(F.col("e"), F.col("n"), 22, True)
    got = df.select(lat, lon).collect()
    for (_, _, la, lo), (gla, glo) in zip(ANCHORS, got):
        assert abs(gla - la) < 1e-8 and abs(glo - lo) < 1e-8


def test_utm_nulls(spark):
    df = spark.createDataFrame([(None, 7e6), (5e5, None), (0.0, 0.0)], "e double, n double")
    lat, lon = utm_to_latlon(F.col("e"), F.col("n"), 22, True)
    got = df.select(lat, lon).collect()
    assert got[0] == (None, None) and got[1] == (None, None)
    assert got[2][0] is not None and got[2][1] is not None


def test_staged_latlon_matches_anchors(spark):
    from gridlens.functions import add_latlon
    df = spark.createDataFrame([(e, n) for e, n, _, _ in ANCHORS] + [(None, 1.0)], "e double, n double")
    got = add_latlon(df, "e", "n", 22, True).collect()
    assert got[-1]["latitude"] is None and got[-1]["longitude"] is None
    for (_, _, la, lo), row in zip(ANCHORS, got):
        assert abs(row["latitude"] - la) < 1e-8 and abs(row["longitude"] - lo) < 1e-8
        assert list(row.asDict()) == ["e", "n", "latitude", "longitude"]


@pytest.mark.parametrize("text", ["202501", "2025", "2025-01-01 10:00:00+03:00"])
def test_date_text_in_other_forms_fails(spark, text):
    from gridlens.functions.time import parse_year_first
    with pytest.raises(Exception):
        spark.createDataFrame([(text,)], "t string").select(parse_year_first(F.col("t"))).collect()
