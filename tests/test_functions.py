"""Column functions on small invented rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coastharm.functions import dates, text, vocab
from coastharm.functions.geo import inverse_tm_numpy, reproject
from coastharm.schemas import CITY_SHEET_HEADERS, city_sheet_columns
from oracle import plan_text


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_season_keeps_the_early_july_gap(spark):
    days = ["2019-02-28", "2019-03-01", "2019-06-30", "2019-07-01", "2019-07-09", "2019-07-10",
            "2019-07-15", "2019-07-16", "2019-12-31", None]
    df = one_col(spark, days).select(dates.season(dates.sampling_date("x")).alias("s"))
    assert [r.s for r in df.collect()] == [
        "Winter", "Spring", "Spring", None, None, "Spring", "Spring", "Autumn", "Autumn", None,
    ]


def test_season_can_fill_the_july_gap(spark):
    df = one_col(spark, ["2019-07-01", "2019-07-09"]).select(dates.season(dates.sampling_date("x"), True).alias("s"))
    assert [r.s for r in df.collect()] == ["Spring", "Spring"]


def test_sampling_date_reads_the_first_ten_characters(spark):
    vals = ["2016-05-23", "2016-05-23Z", "2016-05-23T00:00:00Z", "2016-5-23", "2016-02-30", "16-05-23", "", None]
    out = one_col(spark, vals).select(
        dates.sampling_date("x").alias("d"), dates.month_text(dates.sampling_date("x")).alias("m"),
        dates.day_text(dates.sampling_date("x")).alias("dd"),
    ).collect()
    assert [r.d for r in out] == [dt.date(2016, 5, 23)] * 3 + [None] * 5
    assert (out[0].m, out[0].dd) == ("05", "23")


def test_flag_censoring(spark):
    out = one_col(spark, [None, "q", "b", "Ja", "x", "", " q"]).select(
        vocab.loq_lod_label("x").alias("l"), vocab.censored_from_flag("x").alias("c")
    ).collect()
    assert [r.l for r in out] == [">LOQ", "<LOQ", "<LOD", ">LOD, <LOQ", None, None, None]
    assert [r.c for r in out] == [False, True, True, True, False, False, False]


@pytest.mark.parametrize(
    "fn,inp,expected",
    [
        (vocab.unit_label, ["mg.kg-1.tv-1", "ug.kg-1.vv-1", "ug.kg-1.lv-1", "%", None], ["ug.g-1.dw-1", "ng.g-1.ww-1", None, None, None]),
        (vocab.organ_name, ["LEVER", "MUSKEL", "HELKROPP", "muskel", None], ["Liver", "Muscle", "HELKROPP", "muskel", None]),
        (vocab.sex_name, ["M", "F", "X", "H", "I", "U", "m", None], ["Male", "Female", "Mixed", "Hermaphrodite", "Immature", None, None, None]),
        (vocab.site_type, ["Bakgrund", "Annan", None], ["Reference", None, None]),
        (vocab.station_alias, ["Sa1", "Da1", "Ha1", "sa1", None], ["Oxelosund_Sa1", "Oxelosund_Da1", "Oxelosund_Ha1", "sa1", None]),
        (vocab.species_english, ["Abborre", "Tanglake", "abborre", "Gädda"], ["perch", "eelpout", None, None]),
    ],
)
def test_recodes_are_exact(spark, fn, inp, expected):
    assert [r.y for r in one_col(spark, inp).select(fn("x").alias("y")).collect()] == expected


def test_header_decoding_and_contaminant_names(spark):
    headers = ["PCB 28 ng/g lipid muskel", "PBDE-209* ng/g lipid muskel", "Kvicksilver (MB) µg/kg vv muskel",
               "Fetthalt lever %", "Cd µg/kg vv lever", "PFUnDA ug/kg vv lever", "SummaPCB6_lipidnorm (MB) muskel"]
    df = one_col(spark, headers).select(
        text.header_analyte("x").alias("a"), text.header_unit("x").alias("u"),
        text.header_basis("x").alias("b"), text.header_tissue("x").alias("t"),
    )
    df = df.withColumn("c", text.normalize_analyte("a")).withColumn("hu", vocab.header_unit("u", "b"))
    rows = df.collect()
    assert [(r.a, r.u, r.b, r.t) for r in rows[:4]] == [
        ("PCB 28", "ng/g", "lipid", "muskel"), ("PBDE-209*", "ng/g", "lipid", "muskel"),
        ("Kvicksilver (MB)", "µg/kg", "vv", "muskel"), ("Fetthalt lever %", None, "lever", "%"),
    ]
    assert [r.c for r in rows[:3]] == ["CB28", "BDE209", "Hg"]
    assert rows[4].c == "CD"
    assert rows[5].u == "ug/kg" and rows[5].hu is None
    assert rows[6].a == "SummaPCB6_lipidnorm (MB) muskel" and rows[6].u is None


def test_specimen_id_prints_integer_years_and_na(spark):
    df = spark.createDataFrame([("Strömmen", 2010.0), ("Strömmen", None)], "s string, y double")
    assert [r.i for r in df.select(text.station_year_id("s", "y").alias("i")).collect()] == ["Strömmen_2010", "Strömmen_NA"]


def test_sheet_column_names_follow_the_header_rule():
    names = city_sheet_columns()
    assert len(names) == len(CITY_SHEET_HEADERS) == 57
    assert names[4:7] == ["sweref_99_18_00_5", "sweref_99_18_00_6", "ar"]
    assert text.plain_name("PCB 28 ng/g lipid muskel") == "pcb_28_ng_g_lipid_muskel"
    assert text.plain_name("Längd medel cm") == "langd_medel_cm"


CONTROL = [
    (674000, 6580000, 59.322873218, 18.057965337),
    (674100, 6580100, 59.323728743, 18.059800546),
    (500000, 6500000, 58.640296941, 15.000000000),
    (320000, 6400000, 57.706072374, 11.978898992),
    (850000, 7300000, 65.630872106, 22.616641662),
]


def test_reprojection_control_points(spark):
    df = spark.createDataFrame([(float(e), float(n)) for e, n, _, _ in CONTROL], "e double, n double")
    out = reproject(df).collect()
    for row, (_, _, lat, lon) in zip(out, CONTROL):
        assert abs(row.latitude - lat) < 1e-8 and abs(row.longitude - lon) < 1e-8
    lat, lon = inverse_tm_numpy([c[0] for c in CONTROL], [c[1] for c in CONTROL])
    assert max(abs(a - c[2]) for a, c in zip(lat, CONTROL)) < 1e-8


def test_reprojection_of_null_is_null(spark):
    df = spark.createDataFrame([(None, 6580000.0)], "e double, n double")
    row = reproject(df).collect()[0]
    assert row.latitude is None and row.longitude is None


def test_utc_day_ignores_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 8, 23, 30),)], "t timestamp")
    assert df.select(dates.utc_day("t").alias("d")).collect()[0].d == dt.date(2024, 1, 8)


def test_header_dedupe_marks_every_copy():
    assert text.dedupe_headers(["a", "b", "a", None]) == ["a...1", "b", "a...3", None]


def test_recodes_compile_to_jvm_expressions(spark):
    plan = plan_text(one_col(spark, ["M"]).select(vocab.sex_name("x"), dates.season(F.current_date())))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
