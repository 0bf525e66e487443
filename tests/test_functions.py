"""Column functions on small hand-made rows with known answers."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shipwake.functions import objects, titles
from shipwake.functions.numbers import safe_double
from shipwake.functions.timeparse import log_datetime, log_instant
from shipwake.operators.observations import temp_dry_flag


def one_col(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


NUMBER_CASES = [
    (" 5 ", 5.0), ("5.", 5.0), (".5", 0.5), ("1e3", 1000.0), ("+5", 5.0), ("-2.25", -2.25),
    ("inf", math.inf), ("-Infinity", -math.inf), ("INF", math.inf),
    ("5d", None), ("5f", None), ("0x10", None), ("1_000", None), ("1,000", None),
    ("", None), ("a", None), ("nan", None), ("NaN", None), ("NA", None), ("-", None),
    (".", None), ("e5", None), ("++5", None), (None, None),
]


def test_safe_double_reads_only_plain_decimals(spark):
    texts = [t for t, _ in NUMBER_CASES]
    got = [r[0] for r in one_col(spark, texts).select(safe_double("s")).collect()]
    assert got == [v for _, v in NUMBER_CASES]


def test_safe_double_never_gives_nan(spark):
    got = one_col(spark, ["nan", "NaN", "-nan", "+NaN"]).select(safe_double("s").alias("v"))
    assert got.where(F.col("v").isNotNull()).count() == 0


TIME_CASES = [
    ("1880-01-01", "1", dt.datetime(1880, 1, 1, 0)),
    ("1880-01-01", "24", dt.datetime(1880, 1, 1, 23)),
    ("1880-01-01", "24.0", dt.datetime(1880, 1, 1, 23)),
    ("1880-01-01", " 7 ", dt.datetime(1880, 1, 1, 6)),
    ("1880-01-01", "0", None),
    ("1880-01-01", "25", None),
    ("1880-01-01", "2.5", None),
    ("1880-01-01", "x", None),
    ("1880-01-01", None, None),
    ("1880-02-30", "1", None),
    ("1880/01/05", "1", None),
    ("1880-1-5", "8", dt.datetime(1880, 1, 5, 7)),
    ("1880-01-05  ", "8", dt.datetime(1880, 1, 5, 7)),
    ("1600-03-01", "2", dt.datetime(1600, 3, 1, 1)),
    (None, "3", None),
]


def test_log_datetime_golden(spark):
    df = spark.createDataFrame([(d, h) for d, h, _ in TIME_CASES], "date string, hour string")
    got = [r[0] for r in df.select(log_datetime(F.col("date"), F.col("hour"))).collect()]
    assert got == [want for _, _, want in TIME_CASES]


def test_log_instant_is_the_same_wall_clock_in_utc(spark):
    df = spark.createDataFrame([(d, h) for d, h, _ in TIME_CASES], "date string, hour string")
    got = df.select(F.date_format(log_instant(F.col("date"), F.col("hour")), "yyyy-MM-dd HH:mm").alias("t"))
    want = [None if w is None else w.strftime("%Y-%m-%d %H:%M") for _, _, w in TIME_CASES]
    assert [r.t for r in got.collect()] == want


def test_anchor_and_speed(spark):
    df = one_col(spark, ["a", "A", "4.5", None], "distance")
    rows = df.select(
        F.col("distance").eqNullSafe("a").alias("at_anchor"), safe_double("distance").alias("speed")
    ).collect()
    assert [(r.at_anchor, r.speed) for r in rows] == [(True, None), (False, None), (False, 4.5), (False, None)]


def test_temperature_flag_bounds(spark):
    df = spark.createDataFrame([(v,) for v in [140.0, 140.1, -60.0, -61.0, None]], "t double")
    got = [r[0] for r in df.select(temp_dry_flag("t")).collect()]
    assert got == [False, True, False, True, False]


# Titles with the catalog reading, hull number, ISO dates, search reading and raw dates.
TITLE_CASES = [
    ("Log of U.S.S. SEMINOLE: 4/25/1860-7/28/1860", "USS SEMINOLE", None,
     ("1860-04-25", "1860-07-28"), "USS SEMINOLE", ("4/25/1860", "7/28/1860")),
    ("USS Constitution, 9/21/1845 - 9/30/1845", "USS Constitution", None,
     ("1845-09-21", "1845-09-30"), "USS Constitution", ("9/21/1845", "9/30/1845")),
    ("Rough Log of USS Ossipee, 11/18/1871", "USS Ossipee", None,
     (None, None), "USS Ossipee", ("", "")),
    ("Log of U.S.S. VERMONT: 8/8/1868-7/21/1869", "USS VERMONT", None,
     ("1868-08-08", "1869-07-21"), "USS VERMONT", ("8/8/1868", "7/21/1869")),
    ("Log of U.S.S. HARTFORD: 1918", "USS HARTFORD", None,
     (None, None), "USS HARTFORD", ("1918", "1918")),
    ("LSM-175 - April 1951", "LSM-175 - April 1951", "LSM-175",
     ("1951-04-01", "1951-04-30"), "", ("", "")),
    ("Deck Log of the USS Wickes (DD-119) - February 1952", "USS Wickes", "DD-119",
     ("1952-02-01", "1952-02-29"), "USS Wickes", ("", "")),
    ("Logbook of the Steamer Bear, 13/45/1900 - 1/2/18", "Steamer Bear", None,
     ("1900-13-45", "0018-01-02"), "", ("", "")),
]


@pytest.fixture(scope="module")
def title_rows(spark):
    df = one_col(spark, [c[0] for c in TITLE_CASES], "title")
    t = F.col("title")
    iso_s, iso_e = titles.title_dates_iso(t)
    raw_s, raw_e = titles.title_dates_raw(t)
    return df.select(
        titles.ship_name_catalog(t).alias("catalog_ship"),
        titles.hull_number(t).alias("hull"),
        iso_s.alias("iso_s"), iso_e.alias("iso_e"),
        titles.ship_name_api(t).alias("api_ship"),
        raw_s.alias("raw_s"), raw_e.alias("raw_e"),
    ).collect()


@pytest.mark.parametrize("i", range(len(TITLE_CASES)))
def test_title_readers(title_rows, i):
    _, ship, hull, iso, api_ship, raw = TITLE_CASES[i]
    r = title_rows[i]
    assert (r.catalog_ship, r.hull, (r.iso_s, r.iso_e), r.api_ship, (r.raw_s, r.raw_e)) == (
        ship, hull, iso, api_ship, raw
    )


def test_folder_name_is_safe_and_bounded(spark):
    df = spark.createDataFrame(
        [("123", "Log of U.S.S. Bear: 1/2/1880 - 3/4/1881"), ("9", "x" * 300), ("7", None)],
        "na_id string, title string",
    )
    got = [r[0] for r in df.select(titles.folder_name(F.col("na_id"), F.col("title"))).collect()]
    assert got[0] == "123_Log_of_USS_Bear_121880_-_341881"
    assert len(got[1]) == 120 and got[1].startswith("9_xxx")
    assert got[2] == "7_"


OBJECT_SCHEMA = "objs array<struct<objectUrl:string, objectFilename:string, objectType:string>>"


def test_digital_object_counts(spark):
    objs = [
        ("u/a.jpg", "a.jpg", None),
        ("u/B.PDF", "B.PDF", None),
        ("u/c.pdf", "c.pdf", None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(objs,)], OBJECT_SCHEMA)
    o = F.col("objs")
    r = df.select(
        objects.catalog_pdf_url(o).alias("cat_pdf"),
        objects.catalog_image_count(o).alias("cat_images"),
        objects.api_pdf_url(o).alias("api_pdf"),
        objects.api_image_count(o).alias("api_images"),
        objects.object_count(o).alias("total"),
        objects.master_image_count(o).alias("master_images"),
        objects.api_has_pdf(o).alias("has_pdf"),
    ).first()
    assert (r.cat_pdf, r.cat_images, r.api_pdf, r.api_images, r.total, r.master_images, r.has_pdf) == (
        "u/B.PDF", 2, "u/c.pdf", 2, 4, 1, True
    )


def test_digital_objects_absent(spark):
    df = spark.createDataFrame([(None,), ([],)], OBJECT_SCHEMA)
    o = F.col("objs")
    rows = df.select(
        objects.catalog_pdf_url(o), objects.catalog_image_count(o), objects.api_pdf_url(o),
        objects.object_count(o), objects.api_has_pdf(o),
    ).collect()
    assert [tuple(r) for r in rows] == [(None, 0, "", 0, False), (None, 0, "", 0, False)]
