"""Inputs that real files hold now and then: broken JSON, stray line ends, infinite positions, tables in parts."""

import os

import pytest
from pyspark.sql import functions as F

from shipwake.functions.geo import haversine_nm
from shipwake.functions.titles import ship_name_api
from shipwake.operators.catalog import line_status, parse_lines
from shipwake.operators.observations import dedup_counts
from shipwake.plans import archive, streams
from shipwake.sources import logfiles


def test_only_one_whole_json_object_is_a_record(spark):
    good = '{"record": {"naId": 1, "title": "a"}}'
    lines = [good, good + " ", good.replace('"', "'"), good + " x", good + good, good + "," + good, good + "}", "", None, "[]", '{"record": null}']
    rows = spark.createDataFrame(list(enumerate(lines)), "i int, value string")
    status = {r.i: r.status for r in parse_lines(rows).select("i", line_status(F.col("rec")).alias("status")).collect()}
    assert [status[i] for i in range(len(lines))] == ["skipped"] * 2 + ["error"] * 9


def test_log_file_with_blank_first_lines_and_double_line_ends(spark, tmp_path):
    folder = tmp_path / "vol" / "Wren"
    folder.mkdir(parents=True)
    # made-up log of two hours
    (folder / "Wren_1900_WX.tsv").write_bytes(b"\r\n\nYYYYMMDD\tHour\tLat\r\n1900-01-01\t1\t5.5\r\r\n\n1900-01-01\t2\t6\n")
    files = logfiles.read_log_dir(spark, str(tmp_path))
    rows = logfiles.aligned_rows(logfiles.split_files(files), ["date", "hour", "lat"]).orderBy("line_no").collect()
    assert [(r.ship, r.date, r.hour, r.lat) for r in rows] == [("Wren", "1900-01-01", "1", "5.5\r"), ("Wren", "1900-01-01", "2", "6")]
    assert logfiles.header_variants(files).first().column_set == ["date", "hour", "lat"]


def test_leg_to_a_position_that_is_not_finite_has_no_length(spark):
    rows = spark.createDataFrame([(0.0, 0.0, float("inf"), 0.0), (0.0, 0.0, 1.0, 0.0)], "a double, b double, c double, d double")
    legs = [r.nm for r in rows.select(haversine_nm(*(F.col(x) for x in "abcd")).alias("nm")).collect()]
    assert legs[0] is None and legs[1] == pytest.approx(60.04, abs=0.01)


def test_ship_name_of_one_letter(spark):
    assert spark.range(1).select(ship_name_api(F.lit("Log of USS K: 1918"))).first()[0] == "USS K"


def test_dedup_counts_ship_hours(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), ("a", None), ("b", 2)], "ship string, eh long")
    assert {r.ship: (r.before, r.after, r.dropped) for r in dedup_counts(rows).collect()} == {"a": (4, 2, 2), None: (5, 3, 2)}


def test_stream_reads_a_table_of_several_files(spark, sf001, tmp_path):
    table = spark.read.parquet(os.path.join(sf001, "download_outcomes.parquet"))
    table.repartition(3).write.parquet(str(tmp_path / "download_outcomes.parquet"))
    parts, whole = (streams.stream_download_status(spark, x).collect() for x in (str(tmp_path), sf001))
    assert len(parts) > 0 and sorted(parts, key=str) == sorted(whole, key=str)


def test_search_index_still_names_ships(spark, sf001):
    assert archive.ship_name_api(spark, sf001).count() > 0
