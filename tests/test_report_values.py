"""Reports over log files, catalog lines and observations, against known answers and exact versions."""

import json

import pytest
from pyspark.sql import functions as F
from test_sources_archive import files

from shipwake.plans import catalog, logfiles, observations, streams


def log_folder(spark, tmp_path, items):
    files(spark, items).write.parquet(str(tmp_path / "log_files.parquet"))
    return str(tmp_path)


def test_inventory_and_column_usage(spark, tmp_path):
    folder = log_folder(spark, tmp_path, [
        ("v1/Bear/Bear_1880_WX.tsv", b"YYYYMMDD\tHour\tSeaT\n1880-01-01\t1\t40\n1880-01-01\t2\t\n"),
        ("v1/Bear/Bear_1880_Ice_WX.tsv", b"YYYYMMDD\tSea\tOwn\tSea\n1880-01-02\t41\tx\t9\n"),
        ("v1/Bear/notes.tsv", b"Hour\n1\t2\n"),
    ])
    found = {r.file_name: r for r in logfiles.file_inventory(spark, folder).collect()}
    assert {k: (r.folder, r.name_ship, r.name_year, r.name_type, r.bytes) for k, r in found.items()} == {
        "Bear_1880_WX.tsv": ("Bear", "Bear", 1880, "WX", 49),
        "Bear_1880_Ice_WX.tsv": ("Bear", "Bear", 1880, "Ice_WX", 39),
        "notes.tsv": ("Bear", None, None, None, 9),
    }
    usage = {r.source_name: tuple(r)[1:] for r in logfiles.source_column_usage(spark, folder).collect()}
    # canonical name, files, data rows of these files, filled cells; a rejected file adds nothing
    assert usage == {
        "YYYYMMDD": ("date", 2, 3, 3), "Hour": ("hour", 1, 2, 2), "SeaT": ("temp_water", 1, 2, 1),
        "Sea": ("temp_water", 1, 1, 1), "Own": (None, 1, 1, 1),
    }


def test_search_keeps_online_file_units_with_objects(spark, tmp_path):
    right = {
        "naId": 1, "title": "Log of U.S.S. BEAR: 1/1/1880-2/1/1880", "levelOfDescription": "fileUnit", "availableOnline": True,
        "digitalObjects": [{"objectUrl": "u", "objectFilename": "a.jpg", "objectType": "t"}] * 2,
    }
    changes = [{}, {"title": "log of uss jay"}, {"title": "Deck Log of the USS Jay"}, {"title": None}, {"levelOfDescription": "item"},
               {"availableOnline": False}, {"availableOnline": None}, {"digitalObjects": []}, {"digitalObjects": None}]
    rows = [("a.jsonl", i + 1, json.dumps({"record": right | {"naId": i} | c})) for i, c in enumerate(changes)]
    rows += [("a.jsonl", 90, '{"record": null}'), ("a.jsonl", 91, '{"record": {"naId"')]
    spark.createDataFrame(rows, "file_name string, line_no int, value string").write.parquet(str(tmp_path / "catalog_lines.parquet"))
    found = catalog.search_filter(spark, str(tmp_path)).collect()
    assert sorted((r.line_no, int(r.naid), r.n_objects) for r in found) == [(1, 0, 2), (2, 1, 2)]


def test_estimates_are_close_to_exact_counts(spark, sf001):
    clean = observations.clean_observations(spark, sf001).filter("datetime is not null")
    exact = {r.decade: r.n for r in clean.groupBy((F.floor(F.year("datetime") / 10) * 10).alias("decade")).agg(F.count("*").alias("n")).collect()}
    found = {r.decade: r for r in observations.approx_distinct_ship_hours(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    assert all(r.est_ship_hours == pytest.approx(exact[d], rel=0.05, abs=1) and r.n_rows >= exact[d] for d, r in found.items())


def test_quartiles_are_close_to_exact_ones(spark, sf001):
    clean = observations.clean_observations(spark, sf001).select("ship", "temp_dry", "temp_water").toPandas()
    found = observations.approx_temperature_quantiles(spark, sf001).collect()
    for r in found:
        values = clean.loc[clean.ship == r.ship, r.measure]
        values = sorted(values[values.abs() < float("inf")])
        assert r.n == len(values)
        # each is one of the values, with the right part of them at or below it
        for part, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert values[max(0, int(part * r.n) - 2)] <= q <= values[min(r.n - 1, int(part * r.n) + 2)]
    assert len(found) == sum(clean[clean[m].abs() < float("inf")].ship.nunique() for m in ("temp_dry", "temp_water"))


def test_streamed_log_files_equal_the_batch_result(spark, sf001):
    streamed, batch = streams.stream_log_file_ingest(spark, sf001), logfiles.ingest_log_files(spark, sf001)
    batch = batch.select(streamed.columns)
    assert not batch.isEmpty()
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()
