"""Log-file alignment, catalog lines and download status on built inputs."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shipwake.operators import archive, catalog
from shipwake.sources import logfiles as lf

FILES_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
T0 = dt.datetime(2020, 1, 1)


def files(spark, items):
    rows = [(p, T0, len(c), bytearray(c)) for p, c in items]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def aligned(spark, items):
    return lf.aligned_rows(lf.split_files(lf.loadable(files(spark, items))))


def test_first_of_repeated_header_names_wins(spark):
    content = b"YYYYMMDD\tHour\tWater\tSea\tWater\n1880-01-01\t1\t40\t41\t42\n1880-01-01\t2\n"
    rows = aligned(spark, [("v/Bear/Bear_1880_WX.tsv", content)]).orderBy("line_no").collect()
    assert [(r.line_no, r.date, r.hour, r.temp_water) for r in rows] == [
        (1, "1880-01-01", "1", "40"), (2, "1880-01-01", "2", None)
    ]
    assert (rows[0].ship, rows[0].source_file) == ("Bear", "Bear_1880_WX.tsv")


def test_bom_crlf_bad_bytes_blank_lines_and_quotes(spark):
    # made-up file with a byte-order mark, CRLF ends, a blank line and an invalid UTF-8 byte
    content = b'\xef\xbb\xbfHour\tSeaT\tYYYYMMDD\tUnknown\r\n3\t"\xff5\t1880-02-01\tzz\r\n\r\n4\t\t1880-02-01\t\r\n'
    rows = aligned(spark, [("v/Jay/Jay_1880_WX.tsv", content)]).orderBy("line_no").collect()
    assert [(r.line_no, r.hour, r.temp_water, r.date) for r in rows] == [
        (1, "3", '"�5', "1880-02-01"), (2, "4", None, "1880-02-01")
    ]


def test_over_long_row_rejects_the_file(spark):
    bad = b"Hour\tLat\n1\t2\n2\t3\t4\n"
    good = b"Hour\tLat\n1\t2\n"
    items = [("v/A/A_1880_WX.tsv", bad), ("v/A/A_1881_WX.tsv", good)]
    split = lf.split_files(files(spark, items))
    rejects = lf.file_rejects(split).collect()
    assert [(r.path, r.reason, r.first_bad_line) for r in rejects] == [("v/A/A_1880_WX.tsv", "too_many_fields", 2)]
    assert {r.path for r in lf.aligned_rows(split).collect()} == {"v/A/A_1881_WX.tsv"}


def test_ice_file_superseded_by_combined_file(spark):
    names = ["Bear_1900_Ice.tsv", "Bear_1900_Ice_WX.tsv", "Bear_1901_Ice.tsv", "Bear_1900_WX.tsv"]
    items = [(f"v/Bear/{n}", b"Hour\n1\n") for n in names] + [("v/Other/Bear_1901_Ice_WX.tsv", b"Hour\n1\n")]
    gone = lf.superseded_files(files(spark, items)).collect()
    assert [(r.path, r.replaced_by) for r in gone] == [("v/Bear/Bear_1900_Ice.tsv", "v/Bear/Bear_1900_Ice_WX.tsv")]
    loaded = {r.source_file for r in aligned(spark, items).collect()}
    assert "Bear_1900_Ice.tsv" not in loaded and "Bear_1901_Ice.tsv" in loaded


def catalog_lines(spark, texts):
    rows = [("export.jsonl", i + 1, t) for i, t in enumerate(texts)]
    return catalog.parse_lines(spark.createDataFrame(rows, "file_name string, line_no int, value string"))


def record(**fields):
    return json.dumps({"record": fields})


def test_series_filter_statuses(spark):
    series = {"levelOfDescription": "series", "naId": 581208}
    texts = [
        record(naId=1, ancestors=[{"levelOfDescription": "fileUnit", "naId": 7}, series]),
        record(naId=2, ancestors=[{"levelOfDescription": "series", "naId": "581208"}]),
        record(naId=3, ancestors=[]),
        '{"record": {"naId": 4, "title": ',
        '{"score": 1}',
        '{"record": null}',
        record(naId=5, ancestors=[{"levelOfDescription": "series", "naId": 594258}, {"levelOfDescription": "series", "naId": 1}]),
    ]
    p = catalog_lines(spark, texts)
    got = [r[0] for r in p.orderBy("line_no").select(catalog.line_status(F.col("rec"))).collect()]
    assert got == ["kept", "skipped", "skipped", "error", "error", "error", "kept"]


def test_container_id_skips_missing_and_empty(spark):
    occ = [{"other": 1}, {"mediaOccurrences": [{"containerId": ""}, {"containerId": "C7"}]}]
    p = catalog_lines(spark, [record(naId=1, physicalOccurrences=occ), record(naId=2)])
    got = [r[0] for r in p.orderBy("line_no").select(catalog.container_id(F.col("rec"))).collect()]
    assert got == ["C7", None]


OUTCOME_SCHEMA = "na_id string, batch_id bigint, record_found boolean, n_objects int, failures int, finished_at timestamp"


def test_status_classes_and_latest_outcome(spark):
    rows = [
        ("r1", 1, False, None, None, T0),
        ("r2", 1, True, 0, 0, T0),
        ("r3", 1, True, 5, 0, T0),
        ("r4", 1, True, 5, 2, T0),
        ("r5", 1, True, 5, 5, T0),
        # r6 failed first, then succeeded; the late copy of the failure is older
        ("r6", 2, True, 5, 0, T0 + dt.timedelta(days=2)),
        ("r6", 1, True, 5, 5, T0),
        ("r6", 1, True, 5, 5, T0),
    ]
    st = archive.record_status(spark.createDataFrame(rows, OUTCOME_SCHEMA))
    got = {r.na_id: (r.status, r.done) for r in st.collect()}
    assert got == {
        "r1": ("no_record", False), "r2": ("no_digital_objects", True), "r3": ("success", True),
        "r4": ("partial", True), "r5": ("failed", True), "r6": ("success", True),
    }


def test_no_line_splits_its_whole_file_again(spark):
    split = lf.split_files(files(spark, [("v/Bear/Bear_1880_WX.tsv", b"Hour\tSea\n1\t2\n1\t2\t3\n")]))
    rejects = lf.file_rejects(split)
    assert [tuple(r) for r in rejects.collect()] == [("v/Bear/Bear_1880_WX.tsv", "too_many_fields", 2)]
    plan = rejects._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("\ufeff") == 1
