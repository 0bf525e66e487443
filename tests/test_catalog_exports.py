"""Catalog exports loaded whole. The exported records are made up for the test."""

import json

import pyarrow.parquet as pq
import pytest

from shipwake.plans import catalog


def expected(value):
    """The record's members as the loaded row holds them, without its dates; None for a bad line."""
    try:
        record = json.loads(value)["record"]
    except (ValueError, KeyError, TypeError):
        return None
    if not isinstance(record, dict):
        return None

    def listed(name, keys):
        return [tuple(None if x.get(k) is None else str(x[k]) for k in keys) for x in record.get(name) or []]

    number = record.get("naId")
    return (
        None if number is None else str(number), record.get("title"), record.get("levelOfDescription"), record.get("availableOnline"),
        listed("ancestors", ["levelOfDescription", "naId"]), listed("digitalObjects", ["objectUrl", "objectFilename", "objectType"]),
    )


def shown(row):
    return row.na_id, row.title, row.level, row.available_online, [tuple(x) for x in row.ancestors], [tuple(x) for x in row.objects]


def test_every_record_is_loaded_whole(spark, sf001):
    lines = pq.read_table(f"{sf001}/catalog_lines.parquet").to_pylist()
    got = {(r.file_name, r.line_no): r for r in catalog.load_catalog_exports(spark, sf001).collect()}
    want = {(r["file_name"], r["line_no"]): expected(r["value"]) for r in lines}
    assert {k: shown(v) for k, v in got.items()} == {k: v for k, v in want.items() if v}
    dates = {(r.file_name, r.line_no): (r.start_date, r.end_date) for r in catalog.record_dates(spark, sf001).collect()}
    assert {k: (v.start_date, v.end_date) for k, v in got.items()} == dates


@pytest.mark.parametrize("range_bytes", ["3000", "134217728"])
def test_folder_of_exports(spark, tmp_path, range_bytes):
    def line(i):
        return json.dumps({"record": {"naId": str(i) if i % 2 else i, "title": f"Log é {i} " + "x" * (i % 90)}}, ensure_ascii=False)

    many = [line(i) for i in range(700)]
    many[5], many[300], many[500] = "", '{"record": {"naId": 3', '{"record": null}'
    for name, text in {"a/many.jsonl": "\n".join(many) + "\n", "few.jsonl": "\n\r\n" + line(1) + "\r\n" + line(2), "none.jsonl": "", "a/other.json": "x"}.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(text.encode())
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, range_bytes)
    try:
        report = catalog.run_load_catalog_exports(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    finally:
        spark.conf.set(name, before)
    assert sorted(map(tuple, report)) == [("a/many.jsonl", 697, 3), ("few.jsonl", 2, 2)]
    bad = spark.read.parquet(str(tmp_path / "out/bad_lines")).orderBy("file_name", "line_no").collect()
    assert [tuple(r) for r in bad] == [("a/many.jsonl", 6, ""), ("a/many.jsonl", 301, many[300]), ("a/many.jsonl", 501, many[500]), ("few.jsonl", 1, ""), ("few.jsonl", 2, "")]
    got = {(r.file_name, r.line_no): (r.na_id, r.title) for r in spark.read.parquet(str(tmp_path / "out/records")).collect()}
    assert got["few.jsonl", 4][0] == "2" and all(got["a/many.jsonl", i + 1] == expected(x)[:2] for i, x in enumerate(many) if expected(x))
