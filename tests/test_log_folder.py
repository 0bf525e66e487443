"""Log files in folders, merged and published. The log lines are made up for the test."""

import duckdb
import pyarrow.parquet as pq
import pytest
from compare import rows_equal

from shipwake.plans import logfiles
from shipwake.plans.observations_sql import CLEAN_OBSERVATIONS
from shipwake.sources import loglines


@pytest.fixture
def small_ranges(spark):
    """Files are read in ranges of 1,500 bytes."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "1500")
    yield
    spark.conf.set(name, before)


def write(folder, files):
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(folder)


@pytest.fixture
def log_folder(sf001, tmp_path):
    """The stored log files as files."""
    files = pq.read_table(f"{sf001}/log_files.parquet", columns=["path", "content"]).to_pylist()
    return write(tmp_path / "logs", {f["path"]: f["content"] for f in files})


def test_files_of_a_folder_become_one_table(spark, tmp_path):
    logs = {
        "Albatross/Albatross_1890_wx.tsv": b"Date\tHour\n1890-01-01\t1\n1890-01-01\t2\n",
        "Bear/Bear_1891_wx.tsv": b"\r\nDate\tHour\r\n1891-05-04\t7\r\n",
        "Bear/notes.txt": b"not a log",
    }
    staged, out = str(tmp_path / "in"), str(tmp_path / "out")
    assert logfiles.run_stage_log_files(spark, write(tmp_path / "logs", logs), staged) == {"n_files": 2}
    stats = logfiles.run_ingest_log_files(spark, staged, out)
    assert (stats["n_files"], stats["n_rows"], stats["n_ships"]) == (2, 3, 2)


def test_one_file_is_read_by_many_tasks(spark, tmp_path, small_ranges):
    rows = [f"1890-01-{i % 28 + 1:02}\t{i % 24 + 1}\t{i}\t{'é' * (i % 40)}" for i in range(3000)]
    rows[7] = rows[7] + "\t"  # within the header's width
    text = "﻿\n\r\nYYYYMMDD\tHour\tLat\tRemarks\tnone\r\n" + "\r\n\n".join(rows)
    odd = "x\ty\n1\t2\n\n" + "1\t2\n" * 900 + "1\t2\t3\n" + "1\t2\t3\t4\n" * 900
    folder = write(tmp_path / "a+b c%41", {"v1/Bear/Bear_1890_WX.tsv": text.encode(), "v1/Bear/odd 100%.tsv": odd.encode(), "v1/Bear/blank.tsv": b"\n\n", "v1/Bear/cut.tsv": b"Lat\n\xff\xe2\x82\n7"})
    lines = loglines.folder_lines(spark, folder)
    assert lines.where("path like '%1890%'").select("start").distinct().count() > 20
    lines.write.parquet(str(tmp_path / "lines"))
    lines = spark.read.parquet(str(tmp_path / "lines"))
    ranges = loglines.ranges(lines)
    rejects = loglines.rejects(lines, ranges)
    assert [tuple(r) for r in rejects.collect()] == [("v1/Bear/odd 100%.tsv", "too_many_fields", 902)]
    got = loglines.aligned_rows(lines, ranges.join(rejects, "path", "left_anti")).orderBy("path", "line_no").collect()
    assert [(r.line_no, r.lat, r.ship) for r in got if "1890" in r.path] == [(i + 1, str(i), "Bear") for i in range(3000)]
    assert [(r.line_no, r.lat) for r in got if "cut" in r.path] == [(1, "��"), (2, "7")]


def test_published_set_from_files(spark, sf001, log_folder, tmp_path, small_ranges):
    out = str(tmp_path / "out")
    report = logfiles.run_publish_observations(spark, log_folder, out)

    def stored(name):
        return sorted(map(str, spark.read.parquet(f"{out}/{name}").collect()))

    # ranges of files give what whole files give
    assert stored("raw") == sorted(map(str, logfiles.ingest_log_files(spark, sf001).collect()))
    assert stored("rejects") == sorted(map(str, logfiles.file_rejects(spark, sf001).collect()))
    assert stored("superseded") == sorted(map(str, logfiles.superseded_files(spark, sf001).collect()))
    published = logfiles.publish_observations(spark, sf001).collect()
    assert stored("observations") == sorted(map(str, published))
    load = logfiles.load_stats(spark, sf001).first()
    assert all(report[c] == load[c] for c in load.asDict())
    dropped = spark.read.parquet(f"{out}/dropped").where("ship is null").first()
    assert (dropped.before, dropped.after) == (report["n_rows"], len(published))

    # the cleaning rules, over the merged rows numbered by path and line
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    db.execute(f"CREATE VIEW obs_raw AS SELECT *, row_number() OVER (ORDER BY path, line_no) AS row_seq FROM '{out}/raw/*.parquet'")
    columns = [c for c in published[0].asDict() if c not in ("path", "line_no")]
    want = db.execute(f"SELECT r.path, r.line_no, {', '.join('c.' + c for c in columns)} FROM ({CLEAN_OBSERVATIONS}) c JOIN obs_raw r USING (row_seq)").fetchall()
    same, message = rows_equal(published, want)
    assert same, message
