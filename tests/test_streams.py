"""Streams that keep one current row per key: equal to the batch result after restarts, late rows and stops."""

import pytest
from compare import rows_equal
from test_plans_streaming import land_files

from shipwake.plans import archive, observations
from shipwake.streaming import current, download_status, observation_dedup
from shipwake.streaming.common import dir_stream


def batch_result(spark, folder, job):
    if job is download_status:
        return archive.record_status(spark, folder).select("na_id", "finished_at", "status")
    clean = observations.clean_observations(spark, folder)
    return clean.select("row_seq", "ship", "datetime", "at_anchor", "lat", "lon", "temp_dry", "temp_dry_flag")


@pytest.mark.parametrize("job, name, order", [(download_status, "download_outcomes", "finished_at"), (observation_dedup, "obs_raw", "source_file")])
def test_late_rows_and_restarts(spark, sf001, tmp_path, job, name, order):
    rows = spark.read.parquet(f"{sf001}/{name}.parquet")
    middle = rows.approxQuantile("batch_id" if name == "download_outcomes" else "row_seq", [0.5], 0)[0]
    late = rows[("batch_id" if name == "download_outcomes" else "row_seq")] < middle
    land, out = tmp_path / "land", str(tmp_path / "out")
    land.mkdir()
    # later rows first, then earlier ones together with repeats
    for part in (rows.where(~late), rows.where(late).unionByName(rows.where(~late).limit(50))):
        land_files(part, str(land))
        job.start(dir_stream(spark, str(land), rows.schema), out)
        job.start(dir_stream(spark, str(land), rows.schema), out)
    got = job.current(spark, out)
    same, message = rows_equal(got.collect(), batch_result(spark, sf001, job).collect())
    assert same, message
    table = job.table(spark, out)
    version, slots = table.state()
    assert version == 2 and table.rows().count() == table.rows().select(*table.keys).distinct().count()


def largest(rows):
    return rows.groupBy("k").agg({"v": "max"}).toDF("k", "v")


def test_batch_counts_whole_or_not_at_all(spark, tmp_path, monkeypatch):
    schema = "k string, v int"
    table = current.CurrentTable(spark, str(tmp_path), schema, ["k"], largest, buckets=4)

    def merge(*rows):
        table.merge(spark.createDataFrame(rows, schema))

    def held():
        return {r.k: r.v for r in table.rows().collect()}

    assert held() == {}
    merge(*((str(i), 1) for i in range(20)), (None, 1))
    write = current.write_parquet

    def stop(*args, **options):
        raise RuntimeError("stopped")

    monkeypatch.setattr(current, "write_parquet", stop)
    with pytest.raises(RuntimeError):
        merge(("3", 5), (None, 7))
    assert held() == {**{str(i): 1 for i in range(20)}, None: 1}
    monkeypatch.setattr(current, "write_parquet", write)
    _, before = table.state()
    for _ in range(2):
        merge(("3", 5), ("3", 2), ("new", 1))
    assert held() == {**{str(i): 1 for i in range(20)}, None: 1, "3": 5, "new": 1}
    merge(("3", 6))
    _, after = table.state()
    assert held()["3"] == 6 and sum(a != b for a, b in zip(before, after)) <= 2  # other buckets were left alone
    merge()
    assert len(list(tmp_path.glob("rows/slot=*/bucket=*"))) <= 8
