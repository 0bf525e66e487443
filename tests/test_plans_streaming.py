"""Plan shape of the main jobs, the written outputs, and stream restarts."""

import os
import re
import shutil
import tempfile

import pytest

from shipwake.operators import graph as graph_steps
from shipwake.operators import sequence
from shipwake.plans import archive, catalog, geo, graph, logfiles, observations
from shipwake.schema import NUMERIC_COLUMNS
from shipwake.streaming import catalog_index
from shipwake.streaming.common import dir_stream


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    observations.clean_observations, observations.dataset_totals, observations.coord_jump_flags,
    observations.observation_quarantine, geo.track_lines, graph.edges_decade,
    catalog.build_catalog_index, archive.build_api_index, archive.run_asset_batch,
    logfiles.ingest_log_files,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", text)


def test_jump_flags_read_only_needed_columns(spark, sf001):
    text = plan_text(observations.coord_jump_flags(spark, sf001))
    read = " ".join(re.findall(r"ReadSchema: struct<[^>]*>", text))
    assert "lat:" in read and "note:" not in read and "url_w:" not in read


def test_ordered_scan_shuffles_once_on_ship_and_day(spark, sf001):
    df = observations.coord_jump_flags(spark, sf001)
    text = plan_text(df)
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    on_ship_day = [e for e in exchanges if e.startswith("ship") and "_bucket" in e]
    assert len(on_ship_day) == 1


@pytest.mark.parametrize("job", [graph.edges_decade, observations.coverage_report, observations.keep_first_dedup, catalog.ship_archive_crosswalk], ids=lambda j: j.__name__)
def test_observations_are_read_once(spark, sf001, job):
    assert plan_text(job(spark, sf001)).count("obs_raw.parquet") == 1


def test_groups_are_cut_to_their_first_row_before_the_shuffle(spark, sf001):
    text = plan_text(observations.keep_first_dedup(spark, sf001))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", text)


SMALL_SORTS = [graph.edge_rollups, graph.edge_weights, graph.edges_decade, graph.layout_rank, graph.node_sizes]


@pytest.mark.parametrize("job", SMALL_SORTS, ids=lambda j: j.__name__)
def test_coverage_graph_sorts_no_whole_input_split(spark, sf001, monkeypatch, job):
    for module in (graph_steps, sequence):  # one plan from the scan to the result
        monkeypatch.setattr(module, "materialized", lambda df: df)
    *branches, _ = plan_text(job(spark, sf001)).split("FileScan")
    assert branches
    for branch in branches:
        assert "Sort" not in branch.rpartition("Exchange")[2]


def test_coverage_graph_of_many_splits_is_dealt_to_a_bounded_number_of_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(graph, "TASKS_PER_SPLIT", 5000)
    dealt = re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan_text(graph.edges_decade(spark, sf001)))
    assert dealt == ["200", "200"]


def test_quarantine_reads_each_number_once(spark, sf001):
    text = plan_text(observations.observation_quarantine(spark, sf001))
    assert text.count("regexp_extract(") == len(NUMERIC_COLUMNS) + 2  # and once the date and the hour


def test_clean_job_writes_flagged_dedup_and_reports(spark, sf001):
    out = tempfile.mkdtemp(prefix="clean-")
    stats = observations.run_clean_observations(spark, sf001, out)
    for part in ["flagged", "dedup", "dedup_report", "clean_report"]:
        assert os.path.isdir(os.path.join(out, part))
    dedup = spark.read.parquet(os.path.join(out, "dedup"))
    assert dedup.count() == observations.clean_observations(spark, sf001).count()
    assert stats["rows"] == spark.read.parquet(f"{sf001}/obs_raw.parquet").count()


def test_quarantine_job_writes_rows_and_counts(spark, sf001):
    out = tempfile.mkdtemp(prefix="quarantine-")
    counts = {r.reason: r.n_rows for r in observations.run_observation_quarantine(spark, sf001, out).collect()}
    q = spark.read.parquet(os.path.join(out, "quarantine"))
    assert sum(counts.values()) == q.selectExpr("sum(size(reasons))").first()[0]
    assert q.count() == observations.observation_quarantine(spark, sf001).count()


def land_files(df, folder):
    """Write df elsewhere, then copy its Parquet files into the watched folder."""
    staged = tempfile.mkdtemp(prefix="staged-")
    df.write.mode("overwrite").parquet(os.path.join(staged, "t"))
    for name in os.listdir(os.path.join(staged, "t")):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(staged, "t", name), os.path.join(folder, f"{os.path.basename(staged)}-{name}"))


def test_catalog_stream_restarts_without_duplicates(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/catalog_lines.parquet")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    assert len(names) >= 1
    land = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-")
    first, rest = names[: max(1, len(names) // 2)], names[max(1, len(names) // 2):]
    land_files(lines.where(lines.file_name.isin(first)), land)

    def run():
        catalog_index.start(dir_stream(spark, land, lines.schema), out)
        return catalog_index.index(spark, out, lines.schema)

    n1 = run().count()
    assert run().count() == n1
    if rest:
        land_files(lines.where(lines.file_name.isin(rest)), land)
    whole = catalog.build_catalog_index(spark, sf001)
    got = run()
    assert got.count() == whole.count()
    assert got.select("file_name", "line_no").distinct().count() == got.count()


def test_catalog_json_is_parsed_once(spark, sf001):
    text = plan_text(catalog.build_catalog_index(spark, sf001))
    assert text.count("from_json(") == 1


def test_log_file_lines_are_split_once(spark, sf001):
    text = plan_text(logfiles.ingest_log_files(spark, sf001))
    # the whole-file split into lines (decode, then split on line ends) appears in one place only
    assert text.count("makeValid()") == 1


def test_catalog_stream_keeps_no_parsed_lines_in_memory(spark, tmp_path, monkeypatch):
    cached, write = [], catalog_index.write_batch

    def watched(df, sink, batch_id):
        cached.append("InMemoryRelation" in df._jdf.queryExecution().withCachedData().toString())
        write(df, sink, batch_id)

    monkeypatch.setattr(catalog_index, "write_batch", watched)
    lines = spark.createDataFrame([("a.jsonl", 1, '{"record": {"naId": 1}}'), ("a.jsonl", 2, "no json")], "file_name string, line_no int, value string")
    lines.write.parquet(str(tmp_path / "lines"))
    catalog_index.start(dir_stream(spark, str(tmp_path / "lines"), lines.schema), str(tmp_path / "out"))
    assert cached and not any(cached)
    counts = {r.file_name: (r.n_lines, r.n_skipped, r.n_errors) for r in catalog_index.counters(spark, str(tmp_path / "out")).collect()}
    assert counts == {"a.jsonl": (2, 1, 1), None: (2, 1, 1)}
