"""Cleaning, jump flags, dedup, track segments and coverage edges on built rows."""

import random

import pytest
from pyspark.sql import functions as F

from shipwake.operators import graph, tracks
from shipwake.operators import observations as obs
from shipwake.plans.graph import row_variable_groups
from shipwake.schema import CANONICAL_COLUMNS

RAW_SCHEMA = ", ".join(["row_seq bigint"] + [f"{c} string" for c in CANONICAL_COLUMNS] + ["ship string", "source_file string"])


def raw_rows(spark, rows):
    """obs_raw-shaped rows from dicts; unnamed columns are null."""
    full = []
    for i, r in enumerate(rows):
        full.append(
            tuple([r.get("row_seq", i + 1)] + [r.get(c) for c in CANONICAL_COLUMNS] + [r.get("ship", "S"), r.get("source_file", "S_1880_WX.tsv")])
        )
    return spark.createDataFrame(full, RAW_SCHEMA)


def at(hour, lat, lon, day="1880-01-01", **extra):
    """A row at clock hour `hour` (log hour hour + 1) of `day`."""
    return {"date": day, "hour": str(hour + 1), "lat": None if lat is None else str(lat),
            "lon": None if lon is None else str(lon), **extra}


def flags(spark, rows):
    out = obs.flagged_observations(raw_rows(spark, rows)).select("row_seq", "coord_flag")
    return dict(out.collect())


def test_jump_of_two_degrees_in_an_hour_is_flagged(spark):
    assert flags(spark, [at(0, 0, 0), at(1, 2, 0)]) == {1: False, 2: True}


def test_jump_across_the_date_line_wraps(spark):
    assert flags(spark, [at(0, 0, 179.5), at(1, 0, -179.5)]) == {1: False, 2: False}


def test_same_jump_over_two_hours_is_not_flagged(spark):
    assert flags(spark, [at(0, 0, 0), at(2, 2, 0)]) == {1: False, 2: False}


def test_two_rows_in_one_hour_compare_with_gap_zero(spark):
    rows = [at(5, 0, 0, source_file="A.tsv"), at(5, 2, 0, source_file="B.tsv")]
    assert flags(spark, rows) == {1: False, 2: True}


def test_missing_position_never_flags(spark):
    assert flags(spark, [at(0, None, 0), at(1, 2, 0), at(2, 4, None)]) == {1: False, 2: False, 3: False}


def test_jump_across_midnight_uses_previous_day(spark):
    rows = [at(23, 0, 0, day="1880-01-01"), at(0, 3, 0, day="1880-01-02")]
    assert flags(spark, rows) == {1: False, 2: True}


def test_previous_row_days_back_is_not_a_jump(spark):
    rows = [at(23, 0, 0, day="1880-01-01"), at(0, 3, 0, day="1880-01-05")]
    assert flags(spark, rows) == {1: False, 2: False}


def test_dedup_keeps_smallest_file_then_row(spark):
    rows = [
        at(3, 1, 1, source_file="B.tsv"),
        at(3, 1, 1, source_file="A.tsv"),
        at(3, 1, 1, source_file="A.tsv"),
        {"date": None, "hour": "1", "source_file": "B.tsv"},
        {"date": "junk", "hour": "1", "source_file": "A.tsv"},
        at(4, 1, 1, ship="T", source_file="Z.tsv"),
    ]
    kept = obs.keep_first(obs.parse_observations(raw_rows(spark, rows)))
    assert sorted(r.row_seq for r in kept.collect()) == [2, 5, 6]


def test_dedup_is_idempotent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/obs_raw.parquet")
    once = obs.keep_first(obs.parse_observations(raw))
    ids = once.select("row_seq")
    twice = obs.keep_first(obs.parse_observations(raw.join(ids, "row_seq", "left_semi")))
    assert sorted(r[0] for r in once.select("row_seq").collect()) == sorted(r[0] for r in twice.select("row_seq").collect())


def segmented(spark, rows):
    clean = obs.clean_all(raw_rows(spark, rows))
    return tracks.with_segments(tracks.positioned(clean))


SEGMENT_ROWS = [
    at(0, 10, 20), at(1, 10.5, 20), at(2, 10.5, 20, distance="a"),
    at(3, 11, 20), at(4, 11.5, 20), at(12, 12, 20),
]


def test_segment_ids_break_at_anchor_and_gap(spark):
    seg = segmented(spark, SEGMENT_ROWS).orderBy("row_seq")
    assert [r.segment_id for r in seg.collect()] == [1, 1, 2, 3, 3, 4]


def test_track_lines_drop_single_points(spark):
    lines = tracks.track_lines(segmented(spark, SEGMENT_ROWS)).orderBy("segment_id").collect()
    assert [(r.segment_id, r.n_points, r.distance_nm) for r in lines] == [(1, 2, 30.02), (3, 2, 30.02)]
    assert lines[0].start_time == "1880-01-01T00:00:00" and lines[0].end_time == "1880-01-01T01:00:00"
    assert lines[0].coordinates == [[20.0, 10.0], [20.0, 10.5]]


def test_flagged_row_belongs_to_no_track(spark):
    rows = [at(0, 10, 20), at(1, 10.1, 20), at(2, 14, 20), at(3, 14.1, 20), at(4, 14.2, 20)]
    seg = segmented(spark, rows).orderBy("row_seq").collect()
    ids = [r.segment_id for r in seg]
    assert ids == [1, 1, 2, 3, 3]
    lines = tracks.track_lines(segmented(spark, rows)).collect()
    assert sorted(r.segment_id for r in lines) == [1, 3]


def test_date_line_crossing_breaks_the_track(spark):
    rows = [at(0, 0, 179.4), at(1, 0, 179.5), at(2, 0, -179.5), at(3, 0, -179.4)]
    seg = segmented(spark, rows).orderBy("row_seq")
    assert [r.segment_id for r in seg.collect()] == [1, 1, 2, 2]


def test_segment_count_runs_across_days(spark):
    rows = [at(h % 24, 10 + 0.1 * h, 20, day=f"1880-01-0{1 + h // 24}") for h in range(0, 72, 5)]
    rows[4]["distance"] = "a"
    seg = segmented(spark, rows).orderBy("row_seq").collect()
    ids = [r.segment_id for r in seg]
    assert ids[0] == 1 and ids == sorted(ids)
    assert ids[4] == ids[3] + 1 and ids[5] == ids[4] + 1


def test_edges_count_each_group_once(spark):
    rows = [
        at(0, 1, 1, temp_wet="50", weather="", animals="x", flora_fauna="y"),
        {"date": None, "hour": "1", "temp_dry": "40"},
    ]
    clean = obs.clean_all(raw_rows(spark, rows))
    edges = {(r.variable, r["count"]) for r in graph.edges(clean, "decade").collect()}
    assert edges == {("temp_air", 1), ("fauna", 1)}


def test_node_sizes_scale_within_type(spark):
    ed = spark.createDataFrame(
        [("A", 1880, "wind", 10), ("B", 1880, "wind", 20), ("C", 1880, "wind", 30)],
        "ship string, decade bigint, variable string, count bigint",
    )
    nodes = {r.node_id: r.size for r in graph.node_sizes(ed).collect()}
    assert nodes["s_A"] == pytest.approx(15.0) and nodes["s_C"] == pytest.approx(50.0)
    assert nodes["s_B"] == pytest.approx(32.5)
    assert nodes["v_wind"] == pytest.approx(40.0) and nodes["y_1880"] == pytest.approx(42.5)


def test_layout_rank_spreads_evenly(spark):
    ed = spark.createDataFrame(
        [("A", 1880, "wind", 1), ("B", 1890, "wind", 2), ("C", 1900, "wind", 3)],
        "ship string, decade bigint, variable string, count bigint",
    )
    ranks = {r.node_id: r for r in graph.layout_rank(graph.node_sizes(ed)).collect()}
    assert [ranks[f"s_{s}"].pos for s in "ABC"] == pytest.approx([0.0, 0.5, 1.0])
    assert ranks["v_wind"].pos == pytest.approx(0.5)


def test_edge_sums_agree_by_decade_and_by_ship(spark, sf001):
    clean = obs.clean_all(spark.read.parquet(f"{sf001}/obs_raw.parquet"))
    ed = graph.edges(clean, "decade")
    by_decade = ed.groupBy("decade").agg(F.sum("count").alias("n")).agg(F.sum("n")).first()[0]
    by_ship = ed.groupBy("ship").agg(F.sum("count").alias("n")).agg(F.sum("n")).first()[0]
    assert by_decade == by_ship > 0


def test_an_hour_with_a_mass_of_rows(spark):
    r = random.Random(4)
    rows = [at(r.randrange(24), r.choice([0, 0.5, 3, None]), r.choice([0, 1, 179]), day=f"1880-01-0{r.randrange(1, 4)}", source_file=r.choice("ABC"), ship=r.choice("ST")) for _ in range(1200)]
    rows += [at(7, r.choice([0, 3]), 0, source_file=r.choice("ABC"), ship="T") for _ in range(1500)]
    rows += [at(7, 0, 0, day="none", source_file=r.choice("ABC"), ship="T") for _ in range(600)]
    raw = raw_rows(spark, rows).repartition(16)
    want = {}
    for row in obs.flagged_observations(raw).collect():
        key = row.ship, row.eh
        want[key] = min(want.get(key, (row.source_file, row.row_seq, row.coord_flag)), (row.source_file, row.row_seq, row.coord_flag))
    cleaned = obs.clean_all(raw)
    assert {(r.ship, r.eh): (r.source_file, r.row_seq, r.coord_flag) for r in cleaned.collect()} == want
    assert cleaned.where("coord_flag").count() > 5


def test_rows_dealt_before_the_sort_give_the_same_first_rows(spark):
    r = random.Random(5)
    rows = [at(r.randrange(24), 0, 0, day=f"1880-01-0{r.randrange(1, 4)}", source_file=r.choice("ABC"), ship=r.choice("ST")) for _ in range(300)]
    rows += [at(7, 0, 0, day=r.choice(["1880-01-02", "none"]), source_file=r.choice("BC"), ship="T") for _ in range(500)]
    # sparse numbers, so that the rows of one hour lie in many blocks
    rows = [row | {"row_seq": 700 * i} for i, row in enumerate(rows)]
    parsed = obs.parse_observations(raw_rows(spark, rows))
    dealt = obs.keep_first_dealt(parsed, 8).select("ship", "eh", "row_seq").collect()
    assert sorted(dealt, key=str) == sorted(obs.keep_first(parsed).select("ship", "eh", "row_seq").collect(), key=str)


def test_graph_keeps_one_row_per_hour_of_short_rows(spark, tmp_path):
    rows = [at(0, 1, 1, weather="b", note="x" * 500), at(0, 1, 1, people="y"), {"date": None, "hour": "1", "temp_dry": "40"}]
    raw_rows(spark, rows).write.parquet(str(tmp_path / "obs_raw.parquet"))
    groups = row_variable_groups(spark, str(tmp_path))
    assert dict(groups.collect()) == {1: ["weather"], 3: ["temp_air"]}
    plan = groups._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Window":
        plan = plan.children().head()
    assert plan.output().size() <= 7
