"""Study extracts on built rows with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from test_observations import at, raw_rows

from shipwake.operators import observations as obs
from shipwake.operators import studies


def clean(spark, rows):
    return obs.clean_all(raw_rows(spark, rows))


def test_noon_position_is_the_nearest_hour_and_the_earlier_of_two(spark):
    rows = [at(9, 1, 1), at(11, 2, 2), at(13, 3, 3), at(12, 95, 0), at(23, 4, 4, day="1880-01-02")]
    out = studies.noon_positions(clean(spark, rows)).select("date", "row_seq", "hours_from_noon").collect()
    assert sorted(map(tuple, out)) == [(dt.date(1880, 1, 1), 2, -1), (dt.date(1880, 1, 2), 5, 11)]


@pytest.mark.parametrize(
    "text, knots, point",
    [
        ("N by E", None, "NbE"), ("nxe", None, "NbE"), (" sw b s ", None, "SWbS"), ("0", None, "N"), ("360", None, "N"),
        ("5.625", None, "NbE"), ("5.6", None, "N"), ("354.375", None, "N"), ("888", None, "Calm/Var"), ("", 888.0, "Calm/Var"), (None, 888.0, "Calm/Var"),
        (None, 5.0, None), (" ", None, None), ("CALM", 888.0, "Calm"), ("Variable", None, "Var"), ("361", None, "Other"), ("inf", None, "Other"), ("up", None, "Other"),
    ],
)
def test_wind_point(spark, text, knots, point):
    df = spark.createDataFrame([(text, knots)], "d string, k double")
    assert df.select(studies.wind_point(F.col("d"), F.col("k"))).first()[0] == point


def test_wind_counts_join_spellings(spark):
    rows = [at(0, 0, 0, wind_dir_true="NbE"), at(1, 0, 0, wind_dir_true="N by E"), at(2, 0, 0), at(3, 0, 0, wind_kts="888")]
    out = studies.wind_direction_counts(clean(spark, rows)).collect()
    assert sorted(map(tuple, out)) == [("S", 1880, "Calm/Var", 1), ("S", 1880, "NbE", 2)]


def test_ice_terms_count_once_per_row(spark):
    rows = [
        at(0, 0, 0, ice_1="Pack  Ice", ice_2=" pack ice "), at(1, 0, 0, ice_log="1"), at(2, 0, 0),
        at(0, 0, 0, ship="T", ice_terms="floe"), at(1, 0, 0, ship="T", ice_1="PACK ICE"),
    ]
    out = {(r.year, r.term): (r.n_rows, r.n_ships) for r in studies.ice_observation_summary(clean(spark, rows)).collect()}
    assert out == {(1880, None): (4, 2), (1880, "pack ice"): (2, 2), (1880, "floe"): (1, 1)}


def test_track_lengths_add_up_in_the_decade_of_the_start(spark):
    lines = spark.createDataFrame(
        [("S", "1889-12-31T23:00:00", 3, 0.1), ("S", "1880-01-01T00:00:00", 2, 0.2), ("S", "1890-01-01T00:00:00", 2, 0.0)],
        "ship string, start_time string, n_points long, distance_nm double",
    )
    assert sorted(map(tuple, studies.track_length_by_decade(lines).collect())) == [("S", 1880, 2, 5, 0.3), ("S", 1890, 1, 2, 0.0)]


def test_conflicts_compare_numbers_and_name_the_kept_value(spark):
    rows = [
        at(0, "5", "-0", source_file="b"), at(0, " 5.0", "0", source_file="a", baro=None), at(0, 5, 0, source_file="c", baro="30"),
        at(0, 5, 0, source_file="d", baro="29"), at(1, 1, 1, baro="30"), {"lat": "1"}, {"lat": "2"},
    ]
    out = studies.transcription_conflicts(obs.parse_observations(raw_rows(spark, rows))).drop("datetime").collect()
    assert [tuple(r) for r in out] == [("S", "baro", [29.0, 30.0], 2, 2, None)]


def test_sightings_are_listed_once_per_hour_and_untimed_ones_all(spark):
    rows = [
        at(0, 1, 1, animals=" whale ", source_file="b"), at(0, 2, 2, animals="whale", source_file="a"), at(0, 1, 1, flora_fauna="whale"),
        {"animals": "seal"}, {"animals": "seal"}, at(3, 1, 1, animals=" "),
    ]
    out = studies.wildlife_sightings(obs.flagged_observations(raw_rows(spark, rows))).select("row_seq", "source_column", "sighting")
    assert sorted(map(tuple, out.collect())) == [(2, "animals", "whale"), (3, "flora_fauna", "whale"), (4, "animals", "seal"), (5, "animals", "seal")]


def test_grid_cells_at_the_pole_and_date_line(spark):
    rows = [
        at(0, 90, 180, temp_water="30"), at(5, 87, -178, temp_water="40"), at(9, -0.1, 0, temp_water="400", baro="30"),
        at(12, 0, 0, temp_dry="50", distance="a"), at(0, 86, -176, ship="T", temp_water="50"),
    ]
    out = studies.monthly_climate_grid(clean(spark, rows)).collect()
    assert sorted(map(tuple, out)) == [
        ("baro", 1880, 1, -5, 0, 1, 1, 30.0, 30.0, 30.0), ("temp_water", 1880, 1, 85, -180, 3, 2, 40.0, 30.0, 50.0)
    ]


def test_positions_are_filled_between_fixes_up_to_six_hours_apart(spark):
    rows = [
        at(21, 0, 179), at(23, None, None), at(1, None, 5, day="1880-01-02"), at(3, 3, -179, day="1880-01-02"),
        at(5, None, None, day="1880-01-02"), at(10, 3, -179, day="1880-01-02"), at(11, None, None, day="1880-01-02"), {"lat": "1", "lon": "1"},
    ]
    out = {r.row_seq: (r.lat, r.lon, r.position) for r in studies.fill_positions(clean(spark, rows)).collect()}
    assert out == {
        1: (0.0, 179.0, "fix"), 2: (1.0, 179.6667, "interpolated"), 3: (2.0, -179.6667, "interpolated"), 4: (3.0, -179.0, "fix"),
        5: (None, None, "none"), 6: (3.0, -179.0, "fix"), 7: (None, None, "none"),
    }


def test_text_index_counts_words_over_all_pages(spark):
    pages = spark.createDataFrame(
        [("1", 1, [("b", "Ice, ICE-floe 12"), (None, "ice"), ("c", None)]), ("1", 2, [("a", "ice")]), ("2", 1, [])],
        "na_id string, page int, objects array<struct<object_id string, extracted_text string>>",
    )
    out = {(r.word, r.na_id): (r.n_occurrences, r.object_ids) for r in studies.text_index(pages).collect()}
    assert out == {("ice", "1"): (4, ["a", "b"]), ("floe", "1"): (1, ["b"]), ("12", "1"): (1, ["b"])}


def test_text_index_deals_the_pages_of_one_split_to_several_tasks(spark):
    pages = spark.createDataFrame(
        [(str(i), 1, [("a", "Ice ahead")]) for i in range(40)],
        "na_id string, page int, objects array<struct<object_id string, extracted_text string>>",
    ).coalesce(1)
    index = studies.text_index(pages)
    assert index.count() == 80
    assert f", {studies.TASKS_PER_SPLIT}), REPARTITION_BY_NUM" in index._jdf.queryExecution().executedPlan().toString()
