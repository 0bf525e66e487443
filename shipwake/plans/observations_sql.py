"""Reference SQL (DuckDB dialect) for the observation, track and graph jobs.

Each constant states, over the raw `obs_raw` table, what the job of the
same name returns; tests compare the Spark jobs with them. The SQL is
deliberately plain (window functions over whole ships), the opposite of
the bucketed Spark plans, so the two are independent.
"""

from __future__ import annotations

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def safe_double(x: str) -> str:
    t = _trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '[+-]?inf(inity)?') THEN "
        f"(CASE WHEN starts_with({t}, '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END) END)"
    )


def log_hour(x: str) -> str:
    h = safe_double(x)
    return f"(CASE WHEN {h} >= 1 AND {h} <= 24 AND {h} = floor({h}) THEN CAST({h} AS INTEGER) END)"


def log_date(x: str) -> str:
    d = rf"regexp_replace({x}, '\s+$', '')"
    parts = ", ".join(f"TRY_CAST(split_part({d}, '-', {i}) AS INTEGER)" for i in (1, 2, 3))
    return f"(CASE WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try(make_date({parts})) END)"


def log_datetime(date: str, hour: str) -> str:
    return f"(CAST({log_date(date)} AS TIMESTAMP) + ({log_hour(hour)} - 1) * INTERVAL 1 HOUR)"


NUMERIC = ["lat", "lon", "baro", "temp_dry", "temp_wet", "temp_water", "wind_kts", "cloud_amount", "clear_sky"]

# typed rows of obs_raw: datetime, anchor, speed and the numeric columns as numbers (n_<col>)
PARSED = (
    "parsed AS (SELECT r.*, "
    + f"{log_datetime('date', 'hour')} AS dt, "
    + "coalesce(distance = 'a', false) AS at_anchor, "
    + f"{safe_double('distance')} AS speed, "
    + ", ".join(f"{safe_double(c)} AS n_{c}" for c in NUMERIC)
    + " FROM obs_raw r)"
)

_WRAP = "(CASE WHEN abs(dlon) > 180 THEN dlon - 360 * sign(dlon) ELSE dlon END)"

# all raw rows with both flags (before dedup)
FLAGGED = (
    PARSED
    + """,
lagged AS (
  SELECT *, n_lat - lag(n_lat) OVER w AS dlat, n_lon - lag(n_lon) OVER w AS dlon,
         (epoch(dt) - epoch(lag(dt) OVER w)) / 3600.0 AS gap_h,
         lag(row_seq) OVER w AS prev_row_seq
  FROM parsed
  WINDOW w AS (PARTITION BY ship ORDER BY dt NULLS FIRST, source_file, row_seq)
),
jumps AS (SELECT *, sqrt(power(60 * dlat, 2) + power(60 * """
    + _WRAP
    + """, 2)) AS jump_nm FROM lagged),
flagged AS (
  SELECT *, coalesce(jump_nm > 100 AND NOT isnan(jump_nm) AND gap_h <= 1, false) AS coord_flag,
         coalesce(n_temp_dry > 140 OR n_temp_dry < -60, false) AS temp_dry_flag
  FROM jumps
)"""
)

# kept rows: first (source_file, row_seq) per (ship, datetime), null datetimes of a ship as one group
CLEAN = (
    FLAGGED
    + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ship, dt ORDER BY source_file, row_seq) AS rn FROM flagged
),
clean AS (SELECT * FROM ranked WHERE rn = 1)"""
)

LOG_DATETIME = f"WITH {PARSED} SELECT row_seq, dt AS datetime FROM parsed"

SAFE_NUMBER_CAST = (
    f"WITH {PARSED} SELECT row_seq, "
    + ", ".join(f"n_{c} AS {c}" for c in NUMERIC)
    + ", speed FROM parsed"
)

ANCHOR_SPEED = f"WITH {PARSED} SELECT row_seq, at_anchor, NOT at_anchor AS underway, speed FROM parsed"

TEMPERATURE_FLAGS = f"""WITH {PARSED}
SELECT ship, count(*) AS n_rows,
       count(*) FILTER (WHERE n_temp_dry > 140 OR n_temp_dry < -60) AS n_flagged,
       min(n_temp_dry) FILTER (WHERE n_temp_dry > 140 OR n_temp_dry < -60) AS min_flagged,
       max(n_temp_dry) FILTER (WHERE n_temp_dry > 140 OR n_temp_dry < -60) AS max_flagged
FROM parsed GROUP BY ship"""

TIME_VALIDITY = f"""WITH {PARSED}, v AS (
  SELECT ship, dt, {log_hour('hour')} AS h FROM parsed
)
SELECT ship, count(*) AS n_rows, count(dt) AS n_valid,
       count(*) FILTER (WHERE h IS NULL) AS n_bad_hour,
       count(*) FILTER (WHERE h IS NOT NULL AND dt IS NULL) AS n_bad_date
FROM v GROUP BY ROLLUP (ship)"""

VALUE_RANGES = f"""WITH {PARSED}
SELECT 'lat' AS measure, count(n_lat) AS n, min(n_lat) AS min, max(n_lat) AS max FROM parsed
UNION ALL SELECT 'lon', count(n_lon), min(n_lon), max(n_lon) FROM parsed
UNION ALL SELECT 'baro', count(n_baro), min(n_baro), max(n_baro) FROM parsed"""

CLEAN_OBSERVATIONS = f"""WITH {CLEAN}
SELECT row_seq, ship, source_file, dt AS datetime, at_anchor, speed,
       n_lat AS lat, n_lon AS lon, n_baro AS baro, n_temp_dry AS temp_dry, n_temp_wet AS temp_wet,
       n_temp_water AS temp_water, n_wind_kts AS wind_kts, n_cloud_amount AS cloud_amount,
       n_clear_sky AS clear_sky, course, wind_dir_true, wind_dir_mag, weather, clouds, note,
       temp_dry_flag, coord_flag
FROM clean"""

DATASET_TOTALS = f"""WITH {CLEAN}
SELECT count(*) AS n_rows, count(DISTINCT ship) AS n_ships, count(DISTINCT source_file) AS n_files,
       min(dt) AS min_datetime, max(dt) AS max_datetime,
       count(*) FILTER (WHERE at_anchor) AS n_anchored,
       100.0 * count(*) FILTER (WHERE at_anchor) / nullif(count(*), 0) AS pct_anchored,
       count(*) FILTER (WHERE NOT at_anchor) AS n_underway,
       100.0 * count(*) FILTER (WHERE NOT at_anchor) / nullif(count(*), 0) AS pct_underway,
       count(*) FILTER (WHERE coord_flag) AS n_coord_flags,
       count(*) FILTER (WHERE temp_dry_flag) AS n_temp_flags
FROM clean"""


def _coverage_row(name: str, filled: str) -> str:
    return (
        f"SELECT '{name}' AS variable, count(*) FILTER (WHERE {filled}) AS n_all, "
        f"100.0 * count(*) FILTER (WHERE {filled}) / nullif(count(*), 0) AS pct_all, "
        f"count(*) FILTER (WHERE {filled} AND NOT at_anchor) AS n_underway, "
        f"100.0 * count(*) FILTER (WHERE {filled} AND NOT at_anchor) / "
        f"nullif(count(*) FILTER (WHERE NOT at_anchor), 0) AS pct_underway FROM clean"
    )


COVERAGE_REPORT = f"WITH {CLEAN} " + " UNION ALL ".join(
    [_coverage_row(c, f"n_{c} IS NOT NULL") for c in ["baro", "wind_kts", "temp_dry", "temp_wet", "temp_water"]]
    + [_coverage_row(c, f"({c} IS NOT NULL AND {c} <> '')") for c in ["weather", "clouds"]]
)

TOP_SHIPS_UNDERWAY = f"""WITH {CLEAN}, s AS (
  SELECT ship, count(*) AS n_underway, 100.0 * count(n_temp_water) / count(*) AS pct_sea_temp
  FROM clean WHERE NOT at_anchor GROUP BY ship
)
SELECT CAST(row_number() OVER (ORDER BY n_underway DESC, ship) AS INTEGER) AS rank, ship, n_underway, pct_sea_temp
FROM s ORDER BY n_underway DESC, ship LIMIT 10"""

_RAW_FILLED = ["baro", "wind_kts", "temp_dry", "temp_wet", "temp_water", "weather", "clouds", "wind_dir_true"]

RAW_TEXT_SUMMARY = (
    "SELECT 'rows' AS metric, '' AS item, count(*) AS value, CAST(NULL AS VARCHAR) AS text_value FROM obs_raw "
    "UNION ALL SELECT 'ships', '', count(DISTINCT ship), NULL FROM obs_raw "
    "UNION ALL SELECT 'files', '', count(DISTINCT source_file), NULL FROM obs_raw "
    "UNION ALL SELECT 'min_date', '', NULL, min(date) FROM obs_raw "
    "UNION ALL SELECT 'max_date', '', NULL, max(date) FROM obs_raw "
    "UNION ALL SELECT 'anchored', '', count(*) FILTER (WHERE distance = 'a'), NULL FROM obs_raw "
    + " ".join(
        f"UNION ALL SELECT 'filled', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> ''), NULL FROM obs_raw "
        f"UNION ALL SELECT 'filled_underway', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '' "
        f"AND distance IS DISTINCT FROM 'a'), NULL FROM obs_raw"
        for c in _RAW_FILLED
    )
    + " UNION ALL SELECT * FROM (SELECT 'top_ship', ship, count(*) AS n, NULL FROM obs_raw "
    "WHERE distance IS DISTINCT FROM 'a' GROUP BY ship ORDER BY n DESC, ship LIMIT 10)"
)

COORD_JUMP_FLAGS = f"WITH {FLAGGED} SELECT row_seq, coord_flag FROM flagged"

COORD_JUMP_REPORT = f"""WITH {FLAGGED}
SELECT row_seq, ship, dt AS datetime, prev_row_seq, jump_nm, gap_h AS gap_hours FROM flagged WHERE coord_flag"""

KEEP_FIRST_DEDUP = f"WITH {CLEAN} SELECT row_seq, ship, dt AS datetime FROM clean"

DEDUP_REPORT = f"""WITH {CLEAN}, b AS (SELECT ship, count(*) AS before FROM obs_raw GROUP BY ship),
a AS (SELECT ship, count(*) AS after FROM clean GROUP BY ship)
SELECT b.ship, before, after, before - after AS dropped FROM b JOIN a USING (ship) WHERE before > after
UNION ALL SELECT NULL, (SELECT count(*) FROM obs_raw), (SELECT count(*) FROM clean),
  (SELECT count(*) FROM obs_raw) - (SELECT count(*) FROM clean)"""

SHIP_HOUR_GAPS = f"""WITH {CLEAN}, g AS (
  SELECT ship, lag(dt) OVER (PARTITION BY ship ORDER BY dt) AS gap_start, dt AS gap_end FROM clean WHERE dt IS NOT NULL
)
SELECT ship, gap_start, gap_end, CAST((epoch(gap_end) - epoch(gap_start)) / 3600 AS BIGINT) AS gap_hours
FROM g WHERE (epoch(gap_end) - epoch(gap_start)) / 3600 > 6"""

UNDERWAY_SEA_TEMP_BY_DECADE = f"""WITH {CLEAN}
SELECT ship, CAST(year(dt) - year(dt) % 10 AS INTEGER) AS decade, count(*) AS n_underway,
       count(n_temp_water) AS n_sea_temp,
       count(*) FILTER (WHERE n_temp_water IS NOT NULL AND n_lat IS NOT NULL AND n_lon IS NOT NULL
                        AND NOT coord_flag) AS n_sea_temp_positioned
FROM clean WHERE NOT at_anchor AND dt IS NOT NULL GROUP BY ALL"""

YEAR_PROFILE = f"""WITH {CLEAN}, y AS (SELECT DISTINCT ship, CAST(year(dt) AS INTEGER) AS year FROM clean WHERE dt IS NOT NULL)
SELECT ship, min(year) AS min_year, max(year) AS max_year, CAST(count(DISTINCT year) AS INTEGER) AS n_years,
       list_sort(list_distinct(list(year))) AS years
FROM y GROUP BY ROLLUP (ship)"""

SOURCE_FILE_PROFILE = f"""WITH {PARSED}, f AS (
  SELECT *, CASE WHEN regexp_full_match(source_file, '(.*)_([0-9]{{4}})_(.*)')
                 THEN CAST(regexp_extract(source_file, '^(.*)_([0-9]{{4}})_(.*)$', 2) AS INTEGER) END AS name_year,
            CASE WHEN regexp_full_match(source_file, '(.*)_([0-9]{{4}})_(.*)')
                 THEN regexp_extract(source_file, '^(.*)_([0-9]{{4}})_(.*)$', 1) END AS name_ship
  FROM parsed
)
SELECT ship, source_file, count(*) AS n_rows, count(dt) AS n_valid_time, min(dt) AS first_datetime,
       max(dt) AS last_datetime, any_value(name_year) AS name_year,
       count(*) FILTER (WHERE dt IS NOT NULL AND name_year IS NOT NULL AND year(dt) <> name_year) AS n_other_year,
       coalesce(any_value(name_ship) = ship, false) AS ship_matches
FROM f GROUP BY ship, source_file"""


def _bad_number(c: str) -> str:
    t = _trim(c)
    n = safe_double(c)
    return f"CASE WHEN {t} IS NOT NULL AND {t} <> '' AND ({n} IS NULL OR isinf({n})) THEN 'bad_number:{c}' END"


OBSERVATION_QUARANTINE = (
    f"WITH {PARSED}, q AS (SELECT row_seq, ship, source_file, list_filter([CASE WHEN dt IS NULL THEN 'bad_datetime' END, "
    + ", ".join(_bad_number(c) for c in NUMERIC)
    + ", CASE WHEN n_temp_dry > 140 OR n_temp_dry < -60 THEN 'temp_flag' END"
    + ", CASE WHEN n_lat < -90 OR n_lat > 90 THEN 'lat_range' END"
    + ", CASE WHEN n_lon < -180 OR n_lon > 180 THEN 'lon_range' END], lambda x: x IS NOT NULL) AS reasons FROM parsed)"
    + " SELECT * FROM q WHERE len(reasons) > 0"
)

# positioned, timed kept rows with segment ids (whole-ship windows)
SEGMENTS = (
    CLEAN
    + """,
pts AS (SELECT * FROM clean WHERE n_lat IS NOT NULL AND n_lon IS NOT NULL AND dt IS NOT NULL),
pl AS (
  SELECT *, lag(dt) OVER w AS p_dt, lag(n_lon) OVER w AS p_lon, lag(n_lat) OVER w AS p_lat,
         lag(at_anchor) OVER w AS p_anchor, lag(coord_flag) OVER w AS p_flag
  FROM pts WINDOW w AS (PARTITION BY ship ORDER BY dt, row_seq)
),
starts AS (
  SELECT *, coalesce(p_dt IS NULL OR at_anchor OR p_anchor OR coord_flag OR p_flag
            OR (abs(n_lon - p_lon) > 180 AND NOT isnan(abs(n_lon - p_lon)))
            OR (epoch(dt) - epoch(p_dt)) / 3600 > 6 OR (epoch(dt) - epoch(p_dt)) <= 0, true) AS seg_start
  FROM pl
),
seg AS (
  SELECT *, sum(CASE WHEN seg_start THEN 1 ELSE 0 END) OVER (PARTITION BY ship ORDER BY dt, row_seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment_id
  FROM starts
),
legs AS (
  SELECT *, CASE WHEN NOT seg_start AND isfinite(p_lat) AND isfinite(p_lon) AND isfinite(n_lat) AND isfinite(n_lon) THEN 2 * 3440.065 * asin(least(1.0, sqrt(
      power(sin(radians(n_lat - p_lat) / 2), 2)
      + cos(radians(p_lat)) * cos(radians(n_lat)) * power(sin(radians(n_lon - p_lon) / 2), 2)))) END AS leg_nm
  FROM seg
)"""
)

TRACK_SEGMENTS = f"WITH {SEGMENTS} SELECT row_seq, ship, dt AS datetime, CAST(segment_id AS BIGINT) AS segment_id, at_anchor FROM seg"

TRACK_LINES = f"""WITH {SEGMENTS}
SELECT ship, CAST(segment_id AS BIGINT) AS segment_id, strftime(min(dt), '%Y-%m-%dT%H:%M:%S') AS start_time,
       strftime(max(dt), '%Y-%m-%dT%H:%M:%S') AS end_time, count(*) AS n_points,
       round(coalesce(sum(leg_nm), 0), 2) AS distance_nm,
       list([n_lon, n_lat] ORDER BY dt) AS coordinates
FROM legs WHERE NOT at_anchor GROUP BY ship, segment_id HAVING count(*) >= 2"""

SHIP_MANIFEST = f"""WITH {SEGMENTS},
lines AS (
  SELECT ship, segment_id, round(coalesce(sum(leg_nm), 0), 2) AS d FROM legs WHERE NOT at_anchor
  GROUP BY ship, segment_id HAVING count(*) >= 2
),
tot AS (SELECT ship, count(*) AS n_track_segments, sum(CAST(d AS DECIMAL(18, 2))) AS nm FROM lines GROUP BY ship),
m AS (
  SELECT ship,
    count(*) FILTER (WHERE n_lat IS NOT NULL AND n_lon IS NOT NULL) AS n_points,
    count(*) FILTER (WHERE NOT (n_lat IS NOT NULL AND n_lon IS NOT NULL)) AS n_dropped_no_coords,
    count(*) FILTER (WHERE n_lat IS NOT NULL AND n_lon IS NOT NULL AND at_anchor) AS n_anchored,
    count(*) FILTER (WHERE n_lat IS NOT NULL AND n_lon IS NOT NULL AND NOT at_anchor) AS n_underway,
    strftime(min(dt) FILTER (WHERE n_lat IS NOT NULL AND n_lon IS NOT NULL), '%Y-%m-%d') AS start_date,
    strftime(max(dt) FILTER (WHERE n_lat IS NOT NULL AND n_lon IS NOT NULL), '%Y-%m-%d') AS end_date,
    list_sort(list_distinct(list(CAST(year(dt) AS INTEGER)) FILTER (WHERE n_lat IS NOT NULL AND n_lon IS NOT NULL
      AND dt IS NOT NULL))) AS years,
    [round(min(n_lon) FILTER (WHERE n_lat IS NOT NULL), 4), round(min(n_lat) FILTER (WHERE n_lon IS NOT NULL), 4),
     round(max(n_lon) FILTER (WHERE n_lat IS NOT NULL), 4), round(max(n_lat) FILTER (WHERE n_lon IS NOT NULL), 4)] AS bounds,
    count(*) FILTER (WHERE n_lat IS NOT NULL AND n_lon IS NOT NULL AND coord_flag) AS n_coord_flags
  FROM clean GROUP BY ship
)
SELECT m.ship, n_points, n_dropped_no_coords, n_anchored, n_underway, start_date, end_date, years, bounds,
       coalesce(n_track_segments, 0) AS n_track_segments, CAST(round(coalesce(nm, 0), 1) AS DOUBLE) AS total_track_nm, n_coord_flags
FROM m LEFT JOIN tot USING (ship) WHERE n_points > 0"""

GEOJSON_POINTS = f"""WITH {CLEAN}
SELECT row_seq, n_lon AS lon, n_lat AS lat, ship, strftime(dt, '%Y-%m-%dT%H:%M:%S') AS datetime_text, at_anchor,
       speed, n_temp_dry AS temp_dry, n_temp_water AS temp_water, weather, coord_flag, temp_dry_flag
FROM clean WHERE n_lat IS NOT NULL AND n_lon IS NOT NULL"""

BUILD_GEO_LAYERS = f"""WITH {SEGMENTS},
long_segs AS (SELECT ship, segment_id FROM seg WHERE NOT at_anchor GROUP BY ALL HAVING count(*) >= 2)
SELECT row_seq, s.ship, dt AS datetime, n_lon AS lon, n_lat AS lat, at_anchor, coord_flag, temp_dry_flag,
       CAST(s.segment_id AS BIGINT) AS segment_id, NOT at_anchor AND l.ship IS NOT NULL AS in_track
FROM seg s LEFT JOIN long_segs l ON s.ship = l.ship AND s.segment_id = l.segment_id"""

_GROUPS = [
    ("temp_air", ["n_temp_dry", "n_temp_wet"]),
    ("temp_water", ["n_temp_water"]),
    ("pressure", ["n_baro"]),
    ("wind", ["n_wind_kts", "wind_dir_true", "wind_dir_mag"]),
    ("clouds", ["clouds", "n_cloud_amount", "n_clear_sky"]),
    ("weather", ["weather"]),
    ("ice", ["ice_log", "ice_1", "ice_2", "ice_index", "ice_terms"]),
    ("people", ["people"]),
    ("fauna", ["flora_fauna", "animals"]),
]


def _filled(c: str) -> str:
    return f"{c} IS NOT NULL" if c.startswith("n_") else f"({c} IS NOT NULL AND {c} <> '')"


_GROUP_LIST = (
    "list_filter(["
    + ", ".join(f"CASE WHEN {' OR '.join(_filled(c) for c in cols)} THEN '{g}' END" for g, cols in _GROUPS)
    + "], lambda x: x IS NOT NULL)"
)

GROUPED = CLEAN + f", grouped AS (SELECT *, {_GROUP_LIST} AS groups FROM clean)"

ROW_VARIABLE_GROUPS = f"WITH {GROUPED} SELECT row_seq, groups FROM grouped"

EDGES_YEAR = f"""WITH {GROUPED}
SELECT ship, CAST(year(dt) AS INTEGER) AS year, variable, count(*) AS count
FROM (SELECT ship, dt, unnest(groups) AS variable FROM grouped WHERE dt IS NOT NULL) GROUP BY ALL"""

_EDGES_DECADE_CTE = f"""{GROUPED},
ed AS (
  SELECT ship, CAST(year(dt) - year(dt) % 10 AS BIGINT) AS decade, variable, count(*) AS count
  FROM (SELECT ship, dt, unnest(groups) AS variable FROM grouped WHERE dt IS NOT NULL) GROUP BY ALL
)"""

EDGES_DECADE = f"WITH {_EDGES_DECADE_CTE} SELECT * FROM ed"

EDGE_CARDINALITY = f"""WITH {GROUPED},
ey AS (SELECT ship, year(dt) AS year, variable, count(*) AS count
       FROM (SELECT ship, dt, unnest(groups) AS variable FROM grouped WHERE dt IS NOT NULL) GROUP BY ALL)
SELECT count(*) AS n_edges, count(DISTINCT ship) AS n_ships, count(DISTINCT year) AS n_years,
       count(DISTINCT variable) AS n_variables, CAST(coalesce(sum(count), 0) AS BIGINT) AS total_count FROM ey"""

EDGE_ROLLUPS = f"""WITH {_EDGES_DECADE_CTE}
SELECT 'decade_variable' AS grouping, decade, variable, NULL AS ship, CAST(sum(count) AS BIGINT) AS total FROM ed GROUP BY decade, variable
UNION ALL SELECT 'variable_ship', NULL, variable, ship, CAST(sum(count) AS BIGINT) FROM ed GROUP BY variable, ship
UNION ALL SELECT 'ship', NULL, NULL, ship, CAST(sum(count) AS BIGINT) FROM ed GROUP BY ship
UNION ALL SELECT 'decade', decade, NULL, NULL, CAST(sum(count) AS BIGINT) FROM ed GROUP BY decade
UNION ALL SELECT 'variable', NULL, variable, NULL, CAST(sum(count) AS BIGINT) FROM ed GROUP BY variable"""

_NODES_CTE = f"""{_EDGES_DECADE_CTE},
nt AS (
  SELECT 'y_' || decade AS node_id, decade || 's' AS label, 'decade' AS node_type, CAST(sum(count) AS BIGINT) AS total,
         25.0 AS smin, 60.0 AS smax, CAST(decade AS VARCHAR) AS k, decade AS ord FROM ed GROUP BY decade
  UNION ALL SELECT 'v_' || variable, variable, 'variable', CAST(sum(count) AS BIGINT), 25.0, 55.0, variable,
         list_position(['temp_air', 'temp_water', 'pressure', 'wind', 'clouds', 'weather', 'ice', 'people', 'fauna'], variable)
         FROM ed GROUP BY variable
  UNION ALL SELECT 's_' || ship, ship, 'ship', CAST(sum(count) AS BIGINT), 15.0, 50.0, ship, NULL FROM ed GROUP BY ship
),
nodes AS (
  SELECT *, CASE WHEN min(total) OVER t = max(total) OVER t THEN (smin + smax) / 2
            ELSE smin + (total - min(total) OVER t) * 1.0 / (max(total) OVER t - min(total) OVER t) * (smax - smin) END AS size
  FROM nt WINDOW t AS (PARTITION BY node_type)
)"""

NODE_SIZES = f"WITH {_NODES_CTE} SELECT node_id, label, node_type, total, size FROM nodes"

LAYOUT_RANK = f"""WITH {_NODES_CTE}, r AS (
  SELECT node_id, node_type, row_number() OVER (PARTITION BY node_type ORDER BY ord, k) - 1 AS i,
         count(*) OVER (PARTITION BY node_type) AS n FROM nodes
)
SELECT node_id, node_type, CASE WHEN n = 1 THEN 0.5 ELSE i * 1.0 / (n - 1) END AS pos,
       -1000 + 2000 * (CASE WHEN n = 1 THEN 0.5 ELSE i * 1.0 / (n - 1) END) AS pinned FROM r"""

_GRAPH_CTE = f"""{_EDGES_DECADE_CTE},
g AS (
  SELECT 'y_' || decade AS source, 'v_' || variable AS target, 'decade_variable' AS edge_type,
         CAST(sum(count) AS BIGINT) AS count FROM ed GROUP BY decade, variable
  UNION ALL SELECT 'v_' || variable, 's_' || ship, 'variable_ship', CAST(sum(count) AS BIGINT) FROM ed GROUP BY variable, ship
)"""

EDGE_WEIGHTS = f"""WITH {_GRAPH_CTE}
SELECT source, target, edge_type, count,
       0.5 + 4 * count * 1.0 / max(count) OVER (PARTITION BY edge_type) AS weight_a,
       0.3 + 3 * count * 1.0 / max(count) OVER (PARTITION BY edge_type) AS weight_b FROM g"""

BUILD_COVERAGE_GRAPH = f"""WITH {_GRAPH_CTE}
SELECT source, target, edge_type, count, 0.3 + 3.7 * count * 1.0 / max(count) OVER () AS width FROM g"""
