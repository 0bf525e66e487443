"""Reference SQL (DuckDB dialect) for the catalog index jobs over `catalog_lines`.

Works on the JSON text with DuckDB's JSON functions, independently of the
typed `from_json` parse the Spark jobs use. Character classes spell out the
Unicode word, digit and space classes the titles are read with.
"""

from __future__ import annotations

from shipwake.plans import observations_sql as _osql

W = r"[\p{L}\p{Nd}\p{M}\p{Pc}]"
D = r"\p{Nd}"
S = r"[\s\x{0B}\x{85}\p{Z}]"


def utrim(x: str) -> str:
    return f"regexp_replace({x}, '^{S}+|{S}+$', '', 'g')"


# one row per line: the record (JSON) when the line is an object with an object-valued record
LINES = """lines AS (
  SELECT file_name, line_no, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.record') = 'OBJECT'
              THEN json_extract(value, '$.record') END AS rec
  FROM catalog_lines
)"""

_SERIES = """list_filter(CAST(json_extract(rec, '$.ancestors[*]') AS JSON[]),
                        lambda a: json_extract_string(a, '$.levelOfDescription') = 'series')[1]"""

SERIES = (
    LINES
    + f""",
series AS (
  SELECT *, CASE WHEN json_type({_SERIES}, '$.naId') IN ('UBIGINT', 'BIGINT')
                 THEN CAST(json_extract({_SERIES}, '$.naId') AS BIGINT) END AS series_naid
  FROM lines
),
status AS (
  SELECT *, CASE WHEN rec IS NULL THEN 'error' WHEN series_naid IN (581208, 594258) THEN 'kept' ELSE 'skipped' END AS status
  FROM series
)"""
)

SERIES_FILTER = f"WITH {SERIES} SELECT file_name, line_no, status, CASE WHEN rec IS NOT NULL THEN series_naid END AS series_naid FROM status"

CATALOG_COUNTERS = f"""WITH {SERIES}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE status = 'kept') AS n_kept,
       count(*) FILTER (WHERE status = 'skipped') AS n_skipped, count(*) FILTER (WHERE status = 'error') AS n_errors
FROM status GROUP BY ROLLUP (file_name)"""

_OBJS = "CAST(coalesce(json_extract(rec, '$.digitalObjects[*]'), []) AS JSON[])"
_URL_PDF = "coalesce(suffix(lower(json_extract_string(o, '$.objectUrl')), '.pdf'), false)"

_OBJECT_COLS = f"""list_filter({_OBJS}, lambda o: {_URL_PDF})[1] ->> '$.objectUrl' AS pdf_url,
       CAST(len(list_filter({_OBJS}, lambda o: NOT {_URL_PDF})) AS INTEGER) AS n_images,
       CAST(len({_OBJS}) AS INTEGER) AS n_objects"""

CATALOG_OBJECTS = f"WITH {LINES} SELECT file_name, line_no, {_OBJECT_COLS} FROM lines WHERE rec IS NOT NULL"

_CONTAINER = """list_filter(CAST(coalesce(json_extract_string(rec, '$.physicalOccurrences[*].mediaOccurrences[*].containerId'), [])
                     AS VARCHAR[]), lambda c: c IS NOT NULL AND c <> '')[1]"""

CONTAINER_ID = f"WITH {LINES} SELECT file_name, line_no, {_CONTAINER} AS container FROM lines WHERE rec IS NOT NULL"

_MONTHS = "['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december']"
_RANGE = f"({D}+)/({D}+)/({D}+){S}*-{S}*({D}+)/({D}+)/({D}+)"
_MONTH_YEAR = f"- ({W}+) ({D}{{4}})"


def _iso(y: str, m: str, d: str) -> str:
    return f"printf('%04d-%02d-%02d', TRY_CAST({y} AS BIGINT), TRY_CAST({m} AS BIGINT), TRY_CAST({d} AS BIGINT))"


def title_iso_cols(t: str) -> str:
    """start_iso, end_iso columns from title expression t."""
    g = [f"regexp_extract({t}, '{_RANGE}', {i})" for i in range(1, 7)]
    mon = f"list_position({_MONTHS}, lower(regexp_extract({t}, '{_MONTH_YEAR}', 1)))"
    yr = f"TRY_CAST(regexp_extract({t}, '{_MONTH_YEAR}', 2) AS INTEGER)"
    first = f"make_date({yr}, {mon}, 1)"
    return f"""CASE WHEN regexp_matches({t}, '{_RANGE}') THEN {_iso(g[2], g[0], g[1])}
            WHEN regexp_matches({t}, '{_MONTH_YEAR}') AND {mon} > 0 THEN strftime({first}, '%Y-%m-%d') END AS start_iso,
       CASE WHEN regexp_matches({t}, '{_RANGE}') THEN {_iso(g[5], g[3], g[4])}
            WHEN regexp_matches({t}, '{_MONTH_YEAR}') AND {mon} > 0 THEN strftime(last_day({first}), '%Y-%m-%d') END AS end_iso"""


TITLE_DATES_ISO = f"""WITH {LINES}, t AS (SELECT file_name, line_no, coalesce(rec ->> '$.title', '') AS title FROM lines WHERE rec IS NOT NULL)
SELECT file_name, line_no, start_iso AS start_date, end_iso AS end_date FROM (SELECT *, {title_iso_cols('title')} FROM t)"""


def _catalog_date(side: str) -> str:
    d = f"'$.{side}'"
    y = f"TRY_CAST(json_extract_string(rec, '$.{side}.year') AS BIGINT)"
    m = f"coalesce(TRY_CAST(json_extract_string(rec, '$.{side}.month') AS BIGINT), 1)"
    dd = f"coalesce(TRY_CAST(json_extract_string(rec, '$.{side}.day') AS BIGINT), 1)"
    return (
        f"CASE WHEN json_type(rec, {d}) = 'OBJECT' AND json_exists(rec, '$.{side}.logicalDate') "
        f"THEN json_extract_string(rec, '$.{side}.logicalDate') "
        f"WHEN json_type(rec, {d}) = 'OBJECT' AND {y} IS NOT NULL AND {y} <> 0 THEN printf('%04d-%02d-%02d', {y}, {m}, {dd}) END"
    )


_RAW_RANGE = r"(\d{1,2}/\d{1,2}/\d{4})\s*-\s*(\d{1,2}/\d{1,2}/\d{4})"
_RAW_YEAR = r":\s*(\d{4})\s*$"


def _raw_dates(t: str) -> tuple[str, str]:
    s = f"CASE WHEN regexp_matches({t}, '{_RAW_RANGE}') THEN regexp_extract({t}, '{_RAW_RANGE}', 1) ELSE regexp_extract({t}, '{_RAW_YEAR}', 1) END"
    e = f"CASE WHEN regexp_matches({t}, '{_RAW_RANGE}') THEN regexp_extract({t}, '{_RAW_RANGE}', 2) ELSE regexp_extract({t}, '{_RAW_YEAR}', 1) END"
    return s, e


_DATE_CTES = f"""d0 AS (
  SELECT file_name, line_no, rec, coalesce(rec ->> '$.title', '') AS title,
         {_catalog_date('coverageStartDate')} AS s, {_catalog_date('coverageEndDate')} AS e,
         coalesce(json_extract_string(rec, '$.coverageStartDate.logicalDate'), '') AS a_s,
         coalesce(json_extract_string(rec, '$.coverageEndDate.logicalDate'), '') AS a_e
  FROM lines WHERE rec IS NOT NULL
),
d1 AS (SELECT *, {title_iso_cols('title')} FROM d0),
dates AS (
  SELECT *, CASE WHEN s IS NULL OR s = '' THEN start_iso ELSE s END AS start_date,
            CASE WHEN e IS NULL OR e = '' THEN end_iso ELSE e END AS end_date,
            CASE WHEN a_s = '' THEN {_raw_dates('title')[0]} ELSE a_s END AS api_start_date,
            CASE WHEN a_e = '' THEN {_raw_dates('title')[1]} ELSE a_e END AS api_end_date
  FROM d1
)"""

DATES = LINES + ",\n" + _DATE_CTES

RECORD_DATES = f"WITH {DATES} SELECT file_name, line_no, start_date, end_date, api_start_date, api_end_date FROM dates"


SHIP_NAME = f"""names AS (
  SELECT file_name, line_no, title,
    CASE WHEN strpos(title, ':') > 1 THEN substr(title, 1, strpos(title, ':') - 1) ELSE title END AS n1,
    CASE WHEN strpos(n1, '(') > 1 THEN substr(n1, 1, strpos(n1, '(') - 1) ELSE n1 END AS n2,
    regexp_replace(n2, '(?s){D}+/{D}+/.*$', '') AS n3,
    regexp_replace(n3, '(?s)- {W}+ {D}{{4}}/.*$', '') AS n4,
    CASE WHEN strpos(n4, ' of the ') > 1 THEN substr(n4, strpos(n4, ' of the ') + 8) ELSE n4 END AS n5,
    CASE WHEN strpos(n5, ' of ') > 1 THEN substr(n5, strpos(n5, ' of ') + 4) ELSE n5 END AS n6,
    CASE WHEN strpos(n6, 'U.S.S.') > 0 THEN 'USS ' || substr(n6, strpos(n6, 'U.S.S.') + 6) ELSE n6 END AS n7,
    trim(regexp_replace(trim(regexp_replace(n7, '{S}+', ' ', 'g')), ',+$', '')) AS ship_name
  FROM titled
)"""

SHIP_NAME_CATALOG = f"""WITH {LINES}, titled AS (SELECT file_name, line_no, coalesce(rec ->> '$.title', '') AS title FROM lines WHERE rec IS NOT NULL),
{SHIP_NAME}
SELECT file_name, line_no, title, ship_name FROM names"""

_HULL_PAREN = rf"\(({W}+-{D}+)\)"
_HULL_LEAD = rf"^([A-Z]+-{D}+)($|[^\p{{L}}\p{{Nd}}\p{{M}}\p{{Pc}}])"


def hull_expr(t: str) -> str:
    return (
        f"coalesce(nullif(regexp_extract({t}, '{_HULL_PAREN}', 1), ''), "
        f"nullif(regexp_extract({utrim(t)}, '{_HULL_LEAD}', 1), ''))"
    )


HULL_NUMBER = f"WITH {LINES} SELECT file_name, line_no, {hull_expr("(rec ->> '$.title')")} AS hull_number FROM lines WHERE rec IS NOT NULL"

INDEX = (
    SERIES
    + ",\n"
    + _DATE_CTES
    + f""",
titled AS (SELECT file_name, line_no, coalesce(rec ->> '$.title', '') AS title FROM lines WHERE rec IS NOT NULL),
{SHIP_NAME},
idx AS (
  SELECT st.file_name, st.line_no, nm.ship_name, {hull_expr('nm.title')} AS hull_number, 24 AS record_group,
         st.series_naid, CAST(st.rec ->> '$.naId' AS BIGINT) AS naid,
         {_CONTAINER.replace('rec', 'st.rec')} AS container, dt.start_date, dt.end_date,
         'https://catalog.archives.gov/id/' || (st.rec ->> '$.naId') AS record_url,
         CAST(len(list_filter({_OBJS.replace('rec', 'st.rec')}, lambda o: NOT {_URL_PDF})) AS INTEGER) AS n_images,
         list_filter({_OBJS.replace('rec', 'st.rec')}, lambda o: {_URL_PDF})[1] ->> '$.objectUrl' AS pdf_url
  FROM status st JOIN names nm USING (file_name, line_no) JOIN dates dt USING (file_name, line_no)
  WHERE st.status = 'kept'
)"""
)

BUILD_CATALOG_INDEX = f"WITH {INDEX} SELECT * FROM idx"

CATALOG_RECORD_DEDUP = f"""WITH {INDEX}
SELECT naid, arg_min(file_name, (file_name, line_no)) AS file_name, arg_min(line_no, (file_name, line_no)) AS line_no,
       arg_min(ship_name, (file_name, line_no)) AS ship_name, arg_min(start_date, (file_name, line_no)) AS start_date,
       arg_min(end_date, (file_name, line_no)) AS end_date, arg_min(n_images, (file_name, line_no)) AS n_images,
       count(*) AS n_copies
FROM idx GROUP BY naid"""

# Catalog records and observed ships matched on a normalised name and year.
SHIP_ARCHIVE_CROSSWALK = f"""WITH cat AS (WITH {INDEX} SELECT * FROM idx),
obs AS (WITH {_osql.CLEAN} SELECT * FROM clean),
c AS (
  SELECT trim(regexp_replace(lower(regexp_replace(ship_name, '^USS ', '')), '{S}+', ' ', 'g')) AS name_key,
         TRY_CAST(substr(start_date, 1, 4) AS INTEGER) AS year, naid, ship_name
  FROM cat),
ck AS (SELECT name_key, year, count(DISTINCT naid) AS n_records, min(ship_name) AS catalog_ship FROM c GROUP BY name_key, year),
ok AS (
  SELECT lower(replace(ship, '_', ' ')) AS name_key, CAST(year(dt) AS INTEGER) AS year,
         count(*) AS n_obs_rows, min(ship) AS obs_ship
  FROM obs WHERE dt IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(ck.name_key, ok.name_key) AS name_key, coalesce(ck.year, ok.year) AS year,
       CAST(coalesce(n_records, 0) AS BIGINT) AS n_records, CAST(coalesce(n_obs_rows, 0) AS BIGINT) AS n_obs_rows,
       catalog_ship, obs_ship
FROM ck FULL OUTER JOIN ok ON ck.name_key IS NOT DISTINCT FROM ok.name_key AND ck.year IS NOT DISTINCT FROM ok.year"""
