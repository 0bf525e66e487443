"""Reference SQL (DuckDB dialect) for the search index, asset batch and master index jobs."""

from __future__ import annotations

from shipwake.plans import catalog_sql as _csql
from shipwake.plans.catalog_sql import D, S, W, utrim

PAGES = """pages AS (
  SELECT query_id, page, arg_min(body, fetched_at) AS body FROM search_pages GROUP BY query_id, page
),
pp AS (
  SELECT query_id, page,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.body.hits.total.value') AS BIGINT) END AS total,
         CASE WHEN json_valid(body) AND json_type(body, '$.body.hits.hits') = 'ARRAY'
              THEN CAST(json_extract(body, '$.body.hits.hits[*]') AS JSON[]) END AS hits
  FROM pages
),
totals AS (SELECT query_id, total AS reported_total FROM pp WHERE page = 1),
hits AS (
  SELECT query_id, page, CAST(generate_subscripts(hits, 1) AS INTEGER) AS pos, unnest(hits) AS hit FROM pp
),
hit_rows AS (
  SELECT h.*, hit ->> '$._id' AS hit_id, hit ->> '$._source.record.title' AS title, t.reported_total,
         CAST(coalesce(json_extract(hit, '$._source.record.digitalObjects[*]'), []) AS JSON[]) AS objs
  FROM hits h LEFT JOIN totals t USING (query_id)
)"""

PAGED_HITS = f"WITH {PAGES} SELECT query_id, page, pos, hit_id, title, reported_total FROM hit_rows"

_IS_PDF = "coalesce(suffix(lower(o ->> '$.objectFilename'), '.pdf'), false)"
_MASTER = "(coalesce(o ->> '$.objectUrl', '') <> '' AND coalesce(o ->> '$.objectFilename', '') <> '')"

_OBJECT_COLS = f"""len(list_filter(objs, lambda o: {_IS_PDF})) > 0 AS has_pdf,
       coalesce(list_filter(objs, lambda o: {_IS_PDF})[-1] ->> '$.objectUrl', '') AS pdf_url,
       CAST(len(list_filter(objs, lambda o: NOT {_IS_PDF})) AS INTEGER) AS num_images,
       CAST(len(objs) AS INTEGER) AS num_total_objects,
       CAST(len(list_filter(objs, lambda o: {_MASTER} AND NOT {_IS_PDF})) AS INTEGER) AS master_images,
       len(list_filter(objs, lambda o: {_MASTER} AND {_IS_PDF})) > 0 AS master_has_pdf"""

API_OBJECTS = f"""WITH {PAGES}, o AS (SELECT query_id, page, pos, {_OBJECT_COLS} FROM hit_rows)
SELECT query_id, page, pos, has_pdf, pdf_url, num_images, num_total_objects, master_images FROM o"""

_API_SHIP = f"U\\.?S\\.?S\\.?{S}+([A-Za-z][A-Za-z\\s\\x{{0B}}\\x{{85}}\\p{{Z}}\\-]*)"


def ship_name_api(t: str) -> str:
    name = utrim(f"split_part(split_part(regexp_extract({t}, '{_API_SHIP}', 1), ':', 1), ',', 1)")
    return f"CASE WHEN regexp_matches({t}, '{_API_SHIP}') THEN 'USS ' || {name} ELSE '' END"


SHIP_NAME_API = f"WITH {PAGES} SELECT query_id, page, pos, {ship_name_api("coalesce(title, '')")} AS ship_name FROM hit_rows"

_RAW_RANGE = f"({D}{{1,2}}/{D}{{1,2}}/{D}{{4}}){S}*-{S}*({D}{{1,2}}/{D}{{1,2}}/{D}{{4}})"
_RAW_YEAR = f":{S}*({D}{{4}}){S}*$"


def raw_dates(t: str) -> tuple[str, str]:
    s = f"CASE WHEN regexp_matches({t}, '{_RAW_RANGE}') THEN regexp_extract({t}, '{_RAW_RANGE}', 1) ELSE regexp_extract({t}, '{_RAW_YEAR}', 1) END"
    e = f"CASE WHEN regexp_matches({t}, '{_RAW_RANGE}') THEN regexp_extract({t}, '{_RAW_RANGE}', 2) ELSE regexp_extract({t}, '{_RAW_YEAR}', 1) END"
    return s, e


_T = "coalesce(title, '')"

TITLE_DATES_RAW = f"WITH {PAGES} SELECT query_id, page, pos, {raw_dates(_T)[0]} AS start_raw, {raw_dates(_T)[1]} AS end_raw FROM hit_rows"

_KEEP = f"[^\\p{{L}}\\p{{Nd}}\\p{{M}}\\p{{Pc}}\\s\\x{{0B}}\\x{{85}}\\p{{Z}}-]"


def folder_expr(na_id: str, t: str) -> str:
    clean = utrim(f"regexp_replace({t}, '{_KEEP}', '', 'g')")
    return f"left({na_id} || '_' || regexp_replace({clean}, '{S}+', '_', 'g'), 120)"


FOLDER_NAME = f"WITH {PAGES} SELECT query_id, page, pos, {folder_expr('hit_id', _T)} AS folder FROM hit_rows"

INDEX = (
    PAGES
    + f""",
heads AS (
  SELECT p.query_id, p.page, coalesce(len(p.hits), -1) AS n_hits, t.reported_total
  FROM pp p LEFT JOIN totals t USING (query_id) WHERE p.page >= 1
),
okp AS (
  SELECT *, CASE WHEN page = row_number() OVER (PARTITION BY query_id ORDER BY page) AND n_hits > 0
                  AND coalesce((page - 1) * 100 < reported_total, false) THEN 1 ELSE 0 END AS ok
  FROM heads
),
used AS (
  SELECT query_id, page,
         coalesce(sum(n_hits) OVER (PARTITION BY query_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off,
         min(ok) OVER (PARTITION BY query_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS all_ok
  FROM okp
),
idx0 AS (
  SELECT h.query_id, CAST(u.off + h.pos AS BIGINT) AS index_pos, h.hit_id AS na_id, coalesce(h.title, '') AS t,
         h.hit, h.objs
  FROM hit_rows h JOIN used u ON h.query_id = u.query_id AND h.page = u.page WHERE u.all_ok = 1
),
idx AS (
  SELECT query_id, index_pos, na_id, {ship_name_api('t')} AS ship_name, t AS title,
         CASE WHEN coalesce(hit ->> '$._source.record.coverageStartDate.logicalDate', '') = '' THEN {raw_dates('t')[0]}
              ELSE hit ->> '$._source.record.coverageStartDate.logicalDate' END AS start_date,
         CASE WHEN coalesce(hit ->> '$._source.record.coverageEndDate.logicalDate', '') = '' THEN {raw_dates('t')[1]}
              ELSE hit ->> '$._source.record.coverageEndDate.logicalDate' END AS end_date,
         coalesce(hit ->> '$._source.record.coverageStartDate.logicalDate', '') AS logical_start,
         coalesce(hit ->> '$._source.record.coverageEndDate.logicalDate', '') AS logical_end,
         {_OBJECT_COLS}
  FROM idx0
)"""
)

BUILD_API_INDEX = f"""WITH {INDEX}
SELECT query_id, index_pos, na_id, ship_name, title, start_date, end_date, num_images, has_pdf, num_total_objects, pdf_url
FROM idx"""

BATCH_SLICE = f"WITH {INDEX} SELECT query_id, index_pos, na_id FROM idx WHERE index_pos - 1 >= 100 AND index_pos - 1 < 350"

OCR_ASSEMBLY = """SELECT na_id, arg_min(total, page) AS total, count(*) AS n_pages,
       CAST(len(flatten(list(objects ORDER BY page))) AS BIGINT) AS n_objects,
       flatten(list(objects ORDER BY page)) AS objects
FROM ocr_pages GROUP BY na_id"""

COVERAGE = """oc AS (
  SELECT na_id, arg_min(total, page) AS pages_total,
         sum(len(list_filter(objects, lambda o: o.extracted_text IS NOT NULL))) AS with_data
  FROM ocr_pages GROUP BY na_id
),
cov AS (
  SELECT coalesce(oc.na_id, t.na_id) AS na_id,
         CAST(coalesce(pages_total, 0) AS BIGINT) AS num_extracted_text_pages,
         CAST(coalesce(with_data, 0) AS BIGINT) AS num_extracted_text_with_data,
         coalesce(pages_total, 0) > 0 AS has_extracted_text,
         CAST(coalesce(t.total, 0) AS BIGINT) AS num_transcriptions,
         coalesce(t.total, 0) > 0 AS has_transcription
  FROM oc FULL OUTER JOIN transcripts t ON oc.na_id = t.na_id
)"""

OCR_COVERAGE = f"WITH {COVERAGE} SELECT * FROM cov"

STATUS = """latest AS (
  SELECT na_id, arg_max({'batch_id': batch_id, 'finished_at': finished_at, 'record_found': record_found,
                         'n_objects': n_objects, 'failures': failures},
                        (finished_at, batch_id, record_found, coalesce(failures, -1), coalesce(n_objects, -1))) AS o
  FROM download_outcomes GROUP BY na_id
),
rstatus AS (
  SELECT na_id, o.batch_id AS batch_id, o.finished_at AS finished_at,
         CASE WHEN NOT o.record_found THEN 'no_record'
              WHEN coalesce(o.n_objects, 0) = 0 THEN 'no_digital_objects'
              WHEN coalesce(o.failures, 0) = 0 THEN 'success'
              WHEN coalesce(o.failures, 0) < o.n_objects THEN 'partial'
              ELSE 'failed' END AS status
  FROM latest
)"""

RECORD_STATUS = f"WITH {STATUS} SELECT na_id, batch_id, finished_at, status, status <> 'no_record' AS done FROM rstatus"

_RANK = """CASE WHEN s IS NULL THEN 7
     WHEN list_position(['success', 'no_digital_objects', 'partial', 'failed', 'no_record'], s) > 0
     THEN list_position(['success', 'no_digital_objects', 'partial', 'failed', 'no_record'], s) ELSE 6 END"""

HISTORY = f"""m AS (SELECT trim(na_id) AS na_id, nullif(trim(download_status), '') AS s FROM master_index),
hist AS (
  SELECT na_id, count(*) AS n_rows, list_sort(list_distinct(list(s) FILTER (WHERE s IS NOT NULL))) AS statuses,
         arg_min(s, ({_RANK}, s)) AS best_status,
         count(*) FILTER (WHERE s = 'no_record') AS n_no_record,
         coalesce(bool_or(s <> 'no_record'), false) AS done
  FROM m GROUP BY na_id
)"""

MASTER_STATUS_HISTORY = f"WITH {HISTORY} SELECT * FROM hist"

DONE = """done AS (
  SELECT DISTINCT trim(na_id) AS na_id FROM master_index
  WHERE nullif(trim(download_status), '') IS NOT NULL AND trim(download_status) <> 'no_record'
)"""

RESUME_PENDING_RECORDS = f"""WITH {INDEX}, {DONE}
SELECT na_id, min(index_pos) AS index_pos FROM idx WHERE na_id NOT IN (SELECT na_id FROM done) GROUP BY na_id"""

BATCH = f"""{INDEX}, {DONE}, {STATUS}, {COVERAGE},
recs AS (
  SELECT na_id, arg_min(title, (index_pos, query_id)) AS title, arg_min(logical_start, (index_pos, query_id)) AS ls,
         arg_min(logical_end, (index_pos, query_id)) AS le, arg_min(master_images, (index_pos, query_id)) AS mi,
         arg_min(master_has_pdf, (index_pos, query_id)) AS mp
  FROM idx GROUP BY na_id
),
marked AS (
  SELECT r.*, d.na_id IS NOT NULL AS skipped, s.status FROM recs r
  LEFT JOIN done d USING (na_id) LEFT JOIN rstatus s USING (na_id)
),
batch AS (
  SELECT m.na_id, m.title,
         CASE WHEN status = 'no_record' THEN '' ELSE ls END AS start_date,
         CASE WHEN status = 'no_record' THEN '' ELSE le END AS end_date,
         CASE WHEN status = 'no_record' THEN 0 ELSE mi END AS num_images,
         CASE WHEN status = 'no_record' THEN false ELSE mp END AS has_pdf,
         CASE WHEN status = 'no_record' THEN false ELSE coalesce(c.has_extracted_text, false) END AS has_extracted_text,
         CASE WHEN status = 'no_record' THEN false ELSE coalesce(c.has_transcription, false) END AS has_transcription,
         CAST(CASE WHEN status = 'no_record' THEN 0 ELSE coalesce(c.num_extracted_text_pages, 0) END AS BIGINT) AS num_extracted_text_pages,
         CAST(CASE WHEN status = 'no_record' THEN 0 ELSE coalesce(c.num_extracted_text_with_data, 0) END AS BIGINT) AS num_extracted_text_with_data,
         CAST(CASE WHEN status = 'no_record' THEN 0 ELSE coalesce(c.num_transcriptions, 0) END AS BIGINT) AS num_transcriptions,
         status AS download_status
  FROM marked m LEFT JOIN cov c USING (na_id)
  WHERE NOT skipped AND status IS NOT NULL
)"""

RUN_ASSET_BATCH = f"WITH {BATCH} SELECT * FROM batch"

BATCH_COUNTERS = f"""WITH {BATCH}
SELECT count(*) AS n_slice, count(*) FILTER (WHERE skipped) AS n_skipped,
       count(*) FILTER (WHERE NOT skipped AND status IS NULL) AS n_pending,
       count(*) FILTER (WHERE NOT skipped AND status IN ('success', 'no_digital_objects')) AS n_success,
       count(*) FILTER (WHERE NOT skipped AND status IS NOT NULL AND status NOT IN ('success', 'no_digital_objects')) AS n_failed
FROM marked"""

APPEND_MASTER_INDEX = f"""WITH {BATCH}, {HISTORY}
SELECT coalesce(h.na_id, trim(b.na_id)) AS na_id, coalesce(b.download_status, h.best_status) AS download_status,
       b.na_id IS NOT NULL AS from_new_batch, CAST(coalesce(h.n_rows, 0) AS BIGINT) AS n_prior_rows
FROM hist h FULL OUTER JOIN batch b ON h.na_id = trim(b.na_id)"""

# Catalog index and search index compared record by record.
CATALOG_API_RECONCILE = f"""WITH cat AS (WITH {_csql.INDEX} SELECT * FROM idx),
api AS (WITH {INDEX} SELECT * FROM idx),
c AS (
  SELECT naid, arg_min(n_images, (file_name, line_no)) AS c_images, arg_min(start_date, (file_name, line_no)) AS c_start,
         arg_min(ship_name, (file_name, line_no)) AS catalog_ship
  FROM cat GROUP BY naid),
s AS (
  SELECT TRY_CAST(na_id AS BIGINT) AS naid, arg_min(num_images, index_pos) AS s_images,
         arg_min(start_date, index_pos) AS s_start, arg_min(ship_name, index_pos) AS search_ship
  FROM api WHERE TRY_CAST(na_id AS BIGINT) IS NOT NULL GROUP BY 1)
SELECT coalesce(c.naid, s.naid) AS naid, c.naid IS NOT NULL AS in_catalog, s.naid IS NOT NULL AS in_search,
       c_images = s_images AS same_images, c_start = s_start AS same_start, catalog_ship, search_ship
FROM c FULL OUTER JOIN s ON c.naid = s.naid"""
