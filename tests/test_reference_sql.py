"""Each job with a reference SQL statement gives the same rows as DuckDB running it.

DuckDB reads the same Parquet tables as views under their own names;
rows are compared as unordered multisets with doubles rounded to 6
places.
"""

import pytest

from shipwake.plans import archive, catalog, geo, graph, observations
from shipwake.plans import archive_sql as asql
from shipwake.plans import catalog_sql as csql
from shipwake.plans import observations_sql as osql

from compare import duck, rows_equal

CASES = [
    ("log_datetime", observations.log_datetimes, osql.LOG_DATETIME),
    ("safe_number_cast", observations.safe_numbers, osql.SAFE_NUMBER_CAST),
    ("anchor_speed", observations.anchor_speed, osql.ANCHOR_SPEED),
    ("temperature_flags", observations.temperature_flags, osql.TEMPERATURE_FLAGS),
    ("time_validity", observations.time_validity, osql.TIME_VALIDITY),
    ("value_ranges", observations.value_ranges, osql.VALUE_RANGES),
    ("clean_observations", observations.clean_observations, osql.CLEAN_OBSERVATIONS),
    ("dataset_totals", observations.dataset_totals, osql.DATASET_TOTALS),
    ("coverage_report", observations.coverage_report, osql.COVERAGE_REPORT),
    ("top_ships_underway", observations.top_ships_underway, osql.TOP_SHIPS_UNDERWAY),
    ("raw_text_summary", observations.raw_text_summary, osql.RAW_TEXT_SUMMARY),
    ("coord_jump_flags", observations.coord_jump_flags, osql.COORD_JUMP_FLAGS),
    ("coord_jump_report", observations.coord_jump_report, osql.COORD_JUMP_REPORT),
    ("keep_first_dedup", observations.keep_first_dedup, osql.KEEP_FIRST_DEDUP),
    ("dedup_report", observations.dedup_report, osql.DEDUP_REPORT),
    ("ship_hour_gaps", observations.ship_hour_gaps, osql.SHIP_HOUR_GAPS),
    ("underway_sea_temp_by_decade", observations.underway_sea_temp_by_decade, osql.UNDERWAY_SEA_TEMP_BY_DECADE),
    ("year_profile", observations.year_profile, osql.YEAR_PROFILE),
    ("source_file_profile", observations.source_file_profile, osql.SOURCE_FILE_PROFILE),
    ("observation_quarantine", observations.observation_quarantine, osql.OBSERVATION_QUARANTINE),
    ("track_segments", geo.track_segments, osql.TRACK_SEGMENTS),
    ("track_lines", geo.track_lines, osql.TRACK_LINES),
    ("ship_manifest", geo.ship_manifest, osql.SHIP_MANIFEST),
    ("geojson_points", geo.geojson_points, osql.GEOJSON_POINTS),
    ("build_geo_layers", geo.build_geo_layers, osql.BUILD_GEO_LAYERS),
    ("row_variable_groups", graph.row_variable_groups, osql.ROW_VARIABLE_GROUPS),
    ("edges_year", graph.edges_year, osql.EDGES_YEAR),
    ("edges_decade", graph.edges_decade, osql.EDGES_DECADE),
    ("edge_cardinality", graph.edge_cardinality, osql.EDGE_CARDINALITY),
    ("edge_rollups", graph.edge_rollups, osql.EDGE_ROLLUPS),
    ("node_sizes", graph.node_sizes, osql.NODE_SIZES),
    ("layout_rank", graph.layout_rank, osql.LAYOUT_RANK),
    ("edge_weights", graph.edge_weights, osql.EDGE_WEIGHTS),
    ("build_coverage_graph", graph.build_coverage_graph, osql.BUILD_COVERAGE_GRAPH),
    ("series_filter", catalog.series_filter, csql.SERIES_FILTER),
    ("catalog_counters", catalog.catalog_counters, csql.CATALOG_COUNTERS),
    ("catalog_objects", catalog.catalog_objects, csql.CATALOG_OBJECTS),
    ("container_id", catalog.container_id, csql.CONTAINER_ID),
    ("title_dates_iso", catalog.title_dates_iso, csql.TITLE_DATES_ISO),
    ("record_dates", catalog.record_dates, csql.RECORD_DATES),
    ("ship_name_catalog", catalog.ship_name_catalog, csql.SHIP_NAME_CATALOG),
    ("hull_number", catalog.hull_number, csql.HULL_NUMBER),
    ("build_catalog_index", catalog.build_catalog_index, csql.BUILD_CATALOG_INDEX),
    ("catalog_record_dedup", catalog.catalog_record_dedup, csql.CATALOG_RECORD_DEDUP),
    ("paged_hits", archive.paged_hits, asql.PAGED_HITS),
    ("api_objects", archive.api_objects, asql.API_OBJECTS),
    ("ship_name_api", archive.ship_name_api, asql.SHIP_NAME_API),
    ("title_dates_raw", archive.title_dates_raw, asql.TITLE_DATES_RAW),
    ("folder_name", archive.folder_name, asql.FOLDER_NAME),
    ("build_api_index", archive.build_api_index, asql.BUILD_API_INDEX),
    ("batch_slice", archive.batch_slice, asql.BATCH_SLICE),
    ("ocr_assembly", archive.ocr_assembly, asql.OCR_ASSEMBLY),
    ("ocr_coverage", archive.ocr_coverage, asql.OCR_COVERAGE),
    ("record_status", archive.record_status, asql.RECORD_STATUS),
    ("master_status_history", archive.master_status_history, asql.MASTER_STATUS_HISTORY),
    ("resume_pending_records", archive.resume_pending_records, asql.RESUME_PENDING_RECORDS),
    ("run_asset_batch", archive.run_asset_batch, asql.RUN_ASSET_BATCH),
    ("batch_counters", archive.batch_counters, asql.BATCH_COUNTERS),
    ("append_master_index", archive.append_master_index, asql.APPEND_MASTER_INDEX),
    ("ship_archive_crosswalk", catalog.ship_archive_crosswalk, csql.SHIP_ARCHIVE_CROSSWALK),
    ("catalog_api_reconcile", archive.catalog_api_reconcile, asql.CATALOG_API_RECONCILE),
]


@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, job, sql):
    df = job(spark, sf001)
    cols, want = duck(sf001, sql)
    assert df.columns == cols
    ok, msg = rows_equal(df.collect(), want)
    assert ok, msg
