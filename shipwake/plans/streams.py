"""Streaming jobs run over a data folder's tables as streams, returning their final result.

Each run takes a fresh folder under spark.checkpoint.dir for its checkpoint
and sinks, processes everything available and reads the sink back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipwake.sinks.writers import work_dir
from shipwake.sources.tables import read_table
from shipwake.streaming import catalog_index, download_status, log_ingest, observation_dedup
from shipwake.streaming.common import table_stream


def stream_catalog_index(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "catalog-index")
    catalog_index.start(table_stream(spark, data_dir, "catalog_lines"), out)
    schema = read_table(spark, data_dir, "catalog_lines").schema
    return catalog_index.index(spark, out, schema).select(*catalog_index.INDEX_COLUMNS)


def stream_download_status(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "download-status")
    download_status.start(table_stream(spark, data_dir, "download_outcomes"), out)
    return download_status.current(spark, out)


def stream_observation_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "observation-dedup")
    observation_dedup.start(table_stream(spark, data_dir, "obs_raw"), out)
    return observation_dedup.current(spark, out)


def stream_log_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "log-ingest")
    log_ingest.start(table_stream(spark, data_dir, "log_files"), out)
    return log_ingest.selected(log_ingest.rows(spark, out))
