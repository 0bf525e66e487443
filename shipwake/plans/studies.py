"""Extracts for studies: series, counts and grids over the observation and text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwake.functions.timeparse import as_instant
from shipwake.operators import observations as obs
from shipwake.operators import studies
from shipwake.plans import geo
from shipwake.plans.observations import cleaned, kept, raw_observations
from shipwake.sinks.writers import write_parquet
from shipwake.sources.tables import read_table


def _instant(df: DataFrame) -> DataFrame:
    return df.withColumn("datetime", as_instant(F.col("datetime")))


def noon_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One position per ship and day, the series most log-book studies start from."""
    return _instant(studies.noon_positions(cleaned(spark, data_dir)))


def wind_direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.wind_direction_counts(kept(spark, data_dir))


def ice_observation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.ice_observation_summary(kept(spark, data_dir))


def track_length_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance under way per ship and decade, a measure of voyage coverage."""
    return studies.track_length_by_decade(geo.track_lines(spark, data_dir))


def transcription_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disagreements between log rows of one hour, which keeping one row per hour hides."""
    return _instant(studies.transcription_conflicts(obs.parse_observations(raw_observations(spark, data_dir))))


def wildlife_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _instant(studies.wildlife_sightings(obs.flagged_observations(raw_observations(spark, data_dir))))


def monthly_climate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.monthly_climate_grid(cleaned(spark, data_dir))


def fill_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _instant(studies.fill_positions(cleaned(spark, data_dir)))


def log_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which log books and pages mention a word."""
    return studies.text_index(read_table(spark, data_dir, "ocr_pages"))


def run_log_text_index(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the word index in ranges of words, so that a look-up reads few files."""
    index = log_text_index(spark, data_dir).repartitionByRange("word", "na_id").sortWithinPartitions("word", "na_id")
    write_parquet(index, f"{out_dir.rstrip('/')}/text_index")
