"""Jobs over the hourly observation table (`obs_raw`).

Each public function takes (spark, data_dir) and returns a lazy DataFrame;
`run_clean_observations` also writes its outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipwake.functions.numbers import is_finite, safe_double
from shipwake.functions.timeparse import as_instant, log_instant
from shipwake.operators import observations as obs
from shipwake.operators import summary
from shipwake.schema import NUMERIC_COLUMNS
from shipwake.sinks.writers import materialized, write_json_report, write_parquet
from shipwake.sources.tables import read_table


def raw_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "obs_raw")


def _instant(df: DataFrame, col: str = "datetime") -> DataFrame:
    return df.withColumn(col, as_instant(F.col(col)))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, deduplicated observations with all working columns (naive datetime)."""
    return obs.clean_all(raw_observations(spark, data_dir))


def kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rows without jump flags, for which no scan in time order is needed."""
    return obs.keep_first(obs.parse_observations(raw_observations(spark, data_dir)))


def log_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_observations(spark, data_dir)
    return raw.select("row_seq", log_instant(F.col("date"), F.col("hour")).alias("datetime"))


def safe_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_observations(spark, data_dir)
    return raw.select(
        "row_seq",
        *[safe_double(c).alias(c) for c in NUMERIC_COLUMNS],
        safe_double("distance").alias("speed"),
    )


def anchor_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_observations(spark, data_dir)
    anchored = F.col("distance").eqNullSafe("a")
    return raw.select(
        "row_seq",
        anchored.alias("at_anchor"),
        (~anchored).alias("underway"),
        safe_double("distance").alias("speed"),
    )


def temperature_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.temperature_flag_counts(raw_observations(spark, data_dir))


def time_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.time_validity(raw_observations(spark, data_dir))


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.value_ranges(raw_observations(spark, data_dir))


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept (ship, hour) with typed values and both suspect flags."""
    return _instant(obs.clean_select(cleaned(spark, data_dir)))


def dataset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.dataset_totals(cleaned(spark, data_dir))


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.coverage_report(kept(spark, data_dir))


def top_ships_underway(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.top_ships_underway(kept(spark, data_dir))


def raw_text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.raw_text_summary(raw_observations(spark, data_dir))


def coord_jump_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = obs.flagged_observations(raw_observations(spark, data_dir))
    return flagged.select("row_seq", "coord_flag")


def coord_jump_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged jumps with the previous row, planar distance and hour gap."""
    flagged = obs.flagged_observations(raw_observations(spark, data_dir))
    return flagged.where("coord_flag").select(
        "row_seq",
        "ship",
        as_instant(F.col("datetime")).alias("datetime"),
        F.col("prev_row_seq").alias("prev_row_seq"),
        "jump_nm",
        "gap_hours",
    )


def keep_first_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept(spark, data_dir).select("row_seq", "ship", as_instant(F.col("datetime")).alias("datetime"))


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after dedup per ship (only ships that lose rows) and in total."""
    return obs.dedup_counts(obs.parse_observations(raw_observations(spark, data_dir)))


def ship_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaks of more than six hours between consecutive kept hours of a ship.

    The previous kept hour may lie any distance back, so the scan carries
    each day's last hour forward; it reads the kept rows twice, from a
    stored copy.
    """
    hours = kept(spark, data_dir).where(F.col("eh").isNotNull())
    hours = materialized(hours.select("row_seq", "ship", "datetime", "eh", obs.BUCKET))
    return obs.hour_gaps(hours, min_hours=6)


def underway_sea_temp_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    c = cleaned(spark, data_dir).where(~F.col("at_anchor") & F.col("datetime").isNotNull())
    year = F.year("datetime")
    positioned = F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.col("coord_flag")
    return c.groupBy("ship", (year - F.pmod(year, F.lit(10))).cast("int").alias("decade")).agg(
        F.count(F.lit(1)).alias("n_underway"),
        F.count("temp_water").alias("n_sea_temp"),
        F.count_if(F.col("temp_water").isNotNull() & positioned).alias("n_sea_temp_positioned"),
    )


def approx_distinct_ship_hours(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (ship, hour) pairs per decade."""
    p = obs.parse_observations(raw_observations(spark, data_dir)).where(F.col("datetime").isNotNull())
    year = F.year("datetime")
    return p.groupBy((year - F.pmod(year, F.lit(10))).cast("int").alias("decade")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.struct("ship", "eh"), rsd).cast("long").alias("est_ship_hours"),
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per ship and measure: exact count and approximate quartiles of finite values."""
    c = kept(spark, data_dir)
    long = c.select(
        "ship",
        F.expr("stack(2, 'temp_dry', temp_dry, 'temp_water', temp_water) as (measure, value)"),
    ).where(is_finite(F.col("value")))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return long.groupBy("ship", "measure").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "ship", "measure", "n",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
    )


def year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year range and sorted distinct years per ship and over all ships (ship null)."""
    c = kept(spark, data_dir).where(F.col("datetime").isNotNull())
    years = c.select("ship", F.year("datetime").alias("year")).distinct()
    prof = years.rollup("ship").agg(
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.array_sort(F.collect_set("year")).alias("years"),
    )
    return prof.select("ship", "min_year", "max_year", F.size("years").alias("n_years"), "years")


def source_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, time span and name agreement of each (ship, source_file), one pass."""
    p = obs.parse_observations(raw_observations(spark, data_dir))
    name_re = r"^(.*)_([0-9]{4})_(.*)$"
    has = F.col("source_file").rlike(name_re)
    name_year = F.when(has, F.regexp_extract(F.col("source_file"), name_re, 2).cast("int"))
    name_ship = F.when(has, F.regexp_extract(F.col("source_file"), name_re, 1))
    per_file = p.groupBy("ship", "source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("datetime").alias("n_valid_time"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
        F.count_if(F.year("datetime") != name_year).alias("n_other_year"),
    )
    return per_file.select(
        "ship", "source_file", "n_rows", "n_valid_time",
        as_instant(F.col("first_datetime")).alias("first_datetime"),
        as_instant(F.col("last_datetime")).alias("last_datetime"),
        name_year.alias("name_year"),
        "n_other_year",
        F.coalesce(name_ship == F.col("ship"), F.lit(False)).alias("ship_matches"),
    )


def observation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows set aside for unusable time or values, with ordered reasons."""
    return obs.quarantine(raw_observations(spark, data_dir))


def run_observation_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the quarantined rows with their reasons and the count per reason.

    The quarantine is its own table, apart from the cleaned table; the
    counts are read back from what was written. Returns the counts.
    """
    out = out_dir.rstrip("/")
    write_parquet(obs.quarantine(raw_observations(spark, data_dir)), f"{out}/quarantine")
    write_parquet(obs.quarantine_counts(spark.read.parquet(f"{out}/quarantine")), f"{out}/quarantine_counts")
    return spark.read.parquet(f"{out}/quarantine_counts")


def run_clean_observations(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the flagged table (before dedup), the deduplicated table and reports.

    The flagged table is written first and the dedup reads it back, which
    cuts the lineage between the ordered scan and the dedup.
    """
    out = out_dir.rstrip("/")
    write_parquet(obs.flagged_observations(raw_observations(spark, data_dir)), f"{out}/flagged")
    flagged = spark.read.parquet(f"{out}/flagged")
    kept = obs.keep_first(flagged)
    write_parquet(_instant(obs.clean_select(kept)), f"{out}/dedup")
    stats = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("datetime").isNull()).alias("unparseable_datetimes"),
        F.count_if("coord_flag").alias("coord_flags"),
        F.count_if("temp_dry_flag").alias("temp_dry_flags"),
    ).first().asDict()
    write_parquet(obs.dedup_counts(flagged), f"{out}/dedup_report")
    write_json_report(spark, stats, f"{out}/clean_report")
    return stats
