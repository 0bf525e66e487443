"""Catalog index jobs over the archive's JSON Lines export (`catalog_lines`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwake.functions import objects, titles
from shipwake.functions.timeparse import log_instant
from shipwake.operators import catalog
from shipwake.plans.observations import raw_observations
from shipwake.schema import CATALOG_EXPORT_LINE, DEFAULT_RECORD_URL_PREFIX
from shipwake.sinks.writers import materialized, write_csv, write_parquet
from shipwake.sources import loglines
from shipwake.sources.tables import read_table


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.parse_lines(read_table(spark, data_dir, "catalog_lines"))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines holding a record object."""
    return parsed_lines(spark, data_dir).where(F.col("rec").isNotNull())


def _title():
    return F.coalesce(F.col("rec.title"), F.lit(""))


def build_catalog_index(
    spark: SparkSession, data_dir: str, url_prefix: str = DEFAULT_RECORD_URL_PREFIX
) -> DataFrame:
    return catalog.catalog_index(parsed_lines(spark, data_dir), url_prefix)


def catalog_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_counters(parsed_lines(spark, data_dir))


def series_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parsed_lines(spark, data_dir)
    rec = F.col("rec")
    return p.select(
        "file_name", "line_no",
        catalog.line_status(rec).alias("status"),
        F.when(rec.isNotNull(), catalog.series_naid(rec)).alias("series_naid"),
    )


def catalog_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    objs = F.col("rec.digitalObjects")
    return _records(spark, data_dir).select(
        "file_name", "line_no",
        objects.catalog_pdf_url(objs).alias("pdf_url"),
        objects.catalog_image_count(objs).alias("n_images"),
        objects.object_count(objs).alias("n_objects"),
    )


def container_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return _records(spark, data_dir).select("file_name", "line_no", catalog.container_id(F.col("rec")).alias("container"))


def record_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = F.col("rec")
    s, e = catalog.catalog_dates(rec)
    a_s, a_e = catalog.api_dates(rec)
    return _records(spark, data_dir).select(
        "file_name", "line_no", s.alias("start_date"), e.alias("end_date"),
        a_s.alias("api_start_date"), a_e.alias("api_end_date"),
    )


def load_catalog_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records of the catalog export with their ancestors and digital objects."""
    lines = read_table(spark, data_dir, "catalog_lines")
    return catalog.catalog_records(catalog.parse_lines(lines, schema=CATALOG_EXPORT_LINE))


def run_load_catalog_exports(spark: SparkSession, export_dir: str, out_dir: str) -> DataFrame:
    """Load all .jsonl files of a folder; returns records and bad lines per file.

    Writes the tables records and bad_lines (file_name, line_no, value).
    Lines are parsed once; large files are read by several tasks.
    """
    out = out_dir.rstrip("/")
    lines = materialized(loglines.placed(loglines.text_lines(spark, export_dir, "*.jsonl")))
    shifts = loglines.ranges(lines).select("path", "start", "shift")
    number = (F.col("place") - F.col("shift") + 1).cast("int")
    lines = lines.join(shifts, ["path", "start"]).select(F.col("path").alias("file_name"), number.alias("line_no"), F.col("line").alias("value"))
    parsed = catalog.parse_lines(lines, schema=CATALOG_EXPORT_LINE)
    parsed = materialized(parsed.withColumn("value", F.when(F.col("rec").isNull(), F.col("value"))))
    write_parquet(catalog.catalog_records(parsed), f"{out}/records")
    write_parquet(parsed.where(F.col("rec").isNull()).drop("rec"), f"{out}/bad_lines")
    counts = parsed.groupBy("file_name").agg(F.count("rec").alias("n_records"), F.count_if(F.col("rec").isNull()).alias("n_bad_lines"))
    write_parquet(counts, f"{out}/files")
    return spark.read.parquet(f"{out}/files")


def ship_name_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _records(spark, data_dir).select(
        "file_name", "line_no", _title().alias("title"), titles.ship_name_catalog(_title()).alias("ship_name")
    )


def hull_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return _records(spark, data_dir).select(
        "file_name", "line_no", titles.hull_number(F.col("rec.title")).alias("hull_number")
    )


def title_dates_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    s, e = titles.title_dates_iso(_title())
    return _records(spark, data_dir).select("file_name", "line_no", s.alias("start_date"), e.alias("end_date"))


def catalog_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.dedup_index(build_catalog_index(spark, data_dir))


def search_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.search_filter(parsed_lines(spark, data_dir))


def _name_key_catalog(name):
    base = F.regexp_replace(name, r"^USS ", "")
    return F.trim(F.regexp_replace(F.lower(base), r"(?U)\s+", " "))


def ship_archive_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ship name, year) pairs seen in the catalog, in the observations, or both."""
    idx = build_catalog_index(spark, data_dir)
    cat = idx.select(
        _name_key_catalog(F.col("ship_name")).alias("name_key"),
        F.substring("start_date", 1, 4).try_cast("int").alias("year"),
        "naid", "ship_name",
    ).groupBy("name_key", "year").agg(
        F.count_distinct("naid").alias("n_records"),
        F.min("ship_name").alias("catalog_ship"),
    )
    # one row stays of each ship's hour, so counting the hours is enough
    hours = raw_observations(spark, data_dir).select("ship", log_instant(F.col("date"), F.col("hour")).alias("datetime")).distinct()
    obs = hours.where(F.col("datetime").isNotNull()).groupBy(
        F.lower(F.regexp_replace("ship", "_", " ")).alias("name_key"),
        F.year("datetime").alias("year"),
    ).agg(F.count(F.lit(1)).alias("n_obs_rows"), F.min("ship").alias("obs_ship"))
    both = cat.unionByName(obs, allowMissingColumns=True)
    return both.groupBy("name_key", "year").agg(
        F.coalesce(F.sum("n_records"), F.lit(0)).cast("long").alias("n_records"),
        F.coalesce(F.sum("n_obs_rows"), F.lit(0)).cast("long").alias("n_obs_rows"),
        F.min("catalog_ship").alias("catalog_ship"),
        F.min("obs_ship").alias("obs_ship"),
    )


def run_build_catalog_index(
    spark: SparkSession, data_dir: str, out_dir: str, url_prefix: str = DEFAULT_RECORD_URL_PREFIX
) -> DataFrame:
    """Write the index as CSV (header, nulls empty) and the counters; return the counters.

    Lines are parsed once into a Parquet working copy, which the index and
    the counters both read.
    """
    out = out_dir.rstrip("/")
    write_parquet(parsed_lines(spark, data_dir), f"{out}/_parsed")
    parsed = spark.read.parquet(f"{out}/_parsed")
    write_csv(catalog.catalog_index(parsed, url_prefix).drop("file_name", "line_no"), f"{out}/index_csv")
    counters = catalog.catalog_counters(parsed)
    write_parquet(counters, f"{out}/counters")
    return spark.read.parquet(f"{out}/counters")
