"""Jobs over the raw tab-separated log files (`log_files`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwake.operators import observations as obs
from shipwake.operators import summary
from shipwake.functions.timeparse import as_instant
from shipwake.sinks.writers import materialized, write_json_report, write_parquet
from shipwake.sources import logfiles as lf
from shipwake.sources import loglines
from shipwake.sources.tables import read_table


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_files")


def _split_loadable(spark: SparkSession, data_dir: str) -> DataFrame:
    return lf.split_files(lf.loadable(log_files(spark, data_dir)))


def ingest_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged all-text table of canonical columns from every accepted, non-superseded file."""
    return lf.aligned_rows(_split_loadable(spark, data_dir))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return lf.file_inventory(log_files(spark, data_dir))


def superseded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return lf.superseded_files(log_files(spark, data_dir))


def header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return lf.header_variants(log_files(spark, data_dir))


def source_column_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return lf.source_column_usage(_split_loadable(spark, data_dir))


def file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return lf.file_rejects(_split_loadable(spark, data_dir))


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, rows and ships loaded, plus rejected and superseded files, in one aggregate."""
    files = log_files(spark, data_dir)
    split = lf.split_files(lf.loadable(files))
    rows = lf.aligned_rows(split, columns=[]).select(F.lit("row").alias("kind"), "path", "ship")
    rejected = lf.file_rejects(split).select(F.lit("rejected").alias("kind"), "path", F.lit(None).cast("string").alias("ship"))
    superseded = lf.superseded_files(files).select(
        F.lit("superseded").alias("kind"), "path", F.lit(None).cast("string").alias("ship")
    )
    is_row = F.col("kind") == "row"
    return rows.unionByName(rejected).unionByName(superseded).agg(
        F.count_distinct(F.when(is_row, F.col("path"))).alias("n_files"),
        F.count_if(is_row).alias("n_rows"),
        F.count_distinct(F.when(is_row, F.col("ship"))).alias("n_ships"),
        F.count_if(F.col("kind") == "rejected").alias("n_rejected"),
        F.count_if(F.col("kind") == "superseded").alias("n_superseded"),
    )


def run_stage_log_files(spark: SparkSession, log_dir: str, out_dir: str) -> dict:
    """Store all .tsv files under a folder as the `log_files` table that the other jobs read."""
    path = f"{out_dir.rstrip('/')}/log_files.parquet"
    write_parquet(lf.read_log_dir(spark, log_dir).where(F.col("path").endswith(".tsv")), path)
    return {"n_files": spark.read.parquet(path).count()}


def run_ingest_log_files(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the merged raw table, the rejects and the superseded list; return load stats."""
    out = out_dir.rstrip("/")
    files = log_files(spark, data_dir)
    write_parquet(lf.superseded_files(files), f"{out}/superseded")
    superseded = spark.read.parquet(f"{out}/superseded")
    split = lf.split_files(files.join(superseded.select("path"), "path", "left_anti"))
    write_parquet(split.select("path", "first_bad_line"), f"{out}/_file_checks")
    checks = spark.read.parquet(f"{out}/_file_checks")
    write_parquet(lf.file_rejects(checks), f"{out}/rejects")
    write_parquet(lf.aligned_rows(split), f"{out}/raw")
    raw = spark.read.parquet(f"{out}/raw")
    stats = raw.agg(
        F.count_distinct("path").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ship").alias("n_ships"),
    ).first().asDict()
    stats["n_rejected"] = spark.read.parquet(f"{out}/rejects").count()
    stats["n_superseded"] = superseded.count()
    return stats


def _in_file_order(raw: DataFrame) -> DataFrame:
    """Merged rows, numbered for cleaning by path and line instead of one running number."""
    return raw.withColumn("row_seq", F.struct("path", "line_no"))


def _published(kept: DataFrame) -> DataFrame:
    """Columns of the published set, with the file and line that each row comes from."""
    columns = [c for c in obs.CLEAN_COLUMNS if c != "row_seq"]
    return kept.select("row_seq.path", "row_seq.line_no", *columns).withColumn("datetime", as_instant(F.col("datetime")))


def publish_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned observations, one per ship and hour, straight from the stored log files.

    A ship's files in all volumes are cleaned together. Of several rows for
    an hour the first by file name, path and line stays.
    """
    return _published(obs.clean_all(_in_file_order(ingest_log_files(spark, data_dir))))


def run_publish_observations(spark: SparkSession, log_dir: str, out_dir: str) -> dict:
    """From a folder of .tsv log files to the published observation set and its reports.

    Large files are read by several tasks. Writes: superseded and rejects
    (files left out), raw (all merged rows as text), flagged (all rows, typed
    and flagged), observations (one row per ship and hour), dropped (rows
    dropped per ship), totals, coverage, top_ships, and report, which is also
    returned: files, rows and ships loaded, unreadable times and flags.
    """
    out = out_dir.rstrip("/")

    def written(rows: DataFrame, name: str) -> DataFrame:
        write_parquet(rows, f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    superseded = written(lf.superseded_files(loglines.folder_files(spark, log_dir)), "superseded")
    lines = materialized(loglines.folder_lines(spark, log_dir).join(superseded.select("path"), "path", "left_anti"))
    ranges = materialized(loglines.ranges(lines))
    rejects = written(loglines.rejects(lines, ranges), "rejects")
    raw = written(loglines.aligned_rows(lines, ranges.join(rejects.select("path"), "path", "left_anti")), "raw")
    flagged = written(obs.flagged_observations(_in_file_order(raw)), "flagged")
    kept = obs.keep_first(flagged)
    write_parquet(_published(kept), f"{out}/observations")
    write_parquet(obs.dedup_counts(flagged), f"{out}/dropped")
    for name, report in (("totals", summary.dataset_totals), ("coverage", summary.coverage_report), ("top_ships", summary.top_ships_underway)):
        write_parquet(report(spark.read.parquet(f"{out}/observations")), f"{out}/{name}")
    report = flagged.agg(
        F.count_distinct("row_seq.path").alias("n_files"), F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ship").alias("n_ships"),
        F.count_if(F.col("datetime").isNull()).alias("n_unreadable_times"), F.count_if("coord_flag").alias("n_coord_flags"),
        F.count_if("temp_dry_flag").alias("n_temp_flags"),
    ).first().asDict()
    report |= {"n_rejected": rejects.count(), "n_superseded": superseded.count()}
    write_json_report(spark, report, f"{out}/report")
    return report
