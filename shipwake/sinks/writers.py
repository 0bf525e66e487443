"""Writers for job outputs: Parquet tables, CSV indexes, JSON lines, reports."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Parquet with microsecond timestamps (old dates need no INT96 rebase)."""
    w = df.write.mode(mode).option("outputTimestampType", "TIMESTAMP_MICROS")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with one header per part file, nulls and empty strings both written empty."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite", keep_nulls: bool = True) -> None:
    df.write.mode(mode).option("ignoreNullFields", not keep_nulls).json(path)


def write_json_report(spark: SparkSession, stats: dict, path: str) -> None:
    """A small report (counters only) as one JSON line."""
    text = json.dumps(stats, default=str, sort_keys=True)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """Path of a new folder for one run, on storage that all executors share.

    It lies under `spark.checkpoint.dir`, or under the session's warehouse
    folder where that is not set.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialized(df: DataFrame) -> DataFrame:
    """`df` computed once, stored as Parquet under the session's checkpoint folder.

    For plans that read one costly intermediate several times, this runs
    the costly part a single time and cuts the lineage, so a lost executor
    re-reads stored files instead of recomputing from the raw input. See
    `work_dir` for the folder.
    """
    path = work_dir(df.sparkSession, "stored")
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)
