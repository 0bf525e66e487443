"""Keep-first dedup of observations arriving as a stream.

The table holds one row per ship and hour, the one with the smallest
(source_file, row_seq). A row that arrives after the row it should replace
still replaces it. A ship's rows without a time share one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwake.functions.numbers import safe_double
from shipwake.functions.timeparse import log_instant
from shipwake.operators.observations import temp_dry_flag
from shipwake.streaming.common import run_available
from shipwake.streaming.current import CurrentTable

_KEPT = "ship string, datetime timestamp, source_file string, row_seq long, at_anchor boolean, lat double, lon double, temp_dry double, temp_dry_flag boolean"


def _first(rows: DataFrame) -> DataFrame:
    first = F.min(F.struct("source_file", "row_seq", "at_anchor", "lat", "lon", "temp_dry", "temp_dry_flag"))
    return rows.groupBy("ship", "datetime").agg(first.alias("k")).select("ship", "datetime", "k.*")


def table(spark: SparkSession, out_dir: str) -> CurrentTable:
    return CurrentTable(spark, f"{out_dir}/kept", _KEPT, ["ship", "datetime"], _first)


def start(raw: DataFrame, out_dir: str, checkpoint: str | None = None):
    typed = raw.select(
        "ship",
        log_instant(F.col("date"), F.col("hour")).alias("datetime"),
        "source_file",
        "row_seq",
        F.col("distance").eqNullSafe("a").alias("at_anchor"),
        safe_double("lat").alias("lat"),
        safe_double("lon").alias("lon"),
        safe_double("temp_dry").alias("temp_dry"),
    ).withColumn("temp_dry_flag", temp_dry_flag("temp_dry"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table(batch.sparkSession, out_dir).merge(batch)

    return run_available(typed.writeStream.foreachBatch(handle), checkpoint or f"{out_dir}/_checkpoint")


def current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The kept row of every ship and hour."""
    return table(spark, out_dir).rows().select("row_seq", "ship", "datetime", "at_anchor", "lat", "lon", "temp_dry", "temp_dry_flag")
