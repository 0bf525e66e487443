"""Current download status per record, kept up to date as outcomes stream in.

The table holds each record's latest outcome. Late rows with an older finish
time never replace it, and exact repeats change nothing. The table itself is
the state: nothing about past outcomes is kept in memory between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwake.operators.archive import latest_outcome, outcome_status
from shipwake.streaming.common import run_available
from shipwake.streaming.current import CurrentTable

_OUTCOME = "na_id string, batch_id long, finished_at timestamp, record_found boolean, n_objects int, failures int"


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("na_id").agg(latest_outcome().alias("o")).select("na_id", "o.*")


def table(spark: SparkSession, out_dir: str) -> CurrentTable:
    return CurrentTable(spark, f"{out_dir}/status", _OUTCOME, ["na_id"], _latest)


def start(outcomes: DataFrame, out_dir: str, checkpoint: str | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        table(batch.sparkSession, out_dir).merge(batch)

    return run_available(outcomes.writeStream.foreachBatch(handle), checkpoint or f"{out_dir}/_checkpoint")


def current(spark: SparkSession, out_dir: str) -> DataFrame:
    """Status of the latest outcome of every record."""
    return table(spark, out_dir).rows().select("na_id", "finished_at", outcome_status(F.struct("record_found", "n_objects", "failures")).alias("status"))
