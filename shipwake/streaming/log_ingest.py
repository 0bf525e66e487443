"""Log files ingested as they land, restartable, with late supersession.

Each micro-batch records its files in a file registry, aligns the rows of
its accepted files and lists its rejects, all in batch folders. A file
superseded by a combined file that arrives in a later batch is excluded
when the result is read: rows are anti-joined with the superseded list
computed over the whole registry, which holds file names only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipwake.schema import CANONICAL_COLUMNS
from shipwake.sources import logfiles as lf
from shipwake.streaming.common import read_batches, run_available, with_batch_id, write_batch

_FILES = T.StructType([T.StructField("path", T.StringType()), T.StructField("modification_time", T.TimestampType())])
_ROWS = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("line_no", T.IntegerType()),
     T.StructField("ship", T.StringType()), T.StructField("source_file", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in CANONICAL_COLUMNS]
)
_REJECTS = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("first_bad_line", T.IntegerType()),
])


def registry(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/files", with_batch_id(_FILES))


def start(files: DataFrame, out_dir: str, checkpoint: str | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch.select("path", "modification_time"), f"{out_dir}/files", batch_id)
        seen = registry(spark, out_dir)
        gone = lf.superseded_files(seen).select("path")
        todo = batch.join(gone, "path", "left_anti")
        split = lf.split_files(todo).persist()
        write_batch(lf.aligned_rows(split), f"{out_dir}/rows", batch_id)
        write_batch(lf.file_rejects(split), f"{out_dir}/rejects", batch_id)
        split.unpersist()

    writer = files.writeStream.foreachBatch(handle)
    return run_available(writer, checkpoint or f"{out_dir}/_checkpoint")


def rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Aligned rows of every file not superseded by any file seen so far."""
    gone = lf.superseded_files(registry(spark, out_dir)).select("path")
    all_rows = read_batches(spark, f"{out_dir}/rows", with_batch_id(_ROWS)).drop("batch_id")
    return all_rows.join(gone, "path", "left_anti")


def rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    gone = lf.superseded_files(registry(spark, out_dir)).select("path")
    rej = read_batches(spark, f"{out_dir}/rejects", with_batch_id(_REJECTS)).drop("batch_id")
    return rej.join(gone, "path", "left_anti")


def selected(df: DataFrame) -> DataFrame:
    return df.select(
        "path", "line_no", "ship", "source_file", "date", "hour", "lat", "lon", "distance", "temp_dry", "temp_water"
    )


