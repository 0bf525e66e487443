"""Shared pieces of the streaming jobs: sources, work folders, batch sinks.

Sinks written from `foreachBatch` go to one sub-folder per micro-batch id,
overwritten on replay, so a batch re-run after a failure or restart
replaces its own output instead of adding to it: each input row lands once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream over the Parquet table `name` of a data folder, a file or a folder of part files."""
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # a pattern that only this table matches: the stream source takes a single file by pattern only
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}[.]parquet")


def dir_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream over Parquet files landing in a folder."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing any earlier attempt."""
    df.write.mode("overwrite").option("outputTimestampType", "TIMESTAMP_MICROS").parquet(
        f"{sink.rstrip('/')}/batch_id={batch_id}"
    )


def read_batches(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """All micro-batch outputs of a sink (empty when nothing was written yet)."""
    try:
        return spark.read.schema(schema).parquet(sink)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def run_available(writer, checkpoint: str):
    """Process everything available now, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def with_batch_id(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch_id", LongType())])
