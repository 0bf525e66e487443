"""Catalog index built incrementally as JSON Lines arrive.

Each micro-batch writes both its index rows and its per-file counters to
batch folders; the index is the union of the
batches and the counters are summed over them. Restarting from the
checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipwake.operators import catalog
from shipwake.streaming.common import read_batches, run_available, with_batch_id, write_batch

INDEX_COLUMNS = [
    "file_name", "line_no", "ship_name", "hull_number", "series_naid", "naid",
    "start_date", "end_date", "n_images", "pdf_url",
]


def _process(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # not cached: stored Parquet is far smaller than parsed lines, so reading it twice keeps tasks small
        parsed = catalog.parse_lines(batch)
        write_batch(catalog.catalog_index(parsed), f"{out_dir}/index", batch_id)
        per_file = catalog.catalog_counters(parsed).where(F.col("file_name").isNotNull())
        write_batch(per_file, f"{out_dir}/counters", batch_id)

    return handle


def start(lines: DataFrame, out_dir: str, checkpoint: str | None = None):
    """Run the catalog stream over everything available, then stop."""
    writer = lines.writeStream.foreachBatch(_process(out_dir))
    return run_available(writer, checkpoint or f"{out_dir}/_checkpoint")


def index(spark: SparkSession, out_dir: str, lines_schema) -> DataFrame:
    """The index accumulated so far."""
    sample = catalog.catalog_index(catalog.parse_lines(spark.createDataFrame([], lines_schema)))
    return read_batches(spark, f"{out_dir}/index", with_batch_id(sample.schema)).drop("batch_id")


def counters(spark: SparkSession, out_dir: str) -> DataFrame:
    """Kept, skipped and error counts per file and in total, summed over batches."""
    cols = ["n_lines", "n_kept", "n_skipped", "n_errors"]
    schema = T.StructType(
        [T.StructField("file_name", T.StringType())] + [T.StructField(c, T.LongType()) for c in cols]
    )
    per_batch = read_batches(spark, f"{out_dir}/counters", with_batch_id(schema))
    per_file = per_batch.groupBy("file_name").agg(*[F.sum(c).cast("long").alias(c) for c in cols])
    total = per_file.agg(F.lit(None).cast("string").alias("file_name"), *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols])
    return per_file.unionByName(total)
