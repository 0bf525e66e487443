"""Tables that grow together: a batch adds its rows to all of them or to none."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shipwake.sinks.writers import write_parquet

COMMITS = StructType([StructField("batch", StringType())])


def read_if_there(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A Parquet table, or no rows where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)


class BatchTables:
    """Parquet tables under one folder, written batch by batch.

    A batch writes its rows of each table to a folder of their own and then,
    as its last step, one line to the table `commits`. Readers take only
    batches with such a line. So a run that stops half way leaves nothing
    that counts, and the next one writes the same rows again. Rows already
    there are never rewritten. One run at a time may write.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def append(self, tables: dict[str, DataFrame]) -> None:
        """Add the rows of one batch, by table name."""
        batch = f"b-{uuid.uuid4().hex}"
        for name, rows in tables.items():
            write_parquet(rows, f"{self.folder}/{name}/batch={batch}", mode="error")
        write_parquet(self.spark.createDataFrame([(batch,)], COMMITS).coalesce(1), f"{self.folder}/commits", mode="append")

    def read(self, name: str, schema: StructType) -> DataFrame:
        """All rows that finished batches have added to a table."""
        rows = read_if_there(self.spark, f"{self.folder}/{name}", StructType([*schema.fields, *COMMITS.fields]))
        commits = read_if_there(self.spark, f"{self.folder}/commits", COMMITS)
        return rows.join(commits, "batch", "left_semi").select(*schema.names)
