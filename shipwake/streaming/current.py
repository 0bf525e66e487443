"""A table with one current row per key, updated by each batch of a stream.

Rows lie in buckets by the hash of their key, and a batch rewrites only the
buckets that it changes. Every bucket has two slots: the new version is
written to the one not in use, and a last small write, the list of slots in
use, makes all changes of the batch count at once. A run that stops before
that write changes nothing, and the same batch may be merged twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shipwake.sinks.batches import read_if_there
from shipwake.sinks.writers import materialized, write_parquet

VERSIONS = "version long, slots array<int>"


class CurrentTable:
    """One row per key under `folder`.

    `reduce` turns rows of the table's `schema` into one per key; which one
    stays must not depend on their order. The number of buckets is fixed by
    the first batch: choose it so that a bucket suits one task.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, keys: list[str], reduce: Callable[[DataFrame], DataFrame], buckets: int = 64):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), StructType.fromDDL(schema)
        self.keys, self.reduce, self.buckets = keys, reduce, buckets

    def state(self) -> tuple[int, list[int]]:
        """Number of the last finished batch, and the slot in use (1 or 2, 0 for none yet) of every bucket."""
        last = read_if_there(self.spark, f"{self.folder}/versions", VERSIONS).agg(F.max(F.struct("version", "slots")).alias("last")).first().last
        return (last.version, last.slots) if last else (0, [0] * self.buckets)

    def _read(self, slots: list[int], buckets: list[int]) -> DataFrame:
        paths = [f"{self.folder}/rows/slot={slots[b]}/bucket={b}" for b in buckets if slots[b]]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def rows(self) -> DataFrame:
        """The current row of every key."""
        _, slots = self.state()
        return self._read(slots, list(range(len(slots))))

    def merge(self, batch: DataFrame) -> None:
        """Take up a batch of rows; a key's current row stays unless `reduce` prefers a new one."""
        version, slots = self.state()
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(len(slots))).cast("int")
        new = materialized(self.reduce(batch).select(*self.schema.names, bucket.alias("bucket")))
        changed = [r.bucket for r in new.select("bucket").distinct().collect()]
        if not changed:
            return
        merged = self.reduce(self._read(slots, changed).unionByName(new.select(*self.schema.names)))
        for b in changed:
            slots[b] = 2 if slots[b] == 1 else 1
        target = F.get(F.array(*(F.lit(s) for s in slots)), F.col("bucket"))
        merged = merged.select(*self.schema.names, bucket.alias("bucket")).repartition("bucket").withColumn("slot", target)
        # replaces only the slots named in these rows, none of which is in use
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot", "bucket").parquet(f"{self.folder}/rows")
        write_parquet(self.spark.createDataFrame([(version + 1, slots)], VERSIONS).coalesce(1), f"{self.folder}/versions", mode="append")
