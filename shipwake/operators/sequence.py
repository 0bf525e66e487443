"""Skew-safe ordered scans: previous row and running counts per group.

A plain window partitioned by ship puts a whole ship's history in one
task, and a single ship can hold a large share of all rows. These helpers
cut each group's ordered history into buckets (for observations: days),
run the window per (group, bucket), and hand every bucket the last row of
the preceding non-empty bucket through a small per-bucket table. The
result equals the window over the whole group while tasks stay bounded by
bucket size. The carry table has one row per (group, bucket); its window
per group runs over that small table only.

Rows whose bucket is null take no part in the scan. They are spread over
`SPREAD` slots so that a mass of them cannot pile into one task either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwake.sinks.writers import materialized

SLOT = "_slot"
SPREAD = 64


def add_slot(df: DataFrame, bucket: str, salt: Sequence[str] = ("row_seq",)) -> DataFrame:
    """Add the spread column: 0 for bucketed rows, a hash slot for the rest."""
    if SLOT in df.columns:
        return df
    spread = F.pmod(F.xxhash64(*salt), F.lit(SPREAD))
    return df.withColumn(SLOT, F.when(F.col(bucket).isNull(), spread).otherwise(F.lit(0)).cast("int"))


def bucket_window(keys: Sequence[str], bucket: str, order: Sequence[str | Column]):
    return Window.partitionBy(*keys, bucket, SLOT).orderBy(*order)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add `prefix + c` = value of c on the previous row of the same key group.

    `order` columns must be non-null on bucketed rows and unique within a
    group; buckets must not decrease along `order`. The first row of a group
    gets nulls; rows with a null bucket get nulls.
    """
    df = add_slot(df, bucket)
    fields = list(dict.fromkeys([*order, *values]))
    tails = (
        df.where(F.col(bucket).isNotNull())
        .groupBy(*keys, bucket)
        .agg(F.max(F.struct(*fields)).alias("_tail"))
    )
    carry = tails.select(
        *keys,
        bucket,
        F.lit(0).alias(SLOT),
        F.lag("_tail").over(Window.partitionBy(*keys).orderBy(bucket)).alias("_carry"),
    )
    joined = df.join(carry, [*keys, bucket, SLOT], "left")
    w = bucket_window(keys, bucket, order)
    first_in_bucket = F.lag(order[-1]).over(w).isNull()
    prev = {
        prefix + c: F.when(first_in_bucket, F.col("_carry")[c]).otherwise(F.lag(c).over(w))
        for c in fields
        if c in values
    }
    return joined.withColumns(prev).drop("_carry")


def with_recent_previous(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    bucket: str,
    bucket_size: int,
    horizon: int,
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add `prefix + c` = value of c on the previous row of the same key group,
    when that row lies at most `horizon` time units back; null otherwise.

    For scans that ignore a previous row further back than a horizon, this
    needs one pass and one shuffle: a row in the last `horizon` units of its
    bucket (bucket = time div bucket_size) is also sent, as a look-back copy,
    to the next bucket. The previous row within the horizon is then always
    in the row's own (group, bucket) partition, and tasks stay bounded by
    bucket size. Rows of `df` must have non-null `time` and `bucket`;
    `order` must start with `time` and be unique within a group.
    """
    in_tail = F.col(time) - F.col(bucket) * bucket_size >= bucket_size - horizon
    copies = F.when(in_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    both = df.select("*", F.explode_outer(copies).alias("_copy"))
    # a look-back copy carries only what the scan reads
    needed = set([*keys, *order, *values])
    both = both.select(
        *[F.col(c) if c in needed or c == bucket else F.when(F.col("_copy") == 0, F.col(c)).alias(c) for c in df.columns],
        "_copy",
    ).withColumn(bucket, F.col(bucket) + F.col("_copy"))
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    near = (F.col(time) - F.lag(time).over(w)) <= horizon
    prev = {prefix + c: F.when(near, F.lag(c).over(w)) for c in values}
    return both.withColumns(prev).where(F.col("_copy") == 0).drop("_copy")


def with_running_count(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    flag: str,
    out: str,
) -> DataFrame:
    """Add `out` = number of rows with `flag` true from the group start up to this row."""
    df = add_slot(df, bucket)
    per_bucket = (
        df.where(F.col(bucket).isNotNull())
        .groupBy(*keys, bucket)
        .agg(F.count_if(F.col(flag)).alias("_n"))
    )
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys,
        bucket,
        F.lit(0).alias(SLOT),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    joined = df.join(offsets, [*keys, bucket, SLOT], "left")
    w = bucket_window(keys, bucket, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.col("_offset") + F.sum(F.col(flag).cast("long")).over(w)
    return joined.withColumn(out, F.when(F.col(bucket).isNotNull(), running)).drop("_offset")


def with_rank(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Add `_rank` (from 0) and `_size` of each key's rows in a given order, however many a key has.

    Rows are sorted by ranges that may cut through a key. A small table of
    ranges then tells how many rows of the key lie in earlier ones. Rows
    that are equal in key and order are numbered in any order; keys must not
    be null.
    """
    names = [f"_order{i}" for i in range(len(order))]
    df = df.withColumns(dict(zip(names, order)))
    ranged = df.repartitionByRange(key, *names).sortWithinPartitions(key, *names)
    # stored, as ranges and places may come out otherwise when worked out again
    rows = materialized(ranged.withColumns({"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}))
    ranges = rows.groupBy(key, "_range").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(key)
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select(key, "_range", (F.col("_first") - before).alias("_shift"), F.sum("_n").over(whole).alias("_size"))
    ranked = rows.join(ranges, [key, "_range"]).withColumn("_rank", F.col("_place") - F.col("_shift"))
    return ranked.drop(*names, "_range", "_place", "_shift")
