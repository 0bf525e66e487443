"""Keep a costly column from being evaluated twice when later filters test it.

Spark pushes a filter below the projection that defines the column it
tests, copying the defining expression into the filter; for a JSON parse
or a date parse that means the work runs twice per row (and, for a table
spread over the cores after the scan, the first time before the spread).
A filter cannot move below a generator, so the column is produced by
exploding a one-element array. The outer form is used because it gets no
inferred filter of its own; it yields exactly one row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """`df` with column `name` = `expr`, evaluated once per row even under later filters."""
    keep = [c for c in df.columns if c != name]
    return df.select(*keep, F.explode_outer(F.array(expr)).alias(name))
