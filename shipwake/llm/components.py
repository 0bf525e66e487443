"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwake.llm.store import stored


def _to_root(parents: DataFrame) -> DataFrame:
    """Follow parents until each row names its root, doubling the reach in each pass."""
    while True:
        upper = parents.select(F.col("id").alias("parent"), F.col("parent").alias("above"))
        parents = stored(
            parents.join(upper, "parent", "left").select(
                "id", F.coalesce("above", "parent").alias("parent"), (F.col("above") < F.col("parent")).alias("moved")
            ),
            "roots",
        )
        if parents.filter("moved").isEmpty():
            return parents.select("id", "parent")


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); the component is its smallest id.

    Each round points every id to its smallest neighbour, follows these
    pointers to their roots, and keeps the links between different roots for
    the next round. Only grouped minima and joins by id are used, so a
    component of any size is spread over all tasks. Null ids are not links.
    """
    links = stored(links.select("a", "b").filter("a != b").distinct(), "links")
    labels = None
    while labels is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("parent"))
        roots = _to_root(parents)
        if labels is None:
            labels = roots
        else:
            above = roots.select(F.col("id").alias("parent"), F.col("parent").alias("above"))
            labels = labels.join(above, "parent", "left").select("id", F.coalesce("above", "parent").alias("parent"))
        a, b = (roots.select(F.col("id").alias(x), F.col("parent").alias(f"root_{x}")) for x in "ab")
        links = stored(
            links.join(a, "a").join(b, "b").filter("root_a != root_b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(),
            "links",
        )
    return labels.withColumnRenamed("parent", "component")
