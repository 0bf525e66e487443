"""Nearest neighbours by the order in which vectors see a set of pivots.

Close vectors see the same pivots as near and far. Every vector is posted in
the lists of its nearest pivots, with the place that each pivot has for it.
These lists are stored once. A query reads the lists of its own nearest
pivots, adds up how far the places differ (the footrule), and measures the
true distance to the vectors where they differ least.

How little they must differ is worked out for each query from one fixed
sample of the vectors. Whether a vector is measured thus depends on the two
alone, and not on how the table is stored or split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwake.llm.store import new_folder, read_batches, stored, write_batches
from shipwake.llm.vectors import common_length, far_apart, matrix, usable

MOST_ROWS = 1 << 15
# how a block of the index is packed: ids, then where each pivot's list begins, and its rows and places
TYPES = {"ids": np.int64, "edges": np.int32, "rows": np.uint16, "places": np.uint8}


@dataclass(frozen=True)
class PivotIndex:
    """Settings: pivots, lists that a vector is posted in (256 at most), the part of all vectors to measure, and the least recall.

    Pivots and the reach of queries come from a `sample` of the vectors, of
    which at least `least` are in reach. A block of the index holds about
    `block` vectors.
    """

    pivots: int = 256
    lists: int = 64
    part: float = 0.1
    recall: float = 0.9
    sample: int = 4096
    least: int = 200
    block: int = 8192


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, lists: int) -> np.ndarray:
    """Numbers of each vector's nearest pivots, from near to far."""
    distance = (pivots * pivots).sum(axis=1) - 2 * vectors @ pivots.T
    # in single precision, rounding that depends on the size of the batch hardly ever changes the order
    return np.argsort(distance.astype(np.float32), axis=1, kind="stable")[:, :lists].astype(np.int16)


class Lists:
    """The vectors that have each pivot among their nearest, and the pivot's place for them."""

    def __init__(self, edges: np.ndarray, rows: np.ndarray, places: np.ndarray, size: int):
        self.edges, self.rows, self.places, self.size = edges, rows, places, size

    @classmethod
    def of(cls, order: np.ndarray, pivots: int) -> Lists:
        n, lists = order.shape
        by_pivot = np.argsort(order.ravel(), kind="stable")
        edges = np.r_[0, np.cumsum(np.bincount(order.ravel(), minlength=pivots))]
        return cls(edges, by_pivot // max(lists, 1), by_pivot % max(lists, 1), n)

    def agreement(self, order: np.ndarray) -> np.ndarray:
        """How far each vector's footrule to a query stays below that of vectors without a common pivot."""
        total = np.zeros(self.size, np.int32)
        for place, pivot in enumerate(order):
            some = slice(self.edges[pivot], self.edges[pivot + 1])
            total[self.rows[some]] += len(order) - np.abs(self.places[some].astype(np.int32) - place)
        return total


def _post(shared: Broadcast, s: PivotIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = shared.value[0]
        for part in (batch.slice(i, MOST_ROWS) for batch in batches for i in range(0, len(batch), MOST_ROWS)):
            lists = Lists.of(nearest_pivots(matrix(part.column(1)), pivots, s.lists), len(pivots))
            ids, flat = part.column(0).to_numpy(), part.column(1).flatten()
            raw = [x.astype(t).tobytes() for x, t in zip((ids, lists.edges, lists.rows, lists.places), TYPES.values())]
            packed = pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([*(pa.array([x]) for x in raw), packed], [*TYPES, "vectors"])

    return run


def _ask(shared: Broadcast, k: int, part: float, s: PivotIndex):
    """Each query's nearest pivots, and the least agreement of vectors to measure."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, sample_ids, sample = shared.value
        n = max(s.least, k, int(np.ceil(part * len(sample_ids))))
        for batch in batches:
            if not len(batch):
                continue
            order, least = nearest_pivots(matrix(batch.column(1)), pivots, s.lists), np.zeros(len(batch), np.int32)
            for i, own in enumerate(batch.column(0).to_pylist()):
                others = sample.agreement(order[i])[sample_ids != own]
                if n < len(others):
                    least[i] = np.partition(others, -n)[-n]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(order), pa.list_(pa.int16())), pa.array(least)], ["id", "vector", "pivots", "least"])

    return run


def _search(paths: list[str], k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = []
        for batch, i in ((batch, i) for batch in batches for i in range(len(batch))):
            ids, *lists = (np.frombuffer(batch[c][i].as_buffer(), t) for c, t in TYPES.items())
            blocks.append((ids, batch["vectors"][i].values.to_numpy().reshape(len(ids), -1), Lists(*lists, len(ids))))
        for path in paths if blocks else []:
            queries = read_batches(path)
            asked = zip(queries["id"].to_pylist(), matrix(queries["vector"]), queries["pivots"].to_pylist(), queries["least"].to_pylist())
            for own, query, order, least in asked:
                near, distance = [], []
                for ids, vectors, lists in blocks:
                    some = np.flatnonzero((lists.agreement(order) >= least) & (ids != own))
                    near.append(ids[some])
                    distance.append(np.sqrt(((vectors[some].astype(np.float64) - query) ** 2).sum(axis=1)))
                near, distance = np.concatenate(near), np.concatenate(distance)
                best = np.lexsort((near, distance))[:k]
                if len(best):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), own)), pa.array(near[best]), pa.array(distance[best])], ["query_id", "id", "distance"])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, settings: PivotIndex = PivotIndex()) -> DataFrame:
    """(query_id, rank, id, distance): the k nearest found to each query by Euclidean distance, nearest first.

    Both tables are (id, vector); a row is never its own neighbour, and ties
    go to the smaller id. Rows without an id, and vectors that are null, zero,
    not finite or of another length than most take no part. Rows that repeat
    an id count as one, with the smallest of their vectors.

    Some queries are compared with all vectors. While the search finds less of
    their neighbours than the settings ask for, it is run again with twice
    the reach.
    """
    spark, s = vectors.sparkSession, settings
    length = common_length(vectors)

    def once(rows: DataFrame) -> DataFrame:
        return rows.repartition(rows.count() // s.block + 8, "id").groupBy("id").agg(F.min("vector").alias("vector"))

    vectors, queries = (x.select("id", "vector").filter(F.col("id").isNotNull() & usable("vector", length)) for x in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("id"), "id", "vector").limit(s.sample).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, id long, distance double")
    m = matrix(sample["vector"])
    pivots = far_apart(m, s.pivots)
    shared = spark.sparkContext.broadcast((pivots, sample["id"].to_numpy(), Lists.of(nearest_pivots(m, pivots, s.lists), len(pivots))))
    kind = vectors.schema["vector"].dataType.simpleString()
    index = stored(once(vectors).mapInArrow(_post(shared, s), f"ids binary, edges binary, rows binary, places binary, vectors {kind}"), "pivot-lists")
    queries = stored(once(queries), "queries")

    def search(queries: DataFrame, part: float) -> DataFrame:
        asked = queries.mapInArrow(_ask(shared, k, part, s), f"id long, vector {queries.schema['vector'].dataType.simpleString()}, pivots array<short>, least int")
        paths = [r.path for r in asked.mapInArrow(write_batches(new_folder(spark, "asked")), "path string").collect()]
        found = index.mapInArrow(_search(paths, k), "query_id long, id long, distance double")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
        return stored(found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "distance"), "nearest")

    true = search(queries.orderBy(F.xxhash64("id"), "id").limit(50), 1.0)
    part, found = s.part, search(queries, s.part)
    while part < 1 and recall(true, found) < s.recall:
        part = min(1.0, 2 * part)
        found = search(queries, part)
    return found


def recall(true: DataFrame, found: DataFrame) -> float:
    """Part of the `true` neighbours of some queries that are among those found."""
    total = true.count()
    return found.join(true, ["query_id", "id"], "left_semi").count() / total if total else 1.0
