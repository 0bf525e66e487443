"""Near-duplicate embeddings by exact comparison of all pairs.

Vectors are dealt evenly to clusters, which lie as files in shared storage.
Every pair of clusters is one piece of work. Its products are taken in single
precision first; only vectors that come near the range are compared again in
double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwake.llm.components import components
from shipwake.llm.store import new_folder, read_batches, stored, write_batches
from shipwake.llm.vectors import common_length, matrix, unit, usable


@dataclass(frozen=True)
class NearVectors:
    """Settings: least cosine, the most vectors to a cluster on average, and the least part of sampled links to be found."""

    similarity: float = 0.9
    cluster: int = 8192
    recall: float = 0.999


def _read(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, numbers of copies and unit vectors of a cluster."""
    table = read_batches(path)
    return table["id"].to_numpy(), table["copies"].to_numpy(), unit(matrix(table["vector"]))


def close_pairs(x: np.ndarray, y: np.ndarray, similarity: float, block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in x and y of all unit vectors in range of each other, for `block` vectors of x at a time."""
    short_x, short_y = x.astype(np.float32), y.astype(np.float32)
    least = similarity - (x.shape[1] + 8) * 2.0**-23  # more than single precision can be off
    for low in range(0, len(x), block):
        some = low + np.flatnonzero((short_x[low : low + block] @ short_y.T).max(axis=1) >= least)
        a, b = np.nonzero(x[some] @ y.T >= similarity)
        yield some[a], b


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest index connected to each of n by the links."""
    label = np.arange(n)
    while True:
        low = label.copy()
        np.minimum.at(low, a, label[b])
        np.minimum.at(low, b, label[a])
        low = low[low]
        if (low == label).all():
            return label
        label = low


def _compare(shared, s: NearVectors, block: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = shared.value
        k, last = len(paths), None
        for number in (x for batch in batches for x in batch.column(0).to_pylist()):
            # each cluster meets itself and the next half of the others, in a circle
            i, step = divmod(number, k // 2 + 1)
            if 2 * step == k and i >= step:
                continue
            if i != last:
                last, one = i, _read(paths[i])
            ids, copies, x = one
            y, start = x, 0
            if step:
                other_ids, other_copies, y = _read(paths[(i + step) % k])
                ids, copies, start = np.r_[ids, other_ids], np.r_[copies, other_copies], len(x)
            n, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for a, b in close_pairs(x, y, s.similarity, block):
                b = b + start
                a, b = a[a != b], b[a != b]
                n += np.bincount(a, copies[b], len(n)).astype(np.int64)
                if step:
                    n += np.bincount(b, copies[a], len(n)).astype(np.int64)
                apart = label[a] != label[b]
                if apart.any():
                    label = roots(label[a[apart]], label[b[apart]], len(label))[label]
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(n[some]), pa.array(ids[label[some]])], ["id", "n", "other"])

    return run


def near_vector_groups(vectors: DataFrame, settings: NearVectors = NearVectors(), block: int = 256) -> DataFrame:
    """(id, n_links, component, kept) for every row of (id, vector).

    n_links counts the other vectors with a cosine of `similarity` or more;
    component is the smallest id reachable by such links, and only that
    vector is kept. Vectors that are null, zero, not finite or of another
    length than most link with nothing, nor do rows without an id; all of
    these are kept. Equal vectors are compared as one, and all others in pairs of
    clusters of even size, so that a group of any size is spread over tasks.
    The work grows with the square of the number of different vectors. The
    result is audited before it is returned.
    """
    spark, s = vectors.sparkSession, settings
    vectors = vectors.select("id", "vector")
    fit = F.col("id").isNotNull() & usable("vector", common_length(vectors))
    good = vectors.filter(fit).withColumn("code", F.xxhash64("vector"))
    # equal vectors are found by value; the hash only shortens the key
    one = stored(good.groupBy("code", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "different")
    # a few clusters more than needed give small tables enough pairs for all cores
    dealt = one.select("id", "copies", "vector").repartition(one.count() // s.cluster + 8)
    paths = sorted(r.path for r in dealt.mapInArrow(write_batches(new_folder(spark, "clusters")), "path string").collect())
    n = len(paths) * (len(paths) // 2 + 1)
    work = spark.range(0, n, 1, min(max(n, 1), 10_000))
    found = stored(work.mapInArrow(_compare(spark.sparkContext.broadcast(paths), s, block), "id long, n long, other long"), "found")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    group = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    about = one.join(counts, "id", "left").join(group, "id", "left")
    about = about.select("code", F.col("vector").alias("v"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    found = good.join(about, (good["code"] == about["code"]) & (good["vector"] == about["v"])).select("id", "n_links", "component")
    rest = vectors.filter(~fit).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return audited(vectors, stored(found.union(rest).withColumn("kept", F.col("id").eqNullSafe(F.col("component"))), "groups"), s)


def audited(vectors: DataFrame, groups: DataFrame, settings: NearVectors = NearVectors()) -> DataFrame:
    """`groups`, or an error if they miss more links of sampled vectors than the settings allow."""
    # links on the very edge of the range may round either way
    part = recall(vectors, groups, settings.similarity + 1e-9)
    if part < settings.recall:
        raise ValueError(f"near-duplicate vectors: only {part:.2%} of the links of sampled vectors were found")
    return groups


def recall(vectors: DataFrame, groups: DataFrame, similarity: float = 0.9, most: int = 200) -> float:
    """Part of the true links that `groups` counts, over up to `most` vectors compared with all others."""
    good = vectors.select("id", "vector").filter(F.col("id").isNotNull() & usable("vector", common_length(vectors)))
    asked = good.orderBy(F.xxhash64("id")).limit(most).toArrow()
    if not asked.num_rows:
        return 1.0
    shared = vectors.sparkSession.sparkContext.broadcast((asked["id"].to_numpy(), unit(matrix(asked["vector"]))))

    def compare(batches):
        ids, queries = shared.value
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            close = queries @ unit(matrix(batch.column(1))).T >= similarity
            total += (close & (ids[:, None] != batch.column(0).to_numpy())).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], ["id", "links"])

    true = good.mapInArrow(compare, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    sums = groups.join(true, "id").agg(F.sum(F.least("links", "n_links")).alias("found"), F.sum("links").alias("all")).first()
    return sums["found"] / sums["all"] if sums["all"] else 1.0
