"""Near-duplicate texts by consistent weighted sampling.

A text is the weighted set of its shingles (runs of five words). Improved
consistent weighted sampling draws, per hash function, one shingle of the
set such that two texts draw the same one with a probability equal to their
weighted Jaccard similarity. Draws are joined into bands; texts that share a
band are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwake.llm.components import components
from shipwake.llm.store import stored
from shipwake.llm.text import U64, mix, text_slices, word_hashes

ID_BITS = 44  # of a shingle's hash; the bits above hold the text's place in its slice
COUNTERS = 1 << 18
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class NearText:
    """Settings: words to a shingle, least similarity, bands and draws to a band.

    At a similarity of 0.8, 12 bands of 4 draws miss one pair in 600, at 0.9
    one in 300,000. `idf_share` is the part of a shingle's weight that falls
    away as it becomes common (it reaches 0 when one text in 100 has it). A
    large group of copies makes its own text common, so a larger share would
    push its members apart.
    """

    shingle: int = 5
    similarity: float = 0.8
    bands: int = 12
    rows: int = 4
    idf_share: float = 0.2


def gamma_table(size: int = 1 << 16) -> np.ndarray:
    """Evenly spaced quantiles of the Gamma(2, 1) distribution."""
    x = np.linspace(0, 40, 400_001)
    return np.interp((np.arange(size) + 0.5) / size, 1 - np.exp(-x) * (1 + x), x)


SPREAD = gamma_table().astype(np.float32)
LOG_SPREAD = np.log(gamma_table()).astype(np.float32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts in order of text, how often each occurs, and where each text's begin.

    A text of fewer than k words is one shingle; a text without words has none.
    """
    words, first = word_hashes(data, offsets)
    count = np.diff(first)
    size = np.where(count > 0, np.maximum(count - k + 1, 1), 0)
    text = np.repeat(np.arange(len(count)), size)
    place = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size) + first[:-1][text]
    last = first[1:][text]
    h = np.zeros(len(text), U64)
    for i in range(k):
        at = place + i
        h = h * U64(0x9E3779B97F4A7C15) + np.where(at < last, words[np.minimum(at, len(words) - 1)], U64(0)) if len(words) else h
    key = np.sort((text.astype(U64) << U64(ID_BITS)) | (mix(h) >> U64(64 - ID_BITS)))
    new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    times = np.diff(np.r_[new, len(key)])
    key = key[new]
    return key & U64((1 << ID_BITS) - 1), times, np.searchsorted(key, np.arange(len(count) + 1).astype(U64) << U64(ID_BITS))


def weights(ids: np.ndarray, times: np.ndarray, rarity: np.ndarray, share: float) -> np.ndarray:
    """TF-IDF weight of shingles; `rarity` runs from 0 (common) to 1 by counter."""
    return times * ((1 - share) + share * rarity[(ids % U64(COUNTERS)).astype(np.int64)])


def draws(ids: np.ndarray, weight: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    """n draws per text (one row each), as 64-bit codes of shingle and level; texts must have shingles."""
    out = np.empty((len(first) - 1, n), U64)
    log_weight = np.log(weight).astype(np.float32)
    start, size = first[:-1], np.diff(first)
    for i in range(n):
        bits = mix(ids + U64((i + 1) * 0x632BE59BD9B4E019 % (1 << 64)))
        r = SPREAD[(bits & U64(0xFFFF)).astype(np.int64)]
        shift = ((bits >> U64(32)) & U64(0xFFFFFF)).astype(np.float32) / np.float32(1 << 24)
        level = np.floor(log_weight / r + shift)
        rank = LOG_SPREAD[((bits >> U64(16)) & U64(0xFFFF)).astype(np.int64)] - r * (level - shift + 1)
        hit = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, start), size))
        hit = hit[np.searchsorted(hit, start)]
        out[:, i] = mix(ids[hit] * U64(31) + level[hit].astype(np.int64).astype(U64))
    return out


def _count_shingles(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0), SLICE_BYTES):
                ids, _, _ = shingle_sets(data, offsets, k)
                total += np.bincount((ids % U64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    return run


def shingle_counts(docs: DataFrame, k: int) -> np.ndarray:
    """Texts that have a shingle, for each of a fixed number of counters that all shingles share."""
    counts = docs.select("text").mapInArrow(_count_shingles(k), "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(COUNTERS)
    total[counts["counter"]] = counts["n"]
    return total


def shingle_rarity(docs: DataFrame, k: int) -> np.ndarray:
    """Rarity from 0 to 1 for each of a fixed number of counters that all shingles share.

    Each counter holds the texts of many rare shingles, the same part of all
    texts at any table size, which is subtracted. Rarity is 1 up to one text
    in 1000 and falls with the logarithm to 0 at one in 100.
    """
    total = shingle_counts(docs, k)
    n = max(docs.count(), 1)
    share = np.maximum(total - np.median(total), 0) / n
    return np.clip(-np.log10(np.maximum(share, 1e-3)) - 2, 0, 1).astype(np.float32)


def _signatures(rarity, s: NearText):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                ids, times, first = shingle_sets(data, offsets, s.shingle)
                some = np.flatnonzero(np.diff(first))
                if not len(some):
                    continue
                codes = draws(ids, weights(ids, times, rarity.value, s.idf_share), np.r_[first[some], first[-1]], s.bands * s.rows)
                bands = np.zeros((len(some), s.bands), U64)
                for i in range(s.rows):
                    bands = mix(bands * U64(31) + codes[:, i :: s.rows][:, : s.bands])
                bands += np.arange(s.bands, dtype=U64)
                short = (codes & U64(0xFFFF)).astype("<u2")
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row + some)),
                        batch.column(2).take(pa.array(row + some)),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * s.bands, pa.int32()), pa.array(bands.ravel().view(np.int64))),
                        pa.array([x.tobytes() for x in short], pa.binary()),
                    ],
                    ["doc_id", "digest", "bands", "draws"],
                )

    return run


def rarest(ids: np.ndarray, weight: np.ndarray, counts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a text of which any similar text has at least one, rarest first, and the text's weight from each of them on.

    Similar texts share at least `similarity` of the weight of each, so what
    is left after these shingles is too little. The first shingle that two
    texts share bounds what they share by the weight from there on.
    """
    order = np.lexsort((ids, counts[(ids % U64(COUNTERS)).astype(np.int64)]))
    left = np.cumsum(weight[order][::-1])[::-1]
    n = int((left >= left[0] * similarity * (1 - 1e-9)).sum())
    return ids[order[:n]], left[:n]


def _rarest(rarity, counts, s: NearText):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                ids, times, first = shingle_sets(data, offsets, s.shingle)
                w = weights(ids, times, rarity.value, s.idf_share)
                some = np.flatnonzero(np.diff(first))
                found = [rarest(ids[i:j], w[i:j], counts.value, s.similarity) for i, j in zip(first[some], first[some + 1])]
                if found:
                    size = [len(x) for x, _ in found]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(np.repeat(row + some, size))),
                            pa.array(np.concatenate([x for x, _ in found]).view(np.int64)),
                            pa.array(np.concatenate([x for _, x in found])),
                            pa.array(np.repeat([x[0] for _, x in found], size)),
                        ],
                        ["doc_id", "shingle", "left", "weight"],
                    )

    return run


def _similar(rarity, s: NearText):
    def weighted(column) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, data, offsets in text_slices(column, SLICE_BYTES):
            ids, times, first = shingle_sets(data, offsets, s.shingle)
            w = weights(ids, times, rarity.value, s.idf_share)
            for i, j in zip(first[:-1], first[1:]):
                yield ids[i:j], w[i:j]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for (x, v), (y, w) in zip(weighted(batch.column(2)), weighted(batch.column(3))):
                _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                shared = np.minimum(v[i], w[j]).sum()
                keep.append(bool(shared >= s.similarity * (v.sum() + w.sum() - shared)))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    return run


def _alike(s: NearText):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = s.bands * s.rows
        for batch in batches:
            x, y = (np.frombuffer(b"".join(c.to_pylist()), "<u2").reshape(-1, n) for c in batch.columns[2:])
            close = (x == y).mean(axis=1) >= s.similarity - 0.3
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(close)) for c in batch.columns[:2]], ["a", "b"])

    return run


def near_text_groups(docs: DataFrame, settings: NearText = NearText()) -> DataFrame:
    """(doc_id, group_id, kept) for every document; a group is linked by texts at least `similarity` alike.

    group_id is the smallest doc_id of the group, and only that document is
    kept. Equal texts are always together (null counts as empty; texts
    without words only match equal ones). Columns other than doc_id and text
    are ignored. Rows without a doc_id are compared with nothing: they are in
    no group (null) and kept. Different texts under one doc_id count as one
    document.

    Equal texts are reduced to one first. Then each band's texts are compared
    with the first text of the band, which needs one comparison for each
    member however large the band is. Texts of bands that are still in
    different groups after that are compared with each other where they share
    one of their rarest shingles, which similar texts must, and where their
    draws agree well enough to allow the similarity (four standard deviations
    below it).
    """
    spark, s = docs.sparkSession, settings
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    unnamed = docs.filter("doc_id is null").select("doc_id", F.col("doc_id").alias("group_id"), F.lit(True).alias("kept"))
    docs = docs.filter("doc_id is not null")
    rarity = spark.sparkContext.broadcast(shingle_rarity(docs, s.shingle))
    digests = stored(docs.select("doc_id", F.unhex(F.md5("text")).alias("digest")), "digests")
    first = stored(digests.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "first")
    signed = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("digest")).mapInArrow(
        _signatures(rarity, s), "doc_id long, digest binary, bands array<long>, draws binary"
    )
    signed = stored(signed, "signed")
    signed = signed.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    members = signed.select("doc_id", F.explode("bands").alias("band"))
    leaders = members.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).filter("n > 1").drop("n")
    members = stored(members.join(leaders, "band"), "members")
    pairs = stored(members.filter("a != doc_id").select("a", F.col("doc_id").alias("b")).distinct(), "pairs")
    needed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    # a merge join at any size: few documents needed must not mean another plan than many
    texts = stored(docs.join(needed.hint("merge"), "doc_id", "left_semi"), "texts")

    def verified(pairs: DataFrame) -> DataFrame:
        a, b = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
        rows = pairs.join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b")
        return stored(rows.mapInArrow(_similar(rarity, s), "a long, b long"), "verified")

    links = verified(pairs)
    group = components(links).withColumnRenamed("id", "doc_id")
    apart = members.join(group, "doc_id", "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("c"))
    mixed = apart.groupBy("band").agg(F.min("c").alias("low"), F.max("c").alias("high")).filter("low != high").select("band")
    apart = stored(apart.join(mixed, "band").select("doc_id", "c").distinct(), "apart")
    apart_texts = stored(texts.join(apart.hint("merge"), "doc_id").select("doc_id", "text", "c"), "apart_texts")
    counts = spark.sparkContext.broadcast(shingle_counts(apart_texts, s.shingle))
    rare = apart_texts.select("doc_id", "text").mapInArrow(_rarest(rarity, counts, s), "doc_id long, shingle long, left double, weight double")
    rare = stored(rare.join(apart, "doc_id"), "rare")
    x, y = (rare.select("shingle", *(F.col(c).alias(f"{c}_{i}") for c in ("doc_id", "left", "weight", "c"))) for i in "ab")
    shared = F.least("left_a", "left_b") >= (F.col("weight_a") + F.col("weight_b")) * (s.similarity / (1 + s.similarity) * (1 - 1e-9))
    rest = x.join(y, "shingle").filter("c_a != c_b and doc_id_a < doc_id_b").filter(shared)
    rest = rest.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti")
    codes = signed.select("doc_id", "draws")
    rest = rest.join(codes.toDF("a", "draws_a"), "a").join(codes.toDF("b", "draws_b"), "b").select("a", "b", "draws_a", "draws_b")
    rest = stored(rest.mapInArrow(_alike(s), "a long, b long"), "rest")
    if not rest.isEmpty():
        group = components(links.union(verified(rest))).withColumnRenamed("id", "doc_id")
    first = first.join(group.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    first = first.select("digest", F.coalesce("component", "first_id").alias("group_id"))
    return digests.join(first, "digest").select("doc_id", "group_id", (F.col("doc_id") == F.col("group_id")).alias("kept")).union(unnamed)
