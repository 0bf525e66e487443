"""Benchmark items that occur in documents, word for word.

An item is cut into windows of consecutive words. A document holds a window
only if it holds every shingle (a few consecutive words) of it, so looking
for one of them is enough: the one that is rarest in the documents.

1. Count how often the items' shingles occur in all documents.
2. Order each window's shingles by that count and keep the first.
3. Find the kept shingles in the documents, each with the words around it,
   and join them with the windows they stand for.
4. Leave out windows that would begin before the document or end after it,
   and compare the others word by word.

Documents meet the items through a Bloom filter of bounded size; the items
themselves are only joined, so any number of them will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwake.llm import bloom
from shipwake.llm.store import beside_text, stored
from shipwake.llm.text import LOWER, MARKS, hashes_in_steps, mix, text_slices, word_ranges

U64 = np.uint64
SHINGLE = 5  # words
FILTER_BLOCKS = 1 << 16, 1 << 22  # least and most 64-bit blocks of the filter: 0.5 to 32 MB
STEPS = [U64(pow(0xD6E8FEB86659FD93, i + 1, 1 << 64)) for i in range(SHINGLE)]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every `size` consecutive words, by the first of them."""
    n = max(len(words) - size + 1, 0)
    out = np.full(n, size, U64)
    for i in range(size):
        out += words[i : i + n] * STEPS[i]
    return mix(out)


class Words:
    """The lower-cased words of consecutive texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        low = LOWER[data]
        self.start, self.end, self.first = word_ranges(low, offsets, MARKS)
        self.hashes = hashes_in_steps(low, self.start, self.end)
        self.raw = low.tobytes()

    def joined(self, a: int, b: int) -> str:
        """Words a to b (without b) with single spaces between them."""
        return " ".join([self.raw[i:j].decode() for i, j in zip(self.start[a:b].tolist(), self.end[a:b].tolist())])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, text and hash of every shingle that lies within one text."""
        h = shingle_hashes(self.hashes, size)
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))[: len(h)]
        whole = np.flatnonzero(np.arange(len(h)) + size <= self.first[text + 1])
        return whole, text[whole], h[whole]


def _windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, data, offsets in text_slices(batch.column(0)):
                words = Words(data, offsets)
                for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                    n = min(length, b - a)
                    h = shingle_hashes(words.hashes[a:b], min(n, SHINGLE)).view(np.int64).tolist() if n else []
                    for at in range(b - a - n + 1 if n else 0):
                        own = [{"shingle": x, "place": j} for j, x in enumerate(h[at : at + max(n - SHINGLE, 0) + 1])]
                        out.append((row + i, n, words.joined(a + at, a + at + n), own))
            item, n, text, shingles = zip(*out) if out else ([], [], [], [])
            kind = pa.list_(pa.struct([("shingle", pa.int64()), ("place", pa.int32())]))
            ids = batch.column(1).take(pa.array(item, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(n, pa.int32()), pa.array(text, pa.string()), pa.array(shingles, kind)], ["item_id", "n", "words", "shingles"])

    return run


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """(item_id, n, words, shingles) of every `length` consecutive words of the items; a shorter item is one window."""
    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {kind}, n int, words string, shingles array<struct<shingle: long, place: int>>"
    return beside_text(items, ["item_id"]).mapInArrow(_windows(length), schema).distinct()


def shingle_filter(shingles: DataFrame) -> np.ndarray:
    """Filter of all values of the column `shingle`."""
    blocks = bloom.blocks_for(shingles.count(), *FILTER_BLOCKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h = batch.column(0).to_numpy().view(U64)
            yield pa.RecordBatch.from_arrays([pa.array(bloom.places(h, blocks)), pa.array(bloom.marks(h).view(np.int64))], ["place", "mask"])

    return bloom.filled(shingles.select("shingle").mapInArrow(run, "place long, mask long"), blocks)


def _found(bits, sizes: list[int], words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Position, text and hash of the shingles that the filter lets through, for each size."""
    for size in sizes:
        at, text, h = words.shingles(size)
        hit = bloom.among(bits.value, bloom.places(h, len(bits.value)), h)
        yield at[hit], text[hit], h[hit]


def _count(bits, sizes: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                for _, _, h in _found(bits, sizes, Words(data, offsets)):
                    keys, n = np.unique(h, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["shingle", "n"])

    return run


def _candidates(bits, sizes: list[int], length: int):
    kind = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("before", pa.int32()), ("words", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(0)):
                words = Words(data, offsets)
                found: list[list[dict]] = [[] for _ in offsets[1:]]
                for at, text, h in _found(bits, sizes, words):
                    begin = np.maximum(words.first[text], at - length + 1)
                    end = np.minimum(words.first[text + 1], at + length)
                    place = at - words.first[text]
                    for t, *x, a, b in zip(text.tolist(), h.view(np.int64).tolist(), place.tolist(), (at - begin).tolist(), begin.tolist(), end.tolist()):
                        found[t].append(dict(zip(("shingle", "at", "before"), x), words=words.joined(a, b)))
                own = batch.slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns[1:], pa.array(np.diff(words.first)), pa.array(found, kind)], [*own.schema.names[1:], "n_words", "found"]
                )

    return run


def contaminated_texts(docs: DataFrame, items: DataFrame, keep: list[str], length: int = 10) -> DataFrame:
    """For every document the `keep` columns and which of its words belong to benchmark items.

    A word is hit if it lies in a passage of `length` words that also stands
    in an item's `text`; an item of fewer words must occur whole. Words are
    runs of letters, digits and characters beyond ASCII; A-Z match a-z.

    Returns n_words, n_hit, spans (first word and end of each run of hit
    words) and items (item_id of all items found, sorted). A text that is
    null or has no words gives zeros and empty lists, an item like that is
    never found. Repeated rows are all returned, each with its own result.
    """
    spark = docs.sparkSession
    windows = stored(item_windows(items, length), "item-windows")
    shingles = stored(windows.select(F.explode("shingles.shingle").alias("shingle")).distinct(), "item-shingles")
    sizes = sorted(min(r.n, SHINGLE) for r in windows.select(F.least("n", F.lit(SHINGLE)).alias("n")).distinct().collect())

    bits = spark.sparkContext.broadcast(shingle_filter(shingles))
    counts = docs.select("text").mapInArrow(_count(bits, sizes), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("often"))
    rarest = F.min(F.struct(F.coalesce("often", F.lit(0)).alias("often"), "shingle", "place")).alias("first")
    # a window with a shingle that no document has is found nowhere
    prefixes = (
        windows.select("n", "words", F.explode("shingles").alias("own")).distinct().select("n", "words", "own.*")
        .join(counts, "shingle", "left").groupBy("n", "words").agg(rarest).filter("first.often > 0")
        .select("n", "words", "first.shingle", "first.place")
    )
    prefixes = stored(prefixes, "item-prefixes")

    bits = spark.sparkContext.broadcast(shingle_filter(prefixes.select("shingle").distinct()))
    own = [f"own{i}" for i in range(len(keep))]
    rows = docs.select("text", F.monotonically_increasing_id().alias("row"), *(F.col(c).alias(o) for c, o in zip(keep, own)))
    kept = "".join(f", {o} {docs.schema[c].dataType.simpleString()}" for c, o in zip(keep, own))
    schema = f"row long{kept}, n_words long, found array<struct<shingle: long, at: int, before: int, words: string>>"
    rows = stored(rows.mapInArrow(_candidates(bits, sizes, length), schema), "item-candidates")

    begin = F.col("before") - F.col("place")
    around = F.split("around", " ")
    hits = (
        rows.select("row", F.explode("found").alias("x"))
        .select("row", "x.shingle", "x.at", "x.before", F.col("x.words").alias("around"))
        .join(prefixes, "shingle")
        .filter((begin >= 0) & (begin + F.col("n") <= F.size(around)))
        .filter(F.array_join(F.slice(around, begin + 1, F.col("n")), " ") == F.col("words"))
        .select("row", (F.col("at") - F.col("place")).alias("start"), "n", "words")
    )
    hits = stored(hits, "item-hits")

    order = Window.partitionBy("row").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = (
        hits.select("row", "start", (F.col("start") + F.col("n")).alias("end")).distinct()
        .withColumn("opens", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("opens").over(order))
        .groupBy("row", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row").agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"), F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    named = (
        hits.select("row", "words").distinct().join(windows.select("words", "item_id"), "words")
        .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    empty = F.array()
    return (
        rows.select("row", *own, "n_words").join(spans, "row", "left").join(named, "row", "left")
        .select(
            *(F.col(o).alias(c) for c, o in zip(keep, own)), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("spans", empty.cast(spans.schema["spans"].dataType)).alias("spans"),
            F.coalesce("items", empty.cast(named.schema["items"].dataType)).alias("items"),
        )
    )
