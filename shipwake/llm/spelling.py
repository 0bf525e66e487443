"""Spelling variants: rare words that differ by one letter from a far more frequent one.

A word's neighbours could be anything one edit away, some hundred strings
for each word, of which hardly any are words. Bloom filters of the
vocabulary, one for each word length, pick those that may be, and only they
are joined with the vocabulary itself. Filters are cut in parts of bounded
size and used a few at a time, so that a larger vocabulary takes more steps
and not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwake.llm import bloom
from shipwake.llm.store import stored
from shipwake.llm.text import BASE, CODES, U64, mix, powers

UPPER, LOWER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# letters of words: a-z and U+00C0 to U+00FF, each one byte in Latin-1
LETTERS = [*LOWER_CASE.encode(), *range(0xC0, 0x100)]
LONGEST = 40  # longer words share a filter
PART_WORDS = 1 << 23  # words of one part of a filter (16 MB)
PARTS = 4  # parts used at once


def text_words(docs: DataFrame, keep: list[str], least: int = 1) -> DataFrame:
    """The `keep` columns with every word of `text`, once for each time it occurs.

    Words are runs of letters up to U+00FF with A-Z in lower case; shorter
    ones than `least` are left out.
    """
    runs = F.regexp_extract_all("text", F.lit(f"([A-Za-zÀ-ÿ]{{{least},}})"), 1)
    found = docs.select(runs.alias("runs"), *(F.col(c).alias(f"own{i}") for i, c in enumerate(keep))).withColumn("run", F.explode("runs"))
    return found.select(*(F.col(f"own{i}").alias(c) for i, c in enumerate(keep)), F.translate("run", UPPER, LOWER_CASE).alias("word"))


class Words:
    """Letters of many words in a row, with hashes of their one-letter edits."""

    def __init__(self, words: pa.Array):
        self.texts = words.to_pylist()
        size = np.array([len(w) for w in self.texts], np.int64)
        self.size = size
        self.letters = np.frombuffer("".join(self.texts).encode("latin-1"), np.uint8)
        self.word = np.repeat(np.arange(len(size)), size)
        begin = np.cumsum(size) - size
        self.place = np.arange(len(self.letters)) - begin[self.word]
        self.up = powers(int(size.max(initial=0)) + 1)[0]
        parts = CODES[self.letters] * self.up[self.place]
        sums = np.r_[U64(0), np.cumsum(parts, dtype=U64)]
        self.raw = sums[begin + size] - sums[begin]
        self.before = sums[:-1] - sums[begin][self.word]
        self.parts = parts

    def hashes(self) -> np.ndarray:
        return mix(self.raw)

    def shorter(self) -> tuple[np.ndarray, np.ndarray]:
        """Letters whose deletion gives different words, and the hashes of these."""
        same = (self.letters[1:] == self.letters[:-1]) & (self.place[1:] > 0)
        at = np.flatnonzero(~np.r_[False, same][: len(self.letters)])
        after = self.raw[self.word[at]] - self.before[at] - self.parts[at]
        return at, mix(self.before[at] + after * U64(pow(BASE, -1, 1 << 64)))

    def replaced(self, letter: int) -> tuple[np.ndarray, np.ndarray]:
        """Letters before `letter` in code-point order, and the hashes of the words with it in their place."""
        at = np.flatnonzero(self.letters < letter)
        return at, mix(self.raw[self.word[at]] + (CODES[letter] - CODES[self.letters[at]]) * self.up[self.place[at]])


class Filters:
    """Where the filter of each word length, or of each of its parts, begins."""

    def __init__(self, counts: dict[int, int]):
        self.parts = np.ones(LONGEST + 1, np.int64)
        for size, n in counts.items():
            self.parts[size] = -(-n // PART_WORDS)
        self.first = np.cumsum(self.parts) - self.parts
        self.blocks = np.concatenate([[bloom.blocks_for(counts.get(i, 0) // int(p), 64, PART_WORDS // bloom.KEYS_PER_BLOCK)] * p for i, p in enumerate(self.parts)])
        self.begin = np.cumsum(self.blocks) - self.blocks

    def places(self, size: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Part that each hash of a word of that length belongs to, and its block among those of all parts."""
        size = np.minimum(size, LONGEST)
        part = self.first[size] + ((mix(h) >> U64(40)).astype(np.int64) * self.parts[size] >> 24)
        return part, self.begin[part] + bloom.places(h, self.blocks[part])


def _marks(filters: Filters):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column(0))
            h = words.hashes()
            part, place = filters.places(words.size, h)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(place), pa.array(bloom.marks(h).view(np.int64))], ["part", "place", "mask"])

    return run


def _edits(filters: Filters, first: int, last: int, bits):
    """Edits of each word that the parts from `first` up to `last` let through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = int(filters.begin[first])
        for batch in batches:
            words = Words(batch.column(0))
            found: list[tuple[int, str]] = []

            def probe(at: np.ndarray, h: np.ndarray, size: np.ndarray, new: str) -> None:
                part, place = filters.places(size, h)
                mine = np.flatnonzero((part >= first) & (part < last))
                hit = at[mine[bloom.among(bits.value, place[mine] - base, h[mine])]]
                for w, i in zip(words.word[hit].tolist(), words.place[hit].tolist()):
                    text = words.texts[w]
                    found.append((w, text[:i] + new + text[i + 1 :]))

            at, h = words.shorter()
            probe(at, h, words.size[words.word[at]] - 1, "")
            for letter in LETTERS:
                at, h = words.replaced(letter)
                probe(at, h, words.size[words.word[at]], chr(letter))
            own = batch.take(pa.array([w for w, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array([x for _, x in found], pa.string())], ["word", "n", "edit"])

    return run


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of different words (word, n, edit, near_n) that one inserted, deleted or replaced letter turns into each other.

    Each pair comes once. `vocabulary` has a row (word, n) for every word.
    """
    spark = vocabulary.sparkSession
    size = F.least(F.length("word"), F.lit(LONGEST)).alias("size")
    filters = Filters({r["size"]: r["count"] for r in vocabulary.groupBy(size).count().collect()})
    marks = vocabulary.select("word").mapInArrow(_marks(filters), "part long, place long, mask long")
    steps, total = [], len(filters.blocks)
    small = int(filters.blocks.sum()) <= PARTS * PART_WORDS // bloom.KEYS_PER_BLOCK
    for first in range(0, total, total if small else PARTS):
        last = total if small else min(first + PARTS, total)
        begin, n = int(filters.begin[first]), int(filters.blocks[first:last].sum())
        own = marks.filter(F.col("part").between(first, last - 1)).withColumn("place", F.col("place") - begin)
        bits = spark.sparkContext.broadcast(bloom.filled(own, n))
        steps.append(vocabulary.select("word", "n").mapInArrow(_edits(filters, first, last, bits), "word string, n long, edit string"))
    known = vocabulary.select(F.col("word").alias("edit"), F.col("n").alias("near_n"))
    return reduce(DataFrame.union, steps).join(known, "edit").select("word", "n", "edit", "near_n")


def spelling_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """For every word the one that it is probably a variant of.

    `words` has a row for each time that a word occurs (column `word`,
    letters a-z and U+00C0 to U+00FF; null counts for nothing). Words of
    fewer letters than `least_letters` and rarer ones than `least_count` are
    left out.

    Returns word, n (how often it occurs), n_near (words one letter away),
    form (the most frequent of these if at least `times` as frequent, ties
    to the first in code-point order; else null), form_n, and root: the word
    that following the forms leads to. `times` must be above 1.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants")
    vocabulary = words.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(vocabulary.filter(F.col("n") >= least_count), "vocabulary")
    near = near_words(vocabulary)
    both = near.select(F.explode(F.array(F.struct("word", (-F.col("near_n")).alias("less"), F.col("edit").alias("near")), F.struct(F.col("edit").alias("word"), (-F.col("n")).alias("less"), F.col("word").alias("near")))).alias("x")).select("x.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    result = stored(
        vocabulary.join(best, "word", "left").select(
            "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, -F.col("best.less")).alias("form_n")
        ),
        "word-forms",
    )
    # each form is `times` as frequent as the word before it, so the ways to the roots are short
    step = result.filter("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    ways = step.select(F.col("root").alias("word"), F.col("next").alias("root"))
    while True:
        ways = stored(ways.join(step, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if ways.filter("moved").isEmpty():
            break
        ways = ways.drop("moved")
    return result.join(ways.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
