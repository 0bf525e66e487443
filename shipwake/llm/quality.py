"""Text quality by ordinal regression on graded ratings.

All grades share one weight for each hashed feature of the text; ordered
thresholds on the weighted sum separate neighbouring grades. From them come
the expected grade and the probability of reaching a grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwake.llm.store import beside_text
from shipwake.llm.text import LOWER, U64, prefix_hashes, range_hashes, text_slices, word_ranges

WIDTH = 18  # bits of a feature's number
ROOM = U64(1 << WIDTH)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, and where each text's begin.

    They are its lower-cased words, the last two bytes of its words, and how
    varied its words are (in eight steps).
    """
    start, end, first = word_ranges(data, offsets)
    words = np.diff(first)
    text = np.repeat(np.arange(len(words), dtype=U64), words)
    sums = prefix_hashes(LOWER[data])
    whole = range_hashes(sums, start, end)
    ending = range_hashes(sums, np.maximum(start, end - 2), end) + U64(1)
    key = np.unique((text << U64(WIDTH)) | (whole % ROOM))
    distinct = np.diff(np.searchsorted(key, np.arange(len(words) + 1, dtype=U64) << U64(WIDTH)))
    variety = (8 * distinct // np.maximum(words, 1)).astype(U64)
    every = np.arange(len(words), dtype=U64)
    key = np.unique(np.r_[key, (text << U64(WIDTH)) | (ending % ROOM), (every << U64(WIDTH)) | variety])
    return (key & (ROOM - U64(1))).astype(np.int32), np.searchsorted(key, np.arange(len(words) + 1, dtype=U64) << U64(WIDTH))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class GradeModel:
    """Weight of each feature, and thresholds in ascending order (one less than the grades)."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability that each text's grade lies above each threshold."""
        sums = np.r_[0, np.cumsum(self.weights[ids], dtype=np.float64)]
        return sigmoid((sums[first[1:]] - sums[first[:-1]])[:, None] - self.thresholds)


def fit(ids: np.ndarray, first: np.ndarray, grade: np.ndarray, grades: int, rounds: int = 150, decay: float = 1e-4, rate: float = 0.08) -> GradeModel:
    """Maximum likelihood of the grades with a penalty on large weights, by gradient steps of adapted size.

    Rare grades count for more than their number, by the square root of their rarity.
    """
    n = len(grade)
    if not n:
        return GradeModel(np.zeros(1 << WIDTH, np.float32), np.linspace(-1, 1, grades - 1))
    x, cut = np.zeros(1 << WIDTH), np.linspace(-1, 1, grades - 1)
    row = np.repeat(np.arange(n), np.diff(first))
    value = np.concatenate([x, cut])
    slow, fast = np.zeros_like(value), np.zeros_like(value)
    share = np.bincount(grade, minlength=grades) / n
    weight = 1 / np.sqrt(np.maximum(share[grade], 1e-9))
    weight /= weight.mean()
    for t in range(1, rounds + 1):
        x, cut = value[: 1 << WIDTH], np.sort(value[1 << WIDTH :])
        eta = np.bincount(row, x[ids], n)
        edges = np.concatenate([[-np.inf], cut, [np.inf]])
        low, high = sigmoid(edges[grade] - eta), sigmoid(edges[grade + 1] - eta)
        # each text's likelihood is high - low
        p = np.maximum(high - low, 1e-9)
        slope_low, slope_high = low * (1 - low) / p * weight, high * (1 - high) / p * weight
        by_eta = slope_high - slope_low
        by_cut = np.bincount(grade, slope_low, grades)[1:] - np.bincount(grade, slope_high, grades)[:-1]
        step = np.concatenate([np.bincount(ids, by_eta[row], 1 << WIDTH) / n + decay * x, by_cut / n])
        slow, fast = 0.9 * slow + 0.1 * step, 0.99 * fast + 0.01 * step**2
        value = np.concatenate([x, cut]) - rate * (slow / (1 - 0.9**t)) / (np.sqrt(fast / (1 - 0.99**t)) + 1e-6)
    return GradeModel(value[: 1 << WIDTH].astype(np.float32), np.sort(value[1 << WIDTH :]))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(0)):
            ids, first = features(data, offsets)
            packed = [ids[i:j].tobytes() for i, j in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1).slice(row, len(packed))], ["ids", "grade"])


def learn(rated: DataFrame, grades: int, most: int = 12_000) -> GradeModel:
    """Model from (text, grade 0 to grades - 1), fitted on about `most` rows picked by their text's hash.

    Without rated rows, all texts get the same middling grade.
    """
    rated = rated.filter("text is not null and grade is not null").select("text", F.col("grade").cast("int").alias("grade"))
    share = min(1.0, most / max(rated.count(), 1))
    picked = rated.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = picked.mapInArrow(_features, "ids binary, grade int").toArrow()
    parts = [np.frombuffer(x.as_buffer(), np.int32) for x in rows["ids"]]
    first = np.r_[0, np.cumsum([len(x) for x in parts])].astype(np.int64)
    return fit(np.concatenate(parts) if parts else np.zeros(0, np.int32), first, rows["grade"].to_numpy().astype(np.int64), grades)


def _grade(shared, least: int, chance: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: GradeModel = shared.value
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(0)):
                reach = model.reach(*features(data, offsets))
                tail = reach[:, least - 1]
                own = batch.slice(row, len(tail))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns[1:], pa.array(reach.sum(axis=1)), pa.array(tail), pa.array(tail >= chance)], [*own.schema.names[1:], "expected_grade", "tail_probability", "kept"]
                )

    return run


def grade_texts(docs: DataFrame, model: GradeModel, keep: list[str], least: int, chance: float = 0.5) -> DataFrame:
    """The `keep` columns of every row with the grade of its whole `text` (null: empty).

    Adds expected_grade, tail_probability (of grade `least` or better) and
    kept (whether that probability reaches `chance`).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return beside_text(docs, keep).mapInArrow(_grade(shared, least, chance), f"{kept}, expected_grade double, tail_probability double, kept boolean")
