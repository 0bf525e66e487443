"""Language of texts and of the parts of mixed-language texts.

Every word is scored for each language by its byte trigrams. The script of a
word narrows the languages down to those written in it. The best sequence of
languages over the words of a text, with a price for each switch, then
labels spans of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwake.llm.store import beside_text
from shipwake.llm.text import LOWER, SPACE, text_slices, word_ranges

GRAMS = 1 << 15
UNKNOWN = "und"
# first code points of stretches of one script; 0: no letters or a script not told apart
SCRIPTS = [
    (0x00, 0), (0x41, 1), (0x5B, 0), (0x61, 1), (0x7B, 0), (0xC0, 1), (0x250, 0), (0x370, 2), (0x400, 3), (0x530, 4), (0x590, 5), (0x600, 6), (0x700, 0),
    (0x900, 7), (0x980, 8), (0xE00, 9), (0xE80, 0), (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x3040, 10), (0x3100, 0), (0x3400, 11), (0xA000, 0), (0xAC00, 12), (0xD7B0, 0),
]  # Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Devanagari, Bengali, Thai, Kana, Han, Hangul
FIRST, SCRIPT = (np.array(x) for x in zip(*SCRIPTS))


def grams(data: np.ndarray) -> np.ndarray:
    """Number of the trigram around each byte, white space all alike."""
    b = np.where(SPACE[data], 32, LOWER[data]).astype(np.uint32)
    b = np.r_[np.uint32(32), b, np.uint32(32)]
    return ((((b[:-2] << 16) | (b[1:-1] << 8) | b[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64)


def word_scripts(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Script of each word's first letter, 0 if none is known."""
    lead = data.astype(np.int64)
    next1, next2 = (np.r_[lead[i:], np.zeros(i, np.int64)][: len(lead)] & 63 for i in (1, 2))
    point = np.where(lead < 0x80, lead, np.where(lead < 0xC0, 0, np.where(lead < 0xE0, (lead & 31) << 6 | next1, np.where(lead < 0xF0, (lead & 15) << 12 | next1 << 6 | next2, 0))))
    script = SCRIPT[np.searchsorted(FIRST, point, "right") - 1]
    letters = np.r_[np.flatnonzero(script), len(data)]
    first = letters[np.searchsorted(letters, start)]
    return np.where(first < end, np.r_[script, 0][first], 0)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, log probability of each trigram by language, and whether a script writes a language."""

    names: list[str]
    grams: np.ndarray
    scripts: np.ndarray
    switch: float = 12.0  # price of changing the language between two words

    def word_scores(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score of each word by language, its letters' script, and where each text's words begin."""
        start, end, first = word_ranges(data, offsets)
        gram = grams(data)
        scores = np.empty((len(start), len(self.names)), np.float32)
        for i, table in enumerate(self.grams):
            sums = np.r_[0, np.cumsum(table[gram])]
            scores[:, i] = sums[end] - sums[start]
        script = word_scripts(data, start, end)
        scores[script == 0] = 0
        scores -= scores.max(axis=1, keepdims=True, initial=-np.inf) if len(scores) else 0
        allowed = self.scripts[script]
        # a script that no known language uses leaves all of them open
        scores[~allowed & allowed.any(axis=1, keepdims=True)] = -1e4
        return scores, script, first

    def labels(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Language of each word on the best path through each text; all texts advance together."""
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        start, size = first[:-1][order], size[order]
        longest = int(size[0]) if len(size) else 0
        active = np.searchsorted(-size, -np.arange(longest), "left")
        best = np.zeros((len(order), scores.shape[1]))
        source = np.zeros(len(scores), np.int16)
        moved = np.zeros(scores.shape, bool)
        for t in range(longest):
            k = active[t]
            word, now = start[:k] + t, best[:k]
            top = now.argmax(axis=1)
            change = now[np.arange(k), top][:, None] - self.switch
            source[word] = top
            moved[word] = now < change
            best[:k] = np.maximum(now, change) + scores[word]
        label = np.zeros(len(scores), np.int16)
        state = best.argmax(axis=1)
        for t in range(longest - 1, -1, -1):
            k = active[t]
            word = start[:k] + t
            label[word] = state[:k]
            state[:k] = np.where(moved[word, state[:k]], source[word], state[:k])
        return label


def _count(names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), GRAMS + 16), np.int64)
        for batch in batches:
            of = np.array([names.index(x) for x in batch.column(1).to_pylist()], np.int64)
            for row, data, offsets in text_slices(batch.column(0)):
                owner = np.repeat(of[row : row + len(offsets) - 1], np.diff(offsets))
                total += np.bincount(owner * (GRAMS + 16) + grams(data), minlength=total.size).reshape(total.shape)
                start, end, first = word_ranges(data, offsets)
                script = word_scripts(data, start, end)
                owner = np.repeat(of[row : row + len(offsets) - 1], np.diff(first))
                total += np.bincount(owner * (GRAMS + 16) + GRAMS + script, minlength=total.size).reshape(total.shape)
        language, item = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(item), pa.array(total[language, item])], ["language", "item", "n"])

    return run


def learn(docs: DataFrame, most: int = 20_000) -> LanguageModel:
    """Model of the languages in `lang`, from all rows of each language or about `most`, picked by their text's hash."""
    known = docs.filter("lang is not null and text is not null")
    seen = known.groupBy("lang").count().toPandas()
    names = sorted(seen["lang"])
    share = F.when(F.lit(False), 0.0)
    for name, n in zip(seen["lang"], seen["count"]):
        if n > most:
            share = share.when(F.col("lang") == name, most / n)
    picked = known.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < share.otherwise(1.0) * (1 << 40))
    counts = picked.select("text", "lang").mapInArrow(_count(names), "language long, item long, n long").groupBy("language", "item").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros((len(names), GRAMS + 16))
    total[counts["language"], counts["item"]] = counts["n"]
    gram = total[:, :GRAMS] + 0.5
    script = total[:, GRAMS:]
    written = script[:, 1:].sum(axis=1, keepdims=True)
    allowed = (script > 0.01 * written).T if len(names) else np.zeros((16, 0), bool)
    allowed[0] = True
    return LanguageModel(names, np.log(gram / gram.sum(axis=1, keepdims=True)).astype(np.float32), allowed)


def _label(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        for batch in (batch.slice(row, len(offsets) - 1) for batch in batches for row, _, offsets in text_slices(batch.column(0), 1 << 22)):
            names, share, spans = [], [], []
            written = pc.fill_null(pc.match_substring_regex(batch.column(0), r"\p{L}"), False).to_pylist()
            first, script, label = np.zeros(len(batch) + 1, np.int64), np.zeros(0, int), np.zeros(0, int)
            if model.names:
                # words are scored in small parts to save memory, then all texts are labelled together
                scores, script, size = zip(*(model.word_scores(data, offsets) for _, data, offsets in text_slices(batch.column(0), 1 << 19)))
                script = np.concatenate(script)
                first = np.r_[0, np.cumsum(np.concatenate([np.diff(x) for x in size]))]
                label = model.labels(np.concatenate(scores), first)
            for i in range(len(batch)):
                low, high = first[i], first[i + 1]
                own = label[low:high][script[low:high] > 0] if high > low else np.zeros(0, int)
                own = own if len(own) else label[low:high]
                if not len(own) or not written[i]:
                    names.append(UNKNOWN), share.append(0.0), spans.append([])
                    continue
                votes = np.bincount(own)
                names.append(model.names[votes.argmax()])
                share.append(votes.max() / len(own))
                opens = np.r_[0, np.flatnonzero(np.diff(label[low:high])) + 1]
                spans.append([{"first_word": int(j), "lang": model.names[label[low + j]]} for j in opens])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(names, pa.string()), pa.array(share, pa.float64()), pa.array(spans, pa.list_(pa.struct([("first_word", pa.int64()), ("lang", pa.string())])))],
                [*batch.schema.names[1:], "lang_pred", "score", "spans"],
            )

    return run


def label_languages(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The `keep` columns of every row with the language of its whole `text`.

    Adds lang_pred (the language of most words; `und` for a null text, one
    without letters, or a model that knows no language), score (its share of
    the words with letters) and spans (the first word and language of each
    stretch).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return beside_text(docs, keep).mapInArrow(_label(shared), f"{kept}, lang_pred string, score double, spans array<struct<first_word: long, lang: string>>")
