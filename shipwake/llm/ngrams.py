"""Text likelihood under a word n-gram model with modified Kneser-Ney smoothing.

The model counts words and word pairs over the whole training text. Pairs
are discounted by their counts, and the mass taken away goes to a word model
that counts, for each word, the different words seen before it. Spark counts
packed arrays of hashes; the model is a folder of sorted hash arrays in
shared storage, which scoring tasks map into memory.
"""

from __future__ import annotations

import json
import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwake.llm.store import beside_text, new_folder, open_store, read_file, stored, write_file
from shipwake.llm.text import U64, mix, text_slices, word_hashes

START, END = U64(0x5A0E1D3C9B874F21), U64(0xC3D2E1F0A5B49687)
HALF = U64(32)
BUCKET_BYTES = 1 << 24  # training text to a bucket of the model
FLUSH = 3 << 20  # words counted at a time in a task


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-cased words followed by an end token, and where each text's begin."""
    words, first = word_hashes(data, offsets, lower=True)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def pairs(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each token with the one before it, as upper and lower half of a key."""
    before = np.r_[START, tokens[:-1]]
    before[first[:-1]] = START
    return (before >> HALF << HALF) | (tokens >> HALF)


def counted(keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with how often each occurs or the sum of its `times`."""
    if times is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], times[order]
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    if times is None:
        return keys[new], np.diff(np.r_[new, len(keys)])
    return keys[new], np.add.reduceat(times, new, axis=0) if len(new) else times


def bucket_edges(ordered: np.ndarray, bits: int) -> np.ndarray:
    """Where each of 2**bits buckets, named by the highest bits of ordered keys, begins (one more at the end)."""
    edges = np.arange(1 << bits, dtype=U64) << U64(64 - bits) if bits else np.zeros(1, U64)
    return np.r_[np.searchsorted(ordered, edges), len(ordered)]


def _packed(kind: str, bits: int, keys: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket that has keys: the keys and their values as bytes. Keys must be in order."""
    edges = bucket_edges(keys, bits)
    used = np.flatnonzero(np.diff(edges))
    cut = [[x[edges[i] : edges[i + 1]].tobytes() for i in used] for x in (keys, *(v.astype(np.uint32) for v in values))]
    rows = [b"".join(x) for x in zip(*cut)]
    return pa.RecordBatch.from_arrays([pa.array([kind] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(rows, pa.binary())], ["kind", "bucket", "packed"])


def _unpacked(table: pa.Table, kind: str, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and a row of `columns` values each, from the packed rows of one kind."""
    keys, values = [np.zeros(0, U64)], [np.zeros((0, columns), np.int64)]
    for k, row in zip(table["kind"].to_pylist(), table["packed"]):
        if k == kind:
            row = row.as_buffer()
            n = row.size // (8 + 4 * columns)
            keys.append(np.frombuffer(row, U64, n))
            values.append(np.frombuffer(row, np.uint32, n * columns, 8 * n).reshape(columns, n).T)
    return np.concatenate(keys), np.concatenate(values)


def _count(bits: int):
    def rows(words: list, both: list) -> Iterator[pa.RecordBatch]:
        if words:
            yield _packed("word", bits, *counted(np.concatenate(words)))
            keys, times = counted(np.concatenate(both))
            mixed = mix(keys)
            order = np.argsort(mixed)
            edges = bucket_edges(mixed[order], bits)
            # keys stay readable as two words; only their bucket comes from the mixed key
            for i in np.flatnonzero(np.diff(edges)):
                own = order[edges[i] : edges[i + 1]]
                packed = keys[own].tobytes() + times[own].astype(np.uint32).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array(["pair"]), pa.array([int(i)], pa.int64()), pa.array([packed], pa.binary())], ["kind", "bucket", "packed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, both, n = [], [], 0
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                tokens, first = token_hashes(data, offsets)
                words.append(tokens)
                both.append(pairs(tokens, first))
                n += len(tokens)
                if n >= FLUSH:
                    yield from rows(words, both)
                    words, both, n = [], [], 0
        yield from rows(words, both)

    return run


def _steps(times: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(times, 5), minlength=6)[1:5]


def _merge_pairs(folder: str, bits: int):
    """Write a bucket's pairs; pass on its words, and what its pairs say about each of their words."""

    def run(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        words, times = counted(*_unpacked(table, "word", 1))
        out = [_packed("word", bits, words, times[:, 0])]
        keys, times = counted(*_unpacked(table, "pair", 1))
        times = times[:, 0]
        if len(keys):
            mixed = mix(keys)
            order = np.argsort(mixed)
            small = times[order].astype(np.min_scalar_type(int(times.max())))
            write_file(f"{folder}/pairs-{bucket}", np.uint64(small.itemsize).tobytes(), mixed[order].tobytes(), small.tobytes())
            level = np.minimum(times, 3)[:, None] == [1, 2, 3]
            before, followers = counted(keys >> HALF << HALF, level.astype(np.int64))
            word, leaders = counted(keys << HALF)
            out.append(_packed("before", bits, before, *followers.T))
            out.append(_packed("after", bits, word, leaders))
            steps = np.r_[_steps(times), len(keys)].astype(np.int64)
            out.append(pa.RecordBatch.from_arrays([pa.array(["steps"]), pa.array([-1], pa.int64()), pa.array([steps.tobytes()], pa.binary())], ["kind", "bucket", "packed"]))
        return pa.Table.from_batches(out)

    return run


def discounts(steps: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more, from the number of counts 1 to 4."""
    n = np.maximum(np.asarray(steps, float), 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.r_[0, np.clip([1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], 0.05, [0.95, 1.9, 2.85])]


def _merge_words(folder: str, cut: np.ndarray):
    """Write a bucket's words: hash, count, number of different words before, mass its discounted pairs give away."""

    def run(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        words, times = counted(*_unpacked(table, "word", 1))
        followers = counted(*_unpacked(table, "before", 3))
        leaders = counted(*_unpacked(table, "after", 1))

        def of(known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
            if not len(known[0]):
                return np.zeros((len(words), known[1].shape[1]))
            at = np.minimum(np.searchsorted(known[0], words >> HALF << HALF), len(known[0]) - 1)
            return np.where((known[0][at] == words >> HALF << HALF)[:, None], known[1][at], 0)

        before = of(leaders)[:, 0].astype(np.int64)
        values = np.stack([times[:, 0], before, of(followers) @ cut[1:]]).astype(np.float64)
        write_file(f"{folder}/words-{bucket}", words.tobytes(), values.tobytes())
        real = words != START
        sums = np.r_[times[real, 0].sum(), real.sum(), _steps(before), before.sum(), (before > 2).sum()].astype(np.int64)
        return pa.table({"sums": [sums.tolist()]}, schema=pa.schema([("sums", pa.list_(pa.int64()))]))

    return run


def train(texts: DataFrame) -> str:
    """Count a model over all of the `text` column (null: empty) and return its folder."""
    spark = texts.sparkSession
    folder = new_folder(spark, "ngrams")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, int(np.ceil(np.log2(max(size, 1) / BUCKET_BYTES))))
    shape = "kind string, bucket long, packed binary"
    start = spark.createDataFrame([("word", int(START >> U64(64 - bits)) if bits else 0, bytearray(START.tobytes() + bytes(4)))], shape)
    counts = texts.select("text").mapInArrow(_count(bits), shape).union(start)
    merged = stored(counts.groupBy("bucket").applyInArrow(_merge_pairs(folder, bits), shape), "merged")
    steps = sum((np.frombuffer(r.packed, np.int64) for r in merged.filter("kind = 'steps'").select("packed").toLocalIterator()), np.zeros(5, np.int64))
    cut = discounts(steps[:4])
    words = merged.filter("kind != 'steps'").groupBy("bucket").applyInArrow(_merge_words(folder, cut), "sums array<long>")
    total = stored(words, "sums").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("n")).orderBy("pos").toPandas()["n"].tolist()
    write_file(f"{folder}/model", json.dumps({"bits": bits, "discounts": cut.tolist(), "tokens": total[0], "words": total[1], "steps": total[2:6], "pairs": total[6], "rest": total[7]}).encode())
    return folder


class Model:
    """A trained model, its arrays mapped into memory as they are needed."""

    def __init__(self, folder: str):
        self.folder, self.maps = folder, {}
        about = json.loads(read_file(f"{folder}/model"))
        self.bits, self.cut = about["bits"], np.array(about["discounts"])
        self.tokens, self.words, self.pairs = about["tokens"], about["words"], max(about["pairs"], 1)
        self.word_cut = discounts(about["steps"])
        given = self.word_cut[1] * about["steps"][0] + self.word_cut[2] * about["steps"][1] + self.word_cut[3] * about["rest"]
        self.even = given / self.pairs / (self.words + 1) if about["pairs"] else 1 / (self.words + 1)

    def mapped(self, name: str) -> np.ndarray:
        """Bytes of a file, mapped into memory; a file from a remote store is fetched to an unnamed local one."""
        if name not in self.maps:
            store, plain = open_store(f"{self.folder}/{name}")
            if not os.path.exists(plain):
                content = read_file(f"{self.folder}/{name}")
                if not content:
                    return np.zeros(0, np.uint8)
                with tempfile.TemporaryFile() as f:
                    f.write(content)
                    f.flush()
                    self.maps[name] = np.memmap(f, np.uint8, "r")
            else:
                self.maps[name] = np.memmap(plain, np.uint8, "r")
        return self.maps[name]

    def find(self, kind: str, ordered: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """For each bucket of ordered keys: their range, which are known, their places, and the bucket's values."""
        edges = bucket_edges(ordered, self.bits)
        for i in np.flatnonzero(np.diff(edges)):
            raw = self.mapped(f"{kind}-{i}")
            if not len(raw):
                continue
            if kind == "words":
                n = len(raw) // 32
                keys, values = raw[: 8 * n].view(U64), raw[8 * n :].view(np.float64).reshape(3, n)
            else:
                width = int(raw[:8].view(U64)[0])
                n = (len(raw) - 8) // (8 + width)
                keys, values = raw[8 : 8 + 8 * n].view(U64), raw[8 + 8 * n :].view(f"u{width}")
            if n:
                own = slice(edges[i], edges[i + 1])
                at = np.minimum(np.searchsorted(keys, ordered[own]), n - 1)
                yield own, keys[at] == ordered[own], at, values

    def word_values(self, tokens: np.ndarray) -> np.ndarray:
        """Count, different words before, and discounted mass of ordered distinct words (0 where unknown)."""
        out = np.zeros((3, len(tokens)))
        for own, known, at, values in self.find("words", tokens):
            out[:, own] = np.where(known, values[:, at], 0)
        return out

    def pair_counts(self, ordered: np.ndarray) -> np.ndarray:
        out = np.zeros(len(ordered), np.int64)
        for own, known, at, values in self.find("pairs", ordered):
            out[own] = np.where(known, values[at], 0)
        return out

    def score(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Token counts and log10 probabilities of a slice of texts."""
        tokens, first = token_hashes(data, offsets)
        before = np.r_[START, tokens[:-1]]
        before[first[:-1]] = START
        words, at = np.unique(np.r_[tokens, START], return_inverse=True)
        count, leaders, given = self.word_values(words)
        word = (np.maximum(leaders - self.word_cut[np.minimum(leaders, 3).astype(int)], 0)) / self.pairs + self.even
        total = count.copy()
        total[at[-1]] = count[np.searchsorted(words, END)]
        at = at[:-1]
        prior = np.searchsorted(words, before)
        keys, back = np.unique(mix((before >> HALF << HALF) | (tokens >> HALF)), return_inverse=True)
        both = self.pair_counts(keys)[back]
        seen = np.maximum(total[prior], 1)
        p = np.where(
            total[prior] > 0,
            (np.maximum(both - self.cut[np.minimum(both, 3)], 0) + given[prior] * word[at]) / seen,
            word[at],
        )
        base = np.log10((count + 0.1) / (self.tokens + 0.1 * (self.words + 1)))[at]
        ends = first[:-1]
        return {
            "n_tokens": np.diff(first),
            "n_known": np.add.reduceat((count[at] > 0).astype(np.int64), ends),
            "base_score": np.add.reduceat(base, ends),
            "score": np.add.reduceat(np.log10(p), ends),
        }


def _score(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(folder)
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(0), 1 << 22):
                out = model.score(data, offsets)
                kept = [c.slice(row, len(offsets) - 1) for c in batch.columns[1:]]
                tokens = pa.array(np.full(len(offsets) - 1, model.tokens))
                perplexity = pa.array(10 ** (-out["score"] / out["n_tokens"]))
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, out.values()), tokens, perplexity], names=[*batch.schema.names[1:], *out, "train_tokens", "perplexity"])

    return run


def score(docs: DataFrame, model: str, keep: list[str]) -> DataFrame:
    """The `keep` columns of every row, with the likelihood of its `text` under the model in a folder.

    Adds n_tokens (words and one end token), n_known (tokens seen in
    training), base_score (log10 probability from smoothed word counts
    alone), score (log10 probability under the model), train_tokens and
    perplexity. A null or empty text is one end token. With a model trained
    on nothing, every token is unknown and equally likely.
    """
    columns = docs.select(*keep)
    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema)
    values = "n_tokens long, n_known long, base_score double, score double, train_tokens long, perplexity double"
    return beside_text(docs, keep).mapInArrow(_score(model), f"{shape}, {values}")
