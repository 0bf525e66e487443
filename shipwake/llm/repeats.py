"""Removal of byte strings that occur more than once anywhere in a collection of texts.

Every string of `length` bytes is judged against all others, whatever text
it stands in. Instead of sorting all suffixes, three passes over the texts
narrow down what has to be compared, each a comparison of hashes:

1. whole texts: of equal texts, only one takes part in the next passes;
2. anchors: each string is represented by the least hash among its inner
   strings of half the length. Equal strings have equal anchors, so a string
   whose anchor is found once in the collection cannot repeat;
3. the remaining strings themselves.

A pass sends each hash once per slice of texts (a few megabytes), so a
passage that a third of all texts share costs no more than its share of
slices. Answers come back as one small file per slice in shared storage,
which the next pass over the same slice reads.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwake.llm.store import beside_text, new_folder, read_file, write_file
from shipwake.llm.text import U64, text_slices, window_hashes

SLICE_BYTES = 1 << 21
BUCKET_BYTES = 1 << 24
BLOCK = 1 << 18
PLACE = U64(20)  # bits for the place of an anchor in its block
PASSES = ("texts", "anchors", "strings")


def least_in_windows(h: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbouring entries, by the first of them."""
    n = len(h) - width + 1
    if n <= 0:
        return np.zeros(0, h.dtype)
    blocks = np.full(-(-len(h) // width) * width, np.iinfo(h.dtype).max, h.dtype)
    blocks[: len(h)] = h
    blocks = blocks.reshape(-1, width)
    up = np.minimum.accumulate(blocks, 1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(down[:n], up[width - 1 : width - 1 + n])


def several(h: np.ndarray) -> np.ndarray:
    """Which hashes occur more than once in the array."""
    order = np.argsort(h)
    same = h[order[1:]] == h[order[:-1]]
    out = np.zeros(len(h), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


class Slice:
    """Texts of a few megabytes, with what other slices are known to share with them."""

    def __init__(self, name: str, data: np.ndarray, offsets: np.ndarray, length: int, folder: str):
        self.name, self.data, self.offsets, self.length, self.folder = name, data, offsets, length, folder

    def known(self, of: str, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes other slices share, and which of these this slice is the first to have."""
        raw = read_file(f"{self.folder}/{of}/{self.name}")
        if raw is None:
            raise RuntimeError("the texts changed between two passes; store them as a table first")
        n = len(raw) // 9
        if not n:
            return np.zeros(len(h), bool), np.zeros(len(h), bool)
        keys, first = np.frombuffer(raw, U64, n), np.frombuffer(raw, bool, n, 8 * n)
        at = np.minimum(np.searchsorted(keys, h), n - 1)
        return keys[at] == h, first[at]

    def texts(self) -> np.ndarray:
        """Hash of each text that is long enough to repeat, else 0."""
        raw = memoryview(self.data)
        codes = [blake2b(raw[i:j], digest_size=8).digest() for i, j in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist())]
        h = np.frombuffer(b"".join(codes), U64)
        return np.where(np.diff(self.offsets) >= self.length, h | U64(1), U64(0))

    def copies(self) -> tuple[np.ndarray, np.ndarray]:
        """Which texts have equal ones, and which texts take part in the next passes."""
        h = self.texts()
        shared, first = self.known("texts", h)
        one = np.zeros(len(h), bool)
        one[np.unique(h, return_index=True)[1]] = True
        long = h != 0
        return long & (shared | several(h)), long & one & (first | ~shared)

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Neighbouring strings with one anchor: first byte of the first, how many they are, and the anchor's hash.

        Worked out in blocks, to save memory; a run may be cut in two where a block ends.
        """
        half, n = self.length // 2, len(self.data) - self.length + 1
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, U64))]
        size = np.diff(self.offsets) - self.length + 1
        some = np.flatnonzero(self.copies()[1] & (size > 0))
        inside = np.zeros(max(n, 0) + 1, np.int8)
        inside[self.offsets[some]] = 1
        inside[self.offsets[some] + size[some]] = -1
        np.cumsum(inside, dtype=np.int8, out=inside)
        for i in range(0, n, BLOCK):
            at = np.flatnonzero(inside[i : min(i + BLOCK, n)])
            if not len(at):
                continue
            inner = window_hashes(self.data[i : i + BLOCK + self.length - 1], half)
            ranked = (inner >> PLACE << PLACE) | np.arange(len(inner), dtype=U64)
            least = least_in_windows(ranked, self.length - half + 1)[at]
            place = (least & ((U64(1) << PLACE) - U64(1))).astype(np.int64)
            new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1)])
            found.append((i + at[new], np.diff(np.r_[new, len(at)]), inner[place[new]]))
        start, size, anchor = (np.concatenate(x) for x in zip(*found))
        return start, size, anchor

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte and hash of the strings whose anchor occurs again."""
        start, size, anchor = self.runs()
        again = several(anchor) | self.known("anchors", anchor)[0]
        start, size = start[again], size[again]
        start = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        h = np.zeros(len(start), U64)
        for i in range(0, len(self.data), BLOCK):
            low, high = np.searchsorted(start, (i, i + BLOCK))
            if low < high:
                h[low:high] = window_hashes(self.data[i : i + BLOCK + self.length - 1], self.length)[start[low:high] - i]
        return start, h

    def hashes(self, of: str) -> np.ndarray:
        h = self.texts() if of == "texts" else self.runs()[2] if of == "anchors" else self.candidates()[1]
        return np.unique(h[h != 0])

    def removed(self) -> np.ndarray:
        """Which bytes belong to a string that occurs again."""
        edge = np.zeros(len(self.data) + 1, np.int32)
        whole = np.flatnonzero(self.copies()[0])
        np.add.at(edge, self.offsets[whole], 1)
        np.add.at(edge, self.offsets[whole + 1], -1)
        start, h = self.candidates()
        if len(start):
            start = start[several(h) | self.known("strings", h)[0]]
            edge[start] += 1
            edge[start + self.length] -= 1
        return np.cumsum(edge, dtype=np.int32, out=edge)[:-1] > 0


def _slices(batches: Iterator[pa.RecordBatch], length: int, folder: str) -> Iterator[tuple[pa.RecordBatch, Slice]]:
    task = TaskContext.get().partitionId()
    for k, batch in enumerate(batches):
        for row, data, offsets in text_slices(batch.column(0), SLICE_BYTES):
            sums = crc32(data) ^ len(offsets)
            yield batch.slice(row, len(offsets) - 1), Slice(f"{task}-{k}-{row}-{sums:x}", data, offsets, length, folder)


def _sent(of: str, bits: int, length: int, folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in _slices(batches, length, folder):
            h = part.hashes(of)
            edges = np.r_[np.searchsorted(h, np.arange(1 << bits, dtype=U64) << U64(64 - bits)) if bits else 0, len(h)]
            used = np.flatnonzero(np.diff(edges))
            packed = [h[edges[i] : edges[i + 1]].tobytes() for i in used] or [b""]
            yield pa.RecordBatch.from_pydict({"slice": [part.name] * len(packed), "bucket": used if len(used) else [0], "packed": packed}, pa.schema([("slice", pa.string()), ("bucket", pa.int64()), ("packed", pa.binary())]))

    return run


def _shared(table: pa.Table) -> pa.Table:
    """For each slice of a bucket, the hashes that other slices have too, and whether it is the first of them."""
    parts = [np.frombuffer(x.as_buffer(), U64) for x in table["packed"]]
    names = np.array(table["slice"].to_pylist())
    h, owner = np.concatenate(parts), np.repeat(np.argsort(np.argsort(names)), [len(x) for x in parts])
    order = np.lexsort((owner, h))
    h, owner = h[order], owner[order]
    new = np.r_[True, h[1:] != h[:-1]] if len(h) else np.zeros(0, bool)
    again = ~new | np.r_[~new[1:], False] if len(h) else new
    h, owner, new = h[again], owner[again], new[again]
    order = np.argsort(owner, kind="stable")
    edges = np.searchsorted(owner[order], np.arange(len(names) + 1))
    own = [order[i:j] for i, j in zip(edges[:-1], edges[1:])]
    return pa.table({"slice": np.sort(names), "bucket": [table["bucket"][0].as_py()] * len(names), "packed": [h[i].tobytes() + new[i].tobytes() for i in own]}, table.schema)


def _answer(folder: str):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("bucket")
        rows = [x.as_buffer() for x in table["packed"]]
        keys = [np.frombuffer(x, U64, x.size // 9) for x in rows]
        first = [np.frombuffer(x, bool, x.size // 9, x.size // 9 * 8) for x in rows]
        write_file(f"{folder}/{table['slice'][0].as_py()}", *(x.tobytes() for x in (*keys, *first)))
        return table.select(["slice"]).slice(0, 1)

    return run


def _cut(length: int, folder: str, characters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in _slices(batches, length, folder):
            gone, offsets = part.removed(), part.offsets
            if characters and len(gone):
                lead = np.flatnonzero((part.data & 0xC0) != 0x80)
                gone = np.repeat(np.logical_or.reduceat(gone, lead), np.diff(np.r_[lead, len(gone)]))
            total = np.r_[0, np.cumsum(gone)]
            opens = gone & np.r_[True, ~gone[:-1]] if len(gone) else gone
            starts = offsets[:-1][offsets[:-1] < len(gone)]
            opens[starts] = gone[starts]
            spans = np.r_[0, np.cumsum(opens)]
            kept = part.data[~gone]
            ends = pa.array(offsets - total[offsets], pa.int64())
            rest = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, ends.buffers()[1], pa.py_buffer(kept.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[1:], rest.cast(pa.binary()), *(pa.array(np.diff(x)) for x in (offsets, total[offsets], spans[offsets]))],
                [*rows.schema.names[1:], "rest", "n_bytes", "n_removed", "n_spans"],
            )

    return run


def without_repeats(docs: DataFrame, keep: list[str], length: int = 200, characters: bool = False) -> DataFrame:
    """The `keep` columns of every row, with what is left of its `text` once repeated strings are removed.

    A byte goes if any string of `length` bytes that covers it also starts
    anywhere else, in the same text or another. Adds rest (bytes), n_bytes,
    n_removed and n_spans (unbroken removed runs). With `characters`, a
    character that loses a byte goes whole, so that the rest is valid text.
    Null and empty texts have nothing to remove. `docs` must be a stored
    table, as it is read once for each pass.
    """
    folder = new_folder(docs.sparkSession, "repeats")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, int(np.ceil(np.log2(max(size, 1) / BUCKET_BYTES))))
    shape = "slice string, bucket long, packed binary"
    # every pass must see the same slices, so all read the same columns
    rows = beside_text(docs, keep)
    for of in PASSES:
        sent = rows.mapInArrow(_sent(of, bits, length, folder), shape)
        shared = sent.groupBy("bucket").applyInArrow(_shared, shape)
        shared.groupBy("slice").applyInArrow(_answer(f"{folder}/{of}"), "slice string").write.format("noop").mode("overwrite").save()
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return rows.mapInArrow(_cut(length, folder, characters), f"{types}, rest binary, n_bytes long, n_removed long, n_spans long")
