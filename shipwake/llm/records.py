"""Token ids as binary record files with an offset index.

A record is one document: the payload's length (8 bytes), a checksum of
these 8 bytes (4), the payload, and its checksum (4). The payload is the
ids, each in 2 bytes, or 4 for vocabularies over 65,536. All numbers are
little-endian. A checksum is the CRC-32, rotated right by 15 bits plus a
constant, so that a file which itself holds checksums stays well checked.
The index is a table of its own, by which records are read in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shipwake.llm.store import new_folder, open_store, stored
from shipwake.llm.text import text_slices
from shipwake.llm.tokens import WordEncoder

FILE_BYTES = 1 << 25  # text to a file
INDEX = "part long, file string, doc_id long, offset long, width int, n_tokens long, before long"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload))))


def unframed(data: memoryview, at: int) -> memoryview:
    """Payload of the record that starts at a byte; raises ValueError if a checksum disagrees."""
    (size,), (check,) = struct.unpack_from("<Q", data, at), struct.unpack_from("<I", data, at + 8)
    if masked_checksum(data[at : at + 8]) != check:
        raise ValueError(f"damaged length at byte {at}")
    payload = data[at + 12 : at + 12 + size]
    if masked_checksum(payload) != struct.unpack_from("<I", data, at + 12 + size)[0]:
        raise ValueError(f"damaged record at byte {at}")
    return payload


@cache
def byte_level_encoder(path: str) -> WordEncoder:
    """Encoder for a byte-level BPE file, which writes each byte of a text as one character."""
    tokenizer = Tokenizer.from_file(path)
    return WordEncoder(tokenizer, np.array([len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())]), marks=True)


def _write(folder: str, tokenizer: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        width = 2 if len(encoder.sizes) <= 1 << 16 else 4
        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        store, plain = open_store(folder)
        store.create_dir(plain, recursive=True)
        offset = before = 0
        # a retried task writes a file of its own; only files that the index names count
        with store.open_output_stream(f"{plain}/{name}") as out:
            for batch in batches:
                for row, data, offsets in text_slices(batch.column(1)):
                    ids, first = encoder.encode(data, offsets)
                    ids = np.insert(ids, first[1:], end).astype(f"<u{width}")
                    first = first + np.arange(len(first))
                    records = [framed(ids[i:j].tobytes()) for i, j in zip(first[:-1], first[1:])]
                    out.write(b"".join(records))
                    ends = offset + np.cumsum([len(x) for x in records])
                    n = len(records)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(n, part)), pa.array([name] * n), batch.column(0).slice(row, n), pa.array(np.r_[offset, ends[:-1]]),
                            pa.array(np.full(n, width, np.int32)), pa.array(np.diff(first)), pa.array(before + first[:-1]),
                        ],
                        ["part", "file", "doc_id", "offset", "width", "n_tokens", "before"],
                    )
                    offset, before = int(ends[-1]), before + len(ids)

    return run


def write_records(docs: DataFrame, folder: str, tokenizer: str, end: int = 0) -> DataFrame:
    """Write every text's ids and an end id as records in ascending doc_id order; returns the index.

    `tokenizer` is the path of a byte-level BPE file on every worker. A null
    text is written as an empty one (only the end id). The name of a special
    token in a text gives that token's id. Rows with equal
    doc_id follow each other; a null doc_id comes first. Index: part (files
    in order), file, doc_id, offset (byte of the record), width (bytes to an
    id), n_tokens, before (ids before it in its file).
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = docs.select("doc_id", "text").repartitionByRange(size // FILE_BYTES + 1, "doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(_write(folder, tokenizer, end), INDEX), "record-index")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, plain = open_store(folder)
        for batch in batches:
            columns = {x: batch.column(x).to_pylist() for x in ("file", "offset", "width", "n_tokens")}
            rows = list(zip(*columns.values()))
            ids: list = [None] * len(rows)
            spans: dict = {}
            for i, (file, offset, width, n) in enumerate(rows):
                spans.setdefault(file, []).append((offset, offset + 16 + width * n, i))
            for file, wanted in spans.items():
                with store.open_input_file(f"{plain}/{file}") as f:
                    wanted.sort()
                    while wanted:
                        # neighbouring records in one read
                        n = next((k for k in range(1, len(wanted)) if wanted[k][0] > wanted[k - 1][1] + 65536), len(wanted))
                        low, high = wanted[0][0], wanted[n - 1][1]
                        raw = memoryview(f.read_at(high - low, low))
                        for offset, _, i in wanted[:n]:
                            ids[i] = np.frombuffer(unframed(raw, offset - low), f"<u{rows[i][2]}").astype("<u4")
                        wanted = wanted[n:]
            crc = pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64())
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum([len(x) for x in ids])], pa.int32()), pa.array(np.concatenate(ids).view(np.int32))) if ids else pa.array([], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, crc], [*batch.schema.names, "ids", "ids_crc32"])

    return run


def _checksums(folder: str):
    read = _read(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in read(batches):
            yield batch.drop_columns(["ids"])

    return run


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The index rows with their ids (array) and ids_crc32 (of the ids in 4 bytes each), read from the files.

    The rows may be any part of the index in any order. A damaged record
    fails the job.
    """
    return index.mapInArrow(_read(folder), f"{INDEX}, ids array<int>, ids_crc32 long")


def record_checksums(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write all documents as records, read them back, and give each one's place and checksum.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32.
    """
    folder = new_folder(docs.sparkSession, "records")
    index = write_records(docs, folder, tokenizer)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = files.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    read = index.mapInArrow(_checksums(folder), f"{INDEX}, ids_crc32 long")
    return read.join(earlier, "part").select("doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
