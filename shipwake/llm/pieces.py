"""SentencePiece models run by the tokenizers library.

The model file is a protocol buffer. Its pieces, scores and settings are
read from it directly and rebuilt as a tokenizer with the same ids.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from shipwake.llm.store import beside_text
from shipwake.llm.text import SPACE, text_slices
from shipwake.llm.tokens import WordEncoder

MARK = "▁"  # stands for a space inside pieces
# piece types of the model file
UNKNOWN, CONTROL, USER_DEFINED, BYTE = 2, 3, 4, 6
UNIGRAM, BPE = 1, 2


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol buffer message."""

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = message[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(message):
        tag, at = number(at)
        kind = tag & 7
        if kind == 0:
            value, at = number(at)
        else:
            size, at = number(at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = message[at : at + size], at + size
        yield tag >> 3, value


class PieceModel:
    """Pieces (text, score, type) and settings of a model file's content."""

    def __init__(self, content: bytes):
        self.pieces: list[tuple[str, float, int]] = []
        trainer: dict = {}
        normalizer: dict = {}
        for number, value in fields(content):
            if number == 1:
                piece = dict(fields(value))
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                self.pieces.append((piece[1].decode(), score, piece.get(3, 1)))
            elif number == 2:
                trainer = dict(fields(value))
            elif number == 3:
                normalizer = dict(fields(value))
        self.kind = trainer.get(3, UNIGRAM)
        self.byte_fallback = bool(trainer.get(35, 0))
        self.characters = normalizer.get(2, b"")
        self.leading_space = bool(normalizer.get(3, 1))
        self.trims = bool(normalizer.get(4, 1))

    def words_stand_alone(self) -> bool:
        """Whether a word's ids never depend on the words around it."""
        plain = not self.characters and not self.trims and self.byte_fallback
        return plain and not any(MARK in text.lstrip(MARK) or "\n" in text or kind == USER_DEFINED for text, _, kind in self.pieces)

    def opening_spaces(self) -> np.ndarray:
        """White space that no piece holds after another character, by byte."""
        inner = {c for text, _, _ in self.pieces for c in text[1:]}
        return SPACE & np.array([chr(i) not in inner for i in range(256)])

    def merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that join to a piece, best piece first."""
        scores = {text: score for text, score, kind in self.pieces if kind not in (UNKNOWN, CONTROL, BYTE)}
        ranked = sorted(scores, key=lambda x: -scores[x])
        return [(p[:i], p[i:]) for p in ranked for i in range(1, len(p)) if p[:i] in scores and p[i:] in scores]

    def tokenizer(self, leading_space: bool | None = None) -> Tokenizer:
        """The same encoding as a tokenizer; `leading_space` overrides whether texts get a space in front."""
        unknown = next((i for i, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN), None)
        if self.kind == UNIGRAM:
            model = models.Unigram([(text, score) for text, score, _ in self.pieces], unknown, self.byte_fallback)
        elif self.kind == BPE:
            vocab = {text: i for i, (text, _, _) in enumerate(self.pieces)}
            name = None if unknown is None else self.pieces[unknown][0]
            model = models.BPE(vocab, self.merges(), unk_token=name, fuse_unk=True, byte_fallback=self.byte_fallback)
        else:
            raise ValueError("only unigram and BPE models are supported")
        out = Tokenizer(model)
        steps = [normalizers.Precompiled(self.characters)] if self.characters else []
        if self.trims:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        if self.leading_space if leading_space is None else leading_space:
            steps.append(normalizers.Prepend(MARK))
        out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        if self.words_stand_alone():
            out.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*"), "isolated")
        own = [AddedToken(text, normalized=True) for text, _, kind in self.pieces if kind == USER_DEFINED]
        if own:
            out.add_tokens(own)
        parts = [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
        out.decoder = decoders.Sequence(parts + [decoders.Strip(" ", 1, 0)] * self.leading_space)
        return out


class PieceEncoder:
    """Encodes and decodes texts with the model in a file."""

    def __init__(self, path: str):
        self.path = path
        with open(path, "rb") as f:
            self.model = PieceModel(f.read())
        self.by_word = None
        if self.model.words_stand_alone():
            sizes = [1 if kind == BYTE else len(text.replace(MARK, " ").encode()) for text, _, kind in self.model.pieces]
            self.by_word = WordEncoder(self.model.tokenizer(leading_space=False), np.array(sizes), marks=False, spaces=self.model.opening_spaces())

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """For decoding, and for encoding where words depend on each other."""
        return self.model.tokenizer()

    @cached_property
    def reference(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_file=self.path)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin (one more at the end)."""
        if self.by_word is None:
            raw = data.tobytes()
            found = self.tokenizer.encode_batch_fast([raw[i:j].decode() for i, j in zip(offsets[:-1], offsets[1:])], add_special_tokens=False)
            ids = [np.array(x.ids, np.uint32) for x in found]
            return np.concatenate(ids), np.r_[0, np.cumsum([len(x) for x in ids])]
        if self.model.leading_space:
            some = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][some], 32)
            offsets = offsets + np.r_[0, np.cumsum(some)]
        return self.by_word.encode(data, offsets)

    def agrees(self, texts: list[str], ids: list[list[int]]) -> list[bool]:
        """Whether the SentencePiece library gives the same ids."""
        return [x == y for x, y in zip(self.reference.encode(texts, num_threads=1), ids)]


@cache
def encoder(path: str) -> PieceEncoder:
    """One encoder for each model and worker, which keeps the words it has seen."""
    return PieceEncoder(path)


def _encode(path: str, check: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(path)
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(0)):
                ids, first = pieces.encode(data, offsets)
                own = batch.slice(row, len(offsets) - 1)
                columns = {"ids": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.view(np.int32))), "n_tokens": pa.array(np.diff(first))}
                if check:
                    raw, flat = data.tobytes(), ids.tolist()
                    texts = [raw[i:j].decode() for i, j in zip(offsets[:-1], offsets[1:])]
                    lists = [flat[i:j] for i, j in zip(first[:-1], first[1:])]
                    decoded = pieces.tokenizer.decode_batch(lists, skip_special_tokens=False)
                    columns["parity"] = pa.array(pieces.agrees(texts, lists))
                    columns["restored"] = pa.array([x == y for x, y in zip(decoded, texts)])
                yield pa.RecordBatch.from_arrays([*own.columns[1:], *columns.values()], [*own.schema.names[1:], *columns])
        if pieces.by_word:
            pieces.by_word.forget()  # the worker may do other work next

    return run


def encode_pieces(docs: DataFrame, model: str, keep: list[str], check: bool = False) -> DataFrame:
    """The `keep` columns of every row with the ids of its whole `text` and their number (n_tokens).

    `model` is the path of a SentencePiece model on every worker. With
    `check`, parity tells whether the SentencePiece library gives the same
    ids, and restored whether decoding gives the text back. A null or empty
    text has no ids.
    """
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    checks = ", parity boolean, restored boolean" if check else ""
    return beside_text(docs, keep).mapInArrow(_encode(model, check), f"{kept}, ids array<int>, n_tokens long{checks}")


def _decode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(path)
        for batch in batches:
            texts = pieces.tokenizer.decode_batch([x or [] for x in batch.column(0).to_pylist()], skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], [*batch.schema.names[1:], "text"])

    return run


def decode_pieces(rows: DataFrame, model: str, keep: list[str]) -> DataFrame:
    """The `keep` columns of every row with the `text` that its `ids` stand for (null: empty)."""
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema)
    return rows.select("ids", *keep).mapInArrow(_decode(model), f"{kept}, text string")
