"""Token ids of many texts at once with the tokenizers library.

Words repeat, and a tokenizer that never joins text across the white space
before a word gives a word the same ids wherever it stands. So each distinct
word goes through the library once per worker, and its ids are copied to all
places. Texts are cut only where no token can reach across; what lies between
two such places, and any text with a special token in it, is encoded whole.
So the ids are always those of the whole text.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from shipwake.llm.text import SPACE, U64, hashes_in_steps

JOINED = 400  # words given to the library as one text
MOST_WORDS = 1_000_000  # remembered at a time
ALNUM = np.zeros(256, bool)
ALNUM[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True
MARK = np.zeros(256, bool)
MARK[33:127] = ~ALNUM[33:127]
VISIBLE = ALNUM | MARK


def word_starts(data: np.ndarray, offsets: np.ndarray, marks: bool, spaces: np.ndarray = SPACE) -> np.ndarray:
    """Where a text can be cut into parts that a tokenizer treats alike alone and in place.

    A part starts with the white space that follows a visible ASCII
    character, or with such a character after a line break that stands
    alone; with `marks`, also with the punctuation that follows an ASCII
    letter or digit. `spaces` tells which bytes count as white space here.
    """
    solid = VISIBLE[data]
    opens = np.zeros(len(data), bool)
    opens[1:] = spaces[data[1:]] & solid[:-1]
    opens[2:] |= (data[1:-1] == 10) & solid[:-2] & solid[2:]
    if marks:
        opens[1:] |= MARK[data[1:]] & ALNUM[data[:-1]]
    opens[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(opens)


class WordEncoder:
    """Encodes texts word by word.

    `sizes` gives the bytes of text that each id stands for; `marks` tells
    whether the tokenizer always separates words from punctuation, and
    `spaces` before which white space no token ends later than the word.
    """

    def __init__(self, tokenizer: Tokenizer, sizes: np.ndarray, marks: bool, spaces: np.ndarray = SPACE):
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        self.tokenizer, self.sizes, self.marks, self.spaces = tokenizer, sizes, marks, spaces
        self.special = [x.content.encode() for x in tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.known, self.at, self.n, self.ids = np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, and for each word where its ids begin and how many it has."""
        size = np.array([len(w) for w in words])
        last = np.array([w[-1] for w in words])
        # a word may follow another in one text if it starts with a space and the other ends in a visible ASCII character
        joins = np.array([w[0] == 32 for w in words]) & VISIBLE[last]
        joined = np.flatnonzero(joins)
        groups = [joined[i : i + JOINED] for i in range(0, len(joined), JOINED)]
        found = self.whole([b"".join([words[i] for i in g.tolist()]).decode() for g in groups])
        alone = [np.flatnonzero(~joins)]
        ids, n, at, base = [], np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), 0
        for group, own in zip(groups, found):
            ends = np.cumsum(size[group])
            reached = np.cumsum(self.sizes[own])
            cut = np.searchsorted(reached, ends) + 1
            if cut[-1] != len(own) or (reached[cut - 1] != ends).any():
                alone.append(group)
                continue
            n[group] = np.diff(cut, prepend=0)
            at[group] = base + cut - n[group]
            ids.append(own)
            base += len(own)
        rest = np.concatenate(alone)
        if len(rest):
            own = self.whole([words[i].decode() for i in rest.tolist()])
            n[rest] = [len(x) for x in own]
            at[rest] = base + np.cumsum(n[rest]) - n[rest]
            ids += own
        return np.concatenate(ids), at, n

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin (one more at the end)."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        raw = data.tobytes()
        if any(x in raw for x in self.special):
            found = self.whole([raw[i:j].decode() for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
            return np.concatenate(found), np.r_[0, np.cumsum([len(x) for x in found])]
        start = word_starts(data, offsets, self.marks, self.spaces)
        end = np.r_[start[1:], len(data)]
        h, first, back = np.unique(hashes_in_steps(data, start, end), return_index=True, return_inverse=True)
        if len(self.known) > MOST_WORDS:
            self.forget()
        at = np.searchsorted(self.known, h)
        new = np.ones(len(h), bool)
        if len(self.known):
            new = self.known[np.minimum(at, len(self.known) - 1)] != h
        if new.any():
            ids, at, n = self.words([raw[i:j] for i, j in zip(start[first[new]].tolist(), end[first[new]].tolist())])
            where = np.searchsorted(self.known, h[new])
            self.at = np.insert(self.at, where, len(self.ids) + at)
            self.n = np.insert(self.n, where, n)
            self.known = np.insert(self.known, where, h[new])
            self.ids = np.concatenate([self.ids, ids])
        place = np.searchsorted(self.known, h)[back]
        n = self.n[place]
        ends = np.cumsum(n)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.at[place] - ends + n, n)]
        return ids, np.r_[0, ends][np.searchsorted(start, offsets)]
