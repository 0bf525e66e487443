"""Operators on words against brute force. All texts are made up."""

import collections
import math
import random
import re

import numpy as np
import pytest

from shipwake.llm import contamination, ranking, spelling

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " ", "...", "a", "A a A", "é É", "日本語 テキスト", "x " * 3000, "don't", "word\n\nword.\nEnd"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def terms(text):
    return TERM.findall(lower(text))


def sentence(seed, n, vocabulary=300):
    r = random.Random(seed)
    return " ".join(f"W{r.randrange(vocabulary)}" for _ in range(n))


def table(spark, rows, key):
    """Texts with an id, beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, 1, "x", 2) for k, t in rows], f"{key} long, text string, row long, words string, score long")


def expected_hits(docs, items, length):
    windows = collections.defaultdict(set)
    for i, text in items:
        w = terms(text)
        n = min(length, len(w))
        for a in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[a : a + n])].add(i)
    for _, text in docs:
        w, hit, found = terms(text), set(), set()
        for n in {len(x) for x in windows}:
            for a in range(len(w) - n + 1):
                own = windows.get(tuple(w[a : a + n]), ())
                found |= set(own)
                hit |= set(range(a, a + n)) if own else set()
        yield len(w), sorted(hit), sorted(x for x in found if x is not None)


def test_contamination_matches_brute_force(spark):
    item = sentence(1, 40)
    part = " ".join(item.split()[5:17])
    repeated = "b b b b b b b b b b b b"
    texts = [sentence(2, 50) + " " + item, f"{part}! {sentence(3, 9)}, {part.lower()}", " ".join(part.split()[:9]), sentence(4, 400), item, item, "b " * 30, "only four words here", "four words", *ODD]
    docs = [*enumerate(texts), (None, part), (4, item)]
    items = [(1, item), (2, part), (3, "Four words"), (4, None), (5, ""), (6, repeated), (6, repeated), (7, "é"), (None, "x x x"), (8, item)]
    rows = contamination.contaminated_texts(table(spark, docs, "doc_id"), table(spark, items, "item_id"), ["doc_id", "row"]).collect()
    got = sorted((str(r.doc_id), r.row, r.n_words, [i for s in r.spans for i in range(s.start, s.end)], r["items"]) for r in rows)
    assert got == sorted((str(i), 1, *x) for (i, _), x in zip(docs, expected_hits(docs, items, 10)))
    assert all(r.n_hit == sum(s.end - s.start for s in r.spans) for r in rows)


def test_contamination_of_empty_tables(spark):
    some, none = table(spark, [(1, "a b")], "doc_id"), table(spark, [], "item_id")
    assert [(r.n_hit, r["items"]) for r in contamination.contaminated_texts(some, none, ["doc_id"]).collect()] == [(0, [])]
    assert contamination.contaminated_texts(some.limit(0), none, ["doc_id"]).count() == 0


def expected_ranks(docs, items, k):
    counts = [collections.Counter(terms(t)) for _, t in docs]
    sizes = [c.total() for c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = collections.Counter(w for c in counts for w in c)
    for i, text in items:
        found = []
        for (doc, _), own, size in zip(docs, counts, sizes):
            m = 50 + 50 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 20 * m)) for w in set(terms(text)) if w in own)
            if score:
                found.append((-score, doc is None, doc or 0, doc))
        yield [(i, rank + 1, x[3], -x[0]) for rank, x in enumerate(sorted(found)[:k])]


@pytest.mark.parametrize("shard_bytes", [ranking.SHARD_BYTES, 4000])
def test_ranking_matches_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(ranking, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(ranking, "FIRST_SHARDS", 3)
    monkeypatch.setattr(ranking, "ITEMS", 5)
    r = random.Random(5)
    docs = [(r.randrange(10**6), sentence(i, r.randrange(5, 80), 10 + i % 90)) for i in range(900)]
    docs += [*((10**6 + i, t) for i, t in enumerate(ODD)), (None, "W1 W2"), (7, "W1 W2"), (7, "W1 W2"), (8, "W3 " * 70000)]
    items = [(i, sentence(i, 12, 60)) for i in range(12)] + [(20, None), (21, "?"), (22, "unheard of"), (23, "W1 W2 W1"), (24, "a é テキスト don")]
    rows = ranking.ranked_documents(table(spark, docs, "doc_id"), table(spark, items, "item_id"), 20).collect()
    got = collections.defaultdict(list)
    for row in sorted(rows, key=lambda x: (x.item_id, x["rank"])):
        got[row.item_id].append(tuple(row))
    assert [got[i] for i, _ in items] == list(expected_ranks(docs, items, 20))


def test_blocks_that_cannot_matter_stay_packed():
    docs = ranking.STRIDE * ranking.BLOCK * 3
    sizes = [100] * docs

    def listed(members, count):
        members, size = np.array(members), np.array(sizes)
        block = members // ranking.BLOCK
        opens = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        blocks = np.zeros(len(opens), ranking.BLOCKS)
        blocks["block"], blocks["end"] = block[opens], np.r_[opens[1:], len(members)]
        blocks["top"] = ranking.impacts(np.array([count]), size[:1])[0]
        counts = np.full(len(members), count, np.uint8)
        return ranking.TermList(int(blocks["top"].max()), blocks.tobytes(), (members % ranking.BLOCK).astype(np.uint8).tobytes(), counts.tobytes(), size)

    rare, common = listed([5, 6, docs - 1], 3), listed(range(docs), 1)
    found, _ = ranking.best_documents([(rare, 5000), (common, 10)], docs, 0, 2)
    assert found.tolist() == [5, 6]
    assert max(common.open) < ranking.STRIDE  # only the first blocks were read, before there was a score to beat


def test_ranking_of_empty_tables(spark):
    some, none = table(spark, [(1, "a b")], "doc_id"), table(spark, [], "item_id")
    assert ranking.ranked_documents(some, none).count() == 0
    assert ranking.ranked_documents(some.limit(0), some.withColumnRenamed("doc_id", "item_id")).count() == 0


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_variants(words, least, times):
    known = {w: n for w, n in collections.Counter(w for w in words if w and len(w) >= least).items() if n > 1}
    near = {w: [x for x in known if one_edit_apart(w, x)] for w in known}
    first = {w: min(x, key=lambda y: (-known[y], y), default=None) for w, x in near.items()}
    form = {w: x if x and known[x] >= times * known[w] else None for w, x in first.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, str(form[w]), root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items())


@pytest.mark.parametrize("part_words", [spelling.PART_WORDS, 64])
def test_spelling_variants_match_brute_force(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    r = random.Random(3)
    words = [None, "", "short", "once-only"]
    for i in range(60):
        word = "".join(r.choice("abcdeéÿ") for _ in range(r.choice([4, 5, 5, 6, 50])))
        for n in (200, 15, 2, 2, 1):
            words += [word] * r.randrange(n, 2 * n + 1)
            at = r.randrange(len(word))
            word = word[:at] + r.choice(["", "a", "z", "éb"]) + word[at + r.randrange(2) :]
    rows = spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), 4, times=3).collect()
    assert sorted((x.word, str(x.form), x.root, x.n, x.n_near, x.form_n) for x in rows) == expected_variants([w for w in words if w != "once-only"], 4, 3)


def test_words_of_texts(spark):
    texts = [None, "", "Don't", "ÉTÉ été", "longer-WORDS ok", "ĀbcЖ"]
    docs = table(spark, list(enumerate(texts)), "doc_id")
    assert [tuple(r) for r in spelling.text_words(docs, ["doc_id", "words"], 2).orderBy("doc_id").collect()] == [
        (2, "x", "don"), (3, "x", "ÉtÉ"), (3, "x", "été"), (4, "x", "longer"), (4, "x", "words"), (4, "x", "ok"), (5, "x", "bc"),
    ]
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
