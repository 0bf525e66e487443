"""Text operators against brute force, exact round trips and held-out rows. All texts are made up."""

import collections
import os
import random
import struct
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shipwake.llm import language, mixing, near_text, ngrams, pieces, quality, records, repeats

SHAPE = "doc_id long, text string"
ODD = [None, "", " ", "\n\n", "a", "é", "日本語 テキスト", "x " * 3000, "don't  stop \n now\t!", "a  b   ", "word\n\nword.\nEnd", "<s> <|endoftext|>", "☃" * 50]


def words(seed, n, vocabulary=500):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(n))


def joined_oddly(seed, n):
    """Texts in which white space, punctuation and special tokens meet in every way."""
    r = random.Random(seed)
    parts = [" ", "  ", "\n", "\r\n", "\r", "\n\n", "\t", "\u00a0", "\u3000", "\x85", "\x1c", "\x00", "\ufeff", ".", ";", ":", "'s", "don't", "Hello", "word", "5", "é", "日本", "☃", "-", "(", " The", "▁", "<s>", "<0x0A>"]
    return ["".join(r.choice(parts) for _ in range(r.randrange(1, 25))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), SHAPE)


def test_near_texts_join_copies_and_leave_others(spark):
    base = words(1, 200)
    near = base.replace(base.split()[100], "changed", 1)
    texts = [base, near, base, words(2, 200), words(3, 200) + " " + " ".join(base.split()[:40]), None, "", "a b", "a b", "one"]
    rows = {r.doc_id: (r.group_id, r.kept) for r in near_text.near_text_groups(frame(spark, texts)).collect()}
    assert rows == {0: (0, True), 1: (0, False), 2: (0, False), 3: (3, True), 4: (4, True), 5: (5, True), 6: (5, False), 7: (7, True), 8: (7, False), 9: (9, True)}


def test_draws_agree_as_often_as_sets_are_alike():
    ids = np.arange(1, 301, dtype=np.uint64) * np.uint64(7919)
    both = np.concatenate([ids[:200], ids[100:]])
    codes = near_text.draws(both, np.ones(400), np.array([0, 200, 400]), 2000)
    assert (codes[0] == codes[1]).mean() == pytest.approx(1 / 3, abs=0.04)


def expected_rest(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    for b in raw:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        yield bytes(x for x, g in zip(b, gone) if not g), sum(gone)


def test_repeated_strings_match_brute_force(spark):
    shared = words(5, 60)
    texts = [words(6, 80) + shared + words(7, 30), shared + words(8, 50), words(9, 100), "ab" * 300, words(9, 100), "é" * 250, *ODD]
    # read the same stored rows in every pass
    rows = frame(spark, texts)
    got = {r.doc_id: (bytes(r.rest), r.n_removed) for r in repeats.without_repeats(rows, ["doc_id"]).collect()}
    assert [got[i] for i in range(len(texts))] == list(expected_rest(texts, 200))
    whole = repeats.without_repeats(rows, ["doc_id"], characters=True).collect()
    assert all(bytes(r.rest).decode() is not None for r in whole)


def test_likelihood_matches_a_plain_count(spark):
    train = [words(i, 50, 40) for i in range(20)] + [None, "The THE the"]
    scored = [words(99, 30, 60), "", None, "never seen"]
    rows = ngrams.score(frame(spark, scored), ngrams.train(frame(spark, train)), ["doc_id"]).orderBy("doc_id").collect()
    tokens = [[w.lower() for w in (t or "").split()] + ["</s>"] for t in train]
    one = collections.Counter(w for t in tokens for w in t)
    two = collections.Counter(p for t in tokens for p in zip(["<s>", *t], t))
    steps = lambda c: ngrams.discounts([sum(v == k for v in c.values()) for k in (1, 2, 3, 4)])
    before = collections.Counter(w for _, w in two)
    cut, word_cut = steps(two), steps(before)
    total, given = collections.Counter(), collections.Counter()
    for (u, _), n in two.items():
        total[u] += n
        given[u] += cut[min(n, 3)]
    even = sum(word_cut[min(n, 3)] for n in before.values()) / len(two) / (len(one) + 1)
    for row, text in zip(rows, scored):
        t = [*(text or "").split(), "</s>"]
        score = base = 0.0
        for u, w in zip(["<s>", *t], t):
            low = max(before[w] - word_cut[min(before[w], 3)], 0) / len(two) + even
            score += np.log10((max(two[u, w] - cut[min(two[u, w], 3)], 0) + given[u] * low) / total[u] if total[u] else low)
            base += np.log10((one[w] + 0.1) / (one.total() + 0.1 * (len(one) + 1)))
        assert (row.n_tokens, row.n_known) == (len(t), sum(one[w] > 0 for w in t))
        assert (row.score, row.base_score) == (pytest.approx(score), pytest.approx(base))


def test_records_hold_the_library_ids(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*ODD, words(1, 300), *joined_oddly(1, 3000)]
    start, want = 0, []
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert sorted(map(tuple, records.record_checksums(frame(spark, texts), path).collect())) == want


def test_damaged_record_is_noticed():
    data = bytearray(records.framed(b"some payload"))
    assert bytes(records.unframed(memoryview(data), 0)) == b"some payload"
    data[15] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        records.unframed(memoryview(data), 0)


def test_pieces_match_the_library_and_come_back(spark, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*ODD, "Hello.\r\nWorld", *joined_oddly(2, 3000)]
    ids = {r.doc_id: list(r.ids) for r in pieces.encode_pieces(frame(spark, texts), path, ["doc_id"]).collect()}
    assert ids == {i: library.encode(t or "") for i, t in enumerate(texts)}
    encoded = pieces.encode_pieces(frame(spark, ODD), path, ["doc_id"])
    texts = {r.doc_id: r.text for r in pieces.decode_pieces(encoded, path, ["doc_id"]).collect()}
    assert texts == {i: t or "" for i, t in enumerate(ODD)}


def test_languages_of_words_and_texts(spark):
    said = {"en": "the quick brown fox jumps over the lazy dog and thinks of the weather", "de": "der schnelle braune fuchs springt über den faulen hund und denkt nach", "ru": "быстрая коричневая лиса прыгает через ленивую собаку"}
    rows = [(i, " ".join(random.Random(i).sample(t.split(), 7)), lang) for i, (lang, t) in enumerate(list(said.items()) * 30)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = said["en"] + " " + said["de"] + " " + said["ru"]
    signs = ["3 × 4 = 12", "٣٤ ÷ ٢", "。、「」", "𝟛 ☃"]
    texts = ["the lazy dog jumps over the weather", "собака", "123 !?", None, "", mixed, *signs]
    got = {r.doc_id: r for r in language.label_languages(frame(spark, texts), model, ["doc_id"]).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["en", "ru", "und", "und", "und"]
    assert [s.lang for s in got[5].spans] == ["en", "de", "ru"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {(got[6 + i].lang_pred, got[6 + i].score) for i in range(len(signs))} == {("und", 0.0)}


def test_rare_languages_are_learned_beside_common_ones(spark):
    said = {"en": "the quick brown fox jumps over the lazy dog and thinks of the weather", "de": "der schnelle braune fuchs springt über den faulen hund und denkt nach"}
    rows = [(" ".join(random.Random(i).sample(said[lang].split(), 9)), lang) for i, lang in enumerate(["en"] * 2000 + ["de"] * 3)]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"), most=100)
    got = language.label_languages(frame(spark, ["der faule hund springt", "the lazy dog jumps"]), model, ["doc_id"]).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {0: "de", 1: "en"}


def test_grades_rank_unseen_texts(spark):
    rows = [(words(i, 40) + ["", " dull", " fine"][i % 3], i % 3) for i in range(300)]
    model = quality.learn(spark.createDataFrame(rows, "text string, grade int"), 3)
    unseen = [words(1000 + i, 40) + ["", " dull", " fine"][i % 3] for i in range(90)] + [None, ""]
    got = {r.doc_id: r for r in quality.grade_texts(frame(spark, unseen), model, ["doc_id"], least=2).collect()}
    means = [np.mean([got[i].expected_grade for i in range(k, 90, 3)]) for k in range(3)]
    assert means[0] < means[1] < means[2] and len(got) == 92


def test_mix_meets_targets(spark):
    rows = [(i, words(i, 10 + i % 7), None if i % 9 == 8 else f"s{i % 4 if i % 50 else 4}") for i in range(400)] + [(400, None, "s1"), (401, "", "empty")]
    plan = mixing.mixing_plan(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = plan.collect()
    total = sum(r.size for r in got)
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == round(target) and target <= 3 * own[0].source_size
    assert all(r.taken <= 3 * r.size for r in got)
    times = [r.position for r in got if r.position is not None]
    assert times == sorted(times) and plan.collect() == got


def test_similar_sets_share_one_of_their_rarest_shingles():
    r = np.random.default_rng(4)
    counts = r.integers(0, 9, near_text.COUNTERS)
    for _ in range(300):
        ids = r.choice(1 << 30, 130, replace=False).astype(np.uint64)
        n = r.integers(5, 100)
        sets = [np.sort(r.permutation(np.r_[ids[: n - n // 12], ids[100 + 15 * k :][: r.integers(0, 1 + n // 10)]])) for k in (0, 1)]
        sizes = [{int(i): w for i, w in zip(x, r.choice([1.0, 1.0, 1.0, 2.0], len(x)))} for x in sets]
        shared = sum(min(w, sizes[1].get(i, 0)) for i, w in sizes[0].items())
        alike = shared / (sum(sizes[0].values()) + sum(sizes[1].values()) - shared) >= 0.8
        total = sum(sizes[0].values()) + sum(sizes[1].values())
        (x, left), (y, left_y) = (near_text.rarest(x, np.array([z[int(i)] for i in x]), counts, 0.8) for x, z in zip(sets, sizes))
        _, i, j = np.intersect1d(x, y, return_indices=True)
        assert not alike or (np.minimum(left[i], left_y[j]) >= total * 0.8 / 1.8 * (1 - 1e-9)).any()


def test_near_texts_find_links_among_texts_that_miss_the_first(spark):
    base = words(40, 100, 5000).split()
    texts = []
    for i in range(120):
        own = list(base)
        for k in (i, i + 31, i + 67):
            own[k % 100] = f"own{i}-{k}"
        texts.append(" ".join(own))
    texts += [t + " more" for t in texts[50:60]]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    plain = near_text.NearText(idf_share=0, bands=24)
    got = {r.doc_id: r.group_id for r in near_text.near_text_groups(frame(spark, texts), plain).collect()}
    assert [got[i] for i in range(len(texts))] == root and len(set(root)) > 1
