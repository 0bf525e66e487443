"""Stages of the corpus pipeline. All texts are made up."""

import collections
import random

import pytest
import sentencepiece

import corpus_pipeline


def test_texts_stay_without_known_languages(spark):
    texts = ["some words", "слова", "日本語", "1 + 1 = 2", " ", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


def test_language_is_named_where_it_is_missing(spark):
    said = {"en": "the quick brown fox jumps over the lazy dog", "de": "der schnelle braune fuchs springt über den faulen hund"}
    rows = [(i, said[lang], lang) for i, lang in enumerate(["en", "de"] * 20)]
    rows += [(100, "the lazy fox jumps", None), (101, "der faule fuchs springt", None), (102, "3 × 4", None), (103, "3 × 4", "en"), (104, None, "de")]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r.doc_id: r.lang for r in kept.collect() if r.doc_id >= 100} == {100: "en", 101: "de"}
    assert kept.count() == 42


SHAPE = "text string, doc_id long, source string, n_chars long, lang string, place string"


def documents(spark, texts, ids=None, sources=None):
    ids, sources = ids or range(len(texts)), sources or ["a"] * len(texts)
    return spark.createDataFrame([(t, i, s, len(t or ""), "en", "x") for t, i, s in zip(texts, ids, sources)], SHAPE)


def words(seed, n):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(500)}" for _ in range(n))


def test_one_of_each_group_of_near_duplicates_stays(spark):
    one, other, third, fourth = (words(i, 120) for i in range(4))
    near = one.replace(one.split()[60], "changed", 1)
    # rows without an id or under the same one are documents of their own, but for repeated rows
    docs = documents(spark, [one, near, other, other, third, fourth, fourth, None], [5, 3, 8, 8, None, None, None, 9])
    kept = corpus_pipeline.one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(3, near), (8, other), (0, third), (0, fourth), (9, "")])


def test_different_texts_under_one_id_stay(spark):
    texts = [words(7, 100), words(8, 100)]
    kept = corpus_pipeline.one_of_near_duplicates(spark, documents(spark, texts, [1, 1]), "")
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


def test_repeated_strings_go_and_the_rest_stays(spark, tmp_path):
    passage = words(1, 80)
    texts = [f"é{passage}ü one", f"before {passage}", "short", passage, None]
    documents(spark, texts).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    left = corpus_pipeline.without_repeated_strings(spark, docs, "")
    assert left.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in left.collect()} == {0: ("éü one", 6), 1: ("before ", 7), 2: ("short", 5)}


def test_mix_takes_sources_by_weight_with_or_without_ids(spark):
    texts = [words(i, 20) for i in range(300)]
    sources = ["a", "b", None] * 100
    docs = documents(spark, texts, [None if i % 2 else i // 4 for i in range(300)], sources)
    mixed = corpus_pipeline.training_mix(spark, docs, "")
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    taken = collections.Counter(r.source for r in rows)
    # weights 5, 2 and 1 over 300 documents, of which none is taken more than three times
    assert [taken[s] for s in ("a", "b", None)] == pytest.approx([187.5, 75, 37.5], abs=1)
    assert max(collections.Counter(r.text for r in rows).values()) <= 3
    assert [r.text for r in corpus_pipeline.training_mix(spark, docs.repartition(5), "").collect()] == [r.text for r in rows]


def test_token_ids_are_those_of_the_library(spark, tokenizers):
    texts = ["Hello.\r\nWorld", "two  words", "", None]
    model = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")
    got = {r.doc_id: list(r.ids) for r in corpus_pipeline.token_ids(spark, documents(spark, texts), "").collect()}
    assert got == {i: model.encode(t or "") for i, t in enumerate(texts)}
