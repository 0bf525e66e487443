"""Each operator applied to its whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwake.llm import contamination, language, mixing, near_text, near_vectors, ngrams, pieces, pivots, quality, ranking, records, repeats
from shipwake.llm.store import share_package
from shipwake.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table, with this package ready for use in tasks over it."""
    share_package(spark)
    return read_table(spark, data_dir, name)


def fold(n: int):
    """Remainder of a document's checksum, which deals documents into n folds."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % n


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicate documents that each document belongs to, and whether it is the one to keep."""
    return near_text.near_text_groups(table(spark, data_dir, "documents"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under a word model that has seen nine documents in ten."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", fold(10) == 0)
    model = ngrams.train(docs.filter("not held_out"))
    return ngrams.score(docs, model, ["doc_id", "held_out"])


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur again anywhere."""
    rest = repeats.without_repeats(table(spark, data_dir, "documents"), ["doc_id"])
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every document's token ids, read back from binary record files."""
    return records.record_checksums(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked against the SentencePiece library and decoded again."""
    return pieces.encode_pieces(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), ["doc_id"], check=True)


def text_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good; documents that are likely good are kept."""
    docs, labels = (table(spark, data_dir, x) for x in ("documents", "labels"))
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = quality.learn(docs.join(labels.select("doc_id", grade.alias("grade")), "doc_id"), grades=3)
    return quality.grade_texts(docs, model, ["doc_id"], least=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a training mix with set source weights takes of every document, in training order."""
    plan = mixing.mixing_plan(table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "position")


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", fold(4) == 2)
    model = language.learn(docs.filter("not held_out"))
    return language.label_languages(docs, model, ["doc_id", "held_out"])


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near-duplicates of every embedding, the group they connect it to, and whether it is the one to keep."""
    groups = near_vectors.near_vector_groups(embeddings(spark, data_dir))
    return groups.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    vectors = embeddings(spark, data_dir)
    found = pivots.nearest(vectors, vectors.filter("id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document belong to passages of benchmark items, and which items these are."""
    docs, items = (table(spark, data_dir, x) for x in ("documents", "benchmark"))
    found = contamination.contaminated_texts(docs, items, ["doc_id"])
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match the words of every benchmark item best."""
    docs, items = (table(spark, data_dir, x) for x in ("documents", "benchmark"))
    return ranking.ranked_documents(docs, items)
