"""From raw documents to token ids in training order.

Each stage takes all that the one before it kept. Stages work on a table
with the columns of documents, whatever further columns it has, and all but
the last return the same columns.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwake.llm import language, mixing, near_text, pieces, repeats
from shipwake.llm.store import share_package, stored

ROWS = 1000  # texts that Spark hands to a Python worker at once; more take memory in every stage


def own_names(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """The table with columns under names that no operator uses, and its text once more as `text`."""
    own = [f"own{i}" for i in range(len(docs.columns))]
    return docs.toDF(*own).withColumn("text", F.col(own[docs.columns.index("text")])), own


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in some language, each with its language named; those without text or letters go.

    A document without a `lang` gets the one that its text is written in, as
    learned from the others; it stays null if no row names a language.
    """
    share_package(spark, ROWS)
    model = language.learn(docs)
    rows, own = own_names(docs)
    labelled = language.label_languages(rows, model, own)
    found = F.col("lang_pred") != language.UNKNOWN
    if not model.names:
        found = F.col(own[docs.columns.index("text")]).rlike(r"\p{L}")
    named = F.coalesce(own[docs.columns.index("lang")], F.nullif("lang_pred", F.lit(language.UNKNOWN)))
    return labelled.filter(found).select(*((named if c == "lang" else F.col(o)).alias(c) for c, o in zip(docs.columns, own)))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; of rows with the same doc_id and text one stays.

    Without a doc_id, a document only goes if another such row has its text.
    """
    share_package(spark, ROWS)
    kept = near_text.near_text_groups(docs).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    rows, own = own_names(docs)
    doc_id = own[docs.columns.index("doc_id")]
    rows = rows.withColumn("text", F.md5("text")).join(kept, F.col(doc_id).eqNullSafe(F.col("kept_id")), "left_semi")
    return rows.dropDuplicates([doc_id, "text"]).select(*own).toDF(*docs.columns)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that also stand elsewhere; documents of which nothing is left go."""
    share_package(spark, ROWS)
    rows, own = own_names(docs)
    text = own[docs.columns.index("text")]
    rest = repeats.without_repeats(rows, [c for c in own if c != text], characters=True)

    def column(name: str, mine: str) -> Column:
        kept = F.decode("rest", "UTF-8")
        return (kept if name == "text" else F.length(kept) if name == "n_chars" else F.col(mine)).alias(name)

    return rest.filter(F.octet_length("rest") > 0).select(*(column(*x) for x in zip(docs.columns, own)))


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as often as their source's weight asks for."""
    return mixing.in_training_order(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    share_package(spark, ROWS)
    return pieces.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ["doc_id"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("repeated_strings", without_repeated_strings),
    ("source_mix", training_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each stage's result stored for the next."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
