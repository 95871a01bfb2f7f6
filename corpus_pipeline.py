"""Prepare the documents of a corpus for training: five stages, each reading what the one before has kept.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. All but the last return
the columns of `documents`. Documents are known by their id: the first stage drops those
without one, whatever their text, as nothing could tell them apart later.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.byte_bpe import encode_texts
from cartcast.llm.decontamination import find_leaks
from cartcast.llm.language_id import language_finder, language_profiles
from cartcast.llm.line_dedup import drop_boilerplate
from cartcast.llm.minhash_dedup import near_duplicates
from cartcast.llm.queries import rank_file, read_table
from cartcast.sources.snapshots import workspace_dir

#: Texts in one of the learnt languages score above 0.4, those in an unknown script about 0.
LEAST_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is near one of the labelled languages: those without a letter or in an unknown script go, and those without an id."""
    language = language_finder(language_profiles(docs))(F.col("text"))
    return docs.where("doc_id IS NOT NULL").where(language["score"] >= LEAST_LANGUAGE_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the boilerplate lines of their source; n_chars follows the text."""
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}  # free of the columns that the operator adds
    cleaned = drop_boilerplate(docs.toDF(*names.values()), names["source"], names["text"])
    return cleaned.select(*names.values()).toDF(*names).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones; those without an id go."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return docs.join(find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id"), "doc_id", "left_anti")


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back: doc_id, ids, n_tokens, round_trip."""
    checked = encode_texts(docs, rank_file(), decoded=True).select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded"))
    texts = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("original"))
    return checked.join(texts, "doc_id").select("doc_id", "ids", F.size("ids").alias("n_tokens"), (F.col("decoded") == F.col("original")).alias("round_trip"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("minhash_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each stored in the cluster's shared folder."""
    folder, docs = workspace_dir(spark, f"corpus-{uuid.uuid4().hex}"), read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
