"""Ready-to-run corpus jobs over a data folder.

Each function takes a SparkSession and a folder holding the tables `documents`,
`embeddings`, `pages`, `benchmark`, `labels` and `conversations` as Parquet, runs one operator of
this package over the whole table it is meant for and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.byte_bpe import encode_texts
from cartcast.llm.chat_format import learnt_text, read_turns
from cartcast.llm.decontamination import find_leaks
from cartcast.llm.embedding_dedup import near_duplicate_vectors
from cartcast.llm.interpolated_lm import score_texts
from cartcast.llm.language_id import identify_languages, language_profiles
from cartcast.llm.line_dedup import drop_boilerplate
from cartcast.llm.minhash_dedup import near_duplicates
from cartcast.llm.repeated_spans import remove_repeated_spans
from cartcast.llm.source_divergence import audit_sources
from cartcast.llm.spelling_variants import LEAST_COUNT, group_variants, word_counts
from cartcast.llm.toxicity import fit_toxicity, score_toxicity
from cartcast.llm.url_rules import UrlRule, judge_urls

URL_RULES = (UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/"))
#: One in this many words of a document is misspelt on purpose before variants are grouped.
MISSPELT_ONE_IN = 31
TOXIC_FROM = 0.3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rank_file() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row falls into one of `folds` equal parts, dealt out by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by profiles learnt from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language_profiles(docs.where(~in_fold("doc_id", 5, 0)))
    found = identify_languages(docs, profiles)
    return found.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on over a twentieth of its pages."""
    return drop_boilerplate(read_table(spark, data_dir, "documents")).select("doc_id", "source", "n_lines", "n_dropped", "text")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL under URL_RULES."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    both = encode_texts(read_table(spark, data_dir, "documents"), rank_file(), decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from the formatted text and its loss mask."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = formatted.select("conv_id", turns.alias("turns"), learnt_text(F.col("segments")).alias("learnt"), F.length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their pairs of adjacent words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it stands."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and digests of all documents without the strings of 200 bytes that occur twice or more."""
    found = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    scored = score_texts(read_table(spark, data_dir, "documents"), ~in_fold("doc_id", 7, 2))
    return scored.select("doc_id", in_fold("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents, some misspelt at a known rate, with the frequent spelling that each is a variant of."""
    counts = word_counts(read_table(spark, data_dir, "documents"), drop_one_in=MISSPELT_ONE_IN)
    return group_variants(counts.where(F.col("n") >= LEAST_COUNT)).select("word", "form", "root", "n", "n_near", "form_n")


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that every document is toxic, by a model learnt from three quarters of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = in_fold("doc_id", 4, 2)
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of each source lie from those of its language and of the language's other sources."""
    return audit_sources(read_table(spark, data_dir, "documents"))
