"""The corpus operators applied to the stored tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm import archives, contamination, context_tree, embeddings, language, packing, phrases, quality, sharding, simhash, substrings, surrogates
from turnout.llm.common import checkpointed
from turnout.session import work_path
from turnout.sources.tables import read_table


def fold(folds: int) -> Column:
    """A fixed fold of each document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def simhash_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates it belongs to."""
    return simhash.simhash_groups(read_table(spark, base, "documents"), shingle=4, max_distance=4)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality score of every document; fold 2 of 4 is held out of training."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    scored = quality.score_quality(docs.select("doc_id", "text"), quality.fit_quality(docs, labels.where(fold(4) != 2)))
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """What every document shares with the benchmark, in windows of 13 words."""
    found = contamination.find_overlaps(read_table(spark, base, "documents").select("doc_id", "text"), read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        contamination.contaminated("overlap").alias("contaminated"),
    )


def anonymised_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its personal data replaced, and the number of values replaced by kind."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogates.session_key(spark))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents cut and packed into sequences of at most 1024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(read_table(spark, base, "documents"), ranks, length=1024)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats passages of 13 words or more from earlier documents."""
    found = substrings.remove_repeats(read_table(spark, base, "documents"), window=13)
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def vector_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every vector with its number of close vectors of the same label and the group they form."""
    return embeddings.near_vectors(read_table(spark, base, "embeddings"), min_cosine=0.93)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, copies of a text together."""
    return sharding.shard_documents(read_table(spark, base, "documents"), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """The records of the stored pages, written to web archives and read back from them."""
    path = work_path(spark, "archives")
    archives.write_archives(read_table(spark, base, "pages"), path, revisit_from=1000)
    page = F.regexp_extract("record_id", r"(-?\d+)$", 1).try_cast("long").alias("page_id")
    stored = F.regexp_extract("refers_to", r"(-?\d+)$", 1).try_cast("long").alias("refers_to")
    records = checkpointed(
        archives.read_archives(spark, path).select(page, F.octet_length("payload").cast("long").alias("bytes"), "digest", "record_type", stored)
    )
    full = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(F.max("bytes").alias("full"))
    return records.join(full, "refers_to", "left").select(
        "page_id", F.coalesce("full", "bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )


def document_language(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document; fold 1 of 3 is held out of training."""
    docs = read_table(spark, base, "documents")
    found = language.predict_language(docs.select("doc_id", "text"), language.fit_languages(docs.where(fold(3) != 1)))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def text_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """How probable every document is under a model of bytes, beside one of words; fold 2 of 7 is held out of training."""
    scored = context_tree.score_texts(read_table(spark, base, "documents"), fold(7) != 2)
    return scored.select(
        "doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes"
    )


def fixed_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The best 2,000 phrases of each language that occur 30 times and more."""
    return phrases.mine_phrases(read_table(spark, base, "documents"), min_count=30, first=2000)
