"""From raw documents to training sequences: filter, deduplicate, decontaminate, anonymise and pack.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` of a folder of tables and
applies the stages in order.  Each stage is written out and read back, so a lost executor or a failed
stage costs only that stage's work.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm import contamination, packing, quality, simhash, surrogates
from turnout.llm.common import fresh
from turnout.session import work_path
from turnout.sources.tables import read_table


BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def modest_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python a thousand at a time, unless the session asks for another number than Spark's default.

    Workers stay alive from stage to stage and keep the memory of their largest batch.
    """
    if spark.conf.get(BATCH) == "10000":
        spark.conf.set(BATCH, "1000")


def retexted(before: DataFrame, after: DataFrame) -> DataFrame:
    """The columns of ``before``; ``n_chars`` follows the text where there is such a column."""
    if "n_chars" in before.columns:
        after = after.withColumn("n_chars", F.char_length("text").cast(before.schema["n_chars"].dataType))
    return after.select(*before.columns)


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, scores below 0.7."""
    modest_batches(spark)
    model = quality.fit_quality(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
    score = fresh(docs, "score")
    return quality.score_quality(docs, model, score).where(F.col(score) >= 0.7).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are within four bits."""
    modest_batches(spark)
    return simhash.keep_one_per_group(docs, shingle=4, max_distance=4)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop contaminated documents and cut shorter benchmark passages out of the others."""
    modest_batches(spark)
    overlap = fresh(docs, "overlap")
    return retexted(docs, contamination.remove_overlaps(docs, read_table(spark, base, "benchmark"), output=overlap))


def anonymise(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data by surrogates under the key in ``turnout.surrogate.secret``."""
    modest_batches(spark)
    found = fresh(docs, "personal")
    return retexted(docs, surrogates.replace_personal_data(docs, surrogates.session_key(spark), output=found))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1024 tokens."""
    modest_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), length=1024)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("benchmarks", remove_benchmarks),
    ("personal_data", anonymise),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces."""
    docs, out = read_table(spark, base, "documents"), work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
