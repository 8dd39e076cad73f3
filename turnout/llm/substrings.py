"""Passages that repeat across documents, removed from all but the first.

Seed and extend: of every window of words the smallest hash of a few words in a row is its anchor, so
equal windows have equal anchors, and about one word in five is one.  Documents are joined on their
anchors.  Anchors that more than one document holds are extended both ways to all windows of full
length around them; windows that an earlier document holds too are joined to maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.common import word_blocks

SEED = 5
ODD = np.uint64(0x9E3779B97F4A7C15)
NO_ID = -(1 << 63)  # stands for a null doc_id


@lru_cache(1 << 17)
def word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


def encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def word_hashes(text: str | None) -> np.ndarray:
    parts = [np.fromiter(map(word_hash, words), np.uint64, len(words)) for words in word_blocks(encoded(text))]
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    count, factor = max(0, len(hashes) - size + 1), np.uint64(1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total += hashes[i : i + count] * factor
        factor *= ODD
    return (total ^ total >> np.uint64(32)) * ODD


def anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """Where the anchor of each window starts: at its first run of words with the smallest hash."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(runs(hashes, SEED), window - SEED + 1)
    return views.argmin(axis=1) + np.arange(len(views))


def gathered(rows: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """Rows ``(doc_id, text_id, keys, positions)`` as a table, sorted by key and document."""
    sizes = [len(r[2]) for r in rows]
    table = {
        "doc_id": np.repeat(np.array([r[0] for r in rows], np.int64), sizes),
        "text_id": np.repeat(np.array([r[1] for r in rows], np.int64), sizes),
        "key": np.concatenate([np.zeros(0, np.uint64), *(r[2] for r in rows)]).view(np.int64),
        "at": np.concatenate([np.zeros(0, np.int64), *(r[3] for r in rows)]),
    }
    order = np.lexsort((table["doc_id"], table["key"]))
    return pd.DataFrame({k: v[order] for k, v in table.items()})


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word inside a run of ``window`` words that also starts in a document of smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``text`` (the kept words, joined by one blank),
    ``n_words``, ``n_removed`` and ``kept_sha256`` of the text.  Null texts have no words.  Rows
    without ``doc_id`` stay whole and count for no other.  Rows that repeat a ``doc_id`` are judged
    each by its own text.

    What one task already sees repeated is not sent to the joins again, so a passage that many
    documents share adds a row or two for each batch of documents and no task gathers all of it.
    """
    # Ids that can't be null keep Spark from filtering each use of this table apart: one shuffle serves all three.
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    texts = docs.select(doc_id, "text", F.xxhash64("text").alias("text_id")).repartition("doc_id", "text_id")
    content = ["text_id", F.crc32(F.col("text").cast("binary")).alias("crc"), F.octet_length("text").alias("size")]
    own = docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("text_id"), *content[1:])
    first = own.groupBy("text_id", "crc", "size").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = own.join(first, ["text_id", "crc", "size"]).where("first < doc_id").select("doc_id", "text_id", F.lit(True).alias("copy")).distinct()

    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text_id, text, copy in zip(batch["doc_id"], batch["text_id"], batch["text"], batch["copy"], strict=True):
                hashes = word_hashes(None if copy is True or doc == NO_ID else text)
                at = np.unique(anchors(hashes, window))
                rows.append((doc, text_id, runs(hashes, SEED)[at] if len(at) else np.zeros(0, np.uint64), at))
            table = gathered(rows)
            group = table.groupby("key", sort=False)["doc_id"]
            low, high = group.transform("first"), group.transform("last")
            ends = ~table["key"].duplicated() | ~table["key"].duplicated(keep="last")
            yield table.assign(known=(low < high) & ~ends)

    def extended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text_id, text, shared in zip(batch["doc_id"], batch["text_id"], batch["text"], batch["shared"], strict=True):
                hashes = word_hashes(text)
                at = np.flatnonzero(np.isin(anchors(hashes, window), shared))
                rows.append((doc, text_id, runs(hashes, window)[at], at))
            table = gathered(rows)
            yield table.assign(known=table.groupby("key", sort=False)["doc_id"].transform("first") < table["doc_id"])

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, starts, copy in zip(batch["doc_id"], batch["text"], batch["starts"], batch["copy"], strict=True):
                words = [w for block in word_blocks(encoded(text)) for w in block]
                n = len(words)
                if copy is True and n >= window:
                    words = []
                elif starts is not None and len(starts):
                    change = np.zeros(n + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:n]) == 0)]
                new = b" ".join(words)
                rows.append((None if doc == NO_ID else doc, new.decode("utf-8", "replace"), n, n - len(words), hashlib.sha256(new).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "n_words", "n_removed", "kept_sha256"]).astype({"doc_id": "Int64"})

    row = "doc_id long, text_id long, key long, at long, known boolean"
    same = Window.partitionBy(F.when(F.col("known"), F.xxhash64("doc_id", "at")).otherwise(F.col("key")), "known")
    ids = ["doc_id", "text_id"]
    shared = (
        texts.join(copies, ids, "left")
        .mapInPandas(seeds, row)
        .withColumns({"low": F.min("doc_id").over(same), "high": F.max("doc_id").over(same)})
        .where("known or low < high")
        .groupBy(*ids)
        .agg(F.collect_list("at").alias("shared"))
    )
    starts = (
        texts.join(shared, ids)
        .mapInPandas(extended, row)
        .withColumn("low", F.min("doc_id").over(same))
        .where("known or low < doc_id")
        .groupBy(*ids)
        .agg(F.collect_list("at").alias("starts"))
    )
    found = starts.withColumn("copy", F.lit(False)).unionByName(copies, allowMissingColumns=True)
    return texts.join(found, ids, "left").mapInPandas(
        kept, "doc_id long, text string, n_words long, n_removed long, kept_sha256 string"
    )
