"""Near-duplicate documents by SimHash, found through a table of distances to reference fingerprints.

A fingerprint has 64 bits.  Its row in the table holds its Hamming distances to several reference
fingerprints, each distance split over six blocks of the bits.  Two fingerprints that differ in at
most ``d`` bits cannot differ by more than ``d`` in any distance, and when ``d`` is four, at least
two of the six blocks are free of differences, so all distances of those two blocks agree.  Rows are
therefore brought together by the distances of every two blocks, pairs whose largest difference of
distances exceeds ``d`` are discarded, and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.common import checkpointed, fresh, word_blocks
from turnout.llm.graph import connected_components, pair_cells

BITS = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text: each bit is the majority of that bit over the hashes of its shingles."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    ones, n, tail = np.zeros(BITS, np.int64), 0, []
    for block in word_blocks(data):
        words = tail + block
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), np.uint64)
        for i in range(0, len(hashes), 1 << 15):
            part = hashes[i : i + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
        tail = words[-(shingle - 1) :] if shingle > 1 else []
    if not n and tail:
        return xxhash.xxh64_intdigest(b" ".join(tail), 42)
    return sum(1 << i for i in np.flatnonzero(2 * ones > n).tolist())


def references(count: int = 8, seed: int = 11) -> np.ndarray:
    """The reference fingerprints: random, and the same in every run."""
    return np.random.default_rng(seed).integers(0, (1 << BITS) - 1, count, dtype=np.uint64, endpoint=True)


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def block_keys(print_: Column, max_distance: int) -> Column:
    """Join keys of a fingerprint: its distances to the references over all blocks of a combination.

    With two blocks more than the allowed distance, any near fingerprint shares one combination of two.
    """
    blocks = max_distance + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    rows = [[F.bit_count(print_.bitwiseXOR(F.lit(signed(int(r)))).bitwiseAND(F.lit(signed(m)))) for r in references()] for m in masks]
    return F.array(*(F.xxhash64(F.lit(i), *rows[a], *rows[b]) for i, (a, b) in enumerate(combinations(range(blocks), 2))))


def reachable(prints: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Groups of positions whose fingerprints are linked directly or through others.

    Searches outwards and compares only with what has not been reached yet: a dense group is
    settled in a few steps and never expanded into all its pairs.
    """
    table = np.bitwise_count(prints[:, None] ^ references()[None, :]).astype(np.int8)
    rest = np.arange(len(prints))
    while len(rest) > 1:
        group, front, rest = [rest[:1]], rest[:1], rest[1:]
        while len(front) and len(rest):
            now, front = front[: max(1, (1 << 20) // len(rest))], front[max(1, (1 << 20) // len(rest)) :]
            near = np.ones((len(now), len(rest)), bool)
            for column in table.T:
                near &= np.abs(column[now][:, None] - column[rest][None, :]) <= max_distance
            i, j = np.nonzero(near)
            found = np.zeros(len(rest), bool)
            found[j[np.bitwise_count(prints[now[i]] ^ prints[rest[j]]) <= max_distance]] = True
            group.append(rest[found])
            front, rest = np.concatenate([front, rest[found]]), rest[~found]
        yield np.concatenate(group)


def simhash_groups(docs: DataFrame, shingle: int = 4, max_distance: int = 4, cell_rows: int = 50_000) -> DataFrame:
    """Group documents whose fingerprints differ in few bits, directly or through others.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input row:
    ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` of its
    group.  A null or empty text has fingerprint zero and is linked like any other; a text of fewer
    words than a shingle is one shingle.  Rows without ``doc_id`` lend their group no name.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([signed(fingerprint(t, shingle)) for t in texts], dtype="int64")

    prints = checkpointed(docs.select("doc_id", simhash("text").alias("print")))
    distinct = checkpointed(prints.groupBy("print").agg(F.min("doc_id").alias("id")).where("id is not null"))
    rows = distinct.select("id", F.explode(block_keys(F.col("print"), max_distance)).alias("key"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                members = [*left, *right]
                bits = np.array([m["print"] for m in members], np.int64).view(np.uint64)
                ids = np.array([m["id"] for m in members], np.int64)
                ends += [(ids[group].min(), i) for group in reachable(bits, max_distance) if len(group) > 1 for i in ids[group]]
            yield pd.DataFrame(ends, columns=["a", "b"], dtype="int64")

    found = pair_cells(rows, cell_rows, distinct).mapInPandas(links, "a long, b long")
    groups = connected_components(found)
    named = distinct.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("print").alias("_print"), F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, F.col("print") == F.col("_print"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_distance: int = 4, broadcast_rows: int = 1_000_000) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest ``doc_id``, with all its columns.

    Different texts that share a ``doc_id``, or have none, are told apart; of rows that repeat both one
    stays.  Texts are not shuffled: only keys are grouped, and the keys to drop are sent to the texts
    while there are ``broadcast_rows`` at most, else joined.
    """
    key = F.xxhash64("doc_id", F.lit("/"), "text")
    groups = simhash_groups(docs.select(key.alias("doc_id"), "text"), shingle, max_distance)
    names = docs.select("doc_id", key.alias("row")).groupBy("row").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"))
    rows = checkpointed(names.join(groups.select(F.col("doc_id").alias("row"), "component_id").distinct(), "row"))
    first = rows.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    listed = checkpointed(
        rows.join(first, "component_id").select("row", (F.col("row") != F.col("first.row")).alias("drop"), "n").where("drop or n > 1")
    )
    own, drop = fresh(docs, "_row"), fresh(docs, "_drop")
    marks = listed.select(F.col("row").alias(own), F.col("drop").alias(drop))
    marked = docs.withColumn(own, key).join(F.broadcast(marks) if listed.count() <= broadcast_rows else marks, own, "left")
    once = marked.where(F.col(drop).isNull())
    if listed.where("not drop").isEmpty():
        return once.select(*docs.columns)
    return once.union(marked.where(~F.col(drop)).dropDuplicates([own])).select(*docs.columns)
