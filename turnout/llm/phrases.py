"""Fixed phrases of each language, from a weighted graph of overlapping word sequences.

Three words in a row are a node and four an edge to the next node.  Only edges are counted, and the
shorter ends of pieces; a shorter phrase occurs as often as the edges and ends that start with it, which
is the flow through its node.  A node whose flow nearly all goes on along one edge is no phrase of its
own, so a path without branches is left with its longest phrases.

Most word sequences are rare.  A first pass over the texts counts pairs of words and marks the frequent
ones in a table of fixed size; paths are cut wherever a pair can't be frequent, since no wanted phrase
goes across.  The table can let rare pairs pass but never loses a frequent one, so counts stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.common import checkpointed

LONGEST = 4
PIECE_ENDS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)  # with the full stop itself
ODD = np.uint64(0x9E3779B97F4A7C15)


def runs(batch: pd.DataFrame, size: int = 1 << 19) -> Iterator[tuple[str, list[bytes], np.ndarray, int]]:
    """The words of the texts of each language, in runs of about ``size``.

    Yields the language, its words with a full stop after each piece, their hashes (0 for a full stop)
    and from how many of them phrases start; the others come again with the next run.
    """
    for lang, texts in batch.groupby("lang")["text"]:
        words, seed = [], xxhash.xxh32_intdigest(lang.encode())

        def hashed() -> np.ndarray:
            found = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(seed)), np.uint64, len(words))
            found[found == xxhash.xxh64_intdigest(b".", seed)] = 0
            return found

        for text in texts:
            data = (text or "").encode("utf-8", "surrogatepass").lower().translate(PIECE_ENDS)
            start = 0
            while start < len(data):  # a very long text is taken in parts that end with a piece or a word
                end = data.find(b" ", start + (size << 3))
                end = len(data) if end < 0 else end
                words += data[start:end].replace(b".", b" . ").split()
                start = end
                if len(words) > size:
                    yield lang, words, hashed(), len(words) - LONGEST + 1
                    words = words[1 - LONGEST :]
            words.append(b".")
        yield lang, words, hashed(), len(words)


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each word with the next; 0 where a piece ends."""
    mixed = (words[:-1] * ODD ^ words[:-1] >> np.uint64(29)) + words[1:]
    mixed = (mixed ^ mixed >> np.uint64(32)) * ODD | np.uint64(1)
    return np.where((words[:-1] > 0) & (words[1:] > 0), mixed, np.uint64(0))


def frequent_pairs(texts: DataFrame, min_count: int, bits: int) -> np.ndarray:
    """A table of ``2 ** bits`` bits that has the bit of every pair of words of ``min_count`` occurrences and more."""

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, _, words, starts in runs(batch):
                found = np.sort(pair_hashes(words)[:starts])
                found = found[np.searchsorted(found, 1) :]
                first = np.flatnonzero(np.diff(found, prepend=np.uint64(0)))
                yield pd.DataFrame({"pair": found[first].view(np.int64), "n": np.diff(first, append=len(found))})

    counts = texts.mapInPandas(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") >= min_count).select(F.shiftrightunsigned("pair", 64 - bits).alias("bit"))
    marks = frequent.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("mark"))
    found, table = marks.toPandas(), np.zeros(1 << bits - 6, np.uint64)
    table[found["at"].to_numpy(np.int64)] = found["mark"].to_numpy(np.int64).view(np.uint64)
    return table


def edges(words: list[bytes], hashes: np.ndarray, starts: int, table: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The distinct paths of up to four words from the first ``starts`` words, and how often each occurs."""
    pairs = pair_hashes(hashes)
    bit = pairs >> np.uint64(64 - 6 - int(len(table)).bit_length() + 1)
    goes_on = (pairs > 0) & (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
    goes_on = np.concatenate([goes_on, np.zeros(LONGEST, bool)])
    ids = np.unique(hashes, return_inverse=True)[1] + 1
    ids = np.concatenate([ids, np.zeros(LONGEST, ids.dtype)])
    path, inside, length = np.zeros(starts, np.int64), np.ones(starts, bool), np.zeros(starts, np.int64)
    for i in range(LONGEST):  # number the distinct paths of one more word each time
        length += inside
        path = np.unique(path << 32 | np.where(inside, ids[i : i + starts], 0), return_inverse=True)[1]
        inside = inside & goes_on[i : i + starts]
    own = np.flatnonzero(hashes[:starts] > 0)
    _, first, count = np.unique(path[own], return_index=True, return_counts=True)
    return [b" ".join(words[i : i + length[i]]) for i in own[first].tolist()], count


def part(phrase: str, first: Column | int, length: Column | int) -> Column:
    """So many words of a phrase, given as a list, joined by blanks."""
    return F.array_join(F.slice(phrase, first, length), " ")


def mine_phrases(docs: DataFrame, min_count: int = 30, contained: int = 80, first: int = 2000, table_bits: int = 27) -> DataFrame:
    """The phrases of two to four words that hold together best, for each ``lang``.

    Takes ``lang`` (null: ``und``) and ``text`` (null: empty).  Upper-case ASCII letters count as
    lower-case ones; pieces end at ``.,;:!?`` and line ends, words at blanks and tabs.  A phrase occurs
    ``a`` times, at least ``min_count``.  Cut after any word, its parts occur ``l`` and ``r`` times, and
    the cut scores ``floor(2000000 * a / (l + r))``; the lowest cut counts, ties to the earliest.  A
    phrase is left out if a longer one that holds it occurs at least ``contained`` per cent as often.

    Returns for each language the ``first`` phrases by score, count and text: ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    table = frequent_pairs(texts, min_count, table_bits)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, words, hashes, starts in runs(batch):
                paths, count = edges(words, hashes, starts, table)
                if paths:
                    yield pd.DataFrame({"lang": lang, "path": [p.decode("utf-8", "replace") for p in paths], "n": count})

    paths = texts.mapInPandas(counted, "lang string, path string, n long").groupBy("lang", "path").agg(F.sum("n").alias("n"))
    ends = F.transform(F.sequence(F.lit(0), F.size("words")), lambda i: part("words", F.lit(1), i))
    flow = paths.withColumn("words", F.split("path", " ")).select("lang", F.explode(ends).alias("phrase"), "n")
    counts = checkpointed(flow.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("phrase") == "")))

    words = F.split("phrase", " ")
    found = counts.select("lang", "phrase", words.alias("words"), F.col("n").alias("a")).where(F.size("words") > 1)
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    cuts = found.select("*", cut).select("*", part("words", F.lit(1), F.col("k")).alias("left"), part("words", F.col("k") + 1, F.size("words")).alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)").alias("score")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score, "k", "l", "r")).alias("cut")
    )

    size = F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size")
    inner = found.where(F.size("words") > 2).select("lang", "words", "a", size)
    inner = inner.select("lang", "words", "a", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    held = inner.groupBy("lang", part("words", F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    covered = F.expr(f"100 * cast(longer as decimal(20, 0)) >= {int(contained)} * cast(a as decimal(20, 0))")
    kept = scored.join(held, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    total = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
