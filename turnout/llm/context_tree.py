"""Probability of texts under a context tree learned from the corpus.

Every byte is predicted bit by bit from the bytes before it.  Each context of 0 to ``depth`` bytes has
its own Krichevsky-Trofimov estimate of a bit, and context-tree weighting mixes the estimates of all
depths by how well each has coded the training texts.  ``-score / log10(2)`` is the code length in bits.

The tree is never held in one place.  A key stands for a byte after its longest context, nearest byte
first, so a context's subtree lies together when keys are sorted.  Keys are counted over the corpus,
split by their two nearest bytes and weighted from the leaves up; only the nodes above, 65,280 at most,
pass through the driver.  Documents are dealt into chunks; a chunk asks once for every key it holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.common import word_blocks
from turnout.session import work_path

END = b"\xff"  # ends each text and fills the context before it; not a byte of UTF-8
UPPER = 2  # nearest bytes by which the tree is split


def lowered(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").lower()


def byte_keys(texts: Iterable[bytes], depth: int, size: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys of all bytes of the texts, in blocks of about ``size``: keys, where each piece starts, and its text's position.

    The end of a text is predicted like a byte.  The number of a piece fits into the bits that a key leaves free.
    """
    most = 1 << free_bits(depth)
    pieces, owners, total = [], [], 0

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        lengths = np.array([len(p) for p in pieces])
        starts = np.cumsum(lengths) - lengths
        keys = data[depth:].copy()
        for back in range(1, depth + 1):
            keys |= data[depth - back : len(data) - back] << 8 * (depth + 1 - back)
        own = np.ones(len(keys), bool)  # bytes that are only context of the next piece have no key
        own[(starts[1:, None] - depth + np.arange(depth)).ravel()] = False
        return keys[own], starts - depth * np.arange(len(starts)), np.array(owners)

    for i, text in enumerate(texts):
        text = END * depth + text + END
        for start in range(0, len(text) - depth, size):
            pieces.append(text[start : start + size + depth])
            owners.append(i)
            total += len(pieces[-1])
            if total >= size or len(pieces) == most:
                yield block()
                pieces, owners, total = [], [], 0
    if pieces:
        yield block()


def free_bits(depth: int) -> int:
    return 64 - 8 * (depth + 1)


def summed(keys: np.ndarray, starts: np.ndarray, known: np.ndarray, value: np.ndarray, depth: int) -> np.ndarray:
    """For each piece the sum of the values of its keys; ``known`` is sorted and holds them all.

    Keys are sorted together with the number of their piece, so each distinct one is looked up once.
    """
    free = np.uint64(free_bits(depth))
    piece = np.repeat(np.arange(len(starts), dtype=np.uint64), np.diff(starts, append=len(keys)))
    both = np.sort(keys.astype(np.uint64) << free | piece)
    key = (both >> free).astype(np.int64)
    first = np.flatnonzero(np.diff(key, prepend=-1))
    values = np.repeat(value[np.searchsorted(known, key[first])], np.diff(first, append=len(key)))
    return np.bincount((both & (np.uint64(1) << free) - np.uint64(1)).astype(np.int64), values, len(starts))


def word_keys(text: bytes) -> Iterator[np.ndarray]:
    """Keys of the words of a text and of its end: hashes, as negative numbers."""
    for words in chain(word_blocks(text), [[b""]]):
        yield np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64) | NEGATIVE


NEGATIVE = np.int64(-(1 << 63))


def tallied(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    key = np.concatenate([np.zeros(0, np.int64), *keys])
    order = np.argsort(key)
    key = key[order]  # one column at a time: these are the largest arrays of a task
    count = np.concatenate([np.zeros(0, np.int64), *counts])[order]
    first = np.flatnonzero(np.diff(key, prepend=key[:1] - 1))
    return key[first], np.add.reduceat(count, first) if len(first) else count


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], np.diff(first, append=len(keys))


def text_keys(texts: list[bytes], depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys of texts and how often each occurs, block by block."""
    for keys, _, _ in byte_keys(texts, depth, 1 << 19):
        yield distinct(keys)
    held, n = [], 0
    for text in texts:
        for keys in word_keys(text):
            held.append(keys)
            n += len(keys)
            if n > 1 << 20:
                yield distinct(np.concatenate(held))
                held, n = [], 0
    if held:
        yield distinct(np.concatenate(held))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for positive numbers, by Stirling's series eight steps further on."""
    y, product = x + 8, x.copy()
    for i in range(1, 8):
        product *= x + i
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + (1 / 12 - (1 / 360 - 1 / 1260 / y**2) / y**2) / y - np.log(product)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


@dataclass
class Nodes:
    """Contexts of one depth: counts of the next bit, and the share of their own estimate in the mixture."""

    zeros: np.ndarray
    ones: np.ndarray
    share: np.ndarray
    log_weighted: np.ndarray

    @classmethod
    def above(cls, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> Nodes:
        """Nodes over children of which ``below`` is the sum of weighted logarithms; none are below the leaves."""
        own = log_estimate(zeros, ones)
        if below is None:
            return cls(zeros, ones, np.ones(len(own)), own)
        weighted = np.logaddexp(own, below) - np.log(2)
        return cls(zeros, ones, np.exp(own - np.log(2) - weighted), weighted)

    def mixed(self, at: np.ndarray, bit: np.ndarray, deeper: np.ndarray) -> np.ndarray:
        """Probability of each bit at node ``at``, given that of the deeper contexts; NaN stands for never seen."""
        seen = self.zeros + self.ones
        one = ((self.ones + 0.5) / (seen + 1))[at]
        own, share = np.where(bit, one, 1 - one), self.share[at]
        both = np.where(np.isnan(deeper), own, share * own + (1 - share) * deeper)
        return np.where(seen[at] > 0, both, np.nan)


def subtrees(keys: np.ndarray, counts: np.ndarray, depth: int) -> Iterator[tuple]:
    """For each bit of the bytes, the contexts from the longest up to ``UPPER`` bytes over sorted keys.

    Yields the order of keys in which a node's keys lie together; their prefixes, bits and probabilities
    mixed so far, in that order; and the uppermost nodes, with the place where each starts.
    """
    symbols = keys & 255
    for i in range(8):
        prefix = (1 << i | symbols >> 8 - i).astype(np.uint8)
        order = np.argsort(prefix, kind="stable")
        key, prefix, bit, count = keys[order], prefix[order], (symbols[order] >> 7 - i & 1).astype(bool), counts[order].astype(float)
        step, mixed, nodes, before = np.diff(prefix, prepend=0) != 0, np.full(len(key), np.nan), None, None
        for length in range(depth, UPPER - 1, -1):
            new = step | (np.diff(key >> 8 * (depth + 1 - length), prepend=-1) != 0)
            starts, at = np.flatnonzero(new), np.cumsum(new) - 1
            below = None if nodes is None else np.add.reduceat(nodes.log_weighted, before[starts])
            nodes = Nodes.above(np.add.reduceat(np.where(bit, 0, count), starts), np.add.reduceat(np.where(bit, count, 0), starts), below)
            mixed, before = nodes.mixed(at, bit, mixed), at
        yield order, prefix, bit, mixed, nodes, starts


class Root:
    """The nodes of no context and of one byte, by prefix and by byte and prefix."""

    def __init__(self, rows: pd.DataFrame):
        zeros, ones, below, known = (np.zeros((256, 256)) for _ in range(4))
        at = rows["byte"].to_numpy(), rows["prefix"].to_numpy()
        for table, column in ((zeros, "zeros"), (ones, "ones"), (below, "below")):
            table[at] = rows[column]
        self.one = Nodes.above(zeros.ravel(), ones.ravel(), below.ravel())
        self.none = Nodes.above(zeros.sum(axis=0), ones.sum(axis=0), self.one.log_weighted.reshape(256, 256).sum(axis=0))

    def mixed(self, byte: np.ndarray, prefix: np.ndarray, bit: np.ndarray, deeper: np.ndarray) -> np.ndarray:
        p = self.none.mixed(prefix, bit, self.one.mixed(byte * 256 + prefix, bit, deeper))
        return np.where(np.isnan(p), 0.5, p)


def score_texts(docs: DataFrame, learn: Column, depth: int = 5, chunk_bytes: int = 16 << 20) -> DataFrame:
    """Log10 probability of every text under a context tree learned from those where ``learn`` is true.

    Takes ``doc_id`` and ``text``.  Upper-case ASCII letters count as lower-case ones; a null text is
    empty.  Returns one row per input row: ``doc_id``, ``n_bytes``, ``score``, and for comparison a model
    of single words with one added to each count: ``n_tokens`` (words between ASCII white space, and the
    end), ``n_known`` (tokens that training texts hold), ``train_tokens`` (all of those texts) and
    ``base_score``.  Words are told apart by 63-bit hashes.  With nothing to learn from, every bit has
    probability one half.  ``depth`` is the longest context in bytes, 2 to 6.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, counts = [], []
        for batch in batches:
            for known in (True, False):
                for key, count in text_keys([lowered(t) for t in batch["text"][batch["learn"] == known]], depth):
                    keys.append(key)
                    counts.append(count if known else np.zeros_like(count))
                    if sum(map(len, keys)) > 1 << 22:
                        key, count = tallied(keys, counts)
                        if len(key) > 1 << 21:
                            yield pd.DataFrame({"key": key, "n": count})
                            key, count = key[:0], count[:0]
                        keys, counts = [key], [count]
        key, count = tallied(keys, counts)
        yield pd.DataFrame({"key": key, "n": count})

    path = work_path(spark, "context-counts")
    texts.mapInPandas(tally, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    words, tree = counts.where("key < 0"), counts.where("key >= 0").repartition(F.shiftright("key", 8 * (depth + 1 - UPPER)))
    train_tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()

    def gathered(batches: Iterator[pd.DataFrame]) -> tuple[np.ndarray, np.ndarray]:
        parts = [(b["key"].to_numpy(), b["n"].to_numpy()) for b in batches]
        return tallied([p[0] for p in parts], [p[1] for p in parts])

    def upper(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, n = gathered(batches)
        for order, prefix, _, _, nodes, starts in subtrees(keys, n, depth) if len(keys) else ():
            rows = {"byte": keys[order][starts] >> 8 * depth, "prefix": prefix[starts].astype(np.int64)}
            rows |= {"zeros": nodes.zeros, "ones": nodes.ones, "below": nodes.log_weighted}
            yield pd.DataFrame(rows).groupby(["byte", "prefix"], as_index=False).sum()

    sums = [F.sum(c).alias(c) for c in ("zeros", "ones", "below")]
    split = tree.mapInPandas(upper, "byte long, prefix long, zeros double, ones double, below double")
    root = Root(split.groupBy("byte", "prefix").agg(*sums).toPandas())

    def learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, n = gathered(batches)
        value = np.zeros(len(keys))
        for order, prefix, bit, mixed, _, _ in subtrees(keys, n, depth) if len(keys) else ():
            value[order] += np.log10(root.mixed(keys[order] >> 8 * depth, prefix.astype(np.int64), bit, mixed))
        yield pd.DataFrame({"key": keys, "value": value})

    values = tree.mapInPandas(learned, "key long, value double").union(words.select("key", F.col("n").cast("double")))

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // chunk_bytes)).alias("chunk")
    dealt = texts.select("doc_id", "text", chunk).repartition("chunk")

    def asked(group: pd.DataFrame) -> pd.DataFrame:
        keys = [np.zeros(0, np.int64)]
        for key, _ in text_keys([lowered(t) for t in group["text"]], depth):
            keys.append(key)
            if sum(map(len, keys)) > 1 << 22:
                keys = [distinct(np.concatenate(keys))[0]]
        return pd.DataFrame({"chunk": group["chunk"].iloc[0], "key": distinct(np.concatenate(keys))[0]})

    def scored(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(answers["key"].to_numpy())
        key, value = answers["key"].to_numpy()[order], answers["value"].to_numpy()[order]
        del order, answers
        score, rows = np.zeros(len(group)), []
        for keys, starts, owners in byte_keys(map(lowered, group["text"]), depth, 1 << 19):
            np.add.at(score, owners, summed(keys, starts, key, value, depth))
        for text in map(lowered, group["text"]):
            n = known = base = 0
            for keys in word_keys(text):
                count = value[np.searchsorted(key, keys)]
                n, known, base = n + len(keys), known + np.count_nonzero(count), base + np.log10((count + 1) / (train_tokens + vocabulary + 1)).sum()
            rows.append((len(text), n, known, train_tokens, base))
        table = pd.DataFrame(rows, columns=["n_bytes", "n_tokens", "n_known", "train_tokens", "base_score"])
        return table.assign(doc_id=group["doc_id"].to_numpy(), score=score)

    answers = dealt.groupBy("chunk").applyInPandas(asked, "chunk long, key long").join(values, "key").select("chunk", "key", "value")
    schema = "doc_id long, n_bytes long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(scored, schema)
