"""Documents packed into training sequences in their order, with cuts placed by dynamic programming.

Tokens of consecutive documents form one line.  It may be cut after a document for free, after a
sentence at a small cost, and within a long sentence at a higher one.  The best cuts minimise these
costs plus padding; a queue that keeps only ever better starts makes each step constant in time.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections import deque
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
BLANKS = 100_000
LONG_BLANKS = regex.compile(rf"\p{{White_Space}}{{{BLANKS},}}")
#: What a cut costs, in tokens of padding.
AFTER_SENTENCE, ANYWHERE, SEQUENCE = 2, 12, 1
BLOCK = 1 << 18


class ByteEncoder:
    """Token ids of whole texts, and which tokens end a sentence."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})
        self.ends = np.zeros(len(table) + 1, bool)
        self.ends[[rank for token, rank in table.items() if token.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n")]] = True

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        """The same tokens without splitting texts first; made when a text needs it."""
        return tiktoken.Encoding("unsplit bytes", pat_str=r"(?s:.+)", mergeable_ranks=self.encoding._mergeable_ranks, special_tokens={})

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a text and a closing id 0."""
        text, ids, start = text or "", array("I"), 0
        for run in LONG_BLANKS.finditer(text) if len(text) >= BLANKS else ():
            end = run.end()  # the last blank goes with what follows
            if end < len(text) and not text.startswith(END_OF_TEXT, end):
                end -= 1
            ids.extend(self.split(text[start : run.start()]))
            ids.extend(self.unsplit.encode_ordinary(text[run.start() : end]))
            start = end
        ids.extend(self.split(text[start:]))
        ids.append(0)
        return np.frombuffer(ids, np.uint32).astype("<u4", copy=False)

    def split(self, text: str) -> list[int]:
        """The ids of a text without very long runs of blanks, on which the pattern's search would not end well."""
        return self.encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else self.encoding.encode_ordinary(text)


def best_cuts(positions: list[int], costs: list[int], length: int) -> list[int]:
    """Which positions to cut at, from the first to the last, so that no sequence exceeds ``length``.

    A sequence is padded to ``length`` unless its size is a power of two.  Positions lie at most
    ``length`` apart.
    """
    total, back, queue = [0] * len(positions), [0] * len(positions), deque([0])
    where = {p: i for i, p in enumerate(positions)}
    halves = [length >> 1, length >> 2]
    for j in range(1, len(positions)):
        p = positions[j]
        while positions[queue[0]] < p - length:
            queue.popleft()
        i = queue[0]
        cost = total[i] + length - p + positions[i]
        for size in halves:
            other = where.get(p - size)
            if other is not None and total[other] < cost:
                i, cost = other, total[other]
        total[j], back[j] = cost + costs[j] + SEQUENCE, i
        while queue and total[queue[-1]] + positions[queue[-1]] >= total[j] + p:
            queue.pop()
        queue.append(j)
    cuts = [len(positions) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return [positions[i] for i in reversed(cuts)]


def packed(parts: list[tuple], ends: np.ndarray, length: int, sequence: int) -> Iterator[tuple]:
    """The pieces of one block of parts ``(doc_id, ids, start, doc_tokens)``, numbered from ``sequence``."""
    ids = np.concatenate([p[1] for p in parts])
    borders = np.cumsum([0] + [len(p[1]) for p in parts])
    cost = np.where(ends[ids], AFTER_SENTENCE, -1)
    cost[borders[1:] - 1] = 0
    known = np.concatenate([[0], np.flatnonzero(cost >= 0) + 1])
    gaps = np.diff(known) - 1 >> 5  # and a cut every 32 tokens of long sentences
    extra = np.repeat(known[:-1], gaps) + 32 * (np.arange(gaps.sum()) - np.repeat(np.cumsum(gaps) - gaps, gaps) + 1)
    cost[extra - 1] = ANYWHERE
    positions = np.sort(np.concatenate([known, extra]))
    cuts = best_cuts(positions.tolist(), [0, *cost[positions[1:] - 1].tolist()], length)
    k = 0
    for begin, end in pairwise(cuts):
        at = begin
        while at < end:
            while borders[k + 1] <= at:
                k += 1
            upto = min(end, int(borders[k + 1]))
            doc, _, start, tokens = parts[k]
            yield doc, start + at - int(borders[k]), upto - at, zlib.crc32(ids[at:upto].tobytes()), tokens, sequence, at - begin
            at = upto
        sequence += 1


def pack_documents(docs: DataFrame, ranks_file: str, length: int = 1024) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its document's tokens before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  A null
    or empty text is its closing token alone.  Documents are packed in the order of the input's
    partitions, without a shuffle and about a quarter of a million tokens at a time, so long texts and large
    partitions need no more memory.  ``ranks_file`` holds the tokenizer's byte sequences by rank.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary, under a megabyte
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, parts, size = ByteEncoder(ranks.value), [], 0
        sequence = TaskContext.get().partitionId() << 33

        def flush() -> pd.DataFrame:
            nonlocal sequence, parts, size
            pieces = pd.DataFrame(packed(parts, encoder.ends, length, sequence), columns=columns)
            sequence, parts, size = int(pieces["sequence_id"].iloc[-1]) + 1, [], 0
            return pieces

        for batch in batches:
            for doc, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                ids = encoder.ids(text)
                for start in range(0, len(ids), BLOCK):
                    parts.append((None if pd.isna(doc) else doc, ids[start : start + BLOCK], start, len(ids)))
                    size += len(parts[-1][1])
                    if size >= BLOCK:
                        yield flush()
        if parts:
            yield flush()

    schema = f"doc_id {doc_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInPandas(pack, schema)
