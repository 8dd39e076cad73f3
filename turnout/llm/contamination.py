"""Benchmark passages in training documents, found with a suffix automaton of the test items.

The automaton knows every run of words of every item.  A document streams through it word by word;
at each word it tells the longest run ending there that some item holds.  Runs as long as the window,
and whole items that are shorter than it, are hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.common import checkpointed, word_blocks

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Lower case for A-Z; a space for every ASCII sign that is no letter or digit.  Lengths stay as they are.
NORMAL = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))

OVERLAP = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<array<bigint>>>"


def normalised(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").translate(NORMAL)


class SuffixAutomaton:
    """All runs of words of many items; built word by word in time linear in their length."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.holders: dict[int, set[str]] = {}  # of each state that stands for a window
        whole: dict[int, set[str]] = {}  # items shorter than a window, by their last state
        for name, words in items:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                if i >= window:
                    state = self.shortened(state)
                    self.holders.setdefault(state, set()).add(name)
            if len(words) < window:
                whole.setdefault(state, set()).add(name)
        self.short: list[list[tuple[int, set[str]]]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.longest.__getitem__):
            above = self.short[self.link[state]]
            self.short[state] = [(self.longest[state], whole[state]), *above] if state in whole else above

    def _new(self, longest: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state after ``word`` whose longest run is the one that ``state`` leads to."""
        target = self.next[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        copy = self._new(self.longest[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new(self.longest[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def shortened(self, state: int) -> int:
        """The state of the last ``window`` words of a longer run."""
        while self.longest[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def hits(self, blocks: Iterable[list[bytes]]) -> tuple[int, list[list[int]], set[str]]:
        """Words in all, merged spans of hit words (end exclusive), and the items found."""
        following, link, longest, short, window = self.next, self.link, self.longest, self.short, self.window
        spans: list[list[int]] = []
        found: set[str] = set()
        state = length = at = 0
        for words in blocks:
            for at, word in enumerate(words, at + 1):
                after = following[state].get(word)
                while after is None and state:
                    state = link[state]
                    length = longest[state]
                    after = following[state].get(word)
                if after is None:
                    continue
                state, length = after, length + 1
                if length >= window:
                    found |= self.holders[self.shortened(state)]
                    add_span(spans, at - window, at)
                if short[state]:
                    for size, names in short[state]:
                        if size <= length:
                            found |= names
                            add_span(spans, at - size, at)
        return at, spans, found


def add_span(spans: list[list[int]], start: int, end: int) -> None:
    """Add a span that ends at or after all others, merging those it touches."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append([start, end])


def without(data: str, spans: list[list[int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    raw, kept, done, spans = data.encode("utf-8", "replace"), [], 0, iter(spans)
    span = next(spans, None)
    for i, word in enumerate(WORD.finditer(raw.translate(NORMAL))):
        if span is not None and i == span[0]:
            kept.append(raw[done : word.start()])
        if span is not None and i == span[1] - 1:
            done, span = word.end(), next(spans, None)
    return b"".join([*kept, raw[done:]]).decode("utf-8", "replace")


def item_blocks(items: DataFrame, words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The test items in groups of about ``words`` words, so that no automaton outgrows a worker."""
    group, size = [], 0
    for row in items.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        group.append((row[0], normalised(row[1]).split()))
        size += len(group[-1][1])
        if size >= words:
            yield group
            group, size = [], 0
    if group:
        yield group


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = 13, block_words: int = 200_000, output: str = "overlap") -> DataFrame:
    """Add what each document shares with the test items.

    ``items`` has ``item_id`` and ``text``.  ``output`` holds ``n_words``, ``n_hit`` (words inside a
    shared window), ``items`` (their ids, sorted as strings) and ``spans`` of hit words.  A window is
    ``window`` words in a row, or a whole shorter item.  Null texts have no words, null items are left
    out.  Test items are a stated query set: one of more than ``block_words`` words takes several
    passes over the documents, each with an automaton of bounded size.
    """
    def scan(automaton: SuffixAutomaton, earlier: Column) -> Column:
        shared = docs.sparkSession.sparkContext.broadcast(automaton)  # block_words words at most

        @F.pandas_udf(OVERLAP)
        def overlap(texts: pd.Series, known: pd.DataFrame) -> pd.DataFrame:
            rows = []
            for text, names, old in zip(texts, known["items"], known["spans"], strict=True):
                n, spans, found = shared.value.hits(word_blocks(normalised(text)))
                merged: list[list[int]] = []
                for end, start in sorted([s[1], s[0]] for s in [*spans, *(() if old is None else old)]):
                    add_span(merged, start, end)
                names = sorted(found | set(() if names is None else names))
                rows.append((n, sum(b - a for a, b in merged), names, merged))
            return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])

        return overlap.asNondeterministic()("text", earlier)  # else a filter on the result would scan every text twice

    earlier, found = F.lit(None).cast(OVERLAP), None
    for group in item_blocks(items, block_words):
        found = (docs if found is None else checkpointed(found)).withColumn(output, scan(SuffixAutomaton(group, window), earlier))
        earlier = F.col(output)
    return found if found is not None else docs.withColumn(output, scan(SuffixAutomaton([], window), earlier))


def contaminated(overlap: str, one_in: int = 20) -> Column:
    """Whether at least one in so many words of a document is a hit."""
    return (F.col(f"{overlap}.n_hit") > 0) & (one_in * F.col(f"{overlap}.n_hit") >= F.col(f"{overlap}.n_words"))


def remove_overlaps(docs: DataFrame, items: DataFrame, window: int = 13, one_in: int = 20, output: str = "overlap") -> DataFrame:
    """Take benchmark passages out of the documents.

    Documents in which one in ``one_in`` words or more is a hit go; from the others the hit spans are cut.
    Documents without a hit stay exactly as they are.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without(t, s) if t is not None and len(s) else t for t, s in zip(texts, spans, strict=True)], dtype=object)

    found = find_overlaps(docs, items, window, output=output).where(~contaminated(output, one_in))
    return found.withColumn("text", cut("text", F.col(output)["spans"]))
