"""The language of each word, and of a text, by a linear-chain conditional random field in numpy.

A word is scored by its beginning, its end, the short character sequences in it, the word itself and
whether a language's list of common words holds it.  Learned transitions tell how readily languages
follow each other.  The forward and backward passes give each word's probabilities, so text that
switches between languages is labelled word by word.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]{0,39}")  # letters with their signs; a longer run is read as several words
SLOTS = 1 << 16
CHAIN = 64  # words that are decoded together; a longer text is several chains
UNKNOWN = "und"


def parts(word: str) -> list[str]:
    """What a word is judged by."""
    framed = f"<{word}>"
    return [f"={word}", *(f"^{word[:n]}" for n in (1, 2, 3)), *(f"{word[-n:]}$" for n in (1, 2, 3)), *(framed[i : i + 3] for i in range(len(framed) - 2))]


class WordLanguages:
    """A conditional random field whose labels are languages."""

    def __init__(self, languages: Sequence[str]):
        self.languages = list(languages)
        self.weights = np.zeros((SLOTS + len(languages), len(languages)))
        self.follow = np.zeros((len(languages), len(languages)))
        self.common: list[frozenset[str]] = [frozenset()] * len(languages)
        self.known: dict[str, int] = {}  # rows of ``table``
        self.table = np.empty((0, len(languages)))

    def slots(self, word: str) -> list[int]:
        listed = [SLOTS + i for i, words in enumerate(self.common) if word in words]
        return [zlib.crc32(p.encode("utf-8", "replace")) % SLOTS for p in parts(word)] + listed

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The score of each language for each word; scores of words seen before are remembered."""
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if len(self.known) + len(new) > len(self.table):
            self.known.clear()
            new = list(dict.fromkeys(words))
            self.table = np.empty((max(200_000, len(new)), len(self.languages)))
        if new:
            slots, start = [self.slots(w) for w in new], len(self.known)
            each = np.fromiter(map(len, slots), np.int64, len(new))
            flat = np.fromiter(chain.from_iterable(slots), np.int64, each.sum())
            self.table[start : start + len(new)] = np.add.reduceat(self.weights[flat], np.cumsum(each) - each)
            self.known.update(zip(new, range(start, start + len(new)), strict=True))
        return self.table[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def marginals(self, scores: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each word's language and of each change, for many chains at once.

        ``scores`` is chains by words by languages; ``real`` marks words, which padding follows.
        """
        chains, length, count = scores.shape
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        step = np.exp(self.follow - self.follow.max())
        ahead, back = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            now = ahead[:, t - 1] @ step * local[:, t]
            ahead[:, t] = np.where(real[:, t, None], now / now.sum(1, keepdims=True), ahead[:, t - 1])
        changes = np.zeros((count, count))
        for t in range(length - 1, 0, -1):
            behind = local[:, t] * back[:, t]
            pair = ahead[:, t - 1, :, None] * step * behind[:, None, :]
            changes += (pair / pair.sum((1, 2), keepdims=True))[real[:, t]].sum(0)
            now = behind @ step.T
            back[:, t - 1] = np.where(real[:, t, None], now / now.sum(1, keepdims=True), 1)
        both = ahead * back
        return both / both.sum(2, keepdims=True), changes

    def fit(self, texts: Sequence[str], labels: Sequence[str], passes: int = 4, rate: float = 0.5, seed: int = 5, max_pieces: int = 4) -> WordLanguages:
        """Learn from texts of one language each, joined in pieces so that changes occur too.

        Of each text at most ``max_pieces`` pieces are taken at random; the lists of common words count all of it.
        """
        rng, number = np.random.default_rng(seed), {x: i for i, x in enumerate(self.languages)}
        pieces, counts = [], [Counter() for _ in self.languages]
        for text, label in zip(texts, labels, strict=True):
            words = WORD.findall(text.lower())
            counts[number[label]].update(words)
            for i in rng.permutation(range(0, len(words), CHAIN // 2))[:max_pieces]:
                pieces.append((words[i : i + CHAIN // 2], number[label]))
        self.common = [frozenset(w for w, _ in c.most_common(200)) for c in counts]
        slots = {w: self.slots(w) for w in {w for words, _ in pieces for w in words}}
        squares = np.full_like(self.weights, 1e-6), np.full_like(self.follow, 1e-6)
        for _ in range(passes):
            order = rng.permutation(len(pieces))
            for start in range(0, len(order), 128):
                own = [pieces[i] for i in order[start : start + 128]]
                words = [w for piece, _ in own for w in piece]
                truth = np.concatenate([np.full(len(piece), label) for piece, label in own]).astype(int)
                sizes = np.array([sum(len(piece) for piece, _ in own[i : i + 2]) for i in range(0, len(own), 2)])
                flat = np.concatenate([slots[w] for w in words]).astype(int)
                each = np.array([len(slots[w]) for w in words])
                real = np.arange(CHAIN) < sizes[:, None]
                scores = np.zeros((*real.shape, len(number)))
                scores[real] = np.add.reduceat(self.weights[flat], np.cumsum(each) - each)
                likely, changes = self.marginals(scores, real)
                error = np.eye(len(number))[truth] - likely[real]
                slope = np.zeros_like(self.weights)
                np.add.at(slope, flat, np.repeat(error, each, axis=0))
                told = np.zeros_like(self.follow)
                inside = np.ones(len(truth), bool)
                inside[np.cumsum(sizes) - sizes] = False
                np.add.at(told, (truth[:-1][inside[1:]], truth[1:][inside[1:]]), 1)
                for weight, change, square in ((self.weights, slope, squares[0]), (self.follow, told - changes, squares[1])):
                    square += change**2
                    weight += rate * change / np.sqrt(square)
        self.known.clear()
        return self

    def label(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """For each text the probabilities of its words' languages, one row a word."""
        found = [WORD.findall((t or "").lower()) for t in texts]
        chains = [words[i : i + CHAIN] for words in found for i in range(0, len(words), CHAIN)]
        rows = []
        for start in range(0, len(chains), 1024):
            own = chains[start : start + 1024]
            real = np.arange(CHAIN) < np.array([len(c) for c in own])[:, None]
            scores = np.zeros((*real.shape, len(self.languages)))
            scores[real] = self.word_scores(list(chain.from_iterable(own)))
            rows.append(self.marginals(scores, real)[0][real])
        every = np.concatenate([np.zeros((0, len(self.languages))), *rows])
        return np.split(every, np.cumsum([len(w) for w in found])[:-1]) if found else []


def fit_languages(docs: DataFrame, per_language: int = 750, max_bytes: int = 50_000, seed: int = 5, max_pieces: int = 4) -> WordLanguages:
    """Train on at most ``per_language`` texts of each ``lang``, each of at most ``max_bytes``, chosen by a hash of ``doc_id``.

    Every language with such a text is learned, however rare.  See :meth:`WordLanguages.fit` for ``max_pieces``.
    """
    small = docs.where(F.col("lang").isNotNull() & (F.octet_length("text") <= max_bytes))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    chosen = small.select("doc_id", "lang").distinct().withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language)
    texts = small.select("doc_id", "lang", F.col("text").alias("_text")).join(chosen.drop("_n"), ["doc_id", "lang"])
    rows = texts.groupBy("doc_id", "lang").agg(F.min("_text").alias("text")).toPandas()
    rows = rows.sort_values(["doc_id", "lang"], kind="stable")
    return WordLanguages(sorted(rows["lang"].unique())).fit(rows["text"].tolist(), rows["lang"].tolist(), seed=seed, max_pieces=max_pieces)


def predict_language(docs: DataFrame, model: WordLanguages, output: str = "language") -> DataFrame:
    """Add a struct of ``lang``, the language most of a text's words are in, and ``score``, their mean probability.

    A text that is null or has no letter is ``und`` with score 0, as is any text if no language was learned.
    """

    @F.pandas_udf("struct<lang: string, score: double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for start in range(0, len(texts), 500):
            own = texts.iloc[start : start + 500].tolist()
            for likely in model.label(own) if model.languages else [np.zeros((0, 0))] * len(own):
                mean = likely.mean(axis=0) if len(likely) else None
                rows.append((UNKNOWN, 0.0) if mean is None else (model.languages[mean.argmax()], float(min(1, mean.max()))))
        return pd.DataFrame(rows, columns=["lang", "score"])

    return docs.withColumn(output, predict("text"))
