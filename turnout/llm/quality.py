"""Text quality by a convolutional network over bytes, written and trained in numpy.

A text is cut into overlapping chunks that cover all of it.  Learned filters slide over the bytes of
each chunk and keep their strongest response.  The strongest and the mean response of each filter
over all chunks are combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK, WIDTH, STRIDE = 512, 8, 1
SYMBOL = 4  # numbers that stand for a byte
FILTERS = 32


def chunks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All chunks of the texts as rows of bytes, and the first row of each text.

    Chunks overlap by a filter's width less one, so no pattern is lost at a border.
    """
    step = CHUNK - WIDTH + 1
    counts = np.array([max(1, -(-(len(t) - WIDTH + 1) // step)) for t in texts])
    data = np.frombuffer(b"".join(t.ljust((n - 1) * step + CHUNK, b"\0") for t, n in zip(texts, counts, strict=True)), np.uint8)
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    own = np.repeat(np.cumsum((counts - 1) * step + CHUNK) - (counts - 1) * step - CHUNK, counts)
    starts = own + (np.arange(counts.sum()) - np.repeat(first, counts)) * step
    return data[starts[:, None] + np.arange(CHUNK)], first


class ByteNet:
    """One convolution over bytes, maximum and mean pooling, and a logistic output."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights = {
            "symbols": rng.normal(0, 0.5, (256, SYMBOL)),
            "filters": rng.normal(0, 0.25, (WIDTH * SYMBOL, FILTERS)),
            "shift": np.zeros(FILTERS),
            "out": rng.normal(0, 0.1, 2 * FILTERS),
            "bias": np.zeros(1),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def windows(self, rows: np.ndarray) -> np.ndarray:
        """Every position of the filters: its bytes' numbers side by side."""
        values = self.weights["symbols"][rows].reshape(len(rows), -1)
        views = np.lib.stride_tricks.sliding_window_view(values, WIDTH * SYMBOL, axis=1)
        return np.ascontiguousarray(views[:, :: STRIDE * SYMBOL])

    def pooled(self, rows: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each chunk."""
        parts = [(self.windows(rows[i : i + 128]) @ self.weights["filters"]).max(axis=1) for i in range(0, len(rows), 128)]
        return np.maximum(np.concatenate(parts) + self.weights["shift"], 0)

    def combine(self, pooled: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.diff([*first, len(pooled)])
        features = np.hstack([np.maximum.reduceat(pooled, first), np.add.reduceat(pooled, first) / counts[:, None]])
        return features, 1 / (1 + np.exp(-np.clip(features @ self.weights["out"] + self.weights["bias"], -30, 30)))

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        """The probability of good quality for each text; texts are taken together up to a few megabytes."""
        found, group, size = [np.zeros(0)], [], 0
        for text in texts:
            if group and size + len(text) > 1 << 21:
                found.append(self._score(group))
                group, size = [], 0
            group.append(text)
            size += len(text) + CHUNK
        return np.concatenate(found + ([self._score(group)] if group else []))

    def _score(self, texts: list[bytes]) -> np.ndarray:
        rows, first = chunks(texts)
        return self.combine(self.pooled(rows), first)[1]

    def gradients(self, rows: np.ndarray, first: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """The slope of the weighted cross-entropy, by back-propagation through both poolings."""
        w, windows = self.weights, self.windows(rows)
        responses = windows @ w["filters"]
        best = responses.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(responses, best[:, None], 1)[:, 0] + w["shift"], 0)
        features, p = self.combine(pooled, first)
        counts = np.diff([*first, len(rows)])
        text = np.repeat(np.arange(len(first)), counts)
        error = ((p - labels) * weight / len(labels)).astype(np.float32)
        strongest = pooled == features[text, :FILTERS]  # equal chunks share the slope
        by_max = strongest / np.add.reduceat(strongest, first, dtype=np.float32)[text] * w["out"][:FILTERS]
        by_mean = w["out"][FILTERS:] / counts[text][:, None]
        slope = (error[text][:, None] * (by_max + by_mean) * (pooled > 0)).astype(np.float32)
        chosen = np.take_along_axis(windows, best[:, :, None], 1)
        inputs = (slope[:, :, None] * w["filters"].T[None]).reshape(len(rows), FILTERS, WIDTH, SYMBOL)
        symbols = np.zeros_like(w["symbols"])
        np.add.at(symbols, rows[np.arange(len(rows))[:, None, None], best[:, :, None] * STRIDE + np.arange(WIDTH)], inputs)
        return {
            "symbols": symbols,
            "filters": np.einsum("nf,nfk->kf", slope, chosen),
            "shift": slope.sum(0),
            "out": features.T @ error,
            "bias": error.sum(keepdims=True),
        }

    def fit(self, texts: list[bytes], labels: np.ndarray, passes: int = 14, batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteNet:
        """Adam steps over shuffled batches; both labels weigh the same in total."""
        rng, labels = np.random.default_rng(seed), np.asarray(labels, np.float32)
        share = labels.mean() if len(labels) else 0.5
        if not 0 < share < 1:  # nothing to tell apart: answer with the only label seen
            self.weights["out"][:] = 0
            self.weights["bias"][:] = 30 * (2 * share - 1)
            return self
        weight = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step, steps = 0, passes * -(-len(texts) // batch)
        for _ in range(passes):
            order = rng.permutation(len(texts))
            for i in range(0, len(order), batch):
                own = order[i : i + batch]
                rows, first = chunks([texts[j] for j in own])
                step += 1
                for k, slope in self.gradients(rows, first, labels[own], weight[own]).items():
                    mean[k] += 0.1 * (slope - mean[k])
                    square[k] += 0.01 * (slope**2 - square[k])
                    self.weights[k] -= rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
        return self


def encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 5000, max_bytes: int = 50_000, seed: int = 7) -> ByteNet:
    """Train on at most ``max_rows`` labelled texts of at most ``max_bytes``, picked by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null are left out.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(max_rows)
    )
    rows = (
        docs.where(F.octet_length("text") <= max_bytes)
        .select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # max_rows rows at most
        .limit(2 * max_rows)
        .toPandas()
        .sort_values("doc_id", kind="stable")
    )
    return ByteNet(seed).fit([encoded(t) for t in rows["text"]], rows["quality"].to_numpy(), seed=seed)


def score_quality(docs: DataFrame, model: ByteNet, output: str = "score") -> DataFrame:
    """Add the probability that each whole text is of good quality.

    All columns stay; one named like ``output`` is replaced.  A null text scores like an empty one.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(map(encoded, texts)), dtype="float64")

    return docs.withColumn(output, score("text"))
