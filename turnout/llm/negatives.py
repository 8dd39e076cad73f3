"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Vectors are rounded to integers and scored by their exact inner product.  The product of two blocks
of vectors is taken modulo a few small primes, each as a matrix product in single precision whose
sums stay below 2^24 and are therefore exact.  Chinese remaindering puts the signed scores together.
Anchors and rows meet in a grid of bounded blocks; each block keeps its best few rows of an anchor and
a window over the blocks picks the final ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.common import checkpointed

EXACT = 1 << 24  # whole numbers up to here are exact in single precision
LIMIT = 1 << 46  # scores below this leave room to sort by score and row in one 64-bit number
WIDTH = 1024  # components multiplied at a time
NONE = np.iinfo(np.int64).min


def primes(width: int, bound: int) -> list[int]:
    """The largest primes whose residue products are exact over ``width`` components; their product exceeds twice ``bound``."""
    found, p, product = [], 2 * int((EXACT / width) ** 0.5) - 1, 1
    while product <= 2 * bound:
        if p < 3:
            raise ValueError(f"scores up to {bound} need more primes than there are for {width} components")
        if all(p % q for q in range(2, int(p**0.5) + 1)):
            found.append(p)
            product *= p
        p -= 1
    return found


def centred(values: np.ndarray, p: int) -> np.ndarray:
    """Residues modulo ``p`` between ``-p / 2`` and ``p / 2``."""
    return (values + p // 2) % p - p // 2


def exact_products(left: np.ndarray, right: np.ndarray, bound: int) -> np.ndarray:
    """``left @ right.T`` of integer matrices whose scores are at most ``bound`` in size."""
    score, product = np.zeros((len(left), len(right)), np.int64), 1
    for p in primes(min(WIDTH, max(1, left.shape[1])), bound):
        residue = np.zeros(score.shape, np.int64)
        a, b = (centred(x, p).astype(np.float32) for x in (left, right))
        for i in range(0, left.shape[1], WIDTH):
            residue += (a[:, i : i + WIDTH] @ b[:, i : i + WIDTH].T).astype(np.int64)
        score += product * centred((residue - score) % p * pow(product, -1, p), p)  # mixed radix: never above the product of the primes
        product *= p
    return score


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest allowed scores of each row, ties to the first column."""
    size = scores.shape[1]
    key = np.where(allowed, scores * size + (size - 1 - np.arange(size)), NONE)
    at = np.argpartition(key, size - count, axis=1)[:, -count:] if count < size else np.broadcast_to(np.arange(size), key.shape)
    row, column = np.arange(len(key))[:, None] + np.zeros_like(at), at
    kept = np.take_along_axis(key, at, axis=1) != NONE
    return row[kept], column[kept]


def mine_negatives(
    vectors: DataFrame,
    anchor: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    anchor_rows: int = 2048,
    cell_rows: int = 8192,
) -> DataFrame:
    """The hardest acceptable negatives for each anchor and each of its best positives.

    Takes ``vec_id``, ``embedding`` and ``label``; ``anchor`` is a condition on ``vec_id`` that picks the
    anchors.  A component ``x`` counts as ``floor(scale * x)``.  The first ``positives`` other rows of an
    anchor's label by score are its positives; for each, the first ``negatives`` rows of other labels are
    returned that score between ``low`` and ``high`` per cent of it.  Ties go to the smaller ``vec_id``.

    Rows take no part that have no ``vec_id``, label or vector, or a component that is null or not
    finite.  Of rows that repeat a ``vec_id`` one counts, that with the highest label and vector.  A
    shorter vector counts as filled up with zeros.  Scores of 2^46 and more raise an error.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("values")
    usable = vectors.where(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select("vec_id", "label", values)
    rows = checkpointed(usable.groupBy("vec_id").agg(F.max(F.struct("label", "values")).alias("row")).select("vec_id", "row.*"))
    square = F.aggregate("values", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n, n_anchors, width, norm = rows.agg(F.count(F.lit(1)), F.count_if(anchor), F.max(F.size("values")), F.max(square)).first()
    bound = int((norm or 0) * (1 + 1e-9)) + 1  # no score exceeds the largest square
    if bound >= LIMIT:
        raise ValueError(f"scores up to {bound:.3g} are too large; take a smaller scale than {scale}")
    across, down = -(-(n_anchors or 1) // anchor_rows), -(-(n or 1) // cell_rows)

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side.

        Both sides come from one table.  Columns get their names anew, so that Spark tells the sides
        apart and drops none of them when a query reads only some columns of the result.
        """
        block = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own)
        columns = [F.col(c).alias(c) for c in table.columns]
        return table.select(*columns, block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def met(anchors: DataFrame, work, schema: str) -> DataFrame:
        """``work(anchors, rows, scores)`` for every block of anchors and of rows, both in order of ``vec_id``."""

        def cell(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
            if not len(a) or not len(b):
                return pd.DataFrame({c.split()[0]: [] for c in schema.split(", ")}, dtype="int64")
            a, b = a.sort_values("vec_id"), b.sort_values("vec_id")
            matrices = []
            for x in (a, b):
                filled = np.zeros((len(x), width), np.int64)
                for i, v in enumerate(x["values"]):
                    filled[i, : len(v)] = v
                matrices.append(filled)
            return work(a, b, exact_products(*matrices, bound))

        left, right = dealt(anchors, "a", across, "b", down), dealt(rows, "b", down, "a", across)
        return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(cell, schema)

    def close(a: pd.DataFrame, b: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
        ids, others = a["vec_id"].to_numpy(), b["vec_id"].to_numpy()
        allowed = (a["label"].to_numpy()[:, None] == b["label"].to_numpy()) & (ids[:, None] != others)
        i, j = best(scores, allowed, positives)
        return pd.DataFrame({"anchor_id": ids[i], "positive_id": others[j], "positive_score": scores[i, j]})

    def hard(a: pd.DataFrame, b: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
        ids, others, found = a["vec_id"].to_numpy(), b["vec_id"].to_numpy(), []
        differs = a["label"].to_numpy()[:, None] != b["label"].to_numpy()
        known = list(a["positives"])
        for k in range(positives):
            at = np.array([i for i, p in enumerate(known) if len(p) > k], np.int64)
            if len(at):
                own, wanted = scores[at], np.array([known[i][k]["positive_score"] for i in at], np.int64)
                inside = differs[at] & (low * wanted[:, None] <= 100 * own) & (100 * own <= high * wanted[:, None])
                i, j = best(own, inside, negatives)
                names = np.array([known[x][k]["positive_id"] for x in at], np.int64)
                found.append(np.column_stack([ids[at[i]], names[i], others[j], wanted[i], own[i, j]]))
        table = np.concatenate([np.zeros((0, 5), np.int64), *found])
        return pd.DataFrame(table, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    anchors = rows.where(anchor)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    first = met(anchors, close, "anchor_id long, positive_id long, positive_score long")
    first = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    chosen = first.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = met(
        checkpointed(anchors.join(chosen, "vec_id")), hard,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
