"""Near-duplicate vectors by learned binary codes.

Iterative quantisation turns centred vectors by a rotation, learned so that their signs lose as
little as possible; every bit then splits the vectors about evenly.  The code is cut into parts, each
the key of one Hamming table.  A vector is also entered under the neighbouring codes that it nearly
has.  Several rotations give several codes; there are as many tables as it takes for pairs at the
smallest cosine to meet almost surely.  Vectors that meet are compared by their true cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.common import checkpointed
from turnout.llm.graph import connected_components, pair_cells


TABLE = 16  # bits of a code below the number of its table


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors in double precision at length one."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotation(vectors: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """A rotation that brings centred vectors close to the corners of a cube."""
    size = vectors.shape[1]
    turned = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(rounds if len(vectors) else 0):
        left, _, right = np.linalg.svd(vectors.T @ np.where(vectors @ turned >= 0, 1.0, -1.0))
        turned = left @ right
    return turned


def pairs_at(vectors: np.ndarray, cosine: float, count: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of exactly this cosine: given unit vectors and others, made by a step away from them.

    Half of the steps point where the vectors themselves differ, half anywhere.
    """
    rng = np.random.default_rng(seed)
    one, other = vectors[rng.integers(len(vectors), size=(2, count))]
    step = rng.normal(size=one.shape)
    step[::2] = (other - one)[::2] + 1e-6 * step[::2]
    step -= (step * one).sum(axis=1, keepdims=True) * one
    return one, cosine * one + np.sqrt(max(0.0, 1 - cosine**2)) * unit(step)


class HammingTables:
    """Codes fitted to a sample of unit vectors, so that pairs at ``min_cosine`` share one at the rate ``recall``.

    Starts with parts of ``bits`` signs and takes shorter ones where ``rotations`` rotations are too few.
    Where even single signs tell too little, all vectors share one code and every pair is compared.
    """

    def __init__(self, sample: np.ndarray, min_cosine: float, recall: float, bits: int = TABLE, rotations: int = 12, flips: int = 2):
        self.centre, self.turns, self.bits, self.flips, self.tables = sample.mean(axis=0), [], bits, flips, 0
        pairs, learned = pairs_at(sample, min_cosine, 10_000), []
        while self.bits > 0:
            apart = np.ones(len(pairs[0]), bool)
            for i in range(rotations):
                if i == len(learned):
                    learned.append(learn_rotation(sample - self.centre, i))
                one, other = (self.parts(x, learned[i]) for x in pairs)
                for part in range(one.shape[1]):
                    apart &= ~shared(one[:, part], other[:, part]).any(axis=(1, 2))
                    if apart.mean() <= 1 - recall:
                        self.turns, self.tables = learned[: i + 1], i * one.shape[1] + part + 1
                        return
            self.bits -= 4

    def parts(self, vectors: np.ndarray, turned: np.ndarray) -> np.ndarray:
        """For each vector and part of one rotation: its code, and that code with each of the least certain signs flipped."""
        values, found = (vectors - self.centre) @ turned, []
        for i in range(0, max(1, values.shape[1] - self.bits + 1), self.bits):
            part = values[:, i : i + self.bits]
            weights = 1 << np.arange(part.shape[1])
            own = (part >= 0) @ weights
            unsure = np.argsort(np.abs(part), axis=1, kind="stable")[:, : self.flips]
            found.append(np.column_stack([own, own[:, None] ^ weights[unsure]]))
        return np.stack(found, axis=1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """The codes of each vector, vectors by tables by one and its neighbours; the upper bits number the table."""
        if not self.turns:
            return np.zeros((len(vectors), 1, 1), np.int32)
        found = np.concatenate([self.parts(vectors, t) for t in self.turns], axis=1)[:, : self.tables]
        return (found | np.arange(self.tables)[:, None] << TABLE).astype(np.int32)


def shared(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each pair of rows, which codes of the first equal which of the second."""
    return one[:, :, None] == other[:, None, :]


def first_meeting(codes: np.ndarray, a: np.ndarray, b: np.ndarray, code: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pairs ``a``, ``b`` whose first common code is this one; all of them share it."""
    table = code >> TABLE
    for t in range(table):
        new = ~shared(codes[a, t], codes[b, t]).any(axis=(1, 2))
        a, b = a[new], b[new]
    common = shared(codes[a, table], codes[b, table]).any(axis=2)
    new = np.where(common, codes[a, table], np.iinfo(codes.dtype).max).min(axis=1) == code
    return a[new], b[new]


def groups_of(linked: np.ndarray) -> np.ndarray:
    """The first position that each position is linked to, directly or through others."""
    first = np.full(len(linked), -1)
    for i in range(len(linked)):
        if first[i] < 0:
            front = np.array([i])
            while len(front):
                first[front] = i
                front = np.flatnonzero(linked[front].any(axis=0) & (first < 0))
    return first


def near_vectors(vectors: DataFrame, min_cosine: float = 0.93, recall: float = 0.999, sample: int = 10_000, cell_rows: int = 1000) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``.

    Takes ``vec_id``, ``embedding`` and ``label``.  Returns for each row ``vec_id``, ``n_links`` (other
    rows linked directly), ``component_id`` (the smallest ``vec_id`` reachable) and ``kept``, whether it
    is that one.  Nothing links to a vector that is null or zero, that holds a null or non-finite
    number, or that has no label or ``vec_id``; vectors of different length never link.  Of the pairs at exactly
    ``min_cosine`` about the share ``recall`` is found, of closer ones more.  The codes are learned for each
    length from ``sample`` vectors at most, chosen by a hash of their id; all are indexed.  Of a length
    with no more than ``2 * cell_rows`` vectors every two are compared.  Equal vectors are
    compared once and counted as often as they occur.
    """
    row = vectors.select("vec_id", "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    good = F.coalesce(good, F.lit(False))
    usable, tables = row.where(good), {}
    for (length,) in usable.groupBy(F.size("embedding")).count().where(F.col("count") > 2 * cell_rows).drop("count").collect():
        own = usable.where(F.size("embedding") == length).orderBy(F.xxhash64("vec_id"), "vec_id")
        known = own.limit(sample).select("embedding").toPandas()["embedding"]
        tables[length] = HammingTables(unit(np.stack(known)), min_cosine, recall)

    @F.pandas_udf("array<int>")
    def coded(embedding: pd.Series) -> pd.Series:
        found, lengths = pd.Series([[0]] * len(embedding), dtype=object), embedding.map(len).to_numpy()
        for length in tables.keys() & set(lengths):
            at = np.flatnonzero(lengths == length)
            codes = tables[length].codes(unit(np.stack(embedding.iloc[at]))).reshape(len(at), -1)
            found.iloc[at] = pd.Series(list(codes), index=at)
        return found

    content = [F.xxhash64("label", "embedding").alias("k1"), F.xxhash64(F.lit(1), "embedding", "label").alias("k2")]
    ids = usable.select("vec_id", *content)
    equal = checkpointed(ids.groupBy("k1", "k2").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n")))
    heads = usable.select("vec_id", "label", "embedding", *content).join(equal, ["k1", "k2"]).where("vec_id = id")
    heads = checkpointed(heads.dropDuplicates(["k1", "k2"]).select("id", "n", "label", "embedding", coded("embedding").alias("codes")))
    length = F.size("embedding").alias("length")
    rows = heads.select("id", "label", length, F.explode("codes").alias("code")).select("id", F.struct("label", "length", "code").alias("key"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, left, right in zip(batch["key"], batch["left"], batch["right"], strict=True):
                members, split = [*left, *right], len(left)
                own = unit(np.stack([m["embedding"] for m in members]))
                near = own @ own.T >= min_cosine
                np.fill_diagonal(near, False)
                if len(right):  # pairs within a part meet in that part's own cell
                    near[:split, :split] = near[split:, split:] = False
                a, b = np.nonzero(near)
                if len(a):
                    used = tables.get(key["length"])
                    all_codes = np.stack([m["codes"] for m in members]).reshape(len(members), used.tables if used and used.turns else 1, -1)
                    a, b = first_meeting(all_codes, a, b, key["code"])  # count a pair only once
                    count = np.array([m["n"] for m in members], np.int64)
                    links = np.bincount(a, count[b], len(members)).astype(np.int64)
                    vec = np.array([m["id"] for m in members], np.int64)
                    yield pd.DataFrame({"a": vec, "b": vec[groups_of(near)], "links": links})[near.any(axis=1)]

    found = checkpointed(pair_cells(rows, cell_rows, heads.select("id", "n", "embedding", "codes")).mapInPandas(compare, "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "id")
    named = equal.join(links, "id", "left").join(groups, "id", "left").select(
        *("k1", "k2"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    rest = row.where(~good).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = ids.join(named, ["k1", "k2"]).select("vec_id", "n_links", "component_id")
    return linked.union(rest).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
