"""Documents dealt into shards of nearly equal size, copies of a text together.

Groups of equal texts are indivisible items of a bin packing: sorted by size, each enters the shard
with the tightest room that still holds it.  Many small groups travel as one parcel, so that the
packing deals with a bounded number of items however large the corpus is.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.common import checkpointed


class Room:
    """A balanced search tree of shards by the room left in them (a treap)."""

    def __init__(self, key: tuple[int, int], weight: float):
        self.key, self.weight = key, weight
        self.left: Room | None = None
        self.right: Room | None = None


def split(tree: Room | None, key: tuple[int, int]) -> tuple[Room | None, Room | None]:
    """The shards below ``key``, and the rest."""
    if tree is None:
        return None, None
    if tree.key < key:
        tree.right, rest = split(tree.right, key)
        return tree, rest
    below, tree.left = split(tree.left, key)
    return below, tree


def merge(a: Room | None, b: Room | None) -> Room | None:
    if a is None or b is None:
        return a or b
    if a.weight > b.weight:
        a.right = merge(a.right, b)
        return a
    b.left = merge(a, b.left)
    return b


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item under best-fit decreasing; bins are opened as needed."""
    rng, tree, bins, count = Random(1), None, [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        below, rest = split(tree, (sizes[item], -1))
        if rest is None:
            room, chosen, count = capacity, count, count + 1
        else:
            first = rest
            while first.left:
                first = first.left
            room, chosen = first.key
            _, rest = split(rest, (room, chosen + 1))
        bins[item] = chosen
        rest_below, rest_above = split(merge(below, rest), (room - sizes[item], chosen))
        tree = merge(merge(rest_below, Room((room - sizes[item], chosen), rng.random())), rest_above)
    return bins


def even_bins(sizes: list[int], bins: int) -> list[int]:
    """Best fit at the smallest capacity, to a thousandth, that needs no more than ``bins`` bins."""
    capacity = max([-(-sum(sizes) // bins), *sizes, 1])
    while max(found := best_fit(sizes, capacity), default=0) >= bins:
        capacity += max(1, capacity // 1000)
    return found


def shard_documents(docs: DataFrame, shards: int = 24, parcels: int = 256, cells: int = 1024) -> DataFrame:
    """Deal all documents into ``shards`` of nearly equal bytes; documents of equal text stay together.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus eight, a null has none), ``text_crc32``,
    ``shard`` and ``slot``, its place in the shard without gaps.  Only a group too large for its
    shard's fair share is divided, since sizes could not be equal otherwise.  An item is a group of
    at least 1/``parcels`` of a shard, or a parcel of smaller ones: about ``2 * shards * parcels`` in all.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = checkpointed(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64("text").alias("group"),
        )
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    unit = max(1, total // (shards * parcels))
    large = rows.groupBy("group", "text_crc32").agg(F.sum("size").alias("all")).where(F.col("all") >= unit)
    pieces = F.when(F.col("all") > total // shards, F.ceil(F.col("all") / unit)).otherwise(1)
    large = F.broadcast(large.select("group", "text_crc32", pieces.alias("pieces")))  # shards * parcels rows at most
    placed = checkpointed(
        rows.join(large, ["group", "text_crc32"], "left").select(
            "doc_id",
            "size",
            "text_crc32",
            F.when(F.col("pieces").isNull(), F.pmod("group", F.lit(shards * parcels))).otherwise(F.col("group")).alias("item"),
            F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit(1)), "pieces") + 1, F.lit(0)).alias("piece"),
            F.pmod(F.xxhash64("doc_id"), F.lit(cells)).alias("cell"),
        )
    )
    items = placed.groupBy("item", "piece").agg(F.sum("size").alias("size")).orderBy("item", "piece").collect()  # bounded as above
    bins = even_bins([r.size for r in items], shards)
    dealt = docs.sparkSession.createDataFrame(
        [(r.item, r.piece, b) for r, b in zip(items, bins, strict=True)], "item long, piece long, shard int"
    )
    placed = placed.join(F.broadcast(dealt), ["item", "piece"])
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))  # shards * cells rows at most
    offsets = counts.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
    return placed.join(F.broadcast(offsets), ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + place - 1).alias("slot")
    )
