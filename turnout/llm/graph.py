"""Links between near-duplicates: cells that bring candidates together, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.common import checkpointed


def pair_cells(rows: DataFrame, size: int, members: DataFrame) -> DataFrame:
    """Bring rows of equal ``key`` together, in cells of about ``2 * size`` rows at most.

    ``rows`` has ``key`` and ``id``, ``members`` one row for each ``id``.  Returns ``key`` and the
    members as ``left`` and ``right``.  Every two ids of a key meet in exactly one cell: either both
    are in its ``left`` and ``right`` is empty, or one is in each.  A key of more than ``size`` rows is
    cut into parts and every two parts make a cell, so one frequent key is spread over many tasks.
    Keys of a single row are dropped before anything else is joined to them.
    """
    counts = rows.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    cells = (
        rows.join(counts.select("key", F.ceil(F.col("_n") / size).alias("_parts")), "key")
        .withColumn("_part", F.pmod(F.xxhash64("id"), "_parts"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .select("key", "id", "_part", F.least("_part", "_other").alias("_a"), F.greatest("_part", "_other").alias("_b"))
    )
    member, first = F.struct(*members.columns), F.col("_part") == F.col("_a")
    left, right = F.size("left"), F.size("right")
    return (
        cells.join(members, "id")
        .groupBy("key", "_a", "_b")
        .agg(F.collect_list(F.when(first, member)).alias("left"), F.collect_list(F.when(~first, member)).alias("right"))
        .where(F.when(F.col("_a") == F.col("_b"), left > 1).otherwise((left > 0) & (right > 0)))
        .select("key", "left", "right")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    ``links`` has two columns of ids.  Returns ``node`` and ``component`` for all nodes but the
    smallest of each component.  Alternates two steps until nothing changes: larger neighbours are
    tied to a node's smallest neighbour, then smaller ones are.  Only minima are gathered for a
    node, so one with very many links is no burden, and rounds grow with the logarithm of the size.
    """
    a, b = links.columns
    edges = checkpointed(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.select(F.col("node").alias("u"), F.col("component").alias("v"))
        both = both.union(both.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), "m").distinct()
        low = large.groupBy("u").agg(F.min("m").alias("r"))
        small = large.join(low, "u").where("m != r").select("m", "r").union(low)
        edges = checkpointed(small.toDF("node", "component").distinct())
