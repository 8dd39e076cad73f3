"""Ordering helpers: positions and pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def page(df: DataFrame, order: list[Column], page_number: int, size: int, position: str = "position") -> DataFrame:
    """One page of a sorted table with its overall positions.

    Page ``p`` holds positions ``(p - 1) * size + 1`` to ``p * size``, so pages
    never overlap.  ``order`` must end in a unique key.  Planned as a top-k
    (``TakeOrderedAndProject``): each task keeps only ``p * size`` rows.
    """
    first = (page_number - 1) * size
    top = df.orderBy(*order).limit(first + size)
    ranked = top.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    return ranked.where(F.col(position) > first)


def with_positions(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` without gathering them in one task.

    Rows are range-partitioned and sorted; each partition counts its rows, the
    running totals of those counts (one row per partition) give each
    partition's offset.  ``order`` must be total (end in a unique key).  The
    sorted rows are checkpointed so both passes see the same partitions.
    """
    spark = df.sparkSession
    from turnout.session import work_root

    work_root(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(position, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1).cast("int"))
        .drop("_part", "_local", "_offset")
    )
