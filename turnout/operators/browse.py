"""Browse pages and facets over stored groups and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.ranking import page
from turnout.operators.tables import where_term


def browse(df: DataFrame, field: str | None, value, sort: str | None, ascending: bool, page_number: int, size: int, key: str = "id") -> DataFrame:
    """One page of rows matching an optional exact filter, sorted by a chosen field.

    Nulls sort last; the key breaks ties so pages never overlap.
    """
    rows = where_term(df, field, value) if field else df
    order = []
    if sort:
        order.append(F.col(sort).asc_nulls_last() if ascending else F.col(sort).desc_nulls_last())
    order.append(F.asc(key))
    return page(rows, order, page_number, size)


def total_hits(df: DataFrame, field: str | None, value) -> DataFrame:
    """Number of rows matching the browse filter, before paging."""
    rows = where_term(df, field, value) if field else df
    return rows.agg(F.count(F.lit(1)).alias("hits"))


def country_facet(df: DataFrame, field: str, size: int = 20) -> DataFrame:
    """The ``size`` commonest values of ``field`` (nulls left out) with counts and rank.

    Ties go to the value ascending; the top-k keeps ``size`` rows per task.
    """
    counts = df.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("localized_country_name")).agg(
        F.count(F.lit(1)).alias("count")
    )
    order = [F.desc("count"), F.asc("localized_country_name")]
    top = counts.orderBy(*order).limit(size)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
