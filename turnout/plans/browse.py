"""Browse pages, hit counts and country facets over the stored groups and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import browse
from turnout.sources.tables import read_table

# Default browse settings of the pages: the country filter and page sizes.
BROWSE_COUNTRY = "United States"
PAGE_SIZE = 10
FACET_SIZE = 20


def browse_groups(
    spark: SparkSession, base: str, country: str | None = BROWSE_COUNTRY, sort: str = "members",
    ascending: bool = False, page: int = 2, size: int = PAGE_SIZE,
) -> DataFrame:
    """One page of a country's groups in the order of a field; by default the second by members, largest first."""
    shown = browse.browse(read_table(spark, base, "group_store"), "localized_country_name", country, sort, ascending, page, size)
    return shown.select(F.col("position").cast("int"), "id", "name", "members")


BROWSE_GROUPS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY members DESC NULLS LAST, id) AS INT) AS position, id, name, members
  FROM group_store WHERE localized_country_name = 'United States')
WHERE position BETWEEN 11 AND 20
"""


def browse_events(
    spark: SparkSession, base: str, country: str | None = BROWSE_COUNTRY, sort: str = "yes_rsvp_count",
    ascending: bool = False, page: int = 1, size: int = PAGE_SIZE,
) -> DataFrame:
    """One page of a country's events in the order of a field; by default the first by yes count, largest first."""
    shown = browse.browse(read_table(spark, base, "event_store"), "group.localized_country_name", country, sort, ascending, page, size)
    return shown.select(F.col("position").cast("int"), "id", "name", "yes_rsvp_count")


BROWSE_EVENTS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY yes_rsvp_count DESC NULLS LAST, id) AS INT) AS position, id, name, yes_rsvp_count
  FROM event_store WHERE "group".localized_country_name = 'United States')
WHERE position BETWEEN 1 AND 10
"""


def browse_total_hits(spark: SparkSession, base: str, country: str | None = BROWSE_COUNTRY) -> DataFrame:
    """Number of a country's stored groups before paging."""
    return browse.total_hits(read_table(spark, base, "group_store"), "localized_country_name", country)


BROWSE_TOTAL_HITS_SQL = """
SELECT count(*) AS hits FROM group_store WHERE localized_country_name = 'United States'
"""


def group_country_facet(spark: SparkSession, base: str) -> DataFrame:
    """The twenty commonest localized country names among stored groups."""
    return browse.country_facet(read_table(spark, base, "group_store"), "localized_country_name", FACET_SIZE)


GROUP_COUNTRY_FACET_SQL = """
SELECT localized_country_name, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, localized_country_name) AS INT) AS rank
FROM group_store WHERE localized_country_name IS NOT NULL GROUP BY 1
ORDER BY count DESC, localized_country_name LIMIT 20
"""


def event_country_facet(spark: SparkSession, base: str) -> DataFrame:
    """The twenty commonest localized country names among stored events' groups."""
    return browse.country_facet(read_table(spark, base, "event_store"), "group.localized_country_name", FACET_SIZE)


EVENT_COUNTRY_FACET_SQL = """
SELECT "group".localized_country_name AS localized_country_name, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, "group".localized_country_name) AS INT) AS rank
FROM event_store WHERE "group".localized_country_name IS NOT NULL GROUP BY 1
ORDER BY count DESC, localized_country_name LIMIT 20
"""
