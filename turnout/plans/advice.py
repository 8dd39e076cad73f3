"""Advice on upcoming events, from the day the stored data count as the present."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import upcoming
from turnout.sources.tables import read_table

FROM_MS = 1_467_676_800_000  # 2016-07-05 00:00 UTC


def event_clashes(spark: SparkSession, base: str) -> DataFrame:
    """Which upcoming events of different groups start within three hours and 25 km of each other?"""
    return upcoming.event_clashes(read_table(spark, base, "event_store"), FROM_MS)


def recommend_events(spark: SparkSession, base: str) -> DataFrame:
    """Which ten upcoming events suit each member best?"""
    feed, stored, events = (read_table(spark, base, name) for name in ("rsvp_feed", "rsvp_store", "event_store"))
    return upcoming.recommend_events(feed, stored, events, FROM_MS)
