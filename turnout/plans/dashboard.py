"""Dashboard jobs over the RSVP feed: counters, boards, trending and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import activity
from turnout.sources.tables import read_table

# The limit the batch alert report uses, and the "last read" mark of the alert history.
REPORT_ALERT_LIMIT = 5
ALERTS_READ_UNTIL = "2016-07-02 00:00:00+00:00"
TRENDING_SEARCH_TEXT = "united"


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "rsvp_feed")


def country_counters(spark: SparkSession, base: str) -> DataFrame:
    """Total, yes and no responses per group country over the whole feed."""
    return activity.country_counters(_feed(spark, base))


COUNTRY_COUNTERS_SQL = """
SELECT "group".group_country AS country, count(*) AS total,
       count(*) FILTER (WHERE response = 'yes') AS yes,
       count(*) - count(*) FILTER (WHERE response = 'yes') AS no
FROM rsvp_feed WHERE "group" IS NOT NULL GROUP BY 1
"""


def city_counters(spark: SparkSession, base: str) -> DataFrame:
    """Total, yes and no responses per city, namesake cities of different countries apart."""
    return activity.city_counters(_feed(spark, base))


CITY_COUNTERS_SQL = """
SELECT "group".group_city AS city, "group".group_country AS country,
       "group".group_city || ' (' || "group".group_country || ')' AS label,
       count(*) AS total, count(*) FILTER (WHERE response = 'yes') AS yes,
       count(*) - count(*) FILTER (WHERE response = 'yes') AS no
FROM rsvp_feed WHERE "group" IS NOT NULL GROUP BY 1, 2
"""


def feed_overview(spark: SparkSession, base: str) -> DataFrame:
    """Headline numbers: responses, countries and city-country pairs."""
    return activity.overview(_feed(spark, base))


FEED_OVERVIEW_SQL = """
SELECT count(*) AS responses,
       count(DISTINCT coalesce("group".group_country, chr(0))) AS countries,
       count(DISTINCT (coalesce("group".group_city, chr(0)), coalesce("group".group_country, chr(0)))) AS places
FROM rsvp_feed WHERE "group" IS NOT NULL
"""


def response_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Messages per literal response value, each value its own bucket."""
    return activity.response_histogram(_feed(spark, base))


RESPONSE_HISTOGRAM_SQL = """
SELECT response, count(*) AS count FROM rsvp_feed GROUP BY 1 ORDER BY 1 DESC NULLS LAST
"""


def top_places(spark: SparkSession, base: str) -> DataFrame:
    """The ten countries with most responses, with position and yes/no split."""
    ranked = activity.top_places(activity.country_counters(_feed(spark, base)), "country", 10)
    return ranked.select(F.col("position").cast("int"), "country", "total", "yes", "no")


TOP_PLACES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, country) AS INT) AS position, country, total, yes, no
FROM (SELECT "group".group_country AS country, count(*) AS total,
             count(*) FILTER (WHERE response = 'yes') AS yes,
             count(*) - count(*) FILTER (WHERE response = 'yes') AS no
      FROM rsvp_feed WHERE "group" IS NOT NULL AND "group".group_country IS NOT NULL GROUP BY 1)
ORDER BY total DESC, country LIMIT 10
"""


def top_countries_named(spark: SparkSession, base: str) -> DataFrame:
    """The ten countries with most responses, by display name, with yes and no counts."""
    ranked = activity.top_places(activity.country_counters(_feed(spark, base)), "country", 10)
    named = activity.with_country_name(ranked, read_table(spark, base, "countries"), "country")
    return named.select(
        F.col("position").cast("int"), F.col("country").alias("code"), "display_name", "total", "yes", "no"
    )


TOP_COUNTRIES_NAMED_SQL = """
WITH c AS (
  SELECT "group".group_country AS code, count(*) AS total,
         count(*) FILTER (WHERE response = 'yes') AS yes
  FROM rsvp_feed WHERE "group" IS NOT NULL AND "group".group_country IS NOT NULL GROUP BY 1),
t AS (SELECT *, row_number() OVER (ORDER BY total DESC, code) AS position FROM c)
SELECT CAST(position AS INT) AS position, code, coalesce(n.name, code) AS display_name,
       total, yes, total - yes AS no
FROM t LEFT JOIN countries n ON n.alpha2 = upper(t.code) WHERE position <= 10
"""


def with_country_name(spark: SparkSession, base: str) -> DataFrame:
    """Display name of each country code seen in the feed, the code itself when unknown."""
    codes = (
        _feed(spark, base)
        .select(F.col("group.group_country").alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
    )
    return activity.with_country_name(codes, read_table(spark, base, "countries"), "code").select(
        "code", "display_name"
    )


WITH_COUNTRY_NAME_SQL = """
SELECT c.code, coalesce(n.name, c.code) AS display_name
FROM (SELECT DISTINCT "group".group_country AS code FROM rsvp_feed WHERE "group".group_country IS NOT NULL) c
LEFT JOIN countries n ON n.alpha2 = upper(c.code)
"""


def responses_by_event(spark: SparkSession, base: str) -> DataFrame:
    """Responses per event with the event's first-seen name, time and country."""
    return activity.responses_by_event(_feed(spark, base))


RESPONSES_BY_EVENT_SQL = """
SELECT event.event_id AS event_id,
       arg_min({'v': event.event_name}, (mtime, rsvp_id)).v AS name,
       arg_min({'v': event.time}, (mtime, rsvp_id)).v AS time,
       arg_min({'v': "group".group_country}, (mtime, rsvp_id)).v AS country,
       count(*) AS responses
FROM rsvp_feed WHERE event.event_id IS NOT NULL GROUP BY 1
"""


def top_events_by_country(spark: SparkSession, base: str) -> DataFrame:
    """The five events with most responses in each country over the whole feed."""
    return activity.top_events_by_country(_feed(spark, base), 5).withColumn("rank", F.col("rank").cast("int"))


TOP_EVENTS_BY_COUNTRY_SQL = """
WITH e AS (
  SELECT event.event_id AS event_id,
         arg_min({'v': event.event_name}, (mtime, rsvp_id)).v AS name,
         arg_min({'v': "group".group_country}, (mtime, rsvp_id)).v AS country,
         count(*) AS responses
  FROM rsvp_feed WHERE "group" IS NOT NULL AND event.event_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY responses DESC, name ASC NULLS LAST, event_id) AS rank
      FROM e WHERE responses > 1)
SELECT country, CAST(rank AS INT) AS rank, event_id, name, responses FROM r WHERE rank <= 5
"""


def burst_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Events with more than five messages in a sliding one-minute window."""
    alerts = activity.burst_alerts(_feed(spark, base), None, REPORT_ALERT_LIMIT)
    return alerts.select("window_start", "window_end", "event_id", "count")


# Sliding windows of 60 s every 40 s: a message at t lies in the windows
# starting at floor(t / 40 s) * 40 s and 40 s before that, when it is inside.
BURST_ALERTS_SQL = """
WITH w AS (
  SELECT event.event_id AS event_id, mtime, (mtime // 40000) * 40000 - k * 40000 AS ws
  FROM rsvp_feed, (VALUES (0), (1)) AS t(k) WHERE event.event_id IS NOT NULL)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       event_id, count(*) AS count
FROM w WHERE mtime >= ws AND mtime < ws + 60000
GROUP BY ws, event_id HAVING count(*) > 5
"""


def alert_history(spark: SparkSession, base: str) -> DataFrame:
    """Alerts newest first, only those after the last one read."""
    alerts = activity.burst_alerts(_feed(spark, base), None, REPORT_ALERT_LIMIT)
    return activity.alert_history(alerts, ALERTS_READ_UNTIL).select("position", "window_end", "event_id", "count")


ALERT_HISTORY_SQL = """
WITH w AS (
  SELECT event.event_id AS event_id, mtime, (mtime // 40000) * 40000 - k * 40000 AS ws
  FROM rsvp_feed, (VALUES (0), (1)) AS t(k) WHERE event.event_id IS NOT NULL),
a AS (SELECT make_timestamp((ws + 60000) * 1000) AS window_end, event_id, count(*) AS count
      FROM w WHERE mtime >= ws AND mtime < ws + 60000 GROUP BY ws, event_id HAVING count(*) > 5)
SELECT CAST(row_number() OVER (ORDER BY window_end DESC, event_id) AS INT) AS position, window_end, event_id, count
FROM a WHERE window_end > TIMESTAMPTZ '2016-07-02 00:00:00+00'
"""


def window_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Per sliding minute window, every event's count with the window's total."""
    return activity.window_leaderboard(_feed(spark, base)).select("window_start", "event_id", "count", "window_total")


WINDOW_LEADERBOARD_SQL = """
WITH w AS (
  SELECT event.event_id AS event_id, mtime, (mtime // 40000) * 40000 - k * 40000 AS ws
  FROM rsvp_feed, (VALUES (0), (1)) AS t(k) WHERE event.event_id IS NOT NULL),
c AS (SELECT ws, event_id, count(*) AS count FROM w WHERE mtime >= ws AND mtime < ws + 60000 GROUP BY 1, 2)
SELECT make_timestamp(ws * 1000) AS window_start, event_id, count,
       CAST(sum(count) OVER (PARTITION BY ws) AS BIGINT) AS window_total
FROM c
"""


def trending_board(spark: SparkSession, base: str) -> DataFrame:
    """Top five events per hour window (sliding by a minute) and country."""
    return activity.trending(_feed(spark, base)).withColumn("rank", F.col("rank").cast("int"))


TRENDING_BOARD_SQL = """
WITH m AS (
  SELECT event.event_id AS event_id, mtime, rsvp_id, event.event_name AS name, event.time AS time,
         "group".group_country AS country, mtime // 60000 AS minute
  FROM rsvp_feed WHERE "group" IS NOT NULL AND event.event_id IS NOT NULL),
x AS (SELECT m.*, minute - k AS start FROM m, range(0, 60) AS t(k)),
e AS (SELECT start, event_id, count(*) AS responses,
             arg_min({'v': name}, (mtime, rsvp_id)).v AS name, arg_min({'v': time}, (mtime, rsvp_id)).v AS time,
             arg_min({'v': country}, (mtime, rsvp_id)).v AS country
      FROM x GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY start, country
                                   ORDER BY responses DESC, name ASC NULLS LAST, event_id) AS rank
      FROM e WHERE responses > 1)
SELECT make_timestamp((start + 60) * 60000000) AS window_end, country, CAST(rank AS INT) AS rank,
       event_id, name, time, responses
FROM r WHERE rank <= 5
"""


def latest_trending(spark: SparkSession, base: str) -> DataFrame:
    """Current trending board: each country keeps the list of the last window it appeared in."""
    board = activity.latest_trending(activity.trending(_feed(spark, base)))
    return board.select("country", F.col("rank").cast("int"), "window_end", "event_id", "name", "responses")


LATEST_TRENDING_SQL = f"""
WITH b AS ({TRENDING_BOARD_SQL}),
l AS (SELECT country, max(window_end) AS last FROM b GROUP BY 1)
SELECT b.country, b.rank, b.window_end, b.event_id, b.name, b.responses
FROM b JOIN l ON b.country IS NOT DISTINCT FROM l.country AND b.window_end = l.last
"""


def search_trending(spark: SparkSession, base: str) -> DataFrame:
    """Trending board rows of countries whose display name contains "united", case ignored."""
    board = activity.latest_trending(activity.trending(_feed(spark, base)))
    found = activity.search_trending(board, read_table(spark, base, "countries"), TRENDING_SEARCH_TEXT)
    return found.select("country", "display_name", F.col("rank").cast("int"), "event_id", "responses")


SEARCH_TRENDING_SQL = f"""
WITH b AS ({LATEST_TRENDING_SQL})
SELECT b.country, coalesce(n.name, b.country) AS display_name, b.rank, b.event_id, b.responses
FROM b LEFT JOIN countries n ON n.alpha2 = upper(b.country)
WHERE lower(coalesce(n.name, b.country)) LIKE '%united%'
"""


def trending_messages(spark: SparkSession, base: str) -> DataFrame:
    """One trending message per window: a JSON array of the ranked events keyed by window end."""
    return activity.trending_messages(activity.trending(_feed(spark, base)))


def response_rate(spark: SparkSession, base: str) -> DataFrame:
    """Feed messages per second of message time."""
    return activity.response_rate(_feed(spark, base))


RESPONSE_RATE_SQL = """
SELECT make_timestamp((mtime // 1000) * 1000000) AS window_start, count(*) AS count FROM rsvp_feed GROUP BY 1
"""


def member_activity(spark: SparkSession, base: str) -> DataFrame:
    """Responses, yes share and distinct events of every member, for spotting heavy responders."""
    return activity.member_activity(_feed(spark, base))


MEMBER_ACTIVITY_SQL = """
SELECT member.member_id AS member_id, count(*) AS responses,
       count(*) FILTER (WHERE response = 'yes') / count(*) AS yes_share, count(DISTINCT event.event_id) AS events
FROM rsvp_feed WHERE member.member_id IS NOT NULL GROUP BY 1
"""


def event_response_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Responses per event and UTC hour, the input of burst and trending panels."""
    return activity.event_timeline(_feed(spark, base))


EVENT_RESPONSE_TIMELINE_SQL = """
SELECT event.event_id AS event_id, date_trunc('hour', make_timestamp(mtime * 1000)) AS hour, count(*) AS responses
FROM rsvp_feed WHERE event.event_id IS NOT NULL GROUP BY 1, 2
"""


def weekly_response_profile(spark: SparkSession, base: str) -> DataFrame:
    """When members of each country answer: enriched RSVPs by local weekday and hour."""
    return activity.weekly_profile(read_table(spark, base, "rsvp_store"))


WEEKLY_RESPONSE_PROFILE_SQL = """
SELECT "group".group_country AS country, week_day, local_hour, count(*) AS responses,
       count(*) FILTER (WHERE response = 'yes') AS yes
FROM rsvp_store WHERE week_day IS NOT NULL GROUP BY 1, 2, 3
"""
