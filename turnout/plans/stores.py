"""Jobs that keep the RSVP, group and event tables complete and current.

Each job returns its report as a DataFrame and writes the updated tables as new
Parquet datasets under ``out``, by default a new folder in the session's work
folder (never over the tables it read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import enrich, tables
from turnout.schemas import ENRICHMENT_FIELDS
from turnout.session import work_path
from turnout.sources import documents
from turnout.sources.inferred import append_documents
from turnout.sources.tables import read_table, table_path, write_table

# Day of the daily reconciliation run and how many days back it looks.
RECONCILE_AS_OF = "2016-07-04"
RECONCILE_DAYS = 10
EXTRACT_VERSION = 2


def _stored(df: DataFrame, out: str, name: str) -> DataFrame:
    """Write a table to a job's folder and read it back, so that its later uses compute nothing again."""
    write_table(df, table_path(out, name))
    return df.sparkSession.read.parquet(table_path(out, name))


# ---------------------------------------------------------------- lookups


def pending_rsvps(spark: SparkSession, base: str) -> DataFrame:
    """Stored RSVPs still waiting for enrichment."""
    return tables.pending_rsvps(read_table(spark, base, "rsvp_store")).select(
        "rsvp_id", F.col("event.event_id").alias("event_id"), F.col("group.group_id").alias("group_id")
    )


PENDING_RSVPS_SQL = """
SELECT rsvp_id, event.event_id AS event_id, "group".group_id AS group_id FROM rsvp_store WHERE week_day IS NULL
"""


def stale_groups(spark: SparkSession, base: str) -> DataFrame:
    """Stored groups whose past events still need the version 2 backfill."""
    return tables.stale_groups(read_table(spark, base, "group_store"), EXTRACT_VERSION).select(
        "id", "urlname", "events_extract"
    )


STALE_GROUPS_SQL = """
SELECT id, urlname, events_extract FROM group_store WHERE events_extract IS DISTINCT FROM 2
"""


def lookup_events(spark: SparkSession, base: str) -> DataFrame:
    """Stored events that the feed's RSVPs refer to."""
    feed = read_table(spark, base, "rsvp_feed").select(F.col("event.event_id").alias("event_id"))
    found = tables.lookup(read_table(spark, base, "event_store"), "id", feed, "event_id")
    return found.select("id", "name", "time", F.col("group.id").alias("group_id"))


LOOKUP_EVENTS_SQL = """
SELECT id, name, time, "group".id AS group_id FROM event_store
WHERE id IN (SELECT event.event_id FROM rsvp_feed WHERE event.event_id IS NOT NULL)
"""


def referenced_events(spark: SparkSession, base: str) -> DataFrame:
    """Distinct pairs of event id and group urlname referenced by feed RSVPs."""
    return enrich.referenced_events(read_table(spark, base, "rsvp_feed"))


REFERENCED_EVENTS_SQL = """
SELECT DISTINCT event.event_id AS event_id, "group".group_urlname AS group_urlname FROM rsvp_feed
"""


def geo_cardinality(spark: SparkSession, base: str) -> DataFrame:
    """Distinct countries and cities of the groups of stored events, null counting as a value."""
    return enrich.geo_cardinality(read_table(spark, base, "event_store"))


GEO_CARDINALITY_SQL = """
SELECT count(DISTINCT coalesce("group".country, chr(0))) AS countries,
       count(DISTINCT coalesce("group".city, chr(0))) AS cities
FROM event_store
"""


# ---------------------------------------------------------------- local time


def event_local_time(spark: SparkSession, base: str) -> DataFrame:
    """Each stored event's local clock fields from its fixed UTC offset."""
    events = enrich.with_event_local_time(read_table(spark, base, "event_store"))
    return events.select("id", "month", "week_day", "local_time", "local_hour")


EVENT_LOCAL_TIME_SQL = """
SELECT id, strftime(make_timestamp((time + utc_offset) * 1000), '%B') AS month,
       strftime(make_timestamp((time + utc_offset) * 1000), '%A') AS week_day,
       strftime(make_timestamp((time + utc_offset) * 1000), '%H:%M') AS local_time,
       CAST(hour(make_timestamp((time + utc_offset) * 1000)) AS INT) AS local_hour
FROM event_store
"""


def rsvp_local_time(spark: SparkSession, base: str) -> DataFrame:
    """Each stored RSVP's time in its group's named time zone."""
    out = enrich.rsvp_local_time(read_table(spark, base, "rsvp_store").drop(*ENRICHMENT_FIELDS),
                                 read_table(spark, base, "group_store"))
    return out.select("rsvp_id", "zone", "local_date", "local_hour", "week_day")


# ---------------------------------------------------------------- RSVP table


def store_feed_messages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge typed feed messages into the RSVP table; the newest message of each RSVP wins."""
    merged = tables.store_messages(read_table(spark, base, "rsvp_store"), read_table(spark, base, "rsvp_feed").drop("received_at"))
    return tables.flat_rsvps(_stored(merged, out or work_path(spark, "store_feed_messages"), "rsvp_store"))


STORE_FEED_MESSAGES_SQL = """
WITH m AS (
  SELECT rsvp_id, arg_max({'v': mtime}, mtime).v AS mtime, arg_max({'v': response}, mtime).v AS response,
         arg_max({'v': event.event_id}, mtime).v AS event_id, arg_max({'v': "group".group_id}, mtime).v AS group_id,
         arg_max({'v': member.member_id}, mtime).v AS member_id, arg_max({'v': "group".group_lat}, mtime).v AS location_lat,
         arg_max({'v': "group".group_lon}, mtime).v AS location_lon
  FROM rsvp_feed WHERE "group" IS NOT NULL GROUP BY rsvp_id)
SELECT rsvp_id, mtime, response, event_id, group_id, member_id, location_lat, location_lon,
       CAST(NULL AS VARCHAR) AS week_day FROM m
UNION ALL
SELECT rsvp_id, mtime, response, event.event_id, "group".group_id, member.member_id, location.lat, location.lon, week_day
FROM rsvp_store WHERE rsvp_id NOT IN (SELECT rsvp_id FROM m)
"""


def rsvp_store_compaction(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fold the feed into the RSVP table, written by UTC day, and report per day what was replaced and written."""
    store = read_table(spark, base, "rsvp_store")
    log = read_table(spark, base, "rsvp_feed").drop("received_at").where(F.col("group").isNotNull())
    day = F.timestamp_millis("mtime").cast("date").alias("day")
    merged = tables.store_messages(store, log, by=day)
    write_table(merged, table_path(out or work_path(spark, "rsvp_store_compaction"), "rsvp_store"), partition_by=["day"])
    newest = log.groupBy("rsvp_id").agg(F.max("mtime").alias("mtime"))
    known = newest.select("rsvp_id", F.lit(1).alias("hit"))
    before = store.join(known, "rsvp_id", "left").select(day, F.lit(1).alias("before"), F.coalesce("hit", F.lit(0)).alias("replaced"), F.lit(0).alias("written"))
    written = newest.select(day, F.lit(0).alias("before"), F.lit(0).alias("replaced"), F.lit(1).alias("written"))
    days = before.union(written).groupBy("day").agg(
        F.sum("before").alias("rows_before"), F.sum("replaced").alias("replaced"), F.sum("written").alias("written")
    )
    return days.withColumn("rows_after", F.col("rows_before") - F.col("replaced") + F.col("written"))


RSVP_STORE_COMPACTION_SQL = """
WITH m AS (SELECT rsvp_id, max(mtime) AS mtime FROM rsvp_feed WHERE "group" IS NOT NULL GROUP BY 1),
merged AS (SELECT mtime FROM m UNION ALL SELECT mtime FROM rsvp_store WHERE rsvp_id NOT IN (SELECT rsvp_id FROM m)),
marked AS (
  SELECT mtime, 1 AS b, CAST(rsvp_id IN (SELECT rsvp_id FROM m) AS INT) AS r, 0 AS w, 0 AS a FROM rsvp_store
  UNION ALL SELECT mtime, 0, 0, 1, 0 FROM m
  UNION ALL SELECT mtime, 0, 0, 0, 1 FROM merged)
SELECT CAST(make_timestamp(mtime * 1000) AS DATE) AS day, CAST(sum(b) AS BIGINT) AS rows_before,
       CAST(sum(r) AS BIGINT) AS replaced, CAST(sum(w) AS BIGINT) AS written, CAST(sum(a) AS BIGINT) AS rows_after
FROM marked GROUP BY 1
"""


def enrich_rsvps(spark: SparkSession, base: str) -> DataFrame:
    """Enrich each feed RSVP (newest message per id) from the stored groups only."""
    latest = enrich.latest_feed_rsvps(read_table(spark, base, "rsvp_feed"))
    out = enrich.enrich_rsvps(latest, read_table(spark, base, "group_store"))
    return out.select("rsvp_id", *ENRICHMENT_FIELDS)


def backfill_pending_rsvps(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Enrich every pending stored RSVP, discovering missing groups and events upstream."""
    out = out or work_path(spark, "backfill_pending_rsvps")
    rsvps = read_table(spark, base, "rsvp_store")
    groups = read_table(spark, base, "group_store")
    events = read_table(spark, base, "event_store")
    pending = tables.pending_rsvps(rsvps)
    found = enrich.discover_groups(pending, groups, read_table(spark, base, "group_catalog"), match_id=True)
    all_groups = enrich.add_groups(groups, _stored(found, out, "new_groups"))
    patched = _stored(enrich.backfill_rsvps(rsvps, all_groups), out, "rsvp_store")
    new_events = enrich.discover_events(pending, events, all_groups, read_table(spark, base, "event_catalog"))
    write_table(all_groups, table_path(out, "group_store"))
    write_table(enrich.add_events(events, _stored(new_events, out, "new_events")), table_path(out, "event_store"))
    return patched.select("rsvp_id", *ENRICHMENT_FIELDS)


def repair_rsvps(spark: SparkSession, base: str) -> DataFrame:
    """Recompute enrichment of every RSVP of each stored event that has a pending RSVP."""
    out = enrich.repair_rsvps(read_table(spark, base, "rsvp_store"), read_table(spark, base, "event_store"))
    return out.select("rsvp_id", *ENRICHMENT_FIELDS)


def purge_orphan_rsvps(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Remove all RSVPs of events a pending RSVP refers to that exist neither stored nor upstream."""
    kept, removed = enrich.purge_orphans(
        read_table(spark, base, "rsvp_store"),
        read_table(spark, base, "event_store"),
        read_table(spark, base, "event_catalog"),
    )
    out = out or work_path(spark, "purge_orphan_rsvps")
    write_table(kept, table_path(out, "rsvp_store"))
    return _stored(removed, out, "removed_rsvps").select("rsvp_id", F.col("event.event_id").alias("event_id"), "reason")


PURGE_ORPHAN_RSVPS_SQL = """
WITH p AS (SELECT DISTINCT event.event_id AS eid FROM rsvp_store WHERE week_day IS NULL AND event.event_id IS NOT NULL),
o AS (SELECT eid FROM p WHERE eid NOT IN (SELECT id FROM event_store)
                        AND eid NOT IN (SELECT requested_id FROM event_catalog))
SELECT rsvp_id, event.event_id AS event_id, 'missing_event' AS reason
FROM rsvp_store WHERE event.event_id IN (SELECT eid FROM o)
"""


def repair_and_purge_rsvps(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Repair RSVPs of events with a pending RSVP and remove RSVPs of vanished events."""
    result = enrich.repair_and_purge(
        read_table(spark, base, "rsvp_store"),
        read_table(spark, base, "event_store"),
        read_table(spark, base, "event_catalog"),
    )
    removed, out = F.col("status").isin("bad_zone", "missing_event"), out or work_path(spark, "repair_and_purge_rsvps")
    result = _stored(result, out, "all_rsvps")
    write_table(result.where(~removed).drop("status"), table_path(out, "rsvp_store"))
    write_table(result.where(removed), table_path(out, "removed_rsvps"))
    return result.select("rsvp_id", "status", *(F.when(~removed, F.col(c)).alias(c) for c in ENRICHMENT_FIELDS))


# ---------------------------------------------------------------- groups and events


def discover_missing_groups(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Groups referenced by RSVPs but not stored, loaded from the upstream catalogue."""
    groups = read_table(spark, base, "group_store")
    found = enrich.discover_groups(read_table(spark, base, "rsvp_feed"), groups, read_table(spark, base, "group_catalog"))
    out = out or work_path(spark, "discover_missing_groups")
    found = _stored(found, out, "new_groups")
    write_table(enrich.add_groups(groups, found), table_path(out, "group_store"))
    return found.select("id", "urlname", "name", "members", "country", "timezone", "lat", "lon")


def discover_missing_events(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Events referenced by RSVPs but not stored, loaded upstream with their full group."""
    events = read_table(spark, base, "event_store")
    found = enrich.discover_events(
        read_table(spark, base, "rsvp_feed"),
        events,
        read_table(spark, base, "group_store"),
        read_table(spark, base, "event_catalog"),
    )
    out = out or work_path(spark, "discover_missing_events")
    found = _stored(found, out, "new_events")
    write_table(enrich.add_events(events, found), table_path(out, "event_store"))
    return found.select(
        "id", "payload_id", "group_id", "name", "time", "utc_offset", "yes_rsvp_count",
        "month", "week_day", "local_time", "local_hour",
    )


def embed_group(spark: SparkSession, base: str) -> DataFrame:
    """Each fetched event with its full stored group and local-time fields."""
    fetched = enrich.catalog_events(read_table(spark, base, "event_catalog"))
    groups = read_table(spark, base, "group_store")
    out = enrich.embed_group(fetched, groups)
    return out.select(
        F.col("id").alias("requested_id"),
        "group_id",
        F.col("group.members").alias("group_members"),
        F.col("group.timezone").alias("group_timezone"),
        "month", "week_day", "local_time", "local_hour",
    ).dropDuplicates(["requested_id"])


def backfill_group_events(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Backfill past events of groups not yet at extract version 2 and stamp those groups."""
    groups = read_table(spark, base, "group_store")
    events, stamped = enrich.backfill_group_events(groups, read_table(spark, base, "past_event_catalog"), EXTRACT_VERSION)
    out = out or work_path(spark, "backfill_group_events")
    events = _stored(events, out, "new_events")
    write_table(enrich.add_events(read_table(spark, base, "event_store"), events), table_path(out, "event_store"))
    write_table(enrich.stamp_groups(groups, stamped, EXTRACT_VERSION), table_path(out, "group_store"))
    return events.select("id", F.col("group.id").alias("group_id"), "name", "time", "utc_offset", "yes_rsvp_count")


def reconcile_yes_counts(
    spark: SparkSession, base: str, out: str | None = None, as_of: str = RECONCILE_AS_OF, days: int = RECONCILE_DAYS
) -> DataFrame:
    """Replace stored yes counts of the events of the ``days`` before ``as_of`` with final upstream counts."""
    events = read_table(spark, base, "event_store")
    changes = enrich.reconcile_counts(events, read_table(spark, base, "event_catalog"), as_of, days)
    out = out or work_path(spark, "reconcile_yes_counts")
    changes = _stored(changes, out, "changes")
    write_table(enrich.apply_counts(events, changes), table_path(out, "event_store"))
    return changes


# ---------------------------------------------------------------- decoding


def parse_rsvp_lines(spark: SparkSession, base: str) -> DataFrame:
    """Decode raw feed lines into typed RSVP rows with a status per line."""
    parsed, _ = documents.parse_rsvp_lines(read_table(spark, base, "feed_lines"))
    return parsed.select(
        "line_id", "status",
        F.col("rsvp.rsvp_id").alias("rsvp_id"), F.col("rsvp.mtime").alias("mtime"),
        F.col("rsvp.response").alias("response"), F.col("rsvp.guests").alias("guests"),
        F.col("rsvp.event.event_id").alias("event_id"), F.col("rsvp.group.group_id").alias("group_id"),
        F.col("rsvp.member.member_id").alias("member_id"),
    )


def parse_group_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Decode fetched upstream group documents, flagging those that are not group JSON."""
    parsed = documents.parse_group_payloads(read_table(spark, base, "group_catalog"))
    return parsed.select(
        "urlname", "fetched_at", "ok",
        F.col("group.id").alias("id"), F.col("group.name").alias("name"),
        F.col("group.members").alias("members"), F.col("group.country").alias("country"),
        F.col("group.timezone").alias("timezone"), F.col("group.category.id").alias("category_id"),
        F.col("group.group_photo.id").alias("photo_id"),
    )


def parse_event_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Decode fetched upstream event documents with their stub group."""
    parsed = documents.parse_event_payloads(read_table(spark, base, "event_catalog"))
    return parsed.select(
        "requested_id", "ok",
        F.col("event.id").alias("id"), F.col("event.name").alias("name"),
        F.col("event.time").alias("time"), F.col("event.utc_offset").alias("utc_offset"),
        F.col("event.yes_rsvp_count").alias("yes_rsvp_count"),
        F.col("event.group.id").alias("group_id"), F.col("event.venue.id").alias("venue_id"),
    )


def parse_past_event_payloads(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per event listed in each group's fetched list of past events."""
    rows = documents.explode_event_lists(read_table(spark, base, "past_event_catalog"))
    return rows.select(
        "urlname", F.col("position").cast("int").alias("position"),
        F.col("event.id").alias("id"), F.col("event.name").alias("name"),
        F.col("event.time").alias("time"), F.col("event.utc_offset").alias("utc_offset"),
        F.col("event.yes_rsvp_count").alias("yes_rsvp_count"), F.col("event.group.id").alias("group_id"),
    )


def load_inferred(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Append the landed feed documents to the table of documents at ``table``, by default a new one, and report its fields."""
    return append_documents(read_table(spark, base, "feed_lines"), table or work_path(spark, "feed_documents"))


def refresh_stored_groups(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Refresh stored groups from upstream, carry them into the copies that events hold, and report what changed."""
    out = out or work_path(spark, "refresh_stored_groups")
    groups, events = read_table(spark, base, "group_store"), read_table(spark, base, "event_store")
    current = _stored(enrich.refreshed_groups(groups, read_table(spark, base, "group_catalog")), out, "group_store")
    marked = enrich.with_current_group(events, current)
    write_table(marked.drop("_stale"), table_path(out, "event_store"))
    return enrich.refresh_report(groups, current, marked)
