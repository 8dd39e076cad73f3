"""Enrichment of RSVPs, events and groups from one another and from upstream.

Upstream documents come from landed catalogue tables (one fetched document
per row), so every lookup is a join: semi and anti joins find what is missing,
equi joins fetch it, and only fetched documents are decoded.  Adaptive execution
broadcasts sides that it has measured to be small and splits hot keys of others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.clock import event_local_fields, is_known_zone, rsvp_local_fields, in_day_range
from turnout.operators.tables import latest_per_key, patch, pending_rsvps, stale_groups
from turnout.schemas import ENRICHMENT_FIELDS, EVENT_STORE_COLUMNS, GROUP_COLUMNS
from turnout.session import work_path
from turnout.sources.documents import event_lists, number_field, parse_event_payloads, parse_group_payloads


# ---------------------------------------------------------------- RSVPs


def _group_facts(groups: DataFrame) -> DataFrame:
    """The four group columns enrichment needs, keyed by ``_gid``."""
    return groups.select(
        F.col("id").alias("_gid"),
        F.col("members").alias("_members"),
        F.col("localized_country_name").alias("_lcn"),
        F.col("timezone").alias("_zone"),
    )


def enrichment_columns(mtime: Column, members: Column, country_name: Column, zone: Column) -> dict[str, Column]:
    """The five enrichment fields; all null when there is no group or its zone is unknown."""
    known = is_known_zone(zone)
    local = rsvp_local_fields(mtime, zone)
    return {
        "group_members": F.when(known, members),
        "localized_country_name": F.when(known, country_name),
        "local_date": local["local_date"],
        "local_hour": local["local_hour"],
        "week_day": local["week_day"],
    }


def enrich_rsvps(rsvps: DataFrame, groups: DataFrame) -> DataFrame:
    """Adds (or replaces) the five enrichment fields from each RSVP's group.

    Joined by ``group.group_id``; every RSVP is kept.
    """
    facts = _group_facts(groups)
    joined = rsvps.join(facts, F.col("group.group_id") == F.col("_gid"), "left")
    fields = enrichment_columns(F.col("mtime"), F.col("_members"), F.col("_lcn"), F.col("_zone"))
    out = joined.drop(*[c for c in ENRICHMENT_FIELDS if c in rsvps.columns])
    for name, value in fields.items():
        out = out.withColumn(name, value)
    return out.drop("_gid", "_members", "_lcn", "_zone")


def latest_feed_rsvps(feed: DataFrame) -> DataFrame:
    """Per ``rsvp_id``, the newest message among those with a group."""
    return latest_per_key(feed.where(F.col("group").isNotNull()), "rsvp_id", ["mtime"])


def rsvp_local_time(rsvps: DataFrame, groups: DataFrame) -> DataFrame:
    """Each RSVP's time in its group's named zone; adds ``zone`` and the three clock fields."""
    zones = groups.select(F.col("id").alias("_gid"), F.col("timezone").alias("zone"))
    joined = rsvps.join(zones, F.col("group.group_id") == F.col("_gid"), "left").drop("_gid")
    for name, value in rsvp_local_fields(F.col("mtime"), F.col("zone")).items():
        joined = joined.withColumn(name, value)
    return joined


# ---------------------------------------------------------------- upstream groups


def referenced_groups(rsvps: DataFrame) -> DataFrame:
    """Distinct (group id, urlname) of RSVPs with a group."""
    return (
        rsvps.where(F.col("group").isNotNull())
        .select(F.col("group.group_id").alias("ref_id"), F.col("group.group_urlname").alias("ref_urlname"))
        .distinct()
    )


def discover_groups(rsvps: DataFrame, groups: DataFrame, catalog: DataFrame, match_id: bool = False) -> DataFrame:
    """Groups referenced by RSVPs but not stored, loaded from the catalogue by urlname.

    The latest-fetched document that decodes counts, so an HTML error page
    falls back to an earlier good fetch.  With ``match_id`` it must also carry
    the referenced id.  Stored groups are never refreshed.  Returns group
    document rows with ``group_location`` and a null ``events_extract``.

    Good documents are told apart while the latest is picked: a filter before
    that would move ahead of the join and decode the whole catalogue.
    """
    refs = referenced_groups(rsvps)
    missing = refs.join(groups.select(F.col("id").alias("ref_id")), "ref_id", "left_anti")
    fetched = parse_group_payloads(catalog.join(missing, F.col("urlname") == F.col("ref_urlname")))
    good = F.col("ok") & (F.col("ref_id") == F.col("group.id") if match_id else F.col("group.id").isNotNull())
    flat = fetched.select("ref_id", "ref_urlname", "fetched_at", F.coalesce(good, F.lit(False)).alias("_good"), "group.*")
    found = latest_per_key(flat, ["ref_id", "ref_urlname"], ["_good", "fetched_at"]).where("_good").select(*GROUP_COLUMNS)
    if not match_id:  # else the id is one of those that are missing
        found = found.join(groups.select("id"), "id", "left_anti")
    return found.dropDuplicates(["id"]).withColumn(
        "group_location", F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon"))
    ).withColumn("events_extract", F.lit(None).cast("int"))


def add_groups(groups: DataFrame, new_groups: DataFrame) -> DataFrame:
    """The group table with discovered groups appended."""
    return groups.unionByName(new_groups, allowMissingColumns=True)


# ---------------------------------------------------------------- events


def catalog_events(catalog: DataFrame) -> DataFrame:
    """Decoded upstream events; copies in the catalogue stay copies."""
    return parse_event_payloads(catalog).where(F.col("ok")).select("urlname", "requested_id", "event")


def _full_group(prefix: str = "_g_") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in GROUP_COLUMNS])


def embed_group(events: DataFrame, groups: DataFrame, group_id: str = "event.group.id") -> DataFrame:
    """Replaces each fetched event's stub group with the full stored group.

    ``events`` holds ``requested_id`` and a decoded ``event``; ``group_id``
    names the column that tells an event's group.  Events whose
    group is not stored are dropped.  Returns stored-event columns (keyed by
    the requested id) plus ``payload_id``, ``group_id`` and the local-time
    fields from the event's fixed UTC offset.
    """
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in GROUP_COLUMNS])
    joined = events.join(g, F.col(group_id) == F.col("_g_id"))
    out = joined.select(
        F.col("requested_id").alias("id"),
        F.col("event.name").alias("name"),
        F.col("event.utc_offset").alias("utc_offset"),
        F.col("event.time").alias("time"),
        F.col("event.waitlist_count").alias("waitlist_count"),
        F.col("event.yes_rsvp_count").alias("yes_rsvp_count"),
        F.coalesce(F.col("event.link"), F.col("event.event_url")).alias("link"),
        F.col("event.description").alias("description"),
        F.col("event.visibility").alias("visibility"),
        F.col("event.venue").alias("venue"),
        _full_group().alias("group"),
        F.lit(None).cast("int").alias("prediction_yes"),
        F.col("event.id").alias("payload_id"),
        F.col("_g_id").alias("group_id"),
    )
    for name, value in event_local_fields(F.col("time"), F.col("utc_offset")).items():
        out = out.withColumn(name, value)
    return out


def with_event_local_time(events: DataFrame) -> DataFrame:
    """Adds ``month``, ``week_day``, ``local_time`` and ``local_hour`` from the fixed offset."""
    for name, value in event_local_fields(F.col("time"), F.col("utc_offset")).items():
        events = events.withColumn(name, value)
    return events


def referenced_events(rsvps: DataFrame) -> DataFrame:
    """Distinct (event id, group urlname) pairs; nulls are values of their own."""
    return rsvps.select(
        F.col("event.event_id").alias("event_id"), F.col("group.group_urlname").alias("group_urlname")
    ).distinct()


def discover_events(rsvps: DataFrame, events: DataFrame, groups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events referenced by RSVPs but not stored, loaded upstream with their full group.

    Looked up by (requested id, urlname); stored under the requested id even
    when the fetched document carries another id.
    """
    refs = referenced_events(rsvps).where(F.col("event_id").isNotNull() & F.col("group_urlname").isNotNull())
    missing = refs.join(events.select(F.col("id").alias("event_id")), "event_id", "left_anti")
    wanted = (F.col("requested_id") == F.col("event_id")) & (F.col("urlname") == F.col("group_urlname"))
    found = catalog_events(catalog.join(missing, wanted, "left_semi"))
    return embed_group(found, groups).dropDuplicates(["id"])


def fetch_rsvp_events(rsvps: DataFrame, events: DataFrame, groups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events of RSVPs that are not stored, loaded upstream with the group that the RSVP names.

    As :func:`discover_events`, but the document's own stub group does not matter.
    Only documents that the join found are decoded, so bad ones are left out after it, as in :func:`discover_groups`.
    """
    refs = rsvps.select(
        F.col("event.event_id").alias("_event"), F.col("group.group_urlname").alias("_urlname"), F.col("group.group_id").alias("_group")
    ).distinct()
    missing = refs.join(events.select(F.col("id").alias("_event")), "_event", "left_anti")
    fetched = catalog.join(missing, (F.col("requested_id") == F.col("_event")) & (F.col("urlname") == F.col("_urlname")))
    first_good = F.first("event", ignorenulls=True).alias("event")
    found = parse_event_payloads(fetched).groupBy("requested_id", "urlname", "_group").agg(first_good).where(F.col("event").isNotNull())
    return embed_group(found, groups, "_group").dropDuplicates(["id"])


def add_events(events: DataFrame, new_events: DataFrame) -> DataFrame:
    """The event table with new events upserted by id (replacing stored rows wholly)."""
    stored = new_events.select(*EVENT_STORE_COLUMNS)
    kept = events.join(stored.select("id"), "id", "left_anti")
    return kept.unionByName(stored.select(*events.columns))


# ---------------------------------------------------------------- batch repair


def pending_event_ids(rsvps: DataFrame) -> DataFrame:
    return pending_rsvps(rsvps).select(F.col("event.event_id").alias("_eid")).where(F.col("_eid").isNotNull()).distinct()


def repair_rsvps(rsvps: DataFrame, events: DataFrame) -> DataFrame:
    """Recomputes the five fields of every RSVP of each stored event that has a pending RSVP.

    Values come from the group embedded in the stored event.  Returns the
    recomputed rows (all RSVP columns, new values).
    """
    wanted = events.join(pending_event_ids(rsvps), F.col("id") == F.col("_eid"), "left_semi")
    facts = wanted.select(
        F.col("id").alias("_ev"),
        F.col("group.members").alias("_members"),
        F.col("group.localized_country_name").alias("_lcn"),
        F.col("group.timezone").alias("_zone"),
    )
    joined = rsvps.join(facts, F.col("event.event_id") == F.col("_ev"))
    fields = enrichment_columns(F.col("mtime"), F.col("_members"), F.col("_lcn"), F.col("_zone"))
    out = joined
    for name, value in fields.items():
        out = out.withColumn(name, value)
    return out.drop("_ev", "_members", "_lcn", "_zone")


def orphan_event_ids(rsvps: DataFrame, events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Event ids of pending RSVPs found neither in the store nor upstream."""
    return (
        pending_event_ids(rsvps)
        .join(events.select(F.col("id").alias("_eid")), "_eid", "left_anti")
        .join(catalog.select(F.col("requested_id").alias("_eid")), "_eid", "left_anti")
    )


def purge_orphans(rsvps: DataFrame, events: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits the RSVP table into (kept, removed) by orphan events.

    Every RSVP of an orphan event is removed, pending or not; removed rows
    carry ``reason = "missing_event"`` so they can be restored.  The orphan
    events are found and stored first: while they are few, no RSVP is shuffled.
    """
    spark = rsvps.sparkSession
    path = work_path(spark, "orphan-events")
    orphan_event_ids(rsvps, events, catalog).write.parquet(path)
    orphans = spark.read.parquet(path)
    cond = F.col("event.event_id") == F.col("_eid")
    kept = rsvps.join(orphans, cond, "left_anti")
    removed = rsvps.join(orphans, cond, "left_semi").withColumn("reason", F.lit("missing_event"))
    return kept, removed


def repair_and_purge(rsvps: DataFrame, events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Repair and purge in one pass; adds ``status`` to every RSVP row.

    * ``repaired``: an RSVP of a stored event with a pending RSVP and a known
      zone; the five fields are recomputed from the event's group.
    * ``bad_zone``: a pending RSVP of such an event whose zone is unknown; removed.
    * ``missing_event``: an RSVP of an event that a pending RSVP refers to but
      that is neither stored nor upstream; removed.
    * ``kept``: every other row, unchanged.

    Removed rows are returned as they were, so that they can be restored.
    """
    pending_ids = pending_event_ids(rsvps)
    stored = events.join(pending_ids, F.col("id") == F.col("_eid"), "left_semi").select(
        F.col("id").alias("_ev"),
        F.lit("store").alias("_kind"),
        F.col("group.members").alias("_members"),
        F.col("group.localized_country_name").alias("_lcn"),
        F.col("group.timezone").alias("_zone"),
    )
    orphans = orphan_event_ids(rsvps, events, catalog).select(
        F.col("_eid").alias("_ev"),
        F.lit("missing").alias("_kind"),
        F.lit(None).cast("int").alias("_members"),
        F.lit(None).cast("string").alias("_lcn"),
        F.lit(None).cast("string").alias("_zone"),
    )
    actions = stored.unionByName(orphans)
    joined = rsvps.join(actions, F.col("event.event_id") == F.col("_ev"), "left")
    known = is_known_zone(F.col("_zone"))
    status = (
        F.when(F.col("_kind") == "missing", "missing_event")
        .when((F.col("_kind") == "store") & known, "repaired")
        .when((F.col("_kind") == "store") & F.col("week_day").isNull(), "bad_zone")
        .otherwise("kept")
    )
    fields = enrichment_columns(F.col("mtime"), F.col("_members"), F.col("_lcn"), F.col("_zone"))
    out = joined.withColumn("status", status)
    for name in ENRICHMENT_FIELDS:
        out = out.withColumn(
            name,
            F.when(F.col("status") == "repaired", fields[name]).otherwise(F.col(name)),
        )
    return out.drop("_ev", "_kind", "_members", "_lcn", "_zone")


def backfill_rsvps(rsvps: DataFrame, groups: DataFrame) -> DataFrame:
    """The RSVP table with pending rows enriched from ``groups``, which include discovered ones.

    Only the five fields of pending rows are patched; enriched rows keep their stored values.
    """
    enriched = enrich_rsvps(pending_rsvps(rsvps).select("rsvp_id", "mtime", "group"), groups)
    return patch(rsvps, enriched.select("rsvp_id", *ENRICHMENT_FIELDS), "rsvp_id", ENRICHMENT_FIELDS)


# ---------------------------------------------------------------- past events and counts


def backfill_group_events(
    groups: DataFrame, past_catalog: DataFrame, version: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Past events of stale groups, each with its full group; returns (events, stamped group ids).

    A stale group's catalogue payload must be a JSON array of event objects;
    otherwise the group gets no events and no stamp.  Elements without an id
    are dropped and, within one array, a later position wins for a repeated
    id.  Every stale group with a decoded payload (even an empty array) is
    stamped with ``version``.
    """
    stale = stale_groups(groups).drop("events_extract")
    wanted = past_catalog.join(stale.select(F.col("urlname")), "urlname", "left_semi")
    lists = event_lists(wanted).where(F.col("list_ok"))
    stamped = lists.select("urlname")
    elements = lists.select("urlname", F.posexplode("events").alias("position", "event")).where(
        F.col("event.id").isNotNull()
    )
    newest = latest_per_key(
        elements.select(F.col("event.id").alias("_id"), "urlname", "position", "event"),
        "_id",
        ["position", "urlname"],
    )
    g = stale.select(*[F.col(c).alias(f"_g_{c}") for c in GROUP_COLUMNS])
    joined = newest.join(g, F.col("urlname") == F.col("_g_urlname"))
    backfilled = joined.select(
        F.col("_id").alias("id"),
        F.col("event.name").alias("name"),
        F.col("event.utc_offset").alias("utc_offset"),
        F.col("event.time").alias("time"),
        F.col("event.waitlist_count").alias("waitlist_count"),
        F.col("event.yes_rsvp_count").alias("yes_rsvp_count"),
        F.coalesce(F.col("event.link"), F.col("event.event_url")).alias("link"),
        F.col("event.description").alias("description"),
        F.col("event.visibility").alias("visibility"),
        F.col("event.venue").alias("venue"),
        _full_group().alias("group"),
        F.lit(None).cast("int").alias("prediction_yes"),
    )
    stamped_ids = stale.join(stamped, "urlname", "left_semi").select("id")
    return backfilled, stamped_ids


def stamp_groups(groups: DataFrame, stamped_ids: DataFrame, version: int = 2) -> DataFrame:
    """Sets ``events_extract = version`` on the given groups; others unchanged."""
    changes = stamped_ids.withColumn("events_extract", F.lit(version).cast("int"))
    return patch(groups, changes, "id", ["events_extract"])


def reconcile_counts(events: DataFrame, catalog: DataFrame, as_of: str, days: int = 10) -> DataFrame:
    """Stored events of the ``days`` before ``as_of`` whose upstream yes count differs.

    Matched by id and group urlname; unparsable payloads and payloads without
    a count are ignored.  Null against a value counts as a difference.
    Returns ``id``, ``old_yes`` and ``new_yes``.
    """
    import datetime as _dt

    start = (_dt.date.fromisoformat(as_of) - _dt.timedelta(days=days)).isoformat()
    recent = events.where(in_day_range("time", start, as_of, include_end=False)).select(
        "id", F.col("group.urlname").alias("_urlname"), F.col("yes_rsvp_count").alias("old_yes")
    )
    counts = upstream_counts(recent, catalog).where(~F.col("old_yes").eqNullSafe(F.col("new_yes")))
    return counts.select("id", "old_yes", "new_yes").dropDuplicates(["id"])


def upstream_counts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Adds ``new_yes``, the upstream yes count, to events with ``id`` and ``_urlname``; events without one are left out."""
    fetched = catalog.join(events, (F.col("id") == F.col("requested_id")) & (F.col("_urlname") == F.col("urlname")))
    return fetched.select(*events.columns, number_field(F.col("payload"), "yes_rsvp_count").alias("new_yes")).where("new_yes is not null")


def apply_counts(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Patches ``yes_rsvp_count`` only; every other field stays as it is."""
    return patch(events, changes.select("id", F.col("new_yes").alias("yes_rsvp_count")), "id", ["yes_rsvp_count"])


def geo_cardinality(events: DataFrame) -> DataFrame:
    """Distinct group countries and cities of stored events, null counting as a value."""
    return events.agg(
        F.count_distinct(F.struct(F.col("group.country"))).alias("countries"),
        F.count_distinct(F.struct(F.col("group.city"))).alias("cities"),
    )


# ---------------------------------------------------------------- refreshing stored groups


def refreshed_groups(groups: DataFrame, catalog: DataFrame) -> DataFrame:
    """The group table with each group as its latest good upstream document tells it.

    A document counts if it was fetched for the group's urlname and has its id.  It replaces the whole
    row but for ``events_extract``; groups without one stay as they are.
    """
    wanted = catalog.join(groups.select(F.col("id").alias("_id"), "urlname"), "urlname")
    good = parse_group_payloads(wanted).where(F.col("ok") & (F.col("group.id") == F.col("_id")))
    latest = good.groupBy("_id").agg(F.max_by("group", "fetched_at").alias("_new"))
    joined = groups.join(latest, F.col("id") == F.col("_id"), "left")
    known = F.col("_new").isNotNull()
    return joined.select(*(F.when(known, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in GROUP_COLUMNS else c for c in groups.columns))


def with_current_group(events: DataFrame, groups: DataFrame) -> DataFrame:
    """Events with the stored group's row as their ``group``, and ``_stale``: whether it differed.  Events of unknown groups stay."""
    fields = events.schema["group"].dataType.names
    current = groups.select(F.col("id").alias("_id"), F.struct(*fields).alias("_current"))
    joined = events.join(current, F.col("group.id") == F.col("_id"), "left")
    stale = F.col("_current").isNotNull() & ~F.col("group").eqNullSafe(F.col("_current"))
    return joined.withColumn("_stale", stale).withColumn("group", F.coalesce("_current", "group")).drop("_id", "_current")


def refresh_report(before: DataFrame, after: DataFrame, events: DataFrame) -> DataFrame:
    """Groups that changed or had stale copies in ``events`` (as marked by :func:`with_current_group`), with what changed."""
    differs = [F.when(~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")), F.lit(c)) for c in before.columns]
    copies = events.where("_stale").groupBy(F.col("group.id").alias("id")).agg(F.count(F.lit(1)).alias("events_updated"))
    both = before.alias("b").join(after.alias("a"), F.col("b.id") == F.col("a.id")).select(
        F.col("b.id").alias("id"), F.array_sort(F.array_compact(F.array(*differs))).alias("changed"),
        F.col("b.members").alias("members_before"), F.col("a.members").alias("members_after"),
    )
    counted = both.join(copies, "id", "left").withColumn("events_updated", F.coalesce("events_updated", F.lit(0)))
    return counted.where((F.size("changed") > 0) | (F.col("events_updated") > 0))
