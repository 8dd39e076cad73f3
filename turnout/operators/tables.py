"""Keyed table maintenance: upsert, patch and lookups.

Parquet tables have no ``MERGE``; each operator returns the merged table,
which the caller writes to a new folder.  Keys are matched across all
partitions, since a changed row can move to another partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.schemas import ENRICHMENT_FIELDS


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def latest_per_key(changes: DataFrame, key: str | Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """The change with the highest ``order_by`` for each key.

    Aggregates ``max_by`` of the whole row, so the reduction is partial
    (map-side) and a hot key never gathers its rows in one task.
    """
    keys = _keys(key)
    others = [c for c in changes.columns if c not in keys]
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    row = F.struct(*[F.col(c) for c in others])
    return changes.groupBy(*keys).agg(F.max_by(row, order).alias("_row")).select(*keys, "_row.*")


def upsert(target: DataFrame, changes: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Insert or wholly replace rows by key: a change always beats the stored row.

    ``changes`` must already hold one row per key (see :func:`latest_per_key`).
    """
    keys = _keys(key)
    kept = target.join(changes.select(*keys), keys, "left_anti")
    return kept.unionByName(changes.select(*target.columns), allowMissingColumns=False)


def patch(target: DataFrame, changes: DataFrame, key: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Overwrite only ``columns`` of rows whose key is in ``changes``; never inserts.

    ``changes`` holds the key and the new values, one row per key.
    """
    keys = _keys(key)
    renamed = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    joined = target.join(renamed, keys, "left")
    out = [
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)


def lookup(df: DataFrame, key: str, ids: DataFrame, id_column: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals some id in ``ids``; unknown ids yield nothing.

    A semi join: repeated ids never repeat rows.  Ids are made distinct before
    the shuffle, so a frequent one is no burden.
    """
    id_column = id_column or key
    wanted = ids.select(F.col(id_column).alias("_id")).where(F.col("_id").isNotNull()).distinct()
    return df.join(wanted, df[key] == wanted["_id"], "left_semi")


def pending_rsvps(rsvps: DataFrame) -> DataFrame:
    """Stored RSVPs still waiting for enrichment: ``week_day`` is null."""
    return rsvps.where(F.col("week_day").isNull())


def stale_groups(groups: DataFrame, version: int = 2) -> DataFrame:
    """Groups whose past events are not yet at backfill ``version`` (null included)."""
    return groups.where(~F.col("events_extract").eqNullSafe(F.lit(version)))


def where_term(df: DataFrame, field: str, value) -> DataFrame:
    """Optional exact, whole-value filter on a possibly nested field."""
    if value is None:
        return df
    return df.where(F.col(field) == F.lit(value))


def feed_message_to_stored(messages: DataFrame) -> DataFrame:
    """A feed message as a stored RSVP row.

    ``location`` is the group's coordinates (not the venue's) and the
    enrichment fields start out null.
    """
    base = ["rsvp_id", "guests", "mtime", "response", "visibility", "event", "member", "group", "venue"]
    return messages.select(
        *[F.col(f"`{c}`") for c in base],
        F.struct(F.col("group.group_lat").alias("lat"), F.col("group.group_lon").alias("lon")).alias("location"),
        F.lit(None).cast("int").alias("group_members"),
        F.lit(None).cast("string").alias("localized_country_name"),
        F.lit(None).cast("bigint").alias("local_date"),
        F.lit(None).cast("int").alias("local_hour"),
        F.lit(None).cast("string").alias("week_day"),
    )


def store_messages(store: DataFrame, messages: DataFrame, by: Column | None = None, slice_rows: int = 200_000) -> DataFrame:
    """Merge typed feed messages into the stored RSVP table.

    Messages without a group are rejected.  Per ``rsvp_id`` the newest message
    wins and replaces the stored row wholly, even a stored row with a later
    ``mtime``.  Merging the same messages twice gives the same table.

    ``by``, a function of ``mtime``, adds itself as a column (its alias) whose equal values lie
    together, in slices of about ``slice_rows`` rows.  What stays is decided on ids and times alone;
    a mark of it goes where its row goes, so that whole rows move and are sorted only once.
    """
    accepted = messages.where(F.col("group").isNotNull())
    if by is None:
        return upsert(store, feed_message_to_stored(latest_per_key(accepted, "rsvp_id", ["mtime"])), "rsvp_id")
    newest = accepted.groupBy("rsvp_id").agg(F.max("mtime").alias("mtime"))
    untouched = store.select("rsvp_id", "mtime").join(newest.select("rsvp_id"), "rsvp_id", "left_anti").distinct()
    rows = [
        df.withColumns({"_stored": F.lit(stored), "_mark": F.lit(mark)})
        for df, stored, mark in (
            (store, True, False), (feed_message_to_stored(accepted).select(*store.columns), False, False), (untouched, True, True), (newest, False, True),
        )
    ]
    every = rows[0].unionByName(rows[1]).unionByName(rows[2], True).unionByName(rows[3], True).select("*", by)
    name = every.columns[-1]
    sizes = rows[2].unionByName(rows[3]).select(by).groupBy(name).agg(F.ceil(F.count(F.lit(1)) / slice_rows).alias("_slices"))
    sizes = sizes.withColumnRenamed(name, "_by")
    sliced = every.join(F.broadcast(sizes), F.col(name).eqNullSafe(F.col("_by")), "left").withColumn(
        "_slice", F.pmod(F.xxhash64("rsvp_id"), F.coalesce("_slices", F.lit(1)))
    )
    same = Window.partitionBy(name, "_slice", "rsvp_id", "_stored").orderBy(F.desc("_mark"), F.desc("mtime"))
    placed = sliced.repartition(name, "_slice").withColumns({"_stays": F.first("_mark").over(same), "_nth": F.row_number().over(same)})
    stays = ~F.col("_mark") & F.col("_stays") & (F.col("_stored") | (F.col("_nth") == 2))  # the first is the mark
    return placed.where(stays).select(*store.columns, name)


def flat_rsvps(rsvps: DataFrame) -> DataFrame:
    """Key fields of stored RSVPs, flattened for reports."""
    return rsvps.select(
        "rsvp_id", "mtime", "response",
        F.col("event.event_id").alias("event_id"),
        F.col("group.group_id").alias("group_id"),
        F.col("member.member_id").alias("member_id"),
        F.col("location.lat").alias("location_lat"),
        F.col("location.lon").alias("location_lon"),
        "week_day",
    )


__all__ = [
    "ENRICHMENT_FIELDS", "latest_per_key", "upsert", "patch", "lookup", "pending_rsvps",
    "stale_groups", "where_term", "feed_message_to_stored", "store_messages", "flat_rsvps",
]
