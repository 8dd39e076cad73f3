"""Advice on upcoming events: clashes for organisers, recommendations for members."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.ranking import with_positions
from turnout.session import work_root

EARTH_KM = 6371.0


def _place(source: str) -> Column:
    """The latitude and longitude of a venue or group, null unless both are valid."""
    lat, lon = F.col(f"{source}.lat"), F.col(f"{source}.lon")
    return F.when(lat.between(-90, 90) & lon.between(-180, 180), F.struct(lat.alias("lat"), lon.alias("lon")))  # NaN is above all numbers


def distance_km(a: str, b: str) -> Column:
    """The great-circle distance between two places in degrees."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(f"{p}.{c}") for p in (a, b) for c in ("lat", "lon"))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def event_clashes(events: DataFrame, start_ms: int, hours: float = 3, km: float = 25) -> DataFrame:
    """Pairs of events of different groups, from ``start_ms`` on, that are close in time and place.

    Space (in three dimensions, so that no meridian or pole is special) and time are cut into cells.
    One event of a pair is in its own cell, the other in every cell within reach, about seven; so each
    pair meets once, in an equality join.
    """
    reach = hours * 3_600_000
    rows = events.where((F.col("time") >= start_ms) & F.col("group.id").isNotNull()).select(
        "id", "time", F.col("group.id").alias("group_id"), F.coalesce(_place("venue"), _place("group")).alias("place")
    ).where("place is not null")
    lat, lon = F.radians("place.lat"), F.radians("place.lon")
    axes = {  # position, reach and width of a cell
        "x": (EARTH_KM * F.cos(lat) * F.cos(lon), km + 0.01, 4 * km),
        "y": (EARTH_KM * F.cos(lat) * F.sin(lon), km + 0.01, 4 * km),
        "z": (EARTH_KM * F.sin(lat), km + 0.01, 4 * km),
        "t": (F.col("time"), reach, 2 * reach),
    }
    one = rows.select(F.struct("*").alias("a"), *(F.floor(at / width).alias(c) for c, (at, _, width) in axes.items()))
    other = rows.select(F.struct("*").alias("b"), *(at.alias(f"at_{c}") for c, (at, _, _) in axes.items()))
    for c, (_, near, width) in axes.items():
        at = F.col(f"at_{c}")
        other = other.withColumn(c, F.explode(F.sequence(F.floor((at - near) / width), F.floor((at + near) / width)))).drop(f"at_{c}")
    apart, distance = F.abs(F.col("a.time") - F.col("b.time")), distance_km("a.place", "b.place")
    pairs = one.join(other, list(axes)).where((F.col("a.id") < F.col("b.id")) & (F.col("a.group_id") != F.col("b.group_id")))
    return pairs.where((apart <= reach) & (distance <= km)).select(
        F.col("a.id").alias("event_id"), F.col("b.id").alias("other_event_id"),
        F.floor(apart / 60_000).cast("int").alias("minutes_apart"), F.round(distance, 1).alias("distance_km"),
    )


def recommend_events(
    feed: DataFrame, stored: DataFrame, events: DataFrame, start_ms: int, first: int = 10, member_rows: int = 8192, event_rows: int = 16384
) -> DataFrame:
    """For each member the ``first`` events from ``start_ms`` on that best match the topics of the groups they attend.

    Events of groups in the cities of the member's own groups count, but for those the member has
    answered.  Events lie in blocks, city by city, and members meet only the blocks of their cities.
    A block scores its events for up to about ``member_rows`` members at once and returns no more than
    the best of each member, so that pairs of members and events are never stored.
    """
    rows = [
        df.where("group.group_id is not null and member.member_id is not null").select(
            F.col("member.member_id").alias("member_id"), F.col("event.event_id").alias("event_id"), "response",
            F.col("group.group_id").alias("group_id"), "mtime", "rsvp_id", F.lit(live).alias("live"),
            F.struct(
                F.trim("group.group_city").alias("city"), F.col("group.group_country").alias("country"),
                F.array_distinct(F.array_compact("group.group_topics.urlkey")).alias("topics"),
            ).alias("about"),
        )
        for df, live in ((feed, True), (stored, False))
    ]
    answers = rows[0].union(rows[1])
    work_root(events.sparkSession)
    groups = answers.groupBy("group_id").agg(F.max_by("about", F.struct("mtime", "rsvp_id", "live")).alias("about")).select("group_id", "about.*").checkpoint()
    attended = answers.where("response = 'yes'").select("member_id", "group_id").distinct().join(groups, "group_id")

    upcoming = events.where(F.col("time") >= start_ms).select(F.col("group.id").alias("group_id"), F.col("id").alias("event_id"), "time")
    offered = upcoming.join(groups.where("city is not null and country is not null and size(topics) > 0"), "group_id")
    placed = with_positions(offered, [F.col(c) for c in ("city", "country", "time", "event_id")])
    placed = placed.withColumn("block", F.floor(F.col("position") / event_rows).cast("int"))
    spans = placed.groupBy("city", "country", "block").agg(F.min("position").alias("start"), F.max("position").alias("end"))

    topics = attended.select("member_id", F.explode("topics").alias("topic")).groupBy("member_id", "topic").agg(F.count(F.lit(1)).alias("weight"))
    wishes = topics.groupBy("member_id").agg(F.collect_list(F.struct("topic", "weight")).alias("t")).select("member_id", "t.topic", "t.weight").checkpoint()
    parts = 1 + wishes.count() // member_rows
    near = attended.select("member_id", "city", "country").distinct().join(spans, ["city", "country"])
    near = near.groupBy("member_id", "block").agg(F.collect_list(F.struct("start", "end")).alias("s")).select("member_id", "block", "s.start", "s.end")
    answered = answers.select("member_id", "event_id").distinct().join(placed.select("event_id", "position", "block"), "event_id")
    answered = answered.groupBy("member_id", "block").agg(F.collect_list("position").alias("answered"))
    part = F.pmod(F.xxhash64("member_id"), F.lit(parts)).cast("int").alias("part")
    members = near.join(answered, ["member_id", "block"], "left").join(wishes, "member_id").select("*", part)
    shown = placed.select(F.col("block").alias("shelf"), "position", "time", "event_id", "topics", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def best(members: pd.DataFrame, events: pd.DataFrame) -> pd.DataFrame:
        return best_events(members, events, first)

    found = members.groupBy("block", "part").cogroup(shown.groupBy("shelf", "part")).applyInPandas(best, "member_id long, time long, event_id string, score long")
    order = Window.partitionBy("member_id").orderBy(F.desc("score"), "time", "event_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first).select("member_id", "rank", "event_id", "score")


def best_events(members: pd.DataFrame, events: pd.DataFrame, first: int, rows: int = 1024, width: int = 2048) -> pd.DataFrame:
    """The ``first`` events of a block for each member, of those with a score above zero that the member has not answered.

    A member's ``start`` and ``end`` are the positions between which the events of their cities lie.
    """
    events = events.sort_values(["time", "event_id"], na_position="first").assign(turn=np.arange(len(events))).sort_values("position")
    position, turn = events["position"].to_numpy(), events["turn"].to_numpy()
    sizes = events["topics"].map(len).to_numpy()
    code, names = pd.factorize(np.concatenate([np.zeros(0, object), *events["topics"]]))
    names, until = pd.Index(names), np.cumsum(sizes)
    found = [np.zeros((3, 0), np.int64)]
    for at in range(0, len(members) if len(events) else 0, rows):
        some = members.iloc[at : at + rows]
        wish, owner = names.get_indexer(np.concatenate(list(some["topic"]))), np.repeat(np.arange(len(some)), some["topic"].map(len))
        weight = np.zeros((len(some), len(names)))
        weight[owner[wish >= 0], wish[wish >= 0]] = np.concatenate(list(some["weight"]))[wish >= 0]
        seen = [np.zeros(0, np.int64) if x is None or np.ndim(x) == 0 else x for x in some["answered"]]
        by, seen = np.repeat(np.arange(len(some)), [len(x) for x in seen]), np.searchsorted(position, np.concatenate(seen)).astype(np.int64)
        spans = pd.DataFrame({"start": np.concatenate(list(some["start"])), "end": np.concatenate(list(some["end"])), "member": np.repeat(np.arange(len(some)), some["start"].map(len))})
        for (start, end), own in spans.groupby(["start", "end"])["member"]:
            own, low, high = np.sort(own.to_numpy()), *np.searchsorted(position, [start, end + 1])
            for left in range(low, high, width):
                right = min(left + width, high)
                inside = code[until[left] - sizes[left] : until[right - 1]]
                used, local = np.unique(inside, return_inverse=True)
                has = np.zeros((len(used), right - left))
                has[local, np.repeat(np.arange(right - left), sizes[left:right])] = 1
                score = weight[np.ix_(own, used)] @ has
                hit = (seen >= left) & (seen < right) & np.isin(by, own)
                score[np.searchsorted(own, by[hit]), seen[hit] - left] = 0
                key = np.where(score > 0, score * len(events) - turn[left:right], -np.inf)  # earlier events first among equal scores
                top = np.argpartition(key, -first, axis=1)[:, -first:] if first < right - left else np.arange(right - left) + np.zeros((len(own), 1), np.int64)
                points = np.take_along_axis(score, top, axis=1)
                i, j = np.nonzero(points)
                found.append(np.stack([at + own[i], left + top[i, j], points[i, j].astype(np.int64)]))
    member, event, score = np.concatenate(found, axis=1)
    order = np.lexsort([turn[event], -score, member])
    member, event, score = member[order], event[order], score[order]
    kept = np.arange(len(member)) - np.searchsorted(member, member) < first
    chosen = events.iloc[event[kept]]
    return pd.DataFrame({"member_id": members["member_id"].to_numpy()[member[kept]], "time": chosen["time"].to_numpy(), "event_id": chosen["event_id"].to_numpy(), "score": score[kept]})
