"""Feed activity: counters, per-event counts, rankings, burst windows and trending.

All windowed transforms accept a batch or a streaming DataFrame of feed
messages.  Windows are aligned to the epoch on message time (``mtime``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_ALERT_LIMIT = 5
LIMIT_SETTING = "MESSAGES_PER_MINUTE"


def message_time(df: DataFrame) -> Column:
    return F.timestamp_millis(F.col("mtime"))


def _first_seen(*fields: Column) -> Column:
    """Earliest row by ``(mtime, rsvp_id)`` carried through an aggregation.

    ``min`` of a struct compares its fields in order; equal ``(mtime,
    rsvp_id)`` rows are copies, so the choice is deterministic.
    """
    return F.min(F.struct(F.col("mtime").alias("_mtime"), F.col("rsvp_id").alias("_rsvp_id"), *fields))


# ---------------------------------------------------------------- counters


def place_counts(feed: DataFrame) -> DataFrame:
    """Total and yes responses per (city, country), over messages with a group.

    Anything other than exactly ``"yes"`` (null included) is a no.  Counts are
    reduced map-side, so a hot city costs nothing extra.
    """
    return (
        feed.where(F.col("group").isNotNull())
        .groupBy(F.col("group.group_city").alias("city"), F.col("group.group_country").alias("country"))
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("response") == "yes").alias("yes"))
        .withColumn("no", F.col("total") - F.col("yes"))
    )


def country_counters(feed: DataFrame) -> DataFrame:
    """``total``, ``yes`` and ``no`` per group country (null is its own row)."""
    return (
        feed.where(F.col("group").isNotNull())
        .groupBy(F.col("group.group_country").alias("country"))
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("response") == "yes").alias("yes"))
        .withColumn("no", F.col("total") - F.col("yes"))
    )


def place_label(city: Column, country: Column) -> Column:
    """``"<city> (<country>)"``, null when either part is null."""
    return F.concat(city, F.lit(" ("), country, F.lit(")"))


def city_counters(feed: DataFrame) -> DataFrame:
    """The counters per ``"<city> (<country>)"``; namesake cities stay apart."""
    return place_counts(feed).select(
        "city", "country", place_label(F.col("city"), F.col("country")).alias("label"), "total", "yes", "no"
    )


def overview(feed: DataFrame) -> DataFrame:
    """Total responses, distinct countries and distinct city-country pairs.

    Null counts as a value.  Computed over the per-place counts, so only one
    small shuffle is needed.
    """
    places = place_counts(feed)
    return places.agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("responses"),
        F.count_distinct(F.struct("country")).alias("countries"),
        F.count(F.lit(1)).alias("places"),
    )


def response_histogram(feed: DataFrame) -> DataFrame:
    """Messages per literal ``response`` value (null its own bucket), labels descending."""
    return feed.groupBy("response").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc_nulls_last("response"))


def top_places(counters: DataFrame, key: str = "country", n: int = 10) -> DataFrame:
    """The ``n`` places with the highest total, with position 1..n.

    A top-k: each task keeps ``n`` rows before the final merge.
    """
    order = [F.desc("total"), F.asc(key)]
    top = counters.where(F.col(key).isNotNull()).orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def with_country_name(df: DataFrame, countries: DataFrame, code: str, name: str = "display_name") -> DataFrame:
    """Display name of a country code, matched upper-cased; unknown codes stay as they are."""
    names = countries.select(F.col("alpha2").alias("_alpha2"), F.col("name").alias("_name"))
    joined = df.join(names, F.upper(df[code]) == F.col("_alpha2"), "left")
    return joined.withColumn(name, F.coalesce(F.col("_name"), F.col(code))).drop("_alpha2", "_name")


# ---------------------------------------------------------------- events


def responses_by_event(feed: DataFrame) -> DataFrame:
    """Per event id: ``responses`` (rows, repeats included, guests ignored) and
    the name, time and group country of the earliest row by ``(mtime, rsvp_id)``."""
    first = _first_seen(
        F.col("event.event_name").alias("name"),
        F.col("event.time").alias("time"),
        F.col("group.group_country").alias("country"),
    )
    return (
        feed.where(F.col("event.event_id").isNotNull())
        .groupBy(F.col("event.event_id").alias("event_id"))
        .agg(F.count(F.lit(1)).alias("responses"), first.alias("_first"))
        .select("event_id", "_first.name", "_first.time", "_first.country", "responses")
    )


def rank_events(counts: DataFrame, partition: list[str], n: int = 5, min_responses: int = 1) -> DataFrame:
    """Keeps ``responses > min_responses`` and the top ``n`` per partition.

    Order: responses descending, name ascending (nulls last), event id.  The
    rank bound is a literal, so Spark plans a partial top-k before the shuffle.
    """
    w = Window.partitionBy(*partition).orderBy(F.desc("responses"), F.asc_nulls_last("name"), F.asc("event_id"))
    return (
        counts.where(F.col("responses") > min_responses)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
    )


def top_events_by_country(feed: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` events with most responses per country over the whole feed."""
    counts = responses_by_event(feed.where(F.col("group").isNotNull()))
    return rank_events(counts, ["country"], n).select("country", "rank", "event_id", "name", "responses")


# ---------------------------------------------------------------- burst windows


def window_counts(feed: DataFrame, window: str = "60 seconds", slide: str = "40 seconds") -> DataFrame:
    """Messages per sliding window and event, with the window's earliest message.

    Every message counts, repeats included; null event ids are left out.
    """
    first = _first_seen(
        F.col("event.event_id").alias("event_id"),
        F.col("event.event_name").alias("event_name"),
        F.col("event.event_url").alias("event_url"),
        F.col("event.time").alias("time"),
    )
    return (
        feed.where(F.col("event.event_id").isNotNull())
        .groupBy(F.window(message_time(feed), window, slide).alias("w"), F.col("event.event_id").alias("event_id"))
        .agg(F.count(F.lit(1)).alias("count"), first.alias("_first"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "event_id",
            "count",
            F.struct("_first.event_id", "_first.event_name", "_first.event_url", "_first.time").alias("event"),
        )
    )


def alert_limits(settings: DataFrame, name: str = LIMIT_SETTING) -> DataFrame:
    """Validity intervals ``[valid_from, valid_to)`` of the alert limit setting."""
    rows = settings.where(F.col("name") == name).dropDuplicates(["name", "updated_at"])
    w = Window.partitionBy("name").orderBy("updated_at")
    return rows.select(
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
        F.col("value").alias("limit_value"),
    )


def apply_limit(counts: DataFrame, settings: DataFrame | None, default: int = DEFAULT_ALERT_LIMIT) -> DataFrame:
    """Adds ``limit``: the setting in force at each window's end, ``default`` when unset.

    The settings history has a fixed size; it is checked and broadcast, so
    the interval match costs one pass over the counts.
    """
    if settings is None:
        return counts.withColumn("limit", F.lit(default))
    limits = alert_limits(settings)
    cond = (counts["window_end"] >= limits["valid_from"]) & (
        limits["valid_to"].isNull() | (counts["window_end"] < limits["valid_to"])
    )
    return (
        counts.join(limits, cond, "left")
        .withColumn("limit", F.coalesce(F.col("limit_value"), F.lit(default)).cast("int"))
        .drop("valid_from", "valid_to", "limit_value")
    )


def burst_alerts(
    feed: DataFrame,
    settings: DataFrame | None = None,
    default_limit: int = DEFAULT_ALERT_LIMIT,
    window: str = "60 seconds",
    slide: str = "40 seconds",
) -> DataFrame:
    """Windows in which an event got more messages than the limit, strictly."""
    counts = apply_limit(window_counts(feed, window, slide), settings, default_limit)
    return counts.where(F.col("count") > F.col("limit"))


def alert_messages(alerts: DataFrame) -> DataFrame:
    """One ``(key, value)`` message per alert: key event id, value JSON
    ``{"event": {...}, "count": n}`` with null fields left out."""
    return alerts.select(
        F.col("event_id").alias("key"),
        F.to_json(F.struct(F.col("event"), F.col("count"))).alias("value"),
        *[c for c in alerts.columns if c not in ("key", "value")],
    )


def alert_history(alerts: DataFrame, since=None) -> DataFrame:
    """Alerts newest first (window end, then event id), optionally only those
    whose window ended strictly after ``since``; numbered from 1."""
    from turnout.functions.ranking import with_positions

    kept = alerts if since is None else alerts.where(F.col("window_end") > F.lit(since).cast("timestamp"))
    return with_positions(kept, [F.desc("window_end"), F.asc("event_id")])


def window_leaderboard(feed: DataFrame, window: str = "60 seconds", slide: str = "40 seconds") -> DataFrame:
    """Every event's count per window with the window's total."""
    counts = window_counts(feed, window, slide).drop("event")
    totals = counts.groupBy("window_start").agg(F.sum("count").alias("window_total"))
    return counts.join(totals, "window_start").select("window_start", "window_end", "event_id", "count", "window_total")


def response_rate(feed: DataFrame) -> DataFrame:
    """Messages per one-second window of message time."""
    second = F.floor(F.col("mtime") / 1000)
    return feed.groupBy(second.alias("_s")).agg(F.count(F.lit(1)).alias("count")).select(
        F.timestamp_seconds(F.col("_s")).alias("window_start"), "count"
    )


def member_activity(feed: DataFrame) -> DataFrame:
    """Per member: responses, the share of yes answers and the number of distinct events.

    Counted per member and event first, so that a heavy responder's rows never meet in one task.
    """
    yes = F.count_if(F.col("response") == "yes")
    per_event = (
        feed.where(F.col("member.member_id").isNotNull())
        .groupBy(F.col("member.member_id").alias("member_id"), F.col("event.event_id").alias("event_id"))
        .agg(F.count(F.lit(1)).alias("n"), yes.alias("yes"))
    )
    responses = F.sum("n").cast("bigint")
    return per_event.groupBy("member_id").agg(
        responses.alias("responses"), (F.sum("yes") / responses).alias("yes_share"), F.count("event_id").alias("events")
    )


def event_timeline(feed: DataFrame) -> DataFrame:
    """Responses per event and clock hour (UTC) of message time."""
    hour = F.timestamp_seconds(F.floor(F.col("mtime") / 3_600_000) * 3600)
    counted = feed.where(F.col("event.event_id").isNotNull()).groupBy(F.col("event.event_id").alias("event_id"), hour.alias("hour"))
    return counted.agg(F.count(F.lit(1)).alias("responses"))


def weekly_profile(rsvps: DataFrame) -> DataFrame:
    """Enriched RSVPs per country, local weekday and local hour."""
    enriched = rsvps.where(F.col("week_day").isNotNull())
    return enriched.groupBy(F.col("group.group_country").alias("country"), "week_day", "local_hour").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(F.col("response") == "yes").alias("yes")
    )


# ---------------------------------------------------------------- trending


def minute_counts(feed: DataFrame) -> DataFrame:
    """Responses per (minute, event) with the earliest row, the first level of trending.

    Reducing to minutes first means each message is counted once, not copied
    into sixty overlapping hour windows.
    """
    first = _first_seen(
        F.col("event.event_name").alias("name"),
        F.col("event.time").alias("time"),
        F.col("group.group_country").alias("country"),
    )
    return (
        feed.where(F.col("group").isNotNull() & F.col("event.event_id").isNotNull())
        .groupBy(F.floor(F.col("mtime") / 60_000).alias("minute"), F.col("event.event_id").alias("event_id"))
        .agg(F.count(F.lit(1)).alias("responses"), first.alias("first"))
    )


def hour_window_runs(minutes: DataFrame, window_minutes: int = 60, min_responses: int = 0) -> DataFrame:
    """Rolls minute counts up into hour windows starting at every whole minute.

    A window touches at most two clock hours, so each minute is sent only to
    its own hour and the one before.  There an event has at most two hours of
    minutes, from which all windows that start in the hour are counted; an hour
    that can't exceed ``min_responses`` is dropped before that.

    A count only changes where a minute enters or leaves the window.  So one row
    stands for all windows that start in the minutes ``[start, stop)`` and hold
    the same messages.  Those with more than ``min_responses`` are returned.
    """
    hour = F.floor(F.col("minute") / window_minutes)
    minute = F.struct("minute", "responses", "first")
    begin = F.col("hour") * window_minutes
    hours = (
        minutes.select("event_id", minute.alias("m"), F.explode(F.array(hour - 1, hour)).alias("hour"))
        .groupBy("event_id", "hour")
        .agg(F.sum("m.responses").alias("total"), F.collect_list("m").alias("minutes"))
        .where(F.col("total") > min_responses)
        .select("event_id", "minutes", begin.alias("begin"), (begin + window_minutes).alias("end"))
    )
    enters = F.transform("minutes", lambda m: m["minute"] - window_minutes + 1)
    leaves = F.transform("minutes", lambda m: m["minute"] + 1)
    changes = F.filter(F.concat(enters, leaves), lambda s: (s > F.col("begin")) & (s < F.col("end")))
    bounds = F.array_sort(F.array_distinct(F.concat(F.array("begin", "end"), changes)))
    n_runs = F.size("bounds") - 1
    run = F.explode(F.arrays_zip(F.slice("bounds", 1, n_runs).alias("start"), F.slice("bounds", 2, n_runs).alias("stop")))
    inside = F.filter("minutes", lambda m: m["minute"].between(F.col("start"), F.col("start") + window_minutes - 1))
    return (
        hours.withColumn("bounds", bounds)
        .select("event_id", "minutes", run.alias("run"))
        .select("event_id", "minutes", "run.start", "run.stop")
        .select("event_id", "start", "stop", inside.alias("inside"))
        .withColumn("responses", F.aggregate("inside", F.lit(0).cast("bigint"), lambda n, m: n + m["responses"]))
        .where(F.col("responses") > min_responses)
        .withColumn("first", F.array_min(F.transform("inside", lambda m: m["first"])))
        .select("event_id", "start", "stop", "first.name", "first.time", "first.country", "responses")
    )


def _each_window(runs: DataFrame, window_minutes: int) -> DataFrame:
    """One row per window of each run, with its ``window_end``."""
    start = F.explode(F.sequence(F.col("start"), F.col("stop") - 1))
    return runs.withColumn("start", start).select(
        F.timestamp_millis((F.col("start") + window_minutes) * 60_000).alias("window_end"),
        "event_id", "name", "time", "country", "responses",
    )


def hour_window_counts(minutes: DataFrame, window_minutes: int = 60, min_responses: int = 0) -> DataFrame:
    """Every hour window of each event with more than ``min_responses`` responses."""
    return _each_window(hour_window_runs(minutes, window_minutes, min_responses), window_minutes)


def _blocks(start: Column, stop: Column, longest: int) -> Column:
    """The fewest blocks that make up ``[start, stop)``, each 1, 2, 4, ... long and starting at a multiple of its length.

    Of one length there are at most two: one at the front and one at the back,
    where a block of twice the length would stick out.
    """
    blocks, size = [], 1
    while size <= longest:
        front, back = F.ceil(start / size) * size, (F.floor(stop / size) - 1) * size
        for at, odd in ((front, size), (back, 0)):
            fits = (at >= start) & (at + size <= stop) & (F.pmod(at, F.lit(2 * size)) == odd)
            blocks.append(F.when(fits, F.struct(at.alias("start"), (at + size).alias("stop"))))
        size *= 2
    return F.array_compact(F.array(*blocks))


def rank_windows(runs: DataFrame, n: int = 5, window_minutes: int = 60) -> DataFrame:
    """Top ``n`` events per hour window and country, from :func:`hour_window_runs`.

    An event among the first ``n`` of a window is also among the first ``n`` of
    the block of windows it is counted in.  So blocks are ranked first, and only
    their first ``n`` events are copied into single windows: what is sorted
    grows with the messages, not with the windows that each of them is in.
    """
    block = F.explode(_blocks(F.col("start"), F.col("stop"), window_minutes))
    blocks = runs.withColumn("block", block).withColumns({"start": F.col("block.start"), "stop": F.col("block.stop")})
    leaders = rank_events(blocks, ["start", "stop", "country"], n)
    return rank_events(_each_window(leaders, window_minutes), ["window_end", "country"], n).select(
        "window_end", "country", "rank", "event_id", "name", "time", "responses"
    )


def trending(feed: DataFrame, n: int = 5, window_minutes: int = 60) -> DataFrame:
    """Top ``n`` events per hour window (sliding by a minute) and country."""
    return rank_windows(hour_window_runs(minute_counts(feed), window_minutes, min_responses=1), n, window_minutes)


def latest_trending(ranked: DataFrame) -> DataFrame:
    """Each country's list from the last window in which it appeared."""
    last = ranked.groupBy(F.col("country").alias("_country")).agg(F.max("window_end").alias("_last"))
    cond = F.col("country").eqNullSafe(F.col("_country")) & (F.col("window_end") == F.col("_last"))
    return ranked.join(last, cond).select("country", "rank", "window_end", "event_id", "name", "responses")


def search_trending(board: DataFrame, countries: DataFrame, text: str) -> DataFrame:
    """Board rows whose country display name contains ``text``, case ignored."""
    named = with_country_name(board, countries, "country")
    if not text:
        return named
    return named.where(F.lower(F.col("display_name")).contains(text.lower()))


def trending_messages(ranked: DataFrame) -> DataFrame:
    """One message per window: key = window end in epoch millis, value = JSON
    array of ``{id, name, time, country, responses}`` ordered by country, rank.

    A window holds at most ``n`` rows per country, so each array is bounded.
    """
    item = F.struct(
        F.col("country").isNull().alias("_null_country"),
        F.col("country").alias("_country"),
        F.col("rank").alias("_rank"),
        F.struct(
            F.col("event_id").alias("id"), "name", "time", "country", "responses"
        ).alias("item"),
    )
    grouped = ranked.groupBy("window_end").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    return grouped.select(
        F.unix_millis("window_end").cast("string").alias("key"),
        F.to_json(F.transform("_items", lambda x: x["item"]), {"ignoreNullFields": "false"}).alias("value"),
    )
