"""Hand-built cases for boundaries and semantic decisions."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from turnout.functions.clock import event_local_fields, rsvp_local_fields
from turnout.functions.ranking import page, with_positions
from turnout.operators import activity, clustering, tables
from turnout.plans import dashboard, models, stores


def _feed(spark, rows):
    """Feed messages made up for the test: (rsvp_id, mtime, event_id, name, country, response)."""
    data = [
        (rid, mtime, resp, (eid, name, None, 0), ("city", country, 1, 0.0, 0.0, "g", None, "u", []))
        for rid, mtime, eid, name, country, resp in rows
    ]
    schema = (
        "rsvp_id BIGINT, mtime BIGINT, response STRING, "
        "event STRUCT<event_id: STRING, event_name: STRING, event_url: STRING, time: BIGINT>, "
        "`group` STRUCT<group_city: STRING, group_country: STRING, group_id: BIGINT, group_lat: DOUBLE, "
        "group_lon: DOUBLE, group_name: STRING, group_state: STRING, group_urlname: STRING, "
        "group_topics: ARRAY<STRUCT<topic_name: STRING, urlkey: STRING>>>"
    )
    return spark.createDataFrame(data, schema)


def test_top_events_keeps_five_with_name_tie_break(spark):
    rows, rid = [], 0
    for eid, name, n in [("a", "A", 1), ("b", "Zed", 2), ("c", "Abe", 2), ("d", "D", 3), ("e", "E", 4), ("f", "F", 5), ("g", "G", 6)]:
        for _ in range(n):
            rid += 1
            rows.append((rid, 1000 + rid, eid, name, "us", "yes"))
    got = activity.top_events_by_country(_feed(spark, rows)).orderBy("rank").collect()
    assert [(r.event_id, r.responses) for r in got] == [("g", 6), ("f", 5), ("e", 4), ("d", 3), ("c", 2)]


def test_first_seen_name_is_earliest_message(spark):
    rows = [(2, 500, "x", "Late", "us", "yes"), (1, 500, "x", "Early", "us", "no"), (3, 100, "x", "First", "us", "no")]
    got = activity.responses_by_event(_feed(spark, rows)).first()
    assert (got.name, got.responses) == ("First", 3)


def test_counters_treat_everything_but_yes_as_no(spark):
    rows = [(1, 1, "e", "n", "us", "yes"), (2, 2, "e", "n", "us", "YES"), (3, 3, "e", "n", "us", None), (4, 4, "e", "n", "us", "waitlist")]
    got = activity.country_counters(_feed(spark, rows)).first()
    assert (got.total, got.yes, got.no) == (4, 1, 3)


@pytest.mark.parametrize(
    "zone,mtime,expected",
    [
        # 2016-07-01 12:00 UTC is 05:00 PDT (daylight saving) and a Friday.
        ("US/Pacific", 1467374400000, (1467349200000, 5, "Friday")),
        # 2016-01-15 12:00 UTC is 04:00 PST.
        ("America/Los_Angeles", 1452859200000, (1452830400000, 4, "Friday")),
        ("Asia/Calcutta", 1467374400000, (1467394200000, 17, "Friday")),
        ("Mars/Olympus", 1467374400000, (None, None, None)),
        ("GMT+25", 1467374400000, (None, None, None)),
        ("", 1467374400000, (None, None, None)),
        (None, 1467374400000, (None, None, None)),
    ],
)
def test_rsvp_local_time_with_daylight_saving_and_bad_zones(spark, zone, mtime, expected):
    df = spark.createDataFrame([(mtime, zone)], "mtime BIGINT, zone STRING")
    fields = rsvp_local_fields(F.col("mtime"), F.col("zone"))
    got = df.select(fields["local_date"], fields["local_hour"], fields["week_day"]).first()
    assert tuple(got) == expected


def test_event_local_time_uses_fixed_offset(spark):
    # 2016-12-31 23:30 UTC plus two hours is 2017-01-01 01:30, a Sunday in January.
    df = spark.createDataFrame([(1483227000000, 7200000), (1483227000000, None)], "time BIGINT, utc_offset INT")
    f = event_local_fields(F.col("time"), F.col("utc_offset"))
    got = df.select(f["month"], f["week_day"], f["local_time"], f["local_hour"]).collect()
    assert tuple(got[0]) == ("January", "Sunday", "01:30", 1)
    assert tuple(got[1]) == (None, None, None, None)


def test_store_messages_is_idempotent_and_newest_wins(spark):
    base = data_dir("sf0.001")
    store = spark.read.parquet(f"{base}/rsvp_store.parquet")
    feed = spark.read.parquet(f"{base}/rsvp_feed.parquet").drop("received_at")
    once = tables.store_messages(store, feed)
    twice = tables.store_messages(once, feed)
    cols = ["rsvp_id", "mtime", "response"]
    assert sorted(once.select(cols).collect()) == sorted(twice.select(cols).collect())
    ids = store.select("rsvp_id").union(feed.where(F.col("group").isNotNull()).select("rsvp_id")).distinct().count()
    assert once.count() == ids


def test_patch_never_inserts(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id INT, s STRING, n INT")
    changes = spark.createDataFrame([(2, 99), (3, 77)], "id INT, n INT")
    got = sorted(tuple(r) for r in tables.patch(target, changes, "id", ["n"]).collect())
    assert got == [(1, "a", 10), (2, "b", 99)]


def test_positions_number_all_rows_in_order(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 101)
    got = with_positions(df, [F.desc("k"), F.asc("id")])
    expected = df.withColumn("position", F.row_number().over(Window.orderBy(F.desc("k"), F.asc("id"))))
    assert sorted(got.select("id", "position").collect()) == sorted(expected.select("id", "position").collect())


def test_pages_do_not_overlap(spark):
    df = spark.range(0, 95).withColumn("score", F.col("id") % 7)
    order = [F.desc("score"), F.asc("id")]
    seen = []
    for p in range(1, 11):
        seen += [r.id for r in page(df, order, p, 10).collect()]
    assert len(seen) == 95 and len(set(seen)) == 95


def test_clustering_laws(spark):
    base = data_dir("sf0.01")
    assigned = models.cluster_group_topics(spark, base)
    rows = assigned.collect()
    by_topics = {}
    for r in rows:
        by_topics.setdefault(tuple(r.topics), set()).add(r.clusterId)
    assert all(len(c) == 1 for c in by_topics.values())
    assert all(r.distance >= 0 for r in rows)


def test_fixed_centres_distance_and_cost(spark):
    topics = spark.createDataFrame(
        [(1, "a", ["t0", "t1"]), (2, "b", []), (3, "c", ["t2"])], "id BIGINT, name STRING, topics ARRAY<STRING>"
    )
    vocab = spark.createDataFrame([("t0", 0), ("t1", 1), ("t2", 2)], "urlkey STRING, index INT")
    centres = spark.createDataFrame([(0, 0, 1.0), (1, 1, 1.0), (0, 2, 0.5)], "clusterId INT, index INT, weight DOUBLE")
    assigned, cost = clustering.assign_clusters(topics, vocab, centres, 2)
    got = {r.id: (r.clusterId, r.distance) for r in assigned.collect()}
    # Centre 0 is (1, 0, 0.5), centre 1 is (0, 1, 0): squared norms 1.25 and 1.0.
    assert got[1] == (1, 2 + 1.0 - 2 * 1.0)
    assert got[2] == (1, 1.0)
    assert got[3] == (0, 1 + 1.25 - 2 * 0.5)
    assert cost == pytest.approx(sum(d for _, d in got.values()))


def test_fixed_centres_tie_goes_to_lowest_cluster(spark):
    topics = spark.createDataFrame([(1, "a", ["t0"])], "id BIGINT, name STRING, topics ARRAY<STRING>")
    vocab = spark.createDataFrame([("t0", 0), ("t1", 1)], "urlkey STRING, index INT")
    centres = spark.createDataFrame([(0, 1, 1.0), (1, 1, 1.0)], "clusterId INT, index INT, weight DOUBLE")
    assigned, _ = clustering.assign_clusters(topics, vocab, centres, 2)
    assert assigned.first().clusterId == 0


def test_alert_limit_follows_settings_history(spark):
    settings = spark.createDataFrame(
        [("MESSAGES_PER_MINUTE", 8, dt.datetime(2016, 7, 1, 6, tzinfo=dt.timezone.utc)),
         ("MESSAGES_PER_MINUTE", None, dt.datetime(2016, 7, 2, 6, tzinfo=dt.timezone.utc)),
         ("OTHER", 1, dt.datetime(2016, 7, 1, 0, tzinfo=dt.timezone.utc))],
        "name STRING, value INT, updated_at TIMESTAMP",
    )
    counts = spark.createDataFrame(
        [(dt.datetime(2016, 7, 1, 5, tzinfo=dt.timezone.utc),), (dt.datetime(2016, 7, 1, 7, tzinfo=dt.timezone.utc),),
         (dt.datetime(2016, 7, 2, 7, tzinfo=dt.timezone.utc),)],
        "window_end TIMESTAMP",
    )
    got = [r.limit for r in activity.apply_limit(counts, settings).orderBy("window_end").collect()]
    assert got == [5, 8, 5]


def test_purge_outputs_partition_the_table(spark):
    from turnout.operators import enrich

    base = data_dir("odd")
    rsvps = spark.read.parquet(f"{base}/rsvp_store.parquet")
    kept, removed = enrich.purge_orphans(
        rsvps, spark.read.parquet(f"{base}/event_store.parquet"), spark.read.parquet(f"{base}/event_catalog.parquet")
    )
    kept_ids = {r.rsvp_id for r in kept.select("rsvp_id").collect()}
    removed_ids = {r.rsvp_id for r in removed.select("rsvp_id").collect()}
    assert not kept_ids & removed_ids
    assert kept_ids | removed_ids == {r.rsvp_id for r in rsvps.select("rsvp_id").collect()}
    assert kept.count() + removed.count() == rsvps.count()


def test_patch_is_idempotent(spark):
    base = data_dir("sf0.001")
    events = spark.read.parquet(f"{base}/event_store.parquet")
    changes = events.select("id", (F.col("yes_rsvp_count") + 1).alias("yes_rsvp_count")).where("id < '3'")
    once = tables.patch(events, changes, "id", ["yes_rsvp_count"])
    twice = tables.patch(once, changes, "id", ["yes_rsvp_count"])
    assert sorted(once.select("id", "yes_rsvp_count").collect()) == sorted(twice.select("id", "yes_rsvp_count").collect())
    assert once.count() == events.count()


def test_enrichment_keeps_every_rsvp(spark):
    from turnout.operators import enrich

    base = data_dir("odd")
    rsvps = spark.read.parquet(f"{base}/rsvp_store.parquet")
    out = enrich.enrich_rsvps(rsvps, spark.read.parquet(f"{base}/group_store.parquet"))
    assert out.count() == rsvps.count()
    assert out.columns == rsvps.columns
