"""Streams over tables of any layout, retries, and the tables that jobs leave behind."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from turnout.operators.tables import feed_message_to_stored, store_messages
from turnout.plans import models, stores
from turnout.schemas import ENRICHMENT_FIELDS
from turnout.session import work_path
from turnout.sources.tables import read_table

TABLES = "rsvp_feed feed_lines rsvp_store group_store event_store group_catalog event_catalog countries alert_settings".split()


@pytest.fixture(scope="module")
def folders(spark):
    """The smallest tables, each stored as a folder of two files."""
    base = work_path(spark, "folders")
    for name in TABLES:
        read_table(spark, data_dir("sf0.001"), name).repartition(2).write.parquet(f"{base}/{name}.parquet")
    return base


def test_kept_and_removed_rsvps_make_up_the_table(spark):
    base, out = data_dir("sf0.01"), work_path(spark, "repair")
    report = stores.repair_and_purge_rsvps(spark, base, out)
    kept, removed = (spark.read.parquet(f"{out}/{n}.parquet") for n in ("rsvp_store", "removed_rsvps"))
    repaired = report.where("status = 'repaired'").select("rsvp_id")
    before = read_table(spark, base, "rsvp_store").join(repaired, "rsvp_id", "left_anti")
    after = kept.unionByName(removed.drop("status")).join(repaired, "rsvp_id", "left_anti")
    plain = ["rsvp_id", "mtime", *ENRICHMENT_FIELDS]
    assert after.count() == before.count() and before.select(plain).exceptAll(after.select(plain)).count() == 0
    assert removed.where("week_day is not null").count() > 0
    assert report.where("status = 'missing_event' and week_day is not null").count() == 0


@pytest.mark.parametrize(
    "job, table",
    [(stores.store_feed_messages, "rsvp_store"), (stores.backfill_pending_rsvps, "event_store"),
     (stores.discover_missing_groups, "group_store"), (stores.discover_missing_events, "event_store"),
     (stores.backfill_group_events, "group_store"), (stores.reconcile_yes_counts, "event_store")],
)
def test_jobs_write_their_tables_unasked(spark, monkeypatch, job, table):
    out = work_path(spark, "unasked")
    monkeypatch.setattr(stores, "work_path", lambda *_: out)
    job(spark, data_dir("sf0.01"))
    after, before = spark.read.parquet(f"{out}/{table}.parquet"), read_table(spark, data_dir("sf0.01"), table)
    assert set(after.columns) >= set(before.columns)
    key, compared = before.columns[0], [c for c in before.columns if c != "member"]  # maps can't be compared
    assert before.select(key).exceptAll(after.select(key)).count() == 0
    assert after.select(compared).exceptAll(before.select(compared)).count() > 0


def test_scores_come_from_the_saved_forest(spark):
    base = data_dir("sf0.01")
    models.train_attendance_forest(spark, base)
    again = models.score_attendance(spark, base, model_path=models.saved_forest(spark, base))
    assert again.exceptAll(models.score_attendance(spark, base)).count() == 0
    wider = models.score_attendance(spark, base, start="2016-06-01", end="2016-07-31")
    assert wider.count() > again.count() > 0


GOOD = '{"rsvp_id":1,"mtime":5,"response":"yes","event":{"event_id":"e"},"group":{"group_id":3},"member":{"member_id":2}}'


def test_a_merge_by_day_moves_whole_rows_once(spark):
    rows = "rsvp_id long, mtime long, response string, group struct<group_id: long, group_lat: double, group_lon: double>"
    day = 86_400_000
    group = (1, 0.5, 0.5)
    feed = [(1, day, "late", group), (1, 5, "early", group), (2, 7, "copy", group), (2, 7, "copy", group), (3, 9, "no group", None), (None, 8, "no id", group)]
    stored = [(1, 3 * day, "replaced", group), (3, 6, "kept", group), (4, day + 1, "kept", group), (4, day + 1, "kept twice", group)]

    def table(made):
        empty = {c: F.lit(None).cast("string") for c in ("guests", "visibility", "event", "member", "venue")}
        return spark.createDataFrame(made, rows).withColumns(empty)

    store = feed_message_to_stored(table(stored))
    by = F.floor(F.col("mtime") / day).alias("day")
    for slice_rows in (1, 100):
        merged = store_messages(store, table(feed), by, slice_rows)
        want = {(1, 1, "late"), (2, 0, "copy"), (None, 0, "no id"), (3, 0, "kept"), (4, 1, "kept"), (4, 1, "kept twice")}
        got = [tuple(r) for r in merged.select("rsvp_id", "day", "response").collect()]
        assert set(got) == want and len(got) == len(want)
        assert merged.drop("day").exceptAll(store_messages(store, table(feed))).count() == 0
