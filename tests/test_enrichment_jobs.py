"""Jobs that join RSVPs, groups and events, and the decoders, against plain Python over the same tables."""

import json

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_dir
from turnout.operators import activity, enrich
from turnout.plans import models, stores
from turnout.session import work_path

SIZES = ["sf0.001", "odd"]
ENRICHED = ["group_members", "localized_country_name", "local_date", "local_hour", "week_day"]


class Groups:
    """Stored groups, and the latest good upstream document of each urlname and id."""

    def __init__(self, base):
        self.stored = {g["id"]: g for g in brute.load(base, "group_store")}
        self.upstream = {}
        for row in sorted(brute.load(base, "group_catalog"), key=lambda r: r["fetched_at"]):
            if doc := brute.good_group(row["payload"]):
                self.upstream[row["urlname"], doc["id"]] = doc

    def of(self, rsvp):
        group = rsvp["group"]
        return self.stored.get(group["group_id"]) or self.upstream.get((group["group_urlname"], group["group_id"]))

    def enrichment(self, rsvp):
        group = self.of(rsvp)
        local = brute.local_fields(rsvp["mtime"], group.get("timezone") if group else None)
        return (None,) * 5 if local[0] is None else (group.get("members"), group.get("localized_country_name"), *local)


def stored_enrichment(row):
    return tuple(row[c] for c in ENRICHED)


def upstream_events(base):
    """Good upstream event documents by requested id and urlname."""
    rows = ((r, brute.decode_object(r["payload"])) for r in brute.load(base, "event_catalog"))
    return {(r["requested_id"], r["urlname"]): doc for r, doc in rows if doc and doc.get("id") is not None}


@pytest.mark.parametrize("sf", SIZES)
def test_backfill_pending_rsvps(spark, sf):
    base = data_dir(sf)
    groups = Groups(base)
    got = {r.rsvp_id: tuple(r)[1:] for r in stores.backfill_pending_rsvps(spark, base).collect()}
    rows = brute.load(base, "rsvp_store")
    assert got == {r["rsvp_id"]: groups.enrichment(r) if r["week_day"] is None else stored_enrichment(r) for r in rows}


@pytest.mark.parametrize("sf", SIZES)
def test_repair_rsvps(spark, sf):
    base, expected = data_dir(sf), {}
    rows, events = brute.load(base, "rsvp_store"), {e["id"]: e["group"] for e in brute.load(base, "event_store")}
    pending = {r["event"]["event_id"] for r in rows if r["week_day"] is None}
    for row in rows:
        event = row["event"]["event_id"]
        if event in pending and event in events:
            local = brute.local_fields(row["mtime"], events[event]["timezone"])
            known = (events[event]["members"], events[event]["localized_country_name"], *local)
            expected[row["rsvp_id"]] = (None,) * 5 if local[0] is None else known
    assert {r.rsvp_id: tuple(r)[1:] for r in stores.repair_rsvps(spark, base).collect()} == expected


@pytest.mark.parametrize("sf", SIZES)
def test_missing_events_and_their_groups(spark, sf):
    base = data_dir(sf)
    stored, groups = {e["id"] for e in brute.load(base, "event_store")}, Groups(base).stored
    documents = {k: d for k, d in upstream_events(base).items() if (d.get("group") or {}).get("id") in groups}
    wanted = {(r["event"]["event_id"], r["group"]["group_urlname"]) for r in brute.load(base, "rsvp_feed") if r["group"]}
    found = {r.id: (r.payload_id, r.group_id, r.name) for r in stores.discover_missing_events(spark, base).collect()}
    assert found == {k[0]: (d["id"], d["group"]["id"], d.get("name")) for k, d in documents.items() if k in wanted and k[0] not in stored}
    rows = stores.embed_group(spark, base).collect()
    expected = {k[0]: (d["group"]["id"], groups[d["group"]["id"]]["members"]) for k, d in documents.items()}
    assert len(rows) == len(expected) and {r.requested_id: (r.group_id, r.group_members) for r in rows} == expected


@pytest.mark.parametrize("sf", SIZES)
def test_event_decoders(spark, sf):
    base, expected = data_dir(sf), set()
    good = {k[0]: (d["id"], d.get("time")) for k, d in upstream_events(base).items()}
    for row in stores.parse_event_payloads(spark, base).collect():
        assert row.ok == (row.requested_id in good) and (row.id, row.time) == good.get(row.requested_id, (None, None))
    for row in brute.load(base, "past_event_catalog"):
        try:
            listed = json.loads(row["payload"])
        except ValueError:
            continue
        if isinstance(listed, list):
            expected |= {(row["urlname"], i, e.get("id"), e.get("yes_rsvp_count")) for i, e in enumerate(listed)}
    rows = stores.parse_past_event_payloads(spark, base).collect()
    assert len(rows) == len(expected) and {(r.urlname, r.position, r.id, r.yes_rsvp_count) for r in rows} == expected


def test_attendance_features_code_texts_alphabetically(spark):
    base = data_dir("sf0.01")
    rows = {r.id: r for r in models.training_rows(spark, base).dropna().collect()}
    coded = {r.id: r for r in models.attendance_features(spark, base).collect()}
    assert coded.keys() == rows.keys()
    for name in ("week_day", "city", "country"):
        codes = {value: i for i, value in enumerate(sorted({r[name] for r in rows.values()}))}
        assert all(coded[i][f"{name}_code"] == codes[r[name]] for i, r in rows.items())


def test_hour_windows_count_every_minute(spark):
    minutes = {("a", 59): 1, ("a", 60): 2, ("a", 118): 1, ("a", 119): 1, ("b", 0): 1, ("c", -1): 1, ("c", 0): 1}
    rows = [(e, m, n, (m * 60_000, 1, f"{e}{m}", None, "fr")) for (e, m), n in minutes.items()]
    schema = "event_id string, minute bigint, responses bigint, first struct<mtime: bigint, rsvp_id: bigint, name: string, time: bigint, country: string>"
    expected = {}
    for event in "abc":
        for start in range(-200, 200):
            inside = [m for e, m in minutes if e == event and start <= m < start + 60]
            if sum(minutes[event, m] for m in inside) > 1:
                expected[event, start + 60] = (sum(minutes[event, m] for m in inside), f"{event}{min(inside)}")
    found = activity.hour_window_counts(spark.createDataFrame(rows, schema), min_responses=1)
    found = found.withColumn("end", F.unix_seconds("window_end") / 60)
    assert {(r.event_id, int(r.end)): (r.responses, r.name) for r in found.collect()} == expected


def test_purging_few_orphans_shuffles_no_rsvps(spark):
    made = spark.range(20_000).select(
        F.col("id").alias("rsvp_id"), F.struct(F.format_string("e%d", F.col("id") % 100).alias("event_id"), F.sha2(F.col("id").cast("string"), 512).alias("event_name")).alias("event"),
        F.when(F.col("id") > 50, "Mon").alias("week_day"),
    )
    path, limit = work_path(spark, "many-rsvps"), "spark.sql.autoBroadcastJoinThreshold"
    made.write.parquet(path)
    events = spark.range(50).select(F.format_string("e%d", "id").alias("id"))
    before = spark.conf.get(limit)
    spark.conf.set(limit, "50000")  # far less than the table
    try:
        kept, removed = enrich.purge_orphans(spark.read.parquet(path), events, spark.createDataFrame([("e49",)], "requested_id string"))
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (kept, removed)]
        assert {r.rsvp_id % 100 for r in removed.collect()} == {50} and removed.count() == 200 and kept.count() == 19_800
    finally:
        spark.conf.set(limit, before)
    assert not any("Exchange hashpartitioning" in plan for plan in plans)


@pytest.mark.parametrize("kind", ["groups", "events"])
def test_only_fetched_documents_are_decoded(spark, kind):
    base = data_dir("sf0.001")
    rsvps, groups, events, group_catalog, event_catalog = (
        spark.read.parquet(f"{base}/{name}.parquet")
        for name in ("rsvp_feed", "group_store", "event_store", "group_catalog", "event_catalog")
    )
    if kind == "groups":
        found = enrich.discover_groups(rsvps, groups, group_catalog, match_id=True)
    else:
        found = enrich.fetch_rsvp_events(rsvps, events, groups, event_catalog)
    plan = found._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "parsejson" in plan.replace("_", "")
    # A filter or join that decodes would do so for every document of the catalogue.
    assert not [step for step in plan.splitlines() if step.lstrip(" :+-").startswith(("filter", "join")) and "variant" in step]


def test_latest_good_group_document_counts(spark):
    rsvps = spark.createDataFrame(
        [(1, (7, "chess")), (2, (8, "go")), (3, (9, "bridge")), (4, (None, "chess")), (5, None)], "rsvp_id BIGINT, group STRUCT<group_id: BIGINT, group_urlname: STRING>"
    )
    # Made-up fetches: an error page after good documents, a document of another group, and one that never decodes.
    catalog = spark.createDataFrame(
        [
            ("chess", 1, '{"id": 7, "name": "old"}'), ("chess", 2, '{"id": 7, "name": "new"}'), ("chess", 3, "<html>"),
            ("go", 1, '{"id": 8, "name": "go"}'), ("go", 2, '{"id": 70, "name": "other"}'), ("bridge", 1, "<html>"),
        ],
        "urlname STRING, fetched_at INT, payload STRING",
    ).withColumn("fetched_at", F.timestamp_seconds("fetched_at"))
    stored = spark.read.parquet(f"{data_dir('sf0.001')}/group_store.parquet").limit(0)
    by_id = enrich.discover_groups(rsvps, stored, catalog, match_id=True)
    assert {(g.id, g.name) for g in by_id.collect()} == {(7, "new"), (8, "go")}
    by_name = enrich.discover_groups(rsvps, stored, catalog)
    assert {(g.id, g.name) for g in by_name.collect()} == {(7, "new"), (70, "other")}
