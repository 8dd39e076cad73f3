"""Jobs without a SQL statement of their result, checked against plain Python."""

import json

import pytest

from tests import brute
from tests.conftest import data_dir
from turnout.plans import dashboard, stores

SIZES = ["sf0.001", "odd"]


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.mark.parametrize("sf", SIZES)
def test_parse_rsvp_lines(spark, sf):
    base = data_dir(sf)
    got = {r.line_id: (r.status, r.rsvp_id, r.event_id) for r in stores.parse_rsvp_lines(spark, base).collect()}
    lines = brute.load(base, "feed_lines")
    assert len(got) == len(lines)
    for line in lines:
        status, doc = brute.rsvp_status(line["value"])
        expected = (status, doc["rsvp_id"], doc["event"]["event_id"]) if doc else (status, None, None)
        assert got[line["line_id"]] == expected, line["value"][:200]


@pytest.mark.parametrize("sf", SIZES)
def test_rsvp_local_time(spark, sf):
    base = data_dir(sf)
    zones = {g["id"]: g["timezone"] for g in brute.load(base, "group_store")}
    got = {r.rsvp_id: (r.zone, r.local_date, r.local_hour, r.week_day) for r in stores.rsvp_local_time(spark, base).collect()}
    for row in brute.load(base, "rsvp_store"):
        zone = zones.get(row["group"]["group_id"])
        assert got[row["rsvp_id"]] == (zone, *brute.local_fields(row["mtime"], zone))


@pytest.mark.parametrize("sf", SIZES)
def test_enrich_rsvps(spark, sf):
    base = data_dir(sf)
    groups = {g["id"]: g for g in brute.load(base, "group_store")}
    latest = {}
    for m in brute.load(base, "rsvp_feed"):
        if m["group"] is None:
            continue
        if m["rsvp_id"] not in latest or m["mtime"] > latest[m["rsvp_id"]]["mtime"]:
            latest[m["rsvp_id"]] = m
    got = {r.rsvp_id: tuple(r)[1:] for r in stores.enrich_rsvps(spark, base).collect()}
    assert len(got) == len(latest)
    for rid, m in latest.items():
        g = groups.get(m["group"]["group_id"])
        local = brute.local_fields(m["mtime"], g["timezone"] if g else None)
        if local[0] is None:
            expected = (None,) * 5
        else:
            expected = (g["members"], g["localized_country_name"], *local)
        assert got[rid] == expected


@pytest.mark.parametrize("sf", SIZES)
def test_repair_and_purge(spark, sf):
    base = data_dir(sf)
    rsvps = brute.load(base, "rsvp_store")
    events = {e["id"]: e for e in brute.load(base, "event_store")}
    upstream = {c["requested_id"] for c in brute.load(base, "event_catalog")}
    pending = {r["event"]["event_id"] for r in rsvps if r["week_day"] is None}
    got = {r.rsvp_id: tuple(r)[1:] for r in stores.repair_and_purge_rsvps(spark, base).collect()}
    assert len(got) == len(rsvps)
    for r in rsvps:
        eid = r["event"]["event_id"]
        stored = (r["group_members"], r["localized_country_name"], r["local_date"], r["local_hour"], r["week_day"])
        if eid in pending and eid in events:
            g = events[eid]["group"]
            local = brute.local_fields(r["mtime"], g["timezone"])
            if local[0] is not None:
                expected = ("repaired", g["members"], g["localized_country_name"], *local)
            elif r["week_day"] is None:
                expected = ("bad_zone",) + (None,) * 5
            else:
                expected = ("kept", *stored)
        elif eid in pending and eid not in upstream:
            expected = ("missing_event",) + (None,) * 5
        else:
            expected = ("kept", *stored)
        assert got[r["rsvp_id"]] == expected


@pytest.mark.parametrize("sf", SIZES)
def test_discover_missing_groups(spark, sf):
    base = data_dir(sf)
    stored = {g["id"] for g in brute.load(base, "group_store")}
    refs = {(m["group"]["group_id"], m["group"]["group_urlname"]) for m in brute.load(base, "rsvp_feed") if m["group"]}
    best = {}
    for c in brute.load(base, "group_catalog"):
        doc = brute.good_group(c["payload"])
        if doc and (c["urlname"] not in best or c["fetched_at"] > best[c["urlname"]][0]):
            best[c["urlname"]] = (c["fetched_at"], doc)
    expected = {}
    for gid, urlname in refs:
        if gid not in stored and urlname in best:
            doc = best[urlname][1]
            if doc["id"] not in stored:
                expected[doc["id"]] = (doc["urlname"], doc.get("members"), doc.get("timezone"))
    got = {r.id: (r.urlname, r.members, r.timezone) for r in stores.discover_missing_groups(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("sf", SIZES)
def test_reconcile_yes_counts(spark, sf):
    base = data_dir(sf)
    lo, hi = 1466726400000, 1467590400000  # 2016-06-24 and 2016-07-04, UTC midnights
    upstream = {}
    for c in brute.load(base, "event_catalog"):
        doc = brute.decode_object(c["payload"])
        if doc and doc.get("id") is not None and isinstance(doc.get("yes_rsvp_count"), int):
            upstream[(c["requested_id"], c["urlname"])] = doc["yes_rsvp_count"]
    expected = set()
    for e in brute.load(base, "event_store"):
        if lo <= e["time"] < hi:
            new = upstream.get((e["id"], e["group"]["urlname"]))
            if new is not None and new != e["yes_rsvp_count"]:
                expected.add((e["id"], e["yes_rsvp_count"], new))
    got = set(_rows(stores.reconcile_yes_counts(spark, base), "id", "old_yes", "new_yes"))
    assert got == expected


@pytest.mark.parametrize("sf", SIZES)
def test_backfill_group_events(spark, sf):
    base = data_dir(sf)
    stale = {g["urlname"]: g for g in brute.load(base, "group_store") if g["events_extract"] != 2}
    expected = {}
    for c in brute.load(base, "past_event_catalog"):
        if c["urlname"] not in stale:
            continue
        text = c["payload"].strip(" \t\r\n")
        try:
            items = json.loads(text)
        except ValueError:
            continue
        if not isinstance(items, list) or not all(isinstance(i, dict) for i in items):
            continue
        for item in items:
            if item.get("id") is not None:
                expected[str(item["id"])] = (stale[c["urlname"]]["id"], item.get("name"), item.get("yes_rsvp_count"))
    got = {r.id: (r.group_id, r.name, r.yes_rsvp_count) for r in stores.backfill_group_events(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("sf", SIZES)
def test_trending_messages_follow_board(spark, sf):
    base = data_dir(sf)
    board = dashboard.trending_board(spark, base).collect()
    per_window = {}
    for r in sorted(board, key=lambda r: (r.country is None, r.country or "", r.rank)):
        key = str(int(r.window_end.timestamp() * 1000))
        per_window.setdefault(key, []).append(
            {"id": r.event_id, "name": r.name, "time": r.time, "country": r.country, "responses": r.responses}
        )
    got = {r.key: json.loads(r.value) for r in dashboard.trending_messages(spark, base).collect()}
    assert got == per_window
    sample = dashboard.trending_messages(spark, base).first()
    assert sample.value.startswith('[{"id":')
