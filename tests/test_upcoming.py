"""Clashes, recommendations, headcounts and refreshed groups against plain Python; tables stored by key."""

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.brute import load
from tests.conftest import data_dir
from turnout.operators.upcoming import best_events, recommend_events
from turnout.operators.upcoming import event_clashes as clashes
from turnout.plans import advice, stores
from turnout.session import work_path
from turnout.sources.keyed import KeyedTable
from turnout.sources.tables import read_table

BASE = data_dir("sf0.001")


def kilometres(a, b):
    p, q, step = math.radians(a[0]), math.radians(b[0]), math.radians(a[1] - b[1])
    return 12742 * math.asin(math.sqrt(math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(step / 2) ** 2))


def place(event):
    for source in (event["venue"], event["group"]):
        lat, lon = (source or {}).get("lat"), (source or {}).get("lon")
        if lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180:
            return lat, lon


@pytest.mark.parametrize("base", [BASE, data_dir("sf0.01")])
def test_clashes(spark, base):
    rows = [(e["id"], e["time"], e["group"]["id"], place(e)) for e in load(base, "event_store") if e["time"] >= advice.FROM_MS and e["group"]["id"]]
    rows = sorted(r for r in rows if r[3])
    want = set()
    for i, (a, t, g, p) in enumerate(rows):
        for b, u, h, q in rows[i + 1 :]:
            if g != h and abs(t - u) <= 10_800_000 and kilometres(p, q) <= 25:
                want.add((a, b, abs(t - u) // 60_000))
    got = advice.event_clashes(spark, base).collect()
    assert len(got) == len(want) and {tuple(r)[:3] for r in got} == want


def test_clashes_across_the_date_line_and_at_the_limits(spark):
    made = [("a", 0, 1, 0.0, 179.95), ("b", 10_800_000, 2, 0.0, -179.95), ("c", 10_800_001, 3, 0.0, 179.95), ("d", 0, 4, float("nan"), 1.0), ("e", 0, 1, 0.0, 179.95)]
    events = spark.createDataFrame(made, "id string, time long, g long, lat double, lon double").select(
        "id", "time", F.struct("lat", "lon").alias("venue"), F.struct(F.col("g").alias("id"), F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon")).alias("group")
    )
    assert sorted(tuple(r) for r in clashes(events, 0).collect()) == [("a", "b", 180, 11.1), ("b", "c", 0, 11.1), ("b", "e", 180, 11.1)]


def answers(base):
    return [(r, live) for name, live in (("rsvp_feed", 1), ("rsvp_store", 0)) for r in load(base, name)]


def test_recommendations(spark):
    about, mine, seen = {}, defaultdict(set), set()
    for r, live_ in answers(BASE):
        group, member = (r["group"] or {}).get("group_id"), (r["member"] or {}).get("member_id")
        if group is not None and member is not None:
            about[group] = max(about.get(group, ((-1,),)), ((r["mtime"], r["rsvp_id"], live_), r["group"]), key=lambda x: x[0])
            seen.add((member, r["event"]["event_id"]))
            if r["response"] == "yes":
                mine[member].add(group)
    topics = {g: {t["urlkey"] for t in v["group_topics"] or () if t["urlkey"] is not None} for g, (_, v) in about.items()}
    where = {g: (v["group_city"].strip(" "), v["group_country"]) if v["group_city"] is not None and v["group_country"] is not None else None for g, (_, v) in about.items()}
    near = defaultdict(list)
    for e in load(BASE, "event_store"):
        g = e["group"]["id"]
        if e["time"] >= advice.FROM_MS and where.get(g):
            near[where[g]].append((e["time"], e["id"], g))
    want = set()
    for member, groups in mine.items():
        found = []
        for city in {where[g] for g in groups} - {None}:
            for time, event, g in near[city]:
                score = sum(len(topics[h] & topics[g]) for h in groups)
                if score and (member, event) not in seen:
                    found.append((-score, time, event))
        want |= {(member, i + 1, event, -score) for i, (score, _, event) in enumerate(sorted(found)[:10])}
    got = advice.recommend_events(spark, BASE).collect()
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want


def test_recommendations_across_blocks(spark):
    topics = {g: [f"t{t}" for t in range(6) if (g * 7 + t * t) % 3] for g in range(12)}
    rows, mine, seen = [], defaultdict(set), set()
    for i, (m, g) in enumerate((m, g) for m in range(9) for g in range(12) if (m * 5 + g * 3) % 4 == 0 or m == 0):
        event, response = f"e{(m + g) % 40:02}", "yes" if (m + g) % 5 else "no"
        rows.append((i, i, response, (event,), (m,), (g, f" city{g % 3} ", "nl", [(t,) for t in topics[g]])))
        seen.add((m, event))
        if response == "yes":
            mine[m].add(g)
    feed = spark.createDataFrame(rows, """rsvp_id long, mtime long, response string, event struct<event_id: string>, member struct<member_id: long>,
        group struct<group_id: long, group_city: string, group_country: string, group_topics: array<struct<urlkey: string>>>""")
    known = {r[5][0] for r in rows}
    made = [(f"e{i:02}", i % 4, (i % 12,)) for i in range(40)]
    events = spark.createDataFrame(made, "id string, time long, group struct<id: long>")
    want = set()
    for m, groups in mine.items():
        near = [(time, e, g) for e, time, (g,) in made if g in known and g % 3 in {h % 3 for h in groups} and (m, e) not in seen]
        best = sorted((-sum(len(set(topics[h]) & set(topics[g])) for h in groups), time, e) for time, e, g in near)
        want |= {(m, i + 1, e, -score) for i, (score, _, e) in enumerate([b for b in best if b[0]][:4])}
    got = recommend_events(feed, feed.limit(0), events, 0, first=4, member_rows=3, event_rows=7).collect()
    assert len(got) == len(want) > 9 and {tuple(r) for r in got} == want


def test_a_block_of_events_returns_only_the_best():
    n = 100
    events = pd.DataFrame({"position": range(n), "time": [i % 7 for i in range(n)], "event_id": [f"{i:03}" for i in range(n)], "topics": [["a", "b"][: 1 + i % 2] for i in range(n)]})
    members = pd.DataFrame({"member_id": range(5), "topic": [["b", "c"]] * 5, "weight": [[2, 9]] * 5, "start": [[0, 60]] * 5, "end": [[49, 99]] * 5, "answered": [[7, 21]] * 4 + [None]})
    best = sorted((i % 7, i) for i in range(1, n, 2) if not 50 <= i < 60)
    for rows, width in ((1024, 2048), (2, 9)):
        got = best_events(members, events, 3, rows, width)
        assert (got["score"] == 2).all() and len(got) == 15
        for m, own in got.groupby("member_id"):
            assert [int(e) for e in own["event_id"]] == [i for _, i in best if m == 4 or i not in (7, 21)][:3]


def test_refreshed_groups_are_carried_into_events_once(spark):
    out = work_path(spark, "refresh")
    report = stores.refresh_stored_groups(spark, BASE, out).collect()
    assert len(report) > 0 and all(r.changed or r.events_updated for r in report)
    before, after = read_table(spark, BASE, "event_store"), read_table(spark, out, "event_store")
    assert before.drop("group").exceptAll(after.drop("group")).count() == 0 and before.count() == after.count()
    groups = {g["id"]: {k: v for k, v in g.items() if k != "events_extract"} for g in (r.asDict(True) for r in read_table(spark, out, "group_store").collect())}
    events = [r.group.asDict(True) for r in after.select("group").collect() if r.group]
    assert all(g == groups.get(g["id"], g) for g in events)
    old = {e["id"]: e["group"] for e in load(BASE, "event_store")}
    stale = Counter(g["id"] for g in old.values() if g and g["id"] in groups and g != groups[g["id"]])
    assert {r.id: r.events_updated for r in report if r.events_updated} == stale
    read_table(spark, BASE, "group_catalog").write.parquet(f"{out}/group_catalog.parquet")
    assert stores.refresh_stored_groups(spark, out).count() == 0


def test_changes_touch_only_their_buckets(spark):
    table = KeyedTable(spark, work_path(spark, "keyed"), "id", buckets=8)
    assert not table.exists()
    table.create(spark.range(100).withColumn("v", F.lit("old")))
    before = set(table.read().inputFiles())
    one = spark.createDataFrame([(7, "new")], "id long, v string")
    table.upsert(one)
    assert table.exists() and len(before - set(table.read().inputFiles())) == 1
    assert table.lookup(one).collect() == one.collect() and table.read().count() == 100
    table.patch(spark.createDataFrame([(8, "patched"), (1000, "unknown")], "id long, v string"), ["v"])
    table.delete(spark.range(0, 100).where("id != 8"))
    assert [tuple(r) for r in table.read().collect()] == [(8, "patched")]
    table.delete(spark.range(8, 9))
    assert table.read().count() == 0
