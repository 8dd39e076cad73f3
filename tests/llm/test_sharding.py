from collections import defaultdict

import numpy as np
import pytest

from tests.llm.rows import documents, odd_rows, words
from turnout.llm.sharding import best_fit, even_bins, shard_documents


@pytest.mark.parametrize("seed", range(10))
def test_each_item_enters_the_tightest_room(seed):
    sizes = np.random.default_rng(seed).integers(1, 100, 200).tolist()
    rooms, want = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = [(room, b) for b, room in enumerate(rooms) if room >= sizes[i]]
        if not fitting:
            rooms.append(120)
            fitting = [(120, len(rooms) - 1)]
        want[i] = min(fitting)[1]
        rooms[want[i]] -= sizes[i]
    assert best_fit(sizes, 120) == [want[i] for i in range(len(sizes))]


def test_bins_are_even():
    sizes = np.random.default_rng(2).integers(1, 1000, 5000).tolist()
    totals = np.bincount(even_bins(sizes, 24), sizes)
    assert len(totals) == 24 and totals.max() / totals.min() < 1.03 and even_bins([], 3) == []


def test_shards(spark):
    rows = [(10_000 + i, " ".join(words(i % 700, 5 + i * 13 % 90))) for i in range(3000)] + [(4000 + i, "a text that very many documents share") for i in range(1500)]
    rows += odd_rows()[:3]
    got = shard_documents(documents(spark, rows), shards=6).collect()
    assert len(got) == len(rows)
    slots, size, homes, texts = defaultdict(list), defaultdict(int), defaultdict(set), dict(rows)
    for r in got:
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
        homes[texts[r.doc_id]].add(r.shard)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 8
    assert set(slots) == set(range(6)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) / min(size.values()) < 1.02
    assert all(len(h) == 1 for t, h in homes.items() if t)
    assert shard_documents(documents(spark, rows).limit(0)).count() == 0


def test_odd_rows(spark):
    assert shard_documents(documents(spark, odd_rows())).count() == len(odd_rows())
