import numpy as np
import pytest
import xxhash

from tests.llm.rows import documents, odd_rows, words
from turnout.llm.simhash import fingerprint, keep_one_per_group, reachable, simhash_groups


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode()
    own = lowered.split()
    grams = [b" ".join(own[i : i + 4]) for i in range(len(own) - 3)] or ([b" ".join(own)] if own else [])
    hashes = [xxhash.xxh64(g, seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable from each, comparing everything with everything."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@pytest.fixture(scope="module")
def rows():
    made = []
    for i in range(25):
        text = words(i, 300)
        made.append((i, " ".join(text)))
        for k in range(i % 4):  # near copies: a few words differ
            text[10 * k + 3] = "changed"
            made.append((100 + 10 * i + k, " ".join(text)))
    return made + [r for r in odd_rows() if r[0] is not None]


def test_groups_equal_brute_force(spark, rows):
    want = plain_groups({i: plain_fingerprint(t) for i, t in dict(rows).items()})
    got = simhash_groups(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        assert r.component_id == want[r.doc_id]
        assert r.fingerprint == f"{plain_fingerprint(texts[r.doc_id]):016x}"
    assert len(set(want.values())) < len(want) - 5


def test_split_keys_lose_no_link(spark, rows):
    whole = {(r.doc_id, r.component_id) for r in simhash_groups(documents(spark, rows)).collect()}
    assert {(r.doc_id, r.component_id) for r in simhash_groups(documents(spark, rows), cell_rows=2).collect()} == whole


def test_dense_group_is_settled_without_its_pairs():
    rng = np.random.default_rng(1)
    near = np.uint64(77) ^ (np.uint64(1) << rng.integers(0, 64, 30_000).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 30_000).astype(np.uint64))
    assert [len(g) for g in reachable(np.unique(near), 4)] == [len(np.unique(near))]


def test_long_texts_are_hashed_in_blocks():
    text = " ".join(words(3, 200_000))
    assert fingerprint(text, 4) == plain_fingerprint(text)


def test_one_document_of_each_group_stays(spark):
    rows = odd_rows()
    kept = keep_one_per_group(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 900, 903, 904, 905, 906, 907]
    assert keep_one_per_group(documents(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_different_texts_of_one_id_stay(spark, broadcast_rows):
    one, two, three = (" ".join(words(i, 50)) for i in range(3))
    rows = [(1, one), (1, two), (1, two), (2, two), (None, three), (None, three), (5, three), (None, one), (7, "z")]
    kept = keep_one_per_group(documents(spark, rows), broadcast_rows=broadcast_rows).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(1, one), (1, two), (5, three), (7, "z")])
