import re

import pytest

from tests.llm.rows import documents, odd_rows, words
from turnout.llm.contamination import SuffixAutomaton, contaminated, find_overlaps, normalised, remove_overlaps


def plain_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_overlap(text, items):
    own, hit, found = plain_words(text), set(), set()
    for name, item in items:
        item = plain_words(item)
        size = min(13, len(item))
        for i in range(len(item) - size + 1) if item else ():
            for j in range(len(own) - size + 1):
                if own[j : j + size] == item[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(name)
    return len(own), len(hit), sorted(found)


@pytest.fixture(scope="module")
def items():
    long = [(f"q{i}", ", ".join(words(i, 20 + i, "q")) + "?") for i in range(8)]
    return [*long, ("q2b", long[2][1]), ("short", "Tiny ITEM here"), ("tail", "item here"), ("none", "?!"), ("null", None), (None, "x")]


@pytest.fixture(scope="module")
def rows(items):
    base = words(50, 400)
    made = [(i, " ".join(base[: 40 * i] + items[i][1].upper().split()[i : i + 15] + base[40 * i :])) for i in range(8)]
    made += [(10, items[3][1]), (11, "a tiny item, here"), (12, "tiny item " * 3 + "item here"), (13, " ".join(words(2, 12, "q")))]
    return made + [r for r in odd_rows() if r[0] != 905]


@pytest.mark.parametrize("block_words", [200_000, 40])
def test_overlap_equals_brute_force(spark, items, rows, block_words):
    table = spark.createDataFrame(items, "item_id string, text string")
    known = [x for x in items if x[0] and x[1]]
    got = find_overlaps(documents(spark, rows), table, block_words=block_words).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.overlap.n_words, r.overlap.n_hit, r.overlap["items"]) == plain_overlap(r.text, known)


def test_automaton_knows_every_run():
    item = "a b a b c a b a b d a".split()
    automaton = SuffixAutomaton([("x", [w.encode() for w in item]), ("y", [b"b", b"a"])], 3)
    for i in range(len(item) - 2):
        assert automaton.hits([[w.encode() for w in item[i : i + 3]]])[2] >= {"x"}
    assert automaton.hits([[b"c", b"d", b"a"]]) == (3, [], set())


def test_removal(spark, items, rows):
    table = spark.createDataFrame(items, "item_id string, text string")
    source = documents(spark, rows)
    kept = {r.doc_id: r.text for r in remove_overlaps(source, table).drop("overlap").collect()}
    texts = dict(rows)
    known = [x for x in items if x[0] and x[1]]
    for doc, text in texts.items():
        n, hit, _ = plain_overlap(text, known)
        assert (doc in kept) == (not hit or 20 * hit < n)
        if doc in kept:
            assert plain_overlap(kept[doc], known)[1] == 0
            assert hit or kept[doc] == text
    assert any(plain_overlap(texts[d], known)[1] for d in kept)


def test_nothing_to_compare(spark, items):
    empty = spark.createDataFrame([], "item_id string, text string")
    rows = find_overlaps(documents(spark, odd_rows()), empty).select("overlap.n_hit", contaminated("overlap")).distinct().collect()
    assert [tuple(r) for r in rows] == [(0, False)]
    assert find_overlaps(documents(spark, odd_rows()).limit(0), empty).count() == 0


def test_normalised_text_keeps_its_length():
    assert normalised("Ab-C é").split() == [b"ab", b"c", "é".encode()] and len(normalised("Ab-C é")) == 7
