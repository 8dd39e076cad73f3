import random
import re
from collections import Counter, defaultdict

import pytest

from turnout.llm import phrases
from turnout.llm.phrases import mine_phrases

WORDS = "new york city hall of the is a river stone naïve 漢字 x y".split(" ")


def plain(rows, min_count, first=2000):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            own = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(own)
            for size in range(1, 5):
                counts[lang or "und"].update(" ".join(own[i : i + size]) for i in range(len(own) - size + 1))
    found = []
    for lang, f in counts.items():
        known = [p for p in f if " " in p and f[p] >= min_count]
        ranked = []
        for p in known:
            own, a = p.split(" "), f[p]
            cuts = [(" ".join(own[:k]), " ".join(own[k:])) for k in range(1, len(own))]
            score, _, l, r = min((2_000_000 * a // (f[x] + f[y]), k, f[x], f[y]) for k, (x, y) in enumerate(cuts))
            if not any(f" {p} " in f" {q} " and q != p and 100 * f[q] >= 80 * a for q in known):
                ranked.append((-score, -a, p.encode(), p, a, l, r, total[lang], score))
        found += [(lang, rank, *row[3:]) for rank, row in enumerate(sorted(ranked)[:first], 1)]
    return found


def texts(seed, count):
    rng = random.Random(seed)
    return [
        (rng.choice(["en", "de", None]), "".join(rng.choices(WORDS, [9, 9, 5, 5, 4, 4, 3, 3, 2, 2, 1, 1, 1])[0] + rng.choice([" "] * 9 + [". ", "\n", " \t", ", "]) for _ in range(60)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("bits, first", [(27, 2000), (6, 7)])  # 6: the table marks nearly every pair
def test_equals_brute_force(spark, bits, first):
    rows = texts(1, 120) + [("en", None), ("en", ""), ("fr", " \n "), ("en", "New York City Hall! " * 50), ("xx", "one two. " * 40)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    found = [tuple(r) for r in mine_phrases(df, 10, first=first, table_bits=bits).collect()]
    assert sorted(found) == sorted(plain(rows, 10, first)) and len(found) > 15


def test_runs_of_a_long_text_join(spark, monkeypatch):
    rows = [("en", " ".join(t for _, t in texts(2, 40)))]
    whole, runs = plain(rows, 10), phrases.runs
    monkeypatch.setattr(phrases, "runs", lambda batch: runs(batch, 50))
    batch = spark.createDataFrame(rows, "lang string, text string").toPandas()
    parts = [(words[:starts], starts) for _, words, _, starts in phrases.runs(batch)]
    assert len(parts) > 10 and [w for p, _ in parts for w in p] == next(iter(runs(batch)))[1]
    assert sorted(map(tuple, mine_phrases(spark.createDataFrame(rows, "lang string, text string"), 10).collect())) == sorted(whole)


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
