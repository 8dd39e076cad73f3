import math
import tracemalloc
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_rows, words
from turnout.llm.context_tree import log_gamma, score_texts, text_keys


def plain_scores(texts, train, depth):
    """Context-tree weighting by its definition: one recursion for sequences, one for the next bit."""
    def steps(text):
        padded = b"\xff" * depth + text + b"\xff"
        for i in range(depth, len(padded)):
            for bit in range(8):
                yield (padded[i - depth : i], padded[i] >> 8 - bit | 1 << bit), padded[i] >> 7 - bit & 1

    seen, children = {}, {}
    for text in train:
        for (context, prefix), bit in steps(text):
            for length in range(depth + 1):
                node = (context[depth - length :], prefix)
                seen.setdefault(node, [0, 0])[bit] += 1
                if length:
                    children.setdefault((node[0][1:], prefix), set()).add(node)

    def estimate(node):
        a, b = seen[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @cache
    def weighted(node):
        if len(node[0]) == depth:
            return estimate(node)
        return float(np.logaddexp(estimate(node), sum(weighted(c) for c in children[node]))) - math.log(2)

    def chance(context, prefix, bit, length):
        node = (context[depth - length :], prefix)
        if node not in seen:
            return None
        own = (seen[node][bit] + 0.5) / (sum(seen[node]) + 1)
        deeper = chance(context, prefix, bit, length + 1) if length < depth else None
        if deeper is None:
            return own
        share = math.exp(estimate(node) - math.log(2) - weighted(node))
        return share * own + (1 - share) * deeper

    return [sum(math.log10(chance(*at, bit, 0) or 0.5) for at, bit in steps(t)) for t in texts]


@pytest.fixture(scope="module")
def rows():
    made = [(i, " ".join(words(i, 12)).upper() if i % 3 else " ".join(words(i // 2, 9))) for i in range(40)]
    return made + [(i, t and t[:500]) for i, t in odd_rows()]


@pytest.mark.parametrize("depth, chunk", [(2, 1 << 20), (4, 300)])
def test_equals_brute_force(spark, rows, depth, chunk):
    found = {}
    for r in score_texts(documents(spark, rows), F.col("doc_id") % 4 != 1, depth, chunk).collect():
        found.setdefault(r.doc_id, []).append(r)
    assert sum(map(len, found.values())) == len(rows)
    texts = [(i, (t or "").encode().lower()) for i, t in rows]
    train = [t for i, t in texts if i is not None and i % 4 != 1]
    tokens = Counter(w for t in train for w in [*t.split(), None])
    for (i, text), score in zip(texts, plain_scores([t for _, t in texts], train, depth), strict=True):
        own = [*text.split(), None]
        base = sum(math.log10((tokens[w] + 1) / (tokens.total() + len(tokens) + 1)) for w in own)
        r = found[i][0]
        assert (r.n_bytes, r.n_tokens, r.n_known) == (len(text), len(own), sum(w in tokens for w in own))
        assert r.train_tokens == tokens.total() and r.base_score == pytest.approx(base) and r.score == pytest.approx(score)


def test_bytes_of_a_long_text_are_predicted_once(spark):
    text = " ".join(words(1, 900_000))
    both = score_texts(documents(spark, [(1, text), (2, "river stone")]), F.lit(True)).collect()
    assert {r.doc_id: r.n_bytes for r in both} == {1: len(text), 2: 11}
    assert all(r.score < 0 and -r.score / math.log10(2) < 8 * (r.n_bytes + 1) for r in both)


def test_nothing_to_learn_from(spark):
    df = documents(spark, [(1, "abc"), (2, None)])
    assert {r.doc_id: round(r.score / math.log10(0.5)) for r in score_texts(df, F.lit(False)).collect()} == {1: 32, 2: 8}
    assert score_texts(df.limit(0), F.lit(True)).count() == 0


def test_log_gamma():
    x = np.array([0.5, 1, 1.5, 7, 100.5, 1e7])
    assert np.allclose(log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-12, atol=1e-9)


def test_keys_of_long_texts_take_little_memory():
    text = np.random.default_rng(1).choice(np.frombuffer(b"abcdefgh ", np.uint8), 1 << 22).tobytes()
    tracemalloc.start()
    try:
        assert sum(count.sum() for key, count in text_keys([text], 5) if key[0] >= 0) == len(text) + 1
        assert tracemalloc.get_traced_memory()[1] < 60 << 20
    finally:
        tracemalloc.stop()
