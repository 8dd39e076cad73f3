import hashlib

from tests.llm.rows import documents, odd_rows, words
from turnout.llm.substrings import remove_repeats


def plain_removal(rows, window=13):
    own = {i: (t or "").encode().split() for i, t in rows if i is not None}
    first = {}
    for i in sorted(own):
        for j in range(len(own[i]) - window + 1):
            first.setdefault(tuple(own[i][j : j + window]), i)
    result = {}
    for i, t in own.items():
        gone = {k for j in range(len(t) - window + 1) if first[tuple(t[j : j + window])] < i for k in range(j, j + window)}
        result[i] = (len(t), len(gone), hashlib.sha256(b" ".join(w for k, w in enumerate(t) if k not in gone)).hexdigest())
    return result


def test_removal_equals_brute_force(spark):
    passages = [" ".join(words(1000 + i, 12 + i)) for i in range(12)]
    rows = [(i, " ".join([*words(i, 20 * (i % 5)), passages[i % 12], *words(i + 500, 9), passages[i * 7 % 12][5:]])) for i in range(80)]
    rows += [(200 + i, rows[i][1]) for i in range(0, 80, 9)]  # exact copies
    rows += [(300, "same word " * 40), (301, "same word " * 30), (302, passages[3] + "\n" + passages[3]), *odd_rows()]
    want = plain_removal(rows)
    got = remove_repeats(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None:
            assert (r.n_words, r.n_removed, r.kept_sha256) == want[r.doc_id], r.doc_id
            assert hashlib.sha256(r.text.encode()).hexdigest() == r.kept_sha256
    assert sum(n for _, n, _ in want.values()) > 2000
    assert [r.n_removed for r in got if r.doc_id is None] == [0]


def test_rows_that_repeat_an_id(spark):
    a, b = " ".join(words(1, 30)), " ".join(words(2, 30))
    got = remove_repeats(documents(spark, [(1, a), (5, a + " end"), (5, b), (5, b), (7, b)])).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in got) == [(1, 30, 0), (5, 30, 0), (5, 30, 0), (5, 31, 30), (7, 30, 30)]
    assert remove_repeats(documents(spark, [(1, a)]).limit(0)).count() == 0
