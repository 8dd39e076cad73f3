"""Small documents for the tests, odd ones included."""

import random

WORDS = "river stone cloud amber forest signal meadow copper lantern harbor winter velvet orchard thunder mirror saddle".split()


def words(seed, n, stem=""):
    rng = random.Random(seed)
    return [rng.choice(WORDS) + stem + str(rng.randrange(40)) for _ in range(n)]


def odd_rows():
    """Null, empty, blank, tiny, very long, repeated and non-Latin texts, and a row without an id."""
    return [
        (900, None), (901, ""), (902, " \t\n "), (903, "one"), (904, "ONE two"),
        (905, " ".join(words(5, 30_000))), (906, "repeat me please now"), (906, "repeat me please now"),
        (907, "Ünïcödé 漢字 текст 😀 " * 5), (None, "no id here at all"),
    ]


def documents(spark, rows, **extra):
    """``doc_id`` and ``text``, with other columns whose names operators might use themselves."""
    columns = {"score": "x", "component_id": "y", "key": "z", "print": None, "n_chars": 3} | extra
    return spark.createDataFrame(
        [(*r, *columns.values()) for r in rows],
        "doc_id long, text string, score string, component_id string, key string, print string, n_chars int",
    )
