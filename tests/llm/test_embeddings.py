import numpy as np

from turnout.llm.embeddings import near_vectors


def rows():
    """Clusters around random directions, equal vectors, and vectors that link with nothing."""
    rng, made = np.random.default_rng(4), []
    for i in range(40):
        centre = rng.normal(size=32)
        for j in range(1 + i % 7):
            made.append((100 * i + j, (centre + 0.12 * rng.normal(size=32)).astype(np.float32).tolist(), i % 3))
    made += [(5000 + i, made[3][1], made[3][2]) for i in range(4)] + [(5010, [2 * x for x in made[9][1]], made[9][2])]
    made += [(6000, None, 0), (6001, [0.0] * 32, 0), (6002, [float("nan"), *made[0][1][1:]], 0), (6003, [None, *made[0][1][1:]], 0)]
    return made + [(6004, made[0][1], None), (6005, made[0][1][:9], 0), (6006, [float("inf"), *made[0][1][1:]], 0), (None, made[0][1], 0)]


def plain_links(made):
    usable = [r for r in made if r[0] is not None and (r[0] < 6000)]
    unit = np.array([r[1] for r in usable], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & np.equal.outer([r[2] for r in usable], [r[2] for r in usable])
    np.fill_diagonal(near, False)
    ids = np.array([r[0] for r in usable])
    label = ids.copy()
    while True:
        low = np.minimum(label, np.where(near, label[None, :], 10**9).min(axis=1))
        if (low == label).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), label, strict=True)}
        label = low


def test_links_and_groups(spark):
    made = rows()
    source = spark.createDataFrame([(*r, "x") for r in made], "vec_id long, embedding array<float>, label int, key string")
    want = plain_links(made)
    for cell_rows in (1000, 3):
        got = near_vectors(source, cell_rows=cell_rows).collect()
        assert len(got) == len(made)
        found = {r.vec_id: (r.n_links, r.component_id) for r in got}
        linked = sum(n for n, _ in want.values())
        assert all(found[i][0] <= want[i][0] for i in want)
        assert sum(found[i][0] for i in want) >= 0.97 * linked > 100
        assert sum(found[i] == want[i] for i in want) >= 0.95 * len(want)
        assert all(found[i] == (0, i) for i in range(6000, 6007))
        assert all(r.kept == (r.vec_id == r.component_id) for r in got if r.vec_id is not None)
    assert near_vectors(source.limit(0)).count() == 0


def test_finds_pairs_near_the_threshold(spark):
    """Also where all vectors share a direction, as those of texts often do."""
    rng = np.random.default_rng(8)

    def directions(n):
        made = rng.normal(size=(n, 64))
        return made / np.linalg.norm(made, axis=1, keepdims=True)

    one = 0.7 * directions(1) + 0.51**0.5 * directions(1500)
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    step = directions(1500)
    step -= (step * one).sum(axis=1, keepdims=True) * one
    cosine = rng.uniform(0.931, 0.95, size=(1500, 1))
    other = cosine * one + (1 - cosine**2) ** 0.5 * step / np.linalg.norm(step, axis=1, keepdims=True)
    made = [(2 * i + j, x.tolist(), 0) for i, pair in enumerate(zip(one, other, strict=True)) for j, x in enumerate(pair)]
    found = near_vectors(spark.createDataFrame(made, "vec_id long, embedding array<double>, label int")).collect()
    assert len(found) == len(made) and sum(r.n_links > 0 for r in found) >= 0.99 * len(made)


def test_each_length_is_compared_with_its_own(spark):
    rng, made = np.random.default_rng(2), []
    for n, count in ((32, 60), (8, 30), (5, 1)):
        for i in range(count):
            one = rng.normal(size=n)
            made += [(1000 * n + 2 * i + j, (one * (1 + j)).tolist(), 0) for j in (0, 1)]
    found = near_vectors(spark.createDataFrame(made, "vec_id long, embedding array<double>, label int"), cell_rows=10).collect()
    assert len(found) == len(made) and all(r.n_links >= 1 and r.component_id <= r.vec_id - r.vec_id % 2 for r in found)
    assert {r.component_id // 1000 == r.vec_id // 1000 for r in found} == {True}
