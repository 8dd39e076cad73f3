import numpy as np
import pytest

from tests.conftest import data_dir
from tests.llm.rows import documents, odd_rows
from turnout.llm.jobs import document_quality
from turnout.llm.quality import CHUNK, ByteNet, chunks, fit_quality, score_quality


def test_chunks_cover_every_position_of_the_filters():
    texts = [b"", b"abc", bytes(range(1, 256)) * 9, b"x" * CHUNK, b"y" * (CHUNK + 1)]
    rows, first = chunks(texts)
    for text, a, b in zip(texts, first, [*first[1:], len(rows)], strict=True):
        own = b"".join(r.tobytes()[: CHUNK - 7] for r in rows[a : b - 1]) + rows[b - 1].tobytes()
        assert own.rstrip(b"\0") == text


def test_slopes_match_small_steps():
    net = ByteNet(3)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    rows, first = chunks([b"some words here" * 60, b"!! other %% signs" * 9])
    labels, weight = np.array([1.0, 0.0]), np.array([0.7, 1.3])

    def loss():
        p = net.combine(net.pooled(rows), first)[1]
        return -(weight * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).mean()

    slopes = net.gradients(rows, first, labels, weight)
    for name, at in (("filters", (5, 2)), ("symbols", (ord("e"), 1)), ("out", (3,)), ("out", (40,)), ("bias", (0,)), ("shift", (4,))):
        net.weights[name][at] += 1e-5
        up = loss()
        net.weights[name][at] -= 2e-5
        slope = (up - loss()) / 2e-5
        net.weights[name][at] += 1e-5
        assert slopes[name][at] == pytest.approx(slope, rel=0.02, abs=1e-4)


def test_held_out_accuracy(spark):
    """On texts never trained on, nearly all good ones pass and most bad ones don't."""
    base = data_dir("sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = document_quality(spark, base).where("held_out").join(labels, "doc_id").select("quality", "predicted").toPandas()
    assert rows.loc[rows["quality"] == 1, "predicted"].mean() > 0.97
    assert rows.loc[rows["quality"] == 0, "predicted"].mean() < 0.1


def test_odd_rows_and_labels(spark):
    docs = documents(spark, odd_rows())
    labels = spark.createDataFrame([(905, 1), (903, 0), (904, None), (None, 1)], "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(scored) == len(odd_rows()) and all(0 <= r.score <= 1 for r in scored)
    assert len({r.score for r in scored if not r.text}) == 1
    assert score_quality(docs.limit(0), fit_quality(docs, labels.limit(0))).count() == 0
