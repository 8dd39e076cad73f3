"""Decoding of odd upstream documents, and attendance models that beat the mean."""

import os

import pytest

from turnout.operators import enrich
from turnout.plans import models


def decoded(spark, parse, payloads, *columns):
    rows = parse(spark.createDataFrame(list(enumerate(payloads)), "n int, payload string"))
    return [tuple(r) for r in rows.orderBy("n").select(*columns).collect()]


def test_counts_are_read_alone(spark):
    payloads = ['{"yes_rsvp_count": 12}', '{"id": [1], "yes_rsvp_count": 3}', '{"yes_rsvp_count": "4"}', '{"yes_rsvp_count": null}', '{"yes_rsvp_count": 5', "[]"]
    events = spark.createDataFrame([(str(i), "u") for i in range(6)], "id string, _urlname string")
    catalog = spark.createDataFrame([(str(i), "u", p) for i, p in enumerate(payloads)], "requested_id string, urlname string, payload string")
    assert {(r.id, r.new_yes) for r in enrich.upstream_counts(events, catalog).collect()} == {("0", 12), ("1", 3)}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("kind", ["tree", "forest", "boosted"])
def test_attendance_models_beat_the_mean(spark, tmp_path, kind, size):
    getattr(models, f"train_attendance_{kind}")(spark, os.path.join(os.environ["TEST_DATA_DIR"], size), str(tmp_path))
    error = spark.read.parquet(f"{tmp_path}/mse").first()
    assert 0 < error.mse < error.baseline_mse
