"""Attendance prediction and topic clustering jobs, and the browse pages over their results."""

from __future__ import annotations

import hashlib
import logging

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.ranking import page
from turnout.operators import clustering, prediction
from turnout.operators.tables import patch
from turnout.session import work_path, work_root
from turnout.sources.tables import read_table, table_path, write_table

log = logging.getLogger(__name__)

# Date ranges of the model workloads (UTC days; closed ranges include the last day).
FOREST_RANGE = ("2015-01-01", "2016-08-01")
TREE_RANGE = ("2016-07-01", "2016-07-31")
BOOSTED_EXPORT_RANGE = ("2015-01-01", "2016-01-01")
EXPORT_RANGE = ("2015-01-01", "2016-07-01")
SCORE_RANGE = ("2016-07-01", "2016-07-02")
CLUSTER_RANGE = ("2016-07-01", "2016-07-02")
ACCURACY_AS_OF = "2016-07-04"
PREDICTIONS_PAGE_SIZE = 20


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "event_store")


# ---------------------------------------------------------------- training data


def training_rows(spark: SparkSession, base: str) -> DataFrame:
    """Attendance training rows of stored events from 2015-01-01 to 2016-08-01."""
    return prediction.training_rows(_events(spark, base), *FOREST_RANGE).select(
        "id", "label", "month", "week_day", "hour", "city", "country", "members", "category_id"
    )


TRAINING_ROWS_SQL = """
SELECT id, yes_rsvp_count AS label, CAST(month(make_timestamp(time * 1000)) AS INT) AS month,
       strftime(make_timestamp((time + utc_offset) * 1000), '%A') AS week_day,
       CAST(hour(make_timestamp((time + utc_offset) * 1000)) AS INT) AS hour,
       "group".city AS city, "group".country AS country, "group".members AS members,
       "group".category.id AS category_id
FROM event_store
WHERE time >= 1420070400000 AND time < 1470096000000 AND yes_rsvp_count > 10 AND "group".category.id > 0
"""


def export_training_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Export the eight training columns of 2015-01-01 to 2016-07-01 (half-open) as headerless CSV.

    Returns the rows as read back from the written files.
    """
    path = out or work_path(spark, "training-csv")
    prediction.write_training_csv(prediction.export_rows(_events(spark, base), *EXPORT_RANGE), path)
    return prediction.load_training_csv(spark, path, min_yes=None)


EXPORT_TRAINING_CSV_SQL = """
SELECT yes_rsvp_count, CAST(month(make_timestamp(time * 1000)) AS INT) AS month,
       strftime(make_timestamp((time + utc_offset) * 1000), '%A') AS week_day,
       CAST(hour(make_timestamp((time + utc_offset) * 1000)) AS INT) AS hour,
       "group".city AS city, "group".country AS country, "group".members AS members,
       "group".category.id AS category_id
FROM event_store WHERE time >= 1420070400000 AND time < 1467331200000
"""


def load_training_csv(spark: SparkSession, base: str) -> DataFrame:
    """Exported training CSV read back as typed rows with more than ten yes answers."""
    path = work_path(spark, "training-csv")
    prediction.write_training_csv(prediction.export_rows(_events(spark, base), *EXPORT_RANGE), path)
    return prediction.load_training_csv(spark, path, min_yes=10)


LOAD_TRAINING_CSV_SQL = f"SELECT * FROM ({EXPORT_TRAINING_CSV_SQL}) WHERE yes_rsvp_count > 10"


def _complete_training(spark: SparkSession, base: str, rng) -> DataFrame:
    return prediction.complete_rows(prediction.training_rows(_events(spark, base), *rng))


def fit_attendance_dictionaries(spark: SparkSession, base: str) -> DataFrame:
    """Alphabetical codes for weekday, city and country over all training rows."""
    dictionaries = prediction.fit_dictionaries(_complete_training(spark, base, FOREST_RANGE))
    return prediction.dictionary_table(spark, dictionaries)


def attendance_features(spark: SparkSession, base: str) -> DataFrame:
    """Label and the seven features of each training event, codes included."""
    rows = _complete_training(spark, base, FOREST_RANGE)
    coded = prediction.fit_dictionaries(rows).transform(rows)
    return coded.select(
        "id", F.col("label").cast("int"), "month",
        *[F.col(c).cast("int").alias(c) for c in ["week_day_code"]], "hour",
        F.col("city_code").cast("int"), F.col("country_code").cast("int"), "members", "category_id",
    )


def split_training_rows(spark: SparkSession, base: str) -> DataFrame:
    """70/30 split of the training events, reproducible for seed 42."""
    rows = _complete_training(spark, base, FOREST_RANGE)
    return prediction.split_labels(rows).select("id", "part")


# ---------------------------------------------------------------- models


def _train(spark, rows: DataFrame, kind: str, keyed: bool = True):
    dictionaries = prediction.fit_dictionaries(rows)
    train, test = prediction.split_rows(rows, key="id" if keyed else None)
    model = prediction.fit_model(train, dictionaries, kind)
    return model, train, test


def _report(spark, model, train, test, out: str | None, name: str) -> DataFrame:
    pairs, mse = prediction.evaluate(prediction.score(model, test))
    path = out or work_path(spark, name)
    write_table(pairs, f"{path}/pairs")
    baseline = prediction.baseline_mse(train, test).first()[0]
    write_table(mse.withColumn("baseline_mse", F.lit(baseline).cast("double")), f"{path}/mse")
    return spark.read.parquet(f"{path}/pairs")


def train_attendance_forest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Random forest on 2015-01-01..2016-08-01 events; saves the model; returns hold-out pairs."""
    rows = _complete_training(spark, base, FOREST_RANGE)
    model, train, test = _train(spark, rows, "forest")
    path = out or work_path(spark, "attendance-forest")
    model.write().overwrite().save(f"{path}/model")
    model.write().overwrite().save(saved_forest(spark, base))
    print(prediction.describe_model(model))
    return _report(spark, model, train, test, path, "attendance-forest").select("id", "label", "prediction")


def train_attendance_tree(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Regression tree of depth ten on July 2016 events; returns hold-out pairs."""
    rows = _complete_training(spark, base, TREE_RANGE)
    model, train, test = _train(spark, rows, "tree")
    path = out or work_path(spark, "attendance-tree")
    model.write().overwrite().save(f"{path}/model")
    return _report(spark, model, train, test, path, "attendance-tree").select("id", "label", "prediction")


def train_attendance_boosted(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Gradient-boosted trees on exported 2015 training CSV; returns hold-out pairs."""
    path = out or work_path(spark, "attendance-boosted")
    prediction.write_training_csv(prediction.export_rows(_events(spark, base), *BOOSTED_EXPORT_RANGE), f"{path}/csv")
    rows = prediction.complete_rows(prediction.load_training_csv(spark, f"{path}/csv", 10)).withColumnRenamed(
        "yes_rsvp_count", "label"
    )
    model, train, test = _train(spark, rows, "boosted", keyed=False)
    return _report(spark, model, train, test, path, "attendance-boosted").select("label", "prediction")


def saved_forest(spark: SparkSession, base: str) -> str:
    """Where the latest forest trained on the tables of ``base`` is kept."""
    return f"{work_root(spark)}/turnout/models/{hashlib.sha256(base.encode()).hexdigest()[:16]}/attendance-forest"


def load_forest(spark: SparkSession, base: str) -> PipelineModel:
    """The saved forest; trained first if there is none yet."""
    path = saved_forest(spark, base)
    try:
        spark.read.text(f"{path}/metadata")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        train_attendance_forest(spark, base)
    return PipelineModel.load(path)


def score_attendance(
    spark: SparkSession, base: str, out: str | None = None, model_path: str | None = None,
    start: str = SCORE_RANGE[0], end: str = SCORE_RANGE[1],
) -> DataFrame:
    """Score every event from ``start`` to ``end`` with the saved forest and store the predictions on the events.

    ``model_path`` names another model folder than the one that
    :func:`train_attendance_forest` keeps up to date for these tables.
    """
    path = out or work_path(spark, "attendance-score")
    events = _events(spark, base)
    model = PipelineModel.load(model_path) if model_path else load_forest(spark, base)
    write_table(prediction.predict_attendance(events, model, start, end), f"{path}/predictions")
    stored = spark.read.parquet(f"{path}/predictions")
    write_table(patch(events, stored, "id", ["prediction_yes"]), table_path(path, "event_store"))
    return stored


def prediction_accuracy(spark: SparkSession, base: str, as_of: str = ACCURACY_AS_OF) -> DataFrame:
    """How far stored predictions of past events were from the final yes counts, per group category."""
    return prediction.accuracy(_events(spark, base), read_table(spark, base, "event_catalog"), f"{as_of} 00:00:00+00:00")


PREDICTION_ACCURACY_SQL = """
WITH upstream AS (
  SELECT DISTINCT requested_id, urlname, CAST(CASE WHEN json_valid(payload) THEN json_extract(payload, '$.yes_rsvp_count') END AS BIGINT) AS yes
  FROM event_catalog),
counted AS (
  SELECT e."group".category.shortname AS category, coalesce(u.yes, e.yes_rsvp_count) AS actual, prediction_yes AS predicted
  FROM event_store e LEFT JOIN upstream u ON u.requested_id = e.id AND u.urlname = e."group".urlname
  WHERE prediction_yes IS NOT NULL AND time < 1467590400000)
SELECT category, count(*) AS events, avg(actual) AS mean_actual, avg(predicted) AS mean_predicted,
       avg((actual - predicted) * (actual - predicted)) AS mean_squared_error
FROM counted WHERE actual >= 10 GROUP BY 1
"""


def browse_predictions(spark: SparkSession, base: str) -> DataFrame:
    """First page of events with a prediction, newest first, actual against predicted."""
    rows = _events(spark, base).where((F.col("yes_rsvp_count") >= 10) & F.col("prediction_yes").isNotNull())
    shown = page(rows, [F.desc("time"), F.asc("id")], 1, PREDICTIONS_PAGE_SIZE)
    return shown.select(F.col("position").cast("int"), "id", "name", "time", "yes_rsvp_count", "prediction_yes")


BROWSE_PREDICTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY time DESC, id) AS INT) AS position, id, name, time, yes_rsvp_count, prediction_yes
FROM event_store WHERE yes_rsvp_count >= 10 AND prediction_yes IS NOT NULL
ORDER BY time DESC, id LIMIT 20
"""


# ---------------------------------------------------------------- clustering


def _active_topics(spark: SparkSession, base: str) -> DataFrame:
    return clustering.group_topics(read_table(spark, base, "rsvp_feed"), *CLUSTER_RANGE)


def group_topics(spark: SparkSession, base: str) -> DataFrame:
    """Groups active on 2016-07-01..02 with their latest name and distinct topic keys."""
    return _active_topics(spark, base)


GROUP_TOPICS_SQL = """
SELECT "group".group_id AS id,
       arg_max({'v': "group".group_name}, (mtime, rsvp_id)).v AS name,
       list_sort(list_distinct(list_filter(coalesce(arg_max({'v': list_transform("group".group_topics, lambda t: t.urlkey)}, (mtime, rsvp_id)).v, []), lambda x: x IS NOT NULL))) AS topics
FROM rsvp_feed
WHERE "group" IS NOT NULL AND mtime >= 1467331200000 AND mtime < 1467504000000
GROUP BY 1
"""


def topic_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Distinct topic keys of the active groups numbered from zero alphabetically."""
    return clustering.topic_vocabulary(_active_topics(spark, base))


TOPIC_VOCABULARY_SQL = f"""
SELECT urlkey, CAST(row_number() OVER (ORDER BY urlkey) - 1 AS INT) AS index
FROM (SELECT DISTINCT unnest(topics) AS urlkey FROM ({GROUP_TOPICS_SQL}))
"""


def topic_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Each active group's topic set as vocabulary indices of a 0/1 vector."""
    topics = _active_topics(spark, base).cache()
    return clustering.topic_indices(topics, clustering.topic_vocabulary(topics))


def cluster_group_topics(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """K-means (k = 10) over the topic sets of groups active on two days; stores the assignments."""
    topics = _active_topics(spark, base).cache()
    vocabulary = clustering.topic_vocabulary(topics).cache()
    vectors = clustering.topic_vectors(topics, clustering.sorted_vocabulary(vocabulary))
    model = clustering.fit_clusters(vectors, clustering.DEFAULT_K, clustering.DEFAULT_MAX_ITER, clustering.DEFAULT_SEED)
    centres = clustering.centres_table(spark, model)
    assigned, cost = clustering.assign_clusters(topics, vocabulary, centres, clustering.DEFAULT_K)
    path = out or work_path(spark, "group-clusters")
    write_table(assigned, f"{path}/group_clusters")
    spark.createDataFrame([(cost,)], "cost DOUBLE").write.mode("overwrite").parquet(f"{path}/cost")
    log.info("clustering cost (sum of squared distances): %s", cost)
    return spark.read.parquet(f"{path}/group_clusters")
