"""Topic clustering of active groups.

Groups seen in the feed over a date range are turned into 0/1 vectors over
the sorted topic vocabulary and clustered with k-means.  Assignment to
centres is a join of each group's topics with the centres' weights: for topic
set T and centre c, the squared distance is
``|T| - 2 * sum(c[t] for t in T) + sum(c[i] ** 2)``, so no dense vector is
ever built and groups without topics are kept.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.clock import in_day_range
from turnout.functions.ranking import with_positions
from turnout.operators.tables import latest_per_key

DEFAULT_K = 10
DEFAULT_MAX_ITER = 100
DEFAULT_SEED = 42


def group_topics(feed: DataFrame, start: str, end: str) -> DataFrame:
    """Groups active in ``[start, end]`` (whole UTC days) with their latest name and topics.

    The latest row by ``(mtime, rsvp_id)`` per group id wins; topics are its
    distinct urlkeys sorted ascending, an empty array when there are none.
    """
    rows = feed.where(F.col("group").isNotNull() & in_day_range("mtime", start, end, include_end=True)).select(
        F.col("group.group_id").alias("id"),
        F.col("group.group_name").alias("name"),
        F.col("group.group_topics.urlkey").alias("_keys"),
        "mtime",
        "rsvp_id",
    )
    latest = latest_per_key(rows, "id", ["mtime", "rsvp_id"])
    keys = F.coalesce(F.col("_keys"), F.array().cast("array<string>"))
    topics = F.array_sort(F.array_distinct(F.filter(keys, lambda k: k.isNotNull())))
    return latest.select("id", "name", topics.alias("topics"))


def topic_vocabulary(topics: DataFrame) -> DataFrame:
    """Every distinct topic key numbered from 0 in ascending (binary) order."""
    keys = topics.select(F.explode("topics").alias("urlkey")).distinct()
    return with_positions(keys, [F.asc("urlkey")], "index").select(
        "urlkey", (F.col("index") - 1).cast("int").alias("index")
    )


def topic_indices(topics: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per group: ``size`` (vocabulary size) and ascending vocabulary ``indices`` of its topics."""
    vocab = vocabulary
    exploded = topics.select("id", F.explode("topics").alias("urlkey")).join(vocab, "urlkey")
    per_group = exploded.groupBy("id").agg(F.array_sort(F.collect_list("index")).alias("indices"))
    out = topics.select("id").join(per_group, "id", "left").withColumn(
        "indices", F.coalesce(F.col("indices"), F.array().cast("array<int>"))
    )
    return out.withColumn("size", F.lit(vocabulary.count()).cast("int")).select("id", "size", "indices")


def topic_vectors(topics: DataFrame, vocabulary_keys: list[str]) -> DataFrame:
    """Adds ``features``: the unweighted, unnormalised 0/1 sparse vector of each group's topics."""
    model = CountVectorizerModel.from_vocabulary(vocabulary_keys, inputCol="topics", outputCol="features", binary=True)
    return model.transform(topics)


def sorted_vocabulary(vocabulary: DataFrame) -> list[str]:
    """The vocabulary keys in index order, as the vectoriser model needs them."""
    return [r.urlkey for r in vocabulary.orderBy("index").select("urlkey").collect()]


def fit_clusters(vectors: DataFrame, k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER, seed: int = DEFAULT_SEED) -> KMeansModel:
    """Euclidean k-means on the topic vectors."""
    return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", distanceMeasure="euclidean").fit(vectors)


def centres_table(spark, model: KMeansModel) -> DataFrame:
    """The model's centres as rows ``(clusterId, index, weight)`` of non-zero weights."""
    rows = [
        (cluster, int(i), float(w))
        for cluster, centre in enumerate(model.clusterCenters())
        for i, w in enumerate(centre)
        if w != 0.0
    ]
    return spark.createDataFrame(rows, "clusterId INT, index INT, weight DOUBLE")


def assign_clusters(topics: DataFrame, vocabulary: DataFrame, centres: DataFrame, k: int) -> tuple[DataFrame, float]:
    """Nearest centre and squared distance per group; returns (assignments, cost).

    ``centres`` holds ``(clusterId, index, weight)`` for clusters ``0..k-1``.
    Ties go to the lowest cluster id.  The cost is the sum of the distances.
    """
    norms_rows = centres.groupBy("clusterId").agg(F.sum(F.col("weight") * F.col("weight")).alias("n")).collect()
    norms = [0.0] * k
    for r in norms_rows:
        norms[r.clusterId] = float(r.n)
    vocab = vocabulary
    weights = centres
    exploded = topics.select("id", F.explode("topics").alias("urlkey")).join(vocab, "urlkey")
    dots = (
        exploded.join(weights, "index")
        .groupBy("id", "clusterId")
        .agg(F.sum("weight").alias("dot"))
        .groupBy("id")
        .agg(F.map_from_entries(F.collect_list(F.struct("clusterId", "dot"))).alias("_dots"))
    )
    with_dots = topics.join(dots, "id", "left")
    norm_arr = F.array(*[F.lit(n) for n in norms])
    size = F.size("topics").cast("double")
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda i: F.struct(
            (size + F.element_at(norm_arr, i + 1) - 2 * F.coalesce(F.try_element_at(F.col("_dots"), i), F.lit(0.0))).alias("d"),
            i.alias("c"),
        ),
    )
    best = F.array_min(candidates)
    assigned = with_dots.withColumn("_best", best).select(
        "id", "name", "topics",
        F.col("_best.c").cast("int").alias("clusterId"),
        F.greatest(F.col("_best.d"), F.lit(0.0)).alias("distance"),
    )
    cost = assigned.agg(F.sum("distance")).first()[0] or 0.0
    return assigned, float(cost)


def cluster_members(assignments: DataFrame, cluster_id: int, page_number: int = 1, size: int = 8) -> DataFrame:
    """One page of a cluster's groups, nearest first, with topics joined by ``", "``."""
    from turnout.functions.ranking import page

    members = assignments.where(F.col("clusterId") == cluster_id).withColumn(
        "topics", F.array_join("topics", ", ")
    )
    return page(members, [F.asc("distance"), F.asc("id")], page_number, size)


def cluster_topics(assignments: DataFrame) -> DataFrame:
    """One ``(topics, clusterId)`` row per group and topic; repeats kept."""
    return assignments.select(F.explode("topics").alias("topics"), "clusterId")


def write_cluster_topics(rows: DataFrame, path: str) -> None:
    """CSV with the header ``topics,clusterId``."""
    rows.select("topics", "clusterId").write.mode("overwrite").option("header", "true").csv(path)
