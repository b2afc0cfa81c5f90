"""Cluster postings into typical skill profiles, as an alternative to roles derived from the title."""

import logging
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, desc, lit, size, when

from vacancylens.analytics.tallies import explode_with_total_row
from vacancylens.models.features import fit_vectorizer, stored_stack
from vacancylens.operators.relational import rank_within
from vacancylens.sources.scratch import materialize

log = logging.getLogger(__name__)


class Profile(NamedTuple):
    """A cluster's posting count and most common technologies."""

    cluster: int
    postings: int
    leading_technologies: list[str]


class Clustering(NamedTuple):
    """Each posting's ``link``, ``stack_size`` and ``cluster``, and a profile of every cluster."""

    assignments: DataFrame
    profiles: list[Profile]


def cluster_stacks(
    master: DataFrame, k: int = 8, seed: int = 1, max_iter: int = 12
) -> Clustering:
    """Assign every posting that lists a technology to one of ``k`` clusters.

    K-means is fitted on the distinct stacks, weighted by posting count. The postings are then assigned
    by the model rather than by a join, so a very common stack does not become a hot key.
    """
    stacks = master.select("link", stored_stack().alias("tokens")).filter(
        size("tokens") > 0
    )
    output_cols = ["link", size("tokens").alias("stack_size")]
    stack_counts = materialize(stacks.groupBy("tokens").count(), "stacks")
    if stack_counts.isEmpty():
        return Clustering(stacks.select(*output_cols, lit(0).alias("cluster")), [])

    vectorize = fit_vectorizer(stack_counts)
    vectors = vectorize(stack_counts)
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=k, weightCol="count", maxIter=max_iter, seed=seed, solver="row"
    ).fit(vectors)
    predictions = model.transform(vectors)
    cluster = _fill_empty_clusters(predictions, k)

    profiles = _build_profiles(predictions.withColumn("cluster", cluster))
    for profile in profiles:
        log.info("skill cluster: %s", profile)
    assignments = model.transform(vectorize(stacks))
    return Clustering(
        assignments.select(*output_cols, cluster.alias("cluster")), profiles
    )


def _fill_empty_clusters(predictions: DataFrame, k: int) -> Column:
    """Return the predicted cluster, reassigning stacks from multi-stack clusters to fill empty ones."""
    top_stacks = rank_within(predictions, ["prediction"], [desc("count"), "tokens"], k)
    rows = top_stacks.select("prediction", "rank", "count", "tokens").collect()
    empty_clusters = sorted(set(range(k)) - {row.prediction for row in rows})
    candidates = sorted((-row["count"], row.tokens) for row in rows if row.rank > 1)
    reassignments = [
        when(col("tokens") == lit(tokens), n)
        for n, (_, tokens) in zip(empty_clusters, candidates)
    ]
    return coalesce(*reassignments, "prediction")


def _build_profiles(predictions: DataFrame, top_n: int = 5) -> list[Profile]:
    counts = explode_with_total_row(predictions, col("tokens")).groupBy(
        "cluster", "tech_name"
    )
    # The row with a null tech_name holds the cluster total, so it ranks first.
    order = [desc("postings"), asc_nulls_first("tech_name")]
    ranked = rank_within(
        counts.agg(F.sum("count").alias("postings")), ["cluster"], order, top_n + 1
    )
    profiles = {}
    for row in sorted(ranked.collect(), key=lambda row: (row.cluster, row.rank)):
        if row.tech_name is None:
            profiles[row.cluster] = Profile(row.cluster, row.postings, [])
        else:
            profiles[row.cluster].leading_technologies.append(row.tech_name)
    return list(profiles.values())
