"""Find employers with similar skill profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from vacancylens.analytics.tallies import explode_with_total_row
from vacancylens.models.features import stored_stack
from vacancylens.operators.neighbours import nearest_neighbours


def skill_profiles(master: DataFrame, min_postings: int) -> DataFrame:
    """Build an L2-normalized sparse vector of posting counts by technology for each ``company``."""
    stacks = master.filter(col("company").isNotNull()).withColumn(
        "tokens", stored_stack()
    )
    tech_name, n = col("tech_name"), col("n")
    counts = (
        explode_with_total_row(stacks, col("tokens"))
        .groupBy("company", tech_name)
        .agg(count_if(size("tokens") > 0).cast("double").alias("n"))
    )
    entry = struct(xxhash64(tech_name).alias("label"), n)
    profiles = counts.groupBy("company").agg(
        F.max(when(tech_name.isNull(), n)).alias("postings"),
        sqrt(F.sum(when(tech_name.isNotNull(), n * n))).alias("length"),
        sort_array(collect_list(when(tech_name.isNotNull(), entry))).alias("entries"),
    )
    weights = transform("entries.n", lambda count: count / col("length"))
    eligible = profiles.filter(col("postings") >= max(min_postings, 1))
    return eligible.select(
        "company", col("entries.label").alias("labels"), weights.alias("weights")
    )


def find_similar_employers(
    master: DataFrame,
    k: int = 5,
    min_postings: int = 10,
    tolerance: float = 0.05,
    block_size: int = 16_384,
) -> DataFrame:
    """Return the ``k`` most similar peers of each employer with enough postings that mention a technology.

    The search is approximate: cosine similarity at each rank is at most ``tolerance`` below the exact result.
    """
    profiles = skill_profiles(master, min_postings).withColumnRenamed("company", "name")
    peers = nearest_neighbours(profiles, k, tolerance, block_size)
    return peers.withColumnsRenamed({"name": "company", "neighbour": "peer"})
