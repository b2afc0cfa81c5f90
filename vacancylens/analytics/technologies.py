"""Technology analytics: salaries, regional demand, posting lifespans and co-occurrence."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    explode,
    lit,
    percentile,
    percentile_approx,
    size,
    when,
)

from vacancylens.analytics.selection import Selection
from vacancylens.analytics.tallies import drop_total_rows, count_mentions
from vacancylens.functions.extraction import salary_midpoint
from vacancylens.functions.technologies import stack, trim_labels
from vacancylens.functions.values import percent, string_array
from vacancylens.operators.relational import broadcast_if_small, rank_within, union_all
from vacancylens.sources.scratch import materialize
from vacancylens.vocabulary import UNKNOWN_LEVEL


def salary_benchmarks(staging: DataFrame) -> DataFrame:
    """Compute the mean and exact quartiles of advertised salaries per technology and experience level.

    Quartiles are computed from a salary histogram. Amounts have at most six digits, so its size is
    bounded regardless of the number of postings in a group.
    """
    salaries = staging.select(
        "technologies",
        coalesce("experience_level", lit(UNKNOWN_LEVEL)).alias("experience_level"),
        salary_midpoint("salary").alias("salary"),
    )
    tech_names = when(col("salary").isNotNull(), stack(trim_labels("technologies")))
    group_cols = ["tech_name", "experience_level"]
    histogram = (
        salaries.withColumn("tech_name", explode(tech_names))
        .groupBy(*group_cols, "salary")
        .count()
    )
    quartiles = percentile("salary", [0.25, 0.5, 0.75], col("count"))
    return histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("postings"),
        (F.sum(col("salary") * col("count")) / F.sum("count")).alias("mean_salary"),
        *(quartiles[n].alias(name) for n, name in enumerate(("p25", "median", "p75"))),
    )


def city_specialties(market: DataFrame, k: int = 3, min_postings: int = 5) -> DataFrame:
    """Return each city's top ``k`` technologies by location quotient (city share / overall share)."""
    postings = market.withColumnRenamed("location", "city")
    counts = materialize(
        count_mentions(postings, stack("technologies"), "city"), "city-technologies"
    )
    tech_totals = (
        drop_total_rows(counts)
        .groupBy("tech_name")
        .agg(F.sum("mentions").alias("everywhere"))
    )
    total_postings = (
        counts.filter(col("tech_name").isNull()).select(F.sum("mentions")).scalar()
    )

    eligible_counts = counts.filter(
        col("city").isNotNull() & (col("mentions") >= min_postings)
    )
    candidates = eligible_counts.join(broadcast_if_small(tech_totals), "tech_name")
    # Proportional to the quotient within a city. A single division keeps rounding from breaking ties.
    concentration = col("mentions") / col("everywhere")
    return rank_within(
        candidates, ["city"], [concentration.desc(), "tech_name"], k
    ).select(
        "city",
        "tech_name",
        "rank",
        col("mentions").alias("postings"),
        (concentration * total_postings / col("total")).alias("quotient"),
    )


def lifespan_quantiles(selection: Selection, accuracy: int = 1000) -> DataFrame:
    """Estimate quantiles of days online per technology, with a relative rank error of ``1 / accuracy``."""
    exploded = selection.postings.withColumn(
        "tech_name", explode(stack("technologies"))
    )
    quantiles = percentile_approx("days_online", [0.5, 0.9, 0.99], accuracy)
    return exploded.groupBy("tech_name").agg(
        count("*").alias("postings"),
        *(quantiles[n].alias(name) for n, name in enumerate(("p50", "p90", "p99"))),
    )


def frequent_stacks(market: DataFrame, min_support_pct: float = 2.0) -> DataFrame:
    """Find frequent itemsets of two or more technologies that meet the minimum support.

    Each pass extends the itemsets by one technology. A row holds an itemset, its suffix of remaining
    technologies and a posting count, so duplicate itemset and suffix pairs collapse into one row.
    Unlike FP-growth, which holds all of an item's transactions in one task's memory, every step is
    an aggregation that can spill to disk.
    """
    stacks = market.groupBy(stack("technologies").alias("rest")).agg(
        count("*").alias("postings")
    )
    stacks = materialize(stacks, "stacks")
    total_postings = stacks.agg(F.sum("postings")).first()[0] or 0
    min_support_count = math.ceil(Fraction(str(min_support_pct)) * total_postings / 100)
    support_count = F.sum("postings").alias("postings")

    def extend_itemsets(itemsets: DataFrame) -> DataFrame:
        extended = itemsets.selectExpr(
            "*", "posexplode(rest) AS (place, name)"
        ).selectExpr(
            "array_append(names, name) AS names",
            "slice(rest, place + 2, size(rest)) AS rest",
            "postings",
        )
        return extended.groupBy("names", "rest").agg(support_count)

    def filter_by_support(itemsets: DataFrame) -> DataFrame:
        return (
            itemsets.groupBy("names")
            .agg(support_count)
            .filter(f"postings >= {min_support_count}")
        )

    itemsets_by_size = []
    prefixes = stacks.withColumn("names", string_array([]))
    while True:
        itemsets = materialize(extend_itemsets(prefixes), "stacks")
        itemsets_by_size.append(itemsets)
        frequent_itemsets = broadcast_if_small(filter_by_support(itemsets))
        if frequent_itemsets.isEmpty():
            break
        prefixes = itemsets.join(frequent_itemsets, "names", "left_semi")
    return filter_by_support(
        union_all(itemsets_by_size).filter("size(names) > 1")
    ).select(
        array_join("names", " + ").alias("stack"),
        size("names").alias("size"),
        "postings",
        percent("postings", lit(total_postings)).alias("support_pct"),
    )
