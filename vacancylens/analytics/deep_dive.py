"""Demand breakdowns: technology co-occurrence, seniority, workplace mode and daily active postings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from vacancylens.analytics.selection import Selection, initial_load_date
from vacancylens.analytics.tallies import drop_total_rows, count_mentions
from vacancylens.functions.technologies import filter_tech_mentions, stack
from vacancylens.functions.titles import seniority_tier, workplace_mode
from vacancylens.functions.values import percent
from vacancylens.operators.relational import keep_top_groups, most_frequent


def tech_cooccurrence(selection: Selection, k: int = 10) -> DataFrame:
    """Compute pairwise co-occurrence counts and rates for the top ``k`` technologies.

    Postings are pre-aggregated by their combination of top technologies, which avoids a self-join
    and yields at most ``k * k`` rows per combination. Fewer than two technologies yield no rows.
    """
    mentions = selection.postings.select(
        explode(filter_tech_mentions("technologies")).alias("name")
    )
    top_techs = (
        most_frequent(mentions, "name", "mentions", k)
        .select(collect_list("name"))
        .scalar()
    )
    matched_techs = F.filter(
        "technologies", lambda name: array_contains("leaders", name)
    )
    combinations = (
        selection.postings.withColumn("leaders", top_techs)
        .filter(size("leaders") > 1)
        .groupBy(sort_array(matched_techs).alias("held"))
        .agg(count("*").alias("postings"))
    )

    def count_occurrences(tech_col: str) -> Column:
        return size("held") - size(array_remove("held", col(tech_col)))

    exploded_techs = explode(array_distinct("held"))
    pairs = combinations.withColumn("tech_a", exploded_techs).withColumn(
        "tech_b", exploded_techs
    )
    tech_a_mentions = col("postings") * count_occurrences("tech_a")
    counts = pairs.groupBy("tech_a", "tech_b").agg(
        F.sum(tech_a_mentions * count_occurrences("tech_b")).alias("joint"),
        F.sum(tech_a_mentions).alias("with_b"),
    )
    # A technology always co-occurs with itself, so the maximum is its total mention count.
    total = F.max("with_b").over(Window.partitionBy("tech_a"))
    return counts.select(
        "tech_a", "tech_b", "joint", percent("joint", total).alias("probability_pct")
    )


def seniority_penetration(selection: Selection, k: int = 5) -> DataFrame:
    """Return mentions of the top ``k`` technologies as a percentage of each seniority tier's postings."""
    tiered_postings = selection.postings.withColumn("tier", seniority_tier("job_title"))
    counts = drop_total_rows(
        count_mentions(tiered_postings, filter_tech_mentions("technologies"), "tier")
    )
    return keep_top_groups(counts, "tech_name", "mentions", k).select(
        "tech_name",
        "tier",
        "mentions",
        percent("mentions", "total").alias("penetration_pct"),
    )


def workplace_mix(selection: Selection, k: int = 8) -> DataFrame:
    """Return the shares of remote, hybrid and on-site titles in the top ``k`` cities by posting count."""
    counts = selection.postings.groupBy(
        col("location").alias("city"),
        workplace_mode("job_title").alias("workplace_mode"),
    ).agg(count("*").alias("postings"))
    return keep_top_groups(counts, "city", "postings", k).select(
        "city",
        "workplace_mode",
        "postings",
        percent("postings", "group_total").alias("share_pct"),
    )


def active_pool(selection: Selection) -> DataFrame:
    """Count active postings for each day after the initial load, up to the latest start date."""
    return _daily_active_counts(selection, selection.postings)


def active_pool_by_technology(selection: Selection) -> DataFrame:
    """Count daily active postings, as in ``active_pool``, for each technology in the selection."""
    postings = selection.postings.withColumn(
        "tech_name", explode(stack("technologies"))
    )
    return _daily_active_counts(selection, postings, "tech_name")


def _daily_active_counts(
    selection: Selection, postings: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute ``active_total`` and ``net_change`` per group and day.

    Uses a sweep line instead of a range join: each posting emits +1 on its start date and -1 on the
    day after it was last seen. These events are aggregated to one row per group and day.
    """
    delta = when(col("start_date") <= col("last_seen"), 1).otherwise(0)
    events = array(
        struct(col("start_date").alias("since"), delta.alias("step")),
        struct(date_add("last_seen", 1).alias("since"), (-delta).alias("step")),
    )
    event_rows = postings.select(*group_cols, inline(events)).filter(
        col("since").isNotNull()
    )
    date_window = Window.partitionBy(*group_cols).orderBy("since")
    running_totals = (
        event_rows.groupBy(*group_cols, "since")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "level": F.sum("step").over(date_window),
                # A group's first interval has no lower bound, and its last has no upper bound.
                "first_day": when(row_number().over(date_window) > 1, col("since")),
                "last_day": date_sub(lead("since").over(date_window), 1),
            }
        )
    )
    intervals = running_totals.withColumns(
        {
            "calendar_start": date_add(initial_load_date(selection.market), 1),
            "last_day": least("last_day", selection.latest_start()),
        }
    ).withColumn("first_day", greatest("first_day", "calendar_start"))
    in_date_range = col("calendar_start").isNotNull() & (
        col("first_day") <= col("last_day")
    )
    days = explode(when(in_date_range, sequence("first_day", "last_day")))
    offset = datediff("day", "since")
    return intervals.withColumn("day", days).select(
        *group_cols,
        "day",
        when(offset >= 0, col("level")).otherwise(0).alias("active_total"),
        when(offset == 0, col("step")).otherwise(0).alias("net_change"),
    )
