"""Week-over-week comparisons.

The current week is the seven days ending on the latest start date of the selected postings. The
previous week is the seven days before that.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    floor,
    lag,
    lit,
    map_from_entries,
    struct,
    weekday,
    when,
)

from vacancylens.analytics.selection import Selection
from vacancylens.analytics.tallies import count_mentions
from vacancylens.functions.technologies import filter_tech_mentions, stack
from vacancylens.functions.values import percent
from vacancylens.operators.relational import top_k

PERIODS = ("Current Week", "Previous Week")


def label_weeks(selection: Selection) -> DataFrame:
    """Return postings from the current and previous week, with ``weeks_ago`` set to 0 or 1."""
    weeks_ago = floor(datediff(selection.latest_start(), "start_date") / 7)
    labelled = selection.postings.withColumn("weeks_ago", weeks_ago)
    return labelled.filter(col("weeks_ago") < len(PERIODS))


def compute_weekly_metrics(selection: Selection) -> DataFrame:
    """Return one row of ``week_end`` and the ``current`` and ``previous`` structs, or no rows for empty input.

    Each struct holds ``postings``, ``avg_lifespan`` and ``employers``, all 0 for an empty week.
    """
    metrics = {
        "postings": count("*"),
        "avg_lifespan": avg("days_online"),
        "employers": count_distinct("company"),
    }
    weekly_metrics = (
        label_weeks(selection)
        .groupBy("weeks_ago")
        .agg(
            F.max("start_date").alias("last_start"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
    )

    def build_metrics_struct(weeks_ago: int) -> Column:
        week_values = {
            name: when(col("weeks_ago") == weeks_ago, col(name)) for name in metrics
        }
        return struct(
            *(
                F.sum(value.otherwise(0)).alias(name)
                for name, value in week_values.items()
            )
        )

    return weekly_metrics.agg(
        F.max("last_start").alias("week_end"),
        build_metrics_struct(0).alias("current"),
        build_metrics_struct(1).alias("previous"),
    ).filter(col("week_end").isNotNull())


def weekly_kpis(selection: Selection) -> DataFrame:
    """Return posting volume, lifespan and employer count KPIs with week-over-week deltas."""
    current = col("current")
    previous = col("previous")
    return compute_weekly_metrics(selection).select(
        "week_end",
        current["postings"].alias("current_postings"),
        previous["postings"].alias("previous_postings"),
        (current["postings"] - previous["postings"]).alias("postings_delta"),
        floor(current["avg_lifespan"]).alias("current_lifespan"),
        (current["avg_lifespan"] - previous["avg_lifespan"]).alias("lifespan_delta"),
        current["employers"].alias("current_employers"),
        previous["employers"].alias("previous_employers"),
        (current["employers"] - previous["employers"]).alias("employers_delta"),
    )


def _shift(df: DataFrame, key: str, count_col: str, k: int) -> DataFrame:
    """Return one count row per period for each of the top ``k`` keys across both weeks."""
    counts = df.groupBy(key).agg(
        count("*").alias("both"),
        *(
            count_if(col("weeks_ago") == n).alias(period)
            for n, period in enumerate(PERIODS)
        ),
    )
    return top_k(counts, key, "both", k).unpivot(
        key, list(PERIODS), "period", count_col
    )


def weekly_tech_shift(selection: Selection, k: int = 12) -> DataFrame:
    """Count mentions per period for the top ``k`` technologies across both weeks."""
    tech_name = explode(filter_tech_mentions("technologies"))
    return _shift(
        label_weeks(selection).withColumn("tech_name", tech_name),
        "tech_name",
        "mentions",
        k,
    )


def weekly_city_shift(selection: Selection, k: int = 8) -> DataFrame:
    """Count postings per period for the top ``k`` cities across both weeks."""
    postings = label_weeks(selection).withColumnRenamed("location", "city")
    return _shift(postings, "city", "postings", k)


def tech_demand_by_week(selection: Selection) -> DataFrame:
    """Compute each technology's share of new postings per calendar week, with the previous week's share.

    The previous share is 0 if that week had postings but none mentioned the technology, and null
    if it had no postings at all.
    """
    week_start = date_sub("start_date", weekday("start_date"))
    postings = selection.postings.withColumn("week_start", week_start)
    map_entry = when(col("tech_name").isNotNull(), struct("tech_name", "mentions"))
    weekly_counts = (
        count_mentions(postings, stack("technologies"), "week_start")
        .groupBy("week_start", "total")
        .agg(map_from_entries(collect_list(map_entry)).alias("counts"))
    )
    previous_week = lag(struct("week_start", "total", "counts")).over(
        Window.orderBy("week_start")
    )
    exploded = weekly_counts.withColumn("before", previous_week).select(
        "week_start",
        "total",
        "before",
        explode("counts").alias("tech_name", "postings"),
    )
    is_consecutive = datediff("week_start", "before.week_start") == 7
    previous_count = coalesce(col("before.counts")[col("tech_name")], lit(0))
    return exploded.select(
        "week_start",
        "tech_name",
        "postings",
        col("total").alias("week_postings"),
        percent("postings", "total").alias("penetration_pct"),
        when(is_consecutive, percent(previous_count, "before.total")).alias(
            "previous_pct"
        ),
    )
