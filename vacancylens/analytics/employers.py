"""Employer metrics. All queries pre-aggregate, since one staffing agency can cause heavy data skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    inline,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from vacancylens.analytics.selection import Selection, latest_run_date
from vacancylens.analytics.tallies import explode_with_total_row
from vacancylens.functions.technologies import filter_tech_mentions


def employer_profiles(selection: Selection) -> DataFrame:
    """Return each employer's total and active postings, city count, mean lifespan and top technology."""
    postings = selection.postings.filter(col("company").isNotNull()).withColumn(
        "active", col("last_seen") == latest_run_date(selection.market)
    )
    tech_name = col("tech_name")
    row_count = col("rows")

    def when_total_row(column: str) -> Column:
        return when(tech_name.isNull(), col(column))

    # One row per employer and technology, plus a total row (null technology) per employer and city.
    subtotals = (
        explode_with_total_row(postings, filter_tech_mentions("technologies"))
        .groupBy("company", tech_name, when_total_row("location").alias("city"))
        .agg(
            count("*").alias("rows"),
            count_if("active").alias("active"),
            F.sum("days_online").alias("days"),
        )
    )
    return subtotals.groupBy("company").agg(
        F.sum(when_total_row("rows")).alias("postings"),
        F.sum(when_total_row("active")).alias("active_postings"),
        count("city").alias("cities"),
        (F.sum(when_total_row("days")) / F.sum(when_total_row("rows"))).alias(
            "avg_days_online"
        ),
        min_by(
            tech_name, when(tech_name.isNotNull(), struct(-row_count, tech_name))
        ).alias("top_technology"),
    )


def peak_openings(master: DataFrame) -> DataFrame:
    """Return each employer's peak concurrent postings, first peak date and days with an active posting.

    The sweep line runs on one row per employer and day, so the date range bounds each window partition.
    """
    valid_postings = master.filter(
        col("company").isNotNull() & (col("first_seen") <= col("last_seen"))
    )
    events = array(
        struct(col("first_seen").alias("day"), lit(1).alias("step")),
        struct(date_add("last_seen", 1).alias("day"), lit(-1).alias("step")),
    )
    daily_events = valid_postings.select("company", inline(events)).groupBy(
        "company", "day"
    )
    date_window = Window.partitionBy("company").orderBy("day")
    running_totals = daily_events.agg(F.sum("step").alias("step")).withColumns(
        {
            "openings": F.sum("step").over(date_window),
            "days": datediff(lead("day").over(date_window), "day"),
        }
    )
    openings = col("openings")
    return running_totals.groupBy("company").agg(
        F.max(openings).alias("peak_openings"),
        min_by("day", struct(-openings, "day")).alias("peak_day"),
        F.sum(when(openings > 0, col("days"))).alias("hiring_days"),
    )


def dominant_employers(snapshots: DataFrame, min_share_pct: float = 0.5) -> DataFrame:
    """Return employers with at least ``min_share_pct`` percent of the snapshot records that have a company.

    The counts are exact. Each task shuffles one row per employer in its partition, and unlike with a
    frequent-items sketch, no single task has to merge the summaries of all partitions.
    """
    with_company = snapshots.filter(col("company") != "")
    total = with_company.select(count("*")).scalar()
    counts = with_company.groupBy("company").agg(count("*").alias("sightings"))
    return counts.filter(col("sightings") * 100 >= total * min_share_pct)
