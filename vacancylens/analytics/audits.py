"""Data quality audits for tuning ingestion and enrichment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
)

from vacancylens.functions import titles
from vacancylens.functions.technologies import stack, trim_labels
from vacancylens.functions.values import percent
from vacancylens.vocabulary import REMOTE

UNKNOWN_HOST = "unknown"


def classify_titles(master: DataFrame) -> DataFrame:
    """Classify each distinct title so that the classification rules can be reviewed.

    ``remote_postings`` uses the job board's own remote status, for comparison with ``workplace_mode``.
    """
    counts = master.groupBy("title").agg(
        count("*").alias("postings"),
        count_if(col("remote_status") == REMOTE).alias("remote_postings"),
    )
    return counts.withColumns(
        {
            "job_role": titles.job_role("title"),
            "tier": titles.seniority_tier("title"),
            "workplace_mode": titles.workplace_mode("title"),
        }
    )


def portal_coverage(master: DataFrame) -> DataFrame:
    """For each external host, count postings that link to it, were read from it, and are untagged.

    Many untagged postings and few pages read indicate that the host's pages fail to load.
    """
    external_postings = master.filter(col("external_url").startswith("http"))
    host = lower(regexp_extract("external_url", r"^https?://([^/?#:]+)", 1))
    by_host = external_postings.groupBy(
        coalesce(nullif(host, lit("")), lit(UNKNOWN_HOST)).alias("host")
    )
    return by_host.agg(
        count("*").alias("postings"),
        count_if(col("resolved_url") == col("external_url")).alias("read_there"),
        count_if(size(stack(trim_labels("technologies"))) == 0).alias("untagged"),
    ).withColumn("untagged_pct", percent("untagged", "postings"))


def landing_delays(snapshots: DataFrame) -> DataFrame:
    """Count distinct snapshot records by the delay from extraction to landing, in calendar days.

    ``landed_pct`` is the cumulative percentage landed. Use it to tune a stream's ``max_late_days``.
    """
    delay = datediff(col("landed_at").cast("date"), col("extracted_at").cast("date"))
    counts = snapshots.groupBy(delay.alias("days_late")).agg(
        count_distinct("row_id").alias("sightings")
    )
    running_total = F.sum("sightings").over(Window.orderBy("days_late"))
    total = F.sum("sightings").over(Window.partitionBy())
    return counts.withColumn("landed_pct", percent(running_total, total))
