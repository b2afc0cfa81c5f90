"""Count technology mentions along with the posting totals needed to compute shares."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, explode, lit, when


def explode_with_total_row(postings: DataFrame, tech_names: Column) -> DataFrame:
    """Explode ``tech_names`` into ``tech_name``, adding a null entry per posting for counting totals.

    A single aggregation over these rows yields both numerator and denominator, so the postings are
    scanned once. ``tech_names`` must not be null or contain nulls.
    """
    return postings.withColumn(
        "tech_name", explode(concat(tech_names, array(lit(None))))
    )


def count_mentions(
    postings: DataFrame, tech_names: Column, *group_cols: str
) -> DataFrame:
    """Count ``mentions`` per group and ``tech_name``, with the group's posting count as ``total``.

    Each group also has a total row with a null ``tech_name``, which preserves groups with no mentions.
    """
    exploded = explode_with_total_row(postings, tech_names)
    counts = exploded.groupBy(*group_cols, "tech_name").agg(
        count("*").alias("mentions")
    )
    posting_count = when(col("tech_name").isNull(), col("mentions"))
    return counts.withColumn(
        "total", F.max(posting_count).over(Window.partitionBy(*group_cols))
    )


def drop_total_rows(counts: DataFrame) -> DataFrame:
    """Drop the total rows, identified by a null ``tech_name``."""
    return counts.filter(col("tech_name").isNotNull())
