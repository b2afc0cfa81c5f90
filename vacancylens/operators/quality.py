"""Data quality checks. Each returns its violations, so an empty result means that it passed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from vacancylens.operators.relational import union_all
from vacancylens.vocabulary import COUNTRIES


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    non_null = df.filter(col(column).isNotNull())
    return non_null.groupBy(column).agg(F.count("*").alias("records"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value, with its row count in ``records``."""
    return _value_counts(df, column).filter(col("records") > 1)


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null column, identified by ``column_name``. Empty strings pass."""
    return union_all(
        [
            df.filter(col(name).isNull()).withColumn("column_name", lit(name))
            for name in columns
        ]
    )


def check_accepted_values(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return each non-null value not in ``accepted`` as ``bad_value``, with its row count in ``records``."""
    invalid_counts = _value_counts(df.filter(~col(column).isin(*accepted)), column)
    return invalid_counts.withColumnRenamed(column, "bad_value")


def staging_check_metrics() -> list[Column]:
    """Return the aggregates for the row-level checks. They can be collected with ``observe`` during a write."""
    return [
        F.count("*").alias("rows"),
        count_if(col("job_id").isNull()).alias("null_job_ids"),
        count_if(col("clean_city").isNull()).alias("null_cities"),
        count_if(~col("country").isin(*COUNTRIES)).alias("rows_of_other_countries"),
    ]


def check_staging(
    staging: DataFrame, metrics: Mapping[str, int] | None = None
) -> DataFrame:
    """Run the warehouse's four staging checks and return one summary row per check.

    Given precomputed ``staging_check_metrics``, only ``job_id`` is read, plus ``country`` if it has invalid values.
    """
    metrics = metrics or staging.agg(*staging_check_metrics()).first().asDict()
    invalid_countries = check_accepted_values(staging, "country", COUNTRIES)
    counts = {
        "rows_checked": metrics["rows"],
        "not_null_job_id": metrics["null_job_ids"],
        "not_null_clean_city": metrics["null_cities"],
        "accepted_values_country": metrics["rows_of_other_countries"]
        and invalid_countries.count(),
    }
    return (
        check_unique(staging, "job_id")
        .agg(F.count("*").alias("unique_job_id"))
        .withColumns({name: lit(count).cast("long") for name, count in counts.items()})
        .unpivot("rows_checked", None, "check_name", "failures")
        .select(
            "check_name",
            "rows_checked",
            "failures",
            (col("failures") == 0).alias("passed"),
        )
    )
