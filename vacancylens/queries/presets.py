"""Default parameters and input helpers shared by the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vacancylens.analytics.selection import Selection, select_postings
from vacancylens.operators.staging import stage_master
from vacancylens.operators.star import build_market_from_staging
from vacancylens.plans.warehouse import build_star
from vacancylens.sources.scratch import materialize, create_scratch_folder
from vacancylens.sources.tables import InputTables

# The jobs, analyses and models take all of these as arguments.
AS_OF = date(2024, 3, 30)
FOCUS_ROLE = "Data Engineer"
BACKLOG_PARTS = 4
HOLDOUT_START_DATE = date(2024, 3, 10)
FORECAST_TRAINING_DAYS = (date(2024, 1, 2), date(2024, 3, 16))


def load_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market DataFrame from the input history without publishing any tables."""
    return build_market_from_staging(
        stage_master(InputTables(spark, data_dir).master())
    )


def default_selection(spark: SparkSession, data_dir: str) -> Selection:
    """Select all postings that started before the reporting date, ``AS_OF``."""
    return select_postings(load_market(spark, data_dir), AS_OF)


def materialize_market(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the market's date columns and ``columns`` so a panel can reuse them without recomputation."""
    date_columns = "first_seen", "publication_date", "last_seen"
    return materialize(
        load_market(spark, data_dir).select(*date_columns, *columns), "market"
    )


def materialize_selection(
    spark: SparkSession, data_dir: str, *columns: str
) -> Selection:
    """Apply the default selection to the result of ``materialize_market``."""
    return select_postings(materialize_market(spark, data_dir, *columns), AS_OF)


def publish_scratch_warehouse(spark: SparkSession, data_dir: str) -> str:
    """Build the star schema from the input history in a scratch directory and return its path."""
    warehouse_dir = create_scratch_folder(spark, "warehouse")
    build_star(spark, InputTables(spark, data_dir).path("job_master"), warehouse_dir)
    return warehouse_dir


def build_merge_arguments(tables: InputTables) -> dict:
    """Build the arguments for a merge that is seeded from the input history and writes to a scratch directory."""
    return {
        "snapshots": tables.path("job_snapshots"),
        "pages": tables.path("job_pages"),
        "master": create_scratch_folder(tables.spark, "master"),
        "vocabulary": tables.vocabulary(),
        "seed": tables.master_path(),
    }
