"""Queries for staging, the star schema and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vacancylens.functions.geography import clean_city
from vacancylens.operators import quality, star
from vacancylens.operators.relational import union_all
from vacancylens.operators.staging import stage_master
from vacancylens.plans import daily, warehouse
from vacancylens.plans.history import merge_latest
from vacancylens.queries.presets import build_merge_arguments, publish_scratch_warehouse
from vacancylens.sources.scratch import create_scratch_folder
from vacancylens.sources.tables import InputTables
from vacancylens.sources.warehouse import Warehouse
from vacancylens.vocabulary import EXPERIENCE_LEVELS, get_technology_phrases


def _master(spark: SparkSession, data_dir: str) -> str:
    return InputTables(spark, data_dir).path("job_master")


def stg_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one staging row per vacancy, with postal code, city and country."""
    return stage_master(InputTables(spark, data_dir).master())


def dim_job_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table linking vacancies to the technologies they mention."""
    return star.build_technology_bridge(
        star.build_market_from_staging(stg_jobs(spark, data_dir))
    )


def dim_job_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table linking vacancies to their formal requirements."""
    return star.build_requirement_bridge(
        star.build_market_from_staging(stg_jobs(spark, data_dir))
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and read its fact table back."""
    warehouse_path = create_scratch_folder(spark, "warehouse")
    return (
        warehouse.build_star(spark, _master(spark, data_dir), warehouse_path)
        .star()
        .fact
    )


def build_and_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and return the results of its four data quality checks."""
    warehouse_path = create_scratch_folder(spark, "warehouse")
    return warehouse.build_and_check(spark, _master(spark, data_dir), warehouse_path)


def refresh_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, merge the latest snapshot, then upsert and return the changes."""
    warehouse_path = publish_scratch_warehouse(spark, data_dir)
    merge_args = build_merge_arguments(InputTables(spark, data_dir))
    merge_latest(spark, **merge_args)
    return warehouse.refresh_star(spark, merge_args["master"], warehouse_path)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from search responses and return the fact rows with their bridge row counts.

    No language phrases are passed to the job, so the bridge tables contain only data from the history table.
    """
    tables = InputTables(spark, data_dir)
    result = daily.daily_refresh(
        spark,
        responses=tables.path("search_responses"),
        pages=tables.path("job_pages"),
        lake=create_scratch_folder(spark, "lake"),
        vocabulary=get_technology_phrases(tables.vocabulary()),
        seed=tables.master_path(),
    )
    return result.star.fact_with_bridge_sizes()


def maintain_language_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warehouse's language rows after each stage: initial build, merge and refresh, and daily job."""
    tables = InputTables(spark, data_dir)
    lake_path = create_scratch_folder(spark, "lake")
    master_path = f"{lake_path}/master"
    warehouse_path = f"{lake_path}/warehouse"
    pages_path = tables.path("job_pages")
    vocabulary_path = tables.path("keyword_phrases")

    def read_languages(stage: str) -> DataFrame:
        df = warehouse.read_published_languages(Warehouse(spark, warehouse_path))
        return df.select(
            lit(stage).alias("stage"),
            "job_id",
            col("requirement_name").alias("language"),
        )

    warehouse.build_and_check(
        spark, _master(spark, data_dir), warehouse_path, pages_path, vocabulary_path
    )
    initial_df = read_languages("build")
    merge_latest(
        spark,
        tables.path("job_snapshots"),
        pages_path,
        master_path,
        vocabulary_path,
        tables.master_path(),
    )
    warehouse.refresh_star(
        spark, master_path, warehouse_path, pages_path, vocabulary_path
    )
    refreshed_df = read_languages("refresh")
    daily.daily_refresh(
        spark, tables.path("search_responses"), pages_path, lake_path, vocabulary_path
    )
    return union_all([initial_df, refreshed_df, read_languages("daily")])


def load_master_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history table to JSON and load it back as the typed staging source."""
    return warehouse.export_and_load_staging(
        spark, _master(spark, data_dir), create_scratch_folder(spark, "export")
    )


def load_staged_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed record for each vacancy in the unvalidated loads."""
    loads_path = InputTables(spark, data_dir).path("staged_jobs")
    return warehouse.load_unchecked(
        spark, loads_path, create_scratch_folder(spark, "loads")
    ).rows


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate vacancy IDs in the unvalidated loads."""
    return quality.check_unique(
        InputTables(spark, data_dir).unchecked_loads(), "job_id"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows in the unvalidated loads with a null vacancy ID or city."""
    loads_df = (
        InputTables(spark, data_dir)
        .unchecked_loads()
        .withColumn("clean_city", clean_city("location"))
    )
    violations_df = quality.check_not_null(loads_df, "job_id", "clean_city")
    return violations_df.select("load_id", "column_name", "job_link")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return experience levels outside the accepted values in the unvalidated loads and the history table."""
    tables = InputTables(spark, data_dir)
    tables_to_check = {
        "staged_jobs": tables.unchecked_loads(),
        "job_master": tables.master(),
    }
    return union_all(
        [
            quality.check_accepted_values(
                df, "experience_level", EXPERIENCE_LEVELS
            ).select(lit(table_name).alias("table_name"), "*")
            for table_name, df in tables_to_check.items()
        ]
    )
