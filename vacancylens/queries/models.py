"""Prediction, clustering, recommendation and entity resolution queries."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.models import employer_names, forecast, peers, roles, salaries, skills
from vacancylens.plans.models import publish_clusters, publish_estimates
from vacancylens.queries.presets import (
    HOLDOUT_START_DATE,
    FORECAST_TRAINING_DAYS,
    default_selection,
)
from vacancylens.sources.scratch import create_scratch_folder
from vacancylens.sources.tables import InputTables


def _prepare_model_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Return the history input path and a new scratch output directory for a model job."""
    return InputTables(spark, data_dir).path("job_master"), create_scratch_folder(
        spark, "model"
    )


def predict_job_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the role of each posting in the holdout period from its skills."""
    return publish_estimates(
        spark,
        roles.predict_roles,
        *_prepare_model_paths(spark, data_dir),
        HOLDOUT_START_DATE
    )


def estimate_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the annual salary of each posting in the holdout period."""
    model_fn = salaries.estimate_salaries
    return publish_estimates(
        spark, model_fn, *_prepare_model_paths(spark, data_dir), HOLDOUT_START_DATE
    )


def cluster_tech_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings into eight skill profiles."""
    return publish_clusters(spark, *_prepare_model_paths(spark, data_dir))


def forecast_tech_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a two-week forecast of new postings per technology alongside the actual counts."""
    return forecast.forecast_demand(
        InputTables(spark, data_dir).master(), *FORECAST_TRAINING_DAYS
    )


def similar_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each larger employer, find the five employers with the most similar skill profiles."""
    return peers.find_similar_employers(InputTables(spark, data_dir).master())


def discover_skill_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest candidate technology terms that appear in postings but are missing from the vocabulary."""
    tables = InputTables(spark, data_dir)
    return skills.suggest_phrases(tables.pages(), tables.vocabulary())


def resolve_employer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each employer name variant to its canonical employer."""
    tables = InputTables(spark, data_dir)
    return employer_names.resolve_names(tables.master(), tables.sightings())


def top_resolved_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten employers by posting count after merging name variants."""
    resolved_names = resolve_employer_names(spark, data_dir)
    return employer_names.rank_employers(
        default_selection(spark, data_dir).postings, resolved_names
    )


def match_partner_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match free-text employer names from partner portals to employers on the job board."""
    tables = InputTables(spark, data_dir)
    return employer_names.match_typed_names(
        tables.partner_postings(), tables.master(), tables.sightings()
    )
