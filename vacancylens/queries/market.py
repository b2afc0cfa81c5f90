"""Technology, employer and vacancy analyses not covered by the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.analytics import (
    audits,
    deep_dive,
    employers,
    overview,
    technologies,
    vacancies,
    weekly,
)
from vacancylens.operators.staging import stage_master
from vacancylens.queries.presets import (
    default_selection,
    load_market,
    materialize_selection,
)
from vacancylens.sources.tables import InputTables


def active_pool_by_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active postings per day and technology."""
    return deep_dive.active_pool_by_technology(
        materialize_selection(spark, data_dir, "technologies")
    )


def tech_demand_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technology's weekly share of new postings."""
    return weekly.tech_demand_by_week(default_selection(spark, data_dir))


def salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise advertised salaries by technology and experience level."""
    return technologies.salary_benchmarks(
        stage_master(InputTables(spark, data_dir).master())
    )


def city_tech_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top technologies by location quotient (local share relative to market share)."""
    return technologies.city_specialties(load_market(spark, data_dir))


def approx_lifespan_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of time online per technology."""
    return technologies.lifespan_quantiles(default_selection(spark, data_dir))


def frequent_tech_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent technology itemsets with a minimum support of 2% of postings."""
    return technologies.frequent_stacks(load_market(spark, data_dir))


def employer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and active postings, city count, average days online and top technology per employer."""
    return employers.employer_profiles(
        materialize_selection(spark, data_dir, "company", "location", "technologies")
    )


def employer_peak_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent postings per employer."""
    return employers.peak_openings(InputTables(spark, data_dir).master())


def posting_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier survival curves by experience level, treating active postings as right-censored."""
    return vacancies.survival_curves(InputTables(spark, data_dir).master())


def repost_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings that duplicate one recently closed by the same employer."""
    return vacancies.find_reposts(InputTables(spark, data_dir).master())


def vacancy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group postings into vacancies by shared reference codes and external URLs."""
    return vacancies.group_vacancies(InputTables(spark, data_dir).master())


def classify_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct title by role, seniority tier and workplace mode."""
    return audits.classify_titles(InputTables(spark, data_dir).master())


def portal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each external host, count the postings whose text came from it and those left untagged."""
    return audits.portal_coverage(InputTables(spark, data_dir).master())


def requirement_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of postings per role that state each education or governance requirement."""
    return overview.requirement_penetration(default_selection(spark, data_dir))
