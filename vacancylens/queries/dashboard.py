"""Queries for the dashboard's pages and panels.

Page queries read a published star schema. Panel queries transform the history on the fly, which is
cheaper than publishing tables for a single query.
"""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.analytics import deep_dive, overview, selection, weekly
from vacancylens.analytics.selection import Baseline, Filters, Status
from vacancylens.operators.star import with_bridge_sizes
from vacancylens.plans import reports
from vacancylens.plans.warehouse import build_star
from vacancylens.queries.presets import (
    AS_OF,
    FOCUS_ROLE,
    default_selection,
    load_market,
    publish_scratch_warehouse,
    materialize_market,
    materialize_selection,
)
from vacancylens.sources.scratch import create_scratch_folder
from vacancylens.sources.tables import InputTables


def market_overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the overview page for the focus role."""
    warehouse = publish_scratch_warehouse(spark, data_dir)
    return reports.market_overview(spark, warehouse, AS_OF, Filters(role=FOCUS_ROLE))


def overview_language_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse with language rows and count language mentions in the selected postings."""
    tables = InputTables(spark, data_dir)
    warehouse = create_scratch_folder(spark, "warehouse")
    build_star(
        spark,
        tables.path("job_master"),
        warehouse,
        tables.path("job_pages"),
        tables.path("keyword_phrases"),
    )
    return reports.language_panel(spark, warehouse, AS_OF)


def weekly_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the week-over-week page, using ``first_seen`` as each posting's start date."""
    warehouse = publish_scratch_warehouse(spark, data_dir)
    return reports.weekly_trends(
        spark, warehouse, AS_OF, Filters(baseline=Baseline.FIRST_SEEN)
    )


def deep_dive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deep-dive page for postings that mention a technology."""
    warehouse = publish_scratch_warehouse(spark, data_dir)
    return reports.deep_dive_page(
        spark, warehouse, AS_OF, Filters(named_technology_only=True)
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter options: all roles and the top 20 cities by posting count."""
    return selection.filter_options(load_market(spark, data_dir))


def select_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date, lifespan and weekday of every posting in the default selection."""
    postings = default_selection(spark, data_dir).postings
    return postings.select("job_id", "start_date", "days_online", "weekday_name")


def select_focus_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active, published focus-role postings in the top cities that mention a technology."""
    market = materialize_market(
        spark,
        data_dir,
        "job_id",
        "job_role",
        "location",
        "technologies",
        "requirements",
    )
    filters = Filters(
        role=FOCUS_ROLE,
        cities=[row.city for row in selection.city_options(market).collect()],
        status=Status.ACTIVE,
        published_only=True,
        named_technology_only=True,
    )
    postings = with_bridge_sizes(
        selection.select_postings(market, AS_OF, filters).postings
    )
    # Drop null cities explicitly: if the data has no cities, the empty list disables the city filter.
    return (
        postings.withColumnRenamed("location", "city")
        .dropna(subset="city")
        .select(
            "job_id",
            "city",
            "start_date",
            "days_online",
            "tech_rows",
            "requirement_rows",
        )
    )


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the posting count, mean lifespan, top technology and unspecified-technology count."""
    return overview.overview_kpis(default_selection(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of new postings per weekday."""
    return overview.weekday_profile(materialize_selection(spark, data_dir))


def lifespan_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings, binned by days online."""
    return overview.lifespan_histogram(default_selection(spark, data_dir))


def tech_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per technology label."""
    return overview.tech_mentions(default_selection(spark, data_dir))


def tech_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most mentioned tools and concepts with their share of postings."""
    return overview.tech_penetration(default_selection(spark, data_dir))


def cloud_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of mentions among the three cloud providers."""
    return overview.cloud_share(default_selection(spark, data_dir))


def bi_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of postings that mention each business-intelligence tool."""
    return overview.bi_penetration(default_selection(spark, data_dir))


def top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 employers by posting count."""
    return overview.top_employers(default_selection(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 cities by posting count."""
    return overview.top_cities(default_selection(spark, data_dir))


def top_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 education requirements by mention count."""
    return overview.top_education(default_selection(spark, data_dir))


def sample_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of 20 postings."""
    return overview.sample_postings(default_selection(spark, data_dir))


def weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare posting count, lifespan and employer count for the last 7 days with the previous 7."""
    return weekly.weekly_kpis(materialize_selection(spark, data_dir, "company"))


def weekly_tech_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions of the top 12 technologies in the current and previous week."""
    return weekly.weekly_tech_shift(
        materialize_selection(spark, data_dir, "technologies")
    )


def weekly_city_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings for the top 8 cities in the current and previous week."""
    return weekly.weekly_city_shift(materialize_selection(spark, data_dir, "location"))


def tech_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conditional probability that a posting mentions one top technology given another."""
    return deep_dive.tech_cooccurrence(
        materialize_selection(spark, data_dir, "technologies")
    )


def seniority_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the penetration of the top 5 technologies within each seniority tier."""
    return deep_dive.seniority_penetration(default_selection(spark, data_dir))


def workplace_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute remote, hybrid and on-site shares in the top 8 cities by posting count."""
    return deep_dive.workplace_mix(default_selection(spark, data_dir))


def active_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active postings per day, with the day-over-day change."""
    return deep_dive.active_pool(materialize_selection(spark, data_dir))


def filter_grid_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for every combination of role, status and baseline."""
    return overview.filter_grid_kpis(
        materialize_market(spark, data_dir, "job_role", "company"), AS_OF
    )
