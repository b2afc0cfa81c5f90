"""Filter the postings used by an analysis."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    datediff,
    exists,
    greatest,
    lit,
    when,
)

from vacancylens.functions.technologies import is_fallback
from vacancylens.operators.relational import most_frequent
from vacancylens.operators.star import (
    StarSchema,
    build_requirement_bridge,
    build_technology_bridge,
)
from vacancylens.sources.scratch import materialize
from vacancylens.vocabulary import ALL_ROLES


class Status(StrEnum):
    """Whether a posting was seen in the latest run."""

    ALL = "all"
    ACTIVE = "active"
    INACTIVE = "inactive"


class Baseline(StrEnum):
    """The date from which a posting's time online is measured."""

    PUBLICATION = "publication"
    FIRST_SEEN = "first_seen"


@dataclass(frozen=True)
class Filters:
    """User-selected posting filters. The defaults, including an unset role or empty cities, filter nothing."""

    role: str | None = None
    cities: Sequence[str] = ()
    status: Status = Status.ALL
    baseline: Baseline = Baseline.PUBLICATION
    published_only: bool = False
    named_technology_only: bool = False


NO_FILTERS = Filters()


@dataclass(frozen=True)
class Selection:
    """Filtered ``postings`` with timeline columns, plus the observation dates of the unfiltered ``market``."""

    market: DataFrame
    postings: DataFrame

    def technologies(self) -> DataFrame:
        """Return the technology bridge table for the selected postings."""
        return build_technology_bridge(self.postings)

    def requirements(self) -> DataFrame:
        """Return the requirement bridge table for the selected postings."""
        return build_requirement_bridge(self.postings)

    def latest_start(self) -> Column:
        """Return the latest selected ``start_date``, the end date for weekly windows and the pool calendar."""
        return self.postings.select(F.max("start_date")).scalar()

    def materialized(self, *columns: str) -> "Selection":
        """Materialize the given posting columns for reuse across analyses."""
        return replace(
            self, postings=materialize(self.postings.select(*columns), "selection")
        )


def initial_load_date(market: DataFrame) -> Column:
    """Return the date of the first run, when all existing postings counted as new."""
    return market.select(F.min("first_seen")).scalar()


def latest_run_date(market: DataFrame) -> Column:
    """Return the date of the latest run. Postings seen on that date are active."""
    return market.select(F.max("last_seen")).scalar()


def start_date(baseline: Baseline) -> Column:
    """Return a posting's start date for ``baseline``. A null publication date falls back to ``first_seen``."""
    if Baseline(baseline) is Baseline.FIRST_SEEN:
        return col("first_seen")
    return coalesce("publication_date", "first_seen")


def days_online(start: Column) -> Column:
    """Return the days from ``start`` to ``last_seen``, or 0 if negative or null."""
    return greatest(datediff("last_seen", start), lit(0))


def posting_status(market: DataFrame) -> Column:
    """Label a posting as active or inactive, or null if ``last_seen`` is null."""
    days_since_seen = datediff(latest_run_date(market), "last_seen")
    return when(days_since_seen == 0, Status.ACTIVE.value).when(
        days_since_seen > 0, Status.INACTIVE.value
    )


def filter_published(postings: DataFrame) -> DataFrame:
    return postings.filter(col("publication_date").isNotNull())


def filter_role(postings: DataFrame, role: str | None) -> DataFrame:
    """Filter by role. ``None`` or ``ALL_ROLES`` keeps all postings."""
    return (
        postings
        if role in (None, ALL_ROLES)
        else postings.filter(col("job_role") == role)
    )


def filter_cities(postings: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Filter by city. An empty list keeps all postings."""
    return postings.filter(col("location").isin(*cities)) if cities else postings


def filter_specific_tech(postings: DataFrame) -> DataFrame:
    """Keep postings with at least one technology that is not a fallback label."""
    return postings.filter(exists("technologies", lambda name: ~is_fallback(name)))


def filter_status(postings: DataFrame, market: DataFrame, status: Status) -> DataFrame:
    """Filter by status, relative to the latest run in the unfiltered ``market``."""
    status = Status(status)
    return (
        postings
        if status is Status.ALL
        else postings.filter(posting_status(market) == status.value)
    )


def add_timeline_columns(postings: DataFrame, baseline: Baseline) -> DataFrame:
    """Add ``start_date``, ``days_online`` and ``weekday_name``."""
    start = start_date(baseline)
    return postings.withColumns(
        {
            "start_date": start,
            "days_online": days_online(start),
            "weekday_name": date_format(start, "EEEE"),
        }
    )


def exclude_current_day(postings: DataFrame, as_of: date) -> DataFrame:
    """Keep postings that started before ``as_of``, since a partial day would look like a drop in volume."""
    return postings.filter(col("start_date") < lit(as_of))


def select_postings(
    market: DataFrame,
    as_of: date,
    filters: Filters = NO_FILTERS,
    period: DataFrame | None = None,
) -> Selection:
    """Apply all filters and add the timeline columns.

    If ``market`` is a subset of all postings, ``period`` supplies the earliest ``first_seen`` and
    latest ``last_seen`` of the full dataset.
    """
    full_market = market if period is None else period
    postings = filter_published(market) if filters.published_only else market
    postings = filter_cities(filter_role(postings, filters.role), filters.cities)
    if filters.named_technology_only:
        postings = filter_specific_tech(postings)
    postings = add_timeline_columns(
        filter_status(postings, full_market, filters.status), filters.baseline
    )
    return Selection(full_market, exclude_current_day(postings, as_of))


def select_from_star(
    star: StarSchema,
    as_of: date,
    filters: Filters = NO_FILTERS,
    period: DataFrame | None = None,
) -> Selection:
    """Select postings from the star schema. Facts are filtered first, so only their bridge rows are nested."""
    facts = select_postings(
        star.fact, as_of, replace(filters, named_technology_only=False), period
    )
    is_selective = (
        filters.role not in (None, ALL_ROLES)
        or filters.cities
        or filters.status != Status.ALL
    )
    postings = (
        star.restricted_to(facts.postings)
        if is_selective
        else star._replace(fact=facts.postings)
    ).market()
    return replace(
        facts,
        postings=(
            filter_specific_tech(postings)
            if filters.named_technology_only
            else postings
        ),
    )


def distinct_roles(market: DataFrame) -> DataFrame:
    """Return each non-null role with its posting count."""
    by_role = market.filter(col("job_role").isNotNull()).groupBy("job_role")
    return by_role.agg(count("*").alias("postings"))


def city_options(market: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` cities by unfiltered posting count."""
    return most_frequent(
        market.select(col("location").alias("city")), "city", "postings", k
    )


def filter_options(market: DataFrame, max_cities: int = 20) -> DataFrame:
    """Return all roles and the top cities with their posting counts."""
    return (
        distinct_roles(market)
        .select(lit("role"), "job_role", "postings")
        .union(city_options(market, max_cities).select(lit("city"), "city", "postings"))
        .toDF("filter_name", "choice", "postings")
    )
