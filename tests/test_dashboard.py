"""Tests for the dashboard analytics, using five postings with hand-computed results."""

import pytest
from pyspark.sql.functions import lit

from tests.helpers import day, to_sorted_tuples, write_table
from vacancylens import schemas
from vacancylens.analytics import deep_dive, overview, weekly
from vacancylens.analytics.selection import Baseline, Filters, Status, select_postings
from vacancylens.plans import reports
from vacancylens.plans.warehouse import build_star
from vacancylens.sources.warehouse import Warehouse
from vacancylens.vocabulary import FALLBACK_LABEL

AS_OF = day(6)
POSTING_COLUMNS = (
    "link",
    "title",
    "location",
    "first_seen",
    "published_at",
    "last_seen",
    "technologies",
)
POSTINGS = [
    (
        "a",
        "Data Engineer",
        "1010 Wien",
        day(1),
        "2023-12-30",
        day(3),
        ["Python", "SQL"],
    ),
    ("b", "Senior Analyst", "Wien", day(2), None, day(5), ["SQL"]),
    ("c", "Data Engineer", "Bern", day(2), "2024-01-04", day(2), [FALLBACK_LABEL]),
    (
        "d",
        "Data Engineer Remote",
        None,
        day(4),
        "2024-01-04",
        day(6),
        ["AWS", "Python", "SQL"],
    ),
    ("e", "Data Engineer", "Bern", day(6), "2024-01-06", day(6), ["AWS"]),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("dashboard")
    rows = [dict(zip(POSTING_COLUMNS, row), requires_phd=True) for row in POSTINGS]
    build_star(
        spark,
        write_table(base_dir / "master.parquet", schemas.MASTER, rows),
        str(base_dir / "star"),
    )
    return str(base_dir / "star")


@pytest.fixture(scope="module")
def market(spark, warehouse):
    return Warehouse(spark, warehouse).star().market()


@pytest.fixture(scope="module")
def selection(market):
    return select_postings(market, AS_OF)


def test_default_selection_excludes_as_of_date(selection):
    assert to_sorted_tuples(
        selection.postings, "job_id", "days_online", "weekday_name"
    ) == [
        ("a", 4, "Saturday"),
        ("b", 3, "Tuesday"),
        ("c", 0, "Thursday"),
        ("d", 2, "Thursday"),
    ]


@pytest.mark.parametrize(
    "filters, expected",
    [
        (Filters(role="All Tech Roles"), "abcd"),
        (Filters(role="Data Engineer"), "acd"),
        (Filters(cities=["Wien", "Graz"]), "ab"),
        (Filters(published_only=True), "acd"),
        (Filters(named_technology_only=True), "abd"),
        (Filters(status=Status.ACTIVE), "d"),
        (Filters(status=Status.INACTIVE), "abc"),
        (Filters(status=Status.ACTIVE, cities=["Wien"]), ""),
    ],
)
def test_filters_apply_to_bridge_tables(market, filters, expected):
    selected = select_postings(market, AS_OF, filters)
    assert to_sorted_tuples(selected.requirements(), "job_id") == [
        (job_id,) for job_id in expected
    ]
    assert {row.job_id for row in selected.technologies().collect()} == set(expected)


def test_first_seen_baseline_determines_days_online(market):
    selected = select_postings(market, AS_OF, Filters(baseline=Baseline.FIRST_SEEN))
    assert to_sorted_tuples(selected.postings, "job_id", "days_online") == [
        ("a", 2),
        ("b", 3),
        ("c", 0),
        ("d", 2),
    ]


def test_overview(selection):
    assert to_sorted_tuples(overview.overview_kpis(selection)) == [(4, 2, "SQL", 1)]
    lifespans = to_sorted_tuples(
        overview.lifespan_histogram(selection), "bin_no", "postings"
    )
    assert [postings for _, postings in lifespans] == [3, 1, 0, 0, 0, 0]
    weekdays = to_sorted_tuples(
        overview.weekday_profile(selection), "weekday_no", "avg_postings"
    )
    assert [mean for _, mean in weekdays] == [0, 1, 0, 2, 0, 0, 0]
    assert to_sorted_tuples(
        overview.tech_penetration(selection), "rank", "tech_name", "penetration_pct"
    ) == [
        (1, "SQL", 75),
        (2, "Python", 50),
        (3, "AWS", 25),
    ]


def test_cooccurrence_is_conditional_on_first_technology(selection, market):
    pairs = {
        row[:2]: row[2:]
        for row in deep_dive.tech_cooccurrence(selection, k=2).collect()
    }
    assert pairs == {
        ("Python", "Python"): (2, 100),
        ("Python", "SQL"): (2, 100),
        ("SQL", "Python"): (2, pytest.approx(200 / 3)),
        ("SQL", "SQL"): (3, 100),
    }
    only_sql = select_postings(
        market, AS_OF, Filters(role="Data Analyst / BI Specialist")
    )
    assert deep_dive.tech_cooccurrence(only_sql).isEmpty()


def test_active_pool_excludes_postings_last_seen_before_start_date(selection):
    assert to_sorted_tuples(deep_dive.active_pool(selection)) == [
        (day(2), 2, 1),
        (day(3), 2, 0),
        (day(4), 2, 0),
    ]


def test_active_pool_is_empty_without_date_range(market):
    assert deep_dive.active_pool(select_postings(market, day(2))).isEmpty()
    undated_df = market.withColumn("first_seen", lit(None).cast("date"))
    assert deep_dive.active_pool(select_postings(undated_df, AS_OF)).isEmpty()


def test_empty_previous_week_counts_as_zero(selection):
    assert to_sorted_tuples(weekly.weekly_kpis(selection)) == [
        (day(4), 4, 0, 4, 2, 2.25, 0, 0, 0)
    ]


def test_counts_language_requirements_from_bridge_table(spark, warehouse):
    star = Warehouse(spark, warehouse).star()
    german_columns = {
        "requirement_name": lit("Deutsch"),
        "requirement_category": lit("Language"),
    }
    extended_star = star._replace(
        requirements=star.requirements.union(
            star.requirements.withColumns(german_columns)
        )
    )
    languages_df = overview.language_requirements_from_bridge(
        select_postings(extended_star.market(), AS_OF)
    )
    assert to_sorted_tuples(languages_df) == [("Deutsch", 4)]


def test_reports_handle_empty_selection(spark, warehouse):
    no_match_filters = Filters(cities=["Atlantis"])
    assert reports.weekly_trends(spark, warehouse, AS_OF, no_match_filters).isEmpty()
    assert reports.deep_dive_page(spark, warehouse, AS_OF, no_match_filters).isEmpty()
    metrics = {
        row[:2]: row[2]
        for row in reports.market_overview(
            spark, warehouse, AS_OF, no_match_filters
        ).collect()
    }
    assert len(metrics) == 3 + 1 + 7 + 6
    assert {key for key, value in metrics.items() if value != 0} == {
        ("overview_kpis", "avg_lifespan"),
        ("top_technology", "N/A"),
    }
