"""Build the three dashboard pages, each as a long-format table, from the published star schema.

Each page filters its postings once, materializes the columns its panels need, and derives every
panel from that result.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_sub, inline, lit, struct, when

from vacancylens.analytics import deep_dive, overview, weekly
from vacancylens.analytics.selection import (
    NO_FILTERS,
    Filters,
    Selection,
    select_from_star,
)
from vacancylens.operators.relational import union_all
from vacancylens.sources.warehouse import Warehouse


def _load_selection(
    spark: SparkSession, warehouse: str, as_of: date, filters: Filters
) -> Selection:
    store = Warehouse(spark, warehouse)
    return select_from_star(
        store.star(filters.role), as_of, replace(filters, role=None), store.period()
    )


def _to_panel_rows(
    panel_name: str, df: DataFrame, value_col: str, **label_cols: str
) -> DataFrame:
    return df.select(
        lit(panel_name).alias("panel"),
        *(
            col(source_col).cast("string").alias(label)
            for label, source_col in label_cols.items()
        ),
        col(value_col).cast("double").alias("value"),
    )


def _literal_struct(**fields: str | Column) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def market_overview(
    spark: SparkSession, warehouse: str, as_of: date, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the KPI, timing, technology, employer and city panels as ``panel, item, value`` rows."""
    selection = _load_selection(spark, warehouse, as_of, filters).materialized(
        "job_id",
        "company",
        "location",
        "first_seen",
        "start_date",
        "days_online",
        "technologies",
        "requirements",
    )
    kpis = [
        _literal_struct(
            panel="overview_kpis", item=name, value=col(name).cast("double")
        )
        for name in ("total_postings", "avg_lifespan", "unspecified_mentions")
    ]
    top_technology = _literal_struct(
        panel="top_technology", item=col("top_technology"), value=lit(None)
    )
    charts = {
        "weekday_profile": (overview.weekday_profile, "weekday", "avg_postings"),
        "lifespan_histogram": (overview.lifespan_histogram, "lifespan_bin", "postings"),
        "tech_penetration": (overview.tech_penetration, "tech_name", "penetration_pct"),
        "bi_penetration": (overview.bi_penetration, "tech_name", "penetration_pct"),
        "cloud_share": (overview.cloud_share, "tech_name", "share_pct"),
        "top_employers": (overview.top_employers, "company", "postings"),
        "top_cities": (overview.top_cities, "city", "postings"),
        "top_education": (overview.top_education, "requirement_name", "mentions"),
    }
    return union_all(
        [overview.overview_kpis(selection).select(inline(array(*kpis, top_technology)))]
        + [
            _to_panel_rows(name, analysis(selection), value_col, item=item_col)
            for name, (analysis, item_col, value_col) in charts.items()
        ]
    )


def language_panel(
    spark: SparkSession, warehouse: str, as_of: date, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the overview's ``language, mentions`` rows. Empty if the warehouse was built without pages."""
    return overview.language_requirements_from_bridge(
        _load_selection(spark, warehouse, as_of, filters)
    )


def weekly_trends(
    spark: SparkSession, warehouse: str, as_of: date, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Compare the last seven days with the previous seven, returning one row per ``panel, item, period``."""
    selection = _load_selection(spark, warehouse, as_of, filters).materialized(
        "company", "location", "start_date", "days_online", "technologies"
    )
    week_cols = dict(zip(weekly.PERIODS, ("current", "previous")))
    kpis = [
        _literal_struct(
            panel="kpi",
            item=name,
            period=period,
            value=col(f"{week_col}.{name}").cast("double"),
        )
        for period, week_col in week_cols.items()
        for name in ("postings", "avg_lifespan", "employers")
    ]
    technologies = weekly.weekly_tech_shift(selection)
    cities = weekly.weekly_city_shift(selection)
    panels = union_all(
        [
            weekly.compute_weekly_metrics(selection).select(inline(array(*kpis))),
            _to_panel_rows(
                "technology",
                technologies,
                "mentions",
                item="tech_name",
                period="period",
            ),
            _to_panel_rows("city", cities, "postings", item="city", period="period"),
        ]
    )
    offset_days = when(col("period") == weekly.PERIODS[0], 0).otherwise(7)
    period_end = date_sub(selection.latest_start(), offset_days)
    return panels.select(
        "panel",
        "item",
        "period",
        date_sub(period_end, 6).alias("period_start"),
        period_end.alias("period_end"),
        "value",
    )


def deep_dive_page(
    spark: SparkSession, warehouse: str, as_of: date, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the co-occurrence, seniority, workplace and active posting panels as ``panel, item, series, value``."""
    selection = _load_selection(spark, warehouse, as_of, filters).materialized(
        "job_title", "location", "start_date", "last_seen", "technologies"
    )
    tech_pairs = deep_dive.tech_cooccurrence(selection)
    seniority_tiers = deep_dive.seniority_penetration(selection)
    workplace_modes = deep_dive.workplace_mix(selection)
    active_postings = deep_dive.active_pool(selection).unpivot(
        "day", None, "series", "postings"
    )
    return union_all(
        [
            _to_panel_rows(
                "tech_cooccurrence",
                tech_pairs,
                "probability_pct",
                item="tech_a",
                series="tech_b",
            ),
            _to_panel_rows(
                "seniority_penetration",
                seniority_tiers,
                "penetration_pct",
                item="tech_name",
                series="tier",
            ),
            _to_panel_rows(
                "workplace_mix",
                workplace_modes,
                "share_pct",
                item="city",
                series="workplace_mode",
            ),
            _to_panel_rows(
                "active_pool", active_postings, "postings", item="day", series="series"
            ),
        ]
    )
