"""Market overview metrics: posting volumes, lifespans and rankings."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    inline_outer,
    lit,
    min_by,
    struct,
    upper,
    when,
)

from vacancylens import vocabulary as V
from vacancylens.analytics.selection import (
    Baseline,
    Selection,
    Status,
    days_online,
    initial_load_date,
    start_date,
    posting_status,
)
from vacancylens.analytics.tallies import (
    explode_with_total_row,
    drop_total_rows,
    count_mentions,
)
from vacancylens.functions.technologies import is_fallback, filter_tech_mentions
from vacancylens.functions.values import percent
from vacancylens.operators.relational import most_frequent, rank_within

NO_TECHNOLOGY = "N/A"
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
# Inclusive bounds on days online. Larger values indicate a stale publication date and are not binned.
LIFESPAN_BINS = {
    "0-3 Days": (0, 3),
    "4-7 Days": (4, 7),
    "1-2 Weeks": (8, 14),
    "2-4 Weeks": (15, 30),
    "1-2 Months": (31, 60),
    "2+ Months": (61, 999),
}


def overview_kpis(selection: Selection) -> DataFrame:
    """Return exactly one row: posting count, mean lifespan, top technology and fallback label mentions."""
    mentions = array_compact(coalesce("technologies", array()))
    exploded = explode_with_total_row(selection.postings, mentions)
    counts = exploded.groupBy("tech_name").agg(
        F.count("*").alias("n"), avg("days_online").alias("days")
    )

    tech_name, n = col("tech_name"), col("n")
    top_tech = min_by(tech_name, when(~is_fallback(tech_name), struct(-n, tech_name)))
    return counts.agg(
        coalesce(F.sum(when(tech_name.isNull(), n)), lit(0)).alias("total_postings"),
        floor(F.max(when(tech_name.isNull(), col("days")))).alias("avg_lifespan"),
        coalesce(top_tech, lit(NO_TECHNOLOGY)).alias("top_technology"),
        coalesce(F.sum(when(is_fallback(tech_name), n)), lit(0)).alias(
            "unspecified_mentions"
        ),
    )


def _unpivot_aggregates(
    df: DataFrame, aggregates: dict[str, Column], *output_cols: str
) -> DataFrame:
    """Return one (label, ordinal, value) row per aggregate, even if the input is empty."""
    structs = [
        struct(
            *(
                field.alias(name)
                for field, name in zip((lit(label), lit(n), value), output_cols)
            )
        )
        for n, (label, value) in enumerate(aggregates.items(), start=1)
    ]
    return df.agg(array(*structs).alias("cells")).select(inline_outer("cells"))


def exclude_initial_load(selection: Selection) -> DataFrame:
    """Return the selected postings excluding the initial load. Rows with a null ``first_seen`` are kept."""
    return selection.postings.filter(
        col("first_seen").isNull()
        | (col("first_seen") != initial_load_date(selection.market))
    )


def weekday_profile(selection: Selection) -> DataFrame:
    """Return mean new postings per weekday, excluding the initial load and dates with no new postings."""
    daily_counts = exclude_initial_load(selection).groupBy("start_date").count()
    weekday = F.weekday("start_date")
    count = col("count")
    means = {
        name: coalesce(avg(when(weekday == n, count)), lit(0.0))
        for n, name in enumerate(WEEKDAYS)
    }
    return _unpivot_aggregates(
        daily_counts, means, "weekday", "weekday_no", "avg_postings"
    )


def lifespan_histogram(selection: Selection) -> DataFrame:
    """Count postings in each of the ``LIFESPAN_BINS``, including empty bins."""
    days = col("days_online")
    counts = {
        name: count_if(days.between(*bounds)) for name, bounds in LIFESPAN_BINS.items()
    }
    return _unpivot_aggregates(
        selection.postings, counts, "lifespan_bin", "bin_no", "postings"
    )


def tech_mentions(selection: Selection) -> DataFrame:
    """Count mentions of each technology label and flag the fallback labels."""
    by_tech = drop_total_rows(selection.technologies()).groupBy("tech_name")
    return by_tech.agg(
        F.count("*").alias("mentions"), is_fallback("tech_name").alias("is_fallback")
    )


def _penetration(selection: Selection) -> DataFrame:
    counts = drop_total_rows(
        count_mentions(selection.postings, filter_tech_mentions("technologies"))
    )
    return counts.withColumn("penetration_pct", percent("mentions", "total")).drop(
        "total"
    )


def tech_penetration(selection: Selection, k: int = 15) -> DataFrame:
    """Return the top ``k`` tools and top ``k`` concepts, with mentions as a percentage of selected postings."""
    kind = when(col("tech_name").isin(*V.CONCEPTS), "concept").otherwise("tool")
    shares = _penetration(selection).withColumn("kind", kind)
    top_techs = rank_within(shares, ["kind"], [desc("mentions"), "tech_name"], k)
    return top_techs.select("tech_name", "kind", "rank", "mentions", "penetration_pct")


def bi_penetration(selection: Selection) -> DataFrame:
    """Return mentions of each BI tool as a percentage of selected postings."""
    return _penetration(selection).filter(col("tech_name").isin(*V.BI_TOOLS))


def cloud_share(selection: Selection) -> DataFrame:
    """Return each cloud provider's share of mentions across all three providers."""
    cloud_mentions = tech_mentions(selection).filter(
        col("tech_name").isin(*V.CLOUD_PROVIDERS)
    )
    share = percent("mentions", F.sum("mentions").over(Window.partitionBy()))
    return cloud_mentions.select("tech_name", "mentions", share.alias("share_pct"))


def top_employers(selection: Selection, k: int = 10) -> DataFrame:
    """Return the top ``k`` companies by posting count. Spelling variants are counted separately."""
    return most_frequent(selection.postings, "company", "postings", k)


def top_cities(selection: Selection, k: int = 10) -> DataFrame:
    """Return the top ``k`` cities by posting count."""
    cities = selection.postings.select(col("location").alias("city"))
    return most_frequent(cities, "city", "postings", k)


def top_education(selection: Selection, k: int = 5) -> DataFrame:
    """Return the top ``k`` education requirements by mention count."""
    is_education = upper("requirement_category").isin(*V.EDUCATION_CATEGORIES)
    education = selection.requirements().filter(is_education)
    return most_frequent(education, "requirement_name", "mentions", k)


def requirement_penetration(selection: Selection) -> DataFrame:
    """Return the percentage of postings per role that list each requirement, including governance."""
    # Append a null element to count each posting once, which gives the denominator for each role.
    padded_requirements = expr("concat(coalesce(requirements, array()), array(null))")
    counts = (
        selection.postings.select(
            "job_role", explode(padded_requirements).alias("requirement")
        )
        .groupBy(
            "job_role",
            "requirement.requirement_name",
            "requirement.requirement_category",
        )
        .agg(F.count("*").alias("postings"))
    )
    is_total = col("requirement_name").isNull()
    total = F.max(when(is_total, col("postings"))).over(Window.partitionBy("job_role"))
    return counts.withColumn("penetration_pct", percent("postings", total)).filter(
        ~is_total
    )


def language_requirements_from_bridge(selection: Selection) -> DataFrame:
    """Count language requirements in the bridge table, which has them only if built with job pages."""
    is_language = upper("requirement_category").contains(V.LANGUAGE_KIND_MARKER)
    languages = selection.requirements().filter(is_language)
    return languages.groupBy(col("requirement_name").alias("language")).agg(
        F.count("*").alias("mentions")
    )


def sample_postings(selection: Selection, n: int = 20) -> DataFrame:
    """Return the first ``n`` postings by ``job_id``, so that the preview is deterministic."""
    preview_cols = [
        "job_id",
        "job_title",
        "company",
        "location",
        "job_role",
        "last_seen",
    ]
    return selection.postings.orderBy("job_id").limit(n).select(*preview_cols)


def filter_grid_kpis(market: DataFrame, as_of: date) -> DataFrame:
    """Return posting count, employer count and mean lifespan per role, status and baseline."""
    filters = {
        f"{status}_{baseline}": (status, baseline)
        for status in Status
        for baseline in Baseline
    }

    def days_online_if_selected(status: Status, baseline: Baseline) -> Column:
        start = start_date(baseline)
        has_status = (
            lit(True) if status is Status.ALL else col("status") == status.value
        )
        return when(has_status & (start < lit(as_of)), days_online(start))

    lifespans = market.withColumn("status", posting_status(market)).select(
        "company",
        "job_role",
        *(
            days_online_if_selected(*params).alias(name)
            for name, params in filters.items()
        ),
    )
    # With a column per filter combination, one row per role and employer supports every distinct count.
    per_employer = (
        lifespans.withColumn("job_role", explode(array("job_role", lit(V.ALL_ROLES))))
        .groupBy("job_role", "company")
        .agg(
            *(
                expr(f"struct(count({name}) AS n, sum({name}) AS days) AS {name}")
                for name in filters
            )
        )
    )
    kpi_structs_sql = ", ".join(
        f"""struct('{status}' AS status, '{baseline}' AS baseline, sum({name}.n) AS postings,
                   count_if({name}.n > 0 AND company IS NOT NULL) AS employers,
                   floor(try_divide(sum({name}.days), sum({name}.n))) AS avg_lifespan)"""
        for name, (status, baseline) in filters.items()
    )
    grid = per_employer.groupBy("job_role").agg(
        expr(f"array({kpi_structs_sql}) AS cells")
    )
    return grid.select("job_role", inline_outer("cells")).filter("postings > 0")
