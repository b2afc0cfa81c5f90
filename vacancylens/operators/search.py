"""Transform stored search responses into raw snapshots.

A *search* is one search term in one run. Its pages are read in order until a page fails or is empty,
or until the listing cap is reached.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    posexplode_outer,
    when,
)

from vacancylens import schemas
from vacancylens import vocabulary as V
from vacancylens.functions.documents import parse_typed
from vacancylens.functions.geography import location_label
from vacancylens.functions.titles import is_relevant_title
from vacancylens.functions.values import evaluate_once, null_if_empty, default_if_empty
from vacancylens.operators.relational import (
    broadcast_if_small,
    keep_first,
    add_exclusive_prefix_sums,
)
from vacancylens.sources.scratch import materialize

SEARCH_KEY = ["extracted_at", "term_rank"]
PAGE_KEY = [*SEARCH_KEY, "page"]
LISTING_KEY = [*PAGE_KEY, "position"]

KEPT = "kept"
EMPTY = "empty"
FAILED = "failed"
OVER_CAP = "over_cap"
AFTER_STOP = "after_stop"


@dataclass(frozen=True)
class SearchRules:
    """Configuration for search ingestion."""

    listing_cap: int = 2500
    detail_url: str = "https://jobs.example/jobdetail/"
    allowed_title_parts: Sequence[str] = V.RELEVANT_TITLE_KEYWORDS
    denied_title_parts: Sequence[str] = V.EXCLUDED_TITLE_KEYWORDS


DEFAULT_RULES = SearchRules()


def parse_pages(responses: DataFrame) -> DataFrame:
    """Parse each response body into a ``results`` array and a ``listings`` count.

    Both are null for a failed page, i.e. one that is not a single JSON object in which every known
    field has its declared type.
    """
    results = evaluate_once(
        parse_typed("body", schemas.SEARCH_BODY),
        lambda body: when(body.isNotNull(), coalesce(body["ergebnisliste"], array())),
    )
    pages = responses.select(*PAGE_KEY, "term", "fetched_at", results.alias("results"))
    return pages.withColumn("listings", array_size("results"))


def explode_listings(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode parsed pages into one row per listing, with its raw values and the page columns in ``keep``."""
    # A plain posexplode would make Spark infer a filter on the array and parse each body again.
    exploded = pages.select(
        *PAGE_KEY,
        "term",
        "fetched_at",
        *keep,
        posexplode_outer("results").alias("position", "listing")
    ).filter(col("position").isNotNull())
    return exploded.selectExpr(
        "* EXCEPT (listing)",
        "listing.stellenangebotsTitel AS title",
        "listing.firma AS company",
        "listing.referenznummer AS ref_nr",
        "listing.externeURL AS external_url",
        "listing.homeofficemoeglich AS home_office",
        "listing.chiffrenummer AS chiffrenummer",
        "listing.aenderungsdatum AS modification_date",
        "listing.veroeffentlichungszeitraum.von AS published_at",
        "get(listing.stellenlokationen, 0).adresse.plz AS postal_code",
        "get(listing.stellenlokationen, 0).adresse.ort AS town",
        "coalesce(array_size(listing.stellenlokationen), 0) AS locations",
    )


def page_statuses(pages: DataFrame, rules: SearchRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per distinct page, with a ``status`` of ``kept`` or the reason it was excluded."""
    listing_count = coalesce("listings", lit(0))
    running_totals = add_exclusive_prefix_sums(
        pages.select(*PAGE_KEY, "listings").distinct(),
        SEARCH_KEY,
        "page",
        {
            "listings_before": listing_count,
            "stops_before": (listing_count == 0).cast("int"),
        },
    )
    status = (
        when(col("stops_before") > 0, AFTER_STOP)
        .when(col("listings_before") >= rules.listing_cap, OVER_CAP)
        .when(col("listings").isNull(), FAILED)
        .when(listing_count == 0, EMPTY)
        .otherwise(KEPT)
    )
    return running_totals.select(
        *PAGE_KEY, "listings", "listings_before", status.alias("status")
    )


def flag_relevant_titles(
    listings: DataFrame, rules: SearchRules = DEFAULT_RULES
) -> DataFrame:
    """Fill missing titles with a placeholder and add a ``relevant`` flag based on the title."""
    is_relevant = is_relevant_title(
        "title", rules.allowed_title_parts, rules.denied_title_parts
    )
    return listings.withColumn(
        "title", default_if_empty("title", V.UNKNOWN_TITLE)
    ).withColumn("relevant", is_relevant)


def filter_relevant_titles(
    listings: DataFrame, rules: SearchRules = DEFAULT_RULES
) -> DataFrame:
    """Keep listings whose title indicates a data job. Missing titles are filled with a placeholder first."""
    return flag_relevant_titles(listings, rules).filter("relevant").drop("relevant")


def posting_link(rules: SearchRules = DEFAULT_RULES) -> Column:
    """Return a listing's natural key: its detail page URL, falling back to its external URL, then null."""
    detail_url = concat(lit(rules.detail_url), null_if_empty("ref_nr"))
    return coalesce(detail_url, null_if_empty("external_url"))


def screen_responses(
    responses: DataFrame, rules: SearchRules = DEFAULT_RULES
) -> DataFrame:
    """Extract everything downstream steps need, parsing each response body only once.

    Returns the ``relevant`` listings with their ``link``. Every page also keeps a row at position 0,
    relevant or not, to carry its ``listings`` count.
    """
    has_listings = coalesce(col("listings") > 0, lit(False))
    results = when(has_listings, col("results")).otherwise(array(lit(None)))
    exploded = explode_listings(
        parse_pages(responses).withColumn("results", results), keep=["listings"]
    )
    derived_cols = {
        "relevant": has_listings & col("relevant"),
        "link": posting_link(rules),
    }
    return (
        flag_relevant_titles(exploded, rules)
        .withColumns(derived_cols)
        .filter("relevant OR position = 0")
    )


def filter_accepted_listings(screened: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the relevant listings from kept pages. Duplicate pages produce duplicate listings."""
    discarded_pages = statuses.filter(
        (col("status") != KEPT) & (col("listings") > 0)
    ).select(*PAGE_KEY)
    return screened.filter("relevant").join(
        broadcast_if_small(discarded_pages), PAGE_KEY, "left_anti"
    )


def normalize_listings(accepted: DataFrame) -> DataFrame:
    """Add the twelve raw fields to accepted listings, filling missing values with placeholders."""
    return accepted.withColumns(
        {
            "company": default_if_empty("company", V.UNKNOWN_COMPANY),
            "link": default_if_empty("link", V.NO_LINK),
            "location": location_label("postal_code", "town"),
            "remote_status": when(col("home_office"), V.REMOTE).otherwise(V.ON_SITE),
            "chiffrenummer": default_if_empty("chiffrenummer", V.NOT_SPECIFIED),
            "modification_date": default_if_empty("modification_date", V.NOT_SPECIFIED),
            "external_url": default_if_empty("external_url", V.NO_EXTERNAL_URL),
            "published_at": default_if_empty("published_at", V.NOT_SPECIFIED),
            "scraped_at": col("fetched_at"),
            "source_term_match": col("term"),
            "source_page": col("page"),
        }
    )


def dedup_listings(listings: DataFrame, *order_by: Column) -> DataFrame:
    """Deduplicate by run and link, keeping the first row by ``order_by``. Ties go to the last row seen."""
    latest_first = [desc("term_rank"), desc("page"), desc("position")]
    return keep_first(listings, ["extracted_at", "link"], [*order_by, *latest_first])


def build_raw_snapshots(accepted: DataFrame) -> DataFrame:
    """Return the normalized, deduplicated raw postings for every run."""
    return dedup_listings(normalize_listings(accepted)).selectExpr(
        *schemas.SNAPSHOT.names
    )


def compute_search_counts(statuses: DataFrame, accepted: DataFrame) -> DataFrame:
    """Count pages read, listings returned and accepted, and links contributed to the snapshot per search."""
    is_kept = col("status") == KEPT
    page_stats = statuses.groupBy(*SEARCH_KEY).agg(
        count_if(is_kept).alias("pages_read"),
        F.sum(when(is_kept, col("listings")).otherwise(0)).alias("listed"),
        bool_or(col("status") == FAILED).alias("ended_by_failure"),
    )
    hits = accepted.select(
        *LISTING_KEY, default_if_empty("link", V.NO_LINK).alias("link")
    )
    hits = materialize(hits, "hits")
    relevant_counts = hits.groupBy(*SEARCH_KEY).agg(
        count_distinct("page", "position").alias("relevant")
    )
    attributed_links = hits.groupBy("extracted_at", "link").agg(
        F.max("term_rank").alias("term_rank")
    )
    link_counts = materialize(
        attributed_links.groupBy(*SEARCH_KEY).agg(count("*").alias("links_won")),
        "winners",
    )
    run_totals = link_counts.groupBy("extracted_at").agg(
        F.sum("links_won").alias("run_links")
    )
    count_cols = ["pages_read", "listed", "relevant", "links_won", "run_links"]
    return (
        page_stats.join(relevant_counts, SEARCH_KEY, "left")
        .join(link_counts, SEARCH_KEY, "left")
        .join(broadcast_if_small(run_totals), "extracted_at", "left")
        .fillna(0, count_cols)
        .select(*SEARCH_KEY, *count_cols, "ended_by_failure")
    )
