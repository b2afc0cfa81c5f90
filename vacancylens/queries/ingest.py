"""Queries that ingest and audit search responses and snapshot documents."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.analytics import search_terms
from vacancylens.operators import search
from vacancylens.operators.response_fields import audit_fields
from vacancylens.operators.snapshot_documents import audit_documents, parse_documents
from vacancylens.plans.ingest import import_documents, ingest_responses
from vacancylens.sources.document_files import unpack_archive
from vacancylens.sources.scratch import materialize, create_scratch_folder
from vacancylens.sources.tables import InputTables


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.parse_pages(InputTables(spark, data_dir).search_responses())


def _load_statuses_and_listings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    screened = materialize(
        search.screen_responses(InputTables(spark, data_dir).search_responses()),
        "listings",
    )
    statuses = materialize(search.page_statuses(screened), "page-statuses")
    return statuses, search.filter_accepted_listings(screened, statuses)


def _load_term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    _, accepted_listings = _load_statuses_and_listings(spark, data_dir)
    return search_terms.get_term_links(accepted_listings)


def ingest_search_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one filtered, deduplicated snapshot per run, and read the snapshots back."""
    responses_path = InputTables(spark, data_dir).path("search_responses")
    return ingest_responses(
        spark, responses_path, create_scratch_folder(spark, "snapshots")
    ).snapshots


def parse_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw listings from every parseable search page."""
    return (
        search.explode_listings(_pages(spark, data_dir))
        .drop("term", "fetched_at")
        .distinct()
    )


def limit_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search page's status: kept, or the reason it was excluded."""
    return search.page_statuses(_pages(spark, data_dir))


def filter_relevant_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings whose title indicates a data job."""
    relevant_listings = search.filter_relevant_titles(
        search.explode_listings(_pages(spark, data_dir))
    )
    return relevant_listings.select(*search.LISTING_KEY, "title").distinct()


def ingest_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages read, listings returned and accepted, and postings contributed per search."""
    return search.compute_search_counts(*_load_statuses_and_listings(spark, data_dir))


def audit_response_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON field and type in the search responses per run, including unknown fields."""
    return audit_fields(InputTables(spark, data_dir).search_responses())


def search_term_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search term's exclusive postings and find the term it overlaps with most."""
    return search_terms.term_overlap(_load_term_matches(spark, data_dir))


def search_term_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to ten search terms by greedy set cover over the postings they match."""
    return search_terms.greedy_set_cover(_load_term_matches(spark, data_dir))


def read_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived documents as files and convert them into a flat raw table."""
    scratch_dir = create_scratch_folder(spark, "archive")
    unpack_archive(
        InputTables(spark, data_dir).snapshot_files(), f"{scratch_dir}/documents"
    )
    return import_documents(
        spark, f"{scratch_dir}/documents", f"{scratch_dir}/raw"
    ).postings


def audit_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archived document against its manifest."""
    documents = parse_documents(InputTables(spark, data_dir).snapshot_files())
    return audit_documents(documents).drop("landed_at")
