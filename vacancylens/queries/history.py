"""Queries that merge snapshots into the history and analyse sightings over time."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens import schemas
from vacancylens.analytics import audits, employers, sightings
from vacancylens.operators import enrichment, history
from vacancylens.plans.history import backfill, merge_latest, plan_fetches
from vacancylens.plans.upkeep import EnrichmentBacklog, repair_dates, retag_history
from vacancylens.queries.presets import BACKLOG_PARTS, build_merge_arguments
from vacancylens.sources.scratch import create_scratch_folder
from vacancylens.sources.tables import InputTables
from vacancylens.vocabulary import REQUIREMENT_KEYWORDS


def plan_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs required by the latest snapshot's new postings but missing from the page store."""
    tables = InputTables(spark, data_dir)
    input_paths = map(tables.path, ("job_snapshots", "job_master", "job_pages"))
    return plan_fetches(
        spark,
        *input_paths,
        create_scratch_folder(spark, "work-list"),
        tables.path("keyword_phrases")
    )


def merge_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily upsert of the latest snapshot and return the updated history."""
    return merge_latest(spark, **build_merge_arguments(InputTables(spark, data_dir)))


def rebuild_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from the latest snapshot only."""
    return merge_latest(
        spark, **build_merge_arguments(InputTables(spark, data_dir)), rebuild=True
    )


def backfill_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending snapshots and return the updated history."""
    return backfill(spark, **build_merge_arguments(InputTables(spark, data_dir)))


def retag_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's technologies after a vocabulary change, with the labels added and removed."""
    tables = InputTables(spark, data_dir)
    input_paths = map(tables.path, ("job_pages", "keyword_phrases", "edited_phrases"))
    return retag_history(
        spark,
        create_scratch_folder(spark, "master"),
        *input_paths,
        seed=tables.master_path()
    ).postings


def repair_master_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's date range after reconciling the history with the snapshot archive."""
    tables = InputTables(spark, data_dir)
    master = create_scratch_folder(spark, "master")
    return repair_dates(
        spark, tables.path("snapshot_files"), master, seed=tables.master_path()
    ).links


def resume_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the backlog of new postings, stopping after one partition and resuming from the checkpoint."""
    tables = InputTables(spark, data_dir)
    paths = *map(
        tables.path, ("job_snapshots", "job_pages", "job_master")
    ), create_scratch_folder(spark, "progress")
    next(
        EnrichmentBacklog(spark, *paths, tables.vocabulary()).saves(BACKLOG_PARTS), None
    )
    enriched = EnrichmentBacklog(spark, *paths, tables.vocabulary()).run(BACKLOG_PARTS)
    enrichment_columns = (
        "resolved_url",
        "experience_level",
        "salary_extracted",
        "technologies",
        *REQUIREMENT_KEYWORDS,
    )
    return enriched.select(
        "link", "title", "company", *enrichment_columns, "first_seen", "attempt"
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot, flagging postings missing from the history as new."""
    tables = InputTables(spark, data_dir)
    snapshot = history.latest_snapshot(tables.sightings()).selectExpr(
        *schemas.SNAPSHOT.names
    )
    return history.flag_new_postings(snapshot, tables.master())


def enrich_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full history records for the new postings in the latest snapshot."""
    tables = InputTables(spark, data_dir)
    snapshot = history.latest_snapshot(tables.sightings(), required=False)
    new_postings = history.filter_new_postings(snapshot, tables.master())
    return enrichment.enrich_postings(new_postings, tables.pages(), tables.vocabulary())


def merge_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count read, existing and new postings per run, with the history's row count after each merge."""
    tables = InputTables(spark, data_dir)
    return history.compute_merge_counts(tables.sightings(), tables.master())


def posting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous intervals during which each posting was online."""
    return sightings.posting_spells(InputTables(spark, data_dir).sightings())


def posting_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of the two fields that the merge overwrites."""
    return sightings.build_change_history(InputTables(spark, data_dir).sightings())


def snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained, new, returning and removed postings per run."""
    return sightings.snapshot_churn(InputTables(spark, data_dir).sightings())


def approx_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct posting and employer counts per day and city, with totals."""
    return sightings.estimate_market_reach(InputTables(spark, data_dir).sightings())


def approx_dominant_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employers with a large share of the search results (heavy hitters)."""
    return employers.dominant_employers(InputTables(spark, data_dir).sightings())


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion lag of sightings, in days after their run."""
    return audits.landing_delays(InputTables(spark, data_dir).sightings())
