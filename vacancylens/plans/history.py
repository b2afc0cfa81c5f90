"""Jobs that maintain the history table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, desc, lit, nullif

from vacancylens import schemas
from vacancylens.operators import history
from vacancylens.operators.fetches import find_missing_pages
from vacancylens.operators.relational import keep_first
from vacancylens.sources.filesystem import Location
from vacancylens.sources.master import (
    MasterStore,
    open_existing_master,
    import_master,
    read_history_document,
)
from vacancylens.sources.pages import PageStore
from vacancylens.sources.scratch import materialize
from vacancylens.sources.snapshots import DEFAULT_SOURCE, read_sightings
from vacancylens.sources.tables import Vocabulary, empty_table, load_vocabulary
from vacancylens.sources.versions import publish_table
from vacancylens.vocabulary import DEFAULT_VOCABULARY

log = logging.getLogger(__name__)


def plan_fetches(
    spark: SparkSession,
    snapshots: str,
    master: str,
    pages: str,
    output_path: str,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Publish the page collector's fetch list for the latest snapshot, replacing the previous list.

    Fails if there is no snapshot. A missing history or page store is treated as empty.
    """
    snapshot = history.latest_snapshot(
        read_sightings(spark, snapshots, skip_old_runs=True)
    )
    snapshot = materialize(snapshot.select("link", "external_url"), "snapshot")
    new_postings = history.filter_new_postings(
        snapshot, MasterStore(spark, master).lookup(snapshot)
    )
    page_store = PageStore(spark, pages, missing_ok=True)
    return publish_table(
        find_missing_pages(
            new_postings, page_store, load_vocabulary(spark, vocabulary)
        ),
        output_path,
    )


def merge_latest(
    spark: SparkSession,
    snapshots: str,
    pages: str,
    master: str,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    seed: str | None = None,
    rebuild: bool = False,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Run the daily upsert: merge the latest snapshot into the history and publish it.

    Cost scales with the snapshot: only hashes are read from partitions that contain none of its links.
    ``seed`` is a plain Parquet history to start from while ``master`` is still empty. With
    ``rebuild``, existing history is discarded and every posting is enriched again. Fails if there
    is no snapshot.
    """
    snapshot = history.latest_snapshot(
        read_sightings(spark, snapshots, skip_old_runs=True)
    )
    store = MasterStore(spark, master, seed)
    enrichment_args = (PageStore(spark, pages), load_vocabulary(spark, vocabulary))
    if rebuild:
        empty_master = empty_table(spark, schemas.TRACKED_MASTER)
        store.publish(
            history.merge_snapshot(empty_master, snapshot, *enrichment_args).added,
            source,
        )
    else:
        snapshot = materialize(snapshot, "snapshot")
        store.merge(
            *history.merge_snapshot(store.lookup(snapshot), snapshot, *enrichment_args),
            source
        )
    return store.read()


def backfill(
    spark: SparkSession,
    snapshots: str,
    pages: str,
    master: str,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    seed: str | None = None,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Backfill and publish the history after an outage, as if every run had been merged on schedule."""
    store = MasterStore(spark, master, seed)
    merge_sightings(store, read_sightings(spark, snapshots), pages, vocabulary, source)
    return store.read()


def merge_sightings(
    store: MasterStore,
    sightings: DataFrame,
    pages: str,
    vocabulary: Vocabulary,
    source: str,
) -> None:
    """Merge the runs in ``sightings`` into the history, oldest first, and publish the result once."""
    spark = sightings.sparkSession
    enrichment_args = PageStore(spark, pages), load_vocabulary(spark, vocabulary)
    store.merge(
        *history.merge_runs(store.lookup(sightings), sightings, *enrichment_args),
        source
    )


def migrate_document(
    spark: SparkSession, document_path: str, master: str, source: str | None = None
) -> DataFrame:
    """Migrate a history stored as a single JSON document of any size. Nothing is published if it is corrupt.

    Jobs without a link are dropped and the rest are deduplicated by link, keeping the last record.
    The manifest stores the declared, read, dropped and kept counts under ``migration``. ``source``
    defaults to the source named in the document.
    """
    jobs, document_source, declared_count = read_history_document(spark, document_path)
    read_count, kept_count = jobs.agg(
        count("*"), count_distinct(nullif("link", lit("")))
    ).first()
    report = {
        "declared": declared_count,
        "read": read_count,
        "dropped": read_count - kept_count,
        "kept": kept_count,
    }
    log.log(
        logging.INFO if declared_count in (None, read_count) else logging.WARNING,
        "jobs in %s: %s",
        document_path,
        report,
    )

    store = MasterStore(spark, master)
    records = keep_first(
        history.drop_missing_links(jobs), ["link"], [desc("position")]
    ).drop("position")
    store.publish(
        records, source or document_source or DEFAULT_SOURCE, migration=report
    )
    return store.read()


def import_history(
    spark: SparkSession, export_path: str, master: str, source: str | None = None
) -> DataFrame:
    """Import a history from JSON Lines or a single JSON document and publish it as the base for later merges."""
    if Location(spark, export_path).is_file():
        return migrate_document(spark, export_path, master, source)
    store = MasterStore(spark, master)
    store.publish(
        history.deduplicate_by_link(import_master(spark, export_path)),
        source or DEFAULT_SOURCE,
    )
    return store.read()


def compact_history(spark: SparkSession, master: str) -> None:
    """Compact the history into evenly sized partitions, consolidating the small patch added by each merge."""
    store = open_existing_master(spark, master)
    store.publish(store.read_tracked(), store.source())
