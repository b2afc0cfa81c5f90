"""Jobs that ingest data into the raw layer."""

import logging
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vacancylens.functions.values import format_run_name
from vacancylens.operators import search
from vacancylens.operators.search import DEFAULT_RULES, SearchRules
from vacancylens.operators.snapshot_documents import (
    corrupt_files,
    explode_jobs,
    parse_and_materialize,
)
from vacancylens.sources.document_files import read_document_folder
from vacancylens.sources.scratch import materialize
from vacancylens.sources.snapshots import (
    DEFAULT_SOURCE,
    SnapshotStore,
    read_raw_table,
    write_raw_table,
)
from vacancylens.sources.tables import read_search_responses
from vacancylens.sources.versions import publish_table

log = logging.getLogger(__name__)

PAGE_REPORT = "_page_report"
QUARANTINE = "_quarantine"


class IngestResult(NamedTuple):
    """The ingested run names, their rows read back from storage, and the pages that failed to parse."""

    runs: list[str]
    snapshots: DataFrame
    failed_pages: DataFrame


class ImportResult(NamedTuple):
    """The raw table read back from storage, and the quarantined files."""

    postings: DataFrame
    corrupt_files: DataFrame


def ingest_responses(
    spark: SparkSession,
    responses_path: str,
    snapshots_path: str,
    rules: SearchRules = DEFAULT_RULES,
    source: str = DEFAULT_SOURCE,
    skipped_runs: Collection[str] = (),
) -> IngestResult:
    """Ingest search responses as one filtered, deduplicated snapshot per run, excluding ``skipped_runs``.

    A failed page stops only its own search, not the run. The status of every page read is published
    under ``<snapshots_path>/_page_report``.
    """
    responses = read_search_responses(spark, responses_path).filter(
        ~format_run_name("extracted_at").isin(list(skipped_runs))
    )
    screened = materialize(search.screen_responses(responses, rules), "listings")
    statuses = publish_table(
        search.page_statuses(screened, rules), f"{snapshots_path}/{PAGE_REPORT}"
    )
    failed_pages = statuses.filter(col("listings").isNull())
    if failed_count := failed_pages.count():
        log.warning(
            "%d search pages failed; see %s/%s",
            failed_count,
            snapshots_path,
            PAGE_REPORT,
        )

    store = SnapshotStore(spark, snapshots_path)
    runs = store.write(
        search.build_raw_snapshots(search.filter_accepted_listings(screened, statuses)),
        source,
    )
    log.info("landed %d snapshots in %s", len(runs), snapshots_path)
    return IngestResult(runs, store.read(runs), failed_pages)


def import_documents(
    spark: SparkSession, documents_path: str, raw_table_path: str
) -> ImportResult:
    """Convert a folder of snapshot documents into a raw table partitioned by run.

    Corrupt files are skipped and their names are published under ``<raw_table_path>/_quarantine``.
    """
    parsed = parse_and_materialize(read_document_folder(spark, documents_path))
    quarantined = publish_table(corrupt_files(parsed), f"{raw_table_path}/{QUARANTINE}")
    if corrupt_count := quarantined.count():
        log.warning(
            "%d documents are corrupt; see %s/%s",
            corrupt_count,
            raw_table_path,
            QUARANTINE,
        )
    write_raw_table(explode_jobs(parsed), raw_table_path)
    return ImportResult(read_raw_table(spark, raw_table_path), quarantined)
