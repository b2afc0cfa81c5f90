"""History maintenance jobs: re-tagging, date repair, and resumable backlog enrichment."""

import logging
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, pmod, xxhash64

from vacancylens import schemas
from vacancylens.operators import corrections
from vacancylens.operators.enrichment import enrich_postings, get_page_urls
from vacancylens.operators.history import (
    drop_missing_links,
    get_earliest_sightings,
    filter_new_postings,
)
from vacancylens.operators.snapshot_documents import (
    corrupt_files,
    explode_jobs,
    parse_and_materialize,
)
from vacancylens.plans.ingest import QUARANTINE
from vacancylens.sources.document_files import read_archive
from vacancylens.sources.master import MasterStore, open_existing_master
from vacancylens.sources.pages import PageStore
from vacancylens.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from vacancylens.sources.snapshots import read_sightings
from vacancylens.sources.tables import read_parquet, read_vocabulary
from vacancylens.sources.versions import VersionedFolder, publish_table
from vacancylens.vocabulary import DEFAULT_VOCABULARY, Phrase

log = logging.getLogger(__name__)

LABEL_REPORT = "_label_report"
MISSING_LINKS = "_missing_links"


class RetagResult(NamedTuple):
    """Published tags and tag changes for every link, plus a summary of changes per label."""

    postings: DataFrame
    labels: DataFrame


class RepairResult(NamedTuple):
    """Dates and status for every link, links missing from the history, and corrupt files."""

    links: DataFrame
    missing: DataFrame
    corrupt_files: DataFrame


def retag_history(
    spark: SparkSession,
    master: str,
    pages: str,
    old_vocabulary: str,
    new_vocabulary: str,
    seed: str | None = None,
) -> RetagResult:
    """Re-tag postings whose page contains a changed vocabulary phrase, and publish the history.

    The changes per label are published under ``<master>/_label_report``.
    """
    store = open_existing_master(spark, master, seed)
    old_phrases, new_phrases = (
        read_vocabulary(spark, path) for path in (old_vocabulary, new_vocabulary)
    )
    changes = materialize(
        corrections.retag_postings(
            store.read(), PageStore(spark, pages), old_phrases, new_phrases
        ),
        "retagged",
    )
    label_report = publish_table(
        corrections.label_changes(changes), f"{master}/{LABEL_REPORT}"
    )
    store.publish(
        corrections.apply_corrections(store.read_tracked(), changes, "technologies"),
        store.source(),
    )

    postings = drop_missing_links(store.read()).join(
        changes.drop("technologies"), "link", "left"
    )
    diff_columns = (coalesce(name, array()).alias(name) for name in ("gained", "lost"))
    is_retagged = col("gained").isNotNull().alias("retagged")
    return RetagResult(
        postings.select("link", is_retagged, "technologies", *diff_columns),
        label_report,
    )


def repair_dates(
    spark: SparkSession, archive: str, master: str, seed: str | None = None
) -> RepairResult:
    """Extend each posting's date range to cover its archived sightings, and publish the history.

    Links found only in the snapshot archive are not added to the history. They are published under
    ``<master>/_missing_links``, and the corrupt files under ``<master>/_quarantine``.
    """
    store = open_existing_master(spark, master, seed)
    documents = parse_and_materialize(read_archive(spark, archive))
    quarantined = publish_table(corrupt_files(documents), f"{master}/{QUARANTINE}")
    links = materialize(
        corrections.reconcile_dates(store.read(), explode_jobs(documents)), "periods"
    )
    missing_links = publish_table(
        links.filter(col("status") == corrections.MISSING), f"{master}/{MISSING_LINKS}"
    )

    repairs = links.filter(col("status") == corrections.REPAIRED)
    repaired_history = corrections.apply_corrections(
        store.read_tracked(), repairs, "first_seen", "last_seen"
    )
    store.publish(repaired_history, store.source())
    return RepairResult(links, missing_links, quarantined)


class EnrichmentBacklog:
    """Enriches snapshot links missing from the history, checkpointing the results at ``progress``.

    A checkpoint is committed once its manifest is written, so an interrupted job loses at most the
    partition in progress. Each attempt reads the required pages once and stages them by partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        snapshots: str,
        pages: str,
        master: str,
        progress: str,
        vocabulary: Sequence[Phrase] = DEFAULT_VOCABULARY,
    ):
        self._spark = spark
        self._snapshots = snapshots
        self._pages = pages
        self._master = master
        self._progress = VersionedFolder(spark, progress)
        self._vocabulary = vocabulary

    def saved(self) -> DataFrame:
        """Return the full history records checkpointed so far, each with the ``attempt`` that wrote it."""
        schema = schemas.build_struct(schemas.MASTER, attempt=schemas.INT)
        return read_parquet(self._spark, self._progress.current.folders, schema)

    def attempts(self) -> list[dict]:
        """Return the ``found_saved`` and ``enriched`` link counts for each attempt so far."""
        return list(self._progress.current.facts.get("attempts", []))

    def run(self, parts: int = 16) -> DataFrame:
        """Enrich the pending links and return all checkpointed records."""
        for enriched_count in self.saves(parts):
            log.info(
                "attempt %d has saved %d postings", len(self.attempts()), enriched_count
            )
        return self.saved()

    def saves(self, parts: int) -> Iterator[int]:
        """Start an attempt and yield its running count of enriched links after each partition commits."""
        prior_attempts = self.attempts()
        attempt = {"found_saved": self.saved().count(), "enriched": 0}
        self._progress.publish(
            self._progress.current.folders, attempts=[*prior_attempts, attempt]
        )

        sightings = get_earliest_sightings(read_sightings(self._spark, self._snapshots))
        pending = filter_new_postings(
            filter_new_postings(
                sightings, MasterStore(self._spark, self._master).read()
            ),
            self.saved(),
        )
        pending = self._by_part(
            pending.withColumn("part", pmod(xxhash64("link"), lit(parts)))
        )
        partition_counts = sorted(pending.groupBy("part").count().collect())
        required_urls = get_page_urls(pending, "part").drop("is_outside").distinct()
        pages = self._by_part(
            PageStore(self._spark, self._pages)
            .holding(required_urls)
            .join(required_urls, "url")
        )
        for partition_id, row_count in partition_counts:
            folder = self._progress.new_folder()
            in_partition = col("part") == partition_id
            with scratch_scope():
                records = enrich_postings(
                    pending.filter(in_partition),
                    pages.filter(in_partition),
                    self._vocabulary,
                )
                records.withColumn(
                    "attempt", lit(len(prior_attempts) + 1)
                ).write.parquet(folder)
            attempt["enriched"] += row_count
            self._progress.publish(
                [*self._progress.current.folders, folder],
                attempts=[*prior_attempts, attempt],
            )
            yield attempt["enriched"]

    def _by_part(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` partitioned by ``part`` so that reads can use partition pruning."""
        folder = f"{create_scratch_folder(self._spark, 'backlog')}/rows"
        df.hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        return read_parquet(self._spark, folder, df.schema)
