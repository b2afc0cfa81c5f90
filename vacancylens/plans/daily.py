"""The end-to-end daily pipeline: ingest, merge, build and validate."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from vacancylens import schemas
from vacancylens.functions.values import format_run_name
from vacancylens.operators.search import DEFAULT_RULES, SearchRules
from vacancylens.operators.star import StarSchema
from vacancylens.plans.history import merge_sightings
from vacancylens.plans.ingest import ingest_responses
from vacancylens.plans.warehouse import build_star, check_star, refresh_star
from vacancylens.sources.master import MasterStore
from vacancylens.sources.scratch import materialize
from vacancylens.sources.snapshots import DEFAULT_SOURCE, SnapshotStore
from vacancylens.sources.tables import Vocabulary, load_vocabulary, read_parquet
from vacancylens.sources.versions import VersionedFolder
from vacancylens.sources.warehouse import Warehouse
from vacancylens.vocabulary import DEFAULT_VOCABULARY

MERGED_RUNS = "_merged_runs"


class RefreshResult(NamedTuple):
    """The published star schema and its data quality report."""

    star: StarSchema
    checks: DataFrame


def daily_refresh(
    spark: SparkSession,
    responses: str,
    pages: str,
    lake: str,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    seed: str | None = None,
    rules: SearchRules = DEFAULT_RULES,
    source: str = DEFAULT_SOURCE,
) -> RefreshResult:
    """Update ``<lake>/snapshots``, ``<lake>/master`` and ``<lake>/warehouse``, in that order.

    A failed stage raises, so later stages do not run. A run is skipped if it was already merged with
    the same rules and none of its pages have been fetched since. The merge covers the newly ingested
    runs and all later ones, so reprocessing an old day cannot move ``last_seen`` backwards. Only
    changed vacancies and their languages are written to the warehouse. Nothing is written if nothing
    has changed since the last successful call.
    """
    snapshots_path, master_path, warehouse_path = (
        f"{lake}/{n}" for n in ("snapshots", "master", "warehouse")
    )
    checkpoint = VersionedFolder(spark, f"{lake}/{MERGED_RUNS}")
    fingerprints = _compute_run_fingerprints(spark, responses, rules)
    merged_runs = checkpoint.current.facts.get("runs", {})
    vocab = load_vocabulary(spark, vocabulary)
    unchanged_runs = [
        run
        for run, fingerprint in fingerprints.items()
        if merged_runs.get(run) == fingerprint
    ]

    master_store = MasterStore(spark, master_path, seed)
    if len(unchanged_runs) < len(fingerprints) or not master_store.manifest():
        ingested_runs = ingest_responses(
            spark, responses, snapshots_path, rules, source, unchanged_runs
        ).runs
        if ingested_runs or not master_store.manifest():
            raw_store = SnapshotStore(spark, snapshots_path)
            pending = raw_store.sightings(
                [
                    run
                    for run in raw_store.runs()
                    if ingested_runs and run >= ingested_runs[0]
                ]
            )
            merge_sightings(
                master_store, materialize(pending, "sightings"), pages, vocab, source
            )
        checkpoint.publish([], runs={**merged_runs, **fingerprints})

    update_warehouse = (
        refresh_star if Warehouse(spark, warehouse_path).is_built() else build_star
    )
    update_warehouse(spark, master_path, warehouse_path, pages, vocab)
    return RefreshResult(
        Warehouse(spark, warehouse_path).star(), check_star(spark, warehouse_path)
    )


def _compute_run_fingerprints(
    spark: SparkSession, responses: str, rules: SearchRules
) -> dict[str, str]:
    """Hash each run's page metadata and the rules for change detection. Response bodies are not read."""
    page_hash = xxhash64("term_rank", "page", "fetched_at", lit(repr(rules))).cast(
        "decimal(20, 0)"
    )
    by_run = read_parquet(spark, responses, schemas.SEARCH_RESPONSES).groupBy(
        "extracted_at"
    )
    return dict(
        by_run.agg(F.sum(page_hash).cast("string").alias("pages"))
        .select(format_run_name("extracted_at"), "pages")
        .collect()
    )
