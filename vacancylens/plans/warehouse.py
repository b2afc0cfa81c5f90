"""Jobs that build, update and load the warehouse.

The history does not store languages. Given ``pages`` and a ``vocabulary`` with language phrases, a
job extracts them from the page of every vacancy it writes. Otherwise it logs a warning and carries
over the published language rows for vacancies whose page URL is unchanged; the next job that has
both inputs then recomputes all language rows.
"""

import hashlib
import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from vacancylens import schemas
from vacancylens.operators.enrichment import extract_language_requirements
from vacancylens.operators.quality import check_staging
from vacancylens.operators.staging import (
    stage_master,
    build_staging_source,
    cast_and_validate_loads,
)
from vacancylens.operators.star import diff_staging, get_fact_changes
from vacancylens.sources.keyed import KeySet, with_key_hash
from vacancylens.sources.master import (
    MasterStore,
    open_existing_master,
    export_master,
    import_master,
    read_existing_master,
)
from vacancylens.sources.pages import PageStore
from vacancylens.sources.scratch import materialize
from vacancylens.sources.tables import Vocabulary, load_vocabulary, read_parquet
from vacancylens.sources.versions import VersionedFolder, publish_table, read_published
from vacancylens.sources.warehouse import ExtraRequirementsFn, Warehouse
from vacancylens.vocabulary import (
    DEFAULT_VOCABULARY,
    LANGUAGE_CATEGORY,
    get_language_phrases,
)

log = logging.getLogger(__name__)

CHECK_REPORT = "_check_report"
LANGUAGE_PANEL = "_language_panel"
QUARANTINE = "_quarantine"
_CARRIED_OVER = "carried over"


class LoadResult(NamedTuple):
    """Typed and quarantined rows, both read back from the published tables."""

    rows: DataFrame
    rejected: DataFrame


class _LanguageSource(NamedTuple):
    """A function that produces language rows, and a fingerprint of the phrases it uses."""

    rows: ExtraRequirementsFn | None = None
    edition: str | None = None


def build_star(
    spark: SparkSession,
    master: str,
    target: str,
    pages: str | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> Warehouse:
    """Fully rebuild the staging table, the fact table and both bridge tables from the history."""
    history = open_existing_master(spark, master)
    warehouse = Warehouse(spark, target)
    languages = _resolve_language_source(spark, warehouse, pages, vocabulary)
    staging = _stage_records(history.read())
    warehouse.rebuild(
        staging, languages.rows, history=history.edition(), languages=languages.edition
    )
    _publish_language_report(warehouse, target)
    return warehouse


def check_star(spark: SparkSession, target: str) -> DataFrame:
    """Run data quality checks on staging and publish the report, or reuse this version's existing one."""
    warehouse = Warehouse(spark, target)
    report_path = f"{target}/{CHECK_REPORT}"
    if (
        VersionedFolder(spark, report_path).current.facts.get("checked")
        == warehouse.version()
    ):
        return read_published(spark, report_path)
    checks = check_staging(warehouse.staging(), warehouse.manifest().get("tallies"))
    report = publish_table(checks, report_path, checked=warehouse.version())
    for check in report.collect():
        level = logging.INFO if check.passed else logging.WARNING
        log.log(
            level,
            "%s: %d failures in %d rows",
            check.check_name,
            check.failures,
            check.rows_checked,
        )
    return report


def build_and_check(
    spark: SparkSession,
    master: str,
    target: str,
    pages: str | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Build the star schema, then run data quality checks on staging and publish the report.

    A failed build raises before any check runs. A failed check leaves the tables published.
    """
    build_star(spark, master, target, pages, vocabulary)
    return check_star(spark, target)


def refresh_star(
    spark: SparkSession,
    master: str,
    target: str,
    pages: str | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    max_patches: int = 7,
) -> DataFrame:
    """Incrementally refresh the star schema from the history and return the changed fact rows.

    Only vacancies whose staging row differs are upserted. If the tables were built from an earlier
    version of this history, only vacancies affected by later merges are compared. The tables are
    fully rebuilt if the language phrases have changed, and after ``max_patches`` upserts to limit
    read amplification.
    """
    history = open_existing_master(spark, master)
    warehouse = Warehouse(spark, target)
    languages = _resolve_language_source(spark, warehouse, pages, vocabulary)
    staging = _stage_records(history.read())
    languages_stale = languages.edition not in (
        _CARRIED_OVER,
        warehouse.manifest().get("languages"),
    )
    if (
        not languages_stale
        and history.edition()
        and history.edition() == warehouse.manifest().get("history")
    ):
        return get_fact_changes(diff_staging(staging.limit(0), staging.limit(0)))

    diff = materialize(_compute_staging_diff(history, warehouse), "changes")
    if warehouse.is_built() and not languages_stale and diff.isEmpty():
        log.info("%s is up to date", target)
        warehouse.confirm(history=history.edition())
        return get_fact_changes(diff)
    metadata = {"history": history.edition(), "languages": languages.edition}
    if (
        languages_stale
        or not warehouse.is_built()
        or warehouse.patches() >= max_patches
    ):
        warehouse.rebuild(staging, languages.rows, **metadata)
    else:
        warehouse.upsert(
            diff,
            diff.filter(col("new").isNotNull()).select("new.*"),
            languages.rows,
            **metadata,
        )
    _publish_language_report(warehouse, target)
    return get_fact_changes(diff)


def read_published_languages(warehouse: Warehouse) -> DataFrame:
    """Return the language rows of the requirement bridge table."""
    return warehouse.star().requirements.filter(
        col("requirement_category") == LANGUAGE_CATEGORY
    )


def _stage_records(records: DataFrame) -> DataFrame:
    return stage_master(records, keep=["resolved_url"])


def _compute_staging_diff(history: MasterStore, warehouse: Warehouse) -> DataFrame:
    changed_records = history.changed_since(warehouse.manifest().get("history"))
    if changed_records is None:
        return diff_staging(warehouse.staging(), _stage_records(history.read()))
    affected_keys = KeySet(
        with_key_hash(build_staging_source(changed_records), "job_id")
    )

    def filter_affected(df: DataFrame) -> DataFrame:
        return affected_keys.filter(with_key_hash(df, "job_id")).select(*df.columns)

    # Deduplication may now select an unchanged record, so restage all records of each affected vacancy.
    candidate_links = filter_affected(build_staging_source(history.read())).selectExpr(
        "job_link AS link"
    )
    return diff_staging(
        filter_affected(warehouse.staging()),
        filter_affected(_stage_records(history.lookup(candidate_links))),
    )


def _resolve_language_source(
    spark: SparkSession, warehouse: Warehouse, pages: str | None, vocabulary: Vocabulary
) -> _LanguageSource:
    phrases = sorted(set(get_language_phrases(load_vocabulary(spark, vocabulary))))
    if pages and phrases:
        extract_languages = partial(
            extract_language_requirements,
            pages=PageStore(spark, pages),
            vocabulary=phrases,
        )
        return _LanguageSource(
            extract_languages, hashlib.sha256(repr(phrases).encode()).hexdigest()
        )
    if not warehouse.manifest().get("languages"):
        log.log(
            logging.WARNING if pages else logging.INFO,
            "no pages or no language phrases: no language rows",
        )
        return _LanguageSource()

    log.warning(
        "no pages or no language phrases: keeping the published language rows, and finding no new ones"
    )
    page_keys = warehouse.staging().selectExpr(
        "job_id", "job_link AS link", "coalesce(resolved_url, job_link) AS url"
    )
    published_languages = read_published_languages(warehouse).join(page_keys, "job_id")

    def reuse_published_languages(vacancies: DataFrame) -> DataFrame:
        return vacancies.withColumn("url", coalesce("resolved_url", "link")).join(
            published_languages, page_keys.columns
        )

    return _LanguageSource(reuse_published_languages, _CARRIED_OVER)


def _publish_language_report(warehouse: Warehouse, target: str) -> None:
    """Count ``mentions`` per ``language`` across all vacancies, publish under ``target``, and log the counts."""
    if warehouse.manifest().get("languages"):
        by_language = read_published_languages(warehouse).groupBy(
            col("requirement_name").alias("language")
        )
        panel = publish_table(
            by_language.agg(count("*").alias("mentions")), f"{target}/{LANGUAGE_PANEL}"
        )
        log.info("languages in %s: %s", target, dict(panel.collect()))


def export_and_load_staging(spark: SparkSession, master: str, export: str) -> DataFrame:
    """Export the history as JSON and load that export as the typed staging source."""
    export_master(read_existing_master(spark, master), export)
    return build_staging_source(import_master(spark, export))


def load_unchecked(spark: SparkSession, loads: str, target: str) -> LoadResult:
    """Publish the latest typed record per vacancy, and the rejected rows under ``_quarantine``."""
    valid, rejected = cast_and_validate_loads(
        read_parquet(spark, loads, schemas.UNCHECKED_LOADS)
    )
    quarantined = publish_table(rejected, f"{target}/{QUARANTINE}")
    return LoadResult(publish_table(valid, target), quarantined)
