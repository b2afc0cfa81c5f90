"""Upsert sightings into the history table.

A *sighting* is a raw posting with the ``extracted_at`` of its run and a ``row_id`` that orders the
rows within that run. A link is enriched once, when it is first seen. After that only ``last_seen``
and the two ``UPDATABLE_COLUMNS`` change, and records of links that disappear are left unchanged.
A merge therefore needs and returns only the records of the incoming links.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from vacancylens import schemas
from vacancylens.functions.values import null_if_empty, timestamp_literal
from vacancylens.operators.enrichment import enrich_postings
from vacancylens.operators.relational import keep_first
from vacancylens.sources.pages import Pages
from vacancylens.vocabulary import Phrase

UPDATABLE_COLUMNS = tuple(schemas.SET_BY_COLUMNS)
# A batch merge covers its entire run, so it takes precedence over any row of that run streamed later.
_MAX_ROW_ID = 2**63 - 1


class NoSnapshotError(RuntimeError):
    """Raised when no raw snapshot is available."""


class MergeResult(NamedTuple):
    """The records a merge writes, with tracking columns: updates (``known``) and inserts (``added``)."""

    known: DataFrame
    added: DataFrame


def has_link() -> Column:
    return coalesce(col("link") != "", lit(False))


def drop_missing_links(df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty link. The missing-link placeholder counts as a regular link."""
    return df.filter(col("link") != "")


def group_by_link(df: DataFrame) -> GroupedData:
    """Group by ``link_hash`` and link. The hash comes first because links share a long prefix and sort slowly."""
    return df.groupBy(xxhash64("link").alias("link_hash"), "link")


def filter_latest_run(sightings: DataFrame, required: bool = True) -> DataFrame:
    """Return the rows of the latest run, regardless of arrival order. The filter is pushed down to the scan."""
    max_extracted_at = sightings.agg(F.max("extracted_at")).first()[0]
    if max_extracted_at is not None:
        return sightings.filter(
            col("extracted_at") == timestamp_literal(max_extracted_at)
        )
    if required:
        raise NoSnapshotError("no raw snapshot has been landed")
    return sightings.limit(0)


def deduplicate_sightings(sightings: DataFrame) -> DataFrame:
    """Deduplicate by run and link, keeping the sighting collected last."""
    return keep_first(
        drop_missing_links(sightings), ["link", "extracted_at"], [desc("row_id")]
    )


def get_earliest_sightings(sightings: DataFrame) -> DataFrame:
    """Return each link's last sighting in its earliest run."""
    return keep_first(
        drop_missing_links(sightings), ["link"], [asc("extracted_at"), desc("row_id")]
    )


def get_latest_sightings(sightings: DataFrame) -> DataFrame:
    """Return each link's last sighting in its latest run."""
    return keep_first(
        drop_missing_links(sightings), ["link"], [desc("extracted_at"), desc("row_id")]
    )


def latest_snapshot(sightings: DataFrame, required: bool = True) -> DataFrame:
    """Return the latest run, deduplicated by link. Raise if there is none and ``required`` is set."""
    return get_latest_sightings(filter_latest_run(sightings, required))


def deduplicate_by_link(master: DataFrame) -> DataFrame:
    """Deduplicate an imported history by link, keeping the most recently seen record."""
    return keep_first(
        drop_missing_links(master), ["link"], [desc("last_seen"), struct("*")]
    )


def filter_new_postings(postings: DataFrame, master: DataFrame) -> DataFrame:
    """Return the postings whose link is not in the history."""
    return postings.join(master.select("link"), "link", "left_anti")


def flag_new_postings(postings: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``is_new``, which is true when the link is not in the history."""
    known_links = master.select("link", lit(False).alias("is_new"))
    flagged = postings.join(known_links, "link", "left").fillna(True, "is_new")
    return flagged.select(*postings.columns, "is_new")


def _field_version(name: str) -> Column:
    """Return the field's ``(extracted_at, row_id)`` version, or null if the run gave it no value."""
    version = struct("extracted_at", lit(_MAX_ROW_ID).alias("row_id"))
    return when(col(name) != "", version).alias(schemas.SET_BY_COLUMNS[name])


def _build_updates(sightings: DataFrame) -> DataFrame:
    """Build one update row per sighting, in which null means that the field is unchanged."""
    last_seen = col("extracted_at").cast("date").alias("last_seen")
    return sightings.select(
        "link",
        last_seen,
        *(null_if_empty(name).alias(name) for name in UPDATABLE_COLUMNS),
        *map(_field_version, UPDATABLE_COLUMNS),
    )


def _apply_updates(master: DataFrame, updates: DataFrame) -> DataFrame:
    update_columns = [
        name for name in updates.columns if name in master.columns and name != "link"
    ]
    joined = master.join(
        updates.select("link", struct(*update_columns).alias("update")), "link"
    )
    return joined.withColumns(
        {name: coalesce(f"update.{name}", name) for name in update_columns}
    ).drop("update")


def update_matched_records(master: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return the matched records, updated from one sighting per link. Null and empty values are ignored.

    Tracking columns are also updated if the history has them.
    """
    return _apply_updates(master, _build_updates(sightings))


def _build_new_records(
    sightings: DataFrame, master: DataFrame, pages: Pages, vocabulary: Sequence[Phrase]
) -> DataFrame:
    records = enrich_postings(
        filter_new_postings(sightings, master), pages, vocabulary, keep=["extracted_at"]
    )
    tracking_columns = lit(True).alias("first_seen_is_sighted"), *map(
        _field_version, UPDATABLE_COLUMNS
    )
    return records.select("*", *tracking_columns).drop("extracted_at")


def merge_snapshot(
    master: DataFrame, snapshot: DataFrame, pages: Pages, vocabulary: Sequence[Phrase]
) -> MergeResult:
    """Return the updated and inserted records for a snapshot that has one row per link."""
    return MergeResult(
        update_matched_records(master, snapshot),
        _build_new_records(snapshot, master, pages, vocabulary),
    )


def merge_runs(
    master: DataFrame, sightings: DataFrame, pages: Pages, vocabulary: Sequence[Phrase]
) -> MergeResult:
    """Merge all runs at once, with the same result as merging them sequentially.

    Only a link's first sighting and the latest non-empty value of each updatable field affect
    the result. The history is therefore joined once, not once per run.
    """
    new_records = _build_new_records(
        get_earliest_sightings(sightings), master, pages, vocabulary
    )
    updates = group_by_link(_build_updates(deduplicate_sightings(sightings))).agg(
        F.max("last_seen").alias("last_seen"),
        *(
            max_by(name, version_col).alias(name)
            for name, version_col in schemas.SET_BY_COLUMNS.items()
        ),
        *(
            F.max(version_col).alias(version_col)
            for version_col in schemas.SET_BY_COLUMNS.values()
        ),
    )
    return MergeResult(
        _apply_updates(master, updates), _apply_updates(new_records, updates)
    )


def compute_merge_counts(sightings: DataFrame, master: DataFrame) -> DataFrame:
    """Count rows read, known links, new links and total records per run, as if merged sequentially."""
    distinct_rows = sightings.select(
        "extracted_at", "row_id", has_link().alias("keyed")
    ).distinct()
    row_counts = distinct_rows.groupBy("extracted_at").agg(
        count("*").alias("raw_rows"), count_if(~col("keyed")).alias("keyless_rows")
    )
    valid_sightings = drop_missing_links(sightings)
    link_counts = valid_sightings.groupBy("extracted_at").agg(
        count_distinct("link").alias("links")
    )
    first_sightings = flag_new_postings(
        valid_sightings.groupBy("link").agg(
            F.min("extracted_at").alias("extracted_at")
        ),
        master,
    )
    new_link_counts = first_sightings.groupBy("extracted_at").agg(
        count_if("is_new").alias("new_links")
    )

    run_counts = (
        row_counts.join(link_counts, "extracted_at", "left")
        .join(new_link_counts, "extracted_at", "left")
        .fillna(0)
    )
    initial_total = drop_missing_links(master).select(count("*")).scalar()
    return run_counts.withColumns(
        {
            "known_links": col("links") - col("new_links"),
            "master_total": initial_total
            + F.sum("new_links").over(Window.orderBy("extracted_at")),
        }
    )
