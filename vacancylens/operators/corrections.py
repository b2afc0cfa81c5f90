"""Backfill history records: retag them after a vocabulary change and reconcile dates with the archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
)

from vacancylens.functions.phrases import match_phrases
from vacancylens.functions.technologies import labels_or_fallback, stack, trim_labels
from vacancylens.operators.enrichment import reread_pages
from vacancylens.operators.history import drop_missing_links
from vacancylens.vocabulary import Phrase, get_technology_phrases

MISSING = "missing"
UNARCHIVED = "unarchived"
REPAIRED = "repaired"
CONFIRMED = "confirmed"


def retag_postings(
    master: DataFrame, pages: DataFrame, old: Sequence[Phrase], new: Sequence[Phrase]
) -> DataFrame:
    """Retag postings whose page contains a technology phrase found in only one of the vocabularies.

    Each row has its ``technologies`` under the full new vocabulary, and the labels ``gained`` and ``lost``.
    """
    changed_phrases = set(get_technology_phrases(old)) ^ set(
        get_technology_phrases(new)
    )

    def match_new_labels(text: str) -> Column:
        return match_phrases(
            text, changed=changed_phrases, labels=get_technology_phrases(new)
        )

    records = drop_missing_links(master).select(
        "link", "resolved_url", stack(trim_labels("technologies")).alias("before")
    )
    affected = reread_pages(records, pages, match_new_labels).filter(
        size("findings.changed") > 0
    )
    new_stack = stack(trim_labels("findings.labels"))
    return affected.select(
        "link",
        labels_or_fallback("findings.labels").alias("technologies"),
        array_except(new_stack, "before").alias("gained"),
        array_except("before", new_stack).alias("lost"),
    )


def label_changes(retagged: DataFrame) -> DataFrame:
    """Count the retagged postings that ``gained`` and ``lost`` each ``label``."""
    changes = retagged.withColumn("label", explode(concat("gained", "lost")))
    counts = (
        count_if(array_contains(column, col("label"))).alias(column)
        for column in ("gained", "lost")
    )
    return changes.groupBy("label").agg(*counts)


def reconcile_dates(master: DataFrame, archived: DataFrame) -> DataFrame:
    """Return the widest date range across both tables, ``archived_runs`` and a ``status`` for each link in either.

    The archive is incomplete, so a stored date range is never narrowed.
    """
    runs = (
        drop_missing_links(archived).select("link", "extracted_at").dropna().distinct()
    )
    day = col("extracted_at").cast("date")
    observed = runs.groupBy("link").agg(
        F.min(day).alias("first"), F.max(day).alias("last"), count("*").alias("runs")
    )
    stored = drop_missing_links(master).select(
        "link", "first_seen", "last_seen", lit(True).alias("is_stored")
    )

    first_seen = least("first_seen", "first")
    last_seen = greatest("last_seen", "last")
    status = (
        when(col("is_stored").isNull(), MISSING)
        .when(col("runs").isNull(), UNARCHIVED)
        .when(
            (first_seen == col("first_seen")) & (last_seen == col("last_seen")),
            CONFIRMED,
        )
        .otherwise(REPAIRED)
    )
    return stored.join(observed, "link", "full").select(
        "link",
        first_seen.alias("first_seen"),
        last_seen.alias("last_seen"),
        coalesce("runs", lit(0)).alias("archived_runs"),
        status.alias("status"),
    )


def apply_corrections(
    master: DataFrame, corrections: DataFrame, *fields: str
) -> DataFrame:
    """Update ``fields`` with non-null values from ``corrections``, which must have at most one row per link."""
    corrected = master.join(
        corrections.select("link", struct(*fields).alias("new")), "link", "left"
    )
    return corrected.withColumns(
        {name: coalesce(f"new.{name}", name) for name in fields}
    ).drop("new")
