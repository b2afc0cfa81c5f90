"""Incrementally update the history from snapshots, tolerating out-of-order and duplicate delivery."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from vacancylens import schemas
from vacancylens.operators.enrichment import enrich_postings
from vacancylens.operators.history import (
    UPDATABLE_COLUMNS,
    drop_missing_links,
    group_by_link,
)
from vacancylens.sources.master import MasterStore
from vacancylens.sources.pages import PageStore
from vacancylens.sources.scratch import materialize, materialize_observed, scratch_scope
from vacancylens.streaming.runtime import start_stream
from vacancylens.vocabulary import DEFAULT_VOCABULARY, Phrase


def summarize_arrivals(sightings: DataFrame) -> DataFrame:
    """Return one row per link with its ``first`` sighting and a ``seen`` summary for updating the history."""
    order_columns = schemas.SIGHTING_ORDER.names

    def latest_non_empty(name: str) -> Column:
        sighting = struct(
            struct(*order_columns).alias("set_by"), col(name).alias("value")
        )
        return F.max(when(col(name) != "", sighting)).alias(name)

    day = col("extracted_at").cast("date")
    summary = struct(
        F.min(day).alias("first"),
        F.max(day).alias("last"),
        *map(latest_non_empty, UPDATABLE_COLUMNS),
    )
    first_sighting = min_by(
        struct(*schemas.SNAPSHOT.names), struct("extracted_at", bitwise_not("row_id"))
    )
    return (
        group_by_link(drop_missing_links(sightings))
        .agg(first_sighting.alias("first"), summary.alias("seen"))
        .drop("link_hash")
    )


def apply_sighting_summary(records: DataFrame) -> DataFrame:
    """Apply each tracked record's ``seen`` summary and return only the records that changed.

    Every update is a minimum or a maximum, so the merge is idempotent and order-independent.
    """
    updates = {
        "first_seen": least(
            "first_seen", when(col("first_seen_is_sighted"), col("seen.first"))
        ),
        "last_seen": greatest("last_seen", "seen.last"),
    }
    for name, set_by in schemas.SET_BY_COLUMNS.items():
        sighting = col(f"seen.{name}")
        updates[set_by] = greatest(set_by, sighting["set_by"])
        updates[name] = when(
            updates[set_by] == sighting["set_by"], sighting["value"]
        ).otherwise(col(name))
    has_changed = struct(*updates) != struct(
        *(value.alias(name) for name, value in updates.items())
    )
    return (
        records.filter(has_changed)
        .withColumns(updates)
        .selectExpr(*schemas.TRACKED_MASTER.names)
    )


def _build_new_records(
    new_links: DataFrame, pages: PageStore, vocabulary: Sequence[Phrase]
) -> DataFrame:
    """Build enriched records for new links, with nulls in the columns that ``apply_sighting_summary`` fills."""
    unset_columns = ("last_seen", *UPDATABLE_COLUMNS, *schemas.SET_BY_COLUMNS.values())
    typed_nulls = {
        name: lit(None).cast(schemas.TRACKED_MASTER[name].dataType)
        for name in unset_columns
    }
    records = enrich_postings(
        new_links.select("first.*", "seen"), pages, vocabulary, keep=["seen"]
    )
    return records.withColumns({"first_seen_is_sighted": lit(True), **typed_nulls})


class LiveHistory:
    """Publishes a new version of the history at ``location`` after every batch of sightings.

    A batch reads only the partitions that contain its links, and writes only new or changed
    records. If ``pages`` points to a ``PageStore``, only the pages for new links are read.
    The history never expires and serves as the job's state, so there is no watermark or state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        pages: str,
        vocabulary: Sequence[Phrase] = DEFAULT_VOCABULARY,
        seed: str | None = None,
    ):
        self._spark = spark
        self._location = location
        self._pages = pages
        self._vocabulary = vocabulary
        self._seed = seed

    def start(
        self, sightings: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of sightings."""
        return start_stream(sightings, self._merge, self._location, interval)

    def read(self) -> DataFrame:
        """Return the latest published version of the history."""
        return MasterStore(self._spark, self._location, self._seed).read()

    def _merge(self, sightings: DataFrame, batch_id: int) -> None:
        store = MasterStore(self._spark, self._location, self._seed)
        if not store.manifest():
            store.publish(drop_missing_links(store.read_tracked()))
        with scratch_scope():
            summaries = materialize(summarize_arrivals(sightings), "arrivals")
            stored = store.lookup(summaries).select("link", struct("*").alias("stored"))
            is_new = col("stored.link").isNull()
            links, metrics = materialize_observed(
                summaries.join(stored, "link", "left"),
                "links",
                links=count("*"),
                new_links=count_if(is_new),
            )
            patch = apply_sighting_summary(
                links.filter(~is_new).select("stored.*", "seen")
            )
            if metrics["new_links"]:
                pages = PageStore(self._spark, self._pages)
                patch = patch.unionByName(
                    apply_sighting_summary(
                        _build_new_records(
                            links.filter(is_new), pages, self._vocabulary
                        )
                    )
                )
            store.upsert(patch, **metrics, source=store.source())
