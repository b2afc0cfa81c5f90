"""The master table (posting history): one row per link, with its first-seen and last-seen dates."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from vacancylens import schemas
from vacancylens.operators.relational import MAX_BROADCAST_ROWS, keep_first
from vacancylens.sources import keyed
from vacancylens.sources.json_lines import read_json_lines, write_json_lines
from vacancylens.sources.keyed import KeySet, Partition
from vacancylens.sources.large_document import CorruptDocumentError, read_large_document
from vacancylens.sources.scratch import materialize_observed
from vacancylens.sources.snapshots import DEFAULT_SOURCE
from vacancylens.sources.tables import empty_table, read_parquet
from vacancylens.sources.versions import VersionedFolder

OPEN, DORMANT, PATCH = "open", "dormant", "patch"


class CorruptMasterError(RuntimeError):
    """Raised when the location contains data that is not a valid master table."""


def _manifest(source: str, total_jobs: int) -> dict:
    return {
        "source": source,
        "last_updated_at": datetime.now(UTC).isoformat(),
        "total_jobs": total_jobs,
    }


def _classify_activity(latest_date: date | None) -> Column:
    return when(col("last_seen") == lit(latest_date), OPEN).otherwise(DORMANT)


def _with_version_field(schema: StructType) -> StructType:
    return schemas.build_struct(schema, written_in=schemas.INT)


def _get_latest_per_link(records: DataFrame) -> DataFrame:
    return keep_first(records, ["link"], [desc("written_in")]).drop("written_in")


def _apply_patches(
    records: DataFrame, patches: DataFrame, max_patch_rows: int
) -> DataFrame:
    """Upsert the latest patch row for each link into ``records``.

    ``max_patch_rows`` is an upper bound on the patch row count and determines the join hint, because
    Spark underestimates the size of the patches and would broadcast even millions of links.
    """
    links = patches if max_patch_rows <= MAX_BROADCAST_ROWS else patches.hint("merge")
    return records.join(links, "link", "left_anti").unionByName(
        _get_latest_per_link(patches)
    )


class _PendingRecords(NamedTuple):
    """Records staged for a merge: one per link, each labeled with its partition ``kind``."""

    records: DataFrame
    rows: int
    most_dormant: int
    new_links: int


class MasterStore:
    """Versioned store for the master table at ``location``.

    Until the first version is published, reads fall back to a plain Parquet table at ``location``,
    then to the one at ``seed``, then to an empty table. Corrupt data is never treated as empty.

    Records are hash-partitioned by link, with *open* postings (seen in the latest run) stored
    separately from *dormant* ones. A merge rewrites only partitions with a significant fraction of
    stale records. The few remaining updates, such as postings that reappear, are written to a
    *patch*, which overrides the base partitions on read.
    """

    partition_rows = 1_000_000
    # Approximate maximum number of records that one task sorts and writes.
    file_rows = 250_000
    # A partition is rewritten once this fraction of its records is stale.
    stale_share = 0.1
    max_patches = 16

    def __init__(self, spark: SparkSession, location: str, seed: str | None = None):
        self._spark = spark
        self._seed = seed
        self._versions = VersionedFolder(spark, location)

    def exists(self) -> bool:
        return (
            bool(self._versions.current or self._seed)
            or self._versions.holds_plain_files()
        )

    def source(self) -> str:
        """Return the job board recorded in the current manifest."""
        return self.manifest().get("source", DEFAULT_SOURCE)

    def manifest(self) -> dict:
        """Return the current version's metadata, including its source, update time and row count."""
        return dict(self._versions.current.facts)

    def edition(self) -> dict | None:
        """Return the current lineage ID and version, or None for a plain table, whose changes are untracked."""
        current = self._versions.current
        return (
            {"lineage": current.facts["lineage"], "version": current.number}
            if current
            else None
        )

    def changed_since(self, edition: dict | None) -> DataFrame | None:
        """Return the records written after ``edition``, or None if the table has since been overwritten."""
        if not edition or edition["lineage"] != self.manifest().get("lineage"):
            return None
        records = keyed.read_partitions(
            self._spark, self.partitions(), _with_version_field(schemas.MASTER)
        )
        return records.filter(col("written_in") > edition["version"]).drop("written_in")

    def partitions(self, *kinds: str) -> list[Partition]:
        """Return the published partitions, optionally filtered by kind."""
        all_partitions = map(Partition.at, self._versions.current.folders)
        return [
            partition
            for partition in all_partitions
            if partition.kind in kinds or not kinds
        ]

    def read(self, schema: StructType = schemas.MASTER) -> DataFrame:
        """Read the current table. Columns of ``schema`` beyond the 26 master fields are null if not stored."""
        if not self._versions.current:
            return self._plain(schema)
        records = keyed.read_partitions(
            self._spark, self.partitions(OPEN, DORMANT), schema
        )
        if not self.partitions(PATCH):
            return records
        patches = self._patches(schema)
        return _apply_patches(records, patches, patches.count())

    def read_tracked(self) -> DataFrame:
        """Read the current table with its tracking columns. Used by every job that republishes it."""
        return self.read(schemas.TRACKED_MASTER)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current tracked record for each ``link`` in ``keys_df``.

        The result may include other rows; join on ``link`` to filter them out.
        """
        if not self._versions.current:
            return self.read_tracked()
        links = KeySet(keyed.with_key_hash(keys_df, "link"))
        schema = schemas.TRACKED_MASTER
        records = links.lookup(self.partitions(OPEN, DORMANT), schema)
        patches = self.partitions(PATCH)
        max_patch_rows = links.size * len({patch.write for patch in patches})
        return (
            _apply_patches(
                records,
                links.lookup(patches, _with_version_field(schema)),
                max_patch_rows,
            )
            if patches
            else records
        )

    def publish(
        self, master: DataFrame, source: str = DEFAULT_SOURCE, **metadata: Any
    ) -> None:
        """Overwrite the entire table. ``master`` may be derived from ``read()``."""
        counts_by_date = dict(master.groupBy("last_seen").count().collect())
        total_jobs = sum(counts_by_date.values())
        latest_date = max(filter(None, counts_by_date), default=None)
        num_open = counts_by_date[latest_date] if latest_date else 0
        new_partitions = self._write(
            master,
            _classify_activity(latest_date),
            {OPEN: num_open, DORMANT: total_jobs - num_open},
        )
        self._publish(
            new_partitions, source, total_jobs, lineage=uuid.uuid4().hex, **metadata
        )

    def merge(
        self, updates_df: DataFrame, inserts_df: DataFrame, source: str = DEFAULT_SOURCE
    ) -> None:
        """Merge tracked records for existing links (``updates_df``) and new ones (``inserts_df``).

        Existing patches are compacted as part of the merge. The first merge into a plain table rewrites
        all of it in the partitioned layout and drops its rows without a link.
        """
        pending = self._pending(updates_df, inserts_df)
        if self._versions.current:
            records, stale_partitions, num_patch_rows = self._supersede(
                pending.records, pending.rows
            )
            existing_df = keyed.read_partitions(
                self._spark, list(stale_partitions), schemas.TRACKED_MASTER
            )
            total_jobs = self._total()
            num_unchanged = sum(stale_partitions.values())
        else:
            records, stale_partitions, num_patch_rows = pending.records, {}, 0
            existing_df = self.read_tracked().filter(col("link") != "")
            total_jobs = num_unchanged = existing_df.count()

        unchanged_df = existing_df.join(
            pending.records, "link", "left_anti"
        ).withColumn("kind", lit(DORMANT))
        row_counts = {
            OPEN: pending.rows,
            DORMANT: pending.most_dormant + num_unchanged,
            PATCH: num_patch_rows,
        }
        new_partitions = self._write(
            records.unionByName(unchanged_df), col("kind"), row_counts
        )
        retained_partitions = [
            partition
            for partition in self.partitions(OPEN, DORMANT)
            if partition not in stale_partitions
        ]
        self._publish(
            retained_partitions + new_partitions, source, total_jobs + pending.new_links
        )

    def upsert(
        self,
        records: DataFrame,
        links: int,
        new_links: int,
        source: str = DEFAULT_SOURCE,
    ) -> None:
        """Upsert tracked records for at most ``links`` links into a published table by appending a patch.

        Nothing else is written until the patch count exceeds ``max_patches``, which triggers compaction.
        """
        new_partitions = self._write(records, lit(PATCH), {PATCH: links})
        self._publish(
            self.partitions() + new_partitions, source, self._total() + new_links
        )
        if len({patch.write for patch in self.partitions(PATCH)}) > self.max_patches:
            empty_df = empty_table(self._spark, schemas.TRACKED_MASTER)
            self.merge(empty_df, empty_df, source)

    def _pending(self, updates_df: DataFrame, inserts_df: DataFrame) -> _PendingRecords:
        """Materialize the incoming records and the patch records they do not supersede, observing row counts."""
        aggregates = {"rows": count("*"), "days": collect_set("last_seen")}
        incoming_df = updates_df.withColumn("is_new", lit(False)).unionByName(
            inserts_df.withColumn("is_new", lit(True))
        )
        incoming_df, incoming_metrics = materialize_observed(
            incoming_df, "records", new=count_if("is_new"), **aggregates
        )
        records = incoming_df.drop("is_new")
        patch_metrics = {"rows": 0, "days": []}
        if self.partitions(PATCH):
            retained_patches = _get_latest_per_link(
                self._patches(schemas.TRACKED_MASTER).join(records, "link", "left_anti")
            )
            retained_patches, patch_metrics = materialize_observed(
                retained_patches, "records", **aggregates
            )
            records = records.unionByName(retained_patches)

        kind = _classify_activity(
            max(incoming_metrics["days"] or patch_metrics["days"], default=None)
        )
        max_dormant_rows = patch_metrics["rows"] + (
            incoming_metrics["rows"] if len(incoming_metrics["days"]) > 1 else 0
        )
        return _PendingRecords(
            records.withColumn("kind", kind),
            incoming_metrics["rows"] + patch_metrics["rows"],
            max_dormant_rows,
            incoming_metrics["new"],
        )

    def _supersede(
        self, changes_df: DataFrame, num_changes: int
    ) -> tuple[DataFrame, dict[Partition, int], int]:
        """Select the partitions to rewrite, and label the changed records that must go to a patch.

        Return the labeled records, the unchanged row count of each partition to rewrite, and the
        number of patch rows.
        """
        hashed_df = keyed.with_key_hash(changes_df, "link")
        matches = KeySet(hashed_df).locate(self.partitions(OPEN, DORMANT))
        match_counts = matches.counts
        row_counts = keyed.get_partition_row_counts(self._spark, list(matches.counts))
        stale_partitions = {
            part: num_rows - match_counts[part]
            for part, num_rows in row_counts.items()
            if match_counts[part] >= self.stale_share * num_rows
        }
        retained_partitions = [
            part for part in match_counts if part not in stale_partitions
        ]
        if (
            not stale_partitions
            and num_changes < self.stale_share * self.partition_rows
        ):
            return (
                changes_df.withColumn("kind", lit(PATCH)),
                stale_partitions,
                num_changes,
            )
        patch_hashes = matches.hashes_in(retained_partitions).withColumn(
            "overrides", lit(PATCH)
        )
        num_patch_rows = sum(map(match_counts.get, retained_partitions))
        labeled_df = hashed_df.join(
            (
                broadcast(patch_hashes)
                if num_patch_rows <= keyed.MAX_BROADCAST_KEYS
                else patch_hashes
            ),
            keyed.HASH,
            "left",
        )
        return (
            labeled_df.withColumn("kind", coalesce("overrides", "kind")).select(
                *changes_df.columns
            ),
            stale_partitions,
            num_patch_rows,
        )

    def _total(self) -> int:
        return self.manifest()["total_jobs"]

    def _patches(self, schema: StructType) -> DataFrame:
        return keyed.read_partitions(
            self._spark, self.partitions(PATCH), _with_version_field(schema)
        )

    def _plain(self, schema: StructType) -> DataFrame:
        path = (
            str(self._versions.root)
            if self._versions.holds_plain_files()
            else self._seed
        )
        if path is None:
            return empty_table(self._spark, schema)
        stored_columns = {
            name.lower() for name in self._spark.read.parquet(path).columns
        }
        if missing_columns := [
            name for name in schemas.MASTER.names if name not in stored_columns
        ]:
            raise CorruptMasterError(
                f"{path} lacks the columns {', '.join(missing_columns)}"
            )
        return read_parquet(self._spark, path, schema)

    def _stamped(self, records: DataFrame) -> DataFrame:
        return records.withColumn("written_in", lit(self._versions.current.number + 1))

    def _write(
        self, records: DataFrame, kind: Column, row_counts: Mapping[str, int]
    ) -> list[Partition]:
        bucket_counts = {
            name: keyed.compute_num_buckets(num_rows, self.partition_rows)
            for name, num_rows in row_counts.items()
        }
        file_counts = {
            name: keyed.compute_num_buckets(
                num_rows // bucket_counts[name], self.file_rows
            )
            for name, num_rows in row_counts.items()
        }
        output_df = self._stamped(records).withColumn("kind", kind)
        return keyed.write_partitions(
            output_df,
            "link",
            bucket_counts,
            self._versions.new_folder(),
            files=file_counts,
        )

    def _publish(
        self,
        partitions: Sequence[Partition],
        source: str,
        total_jobs: int,
        **metadata: Any,
    ) -> None:
        metadata = {
            "lineage": self.manifest().get("lineage", uuid.uuid4().hex),
            **_manifest(source, total_jobs),
            **metadata,
        }
        self._versions.publish(
            [partition.folder for partition in partitions], **metadata
        )


def open_existing_master(
    spark: SparkSession, location: str, seed: str | None = None
) -> MasterStore:
    """Open the store, failing if it does not exist so that a mistyped path cannot publish empty tables."""
    store = MasterStore(spark, location, seed)
    if not store.exists():
        raise FileNotFoundError(f"there is no history at {location}")
    return store


def read_existing_master(spark: SparkSession, location: str) -> DataFrame:
    return open_existing_master(spark, location).read()


def export_master(
    master: DataFrame, location: str, source: str = DEFAULT_SOURCE
) -> None:
    """Publish the master table as JSON Lines for loading into a warehouse."""
    versions = VersionedFolder(master.sparkSession, location)
    observation = Observation()
    folder = versions.new_folder()
    write_json_lines(
        master.selectExpr(*schemas.MASTER.names).observe(
            observation, count("*").alias("rows")
        ),
        folder,
    )
    versions.publish([folder], **_manifest(source, observation.get["rows"]))


class HistoryDocument(NamedTuple):
    """A parsed single-document history: its jobs, each with a ``position``, and its declared metadata."""

    jobs: DataFrame
    source: str | None
    declared_jobs: int | None


def read_history_document(spark: SparkSession, path: str) -> HistoryDocument:
    """Read a JSON file of any size containing one object with a ``jobs`` array and optional ``metadata``."""
    try:
        elements = read_large_document(spark, path, schemas.MASTER_DOCUMENT)
    except CorruptDocumentError as error:
        raise CorruptMasterError(f"{path} is no history document: {error}") from error

    def last_non_null(name: str) -> Column:
        return max_by(
            f"metadata.{name}",
            when(col(f"metadata.{name}").isNotNull(), col("position")),
        )

    num_job_arrays, *metadata_values = elements.agg(
        count("jobs.link"),
        last_non_null("source"),
        last_non_null("total_jobs").try_cast("long"),
    ).first()
    if not num_job_arrays:
        raise CorruptMasterError(f"{path} has no jobs array")
    return HistoryDocument(
        elements.select("position", inline("jobs")), *metadata_values
    )


def import_master(spark: SparkSession, location: str) -> DataFrame:
    """Read a master table from an export, a folder of JSON Lines files, or a single JSON document.

    Corrupt JSON fails the job that reads it.
    """
    versions = VersionedFolder(spark, location)
    if versions.root.is_file():
        return read_history_document(spark, location).jobs.drop("position")
    records = read_json_lines(
        spark, versions.current.folders or [location], schemas.MASTER
    )
    missing_link_error = raise_error(
        f"{location} holds a line that is no history record"
    )
    return records.withColumn("link", coalesce("link", missing_link_error))
