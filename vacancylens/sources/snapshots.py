"""The raw layer: a snapshot of the postings from each collector run, stored in one folder per run."""

import posixpath
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct

from vacancylens import schemas
from vacancylens.functions.values import format_run_name
from vacancylens.operators.relational import keep_first
from vacancylens.sources.filesystem import Location
from vacancylens.sources.json_lines import read_json_lines, write_json_lines
from vacancylens.sources.tables import empty_table, read_parquet
from vacancylens.sources.versions import VersionedFolder

DEFAULT_SOURCE = "jobs.example"
RUN_MANIFEST = "_manifest.json"
CHANGES_FORMAT = "changes"


def parse_run_name(folder: str) -> str:
    """Extract the run name from a partition folder path."""
    return posixpath.basename(folder).removeprefix("run=")


def _list_run_folders(spark: SparkSession, parent: str) -> list[str]:
    return [f"{parent}/{name}" for name in Location(spark, parent).children()]


def filter_run_folders(
    folders: Iterable[str], runs: Collection[str] | None
) -> list[str]:
    """Return the folders of the given runs, or all folders if ``runs`` is None."""
    return [
        folder for folder in folders if runs is None or parse_run_name(folder) in runs
    ]


def write_by_run(df: DataFrame, folder: str) -> list[str]:
    """Write Parquet partitioned by ``extracted_at``, and return the folder of each run."""
    df.withColumn("run", format_run_name("extracted_at")).write.partitionBy(
        "run"
    ).parquet(folder)
    return _list_run_folders(df.sparkSession, folder)


class SnapshotStore:
    """Store for JSON Lines snapshots, each with a manifest of its source, extraction time and row count."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, location)

    def runs(self) -> dict[str, str]:
        """Return a mapping of run name to folder, oldest first."""
        return {
            parse_run_name(folder): folder for folder in self._versions.current.folders
        }

    def manifest(self, run: str) -> dict:
        """Return a run's ``source``, ``extracted_at`` and ``total_jobs``."""
        return (Location(self._spark, self.runs()[run]) / RUN_MANIFEST).read_json()

    def read(self, runs: Collection[str] | None = None) -> DataFrame:
        """Read the postings of the given runs, or of all runs by default."""
        return read_json_lines(
            self._spark,
            filter_run_folders(self.runs().values(), runs),
            schemas.SNAPSHOT,
        )

    def sightings(self, runs: Collection[str] | None = None) -> DataFrame:
        """Read the postings as sightings. Links are unique within a run here, so ``row_id`` can be constant."""
        return self.read(runs).withColumn("row_id", lit(0))

    def write(
        self,
        snapshots: DataFrame,
        source: str = DEFAULT_SOURCE,
        replacing: Collection[str] = (),
    ) -> list[str]:
        """Publish all runs in ``snapshots`` atomically, and return their names, oldest first.

        An existing run with the same name is overwritten. A run without rows writes nothing; list it
        in ``replacing`` to remove its previously published snapshot.
        """
        parent = self._versions.new_folder()
        output_df = snapshots.select(
            *schemas.SNAPSHOT.names, format_run_name("extracted_at").alias("run")
        )
        write_json_lines(output_df, parent, partition_by=["run"])

        written_runs = {
            parse_run_name(folder): folder
            for folder in _list_run_folders(self._spark, parent)
        }
        if written_runs:
            lines = self._spark.read.schema("value string, run string").text(parent)
            for run, total_jobs in lines.groupBy("run").count().collect():
                manifest = {
                    "source": source,
                    "extracted_at": run,
                    "total_jobs": total_jobs,
                }
                Location(
                    self._spark, f"{written_runs[run]}/{RUN_MANIFEST}"
                ).create_json(manifest)

        runs = {
            run: path for run, path in self.runs().items() if run not in replacing
        } | written_runs
        if runs != self.runs():
            self._versions.publish([runs[run] for run in sorted(runs)], format="json")
        return sorted(written_runs)


def write_raw_table(postings: DataFrame, location: str) -> None:
    """Publish postings extracted from snapshot documents, overwriting the entire table."""
    versions = VersionedFolder(postings.sparkSession, location)
    versions.publish(write_by_run(postings, versions.new_folder()))


def read_raw_table(
    spark: SparkSession, location: str, runs: Collection[str] | None = None
) -> DataFrame:
    """Read the postings loaded from snapshot documents, optionally filtered by run."""
    folders = VersionedFolder(spark, location).current.folders
    return read_parquet(
        spark, filter_run_folders(folders, runs), schemas.FILED_POSTINGS
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change from the latest micro-batch for each run and link."""
    return keep_first(changes, ["extracted_at", "link"], [desc("batch_id")])


def read_live_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Reconstruct the current snapshot postings from a stream's change log."""
    changes = read_parquet(
        spark,
        VersionedFolder(spark, location).current.folders,
        schemas.SNAPSHOT_CHANGES,
    )
    return (
        get_latest_changes(changes)
        .filter(~col("withdrawn"))
        .selectExpr(*schemas.SNAPSHOT.names)
    )


def read_sightings(
    spark: SparkSession, location: str, skip_old_runs: bool = False
) -> DataFrame:
    """Read any raw layer format as sightings, with ``row_id`` ordering the rows within a run.

    The location may be a plain Parquet table of sightings, a ``SnapshotStore``, a stream's live
    snapshots, or a table loaded from snapshot documents. A missing location yields an empty DataFrame.
    ``skip_old_runs`` allows the reader to skip all but the latest run where that avoids parsing them.
    """
    versions = VersionedFolder(spark, location)
    if not versions.current:
        if versions.holds_plain_files():
            return read_parquet(spark, location, schemas.SIGHTINGS)
        return empty_table(spark, schemas.SIGHTINGS)
    if versions.current.facts.get("format") == "json":
        store = SnapshotStore(spark, location)
        return store.sightings(list(store.runs())[-1:] if skip_old_runs else None)
    if versions.current.facts.get("format") == CHANGES_FORMAT:
        return read_live_snapshots(spark, location).withColumn("row_id", lit(0))
    timestamped_df = read_raw_table(spark, location).filter(
        col("extracted_at").isNotNull()
    )
    return timestamped_df.withColumn("row_id", struct("file_name", "position"))
