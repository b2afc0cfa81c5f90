"""Streaming sink tables that commit each batch exactly once, writing only that batch's rows."""

from collections.abc import Collection, Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from vacancylens.operators.relational import keep_first
from vacancylens.schemas import LONG, build_struct
from vacancylens.sources.snapshots import (
    CHANGES_FORMAT,
    get_latest_changes,
    filter_run_folders,
    parse_run_name,
    write_by_run,
)
from vacancylens.sources.tables import read_parquet
from vacancylens.sources.versions import VersionedFolder


class AppendOnlyTable:
    """An append-only table. Its manifest records the last committed batch ID, so retries are idempotent.

    Once there are more than ``max_folders`` batch folders, they are compacted into one.
    """

    max_folders = 30
    facts: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.location = location
        self._spark = spark
        self._schema = schema

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._content(self._versions().current.folders)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Commit one batch. Can be passed directly to ``foreachBatch``."""
        versions = self._versions()
        last_batch_id = versions.current.facts.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(f"{self.location} is ahead of its checkpoint")
        if batch_id == last_batch_id:
            # Spark retries a batch missing from its commit log, and saves its state only if it is executed.
            df.write.format("noop").mode("append").save()
            return
        folders = [
            *versions.current.folders,
            *self._write(df, versions.new_folder(), batch_id),
        ]
        versions.publish(
            self._compact(folders, versions, batch_id), batch_id=batch_id, **self.facts
        )

    def _compact(
        self, folders: list[str], versions: VersionedFolder, batch_id: int
    ) -> list[str]:
        if len(folders) <= self.max_folders:
            return folders
        return self._write(self._content(folders), versions.new_folder(), batch_id)

    def _versions(self) -> VersionedFolder:
        return VersionedFolder(self._spark, self.location)

    def _content(self, folders: Sequence[str]) -> DataFrame:
        return read_parquet(self._spark, folders, self._schema)

    def _write(self, df: DataFrame, folder: str, batch_id: int) -> list[str]:
        df.selectExpr(*self._schema.names).write.parquet(folder)
        return [folder]


class RunLog(AppendOnlyTable):
    """An append-only table partitioned by run (``extracted_at``). Each run is compacted separately."""

    def read_runs(self, runs: Collection[str]) -> DataFrame:
        """Read the given runs without listing or opening files from other runs."""
        return self._content(filter_run_folders(self._versions().current.folders, runs))

    def _write(self, df: DataFrame, folder: str, batch_id: int) -> list[str]:
        return write_by_run(df.selectExpr(*self._schema.names), folder)

    def _compact(
        self, folders: list[str], versions: VersionedFolder, batch_id: int
    ) -> list[str]:
        compacted = []
        for _, run_folders in groupby(
            sorted(folders, key=parse_run_name), parse_run_name
        ):
            compacted += super()._compact(list(run_folders), versions, batch_id)
        return compacted


class SnapshotChanges(RunLog):
    """A changelog of postings keyed by run and link. Each row replaces or withdraws those from earlier batches."""

    facts = {"format": CHANGES_FORMAT}

    def _content(self, folders: Sequence[str]) -> DataFrame:
        return get_latest_changes(super()._content(folders))


class CounterTable(AppendOnlyTable):
    """Running totals per key. Each batch appends its increments, and keys with all-zero totals are dropped."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key_schema: StructType,
        count_columns: Sequence[str],
    ):
        super().__init__(
            spark,
            location,
            build_struct(key_schema, **dict.fromkeys(count_columns, LONG)),
        )
        self._keys = key_schema.names
        self._counts = count_columns

    def _total(self, df: DataFrame) -> DataFrame:
        totals = df.groupBy(*self._keys).agg(
            *(F.sum(name).alias(name) for name in self._counts)
        )
        return totals.filter(" OR ".join(f"{name} != 0" for name in self._counts))

    def _content(self, folders: Sequence[str]) -> DataFrame:
        return self._total(super()._content(folders))

    def _write(self, df: DataFrame, folder: str, batch_id: int) -> list[str]:
        return super()._write(self._total(df), folder, batch_id)


class UpsertTable(AppendOnlyTable):
    """A table with one row per key, deduplicated on read by keeping the row from the latest batch."""

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, key: str
    ):
        super().__init__(spark, location, build_struct(schema, batch_id=LONG))
        self._key = key

    def _content(self, folders: Sequence[str]) -> DataFrame:
        df = super()._content(folders)
        return keep_first(df, [self._key], [desc("batch_id")]).drop("batch_id")

    def _write(self, df: DataFrame, folder: str, batch_id: int) -> list[str]:
        with_batch_id = df.withColumn("batch_id", lit(batch_id).cast("long"))
        return super()._write(with_batch_id, folder, batch_id)
