"""Readers for the input tables, using explicit schemas."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from vacancylens import schemas
from vacancylens.sources.filesystem import Location
from vacancylens.vocabulary import Phrase

# The vocabulary is serialized with every task, so a larger table is treated as an error.
MAX_PHRASES = 200_000

# A sequence of phrases, or the path to a phrase table.
Vocabulary = Sequence[Phrase] | str


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer eliminate joins against it."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def read_parquet(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet with an explicit schema. Return an empty DataFrame if there are no paths."""
    paths = [paths] if isinstance(paths, str) else paths
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, for tables that are expensive to process per byte.

    Text compresses so well that a few file splits can take minutes to parse. A table that already
    has at least one split per core is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def read_search_responses(spark: SparkSession, path: str) -> DataFrame:
    return ensure_min_partitions(read_parquet(spark, path, schemas.SEARCH_RESPONSES))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    return ensure_min_partitions(read_parquet(spark, path, schemas.PAGES))


def read_vocabulary(spark: SparkSession, path: str) -> list[Phrase]:
    """Load the user-maintained tagging vocabulary."""
    rows = read_parquet(spark, path, schemas.PHRASES).limit(MAX_PHRASES + 1).collect()
    if len(rows) > MAX_PHRASES:
        raise ValueError(f"{path} has more than {MAX_PHRASES} phrases")
    return sorted({Phrase(*row) for row in rows})


def load_vocabulary(spark: SparkSession, vocabulary: Vocabulary) -> Sequence[Phrase]:
    return (
        read_vocabulary(spark, vocabulary)
        if isinstance(vocabulary, str)
        else vocabulary
    )


@dataclass(frozen=True)
class InputTables:
    """A folder that holds each input table as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def master_path(self) -> str | None:
        """Return the path of the master table that seeds a merge, or None before the first merge."""
        path = self.path("job_master")
        return path if Location(self.spark, path).exists() else None

    def search_responses(self) -> DataFrame:
        return read_search_responses(self.spark, self.path("search_responses"))

    def snapshot_files(self) -> DataFrame:
        return ensure_min_partitions(
            read_parquet(
                self.spark, self.path("snapshot_files"), schemas.SNAPSHOT_FILES
            )
        )

    def sightings(self) -> DataFrame:
        return read_parquet(self.spark, self.path("job_snapshots"), schemas.SIGHTINGS)

    def pages(self) -> DataFrame:
        return read_pages(self.spark, self.path("job_pages"))

    def master(self) -> DataFrame:
        return read_parquet(self.spark, self.path("job_master"), schemas.MASTER)

    def partner_postings(self) -> DataFrame:
        return read_parquet(
            self.spark, self.path("partner_postings"), schemas.PARTNER_POSTINGS
        )

    def unchecked_loads(self) -> DataFrame:
        return read_parquet(
            self.spark, self.path("staged_jobs"), schemas.UNCHECKED_LOADS
        )

    def vocabulary(self) -> list[Phrase]:
        return read_vocabulary(self.spark, self.path("keyword_phrases"))
