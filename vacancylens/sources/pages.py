"""Web page storage, partitioned so that a job reads only the pages it requests."""

from itertools import chain, groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length, xxhash64

from vacancylens import schemas
from vacancylens.operators.relational import keep_first
from vacancylens.sources.keyed import (
    KeySet,
    Partition,
    read_partitions,
    compute_num_buckets,
    with_key_hash,
    write_partitions,
)
from vacancylens.sources.scratch import materialize_observed
from vacancylens.sources.tables import read_pages
from vacancylens.sources.versions import VersionedFolder

_FRAME_KEY_COLUMNS = ["url", "frame_index"]


def _total_bytes() -> Column:
    return F.sum(
        sum(
            coalesce(octet_length(name), lit(0)).cast("long")
            for name in ("url", "html", "text")
        )
    )


class PageStore:
    """Store for the pages at ``location``, either hash-partitioned by URL or in a plain Parquet table.

    Each ``add`` writes its own partitions. This colocates the pages of a day's new postings, so
    looking them up reads only the key hashes of older pages. A plain table always needs a full scan.
    A missing location is an error unless ``missing_ok``, since every posting would appear untagged.
    """

    partition_bytes = 512 << 20
    # Frames are large, so keep this small to limit read amplification on lookups.
    run_frames = 100

    def __init__(self, spark: SparkSession, location: str, missing_ok: bool = False):
        self._spark = spark
        self._versions = VersionedFolder(spark, location)
        is_plain = not self._versions.current and (
            not missing_ok or self._versions.holds_plain_files()
        )
        self._plain = read_pages(spark, location) if is_plain else None

    def partitions(self) -> list[Partition]:
        return [Partition.at(folder) for folder in self._versions.current.folders]

    def read(self) -> DataFrame:
        """Read all stored frames."""
        return (
            read_partitions(self._spark, self.partitions(), schemas.PAGES)
            if self._plain is None
            else self._plain
        )

    def holding(self, keys_df: DataFrame) -> DataFrame:
        """Return all frames for each ``url`` in ``keys_df``. The result may include other frames."""
        if self._plain is not None or not self.partitions():
            return self.read()
        frames = KeySet(with_key_hash(keys_df, "url")).lookup(
            self.partitions(), schemas.PAGES
        )
        parallelism = self._spark.sparkContext.defaultParallelism
        # Parsing markup is expensive per byte, so repartition when there are fewer files than cores.
        return (
            frames.repartition(parallelism)
            if len(frames.inputFiles()) < parallelism
            else frames
        )

    def add(self, fetched_df: DataFrame) -> int:
        """Deduplicate and append the frames that are not already stored, and return the number added."""
        if self._plain is not None:
            raise ValueError(
                f"{self._versions.root} is a plain table; add its pages to a new location"
            )
        frames = fetched_df.selectExpr(*schemas.PAGES.names).dropna(
            subset=_FRAME_KEY_COLUMNS
        )
        unmatched_df = frames.join(
            self.holding(frames).select(*_FRAME_KEY_COLUMNS),
            _FRAME_KEY_COLUMNS,
            "left_anti",
        )
        new_frames, metrics = materialize_observed(
            keep_first(unmatched_df, _FRAME_KEY_COLUMNS, [xxhash64("html", "text")]),
            "pages",
            frames=count("*"),
            size=_total_bytes(),
        )
        if metrics["frames"] or not self._versions.current:
            self._publish(
                self.partitions() + self._write(new_frames, metrics["size"]),
                metrics["frames"],
            )
        return metrics["frames"]

    def compact(self, keep_recent: int = 1) -> None:
        """Compact all appended batches into one, except the latest ``keep_recent``, which the next merge reads.

        A lookup opens one file per batch and URL, so it slows down as daily batches accumulate.
        This is a no-op if there are fewer than two batches to compact.
        """
        batches = [
            list(group) for _, group in groupby(self.partitions(), attrgetter("write"))
        ]
        if len(batches) - keep_recent < 2:
            return
        old_partitions = list(
            chain.from_iterable(batches[: len(batches) - keep_recent])
        )
        frames = read_partitions(self._spark, old_partitions, schemas.PAGES)
        self._publish(
            self._write(frames, frames.agg(_total_bytes()).first()[0])
            + self.partitions()[len(old_partitions) :]
        )

    def _write(self, frames: DataFrame, size_bytes: int | None) -> list[Partition]:
        bucket_counts = {
            "pages": compute_num_buckets(size_bytes or 0, self.partition_bytes)
        }
        folder = self._versions.new_folder()
        return write_partitions(
            frames.withColumn("kind", lit("pages")),
            "url",
            bucket_counts,
            folder,
            self.run_frames,
        )

    def _publish(self, partitions: list[Partition], num_new_frames: int = 0) -> None:
        total_frames = self._versions.current.facts.get("frames", 0) + num_new_frames
        self._versions.publish(
            [partition.folder for partition in partitions], frames=total_frames
        )


Pages = DataFrame | PageStore


def lookup_frames(keys_df: DataFrame, pages: Pages) -> DataFrame:
    """Return all frames for each ``url`` in ``keys_df``, pruning others where the layout of ``pages`` allows."""
    return pages.holding(keys_df) if isinstance(pages, PageStore) else pages
