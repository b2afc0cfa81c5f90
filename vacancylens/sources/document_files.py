"""Read and write snapshot documents stored as files in a folder or as rows in an archive table."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substring_index,
    try_url_decode,
)

from vacancylens import schemas
from vacancylens.operators.relational import get_shuffle_partitions, union_all
from vacancylens.sources.filesystem import Location
from vacancylens.sources.scratch import materialize
from vacancylens.sources.tables import read_parquet, ensure_min_partitions

_WHOLE_FILE_READ_OPTIONS = {"wholetext": True, "recursiveFileLookup": True}


def _percent_decode(name: Column) -> Column:
    """Decode a percent-encoded name, leaving plus signs and invalidly encoded names unchanged."""
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)


def _decode_file_name(encoded_name: Column) -> Column:
    # Decode twice: Spark URI-encodes names on top of the encoding applied by unpack_archive.
    return _percent_decode(_percent_decode(encoded_name)).alias("file_name")


def _select_document_columns(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        _decode_file_name(col("_metadata.file_name")),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("landed_at"),
        col("value").alias("content"),
    )


def _to_arrow_uri(location: Location) -> str:
    return re.sub(r"^s3[an]:", "s3:", str(location).removeprefix("file:"))


def read_document_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively into one row per file, with ``file_name``, ``landed_at`` and ``content``."""
    return _select_document_columns(
        spark.read.text(folder, **_WHOLE_FILE_READ_OPTIONS)
    ).unionByName(find_empty_documents(spark, folder))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read documents from a folder, or from an archive table if ``path`` ends in ``.parquet``."""
    if path.endswith(".parquet"):
        return ensure_min_partitions(read_parquet(spark, path, schemas.SNAPSHOT_FILES))
    return read_document_folder(spark, path)


def stream_document_folder(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream files from a folder recursively. Empty files are skipped; see ``find_empty_documents``."""
    return _select_document_columns(
        spark.readStream.options(**options).text(folder, **_WHOLE_FILE_READ_OPTIONS)
    )


def find_empty_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with null content for each zero-byte file.

    Spark's readers skip these files, but audits need them to detect failed uploads. Tasks list
    the directory tree breadth-first and return only subfolders and empty files.
    """
    uri = _to_arrow_uri(Location(spark, folder))
    listing_schema = pa.schema(
        {
            "path": pa.string(),
            "is_file": pa.bool_(),
            "modified": pa.timestamp("us", "UTC"),
        }
    )

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = [
                {"path": entry.path, "is_file": entry.is_file, "modified": entry.mtime}
                for entry in fs.get_file_info(FileSelector(path or root))
                if not entry.size and not entry.base_name.startswith(("_", "."))
            ]
            yield pa.RecordBatch.from_pylist(entries, listing_schema)

    listings = []
    folders_df = spark.sql("SELECT '' AS path")
    num_folders = 1
    while num_folders:
        repartitioned_df = folders_df.repartition(
            min(num_folders, get_shuffle_partitions(folders_df))
        )
        listing_df = repartitioned_df.mapInArrow(
            list_folders, "path string, is_file boolean, modified timestamp"
        )
        listings.append(materialize(listing_df, "listing"))
        folders_df = listings[-1].filter("NOT is_file").select("path")
        num_folders = folders_df.count()
    return (
        union_all(listings)
        .filter("is_file")
        .select(
            _percent_decode(substring_index("path", "/", -1)).alias("file_name"),
            col("modified").cast("timestamp_ntz").alias("landed_at"),
            lit(None).cast("string").alias("content"),
        )
    )


def unpack_archive(archive_df: DataFrame, folder: str) -> int:
    """Restore each row of an archive table as a file in ``folder`` and return the file count.

    Spark's writers cannot set file names, so tasks write through Arrow's file systems. Task retries
    are idempotent: each file is written to a temporary path and renamed once complete, and existing
    files are skipped. Names are percent-encoded to prevent path traversal and to keep Spark from
    treating the files as hidden or compressed.
    """
    location = Location(archive_df.sparkSession, folder)
    location.make_folder()
    uri = _to_arrow_uri(location)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                encoded_name = quote(name.as_py(), safe="")
                safe_name = re.sub(
                    r"^[._]|\.(?!json$)",
                    lambda match: f"%{ord(match[0]):X}",
                    encoded_name,
                )
                if fs.get_file_info(f"{root}/{safe_name}").is_file:
                    continue
                temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write((content.as_py() or "").encode())
                fs.move(temp_path, f"{root}/{safe_name}")
            yield pa.record_batch({"files": [batch.num_rows]})

    file_counts_df = archive_df.select("file_name", "content").mapInArrow(
        write_files, "files long"
    )
    return file_counts_df.agg(F.sum("files")).first()[0] or 0
