"""Parse and audit snapshot documents: JSON objects with a ``metadata`` manifest and a ``jobs`` array."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    posexplode_outer,
    when,
)

from vacancylens import schemas
from vacancylens.functions.documents import parse_leniently
from vacancylens.functions.values import parse_iso_timestamp, parse_run_timestamp
from vacancylens.sources.scratch import materialize

CORRUPT = "corrupt"


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse each file's ``content`` into ``extracted_at``, ``declared_jobs`` and ``jobs``.

    ``jobs`` is null if and only if the file is corrupt. A non-object job has all-null fields, and a
    non-array ``jobs`` value is treated as empty. The run timestamp comes from the manifest, falling
    back to the file name.
    """
    parsed = files.withColumn(
        "document", parse_leniently("content", schemas.SNAPSHOT_DOCUMENT)
    )
    extracted_at = col("document.metadata.extracted_at")
    total_jobs = col("document.metadata.total_jobs")
    return parsed.withColumns(
        {
            "extracted_at": coalesce(
                parse_run_timestamp(extracted_at),
                parse_run_timestamp("file_name", embedded=True),
            ),
            "declared_jobs": total_jobs.try_cast("long"),
            "jobs": when(
                col("document").isNotNull(), coalesce("document.jobs", array())
            ),
        }
    ).drop("content", "document")


def parse_and_materialize(files: DataFrame) -> DataFrame:
    """Parse the documents and materialize them for reuse, clustered by run.

    Rebalancing coalesces small runs and splits large ones. Without it, every task would write a
    small file for every run when writing a table partitioned by run.
    """
    return materialize(
        parse_documents(files).hint("rebalance", "extracted_at"), "documents"
    )


def explode_jobs(documents: DataFrame) -> DataFrame:
    """Explode parsed documents into one typed row per job, keeping duplicates and jobs without a key."""
    exploded = documents.select(
        "file_name", "extracted_at", posexplode_outer("jobs").alias("position", "job")
    ).filter(col("position").isNotNull())
    return exploded.select(
        "file_name", "position", "extracted_at", "job.*"
    ).withColumns(
        {
            "scraped_at": parse_iso_timestamp("scraped_at"),
            "source_page": col("source_page").try_cast("int"),
        }
    )


def corrupt_files(documents: DataFrame) -> DataFrame:
    """Return the file name and arrival time of each document that failed to parse."""
    return documents.filter(col("jobs").isNull()).select("file_name", "landed_at")


def audit_documents(documents: DataFrame) -> DataFrame:
    """Return job counts per parsed document, with a ``status`` from validating them against its manifest."""
    links = F.filter("jobs.link", lambda link: link != "")
    declared_count = col("declared_jobs")
    actual_count = array_size("jobs").cast("long")
    status = (
        when(actual_count.isNull(), CORRUPT)
        .when(declared_count.isNull(), "no_manifest")
        .when(declared_count != actual_count, "count_mismatch")
        .when(actual_count == 0, "empty")
        .otherwise("ok")
    )
    return documents.select(
        "file_name",
        "landed_at",
        status.alias("status"),
        declared_count,
        actual_count.alias("actual_jobs"),
        (actual_count - array_size(links)).alias("keyless_jobs"),
        array_size(array_distinct(links)).cast("long").alias("distinct_links"),
    )
