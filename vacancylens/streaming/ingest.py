"""Streaming ingestion of search pages and snapshot documents into the raw layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from vacancylens import schemas
from vacancylens.functions.values import format_run_name
from vacancylens.operators import search
from vacancylens.operators.history import drop_missing_links
from vacancylens.operators.search import DEFAULT_RULES, SearchRules
from vacancylens.operators.snapshot_documents import (
    CORRUPT,
    audit_documents,
    explode_jobs,
    parse_and_materialize,
)
from vacancylens.sources.document_files import (
    find_empty_documents,
    stream_document_folder,
)
from vacancylens.sources.scratch import scratch_scope
from vacancylens.sources.snapshots import read_live_snapshots
from vacancylens.streaming.runtime import start_stream
from vacancylens.streaming.tables import AppendOnlyTable, RunLog, SnapshotChanges

_BATCH_PAGE_SCHEMA = schemas.build_struct(
    term_rank=schemas.LONG, page=schemas.INT, batch_id=schemas.LONG
)
_LISTING_LOG_SCHEMA = schemas.build_struct(
    schemas.SNAPSHOT,
    _BATCH_PAGE_SCHEMA,
    position=schemas.INT,
    listings=schemas.INT,
    relevant=schemas.BOOLEAN,
)
_WITHDRAWN_PAGES_SCHEMA = schemas.build_struct(
    _BATCH_PAGE_SCHEMA, extracted_at=schemas.TIMESTAMP
)
_FILE_LOG_SCHEMA = schemas.build_struct(
    file_name=schemas.STRING,
    landed_at=schemas.TIMESTAMP,
    status=schemas.STRING,
    actual_jobs=schemas.LONG,
    keyless_jobs=schemas.LONG,
)


class LiveSnapshots:
    """Keeps the raw snapshots at ``location`` equivalent to a batch ingest of all pages received so far.

    A late page can withdraw listings as well as add them: if page 2 turns out to have failed,
    page 3 is permanently excluded. Each page is parsed once and appended to a log. A batch then
    re-evaluates only the affected searches, and deduplicates and rewrites only the links on its own
    pages and on the pages that it withdraws.
    """

    def __init__(
        self, spark: SparkSession, location: str, rules: SearchRules = DEFAULT_RULES
    ):
        self._spark = spark
        self._location = location
        self._rules = rules
        self._listings = RunLog(spark, f"{location}/_listings", _LISTING_LOG_SCHEMA)
        self._withdrawn = RunLog(
            spark, f"{location}/_withdrawn_pages", _WITHDRAWN_PAGES_SCHEMA
        )
        self._changes = SnapshotChanges(spark, location, schemas.SNAPSHOT_CHANGES)

    def start(
        self, responses: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of search responses."""
        return start_stream(responses, self._restate, self._location, interval)

    def read(self) -> DataFrame:
        """Return the current raw postings for all runs."""
        return read_live_snapshots(self._spark, self._location)

    def _restate(self, responses: DataFrame, batch_id: int) -> None:
        batch_id_col = lit(batch_id).cast("long")
        in_batch = col("batch_id") == batch_id
        runs = {
            row[0]
            for row in responses.select(format_run_name("extracted_at"))
            .distinct()
            .collect()
        }
        normalized = search.normalize_listings(
            search.screen_responses(responses, self._rules)
        )
        self._listings.add(normalized.withColumn("batch_id", batch_id_col), batch_id)
        listing_log = self._listings.read_runs(runs)

        pages = listing_log.filter(col("position") == 0)
        affected_pages = pages.join(
            pages.filter(in_batch).select(*search.SEARCH_KEY),
            search.SEARCH_KEY,
            "left_semi",
        )
        statuses = search.page_statuses(affected_pages, self._rules)
        dropped_pages = statuses.filter(
            (col("status") != search.KEPT) & (col("listings") > 0)
        )
        dropped_pages = dropped_pages.join(
            self._withdrawn.read_runs(runs), search.PAGE_KEY, "left_anti"
        )
        self._withdrawn.add(
            dropped_pages.withColumn("batch_id", batch_id_col), batch_id
        )

        withdrawn_pages = self._withdrawn.read_runs(runs).withColumnRenamed(
            "batch_id", "withdrawn_in"
        )
        listings = listing_log.filter("relevant").join(
            withdrawn_pages, search.PAGE_KEY, "left"
        )
        posting_key = ["extracted_at", "link"]
        affected_keys = listings.filter(
            in_batch | (col("withdrawn_in") == batch_id)
        ).select(*posting_key)
        candidates = listings.join(affected_keys, posting_key, "left_semi").withColumns(
            {"withdrawn": col("withdrawn_in").isNotNull(), "batch_id": batch_id_col}
        )
        self._changes.add(search.dedup_listings(candidates, asc("withdrawn")), batch_id)


class DocumentLoader:
    """Appends the jobs from each incoming document to the raw table at ``location``.

    Jobs without a link are skipped, and no rows are loaded from corrupt files. Every file is logged.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._postings = RunLog(spark, location, schemas.FILED_POSTINGS)
        self._files = AppendOnlyTable(spark, f"{location}/_files", _FILE_LOG_SCHEMA)

    def start(self, files: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream with ``file_name``, ``landed_at`` and ``content`` columns."""
        return start_stream(files, self._load, self._postings.location, interval)

    def watch(
        self, folder: str, interval: str | None = None, **options
    ) -> StreamingQuery:
        """Ingest files as they land in ``folder``. Each zero-byte file is quarantined once."""

        def load_batch(files: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                new_empty_files = find_empty_documents(self._spark, folder).join(
                    self.quarantine(), "file_name", "left_anti"
                )
                self._load(files.unionByName(new_empty_files), batch_id)

        files = stream_document_folder(self._spark, folder, **options)
        return start_stream(files, load_batch, self._postings.location, interval)

    def postings(self) -> DataFrame:
        """Return the raw postings loaded so far."""
        return self._postings.read()

    def quarantine(self) -> DataFrame:
        """Return the name and arrival time of each corrupt file."""
        return (
            self._files.read()
            .filter(col("status") == CORRUPT)
            .select("file_name", "landed_at")
        )

    def read(self) -> DataFrame:
        """Return counts of files, corrupt files, loaded jobs and skipped jobs per arrival date."""
        files = self._files.read().fillna(0)
        return files.groupBy(col("landed_at").cast("date").alias("landed_day")).agg(
            count("*").alias("files"),
            count_if(col("status") == CORRUPT).alias("corrupt_files"),
            F.sum(col("actual_jobs") - col("keyless_jobs")).alias("jobs_loaded"),
            F.sum("keyless_jobs").alias("jobs_keyless"),
        )

    def _load(self, files: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            documents = parse_and_materialize(files)
            self._postings.add(drop_missing_links(explode_jobs(documents)), batch_id)
            self._files.add(audit_documents(documents), batch_id)
