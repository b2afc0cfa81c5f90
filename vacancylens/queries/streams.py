"""Queries that run each streaming job by replaying its full input table in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.sources.pages import PageStore
from vacancylens.sources.scratch import create_scratch_folder
from vacancylens.sources.tables import InputTables, ensure_min_partitions
from vacancylens.streaming.demand import NewPostingTechDemand
from vacancylens.streaming.history import LiveHistory
from vacancylens.streaming.ingest import DocumentLoader, LiveSnapshots
from vacancylens.streaming.replay import Feed, replay, assign_batch_by_hash
from vacancylens.streaming.sessions import PostingSessions
from vacancylens.streaming.volumes import RollingCityVolume, EmployerVolume


def _sightings_feed(spark: SparkSession, data_dir: str, *columns: str) -> Feed:
    """Build an arrival-ordered feed of all sightings with their run timestamp, link and ``columns``."""
    sightings = (
        InputTables(spark, data_dir)
        .sightings()
        .select("landed_at", "extracted_at", "link", *columns)
    )
    return Feed.in_order_of(ensure_min_partitions(sightings), "landed_at")


def stream_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each snapshot into the history in arrival order, using a ``PageStore`` for page lookups."""
    tables = InputTables(spark, data_dir)
    pages_dir = create_scratch_folder(spark, "pages")
    PageStore(spark, pages_dir, missing_ok=True).add(tables.pages())
    job = LiveHistory(
        spark,
        create_scratch_folder(spark, "master"),
        pages=pages_dir,
        vocabulary=tables.vocabulary(),
        seed=tables.master_path(),
    )
    replay(
        job.start,
        Feed.in_order_of(ensure_min_partitions(tables.sightings()), "landed_at"),
    )
    return job.read().select(
        "link",
        "first_seen",
        "last_seen",
        "remote_status",
        "modification_date",
        "title",
        "technologies",
        "experience_level",
        "salary_extracted",
    )


def stream_ingest_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build raw snapshots from search pages in arrival order."""
    job = LiveSnapshots(spark, create_scratch_folder(spark, "snapshots"))
    replay(
        job.start,
        Feed.in_order_of(InputTables(spark, data_dir).search_responses(), "fetched_at"),
    )
    return job.read()


def stream_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snapshot documents received and the postings loaded from them per day."""
    job = DocumentLoader(spark, create_scratch_folder(spark, "raw"))
    replay(
        job.start,
        Feed.in_order_of(InputTables(spark, data_dir).snapshot_files(), "landed_at"),
    )
    return job.read()


def stream_employer_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sightings, postings and remote postings per employer and day."""
    job = EmployerVolume(spark, create_scratch_folder(spark, "employer-volume"))
    replay(
        job.start,
        _sightings_feed(spark, data_dir, "row_id", "company", "remote_status"),
    )
    return job.read()


def stream_city_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per city over seven-day sliding windows."""
    job = RollingCityVolume(spark, create_scratch_folder(spark, "city-weeks"))
    replay(job.start, _sightings_feed(spark, data_dir, "location"))
    return job.read()


def stream_posting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each posting's sightings into sessions that close after a three-day inactivity gap."""
    job = PostingSessions(spark, create_scratch_folder(spark, "sessions"))
    replay(job.start, _sightings_feed(spark, data_dir))
    return job.read()


def stream_new_tech_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new postings per day and technology by joining the sighting and page streams."""
    tables = InputTables(spark, data_dir)
    job = NewPostingTechDemand(
        spark,
        create_scratch_folder(spark, "demand"),
        tables.master(),
        tables.vocabulary(),
    )
    replay(
        job.start,
        _sightings_feed(spark, data_dir),
        Feed(tables.pages(), assign_batch_by_hash("url")),
    )
    return job.read()
