"""Sessionize sightings to track when postings go offline."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, element_at, inline, lit, sort_array
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from vacancylens.functions.sequences import split_at_gaps
from vacancylens.operators.history import drop_missing_links, group_by_link
from vacancylens.schemas import LONG, STRING, TIMESTAMP, build_struct
from vacancylens.streaming.runtime import start_stream
from vacancylens.streaming.tables import UpsertTable

_SESSIONS_SCHEMA = build_struct(
    link=STRING,
    sessions=ArrayType(build_struct(first=TIMESTAMP, last=TIMESTAMP, length=LONG)),
)


class PostingSessions:
    """Groups the runs containing each link into sessions, with consecutive runs at most ``max_gap`` apart.

    Spark's session windows need a watermark to emit results, which drops late rows. Instead, the
    state is the set of run timestamps per link, bounded by the number of runs. Each batch recomputes
    the sessions for its links, so a late row can still merge two sessions.
    """

    def __init__(
        self, spark: SparkSession, location: str, max_gap: timedelta = timedelta(days=3)
    ):
        self._max_gap = max_gap
        self._table = UpsertTable(spark, location, _SESSIONS_SCHEMA, key="link")

    def start(
        self, sightings: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of sightings."""
        runs = sort_array(collect_set("extracted_at")).alias("runs")
        runs_by_link = group_by_link(drop_missing_links(sightings)).agg(runs)
        sessions = runs_by_link.select(
            "link", split_at_gaps("runs", lit(self._max_gap)).alias("sessions")
        )
        return start_stream(sessions, self._table.add, self._table.location, interval)

    def read(self) -> DataFrame:
        """Return one row per session, marked closed once the latest run is more than ``max_gap`` past its end."""
        links = self._table.read()
        latest_run_time = links.select(F.max(element_at("sessions.last", -1))).scalar()
        return links.select("link", inline("sessions")).select(
            "link",
            col("first").alias("session_start"),
            col("last").alias("session_end"),
            col("length").alias("runs"),
            (latest_run_time > col("last") + lit(self._max_gap)).alias("is_closed"),
        )
