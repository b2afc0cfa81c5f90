"""Exact distinct counts over a stream of sightings.

Streaming does not support ``count_distinct``, and ``dropDuplicates`` shuffles every duplicate of a key
to one task. Aggregations combine rows before the shuffle, so these jobs aggregate to track the batch
in which each key first appeared. Each batch then increments the counts only for its new keys.

By default late rows are never dropped, and the state is unbounded. With ``max_late_days``, a watermark
evicts a window's state and drops its late rows once a run arrives that many days past the window's end.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    date_from_unix_date,
    explode,
    flatten,
    floor,
    inline,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    transform,
    unix_date,
    unix_seconds,
    when,
    window,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from vacancylens.functions.geography import clean_city
from vacancylens.functions.values import default_if_empty
from vacancylens.operators.history import drop_missing_links
from vacancylens.schemas import DATE, STRING, build_struct
from vacancylens.streaming.runtime import start_stream, current_batch_time
from vacancylens.streaming.tables import CounterTable
from vacancylens.vocabulary import REMOTE, UNKNOWN_COMPANY

_SECONDS_PER_DAY = 86_400
_WINDOW_DAYS = 7
_WINDOWS_PER_STATE_ROW = 28


def _with_event_time(sightings: DataFrame, max_late_days: int | None) -> DataFrame:
    """Drop sightings without a link, and add ``batch`` and the event time ``midnight`` (their date at 00:00 UTC)."""
    epoch_day = unix_date(col("extracted_at").cast("date")).cast("long")
    events = drop_missing_links(sightings).withColumns(
        {
            "midnight": timestamp_seconds(epoch_day * _SECONDS_PER_DAY),
            "batch": current_batch_time(),
        }
    )
    return (
        events
        if max_late_days is None
        else events.withWatermark("midnight", f"{max_late_days} days")
    )


def _to_epoch_day(timestamp_column: str) -> Column:
    return floor(unix_seconds(timestamp_column) / _SECONDS_PER_DAY).cast("int")


class EmployerVolume:
    """Counts distinct sightings, postings and remote postings per day and employer."""

    def __init__(
        self, spark: SparkSession, location: str, max_late_days: int | None = None
    ):
        count_columns = ["sightings", "postings", "remote_postings"]
        self._table = CounterTable(
            spark, location, build_struct(day=DATE, company=STRING), count_columns
        )
        self._max_late_days = max_late_days

    def start(
        self, sightings: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of sightings."""
        # Each sighting has two deduplication keys: row_id to count sightings and link to count postings.
        dedup_keys = array(
            struct("row_id", lit(None).alias("link")),
            struct(lit(None).alias("row_id"), "link"),
        )
        events = _with_event_time(sightings, self._max_late_days).select(
            "midnight",
            "batch",
            "remote_status",
            default_if_empty("company", UNKNOWN_COMPANY).alias("company"),
            inline(dedup_keys),
        )
        is_posting = col("link").isNotNull()
        count_conditions = {
            "sightings": ~is_posting,
            "postings": is_posting,
            "remote_postings": is_posting & (col("remote_status") == REMOTE),
        }
        first_batches = events.groupBy(
            window("midnight", "1 day"), "company", "row_id", "link"
        ).agg(
            *(
                F.min(when(condition, col("batch"))).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        increments = first_batches.select(
            date_from_unix_date(_to_epoch_day("window.start")).alias("day"),
            "company",
            *(
                col(name).eqNullSafe(current_batch_time()).cast("long").alias(name)
                for name in count_conditions
            ),
        )
        return start_stream(increments, self._table.add, self._table.location, interval)

    def read(self) -> DataFrame:
        """Return the current counts per ``day`` and ``company``."""
        return self._table.read()


class RollingCityVolume:
    """Counts distinct postings per city over a seven-day sliding window.

    One state row per window would require seven updates for each sighting. Instead, one row stores a
    posting's sighting dates for four weeks of windows, and the windows are derived from those dates.
    """

    def __init__(
        self, spark: SparkSession, location: str, max_late_days: int | None = None
    ):
        key_schema = build_struct(window_start=DATE, city=STRING)
        self._table = CounterTable(spark, location, key_schema, ["postings"])
        self._max_late_days = max_late_days

    def start(
        self, sightings: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of sightings."""
        events = _with_event_time(
            sightings.filter(col("location").isNotNull()), self._max_late_days
        )
        lookback_days = _WINDOW_DAYS - 1
        period = window(
            "midnight",
            f"{_WINDOWS_PER_STATE_ROW + lookback_days} days",
            f"{_WINDOWS_PER_STATE_ROW} days",
        )
        sighting = struct(_to_epoch_day("midnight").alias("day"), "batch")
        postings = events.groupBy(
            xxhash64("link"), "link", clean_city("location").alias("city"), period
        ).agg(collect_set(sighting).alias("seen"))

        def get_window_starts(sightings_col: Column) -> Column:
            return flatten(
                transform(
                    sightings_col["day"], lambda day: sequence(day - lookback_days, day)
                )
            )

        previous_sightings = F.filter(
            "seen", lambda x: x["batch"] != current_batch_time()
        )
        new_windows = postings.select(
            "city",
            _to_epoch_day("window.start").alias("period_start"),
            explode(
                array_except(
                    get_window_starts(col("seen")),
                    get_window_starts(previous_sightings),
                )
            ).alias("start"),
        )
        in_period = (col("start") - col("period_start")).between(
            0, _WINDOWS_PER_STATE_ROW - 1
        )
        increments = new_windows.filter(in_period).select(
            date_from_unix_date("start").alias("window_start"),
            "city",
            lit(1).alias("postings"),
        )
        return start_stream(increments, self._table.add, self._table.location, interval)

    def read(self) -> DataFrame:
        """Return the current ``postings`` count per ``window_start`` and ``city``."""
        return self._table.read()
