"""Daily technology demand from two streams: new postings and their pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from vacancylens.operators.history import (
    drop_missing_links,
    group_by_link,
    filter_new_postings,
)
from vacancylens.operators.pages import (
    extract_frame_texts,
    filter_main_frames,
    technology_labels,
)
from vacancylens.schemas import DATE, STRING, build_struct
from vacancylens.sources.versions import VersionedFolder, publish_table, read_published
from vacancylens.streaming.runtime import start_stream, current_batch_time
from vacancylens.streaming.tables import CounterTable
from vacancylens.vocabulary import DEFAULT_VOCABULARY, Phrase


class NewPostingTechDemand:
    """Counts postings that are not in ``master`` by first-seen date and technology.

    A posting and its page can arrive in either order, and a late sighting can move a posting to an
    earlier date. A stream-stream join cannot retract earlier counts, so both streams are aggregated
    into one state row per link, which stores labels rather than text, along with batch timestamps.
    When a posting's date changes, the old date is decremented and the new date is incremented.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        master: DataFrame,
        vocabulary: Sequence[Phrase] = DEFAULT_VOCABULARY,
    ):
        key_schema = build_struct(first_seen=DATE, tech_name=STRING)
        self._table = CounterTable(spark, location, key_schema, ["postings"])
        self._master = master
        self._vocabulary = vocabulary

    def start(
        self, sightings: DataFrame, pages: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of sightings and a stream of pages."""
        batch_time = current_batch_time().alias("batch")
        day = col("extracted_at").cast("date").alias("day")
        postings = drop_missing_links(sightings).select(
            "link", struct(day, batch_time).alias("sighting")
        )
        labels = technology_labels("page_text", self._vocabulary).alias("labels")
        labeled_pages = extract_frame_texts(filter_main_frames(pages)).select(
            col("url").alias("link"), struct(batch_time, labels).alias("page")
        )
        link_state = group_by_link(
            postings.unionByName(labeled_pages, allowMissingColumns=True)
        ).agg(collect_set("sighting").alias("sightings"), F.min("page").alias("page"))

        previous_sightings = F.filter(
            "sightings", lambda sighting: sighting["batch"] != current_batch_time()
        )
        previous_first_seen = when(
            col("page.batch") != current_batch_time(),
            array_min(previous_sightings["day"]),
        )
        deltas = array(
            struct(previous_first_seen.alias("first_seen"), lit(-1).alias("postings")),
            struct(
                array_min("sightings.day").alias("first_seen"), lit(1).alias("postings")
            ),
        )
        increments = (
            filter_new_postings(link_state, self._known_links())
            .select("page.labels", inline(deltas))
            .filter(col("first_seen").isNotNull())
            .withColumn("tech_name", explode("labels"))
        )
        return start_stream(increments, self._table.add, self._table.location, interval)

    def read(self) -> DataFrame:
        """Return the current ``postings`` count per ``first_seen`` and ``tech_name``."""
        return self._table.read()

    def _known_links(self) -> DataFrame:
        """Return the history's links as of the job's first start, so later merges cannot mark new links as known."""
        spark = self._master.sparkSession
        location = f"{self._table.location}/_known_links"
        if VersionedFolder(spark, location).current:
            return read_published(spark, location)
        return publish_table(self._master.select("link"), location)
