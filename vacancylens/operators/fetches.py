"""Find the pages that the collector must fetch before new postings can be enriched."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, stack, when

from vacancylens.operators.enrichment import (
    is_web_url,
    flag_needs_external,
    get_page_urls,
)
from vacancylens.operators.relational import distinct_keys
from vacancylens.sources.pages import Pages, lookup_frames
from vacancylens.sources.scratch import materialize
from vacancylens.vocabulary import Phrase


def find_missing_pages(
    postings: DataFrame, pages: Pages, vocabulary: Sequence[Phrase]
) -> DataFrame:
    """Return each ``url`` that the postings (one row per link) require and that has no stored frame.

    A posting requires its board page, and its external page if the stored pages are insufficient.
    The ``postings`` column counts postings requiring the URL, and ``all_frames`` is set for external pages.
    ``fetch_round`` is 2 if all those postings still lack their board page, which may make the fetch unnecessary.
    """
    postings = materialize(postings.select("link", "external_url"), "postings")
    urls = get_page_urls(postings).select("url")
    frames = lookup_frames(urls, pages)
    missing = materialize(
        urls.distinct().join(distinct_keys(frames, "url"), "url", "left_anti"),
        "addresses",
    )

    pending = missing.select(col("url").alias("link"), lit(True).alias("waits"))
    flagged = flag_needs_external(postings, frames, vocabulary).join(
        pending, "link", "left"
    )
    needs_external = col("needs_external")
    is_same_url = col("external_url").eqNullSafe(col("link"))
    board = col("link"), needs_external & is_same_url, lit(1)
    external = (
        when(needs_external & ~is_same_url, col("external_url")),
        lit(True),
        when(col("waits"), 2).otherwise(1),
    )
    requests = flagged.select(
        stack(lit(2), *board, *external).alias("url", "all_frames", "fetch_round")
    )

    totals = (
        requests.filter(is_web_url("url"))
        .groupBy("url")
        .agg(
            count("*").alias("postings"),
            bool_or("all_frames").alias("all_frames"),
            F.min("fetch_round").alias("fetch_round"),
        )
    )
    return totals.join(missing, "url", "left_semi")
