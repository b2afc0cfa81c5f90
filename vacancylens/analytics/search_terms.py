"""Overlap and set cover analyses for identifying redundant search terms.

Both analyses take ``term_links``: the distinct pairs of ``term_rank`` and ``link``. The listing cap
limits the number of links per term, but the number of terms per link is unbounded.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    asc,
    bit_xor,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    xxhash64,
)

from vacancylens.operators.relational import (
    MAX_BROADCAST_ROWS,
    keep_first,
    rank_within,
    salted_left_join,
)
from vacancylens.sources.scratch import materialize

_LINKS_PER_LIST = 4096
_COVER_SCHEMA = pa.schema(
    {
        "step": pa.int32(),
        "term_rank": pa.int64(),
        "new_links": pa.int64(),
        "covered_links": pa.int64(),
    }
)


def get_term_links(accepted_listings: DataFrame) -> DataFrame:
    """Materialize distinct term-link pairs across all runs. Null links cannot be compared and are dropped."""
    with_link = accepted_listings.filter(col("link").isNotNull())
    return materialize(with_link.select("term_rank", "link").distinct(), "finds")


def term_overlap(term_links: DataFrame, max_rare_finders: int = 32) -> DataFrame:
    """Return each term's total and exclusive link counts, and the term it overlaps with most.

    The result is exact for any ``max_rare_finders``; see ``compute_pair_overlaps``.
    """
    term_links = assign_link_ids(term_links)
    best_matches = _keep_top_overlap(
        compute_pair_overlaps(term_links, max_rare_finders)
    )
    link_counts = term_links.groupBy("term_rank").agg(
        count("*").alias("links"),
        count_if(col("finders") == 1).alias("exclusive_links"),
    )
    best_matches = best_matches.toDF("term_rank", "closest_term_rank", "shared_links")
    return link_counts.join(best_matches, "term_rank", "left").fillna(0, "shared_links")


def assign_link_ids(term_links: DataFrame) -> DataFrame:
    """Replace each ``link`` with a numeric ID, add its term count as ``finders``, and materialize."""
    links = term_links.groupBy("link").agg(count("*").alias("finders"))
    links = materialize(
        links.withColumn("number", monotonically_increasing_id()), "links"
    )
    with_ids = salted_left_join(term_links, links, ["link"], spread_by="term_rank")
    return materialize(
        with_ids.select("term_rank", col("number").alias("link"), "finders"), "finders"
    )


def compute_pair_overlaps(term_links: DataFrame, max_rare_finders: int) -> DataFrame:
    """Return ``term_rank``, ``other`` and ``shared`` for candidate pairs, including each term's best match.

    A *rare* link is returned by at most ``max_rare_finders`` terms, and its pairs are counted directly.
    Each term's *common* links are sorted by descending frequency, which allows two pruning rules:

    - The overlap of two terms depends only on their list prefixes up to their last shared link. Among
      terms with the same prefix, only the two with the lowest ``term_rank`` can be a best match (two,
      because a term cannot match itself). These are the link's *representatives*.
    - That overlap is at most the link's position in either list. Once a term has a match, from its
      rare links or its own representatives, frequent links at positions below that match's overlap
      can be skipped.
    """
    is_common = col("finders") > max_rare_finders
    rare_pairs = _count_shared_rare_links(
        term_links.filter(~is_common & (col("finders") > 1))
    )
    common_links = term_links.filter(is_common)
    max_common_links = (
        common_links.groupBy("term_rank").count().agg(F.max("count")).first()[0]
    )
    if max_common_links is None:
        return _sum_shared_counts(rare_pairs)

    frequency_window = Window.partitionBy("term_rank").orderBy(desc("finders"), "link")
    prefix_exprs = {"place": row_number(), "list_so_far": bit_xor(xxhash64("link"))}
    ranked_links = common_links.withColumns(
        {name: expr.over(frequency_window) for name, expr in prefix_exprs.items()}
    )
    ranked_links = materialize(ranked_links, "common-links")
    prefix_keys = ["link", "list_so_far"]
    representatives = rank_within(ranked_links, prefix_keys, ["term_rank"], 2).select(
        *prefix_keys, col("term_rank").alias("other"), col("place").alias("other_place")
    )
    bucket = (xxhash64("link") % math.ceil(max_common_links / _LINKS_PER_LIST)).alias(
        "part"
    )
    link_buckets = ranked_links.groupBy("term_rank", bucket).agg(
        collect_list("link").alias("links")
    )

    prefix_matches = salted_left_join(
        ranked_links, representatives, prefix_keys, spread_by="term_rank"
    ).filter("other != term_rank")
    longest_prefix_matches = keep_first(
        prefix_matches, ["term_rank"], [desc("place"), "other"]
    )
    seed_pairs = materialize(
        _add_common_link_counts(
            rare_pairs.unionByName(_to_candidate_pairs(longest_prefix_matches)),
            link_buckets,
        ),
        "known-pairs",
    )

    probe_links = ranked_links.join(
        _keep_top_overlap(seed_pairs).toDF("term_rank", "best", "to_beat"),
        "term_rank",
        "left",
    )
    probe_links = (
        probe_links.fillna(0, "to_beat").filter("place >= to_beat").drop("list_so_far")
    )
    upper_bound = least("place", "other_place")
    can_improve = (upper_bound > col("to_beat")) | (upper_bound == col("to_beat")) & (
        col("other") < col("best")
    )
    candidates = salted_left_join(
        probe_links, representatives, ["link"], spread_by="term_rank"
    ).filter("other != term_rank")
    # A candidate that also shares rare links is undercounted here, but seed_pairs has its full count.
    return seed_pairs.unionByName(
        _add_common_link_counts(
            _to_candidate_pairs(candidates.filter(can_improve)), link_buckets
        )
    )


def _keep_top_overlap(pairs: DataFrame) -> DataFrame:
    return keep_first(pairs, ["term_rank"], [desc("shared"), "other"])


def _to_candidate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select("term_rank", "other", lit(0).alias("shared"))


def _sum_shared_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("term_rank", "other").agg(F.sum("shared").alias("shared"))


def _add_common_link_counts(pairs: DataFrame, link_buckets: DataFrame) -> DataFrame:
    """Aggregate to one row per pair and add the number of common links that its two terms share."""
    pairs = materialize(_sum_shared_counts(pairs), "pairs")
    with_term_links = pairs.join(link_buckets, "term_rank")
    with_both_links = salted_left_join(
        with_term_links,
        link_buckets.toDF("other", "part", "theirs"),
        ["other", "part"],
        spread_by="term_rank",
    )
    common_counts = with_both_links.withColumn(
        "shared", array_size(array_intersect("links", "theirs"))
    )
    return _sum_shared_counts(pairs.unionByName(common_counts.select(*pairs.columns)))


def _count_shared_rare_links(rare_links: DataFrame) -> DataFrame:
    """Return partial shared-link counts per term pair. Links with the same term set are exploded only once."""
    terms_per_link = rare_links.groupBy("link").agg(
        sort_array(collect_list("term_rank")).alias("terms")
    )
    pairs = (
        terms_per_link.groupBy("terms")
        .agg(count("*").alias("shared"))
        .withColumn("term_rank", explode("terms"))
        .select("term_rank", explode("terms").alias("other"), "shared")
    )
    return pairs.filter(col("term_rank") != col("other"))


def greedy_set_cover(term_links: DataFrame, max_terms: int = 10) -> DataFrame:
    """Greedily select up to ``max_terms`` terms, each adding the most uncovered links.

    Each iteration runs one distributed aggregation and collects a single row to the driver.
    """
    selected_terms, covered_count = [], 0
    sort_order = [desc("count"), asc("term_rank")]
    for step in range(1, max_terms + 1):
        uncovered = term_links
        if selected_terms:
            selected_ranks = ", ".join(
                str(term["term_rank"]) for term in selected_terms
            )
            covered = term_links.filter(f"term_rank IN ({selected_ranks})")
            if covered_count <= MAX_BROADCAST_ROWS:
                covered = broadcast(covered)
            uncovered = term_links.join(covered, "link", "left_anti")
        best_term = uncovered.groupBy("term_rank").count().orderBy(sort_order).first()
        if best_term is None:
            break
        covered_count += best_term["count"]
        selected_terms.append(
            dict(zip(_COVER_SCHEMA.names, (step, *best_term, covered_count)))
        )
    return term_links.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected_terms, _COVER_SCHEMA)
    )
