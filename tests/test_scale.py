"""Tests for physical query plans and for code paths reached only by large or skewed data."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.helpers import (
    to_multiset,
    measure_bytes_read,
    get_executed_plan,
    listing,
    make_response,
    run_sql,
    temporary_sql_conf,
    make_df,
    to_sorted_tuples,
    write_table,
)
from vacancylens import schemas
from vacancylens.analytics import search_terms, vacancies
from vacancylens.analytics.selection import Filters, select_from_star
from vacancylens.operators import graph, relational, search
from vacancylens.operators.quality import check_staging
from vacancylens.plans.ingest import ingest_responses
from vacancylens.queries import market_sql, presets
from vacancylens.queries.catalog import QUERIES
from vacancylens.schemas import LONG, STRING, build_struct
from vacancylens.sources.tables import InputTables
from vacancylens.sources.warehouse import Warehouse


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame of 30,000 rows, a third of which have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(0, 30_000, numPartitions=16).withColumn("key", key)


def test_keep_first_reduces_hot_key_before_shuffle(hot_rows):
    plan = get_executed_plan(relational.keep_first(hot_rows, ["key"], ["id"]))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_salted_join_distributes_hot_key_evenly(spark, hot_rows):
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS value")
    shuffle_conf = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_sql_conf(spark, shuffle_conf):
        joined_df = relational.salted_left_join(
            hot_rows, lookup_df, ["key"], spread_by="id"
        )
        assert to_multiset(joined_df) == to_multiset(
            hot_rows.join(lookup_df, "key", "left")
        )
        partition_sizes = [
            row_count
            for _, row_count in joined_df.groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / len(partition_sizes)


def test_semi_join_on_distinct_keys_allows_aqe_skew_optimization(spark, hot_rows):
    skew_join_conf = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_sql_conf(spark, skew_join_conf):
        joined_df = hot_rows.join(
            relational.distinct_keys(hot_rows, "key"), "key", "left_semi"
        )
        assert "skew=true" in get_executed_plan(joined_df)


def test_lookup_is_broadcast_only_within_row_limit(spark, hot_rows):
    lookup_df = spark.range(10).selectExpr("id AS key")
    with temporary_sql_conf(spark, {"autoBroadcastJoinThreshold": "-1"}):
        for max_rows, is_broadcast in ((10, True), (9, False)):
            joined_df = hot_rows.join(
                relational.broadcast_if_small(lookup_df, max_rows), "key"
            )
            assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast


def test_blockwise_prefix_sums_match_running_sum(spark):
    rng = random.Random(1)
    rows, expected = [], []
    for key in ("a", None):
        positions = sorted(rng.sample(range(-30, 60), 40))
        sizes = [rng.randrange(9) for _ in positions]
        rows += [{"key": key, "place": p, "size": s} for p, s in zip(positions, sizes)]
        expected += zip([key] * 40, positions, sizes, accumulate(sizes, initial=0))
    input_df = make_df(spark, build_struct(key=STRING, place=LONG, size=LONG), rows)
    prefix_sums = relational.add_exclusive_prefix_sums(
        input_df, ["key"], "place", {"before": col("size")}, block_size=7
    )
    assert to_sorted_tuples(prefix_sums) == expected


@pytest.mark.parametrize("max_task_edges", [25, 10_000])
def test_connected_components_of_chain_star_and_cycle_graphs(spark, max_task_edges):
    edges = [(f"chain {n}", f"chain {n + 1}") for n in range(150)]
    edges += [("hub 0", f"hub {n}") for n in range(100)]
    edges += [(f"cycle {n}", f"cycle {(n + 1) % 3}") for n in range(3)] + [
        ("chain 0", None)
    ]
    edges_df = make_df(
        spark, build_struct(a=STRING, b=STRING), [{"a": a, "b": b} for a, b in edges]
    )

    labels = graph.connected_components(edges_df, max_task_edges).collect()

    assert len(labels) == len(dict(labels)) == 151 + 100 + 3
    assert len({component for _, component in labels}) == 3
    assert all(node.split()[0] == component.split()[0] for node, component in labels)


def test_fully_distributed_vacancy_grouping_matches_reference_sql(
    spark, awkward_tables
):
    groups = vacancies.group_vacancies(
        InputTables(spark, awkward_tables).master(), max_task_edges=0
    )
    assert to_multiset(groups) == to_multiset(
        run_sql(awkward_tables, market_sql.VACANCY_GROUPS)[1]
    )


@pytest.mark.parametrize("max_rare_finders", [1, 5])
def test_term_overlap_is_exact_regardless_of_rare_link_threshold(
    spark, max_rare_finders
):
    rng = random.Random(2)
    link_probabilities = [0.95, 0.6, 0.5, 0.3, 0.2] + [0.06] * 12 + [0.01] * 30
    links_by_term = {
        t: {str(n) for n, p in enumerate(link_probabilities) if rng.random() < p}
        for t in range(60)
    }
    links_by_term = {term: links for term, links in links_by_term.items() if links} | {
        99: {"alone"}
    }
    expected = []
    for term, term_links in links_by_term.items():
        other_terms = {
            other: links for other, links in links_by_term.items() if other != term
        }
        neg_overlap, closest_term = min(
            (-len(term_links & links), other) for other, links in other_terms.items()
        )
        exclusive_links = term_links.difference(*other_terms.values())
        expected.append(
            (
                term,
                len(term_links),
                len(exclusive_links),
                closest_term if neg_overlap else None,
                -neg_overlap,
            )
        )

    rows = [
        {"term_rank": term, "link": link}
        for term, term_links in links_by_term.items()
        for link in term_links
    ]
    term_links_df = make_df(spark, build_struct(term_rank=LONG, link=STRING), rows)
    assert (
        to_sorted_tuples(search_terms.term_overlap(term_links_df, max_rare_finders))
        == expected
    )


def test_term_pair_count_scales_linearly_when_related_terms_share_popular_links(spark):
    def count_compared_pairs(num_terms: int) -> int:
        rng = random.Random(num_terms)
        rows = [
            {"term_rank": term, "link": link}
            for term in range(num_terms)
            for link in [f"popular {n}" for n in rng.sample(range(50), 10)]
            + [f"topic {term // 10}: {n}" for n in rng.sample(range(25), 18)]
        ]
        term_links_df = search_terms.assign_link_ids(
            make_df(spark, build_struct(term_rank=LONG, link=STRING), rows)
        )
        return search_terms.compute_pair_overlaps(
            term_links_df, max_rare_finders=32
        ).count()

    small_count = count_compared_pairs(250)
    large_count = count_compared_pairs(1000)
    assert large_count < 4.5 * small_count and large_count < 0.02 * 1000**2


def test_unused_bridge_table_is_not_scanned(spark, awkward_tables):
    market = (
        Warehouse(spark, presets.publish_scratch_warehouse(spark, awkward_tables))
        .star()
        .market()
    )
    assert get_executed_plan(market.select("company")).count("FileScan") == 1
    assert (
        get_executed_plan(market.select("company", "technologies")).count("FileScan")
        == 2
    )


@pytest.mark.parametrize(
    "name, costly_step",
    [
        ("tag_technologies", "ArrowEvalPython"),
        ("phrase_hit_audit", "ArrowEvalPython"),
        ("language_requirements", "ArrowEvalPython"),
        ("tech_penetration", "FileScan"),
        ("seniority_penetration", "FileScan"),
        ("workplace_mix", "FileScan"),
    ],
)
def test_expensive_operators_appear_once_in_plan(
    spark, awkward_tables, name, costly_step
):
    assert (
        get_executed_plan(QUERIES[name](spark, awkward_tables)).count(costly_step) == 1
    )


@pytest.mark.parametrize(
    "name", ["parse_search_pages", "filter_relevant_titles", "limit_search_pages"]
)
def test_search_page_is_parsed_once(spark, awkward_tables, name):
    assert (
        get_executed_plan(QUERIES[name](spark, awkward_tables)).count("from_json(") == 1
    )


def test_ingest_reads_and_parses_each_body_once(spark, tmp_path):
    random_bytes = random.Random(0).randbytes
    rows = [
        make_response(1, term, 1, [listing("a", unknown=random_bytes(50_000).hex())])
        for term in range(20)
    ]
    responses_path = write_table(
        tmp_path / "responses.parquet", schemas.SEARCH_RESPONSES, rows
    )
    assert (
        get_executed_plan(
            search.screen_responses(spark.read.parquet(responses_path))
        ).count("from_json(")
        == 1
    )

    stored_bytes = (tmp_path / "responses.parquet").stat().st_size
    assert (
        stored_bytes
        < measure_bytes_read(
            spark, lambda: ingest_responses(spark, responses_path, f"{tmp_path}/raw")
        )
        < 1.2 * stored_bytes
    )


def test_quality_checks_with_write_metrics_scan_one_column_once(spark, awkward_tables):
    warehouse = Warehouse(
        spark, presets.publish_scratch_warehouse(spark, awkward_tables)
    )
    checks = check_staging(warehouse.staging(), warehouse.manifest()["tallies"])
    assert re.findall(r"ReadSchema: (.*)", get_executed_plan(checks)) == [
        "struct<job_id:string>"
    ]
    assert to_multiset(checks) == to_multiset(check_staging(warehouse.staging()))


@pytest.mark.parametrize(
    "name", ["active_pool", "tech_cooccurrence", "weekly_kpis", "select_focus_postings"]
)
def test_panel_with_subqueries_materializes_deduplicated_history(
    spark, awkward_tables, name
):
    assert not any(
        "job_master" in path
        for path in QUERIES[name](spark, awkward_tables).inputFiles()
    )


def test_report_filters_bridge_tables_before_aggregating(spark, awkward_tables):
    star = Warehouse(
        spark, presets.publish_scratch_warehouse(spark, awkward_tables)
    ).star()
    postings = select_from_star(
        star, presets.AS_OF, Filters(role=presets.FOCUS_ROLE)
    ).postings
    assert re.search(
        r"(?s)partial_collect_list.*LeftSemi",
        get_executed_plan(postings.select("technologies")),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward_tables):
    with temporary_sql_conf(spark, {"maxMetadataStringLength": "1000"}):
        ranking_plan = get_executed_plan(
            QUERIES["top_employers"](spark, awkward_tables)
        )
        snapshot_plan = get_executed_plan(
            QUERIES["latest_snapshot"](spark, awkward_tables)
        )
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: (.*)", ranking_plan)[1]
    )
    assert scanned_columns == [
        "link",
        "company",
        "chiffrenummer",
        "published_at",
        "first_seen",
        "last_seen",
    ]
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(extracted_at", snapshot_plan)
