"""Tests that I/O scales with batch size rather than with the size of the history or page store."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, sha2, when

from tests.helpers import (
    to_multiset,
    measure_bytes_read,
    day,
    get_executed_plan,
    land,
    page,
    temporary_sql_conf,
    sighting,
    make_df,
    to_sorted_tuples,
    write_table,
)
from vacancylens import schemas
from vacancylens.analytics.selection import Filters, Status, select_postings
from vacancylens.operators import enrichment
from vacancylens.plans import reports
from vacancylens.plans.history import backfill, compact_history, merge_latest
from vacancylens.plans.upkeep import EnrichmentBacklog
from vacancylens.queries import presets
from vacancylens.sources import keyed
from vacancylens.sources.master import DORMANT, OPEN, PATCH, MasterStore
from vacancylens.sources.pages import PageStore
from vacancylens.sources.tables import InputTables, empty_table
from vacancylens.sources.warehouse import Warehouse
from vacancylens.streaming.history import LiveHistory
from vacancylens.streaming.runtime import read_parquet_stream
from vacancylens.vocabulary import DEFAULT_VOCABULARY

BASE_URL = "http://jobs.example/"


def link(number: int) -> str:
    return f"{BASE_URL}{number}"


def generate_rows(spark, schema, start: int, end: int, **overrides):
    """Generate synthetic rows with a URL and incompressible text."""
    url = concat(lit(BASE_URL), "id")
    payload = expr("'Kafka ' || replace(sha2(string(id), 512), 'e', 'z')")
    values = {
        "link": url,
        "url": url,
        "title": payload,
        "text": payload,
        "frame_index": lit(0),
        **overrides,
    }
    columns = (
        values.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in schema
    )
    return spark.range(start, end).select(*columns)


def make_urls_df(spark, *page_ids: int):
    return make_df(
        spark, schemas.PAGES, [page(link(page_id), None) for page_id in page_ids]
    )


def sizes(spark, location: str) -> dict[str, int]:
    store = MasterStore(spark, location)
    return {
        kind: sum(
            keyed.get_partition_row_counts(spark, store.partitions(kind)).values()
        )
        for kind in (OPEN, DORMANT, PATCH)
    }


@pytest.fixture(params=["pushed", "broadcast", "shuffled"])
def any_number_of_keys(request, spark, monkeypatch):
    """Adjust the key-count thresholds to test each lookup strategy: predicate pushdown, broadcast and shuffle."""
    if request.param != "pushed":
        monkeypatch.setattr(keyed, "MAX_PUSHED_KEYS", 0)
    if request.param == "shuffled":
        monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 2)
    with temporary_sql_conf(spark, {"autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def page_store(spark, tmp_path_factory) -> str:
    """Return the path of a store with pages 0 to 3,999 from one batch and 4,000 to 4,199 from a later one."""
    location = str(tmp_path_factory.mktemp("store") / "the pages")
    store = PageStore(spark, location, missing_ok=True)
    store.partition_bytes = 1 << 15
    assert [
        store.add(generate_rows(spark, schemas.PAGES, *bounds))
        for bounds in ((0, 4000), (3990, 4200))
    ] == [4000, 200]
    return location


def test_small_lookup_prunes_most_page_files(spark, page_store, any_number_of_keys):
    def count_page_files(df) -> int:
        return sum("part=pages" in path for path in df.inputFiles())

    store = PageStore(spark, page_store)
    assert count_page_files(store.read()) == 33

    scattered_df = store.holding(make_urls_df(spark, 5, 6, 7, *range(9000, 9100)))
    assert {(link(n),) for n in (5, 6, 7)} <= set(
        to_sorted_tuples(scattered_df, "url")
    ) and count_page_files(scattered_df) <= 3
    recent_df = store.holding(make_urls_df(spark, *range(4000, 4200)))
    assert (recent_df.count(), count_page_files(recent_df)) == (200, 1)
    assert count_page_files(store.holding(make_urls_df(spark))) == 0


def test_bloom_filters_reduce_bytes_read_for_missing_pages(spark, tmp_path):
    store = PageStore(spark, str(tmp_path), missing_ok=True)
    store.add(generate_rows(spark, schemas.PAGES, 0, 40_000, text=lit("")))
    missing_urls = make_urls_df(spark, *range(50_000, 50_008))

    def run_lookup() -> None:
        assert store.holding(missing_urls).collect() == []

    assert (
        measure_bytes_read(spark, run_lookup)
        < measure_bytes_read(
            spark, run_lookup, {"parquet.filter.bloom.enabled": "false"}
        )
        / 3
    )


def test_page_store_returns_same_records_as_plain_table(
    spark, awkward_tables, tmp_path
):
    tables = InputTables(spark, awkward_tables)
    store = PageStore(spark, str(tmp_path), missing_ok=True)
    plain_table = PageStore(spark, tables.path("job_pages"))
    assert (
        store.add(plain_table.read()) == plain_table.read().distinct().count()
        and store.add(plain_table.read()) == 0
    )
    with pytest.raises(ValueError, match="plain table"):
        plain_table.add(store.read())

    postings = (
        tables.sightings()
        .dropDuplicates(["link"])
        .selectExpr("link", "link AS external_url")
    )
    store_df, plain_df = (
        enrichment.resolve_text(postings, pages, DEFAULT_VOCABULARY)
        for pages in (store, plain_table)
    )
    assert (
        to_multiset(store_df) == to_multiset(plain_df)
        and not store_df.filter("resolved_text != ''").isEmpty()
    )


def test_compaction_leaves_one_candidate_file_per_key_for_older_batches(
    spark, tmp_path
):
    store = PageStore(spark, str(tmp_path), missing_ok=True)
    for start in (0, 50, 100):
        store.add(generate_rows(spark, schemas.PAGES, start, start + 50))
    rows_before = to_multiset(store.read())
    latest_partition = store.partitions()[-1]

    store.partition_bytes = 1 << 12
    store.compact()
    compacted = PageStore(spark, str(tmp_path)).partitions()
    assert (
        to_multiset(store.read()) == rows_before
        and compacted[-1] == latest_partition
        and len(compacted) > 3
    )
    assert (
        len(
            keyed.KeySet(keyed.with_key_hash(make_urls_df(spark, 7), "url")).candidates(
                compacted
            )
        )
        == 2
    )
    assert to_sorted_tuples(
        store.holding(make_urls_df(spark, 7, 70, 120, 999)), "url"
    ) == sorted((link(n),) for n in (7, 70, 120))

    store.compact()
    assert store.partitions() == compacted


def test_small_lookup_skips_most_of_a_large_file(spark, tmp_path):
    store = PageStore(spark, str(tmp_path), missing_ok=True)
    payload = concat(*(sha2(concat_ws("-", "id", lit(n)), 512) for n in range(8)))
    store.add(generate_rows(spark, schemas.PAGES, 0, 40_000, text=payload))
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    page_ids = range(0, 36_000, 1000)

    def run_lookup() -> None:
        assert {
            row.url for row in store.holding(make_urls_df(spark, *page_ids)).collect()
        } == set(map(link, page_ids))

    assert measure_bytes_read(spark, run_lookup) < stored_bytes / 3


def test_large_lookup_avoids_full_scan_of_partitions_with_few_matching_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_SOUGHT_KEYS", 16)
    payload = concat(*(sha2(concat_ws("-", "id", lit(n)), 512) for n in range(8)))
    old_df, recent_df = (
        generate_rows(spark, schemas.PAGES, *bounds, text=payload)
        for bounds in ((0, 40_000), (40_000, 41_200))
    )
    pages = old_df.withColumn("kind", lit("old")).union(
        recent_df.withColumn("kind", lit("recent"))
    )
    partitions = keyed.write_partitions(
        pages, "url", {"old": 4, "recent": 1}, str(tmp_path / "rows"), run_rows=100
    )
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    keys_df = generate_rows(spark, schemas.PAGES, 39_970, 41_300, text=payload)

    def run_lookup() -> None:
        matched_df = keyed.KeySet(keyed.with_key_hash(keys_df, "url")).lookup(
            partitions, schemas.PAGES
        )
        assert to_multiset(matched_df) == to_multiset(
            generate_rows(spark, schemas.PAGES, 39_970, 41_200, text=payload)
        )

    assert measure_bytes_read(spark, run_lookup) < stored_bytes / 3


def test_bytes_read_for_single_link_batch_do_not_scale_with_history_size(
    spark, tmp_path, page_store, monkeypatch
):
    monkeypatch.setattr(MasterStore, "partition_rows", 2000)

    def measure_batch_read(num_postings: int) -> int:
        location = str(tmp_path / f"history-{num_postings}")
        MasterStore(spark, location).publish(
            generate_rows(spark, schemas.MASTER, 0, num_postings)
        )
        job = LiveHistory(spark, location, page_store)
        input_dir = land(
            tmp_path / f"arrivals-{num_postings}",
            schemas.SIGHTINGS,
            [sighting(1, 5, link(7))],
        )
        stream = read_parquet_stream(spark, input_dir, schemas.SIGHTINGS)
        bytes_read = measure_bytes_read(
            spark, lambda: job.start(stream).awaitTermination()
        )
        assert to_sorted_tuples(
            job.read().dropna(subset="last_seen"), "link", "last_seen"
        ) == [(link(7), day(5))]
        return bytes_read

    small_bytes_read = measure_batch_read(6000)
    large_bytes_read = measure_batch_read(60_000)
    stored_bytes = sum(
        file.stat().st_size for file in (tmp_path / "history-60000").rglob("*.parquet")
    )
    assert (
        large_bytes_read < 1.5 * small_bytes_read
        and large_bytes_read < stored_bytes / 10
    )


def test_merge_does_not_rewrite_or_shuffle_dormant_postings(
    spark, tmp_path, page_store, monkeypatch, any_number_of_keys
):
    monkeypatch.setattr(MasterStore, "partition_rows", 250)
    location = str(tmp_path / "the history")
    last_seen = when(col("id") < 100, day(2)).otherwise(day(1))
    MasterStore(spark, location).publish(
        generate_rows(spark, schemas.MASTER, 0, 2100, last_seen=last_seen)
    )
    dormant_partitions = MasterStore(spark, location).partitions(DORMANT)

    # The batch has 90 of the 100 open postings, one reactivated dormant posting and one new posting.
    rows = [sighting(n, 3, link(n)) for n in (*range(90), 1000, 3000)]
    matched_df = MasterStore(spark, location).lookup(
        make_df(spark, schemas.SIGHTINGS, rows)
    )
    assert (
        sum("dormant" in path for path in matched_df.inputFiles())
        == 1
        < len(dormant_partitions)
    )
    with temporary_sql_conf(spark, {"maxMetadataStringLength": "1000"}):
        plan_above_scan = (
            get_executed_plan(matched_df).split("part=dormant")[0].splitlines()[-5:]
        )
    assert "Exchange hashpartitioning" not in "".join(plan_above_scan)

    snapshots_path = write_table(
        tmp_path / "snapshots.parquet", schemas.SIGHTINGS, rows
    )
    merged_df = merge_latest(spark, snapshots_path, page_store, location)
    assert set(dormant_partitions) < set(MasterStore(spark, location).partitions())
    assert sizes(spark, location) == {OPEN: 91, DORMANT: 2010, PATCH: 1}
    assert to_multiset(merged_df.select("last_seen")) == {
        (day(1),): 1999,
        (day(2),): 10,
        (day(3),): 92,
    }
    assert MasterStore(spark, location).manifest()["total_jobs"] == 2101

    compact_history(spark, location)
    assert sizes(spark, location) == {OPEN: 92, DORMANT: 2009, PATCH: 0}
    assert to_multiset(MasterStore(spark, location).read()) == to_multiset(merged_df)


def test_random_merges_and_upserts_match_reference_dict(spark, tmp_path, monkeypatch):
    for name, value in {
        "partition_rows": 40,
        "stale_share": 0.3,
        "max_patches": 2,
    }.items():
        monkeypatch.setattr(MasterStore, name, value)
    rng, expected, store = random.Random(5), {}, MasterStore(spark, str(tmp_path))

    for step, batch_size in enumerate([150, 20, 3, 5, 30, 90, 0, 8], 1):
        batch = {
            link(n): day(step - rng.randrange(2))
            for n in rng.sample(range(200), batch_size)
        }
        updates, inserts = (
            make_df(
                spark,
                schemas.TRACKED_MASTER,
                [{"link": x, "last_seen": batch[x]} for x in links],
            )
            for links in (
                batch.keys() & expected.keys(),
                batch.keys() - expected.keys(),
            )
        )
        if step in (3, 4, 5, 8):
            store.upsert(updates.union(inserts), batch_size, inserts.count())
        else:
            store.merge(updates, inserts)
        expected |= batch
        assert to_sorted_tuples(store.read(), "link", "last_seen") == sorted(
            expected.items()
        )
        assert store.manifest()["total_jobs"] == len(expected)
    assert to_sorted_tuples(store.lookup(store.read()), "link", "last_seen") == sorted(
        expected.items()
    )


def test_empty_history_can_be_published_and_merged(spark, tmp_path):
    store = MasterStore(spark, str(tmp_path))
    empty_df = empty_table(spark, schemas.TRACKED_MASTER)
    store.publish(empty_df)
    store.merge(empty_df, empty_df)
    assert (
        store.read().collect(),
        store.lookup(empty_df).collect(),
        store.manifest()["total_jobs"],
    ) == ([], [], 0)


def test_late_arriving_value_overwrites_older_backfilled_value(
    spark, tmp_path, page_store
):
    location = str(tmp_path / "history")
    rows = [sighting(1, 1, link(1), modification_date="day 1"), sighting(2, 5, link(1))]
    backfill(
        spark,
        write_table(tmp_path / "runs.parquet", schemas.SIGHTINGS, rows),
        page_store,
        location,
    )

    late_data_dir = land(
        tmp_path / "arrivals",
        schemas.SIGHTINGS,
        [sighting(3, 3, link(1), modification_date="day 3")],
    )
    job = LiveHistory(spark, location, page_store)
    job.start(
        read_parquet_stream(spark, late_data_dir, schemas.SIGHTINGS)
    ).awaitTermination()
    assert to_sorted_tuples(job.read(), "modification_date", "last_seen") == [
        ("day 3", day(5))
    ]


def test_backlog_reads_pages_once_regardless_of_part_count(spark, tmp_path):
    generate_rows(spark, schemas.PAGES, 0, 40_000).write.parquet(
        str(tmp_path / "pages")
    )
    stored_bytes = sum(
        file.stat().st_size for file in (tmp_path / "pages").glob("*.parquet")
    )
    land(
        tmp_path / "snapshots",
        schemas.SIGHTINGS,
        [sighting(n, 1, link(n)) for n in range(40)],
    )
    job = EnrichmentBacklog(
        spark,
        *(
            str(tmp_path / name)
            for name in ("snapshots", "pages", "master", "progress")
        ),
    )

    assert (
        stored_bytes
        < measure_bytes_read(spark, lambda: job.run(parts=3))
        < 1.2 * stored_bytes
    )
    assert to_multiset(job.saved().select("technologies")) == {(("Kafka",),): 40}


def test_single_role_report_prunes_other_role_partitions(spark, awkward_tables):
    location = presets.publish_scratch_warehouse(spark, awkward_tables)
    filters = Filters(role=presets.FOCUS_ROLE, status=Status.INACTIVE)
    num_postings = select_postings(
        Warehouse(spark, location).star().market(), presets.AS_OF, filters
    ).postings.count()

    # Corrupt all files outside the selected role's partitions so that reading any of them fails.
    files = list(Path(location.removeprefix("file:")).rglob("*.parquet"))
    other_files = [
        file for file in files if file.parent.name != f"job_role={presets.FOCUS_ROLE}"
    ]
    for file in other_files:
        file.write_bytes(b"\0" * file.stat().st_size)

    report = reports.market_overview(spark, location, presets.AS_OF, filters)
    assert (
        ("overview_kpis", "total_postings", num_postings) in to_multiset(report)
        and num_postings
        and len(other_files) > len(files) / 2
    )


def test_history_files_respect_row_limit_and_are_written_by_separate_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(MasterStore, "partition_rows", 1000)
    store = MasterStore(spark, str(tmp_path))
    records = generate_rows(spark, schemas.MASTER, 0, 3200)
    store.file_rows = 250
    store.publish(records)

    stored_df = spark.read.parquet(
        *(partition.folder for partition in store.partitions())
    )
    file_row_counts = stored_df.groupBy("_metadata.file_path").count().collect()
    task_ids = {Path(path).name.split("-")[1] for path, _ in file_row_counts}
    assert (len(store.partitions()), len(file_row_counts), len(task_ids)) == (4, 16, 16)
    assert max(row_count for _, row_count in file_row_counts) <= 250
    assert to_multiset(store.read()) == to_multiset(records)
    assert to_sorted_tuples(
        store.lookup(generate_rows(spark, schemas.MASTER, 7, 9)), "link"
    ) == [(link(7),), (link(8),)]


def count_broadcast_rows(df) -> int:
    """Run the query and count the rows collected on the driver by its broadcast exchanges."""

    def count_in_subtree(node) -> int:
        name = node.nodeName()
        if name == "BroadcastExchange":
            return node.metrics().apply("numOutputRows").value()
        if name == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_in_subtree(node.plan())
        return sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def test_large_lookup_broadcasts_far_fewer_rows_than_keys(spark, tmp_path):
    stored_df = generate_rows(
        spark, schemas.PAGES, 0, 120_000, text=lit("")
    ).withColumn("kind", lit("pages"))
    partitions = keyed.write_partitions(
        stored_df, "url", {"pages": 4}, str(tmp_path / "rows")
    )
    keys_df = generate_rows(spark, schemas.PAGES, 80_000, 130_000).select("url")
    key_set = keyed.KeySet(keyed.with_key_hash(keys_df, "url"))

    assert sum(key_set.locate(partitions).counts.values()) == 40_000
    for result_df in (
        key_set.lookup(partitions, schemas.PAGES),
        key_set.filter(keyed.with_key_hash(stored_df, "url")),
    ):
        assert 0 < count_broadcast_rows(result_df.select("url")) <= 50_000 / 8
        assert (
            result_df.join(keys_df, "url").count()
            == 40_000
            <= result_df.count()
            < 44_000
        )


def test_large_patches_and_page_findings_are_not_broadcast(
    spark, tmp_path, page_store, monkeypatch
):
    monkeypatch.setattr(
        "vacancylens.sources.master.MAX_BROADCAST_ROWS", 100, raising=False
    )
    store = MasterStore(spark, str(tmp_path))
    store.publish(generate_rows(spark, schemas.MASTER, 0, 300, last_seen=lit(day(1))))
    patch = generate_rows(
        spark, schemas.TRACKED_MASTER, 200, 400, last_seen=lit(day(2))
    )
    store.upsert(patch, links=200, new_links=100)

    assert (
        count_broadcast_rows(store.read())
        == count_broadcast_rows(store.lookup(patch))
        == 0
    )
    assert to_multiset(store.read().select("last_seen")) == {
        (day(1),): 200,
        (day(2),): 200,
    }
    assert to_multiset(store.lookup(patch)) == to_multiset(patch)

    postings = patch.select("link", "external_url")
    enriched_df = enrichment.attach_page_findings(
        postings, PageStore(spark, page_store), DEFAULT_VOCABULARY
    )
    assert (
        count_broadcast_rows(enriched_df) == 0
        and enriched_df.filter("own IS NOT NULL").count() == 200
    )
