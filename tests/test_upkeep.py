"""Tests for the published output of the retagging, date repair and resumable enrichment jobs."""

import pytest

from tests.helpers import (
    to_multiset,
    day,
    page,
    sighting,
    to_sorted_tuples,
    write_tables,
)
from tests.test_worked_examples import MAINTENANCE_INPUT
from vacancylens import schemas
from vacancylens.plans import reports
from vacancylens.plans.upkeep import EnrichmentBacklog, repair_dates, retag_history
from vacancylens.queries import presets
from vacancylens.sources.master import MasterStore
from vacancylens.sources.tables import InputTables
from vacancylens.sources.versions import VersionedFolder


@pytest.fixture
def tables(spark, tmp_path) -> InputTables:
    return InputTables(spark, write_tables(tmp_path / "tables", **MAINTENANCE_INPUT))


def test_retagging_changes_only_tags_and_is_idempotent(spark, tables, tmp_path):
    master_path = str(tmp_path / "master")
    input_paths = [
        *map(tables.path, ("job_pages", "keyword_phrases", "edited_phrases")),
        tables.master_path(),
    ]
    assert to_sorted_tuples(retag_history(spark, master_path, *input_paths).labels) == [
        ("Excel", 0, 2),
        ("R", 0, 1),
        ("SQL", 1, 0),
        ("dbt", 1, 0),
    ]
    first_run_store = MasterStore(spark, master_path)
    assert to_multiset(first_run_store.read().drop("technologies")) == to_multiset(
        tables.master().drop("technologies")
    )
    assert first_run_store.manifest()["total_jobs"] == 4

    assert retag_history(spark, master_path, *input_paths).labels.isEmpty()
    assert to_multiset(MasterStore(spark, master_path).read()) == to_multiset(
        first_run_store.read()
    )


def test_repair_extends_date_ranges_and_reports_missing_links_and_corrupt_files(
    spark, tables, tmp_path
):
    repair_args = (
        tables.path("snapshot_files"),
        str(tmp_path / "master"),
        tables.master_path(),
    )
    result = repair_dates(spark, *repair_args)
    assert to_sorted_tuples(result.missing, "link") == [("x",)]
    assert to_sorted_tuples(result.corrupt_files, "file_name") == [
        ("snapshot_20240101_060000_1.json",)
    ]

    published_df = MasterStore(spark, repair_args[1]).read()
    assert to_sorted_tuples(published_df, "link", "first_seen") == [
        ("a", day(3)),
        ("b", day(2)),
        ("c", day(3)),
        ("d", day(90)),
    ]
    assert to_multiset(published_df.drop("first_seen")) == to_multiset(
        tables.master().drop("first_seen")
    )
    assert ("repaired",) not in to_sorted_tuples(
        repair_dates(spark, *repair_args).links, "status"
    )


def test_interrupted_backlog_resumes_with_unsaved_links(spark, tmp_path, monkeypatch):
    links = [f"http://jobs.example/{n}" for n in range(20)]
    folder = write_tables(
        tmp_path,
        job_snapshots=[
            sighting(n, 1 + n // 20, link) for n, link in enumerate(links * 2)
        ],
        job_master=[{"link": links[0]}],
        job_pages=[page(link, "Kafka") for link in links],
    )
    locations = (
        *map(
            InputTables(spark, folder).path,
            ("job_snapshots", "job_pages", "job_master"),
        ),
        f"{folder}/progress",
    )

    def simulate_crash(*args, **kwargs):
        raise RuntimeError("simulated crash")

    saved_counts = EnrichmentBacklog(spark, *locations).saves(parts=2)
    count_before_crash = next(saved_counts)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="simulated"):
        patch.setattr(VersionedFolder, "publish", simulate_crash)
        next(saved_counts)
    EnrichmentBacklog(spark, *locations).run(parts=2)
    job = EnrichmentBacklog(spark, *locations)
    enriched_df = job.run()

    assert enriched_df.columns == [*schemas.MASTER.names, "attempt"]
    assert to_multiset(
        enriched_df.select("link", "technologies", "first_seen")
    ) == to_multiset((link, ["Kafka"], day(1)) for link in links[1:])
    assert to_multiset(enriched_df.select("attempt")) == {
        (1,): count_before_crash,
        (2,): 19 - count_before_crash,
    }
    attempt_metrics = [
        (attempt["found_saved"], attempt["enriched"]) for attempt in job.attempts()
    ]
    assert attempt_metrics == [
        (0, count_before_crash),
        (count_before_crash, 19 - count_before_crash),
        (19, 0),
    ]


def test_language_panel_is_empty_when_warehouse_has_no_languages(spark, tables):
    panel_df = reports.language_panel(
        spark, presets.publish_scratch_warehouse(spark, tables.folder), presets.AS_OF
    )
    assert (panel_df.dtypes, panel_df.collect()) == (
        [("language", "string"), ("mentions", "bigint")],
        [],
    )
