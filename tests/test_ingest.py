"""Tests for ingesting search responses and snapshot documents into the raw layer."""

import json
from datetime import datetime

from tests.helpers import (
    listing,
    make_response,
    run,
    make_df,
    to_sorted_tuples,
    write_table,
)
from vacancylens import schemas
from vacancylens.operators import history, search
from vacancylens.operators.search import SearchRules
from vacancylens.plans.ingest import import_documents, ingest_responses
from vacancylens.sources.snapshots import SnapshotStore, read_raw_table, read_sightings
from vacancylens.sources.versions import read_published


def ingest(spark, tmp_path, responses):
    path = write_table(
        tmp_path / "responses.parquet", schemas.SEARCH_RESPONSES, responses
    )
    return ingest_responses(
        spark, path, str(tmp_path / "snapshots"), source="made-up board"
    )


def test_pages_are_kept_until_stop_condition_or_listing_cap(spark):
    two_listings = [listing("a"), listing("b")]
    responses = [
        *(make_response(1, 1, page, two_listings) for page in (1, 1, 5000, 9000)),
        make_response(1, 2, 1, "{}"),
        make_response(1, 2, 2, two_listings),
        make_response(
            1, 3, 1, '{"ergebnisliste": [{"homeofficemoeglich": "vielleicht"}]}'
        ),
    ]
    pages = search.parse_pages(make_df(spark, schemas.SEARCH_RESPONSES, responses))
    statuses = search.page_statuses(pages, SearchRules(listing_cap=3))
    assert to_sorted_tuples(statuses.drop("extracted_at")) == [
        (1, 1, 2, 0, "kept"),
        (1, 5000, 2, 2, "kept"),
        (1, 9000, 2, 4, "over_cap"),
        (2, 1, 0, 0, "empty"),
        (2, 2, 2, 0, "after_stop"),
        (3, 1, None, 0, "failed"),
    ]


def test_ingest_keeps_last_listing_per_link_and_fills_defaults(spark, tmp_path):
    locations = [
        {"adresse": {"plz": "01067", "ort": "Dresden"}},
        {"adresse": {"ort": "Wien"}},
    ]
    responses = [
        make_response(
            1, 2, 1, [listing("a", "Data first", firma="Acme"), listing("a", "")]
        ),
        make_response(
            1, 1, 9, [listing("a", "Data earlier term"), listing("x", "Koch"), None]
        ),
        make_response(
            1,
            3,
            1,
            [listing("", externeURL="http://o.example", stellenlokationen=locations)],
        ),
    ]
    snapshots = ingest(spark, tmp_path, responses).snapshots
    assert to_sorted_tuples(
        snapshots, "link", "title", "company", "location", "source_term_match"
    ) == [
        ("No Link", "Data Professional", "Exciting Company", "Germany", "term 1"),
        (
            "http://o.example",
            "Data Engineer",
            "Exciting Company",
            "01067 Dresden",
            "term 3",
        ),
        (
            "https://jobs.example/jobdetail/a",
            "Data Professional",
            "Exciting Company",
            "Germany",
            "term 2",
        ),
    ]
    assert max(to_sorted_tuples(snapshots, "scraped_at")) == (
        datetime(2024, 1, 1, 5, 30, 0, 9),
    )


def test_ingest_writes_manifest_per_run_and_only_reports_failed_runs(spark, tmp_path):
    responses = [
        make_response(1, 1, 1, [listing("a"), listing("b")]),
        make_response(1, 2, 1, "<html>503</html>"),
        make_response(2, 1, 1, None),
    ]
    result = ingest(spark, tmp_path, responses)
    assert result.runs == ["20240101_060000"]
    assert to_sorted_tuples(result.failed_pages, "extracted_at", "term_rank") == [
        (run(1), 2),
        (run(2), 1),
    ]
    assert SnapshotStore(spark, str(tmp_path / "snapshots")).manifest(
        result.runs[0]
    ) == {
        "source": "made-up board",
        "extracted_at": "20240101_060000",
        "total_jobs": 2,
    }


def test_rewriting_a_run_overwrites_only_that_run(spark, tmp_path):
    def write_and_read_links(*rows, **options):
        snapshots = make_df(
            spark,
            schemas.SNAPSHOT,
            [{"extracted_at": run(n), "link": x} for n, x in rows],
        )
        SnapshotStore(spark, str(tmp_path)).write(snapshots, **options)
        return to_sorted_tuples(read_sightings(spark, str(tmp_path)), "link")

    assert write_and_read_links() == []
    assert write_and_read_links((1, "a"), (2, "b")) == [("a",), ("b",)]
    assert write_and_read_links((1, "c")) == [("b",), ("c",)]
    assert to_sorted_tuples(
        read_sightings(spark, str(tmp_path), skip_old_runs=True), "link"
    ) == [("b",)]
    assert write_and_read_links(replacing=["20240102_060000"]) == [("c",)]


def test_import_writes_raw_table_and_quarantines_corrupt_documents(spark, tmp_path):
    jobs = [
        {"link": "a", "title": "first"},
        {"link": "a", "title": "second", "source_page": "two"},
    ]
    # Synthetic documents; the last two are deliberately corrupt.
    documents = {
        "snapshot_20240101_060000_1.json": json.dumps({"jobs": [{"link": "old"}]}),
        "renamed + moved.json": json.dumps(
            {"metadata": {"extracted_at": "20240102_060000"}, "jobs": jobs}
        ),
        "undated.json": json.dumps({"jobs": [{"link": "undated"}]}, indent=4),
        "cut.json": '{"jobs": [{"link": "complete"}, {"li',
        "empty.json": "",
    }
    (tmp_path / "documents").mkdir()
    for name, content in documents.items():
        (tmp_path / "documents" / name).write_text(content)
    raw_path = str(tmp_path / "raw")

    result = import_documents(spark, str(tmp_path / "documents"), raw_path)

    assert result.postings.count() == 4
    assert to_sorted_tuples(result.corrupt_files, "file_name") == [
        ("cut.json",),
        ("empty.json",),
    ]
    assert read_published(spark, f"{raw_path}/_quarantine").count() == 2
    assert to_sorted_tuples(
        read_raw_table(spark, raw_path, ["20240101_060000"]), "link"
    ) == [("old",)]
    latest_df = history.latest_snapshot(read_sightings(spark, raw_path))
    assert to_sorted_tuples(latest_df, "file_name", "title", "source_page") == [
        ("renamed + moved.json", "second", None)
    ]
