"""End-to-end tests of the jobs through the CLI."""

import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.helpers import (
    to_multiset,
    day,
    land,
    listing,
    page,
    make_response,
    sighting,
    to_sorted_tuples,
    write_table,
)
from vacancylens import schemas
from vacancylens.cli import main
from vacancylens.operators.history import NoSnapshotError
from vacancylens.queries.catalog import QUERIES
from vacancylens.sources.versions import VersionedFolder, read_published
from vacancylens.sources.warehouse import Warehouse
from vacancylens.streaming.sessions import PostingSessions


@pytest.fixture
def cli(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_daily_job_stops_at_failed_stage_and_is_idempotent(spark, tmp_path, cli):
    for n, listing_ids in ((1, "ab"), (2, "bc")):
        land(
            tmp_path / f"day{n}",
            schemas.SEARCH_RESPONSES,
            [make_response(n, 1, 1, [*map(listing, listing_ids)])],
        )
    daily_command = (
        "daily --pages @pages --lake @lake --detail-url http://board/ --responses @day"
    )

    with pytest.raises(AnalysisException):
        cli(f"{daily_command}1")
    assert [path.name for path in (tmp_path / "lake").iterdir()] == ["snapshots"]

    land(
        tmp_path / "pages",
        schemas.PAGES,
        [page("http://board/b", "Kafka und Informatik")],
    )
    assert cli(f"{daily_command}1") == cli(f"{daily_command}2") == 0
    star = Warehouse(spark, f"{tmp_path}/lake/warehouse").star()
    fact_df = star.fact_with_bridge_sizes()
    assert to_sorted_tuples(
        fact_df, "job_id", "first_seen", "last_seen", "tech_rows", "requirement_rows"
    ) == [
        ("http://board/a", day(1), day(1), 1, 0),
        ("http://board/b", day(1), day(2), 1, 1),
        ("http://board/c", day(2), day(2), 1, 0),
    ]

    assert cli(f"{daily_command}1") == 0
    rerun_star = Warehouse(spark, f"{tmp_path}/lake/warehouse").star()
    assert [*map(to_multiset, rerun_star)] == [*map(to_multiset, star)]

    cli(
        "report weekly --warehouse @lake/warehouse --as-of 2024-01-03 --status active --output @page"
    )
    current_week_df = read_published(spark, f"{tmp_path}/page").filter(
        "period = 'Current Week'"
    )
    assert ("postings", 2) in to_sorted_tuples(current_week_df, "item", "value")


def test_fetch_plan_is_empty_after_pages_are_added(spark, tmp_path, cli):
    plan_command = (
        "plan-fetches --snapshots @raw --master @none --pages @store --target @list"
    )
    with pytest.raises(NoSnapshotError):
        cli(plan_command)

    land(
        tmp_path / "raw",
        schemas.SIGHTINGS,
        [sighting(1, 1, "http://a", external_url="http://out")],
    )
    cli(plan_command)
    assert to_sorted_tuples(read_published(spark, f"{tmp_path}/list")) == [
        ("http://a", 1, False, 1),
        ("http://out", 1, True, 2),
    ]

    land(tmp_path / "fetched", schemas.PAGES, [page("http://a", "Kafka")])
    assert (
        cli("add-pages --fetched @fetched --pages @store")
        == cli("compact-pages --pages @store")
        == cli(plan_command)
        == 0
    )
    assert read_published(spark, f"{tmp_path}/list").isEmpty()


def test_failed_quality_check_returns_exit_code_one(tmp_path, cli, capsys):
    write_table(tmp_path / "history.parquet", schemas.MASTER, [{"link": "nowhere"}])
    assert cli("build --master @history.parquet --warehouse @star") == 1
    assert "not_null_clean_city" in capsys.readouterr().out


def test_stream_processes_backlog_in_bounded_batches(spark, tmp_path, cli):
    for n in (1, 2):
        land(tmp_path / "arrivals", schemas.SIGHTINGS, [sighting(n, n, "a")])
    assert (
        cli("stream-sessions --arrivals @arrivals --target @sessions --batch-size 1")
        == 0
    )
    assert len(list((tmp_path / "sessions" / "manifests").glob("*.json"))) == 2
    assert to_sorted_tuples(
        PostingSessions(spark, f"{tmp_path}/sessions").read(), "link", "runs"
    ) == [("a", 2)]


def test_estimates_are_published_with_evaluation_metrics(
    spark, tmp_path, cli, awkward_tables
):
    cli(
        f"estimate roles --master {awkward_tables}/job_master.parquet --target @roles --cutoff 2024-03-20"
    )
    evaluation = VersionedFolder(spark, f"{tmp_path}/roles").current.facts["evaluation"]
    assert (
        evaluation["held_out_rows"]
        == read_published(spark, f"{tmp_path}/roles").count()
        > 0
    )
    assert 0 < evaluation["baseline"] < 1


def test_query_prints_results(cli, awkward_tables, capsys):
    assert cli(f"query top_employers --tables {awkward_tables}") == 0
    assert "Acme" in capsys.readouterr().out


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(QUERIES)
