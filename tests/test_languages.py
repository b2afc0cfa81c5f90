"""Tests for the language rows of the requirements bridge table across all jobs that write the warehouse."""

import pytest

from tests.helpers import (
    day,
    get_executed_plan,
    land,
    listing,
    page,
    make_response,
    temporary_sql_conf,
    make_df,
    to_sorted_tuples,
    write_table,
)
from vacancylens import schemas
from vacancylens.operators.enrichment import extract_language_requirements
from vacancylens.plans import reports
from vacancylens.plans import warehouse as jobs
from vacancylens.plans.daily import daily_refresh
from vacancylens.sources.versions import VersionedFolder, read_published
from vacancylens.sources.warehouse import Warehouse
from vacancylens.vocabulary import DEFAULT_VOCABULARY, Phrase, get_technology_phrases

A, B, C = (f"https://jobs.example/jobdetail/{name}" for name in "abc")
PAGES = [
    page(A, "Gute Deutschkenntnisse, English"),
    page(B, "Französisch in Deutschland"),
    page(C, "Italian"),
]


def make_master_record(link: str, reference_code: str, last_seen: int) -> dict:
    return {
        "link": link,
        "chiffrenummer": reference_code,
        "first_seen": day(1),
        "last_seen": day(last_seen),
        "location": "Wien",
    }


@pytest.fixture
def files(tmp_path) -> dict:
    before = [make_master_record(A, "stays", 1), make_master_record(B, "repost", 1)]
    return {
        "pages": write_table(tmp_path / "pages.parquet", schemas.PAGES, PAGES),
        "before": write_table(tmp_path / "before.parquet", schemas.MASTER, before),
        "after": write_table(
            tmp_path / "after.parquet",
            schemas.MASTER,
            [*before, make_master_record(C, "repost", 2)],
        ),
        "target": str(tmp_path / "star"),
    }


def languages(spark, warehouse_path: str) -> list[tuple]:
    return to_sorted_tuples(
        jobs.read_published_languages(Warehouse(spark, warehouse_path)),
        "job_id",
        "requirement_name",
    )


def test_refresh_replaces_languages_only_for_changed_vacancies(spark, files):
    jobs.build_and_check(spark, files["before"], files["target"], files["pages"])
    assert languages(spark, files["target"]) == [
        ("repost", "Französisch"),
        ("stays", "Deutsch"),
        ("stays", "Englisch"),
    ]

    jobs.refresh_star(spark, files["after"], files["target"], files["pages"])
    assert languages(spark, files["target"]) == [
        ("repost", "Italienisch"),
        ("stays", "Deutsch"),
        ("stays", "Englisch"),
    ]
    patch_dir = VersionedFolder(spark, files["target"]).current.folders[1]
    assert to_sorted_tuples(
        spark.read.parquet(f"{patch_dir}/dim_job_requirements"), "job_id"
    ) == [("repost",)]

    expected_panel = [("Deutsch", 1), ("Englisch", 1), ("Italienisch", 1)]
    assert (
        to_sorted_tuples(
            read_published(spark, f"{files['target']}/{jobs.LANGUAGE_PANEL}")
        )
        == expected_panel
    )
    assert (
        to_sorted_tuples(reports.language_panel(spark, files["target"], day(9)))
        == expected_panel
    )

    jobs.refresh_star(
        spark,
        files["after"],
        files["target"],
        files["pages"],
        [Phrase("language", "EN", "english")],
    )
    assert languages(spark, files["target"]) == [("stays", "EN")]


def test_job_keeps_published_languages_and_warns_when_it_cannot_extract_them(
    spark, files, caplog
):
    jobs.build_star(spark, files["before"], files["target"], files["pages"])
    initial_languages = languages(spark, files["target"])

    jobs.build_and_check(spark, files["before"], files["target"])
    assert languages(spark, files["target"]) == initial_languages
    jobs.refresh_star(
        spark,
        files["after"],
        files["target"],
        files["pages"],
        get_technology_phrases(DEFAULT_VOCABULARY),
    )
    assert languages(spark, files["target"]) == initial_languages[1:]
    assert (
        sum(
            "keeping the published language rows" in message
            for message in caplog.messages
        )
        == 2
    )

    jobs.refresh_star(spark, files["after"], files["target"], files["pages"])
    assert languages(spark, files["target"]) == [
        ("repost", "Italienisch"),
        *initial_languages[1:],
    ]


def test_daily_refresh_patches_warehouse_and_writes_nothing_without_new_data(
    spark, tmp_path, files
):
    lake = tmp_path / "lake"

    def run_daily_refresh(*responses: dict):
        responses_dir = land(
            tmp_path / "responses", schemas.SEARCH_RESPONSES, responses
        )
        return daily_refresh(spark, responses_dir, files["pages"], str(lake))

    run_daily_refresh(make_response(1, 1, 1, [listing("b")]))
    checks = to_sorted_tuples(
        run_daily_refresh(make_response(2, 1, 1, [listing("c")])).checks
    )
    assert languages(spark, f"{lake}/warehouse") == [
        (B, "Französisch"),
        (C, "Italienisch"),
    ]
    assert (
        Warehouse(spark, f"{lake}/warehouse").patches() == 1
        and ("unique_job_id", 2, 0, True) in checks
    )

    paths_before = set(lake.rglob("*"))
    assert to_sorted_tuples(run_daily_refresh().checks) == checks
    assert set(lake.rglob("*")) == paths_before


def test_language_extraction_uses_a_single_join(spark):
    rows = [
        {"link": A},
        {"link": "without a page"},
        *({"link": f"agency {n}", "resolved_url": C} for n in (1, 2)),
    ]
    vacancies = make_df(spark, schemas.MASTER, rows).select("link", "resolved_url")
    with temporary_sql_conf(spark, {"autoBroadcastJoinThreshold": "-1"}):
        requirements = extract_language_requirements(
            vacancies, make_df(spark, schemas.PAGES, PAGES), DEFAULT_VOCABULARY
        )
        assert get_executed_plan(requirements).count("Exchange hashpartitioning") == 2
    expected = [
        ("agency 1", "Italienisch"),
        ("agency 2", "Italienisch"),
        (A, "Deutsch"),
        (A, "Englisch"),
    ]
    assert to_sorted_tuples(requirements, "link", "requirement_name") == expected
