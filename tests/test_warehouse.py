"""Tests for staging, the star schema and data quality checks."""

import pytest

from tests.helpers import to_multiset, day, make_df, to_sorted_tuples, write_table
from vacancylens import schemas
from vacancylens.operators.quality import check_staging
from vacancylens.operators.staging import INVALID_TECHNOLOGIES_REASON, stage_master
from vacancylens.plans import warehouse as jobs
from vacancylens.schemas import STRING, build_struct
from vacancylens.sources.master import MasterStore
from vacancylens.sources.warehouse import Warehouse


def make_posting(
    link: str, reference_code: str | None = None, last_seen: int | None = 1, **fields
) -> dict:
    last_seen_date = None if last_seen is None else day(last_seen)
    return {
        "link": link,
        "chiffrenummer": reference_code,
        "last_seen": last_seen_date,
        "location": "Wien",
        **fields,
    }


@pytest.fixture
def history(tmp_path):
    file_ids = iter(range(99))
    return lambda *rows: write_table(
        tmp_path / f"history-{next(file_ids)}.parquet", schemas.MASTER, rows
    )


def read_star_rows(spark, location) -> list:
    return [to_multiset(df) for df in Warehouse(spark, str(location)).star()]


def test_staging_deduplicates_postings_by_job_id(spark):
    rows = [
        make_posting("a", "latest", 1),
        make_posting("b", "latest", 2),
        make_posting("d", "tie"),
        make_posting("c", "tie"),
        make_posting("e", "undated", 9),
        make_posting("f", "undated", None),
        make_posting("g", "Not specified"),
        make_posting("h", ""),
        make_posting("i", "h", 2),
    ]
    assert to_sorted_tuples(
        stage_master(make_df(spark, schemas.MASTER, rows)), "job_id", "job_link"
    ) == [
        ("g", "g"),
        ("h", "i"),
        ("latest", "b"),
        ("tie", "c"),
        ("undated", "f"),
    ]


def test_rebuild_replaces_all_three_tables(spark, history, tmp_path):
    target = str(tmp_path / "star")
    jobs.build_star(
        spark,
        history(make_posting("old", technologies=["R"], requires_phd=True)),
        target,
    )
    new_posting = make_posting(
        "new",
        technologies=[" SQL ", "SQL", None],
        verlangt_studium=True,
        requires_master=True,
    )
    fact_df, technologies_df, requirements_df = jobs.build_star(
        spark, history(new_posting), target
    ).star()

    assert to_sorted_tuples(fact_df, "job_id", "posting_count") == [("new", 1)]
    assert to_sorted_tuples(technologies_df) == [
        ("new", "SQL"),
        ("new", "SQL"),
        ("new", None),
    ]
    assert to_sorted_tuples(requirements_df) == [
        ("new", "Abgeschlossenes Studium", "Education")
    ]


def test_quality_checks_detect_invalid_rows(spark):
    rows = [
        *[{"job_id": "twice", "clean_city": "", "country": "Italia"}] * 3,
        *[{"job_id": None, "clean_city": "Wien", "country": None}] * 2,
        {"job_id": "once", "clean_city": "Bern", "country": "Schweiz"},
    ]
    assert to_sorted_tuples(check_staging(make_df(spark, schemas.STAGING, rows))) == [
        ("accepted_values_country", 6, 1, False),
        ("not_null_clean_city", 6, 0, True),
        ("not_null_job_id", 6, 2, False),
        ("unique_job_id", 6, 1, False),
    ]


def test_failed_check_keeps_tables_and_failed_build_skips_checks(
    spark, history, tmp_path
):
    target = tmp_path / "star"
    with pytest.raises(FileNotFoundError):
        jobs.build_and_check(spark, str(tmp_path / "mistyped"), str(target))
    assert not target.exists()

    report_df = jobs.build_and_check(
        spark, history(make_posting("a", location=None)), str(target)
    )
    assert to_sorted_tuples(report_df.filter("NOT passed"), "check_name") == [
        ("not_null_clean_city",)
    ]
    assert Warehouse(spark, str(target)).star().fact.count() == 1


def test_upserts_match_full_rebuild_and_are_idempotent(spark, history, tmp_path):
    unchanged_posting = make_posting("kept", technologies=["R"])
    old_history_path = history(
        unchanged_posting,
        make_posting("gone", technologies=["R"]),
        make_posting("first", "repost", 1, title="Old", requires_phd=True),
        make_posting("z", "same facts", technologies=["SQL"]),
    )
    new_history_path = history(
        unchanged_posting,
        make_posting("new"),
        make_posting("second", "repost", 2, title="New", technologies=["dbt"]),
        make_posting("a", "same facts", technologies=["Kafka"]),
    )
    target = str(tmp_path / "star")
    rebuild_target = str(tmp_path / "rebuilt")
    assert (
        jobs.refresh_star(spark, old_history_path, target)
        .filter("change = 'inserted'")
        .count()
        == 4
    )
    original_rows = read_star_rows(spark, target)

    assert to_sorted_tuples(jobs.refresh_star(spark, new_history_path, target)) == [
        ("gone", "deleted", day(1), None, None, None),
        ("new", "inserted", None, day(1), None, None),
        ("repost", "updated", day(1), day(2), "Old", "New"),
    ]
    assert jobs.refresh_star(spark, new_history_path, target).isEmpty()
    assert Warehouse(spark, target).patches() == 1
    jobs.build_star(spark, new_history_path, rebuild_target)
    assert read_star_rows(spark, target) == read_star_rows(spark, rebuild_target)

    jobs.refresh_star(spark, old_history_path, target, max_patches=1)
    assert Warehouse(spark, target).patches() == 0
    assert read_star_rows(spark, target) == original_rows


def test_refresh_after_merge_compares_only_affected_vacancies(
    spark, tmp_path, monkeypatch
):
    master_path, target, rebuild_target = (
        str(tmp_path / name) for name in ("master", "star", "rebuilt")
    )
    store = MasterStore(spark, master_path)
    unchanged_postings = [make_posting(f"dormant {n}") for n in range(50)]
    duplicate_postings = [
        make_posting("undated", "shared", None),
        make_posting("rival", "shared", 5, title="Rival"),
    ]
    store.publish(
        make_df(spark, schemas.MASTER, unchanged_postings + duplicate_postings)
    )
    jobs.build_star(spark, master_path, target)

    changes = make_posting("undated", "shared", 3), make_posting("new", None, 3)
    store.merge(*(make_df(spark, schemas.TRACKED_MASTER, [row]) for row in changes))
    diff_calls, original_diff = [], jobs.diff_staging
    monkeypatch.setattr(
        jobs, "diff_staging", lambda *dfs: diff_calls.append(dfs) or original_diff(*dfs)
    )
    assert to_sorted_tuples(
        jobs.refresh_star(spark, master_path, target), "job_id", "change", "new_title"
    ) == [
        ("new", "inserted", None),
        ("shared", "updated", "Rival"),
    ]
    assert [df.count() for df in diff_calls[0]] == [1, 2]
    jobs.build_star(spark, master_path, rebuild_target)
    assert read_star_rows(spark, target) == read_star_rows(spark, rebuild_target)

    store.publish(store.read().filter("link != 'dormant 7'"))
    assert to_sorted_tuples(
        jobs.refresh_star(spark, master_path, target), "job_id", "change"
    ) == [("dormant 7", "deleted")]


def test_external_tables_are_conformed_to_schema(spark, tmp_path):
    external_tables = {
        "fact_job_postings": {
            "JOB_ID": "a",
            "Title": "Data Engineer",
            "PUBLICATION_DATE": "ab sofort",
            "FIRST_SEEN": "2024-01-01",
            "SCRAPED_AT": "2024-01-03T05:00:00",
        },
        "dim_job_technologies": {"JOB_ID": "a", "TECH_NAME": "SQL"},
        "dim_job_requirements": {"Job_Id": "b", "REQUIREMENT_NAME": "Informatik"},
    }
    for name, row in external_tables.items():
        write_table(
            tmp_path / name / "part.parquet",
            build_struct(**dict.fromkeys(row, STRING)),
            [row],
        )

    market_df = Warehouse(spark, str(tmp_path)).star().market()

    columns = (
        "job_title",
        "publication_date",
        "first_seen",
        "last_seen",
        "technologies",
        "requirements",
    )
    assert to_sorted_tuples(market_df, *columns) == [
        ("Data Engineer", None, day(1), day(3), ["SQL"], None)
    ]


def test_malformed_loads_are_quarantined_before_deduplication(spark, tmp_path):
    # The second row's JSON array is intentionally truncated.
    rows = [
        {
            "load_id": 1,
            "job_id": "a",
            "last_seen": "2024-01-01",
            "technologies": '[" SQL ", null]',
        },
        {
            "load_id": 2,
            "job_id": "a",
            "last_seen": "2024-01-02",
            "technologies": '["SQL", "Pyth',
        },
        {"load_id": 3, "last_seen": "01.01.2024"},
        {"load_id": 4, "last_seen": "2024-01-09"},
    ]
    loads_path = write_table(tmp_path / "loads.parquet", schemas.UNCHECKED_LOADS, rows)
    result = jobs.load_unchecked(spark, loads_path, str(tmp_path / "typed"))
    assert to_sorted_tuples(result.rows, "load_id", "last_seen", "technologies") == [
        (1, day(1), ["SQL", None]),
        (3, None, None),
    ]
    assert to_sorted_tuples(result.rejected, "load_id", "reason") == [
        (2, INVALID_TECHNOLOGIES_REASON)
    ]
