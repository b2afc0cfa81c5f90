"""Tests for posting enrichment and master table merges, using synthetic page text."""

import json
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.helpers import (
    to_multiset,
    day,
    page,
    sighting,
    make_df,
    to_sorted_tuples,
    write_table,
)
from vacancylens import schemas
from vacancylens.operators import enrichment, history
from vacancylens.operators.pages import compare_vocabularies, tag_technologies
from vacancylens.plans.history import import_history, backfill, merge_latest
from vacancylens.sources.master import (
    CorruptMasterError,
    MasterStore,
    export_master,
    import_master,
)
from vacancylens.sources.tables import InputTables
from vacancylens.vocabulary import DEFAULT_VOCABULARY, FALLBACK_LABEL, Phrase

SPARK_ERRORS = (PySparkException, Py4JJavaError)
A, B, C = (f"https://jobs.example/{name}" for name in "abc")

DAILY_SIGHTINGS = [
    [
        sighting(
            1,
            1,
            A,
            title="Old title",
            remote_status="remote",
            modification_date="2024-01-01",
        ),
        sighting(2, 1, B, title="Loses to the later row"),
        sighting(3, 1, B, remote_status=""),
        sighting(4, 1, ""),
    ],
    [
        sighting(
            5,
            2,
            A,
            title="New title",
            remote_status="",
            modification_date="Not specified",
        ),
        sighting(6, 2, C, title="Data Analyst"),
    ],
    [sighting(7, 3, B, title="Back again"), sighting(8, 3, None)],
]
MERGED_COLUMNS = [
    "link",
    "title",
    "remote_status",
    "modification_date",
    "first_seen",
    "last_seen",
]
EXPECTED_MERGED_ROWS = [
    (A, "Old title", "remote", "Not specified", day(1), day(2)),
    (B, "Data Professional", "", None, day(1), day(3)),
    (C, "Data Analyst", None, None, day(2), day(2)),
]


@pytest.fixture
def locations(tmp_path):
    """Return a factory that writes the first ``num_days`` snapshots and returns the merge job's path arguments."""
    pages_path = write_table(
        tmp_path / "pages.parquet", schemas.PAGES, [page(A, "Python")]
    )

    def prepare_merge_args(num_days: int) -> dict:
        rows = sum(DAILY_SIGHTINGS[:num_days], [])
        snapshots_path = write_table(
            tmp_path / f"snapshots-{num_days}.parquet", schemas.SIGHTINGS, rows
        )
        return {
            "snapshots": snapshots_path,
            "pages": pages_path,
            "master": str(tmp_path / "master"),
        }

    return prepare_merge_args


def test_enrichment_selects_board_or_external_page(spark):
    board_salary = "50.000 - 60.000 €"
    external_salary = "70.000 - 80.000 €"
    padding = "." * 200
    # Case name -> (job board page text, external page frames).
    cases = {
        "enough": ("SQL", ["Kafka" + padding]),
        "missing": (None, ["Power", "BI" + padding]),
        "just-long": ("nichts", [external_salary.ljust(200, ".")]),
        "too-short": ("nichts", ["Kafka".ljust(199, "🙂")]),
        "placeholder": (
            f"SQL {board_salary} KOOPERATIONSPARTNER",
            [f"Kafka {external_salary} {padding}"],
        ),
        "ams.at": ("SQL", [padding]),
        "no-outside-page": ("nichts", []),
    }
    postings, pages = [], []
    for name, (board_text, frames) in cases.items():
        postings.append(
            sighting(
                1, 1, f"http://{name}", title=name, external_url=f"http://out/{name}"
            )
        )
        pages += [page(f"http://{name}", board_text)] * bool(board_text)
        pages += [
            page(f"http://out/{name}", text, 9 + n) for n, text in enumerate(frames)
        ]

    enriched_df = enrichment.enrich_postings(
        make_df(spark, schemas.SIGHTINGS, postings),
        make_df(spark, schemas.PAGES, pages[::-1] * 2),
        DEFAULT_VOCABULARY,
    )

    assert to_sorted_tuples(
        enriched_df, "title", "resolved_url", "technologies", "salary_extracted"
    ) == [
        ("ams.at", "http://out/ams.at", [FALLBACK_LABEL], "Not specified"),
        ("enough", "http://enough", ["SQL"], "Not specified"),
        (
            "just-long",
            "http://out/just-long",
            [FALLBACK_LABEL],
            "70.000 € - 80.000 € / Year",
        ),
        ("missing", "http://out/missing", ["Power BI"], "Not specified"),
        (
            "no-outside-page",
            "http://no-outside-page",
            [FALLBACK_LABEL],
            "Not specified",
        ),
        (
            "placeholder",
            "http://out/placeholder",
            ["Kafka"],
            "50.000 € - 60.000 € / Year",
        ),
        ("too-short", "http://too-short", [FALLBACK_LABEL], "Not specified"),
    ]


def test_compare_vocabularies_matches_diff_of_separate_tagging_runs(
    spark, awkward_tables
):
    pages_df = InputTables(spark, awkward_tables).pages()
    new_vocabulary = [phrase._replace(whole_word=True) for phrase in DEFAULT_VOCABULARY]
    new_vocabulary.append(Phrase("technology", "Scrum", "scrum"))
    old_tags, new_tags = (
        {
            (row.url, row.frame_index, name)
            for row in tagged_df.collect()
            for name in row.technologies
        }
        for tagged_df in (
            tag_technologies(pages_df, DEFAULT_VOCABULARY),
            tag_technologies(pages_df, new_vocabulary),
        )
    )
    counts = [
        Counter(name for *_, name in tags)
        for tags in (old_tags & new_tags, new_tags - old_tags, old_tags - new_tags)
    ]
    assert all(counts)
    expected = [
        (name, *(count[name] for count in counts))
        for name in sorted(set().union(*counts))
    ]
    assert (
        to_sorted_tuples(
            compare_vocabularies(pages_df, DEFAULT_VOCABULARY, new_vocabulary)
        )
        == expected
    )


def test_daily_merge_updates_mutable_fields_and_is_idempotent(spark, locations):
    for num_days in (1, 2, 3):
        master_df = merge_latest(spark, **locations(num_days))
    assert to_sorted_tuples(master_df, *MERGED_COLUMNS) == EXPECTED_MERGED_ROWS

    assert to_multiset(
        merge_latest(spark, **locations(3), source="made-up board")
    ) == to_multiset(master_df)
    manifest = MasterStore(spark, locations(3)["master"]).manifest()
    assert (manifest["source"], manifest["total_jobs"]) == ("made-up board", 3)
    assert manifest["last_updated_at"]


def test_backfill_matches_daily_merges_and_rebuild_discards_history(spark, locations):
    master_df = backfill(spark, **locations(3))
    assert to_sorted_tuples(master_df, *MERGED_COLUMNS) == EXPECTED_MERGED_ROWS
    assert to_multiset(backfill(spark, **locations(3))) == to_multiset(master_df)

    rebuilt_df = merge_latest(spark, **locations(3), rebuild=True)
    assert to_sorted_tuples(rebuilt_df, *MERGED_COLUMNS) == [
        (B, "Back again", None, None, day(3), day(3))
    ]


def test_merge_raises_without_snapshot(spark, locations, tmp_path):
    for snapshots_path in (locations(0)["snapshots"], str(tmp_path / "missing")):
        with pytest.raises(history.NoSnapshotError):
            merge_latest(spark, **locations(0) | {"snapshots": snapshots_path})


def test_merge_raises_on_corrupt_master_without_modifying_it(
    spark, locations, tmp_path
):
    corrupt_file = tmp_path / "master" / "part-0.parquet"
    corrupt_file.parent.mkdir()
    corrupt_file.write_text("deliberately not Parquet")
    with pytest.raises(SPARK_ERRORS):
        merge_latest(spark, **locations(1))
    assert list(corrupt_file.parent.iterdir()) == [corrupt_file]

    write_table(corrupt_file, schemas.PAGES, [page(A, "some other table")])
    with pytest.raises(CorruptMasterError):
        merge_latest(spark, **locations(1))


def test_json_export_round_trip_is_lossless(spark, awkward_tables, tmp_path):
    master_df = InputTables(spark, awkward_tables).master()
    export_master(master_df, str(tmp_path))
    assert to_multiset(import_master(spark, str(tmp_path))) == to_multiset(master_df)


@pytest.mark.parametrize("metadata", [{}, {"metadata": {"total_jobs": 3}}])
def test_imports_history_from_single_json_document(spark, tmp_path, metadata):
    jobs = [
        {"link": A, "last_seen": "2024-01-01", "processed_at": "2024-01-01T06:00:00"},
        {"link": A, "last_seen": "2024-01-02", "technologies": ["SQL"], "unknown": 1},
        {"title": "no link"},
    ]
    json_path = tmp_path / "history.json"
    json_path.write_text(json.dumps({**metadata, "jobs": jobs}, indent=4))
    imported_df = import_history(spark, str(json_path), str(tmp_path / "master"))
    assert to_sorted_tuples(imported_df, "link", "last_seen", "technologies") == [
        (A, day(2), ["SQL"])
    ]


# Deliberately corrupted exports.
@pytest.mark.parametrize(
    "name, content",
    [
        ("document.json", '{"jobs": [{"link": "a"}, {"li'),
        ("document.json", ""),
        ("lines/part.json", '{"link": "a"}\n{"li'),
        ("lines/part.json", '{"jobs": []}'),
    ],
)
def test_import_raises_on_corrupt_json(spark, tmp_path, name, content):
    (tmp_path / "lines").mkdir()
    (tmp_path / name).write_text(content)
    with pytest.raises((CorruptMasterError, *SPARK_ERRORS)):
        import_master(spark, str(tmp_path / name.split("/")[0])).collect()
