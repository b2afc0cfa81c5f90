"""Tests for migrating a history stored as a single JSON document. All job records are synthetic."""

import json
import pickle
import random

import pytest

from tests.helpers import (
    to_multiset,
    day,
    read_rows,
    temporary_sql_conf,
    sighting,
    to_sorted_tuples,
    write_table,
)
from vacancylens import schemas
from vacancylens.plans.history import merge_latest, migrate_document
from vacancylens.sources import large_document
from vacancylens.sources.master import CorruptMasterError, MasterStore

EDGE_CASE_TEXTS = [
    '{"link": "x"}, {',
    "]}",
    "\\",
    '\\"{',
    '"',
    "[[{{",
    "é 😀 \n\t",
    ",",
    "",
    "\\\\{\\",
]


@pytest.fixture
def migrate(spark, tmp_path):
    """Return a function that migrates a document using tiny input splits to exercise arbitrary split boundaries."""

    def run_migration(content: str | bytes, split_bytes: int = 97):
        (tmp_path / "history.json").write_bytes(
            content.encode() if isinstance(content, str) else content
        )
        with temporary_sql_conf(
            spark,
            {"files.maxPartitionBytes": str(split_bytes), "files.maxPartitionNum": "8"},
        ):
            migrate_document(
                spark, str(tmp_path / "history.json"), str(tmp_path / "master")
            )
        return MasterStore(spark, str(tmp_path / "master"))

    return run_migration


@pytest.mark.parametrize(
    "layout",
    [{"indent": 4, "ensure_ascii": False}, {"separators": ",:", "sort_keys": True}],
)
def test_history_round_trips_regardless_of_json_formatting(
    awkward_tables, migrate, layout
):
    rng = random.Random(1)
    jobs = read_rows(awkward_tables, "job_master")
    for job in jobs[::2]:
        job["title"] = "".join(rng.choices(EDGE_CASE_TEXTS, k=rng.choice([1, 5, 400])))
    document = {
        "notes": [{"jobs": [1]}, "]"],
        "jobs": [job | {"unknown": {"a": [{}, "}"]}} for job in jobs],
        "v": "{",
    }

    store = migrate(
        json.dumps(document, default=lambda value: value.isoformat(), **layout),
        split_bytes=997,
    )
    assert to_multiset(store.read()) == to_multiset(
        job.values() for job in jobs if job["link"]
    )


def test_migration_keeps_last_job_per_link_and_supports_later_merges(
    spark, tmp_path, migrate
):
    jobs = [
        {"link": "a", "title": "first", "last_seen": "2024-01-09"},
        {"link": ""},
        {},
        None,
    ]
    jobs += [{"link": "No Link"}, {"link": "a", "company": "last"}, {"link": "A"}]
    metadata = '"metadata": {"source": "made-up board", "total_jobs": 99}'
    store = migrate(
        f'\ufeff \n{{"jobs": [{{"link": "old"}}], {metadata}, "\\u006aobs": {json.dumps(jobs)}}}\n'
    )

    records = to_sorted_tuples(store.read(), "link", "title", "company")
    assert records == [("A", None, None), ("No Link", None, None), ("a", None, "last")]
    assert (store.source(), store.manifest()["total_jobs"]) == ("made-up board", 3)
    assert store.manifest()["migration"] == {
        "declared": 99,
        "read": 7,
        "dropped": 4,
        "kept": 3,
    }

    snapshots_path = write_table(
        tmp_path / "snapshots.parquet", schemas.SIGHTINGS, [sighting(1, 3, "a")]
    )
    pages_path = write_table(tmp_path / "pages.parquet", schemas.PAGES, [])
    merged_df = merge_latest(
        spark, snapshots_path, pages_path, str(tmp_path / "master")
    )
    assert to_sorted_tuples(merged_df, "link", "last_seen") == [
        ("A", None),
        ("No Link", None),
        ("a", day(3)),
    ]


def test_empty_jobs_array_produces_empty_history(migrate):
    store = migrate('{"jobs": [ ], "metadata": {}}')
    assert store.read().isEmpty() and store.manifest()["migration"]["declared"] is None


def test_large_document_is_read_with_at_most_one_job_per_row(spark, tmp_path):
    jobs = [{"link": str(n), "title": "x" * 100} for n in range(20_000)]
    (tmp_path / "large.json").write_text(json.dumps({"jobs": jobs}))
    with temporary_sql_conf(spark, {"files.maxPartitionBytes": "1500000"}):
        fragment_parts = large_document._read_fragment_parts(
            spark, str(tmp_path / "large.json")
        )
    assert len(fragment_parts.inputFiles()) == 2
    assert tuple(
        fragment_parts.selectExpr("max(length(data)) < 200", "count_if(starts)").first()
    ) == (True, len(jobs) + 2)


def test_broadcast_values_can_be_unpickled_without_the_package(
    spark, migrate, monkeypatch
):
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    migrate('{"jobs": []}')
    assert broadcast_values and b"vacancylens" not in pickle.dumps(broadcast_values)


# Deliberately corrupted documents.
@pytest.mark.parametrize(
    "content",
    [
        '{"jobs": [{"link": "a"}]',
        '{"jobs": [{"link": "a"}, {',
        '{"jobs": [{"link": "a"}]}{',
        '{"jobs": [{"link": "a"}]} {}',
        '{"jobs": [{"link": "a"},]}',
        '{"jobs": [,{"link": "a"}]}',
        '{"jobs": [{"link": "a"} {"link": "b"}]}',
        '{"jobs": {{"link": "a"}]}',
        '{"jobs": [{"link": "a", "requires_phd": "yes"}]}',
        '{"jobs": [{"link": "a"}], "other": [tru]}',
        '{"jobs": [{"link": "a"}], "other": NaN}',
        '{"jobs": [{"link": "a"}] "metadata": {}}',
        b'{"jobs": [{"link": "\xff"}]}',
        '[{"jobs": [{"link": "a"}]}]',
        '{"jobs": {"link": "a"}}',
        "{}",
    ],
)
def test_corrupt_document_raises_and_publishes_nothing(tmp_path, migrate, content):
    with pytest.raises(CorruptMasterError):
        migrate(content, split_bytes=4096)
    assert not (tmp_path / "master").exists()
