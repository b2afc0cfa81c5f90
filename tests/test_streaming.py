"""Streaming tests for late, duplicate and out-of-order input, restarts, and failures between commits."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    day,
    land,
    listing,
    page,
    make_response,
    run,
    sighting,
    make_df,
    to_sorted_tuples,
    write_table,
)
from vacancylens import schemas
from vacancylens.plans.history import merge_latest
from vacancylens.schemas import LONG, STRING, build_struct
from vacancylens.sources.document_files import stream_document_folder
from vacancylens.sources.master import MasterStore
from vacancylens.sources.snapshots import read_sightings
from vacancylens.sources.versions import VersionedFolder
from vacancylens.streaming.demand import NewPostingTechDemand
from vacancylens.streaming.history import LiveHistory
from vacancylens.streaming.ingest import DocumentLoader, LiveSnapshots
from vacancylens.streaming.runtime import read_parquet_stream
from vacancylens.streaming.sessions import PostingSessions
from vacancylens.streaming.tables import AppendOnlyTable, CounterTable, UpsertTable
from vacancylens.streaming.volumes import RollingCityVolume, EmployerVolume
from vacancylens.vocabulary import REMOTE

A, B = "http://a.example", "http://b.example"


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes input rows and runs the job from its checkpoint until it catches up."""

    def write_and_run(job, *rows, schema=schemas.SIGHTINGS):
        folder = land(tmp_path / "arrivals", schema, rows)
        job.start(read_parquet_stream(spark, folder, schema)).awaitTermination()
        return job.read()

    return write_and_run


@pytest.fixture
def crash_after_next_publish(monkeypatch):
    """Return a function that injects a crash after the next publish, before the checkpoint is committed."""

    def inject_crash():
        original_publish = VersionedFolder.publish

        def publish_and_crash(self, *args, **kwargs):
            monkeypatch.setattr(VersionedFolder, "publish", original_publish)
            original_publish(self, *args, **kwargs)
            raise RuntimeError("simulated crash")

        monkeypatch.setattr(VersionedFolder, "publish", publish_and_crash)
        return pytest.raises(StreamingQueryException, match="simulated crash")

    return inject_crash


def test_history_is_independent_of_arrival_order(
    spark, tmp_path, target, deliver, crash_after_next_publish
):
    seed_row = {
        "link": B,
        "title": "Known",
        "remote_status": "stored",
        "last_seen": day(9),
    }
    job = LiveHistory(
        spark,
        target,
        pages=write_table(
            tmp_path / "pages.parquet",
            schemas.PAGES,
            [page(A, "Kafka"), page(B, "SQL")],
        ),
        seed=write_table(tmp_path / "seed.parquet", schemas.MASTER, [seed_row]),
    )
    newest_row = sighting(
        5, 5, A, title="Analyst", remote_status="newest", modification_date=""
    )
    with crash_after_next_publish():
        deliver(job, newest_row, sighting(6, 5, B, title="Changed", remote_status=""))
    late_row = sighting(
        1, 2, A, title="Analyst", remote_status="late", modification_date="only value"
    )
    master_df = deliver(job, late_row, newest_row, sighting(2, 2, None))

    assert master_df.columns == schemas.MASTER.names
    columns = (
        "title",
        "technologies",
        "remote_status",
        "modification_date",
        "first_seen",
        "last_seen",
    )
    assert to_sorted_tuples(master_df, *columns) == [
        ("Analyst", ["Kafka"], "newest", "only value", day(2), day(5)),
        ("Known", None, "stored", None, None, day(9)),
    ]


def test_micro_batch_writes_only_changed_records(
    spark, tmp_path, target, deliver, monkeypatch
):
    monkeypatch.setattr(MasterStore, "max_patches", 2)
    seed_path = write_table(
        tmp_path / "seed.parquet",
        schemas.MASTER,
        [{"link": str(n)} for n in range(100)],
    )
    job = LiveHistory(
        spark,
        target,
        write_table(tmp_path / "pages.parquet", schemas.PAGES, []),
        seed=seed_path,
    )

    def count_rows_per_folder() -> list[int]:
        return [
            spark.read.parquet(folder).count()
            for folder in VersionedFolder(spark, target).current.folders
        ]

    deliver(job, sighting(1, 1, "7"), sighting(2, 1, A))
    deliver(job, sighting(3, 2, "7"), sighting(2, 1, A))
    assert count_rows_per_folder() == [100, 2, 1]

    master_df = deliver(job, sighting(4, 3, "8"))
    assert count_rows_per_folder() == [100, 3]
    assert (
        master_df.count() == MasterStore(spark, target).manifest()["total_jobs"] == 101
    )
    assert to_sorted_tuples(
        master_df.dropna(subset="last_seen"), "link", "last_seen"
    ) == [("7", day(2)), ("8", day(3)), (A, day(1))]


def test_batch_merge_between_micro_batches_preserves_event_order(
    spark, tmp_path, target, deliver
):
    pages_path = write_table(tmp_path / "pages.parquet", schemas.PAGES, [])
    job = LiveHistory(spark, target, pages_path)
    deliver(job, sighting(5, 5, A, modification_date="day 5", remote_status="day 5"))
    batch_rows = [
        sighting(6, 6, A, modification_date="day 6"),
        sighting(7, 6, B, modification_date="day 6"),
    ]
    merge_latest(
        spark,
        write_table(tmp_path / "sixth.parquet", schemas.SIGHTINGS, batch_rows),
        pages_path,
        target,
    )

    late_rows = [
        sighting(n, 2, link, modification_date="day 2", remote_status="day 2")
        for n, link in enumerate((A, B))
    ]
    assert to_sorted_tuples(
        deliver(job, *late_rows),
        "link",
        "modification_date",
        "remote_status",
        "first_seen",
        "last_seen",
    ) == [
        (A, "day 6", "day 5", day(2), day(6)),
        (B, "day 6", "day 2", day(2), day(6)),
    ]


def test_late_page_rewrites_only_affected_links(spark, target, deliver, monkeypatch):
    monkeypatch.setattr(AppendOnlyTable, "max_folders", 2)
    job = LiveSnapshots(spark, target)
    deliver(
        job,
        *(make_response(1, term, 2, [listing(str(term))]) for term in range(50)),
        schema=schemas.SEARCH_RESPONSES
    )
    deliver(job, make_response(1, 7, 1, None), schema=schemas.SEARCH_RESPONSES)
    written_df = spark.read.parquet(VersionedFolder(spark, target).current.folders[-1])
    assert to_sorted_tuples(written_df, "source_term_match", "withdrawn") == [
        ("term 7", True)
    ]

    deliver(
        job, make_response(1, 8, 1, [listing("7")]), schema=schemas.SEARCH_RESPONSES
    )
    assert len(VersionedFolder(spark, target).current.folders) == 1
    assert read_sightings(spark, target).count() == 50


def test_empty_file_is_quarantined_once(spark, tmp_path, target):
    (tmp_path / "documents" / "day").mkdir(parents=True)
    job = DocumentLoader(spark, target)
    for name, content in (("day/empty.json", ""), ("good.json", "{}")):
        (tmp_path / "documents" / name).write_text(content)
        job.watch(str(tmp_path / "documents")).awaitTermination()
        assert to_sorted_tuples(job.quarantine(), "file_name") == [("empty.json",)]


def test_late_failed_page_retracts_subsequent_pages(spark, target, deliver):
    job = LiveSnapshots(spark, target)

    def ingest_responses(*responses):
        return to_sorted_tuples(
            deliver(job, *responses, schema=schemas.SEARCH_RESPONSES),
            "extracted_at",
            "title",
        )

    assert ingest_responses(
        make_response(1, 1, 1, [listing("a", "Data one")]),
        make_response(1, 2, 2, [listing("a", "Data two")]),
        make_response(2, 1, 2, [listing("a", "Data next run")]),
    ) == [(run(1), "Data two"), (run(2), "Data next run")]
    assert ingest_responses(
        make_response(1, 2, 1, None), make_response(2, 1, 1, [])
    ) == [(run(1), "Data one")]


def test_documents_are_loaded_exactly_once(
    spark, tmp_path, target, crash_after_next_publish
):
    folder = tmp_path / "documents"
    folder.mkdir()
    job = DocumentLoader(spark, target)

    def load_document(name: str, content: str):
        (folder / name).write_text(content)
        job.start(stream_document_folder(spark, str(folder))).awaitTermination()

    with crash_after_next_publish():
        load_document(
            "good.json",
            json.dumps({"jobs": [{"link": A}, {"link": A}, {"link": ""}]}, indent=1),
        )
    # Intentionally truncated JSON.
    load_document("cut.json", '{"jobs": [{"link": "complete"}, {')

    assert (
        to_sorted_tuples(job.postings(), "file_name", "link") == [("good.json", A)] * 2
    )
    assert to_sorted_tuples(job.quarantine(), "file_name") == [("cut.json",)]
    assert to_sorted_tuples(job.read().groupBy().sum()) == [(2, 1, 2, 1)]


def test_employer_volume_does_not_double_count_after_crash(
    spark, target, deliver, crash_after_next_publish
):
    job = EmployerVolume(spark, target)
    duplicate_row = sighting(1, 1, A, company="")
    with crash_after_next_publish():
        deliver(job, duplicate_row, duplicate_row, sighting(2, 30, A, company="Acme"))
    evening_row = sighting(3, 1, A, remote_status=REMOTE) | {"extracted_at": run(1, 23)}
    assert to_sorted_tuples(deliver(job, duplicate_row, evening_row)) == [
        (day(1), "Exciting Company", 2, 1, 1),
        (day(30), "Acme", 1, 1, 0),
    ]


@pytest.mark.parametrize(
    "job_type, windows", [(EmployerVolume, 1), (RollingCityVolume, 7)]
)
def test_drops_only_rows_exceeding_max_late_days(
    spark, target, deliver, job_type, windows
):
    job = job_type(spark, target, max_late_days=10)
    deliver(job, sighting(1, 100, "on time", location="Wien"))
    counts_df = deliver(
        job,
        sighting(2, 91, "late", location="Wien"),
        sighting(3, 1, "too late", location="Wien"),
    )
    assert counts_df.groupBy().sum("postings").first()[0] == 2 * windows


def test_link_is_counted_once_per_sliding_window(spark, target, deliver):
    job = RollingCityVolume(spark, target)
    deliver(job, *(sighting(n, n, A, location="1010 Wien") for n in range(10, 70, 10)))
    counts_df = deliver(
        job, *(sighting(n, n, A, location="1020 Wien") for n in range(15, 60, 10))
    )
    assert to_sorted_tuples(counts_df) == [(day(n), "Wien", 1) for n in range(4, 61)]


def test_late_sighting_merges_two_sessions(spark, target, deliver):
    job = PostingSessions(spark, target)
    assert to_sorted_tuples(
        deliver(job, sighting(1, 1, A), sighting(2, 7, A), sighting(3, 4, B))
    ) == [
        (A, run(1), run(1), 1, True),
        (A, run(7), run(7), 1, False),
        (B, run(4), run(4), 1, False),
    ]
    assert to_sorted_tuples(deliver(job, sighting(4, 4, A), sighting(5, 8, A))) == [
        (A, run(1), run(8), 4, False),
        (B, run(4), run(4), 1, True),
    ]


def test_tech_demand_waits_for_both_streams_and_updates_on_late_sightings(
    spark, tmp_path, target
):
    def run_demand_job(sightings, pages, known_links):
        master_df = make_df(
            spark, schemas.MASTER, [{"link": link} for link in known_links]
        )
        job = NewPostingTechDemand(spark, target, master_df)
        job.start(
            read_parquet_stream(
                spark,
                land(tmp_path / "s", schemas.SIGHTINGS, sightings),
                schemas.SIGHTINGS,
            ),
            read_parquet_stream(
                spark, land(tmp_path / "p", schemas.PAGES, pages), schemas.PAGES
            ),
        ).awaitTermination()
        return to_sorted_tuples(job.read())

    assert run_demand_job(
        [sighting(1, 5, A), sighting(2, 5, B), sighting(3, 5, "known")],
        [page(A, "Kafka"), page("known", "SQL"), page(B, "Docker", frame_index=1)],
        known_links=["known"],
    ) == [(day(5), "Kafka", 1)]
    assert run_demand_job(
        [sighting(4, 2, A)],
        [page(A, "Kafka"), page(B, "dbt")],
        known_links=["known", A, B],
    ) == [
        (day(2), "Kafka", 1),
        (day(5), "dbt", 1),
    ]


def test_compaction_preserves_results_and_lost_checkpoint_is_detected(spark, tmp_path):
    schema = build_struct(key=STRING, n=LONG)
    counter_table = CounterTable(
        spark, str(tmp_path / "sums"), build_struct(key=STRING), ["n"]
    )
    upsert_table = UpsertTable(spark, str(tmp_path / "latest"), schema, "key")
    for table in (counter_table, upsert_table):
        table.max_folders = 2
        for batch_id, values in enumerate(
            [{"a": 1, "b": 1}, {"a": -1}, {"c": 5}, {"c": 2}]
        ):
            table.add(
                make_df(spark, schema, [{"key": k, "n": n} for k, n in values.items()]),
                batch_id,
            )
        assert len(VersionedFolder(spark, table.location).current.folders) == 2
        with pytest.raises(RuntimeError, match="ahead of its checkpoint"):
            table.add(make_df(spark, schema, []), 0)

    assert to_sorted_tuples(counter_table.read()) == [("b", 1), ("c", 7)]
    assert to_sorted_tuples(upsert_table.read()) == [("a", -1), ("b", 1), ("c", 2)]
