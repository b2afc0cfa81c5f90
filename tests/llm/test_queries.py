"""Tests for the built-in corpus queries and the pipeline, using synthetic tables and the sample data."""

import hashlib
import json
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark import cloudpickle

import corpus_pipeline
from tests.helpers import to_multiset, read_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    clashing_columns_preserved,
    prose,
    with_clashing_columns,
)
from vacancylens.llm import queries
from vacancylens.llm.forests import Forest
from vacancylens.llm.pii import train_default_model
from vacancylens.llm.queries_sql import BENCHMARK_OVERLAP
from vacancylens.llm.tables import load_tokenizer, read_table

# Fake credential for testing.
SECRET = 'token = "7c1e94b0d35fa8260b9e4d71c3a5f8e2069bd4a7"'
BENCHMARK_ITEM = prose(50, 30)
TEXTS = [
    (1, prose(1, 1500)),
    (2, prose(1, 1500)),
    (3, prose(1, 1500) + " ka"),
    (4, f"{prose(4, 90)} {BENCHMARK_ITEM} {prose(5, 90)}"),
    (5, f"{prose(6, 90)} {SECRET} mi.ra@post.example 10.0.0.1"),
    (6, prose(7, 60)),
    (6, prose(7, 60)),
    (None, prose(8, 60)),
    (7, None),
    (8, ""),
    (9, "404 404 404"),
    (10, prose(9, 60_000)),
]


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def write_corpus(corpus_dir, texts: list[tuple], benchmark_items: list[str]) -> str:
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None if doc_id == 6 else "ka",
            "n_chars": text and len(text) or None,
        }
        for doc_id, text in texts
    ]
    columns = {
        "doc_id": pa.int64(),
        **dict.fromkeys(("text", "lang", "source"), pa.string()),
        "n_chars": pa.int64(),
    }
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(columns)), corpus_dir / "documents.parquet"
    )
    benchmark = {
        "item_id": pa.array(range(9, 9 + len(benchmark_items)), pa.int64()),
        "text": pa.array(benchmark_items, pa.string()),
    }
    pq.write_table(pa.table(benchmark), corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, TEXTS, [BENCHMARK_ITEM])
    input_df = docs = with_clashing_columns(read_table(spark, corpus_dir, "documents"))
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes and clashing_columns_preserved(
            docs.collect()
        )
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        rows_by_stage[name] = docs.collect()

    assert {
        name: Counter(row.doc_id for row in rows)
        for name, rows in rows_by_stage.items()
    } == {
        "language_id": Counter([1, 2, 3, 4, 5, 6, 6, None, 10]),
        "simhash_near_dedup": Counter([1, 4, 5, 6, None, 10]),
        **dict.fromkeys(
            ["decontamination", "secret_scan", "byte_bpe"], Counter([1, 5, 6, None, 10])
        ),
    }
    assert all(row.n_chars == len(row.text) for row in rows_by_stage["secret_scan"])
    assert all(row.lossless and row.lang == "ka" for row in rows_by_stage["byte_bpe"])
    for doc_id, decoded in docs.select(
        "doc_id", load_tokenizer(spark).decode("token_ids")
    ).collect():
        assert decoded.decode() == dict(TEXTS)[doc_id].replace(
            SECRET, 'token = "[SECRET]"'
        )


def test_pipeline_accepts_empty_tables(spark, tmp_path):
    tokens = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert (tokens.columns, tokens.count()) == (
        ["doc_id", "lang", "source", "token_ids", "n_tokens", "lossless"],
        0,
    )


def test_digests_match_hand_computed_values(spark, tmp_path):
    text = f"é a@b.example 1.2.3.4 x@y.example; call 212-555-0147, {SECRET}"
    corpus_dir = write_corpus(
        tmp_path,
        [(1, text), (2, "Hello world"), *EDGE_CASE_ROWS],
        ["hello", "WORLD!", "unseen"],
    )

    def collect_by_doc_id(query) -> dict:
        result = query(spark, corpus_dir).collect()
        assert len(result) == 2 + len(EDGE_CASE_ROWS)
        return {row.doc_id: row[1:] for row in result}

    overlap, pii, tokens = map(
        collect_by_doc_id,
        (queries.benchmark_overlap, queries.personal_data, queries.token_round_trip),
    )
    base_spans = "email:2:13,email:22:33,ip:14:21"
    assert (overlap[2], overlap[900]) == (
        (2, 2, 2, sha256("10,9"), True),
        (0, 0, 0, sha256(""), False),
    )
    assert pii[1] == (2, 1, 0, 0, sha256(base_spans), f"{base_spans},phone:40:52")
    assert pii[900] == (0, 0, 0, 0, sha256(""), "")
    assert tokens[2] == (
        2,
        sha256(np.array([15496, 995], "<u4").tobytes()),
        sha256("Hello world"),
    )
    assert collect_by_doc_id(queries.leaked_secrets)[1][-1] == "quoted_value:63:103"
    assert collect_by_doc_id(queries.balanced_shards)[2][:3] == (
        12,
        zlib.crc32(b"Hello world"),
        "bytes",
    )


def test_deduplication_queries_match_hand_computed_values(spark, tmp_path):
    passage = prose(1, 60)[:300]
    texts = [
        (1, f"é{passage}"),
        (2, f"{passage}|x|{passage}"),
        (3, None),
        (4, "Hello world"),
        (5, "hello  WORLD"),
    ]
    corpus_dir = write_corpus(tmp_path, texts, [])

    removals = sorted(queries.repeated_passages(spark, corpus_dir).collect())
    assert removals[:3] == [
        (1, 302, 300, 1, sha256("é")),
        (2, 603, 600, 2, sha256("|x|")),
        (3, 0, 0, 0, sha256("")),
    ]
    duplicate_groups = sorted(queries.near_duplicates(spark, corpus_dir).collect())
    fingerprint = xxhash.xxh64_hexdigest(b"hello world", 42)
    assert duplicate_groups[2:] == [
        (3, "0" * 16, 3),
        (4, fingerprint, 4),
        (5, fingerprint, 4),
    ]


def test_benchmark_overlap_matches_reference_sql(spark, sample_tables):
    _, expected = run_sql(sample_tables, BENCHMARK_OVERLAP)
    assert any(row[-1] for row in expected)
    assert to_multiset(queries.benchmark_overlap(spark, sample_tables)) == to_multiset(
        expected
    )


def test_held_out_language_accuracy_on_sample_data(spark, sample_tables):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_tables, "documents")
    }
    held_out = [
        row
        for row in queries.document_languages(spark, sample_tables).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        i for i in labels if zlib.crc32(str(i).encode()) % 5 == 0
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97


def test_nearest_neighbour_recall_on_sample_data(spark, sample_tables):
    rows = read_rows(sample_tables, "embeddings")
    ids = np.array([row["vec_id"] for row in rows])
    matrix = np.array([row["embedding"] for row in rows])
    scores = np.where(np.eye(len(ids)), -np.inf, matrix @ matrix.T)
    exact = {
        (i, j)
        for i, row in zip(ids, scores)
        if i % 20 == 0
        for j in ids[np.argsort(-row)[:20]]
    }
    retrieved = [
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, sample_tables).collect()
    ]
    assert len(retrieved) == len(exact) and len(
        exact.intersection(retrieved)
    ) >= 0.98 * len(exact)


def test_models_unpickle_without_importing_package(tmp_path):
    script = "import json, pickle, sys; pickle.load(sys.stdin.buffer); print(json.dumps(list(sys.modules)))"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps((train_default_model(), Forest)),
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert "vacancylens" not in json.loads(result.stdout)
