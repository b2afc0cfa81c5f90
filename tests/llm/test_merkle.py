import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, concat, lit, spark_partition_id, struct, when

from tests.helpers import get_executed_plan, temporary_sql_conf
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_clashing_columns
from vacancylens.llm.merkle import (
    DOCUMENT_FIELDS,
    build_manifest,
    diff_against_manifest,
    compute_root_from_proof,
    publish_manifest,
    read_manifest,
)
from vacancylens.llm.queries import verified_documents
from vacancylens.llm.shuffles import number_rows

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
GROUP_SIZES = {"en": 65, "de": 16, "": 1, "é": 2, "Z": 9, "\U0001f600": 3, "￮": 1}
ROWS = [
    *(
        (50 - 3 * n, f"s{n % 2}", lang, n, prose(n, 3))
        for lang, size in GROUP_SIZES.items()
        for n in range(size)
    ),
    *((doc_id, None, None, None, text) for doc_id, text in EDGE_CASE_ROWS),
    (7, "-", "en", -1, prose(7, 100_000)),
]


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row: tuple) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_tree(level: list[str], fan_out: int) -> tuple[str, list[tuple]]:
    proofs, positions = [()] * len(level), range(len(level))
    while len(level) > 1:
        sibling_groups = [
            level[start : start + fan_out] for start in range(0, len(level), fan_out)
        ]
        steps = [
            (sibling_groups[position // fan_out], position % fan_out)
            for position in positions
        ]
        proofs = [
            (*proof, ("".join(siblings[:i]), "".join(siblings[i + 1 :])))
            for proof, (siblings, i) in zip(proofs, steps)
        ]
        level, positions = [sha256(*siblings) for siblings in sibling_groups], [
            position // fan_out for position in positions
        ]
    return level[0], proofs


def reference_manifest(rows: list[tuple], fan_out: int = 2) -> tuple[str, list[tuple]]:
    """Return the Merkle root and each row with its leaf hash, subtree root and inclusion proof."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], reference_leaf_hash(row))
    ):
        groups[row[2]].append(row)
    sorted_groups = [
        groups[lang]
        for lang in sorted(
            groups, key=lambda lang: (lang is not None, (lang or "").encode())
        )
    ]
    subtrees = [
        reference_tree([*map(reference_leaf_hash, group)], fan_out)
        for group in sorted_groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], fan_out)
    return root, [
        (row, reference_leaf_hash(row), subroot, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            sorted_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


@pytest.mark.parametrize("fan_out, tile_nodes", [(2, 1024), (2, 4), (3, 10)])
def test_manifest_matches_reference_tree(spark, fan_out, tile_nodes):
    docs = with_clashing_columns(documents(spark, ROWS, DOCUMENTS_SCHEMA))
    with temporary_sql_conf(spark, {"adaptive.coalescePartitions.enabled": "false"}):
        manifest = build_manifest(docs, fan_out=fan_out, tile_nodes=tile_nodes)
    entries = manifest.entries.withColumn(
        "folded", compute_root_from_proof("leaf")
    ).collect()

    root, expected = reference_manifest(ROWS, fan_out)
    assert {manifest.root} == {row.folded for row in entries} == {root}
    assert Counter(
        (*row[:4], tuple(map(tuple, row.proof))) for row in entries
    ) == Counter((row[0], row[2], *rest) for row, *rest in expected)


def test_only_unmodified_documents_pass_verification(spark):
    tampered_text = when(col("doc_id") == 47, concat("text", lit(" "))).otherwise(
        col("text")
    )
    docs = documents(spark, ROWS, DOCUMENTS_SCHEMA).withColumn(
        "got", struct(*DOCUMENT_FIELDS).withField("text", tampered_text)
    )
    result_df = verified_documents(docs, "got")

    root, expected = reference_manifest(ROWS)
    assert Counter((*row[:5], row.verified) for row in result_df.collect()) == Counter(
        (row[0], leaf, subroot, root, sha256(*sum(proof, ())), row[0] != 47)
        for row, leaf, subroot, proof in expected
    )
    assert "Python" not in get_executed_plan(result_df)


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_table(spark):
    singleton = build_manifest(documents(spark, ROWS[:1], DOCUMENTS_SCHEMA))
    assert singleton.root == reference_leaf_hash(ROWS[0]) and singleton.entries.first()[
        2:
    ] == (singleton.root, singleton.root, [])

    empty = build_manifest(documents(spark, [], DOCUMENTS_SCHEMA))
    assert (empty.root, empty.entries.collect()) == (None, [])


def test_diff_against_published_manifest_reports_missing_duplicated_and_modified_rows(
    spark, tmp_path
):
    publish_manifest(
        build_manifest(documents(spark, ROWS, DOCUMENTS_SCHEMA)), str(tmp_path)
    )
    manifest = read_manifest(spark, str(tmp_path))
    modified_row = (*ROWS[1][:4], "other")
    copy_df = documents(spark, [modified_row, ROWS[2], *ROWS[2:]], DOCUMENTS_SCHEMA)

    assert manifest.root == reference_manifest(ROWS)[0]
    count_deltas = {ROWS[0]: -1, ROWS[1]: -1, modified_row: 1, ROWS[2]: 1}
    assert set(diff_against_manifest(manifest, copy_df).collect()) == {
        (row[0], reference_leaf_hash(row), delta) for row, delta in count_deltas.items()
    }


def test_number_rows_distributes_skewed_key_across_partitions(spark):
    df = spark.range(0, 9000, numPartitions=4).selectExpr(
        "int(id < 1000) AS tree", "7 AS member"
    )
    with temporary_sql_conf(spark, {"adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = (
            number_rows(df, "tree", ["member"], "slot")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(row.slot for row in numbered_rows) == sorted(
        [*range(1000), *range(8000)]
    )
    assert max(Counter(row.task for row in numbered_rows).values()) < 3000
