"""All chat turns in these tests are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import size, split

from tests.helpers import to_multiset, to_sorted_tuples
from tests.llm.corpus import documents, prose, with_clashing_columns
from vacancylens.llm.prefix_trie import (
    build_trie,
    hash_ending_conversations,
    with_last_turn,
)
from vacancylens.llm.queries import shared_prefixes

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SUMMARY_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)
EDGE_CASE_TURNS = [
    (None, 0, "user", "belongs nowhere"),
    *[
        (-5, None, None, None),
        (-5, 0, "user", "b"),
        (-5, 0, "user", "a"),
        (-5, 0, "assistant", "z"),
    ],
    *[(-4, 1, "", ""), (-4, 2, "assistant", "z"), (-4, 3, "user", "a")],
    *[(-3, 7, "user", "twice")] * 2,
    *[(-2, 0, "user", "ab"), (-1, 0, "usera", "b")],
    *[
        (conv_id, 0, "user", prose(1, 50_000) + suffix)
        for conv_id, suffix in ((200, "a"), (201, "b"), (1000, "a"))
    ],
]


def random_turns() -> list[tuple]:
    rng = random.Random(3)
    texts = [
        rng.choices(["hi", "né 😀", ""], [6, 2, 1], k=rng.randint(1, 5))
        for _ in range(120)
    ]
    long_conv = [f"line {n}" for n in range(40)]
    texts += [long_conv, long_conv, long_conv[:9], long_conv[:17] + ["other"] * 20]
    rows = [
        (conv_id, 10 * n, ("user", "assistant")[n % 2], text)
        for conv_id, conv in enumerate(texts)
        for n, text in enumerate(conv)
    ]
    return rng.sample(rows, len(rows)) + EDGE_CASE_TURNS


def reference_conversations(rows: list[tuple]) -> dict[int, tuple]:
    conversations = defaultdict(tuple)
    valid_turns = [
        (c, turn is not None, turn or 0, role or "", text or "")
        for c, turn, role, text in rows
        if c is not None
    ]
    for conv_id, _, _, role, text in sorted(valid_turns):
        conversations[conv_id] += ((role, text),)
    return conversations


def reference_trie(conversations: dict[int, tuple]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = {
        node: sum(other[:-1] == node for other in ids_by_prefix if other)
        for node in ids_by_prefix
    }

    def summarize_node(node: tuple) -> tuple:
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in ids_by_prefix[node]
            if conversations[conv_id] == node
        )
        return (
            ids_by_prefix[node][0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids_by_prefix[node]),
            child_counts[node],
            sum(not child_counts[other] for other in subtree),
            sum(
                (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            hashlib.sha256(ending_ids.encode()).hexdigest(),
        )

    return [summarize_node(node) for node in ids_by_prefix]


def test_trie_matches_reference(spark):
    rows = random_turns()
    conv_ids_df = documents(
        spark, [(-9,), (-9,), (5000,), (3,), (None,)], "conv_id long"
    )
    result = shared_prefixes(
        with_clashing_columns(documents(spark, rows, TURNS_SCHEMA)), conv_ids_df
    )
    assert to_multiset(result) == to_multiset(
        reference_trie(reference_conversations(rows) | {-9: (), 5000: ()})
    )


@pytest.mark.parametrize("branch_conversations, block_turns", [(3, 1000), (30, 4)])
def test_splitting_large_branches_and_long_conversations_preserves_trie(
    spark, branch_conversations, block_turns
):
    rows = random_turns()
    trie = build_trie(
        documents(spark, rows, TURNS_SCHEMA),
        branch_conversations=branch_conversations,
        block_turns=block_turns,
    )
    nodes = trie.nodes.join(
        hash_ending_conversations(trie, chunk_ids=2), "node", "left"
    ).fillna(hashlib.sha256().hexdigest())
    assert to_multiset(nodes.select(*SUMMARY_COLUMNS, "ends_sha256")) == to_multiset(
        reference_trie(reference_conversations(rows))
    )


def test_job_count_does_not_scale_with_shared_prefix_length(spark):
    def count_jobs(shared_turns: int) -> int:
        texts = [
            [f"line {n}" for n in range(shared_turns)] + [f"side {c % 2}", f"end {c}"]
            for c in range(12)
        ]
        rows = [
            (c, n, "user", text)
            for c, conv in enumerate([*texts, texts[0][:1]])
            for n, text in enumerate(conv)
        ]
        tracker = spark.sparkContext.statusTracker()
        baseline_job_id = max(tracker.getJobIdsForGroup(), default=0)
        nodes = build_trie(
            documents(spark, rows, TURNS_SCHEMA), branch_conversations=3
        ).nodes
        assert to_multiset(nodes.select(*SUMMARY_COLUMNS)) == to_multiset(
            [node[:-1] for node in reference_trie(reference_conversations(rows))]
        )
        return max(tracker.getJobIdsForGroup()) - baseline_job_id

    assert count_jobs(200) < 1.2 * count_jobs(2)


def test_small_trie_matches_hand_computed_values(spark):
    rows = [(1, 0, "user", "a b c"), (2, 0, "user", "a b c"), (3, 0, "user", "a b c")]
    rows += [(2, 1, "assistant", "yes"), (3, 1, "assistant", "no")]
    turns = documents(spark, rows, TURNS_SCHEMA)
    nodes = with_last_turn(build_trie(turns, tokens=size(split("text", " "))), turns)
    assert to_sorted_tuples(nodes, *SUMMARY_COLUMNS, "n_ended", "text") == [
        (1, 0, None, 3, 1, 2, 6, 0, None),
        (1, 1, 1, 3, 2, 2, 6, 1, "a b c"),
        (2, 2, 1, 1, 0, 1, 0, 1, "yes"),
        (3, 2, 1, 1, 0, 1, 0, 1, "no"),
    ]


def test_empty_input_returns_no_nodes(spark):
    assert shared_prefixes(documents(spark, [], TURNS_SCHEMA)).collect() == []
