import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    clashing_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)
from vacancylens.llm import repeats
from vacancylens.llm.repeats import remove_repeats, repeat_groups
from vacancylens.llm.suffix_array import maximal_repeats


def reference_removals(rows: list[tuple], length: int) -> Counter:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[i : i + length] for _, data in texts for i in range(len(data) - length + 1)
    )
    expected = Counter()
    for doc_id, data in texts:
        repeat_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                repeat_mask[i : i + length] = True
        num_spans = sum(flag for flag, _ in groupby(repeat_mask.tolist()))
        expected[
            doc_id, num_spans, np.frombuffer(data, np.uint8)[~repeat_mask].tobytes()
        ] += 1
    return expected


def summarize_removals(result: list) -> Counter:
    return Counter(
        (r.doc_id, len(r.deduplicated.removed), bytes(r.deduplicated.kept))
        for r in result
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.text("ab\0", max_size=12), st.integers(1, 3)), max_size=4),
    st.integers(1, 4),
)
def test_maximal_repeats_match_brute_force(entries, min_length):
    strings = [text.encode() for text, _ in entries]
    copy_counts = np.array([n for _, n in entries], int)
    occurrences = defaultdict(list)
    for i, data in enumerate(strings):
        for start in range(len(data)):
            for end in range(start + min_length, len(data) + 1):
                occurrences[data[start:end]] += [(i, start, end)] * copy_counts[i]

    def is_maximal(adjacent_bytes: set[bytes]) -> bool:
        return len(adjacent_bytes) > 1 or b"" in adjacent_bytes

    expected = {
        (i, start, end - start)
        for spans in occurrences.values()
        if len(spans) > 1
        and is_maximal({strings[i][:start][-1:] for i, start, _ in spans})
        and is_maximal({strings[i][end : end + 1] for i, _, end in spans})
        for i, start, end in spans
    }
    outermost = {
        (i, s, n)
        for i, s, n in expected
        if not any(
            i == j and t <= s and s + n <= t + m and m > n for j, t, m in expected
        )
    }
    assert sorted(zip(*maximal_repeats(strings, copy_counts, min_length))) == sorted(
        expected
    )
    assert sorted(
        zip(*maximal_repeats(strings, copy_counts, min_length, nested=False))
    ) == sorted(outermost)


def test_removal_matches_brute_force_on_edge_case_rows(spark):
    passage = prose(1, 80)
    long_text = prose(2, 30_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{prose(3, 50)} {passage} {prose(4, 50)}"),
        (2, f"é{passage}"),
        (3, f"<{passage[:199]}>"),
        (4, f"[{passage[100:300]}]"),
        (5, "a" * 200),
        (6, "b" * 201),
        (7, "xyz" * 400),
        (8, long_text),
        (9, long_text[65_000:66_500]),
        (10, passage[:150]),
        (10, passage[150:300]),
        (11, prose(5, 60)),
        (11, prose(5, 60)),
        (None, f"{prose(6, 60)}|{prose(7, 60)}|{prose(6, 60)}"),
    ]
    result = remove_repeats(with_clashing_columns(documents(spark, rows))).collect()
    assert summarize_removals(result) == reference_removals(rows, 200)
    assert clashing_columns_preserved(result)


@pytest.mark.parametrize("length", [12, 200])
def test_splitting_oversized_buckets_finds_all_repeats(spark, length):
    rng = random.Random(0)
    words = prose(1, 120).split()
    rows = [
        (i, " ".join(word if rng.random() > 0.02 else prose(i, 1) for word in words))
        for i in range(60)
    ]
    result = remove_repeats(
        documents(spark, rows), length, max_bucket_fragments=2
    ).collect()
    assert summarize_removals(result) == reference_removals(rows, length)


def test_repeat_group_lists_all_occurrences(spark):
    passage = prose(1, 30)
    texts = [
        f"{prose(10 + i, 8)}{i}{passage[i * 7 :]}{i}{prose(20 + i, 8)}"
        for i in range(5)
    ]
    texts += [texts[0], passage + passage, "<" + "-=" * 90 + ">"]
    groups = defaultdict(list)
    for row in repeat_groups(documents(spark, list(enumerate(texts))), 40).collect():
        groups[
            row.repeat_id, texts[row.doc_id][row.start : row.start + row.length]
        ].append((row.doc_id, row.start))

    assert len({repeat_id for repeat_id, _ in groups}) == len(groups)
    assert (
        max(
            len(occurrences)
            for (_, repeat), occurrences in groups.items()
            if repeat in passage
        )
        == 8
    )
    for (_, repeat), occurrences in groups.items():
        expected = [
            (i, pos)
            for i, text in enumerate(texts)
            for pos in range(len(text))
            if text.startswith(repeat, pos)
        ]
        assert sorted(occurrences) == expected and len(occurrences) > 1


def test_long_repeated_passage_forms_single_group(spark):
    passage = prose(1, 400)
    rows = [(i, f"{prose(10 + i, 20 * i)}{i}{passage}{i}") for i in range(3)]
    groups = repeat_groups(documents(spark, rows)).collect()
    assert len({row.repeat_id for row in groups}) == 1
    assert sorted(row[1:] for row in groups) == [
        (len(passage), i, text.index(passage)) for i, text in rows
    ]


def test_empty_input_returns_no_repeats(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_removal_matches_brute_force_with_many_duplicate_rows(spark):
    duplicate_text = prose(1, 90)
    rows = (
        [(None, duplicate_text)] * 300
        + [(7, prose(2, 90))] * 5
        + [(1, prose(3, 40) + duplicate_text[:250]), (2, prose(4, 90))]
    )
    assert summarize_removals(
        remove_repeats(documents(spark, rows)).collect()
    ) == reference_removals(rows, 200)


def test_single_byte_run_yields_fewer_fragments_than_prose():
    search_settings = repeats._SearchSettings(200, 1024, nested=False)
    run_anchors, prose_anchors = (
        repeats._find_anchors(text[:1_000_000].encode(), search_settings)
        for text in ("-" * 10**6, prose(1, 200_000))
    )
    assert run_anchors.shape[1] < 200 < prose_anchors.shape[1]


@pytest.mark.parametrize("length, max_bucket_fragments", [(12, 2), (200, 1024)])
def test_removal_matches_brute_force_on_periodic_runs(
    spark, length, max_bucket_fragments
):
    rng, patterns = random.Random(length), [
        "-",
        "\0",
        "ab",
        "é",
        "0123456",
        prose(1, 9),
        prose(2, 20),
    ]
    patterns = patterns * 2 + [
        chr(0x100 + n) * rng.randint(1, 3) + "." for n in range(30)
    ]

    def make_periodic_run(pattern: str) -> str:
        return (
            prose(rng.randrange(999), 2) + (pattern * 900)[: rng.randrange(4 * length)]
        )

    rows = [
        (i, "".join(make_periodic_run(pattern) for _ in range(rng.randint(1, 3))))
        for i, pattern in enumerate(patterns)
    ]
    result = remove_repeats(
        documents(spark, rows), length, max_bucket_fragments=max_bucket_fragments
    ).collect()
    assert summarize_removals(result) == reference_removals(rows, length)
