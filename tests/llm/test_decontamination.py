import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    clashing_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)
from vacancylens.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)

QUESTION = "Which of these twelve words comes last in a long made up question"
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, f"Again: {QUESTION}"),
    (10, f"Again: {QUESTION}"),
    (3, "Short ítem"),
    (4, None),
    (5, "?!"),
    (None, "nameless entry"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, f"Héllo. {QUESTION.upper().replace(' ', ' - ')}! Bye"),
    (2, "which of these twelve words comes last in a"),
    (3, "long made up question short"),
    (4, "ítem SHORT_ítem short Ítem, short ítem"),
    (5, f"{prose(1, 100_000)} a nameless entry"),
    (6, "of these twelve words comes last in a long made"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items, "item_id long, text string")


def reference_report(text: str | None) -> tuple:
    def split_words(raw_text: str | None) -> list[str]:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), raw_text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)

    doc_words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(raw_text)) for item_id, raw_text in BENCHMARK_ITEMS
    ):
        ngram_size = min(10, len(item_words))
        ngrams = [
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
            if item_words
        ]
        for start in (
            start
            for start in range(len(doc_words))
            if doc_words[start : start + ngram_size] in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        tuple(sorted(str(item_id) for item_id in matched_ids - {None})),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 90])
def test_contamination_matches_brute_force_regardless_of_broadcast_limit(
    spark, max_broadcast_bytes
):
    docs = with_clashing_columns(documents(spark, ROWS))
    result = find_contamination(
        docs, benchmark(spark), max_broadcast_bytes=max_broadcast_bytes
    ).collect()
    actual = Counter(
        (r.doc_id, *r.contamination[:2], tuple(r.contamination.item_ids))
        for r in result
    )
    assert actual == Counter((doc_id, *reference_report(text)) for doc_id, text in ROWS)
    assert actual[1, 15, 13, ("10", "2")] == 1
    assert clashing_columns_preserved(result, replaced="contamination")


def test_drops_contaminated_documents_without_shuffle(spark):
    clean_df = drop_contaminated(
        with_clashing_columns(documents(spark, ROWS)), benchmark(spark)
    )
    result = clean_df.collect()
    assert Counter(row[:2] for row in result) == Counter(
        row for row in ROWS if row[0] not in (1, 4, 5, 6)
    )
    assert clashing_columns_preserved(result)
    assert "Exchange" not in clean_df._jdf.queryExecution().executedPlan().toString()


def test_removes_only_contaminated_spans(spark):
    cleaned_texts = {
        1: "Héllo. ! Bye",
        4: "ítem  short Ítem, ",
        5: f"{prose(1, 100_000)} a ",
        6: "",
    }
    result = remove_contaminated_spans(
        documents(spark, ROWS), benchmark(spark)
    ).collect()
    assert Counter(map(tuple, result)) == Counter(
        (doc_id, cleaned_texts.get(doc_id, text)) for doc_id, text in ROWS
    )


def test_empty_tables(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
