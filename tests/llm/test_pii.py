"""All names, addresses and numbers in these tests are synthetic."""

import re
from itertools import pairwise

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
from vacancylens.llm.pii import (
    find_base_spans,
    find_personal_data,
    mask_personal_data,
    train_default_model,
    train_pii_model,
)
from vacancylens.llm.pii_examples import generate_synthetic_examples
from vacancylens.llm.pii_segments import concat_texts, iter_token_chunks
from vacancylens.llm.semi_crf import Segments, SemiMarkovCrf, TrainingBatch

ANNOTATED_SCHEMA = "text string, spans array<struct<kind string, start long, end long>>"


def passes_luhn(digits: str) -> bool:
    doubled = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def reference_base_spans(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.+- (é1", "@b.c", "0000", "4242 4242", "256", ".0255", "1.2.3", "+49"]
        )
    )
)
def test_base_spans_match_reference_regexes(fragments):
    assert list(find_base_spans("".join(fragments))) == reference_base_spans(
        "".join(fragments)
    )


@pytest.mark.parametrize("seed", range(20))
def test_crf_decoding_and_gradient_match_brute_force(seed):
    rng, num_tokens = np.random.default_rng(seed), 5
    bounds = [
        (start, end)
        for start in range(num_tokens)
        for end in range(start + 1, min(start + 3, num_tokens) + 1)
    ]
    segments = Segments(*np.array(bounds).T, np.arange(len(bounds))[:, None])
    crf = SemiMarkovCrf(rng.normal(size=(len(bounds), 2)), rng.normal(size=(3, 3)))
    crf.transitions[0, 0] = 0

    def list_segmentations(pos: int) -> list[list[tuple]]:
        steps = [(pos, pos + 1, 0)] + [
            (*span, label) for span in bounds if span[0] == pos for label in (1, 2)
        ]
        return (
            [[step, *rest] for step in steps for rest in list_segmentations(step[1])]
            if pos < num_tokens
            else [[]]
        )

    def score_path(path: list[tuple]) -> float:
        transition_score = sum(
            crf.transitions[pair]
            for pair in pairwise([0, *(label for *_, label in path), 0])
        )
        return transition_score + sum(
            crf.weights[bounds.index(step[:2]), step[2] - 1] for step in path if step[2]
        )

    paths = list_segmentations(0)
    assert crf.decode([segments]) == [
        step for step in max(paths, key=score_path) if step[2]
    ]

    weights = np.exp([score_path(path) for path in paths])
    marginals = [
        [weights[[(*span, label) in path for path in paths]].sum() for label in (1, 2)]
        for span in bounds
    ]
    features, gradients, _ = crf.gradient(
        TrainingBatch(segments, np.array([0]), np.zeros(len(bounds), int))
    )
    assert -gradients == pytest.approx(
        np.array(marginals)[features] / weights.sum(), abs=1e-5
    )


def collect_pii_spans(spark, model, texts: list[str]) -> list[list[tuple]]:
    pii_df = find_personal_data(documents(spark, list(enumerate(texts))), model)
    return [[span[:3] for span in row.pii.spans] for row in sorted(pii_df.collect())]


def test_span_precision_and_recall_on_held_out_sentences(spark):
    examples = generate_synthetic_examples(500, seed=1)
    predicted = collect_pii_spans(
        spark, train_default_model(), [text for text, _ in examples]
    )
    true_positives = sum(
        len(set(spans) & set(expected))
        for spans, (_, expected) in zip(predicted, examples)
    )
    assert true_positives / sum(map(len, predicted)) > 0.97
    assert true_positives / sum(len(expected) for _, expected in examples) > 0.95


def test_model_masks_pii_beyond_regexes_without_false_positives(spark):
    cases = {
        "Écris à ana.ruiz@post.example or joe [at] mail [dot] org today": "Écris à [EMAIL] or [EMAIL] today",
        "Ask Dr. Quillfeather, or call (212) 555-0147 now": "Ask Dr. [PERSON], or call [PHONE] now",
        "Mary Ashgrove was born on 1984-03-12 and is well": "[PERSON] was born on [BIRTH_DATE] and is well",
        "log in as root@10.0.0.7 please": "log in as [EMAIL] please",
        "I met Priya Raghunathan and Wei Zhang": "I met [PERSON] and [PERSON]",
        "Ask Mr. McDonald today": "Ask Mr. [PERSON] today",
        "Sie wohnt in der Hauptstraße 12, 10115 Berlin seit Mai": "Sie wohnt in der [ADDRESS] seit Mai",
        "pay to GB29 NWBK 6016 1331 9268 19 now": "pay to [IBAN] now",
        "the United States and the New York Times": None,
        "Apache License, Version 2.0, released on 2004-01-15": None,
        "The The The costs $120.50 on 14 of 1,250 pages": None,
    }
    docs = documents(spark, list(enumerate(cases)))
    result = [
        row.text
        for row in sorted(mask_personal_data(docs, train_default_model()).collect())
    ]
    assert result == [expected or text for text, expected in cases.items()]


def test_masking_preserves_non_pii_text_in_edge_case_rows(spark):
    long_texts = [
        f"{prose(1, 100_000)} 4242424242424242",
        "x" * 300_000 + "@",
        "9" * 6000 + ".1.1.1",
        "7, " * 6000,
    ]
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(long_texts)])
    )
    result = mask_personal_data(docs, train_default_model()).collect()
    expected = [text for _, text in EDGE_CASE_ROWS] + [
        f"{prose(1, 100_000)} [CARD]",
        *long_texts[1:],
    ]
    assert [row.text for row in result] == expected and clashing_columns_preserved(
        result
    )
    assert (
        mask_personal_data(documents(spark, []), train_default_model()).collect() == []
    )


def test_learns_new_entity_type_from_annotations(spark):
    rows = [
        (f"badge B-{i * 37 + 1000} opens room {i}", [("badge", 6, 12)])
        for i in range(200)
    ]
    rows += [(None, None), ("room 5", [None, (None, 5, 6), ("badge", 90, 99)])]
    model = train_pii_model(documents(spark, rows, ANNOTATED_SCHEMA))
    assert collect_pii_spans(spark, model, ["lost badge B-9911 in room 12"]) == [
        [("badge", 11, 17)]
    ]
    assert model.skipped_annotations == 3

    untrained = train_pii_model(documents(spark, [], ANNOTATED_SCHEMA))
    assert collect_pii_spans(spark, untrained, ["badge B-9911 at 10.0.0.1"]) == [
        [("ip", 16, 24)]
    ]


def test_learns_plain_word_entities_at_any_offset(spark):
    names = [prose(n, 1) for n in range(600)]
    rows = [
        (f"my name is {name}, hello", [("person", 11, 11 + len(name))])
        for name in names[:500]
    ]
    model = train_pii_model(documents(spark, rows, ANNOTATED_SCHEMA))
    prefix = "hello, " * 300 + "my name is "
    spans = collect_pii_spans(
        spark, model, [f"{prefix}{name}, hello" for name in names]
    )
    assert (
        spans == [[("person", len(prefix), len(prefix + name))] for name in names]
        and not model.skipped_annotations
    )


def test_max_entity_length_is_configurable(spark, caplog):
    serials = ["-".join(f"{n:012d}") for n in range(60)]
    docs = documents(
        spark,
        [(f"serial {serial} ok", [("serial", 7, 30)]) for serial in serials],
        ANNOTATED_SCHEMA,
    )
    assert (
        train_pii_model(docs).skipped_annotations == 60
        and "60 annotations cannot be learned" in caplog.text
    )
    assert train_pii_model(docs, epochs=9, max_tokens=24).spans(
        [f"serial {serials[0]} ok"]
    ) == [[("serial", 7, 30)]]


def test_upper_bound_pruning_preserves_best_path():
    texts = [text for text, _ in generate_synthetic_examples(300, seed=2)]
    assert train_default_model().spans(texts) == train_default_model().spans(
        texts, prune=False
    )


@pytest.mark.parametrize("size", [1, 7, 200])
def test_chunking_yields_each_segment_once_with_same_features(size):
    concatenated, _ = concat_texts(
        [text for text, _ in generate_synthetic_examples(8)]
        + ["x" * 500 + " " * 500 + "y_z", ""],
        4,
    )

    def collect_segments(chunk_size: int) -> list[tuple]:
        rows = []
        for tokens in iter_token_chunks(concatenated, 4, chunk_size):
            start_indices = np.array(tokens.firsts)
            features = (
                tokens.segment_features(start_indices, start_indices + 4),
                tokens.token_features()[start_indices + 3],
            )
            rows += np.column_stack([tokens.start[start_indices], *features]).tolist()
        return rows

    assert collect_segments(size) == collect_segments(len(concatenated))


def test_invalid_utf8_does_not_shift_mask_offsets(spark):
    # Deliberately invalid UTF-8: three lead bytes with no continuation bytes.
    binary_df = documents(
        spark, [(b"\xf0\xe2\xc3 write to kato@mira.example soon",)], "data binary"
    )
    docs = binary_df.selectExpr("CAST(data AS STRING) AS text")
    assert (
        mask_personal_data(docs, train_default_model()).first().text
        == "\ufffd\ufffd\ufffd write to [EMAIL] soon"
    )
