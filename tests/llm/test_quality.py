"""The low-quality documents in these tests are deliberately corrupted synthetic text."""

import math
import random
import zlib

import numpy as np
import pytest

from tests.helpers import get_executed_plan, read_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    clashing_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)
from vacancylens.llm.forests import Forest
from vacancylens.llm.quality import (
    Condition,
    RuleEnsemble,
    extract_rules,
    filter_by_quality,
    score_quality,
    train_rules,
    fit_rule_weights,
)
from vacancylens.llm.queries import document_quality
from vacancylens.llm.text_statistics import Statistics

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_text(seed: int) -> tuple[str, int]:
    words = prose(seed, 30 + seed % 70).split()
    corrupted = [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(words[:2] * 30),
        str([*range(seed, 900)]),
    ]
    return (
        (corrupted[seed % 8], 0)
        if seed % 8 < len(corrupted)
        else (" ".join(words).capitalize() + ".", 1)
    )


def holds(rule: tuple, statistics) -> bool:
    return all(lower < statistics[name] <= upper for name, lower, upper in rule)


@pytest.fixture(scope="module")
def model(spark):
    docs = [(n, make_labelled_text(n)[0]) for n in range(500)] + EDGE_CASE_ROWS
    labels = [(n, make_labelled_text(n)[1] ^ (n % 41 == 0)) for n in range(500)]
    labels += [
        labels[1],
        (None, 1),
        (901, 0),
        (902, None),
        (903, 7),
        (904, 0),
        (904, 1),
        (5000, 1),
    ]
    return train_rules(
        *(
            with_clashing_columns(documents(spark, *table))
            for table in ([docs], [labels, LABELS_SCHEMA])
        )
    )


def test_sparse_model_classifies_held_out_texts_accurately(spark, model):
    docs = documents(spark, [(n, make_labelled_text(n)[0]) for n in range(500, 800)])
    retained_ids = {row.doc_id for row in filter_by_quality(docs, model).collect()}
    assert (
        np.mean(
            [(n in retained_ids) == make_labelled_text(n)[1] for n in range(500, 800)]
        )
        > 0.97
    )
    assert (
        0 < len(model.weights) < 60
        and len(str(model).splitlines()) == len(model.weights) + 1
    )


def test_compiled_score_matches_python_rule_evaluation(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, prose(1, 200_000)),
        *((n, make_labelled_text(n)[0]) for n in range(40)),
    ]
    scored_df = score_quality(with_clashing_columns(documents(spark, rows)), model)
    result = scored_df.collect()
    assert [row[:2] for row in result] == rows and clashing_columns_preserved(result)
    for score, statistics in (row.quality for row in result):
        logit = model.intercept + sum(
            weight for rule, weight in model.weights.items() if holds(rule, statistics)
        )
        assert score == pytest.approx(1 / (1 + math.exp(-logit)))
    assert get_executed_plan(scored_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(scored_df)


def test_statistics_match_hand_computed_values(spark):
    docs = documents(spark, [(1, "Ab c d.\n\nAb c d.\né 1234 #"), (2, None), (3, "")])
    text_stats, null_stats, empty_stats = (
        tuple(row.quality.statistics)
        for row in score_quality(docs, RuleEnsemble(0.0, {})).collect()
    )
    char_stats = (25, 9 / 25, 2 / 9, 4 / 25, 2 / 25, 1 / 25)
    line_stats = (3, 1 / 3, 2 / 3)
    assert text_stats == pytest.approx(
        (*char_stats, 9, 16 / 9, 4, 8 / 9, 5 / 9, 6 / 9, 2 / 9, 1 / 7, *line_stats)
    )
    assert null_stats == empty_stats == (0,) * len(Statistics._fields)


def test_extracts_one_rule_per_distinct_tree_path():
    nodes = {
        "feature": [0] * 5,
        "threshold": [9, 0, 20, 0, 0],
        "left": [1, 1, 3, 3, 4],
        "right": [2, 1, 4, 3, 4],
    }
    forest = Forest(
        np.array([0, 0]),
        **{name: np.array(values) for name, values in nodes.items()},
        positive_share=None,
    )
    bounds = [(-math.inf, 9), (9, 20), (9, math.inf), (20, math.inf)]
    assert extract_rules(forest) == [
        (Condition("characters", *pair),) for pair in bounds
    ]


def test_weights_satisfy_lasso_optimality_conditions(spark):
    rng, penalty = random.Random(0), 0.02
    rows = [{"words": rng.random(), "characters": rng.random()} for _ in range(2000)]
    labels = np.array(
        [rng.random() < (0.9 if row["words"] > 0.5 else 0.2) for row in rows], float
    )
    rules = [
        (Condition(name, above=decile / 10),)
        for name in rows[0]
        for decile in range(1, 10)
    ]
    examples = [(label, *row.values()) for label, row in zip(labels.tolist(), rows)]
    fitted = fit_rule_weights(
        documents(spark, examples, "label double, words double, characters double"),
        rules,
        penalty,
    )

    features = np.array([[holds(rule, row) for rule in rules] for row in rows], float)
    weights = np.array([fitted.weights.get(rule, 0) for rule in rules])
    gradients = (
        (labels - 1 / (1 + np.exp(-fitted.intercept - features @ weights)))
        @ features
        / len(rows)
        / features.std(axis=0)
    )
    assert gradients[weights != 0] == pytest.approx(
        penalty * np.sign(weights[weights != 0]), abs=0.003
    )
    assert np.abs(gradients).max() < penalty + 0.003
    assert (
        max(fitted.weights, key=fitted.weights.get) == (Condition("words", above=0.5),)
        and len(fitted.weights) < 6
    )


def test_falls_back_to_smoothed_prior_without_both_classes(spark):
    docs = documents(spark, [(n, prose(n, 9)) for n in range(20)])
    assert train_rules(
        docs, documents(spark, [(n, 1) for n in range(20)], LABELS_SCHEMA), 8
    ) == RuleEnsemble(math.log(9), {})

    untrained = train_rules(documents(spark, []), documents(spark, [], LABELS_SCHEMA))
    assert (
        filter_by_quality(docs, untrained, threshold=0.5).count() == 20
    ), "a score at the threshold stays"
    assert filter_by_quality(documents(spark, []), untrained).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample_tables):
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_tables, "labels")
    }
    result = document_quality(spark, sample_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    assert all(row.predicted == (row.score >= 0.3) for row in result)
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in result
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.9
    )
