import math
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm.corpus import (
    clashing_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)
from vacancylens.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)

# Three synthetic languages with overlapping syllables.
SYLLABLES = {
    "aa": "ka to mi ra su an",
    "bb": "sch ung ei ber an tz",
    "cc": "eau oi ré que an to",
}
LABELLED_SCHEMA = "lang string, text string"


def written_in(lang: str, num_words: int, seed: int = 99) -> str:
    return prose(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, written_in(lang, 200, seed)) for lang in SYLLABLES for seed in range(10)
    ]
    rows += [(None, "жжж"), ("dd", None), ("dd", "123"), rows[0]]
    return train_language_model(
        with_clashing_columns(documents(spark, rows, LABELLED_SCHEMA))
    )


def collect_predictions(spark, model, texts, **options):
    result_df = identify_languages(
        documents(spark, list(enumerate(texts))), model, **options
    )
    return [row.language for row in sorted(result_df.collect())]


def test_identifies_language_of_unseen_texts(spark, model):
    cases = [(lang, num_words) for lang in SYLLABLES for num_words in (5, 300, 60_000)]
    predictions = collect_predictions(
        spark, model, [written_in(lang, num_words).upper() for lang, num_words in cases]
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert [[tuple(component) for component in p.mixture] for p in predictions] == [
        [(lang, 1.0)] for lang, _ in cases
    ]
    assert all(0.9 < prediction.score <= 1 for prediction in predictions)


def test_estimates_language_proportions_of_mixed_text(spark, model):
    texts_by_lang = {
        lang: written_in(lang, 900)[:size]
        for lang, size in (("cc", 3000), ("aa", 1500), ("bb", 500))
    }
    (prediction,) = collect_predictions(
        spark, model, [" ".join(reversed(texts_by_lang.values()))]
    )
    assert [component.lang for component in prediction.mixture] == list(texts_by_lang)
    assert [component.share for component in prediction.mixture] == pytest.approx(
        [0.6, 0.3, 0.1], abs=0.02
    )
    assert (prediction.lang, prediction.score) == ("cc", pytest.approx(0.6, abs=0.02))


def test_penalty_controls_detection_of_secondary_language(spark, model):
    text = f"{written_in('aa', 500)} {written_in('bb', 20)}"
    assert len(collect_predictions(spark, model, [text])[0].mixture) == 2
    assert len(collect_predictions(spark, model, [text], penalty=100)[0].mixture) == 1


def test_prediction_is_independent_of_adjacent_rows(spark, model):
    predictions = collect_predictions(
        spark, model, ["to", None, "", "12 + 3", "to", written_in("bb", 50), "to", "a"]
    )
    assert predictions[0] == predictions[4] == predictions[6]
    assert [tuple(prediction) for prediction in predictions[1:4]] == [
        ("und", 0.0, [])
    ] * 3


def test_filter_drops_documents_with_unidentified_language(spark, model):
    rows = [
        (1, written_in("aa", 40)),
        (None, written_in("bb", 40)),
        (3, None),
        (4, "404"),
        (5, "неизвестное письмо"),
    ]
    docs = with_clashing_columns(documents(spark, [rows[0], *rows]))
    filtered_rows = filter_by_language(docs, model).collect()
    assert [row.doc_id for row in filtered_rows] == [
        1,
        1,
        None,
    ] and clashing_columns_preserved(filtered_rows)
    assert [
        row.doc_id for row in filter_by_language(docs, model, ["bb"]).collect()
    ] == [None]


def test_empty_tables(spark, model):
    empty_model = train_language_model(documents(spark, [], LABELLED_SCHEMA))
    assert collect_predictions(spark, empty_model, ["kato"])[0].lang == "und"
    assert (
        filter_by_language(
            documents(spark, [(1, "kato"), (2, "42")]), empty_model
        ).count()
        == 1
    )
    assert collect_predictions(spark, model, []) == []


def test_processes_all_chunks_of_long_text(spark, model):
    head, tail = (f"{written_in(lang, 2000)[:9999]} " for lang in ("aa", "bb"))
    (prediction,) = collect_predictions(spark, model, [head * 120 + tail * 40])
    assert dict(prediction.mixture) == pytest.approx(
        {"aa": 0.75, "bb": 0.25}, abs=0.005
    )

    cyrillic_suffix_df = documents(
        spark, [("aa", head * 120 + "письмо"), ("bb", tail)], LABELLED_SCHEMA
    )
    assert (
        collect_predictions(
            spark, train_language_model(cyrillic_suffix_df), ["письмо"]
        )[0].score
        > 0.9
    )


def reference_mixture(text: str) -> dict[str, float]:
    """Fit the mixture without feature hashing, running EM to convergence on every subset of languages."""

    def extract_ngrams(padded: str, start: int, end: int) -> list[str]:
        return [
            padded[i : i + n]
            for n in (1, 2, 4)
            for i in range(start, min(end, len(padded) - n + 1))
        ]

    frequencies = {}
    for lang in SYLLABLES:
        texts = [
            f" {written_in(lang, 200, seed)} "
            for seed in [*range(10), *[0] * (lang == "aa")]
        ]
        counts = Counter(
            ngram
            for padded in texts
            for ngram in extract_ngrams(padded, 0, len(padded))
        )
        frequencies[lang] = Counter(
            {ngram: count / counts.total() for ngram, count in counts.items()}
        )

    def score_ngram(lang: str, ngram: str) -> float:
        background = sum(
            lang_frequencies[ngram] for lang_frequencies in frequencies.values()
        ) / len(frequencies)
        return (
            math.log(0.99 * frequencies[lang][ngram] / background + 0.01)
            if background
            else 0
        )

    padded = f" {text} "
    num_segments = math.ceil(len(padded) / 32)
    segments = [
        extract_ngrams(padded, *bounds)
        for bounds in pairwise(
            n * len(padded) // num_segments for n in range(num_segments + 1)
        )
    ]
    likelihood = {
        lang: np.exp(
            [
                sum(score_ngram(lang, ngram) for ngram in segment) / 7
                for segment in segments
            ]
        )
        for lang in frequencies
    }

    fits = []
    for languages in (
        subset for size in (1, 2, 3) for subset in combinations(frequencies, size)
    ):
        proportions = np.full((len(languages), 1), 1 / len(languages))
        for _ in range(200):
            joint = proportions * [likelihood[lang] for lang in languages]
            proportions = (joint / joint.sum(axis=0)).mean(axis=1, keepdims=True)
        penalized_score = np.log(joint.sum(axis=0)).sum() - len(
            languages
        ) * 2 * math.log(len(padded) + 1)
        fits.append((penalized_score, dict(zip(languages, proportions.ravel()))))
    return max(fits, key=lambda fit: fit[0])[1]


def test_mixtures_match_exhaustive_search(spark, model):
    cases = [
        (200, 0, 0),
        (200, 2, 0),
        (100, 30, 0),
        (40, 0, 160),
        (60, 50, 40),
        (3, 90, 25),
        (1, 1, 6),
    ]
    texts = [
        " ".join(
            written_in(lang, num_words)
            for lang, num_words in zip(SYLLABLES, word_counts)
            if num_words
        )
        for word_counts in cases
    ]
    for prediction, text in zip(collect_predictions(spark, model, texts), texts):
        assert dict(prediction.mixture) == pytest.approx(
            reference_mixture(text), abs=0.005
        )


def test_breaks_ties_by_language_name(spark):
    tied_model = train_language_model(
        documents(
            spark, [(lang, written_in("aa", 99)) for lang in "zmq"], LABELLED_SCHEMA
        )
    )
    assert [
        tuple(component)
        for component in collect_predictions(spark, tied_model, [written_in("aa", 50)])[
            0
        ].mixture
    ] == [("m", 1.0)]


def test_many_labels_keep_feature_dimension_and_raise_above_size_limit(spark, model):
    many_labels_df = documents(
        spark, [(f"stray {n}", prose(n, 3)) for n in range(70)], LABELLED_SCHEMA
    )
    assert train_language_model(many_labels_df).weights.shape == (
        70,
        model.weights.shape[1],
    )
    with pytest.raises(ValueError, match="70 languages, but only 64 fit"):
        train_language_model(many_labels_df, max_model_bytes=64 << 20)
