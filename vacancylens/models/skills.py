"""Suggest tool names that are missing from the vocabulary.

Advertisements list tools together: "Spark, Kafka und Airflow". A word or two-word list item that
mostly appears next to known technologies in such lists is probably a technology too.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_union,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    map_from_arrays,
    min_by,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from vacancylens.functions.phrases import match_phrases
from vacancylens.functions.values import string_array
from vacancylens.operators.pages import FRAME_KEY, extract_frame_texts
from vacancylens.vocabulary import Phrase, get_technology_phrases

# Tokens that separate list items.
LIST_SEPARATORS = (",", "/", "&", "und", "oder", "sowie", "and", "or")

# Matches a word, including punctuation as in "node.js" or "c++", or any other non-whitespace character.
_TOKEN = r"\w(?:[\w.+#-]*[\w+#])?|\S"


def _label_by_word(phrases: Sequence[Phrase], word_index: int) -> Column:
    """Build a map from each phrase's first (0) or last (-1) word to its label."""
    tokenized = ((re.findall(_TOKEN, entry.phrase), entry.label) for entry in phrases)
    labels = {
        words[word_index]: label
        for words, label in tokenized
        if words and words[word_index][0].isalnum()
    }
    return map_from_arrays(string_array(labels), string_array(labels.values()))


def _bigram_at(tokens: Column, start: Column) -> Column:
    """Return the bigram at ``start``, or null if either token is not a word."""
    left = get(tokens, start)
    right = get(tokens, start + 1)
    return when(_is_word(left) & _is_word(right), concat_ws(" ", left, right))


def _is_word(token: Column) -> Column:
    return coalesce((length(token) > 1) & ~token.isin(*LIST_SEPARATORS), lit(False))


def _adjacent_list_items(tokens: Column, phrases: Sequence[Phrase]) -> Column:
    """Return distinct pairs of a ``word`` (or complete two-word item) and an adjacent item's ``label``."""
    starts = _label_by_word(phrases, 0)
    ends = _label_by_word(phrases, -1)

    def get_pairs_at_separator(pos: Column) -> Column:
        left = get(tokens, pos - 1)
        right = get(tokens, pos + 1)
        left_item = when(~_is_word(get(tokens, pos - 3)), _bigram_at(tokens, pos - 2))
        right_item = when(~_is_word(get(tokens, pos + 3)), _bigram_at(tokens, pos + 1))
        candidates = (
            (left, starts[right]),
            (left_item, starts[right]),
            (right, ends[left]),
            (right_item, ends[left]),
        )
        return array(
            *(
                struct(word.alias("word"), label.alias("label"))
                for word, label in candidates
            )
        )

    separator_positions = array_compact(
        transform(tokens, lambda token, pos: when(token.isin(*LIST_SEPARATORS), pos))
    )
    pairs = flatten(transform(separator_positions, get_pairs_at_separator))
    return array_distinct(
        F.filter(
            pairs, lambda pair: pair["label"].isNotNull() & pair["word"].isNotNull()
        )
    )


def suggest_phrases(
    pages: DataFrame,
    vocabulary: Sequence[Phrase],
    min_frames: int = 2,
    min_neighbours: int = 2,
    min_listed_share: float = 0.4,
) -> DataFrame:
    """Return one row per suggested ``phrase``, with its co-occurrence statistics.

    ``frames`` counts frames containing the phrase, and ``listed_frames`` those listing it next to a known technology.
    ``neighbour_labels`` counts those technologies and ``closest_label`` is the most frequent.
    ``untagged_frames`` is the coverage gain: frames with the phrase that currently get only the fallback label.
    """
    known_phrases = get_technology_phrases(vocabulary)
    tokens = regexp_extract_all(lower("page_text"), lit(f"(?U){_TOKEN}"), 0)
    is_untagged = size(match_phrases("page_text", found=known_phrases)["found"]) == 0
    bigrams = transform("tokens", lambda _, pos: _bigram_at(col("tokens"), pos))
    frames = (
        extract_frame_texts(pages)
        .select(*FRAME_KEY, tokens.alias("tokens"), is_untagged.alias("untagged"))
        .select(
            *FRAME_KEY,
            "untagged",
            array_union("tokens", array_compact(bigrams)).alias("words"),
            _adjacent_list_items(col("tokens"), known_phrases).alias("pairs"),
        )
        .distinct()
    )

    # Count all three kinds of evidence per frame in a single aggregation.
    def build_evidence(kind: str, words: Column, labels: Column) -> Column:
        return struct(
            lit(kind).alias("kind"), words.alias("words"), labels.alias("labels")
        )

    no_labels = array().cast("array<string>")
    evidence = array(
        build_evidence("present", col("words"), no_labels),
        build_evidence("listed", array_distinct("pairs.word"), no_labels),
        build_evidence("beside", col("pairs.word"), col("pairs.label")),
    )
    counts = (
        frames.select("untagged", inline(evidence))
        .select(
            "untagged",
            "kind",
            inline(arrays_zip("words", "labels")).alias("phrase", "label"),
        )
        .groupBy("phrase", "kind", "label")
        .agg(count("*").alias("n"), count_if("untagged").alias("untagged"))
    )

    def sum_for_kind(kind: str, column: str) -> Column:
        return F.sum(when(col("kind") == kind, col(column)))

    label = col("label")
    phrase_stats = counts.groupBy("phrase").agg(
        sum_for_kind("present", "n").alias("frames"),
        sum_for_kind("listed", "n").alias("listed_frames"),
        try_divide(sum_for_kind("listed", "n"), sum_for_kind("present", "n")).alias(
            "listed_share"
        ),
        count(label).alias("neighbour_labels"),
        min_by(label, when(label.isNotNull(), struct(-col("n"), label))).alias(
            "closest_label"
        ),
        sum_for_kind("present", "untagged").alias("untagged_frames"),
    )
    known_words = sorted(
        {word for entry in vocabulary for word in re.findall(_TOKEN, entry.phrase)}
    )
    already_matched = match_phrases(
        concat(lit(" "), "phrase", lit(" ")), found=vocabulary
    )
    return (
        phrase_stats.filter(col("listed_frames") >= min_frames)
        .filter(col("neighbour_labels") >= min_neighbours)
        .filter(col("listed_share") >= min_listed_share)
        # Referencing an aggregate blocks predicate pushdown, which would run these filters on every word of every page.
        .filter(
            when(
                col("frames") > 0,
                col("phrase").rlike(r"\p{L}")
                & ~array_contains(string_array(known_words), col("phrase"))
                & (size(already_matched["found"]) == 0),
            )
        )
    )
