"""Per-frame text analysis of stored pages.

Stored frames may contain duplicates. Each analysis runs before deduplication, so that only its
small result is shuffled rather than the full texts.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring_index,
)

from vacancylens.functions import extraction
from vacancylens.functions.markup import extract_visible_text
from vacancylens.functions.phrases import match_phrases
from vacancylens.functions.technologies import labels_or_fallback
from vacancylens.operators.relational import distinct_keys
from vacancylens.vocabulary import (
    REQUIREMENT_PHRASES,
    Phrase,
    get_language_phrases,
    get_technology_phrases,
)

FRAME_KEY = ["url", "frame_index"]


def extract_frame_texts(pages: DataFrame) -> DataFrame:
    """Derive each frame's ``page_text`` from its stored text, falling back to its visible HTML text, then ''."""
    return pages.select(
        "*",
        coalesce("text", extract_visible_text("html"), lit("")).alias("page_text"),
        expr("text IS NULL AND html IS NOT NULL").alias("from_html"),
    ).drop("text", "html")


def filter_main_frames(pages: DataFrame) -> DataFrame:
    """Return each page's top-level frame, which holds the advertisement on the job board's own pages."""
    return pages.filter(col("frame_index") == 0)


def analyse_frames(pages: DataFrame, *exprs: Column | str) -> DataFrame:
    """Evaluate ``exprs`` on the output of ``extract_frame_texts``, returning one row per distinct frame."""
    return extract_frame_texts(pages).select(*FRAME_KEY, *exprs).distinct()


def collect_ordered_texts() -> Column:
    """Aggregate the rows of ``extract_frame_texts`` into an array of non-empty texts, ordered by frame index.

    Collecting into a set deduplicates frames before the shuffle, so a group is never larger
    than the page it represents.
    """
    frames = collect_set(struct("frame_index", "page_text"))
    return array_remove(sort_array(frames)["page_text"], "")


def concat_texts(texts_col: str) -> Column:
    """Concatenate an array of texts, prefixing each with a newline."""
    return concat_ws("\n", lit(""), texts_col)


def combine_frames(pages: DataFrame) -> DataFrame:
    """Combine frames into one text per URL. External portals often embed the advertisement in a frame."""
    grouped = (
        extract_frame_texts(pages)
        .groupBy("url")
        .agg(collect_ordered_texts().alias("texts"))
    )
    combined = grouped.select(
        "url",
        concat_texts("texts").alias("combined_text"),
        size("texts").alias("frames"),
    )
    return combined.withColumn("characters", length("combined_text"))


def technology_labels(text: Column | str, vocabulary: Sequence[Phrase]) -> Column:
    """Return the sorted technologies mentioned in the text, or the fallback label if there are none."""
    return labels_or_fallback(
        match_phrases(text, found=get_technology_phrases(vocabulary))["found"]
    )


def tag_technologies(pages: DataFrame, vocabulary: Sequence[Phrase]) -> DataFrame:
    """Tag each distinct frame with the ``technologies`` it mentions."""
    return analyse_frames(
        pages, technology_labels("page_text", vocabulary).alias("technologies")
    )


def flag_requirements(pages: DataFrame) -> DataFrame:
    """Compute the ten education and governance flags for each distinct frame."""
    matched = match_phrases("page_text", found=REQUIREMENT_PHRASES)["found"]
    frames = analyse_frames(pages, matched.alias("matched"))
    return frames.select(*FRAME_KEY, *extraction.requirement_flags("matched"))


def language_demand(
    postings: DataFrame, pages: DataFrame, vocabulary: Sequence[Phrase]
) -> DataFrame:
    """Count, for each language, the distinct links whose main frame mentions it."""
    matched = match_phrases("page_text", found=get_language_phrases(vocabulary))[
        "found"
    ]
    links = distinct_keys(postings, "link")
    posting_pages = filter_main_frames(pages).join(
        links, col("url") == col("link"), "left_semi"
    )
    frames = analyse_frames(posting_pages, matched.alias("languages"))
    by_language = frames.select(explode_outer("languages").alias("language")).groupBy(
        "language"
    )
    return by_language.agg(count("*").alias("mentions")).filter(
        col("language").isNotNull()
    )


def audit_phrases(pages: DataFrame, vocabulary: Sequence[Phrase]) -> DataFrame:
    """Count the frames in which each phrase is a substring, a whole word, and its label's only match.

    A wide gap between the first two counts suggests false positives inside longer words. The third
    is the number of tags that would be lost by deleting the phrase.
    """
    # Match each phrase under a unique label of the form "<label index>:<phrase index>".
    label_ids = {
        label: n for n, label in enumerate({entry[:2]: None for entry in vocabulary})
    }
    keys = [f"{label_ids[entry[:2]]}:{n}" for n, entry in enumerate(vocabulary)]
    keyed_phrases = [entry._replace(label=key) for entry, key in zip(vocabulary, keys)]
    matched = match_phrases(
        "page_text",
        substring=[entry._replace(whole_word=False) for entry in keyed_phrases],
        word=[entry._replace(whole_word=True) for entry in keyed_phrases],
        fired=keyed_phrases,
    )
    frames = analyse_frames(pages, matched.alias("matched"))
    hits = frames.select(explode_outer("matched.substring").alias("key"), "matched.*")

    key = col("key")
    label = substring_index(key, ":", 1)
    label_matches = F.filter(
        "fired", lambda matched_key: substring_index(matched_key, ":", 1) == label
    )
    counts = hits.groupBy("key").agg(
        count("*").alias("substring_frames"),
        count_if(array_contains("word", key)).alias("word_frames"),
        count_if(label_matches == array(key)).alias("sole_frames"),
    )
    fields = {
        name: [getattr(entry, name) for entry in vocabulary]
        for name in Phrase._fields[:3]
    }
    columns = {
        name: pa.array(values, pa.string())
        for name, values in {"key": keys, **fields}.items()
    }
    phrases = pages.sparkSession.createDataFrame(pa.table(columns))
    return phrases.join(counts, "key", "left").drop("key").fillna(0)


def compare_vocabularies(
    pages: DataFrame, old_vocabulary: Sequence[Phrase], new_vocabulary: Sequence[Phrase]
) -> DataFrame:
    """Count the frames that would keep, gain and lose each technology tag under a new vocabulary.

    A link is tagged only once, so a vocabulary change appears in the history as a sudden shift in
    demand. Use this to measure that shift before making the change.
    """
    matched = match_phrases(
        "page_text",
        old=get_technology_phrases(old_vocabulary),
        new=get_technology_phrases(new_vocabulary),
    )
    tags = analyse_frames(pages, matched.alias("matched")).select(
        labels_or_fallback("matched.old").alias("old"),
        labels_or_fallback("matched.new").alias("new"),
    )
    in_old, in_new = (
        array_contains(column, col("tech_name")) for column in ("old", "new")
    )
    return (
        tags.withColumn("tech_name", explode(array_union("old", "new")))
        .groupBy("tech_name")
        .agg(
            count_if(in_old & in_new).alias("kept"),
            count_if(~in_old).alias("gained"),
            count_if(~in_new).alias("lost"),
        )
    )
