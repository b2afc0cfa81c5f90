"""Enrich raw postings into history records using the text of their pages.

Pages are analysed once per URL and only the findings are joined to the postings. This keeps page
text out of the posting shuffle, which matters when a staffing agency links a large share of all
postings to the same external page.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    expr,
    get,
    length,
    lit,
    localtimestamp,
    size,
    struct,
    when,
    xxhash64,
)

from vacancylens import schemas
from vacancylens import vocabulary as V
from vacancylens.functions.extraction import (
    find_salary,
    requirement_flags,
    infer_level_from_text,
)
from vacancylens.functions.phrases import match_phrases
from vacancylens.functions.technologies import labels_or_fallback
from vacancylens.functions.titles import experience_level
from vacancylens.functions.values import default_if_empty
from vacancylens.operators.pages import (
    extract_frame_texts,
    concat_texts,
    filter_main_frames,
    analyse_frames,
    collect_ordered_texts,
)
from vacancylens.operators.relational import salted_left_join
from vacancylens.sources.pages import Pages, lookup_frames
from vacancylens.sources.scratch import materialize

# An external page of at most this many characters is a cookie wall or an error, not an advertisement.
MAX_STUB_LENGTH = 200

_PAGE_KEY = ["url", "is_outside"]
_PLACEHOLDER = [V.Phrase("placeholder", V.PLACEHOLDER_WORD, V.PLACEHOLDER_WORD)]


def is_web_url(column: str) -> Column:
    return coalesce(col(column).startswith("http"), lit(False))


def _extract_findings(
    text: str, vocabulary: Sequence[V.Phrase], keep_text: bool
) -> Column:
    """Extract the history fields or, with ``keep_text``, the text and the fields used to select a source page."""
    phrase_sets = {
        "technologies": V.get_technology_phrases(vocabulary),
        "placeholder": _PLACEHOLDER,
    }
    if not keep_text:
        phrase_sets["requirements"] = V.REQUIREMENT_PHRASES
    return struct(
        match_phrases(text, **phrase_sets).alias("labels"),
        find_salary(text).alias("salary"),
        (
            col(text).alias("text")
            if keep_text
            else infer_level_from_text(text).alias("level")
        ),
    )


def _needs_external_text() -> Column:
    """Check whether the external page is needed: it is on the partner portal or the board's page is uninformative."""
    is_informative = (array_size("own.labels.technologies") > 0) & (
        array_size("own.labels.placeholder") == 0
    )
    on_partner_portal = col("external_url").contains(V.PARTNER_PORTAL)
    return is_web_url("external_url") & (
        on_partner_portal | ~is_informative.eqNullSafe(True)
    )


def get_page_urls(postings: DataFrame, *keep: str) -> DataFrame:
    """Return each distinct ``url`` in the postings, with its ``is_outside`` flag and the ``keep`` columns."""
    urls = expr("stack(2, link, false, external_url, true) AS (url, is_outside)")
    return postings.select(urls, *keep).filter(is_web_url("url")).distinct()


def _read_pages(
    postings: DataFrame, pages: Pages, vocabulary: Sequence[V.Phrase], keep_text: bool
) -> DataFrame:
    """Return ``url``, ``is_outside`` and ``findings`` for the pages that the postings reference, in one scan."""
    is_stub = col("is_outside") & (length("text") <= MAX_STUB_LENGTH)
    findings = when(~is_stub, _extract_findings("text", vocabulary, keep_text))
    return _get_page_texts(get_page_urls(postings), pages).select(
        "url", "is_outside", findings.alias("findings")
    )


def _get_page_texts(urls: DataFrame, pages: Pages) -> DataFrame:
    """Return the ``text`` of each ``url``: all frames if ``is_outside`` is true, otherwise the main frame."""
    frames = extract_frame_texts(
        lookup_frames(urls, pages)
        .join(urls, "url")
        .filter("is_outside OR frame_index = 0")
    )
    # Grouping by a struct rather than by the join key lets Spark split a skewed join.
    grouped = frames.groupBy(xxhash64("url"), struct("url", "is_outside").alias("page"))
    text = when(col("page.is_outside"), concat_texts("texts")).otherwise(
        get("texts", 0)
    )
    return grouped.agg(collect_ordered_texts().alias("texts")).select(
        "page.*", text.alias("text")
    )


def reread_pages(
    records: DataFrame, pages: Pages, analyse: Callable[[str], Column]
) -> DataFrame:
    """Add ``findings`` by applying ``analyse`` to the page that each history record was enriched from.

    ``records`` must have ``link`` and ``resolved_url``. Findings are null where the page is missing
    or empty. Each page is analysed once, however many records reference it.
    """
    with_urls = _with_source_url(records)
    findings = _analyse_pages(with_urls, pages, analyse)
    return salted_left_join(with_urls, findings, _PAGE_KEY, "link").select(
        *records.columns, "findings"
    )


def _with_source_url(records: DataFrame) -> DataFrame:
    url = coalesce("resolved_url", "link")
    return records.withColumns({"url": url, "is_outside": url != col("link")})


def _analyse_pages(
    records: DataFrame, pages: Pages, analyse: Callable[[str], Column]
) -> DataFrame:
    """Compute ``findings`` for each distinct page that the records reference, skipping missing or empty pages."""
    texts = _get_page_texts(records.select(*_PAGE_KEY).distinct(), pages).filter(
        col("text") != ""
    )
    return materialize(
        texts.select(*_PAGE_KEY, analyse("text").alias("findings")), "findings"
    )


def attach_page_findings(
    postings: DataFrame,
    pages: Pages,
    vocabulary: Sequence[V.Phrase],
    keep_text: bool = False,
) -> DataFrame:
    """Add findings for each posting's board page (``own``) and external page (``outside``), or null if absent."""
    postings = materialize(postings, "postings")
    findings = materialize(
        _read_pages(postings, pages, vocabulary, keep_text), "findings"
    )
    # Force sort-merge joins: findings grow with the postings, but compress so well that Spark would broadcast them.
    board = (
        findings.filter("NOT is_outside")
        .selectExpr("url AS link", "findings AS own")
        .hint("merge")
    )
    external = (
        findings.filter("is_outside")
        .selectExpr("url AS external_url", "findings AS outside")
        .hint("merge")
    )
    return salted_left_join(postings, external, ["external_url"], "link").join(
        board, "link", "left"
    )


def flag_needs_external(
    postings: DataFrame, pages: Pages, vocabulary: Sequence[V.Phrase]
) -> DataFrame:
    """Add ``needs_external`` as ``resolve_source_page`` would, reading only the board's pages."""
    texts = _get_page_texts(get_page_urls(postings).filter("NOT is_outside"), pages)
    labels = match_phrases(
        "text",
        technologies=V.get_technology_phrases(vocabulary),
        placeholder=_PLACEHOLDER,
    )
    board = texts.select(
        col("url").alias("link"), struct(labels.alias("labels")).alias("own")
    )
    return postings.join(board, "link", "left").select(
        *postings.columns, _needs_external_text().alias("needs_external")
    )


def resolve_source_page(with_findings: DataFrame) -> DataFrame:
    """Add ``needs_external``, ``resolved_url``, ``salary_extracted`` and the ``chosen`` findings."""
    candidates = with_findings.withColumn("needs_external", _needs_external_text())
    use_external = col("needs_external") & col("outside").isNotNull()
    resolved = candidates.withColumns(
        {
            "resolved_url": when(use_external, col("external_url")).otherwise(
                col("link")
            ),
            "chosen": when(use_external, col("outside")).otherwise(col("own")),
        }
    )
    salary = coalesce("own.salary", "chosen.salary", lit(V.NOT_SPECIFIED))
    return resolved.withColumn("salary_extracted", salary)


def resolve_text(
    postings: DataFrame, pages: Pages, vocabulary: Sequence[V.Phrase]
) -> DataFrame:
    """Select each posting's description from either the board's page or the external page.

    The external text is used if it is needed and long enough, even if it mentions no technology. A
    salary on the board's page always takes precedence.
    """
    urls = postings.select("link", "external_url")
    return resolve_source_page(
        attach_page_findings(urls, pages, vocabulary, keep_text=True)
    ).select(
        "link",
        "needs_external",
        "resolved_url",
        coalesce("chosen.text", lit("")).alias("resolved_text"),
        "salary_extracted",
    )


def enrich_postings(
    postings: DataFrame,
    pages: Pages,
    vocabulary: Sequence[V.Phrase],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a full history record for each raw posting, with ``first_seen`` and ``last_seen`` set to its run date.

    ``postings`` must have one row per link. A posting without a page is treated as having empty text.
    The ``keep`` columns are appended after the history columns.
    """
    shared_columns = [
        name for name in schemas.RAW_POSTING.names if name in schemas.MASTER.names
    ]
    raw = postings.select(
        *shared_columns, *keep, col("extracted_at").cast("date").alias("first_seen")
    )
    with_defaults = raw.withColumns(
        {
            "title": default_if_empty("title", V.UNKNOWN_TITLE),
            "company": default_if_empty("company", V.UNKNOWN_COMPANY),
        }
    )
    records = resolve_source_page(
        attach_page_findings(with_defaults, pages, vocabulary)
    ).select(
        "*",
        experience_level("title", "chosen.level").alias("experience_level"),
        labels_or_fallback("chosen.labels.technologies").alias("technologies"),
        *requirement_flags("chosen.labels.requirements"),
        localtimestamp().alias("processed_at"),
        col("first_seen").alias("last_seen"),
    )
    return records.selectExpr(*schemas.MASTER.names, *keep)


def extract_language_requirements(
    vacancies: DataFrame, pages: Pages, vocabulary: Sequence[V.Phrase]
) -> DataFrame:
    """Return one row per vacancy and required language, with the requirement bridge table's columns added.

    ``vacancies`` must have the ``link`` and ``resolved_url`` of the record selected for each vacancy.
    """
    with_urls = _with_source_url(vacancies)
    findings = _analyse_pages(
        with_urls,
        pages,
        lambda text: match_phrases(text, found=V.get_language_phrases(vocabulary)),
    )
    # No salting needed: both sides are plain scans, so Spark handles the skew from pages shared by many vacancies.
    joined = with_urls.join(
        findings.filter(size("findings.found") > 0).hint("shuffle_hash"), _PAGE_KEY
    )
    language = explode("findings.found").alias("requirement_name")
    return joined.select(
        *vacancies.columns,
        language,
        lit(V.LANGUAGE_CATEGORY).alias("requirement_category"),
    )


def classify_experience(postings: DataFrame, pages: DataFrame) -> DataFrame:
    """Classify each posting's experience level from its title and the board's page."""
    titles = postings.select(
        "link", default_if_empty("title", V.UNKNOWN_TITLE).alias("title")
    )
    levels = analyse_frames(
        filter_main_frames(pages), infer_level_from_text("page_text").alias("level")
    )
    return titles.join(levels, col("link") == col("url"), "left").select(
        "link", "title", experience_level("title", "level").alias("experience_level")
    )
