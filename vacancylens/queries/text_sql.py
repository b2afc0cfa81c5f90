"""DuckDB SQL equivalents of the queries in ``text``."""

from collections.abc import Iterable

from vacancylens import vocabulary as V
from vacancylens.queries.common_sql import SPACE, contains_any, has_word

_AMOUNT = r"(\d{2,3}\.\d{3})"
_RANGE = f"{_AMOUNT}{SPACE}*€?{SPACE}*(?:-|bis)?{SPACE}*{_AMOUNT}"
_YEARS = rf"(\d+){SPACE}*(?:-{SPACE}*\d+)?{SPACE}*(?:\+|plus)?{SPACE}*(?:jahr|year)"
_LABELLED_YEARS = rf"berufserfahrung{SPACE}*(?:von|v.):ql*(\d+)"


def normalize_text_sql(text: str) -> str:
    return f"regexp_replace(lower({text}), '{SPACE}+', ' ', 'g')"


def salary(text: str) -> str:
    """Build a SQL expression that extracts the salary range from ``text``, or null if there is none."""
    range_match = f"regexp_extract(lower({text}), '{_RANGE}', ['a', 'b'])"
    euro_amounts = f"regexp_extract_all({text}, '{_AMOUNT}{SPACE}*€', 1)"
    return f"""coalesce(nullif({range_match}.a, '') || ' € - ' || {range_match}.b,
                        {euro_amounts}[1] || ' € - ' || {euro_amounts}[2]) || ' € / Year'"""


def years(text: str) -> str:
    matches = " || ".join(
        f"regexp_extract_all(lower({text}), '{pattern}', 1)"
        for pattern in (_YEARS, _LABELLED_YEARS)
    )
    return f"coalesce(list_max(({matches})::DOUBLE[]), 0)"


def level(title: str, text: str) -> str:
    def has_any_word(column: str, words: Iterable[str]) -> str:
        return has_word(f"lower({column})", "'" + "|".join(words) + "'")

    title_cases = " ".join(
        f"WHEN {has_any_word(title, words)} THEN '{label}'"
        for label, words in V.TITLE_LEVEL_WORDS.items()
    )
    return f"""CASE {title_cases}
        WHEN {has_any_word(text, V.TEXT_LEVEL_WORDS["Lead"])} OR {years(text)} >= 7 THEN 'Lead'
        WHEN {has_any_word(text, V.TEXT_LEVEL_WORDS["Senior"])} OR {years(text)} IN (4, 5, 6) THEN 'Senior'
        WHEN {has_any_word(text, V.TEXT_LEVEL_WORDS["Junior"])}
          OR ({years(text)} IN (1, 2) AND contains(lower({text}), 'junior')) THEN 'Junior'
        ELSE 'Regular' END"""


# The expressions below expect normalized text in a column named ``plain``.
FLAGS = ", ".join(
    f"{contains_any('plain', keywords)} AS {flag}"
    for flag, keywords in V.REQUIREMENT_KEYWORDS.items()
)
_WHOLE_WORD_MATCH = f"""CASE WHEN contains(plain, phrase)
    THEN {has_word("plain", "regexp_escape(phrase)")} ELSE false END"""
_PHRASE_MATCH = (
    f"CASE WHEN whole_word THEN {_WHOLE_WORD_MATCH} ELSE contains(plain, phrase) END"
)
LABELS = f"""(SELECT coalesce(list(DISTINCT label ORDER BY label), ['{V.FALLBACK_LABEL}'])
    FROM keyword_phrases WHERE kind = 'technology' AND {_PHRASE_MATCH})"""

FRAMES = rf"""
frames AS (
    SELECT url, frame_index, text IS NULL AND html IS NOT NULL AS from_html, coalesce(text, html
        .regexp_replace('(?is)<!--.*?-->|<script([\s/][^>]*)?>.*?</script\s*>'
                        || '|<style([\s/][^>]*)?>.*?</style\s*>', '', 'g')
        .regexp_replace('(?is)<head([\s/][^>]*)?>.*?</head\s*>', '', 'g')
        .regexp_replace('<[A-Za-z/!][^>]*>', ' ', 'g')
        .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&nbsp;', ' ')
        .replace('&euro;', '€').replace('&copy;', '©').replace('&middot;', '·')
        .replace('&amp;', '&').regexp_replace('{SPACE}+', ' ', 'g').trim(' '), '') AS page_text
    FROM (SELECT DISTINCT * FROM job_pages)),
plain_frames AS (SELECT *, {normalize_text_sql("page_text")} AS plain FROM frames),
combined AS (
    SELECT url, count(*) FILTER (page_text <> '')::INT AS frames,
           coalesce(string_agg(chr(10) || page_text, '' ORDER BY frame_index)
                    FILTER (page_text <> ''), '') AS combined_text
    FROM frames GROUP BY url)"""

NEWEST_SNAPSHOT = """
SELECT * FROM job_snapshots
WHERE extracted_at = (SELECT max(extracted_at) FROM job_snapshots) AND link <> ''
QUALIFY row_number() OVER (PARTITION BY link ORDER BY row_id DESC) = 1"""


def resolve_text_sql(postings_sql: str) -> str:
    """Build a query that adds the resolved text, its URL and the salary to the rows of ``postings_sql``."""
    return f"""
WITH {FRAMES},
own AS (
    SELECT p.*, coalesce(page_text, '') AS own_text, coalesce(f.plain, '') AS plain
    FROM ({postings_sql}) p
    LEFT JOIN (SELECT * FROM plain_frames WHERE frame_index = 0 AND url ^@ 'http') f ON url = link),
judged AS (
    SELECT * EXCLUDE (plain), coalesce(external_url ^@ 'http' AND (
        contains(external_url, 'ams.at') OR contains(plain, 'kooperationspartner')
        OR {LABELS} = ['{V.FALLBACK_LABEL}']), false) AS needs_external
    FROM own),
chosen AS (
    SELECT judged.*, needs_external AND length(combined_text) > 200 AS wins,
           CASE WHEN wins THEN external_url ELSE link END AS resolved_url,
           CASE WHEN wins THEN combined_text ELSE own_text END AS resolved_text
    FROM judged LEFT JOIN combined ON url = external_url)
SELECT *, coalesce({salary("own_text")}, {salary("resolved_text")}, 'Not specified')
          AS salary_extracted
FROM chosen"""


def record_texts_sql(records_sql: str) -> str:
    """Build a query that adds the normalized page text, as ``plain``, to the rows of ``records_sql``."""
    text = "CASE WHEN coalesce(resolved_url, link) = link THEN page_text ELSE combined_text END"
    return f"""
WITH {FRAMES}
SELECT r.*, {normalize_text_sql(f"coalesce({text}, '')")} AS plain
FROM ({records_sql}) r
LEFT JOIN (SELECT * FROM frames WHERE frame_index = 0) f ON f.url = link
LEFT JOIN combined ON combined.url = resolved_url"""


def matching_labels_sql(phrases_sql: str) -> str:
    """Build a subquery for the sorted labels in ``phrases_sql`` that match ``plain``, or null if none match."""
    return f"(SELECT list(DISTINCT label ORDER BY label) FROM ({phrases_sql}) WHERE {_PHRASE_MATCH})"


PAGE_TEXT = f"WITH {FRAMES} SELECT url, frame_index, page_text, from_html FROM frames"

COMBINE_FRAMES = f"""
WITH {FRAMES}
SELECT url, combined_text, frames, length(combined_text)::INT AS characters FROM combined"""

TAG_TECHNOLOGIES = (
    f"WITH {FRAMES} SELECT url, frame_index, {LABELS} AS technologies FROM plain_frames"
)

FLAG_REQUIREMENTS = f"WITH {FRAMES} SELECT url, frame_index, {FLAGS} FROM plain_frames"

EXTRACT_SALARY = f"""
WITH {FRAMES}
SELECT url, frame_index, coalesce({salary("page_text")}, 'Not specified') AS salary_extracted
FROM frames"""

EXTRACT_YEARS = (
    f"WITH {FRAMES} SELECT url, frame_index, {years('page_text')} AS years FROM frames"
)

EXPERIENCE_LEVEL = f"""
WITH {FRAMES},
titled AS (
    SELECT link, coalesce(nullif(title, ''), 'Data Professional') AS title FROM job_snapshots
    WHERE link <> ''
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY extracted_at DESC, row_id DESC) = 1)
SELECT link, title, {level("title", "coalesce(page_text, '')")} AS experience_level
FROM titled LEFT JOIN frames ON url = link AND frame_index = 0"""

RESOLVE_POSTING_TEXT = f"""
SELECT link, needs_external, resolved_url, resolved_text, salary_extracted
FROM ({resolve_text_sql(NEWEST_SNAPSHOT)})"""

PHRASE_HIT_AUDIT = f"""
WITH {FRAMES},
hits AS (
    SELECT kind, label, phrase, {_WHOLE_WORD_MATCH} AS as_word, {_PHRASE_MATCH} AS fires,
           count(*) FILTER (fires) OVER (PARTITION BY url, frame_index, kind, label) AS firing
    FROM keyword_phrases JOIN plain_frames ON contains(plain, phrase))
SELECT kind, label, phrase, count(fires) AS substring_frames,
       count(*) FILTER (as_word) AS word_frames,
       count(*) FILTER (fires AND firing = 1) AS sole_frames
FROM keyword_phrases LEFT JOIN hits USING (kind, label, phrase) GROUP BY ALL"""

LANGUAGE_REQUIREMENTS = f"""
WITH {FRAMES}
SELECT label AS language, count(DISTINCT link) AS mentions
FROM ({NEWEST_SNAPSHOT}) JOIN plain_frames ON url = link AND frame_index = 0
JOIN (SELECT * FROM keyword_phrases WHERE contains(upper(kind), 'LANG')) ON {_PHRASE_MATCH}
GROUP BY label"""
