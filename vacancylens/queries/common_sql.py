"""DuckDB SQL fragments shared by the reference queries.

The queries favour simple formulations (range joins, self-joins, plain windows) over fast ones, so
that they validate the Spark plans independently rather than duplicate their logic.
"""

from collections.abc import Iterable, Mapping

from vacancylens import vocabulary as V

SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
NOT_A_WORD = r"[^\p{L}\p{N}_]"


def quoted(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def contains_any(text: str, substrings: Iterable[str]) -> str:
    return (
        "("
        + " OR ".join(f"contains({text}, '{substring}')" for substring in substrings)
        + ")"
    )


def has_word(text: str, pattern: str) -> str:
    """Build a whole-word regex predicate. ``pattern`` is an SQL expression."""
    return f"regexp_matches({text}, '(^|{NOT_A_WORD})(' || {pattern} || ')($|{NOT_A_WORD})')"


def first_label(
    title: str, keywords_by_label: Mapping[str, Iterable[str]], default: str
) -> str:
    cases = (
        f"WHEN {contains_any(f'lower({title})', keywords)} THEN '{label}'"
        for label, keywords in keywords_by_label.items()
    )
    return f"CASE {' '.join(cases)} ELSE '{default}' END"


def leading_date(text: str) -> str:
    return rf"TRY_CAST(regexp_extract({text}, '^\d{{4}}-\d\d-\d\d') AS DATE)"


def _tokenize_location(location: str) -> str:
    return rf"regexp_extract_all({location}, '[\p{{L}}\p{{N}}_]+|{NOT_A_WORD}+')"


def postal_code(location: str) -> str:
    return f"[p FOR p IN {_tokenize_location(location)} IF regexp_full_match(p, '[0-9]{{4,5}}')][1]"


def city(location: str) -> str:
    """Build SQL that strips postal codes from a location, tokenizing it as DuckDB has no regex lookaround."""
    city_tokens = f"[p FOR p IN {_tokenize_location(location)} IF NOT regexp_full_match(p, '[0-9]{{4,5}}')]"
    joined = f"coalesce(list_aggregate({city_tokens}, 'string_agg', ''), '')"
    return f"CASE WHEN {location} IS NOT NULL THEN trim({joined}, ' ') END"


def non_fallback_labels(labels: str) -> str:
    predicate = f"trim(t, ' ') NOT IN ({quoted(V.FALLBACK_LABELS)})"
    return f"coalesce([trim(t, ' ') FOR t IN {labels} IF {predicate}], [])"
