"""Classify a text column using short, fixed keyword lists, ignoring case.

Each list compiles to a chain of ``contains`` predicates, which is about twice as fast as a single regex
alternation. The chain is built as a SQL string because building it from ``Column`` objects
takes several JVM calls per keyword.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from vacancylens.functions.text import whole_word
from vacancylens.functions.values import sql_string


def _contains_any_sql(phrases: Iterable[str], whole_words: bool = False) -> str:
    predicates = []
    for phrase in phrases:
        predicate = f"contains(lowered, {sql_string(phrase)})"
        if whole_words:
            predicate += (
                f" AND lowered RLIKE {sql_string(whole_word(re.escape(phrase)))}"
            )
        predicates.append(predicate)
    return f"({' OR '.join(predicates) or 'false'})"


def _apply_to_lowercase(text_col: str, expression: str) -> Column:
    return expr(f"transform(array(lower({text_col})), lowered -> {expression})[0]")


def passes_keyword_filter(
    text_col: str, allowed: Iterable[str], denied: Iterable[str]
) -> Column:
    """Check whether ``text_col`` contains at least one allowed substring and no denied substrings."""
    return _apply_to_lowercase(
        text_col, f"{_contains_any_sql(allowed)} AND NOT {_contains_any_sql(denied)}"
    )


def first_matching_label(
    text_col: str,
    phrases_by_label: Mapping[str, Iterable[str]],
    default: str | None = None,
    whole_words: bool = False,
) -> Column:
    """Return the first label with a phrase in ``text_col``, or ``default`` for null or unmatched text."""
    when_clauses = " ".join(
        f"WHEN {_contains_any_sql(phrases, whole_words)} THEN {sql_string(label)}"
        for label, phrases in phrases_by_label.items()
    )
    return coalesce(
        _apply_to_lowercase(text_col, f"CASE {when_clauses} END"), lit(default)
    )
