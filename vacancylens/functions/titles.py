"""Classify job titles by relevance, role, seniority and workplace mode.

Each function takes the name of the title column.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from vacancylens import vocabulary as V
from vacancylens.functions.values import ColumnOrName
from vacancylens.functions.word_lists import first_matching_label, passes_keyword_filter


def is_relevant_title(
    title_col: str,
    allowed: Iterable[str] = V.RELEVANT_TITLE_KEYWORDS,
    denied: Iterable[str] = V.EXCLUDED_TITLE_KEYWORDS,
) -> Column:
    """Check whether the title looks like a data job.

    Substring matching is intentional because German titles are compound words: "Datenanalyst" matches
    "analyst". The trade-off is false positives, such as "Teamleiter" matching "ml".
    """
    return passes_keyword_filter(title_col, allowed, denied)


def job_role(title_col: str) -> Column:
    """Classify the title into one of five roles, using the first keyword group with a substring match."""
    return first_matching_label(title_col, V.ROLE_KEYWORDS, V.OTHER_ROLE)


def seniority_tier(title_col: str) -> Column:
    """Assign one of three reporting tiers. Coarser than the experience level, which also uses the posting text."""
    return first_matching_label(title_col, V.TIER_KEYWORDS, V.OTHER_TIER)


def workplace_mode(title_col: str) -> Column:
    """Classify the title as remote, hybrid or on-site, ignoring ``remote_status``."""
    return first_matching_label(title_col, V.WORKPLACE_KEYWORDS, V.OTHER_WORKPLACE)


def experience_level(title_col: str, level_from_text: ColumnOrName) -> Column:
    """Return Lead, Senior, Junior or Regular. A whole-word title match takes precedence over the posting text."""
    level_from_title = first_matching_label(
        title_col, V.TITLE_LEVEL_WORDS, whole_words=True
    )
    return coalesce(level_from_title, level_from_text, lit(V.DEFAULT_LEVEL))
