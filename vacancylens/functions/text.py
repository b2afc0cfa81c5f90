"""Unicode-aware whitespace normalization and word boundaries."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace

from vacancylens.functions.values import ColumnOrName

# Java's \s and \b have limited Unicode support, and postings often contain umlauts and non-breaking
# spaces. Including a letter above U+FFFF makes Java's lookbehind use code points, not UTF-16 units.
SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010000]"


def whole_word(prefix: str, suffix: str = "") -> str:
    """Build a regex matching ``prefix`` plus ``suffix`` with no adjacent Unicode letter, digit or underscore.

    ``prefix`` must have a fixed length. It is matched first so that the expensive lookbehind runs
    only at candidate positions.
    """
    return f"{prefix}(?<!{WORD_CHARACTER}{prefix}){suffix}(?!{WORD_CHARACTER})"


def collapse_spaces(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace, including non-breaking spaces, to a single space."""
    return regexp_replace(text, f"{SPACE}+", " ")


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text and collapse consecutive whitespace to a single space, without trimming."""
    return collapse_spaces(lower(text))
