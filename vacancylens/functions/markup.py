"""Extract visible text from stored HTML. The helpers build Spark SQL expression strings."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, trim

from vacancylens.functions.text import collapse_spaces
from vacancylens.functions.values import sql_string

# HTML entities to decode. "&amp;" comes last so that "&amp;lt;" is decoded only once.
_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&nbsp;": "\N{NO-BREAK SPACE}",
    "&euro;": "€",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}

# Opening (after the "<") and closing patterns for each non-rendered element.
_COMMENT_DELIMITERS = ("!--", "-->")
_SCRIPT, _STYLE, _HEAD = (
    (rf"{n}(?=[\s/>])", rf"</{n}\s*+>") for n in ("script", "style", "head")
)
# Matches a tag. If it is unterminated, the rest of the page is captured as text in a single match.
_TAG_OR_REST = "<(?=[a-z/!])(?:[^>]*+>|(?<=(<))(.*))"

# Each unclosed element would trigger a scan to the end of the page, so these elements are masked
# first. Sentinel characters already in the page are temporarily escaped.
_SENTINEL = "\uffff"
_ESCAPED_MARK = f"{_SENTINEL}0"
_MASK = f"{_SENTINEL}1"


def _replace(text_expr: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text_expr}, {sql_string(f'(?is){pattern}')}, {sql_string(replacement)})"


def _strip_elements(text_expr: str, *delimiters: tuple[str, str]) -> str:
    for start, end in delimiters:
        # The first alternative skips past the last closing tag; the second finds the opening tags after it.
        text_expr = _replace(text_expr, f"^.*{end}|<(?={start}).", f"$0{_MASK}")
    element_pattern = (
        "<(?:" + "|".join(f"{start}.*?{end}" for start, end in delimiters) + ")"
    )
    return f"replace({_replace(text_expr, element_pattern, '')}, '{_MASK}')"


def extract_visible_text(html_col: str) -> Column:
    """Extract the visible text from the named HTML column as a single line.

    Comments, scripts, styles and the head are dropped; if one is unclosed, only its tag is removed.
    Scripts and styles are not evaluated.
    """
    escaped_expr = f"replace({html_col}, '{_SENTINEL}', '{_ESCAPED_MARK}')"
    text_expr = _strip_elements(
        _strip_elements(escaped_expr, _COMMENT_DELIMITERS, _SCRIPT, _STYLE), _HEAD
    )
    text_expr = _replace(
        f"replace({text_expr}, '{_ESCAPED_MARK}', '{_SENTINEL}')", _TAG_OR_REST, "$1$2 "
    )
    for entity, character in _ENTITIES.items():
        text_expr = (
            f"replace({text_expr}, {sql_string(entity)}, {sql_string(character)})"
        )
    return trim(collapse_spaces(expr(text_expr)))
