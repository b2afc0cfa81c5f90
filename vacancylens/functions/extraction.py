"""Extract salary, experience and requirements from job posting text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    coalesce,
    concat,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    when,
)

from vacancylens.functions.text import SPACE
from vacancylens.functions.values import (
    ColumnOrName,
    to_column,
    evaluate_once,
    string_array,
)
from vacancylens.functions.word_lists import first_matching_label
from vacancylens.vocabulary import NOT_SPECIFIED, REQUIREMENT_KEYWORDS, TEXT_LEVEL_WORDS

# Quantifiers are possessive so that long runs of digits or spaces match in linear time.
_OPTIONAL_SPACE = f"{SPACE}*+"

_AMOUNT = r"(\d{2,3}\.\d{3})"
_SALARY_RANGE = f"{_AMOUNT}{_OPTIONAL_SPACE}€?{_OPTIONAL_SPACE}(?i:-|bis)?{_OPTIONAL_SPACE}{_AMOUNT}"
_TWO_EURO_AMOUNTS = f"(?s){_AMOUNT}{_OPTIONAL_SPACE}€.*?{_AMOUNT}{_OPTIONAL_SPACE}€"
_SALARY_FORMAT = "{} € - {} € / Year"

_NUMBER = r"(\d(?<!\d\d)\d*+)"
_YEARS = rf"{_NUMBER}{_OPTIONAL_SPACE}(?:-{_OPTIONAL_SPACE}\d++{_OPTIONAL_SPACE})?(?i:(?:\+|plus)?{_OPTIONAL_SPACE}(?:jahr|year))"
# The literal ":q" is intentional: "Berufserfahrung von 5" alone does not specify a number of years.
_LABELLED_YEARS = rf"(?i)berufserfahrung{_OPTIONAL_SPACE}(?:von|v[^\n]):ql*+(\d++)"


def find_salary(text: ColumnOrName) -> Column:
    """Return the first salary range, falling back to the first two euro amounts, or null if neither is found.

    Amounts are copied as written, even if they are monthly or in descending order.
    """
    template = _SALARY_FORMAT.format("$1", "$2")
    return coalesce(
        *(
            regexp_replace(regexp_substr(text, lit(pattern)), pattern, template)
            for pattern in (_SALARY_RANGE, _TWO_EURO_AMOUNTS)
        )
    )


def extract_salary(text: ColumnOrName) -> Column:
    """Extract the advertised salary in the history's storage format, defaulting to ``NOT_SPECIFIED``."""
    return coalesce(find_salary(text), lit(NOT_SPECIFIED))


def salary_midpoint(salary: ColumnOrName) -> Column:
    """Return the midpoint of a stored salary range in euros, or null if it is malformed or reversed."""
    is_well_formed = to_column(salary).rlike(
        "^" + _SALARY_FORMAT.format(_AMOUNT, _AMOUNT) + r"\z"
    )
    amounts = regexp_extract_all(replace(salary, lit(".")), lit(r"\d+"), 0)

    def compute_midpoint(bounds: Column) -> Column:
        low, high = get(bounds, 0), get(bounds, 1)
        return when(low <= high, (low + high) / 2)

    return when(
        is_well_formed, evaluate_once(amounts.cast("array<double>"), compute_midpoint)
    )


def extract_years(text: ColumnOrName) -> Column:
    """Return the maximum number of years mentioned, or 0. Ranges like "3-5 Jahre" use the lower bound.

    The result is a double because a long digit sequence can overflow any integer type.
    """
    matches = [
        regexp_extract_all(text, lit(pattern)) for pattern in (_YEARS, _LABELLED_YEARS)
    ]
    return coalesce(array_max(concat(*matches).cast("array<double>")), lit(0.0))


def infer_level_from_text(text_col: str) -> Column:
    """Return the highest experience level implied by keywords or years of experience, or null."""
    level_from_keywords = first_matching_label(
        text_col, TEXT_LEVEL_WORDS, whole_words=True
    )
    level_from_years = evaluate_once(
        extract_years(text_col),
        lambda years: when(years >= 7, "Lead")
        .when(years >= 4, "Senior")
        .when(years.between(1, 2) & lower(text_col).contains("junior"), "Junior"),
    )
    levels_descending = string_array(TEXT_LEVEL_WORDS)
    return get(
        array_intersect(
            levels_descending, array(level_from_keywords, level_from_years)
        ),
        0,
    )


def requirement_flags(labels_col: str) -> list[Column]:
    """Build the ten non-null requirement flags from the labels matched by ``REQUIREMENT_PHRASES``."""
    return [
        expr(f"array_contains({labels_col}, '{flag}') IS TRUE AS {flag}")
        for flag in REQUIREMENT_KEYWORDS
    ]
