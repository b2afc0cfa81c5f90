"""Helpers for empty values, lenient date parsing and ratios. Invalid input returns null, even in ANSI mode."""

import re
from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    regexp_replace,
    regexp_substr,
    substring,
    transform,
    translate,
    try_divide,
    when,
)

ColumnOrName = Column | str

_ISO_DATE = r"^\d{4}-\d\d-\d\d"
_RUN_STAMP = r"(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)"


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def sql_string(value: str | None) -> str:
    """Format the value as an escaped Spark SQL literal."""
    return "NULL" if value is None else "'" + re.sub(r"['\\{]", r"\\\g<0>", value) + "'"


def string_array(values: Iterable[str | None]) -> Column:
    """Build an array literal with one JVM call rather than several per element."""
    return expr(f"CAST(array({', '.join(map(sql_string, values))}) AS ARRAY<STRING>)")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    value = to_column(text)
    return when(value != "", value)


def default_if_empty(text: ColumnOrName, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return null_if_empty(text).otherwise(default)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(to_column(part) * 100.0, total)


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, returning null if invalid."""
    return when(
        to_column(text).rlike(_ISO_DATE), substring(text, 1, 10).try_cast("date")
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO string with optional fractional seconds as ``timestamp_ntz``."""
    return when(
        to_column(text).rlike(_ISO_DATE), to_column(text).try_cast("timestamp_ntz")
    )


def parse_run_timestamp(text: ColumnOrName, embedded: bool = False) -> Column:
    """Parse a ``yyyyMMdd_HHmmss`` timestamp from the entire string or, if ``embedded``, from a substring."""
    pattern = rf"(?<!\d){_RUN_STAMP}(?!\d)" if embedded else rf"^{_RUN_STAMP}\z"
    timestamp_text = regexp_substr(text, lit(pattern))
    return regexp_replace(timestamp_text, _RUN_STAMP, "$1-$2-$3 $4:$5:$6").try_cast(
        "timestamp_ntz"
    )


def format_run_name(extracted_at: ColumnOrName) -> Column:
    """Format a run's directory name, such as ``20240414_061328``. Names sort chronologically."""
    return translate(to_column(extracted_at).cast("string"), " .-:", "__")


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` alone would interpret the value in the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
