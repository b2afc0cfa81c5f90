"""Clean, filter and deduplicate a posting's ``technologies`` array.

Stored arrays may be null or contain untrimmed, duplicate and null elements. A *mention* is one trimmed
element; a *stack* is the set of distinct technologies, excluding the "none found" fallback labels.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    lit,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from vacancylens.functions.values import ColumnOrName, to_column, string_array
from vacancylens.vocabulary import FALLBACK_LABEL, FALLBACK_LABELS


def is_fallback(label: ColumnOrName) -> Column:
    """Check whether a trimmed label means that no technology was found. Returns null for a null label."""
    return to_column(label).isin(*FALLBACK_LABELS)


def labels_or_fallback(labels: ColumnOrName) -> Column:
    """Return the labels, or an array of just the fallback label if they are null or empty."""
    return when(size(labels) > 0, to_column(labels)).otherwise(
        array(lit(FALLBACK_LABEL))
    )


def trim_labels(labels: ColumnOrName) -> Column:
    """Trim each label, preserving order, duplicates and nulls."""
    return transform(labels, lambda label: trim(label))


def filter_tech_mentions(mentions: ColumnOrName) -> Column:
    """Drop nulls and fallback labels from the trimmed labels, keeping duplicates. Never returns null."""
    return coalesce(F.filter(mentions, lambda label: ~is_fallback(label)), array())


def stack(mentions: ColumnOrName) -> Column:
    """Return the sorted, distinct technologies among the trimmed labels. Never returns null."""
    excluded_labels = string_array([None, *FALLBACK_LABELS])
    return sort_array(array_except(coalesce(mentions, array()), excluded_labels))
