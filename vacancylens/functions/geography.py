"""Locations such as "01067 Dresden": building them and taking them apart."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    length,
    lit,
    regexp_replace,
    regexp_substr,
    trim,
    when,
)

from vacancylens.functions.text import whole_word
from vacancylens.functions.values import ColumnOrName, to_column
from vacancylens.vocabulary import AUSTRIA, GERMANY, SWITZERLAND, UNKNOWN_TOWN

_POSTAL_CODE = whole_word(r"\d", r"\d{3,4}")


def location_label(postcode: ColumnOrName, town: ColumnOrName) -> Column:
    """Concatenate the postal code and town, using ``UNKNOWN_TOWN`` if the town is null."""
    return trim(concat_ws(" ", postcode, coalesce(town, lit(UNKNOWN_TOWN))))


def postal_code(location: ColumnOrName) -> Column:
    """Extract the first standalone four- or five-digit number, or null if there is none."""
    return regexp_substr(location, lit(_POSTAL_CODE))


def clean_city(location: ColumnOrName) -> Column:
    """Remove postal codes from the location, returning an empty string if nothing remains."""
    return trim(regexp_replace(location, _POSTAL_CODE, ""))


def infer_country(postcode: ColumnOrName) -> Column:
    """Infer the country from the postal code format alone.

    Austria and Switzerland both use four digits, so this heuristic misclassifies Graz and Bern.
    """
    return (
        when(to_column(postcode).rlike(r"^[1-7]\d{3}$"), AUSTRIA)
        .when(length(postcode) == 4, SWITZERLAND)
        .otherwise(GERMANY)
    )
