"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    sha2,
    size,
    substring,
    transform,
    unhex,
)

from vacancylens.functions.values import ColumnOrName, to_column, evaluate_once


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(to_column(text).cast("binary"), lit(b""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def row_digest(doc_id: ColumnOrName, text: ColumnOrName) -> Column:
    """Return a 16-byte digest that distinguishes documents even when ids are null or duplicated.

    Identical texts with different ids get different digests, which avoids skew when used as a join key.
    """
    hash_input = concat_ws(
        ":", sha2(to_utf8_bytes(text), 256), to_column(doc_id).cast("string")
    )
    return unhex(substring(sha2(hash_input, 256), 1, 32))


def remove_spans(text: ColumnOrName, spans: Column) -> Column:
    """Remove the given byte spans from the text. Null text stays null.

    Spans are structs with ``start`` (zero-based) and ``end`` (exclusive), and must be sorted and disjoint.
    """

    def splice(data: Column, ranges: Column) -> Column:
        def segment_before(index: Column, end: Column) -> Column:
            start = coalesce(get(ranges, index - 1)["end"], lit(0))
            return substring(data, start + 1, end - start).cast("string")

        segments = transform(ranges, lambda span, i: segment_before(i, span["start"]))
        return concat(
            array_join(segments, ""), segment_before(size(ranges), length(data))
        )

    return evaluate_once(
        to_column(text).cast("binary"),
        lambda data: evaluate_once(spans, lambda ranges: splice(data, ranges)),
    )
