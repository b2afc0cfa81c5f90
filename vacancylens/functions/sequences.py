"""Helpers for sorted arrays of runs or timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, sequence, struct, transform

from vacancylens.functions.values import ColumnOrName, to_column, evaluate_once


def split_at_gaps(sorted_values: ColumnOrName, max_gap: Column | int) -> Column:
    """Split a non-empty ascending array wherever adjacent values are more than ``max_gap`` apart.

    Returns the segments in order, as structs of ``first``, ``last`` and ``length``.
    """
    values = to_column(sorted_values)
    size = F.size(values)

    def is_boundary(index: Column) -> Column:
        return coalesce(
            get(values, index) > get(values, index - 1) + max_gap, lit(True)
        )

    def build_segments(boundaries: Column) -> Column:
        return transform(
            F.slice(boundaries, 2, size),
            lambda end, i: struct(
                values[boundaries[i]].alias("first"),
                values[end - 1].alias("last"),
                (end - boundaries[i]).cast("long").alias("length"),
            ),
        )

    return evaluate_once(F.filter(sequence(lit(0), size), is_boundary), build_segments)
