"""Profile the fields of real search responses to detect schema drift that placeholder values would hide."""

import json
import sys
from collections import Counter
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline_outer,
    lit,
    make_valid_utf8,
    map_from_entries,
    struct,
)

from vacancylens.operators.search import PAGE_KEY
from vacancylens.sources.scratch import materialize

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def field_counts(body_col: str) -> Column:
    """Count a JSON object's ``values`` by ``path`` and ``json_type``. Any other text gives an empty array.

    Uses an Arrow UDF because Spark has no built-in function to traverse a document of unknown depth.
    """
    result_type = pa.list_(
        pa.struct({"path": pa.binary(), "json_type": pa.string(), "values": pa.int64()})
    )

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def decode(text: str) -> object:
        decoder = json.JSONDecoder(parse_int=float, parse_constant=reject_constant)
        recursion_limit = sys.getrecursionlimit()
        try:
            return decoder.decode(text)
        except RecursionError:
            # The slower pure-Python scanner recurses on the heap, so it can handle any nesting depth.
            decoder.scan_once = py_make_scanner(decoder)
            sys.setrecursionlimit(recursion_limit + 2 * len(text))
            return decoder.decode(text)
        finally:
            sys.setrecursionlimit(recursion_limit)

    def count_fields(text: str | None) -> list[tuple]:
        try:
            root = decode(text or "")
        except ValueError:
            return []
        counts = Counter()
        stack = [("$", root)] if isinstance(root, dict) else []
        while stack:
            path, container = stack.pop()
            is_object = isinstance(container, dict)
            for key in container if is_object else range(len(container)):
                child_path = f"{path}.{key}" if is_object else f"{path}[]"
                child = container[key]
                counts[child_path, type(child)] += 1
                if isinstance(child, dict | list):
                    stack.append((child_path, child))
        return [
            (path.encode(errors="replace"), _JSON_TYPES[value_type], n)
            for (path, value_type), n in counts.items()
        ]

    @arrow_udf("array<struct<path binary, json_type string, values long>>")
    def count_fields_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [count_fields(text) for text in bodies.to_pylist()], result_type
        )

    return count_fields_udf(make_valid_utf8(body_col))


def audit_fields(responses: DataFrame) -> DataFrame:
    """Count ``occurrences`` and ``pages`` per run for each path and JSON type seen in any run, using 0 if absent."""
    pages = responses.select(*PAGE_KEY, field_counts("body").alias("fields")).distinct()
    fields = pages.select("extracted_at", inline_outer("fields"))
    counts = fields.groupBy(
        "extracted_at", col("path").cast("string").alias("path"), "json_type"
    ).agg(
        struct(F.sum("values").alias("occurrences"), count("*").alias("pages")).alias(
            "counts"
        )
    )
    counts = materialize(counts, "fields")

    # Both collected arrays hold at most one entry per run.
    runs = counts.agg(collect_set("extracted_at")).scalar()
    counts_by_run = map_from_entries(
        collect_list(struct("extracted_at", "counts"))
    ).alias("by_run")
    field_stats = (
        counts.dropna(subset="path")
        .groupBy("path", "json_type")
        .agg(counts_by_run)
        .withColumn("runs", runs)
    )
    run_counts = col("by_run")[col("extracted_at")]
    return field_stats.withColumn("extracted_at", explode("runs")).select(
        "extracted_at",
        "path",
        "json_type",
        *(
            coalesce(run_counts[name], lit(0)).alias(name)
            for name in ("occurrences", "pages")
        ),
    )
