"""Read a single JSON object of any size in parallel, with memory use independent of the file size.

Spark's text reader splits the file. A split does not know its initial parser state (whether it starts
inside a string, and at what nesting depth), so a first pass computes each split's state change for both
the in-string and out-of-string cases. A prefix scan over these gives each split's actual initial state.
A second pass then slices the text into *fragments*, before each bracket and comma of the top-level
arrays and objects. A fragment is either one element, which is parsed independently, or part of the
*skeleton*: the small top-level structure that surrounds the elements.
"""

import codecs
import json
import sys
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    get,
    is_valid_utf8,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from vacancylens.functions.documents import parse_json
from vacancylens.functions.values import string_array
from vacancylens.session import default_settings
from vacancylens.sources.scratch import materialize, materialize_observed

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SKELETON_BYTES = 64 << 20

# Line separator for the text reader. It never occurs inside an escape sequence or a multi-byte character.
_SEPARATOR = b"{"
_IS_STRUCTURAL_CHAR = np.isin(np.arange(256), list(b'"[]{},'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"[{")).astype(np.int8) - np.isin(
    np.arange(256), list(b"]}")
)
_SPLIT_STATS_SCHEMA = pa.schema(
    dict.fromkeys(
        ("split", "size", "quotes", "steps_if_outside", "steps_if_inside"), pa.int64()
    )
)
_FRAGMENT_PARTS_SCHEMA = pa.schema(
    {
        "position": pa.int64(),
        "data": pa.binary(),
        "starts": pa.bool_(),
        "is_whole": pa.bool_(),
    }
)


class CorruptDocumentError(ValueError):
    """Raised when the file is not a single well-formed JSON object matching the expected schema."""


class _ParserState(NamedTuple):
    position: int = 0
    in_string: int = 0
    depth: int = 0


def read_large_document(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the document as one row per element, with its byte ``position`` and the fields of ``schema``.

    The fields must be arrays or objects. Each row holds one array element or one object member, or
    represents an empty container. For duplicate top-level keys the last value is used, and a top-level
    value of the wrong type is ignored. Malformed or truncated JSON, or a type mismatch within an element,
    raises ``CorruptDocumentError``.
    """
    fragments = _assemble_fragments(_read_fragment_parts(spark, path))
    in_skeleton = (col("position") == 0) | substring("text", 1, 1).isin("]", "}")
    containers = _find_top_level_containers(fragments.where(in_skeleton), schema)

    end_offsets = lit([end for end, _, _ in containers]).cast("array<long>")
    container_index = F.size(F.filter(end_offsets, lambda end: end < col("position")))
    prefix, suffix = (
        get(string_array(container[i] for container in containers), container_index)
        for i in (1, 2)
    )
    element = expr("substring(text, 2)")
    is_only_fragment = ~col("text").startswith(",") & (
        col("position") + octet_length("text") == get(end_offsets, container_index)
    )
    has_valid_delimiter = col("text").startswith(",") | prefix.endswith(
        substring("text", 1, 1)
    )
    is_valid = (
        is_valid_utf8("text")
        & has_valid_delimiter
        & (is_only_fragment | element.rlike(r"\S"))
    )
    json_df = fragments.where(~in_skeleton).withColumn(
        "text", when(is_valid, concat(prefix, element, suffix))
    )

    first_error_offset = F.min(when(col("small").isNull(), col("position")))
    parsed_df = json_df.select("position", parse_json("text", schema).alias("small"))
    parsed_df, metrics = materialize_observed(
        parsed_df, "elements", fault=first_error_offset
    )
    if metrics["fault"] is not None:
        raise CorruptDocumentError(
            f"the value after byte {metrics['fault']} is malformed or mistyped"
        )
    return parsed_df.select("position", "small.*")


def _read_fragment_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read the file as fragments, leaving those that cross a split boundary in multiple parts."""
    raw_df = spark.read.text(path, lineSep=_SEPARATOR.decode())
    lines = raw_df.select(
        col("_metadata.file_block_start").alias("split"), col("value").cast("binary")
    )
    # Both passes must see the same splits, even if executors are added or removed in between.
    with default_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    ):
        states, state = {}, _ParserState()
        for split, size, num_quotes, *depth_deltas in sorted(
            lines.mapInArrow(
                _compute_split_stats, from_arrow_schema(_SPLIT_STATS_SCHEMA)
            ).collect()
        ):
            states[split] = tuple(state)
            state = _ParserState(
                state.position + size,
                (state.in_string + num_quotes) % 2,
                state.depth + depth_deltas[state.in_string],
            )

        # An extra separator was appended to the last line, so a valid file ends at depth 1 with one extra byte.
        unread_bytes = [
            size + 1 - state.position
            for (size,) in raw_df.select("_metadata.file_size").head(1)
        ]
        if (
            state.in_string
            or state.depth != 1
            or unread_bytes not in ([0], [len(codecs.BOM_UTF8)])
        ):
            raise CorruptDocumentError("it is empty, cut off or unbalanced")
        extract_parts = partial(
            _extract_fragment_parts, spark.sparkContext.broadcast(states)
        )
        return materialize(
            lines.mapInArrow(extract_parts, from_arrow_schema(_FRAGMENT_PARTS_SCHEMA)),
            "fragments",
        )


def _iter_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[bytes]]]:
    """Group a task's input by split, returning each split's offset and an iterator over its text chunks."""
    chunks = (
        (split, b"".join(line + _SEPARATOR for _, line in lines))
        for batch in batches
        for split, lines in groupby(zip(*batch.to_pydict().values()), itemgetter(0))
    )
    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(chunks, itemgetter(0))
    )


def _find_structural_chars(chunk: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offset, byte value and cumulative quote count of each unescaped quote, bracket and comma."""
    byte_values = np.frombuffer(
        chunk.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    offsets = np.flatnonzero(_IS_STRUCTURAL_CHAR[byte_values])
    return offsets, byte_values[offsets], np.cumsum(byte_values[offsets] == ord('"'))


def _compute_split_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split, chunks in _iter_splits(batches):
        size, num_quotes, depth_deltas = 0, 0, np.zeros(2, np.int64)
        for chunk in chunks:
            _, chars, quote_counts = _find_structural_chars(chunk)
            depth_deltas += np.bincount(
                (num_quotes + quote_counts) % 2, _DEPTH_DELTA[chars], 2
            ).astype(np.int64)
            size, num_quotes = size + len(chunk), num_quotes + quote_counts[-1]
        yield pa.record_batch(
            [[int(value)] for value in (split, size, num_quotes, *depth_deltas)],
            _SPLIT_STATS_SCHEMA,
        )


def _extract_fragment_parts(
    states: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split, chunks in _iter_splits(batches):
        (position, in_string, depth), remainder = states.value[split], b""
        starts_fragment = position == 0
        for chunk in chunks:
            offsets, chars, quote_counts = _find_structural_chars(chunk)
            outside_string = (in_string + quote_counts) % 2 == 0
            depth_deltas = _DEPTH_DELTA[chars] * outside_string
            depth_after = depth + np.cumsum(depth_deltas)
            delimiter_offsets = offsets[
                outside_string
                & (chars != ord('"'))
                & (np.maximum(depth_after, depth_after - depth_deltas) == 2)
            ] + len(remainder)

            text, bounds = remainder + chunk, [0, *delimiter_offsets.tolist()]
            is_complete = [
                starts_fragment or index > 0 for index in range(len(delimiter_offsets))
            ]
            parts = [text[start:end] for start, end in pairwise(bounds)]
            yield pa.record_batch(
                [
                    [position + start for start in bounds[:-1]],
                    parts,
                    is_complete,
                    is_complete,
                ],
                _FRAGMENT_PARTS_SCHEMA,
            )
            position, remainder, starts_fragment = (
                position + bounds[-1],
                text[bounds[-1] :],
                starts_fragment or bool(parts),
            )
            in_string = (in_string + quote_counts[-1]) % 2
            depth = depth_after[-1]
        yield pa.record_batch(
            [[position], [remainder], [starts_fragment], [False]],
            _FRAGMENT_PARTS_SCHEMA,
        )


def _assemble_fragments(parts: DataFrame) -> DataFrame:
    """Reassemble the parts into each fragment's ``position`` and ``text``. Only two parts per split are shuffled."""
    parts = parts.withColumn("text", col("data").cast("string"))
    incomplete_df = parts.where("NOT is_whole")
    key_columns = ["position", "starts"]
    fragment_start = F.max(when(col("starts"), col("position"))).over(
        Window.orderBy(*key_columns)
    )
    with_start_df = incomplete_df.join(
        incomplete_df.select(*key_columns, fragment_start.alias("beginning")),
        key_columns,
    )
    text = array_join(sort_array(collect_list(struct("position", "text")))["text"], "")
    return (
        parts.where("is_whole")
        .select("position", "text")
        .union(with_start_df.groupBy("beginning").agg(text))
    )


def _find_top_level_containers(
    skeleton: DataFrame, schema: StructType
) -> list[tuple[int, str, str]]:
    """Return ``(end offset, prefix, suffix)`` for each top-level array or object.

    The prefix and suffix wrap one element so that it parses as a standalone JSON document.
    """
    skeleton, metrics = materialize_observed(
        skeleton, "skeleton", size=F.sum(octet_length("text"))
    )
    if metrics["size"] > MAX_SKELETON_BYTES:
        raise CorruptDocumentError(
            f"over {MAX_SKELETON_BYTES} bytes lie outside its arrays and objects"
        )
    (_, head), *closing_fragments = sorted(
        skeleton.select("position", col("text").cast("binary")).collect()
    )
    indexed_tail = b"".join(
        b"[%d]%b" % (index, text[1:])
        for index, (_, text) in enumerate(closing_fragments)
    )
    members = _parse_top_level_members((head + indexed_tail).removesuffix(_SEPARATOR))

    names_by_index = {
        value[0]: name
        for name, value in members.items()
        if isinstance(value, list) and name in schema.names
    }
    containers = []
    for index, (end, text) in enumerate(closing_fragments):
        name, brackets = names_by_index.get(index, ""), (
            "[]" if text.startswith(b"]") else "{}"
        )
        if name and isinstance(schema[name].dataType, ArrayType) != (brackets == "[]"):
            name = ""
        containers.append((end, f'{{"{name}":{brackets[0]}', f"{brackets[1]}}}"))
    return containers


def _parse_top_level_members(skeleton: bytes) -> Mapping:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        members = json.loads(
            skeleton.decode("utf-8-sig"),
            parse_int=float,
            parse_constant=reject_constant,
        )
    except ValueError as error:
        raise CorruptDocumentError(f"its top level is malformed: {error}") from error
    if not isinstance(members, dict):
        raise CorruptDocumentError("it is no JSON object")
    return members
