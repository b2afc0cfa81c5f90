"""Helpers for applying Python functions to text columns in Spark tasks, in chunks of bounded size."""

import pickle
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from vacancylens.functions.values import ColumnOrName, to_column
from vacancylens.llm.arrays import get_lengths, iter_batch_slices
from vacancylens.llm.columns import to_utf8_bytes

CHUNK_BYTES = 1 << 18
BATCH_BYTES = 1 << 22
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Start and end of a span in code points, and its replacement text.
Edit = tuple[int, int, str]


def map_texts(
    kernel: Callable[..., Sequence | pa.Array],
    return_type: str,
    text: ColumnOrName,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to successive chunks of rows and return a column of type ``return_type``.

    The kernel receives a list of UTF-8 texts (nulls become empty) and a list for each of
    ``extra_cols``, and returns one value per row. A chunk holds at most ``chunk_bytes`` of text, or
    a single longer text.
    """
    _limit_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run_kernel(*arrays: pa.Array) -> pa.Array:
        columns = [array.to_pylist() for array in arrays]
        results = [pa.array([], arrow_type)]
        for row_slice in iter_batch_slices(get_lengths(columns[0]), chunk_bytes):
            results.append(
                pa.array(kernel(*(values[row_slice] for values in columns)), arrow_type)
            )
        # Python workers are reused across tasks and would otherwise retain this memory in later stages.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and evaluate it twice.
    return arrow_udf(run_kernel, spark_type).asNondeterministic()(
        to_utf8_bytes(text), *extra_cols
    )


def edit_texts(
    find_edits: Callable[..., Sequence[Sequence[Edit]]],
    text: ColumnOrName,
    *extra_cols: Column,
) -> Column:
    """Apply the sorted, non-overlapping edits returned by ``find_edits``, a ``map_texts`` kernel.

    Texts without edits, including nulls, are left unchanged and are not sent back from Python. In
    edited texts, invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def edit_chunk(texts: list[bytes], *values: list) -> list[str | None]:
        edit_lists = find_edits(texts, *values)
        return [
            _apply_edits(data.decode(errors="replace"), edits) if edits else None
            for data, edits in zip(texts, edit_lists)
        ]

    return coalesce(map_texts(edit_chunk, "string", text, *extra_cols), to_column(text))


def _apply_edits(text: str, edits: Sequence[Edit]) -> str:
    pieces, prev_end = [], 0
    for start, end, replacement in edits:
        pieces += text[prev_end:start], replacement
        prev_end = end
    return "".join([*pieces, text[prev_end:]])


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Spark's default is too large for long documents."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


class _PickleByValue:
    """Unpickles as the wrapped object, even where its class cannot be imported."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, so each executor receives it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
