"""Intermediate results, written to the cluster's shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from vacancylens.sources.filesystem import TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vacancylens-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = TemporaryFolder(spark, get_scratch_root(spark), f"vacancylens-{label}")
    _scoped_folders.get([]).append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block. Intended for long-running applications."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.discard()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return them as a Parquet scan.

    Use this for results that are read several times. Besides truncating the lineage, it enables
    downstream column pruning and gives Spark accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_observed(
    rows: DataFrame, label: str, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return the named aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        label,
    )
    return materialized_df, observation.get
