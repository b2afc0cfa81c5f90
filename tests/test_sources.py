"""Tests for versioned publishing and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.helpers import to_sorted_tuples, write_table
from vacancylens import schemas
from vacancylens.session import default_settings
from vacancylens.sources import scratch, tables
from vacancylens.sources.filesystem import Location
from vacancylens.sources.versions import (
    ConcurrentPublishError,
    VersionedFolder,
    publish_table,
    read_published,
)


def test_failed_write_keeps_previous_version_and_retry_succeeds(spark, tmp_path):
    location = str(tmp_path / "a table")
    initial_df = publish_table(spark.range(4), location)
    failing_df = initial_df.withColumn(
        "id", when(col("id") < 3, 9).otherwise(raise_error("stopped"))
    )
    with pytest.raises(PySparkException):
        publish_table(failing_df, location)
    assert to_sorted_tuples(read_published(spark, location)) == [(0,), (1,), (2,), (3,)]

    publish_table(initial_df.filter("id > 1"), location)
    assert to_sorted_tuples(read_published(spark, location)) == [(2,), (3,)]
    assert initial_df.count() == 4


def test_concurrent_publish_rejects_second_writer(spark, tmp_path):
    first_writer = VersionedFolder(spark, str(tmp_path))
    second_writer = VersionedFolder(spark, str(tmp_path))
    first_writer.publish([], by="one")
    with pytest.raises(ConcurrentPublishError):
        second_writer.publish([], by="other")
    assert VersionedFolder(spark, str(tmp_path)).current.facts == {"by": "one"}


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))


def _make_stub_session(master: str, settings: dict):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    configured_session = _make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_scratch_root(configured_session) == "hdfs:///shared"
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_scratch_root(_make_stub_session(master, {}))


def test_materialize_writes_under_scratch_root(spark):
    materialized_df = scratch.materialize(spark.range(3), "test")
    assert materialized_df.count() == 3
    assert all(
        scratch.get_scratch_root(spark).removeprefix("file:") in f
        for f in materialized_df.inputFiles()
    )


def test_read_vocabulary_rejects_too_many_phrases(spark, tmp_path, monkeypatch):
    rows = [
        {"kind": "technology", "label": "L", "phrase": p, "whole_word": False}
        for p in "abc"
    ]
    path = write_table(tmp_path / "phrases.parquet", schemas.PHRASES, rows)
    monkeypatch.setattr(tables, "MAX_PHRASES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        tables.read_vocabulary(spark, path)


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_folder = scratch.create_scratch_folder(spark, "test")
    with scratch.scratch_scope():
        scoped_folder = scratch.create_scratch_folder(spark, "test")
        assert Location(spark, scoped_folder).exists()
    assert (
        Location(spark, unscoped_folder).exists()
        and not Location(spark, scoped_folder).exists()
    )


def test_unused_folders_excludes_folders_with_referenced_partitions(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    partly_used = versions.new_folder()
    unused = versions.new_folder()
    for folder in (partly_used, unused):
        Location(spark, folder).make_folder()
    versions.publish([f"{partly_used}/run=1"])
    assert versions.unused_folders() == [unused]


def test_default_settings_respect_user_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "1", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
