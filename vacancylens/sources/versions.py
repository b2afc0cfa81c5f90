"""Manifest-based table versioning with immutable data files.

A job writes to a new folder and then commits a small manifest that references it::

    <location>/data/<random name>/...
    <location>/manifests/0000000007.json

Readers use the latest manifest. A job that fails partway therefore leaves the previous version
readable, a job may read the table that it replaces, and nothing is ever deleted.
"""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from vacancylens.sources.filesystem import Location

_DATA, _MANIFESTS = "data", "manifests"


class ConcurrentPublishError(RuntimeError):
    """Raised when another job published first, making this job's input stale."""


@dataclass(frozen=True)
class Version:
    """A published table version. Version 0 means that nothing has been published yet, and is falsy."""

    number: int = 0
    folders: tuple[str, ...] = ()
    facts: Mapping[str, Any] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return self.number > 0


class VersionedFolder:
    """A location pinned to its latest version at construction time, used to publish the next version."""

    def __init__(self, spark: SparkSession, location: str):
        self.root = Location(spark, location)
        self._manifests = self.root / _MANIFESTS
        self.current = self._newest()

    def _newest(self) -> Version:
        manifest = self._manifests.last_child("[0-9]*.json")
        if manifest is None:
            return Version()
        metadata = manifest.read_json()
        folders = tuple(f"{self.root}/{folder}" for folder in metadata.pop("folders"))
        return Version(metadata.pop("version"), folders, metadata)

    def holds_plain_files(self) -> bool:
        """Return whether another tool has written unversioned data directly to this location."""
        return self.root.is_file() or bool(
            set(self.root.children()) - {_DATA, _MANIFESTS}
        )

    def unused_folders(self) -> list[str]:
        """List folders that the current version does not reference: superseded, orphaned or still being written."""
        prefix = f"{self.root}/{_DATA}/"
        referenced_names = {
            folder.removeprefix(prefix).split("/")[0] for folder in self.current.folders
        }
        return [
            prefix + name
            for name in (self.root / _DATA).children()
            if name not in referenced_names
        ]

    def new_folder(self) -> str:
        """Return a unique output path, which is not visible to readers until it is published."""
        return f"{self.root}/{_DATA}/{uuid.uuid4().hex}"

    def publish(self, folders: Iterable[str], **metadata: Any) -> None:
        """Commit a new version consisting of ``folders``, and record ``metadata`` in its manifest."""
        version = Version(self.current.number + 1, tuple(folders), metadata)
        relative_paths = [
            folder.removeprefix(f"{self.root}/") for folder in version.folders
        ]
        manifest = self._manifests / f"{version.number:010d}.json"
        try:
            manifest.create_json(
                {"version": version.number, **metadata, "folders": relative_paths}
            )
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"{manifest} was written by another job"
            ) from error
        self.current = version


def publish_table(df: DataFrame, location: str, **metadata: Any) -> DataFrame:
    """Replace the Parquet table at ``location`` with ``df``, and return a scan of the written data."""
    versions = VersionedFolder(df.sparkSession, location)
    folder = versions.new_folder()
    df.write.parquet(folder)
    versions.publish([folder], **metadata)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest version that ``publish_table`` wrote to ``location``."""
    version = VersionedFolder(spark, location).current
    if not version:
        raise FileNotFoundError(f"nothing has been published at {location}")
    return spark.read.parquet(*version.folders)
