"""The published star schema: a staging table, one fact table and two bridge tables."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from vacancylens import schemas
from vacancylens.functions.titles import job_role
from vacancylens.operators.quality import staging_check_metrics
from vacancylens.operators.star import StarSchema
from vacancylens.sources.tables import read_parquet
from vacancylens.sources.versions import VersionedFolder
from vacancylens.vocabulary import ALL_ROLES

STAGING_TABLE = "stg_jobs"
STAR_TABLES = ("fact_job_postings", "dim_job_technologies", "dim_job_requirements")
_REPLACED_IDS = "replaced_ids"
_ROLE_COLUMN = "job_role"

_STAR_SCHEMAS = dict(
    zip(
        STAR_TABLES,
        (schemas.FACT, schemas.TECHNOLOGY_BRIDGE, schemas.REQUIREMENT_BRIDGE),
    )
)
_STORED_SCHEMAS = {
    STAGING_TABLE: schemas.STORED_STAGING,
    _REPLACED_IDS: schemas.build_struct(job_id=schemas.STRING),
    **{
        name: (
            schema
            if _ROLE_COLUMN in schema.names
            else schemas.build_struct(schema, **{_ROLE_COLUMN: schemas.STRING})
        )
        for name, schema in _STAR_SCHEMAS.items()
    },
}
_CLASSIFIED_STAGING = schemas.build_struct(
    schemas.STORED_STAGING, **{_ROLE_COLUMN: schemas.STRING}
)

# Takes vacancies with ``link`` and ``resolved_url`` columns and returns them with extra requirements added.
ExtraRequirementsFn = Callable[[DataFrame], DataFrame]


def _build_summary_aggregates() -> list[Column]:
    date_bounds = {"first_seen": F.min("first_seen"), "last_seen": F.max("last_seen")}
    return [
        *staging_check_metrics(),
        *(bound.cast("string").alias(name) for name, bound in date_bounds.items()),
    ]


class Warehouse:
    """The warehouse tables at one location. They share a manifest, so updates are atomic across tables.

    A version is one full build followed by any number of patches. A patch holds the IDs of the
    vacancies that it replaces and their new rows, so an upsert writes only what changed.

    The fact and bridge tables are partitioned by role, and the fact table is sorted by city, so the
    dashboard's filters can prune partitions and skip row groups.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, location)

    def is_built(self) -> bool:
        return bool(self._versions.current)

    def version(self) -> int:
        return self._versions.current.number

    def manifest(self) -> Mapping[str, Any]:
        """Return the staging metrics (``tallies``) and the metadata recorded by the last writer."""
        return self._versions.current.facts

    def patches(self) -> int:
        """Return the number of upserts since the last full build. Each adds one anti-join on read."""
        return len(self._versions.current.folders[1:])

    def staging(self) -> DataFrame:
        return self._table(self._versions.current.folders, STAGING_TABLE)

    def star(self, role: str | None = None) -> StarSchema:
        """Read the published star schema, falling back to three plain Parquet folders written by another tool.

        If ``role`` is given, all three tables are filtered to vacancies with that role.
        """
        role_filter = None if role in (None, ALL_ROLES) else col(_ROLE_COLUMN) == role
        if not self.is_built():
            star = StarSchema.conformed(
                *(
                    self._spark.read.parquet(f"{self._versions.root}/{t}")
                    for t in STAR_TABLES
                )
            )
            return (
                star
                if role_filter is None
                else star.restricted_to(star.fact.filter(role_filter))
            )
        tables = (
            self._table(self._versions.current.folders, name) for name in STAR_TABLES
        )
        filtered = (
            df if role_filter is None else df.filter(role_filter) for df in tables
        )
        return StarSchema(
            *(
                df.selectExpr(*schema.names)
                for df, schema in zip(filtered, _STAR_SCHEMAS.values())
            )
        )

    def period(self) -> DataFrame:
        """Return rows spanning the overall ``first_seen`` to ``last_seen`` range, from the manifest if there is one."""
        if not self.is_built():
            return self.star().fact
        metrics = self.manifest()["tallies"]
        date_bounds = (
            lit(metrics[name]).cast("date").alias(name)
            for name in ("first_seen", "last_seen")
        )
        return self._spark.sql("VALUES (0)").select(*date_bounds)

    def rebuild(
        self,
        staging: DataFrame,
        requirements_fn: ExtraRequirementsFn | None = None,
        **metadata: Any,
    ) -> None:
        """Rebuild every table from ``staging``, collecting the staging metrics during the write."""
        observation = Observation()
        folder = self._write(
            staging.observe(observation, *_build_summary_aggregates()), requirements_fn
        )
        self._versions.publish([folder], tallies=observation.get, **metadata)

    def upsert(
        self,
        job_ids: DataFrame,
        staging: DataFrame,
        requirements_fn: ExtraRequirementsFn | None = None,
        **metadata: Any,
    ) -> None:
        """Replace the rows for ``job_ids`` in every table with rows derived from ``staging``."""
        folders = [
            *self._versions.current.folders,
            self._write(staging, requirements_fn, job_ids),
        ]
        metrics = (
            self._table(folders, STAGING_TABLE)
            .agg(*_build_summary_aggregates())
            .first()
            .asDict()
        )
        self._versions.publish(folders, tallies=metrics, **metadata)

    def confirm(self, **metadata: Any) -> None:
        """Publish any metadata changes without rewriting the tables."""
        if any(self.manifest().get(name) != value for name, value in metadata.items()):
            self._versions.publish(
                self._versions.current.folders, **{**self.manifest(), **metadata}
            )

    def _read(self, folders: Sequence[str], table: str) -> DataFrame:
        return read_parquet(
            self._spark,
            [f"{folder}/{table}" for folder in folders],
            _STORED_SCHEMAS[table],
        )

    def _table(self, folders: Sequence[str], table: str) -> DataFrame:
        df = self._read(folders[:1], table)
        for patch in folders[1:]:
            unchanged = df.join(
                self._read([patch], _REPLACED_IDS), "job_id", "left_anti"
            )
            df = unchanged.unionByName(self._read([patch], table))
        return df

    def _write(
        self,
        staging: DataFrame,
        requirements_fn: ExtraRequirementsFn | None,
        replaced_ids: DataFrame | None = None,
    ) -> str:
        """Write staging once with its role column, then derive the other tables from it and write them in parallel."""
        folder = self._versions.new_folder()
        staging.withColumn(_ROLE_COLUMN, job_role("job_title")).write.parquet(
            f"{folder}/{STAGING_TABLE}"
        )
        staged = read_parquet(
            self._spark, f"{folder}/{STAGING_TABLE}", _CLASSIFIED_STAGING
        )
        fact, technologies, requirements = StarSchema.from_staging(staged, _ROLE_COLUMN)
        if requirements_fn:
            extra_requirements = requirements_fn(
                staged.select(
                    "job_id",
                    _ROLE_COLUMN,
                    col("job_link").alias("link"),
                    "resolved_url",
                )
            )
            requirements = requirements.unionByName(
                extra_requirements.select(*requirements.columns)
            )

        tables = zip(
            STAR_TABLES,
            (
                fact.sortWithinPartitions(_ROLE_COLUMN, "location"),
                technologies,
                requirements,
            ),
        )
        writers = {name: df.write.partitionBy(_ROLE_COLUMN) for name, df in tables}
        if replaced_ids is not None:
            writers[_REPLACED_IDS] = replaced_ids.select("job_id").write
        with ThreadPoolExecutor(len(writers)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self._spark)(writer.parquet),
                    f"{folder}/{name}",
                )
                for name, writer in writers.items()
            ]
        for future in futures:
            future.result()
        return folder
