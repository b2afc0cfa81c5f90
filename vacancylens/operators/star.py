"""The star schema and its denormalized form, the *market*: one row per vacancy with bridges as arrays.

Analyses run on the market table, where restricting the bridges to a selection is a simple filter
and pairing a technology with its posting's title or dates needs no join.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline_outer,
    lit,
    posexplode_outer,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from vacancylens import schemas
from vacancylens.functions.technologies import trim_labels
from vacancylens.functions.titles import job_role
from vacancylens.functions.values import sql_string
from vacancylens.vocabulary import REQUIREMENT_NAMES

# Candidate source columns for fact columns in tables written by other tools, in order of preference.
_COLUMN_SOURCES = {
    "job_title": ("title", "job_title"),
    "first_seen": ("first_seen", "publication_date"),
    "last_seen": ("last_seen", "last_seen_at", "scraped_at"),
}
# IDs share a long prefix, so sorting is faster with their hash as the leading join key.
_JOIN_KEYS = ["id_hash", "job_id"]


def _with_id_hash(table: DataFrame) -> DataFrame:
    """Add ``id_hash`` only if it is missing, to preserve the partitioning from an earlier join."""
    return (
        table
        if "id_hash" in table.columns
        else table.withColumn("id_hash", xxhash64("job_id"))
    )


def _requirements() -> Column:
    requirement_exprs = (
        f"IF({flag}, array(named_struct('requirement_name', {sql_string(name)},"
        f" 'requirement_category', {sql_string(category)})), array())"
        for flag, (name, category) in REQUIREMENT_NAMES.items()
    )
    return expr(f"concat({', '.join(requirement_exprs)})")


def build_market_from_staging(staging: DataFrame) -> DataFrame:
    """Return the fact columns plus the ``technologies`` (trimmed) and ``requirements`` arrays.

    ``job_role`` is derived from the title unless the column already exists.
    """
    return staging.withColumns(
        {
            "location": col("clean_city"),
            "job_role": (
                col("job_role")
                if "job_role" in staging.columns
                else job_role("job_title")
            ),
            "posting_count": lit(1),
            "technologies": trim_labels("technologies"),
            "requirements": _requirements(),
        }
    ).select(*schemas.FACT.names, "technologies", "requirements")


def build_fact_table(market: DataFrame) -> DataFrame:
    return market.selectExpr(*schemas.FACT.names)


def build_technology_bridge(market: DataFrame, *keep: str) -> DataFrame:
    """Explode ``technologies`` into one row per element, including duplicates, nulls and fallback labels."""
    exploded = market.select(
        "job_id", *keep, posexplode_outer("technologies").alias("place", "tech_name")
    )
    return exploded.filter(col("place").isNotNull()).drop("place")


def build_requirement_bridge(market: DataFrame, *keep: str) -> DataFrame:
    """Explode ``requirements`` into one row per vacancy and requirement."""
    exploded = market.select("job_id", *keep, inline_outer("requirements"))
    return exploded.filter(col("requirement_name").isNotNull())


class StarSchema(NamedTuple):
    """The fact table and its two bridge tables. Bridges grow with the fact table, so never broadcast them."""

    fact: DataFrame
    technologies: DataFrame
    requirements: DataFrame

    @classmethod
    def from_staging(cls, staging: DataFrame, *keep: str) -> "StarSchema":
        """Build the star schema from staging rows, copying the fact columns in ``keep`` to the bridges."""
        market = build_market_from_staging(staging)
        return cls(
            build_fact_table(market),
            build_technology_bridge(market, *keep),
            build_requirement_bridge(market, *keep),
        )

    @classmethod
    def conformed(
        cls, fact: DataFrame, technologies: DataFrame, requirements: DataFrame
    ) -> "StarSchema":
        """Conform tables from other tools, accepting case-insensitive names, known aliases and string dates."""
        return cls(
            _conform_to_schema(fact, schemas.FACT),
            _conform_to_schema(technologies, schemas.TECHNOLOGY_BRIDGE),
            _conform_to_schema(requirements, schemas.REQUIREMENT_BRIDGE),
        )

    def restricted_to(self, facts: DataFrame) -> "StarSchema":
        """Return a star schema containing only the given facts and their matching bridge rows."""
        selected_keys = _with_id_hash(facts.select("job_id"))
        bridges = (
            _with_id_hash(bridge).join(selected_keys, _JOIN_KEYS, "left_semi")
            for bridge in self[1:]
        )
        return StarSchema(facts, *bridges)

    def market(self) -> DataFrame:
        """Join the bridges to the fact table as arrays. Spark prunes either join if its array is unused.

        Each group holds only the labels of a single posting, which originally came from one array.
        """
        # collect_list skips nulls, so wrap each name in a struct to preserve them.
        tech_names = collect_list(struct("tech_name"))["tech_name"].alias(
            "technologies"
        )
        requirement_list = collect_list(
            struct("requirement_name", "requirement_category")
        )
        fact, technologies, requirements = map(_with_id_hash, self)
        return (
            fact.join(
                technologies.groupBy(_JOIN_KEYS).agg(tech_names), _JOIN_KEYS, "left"
            )
            .join(
                requirements.groupBy(_JOIN_KEYS).agg(
                    requirement_list.alias("requirements")
                ),
                _JOIN_KEYS,
                "left",
            )
            .drop("id_hash")
        )

    def fact_with_bridge_sizes(self) -> DataFrame:
        """Return the fact table with each vacancy's row count in both bridges."""
        bridges = {
            "tech_rows": self.technologies,
            "requirement_rows": self.requirements,
        }
        facts = self.fact
        for count_col, bridge in bridges.items():
            counts = bridge.groupBy("job_id").agg(count("*").alias(count_col))
            facts = facts.join(counts, "job_id", "left")
        return facts.fillna(0, list(bridges))


def _conform_to_schema(table: DataFrame, schema: StructType) -> DataFrame:
    col_lookup = {name.lower(): name for name in table.columns}
    if "job_id" not in col_lookup:
        raise ValueError(f"a table with the columns {table.columns} has no job_id")
    columns = []
    for field in schema:
        source_cols = [
            col_lookup[n]
            for n in _COLUMN_SOURCES.get(field.name, [field.name])
            if n in col_lookup
        ]
        value = table[source_cols[0]].cast("string") if source_cols else lit(None)
        columns.append(value.try_cast(field.dataType).alias(field.name))
    return table.select(*columns)


def with_bridge_sizes(market: DataFrame) -> DataFrame:
    """Replace the nested bridge arrays with their sizes."""
    array_cols = {"tech_rows": "technologies", "requirement_rows": "requirements"}
    return market.withColumns(
        {
            name: coalesce(array_size(array_col), lit(0)).cast("long")
            for name, array_col in array_cols.items()
        }
    ).drop(*array_cols.values())


def diff_staging(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return vacancies whose staging row changed, with the old and new rows as structs (null if missing)."""
    before = old.select("job_id", struct(*new.columns).alias("old"))
    after = new.select("job_id", struct(*new.columns).alias("new"))
    return before.join(after, "job_id", "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )


def get_fact_changes(diff: DataFrame) -> DataFrame:
    """Build a change report from the ``diff_staging`` rows that affect the fact table."""
    # The other fact columns are constant or derived from these.
    compare_cols = [
        "clean_city",
        *(n for n in schemas.FACT.names if n in schemas.STAGING.names),
    ]
    old, new = (
        struct(*(f"{side}.{name}" for name in compare_cols)) for side in ("old", "new")
    )
    change_type = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .otherwise("updated")
    )
    return diff.filter(~old.eqNullSafe(new)).select(
        "job_id",
        change_type.alias("change"),
        col("old.last_seen").alias("old_last_seen"),
        col("new.last_seen").alias("new_last_seen"),
        col("old.job_title").alias("old_title"),
        col("new.job_title").alias("new_title"),
    )
