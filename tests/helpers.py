"""Helpers for building small tables and comparing results. All rows built by tests are synthetic."""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vacancylens import schemas

TABLE_SCHEMAS = {
    "search_responses": schemas.SEARCH_RESPONSES,
    "snapshot_files": schemas.SNAPSHOT_FILES,
    "job_snapshots": schemas.SIGHTINGS,
    "job_pages": schemas.PAGES,
    "job_master": schemas.MASTER,
    "staged_jobs": schemas.UNCHECKED_LOADS,
    "keyword_phrases": schemas.PHRASES,
    "edited_phrases": schemas.PHRASES,
}


def day(n: int) -> date:
    """Return the date of day ``n`` of 2024. Day 1 is a Monday."""
    return date(2023, 12, 31) + timedelta(n)


def run(n: int, hour: int = 6) -> datetime:
    return datetime.combine(day(n), datetime.min.time()) + timedelta(hours=hour)


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from dicts, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_table(path: Path, schema: StructType, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def land(folder: Path, schema: StructType, rows: Iterable[dict]) -> str:
    """Append the rows to a folder as a new Parquet file."""
    write_table(folder / f"{uuid.uuid4().hex}.parquet", schema, rows)
    return str(folder)


def write_tables(folder: Path, **rows: Iterable[dict]) -> str:
    """Write every input table to a folder and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_table(folder / f"{name}.parquet", schema, rows.get(name, []))
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def evaluate_expression(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> dict:
    """Evaluate an expression over a ``text`` column and map each input text to its result."""
    df = make_df(
        spark,
        schemas.build_struct(text=schemas.STRING),
        ({"text": text} for text in texts),
    )
    return dict(df.repartition(1).select("text", expression).collect())


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    collected = map(tuple, rows.select(*columns or "*").collect())
    return sorted(collected, key=lambda row: [(value is None, value) for value in row])


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, with floats rounded to nine significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def run_sql(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in a folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(statement)
        return result.columns, result.fetchall()


@contextmanager
def temporary_sql_conf(spark: SparkSession, values: dict[str, str]):
    """Temporarily set ``spark.sql.*`` options. They are unset on exit; previous values are not restored."""
    for key, value in values.items():
        spark.conf.set(f"spark.sql.{key}", value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(f"spark.sql.{key}")


def get_executed_plan(rows: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def measure_bytes_read(
    spark: SparkSession,
    job: Callable[[], object],
    options: dict[str, str] | None = None,
) -> int:
    """Return the bytes of table data a job reads in this local session, using the given Parquet reader options."""

    def get_total_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    # Disable vectored reads, which bypass the Hadoop FileSystem counters.
    options = {"parquet.hadoop.vectored.io.enabled": "false", **(options or {})}
    for key, value in options.items():
        spark.conf.set(key, value)
    bytes_before = get_total_bytes_read()
    try:
        job()
    finally:
        for key in options:
            spark.conf.unset(key)
    return get_total_bytes_read() - bytes_before


def listing(number: str | None, title: str | None = "Data Engineer", **fields) -> dict:
    return {"referenznummer": number, "stellenangebotsTitel": title, **fields}


def make_response(
    n: int, term_rank: int, page: int, body: list[dict] | str | None
) -> dict:
    """Build a search response row for the run on day ``n``. A list ``body`` is serialized as a valid JSON response."""
    return {
        "extracted_at": run(n),
        "term": f"term {term_rank}",
        "term_rank": term_rank,
        "page": page,
        "fetched_at": run(n) - timedelta(minutes=30, microseconds=-page),
        "body": json.dumps({"ergebnisliste": body}) if isinstance(body, list) else body,
    }


def sighting(row_id: int, n: int, link: str | None, **fields) -> dict:
    return {
        "row_id": row_id,
        "extracted_at": run(n),
        "landed_at": run(n, 7),
        "link": link,
        **fields,
    }


def page(
    url: str, text: str | None, frame_index: int = 0, html: str | None = None
) -> dict:
    return {"url": url, "frame_index": frame_index, "text": text, "html": html}
