"""Transform history records into warehouse staging rows: one typed row per vacancy, with a parsed location."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    lit,
    when,
)

from vacancylens import schemas
from vacancylens.functions.documents import parse_json
from vacancylens.functions.geography import clean_city, infer_country, postal_code
from vacancylens.functions.technologies import trim_labels
from vacancylens.functions.values import parse_date_prefix
from vacancylens.operators.relational import keep_first
from vacancylens.vocabulary import NOT_SPECIFIED

INVALID_TECHNOLOGIES_REASON = "technologies is not a JSON array"
_WAREHOUSE_COLUMN_NAMES = {
    "title": "job_title",
    "salary_extracted": "salary",
    "link": "job_link",
}


def vacancy_code() -> Column:
    """Return the code shared by reposts of the same vacancy, or null if the posting has none."""
    code = col("chiffrenummer")
    return when(~code.isin("", NOT_SPECIFIED), code)


def build_staging_source(
    master: DataFrame, job_id: Column | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Map history records to warehouse column names and types, without deduplicating.

    Columns in ``keep`` are passed through. ``job_id`` defaults to the vacancy code, falling back to
    the link: using the placeholder as the key would collapse all postings without a code into one.
    """
    typed = master.withColumns(
        {
            "job_id": coalesce(vacancy_code(), "link") if job_id is None else job_id,
            "publication_date": parse_date_prefix("published_at"),
        }
    )
    return typed.withColumnsRenamed(_WAREHOUSE_COLUMN_NAMES).selectExpr(
        *schemas.STAGING_SOURCE.names, *keep
    )


def get_latest_per_job(df: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Return the latest row for each ``job_id``. A null ``last_seen`` is treated as the latest."""
    order_by = [
        desc_nulls_first("last_seen"),
        asc_nulls_last("job_link"),
        *tie_breakers,
    ]
    return keep_first(df, ["job_id"], order_by)


def stage_vacancies(source: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the staging model: one row per vacancy, with postal code, city and country."""
    with_location = get_latest_per_job(source).withColumns(
        {
            "original_location": col("location"),
            "postal_code": postal_code("location"),
            "clean_city": clean_city("location"),
        }
    )
    staged = with_location.withColumn("country", infer_country("postal_code"))
    return staged.selectExpr(*schemas.STAGING.names, *keep)


def stage_master(master: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the staging model from the history, appending the ``keep`` columns of each vacancy's latest record."""
    return stage_vacancies(build_staging_source(master, keep=keep), keep)


def cast_and_validate_loads(loads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split unvalidated loads into the latest typed row per ``job_id`` and the rejected rows.

    Unparseable dates become null. Rows with an unparseable technology list are rejected and returned
    with their raw values and a ``reason`` column.
    """
    technologies = parse_json("technologies", schemas.STRING_ARRAY)
    is_malformed = col("technologies").isNotNull() & technologies.isNull()
    date_cols = {
        name: parse_date_prefix(name)
        for name in ("first_seen", "publication_date", "last_seen")
    }
    latest = get_latest_per_job(
        loads.filter(~is_malformed).withColumns(date_cols), desc("load_id")
    )
    rejected = loads.filter(is_malformed).withColumn(
        "reason", lit(INVALID_TECHNOLOGIES_REASON)
    )
    return latest.withColumn("technologies", trim_labels(technologies)), rejected
