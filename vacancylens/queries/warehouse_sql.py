"""DuckDB SQL equivalents of the queries in ``warehouse``."""

from vacancylens import vocabulary as V
from vacancylens.queries.common_sql import (
    city,
    first_label,
    leading_date,
    postal_code,
    quoted,
)
from vacancylens.queries.history_sql import MERGE_MASTER, merge_sql
from vacancylens.queries.ingest_sql import INGEST_SEARCH_RUNS
from vacancylens.queries.text_sql import matching_labels_sql, record_texts_sql

_FLAGS = ", ".join(V.REQUIREMENT_NAMES)

FACT_COLUMNS = f"""job_id, job_title, company, clean_city AS location, country, first_seen,
    publication_date, last_seen, experience_level,
    {first_label("job_title", V.ROLE_KEYWORDS, V.OTHER_ROLE)} AS job_role, 1 AS posting_count"""

BRIDGE_SIZES = f"""coalesce(len(technologies), 0) AS tech_rows,
    len([flag FOR flag IN [{_FLAGS}] IF flag]) AS requirement_rows"""


def staging_source_sql(master_table: str) -> str:
    return f"""
SELECT CASE WHEN coalesce(chiffrenummer, '') IN ('', 'Not specified') THEN link
            ELSE chiffrenummer END AS job_id,
       title AS job_title, company, location, experience_level, salary_extracted AS salary,
       first_seen, {leading_date("published_at")} AS publication_date, last_seen, link AS job_link,
       technologies, {_FLAGS}
FROM {master_table}"""


def staging(master_table: str) -> str:
    return f"""
SELECT * RENAME (location AS original_location), {postal_code("location")} AS postal_code,
       {city("location")} AS clean_city,
       CASE WHEN postal_code SIMILAR TO '[1-7]...' THEN 'Österreich'
            WHEN postal_code SIMILAR TO '....' THEN 'Schweiz'
            ELSE 'Deutschland' END AS country
FROM ({staging_source_sql(master_table)})
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY last_seen DESC NULLS FIRST, job_link) = 1"""


def requirements(postings_table: str) -> str:
    lookup_values = ", ".join(
        f"({quoted((flag, *row))})" for flag, row in V.REQUIREMENT_NAMES.items()
    )
    return f"""
SELECT job_id, requirement_name, requirement_category
FROM (SELECT job_id, {_FLAGS} FROM {postings_table}) UNPIVOT (asked FOR flag IN ({_FLAGS}))
JOIN (VALUES {lookup_values}) AS named(flag, requirement_name, requirement_category) USING (flag)
WHERE asked"""


def _language_rows_sql(stage: str, master_table: str) -> str:
    latest_sql = f"SELECT job_id, link, resolved_url FROM ({staging(master_table)}) JOIN {master_table} ON link = job_link"
    labels_sql = matching_labels_sql(
        "SELECT * FROM keyword_phrases WHERE contains(upper(kind), 'LANG')"
    )
    return f"SELECT '{stage}' AS stage, job_id, unnest({labels_sql}) AS language FROM ({record_texts_sql(latest_sql)})"


LOAD_MASTER_TO_STAGING = staging_source_sql("job_master")

STG_JOBS = staging("job_master")

BUILD_STAR_SCHEMA = f"SELECT {FACT_COLUMNS} FROM ({STG_JOBS})"

DIM_JOB_TECHNOLOGIES = (
    f"SELECT job_id, trim(unnest(technologies), ' ') AS tech_name FROM ({STG_JOBS})"
)

DIM_JOB_REQUIREMENTS = requirements(f"({STG_JOBS})")

BUILD_AND_CHECK = f"""
WITH staged AS ({STG_JOBS}),
checks(check_name, failures) AS (
    SELECT 'unique_job_id', count(job_id)
    FROM (SELECT job_id FROM staged GROUP BY job_id HAVING count(*) > 1)
    UNION ALL SELECT 'not_null_job_id', count(*) - count(job_id) FROM staged
    UNION ALL SELECT 'not_null_clean_city', count(*) - count(clean_city) FROM staged
    UNION ALL SELECT 'accepted_values_country', count(DISTINCT country) FROM staged
    WHERE country NOT IN ({quoted(V.COUNTRIES)}))
SELECT check_name, (SELECT count(*) FROM staged) AS rows_checked, failures, failures = 0 AS passed
FROM checks"""

REFRESH_STAR_SCHEMA = f"""
WITH earlier AS ({BUILD_STAR_SCHEMA}),
later AS (SELECT {FACT_COLUMNS} FROM ({staging(f"({MERGE_MASTER})")}))
SELECT coalesce(a.job_id, b.job_id) AS job_id,
       CASE WHEN a.job_id IS NULL THEN 'inserted' WHEN b.job_id IS NULL THEN 'deleted'
            ELSE 'updated' END AS change,
       a.last_seen AS old_last_seen, b.last_seen AS new_last_seen,
       a.job_title AS old_title, b.job_title AS new_title
FROM earlier a FULL JOIN later b ON a.job_id = b.job_id
WHERE a IS DISTINCT FROM b"""

DAILY_REFRESH = f"""
SELECT {FACT_COLUMNS}, {BRIDGE_SIZES} FROM ({staging(f"({merge_sql(INGEST_SEARCH_RUNS)})")})"""

MAINTAIN_LANGUAGE_BRIDGE = f"""
WITH refreshed AS MATERIALIZED ({MERGE_MASTER}),
latest AS MATERIALIZED ({merge_sql(INGEST_SEARCH_RUNS, "SELECT * FROM refreshed")})
{_language_rows_sql("build", "job_master")}
UNION ALL {_language_rows_sql("refresh", "refreshed")}
UNION ALL {_language_rows_sql("daily", "latest")}"""

LOAD_STAGED_JOBS = f"""
WITH readable AS MATERIALIZED (
    SELECT * FROM staged_jobs
    WHERE technologies IS NULL
       OR CASE WHEN json_valid(technologies) THEN json_type(technologies) = 'ARRAY' END),
typed AS (
    SELECT * REPLACE ({leading_date("first_seen")} AS first_seen,
                      {leading_date("publication_date")} AS publication_date,
                      {leading_date("last_seen")} AS last_seen,
                      [trim(t, ' ') FOR t IN from_json(technologies, '["VARCHAR"]')] AS technologies)
    FROM readable)
SELECT * FROM typed
QUALIFY row_number() OVER (
    PARTITION BY job_id ORDER BY last_seen DESC NULLS FIRST, job_link NULLS LAST, load_id DESC) = 1"""

CHECK_UNIQUE = """
SELECT job_id, count(*) AS records FROM staged_jobs WHERE job_id IS NOT NULL
GROUP BY job_id HAVING count(*) > 1"""

CHECK_NOT_NULL = """
SELECT load_id, 'job_id' AS column_name, job_link FROM staged_jobs WHERE job_id IS NULL
UNION ALL SELECT load_id, 'clean_city', job_link FROM staged_jobs WHERE location IS NULL"""

CHECK_ACCEPTED_VALUES = f"""
SELECT table_name, experience_level AS bad_value, count(*) AS records
FROM (SELECT 'staged_jobs' AS table_name, experience_level FROM staged_jobs
      UNION ALL SELECT 'job_master', experience_level FROM job_master)
WHERE experience_level NOT IN ({quoted(V.EXPERIENCE_LEVELS)}) GROUP BY ALL"""
