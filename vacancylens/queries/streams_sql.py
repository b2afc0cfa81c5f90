"""DuckDB SQL that computes the final results of the queries in ``streams``."""

from vacancylens import vocabulary as V
from vacancylens.queries.common_sql import city
from vacancylens.queries.ingest_sql import AUDIT_SNAPSHOT_FILES, INGEST_SEARCH_RUNS
from vacancylens.queries.text_sql import TAG_TECHNOLOGIES

# Only these columns are deterministic: a new link is enriched from whichever of its rows arrives first.
STREAM_MASTER = """
WITH seen AS (
    SELECT link, min(extracted_at)::DATE AS first_day, max(extracted_at)::DATE AS last_day,
           arg_max(remote_status, (extracted_at, row_id)) FILTER (remote_status <> '') AS status,
           arg_max(modification_date, (extracted_at, row_id)) FILTER (modification_date <> '')
           AS modified
    FROM job_snapshots GROUP BY link)
SELECT link, if(m.link IS NULL, first_day, first_seen) AS first_seen,
       greatest(last_seen, last_day) AS last_seen, coalesce(status, remote_status) AS remote_status,
       coalesce(modified, modification_date) AS modification_date
FROM job_master m FULL JOIN seen USING (link) WHERE link <> ''"""

STREAM_INGEST_SEARCH = INGEST_SEARCH_RUNS

STREAM_SNAPSHOT_FILES = f"""
SELECT landed_at::DATE AS landed_day, count(*) AS files,
       count(*) FILTER (status = 'corrupt') AS corrupt_files,
       coalesce(sum(actual_jobs - keyless_jobs), 0)::BIGINT AS jobs_loaded,
       coalesce(sum(keyless_jobs), 0)::BIGINT AS jobs_keyless
FROM snapshot_files JOIN ({AUDIT_SNAPSHOT_FILES}) USING (file_name) GROUP BY 1"""

STREAM_EMPLOYER_VOLUME = f"""
SELECT extracted_at::DATE AS day, coalesce(nullif(company, ''), 'Exciting Company') AS company,
       count(DISTINCT row_id) AS sightings, count(DISTINCT link) AS postings,
       count(DISTINCT link) FILTER (remote_status = '{V.REMOTE}') AS remote_postings
FROM job_snapshots WHERE link <> '' GROUP BY 1, 2"""

STREAM_CITY_WEEKS = f"""
SELECT day - days_back::INT AS window_start, city, count(DISTINCT link) AS postings
FROM (SELECT link, extracted_at::DATE AS day, {city("location")} AS city FROM job_snapshots
      WHERE link <> '' AND location IS NOT NULL), range(7) AS offsets(days_back)
GROUP BY 1, 2"""

STREAM_POSTING_SESSIONS = """
WITH seen AS (
    SELECT *, extracted_at > lag(extracted_at) OVER (PARTITION BY link ORDER BY extracted_at)
                             + INTERVAL 72 HOUR AS after_gap
    FROM (SELECT DISTINCT link, extracted_at FROM job_snapshots WHERE link <> '')),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY link ORDER BY extracted_at) AS gaps
    FROM seen)
SELECT link, min(extracted_at) AS session_start, max(extracted_at) AS session_end, count(*) AS runs,
       (SELECT max(extracted_at) FROM seen) > max(extracted_at) + INTERVAL 72 HOUR AS is_closed
FROM numbered GROUP BY link, gaps"""

STREAM_NEW_TECH_DEMAND = f"""
WITH debuts AS (
    SELECT link, min(extracted_at)::DATE AS first_seen FROM job_snapshots
    WHERE link <> '' AND link NOT IN (SELECT link FROM job_master) GROUP BY link)
SELECT first_seen, tech_name, count(*) AS postings
FROM (SELECT first_seen, unnest(technologies) AS tech_name
      FROM debuts JOIN ({TAG_TECHNOLOGIES}) ON url = link AND frame_index = 0)
GROUP BY ALL"""
