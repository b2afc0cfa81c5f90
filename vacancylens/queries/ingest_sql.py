"""DuckDB SQL equivalents of the queries in ``ingest``."""

from vacancylens import vocabulary as V
from vacancylens.queries.common_sql import contains_any

_LISTINGS_CTES = f"""
search_pages AS (
    SELECT * EXCLUDE (body), len(results)::INT AS listings
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT'
                  THEN json_extract(body, '$.ergebnisliste[*]') END END AS results
        FROM (SELECT DISTINCT * FROM search_responses))),
statuses AS (
    SELECT extracted_at, term_rank, page, listings,
           coalesce(sum(listings) OVER earlier, 0)::BIGINT AS listings_before,
           CASE WHEN bool_or(coalesce(listings, 0) = 0) OVER earlier THEN 'after_stop'
                WHEN listings_before >= 2500 THEN 'over_cap'
                WHEN listings IS NULL THEN 'failed'
                WHEN listings = 0 THEN 'empty'
                ELSE 'kept' END AS status
    FROM search_pages
    WINDOW earlier AS (PARTITION BY extracted_at, term_rank ORDER BY page
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
listed AS (
    SELECT extracted_at, term_rank, page, (place - 1)::INT AS position, term, fetched_at,
           item ->> 'stellenangebotsTitel' AS title,
           item ->> 'firma' AS company,
           item ->> 'referenznummer' AS ref_nr,
           item ->> 'externeURL' AS external_url,
           (item ->> 'homeofficemoeglich')::BOOLEAN AS home_office,
           item ->> 'chiffrenummer' AS chiffrenummer,
           item ->> 'aenderungsdatum' AS modification_date,
           item ->> '$.veroeffentlichungszeitraum.von' AS published_at,
           item ->> '$.stellenlokationen[0].adresse.plz' AS postal_code,
           item ->> '$.stellenlokationen[0].adresse.ort' AS town,
           coalesce(json_array_length(item, '$.stellenlokationen'), 0)::INT AS locations
    FROM (SELECT * EXCLUDE (results), unnest(results) AS item,
                 generate_subscripts(results, 1) AS place
          FROM search_pages)),
relevant AS (
    SELECT *, coalesce('https://jobs.example/jobdetail/' || nullif(ref_nr, ''),
                       nullif(external_url, '')) AS key
    FROM (SELECT * REPLACE (coalesce(nullif(title, ''), 'Data Professional') AS title) FROM listed)
    WHERE {contains_any("lower(title)", V.RELEVANT_TITLE_KEYWORDS)}
      AND NOT {contains_any("lower(title)", V.EXCLUDED_TITLE_KEYWORDS)}),
accepted AS (
    SELECT relevant.* FROM relevant JOIN statuses USING (extracted_at, term_rank, page)
    WHERE status = 'kept'),
winners AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY extracted_at, coalesce(key, 'No Link')
                               ORDER BY term_rank DESC, page DESC, position DESC) = 1),
finds AS (SELECT DISTINCT term_rank, key FROM accepted WHERE key IS NOT NULL)"""

INGEST_SEARCH_RUNS = f"""
WITH {_LISTINGS_CTES}
SELECT extracted_at, title,
       coalesce(nullif(company, ''), 'Exciting Company') AS company,
       coalesce(key, 'No Link') AS link,
       trim(coalesce(postal_code, '') || ' ' || coalesce(town, 'Germany'), ' ') AS location,
       CASE WHEN home_office THEN '{V.REMOTE}' ELSE '{V.ON_SITE}' END AS remote_status,
       coalesce(nullif(chiffrenummer, ''), 'Not specified') AS chiffrenummer,
       coalesce(nullif(modification_date, ''), 'Not specified') AS modification_date,
       coalesce(nullif(external_url, ''), 'No external URL') AS external_url,
       coalesce(nullif(published_at, ''), 'Not specified') AS published_at,
       fetched_at AS scraped_at, term AS source_term_match, page AS source_page
FROM winners"""

PARSE_SEARCH_PAGES = (
    f"WITH {_LISTINGS_CTES} SELECT * EXCLUDE (term, fetched_at) FROM listed"
)

LIMIT_SEARCH_PAGES = f"WITH {_LISTINGS_CTES} SELECT * FROM statuses"

FILTER_RELEVANT_TITLES = f"""
WITH {_LISTINGS_CTES} SELECT extracted_at, term_rank, page, position, title FROM relevant"""

INGEST_RUN_COUNTS = f"""
WITH {_LISTINGS_CTES}
SELECT extracted_at, term_rank,
       count(*) FILTER (status = 'kept') AS pages_read,
       coalesce(sum(listings) FILTER (status = 'kept'), 0)::BIGINT AS listed,
       (SELECT count(*) FROM accepted a
        WHERE a.extracted_at = s.extracted_at AND a.term_rank = s.term_rank) AS relevant,
       (SELECT count(*) FROM winners w
        WHERE w.extracted_at = s.extracted_at AND w.term_rank = s.term_rank) AS links_won,
       (SELECT count(*) FROM winners w WHERE w.extracted_at = s.extracted_at) AS run_links,
       bool_or(status = 'failed') AS ended_by_failure
FROM statuses s GROUP BY extracted_at, term_rank"""

SEARCH_TERM_OVERLAP = f"""
WITH {_LISTINGS_CTES},
closest AS (
    SELECT a.term_rank, b.term_rank AS closest_term_rank, count(*) AS shared
    FROM finds a JOIN finds b ON a.key = b.key AND a.term_rank <> b.term_rank
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY a.term_rank ORDER BY shared DESC, b.term_rank) = 1),
sizes AS (
    SELECT term_rank, count(*) AS links, count(*) FILTER (finders = 1) AS exclusive_links
    FROM (SELECT *, count(*) OVER (PARTITION BY key) AS finders FROM finds) GROUP BY 1)
SELECT sizes.*, closest_term_rank, coalesce(shared, 0) AS shared_links
FROM sizes LEFT JOIN closest USING (term_rank)"""

_COVER_STEP = """
pick{n} AS MATERIALIZED (
    SELECT {n} AS step, term_rank, count(*) AS new_links FROM open{n}
    GROUP BY term_rank ORDER BY new_links DESC, term_rank LIMIT 1),
open{following} AS MATERIALIZED (
    SELECT * FROM open{n} WHERE key NOT IN (SELECT key FROM open{n} JOIN pick{n} USING (term_rank)))"""

SEARCH_TERM_COVER = f"""
WITH {_LISTINGS_CTES},
open1 AS MATERIALIZED (SELECT * FROM finds),
{",".join(_COVER_STEP.format(n=n, following=n + 1) for n in range(1, 11))}
SELECT *, (sum(new_links) OVER (ORDER BY step))::BIGINT AS covered_links
FROM ({" UNION ALL ".join(f"SELECT * FROM pick{n}" for n in range(1, 11))})"""

_DOCUMENTS_CTE = """
snapshot_documents AS (
    SELECT file_name, landed_at, body, json_extract(body, '$.jobs[*]') AS jobs
    FROM (SELECT *, CASE WHEN json_valid(content) THEN
                    CASE WHEN json_type(content) = 'OBJECT' THEN content END END AS body
          FROM snapshot_files))"""

READ_SNAPSHOT_FILES = rf"""
WITH {_DOCUMENTS_CTE},
filed AS (
    SELECT file_name, unnest(jobs) AS job, generate_subscripts(jobs, 1) AS place, extracted_at
    FROM (SELECT file_name, jobs, coalesce(
              try_strptime(body ->> '$.metadata.extracted_at', '%Y%m%d_%H%M%S'),
              try_strptime(regexp_extract(file_name, '\d{{8}}_\d{{6}}'), '%Y%m%d_%H%M%S')
          ) AS extracted_at FROM snapshot_documents))
SELECT file_name, (place - 1)::INT AS position, extracted_at,
       job ->> 'title' AS title, job ->> 'company' AS company, job ->> 'link' AS link,
       job ->> 'location' AS location, job ->> 'remote_status' AS remote_status,
       job ->> 'chiffrenummer' AS chiffrenummer, job ->> 'modification_date' AS modification_date,
       job ->> 'external_url' AS external_url, job ->> 'published_at' AS published_at,
       TRY_CAST(job ->> 'scraped_at' AS TIMESTAMP) AS scraped_at,
       job ->> 'source_term_match' AS source_term_match,
       TRY_CAST(job ->> 'source_page' AS INT) AS source_page
FROM filed"""

AUDIT_SNAPSHOT_FILES = f"""
WITH {_DOCUMENTS_CTE},
counted AS (
    SELECT file_name, TRY_CAST(body ->> '$.metadata.total_jobs' AS BIGINT) AS declared_jobs,
           len(jobs) AS actual_jobs,
           [l FOR l IN json_extract_string(body, '$.jobs[*].link') IF l <> ''] AS links
    FROM snapshot_documents)
SELECT file_name,
       CASE WHEN actual_jobs IS NULL THEN 'corrupt'
            WHEN declared_jobs IS NULL THEN 'no_manifest'
            WHEN declared_jobs <> actual_jobs THEN 'count_mismatch'
            WHEN actual_jobs = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       declared_jobs, actual_jobs, actual_jobs - len(links) AS keyless_jobs,
       len(list_distinct(links)) AS distinct_links
FROM counted"""
