"""DuckDB SQL equivalents of the queries in ``history``.

``processed_at`` depends on when the job runs, so queries that return history records exclude it.
"""

from vacancylens import vocabulary as V
from vacancylens.queries.common_sql import non_fallback_labels
from vacancylens.queries.ingest_sql import READ_SNAPSHOT_FILES
from vacancylens.queries.text_sql import (
    FLAGS,
    LABELS,
    NEWEST_SNAPSHOT,
    matching_labels_sql,
    level,
    normalize_text_sql,
    record_texts_sql,
    resolve_text_sql,
)

_IS_NEW_LINK = "link NOT IN (SELECT link FROM job_master)"

_DEDUPLICATED_SIGHTINGS = """
SELECT * FROM job_snapshots WHERE link <> ''
QUALIFY row_number() OVER (PARTITION BY extracted_at, link ORDER BY row_id DESC) = 1"""


def enriched(postings_sql: str) -> str:
    """Return SQL that enriches the rows of ``postings_sql`` into history records."""
    return f"""
SELECT link, title, company, external_url, resolved_url, location, remote_status, chiffrenummer,
       published_at, modification_date, {level("title", "resolved_text")} AS experience_level,
       salary_extracted, {LABELS} AS technologies, {FLAGS},
       extracted_at::DATE AS first_seen, extracted_at::DATE AS last_seen
FROM (SELECT * REPLACE (coalesce(nullif(title, ''), 'Data Professional') AS title,
                        coalesce(nullif(company, ''), 'Exciting Company') AS company),
             {normalize_text_sql("resolved_text")} AS plain
      FROM ({resolve_text_sql(postings_sql)}))"""


def merge_sql(
    sightings_sql: str,
    history_sql: str = "SELECT * EXCLUDE (processed_at) FROM job_master",
) -> str:
    """Return SQL that upserts ``sightings_sql`` (one row per run and link) into the result of ``history_sql``."""
    new_postings_sql = """SELECT * FROM sighted WHERE link NOT IN (SELECT link FROM so_far)
        QUALIFY row_number() OVER (PARTITION BY link ORDER BY extracted_at) = 1"""
    return f"""
WITH so_far AS MATERIALIZED ({history_sql}),
sighted AS MATERIALIZED ({sightings_sql}),
known AS (
    SELECT * FROM so_far WHERE link <> ''
    UNION ALL BY NAME ({enriched(new_postings_sql)})),
seen AS (
    SELECT link, max(extracted_at)::DATE AS seen_on,
           arg_max(remote_status, extracted_at) FILTER (remote_status <> '') AS status,
           arg_max(modification_date, extracted_at) FILTER (modification_date <> '') AS modified
    FROM sighted GROUP BY link)
SELECT known.* REPLACE (coalesce(seen_on, last_seen) AS last_seen,
                        coalesce(status, remote_status) AS remote_status,
                        coalesce(modified, modification_date) AS modification_date)
FROM known LEFT JOIN seen USING (link)"""


MERGE_MASTER = merge_sql(NEWEST_SNAPSHOT)

REBUILD_MASTER = enriched(NEWEST_SNAPSHOT)

BACKFILL_MASTER = merge_sql(_DEDUPLICATED_SIGHTINGS)

ENRICH_POSTINGS = enriched(f"SELECT * FROM ({NEWEST_SNAPSHOT}) WHERE {_IS_NEW_LINK}")

PLAN_PAGE_FETCHES = f"""
WITH new AS MATERIALIZED ({resolve_text_sql(f"SELECT * FROM ({NEWEST_SNAPSHOT}) WHERE {_IS_NEW_LINK}")}),
asked AS (
    SELECT * FROM (SELECT link AS url, link, false AS outside FROM new WHERE link ^@ 'http'
                   UNION ALL SELECT external_url, link, true FROM new WHERE needs_external)
    WHERE url NOT IN (SELECT url FROM job_pages))
SELECT url, count(DISTINCT link) AS postings, bool_or(outside) AS all_frames,
       CASE WHEN url NOT IN (SELECT link FROM new) AND bool_and(link IN (SELECT url FROM asked))
            THEN 2 ELSE 1 END AS fetch_round
FROM asked GROUP BY url"""

_BACKLOG = f"""SELECT * FROM job_snapshots WHERE link <> '' AND {_IS_NEW_LINK}
QUALIFY row_number() OVER (PARTITION BY link ORDER BY extracted_at, row_id DESC) = 1"""

RESUME_ENRICHMENT = f"""
SELECT link, title, company, resolved_url, experience_level, salary_extracted, technologies,
       {", ".join(V.REQUIREMENT_KEYWORDS)}, first_seen
FROM ({enriched(_BACKLOG)})"""

_OLD, _EDITED = (
    f"SELECT * FROM {table} WHERE kind = 'technology'"
    for table in ("keyword_phrases", "edited_phrases")
)

RETAG_MASTER = f"""
WITH judged AS (
    SELECT link, technologies AS stored, {matching_labels_sql(_EDITED)} AS fresh,
           {matching_labels_sql(f"({_OLD} EXCEPT {_EDITED}) UNION ({_EDITED} EXCEPT {_OLD})")} IS NOT NULL AS retagged
    FROM ({record_texts_sql("SELECT * FROM job_master WHERE link <> ''")})),
stacks AS (
    SELECT *, {non_fallback_labels("stored")} AS was, {non_fallback_labels("technologies")} AS becomes
    FROM (SELECT *, CASE WHEN retagged THEN coalesce(fresh, ['{V.FALLBACK_LABEL}']) ELSE stored END AS technologies
          FROM judged))
SELECT link, retagged, technologies,
       list_sort(list_distinct([t FOR t IN becomes IF NOT list_contains(was, t)])) AS gained,
       list_sort(list_distinct([t FOR t IN was IF NOT list_contains(becomes, t)])) AS lost
FROM stacks"""

REPAIR_MASTER_DATES = f"""
SELECT link, least(m.first_seen, earliest) AS first_seen, greatest(m.last_seen, latest) AS last_seen,
       coalesce(runs, 0) AS archived_runs,
       CASE WHEN m.link IS NULL THEN 'missing'
            WHEN runs IS NULL THEN 'unarchived'
            WHEN m.first_seen <= earliest AND m.last_seen >= latest THEN 'confirmed'
            ELSE 'repaired' END AS status
FROM job_master m FULL JOIN (
    SELECT link, min(extracted_at)::DATE AS earliest, max(extracted_at)::DATE AS latest,
           count(DISTINCT extracted_at) AS runs
    FROM ({READ_SNAPSHOT_FILES}) WHERE extracted_at IS NOT NULL GROUP BY link) USING (link)
WHERE link <> ''
"""

LATEST_SNAPSHOT = f"SELECT * EXCLUDE (row_id, landed_at), {_IS_NEW_LINK} AS is_new FROM ({NEWEST_SNAPSHOT})"

MERGE_RUN_COUNTS = f"""
WITH marked AS (
    SELECT *, link <> '' AND {_IS_NEW_LINK} AND extracted_at = min(extracted_at) OVER (PARTITION BY link)
              AS is_new
    FROM job_snapshots),
counted AS (
    SELECT extracted_at, count(DISTINCT row_id) AS raw_rows,
           count(DISTINCT row_id) FILTER (coalesce(link, '') = '') AS keyless_rows,
           count(DISTINCT nullif(link, '')) AS links,
           count(DISTINCT link) FILTER (is_new) AS new_links
    FROM marked GROUP BY extracted_at)
SELECT *, links - new_links AS known_links,
       ((SELECT count(*) FROM job_master WHERE link <> '')
        + sum(new_links) OVER (ORDER BY extracted_at))::BIGINT AS master_total
FROM counted"""

_PRESENCE = """
run_list AS (
    SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS run_no
    FROM (SELECT DISTINCT extracted_at FROM job_snapshots)),
presence AS (
    SELECT *, row_number() OVER own AS nth, lag(run_no) OVER own AS previous_no
    FROM (SELECT DISTINCT link, extracted_at FROM job_snapshots WHERE link <> '')
    JOIN run_list USING (extracted_at)
    WINDOW own AS (PARTITION BY link ORDER BY run_no))"""

POSTING_SPELLS = f"""
WITH {_PRESENCE}
SELECT link, (row_number() OVER (PARTITION BY link ORDER BY min(run_no)))::INT AS spell_no,
       min(extracted_at) AS first_run, max(extracted_at) AS last_run, count(*) AS runs,
       max(run_no) = (SELECT max(run_no) FROM run_list) AS is_open
FROM presence GROUP BY link, run_no - nth"""

SNAPSHOT_CHURN = f"""
WITH {_PRESENCE},
counted AS (
    SELECT extracted_at, count(link) AS links,
           count(*) FILTER (previous_no = run_no - 1) AS stayed,
           count(*) FILTER (nth = 1) AS appeared,
           count(*) FILTER (previous_no < run_no - 1) AS returned
    FROM run_list LEFT JOIN presence USING (extracted_at, run_no) GROUP BY extracted_at)
SELECT *, lag(links, 1, 0) OVER (ORDER BY extracted_at) - stayed AS vanished FROM counted"""

POSTING_CHANGE_HISTORY = f"""
WITH states AS (
    SELECT link, extracted_at,
           last_value(nullif(remote_status, '') IGNORE NULLS) OVER own AS remote_status,
           last_value(nullif(modification_date, '') IGNORE NULLS) OVER own AS modification_date
    FROM ({_DEDUPLICATED_SIGHTINGS}) WINDOW own AS (PARTITION BY link ORDER BY extracted_at)),
starts AS (
    SELECT * FROM states WINDOW own AS (PARTITION BY link ORDER BY extracted_at)
    QUALIFY row_number() OVER own = 1
         OR remote_status IS DISTINCT FROM lag(remote_status) OVER own
         OR modification_date IS DISTINCT FROM lag(modification_date) OVER own)
SELECT link, (row_number() OVER own)::INT AS version, extracted_at AS valid_from,
       lead(extracted_at) OVER own AS valid_to, remote_status, modification_date
FROM starts WINDOW own AS (PARTITION BY link ORDER BY extracted_at)"""

APPROX_DOMINANT_EMPLOYERS = """
SELECT company, count(*) AS sightings FROM job_snapshots WHERE company <> '' GROUP BY company
QUALIFY count(*) * 200 >= sum(count(*)) OVER ()"""

LANDING_DELAYS = """
SELECT *, 100.0 * sum(sightings) OVER (ORDER BY days_late) / sum(sightings) OVER () AS landed_pct
FROM (SELECT (landed_at::DATE - extracted_at::DATE)::INT AS days_late, count(*) AS sightings
      FROM (SELECT DISTINCT * FROM job_snapshots) GROUP BY 1)"""
