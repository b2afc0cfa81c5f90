"""DuckDB SQL equivalents of the queries in ``market``."""

from vacancylens import vocabulary as V
from vacancylens.queries.common_sql import first_label, non_fallback_labels
from vacancylens.queries.dashboard_sql import CALENDAR, ACTIVE_POOL_COLUMNS, selection
from vacancylens.queries.warehouse_sql import requirements

_EXPLODE_TECHNOLOGIES = "SELECT *, unnest(list_distinct(real_names)) AS tech_name FROM"

ACTIVE_POOL_BY_TECHNOLOGY = f"""{selection()}
SELECT tech_name, {ACTIVE_POOL_COLUMNS} FROM ({_EXPLODE_TECHNOLOGIES} chosen), {CALENDAR} GROUP BY tech_name, day"""

TECH_DEMAND_BY_WEEK = f"""{selection()},
dated AS (SELECT *, date_trunc('week', start_date)::DATE AS week_start FROM chosen),
weeks AS (SELECT week_start, count(*) AS n FROM dated GROUP BY ALL),
demand AS (SELECT week_start, tech_name, count(*) AS n FROM ({_EXPLODE_TECHNOLOGIES} dated) GROUP BY ALL)
SELECT d.week_start, d.tech_name, d.n AS postings, w.n AS week_postings,
       100.0 * d.n / w.n AS penetration_pct, 100.0 * coalesce(pd.n, 0) / pw.n AS previous_pct
FROM demand d JOIN weeks w ON w.week_start = d.week_start
LEFT JOIN weeks pw ON pw.week_start = d.week_start - 7
LEFT JOIN demand pd ON pd.week_start = d.week_start - 7 AND pd.tech_name = d.tech_name"""

SALARY_BENCHMARKS = rf"""{selection()},
paid AS (
    SELECT real_names, coalesce(experience_level, 'Unknown') AS experience_level,
           regexp_extract_all(replace(salary, '.', ''), '\d+')::DOUBLE[] AS amounts,
           list_avg(amounts) AS pay
    FROM market WHERE regexp_full_match(salary, '\d{{2,3}}\.\d{{3}} € - \d{{2,3}}\.\d{{3}} € / Year'))
SELECT tech_name, experience_level, count(*) AS postings, avg(pay) AS mean_salary,
       quantile_cont(pay, 0.25) AS p25, median(pay) AS median, quantile_cont(pay, 0.75) AS p75
FROM ({_EXPLODE_TECHNOLOGIES} paid) WHERE amounts[1] <= amounts[2] GROUP BY ALL"""

CITY_TECH_SPECIALTIES = f"""{selection()}, stacked AS ({_EXPLODE_TECHNOLOGIES} market)
SELECT location AS city, tech_name,
       (row_number() OVER (PARTITION BY location ORDER BY n / everywhere DESC, tech_name))::INT AS rank,
       n AS postings, (n / in_city) / (everywhere / (SELECT count(*) FROM market)) AS quotient
FROM (SELECT location, tech_name, count(*) AS n FROM stacked GROUP BY ALL HAVING n >= 5)
JOIN (SELECT location, count(*) AS in_city FROM market GROUP BY ALL) USING (location)
JOIN (SELECT tech_name, count(*) AS everywhere FROM stacked GROUP BY ALL) USING (tech_name)
QUALIFY rank <= 3"""

FREQUENT_TECH_STACKS = f"""{selection()}, stacked AS MATERIALIZED ({_EXPLODE_TECHNOLOGIES} market)
SELECT stack, size, count(*) AS postings,
       100.0 * count(*) / (SELECT count(*) FROM market) AS support_pct
FROM (
    WITH RECURSIVE held(job_id, stack, last_name, size) AS (
        SELECT job_id, tech_name, tech_name, 1 FROM stacked
        UNION ALL
        SELECT job_id, stack || ' + ' || tech_name, tech_name, size + 1
        FROM held JOIN stacked USING (job_id) WHERE tech_name > last_name
        QUALIFY 50 * count(*) OVER (PARTITION BY stack, tech_name) >= (SELECT count(*) FROM market))
    SELECT * FROM held)
WHERE size > 1 GROUP BY stack, size"""

EMPLOYER_PROFILES = f"""{selection()},
favourites AS (
    SELECT company, tech_name FROM mentioned GROUP BY company, tech_name
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, tech_name) = 1)
SELECT company, count(*) AS postings,
       count(*) FILTER (last_seen = (SELECT max(last_seen) FROM market)) AS active_postings,
       count(DISTINCT location) AS cities, avg(days_online) AS avg_days_online,
       any_value(tech_name) AS top_technology
FROM chosen LEFT JOIN favourites USING (company) WHERE company IS NOT NULL GROUP BY company"""

EMPLOYER_PEAK_OPENINGS = """
WITH online AS (
    SELECT company, unnest(generate_series(first_seen, last_seen, INTERVAL 1 DAY))::DATE AS day
    FROM job_master WHERE company IS NOT NULL AND first_seen <= last_seen)
SELECT company, max(n) AS peak_openings, first(day ORDER BY n DESC, day) AS peak_day,
       count(*) AS hiring_days
FROM (SELECT company, day, count(*) AS n FROM online GROUP BY ALL) GROUP BY company"""

POSTING_SURVIVAL = """
WITH observed AS (
    SELECT coalesce(experience_level, 'Unknown') AS experience_level,
           (last_seen - first_seen)::INT AS days,
           last_seen < (SELECT max(last_seen) FROM job_master) AS ended
    FROM job_master
    WHERE first_seen <= last_seen AND first_seen <> (SELECT min(first_seen) FROM job_master)),
life_table AS (
    SELECT t.experience_level, t.days, count(*) AS at_risk,
           count(*) FILTER (o.days = t.days AND ended) AS closed,
           count(*) FILTER (o.days = t.days AND NOT ended) AS censored
    FROM (SELECT DISTINCT experience_level, days FROM observed) t
    JOIN observed o ON o.experience_level = t.experience_level AND o.days >= t.days GROUP BY 1, 2)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY experience_level ORDER BY days) AS survival
FROM life_table"""

REPOST_DETECTION = """
WITH ads AS (
    SELECT link, company, first_seen, last_seen, trim(lower(company), ' ') AS who,
           trim(lower(title), ' ') AS what, trim(lower(location), ' ') AS place
    FROM job_master WHERE company <> 'Exciting Company' AND title <> 'Data Professional')
SELECT a.link, b.link AS previous_link, a.company, (a.first_seen - b.last_seen)::INT AS gap_days
FROM ads a JOIN ads b USING (who, what, place)
WHERE a.link <> b.link AND a.first_seen - b.last_seen BETWEEN 1 AND 30
QUALIFY row_number() OVER (PARTITION BY a.link ORDER BY b.last_seen DESC, b.link) = 1"""

VACANCY_GROUPS = """
WITH RECURSIVE ties AS (
    SELECT a.link AS one, b.link AS other FROM job_master a JOIN job_master b USING (chiffrenummer)
    WHERE chiffrenummer NOT IN ('', 'Not specified')
    UNION
    SELECT a.link, b.link FROM job_master a JOIN job_master b USING (external_url, title, location)
    WHERE external_url ^@ 'http'),
reach(link, reached) AS (
    SELECT link, link FROM job_master
    UNION SELECT link, other FROM reach JOIN ties ON one = reached)
SELECT reach.link, min(reached) AS vacancy_id, count(*) AS advertisements,
       min(first_seen) AS opened, max(last_seen) AS last_online
FROM reach JOIN job_master ON job_master.link = reached GROUP BY reach.link"""

CLASSIFY_TITLES = f"""
SELECT title, count(*) AS postings, count(*) FILTER (remote_status = '{V.REMOTE}') AS remote_postings,
       {first_label("title", V.ROLE_KEYWORDS, V.OTHER_ROLE)} AS job_role,
       {first_label("title", V.TIER_KEYWORDS, V.OTHER_TIER)} AS tier,
       {first_label("title", V.WORKPLACE_KEYWORDS, V.OTHER_WORKPLACE)} AS workplace_mode
FROM job_master GROUP BY title"""

PORTAL_COVERAGE = f"""
SELECT coalesce(nullif(lower(regexp_extract(external_url, '^https?://([^/?#:]+)', 1)), ''), 'unknown')
       AS host,
       count(*) AS postings, count(*) FILTER (resolved_url = external_url) AS read_there,
       count(*) FILTER (len(real_names) = 0) AS untagged, 100.0 * untagged / postings AS untagged_pct
FROM (SELECT *, {non_fallback_labels("technologies")} AS real_names FROM job_master)
WHERE external_url ^@ 'http' GROUP BY 1"""

REQUIREMENT_PENETRATION = f"""{selection()}
SELECT job_role, requirement_name, requirement_category, count(*) AS postings,
       100.0 * count(*) / any_value(in_role) AS penetration_pct
FROM (SELECT job_id, job_role, count(*) OVER (PARTITION BY job_role) AS in_role FROM chosen)
JOIN ({requirements("chosen")}) USING (job_id) GROUP BY 1, 2, 3"""
