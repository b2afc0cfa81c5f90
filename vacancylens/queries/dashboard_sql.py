"""DuckDB reference SQL for the queries in ``dashboard``.

Each panel is a query over the CTEs defined by ``selection``, so that page queries can reuse it.
"""

from vacancylens import vocabulary as V
from vacancylens.queries.common_sql import first_label, quoted, non_fallback_labels
from vacancylens.queries.text_sql import matching_labels_sql, record_texts_sql
from vacancylens.queries.warehouse_sql import (
    BRIDGE_SIZES,
    FACT_COLUMNS,
    STG_JOBS,
    requirements,
)


def selection(
    predicate: str = "true", start: str = "coalesce(publication_date, first_seen)"
) -> str:
    """Build a ``WITH`` clause for all postings (``market``), filtered postings (``chosen``) and derived CTEs."""
    return f"""
WITH market AS MATERIALIZED (
    SELECT {FACT_COLUMNS}, salary, technologies, {", ".join(V.REQUIREMENT_NAMES)},
           {non_fallback_labels("technologies")} AS real_names
    FROM ({STG_JOBS})),
chosen AS MATERIALIZED (
    SELECT *, greatest(last_seen - start_date, 0)::INT AS days_online,
           CASE (max(start_date) OVER () - start_date) // 7
                WHEN 0 THEN 'Current Week' WHEN 1 THEN 'Previous Week' END AS own_period
    FROM (SELECT *, {start} AS start_date FROM market)
    WHERE start_date < DATE '2024-03-30' AND {predicate}),
labelled AS (
    SELECT * FROM (SELECT trim(unnest(technologies), ' ') AS tech_name FROM chosen)
    WHERE tech_name IS NOT NULL),
mentioned AS (SELECT *, unnest(real_names) AS tech_name FROM chosen),
ranking AS (
    SELECT tech_name, count(*) AS mentions,
           100.0 * count(*) / (SELECT count(*) FROM chosen) AS penetration_pct,
           row_number() OVER (ORDER BY count(*) DESC, tech_name) AS place
    FROM mentioned GROUP BY tech_name),
periods AS (
    SELECT period, max(start_date) - days_back - 6 AS period_start,
           max(start_date) - days_back AS period_end
    FROM chosen, (VALUES ('Current Week', 0), ('Previous Week', 7)) AS weeks(period, days_back)
    GROUP BY period, days_back)"""


def _top_k_sql(source: str, key: str, key_alias: str, count_alias: str, k: int) -> str:
    return f"""
SELECT {key} AS {key_alias}, (row_number() OVER (ORDER BY count(*) DESC, {key}))::INT AS rank,
       count(*) AS {count_alias}
FROM {source} WHERE {key} IS NOT NULL GROUP BY {key} QUALIFY rank <= {k}"""


def _shift(source: str, key: str, key_alias: str, count_alias: str, k: int) -> str:
    recent = f"(SELECT * FROM {source} WHERE own_period IS NOT NULL)"
    return f"""
SELECT {key} AS {key_alias}, period, count(*) FILTER (own_period = period) AS {count_alias}
FROM {recent}, periods
WHERE {key} IN (SELECT leader FROM ({_top_k_sql(recent, key, "leader", "n", k)})) GROUP BY 1, 2"""


_KPIS = f"""
SELECT count(*) AS total_postings, floor(avg(days_online))::BIGINT AS avg_lifespan,
       coalesce((SELECT tech_name FROM ranking WHERE place = 1), 'N/A') AS top_technology,
       (SELECT count(*) FROM labelled WHERE tech_name IN ({quoted(V.FALLBACK_LABELS)}))
       AS unspecified_mentions
FROM chosen"""

_WEEKDAYS = """
SELECT dayname(DATE '2023-12-31' + n::INT) AS weekday, n::INT AS weekday_no,
       coalesce(avg(postings), 0) AS avg_postings
FROM range(1, 8) AS numbers(n)
LEFT JOIN (SELECT start_date, count(*) AS postings FROM chosen
           WHERE first_seen IS NULL OR first_seen > (SELECT min(first_seen) FROM market)
           GROUP BY start_date) ON isodow(start_date) = n
GROUP BY n"""

_LIFESPANS = """
SELECT lifespan_bin, bin_no, count(job_id) AS postings
FROM (VALUES ('0-3 Days', 1, 0, 3), ('4-7 Days', 2, 4, 7), ('1-2 Weeks', 3, 8, 14),
             ('2-4 Weeks', 4, 15, 30), ('1-2 Months', 5, 31, 60), ('2+ Months', 6, 61, 999))
     AS bins(lifespan_bin, bin_no, low, high)
LEFT JOIN chosen ON days_online BETWEEN low AND high GROUP BY ALL"""

_PENETRATION = f"""
SELECT tech_name, kind, (row_number() OVER (PARTITION BY kind ORDER BY place))::INT AS rank,
       mentions, penetration_pct
FROM (SELECT *, if(tech_name IN ({quoted(V.CONCEPTS)}), 'concept', 'tool') AS kind FROM ranking)
QUALIFY rank <= 15"""

_CLOUDS = f"""
SELECT tech_name, mentions, 100.0 * mentions / sum(mentions) OVER () AS share_pct
FROM ranking WHERE tech_name IN ({quoted(V.CLOUD_PROVIDERS)})"""

_BI_TOOLS = (
    f"SELECT * EXCLUDE (place) FROM ranking WHERE tech_name IN ({quoted(V.BI_TOOLS)})"
)
_EMPLOYERS = _top_k_sql("chosen", "company", "company", "postings", 10)
_CITIES = _top_k_sql("chosen", "location", "city", "postings", 10)
_CITY_OPTIONS = _top_k_sql("market", "location", "city", "postings", 20)
_EDUCATION = _top_k_sql(
    f"({requirements('chosen')} AND requirement_category = 'Education')",
    "requirement_name",
    "requirement_name",
    "mentions",
    5,
)
_TECH_SHIFT = _shift("mentioned", "tech_name", "tech_name", "mentions", 12)
_CITY_SHIFT = _shift("chosen", "location", "city", "postings", 8)

_WEEKS = """
SELECT period, period_end, count(job_id) AS postings,
       coalesce(avg(days_online), 0) AS avg_lifespan, count(DISTINCT company) AS employers
FROM periods LEFT JOIN chosen ON own_period = period GROUP BY ALL"""

_PAIRS = """
SELECT a.tech_name AS tech_a, b.tech_name AS tech_b, count(*) AS joint,
       100.0 * count(*) / any_value(ra.mentions) AS probability_pct
FROM mentioned a JOIN mentioned b USING (job_id)
JOIN ranking ra ON ra.tech_name = a.tech_name JOIN ranking rb ON rb.tech_name = b.tech_name
WHERE ra.place <= 10 AND rb.place <= 10 AND (SELECT count(*) FROM ranking) > 1 GROUP BY 1, 2"""

_TIER = first_label("job_title", V.TIER_KEYWORDS, V.OTHER_TIER)
_TIERS = f"""
SELECT tech_name, tier, count(*) AS mentions, 100.0 * count(*) / any_value(size) AS penetration_pct
FROM (SELECT tech_name, {_TIER} AS tier FROM mentioned)
JOIN (SELECT {_TIER} AS tier, count(*) AS size FROM chosen GROUP BY 1) USING (tier)
JOIN ranking USING (tech_name) WHERE place <= 5 GROUP BY 1, 2"""

_WORKPLACES = f"""
SELECT city, {first_label("job_title", V.WORKPLACE_KEYWORDS, V.OTHER_WORKPLACE)} AS workplace_mode,
       count(*) AS postings, 100.0 * count(*) / any_value(size) AS share_pct
FROM chosen JOIN ({_top_k_sql("chosen", "location", "city", "size", 8)}) ON city = location GROUP BY 1, 2"""

CALENDAR = """(
SELECT unnest(generate_series((SELECT min(first_seen) + 1 FROM market),
                              (SELECT max(start_date) FROM chosen), INTERVAL 1 DAY))::DATE AS day)"""
ACTIVE_POOL_COLUMNS = """day, count(*) FILTER (day BETWEEN start_date AND last_seen) AS active_total,
    active_total - count(*) FILTER (day - 1 BETWEEN start_date AND last_seen) AS net_change"""
_POOL = f"SELECT {ACTIVE_POOL_COLUMNS} FROM chosen, {CALENDAR} GROUP BY day"

OVERVIEW_KPIS = selection() + _KPIS
WEEKDAY_PROFILE = selection() + _WEEKDAYS
LIFESPAN_HISTOGRAM = selection() + _LIFESPANS
TECH_PENETRATION = selection() + _PENETRATION
CLOUD_SHARE = selection() + _CLOUDS
BI_PENETRATION = selection() + _BI_TOOLS
TOP_EMPLOYERS = selection() + _EMPLOYERS
TOP_CITIES = selection() + _CITIES
TOP_EDUCATION = selection() + _EDUCATION
WEEKLY_TECH_SHIFT = selection() + _TECH_SHIFT
WEEKLY_CITY_SHIFT = selection() + _CITY_SHIFT
TECH_COOCCURRENCE = selection() + _PAIRS
SENIORITY_PENETRATION = selection() + _TIERS
WORKPLACE_MIX = selection() + _WORKPLACES
ACTIVE_POOL = selection() + _POOL

FILTER_OPTIONS = f"""{selection()}
SELECT 'role' AS filter_name, job_role AS choice, count(*) AS postings FROM market GROUP BY job_role
UNION ALL SELECT 'city', city, postings FROM ({_CITY_OPTIONS})"""

SELECT_POSTINGS = f"""{selection()}
SELECT job_id, start_date, days_online, dayname(start_date) AS weekday_name FROM chosen"""

SELECT_FOCUS_POSTINGS = f"""{selection(start="publication_date")}
SELECT job_id, city, start_date, days_online, {BRIDGE_SIZES}
FROM chosen JOIN ({_CITY_OPTIONS}) ON city = location
WHERE job_role = 'Data Engineer' AND len(real_names) > 0
  AND last_seen = (SELECT max(last_seen) FROM market)"""

TECH_MENTIONS = f"""{selection()}
SELECT tech_name, count(*) AS mentions, tech_name IN ({quoted(V.FALLBACK_LABELS)}) AS is_fallback
FROM labelled GROUP BY tech_name"""

SAMPLE_POSTINGS = f"""{selection()}
SELECT job_id, job_title, company, location, job_role, last_seen FROM chosen
ORDER BY job_id LIMIT 20"""

WEEKLY_KPIS = f"""{selection()}, weeks AS ({_WEEKS})
SELECT a.period_end AS week_end, a.postings AS current_postings, b.postings AS previous_postings,
       a.postings - b.postings AS postings_delta, floor(a.avg_lifespan)::BIGINT AS current_lifespan,
       a.avg_lifespan - b.avg_lifespan AS lifespan_delta, a.employers AS current_employers,
       b.employers AS previous_employers, a.employers - b.employers AS employers_delta
FROM weeks a JOIN weeks b ON a.period_end = b.period_end + 7"""

FILTER_GRID_KPIS = f"""{selection()},
graded AS (
    SELECT *, CASE WHEN last_seen = max(last_seen) OVER () THEN 'active'
                   WHEN last_seen IS NOT NULL THEN 'inactive' END AS own_status
    FROM market)
SELECT r.choice AS job_role, s.choice AS status, baseline, count(*) AS postings,
       count(DISTINCT company) AS employers,
       floor(avg(greatest(last_seen - start_date, 0)))::BIGINT AS avg_lifespan
FROM graded,
     LATERAL (VALUES (job_role), ('All Tech Roles')) AS r(choice),
     LATERAL (VALUES (own_status), ('all')) AS s(choice),
     LATERAL (VALUES ('publication', coalesce(publication_date, first_seen)),
                     ('first_seen', first_seen)) AS b(baseline, start_date)
WHERE s.choice IS NOT NULL AND start_date < DATE '2024-03-30' GROUP BY 1, 2, 3"""

MARKET_OVERVIEW_REPORT = f"""{selection("job_role = 'Data Engineer'")}, kpis AS ({_KPIS})
SELECT 'top_technology' AS panel, top_technology AS item, NULL::DOUBLE AS value FROM kpis
UNION ALL SELECT 'overview_kpis', 'total_postings', total_postings FROM kpis
UNION ALL SELECT 'overview_kpis', 'avg_lifespan', avg_lifespan FROM kpis
UNION ALL SELECT 'overview_kpis', 'unspecified_mentions', unspecified_mentions FROM kpis
UNION ALL SELECT 'weekday_profile', weekday, avg_postings FROM ({_WEEKDAYS})
UNION ALL SELECT 'lifespan_histogram', lifespan_bin, postings FROM ({_LIFESPANS})
UNION ALL SELECT 'tech_penetration', tech_name, penetration_pct FROM ({_PENETRATION})
UNION ALL SELECT 'bi_penetration', tech_name, penetration_pct FROM ({_BI_TOOLS})
UNION ALL SELECT 'cloud_share', tech_name, share_pct FROM ({_CLOUDS})
UNION ALL SELECT 'top_employers', company, postings FROM ({_EMPLOYERS})
UNION ALL SELECT 'top_cities', city, postings FROM ({_CITIES})
UNION ALL SELECT 'top_education', requirement_name, mentions FROM ({_EDUCATION})"""

WEEKLY_TREND_REPORT = f"""{selection(start="first_seen")}, weeks AS ({_WEEKS}),
cells(panel, item, period, value) AS (
    SELECT 'kpi', 'avg_lifespan', period, avg_lifespan FROM weeks
    UNION ALL SELECT 'kpi', 'postings', period, postings FROM weeks
    UNION ALL SELECT 'kpi', 'employers', period, employers FROM weeks
    UNION ALL SELECT 'technology', * FROM ({_TECH_SHIFT})
    UNION ALL SELECT 'city', * FROM ({_CITY_SHIFT}))
SELECT panel, item, period, period_start, period_end, value FROM cells JOIN periods USING (period)"""

DEEP_DIVE_REPORT = f"""{selection("len(real_names) > 0")}, pool AS ({_POOL})
SELECT 'tech_cooccurrence' AS panel, tech_a AS item, tech_b AS series, probability_pct AS value
FROM ({_PAIRS})
UNION ALL SELECT 'seniority_penetration', tech_name, tier, penetration_pct FROM ({_TIERS})
UNION ALL SELECT 'workplace_mix', city, workplace_mode, share_pct FROM ({_WORKPLACES})
UNION ALL SELECT 'active_pool', day::VARCHAR, 'active_total', active_total FROM pool
UNION ALL SELECT 'active_pool', day::VARCHAR, 'net_change', net_change FROM pool"""

_SELECTED_RECORDS = f"""SELECT link, resolved_url FROM job_master JOIN ({STG_JOBS}) s ON job_link = link
WHERE coalesce(publication_date, s.first_seen) < DATE '2024-03-30'"""

OVERVIEW_LANGUAGE_PANEL = f"""
SELECT language, count(*) AS mentions
FROM (SELECT unnest({matching_labels_sql("SELECT * FROM keyword_phrases WHERE contains(upper(kind), 'LANG')")}) AS language
      FROM ({record_texts_sql(_SELECTED_RECORDS)}))
GROUP BY language"""
