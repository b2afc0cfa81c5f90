"""Test queries on small synthetic datasets against hand-computed expected results.

Labels and limits are hardcoded on purpose, so that changing one in the library fails a test.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import (
    to_multiset,
    day,
    listing,
    page,
    make_response,
    run,
    sighting,
    write_tables,
)
from vacancylens.queries.catalog import QUERIES

ENGINEER = "Data Engineer"
ANALYST = "Data Analyst / BI Specialist"
OTHER = "Other Data Professional"
REGULAR = "Regular / Mid-Level"
ON_SITE = "On-Site / Unspecified"
NOTHING = "Classic Tools / Open Research"
EXTERNAL_URL = "https://Jobs.Out.example:8080/a"


def make_posting(
    link: str,
    first: int | None,
    last: int | None,
    title=None,
    company=None,
    location=None,
    **fields,
) -> dict:
    seen_dates = {"first_seen": first and day(first), "last_seen": last and day(last)}
    return {
        "link": link,
        "title": title,
        "company": company,
        "location": location,
        **seen_dates,
        **fields,
    }


def pay(low: int, high: int) -> dict:
    return {"salary_extracted": f"{low}.000 € - {high}.000 € / Year"}


def phrase(kind: str, label: str, text: str, whole_word: bool = False) -> dict:
    return {"kind": kind, "label": label, "phrase": text, "whole_word": whole_word}


def document(file_name: str, content: str | None) -> dict:
    return {"file_name": file_name, "landed_at": run(9), "content": content}


def expected_weekly_rows(name: str, current: int, previous: int) -> list[tuple]:
    return [(name, "Current Week", current), (name, "Previous Week", previous)]


def expected_daily_active_rows(name: str, first: int, last: int) -> list[tuple]:
    return [
        (name, day(n), first <= n <= last, (n == first) - (n == last + 1))
        for n in range(76, 90)
    ]


def expected_baseline_rows(
    role: str, status: str, postings: int, employers: int, *lifespans: int
) -> list[tuple]:
    baselines = zip(("publication", "first_seen"), lifespans)
    return [
        (role, status, baseline, postings, employers, days)
        for baseline, days in baselines
    ]


# The reporting date is day 90. "e" starts that day and supersedes its duplicate "f"; "b" was published on day 82.
MARKET_INPUT = {
    "job_master": [
        make_posting(
            "a",
            76,
            90,
            "Senior Data Engineer (Remote)",
            "Acme",
            "1010 Wien",
            **pay(60, 80),
        )
        | {
            "technologies": ["AWS", " AWS ", "Excel", None],
            "experience_level": "Senior",
        }
        | {
            "verlangt_studium": True,
            "matches_informatik": True,
            "external_url": EXTERNAL_URL,
            "resolved_url": EXTERNAL_URL,
        }
        | {"remote_status": "Fully Remote / Home office possible"},
        make_posting(
            "b", 83, 85, "Junior Analyst hybrid", "Acme", "1020 Wien", **pay(40, 50)
        )
        | {"technologies": ["Azure", "Power BI"], "published_at": "2024-03-22T08:00"}
        | {
            "verlangt_studium": True,
            "data_governance_required": True,
            "external_url": "http://jobs.out.example/b",
        },
        make_posting(
            "c",
            89,
            89,
            location="10115",
            technologies=[NOTHING],
            external_url="http:broken",
        ),
        make_posting(
            "d", 75, None, ENGINEER, "acme", technologies=["AWS", "aws"], **pay(90, 110)
        )
        | {
            "experience_level": "Senior",
            "requires_phd": True,
            "requires_bachelor": True,
        },
        make_posting(
            "e",
            90,
            90,
            "Data Scientist",
            "Beta",
            "Graz",
            chiffrenummer="X",
            technologies=["GCP"],
            **pay(70, 60),
        ),
        make_posting(
            "f",
            80,
            84,
            "Data Scientist",
            "Beta",
            "Graz",
            chiffrenummer="X",
            technologies=["Qlik"],
        ),
    ]
}
MARKET_EXPECTED = {
    "cloud_share": [("AWS", 3, 75), ("Azure", 1, 25)],
    "bi_penetration": [("Excel", 1, 25), ("Power BI", 1, 25)],
    "tech_mentions": [("AWS", 3, False), (NOTHING, 1, True)]
    + [(name, 1, False) for name in ("Azure", "Excel", "Power BI", "aws")],
    "top_employers": [("Acme", 1, 2), ("acme", 2, 1)],
    "top_cities": [("Wien", 1, 2), ("", 2, 1)],
    "top_education": [
        ("Abgeschlossenes Studium", 1, 2),
        ("Informatik", 2, 1),
        ("Promotion/PhD", 3, 1),
    ],
    "filter_options": [
        ("role", ENGINEER, 2),
        ("role", ANALYST, 1),
        ("role", OTHER, 1),
        ("role", "Data Scientist", 1),
    ]
    + [("city", "Wien", 2), ("city", "", 1), ("city", "Graz", 1)],
    "weekly_tech_shift": expected_weekly_rows("AWS", 0, 2)
    + expected_weekly_rows("Excel", 0, 1)
    + expected_weekly_rows("Azure", 0, 1)
    + expected_weekly_rows("Power BI", 0, 1),
    "weekly_city_shift": expected_weekly_rows("Wien", 0, 2)
    + expected_weekly_rows("", 1, 0),
    "seniority_penetration": [
        ("AWS", "Senior / Lead", 2, 200),
        ("Excel", "Senior / Lead", 1, 100),
    ]
    + [
        ("Azure", "Junior", 1, 100),
        ("Power BI", "Junior", 1, 100),
        ("AWS", REGULAR, 1, 50),
        ("aws", REGULAR, 1, 50),
    ],
    "workplace_mix": [
        ("Wien", "Full Remote", 1, 50),
        ("Wien", "Hybrid", 1, 50),
        ("", ON_SITE, 1, 100),
    ],
    "filter_grid_kpis": expected_baseline_rows("All Tech Roles", "all", 4, 2, 4, 4)
    + expected_baseline_rows("All Tech Roles", "active", 1, 1, 14, 14)
    + expected_baseline_rows("All Tech Roles", "inactive", 2, 1, 1, 1)
    + expected_baseline_rows(ENGINEER, "all", 2, 2, 7, 7)
    + expected_baseline_rows(ENGINEER, "active", 1, 1, 14, 14)
    + [
        row
        for status in ("all", "inactive")
        for row in expected_baseline_rows(ANALYST, status, 1, 1, 3, 2)
    ]
    + [
        row
        for status in ("all", "inactive")
        for row in expected_baseline_rows(OTHER, status, 1, 0, 0, 0)
    ],
    "active_pool_by_technology": expected_daily_active_rows("AWS", 76, 90)
    + expected_daily_active_rows("Excel", 76, 90)
    + expected_daily_active_rows("aws", 0, 0)
    + expected_daily_active_rows("Azure", 82, 85)
    + expected_daily_active_rows("Power BI", 82, 85),
    "tech_demand_by_week": [(day(71), "AWS", 2, 2, 100, None)]
    + [(day(71), name, 1, 2, 50, None) for name in ("Excel", "aws")]
    + [(day(78), name, 1, 1, 100, 0) for name in ("Azure", "Power BI")],
    "salary_benchmarks": [("AWS", "Senior", 2, 85_000, 77_500, 85_000, 92_500)]
    + [("Excel", "Senior", 1, *[70_000] * 4), ("aws", "Senior", 1, *[100_000] * 4)]
    + [(name, "Unknown", 1, *[45_000] * 4) for name in ("Azure", "Power BI")],
    "employer_profiles": [("Acme", 2, 1, 1, 8.5, "AWS"), ("acme", 1, 0, 0, 0, "AWS")],
    "classify_titles": [
        (
            "Senior Data Engineer (Remote)",
            1,
            1,
            ENGINEER,
            "Senior / Lead",
            "Full Remote",
        ),
        ("Junior Analyst hybrid", 1, 0, ANALYST, "Junior", "Hybrid"),
        (None, 1, 0, OTHER, REGULAR, ON_SITE),
        (ENGINEER, 1, 0, ENGINEER, REGULAR, ON_SITE),
        ("Data Scientist", 2, 0, "Data Scientist", REGULAR, ON_SITE),
    ],
    "portal_coverage": [("jobs.out.example", 2, 1, 0, 0), ("unknown", 1, 0, 1, 100)],
    "requirement_penetration": [
        *(
            (ENGINEER, name, "Education", 1, 50)
            for name in ("Abgeschlossenes Studium", "Informatik", "Promotion/PhD")
        ),
        (ANALYST, "Abgeschlossenes Studium", "Education", 1, 100),
        (ANALYST, "Data Governance & Privacy", "Governance & Quality", 1, 100),
    ],
}


def leaders(count: int) -> list[tuple[str, int]]:
    return [("y", 2)] + [(name, 1) for name in "ABCDEFGHIJKLMNOPQRS"[: count - 1]]


# One name occurs twice and all others tie. Ties are broken by code point, so uppercase sorts first.
TIES_INPUT = {
    "job_master": [
        make_posting(f"{name}{n}", 89, 89, None, name, name, technologies=[name])
        for n, name in enumerate("yaSRQPONMLKJIHGFEDCBAy")
    ]
}
TIES_EXPECTED = {
    "top_employers": [(name, rank, n) for rank, (name, n) in enumerate(leaders(10), 1)],
    "top_cities": [(name, rank, n) for rank, (name, n) in enumerate(leaders(10), 1)],
    "filter_options": [("role", OTHER, 22)]
    + [("city", *city_count) for city_count in leaders(20)],
    "weekly_tech_shift": [
        row for name, n in leaders(12) for row in expected_weekly_rows(name, n, 0)
    ],
    "weekly_city_shift": [
        row for name, n in leaders(8) for row in expected_weekly_rows(name, n, 0)
    ],
    "seniority_penetration": [
        (name, REGULAR, n, 100 * n / 22) for name, n in leaders(5)
    ],
    "workplace_mix": [(name, ON_SITE, n, 100) for name, n in leaders(8)],
    "sample_postings": [
        (f"{x}{n}", None, x, x, OTHER, day(89))
        for n, x in enumerate("aSRQPONMLKJIHGFEDCBA", 1)
    ],
}

CITIES_INPUT = {
    "job_master": [
        make_posting(f"w{n}", 1, 1, location="Wien", technologies=list("dcba"))
        for n in range(5)
    ]
    + [
        make_posting(
            f"g{n}", 1, 1, location="Graz", technologies=["a", "z"] if n else ["a"]
        )
        for n in range(5)
    ]
    + [make_posting(f"n{n}", 1, 1) for n in range(10)]
}
CITIES_EXPECTED = {
    "city_tech_specialties": [("Graz", "a", 1, 5, 2)]
    + [("Wien", x, rank, 5, 4) for rank, x in enumerate("bcd", 1)]
}

PERIODS_INPUT = {
    "job_master": [
        make_posting("p", 1, 10, "Analyst", "Acme", "Wien"),
        make_posting("o", 5, 10, "Analyst", "Acme", "Wien"),
        make_posting("q", 40, 41, "ANALYST", " acme", "Wien"),
        make_posting("r", 72, 73, "Analyst", "Acme", "Wien"),
        make_posting("s", 73, 74, "Data Professional", "Acme", "Wien"),
        make_posting("t", 75, 76, "Data Professional", "Acme", "Wien"),
        make_posting("u", 9, 3, "Reversed", "Acme", "Wien"),
    ]
}
PERIODS_EXPECTED = {
    "employer_peak_openings": [("Acme", 2, day(5), 15), (" acme", 1, day(40), 2)],
    "posting_survival": [("Unknown", 1, 5, 3, 1, 0.4), ("Unknown", 5, 1, 1, 0, 0)],
    "repost_detection": [("q", "o", " acme", 30)],
}

RUNS_INPUT = {
    "job_master": [make_posting("b", 1, 1)],
    "job_snapshots": [sighting(1, 1, "a", remote_status="r", modification_date="")] * 2
    + [
        sighting(2, 1, "b"),
        sighting(3, 1, ""),
        sighting(4, 2, "a", remote_status="overruled"),
    ]
    + [
        sighting(5, 2, "a", remote_status="", modification_date="m"),
        sighting(6, 4, "b"),
        sighting(7, 4, None),
    ]
    + [sighting(8, 5, "a", remote_status="s")],
    "job_pages": [
        page("a", "Gutes DEUTSCH, Englischkenntnisse"),
        page("a", "spanisch", 1),
    ]
    + [page("b", "deutsch german")],
    "keyword_phrases": [
        phrase("language", "Deutsch", "deutsch", True),
        phrase("language", "Deutsch", "german"),
        phrase("language", "Englisch", "englisch", True),
        phrase("language", "Spanisch", "spanisch"),
    ],
}
RUNS_EXPECTED = {
    "merge_run_counts": [(run(1), 3, 1, 2, 1, 1, 2), (run(2), 2, 0, 1, 0, 1, 2)]
    + [(run(4), 2, 1, 1, 0, 1, 2), (run(5), 1, 0, 1, 0, 1, 2)],
    "posting_spells": [
        ("a", 1, run(1), run(2), 2, False),
        ("a", 2, run(5), run(5), 1, True),
    ]
    + [("b", 1, run(1), run(1), 1, False), ("b", 2, run(4), run(4), 1, False)],
    "posting_change_history": [
        ("a", 1, run(1), run(2), "r", None),
        ("a", 2, run(2), run(5), "r", "m"),
    ]
    + [("a", 3, run(5), None, "s", "m"), ("b", 1, run(1), None, None, None)],
    "snapshot_churn": [(run(1), 2, 0, 2, 0, 0), (run(2), 1, 1, 0, 0, 1)]
    + [(run(4), 1, 0, 0, 1, 1), (run(5), 1, 0, 0, 1, 1)],
    "language_requirements": [("Deutsch", 1)],
    "phrase_hit_audit": [
        ("language", "Deutsch", "deutsch", 2, 2, 1),
        ("language", "Deutsch", "german", 1, 1, 0),
    ]
    + [
        ("language", "Englisch", "englisch", 1, 0, 0),
        ("language", "Spanisch", "spanisch", 1, 1, 1),
    ],
}

SKEWED_EMPLOYERS = (
    ["big"] * 993 + ["half a percent"] * 5 + ["small"] * 2 + ["", None] * 900
)
SKEW_INPUT = {
    "job_snapshots": [
        sighting(n, 1, "a", company=name) for n, name in enumerate(SKEWED_EMPLOYERS)
    ]
}
SKEW_EXPECTED = {"approx_dominant_employers": [("big", 993), ("half a percent", 5)]}

SEARCHES_INPUT = {
    "search_responses": [
        make_response(
            1, 1, 1, [listing("a"), listing("b"), listing("x", "Data Support")]
        )
    ]
    + [make_response(1, 1, 2, None), make_response(1, 1, 3, [listing("z")])]
    + [make_response(1, 2, 1, [listing("b"), listing("c")])] * 2
    + [
        make_response(1, 3, 1, [listing("a")]),
        make_response(1, 3, 2, []),
        make_response(1, 4, 1, [listing(None)]),
    ]
}
SEARCHES_EXPECTED = {
    "ingest_run_counts": [
        (run(1), 1, 1, 3, 2, 0, 4, True),
        (run(1), 2, 1, 2, 2, 2, 4, False),
    ]
    + [(run(1), term, 1, 1, 1, 1, 4, False) for term in (3, 4)],
    "search_term_cover": [(1, 1, 2, 2), (2, 2, 1, 3)],
    "search_term_overlap": [(1, 2, 0, 2, 1), (2, 2, 1, 1, 1), (3, 1, 0, 1, 1)],
}

# Deliberately malformed or mistyped JSON.
FORGED_JSON_SUFFIX = '],"complete":true} junk'
MALFORMED_INPUT = {
    "search_responses": [
        make_response(
            1,
            1,
            1,
            [
                {
                    "stellenangebotsTitel": {"data": 1},
                    "firma": [1, 2],
                    "referenznummer": 7,
                }
            ],
        ),
        make_response(1, 1, 2, [listing("later")]),
        make_response(
            1, 2, 1, '{"ergebnisliste":[{"referenznummer":"a"}]}' + FORGED_JSON_SUFFIX
        ),
        make_response(
            1, 3, 1, [listing("a", stellenlokationen=[{}, {"adresse": {"plz": 10115}}])]
        ),
        make_response(1, 4, 1, r'{"ergebnisliste":[{"firma":true}]}'),
        make_response(
            1, 5, 1, [listing("fine", None, firma='"ort": 5', unknown={"firma": 1})]
        ),
    ],
    "snapshot_files": [
        document(
            "mixed",
            '{"metadata":{"total_jobs":3},"jobs":[{"link":"a"},{"link":"b","source_page":2},5]}',
        ),
        document("no array", '{"jobs":{}}'),
        document("forged", '{"jobs":[{"link":"a"}]}' + FORGED_JSON_SUFFIX),
        document("reopened", '{}],"parsed":[{},{"jobs":[{"link":"a"}]}'),
    ],
    "staged_jobs": [
        {"load_id": 1, "job_id": "a", "technologies": '["SQL"]' + FORGED_JSON_SUFFIX}
    ],
}
MALFORMED_EXPECTED = {
    "limit_search_pages": [
        (run(1), term, 1, None, 0, "failed") for term in (1, 2, 3, 4)
    ]
    + [(run(1), 1, 2, 1, 0, "after_stop"), (run(1), 5, 1, 1, 0, "kept")],
    "filter_relevant_titles": [
        (run(1), 1, 2, 0, ENGINEER),
        (run(1), 5, 1, 0, "Data Professional"),
    ],
    "audit_snapshot_files": [
        ("mixed", "ok", 3, 3, 1, 2),
        ("no array", "no_manifest", None, 0, 0, 0),
    ]
    + [(name, "corrupt", None, None, None, None) for name in ("forged", "reopened")],
    "read_snapshot_files": [
        ("mixed", position, *[None] * 3, link, *[None] * 8, source_page)
        for position, (link, source_page) in enumerate(
            [("a", None), ("b", 2), (None, None)]
        )
    ],
    "stream_snapshot_files": [(day(9), 4, 2, 2, 1)],
    "load_staged_jobs": [],
}

FIELD_AUDIT_INPUT = {
    "search_responses": [
        make_response(1, 1, 1, '{"a": [1, 2.5, null], "b": 1, "b": {"C": true}}')
    ]
    * 2
    + [
        make_response(1, 1, 2, '{"a": [3]}'),
        make_response(2, 1, 1, '{"a": NaN}'),
        make_response(2, 1, 2, "[1]"),
    ]
}
OBSERVED_FIELDS = [
    ("$.a", "array", 2, 2),
    ("$.a[]", "number", 3, 2),
    ("$.a[]", "null", 1, 1),
]
OBSERVED_FIELDS += [("$.b", "object", 1, 1), ("$.b.C", "boolean", 1, 1)]
FIELD_AUDIT_EXPECTED = {
    "audit_response_fields": [(run(1), *row) for row in OBSERVED_FIELDS]
    + [(run(2), *row[:2], 0, 0) for row in OBSERVED_FIELDS]
}

# Valid JSON that exceeds most parsers' limits: 1,100 nesting levels, 1,100 digits, and a 60,000-character key.
OVERSIZED_JSON_FIELDS = (
    f'"deep": {"[" * 1100}{"]" * 1100}, "long": {"7" * 1100}, "{"k" * 60_000}": 1'
)
JSON_EDGE_CASES_INPUT = {
    "search_responses": [
        make_response(1, 1, 1, '{"ergebnisliste":[{"firma":{"a":1,"a":2}}]}'),
        make_response(
            1,
            2,
            1,
            '{"ergebnisliste":[{"stellenangebotsTitel":"Koch","stellenangebotsTitel":"BI"}]}',
        ),
        make_response(
            1,
            3,
            1,
            f'{{"ergebnisliste":[{{{OVERSIZED_JSON_FIELDS},"stellenangebotsTitel":"ML \\"firma\\": 1"}}]}}',
        ),
        make_response(
            1,
            4,
            1,
            '{"ergebnisliste":[{"stellenlokationen":[{"adresse":{"p\\u006Cz" :\n1010}}]}]}',
        ),
    ],
    "snapshot_files": [
        document(
            "repeated",
            '{"jobs":[{"link":"a","title":"x","title":"y"},5,"{\\"link\\":\\"b\\"}",[{"link":"c"}]]}',
        ),
        document(
            "extreme",
            f'{{"metadata":{{{OVERSIZED_JSON_FIELDS},"total_jobs":1}},"jobs":[{{{OVERSIZED_JSON_FIELDS},"link":"d"}}]}}',
        ),
        document("odd parts", '{"metadata":[1],"jobs":"[{}]"}'),
    ],
}
JSON_EDGE_CASES_EXPECTED = {
    "limit_search_pages": [(run(1), term, 1, None, 0, "failed") for term in (1, 4)]
    + [(run(1), term, 1, 1, 0, "kept") for term in (2, 3)],
    "filter_relevant_titles": [
        (run(1), 2, 1, 0, "BI"),
        (run(1), 3, 1, 0, 'ML "firma": 1'),
    ],
    "audit_snapshot_files": [
        ("repeated", "no_manifest", None, 4, 3, 1),
        ("extreme", "ok", 1, 1, 0, 1),
    ]
    + [("odd parts", "no_manifest", None, 0, 0, 0)],
    "read_snapshot_files": [("repeated", 0, None, "y", None, "a", *[None] * 9)]
    + [("extreme", 0, *[None] * 3, "d", *[None] * 9)]
    + [("repeated", position, *[None] * 13) for position in (1, 2, 3)],
}

DEEP_NESTING_INPUT = {
    "search_responses": [make_response(1, 1, 1, '{"":' * 12_000 + "1" + "}" * 12_000)]
}
DEEP_NESTING_EXPECTED = {
    "audit_response_fields": [
        (run(1), "$" + "." * depth, "object", 1, 1) for depth in range(1, 12_000)
    ]
    + [(run(1), "$" + "." * 12_000, "number", 1, 1)]
}

FETCHES_INPUT = {
    "job_master": [{"link": "http://known"}],
    "job_snapshots": [
        sighting(n, 2, link, external_url=external_url)
        for n, (link, external_url) in enumerate(
            [
                ("http://known", "http://not-new"),
                ("http://tagged", "http://needless"),
                ("http://blank", "http://shared"),
                ("http://absent", "http://replaced"),
                ("http://absent", "http://shared"),
                ("http://waits", "http://later"),
                ("http://self", "http://self"),
                ("http://points", "http://waits"),
                ("No Link", "http://at-once"),
                ("http://framed", "http://blank"),
            ]
        )
    ]
    + [sighting(99, 1, "http://older")],
    "job_pages": [
        page("http://tagged", "SQL"),
        page("http://blank", None),
        page("http://framed", "SQL", 3),
    ],
    "keyword_phrases": [phrase("technology", "SQL", "sql")],
}
FETCHES_EXPECTED = {
    "plan_page_fetches": [
        ("http://absent", 1, False, 1),
        ("http://points", 1, False, 1),
        ("http://shared", 2, True, 1),
    ]
    + [
        ("http://waits", 2, True, 1),
        ("http://later", 1, True, 2),
        ("http://self", 1, True, 1),
    ]
    + [("http://at-once", 1, True, 1)]
}

UNCHANGED_PHRASES = [
    phrase("technology", "SQL", "sql"),
    phrase("language", "Deutsch", "deutsch"),
]
MAINTENANCE_INPUT = {
    "job_master": [
        make_posting("a", 5, 6, technologies=[" Excel ", None, "R"]),
        make_posting("b", 2, 9, technologies=["stays", None], resolved_url="b"),
        make_posting(
            "c",
            None,
            3,
            technologies=["Excel"],
            resolved_url=EXTERNAL_URL,
            published_at="2024-01-01",
        ),
        make_posting("d", 90, 90, resolved_url=EXTERNAL_URL),
    ],
    "job_pages": [
        page("a", "SQL und dbt, Deutsch"),
        page("b", "SQL"),
        page("b", "dbt Deutsch", 1),
    ]
    + [page(EXTERNAL_URL, "excellent"), page(EXTERNAL_URL, "deutsch", 1)],
    "keyword_phrases": [*UNCHANGED_PHRASES, phrase("technology", "Excel", "excel")],
    "edited_phrases": [*UNCHANGED_PHRASES, phrase("technology", "Excel", "excel", True)]
    + [phrase("technology", "dbt", "dbt")],
    "snapshot_files": [
        document(
            "snapshot_20240103_060000_1.json",
            '{"jobs":[{"link":"a"},{"link":"a"},{"link":"c"},{"link":"x"}]}',
        ),
        document(
            "snapshot_20240104_060000_1.json",
            '{"jobs":[{"link":"a"},{"link":"b"},{"link":""}]}',
        ),
        document("undated.json", '{"jobs":[{"link":"d"}]}'),
        document("snapshot_20240101_060000_1.json", None),
    ],
}
MAINTENANCE_EXPECTED = {
    "retag_master": [
        ("a", True, ["SQL", "dbt"], ["SQL", "dbt"], ["Excel", "R"]),
        ("b", False, ["stays", None], [], []),
    ]
    + [("c", True, [NOTHING], [], ["Excel"]), ("d", True, [NOTHING], [], [])],
    "repair_master_dates": [
        ("a", day(3), day(6), 2, "repaired"),
        ("b", day(2), day(9), 1, "confirmed"),
    ]
    + [("c", day(3), day(3), 1, "repaired"), ("d", day(90), day(90), 0, "unarchived")]
    + [("x", day(3), day(3), 1, "missing")],
    "overview_language_panel": [("Deutsch", 2)],
}

EXAMPLES = {
    "market": (MARKET_INPUT, MARKET_EXPECTED),
    "ties": (TIES_INPUT, TIES_EXPECTED),
    "cities": (CITIES_INPUT, CITIES_EXPECTED),
    "periods": (PERIODS_INPUT, PERIODS_EXPECTED),
    "runs": (RUNS_INPUT, RUNS_EXPECTED),
    "flood": (SKEW_INPUT, SKEW_EXPECTED),
    "searches": (SEARCHES_INPUT, SEARCHES_EXPECTED),
    "damage": (MALFORMED_INPUT, MALFORMED_EXPECTED),
    "fields": (FIELD_AUDIT_INPUT, FIELD_AUDIT_EXPECTED),
    "unusual": (JSON_EDGE_CASES_INPUT, JSON_EDGE_CASES_EXPECTED),
    "deep": (DEEP_NESTING_INPUT, DEEP_NESTING_EXPECTED),
    "fetches": (FETCHES_INPUT, FETCHES_EXPECTED),
    "upkeep": (MAINTENANCE_INPUT, MAINTENANCE_EXPECTED),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since one small query leaves most cores idle."""
    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, (tables, _) in EXAMPLES.items()
    }

    def run_query(example: str, name: str) -> list:
        return QUERIES[name](spark, input_dirs[example]).collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["example"], case["name"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "example, name",
    [(example, name) for example in EXAMPLES for name in EXAMPLES[example][1]],
)
def test_query_returns_expected_rows(results, example, name):
    assert to_multiset(results[example, name].result()) == to_multiset(
        EXAMPLES[example][1][name]
    )
