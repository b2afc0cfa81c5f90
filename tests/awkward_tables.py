"""Small synthetic input tables that exercise edge cases.

Values are drawn from small pools, so combinations of ties, duplicate keys, nulls and corrupt documents
occur far more often than in real data.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.helpers import day, make_response, run, write_tables
from vacancylens import schemas
from vacancylens import vocabulary as V

SAMPLE_TITLES = [
    None,
    "",
    " ",
    "Data Professional",
    "Data Engineer",
    " DATA ENGINEER ",
    "Senior Data Engineer",
    "Junior Cloud Engineer (Remote)",
    "Teamleiter Lager",
    "Berater KI",
    "KI Berater hybrid",
    "VERKÄUFER Data",
    "Analytics Engineer",
    "Sr. BI_Lead",
    "Dateningenieur*in 🙂",
]
SAMPLE_COMPANIES = [
    None,
    "",
    "Exciting Company",
    "Acme",
    "acme ",
    "Ärzte AG",
    "Zeta",
    "Ｚeta",
    "𝐙eta",
]
SAMPLE_LOCATIONS = [
    None,
    "",
    "10115",
    "10115 Berlin",
    "10115  berlin",
    "Berlin",
    "1010 Wien",
    "8001 Zürich",
    "D-01067 Dresden 2041 Nord",
    "0123 Ort",
    "123456 Lang",
    "Werk1200",
    "é1234 Genf",
    "Germany",
]
SAMPLE_DATES = [
    None,
    "",
    "Not specified",
    "2024-02-30",
    "2024-3-1",
    "01.03.2024",
    "2021-01-01",
    "2024-03-30",
    "2024-04-02",
    "2024-03-29T23:59:59",
    "2024-03-20 ab sofort",
    "2024-03-23",
    "2024-03-16",
    "2024-03-01",
]
SAMPLE_LABELS = [
    None,
    "",
    "SQL",
    " SQL ",
    "Python",
    "python",
    "AWS",
    "Azure",
    "Excel",
    "Power BI",
    "NLP",
    "R",
    "dbt",
    "Spark",
    "ETL/ELT",
    *V.FALLBACK_LABELS,
    f" {V.FALLBACK_LABEL}",
]
SAMPLE_SALARIES = [
    None,
    "",
    "Not specified",
    "55.000 € - 70.500 € / Year",
    "70.000 € - 55.000 € / Year",
    "60.001 € - 160.000 € / Year",
    "5.000 € - 70.000 € / Year",
    "55.000 € - 70.500 € / Year\n",
]
SAMPLE_LEVELS = [None, "", "Junior", "Senior", "senior", "Lead ", "Unknown"]
SAMPLE_STATUSES = [None, "", V.REMOTE, V.ON_SITE]
EXTERNAL_URLS = [
    None,
    "",
    "No external URL",
    "ftp://portal.example/1",
    "https://ams.at.example/1",
    *(f"http://Portal.example/{n}" for n in range(4)),
]
SNIPPETS = [
    "PySpark",
    "excellent",
    "geißelt",
    " R ",
    "git",
    "𝐀git",
    "_ml",
    "AWS",
    "Power\u00a0\nBI",
    "(s)arima",
    "Kooperationspartner",
    "Scrum Master",
    "B.Sc.",
    "Deutsch",
    "deutsche",
    "ENGLISH",
    "junior",
    "55.000 € BIS\u00a070.000",
    "1100.000 €",
    "60.000€",
    "4.500 - 5.500 €",
    "3-5 Jahre",
    "2 plus years",
    "4+ Jahre",
    "99999999999999999999999 Jahre",
    "Berufserfahrung von:q6",
    "erste Erfahrungen",
    "erste\nErfahrungen",
    "Experten",
    "Expertin",
    "x" * 120,
    "🙂" * 40,
    "\r\n",
    "a < b > c",
]
MARKUP = [
    "<p>",
    "</P>",
    "<!-- SQL -->",
    "<!--",
    "<SCRIPT>kafka</p></script >",
    "<script src=x>",
    "<style>spark</style>",
    "<head><title>Tableau</title></head>",
    "<header>",
    "&amp;lt;",
    "&nbsp;",
    "&euro;",
    "&auml;",
    "<br/>",
    "<1>",
]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "null",
    "[]",
    '"text"',
    "<html>503</html>",
    "{}",
    "{} {}",
    "{'a': 1}",
    '{"ergebnisliste": [{"stellenangebotsTitel": "Data"}, {"stellen',
    '{"jobs": [{"link": "x"}]',
    '{"ergebnisliste": null, "jobs": null, "metadata": null}',
]
LINKS = ["", "No Link", *(f"https://jobs.example/jobdetail/{n}" for n in range(240))]
UNFETCHED_URLS = [EXTERNAL_URLS[-1], *LINKS[214:220]]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    vocabulary = [
        *V.DEFAULT_VOCABULARY,
        V.Phrase("technology", "Time Series", "(s)arima", True),
        V.Phrase("Foreign Language", "Englisch", "english"),
        V.Phrase("other", "Spark", "spark"),
    ]
    return write_tables(
        folder,
        search_responses=_add_skewed_duplicates(rng, _random_responses(rng)),
        snapshot_files=_random_snapshot_files(rng),
        job_snapshots=_add_skewed_duplicates(rng, _random_sightings(rng)),
        job_pages=[
            frame
            for frame in _add_skewed_duplicates(rng, _pages(rng))
            if frame["url"] not in UNFETCHED_URLS
        ],
        job_master=[_random_master_record(rng, link) for link in LINKS[:200]],
        staged_jobs=[_load(rng, n) for n in range(120)],
        keyword_phrases=[phrase._asdict() for phrase in vocabulary],
        edited_phrases=[
            phrase._asdict() | {"whole_word": len(phrase.phrase) < 5}
            for phrase in vocabulary[3:]
        ],
    )


def _add_skewed_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return the rows in random order with duplicates added, skewed so one row is about a third of the table."""
    rows = rows + rng.choices(rows, k=10) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _drop_random_fields(rng: random.Random, fields: dict) -> dict:
    return {name: value for name, value in fields.items() if rng.random() < 0.85}


def _random_raw_posting(rng: random.Random, link: str | None) -> dict:
    reference_codes = [
        None,
        "",
        "Not specified",
        LINKS[rng.randrange(2, 40)],
        f"CH{rng.randrange(25)}",
    ]
    return {
        "link": link,
        "title": rng.choice(SAMPLE_TITLES),
        "company": rng.choice(SAMPLE_COMPANIES),
        "location": rng.choice(SAMPLE_LOCATIONS),
        "remote_status": rng.choice(SAMPLE_STATUSES),
        "chiffrenummer": rng.choices(reference_codes, [2, 2, 6, 1, 4])[0],
        "modification_date": rng.choice(SAMPLE_DATES[:5]),
        "external_url": rng.choice(EXTERNAL_URLS),
        "published_at": rng.choice(SAMPLE_DATES),
    } | rng.choice(
        [{}, {}, {"title": "Data Engineer", "company": "Acme", "location": "Berlin"}]
    )


def _random_master_record(rng: random.Random, link: str) -> dict:
    seen_dates = [None, *map(day, (40, 60, 61, 70, 75, 76, 82, 83, 89, 90))]
    return _random_raw_posting(rng, link) | {
        "resolved_url": rng.choice([link, *EXTERNAL_URLS]),
        "experience_level": rng.choice(SAMPLE_LEVELS),
        "salary_extracted": rng.choice(SAMPLE_SALARIES),
        "technologies": rng.choice(
            [None, [], *(rng.choices(SAMPLE_LABELS, k=k) for k in (1, 3, 5, 8))]
        ),
        **{flag: rng.choice([None, True, False]) for flag in V.REQUIREMENT_KEYWORDS},
        "processed_at": rng.choice([None, run(1) + timedelta(microseconds=7)]),
        "first_seen": rng.choice(seen_dates),
        "last_seen": rng.choice([*seen_dates, day(90), day(90)]),
    }


def _load(rng: random.Random, load_id: int) -> dict:
    record = _random_master_record(rng, rng.choice([None, *LINKS[:4]]))
    technology_payloads = (
        [json.dumps(record["technologies"] or [])] * 12
        + MALFORMED_JSON
        + ['["SQL"] x', '["SQL"']
    )
    return {name: record.get(name) for name in schemas.UNCHECKED_LOADS.names} | {
        "load_id": load_id,
        "job_id": rng.choice(
            [None, "", "Not specified", "a", "A", "a ", f"id{load_id}"]
        ),
        "job_link": record["link"],
        "technologies": rng.choice(technology_payloads),
        **{
            name: rng.choice(SAMPLE_DATES)
            for name in ("first_seen", "publication_date", "last_seen")
        },
    }


def _random_sightings(rng: random.Random) -> list[dict]:
    # Two runs fall on the same day, and some are exactly or just over three days apart.
    run_timestamps = [
        run(88),
        run(91),
        run(91, 18),
        run(92),
        run(95),
        run(98, 7),
        run(99),
    ]
    links = [None, *LINKS[:2], *LINKS[185:225]]
    return [
        _random_raw_posting(rng, rng.choice(links))
        | {
            "row_id": row_id,
            "extracted_at": run_ts,
            "landed_at": run_ts + timedelta(rng.choice([0, 0, 1, 10])),
        }
        for row_id, run_ts in enumerate(rng.choices(run_timestamps, k=330))
    ]


def _pages(rng: random.Random) -> list[dict]:
    def random_text(pool: list[str]) -> str:
        return "".join(
            rng.choice(pool) + rng.choice([" ", " ", ""])
            for _ in range(rng.randrange(8))
        )

    return [
        {
            "url": url,
            "frame_index": frame_index,
            "text": rng.choice(
                [None, None, " ", random_text(SNIPPETS), random_text(SNIPPETS)]
            ),
            "html": rng.choice(
                [
                    None,
                    random_text(SNIPPETS + MARKUP * 2),
                    random_text(SNIPPETS + MARKUP * 2),
                ]
            ),
        }
        for url in [*EXTERNAL_URLS[2:], *LINKS[:2], *LINKS[190:]]
        for frame_index in (0, 2, 10, -1)
        if rng.random() < 0.8
    ]


def _random_responses(rng: random.Random) -> list[dict]:
    def random_location() -> dict | None:
        address = {
            "plz": rng.choice([None, "", "01067"]),
            "ort": rng.choice([None, "", "Köln "]),
        }
        return rng.choice(
            [
                None,
                {},
                {"adresse": None},
                *[{"adresse": _drop_random_fields(rng, address)}] * 4,
            ]
        )

    def random_listing() -> dict:
        posting = _random_raw_posting(rng, None)
        fields = {
            "stellenangebotsTitel": posting["title"],
            "firma": posting["company"],
            "referenznummer": rng.choice([None, "", *map(str, range(190, 230))]),
            "externeURL": posting["external_url"],
            "stellenlokationen": rng.choice(
                [None, [], [random_location()], [random_location(), random_location()]]
            ),
            "homeofficemoeglich": rng.choice([None, True, False]),
            "chiffrenummer": posting["chiffrenummer"],
            "aenderungsdatum": posting["modification_date"],
            "veroeffentlichungszeitraum": rng.choice(
                [None, {}, {"von": posting["published_at"]}]
            ),
            "unbekannt": [{"a": 1}],
        }
        return _drop_random_fields(rng, fields)

    def random_body() -> list[dict] | str | None:
        return (
            rng.choice(MALFORMED_JSON)
            if rng.random() < 0.25
            else [random_listing() for _ in range(4)]
        )

    return [
        make_response(run_day, term_rank, page, random_body())
        | {"fetched_at": run(rng.randrange(100, 109))}
        for run_day in (100, 101)
        for term_rank in range(7)
        for page in (1, 2, 5, 5000)
    ] + [make_response(102, 0, 1, None)]


def _random_snapshot_files(rng: random.Random) -> list[dict]:
    def random_job() -> dict:
        timestamps = [
            None,
            "unbekannt",
            "2024-01-01T05:00:00",
            "2024-01-01T05:00:00.000123",
        ]
        posting = _random_raw_posting(rng, rng.choice([None, *LINKS[:5]]))
        return _drop_random_fields(
            rng,
            posting
            | {"scraped_at": rng.choice(timestamps), "source_page": 3, "hinweis": {}},
        )

    def random_content() -> str | None:
        extracted_at = rng.choice(
            [None, "20240102_060000", "20240230_060000", "gestern"]
        )
        metadata = _drop_random_fields(
            rng, {"extracted_at": extracted_at, "total_jobs": rng.choice([0, 3, 3])}
        )
        jobs = [random_job() for _ in range(rng.choice([0, 3, 3, 6]))]
        document = json.dumps(
            _drop_random_fields(rng, {"metadata": metadata, "jobs": jobs}), indent=2
        )
        return rng.choice(MALFORMED_JSON) if rng.random() < 0.3 else document

    file_names = [f"snapshot_2024010{1 + n % 3}_060000_{n}.json" for n in range(30)]
    file_names += [
        "_hidden.json",
        ".dot",
        "../escape.json",
        "a b+c%20d:ü*.json",
        "x.json.gz",
    ]
    return [
        {
            "file_name": file_name,
            "landed_at": run(rng.randrange(1, 6)),
            "content": random_content(),
        }
        for file_name in file_names
    ]
