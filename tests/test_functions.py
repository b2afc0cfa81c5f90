"""Tests for the column functions, using synthetic posting text and hand-computed results."""

import random
import re
import time
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, length, lit, split, struct

from tests.awkward_tables import MARKUP
from tests.helpers import evaluate_expression
from vacancylens import schemas
from vacancylens import vocabulary as V
from vacancylens.functions import extraction, geography, markup, text, titles, values
from vacancylens.functions.documents import parse_json
from vacancylens.functions.phrases import match_phrases
from vacancylens.functions.sequences import split_at_gaps
from vacancylens.operators.pages import technology_labels


@pytest.fixture
def check(spark):
    def assert_cases(expression, cases: dict):
        assert evaluate_expression(spark, expression, cases) == cases

    return assert_cases


def test_title_filter_matches_substrings_and_denylist_takes_precedence(check):
    cases = {
        "Senior Analytics Engineer": True,
        "Teamleiter Lager": True,
        "Mobile Developer": True,
        "KI Berater": True,
        "Berater KI": False,
        "Data Center Support": False,
        "VERKÄUFER für Cloud": False,
        "Koch": False,
    }
    check(titles.is_relevant_title("text"), cases)


def test_custom_keywords_are_matched_literally(check):
    allowed = ["it's", "c:\\d", "${env:home}", "a.c"]
    cases = {"IT's": True, "C:\\D": True, "${env:HOME}": True, "abc": False, "": False}
    check(titles.is_relevant_title("text", allowed, denied=[]), cases)


def test_title_classifiers_use_first_matching_group(check):
    labels = array(
        titles.job_role("text"),
        titles.seniority_tier("text"),
        titles.workplace_mode("text"),
    )
    cases = {
        "Senior Analytics Engineer (Remote)": [
            "Analytics Engineer",
            "Senior / Lead",
            "Full Remote",
        ],
        "Junior Data Manager": [V.OTHER_ROLE, "Junior", "On-Site / Unspecified"],
        "Cloud Engineer Trainee vor Ort/HO": ["Data Engineer", "Junior", "Hybrid"],
        "Teamleiter Lager": [
            "Data Scientist",
            "Regular / Mid-Level",
            "On-Site / Unspecified",
        ],
        "Mobile Developer hybrid": [
            "Data Analyst / BI Specialist",
            "Regular / Mid-Level",
            "Hybrid",
        ],
        None: [
            "Other Data Professional",
            "Regular / Mid-Level",
            "On-Site / Unspecified",
        ],
    }
    check(labels, cases)


def test_experience_level_prefers_whole_word_title_match_over_text(check):
    cases = {
        "Junior Data Manager": "Lead",
        "Sr. Analyst": "Senior",
        "Data Professional": "Senior",
        "Cloud Engineer Trainee": "Junior",
        "Teamleiter Lager": "from the text",
        "Überhead Analyst": "from the text",
    }
    check(titles.experience_level("text", lit("from the text")), cases)


def test_extracts_years_and_infers_experience_level(check):
    cases = {
        "3-5 Jahre": (3.0, None),
        "3 bis 5 Jahre": (5.0, "Senior"),
        "7+ YEARS": (7.0, "Lead"),
        "6\u00a0plus\nJahre, erste Erfahrungen": (6.0, "Senior"),
        "seit 100 Jahren": (100.0, "Lead"),
        "1" + "0" * 30 + " Jahre": (1e30, "Lead"),
        "2 Jahre": (2.0, None),
        "2 Jahre, Junior-Stelle": (2.0, "Junior"),
        "4 Jahre Teamleitung": (4.0, "Lead"),
        "Berufserfahrung von 5": (0.0, None),
        "Berufserfahrung von:q5": (5.0, "Senior"),
        "erste Erfahrungen": (0.0, "Junior"),
        "erste\nErfahrungen": (0.0, None),
        "Experten gesucht": (0.0, None),
    }
    check(
        struct(
            extraction.extract_years("text"), extraction.infer_level_from_text("text")
        ),
        cases,
    )


def test_extract_salary_uses_first_range_or_first_two_euro_amounts(check):
    cases = {
        "55.000 € BIS\u00a070.000 €": "55.000 € - 70.000 € / Year",
        "10.000 - 12.000 € / Monat": "10.000 € - 12.000 € / Year",
        "ab 60.000 €,\nmaximal 50.000€, Bonus 11.000 €": "60.000 € - 50.000 € / Year",
        "Bonus 11.000 €, Gehalt 50.000-60.000": "50.000 € - 60.000 € / Year",
        "1100.000 20.0009 Kunden": "100.000 € - 20.000 € / Year",
        "60.000 €": "Not specified",
        "4.500 - 5.500 €": "Not specified",
        "": "Not specified",
    }
    check(extraction.extract_salary("text"), cases)


def test_salary_midpoint_requires_canonical_format(check):
    cases = {
        "55.000 € - 170.501 € / Year": 112750.5,
        "70.000 € - 55.000 € / Year": None,
        "55.000 € - 70.000 € / Year\n": None,
        "Not specified": None,
        None: None,
    }
    check(extraction.salary_midpoint("text"), cases)


def test_technology_tags(check):
    cases = {
        "Wir nutzen PySpark": ["Python", "Spark"],
        "NoSQL": ["NoSQL", "SQL"],
        "Looker\u00a0\r\nStudio": ["GCP", "Looker"],
        "excellent archive": ["Excel", "Hadoop/Hive"],
        "mit R und Git": ["Git/Version Control", "R"],
        "R, Git": ["Git/Version Control"],
        "\nR\t": ["R"],
        "dbt, AWS": ["AWS", "dbt"],
        "digital, dann git": ["Git/Version Control"],
        "digitale Welt, Fragen zu HTML": [V.FALLBACK_LABEL],
        "geißelt": [V.FALLBACK_LABEL],
        "x " * 200_000 + "Kafka": ["Kafka"],
        None: [V.FALLBACK_LABEL],
    }
    check(technology_labels("text", V.DEFAULT_VOCABULARY), cases)


def test_empty_vocabulary_matches_nothing(check):
    expression = match_phrases(
        "text", none=[], blank=[V.Phrase("technology", "All", "")]
    )
    check(expression, {"SQL": ([], [])})


def test_requirement_phrases_match_as_substrings(check):
    cases = {
        "Scrum Master": ["requires_master", "verlangt_studium"],
        "WIRTSCHAFTSINFORMATIK": [
            "matches_informatik",
            "matches_wirtschaftsinformatik",
        ],
        "Dr. mit DATENQUALITÄT": ["focuses_on_data_quality", "requires_phd"],
        "Drei": [],
    }
    check(match_phrases("text", flags=V.REQUIREMENT_PHRASES)["flags"], cases)


_PIECES = st.sampled_from(
    ["a", "b", "A", "ß", "𝐀", "_", "1", ".", "+", " ", "\n", "\u00a0"]
)
_TEXTS = st.lists(_PIECES, max_size=12).map("".join)
_PHRASES = st.lists(st.sampled_from("ab .+ß"), min_size=1, max_size=3).map("".join)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.sets(_TEXTS, min_size=40), st.dictionaries(_PHRASES, st.booleans(), min_size=15)
)
def test_phrase_matching_agrees_with_per_phrase_regex(spark, texts, phrases):
    def matches_phrase(phrase: str, whole_word: bool, raw_text: str) -> bool:
        pattern = (
            rf"(?<!\w){re.escape(phrase)}(?!\w)" if whole_word else re.escape(phrase)
        )
        return bool(re.search(pattern, re.sub(r"\s+", " ", raw_text.lower())))

    vocabulary = [
        V.Phrase("any", phrase, phrase, whole_word)
        for phrase, whole_word in phrases.items()
    ]
    actual = evaluate_expression(
        spark, match_phrases("text", hits=vocabulary)["hits"], texts
    )
    assert actual == {
        t: sorted(
            p for p, whole_word in phrases.items() if matches_phrase(p, whole_word, t)
        )
        for t in texts
    }


def test_normalize_text_does_not_trim(check):
    check(text.normalize_text("text"), {"\tÄ\u00a0\u2003B\r\n": " ä b "})


def test_extract_visible_text(check):
    cases = {
        "<HEAD><title>x</title></HEAD><header>a</header><p>b</p>": "a b",
        "a<script>if (x) '</p><!--'</SCRIPT>b-->": "ab-->",
        "a<!-- <script> -->b</script>c": "ab c",
        "<style>p {}</style><script>open": "open",
        "<scripture>a</scripture> 1 < 2 > 0": "a 1 < 2 > 0",
        "&amp;lt; &lt;b&gt;&nbsp;&nbsp;&euro; &auml;": "&lt; <b> € &auml;",
        None: None,
    }
    check(markup.extract_visible_text("text"), cases)


def test_text_extraction_is_consistent_for_long_and_short_pages(spark):
    rng = random.Random(4)
    fragments = [
        *MARKUP,
        "-->",
        "<style",
        "</style>",
        "<head>",
        "</HEAD>",
        "<a ",
        ">",
        "text",
        "🙂",
    ]
    short_pages = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(500)
    ]
    padding = " " * 10_000
    texts = evaluate_expression(
        spark,
        markup.extract_visible_text("text"),
        short_pages + [padding + html for html in short_pages],
    )
    assert [texts[padding + html] for html in short_pages] == [
        texts[html] for html in short_pages
    ]


def test_text_extraction_preserves_sentinel_characters(spark):
    sentinel_pages = ["a\uffff\ufffeb", "\uffff0\uffff1\uffff", "\uffff<!-- -->1"]
    texts = evaluate_expression(
        spark,
        markup.extract_visible_text("text"),
        sentinel_pages + [" " * 9000 + html for html in sentinel_pages],
    )
    assert texts == {html: html.strip().replace("<!-- -->", "") for html in texts}


def test_regexes_run_in_linear_time_on_adversarial_input(spark):
    # Synthetic worst cases for backtracking: long repeated sequences that almost match.
    adversarial_texts = [
        "7" * 300_000,
        "55.000" + " " * 300_000,
        "1" + "\u00a0" * 300_000,
    ]
    adversarial_texts += [
        fragment * 60_000
        for fragment in ("<a ", "<!-- ", "<script>", "<style ", "<head>")
    ]
    expression = struct(
        extraction.extract_salary("text"),
        extraction.extract_years("text"),
        length(markup.extract_visible_text("text")),
    )
    start_time = time.monotonic()
    assert {
        result[:2]
        for result in evaluate_expression(spark, expression, adversarial_texts).values()
    } == {("Not specified", 0)}
    assert time.monotonic() - start_time < 20


def test_geography(check):
    postal_code = geography.postal_code("text")
    cases = {
        "01067 Dresden": ("01067", "Dresden", "Deutschland"),
        "1010 Wien": ("1010", "Wien", "Österreich"),
        "8010 Graz": ("8010", "Graz", "Schweiz"),
        "D-10115 Berlin 2041 Nord": ("10115", "D- Berlin  Nord", "Deutschland"),
        "123456 Werk1200 ä1234 𝐀1234": (
            None,
            "123456 Werk1200 ä1234 𝐀1234",
            "Deutschland",
        ),
        "10115": ("10115", "", "Deutschland"),
        None: (None, None, "Deutschland"),
    }
    check(
        struct(
            postal_code,
            geography.clean_city("text"),
            geography.infer_country(postal_code),
        ),
        cases,
    )


def test_parse_date_prefix(check):
    invalid_cases = dict.fromkeys(
        ["2023-02-29", "2024-1-1", "2024", "29.02.2024", " 2024-02-29", "", None]
    )
    check(
        values.parse_date_prefix("text"),
        {"2024-02-29T08:30": date(2024, 2, 29), **invalid_cases},
    )


def test_parse_run_timestamp(check):
    timestamp = datetime(2024, 3, 31, 2, 30)
    cases = {
        "20240331_023000": (timestamp, timestamp),
        "snapshot_20240331_023000_7.json": (None, timestamp),
        "20240230_023000": (None, None),
    }
    check(
        struct(
            values.parse_run_timestamp("text"),
            values.parse_run_timestamp("text", embedded=True),
        ),
        cases,
    )


def test_parse_json_returns_null_for_invalid_documents(check):
    # Deliberately corrupted documents.
    corrupt = [
        '{"a": true, "b',
        '{"a": true} x',
        '{"a": true}, {}',
        "{'a': true}",
        '{"a": "yes"}',
    ]
    non_objects = ['[{"a": true}]', "null", "", None]
    cases = {
        ' {"a": true, "b": [1]}\n': (True,),
        "{}": (None,),
        **dict.fromkeys(corrupt + non_objects),
    }
    check(parse_json("text", schemas.build_struct(a=schemas.BOOLEAN)), cases)


def test_split_at_gaps(check):
    cases = {"5": [(5, 5, 1)], "1 3 4 7 10 11": [(1, 4, 3), (7, 7, 1), (10, 11, 2)]}
    check(split_at_gaps(split("text", " ").cast("array<int>"), 2), cases)
