"""Test approximate aggregations and models against exact results or holdout data."""

import random
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import (
    day,
    get_executed_plan,
    page,
    read_rows,
    run_sql,
    sighting,
    make_df,
    to_sorted_tuples,
    write_tables,
)
from vacancylens import schemas
from vacancylens.analytics.technologies import frequent_stacks
from vacancylens.models import (
    clusters,
    employer_names,
    features,
    forecast,
    peers,
    roles,
    salaries,
    skills,
)
from vacancylens.queries import dashboard_sql, presets
from vacancylens.queries.catalog import QUERIES
from vacancylens.sources.tables import InputTables
from vacancylens.vocabulary import DEFAULT_VOCABULARY, FALLBACK_LABELS


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def get_tech_stack(record: dict) -> frozenset:
    names = {
        name.strip(" ") for name in record["technologies"] or [] if name is not None
    }
    return frozenset(names - set(FALLBACK_LABELS))


def to_indicator_matrix(stacks: list) -> np.ndarray:
    names = sorted(set().union(*stacks))
    return np.array([[name in stack for name in names] for stack in stacks], float)


def history(spark, rows: list[dict]):
    return make_df(
        spark,
        schemas.MASTER,
        [{"link": f"{n:05d}", **row} for n, row in enumerate(rows)],
    )


def test_market_reach_is_within_five_percent(spark, tables):
    exact = defaultdict(lambda: (set(), set()))
    for row in read_rows(tables, "job_snapshots"):
        if row["link"] and row["location"] is not None:
            date = str(row["extracted_at"].date())
            city = re.sub(r"\b\d{4,5}\b", "", row["location"])
            city = city.strip(" ")
            groups = (
                ("day_city", date, city),
                ("day", date, "ALL"),
                ("city", "ALL", city),
            )
            for group in (*groups, ("total", "ALL", "ALL")):
                exact[group][0].add(row["link"])
                exact[group][1].update([row["company"]] if row["company"] else [])

    estimates = QUERIES["approx_market_reach"](spark, tables).collect()

    assert sorted(row[:3] for row in estimates) == sorted(exact)
    for row in estimates:
        assert row[3:] == pytest.approx(
            tuple(map(len, exact[row[:3]])), rel=0.05, abs=3
        )


def test_lifespan_quantiles_are_within_rank_error(spark, tables):
    _, rows = run_sql(
        tables,
        dashboard_sql.selection()
        + """SELECT name, list(days_online ORDER BY days_online)
        FROM (SELECT unnest(list_distinct(real_names)) AS name, days_online FROM chosen) GROUP BY 1""",
    )
    exact = dict(rows)
    estimates = QUERIES["approx_lifespan_quantiles"](spark, tables).collect()

    assert {row.tech_name: row.postings for row in estimates} == {
        k: len(v) for k, v in exact.items()
    }
    for name, n, *quantiles in estimates:
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank for rank, days in enumerate(exact[name], start=1) if days == value
            ]
            assert min(abs(rank - q * n) for rank in ranks) <= 0.005 * n + 1


def test_frequent_stacks_min_support_is_inclusive(spark):
    # In floating point, 2% of 350 is slightly greater than 7.
    stacks = [["b", "a", "a"]] * 7 + [["c", "d"]] * 6 + [None] * 337
    master_df = history(spark, [{"technologies": stack} for stack in stacks])
    assert to_sorted_tuples(frequent_stacks(master_df)) == [("a + b", 2, 7, 2.0)]


@pytest.mark.parametrize("tolerance, block_size", [(0.05, 4096), (0.05, 16), (0.0, 16)])
def test_peers_are_within_tolerance_of_exact_nearest_neighbours(
    spark, tolerance, block_size
):
    rng = random.Random(3)
    rows = [{"company": None, "technologies": ["a"]}] * 3 + [
        {"company": "small", "technologies": ["a"]}
    ]
    rows += [
        {"company": "small", "technologies": labels}
        for labels in (None, list(FALLBACK_LABELS))
    ]
    for n in range(150):
        has_shared_profile = n % 3 == 0
        stacks = [
            ["a", " b "] if has_shared_profile else rng.sample("abcdefghij", 3)
            for _ in range(3)
        ]
        rows += [
            {"company": f"employer {n}", "technologies": stack} for stack in stacks
        ]
    eligible_rows = rows[6:]
    vectors = (
        to_indicator_matrix([get_tech_stack(row) for row in eligible_rows])
        .reshape(150, 3, -1)
        .sum(axis=1)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarity_matrix = vectors @ vectors.T - 2 * np.eye(150)

    peer_rows = peers.find_similar_employers(
        history(spark, rows), 5, 3, tolerance, block_size
    ).collect()

    assert (
        len(peer_rows) == len({(row.company, row.peer) for row in peer_rows}) == 150 * 5
    )
    for company, rank, peer, similarity in peer_rows:
        exact_similarities = similarity_matrix[int(company.split()[1])]
        assert similarity == pytest.approx(
            exact_similarities[int(peer.split()[1])], abs=1e-9
        )
        assert similarity >= np.sort(exact_similarities)[-rank] - tolerance - 1e-6


def test_peers_include_all_candidates_when_fewer_than_k(spark):
    rows = [{"company": name, "technologies": [name]} for name in "ab"]
    assert to_sorted_tuples(
        peers.find_similar_employers(history(spark, rows), min_postings=1)
    ) == [
        ("a", 1, "b", 0.0),
        ("b", 1, "a", 0.0),
    ]
    assert peers.find_similar_employers(
        history(spark, rows[:1]), min_postings=1
    ).isEmpty()


def test_employers_with_identical_profiles_are_peers(spark):
    rows = [{"company": str(n), "technologies": ["a"]} for n in range(300)]
    peer_rows = peers.find_similar_employers(
        history(spark, rows), min_postings=1
    ).collect()
    assert len(peer_rows) == 300 * 5 and {row.similarity for row in peer_rows} == {1.0}


def test_models_use_rare_label_in_high_cardinality_vocabulary(spark):
    def make_row(
        company: str, title: str, salary_k: int, labels: list[str], seen: int = 1
    ) -> dict:
        salary_text = f"{salary_k}.000 € - {salary_k}.000 € / Year"
        fields = {
            "company": company,
            "title": title,
            "salary_extracted": salary_text,
            "technologies": labels,
        }
        return {**fields, "first_seen": day(seen)}

    labels = [[f"label {n} {m}" for m in range(60)] for n in range(100)]
    rows = [
        make_row(str(n), title, 50, labels[n])
        for n in range(100)
        for title in ("Analyst", "Analyst", "Data Engineer")
    ]
    rows += [make_row("one", "Data Engineer", 100, ["rare"])] * 2 + [
        make_row("two", "", 100, ["rare"], seen=2)
    ]
    master_df = history(spark, rows)

    assert to_sorted_tuples(
        roles.predict_roles(master_df, day(2)).predictions, "predicted_role"
    ) == [("Data Engineer",)]
    # Two postings at double the salary raise the estimate, but it is shrunk towards the prior.
    estimate = (
        salaries.estimate_salaries(master_df, day(2))
        .predictions.first()
        .estimated_salary
    )
    assert 65_000 < estimate < 100_000
    peer_rows = to_sorted_tuples(
        peers.find_similar_employers(master_df, k=1, min_postings=1),
        "company",
        "peer",
        "similarity",
    )
    assert [row for row in peer_rows if row[2] > 0] == [
        ("one", "two", 1.0),
        ("two", "one", 1.0),
    ]


@pytest.mark.parametrize(
    "buckets, fewest_places", [(features.TOKEN_BUCKETS, 5970), (64, 64)]
)
def test_vectorizer_indexes_every_token_with_bounded_vector_size(
    spark, buckets, fewest_places
):
    tokens_df = spark.range(6001).selectExpr("array('label ' || id) AS tokens")
    vectors = [
        row.features
        for row in features.fit_vectorizer(tokens_df, buckets)(tokens_df).collect()
    ]
    assert all(
        len(vector.indices) == 1 and vector.size <= buckets + 1 for vector in vectors
    )
    assert len({vector.indices[0] for vector in vectors}) >= fewest_places


def test_salary_model_is_robust_to_outliers(spark):
    typical_rows = [
        {"salary_extracted": "50.000 € - 50.000 € / Year", "first_seen": day(1)}
    ] * 9
    rows = [
        *typical_rows,
        {"salary_extracted": "999.000 € - 999.000 € / Year", "first_seen": day(1)},
        {},
    ]
    estimate = (
        salaries.estimate_salaries(history(spark, rows), day(2))
        .predictions.first()
        .estimated_salary
    )
    assert estimate == pytest.approx(50_000, rel=0.01)


def test_role_model_beats_majority_class_baseline(spark, sample_tables):
    result = roles.predict_roles(
        InputTables(spark, sample_tables).master(), presets.HOLDOUT_START_DATE
    )
    rows = result.predictions.collect()
    accuracy = statistics.mean(row.job_role == row.predicted_role for row in rows)
    assert result.evaluation[1:3] == (len(rows), pytest.approx(accuracy))
    assert accuracy > result.evaluation.baseline + 0.3
    assert all(0 <= row.confidence <= 1 for row in rows)


def test_role_model_uses_skills_and_ignores_holdout_titles(spark):
    training_rows = [
        {"title": "Data Engineer", "technologies": ["Spark"], "first_seen": day(1)},
        {"title": "Data Scientist", "requires_phd": True, "first_seen": day(1)},
    ] * 5
    holdout_rows = [{"title": "Analyst", "technologies": [" Spark ", None, "new"]}] * 30
    predictions_df = roles.predict_roles(
        history(spark, training_rows + holdout_rows), day(2)
    ).predictions
    assert (
        to_sorted_tuples(predictions_df, "predicted_role") == [("Data Engineer",)] * 30
    )


def test_salary_model_beats_median_baseline(spark, sample_tables):
    result = salaries.estimate_salaries(
        InputTables(spark, sample_tables).master(), presets.HOLDOUT_START_DATE
    )
    rows = result.predictions.collect()
    errors = [
        abs(row.stated_salary - row.estimated_salary)
        for row in rows
        if row.stated_salary
    ]
    assert result.evaluation[1:3] == (
        len(errors),
        pytest.approx(statistics.mean(errors)),
    )
    assert result.evaluation.model < 0.75 * result.evaluation.baseline
    assert all(row.estimated_salary > 0 for row in rows)


def test_salary_model_trains_on_single_row_without_holdout_leakage(spark):
    rows = [
        {"salary_extracted": "50.000 € - 60.000 € / Year", "first_seen": day(1)},
        {"salary_extracted": "900.000 € - 900.000 € / Year", "first_seen": day(2)},
        {},
    ]
    predictions_df = salaries.estimate_salaries(
        history(spark, rows), day(2)
    ).predictions
    assert to_sorted_tuples(predictions_df) == [
        ("00001", 900_000, 55_000),
        ("00002", None, 55_000),
    ]


@pytest.mark.parametrize(
    "fit, guess",
    [
        (roles.predict_roles, ("Other Data Professional", 0.2)),
        (salaries.estimate_salaries, (60_000,)),
    ],
)
def test_model_without_training_rows_predicts_default_and_warns(
    spark, caplog, fit, guess
):
    predictions_df, evaluation = fit(history(spark, [{"first_seen": day(5)}]), day(2))
    assert predictions_df.first()[2:] == guess
    assert evaluation.model == evaluation.baseline
    assert "first seen before 2024-01-02" in caplog.text


def test_clusters_are_consistent_and_explain_stack_variance(spark, tables):
    stacks = {
        row["link"]: get_tech_stack(row)
        for row in read_rows(tables, "job_master")
        if get_tech_stack(row)
    }
    result = clusters.cluster_stacks(InputTables(spark, tables).master())
    rows = result.assignments.collect()
    vectors = to_indicator_matrix([stacks[row.link] for row in rows])
    labels = np.array([r.cluster for r in rows])

    def compute_inertia(points: np.ndarray) -> float:
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert {row.link: row.stack_size for row in rows} == {
        k: len(v) for k, v in stacks.items()
    }
    assert len({(stacks[row.link], row.cluster) for row in rows}) == len(
        set(stacks.values())
    )
    assert {
        profile.cluster: profile.postings for profile in result.profiles
    } == Counter(labels)
    assert set(labels) == set(range(8))
    assert sum(
        compute_inertia(vectors[labels == n]) for n in range(8)
    ) <= 0.82 * compute_inertia(vectors)


@pytest.mark.parametrize(
    "stacks, used",
    [([], 0), (["a"] * 3, 1), (list("abc"), 3), (["ab"] * 500 + list("abcdefg"), 8)],
)
def test_cluster_count_matches_distinct_stacks_up_to_k(spark, stacks, used):
    master_df = history(
        spark, [{}] + [{"technologies": list(stack)} for stack in stacks]
    )
    assert (
        clusters.cluster_stacks(master_df)
        .assignments.select("cluster")
        .distinct()
        .count()
        == used
    )


def test_forecast_beats_training_mean_baseline(spark, sample_tables):
    train_start, train_end = presets.FORECAST_TRAINING_DAYS
    actual = Counter(
        (name, row["first_seen"])
        for row in read_rows(sample_tables, "job_master")
        for name in get_tech_stack(row)
    )
    totals = Counter()
    for (name, date), postings in actual.items():
        totals[name] += postings if date and train_start <= date <= train_end else 0

    rows = QUERIES["forecast_tech_demand"](spark, sample_tables).collect()

    assert len(rows) == 14 * len(+totals)
    assert all(
        row.actual == actual[row.tech_name, row.day] and row.forecast >= 0
        for row in rows
    )
    baseline_error = sum(
        abs(row.actual - totals[row.tech_name] / ((train_end - train_start).days + 1))
        for row in rows
    )
    assert sum(abs(row.actual - row.forecast) for row in rows) <= 0.85 * baseline_error


def test_forecast_captures_weekly_seasonality_without_leakage(spark):
    volumes = {n: 6 if day(n).weekday() < 5 else 2 for n in range(1, 29)} | {
        0: 500,
        29: 500,
    }
    rows = [
        {"first_seen": day(n), "technologies": ["SQL"]}
        for n, k in volumes.items()
        for _ in range(k)
    ]
    forecast_df = forecast.forecast_demand(
        history(spark, rows + [{}]), day(1), day(28), horizon=7
    )
    assert [
        row[1] for row in to_sorted_tuples(forecast_df, "day", "forecast")
    ] == pytest.approx([6] * 5 + [2] * 2)


def test_suggests_tools_listed_next_to_known_tools(spark):
    # Synthetic postings with fictional tool names.
    texts = [
        "Wir nutzen Kafka, Zorblax und Airflow im Team.",
        "Team: Docker / ZORBLAX / Vue.js, Kafka",
        "Vue.js oder Power BI. Spaß und Docker. PostgreSQL und Kafka",
        "Zorblax im Team, viel Spaß",
        "Spaß, Kafka. Docker, PostgreSQL. Einmaltool und Kafka",
        *["Spaß im Team"] * 4,
        None,
    ]
    pages_df = make_df(
        spark, schemas.PAGES, [page(str(n), text) for n, text in enumerate(texts)] * 2
    )
    suggestions_df = skills.suggest_phrases(pages_df, DEFAULT_VOCABULARY)
    assert to_sorted_tuples(
        suggestions_df,
        "phrase",
        "frames",
        "listed_frames",
        "neighbour_labels",
        "untagged_frames",
    ) == [
        ("vue.js", 2, 2, 2, 0),
        ("zorblax", 3, 2, 3, 1),
    ]


def test_suggests_two_word_tool_names(spark):
    # Synthetic postings with a fictional tool name.
    texts = [
        "Wir nutzen Kafka, Blue Otter und Airflow im Team.",
        "Mit Docker oder Blue Otter.",
    ]
    pages_df = make_df(
        spark, schemas.PAGES, [page(str(n), text) for n, text in enumerate(texts)]
    )
    suggestions_df = skills.suggest_phrases(pages_df, DEFAULT_VOCABULARY)
    assert ("blue otter", 2, 3) in to_sorted_tuples(
        suggestions_df, "phrase", "frames", "neighbour_labels"
    )


def test_name_variants_merge_but_fuzzy_matches_require_evidence(spark, tmp_path):
    # Fictional employers: spelling -> (posting count, location).
    canonical_name = "Müller Großhandel GmbH & Co. KG"
    spellings = {
        canonical_name: (20, "1010 Wien"),
        unicodedata.normalize("NFD", canonical_name): (1, None),
        " MUELLER  GROSSHANDEL ": (1, "Bern"),
        "Müler Großhandel GmbH": (1, "1020 Wien"),
        "Möller Großhandel GmbH": (1, "Graz"),
        "Miller Großhandel GmbH": (9, "Wien"),
        "Stahlwerk 1 AG": (20, "Wien"),
        "Stahlwerk 2 AG": (1, "Wien"),
        "AG": (1, "Wien"),
        "???": (1, "Wien"),
    }
    placeholder_names = dict.fromkeys(["Exciting Company", "", None], (1, "Wien"))
    postings = [
        {
            "link": f"{name} {n}",
            "company": name,
            "title": "Analyst",
            "location": location,
            "first_seen": day(1),
        }
        for name, (posting_count, location) in (spellings | placeholder_names).items()
        for n in range(posting_count)
    ]
    tables_dir = write_tables(
        tmp_path,
        job_master=postings,
        job_snapshots=[sighting(1, 1, f"{canonical_name} 0", company=canonical_name)],
    )

    resolved = {
        row.company: row
        for row in QUERIES["resolve_employer_names"](spark, tables_dir).collect()
    }

    merged_names = list(spellings)[:4]
    assert {name: row.employer for name, row in resolved.items()} == {
        name: canonical_name if name in merged_names else name for name in spellings
    }
    assert [resolved[name].match for name in merged_names] == [
        "usual",
        "same_key",
        "same_key",
        "typo",
    ]
    assert resolved[canonical_name][3:] == (20, 23)
    assert QUERIES["top_resolved_employers"](spark, tables_dir).orderBy(
        "rank"
    ).first() == (canonical_name, 1, 23, 4)


def test_short_names_and_missing_umlauts_merge_only_with_evidence(spark):
    # Fictional employers: spelling -> (posting count, location, expected employer or None if unchanged).
    spellings = {
        "Nordlux AG": (20, "Wien", None),
        "Nordlx AG": (1, "Wien", "Nordlux AG"),
        "Aero GmbH": (20, "Wien", None),
        "Aro GmbH": (1, "Graz", None),
        "Blue GmbH": (2, "Wien", None),
        "Blu AG": (1, "Wien", None),
        "Kühl Söhne": (20, "Wien", None),
        "Kuehl Soehne": (9, "Graz", "Kühl Söhne"),
        "Kuhl Sohne": (1, "Wien", "Kühl Söhne"),
    }
    postings = [
        {"company": name, "title": "Analyst", "location": location}
        for name, (posting_count, location, _) in spellings.items()
        for _ in range(posting_count)
    ]
    resolved_df = employer_names.resolve_names(history(spark, postings))
    assert dict(to_sorted_tuples(resolved_df, "company", "employer")) == {
        name: row[2] or name for name, row in spellings.items()
    }


def test_sample_name_variants_resolve_to_correct_employer(spark, sample_tables):
    def get_first_word(name: str) -> str:
        return unicodedata.normalize("NFC", name).lower().split()[0]

    tables = InputTables(spark, sample_tables)
    rows = employer_names.resolve_names(tables.master(), tables.sightings()).collect()
    assert all(
        get_first_word(row.company) == get_first_word(row.employer) for row in rows
    )
    assert len({row.employer for row in rows}) == len(
        {get_first_word(row.company) for row in rows}
    )


def test_partner_names_match_employer_identified_by_external_url(spark, sample_tables):
    board_rows = read_rows(sample_tables, "job_master") + read_rows(
        sample_tables, "job_snapshots"
    )
    employer_by_company = dict(
        to_sorted_tuples(
            QUERIES["resolve_employer_names"](spark, sample_tables),
            "company",
            "employer",
        )
    )
    employers_by_url = defaultdict(set)
    for row in board_rows:
        employers_by_url[row["external_url"]].add(
            employer_by_company.get(row["company"])
        )
    # The matcher does not use URLs, so a URL unique to one employer provides independent ground truth.
    ground_truth = {
        row["company"]: next(iter(employers))
        for row in read_rows(sample_tables, "partner_postings")
        if len(employers := employers_by_url[row["external_url"]]) == 1
        and None not in employers
    }

    rows = QUERIES["match_partner_employers"](spark, sample_tables).collect()
    misspelled = [
        row for row in rows if row.company in ground_truth and row.match != "same_key"
    ]
    correct_count = sum(row.employer == ground_truth[row.company] for row in misspelled)

    assert len({row.company for row in rows}) == len(rows)
    assert correct_count > 0.98 * sum(row.match == "typo" for row in misspelled)
    assert correct_count > 0.7 * len(misspelled)


def test_names_at_edit_distance_two_do_not_match(spark):
    def make_postings_df(*names: str):
        rows = [
            {"link": str(n), "company": name, "title": "BI", "location": "Wien"}
            for n, name in enumerate(names)
        ]
        return make_df(spark, schemas.MASTER, rows)

    # Fictional employers.
    board_names = ["KAP SE", "BMX AG"] * 10
    expected = {"APO GmbH": None, "MXB GmbH": None, "KAB": "KAP SE", "BXM AG": "BMX AG"}
    assert (
        dict(
            to_sorted_tuples(
                employer_names.match_typed_names(
                    make_postings_df(*expected), make_postings_df(*board_names)
                ),
                "company",
                "employer",
            )
        )
        == expected
    )
    resolved = dict(
        to_sorted_tuples(
            employer_names.resolve_names(make_postings_df(*board_names, *expected)),
            "company",
            "employer",
        )
    )
    assert all(
        resolved[name] == (employer or name) for name, employer in expected.items()
    )


def test_name_variant_joins_are_not_broadcast(spark):
    def make_postings_df(*names: str):
        rows = [
            {"link": str(n), "company": name, "title": "BI", "location": "Wien"}
            for n, name in enumerate(names)
        ]
        return make_df(spark, schemas.MASTER, rows)

    # Fictional employers.
    matched_df = employer_names.match_typed_names(
        make_postings_df("Velbra AG", "Kap"), make_postings_df("Velbre AG", "KAP SE")
    )
    joins = [
        line
        for line in get_executed_plan(matched_df).splitlines()
        if "Join [variant#" in line
    ]
    assert joins and not any("Broadcast" in join for join in joins)
    assert to_sorted_tuples(matched_df, "company", "employer") == [
        ("Kap", "KAP SE"),
        ("Velbra AG", "Velbre AG"),
    ]
